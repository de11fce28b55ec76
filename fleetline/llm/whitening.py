"""Whitening of embeddings: directions of unequal spread become uncorrelated ones of equal spread.

Entries are first quantised to steps of 1/256. Many vectors then are the same, so
each distinct one is kept once with its number of rows, and everything costly is
done once for it: the covariance is a matrix product of the centred distinct
vectors, weighted by their counts or by one, and each is projected on the
leading components once. The results are then joined back to the rows.

Sums are exact; tasks add up their vectors and only one row or matrix of the
vectors' length reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.llm.tables import saved

STEPS = 256
COMPONENTS = 4
#: Vectors with at least this share of all rows, of which there can't be more than 1000, are joined back by broadcast.
COMMON_SHARE = 1000
#: Components with less than this share of the variance are rounding errors.
LEAST_SHARE = 1e-12


class Whitening(NamedTuple):
    """Sum of the weights, weighted sums per dimension (exact), and what a centred vector is multiplied by."""

    n: int
    sums: list[int]
    projection: np.ndarray
    explained: np.ndarray


def quantised(embeddings: DataFrame) -> DataFrame:
    """vec_id, size (number of entries) and x, the packed whole-number entries ``floor(256 * c)``, equal exactly where all entries are.

    Vectors that are NULL, empty, or hold NULL or non-finite entries are left out.
    Entries beyond the range of a long are cut to it.
    """
    return embeddings.select("vec_id", "embedding").mapInArrow(_quantise, "vec_id long, size int, x binary")


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """x and n_rows, for each distinct vector; only those of the commonest length, of equally common ones the shortest."""
    distinct = saved(vectors.groupBy("x", "size").agg(F.count("*").alias("n_rows")), "distinct-vectors")
    lengths = distinct.groupBy("size").agg(F.sum("n_rows").alias("n")).orderBy(F.desc("n"), "size").first()
    return distinct.where(F.col("size") == (lengths["size"] if lengths else 0)).drop("size")


def fit(distinct: DataFrame, components: int = COMPONENTS, by_count: bool = False) -> Whitening:
    """Fit the leading components of the distinct vectors, weighted by their rows (``by_count``) or all alike.

    Components without variance are left out, so there may be fewer than asked for.
    """
    weighted = distinct.select("x", (F.col("n_rows") if by_count else F.lit(1)).cast("long").alias("weight"))
    n = weighted.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
    if not n:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0))
    totals = weighted.mapInArrow(_sums, "dimension int, total decimal(38,0)").groupBy("dimension").agg(F.sum("total").alias("total"))
    sums = [int(r.total) for r in totals.orderBy("dimension").collect()]
    rows = weighted.mapInArrow(partial(_products, _mean(n, sums)), "dimension int, products binary").groupBy("dimension").applyInPandas(_added, "dimension int, products binary")
    covariance = np.array([np.frombuffer(r.products) for r in rows.orderBy("dimension").collect()]) / n
    spread, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    spread, axes = spread[::-1], axes[:, ::-1]
    kept = np.flatnonzero(spread[:components] > LEAST_SHARE * max(np.trace(covariance), 1e-300))
    return Whitening(n, sums, axes[:, kept] / np.sqrt(spread[kept]), spread[kept] / np.trace(covariance))


def whiten(distinct: DataFrame, model: Whitening) -> DataFrame:
    """x, n_rows, deviation and whitened (a value per component) of each distinct vector.

    deviation is the exact sum over dimensions of ``(n * x - sum)**2``, NULL if a long can't hold it.
    """
    return distinct.mapInArrow(partial(_whiten, model), "x binary, n_rows long, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame, by_count: bool = False) -> float:
    """Largest difference between the covariance of the whitened distinct vectors and the identity matrix."""
    size = whitened.agg(F.max(F.size("whitened"))).first()[0] or 0
    weight = F.col("n_rows") if by_count else F.lit(1)
    if not size:
        return 0.0
    values = [F.col("whitened")[k] for k in range(size)]
    n, *means = whitened.agg(F.sum(weight), *(F.sum(weight * v) / F.sum(weight) for v in values)).first()
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    products = whitened.agg(*(F.sum(weight * (values[i] - means[i]) * (values[j] - means[j])) for i, j in pairs)).first()
    return max(abs(p / n - (i == j)) for p, (i, j) in zip(products, pairs, strict=True))


def join_back(vectors: DataFrame, whitened: DataFrame) -> DataFrame:
    """The rows of ``vectors`` with the results of their distinct vectors; very common ones go to the rows, not the rows to them."""
    total = whitened.agg(F.coalesce(F.sum("n_rows"), F.lit(0))).first()[0]
    is_common = F.col("n_rows") * COMMON_SHARE >= total
    common = F.broadcast(whitened.where(is_common))
    others = vectors.join(common.select("x"), "x", "left_anti").join(whitened.where(~is_common), "x")
    return vectors.join(common, "x").unionByName(others)


def whitened_rows(embeddings: DataFrame, components: int = COMPONENTS, by_count: bool = False) -> DataFrame:
    """A row for each vector and component, numbered from 1 by falling variance.

    vec_id, component, n (fitted weight), deviation, whitened, explained (share
    of the variance) and identity_error. Repeated rows each get theirs. Nothing
    is returned where no component has variance, as in an empty table.
    """
    vectors = saved(quantised(embeddings), "quantised-vectors")
    distinct = distinct_vectors(vectors)
    model = fit(distinct, components, by_count)
    whitened = saved(whiten(distinct, model), "whitened-vectors")
    error = identity_error(whitened, by_count)
    explained = F.array(*(F.lit(float(e)) for e in model.explained)).cast("array<double>")
    rows = join_back(vectors, whitened).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings table whitened by its distinct vectors."""
    return whitened_rows(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def _quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, sizes, packed = [], [], []
        for vec_id, vector in zip(batch.column("vec_id"), batch.column("embedding"), strict=True):
            if not vector.is_valid or not len(vector) or vector.values.null_count:
                continue
            x = vector.values.to_numpy().astype(float)
            if np.isfinite(x).all():
                ids.append(vec_id.as_py())
                sizes.append(len(x))
                packed.append(_packed(np.floor(STEPS * x)))
        columns = [pa.array(ids, pa.int64()), pa.array(sizes, pa.int32()), pa.array(packed, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["vec_id", "size", "x"])


def _packed(x: np.ndarray) -> bytes:
    """Width of an entry in bytes, then the entries, in the least width that holds them all."""
    top = max(x.max(), -x.min() - 1)
    width = next((w for w in (1, 2, 4) if top < 2.0 ** (8 * w - 1)), 8)
    if width == 8:
        low, high = np.iinfo(np.int64).min, np.iinfo(np.int64).max
        x = np.array([min(max(int(v), low), high) for v in x])
    return bytes([width]) + x.astype(f"<i{width}").tobytes()


def _matrix(packed: pa.Array) -> np.ndarray:
    """Packed vectors of one length as rows of a matrix of longs."""
    return np.array([np.frombuffer(v, f"<i{v[0]}", offset=1) for v in packed.to_pylist()]).astype(np.int64)


def _mean(n: int, sums: list[int]) -> np.ndarray:
    return np.array([s / n for s in sums])


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        if batch.num_rows:
            x, weight = _matrix(batch.column("x")), batch.column("weight").to_numpy()[:, None]
            fits = np.abs(x.astype(float)).max() * weight.sum() < 2.0**62
            parts = ((x if fits else x.astype(object)) * weight).sum(0).astype(object)
            total = parts if total is None else total + parts
    if total is not None:
        totals = pa.array([str(t) for t in total]).cast(pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), totals], ["dimension", "total"])


def _products(mean: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((len(mean), len(mean)))
    for batch in batches:
        if batch.num_rows:
            x = _matrix(batch.column("x")) - mean
            total += x.T @ (x * batch.column("weight").to_numpy()[:, None])
    yield pa.RecordBatch.from_arrays([pa.array(range(len(mean)), pa.int32()), pa.array([row.tobytes() for row in total], pa.binary())], ["dimension", "products"])


def _added(rows: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(p) for p in rows["products"])
    return pd.DataFrame({"dimension": rows["dimension"].iloc[:1], "products": [total.tobytes()]})


def _whiten(model: Whitening, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    mean = _mean(model.n, model.sums)
    for batch in batches:
        if batch.num_rows:
            x = _matrix(batch.column("x"))
            values = (x - mean) @ model.projection
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("x"), batch.column("n_rows"), pa.array(_deviations(model, x), pa.int64()), lists], ["x", "n_rows", "deviation", "whitened"])


def _deviations(model: Whitening, x: np.ndarray) -> list[int | None]:
    """Exact squared distances from the mean, times n**2.

    Arithmetic modulo 2**64 is exact for results that fit; an estimate tells
    which do, and those too close to call are worked out in full.
    """
    sums = np.array([s % 2**64 for s in model.sums], np.uint64)
    apart = np.uint64(model.n % 2**64) * x.astype(np.uint64) - sums
    exact = (apart * apart).sum(1, dtype=np.uint64).tolist()
    about = ((float(model.n) * (x - _mean(model.n, model.sums))) ** 2).sum(1) / 2.0**63
    full = lambda row: sum((model.n * int(v) - s) ** 2 for v, s in zip(row, model.sums, strict=True))
    values = [e if a < 0.999 else full(row) if a < 1.001 else 2**63 for e, a, row in zip(exact, about, x, strict=True)]
    return [v if v < 2**63 else None for v in values]

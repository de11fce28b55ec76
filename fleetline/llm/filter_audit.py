"""How document filters overlap: what each removes in every order they could run in.

Five filters give each document a mask of the ones it fails. What a mask means
is worked out once for all 120 orders: an order removes a document at the first
of its steps whose filter the mask holds. These 600 outcomes are fields of one
big integer per mask, so that adding up the integers of a part's documents
counts all orders at once. A second and a third row of fields count the
documents that were labelled good or toxic.

A field has 64 bits, and no table has 2**64 rows, so no sum runs into the next field.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.llm.tables import saved
from fleetline.llm.words import WHITE_SPACE, split_words, text_chunks

#: The filters, in the order of their bits in a mask; ``text_failures`` and ``masks`` say what they ask.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
ORDERS = tuple("".join(p) for p in permutations(FILTERS))
FIELD_BITS = 64

_SIGNS = np.isin(np.arange(256), list(b"#$%&*|"))
_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_failures(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, part (its source), digest of its text, and failed, a mask of the filters A to D.

    A: under 200 words. B: fewer distinct words than half of all. C: more than
    2 capitals A-Z in 100 characters. D: any of ``#$%&*|``. NULL counts as an
    empty text, and as an empty part.
    """
    part = F.coalesce("source", F.lit("")).alias("part")
    return documents.select("doc_id", part, "text").mapInArrow(_failures, "doc_id long, part string, digest binary, failed int")


def masks(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part, mask of all five filters, and labels: part, failed, good, toxic, n.

    Filter E fails a document whose text an earlier doc_id has, in any part.
    Equal texts are counted together before they meet, so a text with any number
    of copies costs one row per part. A document without a doc_id has no earlier
    one, repeated rows of a document don't precede each other, and of several
    labels of a document the highest counts.
    """
    flags = [(F.max(c) == 1).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
    labels = labels.where("doc_id is not null").groupBy("doc_id").agg(*flags)
    rows = failures.groupBy("doc_id", "digest", "part", "failed").agg(F.count("*").alias("n")).join(labels, "doc_id", "left")
    rows = rows.withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")})
    alike = rows.groupBy("digest", "part", "failed", "good", "toxic").agg(
        F.min("doc_id").alias("least"),
        F.coalesce(F.min_by("n", "doc_id"), F.lit(0)).alias("n_least"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("n_unnamed"),
        F.sum("n").alias("n"),
    )
    earliest = alike.groupBy("digest").agg(F.min("least").alias("earliest"))
    alike = alike.join(earliest, "digest")
    first = F.col("n_unnamed") + F.when(F.col("least") == F.col("earliest"), F.col("n_least")).otherwise(0)
    repeated = 1 << FILTERS.index("E")
    counts = F.array(F.struct(F.col("failed"), first.alias("n")), F.struct((F.col("failed") + repeated).alias("failed"), (F.col("n") - first).alias("n")))
    cases = alike.select("part", "good", "toxic", F.explode(counts).alias("c")).select("part", "good", "toxic", "c.*").where("n > 0")
    return cases.groupBy("part", "failed", "good", "toxic").agg(F.sum("n").alias("n"))


def audit(counts: DataFrame) -> DataFrame:
    """What each filter does in each order, per part: 600 rows for every part in the rows of ``masks``.

    part, filter_order, step (1 to 5), and counts of documents: kept after the
    step, removed in it, redundant (failing its filter but removed earlier),
    unique_fails (failing no other filter), good_lost and toxic_lost (of those
    removed), and shapley (removed by its filter over all 120 orders).
    """
    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in _COUNTS)
    return counts.groupBy("part").applyInPandas(_unpacked, schema)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the five filters over all documents, with the labels table's marks."""
    documents, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit(masks(saved(text_failures(documents), "text-failures"), labels))


def packed_outcomes() -> list[int]:
    """For each mask, the integer whose field ``5 * order + step`` is 1 where that order removes the document."""
    out = []
    for mask in range(1 << len(FILTERS)):
        steps = (next((k for k, f in enumerate(order) if mask >> FILTERS.index(f) & 1), None) for order in ORDERS)
        out.append(sum(1 << FIELD_BITS * (len(FILTERS) * n + k) for n, k in enumerate(steps) if k is not None))
    return out


def _unpacked(rows: pd.DataFrame) -> pd.DataFrame:
    """Add up the integers of a part's masks and read all fields of the sum."""
    outcomes, row_bits = packed_outcomes(), FIELD_BITS * len(ORDERS) * len(FILTERS)
    total = 0
    for mask, good, toxic, n in rows[["failed", "good", "toxic", "n"]].itertuples(index=False, name=None):
        total += n * (outcomes[mask] + good * (outcomes[mask] << row_bits) + toxic * (outcomes[mask] << 2 * row_bits))
    fields = np.frombuffer(total.to_bytes(3 * row_bits // 8, "little"), "<u8").astype(np.int64)
    removed, good, toxic = fields.reshape(3, len(ORDERS), len(FILTERS))
    which = np.array([[FILTERS.index(f) for f in order] for order in ORDERS])
    # A filter that runs first removes all that fail it; one that runs last, those that fail nothing else.
    fails, alone, shapley = np.zeros((3, len(FILTERS)), np.int64)
    fails[which[:, 0]], alone[which[:, -1]] = removed[:, 0], removed[:, -1]
    np.add.at(shapley, which, removed)
    columns = (int(rows["n"].sum()) - removed.cumsum(1), removed, fails[which] - removed, alone[which], good, toxic, shapley[which])
    names = {"part": rows["part"].iloc[0], "filter_order": np.repeat(ORDERS, len(FILTERS)), "step": np.tile(np.arange(1, len(FILTERS) + 1), len(ORDERS))}
    return pd.DataFrame({**names, **{c: x.ravel() for c, x in zip(_COUNTS, columns, strict=True)}})


def _failures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch.column("text")):
            words = split_words(chunk, WHITE_SPACE, lower=False)
            n_words = np.diff(words.first)
            text = np.repeat(np.arange(len(n_words)), n_words)
            order = np.lexsort((words.hashes, text))
            ordered = words.hashes[order]
            new = np.ones(len(ordered), bool)
            new[1:] = (ordered[1:] != ordered[:-1]) | (text[1:] != text[:-1])
            n_distinct = np.bincount(text[new], minlength=len(n_words))
            count = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[chunk.offsets])
            n_chars, n_capitals, n_signs = (count(x) for x in ((chunk.data & 0xC0) != 0x80, (chunk.data >= 65) & (chunk.data <= 90), _SIGNS[chunk.data]))
            fails = (n_words < MIN_WORDS, 100 * n_distinct < MIN_DISTINCT_PERCENT * n_words, 100 * n_capitals > MAX_CAPITALS_PERCENT * n_chars, n_signs > 0)
            failed = sum(f.astype(np.int32) << k for k, f in enumerate(fails))
            digests = [hashlib.blake2b(chunk.data[a:b], digest_size=16).digest() for a, b in zip(chunk.offsets[:-1], chunk.offsets[1:], strict=True)]
            part = batch.slice(chunk.first, chunk.stop - chunk.first)
            columns = [part.column("doc_id"), part.column("part"), pa.array(digests, pa.binary()), pa.array(failed, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "digest", "failed"])

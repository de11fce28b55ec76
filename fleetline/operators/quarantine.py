"""Split a table into rows that satisfy its key and rows that don't, each with the reason."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_KEY, REPEAT, CONFLICT = "no_plate", "repeat", "conflict"


def quarantine_split(rows: DataFrame, required: str, key: Mapping[str, Column] | None = None, judged: Column | None = None) -> DataFrame:
    """The distinct rows by ``reason`` and their number of ``copies``; the reason is NULL for clean rows, else the first that applies.

    'no_plate': ``required`` is NULL. 'repeat': a further copy of a row equal in
    every column; one copy stays. 'conflict': another, different row has the same
    ``key`` (named expressions, NULL equal to NULL); then all rows of that key go.
    Rows that fail ``judged`` neither cause nor have conflicts. Without a ``key``
    there are none.

    Copies are counted before anything is shuffled, and keys are counted rather
    than gathered, so neither a row with many copies nor a key with many rows
    lands in one task. A row that occurs n times comes back once as clean and once
    as a repeat with n - 1 copies.
    """
    columns = rows.columns
    distinct = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    conflict = F.lit(False)
    if key:
        names = [f"_key_{k}" for k in key]
        distinct = distinct.withColumns({f"_key_{k}": v for k, v in key.items()})
        counts = F.col(required).isNotNull() & F.coalesce(F.lit(True) if judged is None else judged, F.lit(False))
        distinct = distinct.withColumn("_judged", counts)
        shared = distinct.where("_judged").groupBy(*names).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
        shared = shared.select(*(F.col(n).alias(f"{n}_shared") for n in names), F.lit(True).alias("_shared"))
        same = F.lit(True)
        for n in names:
            same = same & F.col(n).eqNullSafe(F.col(f"{n}_shared"))
        distinct = distinct.join(shared, same & F.col("_judged"), "left")
        conflict = F.coalesce("_shared", F.lit(False))
    missing, none = F.col(required).isNull(), F.lit(None).cast("string")
    first = F.when(missing, F.lit(NO_KEY)).when(conflict, F.lit(CONFLICT)).otherwise(none)
    further = F.when(missing, F.lit(0)).otherwise(F.col("_copies") - 1)
    reasons = F.array(
        F.struct(first.alias("reason"), (F.col("_copies") - further).alias("copies")),
        F.struct(F.lit(REPEAT).alias("reason"), further.cast("bigint").alias("copies")),
    )
    return distinct.select(*columns, F.explode(reasons).alias("_r")).select(*columns, "_r.*").where("copies > 0")

"""Vehicles that the source moves into or out of the extract's scope by correcting them.

The register keeps vehicle kind and first admission as first sent. Corrections
apply on top from their own time on, so a vehicle's scope in a run is that of its
latest correction by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetline.sources.register import PLATE, RUN_COL, run_instants, scope_condition


def corrected_scope(corrections: DataFrame, run_micros: list[int]) -> DataFrame:
    """Per plate and span of runs, whether its latest correction puts it in scope: from_run, to_run (excluded), in_scope.

    Runs are numbered from 0. Of the corrections between two runs only the last
    one counts (of several at one instant, that with the greatest id), so a plate
    has at most one row per run however often it was corrected.
    """
    runs = F.array(*map(F.lit, run_micros)).cast("array<bigint>")
    corrected = F.unix_micros("corrected_at")
    effective = F.size(F.filter(runs, lambda r: r < corrected)).alias("from_run")
    latest = F.max_by(F.coalesce(scope_condition(), F.lit(False)), F.struct("corrected_at", "correction_id"))
    spans = corrections.where(F.col(PLATE).isNotNull()).groupBy(PLATE, effective).agg(latest.alias("in_scope"))
    following = F.lead("from_run", 1, len(run_micros)).over(Window.partitionBy(PLATE).orderBy("from_run"))
    return spans.select(PLATE, "from_run", following.alias("to_run"), "in_scope")


def run_scope_drift(raw_vehicles: DataFrame, corrections: DataFrame) -> DataFrame:
    """Per run, plates also in the run before whose scope differs from it: ``move`` is 'in' or 'out'.

    A corrected field that is NULL fails the scope. Where a plate's rows in a run
    differ, one that passes is enough. Plates new, gone or back give no row.
    """
    instants = run_instants(raw_vehicles)
    number = F.array_position(F.array(*map(F.lit, instants)).cast("array<bigint>"), F.unix_micros(RUN_COL)).cast("int") - 1
    passes = F.max(F.coalesce(scope_condition(), F.lit(False)))
    sent = raw_vehicles.where(F.col(PLATE).isNotNull()).groupBy(RUN_COL, PLATE).agg(passes.alias("as_sent")).withColumn("run", number)
    spans = corrected_scope(corrections, instants).withColumnRenamed(PLATE, "_plate")
    holds = (F.col(PLATE) == F.col("_plate")) & (F.col("run") >= F.col("from_run")) & (F.col("run") < F.col("to_run"))
    scoped = sent.join(spans, holds, "left").select(RUN_COL, PLATE, "run", F.coalesce("in_scope", "as_sent").alias("in_scope"))
    by_plate = Window.partitionBy(PLATE).orderBy("run")
    paired = scoped.select("*", F.lag("run").over(by_plate).alias("_run_before"), F.lag("in_scope").over(by_plate).alias("_was_in_scope"))
    moved = (F.col("_run_before") == F.col("run") - 1) & (F.col("in_scope") != F.col("_was_in_scope"))
    return paired.where(moved).select(RUN_COL, PLATE, F.when(F.col("in_scope"), "in").otherwise("out").alias("move"))

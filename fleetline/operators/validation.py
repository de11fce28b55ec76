"""Validation analyses: fan-out of a naive join, coverage gaps and
cross-checks between derived and source fields.

Each is a handful of aggregates over per-key counts; the naive joins they
describe are never run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline.functions.expressions import safe_pct


def fanout_profile(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Rows of the naive parent-child inner join, without running it.

    Children are counted per key first; each parent then picks up its count,
    so the join never multiplies rows. ``surplus_pct`` is the extra joined rows
    over parents; ``multi_pct`` the share of parents with two or more children.
    """
    per_key = children.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    joined = parents.select(key).join(per_key, key, "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    totals = joined.agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.sum(n).cast("bigint").alias("joined_rows"),
        F.count_if(n > 0).alias("vehicles_with_fuel"),
        F.count_if(n >= 2).alias("multi_fuel_vehicles"),
    )
    return totals.select(
        "vehicles",
        "joined_rows",
        "vehicles_with_fuel",
        "multi_fuel_vehicles",
        safe_pct(F.col("joined_rows") - F.col("vehicles_with_fuel"), F.col("vehicles")).alias("surplus_pct"),
        safe_pct(F.col("multi_fuel_vehicles"), F.col("vehicles")).alias("multi_pct"),
    )


def coverage_gap(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Parents with no child row: their number and share of all parents."""
    keys = children.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_has", F.lit(True))
    joined = parents.select(key).join(keys, key, "left")
    totals = joined.agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.count_if(F.col("_has").isNull()).alias("without_body"),
    )
    return totals.select("vehicles", "without_body", safe_pct(F.col("without_body"), F.col("vehicles")).alias("gap_pct"))


def reconcile_powertrain(enriched: DataFrame, fuel: DataFrame) -> DataFrame:
    """Derived classes against raw fuel rows of the same vehicles.

    FCEV vehicles should equal vehicles with a hydrogen row; vehicles with an
    electric row should not outnumber the electric classes. Fuel rows are
    counted per plate and joined to the enriched rows, which are read once.
    """
    per_plate_fuel = fuel.groupBy("licence_plate").agg(
        F.count_if(F.col("fuel_type") == "Waterstof").alias("_h"),
        F.count_if(F.col("fuel_type") == "Elektriciteit").alias("_e"),
    )
    classes = enriched.select("licence_plate", "powertrain_class")
    joined = classes.join(per_plate_fuel, "licence_plate", "left")
    per_plate = joined.groupBy("licence_plate").agg(
        F.count_if(F.col("powertrain_class") == "FCEV").alias("_fcev"),
        F.count_if(F.col("powertrain_class").isin("BEV", "Hybrid / PHEV", "FCEV")).alias("_electric_class"),
        F.max(F.when(F.col("licence_plate").isNotNull(), F.col("_h"))).alias("_h"),
        F.max(F.when(F.col("licence_plate").isNotNull(), F.col("_e"))).alias("_e"),
    )
    zero = F.lit(0).cast("bigint")
    return per_plate.agg(
        F.coalesce(F.sum("_fcev"), zero).cast("bigint").alias("fcev_vehicles"),
        F.coalesce(F.sum("_h"), zero).cast("bigint").alias("hydrogen_rows"),
        F.count_if(F.col("_h") > 0).alias("hydrogen_vehicles"),
        F.coalesce(F.sum("_electric_class"), zero).cast("bigint").alias("electric_class_vehicles"),
        F.coalesce(F.sum("_e"), zero).cast("bigint").alias("electric_rows"),
        F.count_if(F.col("_e") > 0).alias("electric_vehicles"),
    )

"""Vehicles that left the register: how many, of which year and powertrain, and why.

Vehicles leave at different rates, so shares taken from those still there are
biased; these rates show by how much.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline.functions.expressions import compact_date, safe_pct, trim_spaces, with_default, year_of
from fleetline.operators.relational import conditional_count
from fleetline.plans import models, staging
from fleetline.sources.register import PLATE, RUN_COL, last_run, scoped_scan

EXPORTED, SCRAPPED = "EXPORT", "SLOOP"


def latest_vehicles(raw_vehicles: DataFrame) -> DataFrame:
    """Each vehicle (``row_id``) ever in scope, by its latest scoped row with a plate: plate, run, the dates that reports use, and whether it has left.

    A vehicle has left when no row at all has its id in the newest run.
    """
    fields = (PLATE, RUN_COL, "datum_eerste_toelating", "datum_eerste_tenaamstelling_in_nederland")
    seen = scoped_scan(raw_vehicles).where(F.col(PLATE).isNotNull())
    latest = seen.groupBy("row_id").agg(F.max_by(F.struct(*fields), RUN_COL).alias("_v"))
    present = last_run(raw_vehicles).select("row_id").distinct().withColumn("_present", F.lit(True))
    return latest.join(present, "row_id", "left").select(
        "row_id",
        F.col(f"_v.{PLATE}").alias("licence_plate"),
        F.col(f"_v.{RUN_COL}").alias(RUN_COL),
        compact_date("_v.datum_eerste_toelating").alias("first_admission_date"),
        compact_date("_v.datum_eerste_tenaamstelling_in_nederland").alias("first_nl_registration_date"),
        F.col("_present").isNull().alias("departed"),
    )


def with_powertrain(vehicles: DataFrame, raw_fuel: DataFrame) -> DataFrame:
    """Vehicles with the powertrain and hybrid class of the fuel rows of their own plate and run; 'Unknown' without any."""
    keys = ["licence_plate", RUN_COL]
    wanted = vehicles.select(F.col("licence_plate").alias(PLATE), RUN_COL)
    fuel = models.int_fuel_by_vehicle(staging.stg_fuel(raw_fuel.join(wanted, [PLATE, RUN_COL], "left_semi"), latest=False), by_run=True)
    joined = vehicles.join(fuel.select(*keys, "hybrid_class", F.col("powertrain_class").alias("_class")), keys, "left")
    return joined.withColumn("powertrain_class", with_default("_class", "Unknown")).drop("_class")


def latest_reasons(departures: DataFrame) -> DataFrame:
    """Per plate, the reason of its latest notice (of several at one instant, that with the greatest id), trimmed and in capitals."""
    reason = F.upper(trim_spaces("reden_uitschrijving"))
    named = departures.where(F.col(PLATE).isNotNull()).groupBy(F.col(PLATE).alias("licence_plate"))
    return named.agg(F.max_by(F.struct(reason.alias("reason")), F.struct("reported_at", "departure_id")).alias("_n")).select("licence_plate", "_n.reason")


def register_exit_rates(raw_vehicles: DataFrame, raw_fuel: DataFrame, departures: DataFrame) -> DataFrame:
    """Per registration year (NULL its own group) and powertrain class: vehicles, those that left, and of them exported and scrapped ones.

    A vehicle that came back counts as present, whatever its notices say; one that
    left without a notice counts as departed only.
    """
    vehicles = with_powertrain(latest_vehicles(raw_vehicles), raw_fuel).join(latest_reasons(departures), "licence_plate", "left")
    left = lambda reason: F.col("departed") & (F.col("reason") == reason)
    rates = vehicles.groupBy(year_of("first_nl_registration_date").alias("registration_year"), "powertrain_class").agg(
        F.count(F.lit(1)).alias("vehicles"),
        conditional_count(F.col("departed")).alias("departed"),
        conditional_count(left(EXPORTED)).alias("exported"),
        conditional_count(left(SCRAPPED)).alias("scrapped"),
    )
    return rates.withColumn("departed_pct", safe_pct("departed", "vehicles"))

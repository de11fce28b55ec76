"""Quarantine of register rows that would fail the declared key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline.functions.expressions import lenient_int
from fleetline.operators import quality
from fleetline.operators.quarantine import quarantine_split
from fleetline.plans.build import check_rules, publish
from fleetline.sources.register import PLATE, last_run
from fleetline.sources.store import TableStore


def split_vehicles(rows: DataFrame) -> DataFrame:
    """Vehicle rows by reason; their key is the plate, compared exactly."""
    return quarantine_split(rows, PLATE, {"plate": F.col(PLATE)})


def split_fuel(rows: DataFrame) -> DataFrame:
    """Fuel rows by reason; their key is the plate and the typed fuel sequence. Rows without a fuel name have no conflicts."""
    key = {"plate": F.col(PLATE), "sequence": lenient_int("brandstof_volgnummer")}
    return quarantine_split(rows, PLATE, key, judged=F.col("brandstof_omschrijving").isNotNull())


def split_body(rows: DataFrame) -> DataFrame:
    """Body rows by reason; they have no key, so only missing plates and repeats go."""
    return quarantine_split(rows, PLATE)


def key_rules(vehicles: DataFrame, fuel: DataFrame) -> tuple[dict[str, DataFrame], list[quality.Rule]]:
    """The key checks on raw vehicle and fuel rows, with the tables they read."""
    named = fuel.where(F.col("brandstof_omschrijving").isNotNull()).select(PLATE, lenient_int("brandstof_volgnummer").alias("fuel_sequence"))
    rules = [quality.not_null("clean_vehicles", PLATE), quality.unique("clean_vehicles", PLATE), quality.unique_combination("clean_fuel", [PLATE, "fuel_sequence"])]
    return {"clean_vehicles": vehicles, "clean_fuel": named}, rules


def split_newest_run(store: TableStore, vehicles: DataFrame, fuel: DataFrame, body: DataFrame) -> DataFrame:
    """Split the newest run of each table; returns the number of quarantined rows per table, reason and plate.

    Writes ``clean_<table>`` and ``quarantined_<table>``; quarantined rows keep all
    columns, with ``reason`` and the number of ``copies``. Clean rows that fail a key check raise.
    """
    clean, counts = {}, None
    for name, raw, split in (("vehicles", vehicles, split_vehicles), ("fuel", fuel, split_fuel), ("body", body, split_body)):
        rows = publish(store, f"split_{name}", split(last_run(raw)))
        clean[name] = publish(store, f"clean_{name}", rows.where(F.col("reason").isNull()).drop("reason", "copies"))
        gone = publish(store, f"quarantined_{name}", rows.where(F.col("reason").isNotNull()))
        part = gone.groupBy("reason", PLATE).agg(F.sum("copies").alias("rows")).select(F.lit(name).alias("table_name"), "reason", PLATE, "rows")
        counts = part if counts is None else counts.unionByName(part)
    check_rules(*key_rules(clean["vehicles"], clean["fuel"]))
    return counts

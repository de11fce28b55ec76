"""End-to-end builds: the fleet build over the newest run, the run-by-run
incremental fact, and the scheduled daily refresh.

Each built table is written to the store and read back by the models after
it, so later models never recompute earlier ones and a lost executor only
costs the stage it was running.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline.operators.incremental import delete_insert, incremental_filter
from fleetline.operators.quality import ERROR, Rule, check_unique, custom, quality_report, worst_status
from fleetline.plans import checks, landing, models, staging
from fleetline.plans.history import check_single_open_version
from fleetline.plans.history_store import HISTORY, extend_history
from fleetline.sources.register import RUN_COL, instant, last_run, rows_of_run, run_instants
from fleetline.sources.store import TableStore

FACT = "fct_vehicle_registration"


class BuildFailed(RuntimeError):
    """Error-level checks failed; the report names them."""


def publish(store: TableStore, name: str, df: DataFrame, part: str = "current") -> DataFrame:
    """Write a table's next version and read it back."""
    path = store.write(name, df, part)
    store.commit({name: {part: path}}, replace=True)
    return store.read(name)


def check_table(name: str, table: DataFrame, extra_rules=None) -> DataFrame:
    """Run a written table's declared checks; error-level failures raise ``BuildFailed``.

    ``extra_rules`` is a function of the table giving further rules (such as
    the mart's shares check). Returns the table.
    """
    rules = [r for r in checks.declared_rules(history_declared=True) if r.table == name]
    if extra_rules is not None:
        rules += list(extra_rules(table))
    if rules:
        check_rules({name: table}, rules)
    return table


def open_version_rule(table: DataFrame) -> Rule:
    """At most one open version per plate."""
    return custom(f"{HISTORY}.single_open_version", HISTORY, check_single_open_version(table))


def check_history(table: DataFrame) -> DataFrame:
    """The vehicle history after its checks: plate and version start present, and at most one open version per plate."""
    return check_table(HISTORY, table, lambda t: [open_version_rule(t)])


def check_rules(tables: dict[str, DataFrame], rules) -> None:
    """Raise ``BuildFailed`` if an error-level rule fails on its table."""
    failed = quality_report(tables, rules).where(F.col("status") == ERROR).select("rule", "failures").collect()
    if failed:
        raise BuildFailed("; ".join(f"{r['rule']} failed on {r['failures']} rows" for r in failed))


def publish_checked(store: TableStore, name: str, df: DataFrame, extra_rules=None) -> DataFrame:
    """Write a table, then run its declared checks on what was written; the table stays published either way."""
    return check_table(name, publish(store, name, df), extra_rules)


def fact_batch(vehicles: DataFrame, fuel: DataFrame, body: DataFrame) -> DataFrame:
    """Fact rows of one run's raw rows, with the run's UTC date as the reference date."""
    stg_v = staging.stg_vehicles(vehicles, latest=False)
    fuel_summary = models.int_fuel_by_vehicle(staging.stg_fuel(fuel, latest=False))
    body_row = models.primary_body(staging.stg_body(body, latest=False))
    enriched = models.int_vehicle_enriched(stg_v, fuel_summary, body_row, as_of=None)
    return models.fct_vehicle_registration(enriched, as_of=None)


def fact_batches(vehicles: DataFrame, fuel: DataFrame, body: DataFrame) -> DataFrame:
    """Fact rows of every run in one pass: the models keyed by (plate, run), each run's UTC date as reference.

    Fuel and body rows of a run carry that run's ``_extracted_at``, so they
    match its vehicles on (plate, run) exactly as a run taken alone would.
    """
    stg_v = staging.stg_vehicles(vehicles, latest=False)
    fuel_summary = models.int_fuel_by_vehicle(staging.stg_fuel(fuel, latest=False), by_run=True)
    body_row = models.primary_body(staging.stg_body(body, latest=False), by_run=True)
    enriched = models.int_vehicle_enriched(stg_v, fuel_summary, body_row, as_of=None, by_run=True)
    return models.fct_vehicle_registration(enriched, as_of=None)


def incremental_fact_step(store: TableStore, batch: DataFrame, key: str = "vehicle_sk", staged: bool = False) -> bool:
    """Merge a batch of fact rows into the stored fact; returns whether a new version was published.

    Only rows newer than the table's newest ``_extracted_at`` count; table
    rows with their key are replaced; new columns are added. Unless the batch
    is already ``staged`` (read from files), the newer rows are written once
    and read back, so their plan runs a single time; with none, nothing is
    published and a rerun changes nothing. Keys are checked unique in the
    newer rows before the merge: the stored table is unique and the merge
    removes every stored row with a batch key, so the new version is unique
    exactly when the batch is.
    """
    current = store.read(FACT)
    version = len(store.meta("fact_versions", [])) + 1
    newer = incremental_filter(batch, current)
    if not staged:
        newer = store.spark.read.parquet(store.write(f"{FACT}_batches", newer, f"v{version}"))
    if newer.isEmpty():
        return False
    if not check_unique(newer, key).isEmpty():
        raise BuildFailed(f"{FACT}.{key} repeats in the batch; the new version was not published")
    merged = newer if current is None else delete_insert(current, newer, [key])
    path = store.write(FACT, merged, f"v{version}")
    versions = store.meta("fact_versions", []) + [path]
    store.commit({FACT: {"current": path}}, replace=True, meta={"fact_versions": versions})
    return True


def incremental_fact(store: TableStore, vehicles: DataFrame, fuel: DataFrame, body: DataFrame) -> DataFrame:
    """Maintain the fact run by run in time order; returns the table after the newest run.

    The batches of all runs are computed in one pass and staged partitioned
    by run; each step then reads only its run's partition and publishes a
    new version of the fact.
    """
    batches = fact_batches(vehicles, fuel, body).withColumn("_run_us", F.unix_micros(RUN_COL))
    staged = store.write(f"{FACT}_run_batches", batches, "all", partition_by="_run_us")
    for micros in run_instants(vehicles):
        batch = store.spark.read.parquet(staged).where(F.col("_run_us") == F.lit(micros)).drop("_run_us")
        incremental_fact_step(store, batch, staged=True)
    return store.read(FACT)


def refresh_fact(store: TableStore, fact: DataFrame) -> DataFrame:
    """Replace the stored fact as a whole by one built in full; later incremental steps continue from it.

    Rows of vehicles that the new build lacks go. The table stays as it is if a key repeats in the new rows.
    """
    versions = store.meta("fact_versions", [])
    path = store.write(FACT, fact, f"v{len(versions) + 1}")
    rebuilt = store.spark.read.parquet(path)
    if not check_unique(rebuilt, "vehicle_sk").isEmpty():
        raise BuildFailed(f"{FACT}.vehicle_sk repeats in the rebuilt fact; it was not published")
    store.commit({FACT: {"current": path}}, replace=True, meta={"fact_versions": [*versions, path]})
    return rebuilt


REPORT_SCHEMA = "rule string, table_name string, severity string, failures bigint, status string"


def fleet_build(
    store: TableStore,
    raw_vehicles: DataFrame,
    raw_fuel: DataFrame,
    raw_body: DataFrame,
    as_of: dt.date = models.REFERENCE_DATE,
    fail_on_error: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Build every table from the newest run in dependency order, checking each one right after it.

    Staging is written once and read back by the models and checks after it,
    so its parsing runs a single time. The fact is a first build when the
    store has none, else an incremental step. With ``fail_on_error`` the first
    table with an error-level failure stops the build with ``BuildFailed``
    (the report so far is written); the two warning rules never stop it.
    Returns (rows per built table, quality report).
    """
    spark = store.spark
    declared = checks.declared_rules()
    report_rows: list = []

    def checked(name: str, table: DataFrame, extra=()) -> DataFrame:
        rules = [r for r in declared if r.table == name] + list(extra)
        rows = quality_report({name: table}, rules).collect() if rules else []
        report_rows.extend(rows)
        if fail_on_error and any(r["status"] == ERROR for r in rows):
            publish(store, "quality_report", spark.createDataFrame(report_rows, REPORT_SCHEMA))
            failed = [r["rule"] for r in report_rows if r["status"] == ERROR]
            raise BuildFailed("error-level checks failed: " + ", ".join(failed))
        return table

    checked("raw_vehicles", last_run(raw_vehicles))
    stg_v = checked("stg_vehicles", publish(store, "stg_vehicles", staging.stg_vehicles(raw_vehicles)))
    stg_f = checked("stg_fuel", publish(store, "stg_fuel", staging.stg_fuel(raw_fuel)))
    stg_b = checked("stg_body", publish(store, "stg_body", staging.stg_body(raw_body)))
    fuel_summary = checked("int_fuel_by_vehicle", publish(store, "int_fuel_by_vehicle", models.int_fuel_by_vehicle(stg_f)))
    enriched = checked(
        "int_vehicle_enriched",
        publish(store, "int_vehicle_enriched", models.int_vehicle_enriched(stg_v, fuel_summary, models.primary_body(stg_b), as_of)),
    )
    dim = checked("dim_brand", publish(store, "dim_brand", models.dim_brand(enriched)))
    incremental_fact_step(store, models.fct_vehicle_registration(enriched, as_of))
    fact = checked(FACT, store.read(FACT))
    mart_table = publish(store, "mart_fleet_electrification", models.mart_fleet_electrification(fact, as_of))
    mart = checked("mart_fleet_electrification", mart_table, [checks.shares_rule(mart_table)])
    report = publish(store, "quality_report", spark.createDataFrame(report_rows, REPORT_SCHEMA))
    built = [
        ("stg_vehicles", stg_v), ("stg_fuel", stg_f), ("stg_body", stg_b), ("int_fuel_by_vehicle", fuel_summary),
        ("int_vehicle_enriched", enriched), ("dim_brand", dim), (FACT, fact), ("mart_fleet_electrification", mart),
    ]
    counts = None
    for name, df in built:
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts, report


def daily_refresh(
    store: TableStore,
    raw_vehicles: DataFrame,
    raw_fuel: DataFrame,
    raw_body: DataFrame,
    now: dt.datetime,
    as_of: dt.date = models.REFERENCE_DATE,
) -> DataFrame:
    """One scheduled run: ingest the newest run, extend the history, build everything, check freshness.

    Earlier runs count as already landed. Returns one row per step and table
    with its row count and the worst status of the table's checks.
    """
    earlier_v, newest_v = landing.split_last_run(raw_vehicles)
    _, newest_f = landing.split_last_run(raw_fuel)
    _, newest_b = landing.split_last_run(raw_body)
    run_ts = instant(newest_v.select(F.unix_micros(F.max(RUN_COL))).first()[0])
    landed = landing.ingest_run(store, newest_v, newest_f, newest_b, run_ts, landed_vehicles=earlier_v)
    state = staging.vehicle_state(raw_vehicles)
    hist = extend_history(
        store, state.where(F.col(RUN_COL) == F.lit(run_ts)), run_ts, state.where(F.col(RUN_COL) < F.lit(run_ts))
    )
    counts, report = fleet_build(store, raw_vehicles, raw_fuel, raw_body, as_of, fail_on_error=False)
    fresh = checks.raw_freshness(raw_vehicles, raw_fuel, raw_body, now)
    history_rules = [r for r in checks.declared_rules(history_declared=True) if r.table == HISTORY] + [open_version_rule(hist)]
    found = report.select("table_name", "status").unionByName(quality_report({HISTORY: hist}, history_rules).select("table_name", "status"))
    # The checks name the landed tables by their role in the build.
    worst = worst_status(found.withColumn("table_name", F.regexp_replace("table_name", "^raw_", "")))

    def checked_step(step: str, rows: DataFrame) -> DataFrame:
        status = F.coalesce("status", F.lit("pass")).alias("status")
        return rows.join(worst, "table_name", "left").select(F.lit(step).alias("step"), "table_name", "rows", status)

    steps = [
        checked_step("ingest", landed.select("table_name", F.col("rows_landed").alias("rows"))),
        checked_step("history", hist.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(HISTORY).alias("table_name"), "rows")),
        checked_step("build", counts),
        report.groupBy("status").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("checks").alias("step"), F.lit("quality_report").alias("table_name"), "rows", "status"
        ),
        fresh.select(F.lit("freshness").alias("step"), "table_name", F.lit(None).cast("bigint").alias("rows"), "status"),
    ]
    out = steps[0]
    for s in steps[1:]:
        out = out.unionByName(s)
    return out

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetline import jobs
from fleetline.plans import build
from fleetline.session import work_folder
from fleetline.sources.store import TableStore


@pytest.fixture(scope="module")
def small(spark, data_root):
    return jobs.Register(spark, str(data_root / "sf0.001"))


def test_fleet_build_counts_and_checks(spark, small):
    store = TableStore(spark, work_folder(spark, "test-build"))
    counts, report = build.fleet_build(store, small.vehicles, small.fuel, small.body, fail_on_error=False)
    got = {r["table_name"]: r["rows"] for r in counts.collect()}
    assert got["int_vehicle_enriched"] == small.enriched().count()
    assert got["dim_brand"] == small.dim_brand().count()
    assert got["mart_fleet_electrification"] == small.mart().count()
    assert got[build.FACT] == small.fact().count()
    rules = {r["rule"]: r for r in report.collect()}
    assert rules["stg_vehicles.first_nl_registration_date.not_null"]["severity"] == "warn"
    assert rules["stg_fuel.fuel_type.accepted_values"]["severity"] == "warn"
    assert rules["mart_fleet_electrification.shares_sum_to_100"]["status"] == "pass"
    assert rules["fct_vehicle_registration.vehicle_sk.unique"]["status"] == "pass"
    assert {r["status"] for r in rules.values()} <= {"pass", "warn", "error"}
    assert len(rules) == 34


def test_error_checks_fail_the_build_when_asked(spark, small):
    store = TableStore(spark, work_folder(spark, "test-build-strict"))
    missing_plate = small.vehicles.withColumn("kenteken", F.when(F.col("row_id") == F.lit(1), F.lit(None)).otherwise(F.col("kenteken")))
    with pytest.raises(build.BuildFailed, match="raw_vehicles.kenteken.not_null"):
        build.fleet_build(store, missing_plate, small.fuel, small.body, fail_on_error=True)
    assert store.read("quality_report") is not None


def test_rebuild_keeps_the_fact_version(spark, small):
    store = TableStore(spark, work_folder(spark, "test-rebuild"))
    build.fleet_build(store, small.vehicles, small.fuel, small.body, fail_on_error=False)
    versions = store.meta("fact_versions")
    build.fleet_build(store, small.vehicles, small.fuel, small.body, fail_on_error=False)
    assert store.meta("fact_versions") == versions


def test_daily_refresh_runs_every_step(spark, small):
    store = TableStore(spark, work_folder(spark, "test-daily"))
    now = dt.datetime(2026, 8, 2, 12, 0, tzinfo=dt.timezone.utc)
    steps = {(r["step"], r["table_name"]): r for r in build.daily_refresh(store, small.vehicles, small.fuel, small.body, now).collect()}
    assert {s for s, _ in steps} == {"ingest", "history", "build", "checks", "freshness"}
    assert steps[("freshness", "vehicles")]["status"] == "warn"
    rank = ["pass", "warn", "error"].index
    worst = {}
    for r in store.read("quality_report").collect():
        worst[r["table_name"]] = max(worst.get(r["table_name"], "pass"), r["status"], key=rank)
    assert "error" in worst.values()
    assert {t: r["status"] for (s, t), r in steps.items() if s == "build"} == {t: worst[t] for s, t in steps if s == "build"}
    assert steps[("ingest", "vehicles")]["status"] == worst["raw_vehicles"]
    assert steps[("history", build.HISTORY)]["status"] == "pass"
    assert store.read(build.HISTORY).count() == small.history().count()

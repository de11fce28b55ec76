"""Guards on the physical plans of the lazy jobs: no cartesian products or
nested-loop joins, no Python evaluated per row, and de-duplication that
combines map-side before its shuffle."""

import pytest

from fleetline import jobs

# Jobs that write tables while they run are covered by their own tests.
WRITING = {
    "api_pages_land", "extract_run", "fct_vehicle_registration_incremental", "fleet_build", "quality_report",
    "daily_refresh", "stream_latest_vehicle_state", "paged_scan", "append_new_columns",
    "int_fuel_by_vehicle", "int_vehicle_enriched", "fct_vehicle_registration", "dim_brand",
    "mart_fleet_electrification", "snap_vehicle_state", "delete_insert", "land_raw_upsert", "parse_failure_audit",
    "history_late_run", "register_change_feed", "scheduled_refresh_series", "quarantine_split", "fact_full_refresh", "electrification_from_api",
}
# The lazy plans behind the jobs that write their table.
MODELS = ("fuel_summary", "enriched", "fact", "dim_brand", "mart", "history")
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")

LAZY = sorted(
    name for name, fn in vars(jobs).items()
    if callable(fn) and getattr(fn, "__module__", "") == jobs.__name__ and not name.startswith("_")
    and name not in WRITING | {"new_store", "Register"}
)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_plan_has_no_cartesian_product_or_python(spark, data_root, name):
    plan = physical_plan(getattr(jobs, name)(spark, str(data_root / "sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


@pytest.mark.parametrize("model", MODELS)
def test_model_plan_has_no_cartesian_product_or_python(spark, data_root, model):
    plan = physical_plan(getattr(jobs.Register(spark, str(data_root / "sf0.001")), model)())
    for op in FORBIDDEN:
        assert op not in plan, f"{model} plans {op}"


def test_deduplication_combines_before_the_shuffle(spark, data_root):
    plan = physical_plan(jobs.stg_fuel(spark, str(data_root / "sf0.001")))
    before_shuffle = plan.split("Exchange hashpartitioning")[1]
    assert "HashAggregate" in before_shuffle


@pytest.mark.parametrize(
    ("model", "tables"),
    [("mart", ("vehicles", "fuel")), ("dim_brand", ("vehicles", "fuel")), ("enriched", ("vehicles", "fuel", "body"))],
)
def test_models_read_each_table_once_and_only_those_they_use(spark, data_root, model, tables):
    plan = optimized_plan(getattr(jobs.Register(spark, str(data_root / "sf0.001")), model)())
    assert plan == dict.fromkeys(tables, 1)


@pytest.mark.parametrize(
    ("job", "tables"),
    [("brand_tier_year_mix", ("vehicles", "fuel")), ("monthly_registrations", ("vehicles", "fuel")), ("import_share_by_year", ("vehicles",)), ("apk_expired_by_brand", ("vehicles",))],
)
def test_reports_skip_tables_they_do_not_use(spark, data_root, job, tables):
    assert optimized_plan(getattr(jobs, job)(spark, str(data_root / "sf0.001"))) == dict.fromkeys(tables, 1)


def optimized_plan(df) -> dict[str, int]:
    """How often the plan reads each register table; the newest run's instant is looked up in a subquery, which doesn't count."""
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves, found = plan.collectLeaves(), {}
    for k in range(leaves.size()):
        fields = set(leaves.apply(k).output().mkString(" ").replace("#", " ").split())
        for table, field in (("vehicles", "voertuigsoort"), ("fuel", "brandstof_omschrijving"), ("body", "carrosserie_volgnummer")):
            if field in fields:
                found[table] = found.get(table, 0) + 1
    return found

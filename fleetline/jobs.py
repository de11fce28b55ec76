"""Runnable jobs: each takes a session and the folder holding the landed
tables (``register_vehicles.parquet`` and the others) and returns the job's
result as a lazy DataFrame.

The jobs fix the documented parameters (reference date 2026-07-31, scope
Personenauto from 2010); the library functions they call take them as
arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.operators import changes, incremental, validation
from fleetline.operators import quality as operators_quality
from fleetline.plans import analyses, build, checks, exits, history, history_store, ingest, landing, models, quarantine, refresh, scope_drift, staging
from fleetline.session import work_folder
from fleetline.sources import api
from fleetline.sources.store import TableStore
from fleetline.streaming import latest_state
from fleetline.sources import register as reg


class Register:
    """The raw tables of one data folder, read lazily."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return reg.read_table(self.spark, self.data_dir, name)

    @property
    def vehicles(self) -> DataFrame:
        return self.table(reg.VEHICLES)

    @property
    def fuel(self) -> DataFrame:
        return self.table(reg.FUEL)

    @property
    def body(self) -> DataFrame:
        return self.table(reg.BODY)

    @property
    def api_pages(self) -> DataFrame:
        return self.table(reg.API_PAGES)

    @property
    def published_shares(self) -> DataFrame:
        return self.table(reg.PUBLISHED_SHARES)

    def stg_vehicles(self) -> DataFrame:
        return staging.stg_vehicles(self.vehicles)

    def stg_fuel(self) -> DataFrame:
        return staging.stg_fuel(self.fuel)

    def stg_body(self) -> DataFrame:
        return staging.stg_body(self.body)

    def fuel_summary(self) -> DataFrame:
        return models.int_fuel_by_vehicle(self.stg_fuel())

    def primary_body(self) -> DataFrame:
        return models.primary_body(self.stg_body())

    def enriched(self, as_of=models.REFERENCE_DATE) -> DataFrame:
        return models.int_vehicle_enriched(self.stg_vehicles(), self.fuel_summary(), self.primary_body(), as_of)

    def fact(self, as_of=models.REFERENCE_DATE) -> DataFrame:
        return models.fct_vehicle_registration(self.enriched(as_of), as_of)

    def dim_brand(self) -> DataFrame:
        return models.dim_brand(self.enriched())

    def mart(self) -> DataFrame:
        return models.mart_fleet_electrification(self.fact())

    def vehicle_state(self) -> DataFrame:
        return staging.vehicle_state(self.vehicles)

    def state_runs(self) -> DataFrame:
        return staging.vehicle_state_runs(self.vehicles)

    def history_state(self) -> DataFrame:
        return staging.vehicle_state(self.vehicles, dedupe=False)

    def history(self) -> DataFrame:
        return history.snap_vehicle_state(self.history_state(), self.state_runs())


def stg_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, cleaned vehicles of the newest run, in scope."""
    return Register(spark, data_dir).stg_vehicles()


def stg_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, cleaned fuel rows of the newest run."""
    return Register(spark, data_dir).stg_fuel()


def stg_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, cleaned body rows of the newest run."""
    return Register(spark, data_dir).stg_body()


def vehicle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked vehicle state of every run, the history's input."""
    return staging.vehicle_state(Register(spark, data_dir).vehicles)


def primary_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """One primary body row per plate."""
    return Register(spark, data_dir).primary_body()


def int_fuel_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """One classified fuel summary per vehicle, written and checked."""
    table = Register(spark, data_dir).fuel_summary()
    return build.publish_checked(new_store(spark, "int_fuel_by_vehicle"), "int_fuel_by_vehicle", table)


def int_vehicle_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles joined to fuel summary and primary body, with years and flags; written and checked."""
    table = Register(spark, data_dir).enriched()
    return build.publish_checked(new_store(spark, "int_vehicle_enriched"), "int_vehicle_enriched", table)


def fct_vehicle_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """First build of the registration fact, written as the first version of the incremental table and checked."""
    store = new_store(spark, "fct_vehicle_registration")
    first = Register(spark, data_dir).fact()
    if not build.incremental_fact_step(store, first):
        return first
    return build.check_table(build.FACT, store.read(build.FACT))


def dim_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand dimension, written and checked."""
    return build.publish_checked(new_store(spark, "dim_brand"), "dim_brand", Register(spark, data_dir).dim_brand())


def mart_fleet_electrification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly powertrain mix of first NL registrations: the headline electrification view.

    Written and checked, including that each year's shares sum to 100.
    """
    def shares(table: DataFrame) -> list:
        return [checks.shares_rule(table)]

    store = new_store(spark, "mart_fleet_electrification")
    return build.publish_checked(store, "mart_fleet_electrification", Register(spark, data_dir).mart(), shares)


REFRESH_DATE = dt.date(2027, 1, 1)
FRESHNESS_NOW = dt.datetime(2026, 8, 2, 12, 0, tzinfo=dt.timezone.utc)
HISTORY_INSTANT = dt.datetime(2026, 7, 12, 0, 0, tzinfo=dt.timezone.utc)


def fanout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much a naive vehicle-to-fuel join inflates rows."""
    r = Register(spark, data_dir)
    return validation.fanout_profile(r.stg_vehicles(), r.stg_fuel(), "licence_plate")


def body_coverage_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles without any body row."""
    r = Register(spark, data_dir)
    return validation.coverage_gap(r.stg_vehicles(), r.stg_body(), "licence_plate")


def fuel_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per staged fuel type."""
    return analyses.fuel_type_distribution(Register(spark, data_dir).stg_fuel())


def powertrain_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles and share per powertrain class."""
    return analyses.powertrain_distribution(Register(spark, data_dir).enriched())


def registration_year_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles and share per first NL registration year."""
    return analyses.registration_year_distribution(Register(spark, data_dir).enriched())


def reconcile_powertrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived powertrain classes against raw hydrogen and electric fuel rows."""
    r = Register(spark, data_dir)
    return validation.reconcile_powertrain(r.enriched(), r.stg_fuel())


def hybrid_class_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived powertrain class against the source's hybrid class."""
    return analyses.hybrid_class_crosscheck(Register(spark, data_dir).enriched())


def scope_matched_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly BEV share with and without imports, against the published series."""
    r = Register(spark, data_dir)
    return analyses.scope_matched_share(r.fact(), r.published_shares)


def monthly_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """First NL registrations per month and powertrain class."""
    return analyses.monthly_registrations(Register(spark, data_dir).fact())


def brand_year_bev_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """BEV share per brand and registration year."""
    return analyses.brand_year_bev_share(Register(spark, data_dir).fact())


def brand_tier_year_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations per brand tier, year and powertrain."""
    return analyses.brand_tier_year_mix_from_enriched(Register(spark, data_dir).enriched())


def apk_expired_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expired periodic inspections per brand on the reference date."""
    return analyses.apk_expired_by_brand(Register(spark, data_dir).enriched())


def import_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of parallel imports per registration year."""
    return analyses.import_share_by_year(Register(spark, data_dir).fact())


def vehicle_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles and mean list price per age and powertrain class."""
    return analyses.vehicle_age_profile(Register(spark, data_dir).fact())


def brand_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands in published order."""
    return analyses.brand_ranking(Register(spark, data_dir).dim_brand())


def approx_brand_price_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median list price per brand."""
    return analyses.approx_brand_price_median(Register(spark, data_dir).enriched())


def approx_distinct_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct trade names per brand."""
    return analyses.approx_distinct_models(Register(spark, data_dir).enriched())


def check_plate_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw vehicle rows of the newest run without a plate."""
    return checks.check_plate_not_null(Register(spark, data_dir).vehicles)


def check_plate_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plates repeated in the newest raw vehicle run."""
    return checks.check_plate_unique(Register(spark, data_dir).vehicles)


def check_fuel_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated (plate, fuel sequence) pairs in staged fuel."""
    return checks.check_fuel_grain(Register(spark, data_dir).stg_fuel())


def check_fuel_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged fuel types outside the accepted list."""
    return checks.check_fuel_types(Register(spark, data_dir).stg_fuel())


def check_registration_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with a missing or implausible registration year."""
    return checks.check_registration_year_range(Register(spark, data_dir).fact())


def shares_sum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years of the mart whose shares miss 100 by more than the tolerance."""
    return checks.shares_sum_check(Register(spark, data_dir).mart())


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of the newest load of each raw table, graded."""
    r = Register(spark, data_dir)
    return checks.raw_freshness(r.vehicles, r.fuel, r.body, FRESHNESS_NOW)


def raw_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows per raw table and run."""
    r = Register(spark, data_dir)
    return checks.raw_duplicate_report(r.vehicles, r.fuel, r.body)


def parse_failure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw values lost in typing, per table and field, counted from the written quarantine table."""
    r = Register(spark, data_dir)
    store = new_store(spark, "parse_failure_audit")
    quarantine = build.publish_checked(store, "typing_quarantine", checks.typing_failures(r.vehicles, r.fuel, r.body))
    return checks.parse_failure_audit(quarantine)


def brand_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw brand spellings per cleaned brand."""
    return checks.brand_spelling_variants(Register(spark, data_dir).vehicles)


def scoped_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoped rows of every run."""
    return ingest.scoped_rows(Register(spark, data_dir).vehicles)


def high_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the registration-date watermark of the runs before it."""
    return ingest.watermark_per_run(Register(spark, data_dir).vehicles)


def delta_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the scoped rows a strict watermark passes."""
    return ingest.delta_rows(Register(spark, data_dir).vehicles)


def late_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """New plates a strict watermark would never fetch."""
    return ingest.late_row_audit(Register(spark, data_dir).vehicles)


def bounded_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """A page of 1000 scoped rows of the newest run after skipping 100, in row id order."""
    return ingest.first_rows_of_last_run(Register(spark, data_dir).vehicles, 1000, 100)


def satellite_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel rows of the newest run's scoped vehicles."""
    r = Register(spark, data_dir)
    return ingest.fuel_of_scoped_vehicles(r.vehicles, r.fuel)


def incremental_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle rows newer than a target holding the first four runs."""
    return ingest.rows_after_first_runs(Register(spark, data_dir).vehicles, 4)


def delete_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first run merged with the newest by plate, written as a new table version."""
    merged = ingest.merge_last_run_into_first(Register(spark, data_dir).vehicles)
    return build.publish_checked(new_store(spark, "delete_insert"), "merged_vehicles", merged)


def land_raw_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """All runs folded into one row per plate, written as a new table version with the plate checked unique."""
    def unique_plate(table: DataFrame) -> list:
        return [operators_quality.unique("landed_vehicles", reg.PLATE)]

    folded = ingest.land_raw_upsert(Register(spark, data_dir).vehicles)
    return build.publish_checked(new_store(spark, "land_raw_upsert"), "landed_vehicles", folded, unique_plate)


def run_over_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plates present, new and gone per run."""
    return ingest.run_over_run_changes(Register(spark, data_dir).vehicles)


def snap_vehicle_state(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Type 2 history of the tracked vehicle state after every run, kept as a table and checked.

    With a ``store`` that lasts between calls, only runs newer than the last one applied are added to its history.
    """
    store = store or new_store(spark, "snap_vehicle_state")
    return build.check_history(history_store.keep_history(store, Register(spark, data_dir).vehicles))


def history_late_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second-newest run taken into a history that was built without it: the versions this removes and adds.

    The corrected history is written as the table's next version and checked.
    """
    vehicles = Register(spark, data_dir).vehicles
    runs, store = reg.run_instants(vehicles), new_store(spark, "history_late_run")
    late = reg.instant(runs[-2] if len(runs) > 1 else 0)
    history_store.keep_history(store, vehicles.where(F.col(reg.RUN_COL) != F.lit(late)))
    changes = history_store.take_late_run(store, staging.vehicle_state(vehicles, dedupe=False), late)
    build.check_history(store.read(history_store.HISTORY))
    return changes


def scd2_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plates the newest run opens a history version for."""
    r = Register(spark, data_dir)
    return history.scd2_check(r.history_state(), r.state_runs())


def scd2_hard_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open versions the newest run closes as missing."""
    r = Register(spark, data_dir)
    return history.scd2_hard_deletes(r.history_state(), r.state_runs())


def history_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked state of every vehicle at 2026-07-12 00:00 UTC."""
    return history.history_as_of(Register(spark, data_dir).history(), HISTORY_INSTANT)


def history_continuity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlaps and gaps between versions of a plate."""
    return history.history_continuity_check(Register(spark, data_dir).history())


def check_single_open_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plates with more than one open version."""
    return history.check_single_open_version(Register(spark, data_dir).history())


def state_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, plates opened, changed, closed and reopened in the history."""
    r = Register(spark, data_dir)
    return history.state_change_counts(r.history_state(), r.state_runs())


def tracked_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version changes per tracked field."""
    return history.tracked_change_breakdown(Register(spark, data_dir).history())


API_LANDED_AT = dt.datetime(2026, 8, 4, 0, 0, tzinfo=dt.timezone.utc)
EXTRACT_AT = dt.datetime(2026, 8, 1, 0, 0, tzinfo=dt.timezone.utc)


def new_store(spark: SparkSession, name: str) -> TableStore:
    """A fresh versioned store for one job run, under the shared checkpoint folder."""
    return TableStore(spark, work_folder(spark, name))


def api_pages_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the saved API pages as raw tables; per dataset, records, fields and pages used."""
    pages = Register(spark, data_dir).api_pages
    landing.land_api_pages(new_store(spark, "api_pages_land"), pages, API_LANDED_AT)
    return api.landing_summary(pages)


def paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved vehicle pages read in offset order, up to 300000 records."""
    records = api.paged_scan(Register(spark, data_dir).api_pages, "vehicles", 300000)
    return records.select("position", F.col("record").getItem("kenteken").alias("kenteken"))


def schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of the saved vehicle, fuel and body records with a first example."""
    pages = Register(spark, data_dir).api_pages
    records = api.paged_records(api.served_pages(pages, ["vehicles", "fuel", "body"]))
    return api.schema_discovery(records)


def page_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the saved page requests went, per dataset."""
    return api.page_fetch_audit(Register(spark, data_dir).api_pages)


def append_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the newest vehicle run unioned with the saved vehicle records, and their fill."""
    r = Register(spark, data_dir)
    table = reg.last_run(r.vehicles)
    served = api.served_pages(r.api_pages, ["vehicles"])
    records = served.select(F.explode("_records").alias("record"))
    fields = sorted(row["field"] for row in records.select(F.explode(F.map_keys("record")).alias("field")).distinct().collect())
    batch = api.land_records(records, fields)
    return incremental.column_presence(table, batch)


def extract_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the newest run over the earlier ones as landed; rows landed per table."""
    r = Register(spark, data_dir)
    earlier, newest = landing.split_last_run(r.vehicles)
    return landing.ingest_run(
        new_store(spark, "extract_run"), newest, reg.last_run(r.fuel), reg.last_run(r.body), EXTRACT_AT,
        landed_vehicles=earlier,
    )


def fct_vehicle_registration_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registration fact maintained run by run; the table after the newest run."""
    r = Register(spark, data_dir)
    return build.incremental_fact(new_store(spark, "fct_incremental"), r.vehicles, r.fuel, r.body)


def fleet_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every table from the newest run and check it; rows per built table."""
    r = Register(spark, data_dir)
    counts, _ = build.fleet_build(new_store(spark, "fleet_build"), r.vehicles, r.fuel, r.body, fail_on_error=False)
    return counts


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared rule over the built tables: failures, severity and status.

    The tables are built and written first, so each rule reads a stored table
    instead of recomputing the models.
    """
    r = Register(spark, data_dir)
    _, report = build.fleet_build(new_store(spark, "quality_report"), r.vehicles, r.fuel, r.body, fail_on_error=False)
    return report


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled run over the newest extraction: ingest, history, build, freshness."""
    r = Register(spark, data_dir)
    return build.daily_refresh(new_store(spark, "daily_refresh"), r.vehicles, r.fuel, r.body, FRESHNESS_NOW)


def stream_latest_vehicle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vehicle runs read as a stream; per plate, the row of the latest run."""
    folder = work_folder(spark, "stream_latest_vehicle_state")
    store = TableStore(spark, f"{folder}/tables")
    source = f"{data_dir.rstrip('/')}/{reg.VEHICLES}.parquet"
    return latest_state.run_latest_state_stream(spark, source, store, f"{folder}/checkpoint")


def brand_rename_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand renames between runs that the vehicle history does not record."""
    r = Register(spark, data_dir)
    return history.brand_rename_audit(r.history_state(), r.state_runs())


def inspection_due_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspections falling due per month in the year after the reference date."""
    return analyses.inspection_due_by_month(Register(spark, data_dir).enriched())


def registration_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles per bucket of days from first admission to first NL registration."""
    return analyses.registration_lag_profile(Register(spark, data_dir).enriched())


def register_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each register run inserts, updates and deletes against the run before, written with the full new rows."""
    feed = changes.change_feed(Register(spark, data_dir).vehicles, "row_id")
    return build.publish(new_store(spark, "register_change_feed"), "register_changes", feed).drop("row")


def run_scope_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plates that a correction moves into or out of the extract's scope, per run."""
    r = Register(spark, data_dir)
    return scope_drift.run_scope_drift(r.vehicles, r.table(reg.CORRECTIONS))


def quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest run split into clean and quarantined rows, both written; quarantined rows per table, reason and plate.

    The clean vehicle and fuel rows pass their key checks, or the job fails.
    """
    r = Register(spark, data_dir)
    return quarantine.split_newest_run(new_store(spark, "quarantine_split"), r.vehicles, r.fuel, r.body)


def fact_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incrementally kept fact replaced by one rebuilt for 2027-01-01; what that changes per registration year."""
    r, store = Register(spark, data_dir), new_store(spark, "fact_full_refresh")
    before = build.incremental_fact(store, r.vehicles, r.fuel, r.body)
    return analyses.refresh_effect(before, build.refresh_fact(store, r.fact(REFRESH_DATE)))


def scheduled_refresh_series(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """One refresh per extraction run on one store; rows per table after each.

    With a ``store`` that lasts between calls, only runs it has not seen are refreshed.
    """
    r = Register(spark, data_dir)
    log = refresh.refresh_series(store or new_store(spark, "scheduled_refresh_series"), r.vehicles, r.fuel, r.body)
    return log.where(F.col("table_name").isin(*refresh.RAW, *refresh.BUILT)).select(reg.RUN_COL, "table_name", "rows")


def electrification_from_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly powertrain shares built from nothing but saved API responses, which are landed first."""
    store = new_store(spark, "electrification_from_api")
    landing.land_api_pages(store, Register(spark, data_dir).api_pages, API_LANDED_AT)
    landed = [landing.landed_pages_table(store, name) for name in landing.RAW_TABLES]
    build.fleet_build(store, *landed, as_of=API_LANDED_AT.date(), fail_on_error=False)
    mart = store.read("mart_fleet_electrification")
    return mart.select("registration_year", "powertrain_class", "vehicles", "year_total_vehicles", "share_of_year_pct", "share_change_pp")


def register_exit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles that left the register per registration year and powertrain class, and why."""
    r = Register(spark, data_dir)
    return exits.register_exit_rates(r.vehicles, r.fuel, r.table(reg.DEPARTURES))

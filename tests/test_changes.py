"""The register's change feed, scope drift, quarantine and full refresh on small made-up tables."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

import rows as R
from fleetline.operators.changes import change_feed, replayed
from fleetline.operators.quarantine import quarantine_split
from fleetline.plans import analyses, build, quarantine, scope_drift
from fleetline.session import work_folder
from fleetline.sources.store import TableStore

DAY = dt.timedelta(days=1)


def naive(ts):
    return ts.replace(tzinfo=None)


def car(row_id, run, plate="P", **fields):
    return {"kenteken": plate, "row_id": row_id, "_extracted_at": run, **fields}


def test_change_feed_by_hand(spark):
    rows = [
        car(1, R.RUN1), car(1, R.RUN1), car(1, R.RUN2), car(1, R.RUN3, merk="alfa", eerste_kleur="ROOD"),
        car(2, R.RUN1, "Q"), car(2, R.RUN3, "Q"),
        car(3, R.RUN2, None, merk=None), car(3, R.RUN3, None, merk=""),
        car(4, R.RUN1, "S", merk=None), car(4, R.RUN2, "S", merk=None),
    ]
    got = {(r["_extracted_at"], r.row_id, r.change, r.changed_columns) for r in change_feed(R.vehicles(spark, rows), "row_id").drop("row").collect()}
    run1, run2, run3 = map(naive, (R.RUN1, R.RUN2, R.RUN3))
    assert got == {
        (run1, 1, "insert", None), (run3, 1, "update", "eerste_kleur,merk"),
        (run1, 2, "insert", None), (run2, 2, "delete", None), (run3, 2, "insert", None),
        (run2, 3, "insert", None), (run3, 3, "update", "merk"),
        (run1, 4, "insert", None), (run3, 4, "delete", None),
    }


def test_replaying_the_feed_rebuilds_every_run(spark, data_root):
    from fleetline import jobs

    vehicles = jobs.Register(spark, str(data_root / "odd")).vehicles
    feed = change_feed(vehicles, "row_id").persist()
    for (run,) in vehicles.select("_extracted_at").distinct().collect():
        want = vehicles.where(F.col("_extracted_at") == F.lit(run)).drop("_extracted_at").distinct()
        got = replayed(feed, "row_id", run).select(*want.columns)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty() and not want.isEmpty()
    assert change_feed(vehicles.limit(0), "row_id").count() == 0


def test_scope_drift_by_hand(spark):
    before, between = R.RUN1 - DAY, R.RUN1 + DAY
    plates = ["A", "B", "C", "D", "E", "F", "G", "H", "I"]
    rows = [car(k, run, p) for k, p in enumerate(plates) for run in (R.RUN1, R.RUN2, R.RUN3) if (p, run) != ("F", R.RUN2)]
    rows += [car(50, R.RUN2, "A", voertuigsoort="Bedrijfsauto"), car(51, R.RUN1, None), car(51, R.RUN2, None)]
    kind = lambda n, plate, at, kind, date="20200101": (n, plate, kind, date, at)
    corrections = [
        kind(1, "B", R.RUN2, "Bedrijfsauto"),  # exactly at the run: holds in it
        kind(2, "C", between, "Bedrijfsauto"), kind(3, "C", between + DAY, "Personenauto"),  # taken back before the next run
        kind(5, "D", between, "Personenauto"), kind(4, "D", between, "Bedrijfsauto"),  # at one instant: the greater id holds
        kind(6, "E", before, "Personenauto", None), kind(7, "E", R.RUN2 + DAY, "Personenauto", "20100101"),
        kind(8, "F", between, "Bedrijfsauto"),  # not in run 2
        kind(9, "G", before, "Personenauto "), kind(10, "H", R.RUN3 + DAY, "Bedrijfsauto"), kind(11, None, between, "Bedrijfsauto"),
        kind(12, "I", between, "Personenauto", "20091231"), kind(13, "I", R.RUN3, "Personenauto", "20100101"),
    ]
    table = spark.createDataFrame(corrections, "correction_id long, kenteken string, voertuigsoort string, datum_eerste_toelating string, corrected_at timestamp")
    got = scope_drift.run_scope_drift(R.vehicles(spark, rows), table).collect()
    run2, run3 = naive(R.RUN2), naive(R.RUN3)
    assert sorted(map(tuple, got), key=str) == sorted([(run2, "B", "out"), (run3, "E", "in"), (run2, "I", "out"), (run3, "I", "in")], key=str)
    assert scope_drift.run_scope_drift(R.vehicles(spark, []), table).count() == 0
    assert scope_drift.run_scope_drift(R.vehicles(spark, rows), table.limit(0)).count() == 0


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_quarantine_split_by_hand(spark):
    rows = [("A", 1, "x"), ("A", 1, "x"), ("A", 1, "x"), ("B", 1, "x"), ("B", 1, "y"), ("B", 1, "y"), ("C", None, "x"), ("C", None, "y"), ("C", 2, "x"), (None, 1, "x"), (None, 1, "x"), ("D", 1, None), ("D", 1, "x")]
    table = spark.createDataFrame(rows, "kenteken string, n int, v string")
    split = lambda df: quarantine_split(df, "kenteken", {"plate": F.col("kenteken"), "n": F.col("n")}, F.col("v").isNotNull())
    got = {(r.kenteken, r.n, r.v, r.reason): r.copies for r in split(table).collect()}
    assert got == {
        ("A", 1, "x", None): 1, ("A", 1, "x", "repeat"): 2,
        ("B", 1, "x", "conflict"): 1, ("B", 1, "y", "conflict"): 1, ("B", 1, "y", "repeat"): 1,
        ("C", None, "x", "conflict"): 1, ("C", None, "y", "conflict"): 1, ("C", 2, "x", None): 1,
        (None, 1, "x", "no_plate"): 2, ("D", 1, None, None): 1, ("D", 1, "x", None): 1,
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clean_and_quarantined_rows_are_the_input(spark, data_root, folder):
    from fleetline import jobs

    r = jobs.Register(spark, str(data_root / folder))
    store = TableStore(spark, work_folder(spark, "test-quarantine"))
    counts = quarantine.split_newest_run(store, r.vehicles, r.fuel, r.body)
    total = 0
    for name, raw, split in (("vehicles", r.vehicles, quarantine.split_vehicles), ("fuel", r.fuel, quarantine.split_fuel), ("body", r.body, quarantine.split_body)):
        source = jobs.reg.last_run(raw)
        clean, gone = store.read(f"clean_{name}"), store.read(f"quarantined_{name}")
        back = multiset(clean.select(*source.columns))
        for row in gone.collect():
            back[tuple(row)[: len(source.columns)]] += row.copies
        assert back == multiset(source)
        assert split(clean).where("reason is not null").isEmpty()
        total += gone.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    assert counts.agg(F.sum("rows")).first()[0] == total > 0


def test_full_refresh_replaces_the_fact_and_later_runs_continue(spark):
    runs = (R.RUN1, R.RUN2)
    rows = [car(1, run, "A", vervaldatum_apk="20260901") for run in runs] + [car(2, R.RUN1, "GONE"), car(3, R.RUN1, "UNDATED"), car(3, R.RUN2, "UNDATED", datum_eerste_tenaamstelling_in_nederland=None)]
    vehicles, fuel, body = R.vehicles(spark, rows), R.fuel(spark, []), R.body(spark, [])
    store = TableStore(spark, work_folder(spark, "test-refresh"))
    before = build.incremental_fact(store, vehicles, fuel, body)
    rebuilt = lambda: build.models.fct_vehicle_registration(
        build.models.int_vehicle_enriched(build.staging.stg_vehicles(vehicles), build.models.int_fuel_by_vehicle(build.staging.stg_fuel(fuel)), build.models.primary_body(build.staging.stg_body(body)), dt.date(2027, 1, 1)),
        dt.date(2027, 1, 1),
    )
    after = build.refresh_fact(store, rebuilt())
    assert [tuple(r) for r in analyses.refresh_effect(before, after).collect()] == [(2020, 3, 1, 2, 0, 1, 7)]
    again = build.refresh_fact(store, rebuilt())
    assert [tuple(r) for r in analyses.refresh_effect(after, again).collect()] == [(2020, 1, 1, 0, 1, 1, 7)]
    later = R.vehicles(spark, [car(1, R.RUN3, "A"), car(4, R.RUN3, "NEW", datum_eerste_tenaamstelling_in_nederland="20260801")])
    assert build.incremental_fact_step(store, build.fact_batch(later, fuel, body))
    assert {(r.licence_plate, r.vehicle_age_years) for r in store.read(build.FACT).collect()} == {("A", 6), ("NEW", 0)}
    twice = rebuilt().unionByName(rebuilt())
    with pytest.raises(build.BuildFailed):
        build.refresh_fact(store, twice)
    assert store.read(build.FACT).count() == 2

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from py4j.protocol import Py4JJavaError

import rows as R
from fleetline.plans import history, staging

R4 = dt.datetime(2026, 8, 14, 2, 0, tzinfo=dt.timezone.utc)


def state(spark, raw_rows):
    return staging.vehicle_state(R.vehicles(spark, raw_rows))


def as_set(df):
    cols = list(history.HISTORY_COLUMNS)
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


SCENARIO = [
    # plate A: expiry changes in run 2 (tracked), brand changes in run 3 (untracked)
    {"kenteken": "A", "row_id": 1, "_extracted_at": R.RUN1, "vervaldatum_apk": "20290115"},
    {"kenteken": "A", "row_id": 1, "_extracted_at": R.RUN2, "vervaldatum_apk": "20300101"},
    {"kenteken": "A", "row_id": 1, "_extracted_at": R.RUN3, "vervaldatum_apk": "20300101", "merk": "RENAMED"},
    # plate B: present in run 1, missing in run 2, back in run 3
    {"kenteken": "B", "row_id": 2, "_extracted_at": R.RUN1},
    {"kenteken": "B", "row_id": 2, "_extracted_at": R.RUN3},
    # plate C: new in run 2; insurance goes from NULL to a value in run 3
    {"kenteken": "C", "row_id": 3, "_extracted_at": R.RUN2, "wam_verzekerd": None},
    {"kenteken": "C", "row_id": 3, "_extracted_at": R.RUN3, "wam_verzekerd": "Ja"},
    # exact repeat within a run counts once
    {"kenteken": "C", "row_id": 3, "_extracted_at": R.RUN3, "wam_verzekerd": "Ja"},
]


def test_history_versions(spark):
    h = {(r["licence_plate"], r["valid_from"]): r for r in history.snap_vehicle_state(state(spark, SCENARIO)).collect()}
    run1, run2, run3 = (t.replace(tzinfo=None) for t in (R.RUN1, R.RUN2, R.RUN3))
    a1, a2 = h[("A", run1)], h[("A", run2)]
    assert a1["valid_to"] == run2 and a2["valid_to"] is None
    assert a2["apk_expiry_date"] == dt.date(2030, 1, 1) and a2["brand"] == "ALFA"
    assert ("A", run3) not in h
    assert h[("B", run1)]["valid_to"] == run2 and h[("B", run3)]["valid_to"] is None
    assert h[("C", run2)]["valid_to"] == run3 and h[("C", run3)]["insured_indicator"] == "JA"
    assert len(h) == 6


def test_stepwise_history_equals_replay(spark):
    st = state(spark, SCENARIO)
    runs = [R.RUN1, R.RUN2, R.RUN3]
    built = history.snap_vehicle_state(st.where(F.col("_extracted_at") == F.lit(runs[0])))
    for i, run in enumerate(runs[1:], start=1):
        built = history.history_step(built, st.where(F.col("_extracted_at") == F.lit(run)), run)
        built = spark.createDataFrame(built.collect(), built.schema)
        replay = history.snap_vehicle_state(st.where(F.col("_extracted_at") <= F.lit(run)))
        assert as_set(built) == as_set(replay)
    again = history.history_step(built, st.where(F.col("_extracted_at") == F.lit(R.RUN3)), R.RUN3)
    assert as_set(again) == as_set(built)


def test_step_refuses_an_older_run(spark):
    st = state(spark, SCENARIO)
    built = history.snap_vehicle_state(st)
    with pytest.raises((Py4JJavaError, PySparkException)):
        history.history_step(built, st.where(F.col("_extracted_at") == F.lit(R.RUN1)), R.RUN1).collect()


def test_two_different_rows_for_one_plate_fail(spark):
    rows = [
        {"kenteken": "D", "row_id": 5, "_extracted_at": R.RUN1, "vervaldatum_apk": "20290101"},
        {"kenteken": "D", "row_id": 6, "_extracted_at": R.RUN1, "vervaldatum_apk": "20300101"},
    ]
    with pytest.raises((Py4JJavaError, PySparkException)):
        history.snap_vehicle_state(state(spark, rows)).collect()
    with pytest.raises((Py4JJavaError, PySparkException)):
        empty = history.snap_vehicle_state(state(spark, SCENARIO)).where(F.lit(False))
        history.history_step(empty, state(spark, rows), R4).collect()


def test_reports_read_from_the_history(spark):
    st = state(spark, SCENARIO)
    h = history.snap_vehicle_state(st)
    checks = {r["licence_plate"]: r["change"] for r in history.scd2_check(st).collect()}
    assert checks == {"B": "new", "C": "changed"}
    assert history.scd2_hard_deletes(st).count() == 0
    issues = [(r["licence_plate"], r["issue"]) for r in history.history_continuity_check(h).collect()]
    assert issues == [("B", "gap")]
    assert history.check_single_open_version(h).count() == 0
    counts = {r["_extracted_at"]: r for r in history.state_change_counts(st).collect()}
    run2, run3 = R.RUN2.replace(tzinfo=None), R.RUN3.replace(tzinfo=None)
    assert (counts[run2]["new_plates"], counts[run2]["changed_plates"], counts[run2]["closed_plates"]) == (1, 1, 1)
    assert (counts[run3]["returned_plates"], counts[run3]["changed_plates"]) == (1, 1)
    breakdown = {r["field"]: r["transitions"] for r in history.tracked_change_breakdown(h).collect()}
    assert breakdown == {"current_registration_date": 0, "apk_expiry_date": 1, "insured_indicator": 1, "export_indicator": 0}
    at = history.history_as_of(h, dt.datetime(2026, 7, 31, 2, 0, tzinfo=dt.timezone.utc))
    assert sorted(r["licence_plate"] for r in at.collect()) == ["A", "C"]


def test_broken_history_is_reported(spark):
    h = history.snap_vehicle_state(state(spark, SCENARIO))
    doubled = h.unionByName(h.where(F.col("valid_to").isNull()).withColumn("valid_from", F.col("valid_from") - F.expr("interval 1 day")))
    assert history.check_single_open_version(doubled).count() == 3
    assert "overlap" in {r["issue"] for r in history.history_continuity_check(doubled).collect()}


def test_newest_run_reports_equal_a_join_with_the_earlier_history(spark):
    from fleetline.operators.history import classify_snapshot

    st = state(spark, SCENARIO + [{"kenteken": "E", "row_id": 9, "_extracted_at": R.RUN2}])
    earlier = history.snap_vehicle_state(st.where(F.col("_extracted_at") < F.lit(R.RUN3)))
    latest = history.snapshots(st.where(F.col("_extracted_at") == F.lit(R.RUN3))).drop("_extracted_at")
    joined = classify_snapshot(earlier, latest, history.KEY, history.TRACKED)
    want_changes = {(r["licence_plate"], r["change"]) for r in joined.where(F.col("change").isin("new", "changed")).collect()}
    got_changes = {(r["licence_plate"], r["change"]) for r in history.scd2_check(st).collect()}
    assert got_changes == want_changes
    want_deletes = {(r["licence_plate"], r["h_valid_from"]) for r in joined.where(F.col("change") == "missing").collect()}
    got_deletes = {(r["licence_plate"], r["valid_from"]) for r in history.scd2_hard_deletes(st).collect()}
    assert got_deletes == want_deletes == {("E", R.RUN2.replace(tzinfo=None))}


def test_step_refuses_a_run_before_the_last_closing(spark):
    # Run 3 only closes B, so no version starts in it.
    rows = [{"kenteken": p, "row_id": k, "_extracted_at": run} for run, plates in ((R.RUN1, "AB"), (R.RUN3, "A")) for k, p in enumerate(plates)]
    built = history.snap_vehicle_state(state(spark, rows))
    with pytest.raises((Py4JJavaError, PySparkException)):
        history.history_step(built, state(spark, [{**rows[0], "_extracted_at": R.RUN2}]), R.RUN2).collect()

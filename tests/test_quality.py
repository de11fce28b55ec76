import datetime as dt

from pyspark.sql import functions as F

from fleetline.operators import quality as q

NOW = dt.datetime(2026, 8, 2, 12, 0, tzinfo=dt.timezone.utc)


def test_checks_find_seeded_faults(spark):
    df = spark.createDataFrame([("A", 1), ("A", 2), (None, 3), ("B", None)], "k string, n int")
    assert q.check_not_null(df, "k").count() == 1
    assert [r["k"] for r in q.check_unique(df, "k").collect()] == ["A"]
    assert q.check_unique_combination(df, ["k", "n"]).count() == 0
    assert q.check_accepted_values(df, "k", ["B"]).collect()[0]["rows"] == 2
    assert q.check_accepted_range(df, "n", 1, 2).count() == 1
    assert q.check_accepted_range(df, "n", 1, 3, null_fails=True).count() == 1


def test_shares_sum_tolerance(spark):
    df = spark.createDataFrame([(2020, 50.0), (2020, 49.95), (2021, 50.0), (2021, 49.8)], "y bigint, s double")
    bad = q.check_shares_sum(df, "y", "s").collect()
    assert [(r["y"], r["total_share_pct"]) for r in bad] == [(2021, 99.8)]


def test_freshness_grades(spark):
    def table(hours):
        ts = NOW - dt.timedelta(hours=hours)
        return spark.createDataFrame([(ts,)], "_extracted_at timestamp")

    empty = spark.createDataFrame([], "_extracted_at timestamp")
    got = {r["table_name"]: (r["status"], r["age_hours"]) for r in q.source_freshness(
        {"a": table(47), "b": table(49), "c": table(169), "d": empty}, NOW).collect()}
    assert got["a"] == ("pass", 47.0) and got["b"][0] == "warn" and got["c"][0] == "error"
    assert got["d"] == ("error", None)


def test_report_counts_and_grades(spark):
    df = spark.createDataFrame([("A", "x"), ("A", "y"), (None, "z")], "k string, v string")
    rules = [
        q.not_null("t", "k"), q.unique("t", "k"), q.accepted_values("t", "v", ["x"], q.WARN),
        q.accepted_range("t", "k", "A", "Z"), q.custom("t.none", "t", df.where(F.lit(False))),
    ]
    got = {r["rule"]: (r["failures"], r["status"]) for r in q.quality_report({"t": df}, rules).collect()}
    assert got["t.k.not_null"] == (1, "error")
    assert got["t.k.unique"] == (1, "error")
    assert got["t.v.accepted_values"] == (2, "warn")
    assert got["t.k.accepted_range"] == (0, "pass")
    assert got["t.none"] == (0, "pass")

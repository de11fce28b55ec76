import datetime as dt
import hashlib
import unicodedata

import pytest
from pyspark.sql import functions as F

from fleetline.functions import expressions as X
from fleetline.functions import rules as R


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def evaluate(spark, values, fn, type_="string"):
    rows = one_col(spark, values, type_).select(fn(F.col("v")).alias("out")).collect()
    return [r["out"] for r in rows]


def test_clean_text_trims_space_separators_but_not_tabs(spark):
    nbsp = " "
    got = evaluate(spark, ["  alfa ", f"{nbsp}beta{nbsp}", "\tgamma", "   ", "", None], lambda c: X.clean_text(c, "upper"))
    assert got == ["ALFA", "BETA", "\tGAMMA", None, None, None]


def test_every_space_separator_is_trimmed(spark):
    spaces = [chr(k) for k in range(0x10000) if unicodedata.category(chr(k)) == "Zs"]
    assert evaluate(spark, [f"{s}{s}a{s}b{s}" for s in spaces], X.clean_text) == [f"a{s}b" for s in spaces]
    assert evaluate(spark, [f"{s}12{s}" for s in spaces], X.lenient_int) == [12] * len(spaces)


@pytest.mark.parametrize("typed", [X.compact_date, X.lenient_int, lambda c: X.lenient_decimal(c, 12, 2)])
def test_typing_reads_a_text_once(spark, typed):
    """Wide tables are typed in one compiled method, which runs slowly if values stand in it several times."""
    assert str(typed("raw_text")).count("raw_text") == 1


def test_clean_text_lower_and_plain(spark):
    assert evaluate(spark, [" HATCHBACK "], lambda c: X.clean_text(c, "lower")) == ["hatchback"]
    assert evaluate(spark, [" Mixed Case "], X.clean_text) == ["Mixed Case"]


def test_sentence_case_raises_only_the_first_character(spark):
    got = evaluate(spark, ["LPG", " diesel", " ", "elektriciteit", "BENZINE", None], X.sentence_case)
    assert got == ["Lpg", "Diesel", None, "Elektriciteit", "Benzine", None]


def test_compact_date_needs_eight_digits_and_a_real_day(spark):
    got = evaluate(spark, ["", "20230230", " 20240229 ", "2023011", "20250115", None, "2025-01-15"], X.compact_date)
    assert got == [None, None, dt.date(2024, 2, 29), None, dt.date(2025, 1, 15), None, None]


def test_lenient_int_rounds_half_away_from_zero(spark):
    got = evaluate(spark, ["12.5", "-2.5", "1e2", " 7", "12\t", "x", "99999999999", "1375.5", None], X.lenient_int)
    assert got == [13, -3, 100, 7, None, None, None, 1376, None]


def test_lenient_decimal_rounds_and_overflows_to_null(spark):
    from decimal import Decimal

    got = evaluate(spark, ["12345.00", "n.v.t.", "1.005", "12345678901.5", "42262"], lambda c: X.lenient_decimal(c, 12, 2))
    assert got == [Decimal("12345.00"), None, Decimal("1.01"), None, Decimal("42262.00")]


def test_rounded_works_on_the_binary_double(spark):
    got = evaluate(spark, [1.005, 2.5, -2.5, 0.125, 17.325], lambda c: X.rounded(c, 2), "double")
    assert got == [1.0, 2.5, -2.5, 0.13, 17.33]
    assert evaluate(spark, [2.5, -2.5, 0.49999999999999994], lambda c: X.rounded(c, 0), "double") == [3.0, -3.0, 0.0]


def test_safe_pct_is_null_for_an_empty_whole(spark):
    df = spark.createDataFrame([(1, 3), (0, 0), (2, 8)], "a bigint, b bigint")
    got = [r[0] for r in df.select(X.safe_pct("a", "b")).collect()]
    assert got == [33.33, None, 25.0]


def test_age_counts_calendar_years_crossed(spark):
    df = spark.createDataFrame([(dt.date(2025, 12, 31),), (dt.date(2026, 1, 1),)], "d date")
    got = [r[0] for r in df.select(X.age_years("d", dt.date(2026, 1, 1))).collect()]
    assert got == [1, 0]


def test_month_start_and_year(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29),)], "d date")
    row = df.select(X.month_start("d").alias("m"), X.year_of("d").alias("y")).first()
    assert row["m"] == dt.date(2024, 2, 1) and row["y"] == 2024


def test_surrogate_key_is_md5_of_the_text(spark):
    got = evaluate(spark, ["TOYOTA", "ŠKODA"], X.surrogate_key)
    assert got == [hashlib.md5("TOYOTA".encode()).hexdigest(), hashlib.md5("ŠKODA".encode()).hexdigest()]
    df = spark.createDataFrame([(None, "a"), ("", "a")], "x string, y string")
    keys = [r[0] for r in df.select(X.surrogate_key("x", "y")).collect()]
    assert keys[0] != keys[1]


@pytest.mark.parametrize(
    "h,e,c,expected",
    [
        (True, True, False, "FCEV"),
        (False, True, False, "BEV"),
        (False, True, True, "Hybrid / PHEV"),
        (False, False, True, "ICE"),
        (None, None, None, "Unknown"),
        (False, False, False, "Unknown"),
    ],
)
def test_powertrain_class_first_match_wins(spark, h, e, c, expected):
    df = spark.createDataFrame([(h, e, c)], "h boolean, e boolean, c boolean")
    assert df.select(R.powertrain_class("h", "e", "c")).first()[0] == expected


def test_import_flag_after_sixty_days(spark):
    base = dt.date(2024, 1, 1)
    rows = [(base, base + dt.timedelta(days=60)), (base, base + dt.timedelta(days=61)), (None, base)]
    df = spark.createDataFrame(rows, "a date, r date")
    assert [r[0] for r in df.select(R.is_import("a", "r")).collect()] == [False, True, None]


def test_inspection_expired_strictly_before_reference(spark):
    ref = dt.date(2026, 7, 31)
    df = spark.createDataFrame([(ref,), (ref - dt.timedelta(days=1),), (None,)], "d date")
    assert [r[0] for r in df.select(R.apk_expired("d", ref)).collect()] == [False, True, None]


def test_exported_compares_the_cleaned_indicator(spark):
    got = evaluate(spark, [" Ja", "ja", "Nee", None], lambda c: R.is_exported(X.clean_text(c, "upper")))
    assert got == [True, True, False, None]


def test_brand_tiers(spark):
    got = evaluate(spark, [49, 50, 999, 1000, 9999, 10000], R.brand_tier, "bigint")
    assert got == ["marginal", "niche", "niche", "mainstream", "mainstream", "volume"]


def test_utc_date_ignores_the_session_time_zone(spark):
    instants = [(dt.datetime(2026, 7, 31, 2, 13, tzinfo=dt.timezone.utc),), (dt.datetime(2026, 7, 31, 23, 30, tzinfo=dt.timezone.utc),)]
    df = spark.createDataFrame(instants, "t timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("America/Los_Angeles", "Asia/Tokyo", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert [r[0] for r in df.select(X.utc_date("t")).collect()] == [dt.date(2026, 7, 31)] * 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_final_newline_is_text(spark):
    row = spark.createDataFrame([("AUDI \n", "12\n", "20230101\n")], "a string, b string, c string").select(
        X.clean_text("a").alias("a"), X.lenient_int("b").alias("b"), X.compact_date("c").alias("c")
    )
    assert tuple(row.first()) == ("AUDI \n", None, None)

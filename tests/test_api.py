import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from fleetline.session import work_folder
from fleetline.sources import api

T0 = dt.datetime(2026, 8, 4, 1, 0)


def pages_df(spark, responses):
    """Saved responses made up for the test: (dataset, offset, status, records or None)."""
    rows = []
    for i, (dataset, offset, status, records) in enumerate(responses):
        payload = json.dumps(records) if records is not None else (None if status == 503 else '{"error":true}')
        rows.append((i, dataset, offset, 2, T0 + dt.timedelta(seconds=i), status, payload))
    return spark.createDataFrame(rows, "page_id bigint, dataset string, request_offset bigint, request_limit int, fetched_at timestamp, http_status int, payload string")


def recs(*plates):
    return [{"kenteken": p} for p in plates]


def plates(df):
    return [r["kenteken"] for r in df.orderBy("position").select(F.col("record")["kenteken"].alias("kenteken")).collect()]


def test_retried_and_refetched_pages_count_once(spark):
    pages = pages_df(spark, [
        ("vehicles", 0, 200, recs("A", "B")),
        ("vehicles", 2, 429, None),
        ("vehicles", 2, 200, recs("C", "D")),
        ("vehicles", 2, 200, recs("X", "Y")),
        ("vehicles", 4, 503, None),
        ("vehicles", 4, 200, recs("E")),
    ])
    assert plates(api.paged_scan(pages, "vehicles", 100)) == ["A", "B", "C", "D", "E"]
    audit = api.page_fetch_audit(pages).first()
    assert (audit["responses"], audit["offsets"], audit["served_offsets"], audit["failed_responses"], audit["refetches"], audit["unserved_offsets"]) == (6, 3, 3, 2, 1, 0)
    summary = api.landing_summary(pages).first()
    assert (summary["records"], summary["fields"], summary["pages"]) == (5, 1, 3)


def test_scan_stops_at_short_page_gap_or_cap(spark):
    pages = pages_df(spark, [
        ("vehicles", 0, 200, recs("A", "B")),
        ("vehicles", 2, 200, recs("C")),
        ("vehicles", 4, 200, recs("Z", "Z")),
    ])
    assert plates(api.paged_scan(pages, "vehicles", 100)) == ["A", "B", "C"]
    assert plates(api.paged_scan(pages, "vehicles", 3)) == ["A", "B", "C"]
    assert plates(api.paged_scan(pages, "vehicles", 1)) == ["A"]
    gap = pages_df(spark, [("vehicles", 0, 200, recs("A", "B")), ("vehicles", 4, 200, recs("Z", "Z"))])
    assert plates(api.paged_scan(gap, "vehicles", 100)) == ["A", "B"]


def test_page_order_needs_no_window_over_a_dataset(spark):
    pages = pages_df(spark, [
        ("vehicles", 0, 200, recs("A", "B")),
        ("vehicles", 2, 200, recs("C", "D")),
        ("fuel", 2, 200, recs("Z", "Z")),
        ("body", 0, 200, []),
        ("body", 2, 200, recs("Z")),
    ])
    chain = api.page_chain(api.served_pages(pages))
    assert sorted((r["dataset"], r["_start"], r["_n"]) for r in chain.collect()) == [("body", 0, 0), ("vehicles", 0, 2), ("vehicles", 2, 2)]
    plan = chain._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("request_offset" in line.split("windowspecdefinition(")[1].split("fetched_at")[0] for line in windows)


def test_fields_that_differ_in_case_land_in_columns_of_their_own(spark):
    # Field names made up for the test.
    fields = ["Merk", "merk", "MERK", "merk_2", "Kleur"]
    names = api.column_names(fields)
    assert names["merk"] == "merk" and names["merk_2"] == "merk_2" and names["Kleur"] == "Kleur"
    assert len({n.lower() for n in names.values()}) == len(fields)
    pages = pages_df(spark, [("vehicles", 0, 200, [{"merk": "a", "Merk": "b"}, {"Merk": "c"}])])
    records = api.served_pages(pages).select(F.explode("_records").alias("record"))
    folder = work_folder(spark, "test-case")
    api.land_records(records, ["Merk", "merk"]).write.parquet(folder)
    got = spark.read.parquet(folder)
    assert got.columns == ["Merk_2", "merk"] and sorted(map(tuple, got.collect()), key=str) == [("b", "a"), ("c", None)]


def test_final_errors_and_exhausted_retries_fail(spark):
    not_found = pages_df(spark, [("vehicles", 0, 200, recs("A", "B")), ("vehicles", 2, 404, None)])
    with pytest.raises(api.PageFetchError):
        api.paged_scan(not_found, "vehicles", 100)
    busy = pages_df(spark, [("vehicles", 0, 200, recs("A", "B"))] + [("vehicles", 2, 500, None)] * 5)
    with pytest.raises(api.PageFetchError):
        api.paged_scan(busy, "vehicles", 100)
    four = pages_df(spark, [("vehicles", 0, 200, recs("A", "B"))] + [("vehicles", 2, 503, None)] * 4)
    assert plates(api.paged_scan(four, "vehicles", 100)) == ["A", "B"]


def test_schema_discovery_examples(spark):
    long_text = "É" * 50
    pages = pages_df(spark, [
        ("fuel", 0, 200, [{"kenteken": "A"}, {"kenteken": "B", "Merk": long_text}]),
        ("fuel", 2, 200, [{"kenteken": "C", "merk": "x"}]),
    ])
    records = api.paged_records(api.served_pages(pages))
    got = {r["field"]: r for r in api.schema_discovery(records).collect()}
    assert got["kenteken"]["example"] == "A" and got["kenteken"]["records_with_field"] == 3
    assert got["Merk"]["example"] == "É" * 44
    assert got["merk"]["record_count"] == 3 and got["merk"]["field_count"] == 3

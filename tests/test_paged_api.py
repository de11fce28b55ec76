import json
from pathlib import Path

import pytest

from fleetline.session import work_folder
from fleetline.sources import api, paged_api


@pytest.fixture(scope="module", autouse=True)
def transport_on_workers(spark):
    spark.sparkContext.addPyFile(str(Path(__file__).with_name("saved_answers.py")))


def save_pages(folder, answers_by_offset):
    """Saved API answers made up for the test."""
    import os

    os.makedirs(folder, exist_ok=True)
    for offset, answers in answers_by_offset.items():
        with open(f"{folder}/{offset}.json", "w") as fh:
            json.dump(answers, fh)


def page(*plates):
    return {"status": 200, "body": json.dumps([{"kenteken": p, "merk": "ALFA"} for p in plates])}


def read(spark, folder, max_rows):
    paged_api.register(spark)
    return (
        spark.read.format("paged_json_api")
        .option("url", folder).option("dataset", "vehicles").option("page_size", "2").option("max_rows", str(max_rows))
        .option("transport", "saved_answers:replay").option("wait_cap_seconds", "0")
        .load()
    )


def test_pages_are_fetched_on_executors_and_retried(spark):
    folder = work_folder(spark, "test-paged").removeprefix("file:")
    save_pages(folder, {
        0: [page("A", "B")],
        2: [{"status": 429, "body": '{"error":true}'}, {"status": 503, "body": None}, page("C", "D")],
        4: [page("E")],
        6: [page()],
    })
    fetched = read(spark, folder, 8)
    assert fetched.count() == 6
    records = api.paged_records(api.served_pages(fetched), 8)
    assert [r["record"]["kenteken"] for r in records.orderBy("position").collect()] == ["A", "B", "C", "D", "E"]


def test_final_error_fails_at_once(spark):
    folder = work_folder(spark, "test-paged-404").removeprefix("file:")
    save_pages(folder, {0: [page("A", "B")]})
    with pytest.raises(Exception, match="HTTP 404"):
        read(spark, folder, 4).collect()


def test_retries_stop_after_five_attempts(spark):
    calls = []

    def transport(url, params):
        calls.append(params["$offset"])
        return 500, None

    with pytest.raises(paged_api.PageFetchFailed):
        paged_api.fetch_page(transport, "u", {"$offset": 0}, sleep=lambda s: None)
    assert len(calls) == 5
    waits = []
    answers = iter([(429, None), (503, None), (200, "[]")])
    paged_api.fetch_page(lambda u, p: next(answers), "u", {"$offset": 0}, sleep=waits.append)
    assert waits == [2.0, 4.0]


def test_every_page_is_read_without_a_limit(spark):
    folder = work_folder(spark, "test-paged-all").removeprefix("file:")
    save_pages(folder, {2 * k: [page(f"A{k}", f"B{k}")] for k in range(6)} | {12: [page("Z")], 14: [page()]})
    paged_api.register(spark)
    options = {"url": folder, "dataset": "vehicles", "page_size": "2", "readers": "2", "wait_cap_seconds": "0", "transport": "saved_answers:replay"}
    fetched = spark.read.format("paged_json_api").options(**options).load()
    assert api.paged_records(api.served_pages(fetched)).count() == 13

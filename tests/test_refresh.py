"""The scheduled refresh, the build from saved responses, and exit rates, on made-up rows."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

import rows as R
from fleetline import jobs
from fleetline.plans import exits
from fleetline.session import work_folder

RUNS = [R.RUN1, R.RUN2, R.RUN3]


def sample(seed=4, plates=40):
    """Three runs in which vehicles come, go and get newer registrations; some rows repeat, lack a plate or a date, or are out of scope."""
    rng, vehicles, fuel, body = random.Random(seed), [], [], []
    for n, run in enumerate(RUNS):
        for k in range(plates):
            if rng.random() < 0.8:
                plate, day = None if k == 0 else f"P{k}", rng.choice(["20260101", f"2026070{rng.randint(1, 3 * n + 1)}", None])
                row = {"kenteken": plate, "row_id": k, "_extracted_at": run, "datum_tenaamstelling": day, "merk": f"B{k % 7}"}
                row |= {"voertuigsoort": "Bedrijfsauto"} if k % 9 == 5 else {}
                vehicles += [row] * rng.choice([1, 1, 2])
                fuel += [{"kenteken": plate, "brandstof_volgnummer": "1", "brandstof_omschrijving": "Benzine", "_extracted_at": run}] * rng.randint(0, 2)
                body += [{"kenteken": plate, "carrosserie_volgnummer": "1", "_extracted_at": run}] * rng.randint(0, 2)
    return vehicles, fuel, body


def plain_series(vehicles, fuel, body):
    """Rows of the landed tables, the brands and the fact after each run, step by step."""
    landed, fact, highest, out = {"vehicles": [], "fuel": [], "body": []}, set(), None, {}
    for run in RUNS:
        scoped = [v for v in vehicles if v["_extracted_at"] == run and v.get("voertuigsoort", "Personenauto") == "Personenauto"]
        kept = [v for v in scoped if highest is None or (v["datum_tenaamstelling"] or "") > highest]
        if kept:
            plates = {v["kenteken"] for v in kept} - {None}
            new = {"vehicles": kept} | {n: [r for r in t if r["_extracted_at"] == run and r["kenteken"] in plates] for n, t in (("fuel", fuel), ("body", body))}
            landed = {n: [r for r in t if r["kenteken"] not in plates] + new[n] for n, t in landed.items()}
            highest = max([highest or "", *(v["datum_tenaamstelling"] or "" for v in kept)])
            fact |= plates
        brands = {v["merk"] for v in landed["vehicles"] if v["kenteken"]}
        rows = {n: len(t) for n, t in landed.items()} | {"dim_brand": len(brands), "fct_vehicle_registration": len(fact)}
        out |= {(run.replace(tzinfo=None), n): c for n, c in rows.items()}
    return out


def saved_pages(spark, folder, extra=()):
    """Two pages of vehicles and one of fuel, as an API would have answered; nothing was saved for body."""
    car = {k: v for k, v in R.CAR.items() if k != "catalogusprijs"}
    first = [{**car, "kenteken": p, "datum_eerste_tenaamstelling_in_nederland": d} for p, d in (("A", "20240101"), ("B", "20240505"))]
    fuel = [{"kenteken": "A", "brandstof_volgnummer": "1", "brandstof_omschrijving": "Elektriciteit"}, {"kenteken": "B", "brandstof_volgnummer": "1", "brandstof_omschrijving": "Benzine"}]
    second = [{**car, "kenteken": "C", "datum_eerste_tenaamstelling_in_nederland": "20250101"}]
    at = dt.datetime(2026, 8, 4, tzinfo=dt.timezone.utc)
    rows = [(1, "vehicles", 0, 2, at, 200, json.dumps(first)), (2, "vehicles", 2, 2, at, 200, json.dumps(second)), (3, "fuel", 0, 2, at, 200, json.dumps(fuel)), *extra]
    table = spark.createDataFrame(rows, "page_id long, dataset string, request_offset long, request_limit int, fetched_at timestamp, http_status int, payload string")
    table.orderBy(F.desc("page_id")).write.parquet(f"{folder}/api_pages.parquet")
    return folder


def test_shares_from_saved_responses(spark):
    want = {(2024, "BEV", 1, 2, 50.0, None), (2024, "ICE", 1, 2, 50.0, None), (2025, "Unknown", 1, 1, 100.0, None)}
    assert {tuple(r) for r in jobs.electrification_from_api(spark, saved_pages(spark, work_folder(spark, "test-pages"))).collect()} == want
    later = dt.datetime(2026, 8, 5, tzinfo=dt.timezone.utc)
    again = [(9, "vehicles", 0, 2, later, 200, "[]"), (8, "vehicles", 2, 2, later - dt.timedelta(days=3), 503, None), (7, "fuel", 0, 2, later, 429, '{"error": "slow down"}')]
    assert {tuple(r) for r in jobs.electrification_from_api(spark, saved_pages(spark, work_folder(spark, "test-pages"), again)).collect()} == want


def test_exit_rates_by_hand(spark):
    car = lambda k, run, **f: {"kenteken": f"P{k}", "row_id": k, "_extracted_at": run, **f}
    undated = {"datum_eerste_tenaamstelling_in_nederland": "20269999"}
    rows = [car(1, R.RUN1), car(1, R.RUN3), car(2, R.RUN1), car(3, R.RUN1), car(3, R.RUN2, kenteken="NEW3"), car(4, R.RUN1), car(5, R.RUN2), car(6, R.RUN1, **undated)]
    rows += [car(7, R.RUN1), car(7, R.RUN3, voertuigsoort="Bedrijfsauto"), car(8, R.RUN2, voertuigsoort="Bedrijfsauto"), car(9, R.RUN1, kenteken=None)]
    fuel = [{"kenteken": p, "brandstof_volgnummer": "1", "brandstof_omschrijving": f, "_extracted_at": run} for p, f, run in (("P1", "Benzine", R.RUN1), ("P1", "Elektriciteit", R.RUN3), ("P2", "Elektriciteit", R.RUN1), ("NEW3", "Elektriciteit", R.RUN2), ("P3", "Diesel", R.RUN1), ("P4", "Benzine", R.RUN1), ("P5", "Benzine", R.RUN1))]
    day = dt.timedelta(days=1)
    notices = [(1, "P1", "Export", R.RUN1), (2, "P2", " export", R.RUN1 + day), (3, "NEW3", "Export", R.RUN2 + day), (4, "NEW3", "SLOOP ", R.RUN2 + day), (5, "P4", "Sloop", R.RUN1), (6, "P4", None, R.RUN1 + day), (7, None, "Sloop", R.RUN1)]
    table = spark.createDataFrame(notices, "departure_id long, kenteken string, reden_uitschrijving string, reported_at timestamp")
    got = {tuple(r) for r in exits.register_exit_rates(R.vehicles(spark, rows), R.fuel(spark, fuel), table).collect()}
    # P1 came back, P7 is still there as another kind; P5's fuel row is of another run.
    assert got == {(2020, "BEV", 3, 2, 1, 1, 66.67), (2020, "ICE", 1, 1, 0, 0, 100.0), (2020, "Unknown", 2, 1, 0, 0, 50.0), (None, "Unknown", 1, 1, 0, 0, 100.0)}

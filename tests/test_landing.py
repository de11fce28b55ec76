import datetime as dt

from pyspark.sql import functions as F

import rows as R
from fleetline.session import work_folder
from fleetline.sources.store import TableStore

AT = dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc)


def counts(df):
    return {r["table_name"]: r["rows_landed"] for r in df.collect()}


def sample(spark):
    landed = R.vehicles(spark, [{"kenteken": "OLD", "datum_tenaamstelling": "20260101", "_extracted_at": R.RUN1}])
    source = R.vehicles(spark, [
        {"kenteken": "NEW", "datum_tenaamstelling": "20260201"},
        {"kenteken": "SAME", "datum_tenaamstelling": "20260101"},
        {"kenteken": "TRUCK", "voertuigsoort": "Bedrijfsauto", "datum_tenaamstelling": "20260301"},
        {"kenteken": None, "datum_tenaamstelling": "20260301"},
    ])
    fuel = R.fuel(spark, [
        {"kenteken": "NEW", "brandstof_volgnummer": "1", "brandstof_omschrijving": "Benzine"},
        {"kenteken": "NEW", "brandstof_volgnummer": "1", "brandstof_omschrijving": "Benzine"},
        {"kenteken": "SAME", "brandstof_volgnummer": "1", "brandstof_omschrijving": "Diesel"},
        {"kenteken": None, "brandstof_volgnummer": "1", "brandstof_omschrijving": "Diesel"},
    ])
    body = R.body(spark, [{"kenteken": "NEW", "carrosserie_volgnummer": "1"}])
    return landed, source, fuel, body


def api_records(pages, dataset):
    import json

    rows = pages.where((F.col("dataset") == dataset) & (F.col("http_status") == 200)).collect()
    first = {}
    for r in sorted(rows, key=lambda r: (r["fetched_at"], r["page_id"])):
        first.setdefault(r["request_offset"], r)
    return sum(len(json.loads(r["payload"])) for r in first.values())


def test_materialize_as_view_or_table(spark):
    from fleetline.sources.store import materialize

    df = spark.range(3)
    assert materialize(None, df, "three_ids", "view").count() == 3
    store = TableStore(spark, work_folder(spark, "test-materialize"))
    assert materialize(store, df, "three_ids", "table").count() == 3

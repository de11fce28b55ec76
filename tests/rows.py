"""Small raw tables built inside tests; every value is made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

VEHICLE_FIELDS = (
    "kenteken", "voertuigsoort", "merk", "handelsbenaming", "inrichting", "eerste_kleur", "tweede_kleur",
    "datum_eerste_toelating", "datum_eerste_tenaamstelling_in_nederland", "datum_tenaamstelling", "vervaldatum_apk",
    "catalogusprijs", "massa_ledig_voertuig", "massa_rijklaar", "aantal_zitplaatsen", "aantal_deuren", "aantal_wielen",
    "aantal_cilinders", "cilinderinhoud", "europese_voertuigcategorie", "zuinigheidsclassificatie", "lengte", "breedte",
    "wielbasis", "bruto_bpm", "export_indicator", "wam_verzekerd", "taxi_indicator",
    "openstaande_terugroepactie_indicator",
)
FUEL_FIELDS = (
    "kenteken", "brandstof_volgnummer", "brandstof_omschrijving", "co2_uitstoot_gecombineerd", "co2_uitstoot_gewogen",
    "nettomaximumvermogen", "actieradius", "actieradius_extern_oplaadbaar", "opgegeven_maximum_snelheid",
    "emissiecode_omschrijving", "uitlaatemissieniveau", "klasse_hybride_elektrisch_voertuig", "co2_emissieklasse",
)
BODY_FIELDS = ("kenteken", "carrosserie_volgnummer", "type_carrosserie_europese_omschrijving", "carrosserietype")

RUN1 = dt.datetime(2026, 7, 24, 2, 0, tzinfo=dt.timezone.utc)
RUN2 = dt.datetime(2026, 7, 31, 2, 0, tzinfo=dt.timezone.utc)
RUN3 = dt.datetime(2026, 8, 7, 2, 0, tzinfo=dt.timezone.utc)

CAR = {
    "voertuigsoort": "Personenauto", "merk": "ALFA", "handelsbenaming": "ALFA ONE",
    "datum_eerste_toelating": "20200101", "datum_eerste_tenaamstelling_in_nederland": "20200101",
    "datum_tenaamstelling": "20200101", "vervaldatum_apk": "20280101", "catalogusprijs": "30000",
    "export_indicator": "Nee", "wam_verzekerd": "Ja",
}


def _table(spark: SparkSession, fields, rows, with_row_id: bool) -> DataFrame:
    cols = [StructField(f, StringType()) for f in fields]
    if with_row_id:
        cols.append(StructField("row_id", LongType()))
    cols.append(StructField("_extracted_at", TimestampType()))
    schema = StructType(cols)
    data = []
    for r in rows:
        values = [r.get(f) for f in fields]
        if with_row_id:
            values.append(r.get("row_id"))
        values.append(r.get("_extracted_at", RUN2))
        data.append(tuple(values))
    return spark.createDataFrame(data, schema)


def vehicles(spark: SparkSession, rows) -> DataFrame:
    """Raw vehicle rows; each dict is laid over a scoped passenger car."""
    full = []
    for i, r in enumerate(rows):
        row = {**CAR, "row_id": i + 1, **r}
        full.append(row)
    return _table(spark, VEHICLE_FIELDS, full, True)


def fuel(spark: SparkSession, rows) -> DataFrame:
    return _table(spark, FUEL_FIELDS, rows, False)


def body(spark: SparkSession, rows) -> DataFrame:
    return _table(spark, BODY_FIELDS, rows, False)

"""Staging: typed, renamed and cleaned views of the raw register.

Each function takes raw DataFrames and returns a lazy DataFrame; nothing is
materialised here, so Catalyst folds staging into the models that read it.
Every staging input is one run, NULL plates dropped and exact repeats counted
once. Repeats are removed by a hash aggregation over the raw fields a model
reads, combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline.functions.expressions import clean_text, compact_date, lenient_decimal, lenient_int, sentence_case
from fleetline.operators.relational import dedupe_rows, drop_null_keys
from fleetline.sources.register import PLATE, RUN_COL, last_run, scoped_scan

# Raw fields each staging model reads; a landing adds any of them that no
# record carries as a NULL string column, so staging never breaks on a
# sparse batch.
RAW_VEHICLE_FIELDS = (
    "kenteken", "voertuigsoort", "merk", "handelsbenaming", "inrichting", "eerste_kleur",
    "datum_eerste_toelating", "datum_eerste_tenaamstelling_in_nederland", "datum_tenaamstelling",
    "vervaldatum_apk", "catalogusprijs", "massa_ledig_voertuig", "aantal_zitplaatsen", "aantal_cilinders",
    "cilinderinhoud", "export_indicator", "wam_verzekerd",
)
RAW_FUEL_FIELDS = (
    "kenteken", "brandstof_volgnummer", "brandstof_omschrijving", "co2_uitstoot_gecombineerd",
    "co2_uitstoot_gewogen", "nettomaximumvermogen", "actieradius", "actieradius_extern_oplaadbaar",
    "opgegeven_maximum_snelheid", "emissiecode_omschrijving", "uitlaatemissieniveau",
    "klasse_hybride_elektrisch_voertuig",
)
RAW_BODY_FIELDS = ("kenteken", "carrosserie_volgnummer", "type_carrosserie_europese_omschrijving", "carrosserietype")

# Columns of the staged tables, in published order.
STG_VEHICLES_COLUMNS = (
    "licence_plate", "vehicle_type", "brand", "trade_name", "body_configuration", "primary_colour",
    "first_admission_date", "first_nl_registration_date", "current_registration_date", "apk_expiry_date",
    "catalogue_price_eur", "kerb_weight_kg", "seat_count", "cylinder_count", "engine_displacement_cc",
    "export_indicator", "insured_indicator", "_extracted_at",
)


def vehicle_columns() -> list:
    """Typed and cleaned vehicle columns, as expressions over raw fields."""
    return [
        F.col(PLATE).alias("licence_plate"),
        clean_text("voertuigsoort").alias("vehicle_type"),
        clean_text("merk", "upper").alias("brand"),
        clean_text("handelsbenaming").alias("trade_name"),
        clean_text("inrichting", "lower").alias("body_configuration"),
        clean_text("eerste_kleur", "upper").alias("primary_colour"),
        compact_date("datum_eerste_toelating").alias("first_admission_date"),
        compact_date("datum_eerste_tenaamstelling_in_nederland").alias("first_nl_registration_date"),
        compact_date("datum_tenaamstelling").alias("current_registration_date"),
        compact_date("vervaldatum_apk").alias("apk_expiry_date"),
        lenient_decimal("catalogusprijs", 12, 2).alias("catalogue_price_eur"),
        lenient_int("massa_ledig_voertuig").alias("kerb_weight_kg"),
        lenient_int("aantal_zitplaatsen").alias("seat_count"),
        lenient_int("aantal_cilinders").alias("cylinder_count"),
        lenient_int("cilinderinhoud").alias("engine_displacement_cc"),
        clean_text("export_indicator", "upper").alias("export_indicator"),
        clean_text("wam_verzekerd", "upper").alias("insured_indicator"),
        F.col(RUN_COL),
    ]


def fuel_columns() -> list:
    return [
        F.col(PLATE).alias("licence_plate"),
        lenient_int("brandstof_volgnummer").alias("fuel_sequence"),
        sentence_case("brandstof_omschrijving").alias("fuel_type"),
        lenient_int("co2_uitstoot_gecombineerd").alias("co2_combined_gkm"),
        lenient_int("co2_uitstoot_gewogen").alias("co2_weighted_gkm"),
        lenient_decimal("nettomaximumvermogen", 10, 2).alias("net_max_power_kw"),
        lenient_int("actieradius").alias("range_km"),
        lenient_int("actieradius_extern_oplaadbaar").alias("electric_range_km"),
        lenient_decimal("opgegeven_maximum_snelheid", 10, 2).alias("declared_max_speed_kmh"),
        clean_text("emissiecode_omschrijving").alias("emission_code"),
        clean_text("uitlaatemissieniveau").alias("euro_emission_standard"),
        clean_text("klasse_hybride_elektrisch_voertuig").alias("hybrid_class"),
        F.col(RUN_COL),
    ]


def body_columns() -> list:
    return [
        F.col(PLATE).alias("licence_plate"),
        lenient_int("carrosserie_volgnummer").alias("body_sequence"),
        clean_text("type_carrosserie_europese_omschrijving").alias("body_type"),
        clean_text("carrosserietype").alias("body_type_code"),
        F.col(RUN_COL),
    ]


def vehicle_rows(raw_vehicles: DataFrame, scoped: bool = True, latest: bool = True) -> DataFrame:
    """The raw vehicle rows staging reads: newest run, scope, plate present, repeats once.

    Rows equal in (``row_id``, ``_extracted_at``) are copies, so distinct rows
    of the fields staging reads plus those two are the distinct raw rows. A table
    landed without row ids is compared in all its columns.
    """
    df = last_run(raw_vehicles) if latest else raw_vehicles
    if scoped:
        df = scoped_scan(df)
    df = drop_null_keys(df, [PLATE])
    return dedupe_rows(df.select(*RAW_VEHICLE_FIELDS, "row_id", RUN_COL) if "row_id" in df.columns else df)


def fuel_rows(raw_fuel: DataFrame, latest: bool = True) -> DataFrame:
    """Raw fuel rows of the newest run with a plate and a fuel name, repeats once."""
    df = last_run(raw_fuel) if latest else raw_fuel
    return dedupe_rows(drop_null_keys(df, [PLATE, "brandstof_omschrijving"]))


def body_rows(raw_body: DataFrame, latest: bool = True) -> DataFrame:
    """Raw body rows of the newest run with a plate, repeats once."""
    df = last_run(raw_body) if latest else raw_body
    return dedupe_rows(drop_null_keys(df, [PLATE]))


def stg_vehicles(raw_vehicles: DataFrame, scoped: bool = True, latest: bool = True) -> DataFrame:
    """One typed row per vehicle. The plate is carried unchanged, never trimmed."""
    return vehicle_rows(raw_vehicles, scoped, latest).select(*vehicle_columns())


def stg_fuel(raw_fuel: DataFrame, latest: bool = True) -> DataFrame:
    """One typed row per plate and fuel entry; a blank fuel name stays as a NULL fuel type."""
    return fuel_rows(raw_fuel, latest).select(*fuel_columns())


def stg_body(raw_body: DataFrame, latest: bool = True) -> DataFrame:
    """One typed row per plate and body entry, case of the descriptions kept."""
    return body_rows(raw_body, latest).select(*body_columns())


def vehicle_state_runs(raw_vehicles: DataFrame) -> DataFrame:
    """The run instants present in the vehicle state, from a one-column scan of raw."""
    return scoped_scan(raw_vehicles).where(F.col(PLATE).isNotNull()).select(RUN_COL).distinct()


def vehicle_state(raw_vehicles: DataFrame, dedupe: bool = True) -> DataFrame:
    """Tracked state of each scoped vehicle in every run, read straight from raw.

    Input of the vehicle history: the plate, the four tracked fields and the
    untracked brand, per run. With ``dedupe`` False exact repeats are left for
    a later distinct over the projected rows (the history does one).
    """
    df = scoped_scan(raw_vehicles).where(F.col(PLATE).isNotNull())
    if dedupe:
        df = dedupe_rows(df.select(PLATE, "datum_tenaamstelling", "vervaldatum_apk", "wam_verzekerd", "export_indicator", "merk", "row_id", RUN_COL))
    return df.select(
        F.col(PLATE).alias("licence_plate"),
        compact_date("datum_tenaamstelling").alias("current_registration_date"),
        compact_date("vervaldatum_apk").alias("apk_expiry_date"),
        clean_text("wam_verzekerd", "upper").alias("insured_indicator"),
        clean_text("export_indicator", "upper").alias("export_indicator"),
        clean_text("merk", "upper").alias("brand"),
        F.col(RUN_COL),
    )


# Reference SQL (DuckDB dialect) stating what staging returns; tests compare
# the DataFrame plans with it. Views carry the raw table names.
_SQL_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _sql_trim(c: str) -> str:
    return rf"regexp_replace({c}, '^\p{{Zs}}+|\p{{Zs}}+$', '', 'g')"


def _sql_clean(c: str, case: str | None = None) -> str:
    t = _sql_trim(c)
    if case:
        t = f"{case}({t})"
    return f"nullif({t}, '')"


def _sql_date(c: str) -> str:
    t = _sql_trim(c)
    return f"case when regexp_full_match({t}, '[0-9]{{8}}') then try_strptime({t}, '%Y%m%d')::date end"


def _sql_int(c: str) -> str:
    t = _sql_trim(c)
    return f"case when regexp_full_match({t}, '{_SQL_NUMBER}') then try_cast(try_cast({t} as decimal(38,0)) as integer) end"


def _sql_decimal(c: str, p: int, s: int) -> str:
    t = _sql_trim(c)
    return f"case when regexp_full_match({t}, '{_SQL_NUMBER}') then try_cast({t} as decimal({p},{s})) end"


SCOPE_SQL = "voertuigsoort = 'Personenauto' and datum_eerste_toelating >= '20100101'"


def _newest(table: str, all_runs: bool) -> str:
    return "true" if all_runs else f"_extracted_at = (select max(_extracted_at) from {table})"


def vehicle_rows_sql(all_runs: bool = False) -> str:
    return f"""
select distinct * from register_vehicles
where {_newest('register_vehicles', all_runs)} and {SCOPE_SQL} and kenteken is not null
"""


def stg_vehicles_sql(all_runs: bool = False) -> str:
    return f"""
select
  kenteken as licence_plate,
  {_sql_clean('voertuigsoort')} as vehicle_type,
  {_sql_clean('merk', 'upper')} as brand,
  {_sql_clean('handelsbenaming')} as trade_name,
  {_sql_clean('inrichting', 'lower')} as body_configuration,
  {_sql_clean('eerste_kleur', 'upper')} as primary_colour,
  {_sql_date('datum_eerste_toelating')} as first_admission_date,
  {_sql_date('datum_eerste_tenaamstelling_in_nederland')} as first_nl_registration_date,
  {_sql_date('datum_tenaamstelling')} as current_registration_date,
  {_sql_date('vervaldatum_apk')} as apk_expiry_date,
  {_sql_decimal('catalogusprijs', 12, 2)} as catalogue_price_eur,
  {_sql_int('massa_ledig_voertuig')} as kerb_weight_kg,
  {_sql_int('aantal_zitplaatsen')} as seat_count,
  {_sql_int('aantal_cilinders')} as cylinder_count,
  {_sql_int('cilinderinhoud')} as engine_displacement_cc,
  {_sql_clean('export_indicator', 'upper')} as export_indicator,
  {_sql_clean('wam_verzekerd', 'upper')} as insured_indicator,
  _extracted_at
from ({vehicle_rows_sql(all_runs)})
"""


def stg_fuel_sql(all_runs: bool = False) -> str:
    return f"""
select
  kenteken as licence_plate,
  {_sql_int('brandstof_volgnummer')} as fuel_sequence,
  nullif(upper(left({_sql_trim('brandstof_omschrijving')}, 1)) || lower(substr({_sql_trim('brandstof_omschrijving')}, 2)), '') as fuel_type,
  {_sql_int('co2_uitstoot_gecombineerd')} as co2_combined_gkm,
  {_sql_int('co2_uitstoot_gewogen')} as co2_weighted_gkm,
  {_sql_decimal('nettomaximumvermogen', 10, 2)} as net_max_power_kw,
  {_sql_int('actieradius')} as range_km,
  {_sql_int('actieradius_extern_oplaadbaar')} as electric_range_km,
  {_sql_decimal('opgegeven_maximum_snelheid', 10, 2)} as declared_max_speed_kmh,
  {_sql_clean('emissiecode_omschrijving')} as emission_code,
  {_sql_clean('uitlaatemissieniveau')} as euro_emission_standard,
  {_sql_clean('klasse_hybride_elektrisch_voertuig')} as hybrid_class,
  _extracted_at
from (
  select distinct * from register_fuel
  where {_newest('register_fuel', all_runs)} and kenteken is not null and brandstof_omschrijving is not null
)
"""


def stg_body_sql(all_runs: bool = False) -> str:
    return f"""
select
  kenteken as licence_plate,
  {_sql_int('carrosserie_volgnummer')} as body_sequence,
  {_sql_clean('type_carrosserie_europese_omschrijving')} as body_type,
  {_sql_clean('carrosserietype')} as body_type_code,
  _extracted_at
from (
  select distinct * from register_body where {_newest('register_body', all_runs)} and kenteken is not null
)
"""


VEHICLE_ROWS_SQL = vehicle_rows_sql()
STG_VEHICLES_SQL = stg_vehicles_sql()
STG_FUEL_SQL = stg_fuel_sql()
STG_BODY_SQL = stg_body_sql()

VEHICLE_STATE_SQL = f"""
select
  kenteken as licence_plate,
  {_sql_date('datum_tenaamstelling')} as current_registration_date,
  {_sql_date('vervaldatum_apk')} as apk_expiry_date,
  {_sql_clean('wam_verzekerd', 'upper')} as insured_indicator,
  {_sql_clean('export_indicator', 'upper')} as export_indicator,
  {_sql_clean('merk', 'upper')} as brand,
  _extracted_at
from (select distinct * from register_vehicles where {SCOPE_SQL} and kenteken is not null)
"""

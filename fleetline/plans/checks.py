"""The declared checks of the fleet tables, and the reports that make bad
source values visible: raw repeats, values lost in typing, brand spellings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline.functions.expressions import clean_text, trim_spaces
from fleetline.functions.rules import ACCEPTED_FUEL_TYPES, POWERTRAIN_CLASSES
from fleetline.operators import quality as q
from fleetline.operators.quality import (
    WARN,
    Rule,
    check_accepted_range,
    check_accepted_values,
    check_not_null,
    check_shares_sum,
    check_unique,
    check_unique_combination,
    source_freshness,
)
from fleetline.plans import staging
from fleetline.plans.staging import STG_FUEL_SQL, _sql_clean, _sql_date, _sql_decimal, _sql_int, _sql_trim
from fleetline.sources.register import PLATE, RUN_COL, last_run

FRESHNESS_WARN_HOURS = 48
FRESHNESS_ERROR_HOURS = 168
SHARE_TOLERANCE = 0.1


def check_plate_not_null(raw_vehicles: DataFrame) -> DataFrame:
    """Raw rows of the newest run without a plate (an empty string is a plate)."""
    return check_not_null(last_run(raw_vehicles), PLATE, ["row_id", RUN_COL])


def check_plate_unique(raw_vehicles: DataFrame) -> DataFrame:
    """Plates on more than one raw row of the newest run, repeats counted."""
    return check_unique(last_run(raw_vehicles), PLATE)


def check_fuel_grain(stg_fuel: DataFrame) -> DataFrame:
    """Repeated (plate, fuel sequence) pairs in staged fuel."""
    return check_unique_combination(stg_fuel, ["licence_plate", "fuel_sequence"])


def check_fuel_types(stg_fuel: DataFrame) -> DataFrame:
    """Staged fuel types outside the accepted list (a warning)."""
    return check_accepted_values(stg_fuel, "fuel_type", ACCEPTED_FUEL_TYPES)


def check_registration_year_range(fact: DataFrame) -> DataFrame:
    """Fact rows whose registration year is NULL or outside 1900 to 2100."""
    return check_accepted_range(
        fact, "nl_registration_year", 1900, 2100, keep=["licence_plate", "nl_registration_year"], null_fails=True
    )


def shares_sum_check(mart: DataFrame, tol: float = SHARE_TOLERANCE) -> DataFrame:
    """Years whose powertrain shares miss 100 by more than ``tol``."""
    return check_shares_sum(mart, "registration_year", "share_of_year_pct", 100.0, tol)


def raw_freshness(vehicles: DataFrame, fuel: DataFrame, body: DataFrame, now: dt.datetime) -> DataFrame:
    """Freshness of the three raw tables against the fixed limits."""
    return source_freshness(
        {"vehicles": vehicles, "fuel": fuel, "body": body}, now,
        warn_after_hours=FRESHNESS_WARN_HOURS, error_after_hours=FRESHNESS_ERROR_HOURS,
    )


def raw_duplicate_report(vehicles: DataFrame, fuel: DataFrame, body: DataFrame) -> DataFrame:
    """Exact repeated rows per raw table and run.

    Vehicle rows equal in (``row_id``, ``_extracted_at``) are copies, so that
    pair counts the distinct rows; fuel and body rows are compared in every
    column, NULL equal to NULL.
    """
    v = vehicles.groupBy(RUN_COL).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("row_id").alias("distinct_rows")
    ).withColumn("table_name", F.lit("vehicles"))
    parts = [v]
    for name, df in (("fuel", fuel), ("body", body)):
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            per_row.groupBy(RUN_COL)
            .agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("table_name", F.lit(name))
        )
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(
        "table_name", RUN_COL, "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows")
    )


# Raw fields whose typing can lose a value, with the staged column they feed.
VEHICLE_TYPED_FIELDS = (
    ("datum_eerste_toelating", "first_admission_date"),
    ("datum_eerste_tenaamstelling_in_nederland", "first_nl_registration_date"),
    ("datum_tenaamstelling", "current_registration_date"),
    ("vervaldatum_apk", "apk_expiry_date"),
    ("catalogusprijs", "catalogue_price_eur"),
    ("massa_ledig_voertuig", "kerb_weight_kg"),
    ("aantal_zitplaatsen", "seat_count"),
    ("aantal_cilinders", "cylinder_count"),
    ("cilinderinhoud", "engine_displacement_cc"),
)
FUEL_TYPED_FIELDS = (
    ("brandstof_volgnummer", "fuel_sequence"),
    ("co2_uitstoot_gecombineerd", "co2_combined_gkm"),
    ("co2_uitstoot_gewogen", "co2_weighted_gkm"),
    ("nettomaximumvermogen", "net_max_power_kw"),
    ("actieradius", "range_km"),
    ("actieradius_extern_oplaadbaar", "electric_range_km"),
    ("opgegeven_maximum_snelheid", "declared_max_speed_kmh"),
)
BODY_TYPED_FIELDS = (("carrosserie_volgnummer", "body_sequence"),)


def _typing_failures(rows: DataFrame, columns: list, fields, table: str) -> DataFrame:
    raw_cols = [F.col(raw).alias(f"_raw_{raw}") for raw, _ in fields]
    side_by_side = rows.select(*raw_cols, *columns)
    entries = []
    for raw, out in fields:
        value = F.col(f"_raw_{raw}")
        failed = value.isNotNull() & (trim_spaces(value) != F.lit("")) & F.col(out).isNull()
        entries.append(F.when(failed, F.struct(F.lit(raw).alias("field"), value.alias("raw_value"))))
    failures = F.filter(F.array(*entries), lambda e: e.isNotNull())
    exploded = side_by_side.select(F.explode(failures).alias("_f"), "licence_plate", RUN_COL)
    return exploded.select(
        F.lit(table).alias("table_name"), F.col("_f.field").alias("field"), F.col("_f.raw_value").alias("raw_value"),
        "licence_plate", RUN_COL,
    )


def typing_failures(raw_vehicles: DataFrame, raw_fuel: DataFrame, raw_body: DataFrame) -> DataFrame:
    """One row per raw value that typing turns into NULL: table, field, raw value, plate, run.

    This is the quarantine table: the staging inputs with each failing value
    emitted once, so bad source values are kept and can be inspected.
    """
    v = _typing_failures(staging.vehicle_rows(raw_vehicles), staging.vehicle_columns(), VEHICLE_TYPED_FIELDS, "vehicles")
    f = _typing_failures(staging.fuel_rows(raw_fuel), staging.fuel_columns(), FUEL_TYPED_FIELDS, "fuel")
    b = _typing_failures(staging.body_rows(raw_body), staging.body_columns(), BODY_TYPED_FIELDS, "body")
    return v.unionByName(f).unionByName(b)


def parse_failure_audit(quarantine: DataFrame) -> DataFrame:
    """Failures per table and raw field, with distinct failing texts and the smallest one."""
    return quarantine.groupBy("table_name", "field").agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct("raw_value").alias("distinct_values"),
        F.min("raw_value").alias("example"),
    )


def brand_spelling_variants(raw_vehicles: DataFrame) -> DataFrame:
    """Raw brand spellings over all runs per cleaned brand, every row counted."""
    cleaned = raw_vehicles.select("merk", clean_text("merk", "upper").alias("brand")).where(F.col("brand").isNotNull())
    return cleaned.groupBy("brand").agg(F.count_distinct("merk").alias("spellings"), F.count(F.lit(1)).alias("rows"))


def declared_rules(history_declared: bool = False) -> list[Rule]:
    """Every declared rule of the fleet tables, with its severity.

    Two rules only warn: vehicles without a first registration date, and fuel
    types outside the accepted list. Tables are named as in the build.
    """
    tiers = ("volume", "mainstream", "niche", "marginal")
    rules = [
        q.not_null("raw_vehicles", PLATE), q.unique("raw_vehicles", PLATE),
        q.not_null("stg_vehicles", "licence_plate"), q.unique("stg_vehicles", "licence_plate"),
        q.not_null("stg_vehicles", "first_nl_registration_date", WARN),
        q.not_null("stg_fuel", "licence_plate"),
        q.unique_combination("stg_fuel", ("licence_plate", "fuel_sequence")),
        q.accepted_values("stg_fuel", "fuel_type", ACCEPTED_FUEL_TYPES, WARN),
        q.not_null("stg_body", "licence_plate"),
        q.not_null("int_fuel_by_vehicle", "licence_plate"), q.unique("int_fuel_by_vehicle", "licence_plate"),
        q.accepted_values("int_fuel_by_vehicle", "powertrain_class", POWERTRAIN_CLASSES),
        q.not_null("int_vehicle_enriched", "licence_plate"), q.unique("int_vehicle_enriched", "licence_plate"),
        q.accepted_values("int_vehicle_enriched", "powertrain_class", POWERTRAIN_CLASSES),
        q.not_null("dim_brand", "brand_sk"), q.unique("dim_brand", "brand_sk"),
        q.not_null("dim_brand", "brand"), q.unique("dim_brand", "brand"),
        q.accepted_range("dim_brand", "bev_share_pct", 0, 100),
        q.accepted_values("dim_brand", "brand_tier", tiers),
        q.not_null("fct_vehicle_registration", "vehicle_sk"), q.unique("fct_vehicle_registration", "vehicle_sk"),
        q.not_null("fct_vehicle_registration", "licence_plate"), q.unique("fct_vehicle_registration", "licence_plate"),
        q.accepted_values("fct_vehicle_registration", "powertrain_class", POWERTRAIN_CLASSES),
        q.not_null("fct_vehicle_registration", "nl_registration_year"),
        q.accepted_range("fct_vehicle_registration", "nl_registration_year", 1900, 2100),
        q.unique_combination("mart_fleet_electrification", ("registration_year", "powertrain_class")),
        q.not_null("mart_fleet_electrification", "registration_year"),
        q.accepted_values("mart_fleet_electrification", "powertrain_class", POWERTRAIN_CLASSES),
        q.not_null("mart_fleet_electrification", "share_of_year_pct"),
        q.accepted_range("mart_fleet_electrification", "share_of_year_pct", 0, 100),
    ]
    if history_declared:
        rules += [q.not_null("snap_vehicle_state", "licence_plate"), q.not_null("snap_vehicle_state", "valid_from")]
    return rules


def shares_rule(mart: DataFrame) -> Rule:
    """Each year's shares sum to 100 within the tolerance."""
    return q.custom("mart_fleet_electrification.shares_sum_to_100", "mart_fleet_electrification", shares_sum_check(mart))


# Reference SQL (DuckDB dialect) for the checks and reports.
CHECK_PLATE_NOT_NULL_SQL = """
select row_id, _extracted_at from register_vehicles
where _extracted_at = (select max(_extracted_at) from register_vehicles) and kenteken is null
"""

CHECK_PLATE_UNIQUE_SQL = """
select kenteken, count(*)::bigint as occurrences from register_vehicles
where _extracted_at = (select max(_extracted_at) from register_vehicles) and kenteken is not null
group by kenteken having count(*) > 1
"""

CHECK_FUEL_GRAIN_SQL = f"""
select licence_plate, fuel_sequence, count(*)::bigint as occurrences
from ({STG_FUEL_SQL}) group by all having count(*) > 1
"""

CHECK_FUEL_TYPES_SQL = f"""
select fuel_type, count(*)::bigint as rows from ({STG_FUEL_SQL})
where fuel_type is not null
  and fuel_type not in ('Benzine', 'Diesel', 'Elektriciteit', 'Lpg', 'Cng', 'Alcohol', 'Waterstof')
group by fuel_type
"""


SOURCE_FRESHNESS_SQL = """
with t as (
  select 'vehicles' as table_name, max(_extracted_at) as newest from register_vehicles
  union all select 'fuel', max(_extracted_at) from register_fuel
  union all select 'body', max(_extracted_at) from register_body
)
select table_name, newest,
  (epoch_us(TIMESTAMPTZ '2026-08-02 12:00:00+00') - epoch_us(newest)) / 3600000000.0 as age_hours,
  case when newest is null then 'error'
       when (epoch_us(TIMESTAMPTZ '2026-08-02 12:00:00+00') - epoch_us(newest)) / 3600000000.0 > 168 then 'error'
       when (epoch_us(TIMESTAMPTZ '2026-08-02 12:00:00+00') - epoch_us(newest)) / 3600000000.0 > 48 then 'warn'
       else 'pass' end as status
from t
"""

RAW_DUPLICATE_REPORT_SQL = """
with v as (select 'vehicles' as table_name, _extracted_at, count(*) as rows,
                  (select count(*) from (select distinct * from register_vehicles r where r._extracted_at = x._extracted_at)) as distinct_rows
           from register_vehicles x group by _extracted_at),
f as (select 'fuel' as table_name, _extracted_at, sum(n) as rows, count(*) as distinct_rows
      from (select *, count(*) as n from register_fuel group by all) group by _extracted_at),
b as (select 'body' as table_name, _extracted_at, sum(n) as rows, count(*) as distinct_rows
      from (select *, count(*) as n from register_body group by all) group by _extracted_at)
select table_name, _extracted_at, rows::bigint as rows, distinct_rows::bigint as distinct_rows,
  (rows - distinct_rows)::bigint as repeated_rows
from (select * from v union all select * from f union all select * from b)
"""

BRAND_SPELLING_VARIANTS_SQL = f"""
select {_sql_clean('merk', 'upper')} as brand, count(distinct merk)::bigint as spellings, count(*)::bigint as rows
from register_vehicles where {_sql_clean('merk', 'upper')} is not null group by 1
"""


def _failure_sql(rows_sql: str, table: str, fields) -> str:
    parts = []
    for raw, typed in fields:
        parts.append(
            f"select '{table}' as table_name, '{raw}' as field, {raw} as raw_value from ({rows_sql}) "
            f"where {raw} is not null and {_sql_trim(raw)} <> '' and ({typed}) is null"
        )
    return " union all ".join(parts)


_FUEL_ROWS_SQL = """
select distinct * from register_fuel
where _extracted_at = (select max(_extracted_at) from register_fuel)
  and kenteken is not null and brandstof_omschrijving is not null
"""
_BODY_ROWS_SQL = """
select distinct * from register_body
where _extracted_at = (select max(_extracted_at) from register_body) and kenteken is not null
"""

PARSE_FAILURE_AUDIT_SQL = f"""
with q as (
  {_failure_sql(staging.VEHICLE_ROWS_SQL, 'vehicles', [(r, _sql_date(r)) for r in ('datum_eerste_toelating', 'datum_eerste_tenaamstelling_in_nederland', 'datum_tenaamstelling', 'vervaldatum_apk')] + [('catalogusprijs', _sql_decimal('catalogusprijs', 12, 2))] + [(r, _sql_int(r)) for r in ('massa_ledig_voertuig', 'aantal_zitplaatsen', 'aantal_cilinders', 'cilinderinhoud')])}
  union all
  {_failure_sql(_FUEL_ROWS_SQL, 'fuel', [(r, _sql_int(r)) for r in ('brandstof_volgnummer', 'co2_uitstoot_gecombineerd', 'co2_uitstoot_gewogen', 'actieradius', 'actieradius_extern_oplaadbaar')] + [(r, _sql_decimal(r, 10, 2)) for r in ('nettomaximumvermogen', 'opgegeven_maximum_snelheid')])}
  union all
  {_failure_sql(_BODY_ROWS_SQL, 'body', [('carrosserie_volgnummer', _sql_int('carrosserie_volgnummer'))])}
)
select table_name, field, count(*)::bigint as failures, count(distinct raw_value)::bigint as distinct_values,
  min(raw_value) as example
from q group by all
"""

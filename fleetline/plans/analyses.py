"""Reports over the built tables: distributions, shares, cross-checks and
brand-level views of electrification.

Each function takes model outputs (enriched vehicles, the fact, the brand
dimension, staged rows) and returns a small aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetline.functions.expressions import rounded, safe_pct
from fleetline.functions.rules import brand_tier
from fleetline.operators.relational import conditional_count, rounded_avg, value_distribution
from fleetline.plans.models import (FIRST_REGISTRATION_YEAR, REFERENCE_DATE)
from fleetline.plans.staging import STG_BODY_SQL, STG_FUEL_SQL, STG_VEHICLES_SQL

BEV_SHARE_METRIC = "bev_share_new_registrations"


def fuel_type_distribution(stg_fuel: DataFrame) -> DataFrame:
    """Rows and share per staged fuel type; blank names form the NULL group."""
    return value_distribution(stg_fuel, ["fuel_type"], "rows")


def powertrain_distribution(enriched: DataFrame) -> DataFrame:
    """Vehicles and share per powertrain class."""
    return value_distribution(enriched, ["powertrain_class"], "vehicles")


def registration_year_distribution(enriched: DataFrame) -> DataFrame:
    """Vehicles and share per first NL registration year, NULL its own group."""
    return value_distribution(enriched, ["nl_registration_year"], "vehicles")


def hybrid_class_crosscheck(enriched: DataFrame) -> DataFrame:
    """Vehicles per derived powertrain class and source hybrid class."""
    return enriched.groupBy("powertrain_class", "hybrid_class").agg(F.count(F.lit(1)).alias("vehicles"))


def scope_matched_share(
    fact: DataFrame,
    published: DataFrame,
    first_year: int = FIRST_REGISTRATION_YEAR,
    last_year: int = REFERENCE_DATE.year,
    metric: str = BEV_SHARE_METRIC,
) -> DataFrame:
    """Yearly BEV share with and without imports, against a published national figure.

    Domestic means ``is_import`` false; vehicles with an unknown import flag
    are in neither domestic count. The published series is one row per year.
    """
    bev = F.col("powertrain_class") == "BEV"
    domestic = F.col("is_import") == F.lit(False)
    years = (
        fact.where(F.col("nl_registration_year").between(first_year, last_year))
        .groupBy(F.col("nl_registration_year").alias("registration_year"))
        .agg(
            F.count(F.lit(1)).alias("vehicles"),
            conditional_count(bev).alias("_bev"),
            conditional_count(domestic).alias("domestic_vehicles"),
            conditional_count(bev & domestic).alias("_bev_domestic"),
        )
    )
    # The published series has one row per year and metric: a fixed, small table.
    figures = F.broadcast(
        published.where(F.col("metric") == metric)
        .dropDuplicates(["metric", "registration_year"])
        .select(F.col("registration_year").cast("bigint").alias("registration_year"), F.col("value_pct").alias("published_pct"))
    )
    joined = years.join(figures, "registration_year", "left")
    domestic_pct = safe_pct(F.col("_bev_domestic"), F.col("domestic_vehicles"))
    return joined.select(
        "registration_year",
        "vehicles",
        safe_pct(F.col("_bev"), F.col("vehicles")).alias("bev_share_pct"),
        "domestic_vehicles",
        domestic_pct.alias("bev_share_domestic_pct"),
        "published_pct",
        rounded(F.col("published_pct") - domestic_pct, 2).alias("gap_pp"),
    )


def monthly_registrations(fact: DataFrame) -> DataFrame:
    """First NL registrations per month and powertrain class."""
    return fact.groupBy("nl_registration_month", "powertrain_class").agg(F.count(F.lit(1)).alias("vehicles"))


def brand_year_bev_share(fact: DataFrame) -> DataFrame:
    """BEV share per brand and registration year.

    A brand holding a large part of the rows is still aggregated map-side
    first, so its group never reaches one task whole.
    """
    grouped = fact.where(F.col("brand").isNotNull()).groupBy("brand", "nl_registration_year").agg(
        F.count(F.lit(1)).alias("vehicles"),
        conditional_count(F.col("powertrain_class") == "BEV").alias("bev_vehicles"),
    )
    return grouped.withColumn("bev_share_pct", safe_pct(F.col("bev_vehicles"), F.col("vehicles")))


def brand_tier_year_mix(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Registrations per brand tier, year and powertrain, joining fact to dimension on the brand name.

    The dimension has one row per brand; adaptive execution broadcasts it once
    its measured size is under the broadcast threshold, otherwise the join is
    a sort-merge join with skew splitting for a dominant brand.
    """
    tiers = dim.select("brand", "brand_tier")
    joined = fact.where(F.col("brand").isNotNull()).join(tiers, "brand")
    return joined.groupBy("brand_tier", "nl_registration_year", "powertrain_class").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.count_distinct("brand").alias("brands"),
    )


def brand_tier_year_mix_from_enriched(enriched: DataFrame) -> DataFrame:
    """The same mix in one pass over the enriched vehicles.

    Vehicles are counted per (brand, year, class) first; a brand's tier comes from
    the sum of its counts (all of its vehicles, undated ones included, as in the
    dimension), beside which the dated counts stay.
    """
    counts = enriched.where(F.col("brand").isNotNull()).groupBy("brand", "nl_registration_year", "powertrain_class").agg(
        F.count(F.lit(1)).alias("_n")
    )
    tier = brand_tier(F.sum("_n").over(Window.partitionBy("brand")))
    dated = counts.withColumn("brand_tier", tier).where(F.col("nl_registration_year").isNotNull())
    return dated.groupBy("brand_tier", "nl_registration_year", "powertrain_class").agg(
        F.sum("_n").cast("bigint").alias("vehicles"),
        F.count_distinct("brand").alias("brands"),
    )


def apk_expired_by_brand(enriched: DataFrame) -> DataFrame:
    """Vehicles per brand with an expired, or unknown, periodic inspection."""
    grouped = enriched.where(F.col("brand").isNotNull()).groupBy("brand").agg(
        F.count(F.lit(1)).alias("vehicles"),
        conditional_count(F.col("apk_expired")).alias("expired"),
        F.count_if(F.col("apk_expired").isNull()).alias("unknown"),
    )
    return grouped.withColumn("expired_pct", safe_pct(F.col("expired"), F.col("vehicles")))


def import_share_by_year(fact: DataFrame) -> DataFrame:
    """Share of parallel imports among first NL registrations per year."""
    grouped = fact.groupBy("nl_registration_year").agg(
        F.count(F.lit(1)).alias("vehicles"),
        conditional_count(F.col("is_import")).alias("imports"),
        F.count_if(F.col("is_import").isNull()).alias("unknown"),
    )
    return grouped.withColumn("import_share_pct", safe_pct(F.col("imports"), F.col("vehicles")))


def vehicle_age_profile(fact: DataFrame) -> DataFrame:
    """Vehicles and mean list price per age in years and powertrain class."""
    return fact.groupBy("vehicle_age_years", "powertrain_class").agg(
        F.count(F.lit(1)).alias("vehicles"),
        rounded_avg("catalogue_price_eur", 0).alias("avg_catalogue_price_eur"),
    )


def brand_ranking(dim: DataFrame) -> DataFrame:
    """Brands numbered in published order: largest fleet first, ties by name.

    The numbering window runs over one row per brand.
    """
    order = Window.orderBy(F.col("total_vehicles").desc(), F.col("brand").asc())
    ranked = dim.select("brand", "total_vehicles", "brand_tier").withColumn(
        "position", F.row_number().over(order).cast("bigint")
    )
    return ranked.select("position", "brand", "total_vehicles", "brand_tier")


def approx_brand_price_median(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median list price per brand from a mergeable quantile sketch.

    Rank error is about 1/accuracy; each task keeps a bounded sketch per brand.
    """
    return enriched.where(F.col("brand").isNotNull()).groupBy("brand").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.count("catalogue_price_eur").alias("priced"),
        F.percentile_approx(F.col("catalogue_price_eur").cast("double"), 0.5, accuracy).alias("approx_median_price"),
    )


def approx_distinct_models(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct trade names per brand, from HyperLogLog++ sketches."""
    return enriched.where(F.col("brand").isNotNull()).groupBy("brand").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.approx_count_distinct("trade_name", rsd).cast("double").alias("approx_models"),
    )


INSPECTION_HORIZON_MONTHS = 12

# Buckets of days from first admission to first NL registration, with the
# first day of each; a negative lag means registration before admission.
REGISTRATION_LAG_BUCKETS = (
    ("before admission", None),
    ("same day", 0),
    ("1-60 days", 1),
    ("61-365 days", 61),
    ("1-3 years", 366),
    ("over 3 years", 1096),
)


def inspection_due_by_month(enriched: DataFrame, as_of=REFERENCE_DATE, months: int = INSPECTION_HORIZON_MONTHS) -> DataFrame:
    """Periodic inspections falling due per month over the next ``months``, per powertrain class.

    Expiry from the reference date (inclusive) up to the same day ``months``
    later (exclusive); one row per expiry month and class present.
    """
    start = F.lit(as_of)
    end = F.add_months(start, months)
    due = enriched.where((F.col("apk_expiry_date") >= start) & (F.col("apk_expiry_date") < end))
    return due.groupBy(F.trunc("apk_expiry_date", "month").alias("expiry_month"), "powertrain_class").agg(
        F.count(F.lit(1)).alias("vehicles")
    )


def registration_lag_bucket(days: Column) -> Column:
    """Bucket name for a number of days from admission to registration; 'unknown' when NULL."""
    expr = F.when(days.isNull(), F.lit("unknown")).when(days < 0, F.lit(REGISTRATION_LAG_BUCKETS[0][0]))
    for name, first in reversed(REGISTRATION_LAG_BUCKETS[1:]):
        expr = expr.when(days >= first, F.lit(name))
    return expr


def registration_lag_profile(enriched: DataFrame) -> DataFrame:
    """Vehicles per bucket of days between first admission and first NL registration.

    Shows how the import rule's 60-day threshold splits the register; also
    counts the vehicles flagged as imports in each bucket.
    """
    days = F.datediff("first_nl_registration_date", "first_admission_date")
    bucketed = enriched.select(registration_lag_bucket(days).alias("lag_bucket"), "is_import")
    grouped = bucketed.groupBy("lag_bucket").agg(
        F.count(F.lit(1)).alias("vehicles"),
        conditional_count(F.col("is_import")).alias("imports"),
    )
    total = F.sum("vehicles").over(Window.partitionBy())
    return grouped.withColumn("share_pct", safe_pct(F.col("vehicles"), total))


def refresh_effect(before: DataFrame, after: DataFrame) -> DataFrame:
    """What a full refresh of the fact changes, per registration year in either table.

    Rows before and after, those removed (their vehicle is nowhere in the new
    table), expired inspections before and after, and the age in years that all new
    rows of the year share (NULL if there are none).
    """
    year, one = F.col("nl_registration_year"), F.lit(1).cast("bigint")
    kept = after.select("vehicle_sk", F.lit(True).alias("_kept"))
    zero = F.lit(0).cast("bigint")
    old = before.select("vehicle_sk", year, "apk_expired").join(kept, "vehicle_sk", "left").select(
        year, one.alias("rows_before"), zero.alias("rows_after"), F.when(F.col("_kept"), zero).otherwise(one).alias("removed"),
        F.coalesce(F.col("apk_expired").cast("bigint"), zero).alias("expired_before"), zero.alias("expired_after"), F.lit(None).cast("bigint").alias("age_years"),
    )
    new = after.select(
        year, zero.alias("rows_before"), one.alias("rows_after"), zero.alias("removed"), zero.alias("expired_before"),
        F.coalesce(F.col("apk_expired").cast("bigint"), zero).alias("expired_after"), F.col("vehicle_age_years").cast("bigint").alias("age_years"),
    )
    counts = ("rows_before", "rows_after", "removed", "expired_before", "expired_after")
    return old.unionByName(new).groupBy("nl_registration_year").agg(*(F.sum(c).alias(c) for c in counts), F.max("age_years").alias("age_years"))


# Reference SQL (DuckDB dialect) for the reports.
def _distribution_sql(source: str, col: str, count_name: str) -> str:
    return f"""
select {col}, count(*)::bigint as {count_name},
  round(100.0::double * count(*) / sum(count(*)) over (), 2) as share_pct
from ({source}) group by {col}
"""


FUEL_TYPE_DISTRIBUTION_SQL = _distribution_sql(STG_FUEL_SQL, "fuel_type", "rows")


FANOUT_PROFILE_SQL = f"""
with v as ({STG_VEHICLES_SQL}), f as ({STG_FUEL_SQL}),
per as (select v.licence_plate, (select count(*) from f where f.licence_plate = v.licence_plate) as n from v),
t as (
  select count(*)::bigint as vehicles,
    (select count(*) from v join f using (licence_plate))::bigint as joined_rows,
    count(*) filter (where n > 0)::bigint as vehicles_with_fuel,
    count(*) filter (where n >= 2)::bigint as multi_fuel_vehicles
  from per
)
select *, round(100.0::double * (joined_rows - vehicles_with_fuel) / nullif(vehicles, 0), 2) as surplus_pct,
  round(100.0::double * multi_fuel_vehicles / nullif(vehicles, 0), 2) as multi_pct
from t
"""

BODY_COVERAGE_GAP_SQL = f"""
with v as ({STG_VEHICLES_SQL}), b as ({STG_BODY_SQL}),
t as (
  select count(*)::bigint as vehicles,
    count(*) filter (where not exists (select 1 from b where b.licence_plate = v.licence_plate))::bigint as without_body
  from v
)
select *, round(100.0::double * without_body / nullif(vehicles, 0), 2) as gap_pct from t
"""

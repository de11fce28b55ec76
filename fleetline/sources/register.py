"""Reading the raw register and the scans that select what an ingest run takes.

Raw tables hold every source field as a string plus one ``_extracted_at`` per
extraction run. The scans here compare raw text, exactly as the source API
does, and stay declarative so that filters reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RUN_COL = "_extracted_at"
PLATE = "kenteken"

VEHICLES = "register_vehicles"
FUEL = "register_fuel"
BODY = "register_body"
API_PAGES = "api_pages"
PUBLISHED_SHARES = "published_shares"
CORRECTIONS = "register_corrections"
DEPARTURES = "register_departures"

# Scope of an extract: one vehicle kind, first admitted from a year on.
DEFAULT_KIND = "Personenauto"
DEFAULT_MIN_YEAR = 2010


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table ``<data_dir>/<name>.parquet`` (a file or a directory)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def last_run(df: DataFrame, run_col: str = RUN_COL) -> DataFrame:
    """Rows of the newest run of a table, selected with a scalar subquery."""
    newest = df.select(F.max(run_col)).scalar()
    return df.where(F.col(run_col) == newest)


def runs(df: DataFrame, run_col: str = RUN_COL) -> DataFrame:
    """The distinct runs of a table, numbered 1.. in time order (``run_seq``).

    One row per extraction run, so the single-partition window is bounded by
    the number of runs, not by the data; the result is marked for broadcast
    for the same reason.
    """
    distinct = df.select(run_col).where(F.col(run_col).isNotNull()).distinct()
    return F.broadcast(distinct.withColumn("run_seq", F.row_number().over(Window.orderBy(run_col)).cast("bigint")))


def first_runs(df: DataFrame, n: int, run_col: str = RUN_COL) -> DataFrame:
    """Rows of the ``n`` oldest runs."""
    cutoff = runs(df, run_col).where(F.col("run_seq") == n).select(run_col).scalar()
    newest_kept = F.coalesce(cutoff, df.select(F.max(run_col)).scalar())
    return df.where(F.col(run_col) <= newest_kept)


def scope_condition(kind: str = DEFAULT_KIND, min_year: int = DEFAULT_MIN_YEAR) -> Column:
    """Raw-text scope test: the kind exactly, and admission from ``<min_year>0101`` on as text."""
    return (F.col("voertuigsoort") == F.lit(kind)) & (F.col("datum_eerste_toelating") >= F.lit(f"{min_year}0101"))


def scoped_scan(raw: DataFrame, min_year: int = DEFAULT_MIN_YEAR, kind: str = DEFAULT_KIND) -> DataFrame:
    """Passenger cars first admitted from ``min_year`` on; NULL fails, case and spaces count."""
    return raw.where(scope_condition(kind, min_year))


def run_watermarks(scoped: DataFrame, col: str = "datum_tenaamstelling", run_col: str = RUN_COL) -> DataFrame:
    """Per run, the greatest raw ``col`` (as text) over the scoped rows of all earlier runs.

    NULL for the first run, or while no earlier run has a value. The running
    maximum is taken over one row per run.
    """
    per_run = scoped.groupBy(run_col).agg(F.max(col).alias("_run_max"))
    earlier = Window.orderBy(run_col).rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(per_run.select(run_col, F.max("_run_max").over(earlier).alias("watermark")))


def high_watermark(landed: DataFrame, col: str = "datum_tenaamstelling") -> Column:
    """Largest landed raw ``col`` as a scalar subquery; NULL on a cold start."""
    return landed.select(F.max(col)).scalar()


def delta_condition(col: str, watermark: Column, inclusive: bool = False) -> Column:
    """Rows strictly above the watermark (or from it, when ``inclusive``); all rows when it is NULL."""
    above = (F.col(col) >= watermark) if inclusive else (F.col(col) > watermark)
    return watermark.isNull() | (F.col(col).isNotNull() & above)


def delta_scan(source: DataFrame, watermark: Column, col: str = "datum_tenaamstelling", inclusive: bool = False) -> DataFrame:
    """Source rows the watermark lets through.

    A strict watermark cannot see rows whose date is not above it (late or
    backdated rows) nor deletions; ``late_rows`` reports the former.
    """
    return source.where(delta_condition(col, watermark, inclusive))


def delta_per_run(scoped: DataFrame, col: str = "datum_tenaamstelling", run_col: str = RUN_COL) -> DataFrame:
    """Each run's scoped rows passed by the watermark of the runs before it."""
    marks = run_watermarks(scoped, col, run_col)
    joined = scoped.join(marks, run_col, "left")
    return joined.where(delta_condition(col, F.col("watermark"))).drop("watermark")


def late_rows(scoped: DataFrame, all_rows: DataFrame, col: str = "datum_tenaamstelling", run_col: str = RUN_COL) -> DataFrame:
    """New plates of a run that a strict watermark never fetches.

    A plate is new when no earlier run carries it (scoped or not); it is missed
    when its raw date is NULL or not above the run's watermark.
    """
    first_seen = (
        all_rows.where(F.col(PLATE).isNotNull()).groupBy(PLATE).agg(F.min(run_col).alias("_first_seen"))
    )
    marks = run_watermarks(scoped, col, run_col)
    run_table = runs(all_rows, run_col)
    candidates = (
        scoped.where(F.col(PLATE).isNotNull())
        .select(run_col, PLATE, col)
        .dropDuplicates([run_col, PLATE, col])
        .join(run_table, run_col)
        .where(F.col("run_seq") > 1)
        .join(first_seen, PLATE)
        .where(F.col("_first_seen") == F.col(run_col))
        .join(marks, run_col, "left")
    )
    mark = F.col("watermark")
    missed = mark.isNotNull() & (F.col(col).isNull() | (F.col(col) <= mark))
    return candidates.where(missed).select(run_col, PLATE, col, "watermark")


def bounded_scan(df: DataFrame, order: str, max_rows: int, offset: int = 0) -> DataFrame:
    """Up to ``max_rows`` rows in stable ``order`` after skipping ``offset``, with a 0-based ``position``.

    Spark plans the sort with offset and limit as a top-k, so each task keeps
    at most ``offset + max_rows`` rows; numbering then covers only those.
    """
    if max_rows is None or max_rows < 0 or offset < 0:
        raise ValueError("bounded_scan needs a non-negative max_rows and offset")
    ordered = df.orderBy(F.col(order).asc_nulls_last())
    if offset:
        ordered = ordered.offset(offset)
    ordered = ordered.limit(max_rows)
    position = F.row_number().over(Window.orderBy(F.col(order).asc_nulls_last())) - 1
    return ordered.withColumn("position", position.cast("bigint"))


def satellite_lookup(satellite: DataFrame, parents: DataFrame, key: str = PLATE) -> DataFrame:
    """Satellite rows whose key is a non-NULL key of a parent row, each kept once.

    A semi join: no cap per key and no fan-out, however many parents match.
    """
    keys = parents.select(key).where(F.col(key).isNotNull())
    return satellite.join(keys, key, "left_semi")


def utc_date(ts: dt.datetime) -> dt.date:
    """The UTC calendar date of a timestamp."""
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc)
    return ts.date()


def run_instants(raw_vehicles: DataFrame) -> list[int]:
    """The distinct run instants of a raw table as UTC microseconds, oldest first (one value per run)."""
    rows = raw_vehicles.select(F.unix_micros(RUN_COL).alias("us")).distinct().orderBy("us").collect()
    return [r["us"] for r in rows if r["us"] is not None]


def instant(micros: int) -> dt.datetime:
    """A UTC datetime from microseconds since the epoch, exactly."""
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def rows_of_run(df: DataFrame, micros: int) -> DataFrame:
    """Rows of one run; the equality on the run instant is pushed to the Parquet scan."""
    return df.where(F.col(RUN_COL) == F.lit(instant(micros)))

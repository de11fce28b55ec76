"""Changes between complete snapshots of a table, as a feed that copies can follow.

``change_feed`` compares whole rows of consecutive runs, so it sees deletions and
changes that a watermark on one column misses. ``replayed`` turns the feed back
into the table after any run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetline.operators.history import numbered_runs

INSERT, UPDATE, DELETE = "insert", "update", "delete"


def change_feed(snapshots: DataFrame, key: str, run_col: str = "_extracted_at") -> DataFrame:
    """One row per run and key that differs from the run before; the first run follows an empty table.

    ``run_col``, ``key``, change ('insert', 'update' or 'delete'), changed_columns
    (for an update: names of the differing columns in code-point order, joined by
    commas) and row, the whole new row without ``run_col`` (NULL for a deletion).
    NULL equals NULL only, and text is compared exactly. Exact repeats count once.

    All runs are compared in one pass over a window of each key's runs.
    """
    columns = [c for c in snapshots.columns if c != run_col]
    runs = numbered_runs(snapshots, run_col)
    next_run = runs.select((F.col("_seq") - 1).alias("_seq"), F.col(run_col).alias("_next_run"))
    of_run = snapshots.select(run_col, key, F.struct(*columns).alias("row")).dropDuplicates([key, run_col])
    seen = of_run.join(runs, run_col).join(F.broadcast(next_run), "_seq", "left")
    by_key = Window.partitionBy(key).orderBy("_seq")
    seen = seen.select("*", *(F.lag(c).over(by_key).alias(f"_prev_{c}") for c in ("_seq", "row")), F.lead("_seq").over(by_key).alias("_next_seq"))

    follows = F.coalesce(F.col("_prev__seq") == F.col("_seq") - 1, F.lit(False))
    differing = [F.when(~F.col(f"row.`{c}`").eqNullSafe(F.col(f"_prev_row.`{c}`")), F.lit(c)) for c in sorted(columns)]
    names = F.when(follows, F.concat_ws(",", *differing))
    event = lambda run, change, names, row: F.struct(run.alias(run_col), F.lit(change).alias("change"), names.alias("changed_columns"), row.alias("row"))
    none, row = F.lit(None).cast("string"), F.col("row")
    own = F.when(~follows, event(F.col(run_col), INSERT, none, row)).when(names != "", event(F.col(run_col), UPDATE, names, row))
    leaves = F.col("_next_run").isNotNull() & (F.col("_next_seq").isNull() | (F.col("_next_seq") > F.col("_seq") + 1))
    gone = F.when(leaves, event(F.col("_next_run"), DELETE, none, F.lit(None).cast(of_run.schema["row"].dataType)))
    events = seen.select(key, F.explode(F.array_compact(F.array(own, gone))).alias("_e"))
    return events.select(f"_e.{run_col}", key, "_e.change", "_e.changed_columns", "_e.row")


def replayed(feed: DataFrame, key: str, upto=None, run_col: str = "_extracted_at") -> DataFrame:
    """The table after all changes up to the run ``upto`` (all runs if None), without ``run_col``."""
    if upto is not None:
        feed = feed.where(F.col(run_col) <= F.lit(upto))
    newest = feed.groupBy(key).agg(F.max_by(F.struct("change", "row"), run_col).alias("_e"))
    return newest.where(F.col("_e.change") != DELETE).select("_e.row.*")

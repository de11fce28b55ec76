"""Type 2 history of tracked columns per key, valid on ``[valid_from, valid_to)``.

Two ways to the same history:

* ``build_history`` replays any number of complete snapshots in one pass: a
  window on the key finds where a key (re)appears or its tracked state
  changes, and each such island of runs becomes one version.
* ``apply_snapshot`` applies one new snapshot to a stored history: a full
  outer join of the open versions with the snapshot closes changed and
  missing keys and opens new versions at the run's instant.

A snapshot that arrives late belongs between two that were applied before.
``late_snapshot_changes`` finds the versions it removes and adds, and
``replace_versions`` puts them into the history; only keys whose state the late
snapshot contradicts are touched.

Comparison of tracked columns is NULL-safe; untracked columns (the brand)
keep the value the version opened with.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALID_FROM = "valid_from"
VALID_TO = "valid_to"


def _state(cols: Sequence[str], prefix: str = "") -> Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in cols])


def _same(a: Sequence[Column], b: Sequence[Column]) -> Column:
    out = F.lit(True)
    for x, y in zip(a, b):
        out = out & x.eqNullSafe(y)
    return out


def numbered_runs(snapshots: DataFrame, run_col: str) -> DataFrame:
    """One row per run instant, numbered from 1 in time order.

    Bounded by the number of runs, so it is broadcast to the joins that use it.
    """
    distinct = snapshots.select(run_col).where(F.col(run_col).isNotNull()).distinct()
    return F.broadcast(distinct.withColumn("_seq", F.row_number().over(Window.orderBy(run_col)).cast("bigint")))


def state_transitions(
    snapshots: DataFrame, key: str, tracked: Sequence[str], run_col: str, run_table: DataFrame | None = None
) -> DataFrame:
    """Each (key, run) row with its run number and how it relates to the key's previous run.

    Columns added: ``_seq`` (run number), ``_prev_seq``, ``_next_seq`` and
    ``_opens`` (true when the row starts a version: first sighting, return
    after a gap, or a tracked change). Two rows of one key in one run fail
    the job. ``run_table`` (from ``numbered_runs``) may come from a cheaper
    scan of the same runs.
    """
    if run_table is None:
        run_table = numbered_runs(snapshots, run_col)
    rows = snapshots.join(run_table, run_col)
    w = Window.partitionBy(key).orderBy("_seq")
    prev_state = [F.lag(c).over(w) for c in tracked]
    prev_seq = F.lag("_seq").over(w)
    marked = rows.select(
        "*",
        prev_seq.alias("_prev_seq"),
        F.lead("_seq").over(w).alias("_next_seq"),
        *[p.alias(f"_prev_{c}") for p, c in zip(prev_state, tracked)],
    )
    duplicate = F.col("_prev_seq") == F.col("_seq")
    contiguous = F.col("_prev_seq") == F.col("_seq") - 1
    same = _same([F.col(c) for c in tracked], [F.col(f"_prev_{c}") for c in tracked])
    opens = F.when(duplicate, F.raise_error(F.lit("a run holds two different rows for one key"))).otherwise(
        F.col("_prev_seq").isNull() | ~contiguous | ~same
    )
    return marked.withColumn("_opens", opens.cast("boolean")).drop(*[f"_prev_{c}" for c in tracked])


def build_history(
    snapshots: DataFrame,
    key: str,
    tracked: Sequence[str],
    untracked: Sequence[str] = (),
    run_col: str = "_extracted_at",
    runs: DataFrame | None = None,
) -> DataFrame:
    """History of ``tracked`` columns per ``key`` from complete snapshots, one per run instant.

    ``snapshots`` holds one row per key and run (exact repeats removed). A
    version ends at the instant of the run after its last run: the run that
    changed it or the first run missing the key. The open version of a key in
    the newest run has ``valid_to`` NULL. ``runs`` holds the run instants
    (any rows with ``run_col``) when a cheaper source than the snapshots has them.
    """
    run_table = numbered_runs(runs if runs is not None else snapshots, run_col)
    marked = state_transitions(snapshots, key, tracked, run_col, run_table)
    w = Window.partitionBy(key).orderBy("_seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    versioned = marked.withColumn("_version", F.sum(F.col("_opens").cast("int")).over(w))
    versions = versioned.groupBy(key, "_version").agg(
        F.min("_seq").alias("_from_seq"),
        F.max("_seq").alias("_last_seq"),
        *[F.min_by(c, "_seq").alias(c) for c in tracked],
        *[F.min_by(c, "_seq").alias(c) for c in untracked],
    )
    starts = run_table.select(F.col("_seq").alias("_from_seq"), F.col(run_col).alias(VALID_FROM))
    ends = run_table.select((F.col("_seq") - 1).alias("_last_seq"), F.col(run_col).alias(VALID_TO))
    dated = versions.join(starts, "_from_seq").join(ends, "_last_seq", "left")
    return dated.select(key, *tracked, *untracked, VALID_FROM, VALID_TO)


def check_snapshot(current: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """The snapshot with one row per key; two different rows for a key fail the job."""
    state = _state(cols)
    grouped = current.groupBy(key).agg(F.min(state).alias("_lo"), F.max(state).alias("_hi"))
    conflict = ~F.col("_lo").eqNullSafe(F.col("_hi"))
    checked = grouped.select(
        key,
        F.when(conflict, F.raise_error(F.lit("a run holds two different rows for one key"))).otherwise(F.col("_lo")).alias("_s"),
    )
    return checked.select(key, *[F.col(f"_s.{c}").alias(c) for c in cols])


def classify_snapshot(history: DataFrame, current: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """Join the open versions with a snapshot: one row per key in either, with ``change``.

    ``change`` is 'new' (no open version), 'changed' (a tracked column
    differs), 'missing' (open but absent from the snapshot) or 'same'.
    Columns of the open version are prefixed ``h_``; those of the snapshot ``c_``.
    """
    open_rows = history.where(F.col(VALID_TO).isNull())
    h = open_rows.select(*[F.col(c).alias(f"h_{c}") for c in open_rows.columns])
    c = current.select(*[F.col(x).alias(f"c_{x}") for x in current.columns])
    joined = h.join(c, F.col(f"h_{key}") == F.col(f"c_{key}"), "full_outer")
    same = _same([F.col(f"h_{x}") for x in tracked], [F.col(f"c_{x}") for x in tracked])
    change = (
        F.when(F.col(f"h_{key}").isNull(), F.lit("new"))
        .when(F.col(f"c_{key}").isNull(), F.lit("missing"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return joined.withColumn("change", change).withColumn(key, F.coalesce(F.col(f"h_{key}"), F.col(f"c_{key}")))


def apply_snapshot(
    history: DataFrame,
    current: DataFrame,
    run_ts,
    key: str,
    tracked: Sequence[str],
    untracked: Sequence[str] = (),
    hard_deletes: bool = True,
) -> DataFrame:
    """The history after one more complete snapshot taken at ``run_ts``.

    Closed versions pass through untouched. An open version whose key is
    missing is closed at ``run_ts`` (with ``hard_deletes``); a changed one is
    closed and a new version opens at the same instant; a new key opens one.
    """
    cols = [*tracked, *untracked]
    ts = F.lit(run_ts).cast("timestamp")
    closed = history.where(F.col(VALID_TO).isNotNull()).select(key, *cols, VALID_FROM, VALID_TO)
    snap = check_snapshot(current, key, cols)
    classified = classify_snapshot(history, snap, key, tracked)
    old = F.struct(
        F.col(key).alias(key),
        *[F.col(f"h_{x}").alias(x) for x in cols],
        F.col(f"h_{VALID_FROM}").alias(VALID_FROM),
        F.when(F.col("change") == "changed", ts)
        .when((F.col("change") == "missing") & F.lit(hard_deletes), ts)
        .otherwise(F.lit(None).cast("timestamp"))
        .alias(VALID_TO),
    )
    new = F.struct(
        F.col(key).alias(key),
        *[F.col(f"c_{x}").alias(x) for x in cols],
        ts.alias(VALID_FROM),
        F.lit(None).cast("timestamp").alias(VALID_TO),
    )
    versions = (
        F.when(F.col("change") == "new", F.array(new))
        .when(F.col("change") == "changed", F.array(old, new))
        .otherwise(F.array(old))
    )
    touched = classified.select(F.explode(versions).alias("_v")).select("_v.*")
    return closed.unionByName(touched)


def late_snapshot_changes(
    history: DataFrame,
    current: DataFrame,
    run_ts,
    key: str,
    tracked: Sequence[str],
    untracked: Sequence[str] = (),
    before=None,
    after=None,
    next_snapshot: DataFrame | None = None,
) -> DataFrame:
    """Versions that a snapshot taken at ``run_ts`` removes from and adds to a history of the other runs.

    ``before`` and ``after`` are the nearest applied runs around it, None where
    there is none. Each result row is a version with ``action`` 'remove' or 'add'.

    A key has at most one version at ``before`` and one at ``after``, often the
    same. The late state either goes on with the first, or is taken over by the
    second, which then starts earlier, or gets a version of its own between them. A
    version cut in two goes on after the gap with the untracked columns of the run
    it resumes in, so ``next_snapshot``, the one of ``after``, is needed for them.
    """
    if after is not None and next_snapshot is None:
        raise ValueError("a snapshot between two runs needs the later one's rows")
    cols = [*tracked, *untracked]
    ts, never = F.lit(run_ts).cast("timestamp"), F.lit(None).cast("timestamp")
    prev_ts, next_ts = (never if t is None else F.lit(t).cast("timestamp") for t in (before, after))
    ends_after = lambda t: F.col(VALID_TO).isNull() | (F.col(VALID_TO) > t)
    at_prev = F.coalesce((F.col(VALID_FROM) <= prev_ts) & ends_after(prev_ts), F.lit(False))
    at_next = F.coalesce((F.col(VALID_FROM) <= next_ts) & ends_after(next_ts), F.lit(False))
    at_run = (F.col(VALID_FROM) <= ts) & ends_after(ts)

    version = F.struct(key, *cols, VALID_FROM, VALID_TO)
    near = history.where(at_prev | at_next | at_run).groupBy(key).agg(
        F.max(F.when(at_prev, version)).alias("_prev"), F.max(F.when(at_next, version)).alias("_next"), F.collect_set(version).alias("_old")
    )
    late = check_snapshot(current, key, cols).select(key, _state(cols).alias("_late"))
    joined = near.join(late, key, "full_outer")
    if next_snapshot is None:
        joined = joined.withColumn("_resumed", F.lit(None).cast(joined.schema["_late"].dataType))
    else:
        joined = joined.join(check_snapshot(next_snapshot, key, cols).select(key, _state(cols).alias("_resumed")), key, "left")

    def same_state(a: str, b: str) -> Column:
        fields = lambda x: [F.col(f"{x}.{c}") for c in tracked]
        return F.col(a).isNotNull() & F.col(b).isNotNull() & _same(fields(a), fields(b))

    def versioned(state: str, start: Column, end: Column, carried: Sequence[Column] | None = None) -> Column:
        carried = carried or [F.col(f"{state}.{c}") for c in untracked]
        fields = [F.col(f"{state}.{c}").alias(c) for c in tracked] + [v.alias(c) for v, c in zip(carried, untracked)]
        return F.struct(F.col(key).alias(key), *fields, start.alias(VALID_FROM), end.alias(VALID_TO))

    goes_on, taken_over = same_state("_prev", "_late"), same_state("_late", "_next")
    late_end = F.when(taken_over, F.col(f"_next.{VALID_TO}")).otherwise(next_ts)
    first = versioned("_prev", F.col(f"_prev.{VALID_FROM}"), F.when(goes_on, late_end).otherwise(ts))
    own = versioned("_late", ts, late_end)
    cut = F.col(f"_next.{VALID_FROM}") < next_ts
    carried = [F.when(cut, F.col(f"_resumed.{c}")).otherwise(F.col(f"_next.{c}")) for c in untracked]
    last = versioned("_next", next_ts, F.col(f"_next.{VALID_TO}"), carried)
    new = F.array_compact(
        F.array(
            F.when(F.col("_prev").isNotNull(), first),
            F.when(F.col("_late").isNotNull() & ~goes_on, own),
            F.when(F.col("_next").isNotNull() & ~taken_over, last),
        )
    )
    old = F.coalesce("_old", F.array().cast(joined.schema["_old"].dataType))
    changes = joined.select(old.alias("_old"), new.alias("_new")).select(
        F.explode(
            F.concat(
                F.transform(F.array_except("_old", "_new"), lambda v: F.struct(F.lit("remove").alias("action"), v.alias("v"))),
                F.transform(F.array_except("_new", "_old"), lambda v: F.struct(F.lit("add").alias("action"), v.alias("v"))),
            )
        ).alias("_c")
    )
    return changes.select("_c.action", "_c.v.*")


def replace_versions(history: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The history without the versions that ``changes`` removes and with those it adds."""
    removed = changes.where(F.col("action") == "remove").select(key, VALID_FROM)
    added = changes.where(F.col("action") == "add").select(*history.columns)
    return history.join(removed, [key, VALID_FROM], "left_anti").select(*history.columns).unionByName(added)


def newest_change(history: DataFrame) -> Column:
    """Scalar subquery: the latest start or end of a version in a history."""
    return history.select(F.greatest(F.max(VALID_FROM), F.max(VALID_TO))).scalar()

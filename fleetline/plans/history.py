"""The vehicle history: registration date, inspection expiry, insurance and
export status per plate, as type 2 versions, and the reports read from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetline.operators.history import (
    VALID_FROM,
    VALID_TO,
    apply_snapshot,
    build_history,
    late_snapshot_changes,
    newest_change,
    numbered_runs,
    state_transitions,
)
from fleetline.operators.quality import check_unique
from fleetline.operators.relational import dedupe_rows
from fleetline.plans.staging import VEHICLE_STATE_SQL
from fleetline.sources.register import RUN_COL

KEY = "licence_plate"
TRACKED = ("current_registration_date", "apk_expiry_date", "insured_indicator", "export_indicator")
UNTRACKED = ("brand",)
HISTORY_COLUMNS = (KEY, *TRACKED, *UNTRACKED, VALID_FROM, VALID_TO)


def snapshots(state: DataFrame) -> DataFrame:
    """Vehicle state rows with identical rows of a run counted once."""
    return dedupe_rows(state.select(KEY, *TRACKED, *UNTRACKED, RUN_COL))


def snap_vehicle_state(state: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """The full history after replaying every run in time order.

    ``runs`` (rows with the run instants, such as ``staging.vehicle_state_runs``)
    spares a second pass over the de-duplicated state to number the runs.
    """
    return build_history(snapshots(state), KEY, TRACKED, UNTRACKED, RUN_COL, runs).select(*HISTORY_COLUMNS)


def history_step(history: DataFrame, state_of_run: DataFrame, run_ts: dt.datetime, complete: bool = True) -> DataFrame:
    """The history after one more run, for a scheduled refresh.

    A run that isn't ``complete`` closes no version of a plate that it lacks.
    A run older than the newest start or end of a version, or a snapshot with two
    different rows for one plate, fails the job while it runs.
    """
    current = snapshots(state_of_run).drop(RUN_COL)
    stepped = apply_snapshot(history, current, run_ts, KEY, TRACKED, UNTRACKED, hard_deletes=complete)
    too_old = F.lit(run_ts).cast("timestamp") < newest_change(history)
    guard = F.when(too_old, F.raise_error(F.lit("run is older than the newest change in the history"))).otherwise(F.lit(True))
    return stepped.where(guard).select(*HISTORY_COLUMNS)


def late_run_changes(
    history: DataFrame, state: DataFrame, run_ts: dt.datetime, before: dt.datetime | None, after: dt.datetime | None
) -> DataFrame:
    """Versions that a run arriving late removes from the history of the other runs, and those it adds.

    ``before`` and ``after`` are the nearest applied runs; ``state`` holds at least
    the rows of the late run and of ``after``.
    """
    of_run = lambda run: snapshots(state.where(F.col(RUN_COL) == F.lit(run))).drop(RUN_COL)
    following = None if after is None else of_run(after)
    changes = late_snapshot_changes(history, of_run(run_ts), run_ts, KEY, TRACKED, UNTRACKED, before, after, following)
    return changes.select("action", *HISTORY_COLUMNS)


def _latest_run_transitions(state: DataFrame, runs: DataFrame | None) -> tuple[DataFrame, Column]:
    """Transitions of every run, with the start of each row's version, and the newest run number."""
    run_table = numbered_runs(runs if runs is not None else state, RUN_COL)
    marked = state_transitions(snapshots(state), KEY, TRACKED, RUN_COL, run_table)
    upto = Window.partitionBy(KEY).orderBy("_seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    started = marked.withColumn("_version_start", F.max(F.when(F.col("_opens"), F.col(RUN_COL))).over(upto))
    return started, run_table.select(F.max("_seq")).scalar()


def scd2_check(state: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Plates the newest run opens a version for: 'new' or 'changed'.

    Equal to comparing the newest run with the history of all earlier runs,
    read from one pass of run transitions: a plate is new when it was absent
    from the run before, changed when a tracked field differs from it.
    """
    marked, last = _latest_run_transitions(state, runs)
    opened = marked.where((F.col("_seq") == last) & F.col("_opens"))
    contiguous = F.col("_prev_seq") == F.col("_seq") - 1
    return opened.select(KEY, F.when(contiguous, F.lit("changed")).otherwise(F.lit("new")).alias("change"))


def scd2_hard_deletes(state: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Open versions the newest run closes because their plate is missing from it.

    A plate's version is open after the earlier runs when the plate is in the
    run before the newest; it is closed when the newest run lacks the plate.
    """
    marked, last = _latest_run_transitions(state, runs)
    leaving = marked.where((F.col("_seq") == last - 1) & F.col("_next_seq").isNull())
    return leaving.select(KEY, F.col("_version_start").alias(VALID_FROM))


def brand_rename_audit(state: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Plates whose cleaned brand changed from the run before while no tracked field did.

    The history keeps the brand a version opened with, so these renames never
    show in it; this report lists them per run with the old and new brand.
    """
    run_table = numbered_runs(runs if runs is not None else state, RUN_COL)
    rows = snapshots(state).join(run_table, RUN_COL)
    w = Window.partitionBy(KEY).orderBy("_seq")
    cols = [*TRACKED, "brand"]
    paired = rows.select(
        KEY, RUN_COL, "_seq", *cols,
        F.lag("_seq").over(w).alias("_prev_seq"),
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in cols],
    )
    same_tracked = F.lit(True)
    for c in TRACKED:
        same_tracked = same_tracked & F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
    renamed = (F.col("_prev_seq") == F.col("_seq") - 1) & same_tracked & ~F.col("brand").eqNullSafe(F.col("_prev_brand"))
    return paired.where(renamed).select(RUN_COL, KEY, F.col("_prev_brand").alias("previous_brand"), "brand")


def history_as_of(history: DataFrame, at: dt.datetime) -> DataFrame:
    """The version of each plate valid at instant ``at``."""
    ts = F.lit(at).cast("timestamp")
    valid = (F.col(VALID_FROM) <= ts) & (F.col(VALID_TO).isNull() | (F.col(VALID_TO) > ts))
    return history.where(valid).select(KEY, *TRACKED, *UNTRACKED, VALID_FROM)


def history_continuity_check(history: DataFrame) -> DataFrame:
    """Overlaps, and gaps apart from them, between consecutive versions of a plate."""
    w = Window.partitionBy(KEY).orderBy(VALID_FROM)
    paired = history.select(KEY, VALID_FROM, VALID_TO, F.lead(VALID_FROM).over(w).alias("next_valid_from"))
    following = paired.where(F.col("next_valid_from").isNotNull())
    issue = (
        F.when(F.col(VALID_TO).isNull() | (F.col(VALID_TO) > F.col("next_valid_from")), F.lit("overlap"))
        .when(F.col(VALID_TO) < F.col("next_valid_from"), F.lit("gap"))
    )
    return following.withColumn("issue", issue).where(F.col("issue").isNotNull())


def check_single_open_version(history: DataFrame) -> DataFrame:
    """Plates with more than one open version."""
    return check_unique(history.where(F.col(VALID_TO).isNull()), KEY, "open_rows")


def state_change_counts(state: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Per run: plates opened as new, versioned for a change, closed as missing, and reopened."""
    run_table = numbered_runs(runs, RUN_COL) if runs is not None else None
    marked = state_transitions(snapshots(state), KEY, TRACKED, RUN_COL, run_table)
    runs = marked.select(RUN_COL, "_seq").distinct()
    last_seq = F.lit(runs.select(F.max("_seq")).scalar())
    first = F.col("_prev_seq").isNull()
    returned = F.col("_prev_seq").isNotNull() & (F.col("_prev_seq") < F.col("_seq") - 1)
    changed = F.col("_opens") & (F.col("_prev_seq") == F.col("_seq") - 1)
    opened = marked.groupBy("_seq").agg(
        F.count_if(first).alias("new_plates"),
        F.count_if(changed).alias("changed_plates"),
        F.count_if(returned).alias("returned_plates"),
    )
    leaves = (F.col("_next_seq").isNull() | (F.col("_next_seq") > F.col("_seq") + 1)) & (F.col("_seq") < last_seq)
    closed = marked.where(leaves).groupBy((F.col("_seq") + 1).alias("_seq")).agg(
        F.count(F.lit(1)).alias("closed_plates")
    )
    zero = F.lit(0).cast("bigint")
    out = runs.join(opened, "_seq", "left").join(closed, "_seq", "left")
    return out.select(
        RUN_COL,
        F.coalesce("new_plates", zero).alias("new_plates"),
        F.coalesce("changed_plates", zero).alias("changed_plates"),
        F.coalesce("closed_plates", zero).alias("closed_plates"),
        F.coalesce("returned_plates", zero).alias("returned_plates"),
    )


def tracked_change_breakdown(history: DataFrame) -> DataFrame:
    """Per tracked field, the version changes that altered it.

    A change is a pair of versions of one plate where the earlier ends at the
    later's start; consecutive versions are paired with a window on the plate.
    """
    w = Window.partitionBy(KEY).orderBy(VALID_FROM)
    nxt = history.select(
        VALID_TO,
        F.lead(VALID_FROM).over(w).alias("_next_from"),
        *[F.col(c) for c in TRACKED],
        *[F.lead(c).over(w).alias(f"_next_{c}") for c in TRACKED],
    )
    pairs = nxt.where(F.col(VALID_TO) == F.col("_next_from"))
    counts = pairs.agg(
        *[F.count_if(~F.col(c).eqNullSafe(F.col(f"_next_{c}"))).alias(c) for c in TRACKED]
    )
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("transitions")) for c in TRACKED])).alias("_f")
    )
    return stacked.select("_f.field", "_f.transitions")


# Reference SQL (DuckDB dialect): gaps and islands over the runs of each plate.
def _history_sql(state_filter: str = "true") -> str:
    return f"""
with st as (select distinct * from ({VEHICLE_STATE_SQL}) where {state_filter}),
r as (select _extracted_at, row_number() over (order by _extracted_at) as seq from (select distinct _extracted_at from st)),
s as (select st.*, r.seq from st join r using (_extracted_at)),
m as (
  select *, lag(seq) over w as prev_seq,
    lag(current_registration_date) over w as p1, lag(apk_expiry_date) over w as p2,
    lag(insured_indicator) over w as p3, lag(export_indicator) over w as p4
  from s window w as (partition by licence_plate order by seq)
),
o as (
  select *, case when prev_seq is null or prev_seq <> seq - 1
    or current_registration_date is distinct from p1 or apk_expiry_date is distinct from p2
    or insured_indicator is distinct from p3 or export_indicator is distinct from p4 then 1 else 0 end as opens
  from m
),
v as (select *, sum(opens) over (partition by licence_plate order by seq rows unbounded preceding) as version from o),
g as (
  select licence_plate, version, min(seq) as from_seq, max(seq) as last_seq,
    arg_min_null(current_registration_date, seq) as current_registration_date, arg_min_null(apk_expiry_date, seq) as apk_expiry_date,
    arg_min_null(insured_indicator, seq) as insured_indicator, arg_min_null(export_indicator, seq) as export_indicator,
    arg_min_null(brand, seq) as brand
  from v group by licence_plate, version
)
select g.licence_plate, g.current_registration_date, g.apk_expiry_date, g.insured_indicator, g.export_indicator,
  g.brand, a._extracted_at as valid_from, b._extracted_at as valid_to
from g join r a on a.seq = g.from_seq left join r b on b.seq = g.last_seq + 1
"""


SNAP_VEHICLE_STATE_SQL = _history_sql()

HISTORY_AS_OF_SQL = f"""
select licence_plate, current_registration_date, apk_expiry_date, insured_indicator, export_indicator, brand, valid_from
from ({SNAP_VEHICLE_STATE_SQL})
where valid_from <= TIMESTAMPTZ '2026-07-12 00:00:00+00'
  and (valid_to is null or valid_to > TIMESTAMPTZ '2026-07-12 00:00:00+00')
"""

HISTORY_CONTINUITY_CHECK_SQL = f"""
select licence_plate, valid_from, valid_to, next_valid_from,
  case when valid_to is null or valid_to > next_valid_from then 'overlap' else 'gap' end as issue
from (
  select licence_plate, valid_from, valid_to,
    lead(valid_from) over (partition by licence_plate order by valid_from) as next_valid_from
  from ({SNAP_VEHICLE_STATE_SQL})
) x
where next_valid_from is not null and (valid_to is null or valid_to <> next_valid_from)
"""

CHECK_SINGLE_OPEN_VERSION_SQL = f"""
select licence_plate, count(*)::bigint as open_rows from ({SNAP_VEHICLE_STATE_SQL})
where valid_to is null group by 1 having count(*) > 1
"""

_LAST_RUN_SQL = "(select max(_extracted_at) from register_vehicles where voertuigsoort = 'Personenauto' and datum_eerste_toelating >= '20100101')"

_PRIOR_HISTORY_SQL = _history_sql(f"_extracted_at < {_LAST_RUN_SQL}")

SCD2_CHECK_SQL = f"""
with h as (select * from ({_PRIOR_HISTORY_SQL}) where valid_to is null),
c as (select distinct licence_plate, current_registration_date, apk_expiry_date, insured_indicator, export_indicator
      from ({VEHICLE_STATE_SQL}) where _extracted_at = {_LAST_RUN_SQL})
select c.licence_plate, case when h.licence_plate is null then 'new' else 'changed' end as change
from c left join h using (licence_plate)
where h.licence_plate is null
   or c.current_registration_date is distinct from h.current_registration_date
   or c.apk_expiry_date is distinct from h.apk_expiry_date
   or c.insured_indicator is distinct from h.insured_indicator
   or c.export_indicator is distinct from h.export_indicator
"""

SCD2_HARD_DELETES_SQL = f"""
select h.licence_plate, h.valid_from from ({_PRIOR_HISTORY_SQL}) h
where h.valid_to is null and h.licence_plate not in (
  select licence_plate from ({VEHICLE_STATE_SQL}) where _extracted_at = {_LAST_RUN_SQL})
"""

TRACKED_CHANGE_BREAKDOWN_SQL = f"""
with h as ({SNAP_VEHICLE_STATE_SQL}),
p as (select a.* , b.current_registration_date as n1, b.apk_expiry_date as n2, b.insured_indicator as n3, b.export_indicator as n4
      from h a join h b on a.licence_plate = b.licence_plate and a.valid_to = b.valid_from)
select 'current_registration_date' as field, count(*) filter (where current_registration_date is distinct from n1)::bigint as transitions from p
union all select 'apk_expiry_date', count(*) filter (where apk_expiry_date is distinct from n2) from p
union all select 'insured_indicator', count(*) filter (where insured_indicator is distinct from n3) from p
union all select 'export_indicator', count(*) filter (where export_indicator is distinct from n4) from p
"""

STATE_CHANGE_COUNTS_SQL = f"""
with st as (select distinct licence_plate, current_registration_date, apk_expiry_date, insured_indicator, export_indicator, brand, _extracted_at
            from ({VEHICLE_STATE_SQL})),
r as (select _extracted_at, row_number() over (order by _extracted_at) as seq from (select distinct _extracted_at from st)),
s as (select st.*, r.seq from st join r using (_extracted_at)),
m as (
  select *, lag(seq) over w as prev_seq, lead(seq) over w as next_seq,
    lag(current_registration_date) over w as p1, lag(apk_expiry_date) over w as p2,
    lag(insured_indicator) over w as p3, lag(export_indicator) over w as p4
  from s window w as (partition by licence_plate order by seq)
)
select r._extracted_at,
  (select count(*) from m where m.seq = r.seq and prev_seq is null)::bigint as new_plates,
  (select count(*) from m where m.seq = r.seq and prev_seq = seq - 1 and (current_registration_date is distinct from p1
     or apk_expiry_date is distinct from p2 or insured_indicator is distinct from p3 or export_indicator is distinct from p4))::bigint as changed_plates,
  (select count(*) from m where m.seq = r.seq - 1 and (next_seq is null or next_seq > seq + 1))::bigint as closed_plates,
  (select count(*) from m where m.seq = r.seq and prev_seq < seq - 1)::bigint as returned_plates
from r
"""

BRAND_RENAME_AUDIT_SQL = f"""
with st as (select distinct * from ({VEHICLE_STATE_SQL})),
r as (select _extracted_at, row_number() over (order by _extracted_at) as seq from (select distinct _extracted_at from st)),
m as (
  select st.*, r.seq, lag(r.seq) over w as prev_seq, lag(brand) over w as previous_brand,
    lag(current_registration_date) over w as p1, lag(apk_expiry_date) over w as p2,
    lag(insured_indicator) over w as p3, lag(export_indicator) over w as p4
  from st join r using (_extracted_at) window w as (partition by licence_plate order by r.seq)
)
select _extracted_at, licence_plate, previous_brand, brand from m
where prev_seq = seq - 1 and current_registration_date is not distinct from p1 and apk_expiry_date is not distinct from p2
  and insured_indicator is not distinct from p3 and export_indicator is not distinct from p4
  and brand is distinct from previous_brand
"""

"""Data-quality checks. Each check returns the violating rows (or groups) as a
DataFrame and passes when that DataFrame is empty; ``quality_report`` counts
the violations of many rules in one Spark job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetline.functions.expressions import rounded

ERROR = "error"
WARN = "warn"


def check_not_null(df: DataFrame, col: str, keep: Sequence[str] | None = None) -> DataFrame:
    """Rows where ``col`` is NULL, with the ``keep`` columns that identify them."""
    bad = df.where(F.col(col).isNull())
    return bad.select(*keep) if keep else bad


def check_unique(df: DataFrame, col: str, count_name: str = "occurrences") -> DataFrame:
    """Non-NULL values of ``col`` that occur on more than one row, with their count."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    return counts.where(F.col(count_name) > 1)


def check_unique_combination(df: DataFrame, cols: Sequence[str], count_name: str = "occurrences") -> DataFrame:
    """Repeated combinations of ``cols``; NULLs group together."""
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))
    return counts.where(F.col(count_name) > 1)


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str], count_name: str = "rows") -> DataFrame:
    """Distinct non-NULL values of ``col`` outside ``values``, with their row counts."""
    bad = df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
    return bad.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))


def check_accepted_range(df: DataFrame, col: str, lo, hi, keep: Sequence[str] | None = None, null_fails: bool = False) -> DataFrame:
    """Rows with ``col`` outside the inclusive bounds; NULL fails only with ``null_fails``."""
    outside = ~F.col(col).between(lo, hi)
    cond = (F.col(col).isNull() | outside) if null_fails else (F.col(col).isNotNull() & outside)
    bad = df.where(cond)
    return bad.select(*keep) if keep else bad


def check_shares_sum(df: DataFrame, group: str, col: str, total: float = 100.0, tol: float = 0.1, out: str = "total_share_pct") -> DataFrame:
    """Groups whose ``col`` sums miss ``total`` by more than ``tol``, with the rounded sum."""
    sums = df.groupBy(group).agg(F.sum(col).alias("_sum"))
    bad = sums.where(F.abs(F.col("_sum") - F.lit(total)) > F.lit(tol))
    return bad.select(group, rounded(F.col("_sum"), 2).alias(out))


def source_freshness(
    tables: dict[str, DataFrame],
    now: dt.datetime,
    col: str = "_extracted_at",
    warn_after_hours: float = 48,
    error_after_hours: float = 168,
) -> DataFrame:
    """Age of the newest load of each table, graded pass, warn or error.

    One single-row aggregate per table, unioned; an empty table has a NULL
    newest load and is an error.
    """
    now_lit = F.lit(now).cast("timestamp")
    parts = []
    for name, df in tables.items():
        newest = df.agg(F.max(col).alias("newest"))
        age = (F.unix_micros(now_lit) - F.unix_micros(F.col("newest"))).cast("double") / F.lit(3.6e9)
        parts.append(newest.select(F.lit(name).alias("table_name"), "newest", age.alias("age_hours")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = F.col("age_hours")
    status = (
        F.when(age.isNull(), F.lit(ERROR))
        .when(age > F.lit(float(error_after_hours)), F.lit(ERROR))
        .when(age > F.lit(float(warn_after_hours)), F.lit(WARN))
        .otherwise(F.lit("pass"))
    )
    return out.withColumn("status", status)


@dataclass(frozen=True)
class Rule:
    """A declared check on one table.

    ``kind`` is one of 'not_null', 'unique', 'unique_combination',
    'accepted_values', 'accepted_range' or 'custom' (``violations`` given).
    A failure count is what the check's query returns: NULL rows, repeated
    keys, distinct unaccepted values, rows out of range, or custom rows.
    """

    name: str
    table: str
    kind: str
    columns: tuple = ()
    values: tuple = ()
    lo: object = None
    hi: object = None
    severity: str = ERROR
    violations: DataFrame | None = None


def not_null(table: str, col: str, severity: str = ERROR) -> Rule:
    return Rule(f"{table}.{col}.not_null", table, "not_null", (col,), severity=severity)


def unique(table: str, col: str, severity: str = ERROR) -> Rule:
    return Rule(f"{table}.{col}.unique", table, "unique", (col,), severity=severity)


def unique_combination(table: str, cols, severity: str = ERROR) -> Rule:
    return Rule(f"{table}.{'+'.join(cols)}.unique_combination", table, "unique_combination", tuple(cols), severity=severity)


def accepted_values(table: str, col: str, values, severity: str = ERROR) -> Rule:
    return Rule(f"{table}.{col}.accepted_values", table, "accepted_values", (col,), tuple(values), severity=severity)


def accepted_range(table: str, col: str, lo, hi, severity: str = ERROR) -> Rule:
    return Rule(f"{table}.{col}.accepted_range", table, "accepted_range", (col,), lo=lo, hi=hi, severity=severity)


def custom(name: str, table: str, violations: DataFrame, severity: str = ERROR) -> Rule:
    return Rule(name, table, "custom", violations=violations, severity=severity)


def _row_level(rule: Rule) -> Column:
    c = F.col(rule.columns[0])
    if rule.kind == "not_null":
        return F.count_if(c.isNull())
    if rule.kind == "accepted_range":
        return F.count_if(c.isNotNull() & ~c.between(rule.lo, rule.hi))
    if rule.kind == "accepted_values":
        return F.count_distinct(F.when(c.isNotNull() & ~c.isin(*rule.values), c))
    raise ValueError(rule.kind)


def quality_report(tables: dict[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Failure count and status ('pass', or the rule's severity) per rule.

    Row-level rules of a table share one aggregate pass over it; key rules
    group by their keys with a map-side combine. The pieces are unioned and
    run as one job.
    """
    parts = []
    by_table: dict[str, list[Rule]] = {}
    for rule in rules:
        if rule.kind in ("not_null", "accepted_range", "accepted_values"):
            by_table.setdefault(rule.table, []).append(rule)
        elif rule.kind in ("unique", "unique_combination"):
            df = tables[rule.table]
            cols = list(rule.columns)
            keyed = df.where(F.col(cols[0]).isNotNull()) if rule.kind == "unique" else df
            repeated = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            parts.append(_failure_row(rule, repeated.agg(F.count(F.lit(1)).alias("failures"))))
        elif rule.kind == "custom":
            parts.append(_failure_row(rule, rule.violations.agg(F.count(F.lit(1)).alias("failures"))))
        else:
            raise ValueError(f"unknown rule kind {rule.kind}")
    for table, table_rules in by_table.items():
        counts = tables[table].agg(*[_row_level(r).cast("bigint").alias(f"_r{i}") for i, r in enumerate(table_rules)])
        entries = [
            F.struct(
                F.lit(r.name).alias("rule"), F.lit(r.table).alias("table_name"), F.lit(r.severity).alias("severity"),
                F.col(f"_r{i}").alias("failures"),
            )
            for i, r in enumerate(table_rules)
        ]
        parts.append(counts.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    status = F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity"))
    return out.withColumn("status", status)


def worst_status(found: DataFrame) -> DataFrame:
    """Per table_name, the worst status of its rows."""
    rank = F.when(F.col("status") == ERROR, 2).when(F.col("status") == WARN, 1).otherwise(0)
    return found.groupBy("table_name").agg(F.max_by("status", rank).alias("status"))


def _failure_row(rule: Rule, counted: DataFrame) -> DataFrame:
    return counted.select(
        F.lit(rule.name).alias("rule"),
        F.lit(rule.table).alias("table_name"),
        F.lit(rule.severity).alias("severity"),
        F.col("failures").cast("bigint").alias("failures"),
    )

"""Generic relational operators: de-duplication, grouped collapses, top-1 per
group, shares, period changes and an exact median that scales.

All operators take and return DataFrames and are built from Spark's own
aggregates, joins and windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetline.functions.expressions import rounded, safe_pct


def dedupe_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Count exact repeated rows once.

    The de-duplication is a hash aggregation with a map-side combine: copies
    collapse inside each task before the shuffle, so even a group of copies
    holding a large part of the input reaches the shuffle as one row per
    task. ``subset`` names columns that already fix the whole row.
    """
    return df.dropDuplicates(list(subset)) if subset is not None else df.dropDuplicates()


def drop_null_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows that have every key or grouping value in ``cols``."""
    return df.dropna(subset=list(cols))


def ordered_label(values: Column, sep: str = "+") -> tuple[Column, Column]:
    """Aggregate expressions: sorted distinct non-NULL values joined by ``sep``, and their number.

    Both are NULL when a group has no value. Sorting is by code point.
    """
    distinct = F.array_sort(F.collect_set(values))
    n = F.size(distinct)
    return F.when(n > 0, F.array_join(distinct, sep)), F.when(n > 0, n.cast("bigint"))


def any_true(predicate: Column) -> Column:
    """Aggregate: some row satisfies ``predicate``; NULL when it is NULL on every row."""
    return F.bool_or(predicate)


def conditional_count(predicate: Column) -> Column:
    """Aggregate: rows where ``predicate`` is true; NULL counts as false."""
    return F.count_if(F.coalesce(predicate, F.lit(False))).cast("bigint")


def rounded_avg(col: str | Column, n: int) -> Column:
    """Aggregate: mean of non-NULL values as a double, rounded half away from zero to ``n`` places.

    The exact sum is converted to double and divided by the count, so decimal
    input is not rounded before the division.
    """
    c = F.col(col) if isinstance(col, str) else col
    mean = F.sum(c).cast("double") / F.count(c).cast("double")
    return rounded(mean, n)


def with_middle_values(counts: DataFrame, keys: Sequence[str], col: str, weight: str) -> DataFrame:
    """Mark the rows that hold the middle values of each group, for ``median_of_middle``.

    ``counts`` holds ``weight`` rows of its group for each of its rows; any number
    of its rows may share a value. Weights are cumulated in value order, so a group
    costs its number of counted rows, however many rows they stand for. All rows
    stay, so that one aggregate of them gives the median beside other statistics.
    """
    n = F.when(F.col(col).isNotNull(), F.col(weight)).otherwise(0)
    whole = Window.partitionBy(*keys)
    upto = whole.orderBy(F.col(col).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counts.select("*", n.alias("_n"), F.sum(n).over(upto).alias("_upto"), F.sum(n).over(whole).alias("_of"))
    covers = lambda place: (F.col("_upto") - F.col("_n") < place) & (place <= F.col("_upto"))
    low, high = F.floor((F.col("_of") + 1) / 2), F.floor(F.col("_of") / 2) + 1
    marked = placed.withColumns({"_low": F.when(covers(low), F.col(col)), "_high": F.when(covers(high), F.col(col))})
    return marked.drop("_n", "_upto", "_of")


def median_of_middle() -> Column:
    """Aggregate over ``with_middle_values``: the exact median, the mean of the two middle values for an even count."""
    return (F.max("_low") + F.max("_high")) / F.lit(2)


def exact_median(df: DataFrame, keys: Sequence[str], col: str, out: str = "median") -> DataFrame:
    """Exact median of ``col`` per group, from the number of rows per value. Groups without values are absent."""
    counts = df.where(F.col(col).isNotNull()).groupBy(*keys, col).agg(F.count(F.lit(1)).alias("_rows"))
    return with_middle_values(counts, keys, col, "_rows").groupBy(*keys).agg(median_of_middle().alias(out))


def weighted_avg(sum_col: str, count_col: str, n: int) -> Column:
    """Aggregate over pre-aggregated rows: sum of sums over sum of counts, as a rounded double."""
    return rounded(F.sum(sum_col).cast("double") / F.sum(count_col).cast("double"), n)


def primary_row(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The ``order`` columns of the first row per key, compared one after the other, each with NULL last.

    An aggregate, not a window: it combines map-side and shows Spark that a key has
    one row, so a query that joins the result but uses none of its columns skips it.
    """
    place = F.struct(*(c for f in order for c in (F.col(f).isNull().alias(f"no_{f}"), F.col(f))))
    return df.groupBy(*keys).agg(F.min(place).alias("_first")).select(*keys, *(f"_first.{f}" for f in order))


def share_of_total(df: DataFrame, partition: Sequence[str], measure: str, total: str, share: str, n: int = 2) -> DataFrame:
    """Add the partition total of ``measure`` and each row's percentage of it.

    The window has no order, so its frame is the whole partition.
    """
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    with_total = df.withColumn(total, F.sum(measure).over(w).cast("bigint"))
    return with_total.withColumn(share, safe_pct(F.col(measure), F.col(total), n))


def period_change(df: DataFrame, partition: Sequence[str], order: str, col: str, out: str, n: int = 2) -> DataFrame:
    """``col`` minus its value in the previous row of the partition (the latest earlier period present).

    NULL in each partition's first period.
    """
    w = Window.partitionBy(*partition).orderBy(order)
    return df.withColumn(out, rounded(F.col(col) - F.lag(col).over(w), n))


def value_distribution(df: DataFrame, cols: Sequence[str], count_name: str, share_name: str = "share_pct") -> DataFrame:
    """Rows per value of ``cols`` (NULL its own group) and their share of all rows.

    The share's total is a window over the grouped result, one row per value.
    """
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy())
    return grouped.withColumn(share_name, safe_pct(F.col(count_name), total))

"""Intermediate tables and values of the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetline.session import work_folder


def saved(df: DataFrame, name: str, *parted_by: str) -> DataFrame:
    """Write ``df`` once to the shared work folder, parted by the given columns if any, and read it back.

    Later steps then read files that every executor can reach instead of
    computing ``df`` again, also after an executor is lost.
    """
    folder = work_folder(df.sparkSession, name)
    df.write.partitionBy(*parted_by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def bucketed(df: DataFrame, key: str) -> Iterator[DataFrame]:
    """``df`` as a table in hash buckets of ``key``, for joins on it that don't shuffle it again; the table goes at the end."""
    spark, name = df.sparkSession, f"buckets_{uuid.uuid4().hex}"
    df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key).sortBy(key).saveAsTable(name)
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]

"""Scans of source extracts with declared schemas and incremental windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from innkeeper.functions.dates import local_time


def read_extract(spark: SparkSession, folder: str, table: str, schema: StructType) -> DataFrame:
    """Read ``{folder}/{table}.parquet`` with its declared schema (no inference)."""
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{table}.parquet")


def read_jdbc_extract(spark: SparkSession, url: str, table: str, schema: StructType,
                      properties: dict[str, str] | None = None, partition_column: str | None = None,
                      lower: int | None = None, upper: int | None = None, partitions: int = 1) -> DataFrame:
    """Read a source table over JDBC, split into ``partitions`` range reads
    when a numeric ``partition_column`` is given; only the declared columns
    are selected, and later filters are pushed into the source query."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column and partitions > 1:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load().select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def in_window(column: str, lo: dt.datetime | None, hi: dt.datetime | None):
    """Predicate ``lo < column <= hi``; a missing bound is open.  NULL never qualifies.

    Consecutive windows ``(a, b]`` and ``(b, c]`` partition the rows of
    ``(a, c]``, so chained increments read each row exactly once.
    """
    c = F.col(column)
    cond = c.isNotNull()
    if lo is not None:
        cond = cond & (c > local_time(lo))
    if hi is not None:
        cond = cond & (c <= local_time(hi))
    return cond


def increment(df: DataFrame, column: str, lo: dt.datetime | None, hi: dt.datetime | None) -> DataFrame:
    """Rows of ``df`` with ``lo < column <= hi``, filtered at the scan."""
    return df.where(in_window(column, lo, hi))

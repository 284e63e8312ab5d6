"""The calendar dimension: one row per day with keys, names and seasons."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeeper.functions.dates import (
    date_key, iso_day_of_week, padded_day_name, padded_month_name, quarter_label, season_of_month,
)

# Default span of the calendar.
DEFAULT_START = dt.date(2020, 1, 1)
DEFAULT_END = dt.date(2027, 12, 31)

DATE_DIM_COLUMNS = ["date_id", "full_date", "year", "quarter", "month", "month_name", "day_of_month",
                    "day_of_week", "day_name", "week_of_year", "is_weekend", "season"]


def calendar_days(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Every day from ``start`` to ``end`` inclusive, generated on the executors."""
    n = (end - start).days + 1
    return spark.range(0, max(n, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))


def build_date_dim(spark: SparkSession, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END,
                   pad_names: bool = True) -> DataFrame:
    """Calendar rows with the integer key ``YYYYMMDD``, ISO weekday and week,
    blank-padded English month and day names, weekend flag and season."""
    d = F.col("full_date")
    dow = iso_day_of_week(d)
    return calendar_days(spark, start, end).select(
        date_key(d).alias("date_id"), d,
        F.year(d).alias("year"), quarter_label(d).alias("quarter"),
        F.month(d).alias("month"), padded_month_name(d, pad_names).alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"), dow.alias("day_of_week"),
        padded_day_name(d, pad_names).alias("day_name"),
        F.weekofyear(d).alias("week_of_year"), dow.isin(6, 7).alias("is_weekend"),
        season_of_month(F.month(d)).alias("season"))

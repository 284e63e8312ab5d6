import datetime as dt

from pyspark.sql import functions as F

from innkeeper.functions import (
    completed_years, date_from_key, date_key, exact_round_ratio, iso_day_of_week, padded_day_name,
    padded_month_name, quarter_label, season_of_month,
)
from innkeeper.operators.calendar import build_date_dim


def test_calendar_attributes(spark):
    cal = build_date_dim(spark).where(F.col("date_id").isin(20210103, 20241230)).orderBy("date_id").collect()
    a, b = cal
    assert (a.quarter, a.day_of_week, a.week_of_year, a.is_weekend, a.season) == ("Q1", 7, 53, True, "Winter")
    assert (b.quarter, b.day_of_week, b.week_of_year, b.is_weekend, b.season) == ("Q4", 1, 1, False, "Winter")
    assert a.month_name == "January  " and b.day_name == "Monday   "


def test_calendar_size_and_keys(spark):
    cal = build_date_dim(spark)
    assert cal.count() == 2922
    assert cal.select("date_id").distinct().count() == 2922


def test_date_key_round_trip(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29),), (dt.date(1900, 1, 1),)], "d date")
    rows = df.select(date_key("d").alias("k"), date_from_key(date_key("d")).alias("back"), "d").collect()
    assert [r.k for r in rows] == [20240229, 19000101]
    assert all(r.back == r.d for r in rows)


def test_names_and_seasons(spark):
    df = spark.createDataFrame([(dt.date(2024, 9, 4),)], "d date")
    r = df.select(padded_month_name("d").alias("m"), padded_day_name("d").alias("n"),
                  padded_month_name("d", pad=False).alias("m2"), quarter_label("d").alias("q"),
                  iso_day_of_week("d").alias("w"), season_of_month(F.month("d")).alias("s")).first()
    assert (r.m, r.n, r.m2, r.q, r.w, r.s) == ("September", "Wednesday", "September", "Q3", 3, "Autumn")


def test_completed_years(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29), dt.date(2025, 2, 28)),
                                (dt.date(1990, 6, 15), dt.date(2025, 2, 28)),
                                (dt.date(2030, 6, 1), dt.date(2025, 2, 28))], "b date, a date")
    assert [r[0] for r in df.select(completed_years("b", "a")).collect()] == [24, 34, -6]


def test_exact_rounding_halves_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8, 2), (1, 3, 3), (-1, 8, 2), (5, 0, 2), (2, 2000, 3)], "n long, d long, p int")
    got = [r[0] for r in df.select(exact_round_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [0.13, 0.33, -0.13, None, 0.0]
    pct = df.select(exact_round_ratio(F.col("n"), F.col("d"), 3, multiplier=100)).collect()
    assert [r[0] for r in pct] == [12.5, 33.333, -12.5, None, 0.1]


def test_exact_rounding_on_money(spark):
    df = spark.createDataFrame([("300.00", "550.00")], "a string, b string").select(
        F.col("a").cast("decimal(22,2)").alias("a"), F.col("b").cast("decimal(22,2)").alias("b"))
    assert df.select(exact_round_ratio(F.col("a"), F.col("b"), 3, 100)).first()[0] == 54.545

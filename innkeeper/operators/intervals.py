"""Day coverage of date intervals without a range join.

Joining intervals to a calendar with ``BETWEEN`` is a nested loop.  Instead
each interval contributes +w on its first covered day and -w on the day after
its last; the contributions are summed per day (combined map-side, so the
shuffle carries at most one row per group and day from each task), and a
running sum over the change points gives the count for each stretch of days.
Only stretches with a positive count are expanded to days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def coverage_segments(intervals: DataFrame, start: Column, end: Column, lo: Column, hi: Column,
                      groups: list[str] | None = None, weight: Column | None = None) -> DataFrame:
    """Stretches ``[seg_start, seg_end]`` (dates) with a constant positive count.

    ``start``/``end`` are inclusive dates; intervals are clipped to
    ``[lo, hi]``; intervals ending before they start, or with NULL ends, cover
    nothing.  Returns ``groups..., seg_start, seg_end, covered``.
    """
    groups = groups or []
    w = weight if weight is not None else F.lit(1)
    iv = intervals.select(*groups, start.alias("_s"), end.alias("_e"), w.cast("bigint").alias("_w"))
    iv = iv.where(F.col("_s").isNotNull() & F.col("_e").isNotNull() & (F.col("_s") <= F.col("_e")))
    iv = iv.select(*groups, F.greatest("_s", lo).alias("_s"), F.least("_e", hi).alias("_e"), "_w")
    iv = iv.where(F.col("_s") <= F.col("_e"))
    ups = iv.select(*groups, F.col("_s").alias("_day"), F.col("_w").alias("_d"))
    downs = iv.select(*groups, F.date_add("_e", 1).alias("_day"), (-F.col("_w")).alias("_d"))
    deltas = ups.unionByName(downs).groupBy(*groups, "_day").agg(F.sum("_d").alias("_d"))
    # One window partition per group; its size is bounded by the number of
    # days in [lo, hi] + 1, whatever the number of intervals.
    order = Window.partitionBy(*groups).orderBy("_day") if groups else Window.orderBy("_day")
    running = deltas.select(*groups, "_day",
                            F.sum("_d").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("covered"),
                            F.lead("_day").over(order).alias("_next"))
    return (running.where((F.col("covered") > 0) & F.col("_next").isNotNull())
            .select(*groups, F.col("_day").alias("seg_start"), F.date_sub("_next", 1).alias("seg_end"),
                    "covered"))


def coverage_by_day(intervals: DataFrame, start: Column, end: Column, lo: Column, hi: Column,
                    groups: list[str] | None = None, weight: Column | None = None) -> DataFrame:
    """``groups..., day, covered``: the (weighted) number of intervals covering each day."""
    groups = groups or []
    seg = coverage_segments(intervals, start, end, lo, hi, groups, weight)
    return seg.select(*groups, F.explode(F.sequence("seg_start", "seg_end")).alias("day"), "covered")

"""As-of joins by ranges of time.

Facts and versions are ordered together by key and time and cut into ranges of
like size, wherever that falls.  Within a range, each fact takes the last
version before it.  A key that spans several ranges carries its last version
across each border, so neither a key with very many facts nor one with very
many versions ends up in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeeper.session import written


def with_last_version(facts: DataFrame, versions: DataFrame, fact_key: str, at: str, key: str, begins: str,
                      version: str = "version", ranges: int | None = None) -> DataFrame:
    """``facts`` with the last row of ``versions`` for the same key that begins at or
    before ``at``, as the struct ``version``; NULL when there is none.

    Every fact is returned once, with a NULL key or time too.  A version that
    begins exactly at ``at`` counts.  No two versions of a key may begin at the
    same time.  ``ranges`` is the number of parts (default: as many as a
    shuffle has).
    """
    value, fact = F.struct(*versions.columns), F.struct(*facts.columns)
    events = versions.select(F.col(key).alias("_k"), F.col(begins).alias("_t"), F.lit(0).alias("_side"), F.lit(0).cast("long").alias("_tie"), value.alias("_v")).unionByName(
        facts.select(F.col(fact_key).alias("_k"), F.col(at).alias("_t"), F.lit(1).alias("_side"), F.xxhash64(*facts.columns).alias("_tie"), fact.alias("_f")),
        allowMissingColumns=True)
    order = ["_k", "_t", "_side", "_tie"]
    cut = events.repartitionByRange(ranges, *order) if ranges else events.repartitionByRange(*order)
    cut = written(cut.withColumn("_range", F.spark_partition_id()), "time-ranges")

    # Keys on both sides of a border: no more than there are ranges.
    spanning = cut.groupBy("_k").agg(F.min("_range").alias("_lo"), F.max("_range").alias("_hi")).where("_lo < _hi").select("_k")
    ends = (cut.join(F.broadcast(spanning), "_k").groupBy("_k", "_range")
            .agg(F.max_by("_v", F.when(F.col("_side") == 0, F.col("_t"))).alias("_end")))
    before = Window.partitionBy("_k").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.withColumn("_carried", F.last("_end", ignorenulls=True).over(before)).select("_k", "_range", "_carried")

    so_far = Window.partitionBy("_range", "_k").orderBy("_t", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = cut.withColumn("_last", F.last("_v", ignorenulls=True).over(so_far)).where("_side = 1")
    found = found.join(F.broadcast(carried), ["_k", "_range"], "left")
    known = F.col("_t").isNotNull()
    return found.select("_f.*", F.when(known, F.coalesce("_last", "_carried")).alias(version))

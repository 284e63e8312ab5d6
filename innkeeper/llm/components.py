"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeeper.session import checkpoint_root


def release_unused(spark: SparkSession) -> None:
    """Let Spark delete shuffle files and checkpoints that no DataFrame needs
    any more.  Its cleaner acts when the JVM collects garbage, which a job of
    many small steps hardly causes: loops call this once a pass."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every linked node.

    Alternates large-star and small-star steps: each node points its larger,
    then its smaller neighbours at the smallest one it knows, until nothing
    changes.  Steps group by node with a minimum, so a node with very many
    links is combined before the shuffle.  Links with a null end and links of
    a node to itself are ignored.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct().checkpoint())
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.hash("u", "v").cast("long"))).first()
        if state == seen or not state[0]:
            return edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        seen = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = (large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.withColumnRenamed("m", "v")).distinct().checkpoint())

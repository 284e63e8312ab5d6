"""Mixing sources to target weights.

Each source's documents fall into blocks by hash.  A source's target in words
is turned into an exact number of block draws, and a splitting tree deals the
draws of all sources out to the output shards: every node halves its draws by
a multivariate hypergeometric sample, so each shard is a random sample of the
whole mix without replacement.  Shards then take disjoint runs of each
source's permuted blocks and shuffle their documents locally.  Only built-in
functions are used, and every choice is a hash, so reruns agree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innkeeper.session import checkpoint_root, written

WORD = r"[^\x20\x09-\x0D]+"
_FIRST = Window.unboundedPreceding, Window.currentRow


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Target words per source: ``source``, ``source_size``, ``target``.

    Sources in code-point order, null last, take ``weights`` in turn and
    divide ``share`` times all words; a target stops at ``most`` times its
    source's size and the rest is divided again by weight.  One row per
    source passes through one task.
    """
    source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))).cast("int") + 1)
    everything = Window.partitionBy(F.lit(0))
    by_room = everything.orderBy("room", F.col("source").asc_nulls_last())
    return (source.withColumn("weight", weight)
            .withColumn("cap", F.col("source_size") * F.lit(float(most)))
            .withColumn("room", F.col("cap") / F.col("weight"))
            .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
            # The level at which the sources not yet full share what the full ones leave.
            .withColumn("level", (F.col("total") - F.sum("cap").over(by_room.rowsBetween(*_FIRST)) + F.col("cap"))
                        / F.sum("weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
            .withColumn("level", F.max(F.when(F.col("room") >= F.col("level"), F.col("level"))).over(everything))
            .select("source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target")))


def _split(quotas: Column, left: Column, total: Column, node: Column, seed: int) -> Column:
    """Of each source's quota, how many a sample of ``left`` out of ``total``
    draws takes: drawn one by one, in order, without replacement."""
    def one(state: Column, quota: Column) -> Column:
        steps = F.when(quota > 0, F.sequence(F.lit(1), quota)).otherwise(F.array().cast("array<int>"))

        def draw(s: Column, i: Column) -> Column:
            chance = F.pmod(F.xxhash64(F.lit(seed), node, s["total"], i), F.lit(1 << 52)) / F.lit(float(1 << 52))
            hit = F.when(chance * s["total"] < s["left"], 1).otherwise(0)
            return F.struct((s["left"] - hit).cast("int").alias("left"), (s["total"] - 1).cast("int").alias("total"),
                            (s["got"] + hit).cast("int").alias("got"))

        start = F.struct(state["left"].alias("left"), state["total"].alias("total"), F.lit(0).alias("got"))
        end = F.aggregate(steps, start, draw)
        # The draws are kept in one array element so that they are computed once.
        return F.element_at(F.transform(F.array(end), lambda e: F.struct(
            e["left"].alias("left"), e["total"].alias("total"), F.concat(state["out"], F.array(e["got"])).alias("out"))), 1)

    start = F.struct(left.cast("int").alias("left"), total.cast("int").alias("total"), F.array().cast("array<int>").alias("out"))
    return F.aggregate(quotas, start, one, lambda s: s["out"])


def shard_quotas(draws: DataFrame, levels: int, seed: int) -> DataFrame:
    """Deal ``quota`` draws per source out to ``2 ** levels`` shards of equal
    size: ``source``, ``ends`` (running number of draws by shard)."""
    tree = draws.agg(F.sort_array(F.collect_list(F.struct(F.col("source").isNull().alias("none"), "source", "quota"))).alias("rows"))
    tree = tree.select(F.lit(0).alias("node"), F.col("rows").alias("names"), F.transform("rows", lambda r: r["quota"].cast("int")).alias("quotas"))
    for _ in range(levels):
        total = F.aggregate("quotas", F.lit(0), lambda a, x: a + x)
        tree = (tree.withColumn("total", total)
                .withColumn("low", _split(F.col("quotas"), F.floor(F.col("total") / 2), F.col("total"), F.col("node"), seed + _))
                .select("names", F.explode(F.array(
                    F.struct((F.col("node") * 2).alias("node"), F.col("low").alias("quotas")),
                    F.struct((F.col("node") * 2 + 1).alias("node"),
                             F.zip_with("quotas", "low", lambda q, x: q - x).alias("quotas")))).alias("half"))
                .select("half.node", "names", "half.quotas"))
    part = tree.select("node", F.explode(F.arrays_zip("names", "quotas")).alias("x")).select(
        "node", F.col("x.names.source").alias("source"), F.col("x.quotas").alias("quota"))
    sums = lambda xs: F.aggregate(xs, F.array().cast("array<bigint>"), lambda a, x: F.concat(
        a, F.array(F.coalesce(F.element_at(F.when(F.size(a) > 0, a), -1), F.lit(0)) + x["quota"])))
    return part.groupBy("source").agg(sums(F.sort_array(F.collect_list(F.struct("node", "quota")))).alias("ends"))


def _measured(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` with the words of each text and a hash that permutes the rows."""
    return docs.select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in ("size", "_key")],
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", F.xxhash64("text")).alias("_key"))


def _planned(rows: DataFrame, sizes: DataFrame, seed: int, weights: tuple[int, ...], share: float, most: int,
             block_words: int, shard_words: int) -> DataFrame:
    """``rows`` with what the mix takes of each, decided from ``sizes``."""
    targets = source_targets(sizes, weights, share, most).select(
        "source", "source_size", "target",
        F.greatest(F.ceil(F.col("source_size") / block_words), F.lit(1)).alias("blocks"),
        F.round("target").cast("long").alias("quota_words")).checkpoint()
    named = targets.withColumnRenamed("source", "_source")

    def blocked(x: DataFrame) -> DataFrame:
        return (x.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
                .withColumn("_block", F.pmod(F.col("_key"), F.col("blocks"))))

    order = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "_block"), "_block")
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("quota_words") / F.col("source_size"))).otherwise(0)
    blocks = (blocked(sizes.where("size > 0")).groupBy("source", "_block")
              .agg(F.sum("size").alias("words"), F.first("source_size").alias("source_size"), F.first("quota_words").alias("quota_words"))
              .withColumn("copies", copies)
              .withColumn("before", F.sum("words").over(order) - F.col("words"))
              .withColumn("left", F.col("quota_words") - F.col("copies") * F.col("source_size") - F.col("before"))
              .withColumn("draws", F.col("copies") + (F.col("left") > 0).cast("int"))
              .withColumn("last", F.sum("draws").over(order)).select("source", "_block", "words", "copies", "left", "draws", "last")).checkpoint()
    draws = blocks.groupBy("source").agg(F.sum("draws").alias("quota"))
    mixed = targets.agg(F.sum("quota_words")).first()[0] or 0
    levels = max(0, math.ceil(math.log2(max(1, mixed / shard_words))))
    ends = shard_quotas(draws, levels, seed).withColumnRenamed("source", "_source")
    shard_of = lambda k: F.size(F.filter("ends", lambda e: e < k))
    dealt = (blocks.join(ends, F.col("source").eqNullSafe(F.col("_source")))
             .select("_source", F.col("_block").alias("_in"), "words", "copies", "left", F.when(F.col("draws") > 0, F.transform(
                 F.sequence(F.lit(1), F.col("draws")), lambda i: shard_of(F.col("last") - F.col("draws") + i))).otherwise(F.array().cast("array<int>")).alias("shards")))
    # A written table has a known size: Spark sends the blocks to the texts while they are few, not the texts to the blocks.
    dealt = written(dealt, "blocks")
    # Of each source, the block that its target ends in is taken document by document.
    in_block = Window.partitionBy("source", "_block").orderBy("_key", "size")
    cut = (blocked(sizes.where("size > 0"))
           .join(dealt.where("left > 0 and left < words").select("_source", "_in", "left"),
                 F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_in")))
           .withColumn("_before", F.sum("size").over(in_block.rowsBetween(*_FIRST)) - F.col("size"))
           .withColumn("_part", F.least("size", F.greatest(F.col("left") - F.col("_before"), F.lit(0))))
           .groupBy(F.col("_key").alias("_cut_key")).agg(F.sum("_part").alias("_part"), F.count(F.lit(1)).alias("_rows")))
    cut = written(cut, "cut-blocks")
    part = F.coalesce(F.floor(F.col("_part") / F.col("_rows")), F.when(F.col("left") > 0, F.col("size")).otherwise(0))
    taken = F.when(F.col("size") > 0, F.col("copies") * F.col("size") + part).otherwise(0).cast("long")
    shards = F.when(F.col("size") > 0, F.slice("shards", 1, (F.col("copies") + (part > 0).cast("int")).cast("int")))
    return (blocked(rows)
            .join(dealt.withColumnRenamed("_source", "_s"), F.col("source").eqNullSafe(F.col("_s")) & (F.col("_block") == F.col("_in")), "left")
            .join(cut, F.col("_key") == F.col("_cut_key"), "left")
            .select(*[F.col(f"`{c}`") for c in rows.columns], "source_size", "target",
                    taken.alias("taken"), F.coalesce(shards, F.array().cast("array<int>")).alias("shards")))


def plan_mix(docs: DataFrame, seed: int = 17, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: int = 2,
             block_words: int = 100_000, shard_words: int = 20_000_000) -> DataFrame:
    """Decide how many words the mix takes of each document, and in which shards.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are
    ignored.  Returns ``doc_id``, ``source``, ``size`` (words in the text; 0
    for null), ``source_size``, ``target`` (its source's), ``taken`` (words,
    repeats counted) and ``shards`` (one for each copy taken, the last
    possibly in part).  Each source's taken words add up to its target,
    rounded: whole copies of all its documents first, then permuted blocks,
    and the last document is cut.  No document gives more than ``most`` times
    its size.  Null sources form one source, repeated rows count each, and an
    empty table gives an empty plan.
    """
    checkpoint_root(docs.sparkSession)
    sizes = written(_measured(docs.select("doc_id", "source", "text"), seed).drop("text"), "sizes")
    return _planned(sizes, sizes, seed, weights, share, most, block_words, shard_words).drop("_key")


def mix_sources(docs: DataFrame, seed: int = 17, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: int = 2,
                block_words: int = 100_000, shard_words: int = 20_000_000) -> DataFrame:
    """The mixed documents themselves, shard by shard in shuffled order.

    One row for each copy that :func:`plan_mix` takes, with the columns of
    ``docs``; the last copy of a source's last document holds only its first
    words (and ``n_chars``, if there, follows).  Columns named ``size``,
    ``source_size``, ``target``, ``taken`` or ``shards`` are not carried.
    """
    made = {"size", "source_size", "target", "taken", "shards"}
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in made])
    checkpoint_root(docs.sparkSession)
    sizes = written(_measured(docs.select("doc_id", "source", "text"), seed).drop("text"), "sizes")
    planned = _planned(_measured(docs, seed), sizes, seed, weights, share, most, block_words, shard_words)
    copies = planned.select("*", F.posexplode("shards").alias("_copy", "_shard"))
    words = F.least(F.col("size"), F.col("taken") - F.col("_copy") * F.col("size"))
    copies = copies.withColumn("_words", words).withColumn("_place", F.xxhash64(F.lit(seed), "_key", "_copy"))
    # Pieces of a text that is cut: each word with the white space after it.
    pieces = F.split(F.regexp_replace("text", r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    cut = F.col("_words") < F.col("size")
    out = copies.withColumn("text", F.when(cut, F.array_join(F.slice(pieces, F.lit(1), F.col("_words").cast("int")), ""))
                            .otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(cut, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return (out.repartition("_shard").sortWithinPartitions("_shard", "_place")
            .select(*[F.col(f"`{c}`") for c in docs.columns]))

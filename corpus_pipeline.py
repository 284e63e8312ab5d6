"""Prepare the documents of a folder for model training, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; ``run``
writes each result as Parquet and hands it to the next stage.  All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeeper.llm.bpe import encode_documents
from innkeeper.llm.mixing import mix_sources
from innkeeper.llm.ngram_join import keep_one_of_each
from innkeeper.llm.quality import keep_good_documents
from innkeeper.llm.queries import rank_file, read
from innkeeper.llm.templates import drop_recurring_lines
from innkeeper.session import new_work_dir


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, and lines too frequent on their host."""
    return keep_good_documents(docs)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines whose template recurs across documents, and documents left without a word."""
    out = drop_recurring_lines(docs).where(F.col("n_dropped").eqNullSafe(0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return out.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and sample documents so that sources reach their target weights."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return encode_documents(docs, rank_file())


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", drop_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources", mix),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the documents of ``folder``."""
    docs = read(spark, folder, "documents")
    work = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

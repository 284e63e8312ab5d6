"""The corpus operators applied to the tables of one folder.

Each function takes ``(spark, folder)`` and returns a DataFrame over every
row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeeper.llm.bpe import encode_documents
from innkeeper.llm.mixing import plan_mix
from innkeeper.llm.neighbours import nearest_neighbours
from innkeeper.llm.ngram_join import similar_documents
from innkeeper.llm.quality import judge_documents
from innkeeper.llm.quality_network import score_quality
from innkeeper.llm.substrings import remove_repeated_passages
from innkeeper.llm.templates import drop_recurring_lines
from innkeeper.llm.toxicity import score_toxicity
from innkeeper.llm.warc import archive_pages

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def rank_file() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, and whether it is kept."""
    return judge_documents(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.col("removed_words"))


def encode_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return encode_documents(docs, rank_file(), keep_ids=False)


def mix_by_weight(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix of all sources takes of every document."""
    return plan_mix(read(spark, folder, "documents"))


def drop_template_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, how many recur elsewhere, and a digest of the rest."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return drop_recurring_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def group_similar(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similar_documents(read(spark, folder, "documents"))


def remove_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occurred earlier."""
    return remove_repeated_passages(read(spark, folder, "documents")).drop("kept")


def find_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its WARC record gives it back."""
    return archive_pages(read(spark, folder, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def score_toxic_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return score_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"), held_out)


def score_quality_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"), held_out)

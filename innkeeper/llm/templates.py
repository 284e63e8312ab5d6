"""Removal of recurring lines through a tree of line templates.

A line is parsed to a fixed depth: first by its number of tokens, then by its
leading tokens, numbers generalised.  Below that, each third of the remaining
tokens in turn may vary, which gives a line three candidate templates.  A
template that many different texts hold is boilerplate, and its lines are
dropped.  Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeeper.session import written

_GAPS = r"[\x20\x09-\x0D]+"
_PARTS = 3


def _tokens(line: Column) -> Column:
    return F.array_remove(F.split(F.regexp_replace(line, "[0-9]+", "0"), _GAPS), "")


def _templates(tokens: Column, depth: int) -> Column:
    """Hashes of a line's candidate templates; none for a line without tokens."""
    n = F.size(tokens)

    def varying(part: int) -> Column:
        begin = F.lit(depth) + F.floor((n - depth) * part / _PARTS).cast("int")
        end = F.lit(depth) + F.floor((n - depth) * (part + 1) / _PARTS).cast("int")
        return F.xxhash64(F.lit(part), n, F.slice(tokens, F.lit(1), begin), F.slice(tokens, end + 1, n))

    return (F.when(n == 0, F.array().cast("array<bigint>"))
            .when(n < depth + 2 * _PARTS, F.array(F.xxhash64(F.lit(-1), n, tokens)))
            .otherwise(F.array(*[varying(p) for p in range(_PARTS)])))


def recurring_lines(docs: DataFrame, min_texts: int = 10, depth: int = 3) -> DataFrame:
    """Places of the lines to drop: ``doc_id``, ``text_key`` (hash of the text)
    and ``dropped`` (array of line numbers from 0), for documents that have any.

    A line is dropped when one of its templates occurs in ``min_texts``
    different texts or more, except in the first document (lowest ``doc_id``)
    with that template.  Exact copies of a text count once.
    """
    lines = F.transform(F.transform(F.split("text", "\n"), _tokens), lambda x: _templates(x, depth))
    parsed = written(docs.where(F.col("text").isNotNull())
              .select("doc_id", F.xxhash64("text").alias("text_key"), lines.alias("lines")), "lines")
    texts = parsed.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), F.first("lines").alias("lines"))
    counted = (texts.select("doc_id", F.explode(F.array_distinct(F.flatten("lines"))).alias("template"))
               .groupBy("template").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first_doc"))
               .where(F.col("n") >= min_texts).select(F.col("template").alias("recurring"), "first_doc"))
    held = (parsed.select("doc_id", "text_key", F.posexplode("lines").alias("line", "templates"))
            .select("doc_id", "text_key", "line", F.explode("templates").alias("template")))
    return (held.join(counted, F.col("template") == F.col("recurring"))
            .where(~F.col("doc_id").eqNullSafe(F.col("first_doc")))
            .groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("dropped")))


def drop_recurring_lines(docs: DataFrame, min_texts: int = 10, depth: int = 3) -> DataFrame:
    """``docs`` without recurring lines, and ``n_lines`` and ``n_dropped`` beside them.

    ``docs`` needs ``doc_id`` and ``text``; its other columns pass through,
    except ones named ``n_lines`` or ``n_dropped``, which are replaced.  Every
    row stays; a text may end up empty.  A null text stays null, with no
    lines; an empty text is one line without tokens, which is never dropped.
    Repeated rows are treated alike.
    """
    own = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    dropped = recurring_lines(docs, min_texts, depth).select(
        F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), "dropped")
    lines = F.split("text", "\n")
    kept = F.array_join(F.filter(lines, lambda x, i: ~F.array_contains("_dropped", i)), "\n")
    return (docs.select(*[F.col(f"`{c}`") for c in own], F.xxhash64("text").alias("_text_key"))
            .join(dropped.withColumnRenamed("dropped", "_dropped"),
                  F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_text_key") == F.col("_key")), "left")
            .select(*[F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text"
                      else F.col(f"`{c}`") for c in own],
                    F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
                    F.when(F.col("_dropped").isNull(), 0).otherwise(F.size("_dropped")).alias("n_dropped")))

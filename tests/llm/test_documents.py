"""Document operators against brute-force versions on small, partly odd rows."""

import collections
import hashlib
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from innkeeper.llm.mixing import mix_sources, plan_mix
from innkeeper.llm.ngram_join import keep_one_of_each, similar_documents
from innkeeper.llm.quality import judge_documents, keep_good_documents
from innkeeper.llm.substrings import _stretches, remove_repeated_passages
from innkeeper.llm.templates import drop_recurring_lines
from innkeeper.llm.words import chunks

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"


def made_up_rows() -> list[tuple]:
    """Random prose with copies, near copies, a shared passage, and odd texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6)))
    passage = " ".join(word() for _ in range(30))
    texts = []
    base = [word() for _ in range(150)]
    for i in range(60):
        near = list(base)
        for _ in range(rng.randint(0, 9)):
            near[rng.randrange(len(near))] = word()
        texts.append(" ".join(near))
    for i in range(25):
        lines = [" ".join(word() for _ in range(rng.randint(3, 12))) for _ in range(rng.randint(2, 9))]
        texts.append("\n".join([*lines, passage, f"Page {i} of many pages"]))
    texts += [None, "", "  \t\n ", "one two", "One TWO", "a b c d", "x " * 300, texts[0], texts[70], "é ü\n\né ü", "word " * 40_000]
    rows = [(i, t, None, None if i % 11 == 0 else f"s{i % 3}", None if t is None else len(t), "clash") for i, t in enumerate(texts)]
    return rows + [rows[70]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3).cache()


def words(text):
    return (text or "").encode().split()


def test_groups_equal_brute_force(docs):
    sets = {}
    for doc, text, *_ in made_up_rows():
        w = [x.lower() for x in words(text)]
        sets[doc] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    rows = similar_documents(docs).collect()
    assert len(rows) == len(made_up_rows())
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {d: (len(sets[d]), group[d]) for d in sets}
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_repeated_passages_equal_brute_force(docs):
    seen, expected = set(), {}
    for doc, text, *_ in made_up_rows()[:-1]:
        w = words(text)
        gone = set()
        for i in range(len(w) - 19):
            window = tuple(w[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone)
        expected[doc] = len(w), len(gone), hashlib.sha256(kept).hexdigest()
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeated_passages(docs).collect()}
    assert got == expected


def test_windows_fall_into_few_stretches():
    rng = random.Random(5)
    texts = [" ".join(str(rng.randrange(10**6)) for _ in range(n)) for n in (0, 19, 20, 21, 3000)]
    (chunk,) = chunks(pa.array(texts))
    for length in (4, 20):
        _, first, anchors, low, high = _stretches(chunk, length)
        windows = [w for a, b in zip(low, high) for w in range(a, b + 1)]
        assert windows == [w for a, b in zip(first, first[1:]) for w in range(a, b - length + 1)]
        assert len(anchors) == len(low)
    assert len(low) < len(windows) / 6


def test_quality_measures_equal_brute_force(docs):
    rows = {r.doc_id: r for r in judge_documents(docs).collect()}
    for doc, text, *_ in made_up_rows():
        w, found = words(text), collections.Counter()
        runs = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
        found.update(runs)
        repeated = {i + j for i, run in enumerate(runs) if found[run] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if x.encode().split()]
        r = rows[doc]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(w), len(repeated), len(lines) - len(set(lines)))
        assert r.word_chars == sum(len(x.decode()) for x in w)
        assert r.base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w))


def test_documents_of_frequent_lines_are_rejected_but_for_the_first(spark):
    line = "this made up line stands in nearly every document of the host and has twenty words or more in it"
    rows = [(i, f"{line}\nfew words {'abcdefghijklmnopqrstuvwxyz'[i]}", "h") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert [r.doc_id for r in keep_good_documents(docs).collect()] == [0]


def test_recurring_templates_are_dropped(spark):
    rows = [(i, f"Document {i} was printed on page {i} of this book\nown text {chr(97 + i)}") for i in range(12)]
    rows += [(50, None), (51, ""), (52, "Alone here")]
    got = {r.doc_id: r for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0].n_dropped == 0 and got[0].text == rows[0][1]
    assert all(got[i].n_dropped == 1 and got[i].text == f"own text {chr(97 + i)}" for i in range(1, 12))
    assert got[50].text is None and got[51].text == "" and got[52].n_dropped == 0


def test_mix_meets_targets(docs):
    plan = plan_mix(docs, block_words=500, shard_words=5_000).cache()
    for r in plan.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size")).collect():
        assert abs(r.taken - r.target) <= 2 and r.taken <= 2 * r["size"]
    assert plan.where("taken > 2 * size").count() == 0
    assert sorted(map(str, plan.collect())) == sorted(map(str, plan_mix(docs.repartition(5), block_words=500, shard_words=5_000).collect()))
    mixed = mix_sources(docs, block_words=500, shard_words=5_000)
    taken = sum(len(words(r.text)) for r in mixed.collect())
    assert taken == plan.agg(F.sum("taken")).first()[0]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for operator in (similar_documents, keep_one_of_each, remove_repeated_passages, judge_documents, keep_good_documents,
                     drop_recurring_lines, plan_mix, mix_sources):
        assert operator(empty).count() == 0, operator.__name__


@pytest.mark.parametrize("operator", [mix_sources, keep_one_of_each])
def test_texts_are_not_shuffled_to_meet_few_rows(docs, operator):
    plan = operator(docs)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan

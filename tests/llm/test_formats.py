"""Round trips of formats and models: tokens, chats, archives, vectors, labels."""

import base64
import os
import tracemalloc

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from innkeeper.llm import chat
from innkeeper.llm.bpe import SPLIT_PATTERN, ByteBpe
from innkeeper.llm.chat import RewritesHistory, conversation_digests, format_conversations, read_turn, render_turns, turn_pieces
from innkeeper.llm.neighbours import nearest_neighbours
from innkeeper.llm.queries import rank_file
from innkeeper.llm.toxicity import score_toxicity
from innkeeper.llm.warc import read_records, write_archives


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a rank file")
def test_tokens_equal_tiktoken():
    with open(rank_file(), "rb") as f:
        lines = f.read().splitlines()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["", " ", "a  b", "don't stop\n\n now ", "é" * 3000, "x y   z", "<|endoftext|> 𝄞 123456", "the cat sat on the mat " * 50]
    mine = ByteBpe(ranks)
    ids = mine.encode_batch(texts)
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [library.encode_ordinary(t) for t in texts]
    assert [mine.decode(i).decode() for i in ids] == texts


def test_encoder_holds_little_of_a_large_vocabulary():
    encoder = ByteBpe({bytes([b]): b for b in range(256)})
    tracemalloc.start()
    try:
        for at in range(0, 300_000, 10_000):
            text = " ".join(f"w{i}" for i in range(at, at + 10_000))
            assert encoder.decode(encoder.encode_batch([text])[0]).decode() == text
        assert tracemalloc.get_traced_memory()[1] < 80e6
    finally:
        tracemalloc.stop()


# Chat turns made up for these tests.
TURNS = [("user", "a </turn> \\ <turn x>"), ("assistant", "\n"), ("we>ird\\", "")] * 70


def test_turns_are_located_and_read_back():
    pieces = list(turn_pieces(TURNS, render_turns))
    assert "".join(pieces) == render_turns(TURNS)
    assert [read_turn(p)[:2] for p in pieces] == TURNS


def test_templates_with_history():
    numbered = lambda turns: "".join(f"{i}: {t}\n" for i, (_, t) in enumerate(turns))
    assert "".join(turn_pieces(TURNS, numbered)) == numbered(TURNS)
    with pytest.raises(RewritesHistory):
        list(turn_pieces(TURNS, lambda turns: f"{len(turns)} turns"))


def test_late_use_of_history_is_seen():
    with pytest.raises(RewritesHistory):
        list(turn_pieces([("user", str(i)) for i in range(150)], lambda turns: "".join(f"{t}\n" for _, t in turns[-100:])))
    # Made up: a template that fills in the first turn's text.
    filled = lambda turns: "".join(turns[0][1] if t == "?" else t for _, t in turns)
    turns = [("system", "Ann"), *[("user", "a")] * 90, ("user", "?")]
    assert "".join(turn_pieces(turns, filled)) == filled(turns)


def test_conversations(spark):
    rows = [(1, 1, "assistant", "yes"), (1, 0, "user", None), (2, None, None, "x"), (None, 0, "assistant", "é"), (1, 1, "assistant", "yes")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in conversation_digests(format_conversations(turns)).collect()}
    assert got == {1: (3, 6), 2: (1, 0), None: (1, 1)}
    assert conversation_digests(format_conversations(turns.limit(0))).count() == 0


def test_default_template_is_compared_with_its_earlier_output(spark, monkeypatch):
    monkeypatch.setattr(chat, "render_turns", lambda turns: f"{len(turns)} turns")
    turns = spark.createDataFrame([(1, i, "user", "made up") for i in range(2)], "conv_id long, turn long, role string, text string")
    with pytest.raises(Exception, match="RewritesHistory"):
        format_conversations(turns, chat.render_turns).collect()


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "u", "same"), (5, "v", "same"), (3, None, None), (None, "w\r\nx", "same"), (4, "y", "WARC/1.1\r\n\r\n" * 9), (2, "z", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    index = write_archives(pages, str(tmp_path / "a"))
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, None if r.payload is None else bytes(r.payload).decode()) for r in read_records(index).collect()}
    assert got == {1: ("revisit", 5, 4, None), 5: ("response", None, 4, "same"), 3: ("response", None, 0, ""), None: ("response", None, 4, "same"),
                   4: ("response", None, 108, rows[4][2]), 2: ("revisit", 3, 0, None)}
    assert [r.page_id for r in read_records(index.where("page_id = 5")).collect()] == [5]


def test_neighbours_reach_nine_tenths(spark):
    rng = np.random.default_rng(1)
    data = rng.standard_normal((1500, 24))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    odd = [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (None, rows[0][1]), (9003, [1.0, None])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).collect():
        got.setdefault(r.query_id, {})[r.vec_id] = r.score
    unit = data / np.linalg.norm(data, axis=1)[:, None]
    hits = 0
    for q, found in got.items():
        cosines = unit @ unit[q]
        assert all(abs(cosines[i] - score) < 1e-9 for i, score in found.items())
        cosines[q] = -2
        hits += len(set(np.argsort(-cosines)[:5].tolist()) & set(found))
    assert len(got) == 30 and hits >= 0.9 * 150


def test_repeated_vectors_count_once(spark):
    data = np.random.default_rng(2).standard_normal((60, 8))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    repeated = spark.createDataFrame(rows * 6, "vec_id long, embedding array<double>").coalesce(1)
    asked = vectors.where("vec_id < 10")
    once = sorted(tuple(r)[:3] for r in nearest_neighbours(vectors, asked).collect())
    assert len(once) == 50
    assert sorted(tuple(r)[:3] for r in nearest_neighbours(repeated, asked).collect()) == once


def test_toxic_texts_are_found(spark):
    # Insults made up for the test.
    rows = [(i, f"plain words number{i} here " + ("grumblefoo you " if i % 4 == 0 else "friend "), int(i % 4 == 0)) for i in range(200)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (3, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in score_toxicity(docs, labels, F.col("doc_id") % 5 == 0).collect()}
    assert len(got) == 202 and all(got[i].predicted == y for i, _, y in rows)
    assert got[900].predicted == got[901].predicted == 0
    assert score_toxicity(docs, labels.limit(0), F.lit(False)).where("score > 0").count() == 0

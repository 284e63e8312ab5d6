"""Quality network, hard negatives and conversation repair against brute force or held-out labels."""

import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from innkeeper.llm import hard_negatives
from innkeeper.llm.conversation_repair import REROLE, DELETE, INSERT, repair_conversations, repair_digests
from innkeeper.llm.hard_negatives import mine_hard_negatives
from innkeeper.llm.quality_network import score_quality


# ------------------------------------------------------------ quality

def made_up_documents() -> tuple[list[tuple], list[tuple]]:
    """Plain words (good) and shouted ones (bad), with odd rows."""
    rng = random.Random(5)
    docs, labels = [], []
    for i in range(400):
        words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(rng.randint(20, 200))]
        good = i % 4 > 0
        docs.append((i, " ".join(words) if good else "!! ".join(words).upper(), "clash"))
        labels.append((i, int(good), "clash"))
    docs += [(400, None, ""), (401, "", ""), (402, "é", ""), (403, "good words " * 200_000, ""), docs[1], (None, "a b", "")]
    return docs, labels + [(1, 1, ""), (400, None, ""), (None, 1, "")]


def test_quality_of_held_out_texts(spark):
    docs, labels = made_up_documents()
    docs = spark.createDataFrame(docs, "doc_id long, text string, score string").repartition(3)
    labels = spark.createDataFrame(labels, "doc_id long, quality int, text string")
    rows = score_quality(docs, labels, F.col("doc_id") % 5 == 0).collect()
    assert len(rows) == 406
    held = [r for r in rows if r.held_out and r.doc_id < 400]
    assert len(held) == 80 and all(r.predicted == int(r.doc_id % 4 > 0) for r in held)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in rows)
    assert len({r.score for r in rows if r.doc_id in (400, 401)}) == 1
    assert len({r.score for r in rows if r.doc_id == 1}) == 1
    assert next(r.predicted for r in rows if r.doc_id == 403) == 1


def test_quality_without_rows_or_labels(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert len({r.score for r in score_quality(docs, labels, F.lit(False)).collect()}) == 1
    assert score_quality(docs.limit(0), labels, F.lit(False)).count() == 0


# ----------------------------------------------------- hard negatives

def brute_negatives(rows: list[tuple], is_anchor) -> set[tuple]:
    known = {}
    for i, v, y in rows:
        if i is not None and v and y is not None and all(x is not None and np.isfinite(x) for x in v):
            known[i] = max(known.get(i, (y, v)), (y, v))
    vectors = {i: np.floor(np.float32(v).astype(float) * 256).astype(np.int64) for i, (_, v) in known.items()}
    out = set()
    for a in filter(is_anchor, known):
        scored = sorted((-int(vectors[a] @ vectors[i]), i) for i in known if i != a and len(vectors[i]) == len(vectors[a]))
        for s, p in [x for x in scored if known[x[1]][0] == known[a][0]][:5]:
            fits = [(n, i) for n, i in scored if known[i][0] != known[a][0] and 50 * -s <= 100 * -n <= 95 * -s][:3]
            out |= {(a, p, r + 1, i, -s, -n) for r, (n, i) in enumerate(fits)}
    return out


@pytest.mark.parametrize("stride", [7, 2048])
def test_negatives_equal_brute_force(spark, monkeypatch, stride):
    monkeypatch.setattr(hard_negatives, "STRIDE", stride)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "PACK_ROWS", 9)
    rng = np.random.default_rng(1)
    middles = rng.standard_normal((6, 12))
    rows = [(i, (middles[i % 6] + 0.5 * rng.standard_normal(12)).astype(np.float32).tolist(), int(i * 7 % 4)) for i in range(400)]
    nan = float("nan")
    rows += [(400 + i, rows[i][1], i % 4) for i in range(30)]  # ties
    rows += [rows[3], (3, rows[4][1], 0), (500, None, 1), (510, [], 1), (520, [nan] * 12, 1), (530, [None] * 12, 1), (540, rows[0][1], None), (None, rows[0][1], 1),
             (550, [0.0] * 12, 1), (560, [1.0, 2.0], 1), (561, [1.0, 1.9], 1), (562, [1.0, 1.0], 2)]
    vectors = spark.createDataFrame([(*r, 5) for r in rows], "vec_id long, embedding array<float>, label int, rank int").repartition(3)
    found = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(map(tuple, found))) and set(map(tuple, found)) == brute_negatives(rows, lambda i: i % 10 == 0)


def test_negatives_of_an_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), F.lit(True)).count() == 0


# ------------------------------------------------ conversation repair

def brute_repair(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Least (cost, edits) over every sequence of edits with up to two inserts in a row."""
    faults, seen = [], set()
    for role, text in turns:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("b" if not end else "d" if (role, text) in seen else "" if end in ".!?" else "t")
        seen.add((role, text))
    best = None
    for kinds in itertools.product("KRD", repeat=len(turns)):
        for inserts in itertools.product(range(3), repeat=len(turns) + 1):
            cost, audit, out = 0, "", []
            for i in range(len(turns) + 1):
                cost, audit, out = cost + INSERT * inserts[i], audit + "I" * inserts[i], out + [(None, "")] * inserts[i]
                if i == len(turns):
                    break
                audit += kinds[i]
                if kinds[i] == "D":
                    cost += DELETE
                    continue
                if faults[i] in ("b", "d"):
                    cost += 1000
                cost += (faults[i] == "t") + REROLE * (kinds[i] == "R")
                out.append((turns[i][0] if kinds[i] == "K" else None, turns[i][1]))
            lead = bool(out) and (out[0][0] or "")[:1] == "s"
            wanted = [None] * lead + ["user", "assistant"] * ((len(out) - lead) // 2)
            if len(wanted) != len(out) or len(out) == lead == 1 or any(r is not None and w is not None and r[:1] != w[0] for (r, _), w in zip(out, wanted)):
                continue
            if best is None or (cost, audit) < best[:2]:
                best = cost, audit, "\n".join(f"{r if r is not None else w}:{t}" for (r, t), w in zip(out, wanted))
    return best


def test_repairs_equal_brute_force(spark):
    # Made-up turns with every fault.
    rng = random.Random(2)
    talks = {i: [(rng.choice(["user", "assistant", "system", "tool", "user", "assistant"]), rng.choice(["Yes.", "No", " ", "Why?", "Ok!", "a."]))
                 for _ in range(rng.randint(1, 4))] for i in range(150)}
    rows = [(c, t, role, text, "clash") for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string").repartition(3)
    found = {r.conv_id: r for r in repair_digests(turns, turns).collect()}
    assert found.keys() == talks.keys()
    for conv, talk in talks.items():
        cost, audit, text = brute_repair(talk)
        row = found[conv]
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), talk


def test_repair_of_odd_conversations(spark):
    # Made-up turns: nulls, repeats, gaps, and one long conversation of one role.
    rows = [(1, None, "user", "Hi."), (1, 3, None, None), (1, 7, "assistant", "Yes."), (None, 0, "user", "A."), (None, 0, "user", "A."), (3, None, "user", "x.")]
    rows += [(2, t, "user", f"Turn {t}. " + "long " * 2000 + ".") for t in range(301)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    repairs, repaired = repair_conversations(turns)
    found = {r.conv_id: r for r in repairs.collect()}
    assert (found[1].gaps, found[1].blank, found[1].illegal, found[1].cost, found[1].audit) == (3, 1, 2, 3, "KDK")
    assert (found[None].duplicate, found[None].audit, found[None].gaps) == (1, "KDI", 0)
    assert found[3].gaps == 0 and found[2].cost == 302 and len(found[2].audit) >= 301
    roles = [r.role for r in repaired.where("conv_id = 2").orderBy("place").collect()]
    assert roles == ["user", "assistant"] * (len(roles) // 2)
    extra = spark.createDataFrame([(9,)], "conv_id long")
    row = repair_digests(turns, extra).first()
    assert tuple(row)[:8] == (9, 0, 0, 0, 0, 0, 0, "") and row.repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert repair_digests(turns.limit(0), extra.limit(0)).count() == 0

"""Groups of near copies that other documents share text with, against brute force."""

import random

import pytest

from innkeeper.llm import ngram_join
from innkeeper.llm.ngram_join import similar_documents


def made_up_words(rng: random.Random, number: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=6)) for _ in range(number)]


def near_copy(rng: random.Random, text: list[str], changes: int) -> list[str]:
    out = list(text)
    for at in rng.sample(range(len(out)), changes):
        out[at] = made_up_words(rng, 1)[0]
    return out


def quoted_in_longer_documents() -> list[list[str]]:
    """Pairs of near copies, and documents of four times their length that quote them."""
    rng, texts = random.Random(11), []
    for _ in range(40):
        base = made_up_words(rng, 250)
        texts += [near_copy(rng, base, 2) for _ in range(2)]
        texts += [made_up_words(rng, 400) + base + made_up_words(rng, 350) for _ in range(5)]
    return texts


def with_a_shared_passage() -> list[list[str]]:
    """Pairs of near copies of which about 30% is a passage that others hold too."""
    rng, texts = random.Random(12), []
    for _ in range(150):
        passage = made_up_words(rng, 80)
        base = passage + made_up_words(rng, 170)
        texts += [near_copy(rng, base, 2) for _ in range(2)]
        texts += [passage + made_up_words(rng, 170) for _ in range(10)]
    return texts


def least_of_group(texts: list[list[str]]) -> dict[int, int]:
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    holders = {}
    for i, grams in enumerate(sets):
        for g in grams:
            holders.setdefault(g, []).append(i)
    group = list(range(len(texts)))
    for a, b in sorted({(a, b) for held in holders.values() for a in held for b in held if a < b}):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return dict(enumerate(group))


@pytest.mark.parametrize("make", [quoted_in_longer_documents, with_a_shared_passage])
def test_near_copies_meet_whatever_others_share_with_them(spark, make):
    texts = make()
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in similar_documents(docs).collect()} == least_of_group(texts)


def test_a_large_family_is_compared_in_blocks(spark, monkeypatch):
    """Frequent n-grams are indexed in pairs, and near copies on both sides of the threshold are split over tasks."""
    monkeypatch.setattr(ngram_join, "FREQUENT", 4)
    monkeypatch.setattr(ngram_join, "BLOCK", 8_000)
    rng = random.Random(13)
    base = made_up_words(rng, 200)
    texts = [near_copy(rng, base, rng.randint(1, 9)) for _ in range(90)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    expected = least_of_group(texts)
    assert 1 < len(set(expected.values())) < 90
    assert {r.doc_id: r.component_id for r in similar_documents(docs).collect()} == expected

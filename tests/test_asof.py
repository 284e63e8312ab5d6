"""As-of joins by ranges against a search in sorted lists."""

import bisect
import datetime as dt
import random

import pytest

from innkeeper.operators.asof import with_last_version

T = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("ranges", [1, 7, 40])
def test_last_version_equals_a_search(spark, ranges):
    rng = random.Random(ranges)
    minute = lambda n: T + dt.timedelta(minutes=n)
    # One key holds most versions, another most facts; some keys have only one side.
    begins = {"many": sorted(rng.sample(range(20_000), 4_000)), "few": [5_000, 9_000], "alone": [3]}
    versions = [(k, minute(t), f"{k}{t}") for k, times in begins.items() for t in times]
    facts = [(i, rng.choice(["many", "few", "few", "few", "none", None]), None if i % 97 == 0 else minute(rng.randrange(20_000))) for i in range(6_000)]
    facts += [(9_000 + i, "few", minute(9_000)) for i in range(300)] + [(1, "few", minute(4_999))]
    left = spark.createDataFrame(facts, "id long, k string, at timestamp_ntz").repartition(3)
    right = spark.createDataFrame(versions, "k string, begins timestamp_ntz, name string")
    found = with_last_version(left, right, "k", "at", "k", "begins", ranges=ranges).collect()

    def want(k, at):
        place = 0 if at is None else bisect.bisect_right(begins.get(k, []), (at - T).total_seconds() // 60)
        return f"{k}{begins[k][place - 1]}" if place else None

    assert sorted(((r.id, r.version and r.version.name) for r in found), key=str) == sorted(((i, want(k, at)) for i, k, at in facts), key=str)


def test_empty_sides(spark):
    left = spark.createDataFrame([(1, "a", T)], "id long, k string, at timestamp_ntz")
    right = spark.createDataFrame([("a", T, "x")], "k string, begins timestamp_ntz, name string")
    assert with_last_version(left, right.limit(0), "k", "at", "k", "begins").first().version is None
    assert with_last_version(left.limit(0), right, "k", "at", "k", "begins").count() == 0

"""Validation, point-in-time lookups, copies, coverage and sampling."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from innkeeper.operators import facts as facts_module
from innkeeper.operators.changes import assign_weighted, sample_keys
from innkeeper.operators.facts import attach_version, with_row_ids
from innkeeper.operators.intervals import coverage_by_day
from innkeeper.operators.joins import split_hot_left_join
from innkeeper.operators.quality import reject_counts, validate
from innkeeper.operators.scd import OPEN_END
from innkeeper.specs import HistorySpec, Lookup, ParentCheck, StageSpec
from pyspark.sql.types import DecimalType, StringType, StructField, StructType, TimestampNTZType

T = dt.datetime(2024, 1, 1)


def test_validation_quarantines_with_reasons(spark):
    schema = StructType([StructField("id", StringType()), StructField("room", StringType()),
                         StructField("amount", DecimalType(12, 2)), StructField("created_at", TimestampNTZType())])
    spec = StageSpec("t", schema, date_columns=("created_at",), non_negative=("amount",),
                     parents=(ParentCheck("room", "rooms", "room"),), change_column="created_at")
    rows = [("a", "r1", Decimal("0.00"), T), ("b", "r1", Decimal("-1.00"), T), ("c", None, Decimal("5.00"), T),
            ("d", "r9", Decimal("5.00"), T), ("e", "r1", Decimal("5.00"), None), ("f", "r1", Decimal("5.00"), T),
            ("f", "r1", Decimal("5.00"), T)]
    df = spark.createDataFrame(rows, schema)
    rooms = spark.createDataFrame([("r1",), ("r1",), (None,)], "room string")
    res = validate(df, spec, {"rooms": rooms})
    assert sorted(r.id for r in res.accepted.collect()) == ["a", "f", "f"]
    reasons = {r.id: sorted(r.reasons) for r in res.rejected.collect()}
    assert reasons == {"b": ["negative"], "c": ["null"], "d": ["orphan"], "e": ["date", "null"]}
    counts = {r.rule: r.rejected_rows for r in reject_counts(res.checked, spec).collect()}
    assert counts == {"null": 2, "date": 1, "negative": 1, "orphan": 1}


def test_lookup_takes_later_version_on_boundary(spark):
    spec = HistorySpec("d", "k", ("v",), "sk")
    hist = spark.createDataFrame([(1, "a", "x", T, T + dt.timedelta(hours=2), False),
                                  (2, "a", "y", T + dt.timedelta(hours=2), OPEN_END, True)],
                                 "sk long, k string, v string, valid_from timestamp_ntz, valid_to timestamp_ntz, "
                                 "is_active boolean")
    facts = spark.createDataFrame([("a", T + dt.timedelta(hours=2)), ("a", T - dt.timedelta(hours=1)),
                                   ("a", T + dt.timedelta(hours=1))], "k string, at timestamp_ntz")
    lk = Lookup("x", "d", "k")
    got = sorted((r.at, r.sk) for r in attach_version(facts, hist, spec, lk, "at").collect())
    assert [g[1] for g in got] == [None, 1, 2]
    closed = attach_version(facts, hist, spec, lk, "at", boundary="closed")
    assert closed.count() == 4


def test_only_long_histories_are_joined_by_ranges(spark, monkeypatch):
    monkeypatch.setattr(facts_module, "LONG_HISTORY", 5)
    ranged = []
    by_ranges = facts_module.with_last_version
    monkeypatch.setattr(facts_module, "with_last_version", lambda facts, *args: ranged.append(facts) or by_ranges(facts, *args))
    hours = [T + dt.timedelta(hours=h) for h in range(12)]
    versions = [(i, "long", hours[i], hours[i + 1]) for i in range(9)] + [(20, "short", hours[1], hours[4]), (21, "short", hours[6], OPEN_END)]
    hist = spark.createDataFrame(versions, "sk long, k string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    facts = spark.createDataFrame([(k, h) for k in ("long", "short", "none", None) for h in [*hours, None]], "fk string, at timestamp_ntz")
    spec, lookup = HistorySpec("d", "k", (), "sk"), Lookup("x", "d", "fk")
    pairs = lambda rows: sorted(((r.fk, r.at, r.sk) for r in attach_version(facts, rows, spec, lookup, "at", broadcast_rows=0).collect()), key=str)
    valid = lambda rows: sorted(((f.fk, f.at, next((s for s, k, a, b in rows if k == f.fk and f.at and a <= f.at < b), None)) for f in facts.collect()), key=str)
    assert pairs(hist.where("k = 'short'")) == valid(versions[9:]) and not ranged
    assert pairs(hist) == valid(versions)
    assert {r.fk for r in ranged[0].collect()} == {"long"}


def test_split_hot_join_equals_plain_join(spark):
    # Made-up rows: "hot" holds most facts, many of them identical copies;
    # the rest cover null keys, keys with no version and version boundaries.
    rng = random.Random(11)
    hours = [T + dt.timedelta(hours=h) for h in range(-2, 8)]
    facts = [("hot", rng.choice(hours), rng.randint(0, 3)) for _ in range(300)]
    facts += [("hot", hours[2], 0)] * 40 + [("cold", h, 1) for h in hours]
    facts += [(None, hours[3], 2), (None, hours[3], 2), ("none", hours[4], 5)]
    left = spark.createDataFrame(facts, "k string, at timestamp_ntz, n int")
    versions = [("hot", 1, T, T + dt.timedelta(hours=2)), ("hot", 2, T + dt.timedelta(hours=2), OPEN_END),
                ("cold", 3, T - dt.timedelta(hours=1), T + dt.timedelta(hours=3))]
    right = spark.createDataFrame(versions, "rk string, sk long, vf timestamp_ntz, vt timestamp_ntz")
    in_range = (F.col("vf") <= F.col("at")) & (F.col("at") < F.col("vt"))
    plain = left.join(right, (F.col("k") == F.col("rk")) & in_range, "left")
    split = split_hot_left_join(left, right, "k", "rk", in_range, hot_rows=50)
    key = lambda r: tuple((v is None, str(v)) for v in r)
    assert sorted(split.select(*plain.columns).collect(), key=key) == sorted(plain.collect(), key=key)
    assert split.count() == len(facts)


def test_copies_get_distinct_stable_ids(spark):
    df = spark.createDataFrame([("a", 1)] * 5 + [("b", 1)] * 2, "k string, n int")
    ids = [r.rid for r in with_row_ids(df, "rid", ["k", "n"]).collect()]
    again = [r.rid for r in with_row_ids(df.repartition(3), "rid", ["k", "n"]).collect()]
    assert len(set(ids)) == 7 and set(ids) == set(again)


def test_coverage_matches_brute_force(spark):
    rng = random.Random(3)
    base = dt.date(2024, 1, 1)
    rows = []
    for _ in range(60):
        s = base + dt.timedelta(days=rng.randint(-5, 40))
        e = s + dt.timedelta(days=rng.randint(-2, 9))
        rows.append((rng.choice(["a", "b"]), s, e, rng.randint(1, 3)))
    df = spark.createDataFrame(rows, "g string, s date, e date, w long")
    lo, hi = dt.date(2024, 1, 1), dt.date(2024, 1, 31)
    got = {(r.g, r.day): r.covered for r in
           coverage_by_day(df, F.col("s"), F.col("e"), F.lit(lo), F.lit(hi), ["g"], F.col("w")).collect()}
    want = {}
    for g, s, e, w in rows:
        d = max(s, lo)
        while d <= min(e, hi):
            want[(g, d)] = want.get((g, d), 0) + w
            d += dt.timedelta(days=1)
    assert got == want


def test_sample_is_exact_and_matches_sorting(spark):
    import hashlib
    keys = [f"k{i:04d}" for i in range(500)]
    df = spark.createDataFrame([(k,) for k in keys] + [("k0001",)], "k string")
    got = {r.k: r.sampled for r in sample_keys(df, "k", 37, seed=5).collect()}
    order = sorted(keys, key=lambda k: (int(hashlib.md5(f"5:{k}".encode()).hexdigest()[:8], 16), k))
    assert {k for k, s in got.items() if s} == set(order[:37])
    assert len(got) == 500
    assert all(sample_keys(df, "k", 1000, seed=5).select("sampled").toPandas()["sampled"])


def test_weighted_assignment_follows_weights(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("k"))
    out = assign_weighted(df, "k", [("a", 3), ("b", 5), ("c", 2)], seed=1)
    shares = {r.label: r["count"] / 20000 for r in out.groupBy("label").count().collect()}
    assert abs(shares["a"] - 0.3) < 0.02 and abs(shares["b"] - 0.5) < 0.02 and abs(shares["c"] - 0.2) < 0.02

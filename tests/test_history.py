"""Type 2 histories: hand-derived cases, a sequential model and merges."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from innkeeper.operators.scd import OPEN_END, build_history, deciding_rows, merge_history
from innkeeper.specs import HistorySpec

SPEC = HistorySpec("d", "k", ("v",), "sk", changed_at="t", loaded_at="l", active_flag="live")
SCHEMA = "k string, v string, live boolean, t timestamp_ntz, l timestamp_ntz"
T0 = dt.datetime(2024, 1, 1)


def at(n):
    return T0 + dt.timedelta(hours=n)


def events(spark, rows):
    """rows: (key, value or None, time, load, live)."""
    return spark.createDataFrame([(k, v, live, at(t), at(l)) for k, v, t, l, live in rows], SCHEMA)


def versions(df):
    out = []
    for r in df.orderBy("k", "valid_from").collect():
        end = None if r.valid_to == OPEN_END else (r.valid_to - T0).total_seconds() / 3600
        out.append((r.k, r.v, (r.valid_from - T0).total_seconds() / 3600, end, r.is_active))
    return out


def live(k, v, t, load=None):
    return (k, v, t, t if load is None else load, True)


def gone(k, t, load=None):
    return (k, None, t, t if load is None else load, False)


def test_several_versions_in_one_batch(spark):
    h = build_history(events(spark, [live("a", "x", 1), live("a", "y", 2), live("a", "x", 3)]), SPEC)
    assert versions(h) == [("a", "x", 1, 2, False), ("a", "y", 2, 3, False), ("a", "x", 3, None, True)]


def test_no_op_change(spark):
    h = build_history(events(spark, [live("a", "x", 1), live("a", "x", 2)]), SPEC)
    assert versions(h) == [("a", "x", 1, None, True)]


def test_soft_delete(spark):
    h = build_history(events(spark, [live("a", "x", 1), gone("a", 2)]), SPEC)
    assert versions(h) == [("a", "x", 1, 2, False)]


def test_delete_before_first_version(spark):
    h = build_history(events(spark, [gone("a", 1), live("a", "x", 2)]), SPEC)
    assert versions(h) == [("a", "x", 2, None, True)]


def test_return_after_delete(spark):
    rows = [live("a", "x", 1), gone("a", 2), live("a", "y", 3)]
    assert versions(build_history(events(spark, rows), SPEC)) == [("a", "x", 1, 2, False), ("a", "y", 3, None, True)]
    closed = HistorySpec("d", "k", ("v",), "sk", changed_at="t", loaded_at="l", active_flag="live", revive=False)
    assert versions(build_history(events(spark, rows), closed)) == [("a", "x", 1, 2, False)]


def test_replayed_rows_change_nothing(spark):
    rows = [live("a", "x", 1), live("a", "y", 2)]
    once = versions(build_history(events(spark, rows), SPEC))
    twice = versions(build_history(events(spark, rows + [live("a", "y", 2, load=5)]), SPEC))
    assert once == twice == [("a", "x", 1, 2, False), ("a", "y", 2, None, True)]


def test_change_to_null_is_a_change(spark):
    h = build_history(events(spark, [live("a", "x", 1), live("a", None, 2)]), SPEC)
    assert versions(h) == [("a", "x", 1, 2, False), ("a", None, 2, None, True)]


def test_same_instant_latest_load_wins(spark):
    h = build_history(events(spark, [live("a", "x", 1, load=1), live("a", "y", 1, load=3), live("a", "z", 1, load=2)]),
                      SPEC)
    assert versions(h) == [("a", "y", 1, None, True)]


def test_surrogate_keys_are_stable(spark):
    rows = [live("a", "x", 1), live("a", "y", 2), live("b", "x", 1)]
    one = {(r.k, r.valid_from): r.sk for r in build_history(events(spark, rows), SPEC).collect()}
    two = {(r.k, r.valid_from): r.sk for r in build_history(events(spark, list(reversed(rows))), SPEC).collect()}
    assert one == two and len(set(one.values())) == 3


def model(rows):
    """Sequential reading of the rules: one event per instant, then a walk."""
    def rank(v):
        return (0,) if v is None else (1, v)
    out = []
    for key in sorted({r[0] for r in rows}):
        best = {}
        for k, v, t, load, is_live in rows:
            if k != key:
                continue
            cand = (load, rank(v), is_live, v)
            if t not in best or cand[:3] > best[t][:3]:
                best[t] = cand
        cur = None
        for t in sorted(best):
            _, _, is_live, v = best[t]
            if is_live:
                if cur is None:
                    cur = [v, t]
                elif cur[0] != v:
                    out.append((key, cur[0], cur[1], t, False))
                    cur = [v, t]
            elif cur is not None:
                out.append((key, cur[0], cur[1], t, False))
                cur = None
        if cur is not None:
            out.append((key, cur[0], cur[1], None, True))
    return sorted(out, key=lambda r: (r[0], r[2]))


row_strategy = st.tuples(st.sampled_from(["a", "b"]), st.sampled_from(["x", "y", None]),
                         st.integers(0, 6), st.integers(0, 9), st.booleans())


@settings(max_examples=25, deadline=None)
@given(st.lists(row_strategy, min_size=1, max_size=12))
def test_history_matches_sequential_model(spark, rows):
    got = versions(build_history(events(spark, rows), SPEC))
    assert got == [(k, v, float(f), None if e is None else float(e), a) for k, v, f, e, a in model(rows)]


@settings(max_examples=15, deadline=None)
@given(st.lists(row_strategy, min_size=1, max_size=12), st.integers(0, 9))
def test_merge_at_any_cut_equals_full_build(spark, rows, cut):
    df = events(spark, rows)
    full = build_history(df, SPEC)
    old = df.where(F.col("l") <= F.lit(at(cut)))
    new = df.where(F.col("l") > F.lit(at(cut)))
    merged = merge_history(build_history(old, SPEC), df, new, SPEC)
    cols = ["sk", "k", "v", "valid_from", "valid_to", "is_active"]
    assert sorted(map(tuple, merged.select(cols).collect()), key=str) == \
        sorted(map(tuple, full.select(cols).collect()), key=str)


def test_history_of_decided_rows_is_that_of_all_rows(spark):
    rows = [live("a", "x", 1), live("a", "y", 1, load=4), live("a", "y", 2), gone("a", 3), gone("a", 3), live("b", None, 1), ("b", "z", 2, 2, None)]
    df = events(spark, rows)
    assert versions(build_history(deciding_rows(df, SPEC), SPEC, decided=True)) == versions(build_history(df, SPEC))

"""Keyless rows and deduplication semantics."""

from __future__ import annotations

import datetime as dt

import pytest

from logferry.operators.cleaning import dedup_by_keys, drop_null_key, first_per_key

T = dt.datetime(2025, 2, 10)
SCHEMA = "k string, e string, kafka_timestamp timestamp, kafka_partition int, kafka_offset bigint, w int"


@pytest.fixture(scope="module")
def rows(spark):
    data = [("a", "x", T, 0, 5, 1), ("a", "x", T, 0, 3, 1), ("a", "x", T - dt.timedelta(seconds=1), 1, 9, 1),
            ("A", "x", T, 0, 1, 1), ("a ", "x", T, 0, 2, 1), (None, "x", T, 2, 1, 1),
            (None, "x", T, 2, 0, 1), ("", "x", T, 3, 0, 1), ("a", None, T, 3, 1, 1),
            ("a", None, T, 3, 2, 1), ("a", "x", T, 0, 4, 2)]
    return spark.createDataFrame(data, SCHEMA)


def test_drop_null_key_keeps_empty_strings(rows):
    kept = drop_null_key(rows, "k").collect()
    assert len(kept) == 9 and any(r["k"] == "" for r in kept)
    assert drop_null_key(rows, None).count() == rows.count()


def test_dedup_survivor_and_equalities(rows):
    out = dedup_by_keys(rows, ["k", "e"], scope=("w",))
    got = sorted(((r["w"], r["k"], r["e"], r["kafka_partition"], r["kafka_offset"]) for r in out.collect()),
                 key=repr)
    assert got == sorted([
        (1, "a", "x", 1, 9),      # earliest timestamp wins
        (1, "A", "x", 0, 1), (1, "a ", "x", 0, 2), (1, "", "x", 3, 0),   # exact comparison
        (1, None, "x", 2, 0),     # NULL keys equal each other
        (1, "a", None, 3, 1),
        (2, "a", "x", 0, 4),      # the same key in another window survives too
    ], key=repr)


def test_empty_key_list_keeps_every_row(rows):
    assert dedup_by_keys(rows, []).count() == rows.count()


def test_unknown_key_refused(rows):
    with pytest.raises(ValueError):
        dedup_by_keys(rows, ["ghost"])


def test_group_sizes(rows):
    out = first_per_key(rows, ["k", "e"], scope=("w",), with_copies=True)
    sizes = {(r["w"], r["k"], r["e"]): r["_copies"] for r in out.collect()}
    assert sizes[(1, "a", "x")] == 3 and sizes[(1, None, "x")] == 2 and sizes[(2, "a", "x")] == 1


def test_first_per_key_matches_brute_force(spark):
    """Generated rows with NULL keys, ties in time and repeated keys: survivors equal a sorted pick."""
    from hypothesis import HealthCheck, given, settings, strategies as st

    row = st.tuples(st.sampled_from(["a", "b", "B", " b", None]), st.sampled_from(["x", "y", None]),
                    st.integers(0, 5), st.integers(0, 3), st.integers(0, 50))

    @settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(row, min_size=1, max_size=40, unique_by=lambda r: (r[3], r[4])))
    def check(rows):
        data = [(k, e, T + dt.timedelta(seconds=s), p, o, 1) for k, e, s, p, o in rows]
        df = spark.createDataFrame(data, SCHEMA)
        got = sorted(((r["k"], r["e"], r["kafka_partition"], r["kafka_offset"])
                      for r in dedup_by_keys(df, ["k", "e"]).collect()), key=repr)
        best = {}
        for k, e, ts, p, o, _ in data:
            if (k, e) not in best or (ts, p, o) < best[(k, e)][0]:
                best[(k, e)] = ((ts, p, o), (k, e, p, o))
        assert got == sorted((v[1] for v in best.values()), key=repr)

    check()

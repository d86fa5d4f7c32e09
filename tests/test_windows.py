"""Arrival windows, blocked running maxima and offset gaps against brute-force references."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest

from logferry.operators.log_profiles import late_records, offset_gaps
from logferry.sources.log_table import (arrival_times, distinct_records, previous_offsets, prior_high,
                                        scan_window, tile_windows, with_arrival_time, window_bounds)

T0 = dt.datetime(2025, 2, 10, 0, 0)


def made_up_log(seed=7, partitions=3, records=400):
    """Synthetic log rows: offset gaps, out-of-order timestamps, repeated exports."""
    rng = random.Random(seed)
    rows = []
    for p in range(partitions):
        off, clock = rng.randint(0, 5), T0
        for _ in range(records):
            off += rng.choice([1, 1, 1, 2, 7])
            clock += dt.timedelta(seconds=rng.randint(0, 90))
            ts = clock - dt.timedelta(minutes=rng.choice([0] * 20 + [15, 90, 3000]))
            row = ("t", p, off, ts, 0, b"k%d" % rng.randint(0, 9), b"{}", [])
            rows.append(row)
            if rng.random() < 0.03:
                rows.append(row)
    # One record exactly on each window edge, in a partition of its own.
    rows.append(("t", 9, 0, T0 + dt.timedelta(hours=1), 0, None, None, []))
    rows.append(("t", 9, 1, T0 + dt.timedelta(hours=2), 0, None, None, []))
    return rows


SCHEMA = ("topic string, partition int, offset bigint, timestamp timestamp, timestamp_type int, "
          "key binary, value binary, headers array<struct<key:string,value:binary>>")


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(made_up_log(), SCHEMA)


def brute(rows):
    df = pd.DataFrame(rows, columns=["topic", "partition", "offset", "timestamp", "tt", "key", "value",
                                     "headers"]).drop_duplicates(["topic", "partition", "offset"])
    df = df.sort_values(["topic", "partition", "offset"])
    g = df.groupby(["topic", "partition"])["timestamp"]
    df["arrival"] = g.cummax()
    df["prior"] = g.transform(lambda s: s.cummax().shift(1))
    df["prev"] = df.groupby(["topic", "partition"])["offset"].shift(1)
    return df


@pytest.mark.parametrize("block", [1 << 20, 16, 3])
def test_arrival_time_matches_running_max(log, block):
    ref = brute(made_up_log())
    got = {(r["partition"], r["offset"]): r["arrival_ts"]
           for r in arrival_times(distinct_records(log), block).collect()}
    assert len(got) == len(ref)
    for r in ref.itertuples():
        assert got[(r.partition, r.offset)] == r.arrival.to_pydatetime()


@pytest.mark.parametrize("block", [1 << 20, 5])
def test_prior_high_and_previous_offsets(log, block):
    ref = brute(made_up_log())
    prior = {(r["partition"], r["offset"]): r["high"] for r in prior_high(distinct_records(log), block).collect()}
    prev = {(r["partition"], r["offset"]): r["prev_offset"]
            for r in previous_offsets(distinct_records(log), block).collect()}
    for r in ref.itertuples():
        want = None if pd.isna(r.prior) else r.prior.to_pydatetime()
        assert prior[(r.partition, r.offset)] == want
        assert prev[(r.partition, r.offset)] == (None if pd.isna(r.prev) else int(r.prev))


def test_window_scan_equals_running_max_rule(log):
    ref = brute(made_up_log())
    s, e = T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=2)
    want = {(r.partition, r.offset) for r in ref.itertuples() if s <= r.arrival < e}
    got = {(r["partition"], r["offset"]) for r in scan_window(distinct_records(log), s, e).collect()}
    assert got == want
    assert (9, 0) in got and (9, 1) not in got  # the start edge is in, the end edge out


def test_adjacent_windows_tile_the_log(log):
    recs = distinct_records(log)
    total = recs.count()
    edges = [T0 - dt.timedelta(days=5)] + [T0 + dt.timedelta(hours=h) for h in range(0, 30, 3)]
    edges.append(T0 + dt.timedelta(days=30))
    seen = []
    for a, b in zip(edges, edges[1:]):
        seen += [(r["partition"], r["offset"]) for r in scan_window(recs, a, b).collect()]
    assert len(seen) == len(set(seen)) == total


def test_tiles_agree_with_single_windows(log):
    recs = distinct_records(log)
    s, e = T0, T0 + dt.timedelta(hours=1)
    tiled = tile_windows(with_arrival_time(recs), s, e).collect()
    single = scan_window(recs, s, e).collect()
    assert sorted((r["partition"], r["offset"]) for r in tiled) == \
        sorted((r["partition"], r["offset"]) for r in single)


def test_partition_without_start_is_absent(spark, log):
    far = T0 + dt.timedelta(days=60)
    assert window_bounds(distinct_records(log), far, far + dt.timedelta(hours=1)).count() == 0
    assert scan_window(distinct_records(log), far, far + dt.timedelta(hours=1)).count() == 0


def test_late_records_and_gaps(log):
    ref = brute(made_up_log())
    ref["lag_ms"] = (ref["prior"] - ref["timestamp"]).dt.total_seconds() * 1000
    want = {(r.partition, r.offset) for r in ref.itertuples() if not pd.isna(r.prior) and r.lag_ms > 600000}
    got = {(r["partition"], r["offset"]) for r in late_records(distinct_records(log)).collect()}
    assert got == want
    gaps = {(r["partition"], r["gap_start"], r["missing"]) for r in offset_gaps(distinct_records(log)).collect()}
    want_gaps = {(r.partition, int(r.prev) + 1, int(r.offset - r.prev - 1)) for r in ref.itertuples()
                 if not pd.isna(r.prev) and r.offset > r.prev + 1}
    assert gaps == want_gaps


def test_archive_rewrite_round_trip(spark, log, scratch):
    from logferry.operators.log_profiles import write_archive
    write_archive(log, f"{scratch}/archive", records_per_file=50)
    back = spark.read.parquet(f"{scratch}/archive")
    cols = ["topic", "partition", "offset", "timestamp", "key", "value"]
    assert back.count() == distinct_records(log).count()
    assert back.select(*cols).exceptAll(distinct_records(log).select(*cols)).count() == 0

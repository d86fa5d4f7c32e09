"""Each query with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from logferry.plans import log_jobs, schedule
from tests.frames import duck_rows, spark_rows

SQL_DIR = Path(__file__).resolve().parents[1] / "logferry" / "plans" / "sql"
TABLES = ["log_records", "topic_specs", "load_runs", "table_snapshots", "snapshot_entries",
          "storage_objects"]

JOBS = {
    "log_window_scan": log_jobs.log_window_scan,
    "gap_tolerant_scan": log_jobs.gap_tolerant_scan,
    "window_offset_ranges": log_jobs.window_offset_ranges,
    "partition_offset_bounds": log_jobs.partition_offset_bounds,
    "offset_gaps": log_jobs.offset_gaps,
    "log_archive_dedup": log_jobs.log_archive_dedup,
    "producer_retry_duplicates": log_jobs.producer_retry_duplicates,
    "producer_resends": log_jobs.producer_resends,
    "late_arrivals": log_jobs.late_arrivals,
    "tombstone_counts": log_jobs.tombstone_counts,
    "payload_size_profile": log_jobs.payload_size_profile,
    "partition_skew": log_jobs.partition_skew,
    "hot_keys": log_jobs.hot_keys,
    "key_partition_consistency": log_jobs.key_partition_consistency,
    "approx_heavy_hitters": log_jobs.approx_heavy_hitters,
    "throughput_per_window": log_jobs.throughput_per_window,
    "skip_empty_window": log_jobs.skip_empty_window,
    "resume_pending_windows": schedule.resume_pending_windows,
    "load_freshness": schedule.load_freshness,
    "run_attempt_summary": schedule.run_attempt_summary,
    "double_loaded_slots": schedule.double_loaded_slots,
}


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_query_matches_reference_sql(spark, sf001, duck, name):
    df = JOBS[name](spark, sf001)
    cur = duck.execute((SQL_DIR / f"{name}.sql").read_text())
    duck_cols = [d[0] for d in cur.description]
    expected_rows = cur.fetchall()
    assert set(df.columns) == set(duck_cols), (df.columns, duck_cols)
    got = spark_rows(df, df.columns)
    expected = duck_rows(expected_rows, duck_cols, df.columns)
    assert len(got) == len(expected), (len(got), len(expected))
    assert got == expected

"""Whole loads: counts that reconcile, empty windows, backfills equal to window-by-window loads."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from logferry.plans import ingest
from logferry.plans.load import interval_batches, load_window, window_batch
from logferry.sinks.tables import Lake
from logferry.tables import Tables
from tests.frames import spark_rows

ORDERS = "shop.orders"


def _lake(spark, scratch):
    return Lake(spark, scratch, database_suffix="_" + uuid.uuid4().hex[:8])


def test_window_load_counts_reconcile(spark, sf001, scratch):
    t = Tables(spark, sf001)
    lake = _lake(spark, scratch)
    r = load_window(spark, t.log, t.specs, ORDERS, "2025-02-05", "2025-02-12", lake)
    assert r.status == "loaded" and r.created_table
    assert r.rows_read == r.null_key_dropped + r.duplicates_dropped + r.rows_written
    table = lake.read("lake.raw.shop_orders")
    assert table.count() == r.rows_written
    assert table.where(F.col("order_id").isNull()).count() == 0
    assert table.groupBy("order_id", "event_type").count().where("count > 1").count() == 0
    assert table.select("processed_at").distinct().count() == 1


def test_empty_window_touches_nothing(spark, sf001, scratch):
    t = Tables(spark, sf001)
    lake = _lake(spark, scratch)
    r = load_window(spark, t.log, t.specs, ORDERS, "2030-01-01", "2030-01-02", lake)
    assert r.status == "empty" and r.rows_read == 0
    assert not lake.exists("lake.raw.shop_orders")


def test_backfill_equals_window_by_window(spark, sf0001):
    t = Tables(spark, sf0001)
    start, end = "2025-02-09 06:00:00", "2025-02-09 12:00:00"  # crosses the version-2 switch
    clock = "2025-03-01 00:00:00"
    together = interval_batches(t.log, t.specs, ORDERS, start, end, clock).drop("window_start")
    import datetime as dt
    s = dt.datetime.fromisoformat(start)
    parts = []
    for k in range(36):
        a, b = s + dt.timedelta(minutes=10 * k), s + dt.timedelta(minutes=10 * (k + 1))
        parts.append(window_batch(t.log, t.specs, ORDERS, a, b, clock))
    one_by_one = parts[0]
    for p in parts[1:]:
        one_by_one = one_by_one.unionByName(p, allowMissingColumns=True)
    cols = together.columns
    assert spark_rows(together, cols) == spark_rows(one_by_one.select(*cols), cols)


def test_topics_report_outcomes(spark, sf0001):
    out = {r["topic"]: r for r in ingest.ingest_topics(spark, sf0001).collect()}
    assert out["shop.refunds"]["status"] == "invalid_spec" and out["shop.refunds"]["rows_read"] is None
    for topic, r in out.items():
        if r["status"] == "loaded":
            assert r["rows_read"] == r["null_key_dropped"] + r["duplicates_dropped"] + r["rows_written"]


def test_quarantine_and_loaded_rows_cover_the_span(spark, sf0001):
    t = Tables(spark, sf0001)
    q = ingest.quarantine_rows(t)
    loaded = interval_batches(t.log, t.specs, ORDERS, ingest.SPAN_START, ingest.SPAN_END)
    from logferry.plans.load import windowed_records
    span = windowed_records(t.log, ORDERS, ingest.SPAN_START, ingest.SPAN_END).count()
    assert q.count() + loaded.count() == span
    keys = q.select("kafka_partition", "kafka_offset").intersect(
        loaded.select("kafka_partition", "kafka_offset"))
    assert keys.count() == 0


def test_backfill_with_quarantine_accounts_for_every_record(spark, sf0001, scratch):
    from logferry.plans.load import windowed_records
    t = Tables(spark, sf0001)
    lake = _lake(spark, scratch)
    start, end = "2025-02-08 00:00:00", "2025-02-10 00:00:00"
    table, side = ingest.backfill_with_quarantine(t, lake, ORDERS, start, end)
    loaded, dropped = lake.read(table), lake.read(side)
    assert loaded.count() + dropped.count() == windowed_records(t.log, ORDERS, start, end).count()
    assert set(r["reason"] for r in dropped.select("reason").distinct().collect()) <= {
        "tombstone", "unparseable", "missing_key", "duplicate"}

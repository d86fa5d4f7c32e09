"""Corrections of loaded tables, the order overview, and reports on late and missing rows."""

from __future__ import annotations

import glob
import json
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from logferry.plans import ingest
from logferry.plans.corrections import erase_account, fill_new_columns
from logferry.plans.order_status import order_lifecycle
from logferry.sinks.tables import append, ensure_table
from logferry.specs import InvalidSpec, spec_from_json
from logferry.tables import Tables

NAME = "lake.raw.made_up"
LOG = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"
AT = datetime(2025, 2, 3, 10, tzinfo=timezone.utc)


@pytest.fixture()
def lake(spark, scratch):
    return ingest.fresh_lake(spark, scratch)


def _table(spark, lake, rows, schema):
    frame = spark.createDataFrame(rows, schema)
    ensure_table(lake, NAME, frame)
    append(lake, NAME, frame)


def test_erasing_an_account_leaves_no_row_or_file_of_it(spark, lake, scratch):
    schema = "account_id bigint, kafka_partition int, kafka_offset bigint, event_date date"
    _table(spark, lake, [(7, 0, 0, date(2025, 2, 3)), (8, 0, 1, date(2025, 2, 3)), (None, 0, 2, date(2025, 2, 4)),
                         (7, 0, 3, None), (9, 0, 4, date(2025, 2, 5))], schema)
    log = spark.createDataFrame([("t", 0, i, AT, key, None) for i, key in
                                 enumerate([None, b"acct-8", b"acct-7", b"acct-7", b"acct-77"])], LOG)
    report = erase_account(lake, log, {"t": NAME}, "acct-7", 7).collect()
    assert {tuple(r) for r in report} == {
        ("t", date(2025, 2, 3), 1, 1), ("t", date(2025, 2, 4), 1, 0), ("t", None, 1, 0)}
    files = glob.glob(f"{scratch}/**/*.parquet", recursive=True)
    assert sorted(r[0] for r in spark.read.parquet(*files).select("kafka_offset").collect()) == [1, 4]
    assert sorted(r[0] for r in lake.read(NAME).select("kafka_offset").collect()) == [1, 4]
    assert erase_account(lake, log, {"t": NAME}, "acct-7", 7).count() == 0


def test_new_columns_are_filled_from_the_log(spark, lake):
    schema = "id string, coupon string, items int, kafka_partition int, kafka_offset bigint, event_date date"
    day = date(2025, 2, 3)
    _table(spark, lake, [("a", None, None, 0, 0, day), ("b", "own", None, 0, 1, day), ("c", None, None, 0, 2, day),
                         ("d", None, None, 0, 3, date(2025, 2, 4))], schema)
    spec = spec_from_json(spark, json.dumps({"topic": "t", "fields": [
        {"name": "id", "type": "string"}, {"name": "coupon", "type": "string"}, {"name": "items", "type": "int"}]}))
    payloads = ['{"coupon": "X", "items": 2}', '{"coupon": "Y", "items": 3}', '{"items": "many"}', None]
    log = spark.createDataFrame([("t", 0, i, AT, None, p and p.encode()) for i, p in enumerate(payloads)] * 2, LOG)
    for _ in range(2):
        fill_new_columns(lake, NAME, log, spec, ["coupon", "items"])
        rows = lake.read(NAME).select("id", "coupon", "items").orderBy("id").collect()
        assert [tuple(r) for r in rows] == [("a", "X", 2), ("b", "own", None), ("c", None, None), ("d", None, None)]


def test_shipments_do_not_multiply_payments(spark):
    logged = "kafka_timestamp timestamp, kafka_partition int, kafka_offset bigint"
    orders = spark.createDataFrame([("o1", None, " Placed", AT, 0, 0), ("o1", 5, "PAID ", AT, 0, 1),
                                    ("o2", 6, None, AT, 0, 2)],
                                   f"order_id string, account_id bigint, event_type string, {logged}")
    payments = spark.createDataFrame(
        [("p1", "o1", 10, True, AT, 0, 0), ("p1", "o1", 99, True, AT, 0, 1), ("p2", "o1", 5, False, AT, 0, 2),
         ("p3", "o1", None, True, AT, 0, 3), ("p4", "gone", 1, True, AT, 0, 4)],
        f"payment_id string, order_id string, amount int, captured boolean, {logged}"
    ).withColumn("amount", F.col("amount").cast("decimal(12,2)"))
    shipments = spark.createDataFrame([("s1", "o1", None), ("s1", "o1", AT), ("s2", "o1", None)],
                                      "shipment_id string, order_id string, shipped_at timestamp")
    rows = {r["order_id"]: r for r in order_lifecycle(orders, payments, shipments).collect()}
    assert set(rows) == {"o1", "o2"}
    o1, o2 = rows["o1"], rows["o2"]
    assert (o1["account_id"], o1["status"], o1["payments"], o1["paid_amount"], o1["shipments"]) == (5, "paid", 3, 10, 2)
    assert o1["first_shipped_at"] is not None
    assert (o2["status"], o2["payments"], o2["paid_amount"], o2["shipments"]) == (None, 0, 0, 0)


def test_completeness_and_late_rows_agree_with_the_loaded_rows(spark, sf0001):
    loaded = {(r[0], r[1]): r[2] for r in ingest.loaded_rows_by_event_date(spark, sf0001).collect()}
    complete = ingest.table_completeness(spark, sf0001).collect()
    assert {(r["topic"], r["event_date"]): r["expected_rows"] for r in complete} == loaded
    assert all(0 <= r["missing_windows"] <= r["missing_rows"] <= r["expected_rows"] for r in complete)
    # Expected misses, window by window, from the runs themselves.
    runs = [r for r in Tables(spark, sf0001).runs.where("state = 'success'").collect()]
    _, written = ingest.load_groups(Tables(spark, sf0001), ingest.SPAN_START, ingest.SPAN_END)
    topic = "shop.shipments"
    spans = [(r["interval_start"], r["interval_end"]) for r in runs if r["topic"] == topic]
    starts = [r[0] for r in written.where(F.col("topic") == topic).select("window_start").collect()]
    missed = sum(not any(a <= s and s + ingest.timedelta(minutes=10) <= b for a, b in spans) for s in starts)
    assert sum(r["missing_rows"] for r in complete if r["topic"] == topic) == missed
    late = ingest.late_arrival_impact(spark, sf0001)
    assert late.where("event_date >= to_date(window_start)").count() == 0
    assert late.where("reopens_compacted and window_start < event_date + interval '27' hour").count() == 0


def test_a_job_config_is_checked_before_it_loads(spark, sf0001, lake):
    rows = ingest.load_with_job_config(spark, sf0001, lake=lake)
    assert rows.count() == rows.select("payment_id").distinct().count() > 0
    assert rows.where("payment_id is null or event_date <> to_date(kafka_timestamp)").count() == 0
    with pytest.raises(ValueError):
        ingest.load_with_job_config(spark, sf0001, table=None, lake=lake)
    for config in ("{not json", '{"fields": [{"name": "a", "type": "bigint"}]}'):
        with pytest.raises(InvalidSpec):
            ingest.load_with_job_config(spark, sf0001, config=config, lake=lake)
    empty = ingest.load_with_job_config(spark, sf0001, table="lake.raw.none", start_ms=0, end_ms=1000, lake=lake)
    assert empty.count() == 0 and not lake.exists("lake.raw.none")

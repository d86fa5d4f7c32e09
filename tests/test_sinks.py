"""Lake table round trips: create, append, evolve, merge, compact."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from logferry.sinks.tables import (Lake, SchemaChangeRefused, append, compact, create_table_sql,
                                   describe_columns, ensure_table, files_per_partition,
                                   merge_by_coordinates, merge_first_by_keys, upsert_latest)

NAME = "lake.raw.things"
SCHEMA = ("`x-y` string, kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp, "
          "event_date date, processed_at timestamp")
T = dt.datetime(2025, 2, 10)


def _rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def _lake(spark, scratch):
    return Lake(spark, scratch, database_suffix="_" + uuid.uuid4().hex[:8])


def test_create_twice_and_describe(spark, scratch):
    lake = _lake(spark, scratch)
    batch = _rows(spark, [("a", 0, 1, T, dt.date(2025, 2, 10), T)])
    assert ensure_table(lake, NAME, batch) is True
    assert ensure_table(lake, NAME, batch) is False
    desc = {r["column_name"]: r for r in describe_columns(lake, NAME, batch.columns).collect()}
    assert desc["x-y"]["ordinal"] == 1 and desc["event_date"]["is_partition"]
    assert desc["kafka_offset"]["data_type"] == "bigint"
    props = {r["key"]: r["value"] for r in spark.sql(
        f"SHOW TBLPROPERTIES {lake.identifier(NAME)}").collect()}
    assert props["write.target-file-size-bytes"] == "134217728"
    assert props["history.expire.max-snapshot-age-ms"] == "604800000"


def test_iceberg_catalog_ddl(spark, scratch):
    """With a catalog named like the table's first part, the table is created in it as Iceberg."""
    from logferry.sinks.tables import session_conf
    batch = _rows(spark, [("a", 0, 1, T, dt.date(2025, 2, 10), T)])
    with session_conf(spark, spark__sql__catalog__lake="org.example.MadeUpCatalog"):
        lake = Lake(spark, scratch)
        sql = create_table_sql(lake, NAME, batch.schema)
        assert lake.identifier(NAME) == "`lake`.`raw`.`things`"
    assert sql.startswith("CREATE TABLE IF NOT EXISTS `lake`.`raw`.`things` (`x-y` string")
    assert "USING iceberg PARTITIONED BY (`event_date`)" in sql
    assert "'write.parquet.compression-codec' = 'snappy'" in sql


def test_append_twice_keeps_both_and_null_partition(spark, scratch):
    lake = _lake(spark, scratch)
    batch = _rows(spark, [("a", 0, 1, T, dt.date(2025, 2, 10), T), ("b", 0, 2, T, None, T)])
    ensure_table(lake, NAME, batch)
    append(lake, NAME, batch)
    append(lake, NAME, batch)
    table = lake.read(NAME)
    assert table.count() == 4
    assert table.where(F.col("event_date").isNull()).count() == 2


def test_added_and_omitted_columns_and_type_changes(spark, scratch):
    lake = _lake(spark, scratch)
    base = _rows(spark, [("a", 0, 1, T, dt.date(2025, 2, 10), T)])
    ensure_table(lake, NAME, base)
    append(lake, NAME, base)
    wider = base.withColumn("coupon", F.lit("C1")).drop("x-y")
    append(lake, NAME, wider)
    rows = sorted(lake.read(NAME).select("x-y", "coupon").collect(), key=repr)
    assert [tuple(r) for r in rows] == sorted([("a", None), (None, "C1")], key=repr)
    with pytest.raises(SchemaChangeRefused):
        append(lake, NAME, base.withColumn("kafka_offset", F.col("kafka_offset").cast("string")))
    assert lake.read(NAME).count() == 2


def test_merge_replaces_by_coordinates(spark, scratch):
    lake = _lake(spark, scratch)
    d1, d2 = dt.date(2025, 2, 10), dt.date(2025, 2, 11)
    first = _rows(spark, [("a", 0, 1, T, d1, T), ("b", 0, 2, T, d1, T), ("c", 0, 3, T, d2, T)])
    ensure_table(lake, NAME, first)
    append(lake, NAME, first)
    append(lake, NAME, first.where("kafka_offset = 2"))  # a double append
    later = T + dt.timedelta(days=1)
    again = _rows(spark, [("a2", 0, 1, T, d1, later), ("b2", 0, 2, T, d1, later)])
    merge_by_coordinates(lake, NAME, again)
    merge_by_coordinates(lake, NAME, again)
    got = sorted((r["x-y"], r["kafka_offset"]) for r in lake.read(NAME).collect())
    assert got == [("a2", 1), ("b2", 2), ("c", 3)]


def test_merge_first_by_keys_keeps_earliest(spark, scratch):
    lake = _lake(spark, scratch)
    d = dt.date(2025, 2, 10)
    b1 = _rows(spark, [("k", 0, 5, T, d, T), (None, 0, 6, T, d, T)])
    merge_first_by_keys(lake, NAME, b1, ["x-y"])
    b2 = _rows(spark, [("k", 0, 4, T, d, T), ("k", 1, 1, T + dt.timedelta(1), d, T), (None, 0, 7, T, d, T)])
    merge_first_by_keys(lake, NAME, b2, ["x-y"])
    merge_first_by_keys(lake, NAME, b2, ["x-y"])
    got = sorted(((r["x-y"], r["kafka_offset"]) for r in lake.read(NAME).collect()), key=repr)
    assert got == sorted([("k", 4), (None, 6)], key=repr)


def test_compaction_keeps_rows(spark, scratch):
    lake = _lake(spark, scratch)
    d1 = dt.date(2025, 2, 10)
    data = [(f"r{i}", i % 3, i, T, d1 if i % 4 else None, T) for i in range(60)]
    batch = _rows(spark, data)
    ensure_table(lake, NAME, batch)
    for k in range(6):
        append(lake, NAME, batch.where(F.col("kafka_offset") % 6 == k).repartition(2))
    before = {r["event_date"]: (r["rows"], r["files"]) for r in files_per_partition(lake, NAME).collect()}
    rows_before = sorted(map(tuple, lake.read(NAME).select("x-y", "kafka_offset").collect()))
    compact(lake, NAME)
    after = {r["event_date"]: (r["rows"], r["files"]) for r in files_per_partition(lake, NAME).collect()}
    assert sorted(map(tuple, lake.read(NAME).select("x-y", "kafka_offset").collect())) == rows_before
    for date, (rows, files) in before.items():
        assert after[date][0] == rows and after[date][1] <= files and after[date][1] <= 2


def test_upsert_deletes_and_updates(spark, scratch):
    lake = _lake(spark, scratch)
    schema = "k string, v string, o bigint, deleted boolean"
    upsert_latest(lake, NAME, spark.createDataFrame([("a", "1", 1, False), ("b", "1", 1, False)], schema),
           ["k"], ["o"], "deleted", buckets=4)
    upsert_latest(lake, NAME, spark.createDataFrame([("a", "2", 2, False), ("b", None, 2, True),
                                              ("c", "1", 1, False), ("a", "0", 0, False)], schema),
           ["k"], ["o"], "deleted", buckets=4)
    got = sorted(map(tuple, lake.read(NAME).select("k", "v").collect()))
    assert got == [("a", "2"), ("c", "1")]


def test_reload_slots_records_attempts(spark, sf0001, scratch):
    from logferry.plans.ingest import ingest_intervals_rows, reload_slots
    from logferry.tables import Tables
    lake = _lake(spark, scratch)
    t = Tables(spark, sf0001)
    slots = spark.createDataFrame([("shop.orders", dt.datetime(2025, 2, 10, 0, 0)),
                                   ("shop.orders", dt.datetime(2025, 2, 10, 0, 10)),
                                   ("shop.refunds", dt.datetime(2025, 2, 10, 0, 0))],
                                  "topic string, interval_start timestamp")
    attempts = {(r["topic"], r["state"]) for r in reload_slots(spark, t, slots, lake).collect()}
    assert attempts == {("shop.orders", "success"), ("shop.refunds", "invalid_spec")}
    reload_slots(spark, t, slots, lake)
    want = ingest_intervals_rows(t, "shop.orders", "2025-02-10 00:00:00", "2025-02-10 00:20:00")
    assert lake.read("lake.raw.shop_orders").count() == want.count()

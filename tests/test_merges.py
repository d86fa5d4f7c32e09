"""Merges, compaction and reloads leave exactly the rows they should, on small made-up tables."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from logferry.functions.types import resolved_type_name
from logferry.plans import ingest, schedule
from logferry.sinks.tables import Lake, append, compact, ensure_table, merge_by_coordinates, merge_first_by_keys
from logferry.tables import Tables

NAME = "lake.raw.merge_example"


def _rows(spark, *rows):
    return spark.createDataFrame(list(rows), "id string, kafka_timestamp string, kafka_partition int, "
                                             "kafka_offset long, event_date string") \
        .withColumn("kafka_timestamp", F.to_timestamp("kafka_timestamp")) \
        .withColumn("event_date", F.to_date("event_date"))


@pytest.fixture()
def lake(spark, scratch):
    return Lake(spark, f"{scratch}/lake", database_suffix="_" + uuid.uuid4().hex[:8])


@pytest.mark.parametrize("merge", [
    merge_by_coordinates, lambda lake, name, batch: merge_first_by_keys(lake, name, batch, ["id"])],
    ids=["by coordinates", "first by key"])
@pytest.mark.parametrize("date", ["2025-02-03", None])
def test_a_row_that_moves_to_another_date_leaves_its_old_one(spark, lake, merge, date):
    before = _rows(spark, ("a", "2025-02-03 10:00:00", 0, 7, date), ("b", "2025-02-05 10:00:00", 0, 8, "2025-02-05"))
    ensure_table(lake, NAME, before)
    append(lake, NAME, before)
    merge(lake, NAME, _rows(spark, ("a", "2025-02-03 09:00:00", 0, 7, "2025-02-04")))
    got = {(r["id"], str(r["event_date"])) for r in lake.read(NAME).collect()}
    assert got == {("a", "2025-02-04"), ("b", "2025-02-05")} and lake.read(NAME).count() == 2


def test_compacting_twice_rewrites_nothing_the_second_time(spark, lake):
    rows = _rows(spark, *[(str(i), "2025-02-03 10:00:00", 0, i, "2025-02-03") for i in range(40)])
    ensure_table(lake, NAME, rows)
    for part in range(4):
        append(lake, NAME, rows.where(F.col("kafka_offset") % 4 == part))
    assert compact(lake, NAME).count() == 1
    assert compact(lake, NAME).count() == 0
    assert lake.read(NAME).count() == 40


def test_oversized_decimals_are_unsupported_types(spark):
    names = spark.createDataFrame([("decimal(99999999999,2)",), ("decimal(12,2)",), ("decimal(12,99999999999)",)],
                                  "t string")
    assert [r[0] for r in names.select(resolved_type_name(F.col("t"))).collect()] == [None, "decimal(12,2)", None]


def test_reloaded_slots_are_loaded_and_recorded(spark, sf0001, lake):
    slots = ingest.reload_double_loaded_slots(spark, sf0001, lake)
    attempts = lake.read("lake.ops.load_attempts")
    assert slots.count() == attempts.count() == schedule.double_loaded_slots(spark, sf0001).count() > 0
    specs = Tables(spark, sf0001).specs
    invalid = {s.topic for s in specs} - {s.topic for s in specs if s.valid}
    states = {(r["topic"], r["state"]) for r in attempts.select("topic", "state").distinct().collect()}
    assert all(state == "invalid_spec" for topic, state in states if topic in invalid)


def test_backfill_counts_account_for_its_rows(spark, sf0001, lake):
    loaded = ingest.ingest_intervals(spark, sf0001, lake=lake)
    counts = lake.read("lake.raw.shop_orders_counts").agg(
        F.sum("rows_written"), F.sum(F.expr("rows_read - null_key_dropped - duplicates_dropped"))).first()
    assert counts[0] == counts[1] == loaded.count()

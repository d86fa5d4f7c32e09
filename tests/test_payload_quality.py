"""Payload quality, accounting and direct loads on a small log whose answers are known by hand."""

from __future__ import annotations

import json
import uuid
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from logferry.operators.log_profiles import volume_anomalies
from logferry.plans import ingest
from logferry.plans.load import load_from_broker, load_records
from logferry.sinks.tables import Lake
from logferry.specs import spec_from_json
from logferry.tables import Tables

TOPIC = "plant.readings"
ID, COUNT, AT = ({"name": "id", "type": "string"}, {"name": "n", "type": "int"}, {"name": "at", "type": "string"})
RULES = {"topic": TOPIC, "table": "lake.raw.readings", "primary_key": "id", "dedup_keys": ["id"],
         "timestamp_field": "at", "partition_source": "at"}
FIRST = RULES | {"fields": [ID, COUNT, AT]}
SECOND = RULES | {"fields": [ID, COUNT, AT, {"name": "note", "type": "string"}]}
SPECS = [(TOPIC, 1, "2025-01-01", FIRST), (TOPIC, 2, "2025-02-04", SECOND)]

# Made up for the test, with deliberately broken payloads; offsets follow the list.
RECORDS = [
    ("2025-02-03 00:01", '{"id":"a","n":1,"at":"2025-02-03T00:00:00"}'),
    ("2025-02-03 00:02", '{"id":"b","n":"x","at":"2025-02-02T23:59:00"}'),
    ("2025-02-03 00:03", '{"id":"a","n":2,"at":"2025-02-05T00:00:00"}'),
    ("2025-02-03 00:04", '{"id":null,"N":3,"at":"garbage"}'),
    ("2025-02-03 00:05", None),
    ("2025-02-03 00:06", "not json"),
    ("2025-02-04 00:01", '{"id":"c","n":null,"note":"hi","at":"03/02/2025"}'),
    ("2025-02-04 00:02", '{"id":"d","extra":NaN,"at":"2025-02-04T00:00:00"}'),
    ("2025-02-04 00:03", '{"id":"e","n":NaN}'),
]


def _log(spark, records):
    rows = [(TOPIC, 0, i, at, "k", value) for i, (at, value) in enumerate(records)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, at string, k string, v string") \
        .select("topic", "partition", "offset", F.to_timestamp("at").alias("timestamp"),
                F.lit(0).alias("timestamp_type"), F.col("k").cast("binary").alias("key"),
                F.col("v").cast("binary").alias("value"),
                F.array().cast("array<struct<key:string,value:binary>>").alias("headers"))


def _write_specs(spark, folder, specs):
    spark.createDataFrame([(t, v, since, json.dumps(s)) for t, v, since, s in specs],
                          "topic string, version int, since string, spec_json string") \
        .select("topic", "version", F.to_timestamp("since").alias("effective_from"), "spec_json") \
        .write.parquet(f"{folder}/topic_specs.parquet")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables holding the log, with one record exported twice."""
    path = str(tmp_path_factory.mktemp("readings"))
    log = _log(spark, RECORDS)
    log.unionByName(log.where("offset = 1")).write.parquet(f"{path}/log_records.parquet")
    _write_specs(spark, path, SPECS)
    return path


def _rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_event_dates_of_loads(spark, folder):
    a, b, c = date(2025, 2, 2), date(2025, 2, 3), date(2025, 2, 4)
    spread = ingest.window_event_date_spread(spark, folder)
    assert _rows(spread, F.to_date("window_start"), "dates", "min_date", "max_date", "null_dates") == {
        (b, 2, a, b, 0), (c, 1, c, c, 2)}
    assert _rows(ingest.loaded_rows_by_event_date(spark, folder), "event_date", "rows") == {
        (a, 1), (b, 1), (c, 1), (None, 2)}


def test_quarantine_reasons(spark, folder):
    """A payload that decodes is never called unparseable, even with a bare NaN."""
    dropped = ingest.quarantine_rows(Tables(spark, folder), TOPIC)
    assert _rows(dropped, "kafka_offset", "reason", "value_text") == {
        (2, "duplicate", RECORDS[2][1]), (3, "missing_key", RECORDS[3][1]),
        (4, "tombstone", None), (5, "unparseable", "not json")}


def test_duplicates_across_windows(spark, scratch):
    records = [("2025-02-03 00:01", '{"id":"a"}'), ("2025-02-03 00:02", '{"id":"a"}'),
               ("2025-02-03 00:02", '{"id":"b"}'), ("2025-02-03 00:03", '{"id":"b"}'), ("2025-02-03 00:21", '{"id":"a"}')]
    _log(spark, records).write.parquet(f"{scratch}/log_records.parquet")
    _write_specs(spark, scratch, SPECS)
    found = ingest.cross_window_duplicates(spark, scratch, TOPIC)
    assert _rows(found, "id", "windows", *[F.date_format(c, "HH:mm") for c in ("first_window", "last_window")]) == {
        ("a", 2, "00:00", "00:20")}


def test_volume_anomalies(spark):
    """One record a day at the same time, then five at once, then none."""
    days = [3, 4, 5, 6, 7, 7, 7, 7, 7]
    log = _log(spark, [(f"2025-02-{d:02} 00:05", None) for d in days])
    found = volume_anomalies(log, "2025-02-03", "2025-02-08")
    assert _rows(found, F.date_format("window_start", "dd HH:mm"), "records", "baseline_mean") == {("07 00:00", 5, 1.0)}


def test_load_with_a_directly_given_spec(spark, scratch):
    """What a broker read returns is loaded like any other records."""
    lake = Lake(spark, scratch, database_suffix="_" + uuid.uuid4().hex[:8])
    spec = spec_from_json(spark, json.dumps(FIRST))
    assert spec.valid and spec.topic == TOPIC
    result = load_records(_log(spark, RECORDS), spec, lake, "lake.raw.direct")
    assert (result.status, result.rows_read, result.null_key_dropped, result.duplicates_dropped,
            result.rows_written) == ("loaded", 9, 3, 1, 5)
    assert _rows(lake.read("lake.raw.direct"), "id") == {("a",), ("b",), ("c",), ("d",), ("e",)}


def test_invalid_direct_spec_is_refused_before_reading(spark, scratch):
    spec = spec_from_json(spark, json.dumps(FIRST | {"primary_key": "absent"}))
    result = load_from_broker(spark, "unused:9092", spec, "2025-02-03", "2025-02-04", Lake(spark, scratch))
    assert result.status == "invalid_spec" and result.problems == ("unknown_primary_key:absent",)

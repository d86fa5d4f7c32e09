"""A clustered table holds the same rows, and lookups by either column read few of its files."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone

from logferry.plans.clustering import cluster_table, files_per_lookup
from logferry.plans.ingest import fresh_lake
from logferry.sinks.tables import append, ensure_table
from tests.frames import spark_rows

START = datetime(2025, 2, 3, tzinfo=timezone.utc)


def test_lookups_read_few_files_and_rows_stay(spark, scratch):
    rng, rows = random.Random(6), []
    for day, size in ((date(2025, 2, 3), 3000), (date(2025, 2, 4), 160), (date(2025, 2, 5), 3), (None, 400)):
        for _ in range(size):  # one made-up account holds a third of all rows, some rows have none
            account = rng.choice([7, None, *range(10, 14)]) if rng.random() < 0.4 else rng.randrange(100, 900)
            rows += [(account, START + timedelta(seconds=rng.randrange(80000)), "x", day)] * rng.choice([1, 1, 1, 2])
    orders = spark.createDataFrame(rows, "account_id bigint, kafka_timestamp timestamp, note string, event_date date")
    lake = fresh_lake(spark, scratch)
    ensure_table(lake, "lake.raw.o", orders)
    append(lake, "lake.raw.o", orders)
    cluster_table(lake, "lake.raw.o", "account_id", "kafka_timestamp")
    table = lake.read("lake.raw.o")
    assert spark_rows(table, orders.columns) == spark_rows(orders, orders.columns)
    report = {r["event_date"]: r for r in files_per_lookup(table, "account_id", "kafka_timestamp").collect()}
    assert sum(r["rows"] for r in report.values()) == len(rows) and len(report) == 4
    for day, found in report.items():
        if day != date(2025, 2, 5):
            assert found["files"] >= 16 and max(found["first_files"], found["second_files"]) <= found["files"] / 2

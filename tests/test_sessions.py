"""Sessions of made-up meter readings equal a walk through each meter's readings, in whatever loads they come."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from logferry.plans.ingest import fresh_lake
from logferry.plans.sessions import merge_sessions, sessions_of
from tests.frames import spark_rows

START = datetime(2025, 2, 3, tzinfo=timezone.utc)
SCHEMA = "meter_id string, recorded_at timestamp"
COLUMNS = ["meter_id", "session_start", "session_end", "readings"]


def _readings():
    rng = random.Random(4)
    pauses = [timedelta(0), timedelta(minutes=20), timedelta(hours=6, microseconds=-1), timedelta(hours=6), timedelta(days=2)]
    rows = [(None, START), ("m1", None)]
    for meter in ("m1", "m2", "M2"):
        at = START
        for _ in range(120):
            at += rng.choice(pauses)
            rows.append((meter, at))
    rng.shuffle(rows)
    return rows


def _expected(rows):
    sessions = []
    for meter, at in sorted((r for r in rows if None not in r)):
        if sessions and sessions[-1][0] == meter and at - sessions[-1][2] < timedelta(hours=6):
            sessions[-1][2:] = [at, sessions[-1][3] + 1]
        else:
            sessions.append([meter, at, at, 1])
    return [tuple(s) for s in sessions]


def test_sessions_do_not_depend_on_loads(spark, scratch):
    rows = _readings()
    expected = spark_rows(spark.createDataFrame(_expected(rows), "meter_id string, session_start timestamp, session_end timestamp, readings long"), COLUMNS)
    assert spark_rows(sessions_of(spark.createDataFrame(rows, SCHEMA)), COLUMNS) == expected
    lake = fresh_lake(spark, scratch)
    for load, first in enumerate(range(0, len(rows), 130)):
        for _ in range(1 + load % 2):  # every other load is repeated
            merge_sessions(lake, "lake.raw.s", spark.createDataFrame(rows[first:first + 130], SCHEMA), load)
    assert spark_rows(lake.read("lake.raw.s"), COLUMNS) == expected


def test_a_load_reads_its_readings_once(spark, scratch):
    rows, read = _readings(), spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    merge_sessions(fresh_lake(spark, scratch), "lake.raw.s", spark.createDataFrame(rows, SCHEMA).mapInArrow(count, SCHEMA), 0)
    assert read.value == len(rows)

"""Order steps equal an automaton that reads each order's rows one by one."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from logferry.plans.order_steps import order_step_times
from tests.frames import spark_rows

START = datetime(2025, 2, 3, tzinfo=timezone.utc)
COLUMNS = ["order_id", "created_at", "paid_at", "shipped_at", "outcome"]


def _walk(events):
    """Steps reached by events in order: times and outcome, or None if the order never began."""
    times = []
    for event, at in events:
        if times and event == "cancelled":
            return [*times, None, None][:3], "shipped" if len(times) == 3 else "cancelled"
        if len(times) < 3 and event == ("created", "paid", "shipped")[len(times)]:
            times.append(at)
    return ([*times, None, None][:3], "shipped" if len(times) == 3 else "open") if times else None


def test_steps_equal_an_automaton(spark):
    rng, rows = random.Random(2), []
    for order in [f"o{i}" for i in range(300)] + [None]:
        for offset in range(rng.randrange(8)):
            event = rng.choice(["created", " Created", "paid", "PAID ", "shipped", "cancelled", "returned", None, "created"])
            rows.append((order, event, START + timedelta(minutes=rng.randrange(5)), rng.randrange(2), offset))
    expected = []
    for order in {r[0] for r in rows} - {None}:
        mine = sorted((r[2:], (r[1] or "").strip().lower()) for r in rows if r[0] == order)
        found = _walk([(event, rank[0]) for rank, event in mine])
        expected += [(order, *found[0], found[1])] if found else []
    schema = "order_id string, created_at timestamp, paid_at timestamp, shipped_at timestamp, outcome string"
    orders = spark.createDataFrame(rows, "order_id string, event_type string, kafka_timestamp timestamp, kafka_partition int, kafka_offset bigint")
    assert spark_rows(order_step_times(orders), COLUMNS) == spark_rows(spark.createDataFrame(expected, schema), COLUMNS)
    assert {r[-1] for r in expected} == {"shipped", "cancelled", "open"}

"""Options of the broker window read (the connector itself is not exercised here)."""

from __future__ import annotations

import json

from logferry.sources.kafka import window_options


def test_window_options():
    opts = window_options("broker:9092", "shop.orders", 1716000000000, 1716000600000)
    assert opts["subscribe"] == "shop.orders"
    assert opts["startingTimestamp"] == "1716000000000" and opts["endingTimestamp"] == "1716000600000"
    assert opts["startingOffsetsByTimestampStrategy"] == "latest"
    assert opts["failOnDataLoss"] == "false"


def test_per_partition_options():
    opts = window_options("b:1", "t", 10, 20, partitions=[0, 1], tolerate_gaps=False)
    assert json.loads(opts["startingOffsetsByTimestamp"]) == {"t": {"0": 10, "1": 10}}
    assert json.loads(opts["endingOffsetsByTimestamp"]) == {"t": {"0": 20, "1": 20}}
    assert opts["failOnDataLoss"] == "true" and "startingTimestamp" not in opts

"""Timestamp-bounded batch reads of a live topic from a Kafka broker.

The broker resolves the two timestamps to per-partition offsets itself: each
partition is read from the first offset whose timestamp is at or after the
start up to the first offset at or after the end.  Records are returned in the
stored log's columns, so every other operator applies unchanged.  Needs the
Spark Kafka connector on the classpath.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def window_options(servers: str, topic: str, start_ms: int, end_ms: int,
                   partitions: list[int] | None = None, tolerate_gaps: bool = True) -> dict[str, str]:
    """Reader options for one arrival window of ``topic``.

    A partition without any record at or after the start is read as empty
    instead of failing the job; with ``tolerate_gaps`` offsets lost to
    retention or compaction are skipped rather than failing the read.
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingTimestamp": str(start_ms),
        "endingTimestamp": str(end_ms),
        "startingOffsetsByTimestampStrategy": "latest",
        "failOnDataLoss": "false" if tolerate_gaps else "true",
        "includeHeaders": "true",
    }
    if partitions is not None:
        del opts["startingTimestamp"], opts["endingTimestamp"]
        opts["startingOffsetsByTimestamp"] = json.dumps({topic: {str(p): start_ms for p in partitions}})
        opts["endingOffsetsByTimestamp"] = json.dumps({topic: {str(p): end_ms for p in partitions}})
    return opts


def read_window(spark: SparkSession, servers: str, topic: str, start_ms: int, end_ms: int,
                **kwargs) -> DataFrame:
    """The records of one arrival window, in the stored log's columns."""
    raw = spark.read.format("kafka").options(**window_options(servers, topic, start_ms, end_ms,
                                                              **kwargs)).load()
    return raw.select("topic", "partition", "offset", "timestamp",
                      F.col("timestampType").alias("timestamp_type"), "key", "value", "headers")

"""Jobs over the stored log alone: scans of one window and profiles of the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logferry.functions.decode import value_text
from logferry.operators import log_profiles as lp
from logferry.plans.load import stamp
from logferry.sources.log_table import (arrivals_in_span, distinct_records, for_topics,
                                        scan_window, window_starts)
from logferry.tables import Tables

SPAN_START, SPAN_END = "2025-02-03 00:00:00", "2025-02-17 00:00:00"


def _records(spark, tables_dir, topics=None) -> DataFrame:
    return distinct_records(for_topics(Tables(spark, tables_dir).log, topics))


def _sized_records(spark, tables_dir) -> DataFrame:
    return distinct_records(lp.sized(Tables(spark, tables_dir).log))


def log_window_scan(spark: SparkSession, tables_dir: str, topic: str = "shop.payments",
                    start: str = "2025-02-10 06:00:00", end: str = "2025-02-10 18:00:00") -> DataFrame:
    """Records of one arrival window of a topic, log columns unchanged."""
    return scan_window(for_topics(Tables(spark, tables_dir).log, topic), start, end).select(
        "topic", "partition", "offset", "timestamp", "timestamp_type", "key", "value")


def gap_tolerant_scan(spark: SparkSession, tables_dir: str, topic: str = "shop.orders",
                      start: str = "2025-02-08 00:00:00", end: str = "2025-02-09 00:00:00") -> DataFrame:
    """A window over partitions with offset holes, with the holes before each record counted."""
    return lp.gap_tolerant_scan(for_topics(Tables(spark, tables_dir).log, topic), start, end).select(
        "topic", "partition", "offset", "timestamp", "timestamp_type", "key", "value",
        "missing_before")


def window_offset_ranges(spark: SparkSession, tables_dir: str, topic: str = "shop.orders",
                         start: str = "2025-02-10 00:00:00", end: str = "2025-02-10 01:00:00") -> DataFrame:
    """Per partition, the offsets a timestamp-bounded read of the window resolves to."""
    return lp.window_offset_ranges(for_topics(Tables(spark, tables_dir).log, topic), start, end).select(
        "partition", "start_offset", "end_offset", "records")


def decode_value(spark: SparkSession, tables_dir: str, topic: str = "shop.payments") -> DataFrame:
    """Every record's message bytes as UTF-8 text."""
    return _records(spark, tables_dir, topic).select(
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        value_text(F.col("value")).alias("value_text"))


def stamp_processed_at(spark: SparkSession, tables_dir: str, topic: str = "shop.orders",
                       start: str = "2025-02-10 00:00:00", end: str = "2025-02-11 00:00:00",
                       processed_at=None) -> DataFrame:
    """The records of one load, each stamped with the load's single processing time."""
    return scan_window(for_topics(Tables(spark, tables_dir).log, topic), start, end).select(
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        stamp(processed_at).alias("processed_at"))


def skip_empty_window(spark: SparkSession, tables_dir: str, span_start: str = SPAN_START,
                      span_end: str = SPAN_END) -> DataFrame:
    """For every spec topic and 10-minute window: whether a load would have anything to do."""
    t = Tables(spark, tables_dir)
    topics = t.specs_table.select("topic").distinct()
    grid = topics.select("topic", window_starts(span_start, span_end).alias("window_start"))
    tiled = arrivals_in_span(t.log, span_start, span_end)
    counts = tiled.groupBy("topic", "window_start").agg(F.count(F.lit(1)).alias("records"))
    return (grid.join(counts, ["topic", "window_start"], "left")
            .select("topic", "window_start",
                    F.col("records").isNull().alias("is_empty"),
                    F.coalesce("records", F.lit(0)).cast("bigint").alias("records")))


def log_archive_dedup(spark, tables_dir):
    """The archived log with repeated exports removed."""
    return lp.archive_dedup(Tables(spark, tables_dir).log)


def offset_gaps(spark, tables_dir):
    """Runs of missing offsets in every topic partition."""
    return lp.offset_gaps(_records(spark, tables_dir))


def producer_retry_duplicates(spark, tables_dir):
    """Records sent again by a producer: same key and value at a later offset."""
    return lp.producer_retries(Tables(spark, tables_dir).log)


def producer_resends(spark, tables_dir):
    """Records that a producer sent again within two minutes, with the first offset and the delay."""
    return lp.producer_resends(Tables(spark, tables_dir).log)


def late_arrivals(spark, tables_dir):
    """Records more than ten minutes behind the time already reached in their partition."""
    return lp.late_records(_records(spark, tables_dir))


def tombstone_counts(spark, tables_dir):
    """Deletion markers per topic partition."""
    return lp.tombstone_counts(_sized_records(spark, tables_dir))


def payload_size_profile(spark, tables_dir):
    """Message size profile per topic."""
    return lp.payload_size_profile(_sized_records(spark, tables_dir))


def partition_skew(spark, tables_dir):
    """Spread of records over each topic's partitions."""
    return lp.partition_skew(_records(spark, tables_dir))


def hot_keys(spark, tables_dir):
    """The five busiest keys of each topic."""
    return lp.hot_keys(_records(spark, tables_dir))


def key_partition_consistency(spark, tables_dir):
    """Keys found in more than one partition of a topic."""
    return lp.key_partition_consistency(_records(spark, tables_dir))


def partition_offset_bounds(spark, tables_dir):
    """Offset and time bounds per topic partition."""
    return lp.partition_offset_bounds(_records(spark, tables_dir))


def throughput_per_window(spark, tables_dir, span_start: str = SPAN_START, span_end: str = SPAN_END):
    """Records, bytes and distinct keys per topic and 10-minute arrival window."""
    return lp.throughput_per_window(Tables(spark, tables_dir).log, span_start, span_end)


def approx_distinct_keys(spark, tables_dir):
    """Estimated distinct keys per topic and day."""
    return lp.approx_distinct_keys(_records(spark, tables_dir))


def approx_payload_quantiles(spark, tables_dir):
    """Estimated median, p95 and p99 payload sizes per topic."""
    return lp.approx_payload_quantiles(_sized_records(spark, tables_dir))


def approx_heavy_hitters(spark, tables_dir):
    """Keys holding at least 1% of their topic's records."""
    return lp.heavy_hitters(_records(spark, tables_dir))


def volume_anomaly_windows(spark, tables_dir, span_start: str = SPAN_START, span_end: str = SPAN_END):
    """Arrival windows whose volume departs from the same slot on earlier days."""
    return lp.volume_anomalies(Tables(spark, tables_dir).log, span_start, span_end)

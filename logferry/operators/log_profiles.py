"""Profiles of the stored log: volumes, sizes, keys, offsets and lateness.

Every profile counts repeated exports of a record once (see
:func:`logferry.sources.log_table.distinct_records`) and is a grouped
aggregate that combines map-side, so hot keys and heavy partitions are
reduced before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logferry.sources.log_table import (COORDINATES, LOG_COLUMNS, arrival_times, arrivals_in_span,
                                        distinct_records, prior_high,
                                        previous_offsets,
                                        window_bounds, window_starts, in_bounds, records_between,
                                        stamped_before)

BIG_VALUE_BYTES = 16_384
LATE_AFTER_MS = 600_000


def sized(log: DataFrame) -> DataFrame:
    """Coordinates, timestamp and key of each log row, with its payload reduced to its length in bytes.

    A NULL value has a NULL length.  Taking lengths first keeps payloads out of
    every shuffle that follows, the removal of repeated exports included.
    """
    return log.select(*COORDINATES, "timestamp", "key", F.octet_length("value").alias("value_bytes"))


def key_text(col="key"):
    return F.make_valid_utf8(F.col(col).cast("string"))


def archive_dedup(log: DataFrame) -> DataFrame:
    """The log with repeated exports removed: one row per topic, partition and offset."""
    return distinct_records(log).select(*LOG_COLUMNS)


def tombstone_counts(records: DataFrame) -> DataFrame:
    """Per topic partition of sized records: records, NULL values (tombstones), and tombstones without a key."""
    return records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("value_bytes").isNull()).alias("tombstones"),
        F.count_if(F.col("value_bytes").isNull() & F.col("key").isNull()).alias("keyless_tombstones"))


def payload_size_profile(records: DataFrame, big_bytes: int = BIG_VALUE_BYTES) -> DataFrame:
    """Per topic of sized records: records, tombstones, values over ``big_bytes``, byte totals/extremes/mean."""
    size = F.col("value_bytes")
    return records.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(size.isNull()).alias("tombstones"),
        F.count_if(size > big_bytes).alias("over_16kb"),
        F.sum(size).cast("bigint").alias("total_bytes"),
        F.min(size).cast("bigint").alias("min_bytes"),
        F.max(size).cast("bigint").alias("max_bytes"),
        F.avg(size).alias("avg_bytes"))


def partition_skew(records: DataFrame) -> DataFrame:
    """Per topic: partitions present, largest partition, mean per partition, and their ratio."""
    per = records.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("topic").agg(
        F.count(F.lit(1)).cast("int").alias("partitions"),
        F.max("n").alias("max_records"),
        (F.sum("n") / F.count(F.lit(1))).alias("mean_records")) \
        .withColumn("skew", F.col("max_records") / F.col("mean_records"))


def hot_keys(records: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` busiest keys per topic with their share of all the topic's records.

    Ties rank by key bytes ascending.  The ranking filter lets Spark keep only
    the leading rows of each topic per task before the shuffle.
    """
    per_key = records.where(F.col("key").isNotNull()).groupBy("topic", "key") \
        .agg(F.count(F.lit(1)).alias("records"))
    totals = records.groupBy("topic").agg(F.count(F.lit(1)).alias("_all"))
    w = Window.partitionBy("topic").orderBy(F.col("records").desc(), F.col("key").asc())
    ranked = per_key.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "topic").select(
        "topic", F.col("rank").cast("int").alias("rank"), key_text().alias("key_text"),
        "records", (F.col("records") / F.col("_all")).alias("share"))


def key_partition_consistency(records: DataFrame) -> DataFrame:
    """Keys seen in two or more partitions of a topic (per-key ordering is then lost)."""
    per = records.where(F.col("key").isNotNull()).groupBy("topic", "key", "partition") \
        .agg(F.count(F.lit(1)).alias("n"))
    return (per.groupBy("topic", "key").agg(F.count(F.lit(1)).cast("int").alias("partitions"),
                                            F.sum("n").alias("records"))
            .where(F.col("partitions") > 1)
            .select("topic", key_text().alias("key_text"), "partitions", "records"))


def partition_offset_bounds(records: DataFrame) -> DataFrame:
    """Per topic partition: records, least/greatest offset and least/greatest timestamp."""
    return records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"))


def offset_gaps(records: DataFrame) -> DataFrame:
    """Runs of missing offsets between consecutive present offsets of each partition."""
    prev = previous_offsets(records)
    return (prev.where(F.col("prev_offset").isNotNull()
                       & (F.col("offset") > F.col("prev_offset") + 1))
            .select("topic", "partition",
                    (F.col("prev_offset") + 1).alias("gap_start"),
                    (F.col("offset") - 1).alias("gap_end"),
                    (F.col("offset") - F.col("prev_offset") - 1).alias("missing")))


CONTENT = ["topic", "partition", "content"]


def content_digests(log: DataFrame) -> DataFrame:
    """Coordinates, timestamp and one digest of key and value of each distinct record.

    Payloads are reduced to digests before repeated exports are removed, so
    they are never shuffled. NULL differs from any bytes.
    """
    digest = F.sha2(F.concat_ws(":", *[F.coalesce(F.sha2(F.col(c), 256), F.lit("null")) for c in ("key", "value")]), 256)
    return log.select(*COORDINATES, "timestamp", digest.alias("content")).dropDuplicates(COORDINATES)


def producer_retries(log: DataFrame) -> DataFrame:
    """Later copies of a record: same key and value at a higher offset of its partition.

    Each is reported with the lowest offset that holds its content.
    """
    digests = content_digests(log)
    first = digests.groupBy(*CONTENT).agg(F.min("offset").alias("original_offset"), F.max("offset").alias("_last")) \
        .where("_last > original_offset")
    return digests.join(first, CONTENT).where("offset > original_offset") \
        .select("topic", "partition", "offset", "original_offset")


def producer_resends(log: DataFrame, within_ms: int = 120_000) -> DataFrame:
    """Records whose content arrived in their partition at most ``within_ms`` before, with first offset and delay.

    Arrival times never decrease along a partition, so the lowest offset within
    the time range is the first of the earlier records.
    """
    digests = content_digests(log)
    arrived = digests.join(arrival_times(digests), COORDINATES).withColumn("_us", F.unix_micros("arrival_ts"))
    recent = Window.partitionBy(*CONTENT).orderBy("_us").rangeBetween(-within_ms * 1000, 0)
    return arrived.withColumn("_first", F.min(F.struct("offset", "_us")).over(recent)) \
        .where("_first.offset < offset").select(
            "topic", "partition", "offset", F.col("_first.offset").alias("first_offset"),
            F.floor((F.col("_us") - F.col("_first._us")) / 1000).cast("bigint").alias("delay_ms"))


def late_records(records: DataFrame, late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Records whose timestamp lags the greatest timestamp at lower offsets by more than the limit."""
    high = prior_high(records)
    return lagging(records.select(*COORDINATES, "timestamp").join(high, COORDINATES), late_after_ms) \
        .select(*COORDINATES, "timestamp", "lateness_ms")


def lagging(records: DataFrame, late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Records more than the limit behind ``high``, the greatest timestamp before them, with ``lateness_ms``."""
    lateness = F.floor((F.unix_micros("high") - F.unix_micros("timestamp")) / 1000).cast("bigint")
    return records.where(F.col("high").isNotNull()).withColumn("lateness_ms", lateness) \
        .where(F.col("lateness_ms") > late_after_ms)


def throughput_per_window(log: DataFrame, span_start, span_end) -> DataFrame:
    """Per topic and 10-minute arrival window: records, value bytes and distinct keys."""
    tiled = arrivals_in_span(sized(log), span_start, span_end)
    return tiled.groupBy("topic", "window_start").agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("value_bytes"), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.countDistinct("key").alias("distinct_keys"))


def window_offset_ranges(log: DataFrame, start, end) -> DataFrame:
    """Per partition: the offset range a broker reads for [start, end) and the distinct records in it."""
    bounds = window_bounds(log, start, end)
    joined = stamped_before(log, end).select(*COORDINATES) \
        .join(F.broadcast(bounds), ["topic", "partition"])
    inside = in_bounds(F.col("offset"), F.col("start_offset"), F.col("end_offset"))
    counts = distinct_records(joined.where(inside)).groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("records"))
    return bounds.join(counts, ["topic", "partition"], "left").select(
        "topic", "partition", "start_offset", "end_offset",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"))


def gap_tolerant_scan(log: DataFrame, start, end) -> DataFrame:
    """Window records plus ``missing_before``: absent offsets since the previous present record.

    Only the window's offsets and, per partition, the greatest one before it
    are compared; the rest of the log is never shuffled.
    """
    inside = records_between(log, start, end)
    first = inside.groupBy("topic", "partition").agg(F.min("offset").alias("_first"))
    before = (log.select(*COORDINATES).join(F.broadcast(first), ["topic", "partition"])
              .where("offset < _first").groupBy("topic", "partition").agg(F.max("offset").alias("offset")))
    prev = previous_offsets(distinct_records(inside.select(*COORDINATES)).unionByName(before))
    return distinct_records(inside).join(prev, COORDINATES).withColumn(
        "missing_before",
        F.coalesce(F.col("offset") - F.col("prev_offset") - 1, F.lit(0)).cast("bigint"))


def approx_distinct_keys(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per topic and record day: HyperLogLog estimate of distinct non-NULL keys."""
    return records.groupBy("topic", F.to_date("timestamp").alias("day")).agg(
        F.approx_count_distinct("key", rsd).cast("double").alias("distinct_keys"))


def approx_payload_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per topic of sized records: p50, p95, p99 of value byte length (rank error about 1/accuracy)."""
    q = F.percentile_approx("value_bytes", [0.5, 0.95, 0.99], accuracy)
    return (records.where(F.col("value_bytes").isNotNull()).groupBy("topic").agg(q.alias("_q"))
            .select("topic", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p95"),
                    F.col("_q")[2].cast("double").alias("p99")))


def heavy_hitters(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of their topic's records, with their counts.

    Counts come from a map-side combined aggregate, so they are exact (any
    error bound is met); only keys at or above the share are returned.
    """
    per_key = records.where(F.col("key").isNotNull()).groupBy("topic", "key") \
        .agg(F.count(F.lit(1)).alias("n"))
    totals = records.groupBy("topic").agg(F.count(F.lit(1)).alias("_all"))
    return (per_key.join(F.broadcast(totals), "topic")
            .where(F.col("n") >= F.lit(share) * F.col("_all"))
            .select("topic", key_text().alias("key_text"), F.col("n").cast("double").alias("est_records")))


def volume_anomalies(log: DataFrame, span_start, span_end, history_days: int = 7,
                     threshold: float = 3.0) -> DataFrame:
    """Arrival windows whose volume departs from the same time of day on earlier days.

    The baseline of a (topic, 10-minute slot of the day) is the mean and
    standard deviation of the previous ``history_days`` days' counts; a window
    is flagged when its count is more than ``threshold`` deviations away (or
    when the baseline is flat and the count differs from it).  Windows without
    records count as zero, so outages show up as anomalies too.
    """
    tiled = arrivals_in_span(log.select(*COORDINATES, "timestamp"), span_start, span_end)
    counts = tiled.groupBy("topic", "window_start").agg(F.count(F.lit(1)).alias("records"))
    topics = log.select("topic").distinct()
    full = (topics.select("topic", window_starts(span_start, span_end).alias("window_start"))
            .join(counts, ["topic", "window_start"], "left")
            .withColumn("records", F.coalesce("records", F.lit(0)).cast("bigint"))
            .withColumn("slot", F.date_format("window_start", "HH:mm"))
            .withColumn("day", F.to_date("window_start")))
    w = Window.partitionBy("topic", "slot").orderBy("day").rowsBetween(-history_days, -1)
    full = (full.withColumn("baseline_mean", F.avg("records").over(w))
                .withColumn("baseline_std", F.stddev_pop("records").over(w))
                .withColumn("history", F.count(F.lit(1)).over(w)))
    dev = F.col("records") - F.col("baseline_mean")
    z = F.when(F.col("baseline_std") > 0, dev / F.col("baseline_std"))
    flagged = (F.col("history") >= 3) & F.when(
        F.col("baseline_std") > 0, F.abs(z) > threshold).otherwise(F.abs(dev) > 0)
    return full.withColumn("z_score", z).where(flagged).select(
        "topic", "window_start", "records", "baseline_mean", "baseline_std", "z_score")


def write_archive(log: DataFrame, path: str, records_per_file: int = 5_000_000) -> None:
    """Rewrite the log without repeated exports, laid out for window scans.

    Files go under ``topic=<name>/`` folders and hold consecutive offsets of
    one partition, sorted, so a later scan prunes by topic folder and skips
    row groups by their offset and timestamp ranges.  Offsets are cut into
    ranges of about ``records_per_file`` (ranges follow offsets, so a heavy
    partition spreads over many files and tasks).
    """
    deduped = archive_dedup(log).withColumn(
        "_range", F.floor(F.col("offset") / F.lit(records_per_file)))
    (deduped.repartition("topic", "partition", "_range")
     .sortWithinPartitions("topic", "partition", "offset")
     .drop("_range")
     .write.partitionBy("topic").option("compression", "snappy").parquet(path))

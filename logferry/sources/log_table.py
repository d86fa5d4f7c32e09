"""The stored message log: one row per record of a topic partition.

An archive export of a broker log has the columns ``topic, partition, offset,
timestamp, timestamp_type, key, value, headers``.  Exports may repeat a record
(same topic, partition and offset); every job here counts such copies once.

A broker resolves a timestamp-bounded read to offsets: per partition the read
starts at the first offset whose timestamp is at or after the start and stops
before the first offset whose timestamp is at or after the end.  A record
therefore belongs to the window it *arrived* in, which is the window holding
the running maximum of timestamps of its partition up to its offset - its
"arrival time".  Two ways of computing membership are offered:

* :func:`window_bounds` / :func:`scan_window` - one window: a per-partition
  aggregate (map-side combined, one row per partition) joined back; the wide
  columns are never shuffled for it.
* :func:`with_arrival_time` - every record's arrival time, for tiling many
  windows or attributing records to spec versions.  The running maximum is
  computed in bounded offset blocks, so no partition - however hot - is ever
  sorted in a single task.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOG_COLUMNS = ["topic", "partition", "offset", "timestamp", "timestamp_type", "key",
               "value", "headers"]
COORDINATES = ["topic", "partition", "offset"]

# Rows per block of the blocked running maximum are bounded by this many offsets.
DEFAULT_BLOCK_OFFSETS = 1 << 20

TEN_MINUTES_US = 10 * 60 * 1_000_000


def ts_literal(value: str | datetime) -> Column:
    """A UTC timestamp literal from ISO text or a datetime."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def to_micros(value: str | datetime) -> int:
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return int(value.timestamp()) * 1_000_000 + value.microsecond


def for_topics(log: DataFrame, topics: str | list[str] | None) -> DataFrame:
    """Restrict to some topics; the predicate reaches the Parquet scan."""
    if topics is None:
        return log
    if isinstance(topics, str):
        topics = [topics]
    return log.where(F.col("topic").isin(topics))


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Copies in the archive are identical rows, so any survivor is right.  The
    deduplication aggregates partially before the shuffle, so even a copy group
    holding a large share of all rows is collapsed map-side.
    """
    return log.dropDuplicates(COORDINATES)


def _blocked_running_max(narrow: DataFrame, block_offsets: int, include_self: bool) -> DataFrame:
    """Per record, the greatest timestamp at offsets up to (or below) its own.

    ``narrow`` holds distinct ``topic, partition, offset, timestamp`` rows.  Each
    partition is cut into blocks of ``block_offsets`` consecutive offsets; a
    window over (topic, partition, block) gives the running maximum inside the
    block (bounded rows per task), and a running maximum over the per-block
    maxima (one row per block) carries the earlier blocks in.
    """
    blocked = narrow.withColumn("_block", F.floor(F.col("offset") / F.lit(block_offsets)))
    upper = Window.currentRow if include_self else -1
    in_block = Window.partitionBy("topic", "partition", "_block").orderBy("offset") \
        .rowsBetween(Window.unboundedPreceding, upper)
    blocked = blocked.withColumn("_in_block", F.max("timestamp").over(in_block))
    per_block = blocked.groupBy("topic", "partition", "_block").agg(
        F.max("timestamp").alias("_block_max"))
    earlier = Window.partitionBy("topic", "partition").orderBy("_block") \
        .rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.select(
        "topic", "partition", "_block",
        F.max("_block_max").over(earlier).alias("_before"))
    return (blocked.join(per_block, ["topic", "partition", "_block"])
            .select("topic", "partition", "offset",
                    F.greatest("_in_block", "_before").alias("_high")))


def arrival_times(records: DataFrame, block_offsets: int = DEFAULT_BLOCK_OFFSETS) -> DataFrame:
    """``topic, partition, offset, arrival_ts`` for distinct records.

    arrival_ts is the greatest timestamp of the record's partition at offsets up
    to and including its own.
    """
    narrow = records.select(*COORDINATES, "timestamp")
    return _blocked_running_max(narrow, block_offsets, include_self=True) \
        .withColumnRenamed("_high", "arrival_ts")


def prior_high(records: DataFrame, block_offsets: int = DEFAULT_BLOCK_OFFSETS) -> DataFrame:
    """``topic, partition, offset, high``: greatest timestamp at strictly lower offsets."""
    narrow = records.select(*COORDINATES, "timestamp")
    return _blocked_running_max(narrow, block_offsets, include_self=False) \
        .withColumnRenamed("_high", "high")


def with_arrival_time(records: DataFrame, block_offsets: int = DEFAULT_BLOCK_OFFSETS) -> DataFrame:
    """Add ``arrival_ts`` to distinct records.

    Only the four narrow coordinate columns go through the running maximum;
    the result is joined back on the record coordinates, on which the
    distinct records are already hash-partitioned.
    """
    return records.join(arrival_times(records, block_offsets), COORDINATES)


def window_bounds(records: DataFrame, start, end) -> DataFrame:
    """Per topic partition, the offsets a broker resolves [start, end) to.

    ``start_offset`` is the least offset whose timestamp is >= start (partitions
    without one are absent: nothing to read); ``end_offset`` the least offset
    whose timestamp is >= end, NULL when the read runs to the partition's end.
    Both only look at records stamped at or after ``start``, so that filter
    reaches the Parquet scan and row groups wholly before the window are
    skipped.  One row per partition, computed by a map-side combined aggregate.
    """
    s, e = ts_literal(start), ts_literal(end)
    return (records.where(F.col("timestamp") >= s)
            .groupBy("topic", "partition")
            .agg(F.min("offset").alias("start_offset"),
                 F.min(F.when(F.col("timestamp") >= e, F.col("offset"))).alias("end_offset")))


def in_bounds(offset: Column, start_offset: Column, end_offset: Column) -> Column:
    return (offset >= start_offset) & (end_offset.isNull() | (offset < end_offset))


def stamped_before(records: DataFrame, end) -> DataFrame:
    """Records whose own timestamp is before ``end``.

    Every record that arrived before ``end`` qualifies (its timestamp is at most
    its arrival time), so window scans may apply this filter first; it reaches
    the Parquet scan and skips row groups wholly after the window.
    """
    return records.where(F.col("timestamp") < ts_literal(end))


def records_between(log: DataFrame, start, end) -> DataFrame:
    """Rows of ``log`` that arrived in [start, end), repeated exports included.

    The offset bounds of each topic partition are fetched first - one row per
    partition, a number set by the broker, not by the data - and become plain
    comparisons, so that the Parquet scan skips row groups before and after
    the window and no join is needed.
    """
    bounds = window_bounds(log, start, end).collect()
    inside = F.lit(False)
    for b in bounds:
        offsets = F.col("offset") >= b["start_offset"]
        if b["end_offset"] is not None:
            offsets &= F.col("offset") < b["end_offset"]
        inside |= (F.col("topic") == b["topic"]) & (F.col("partition") == b["partition"]) & offsets
    lowest = min((b["start_offset"] for b in bounds), default=0)
    return stamped_before(log, end).where((F.col("offset") >= lowest) & inside)


def scan_window(log: DataFrame, start, end) -> DataFrame:
    """Distinct records of ``log`` that arrived in [start, end).

    Repeated exports share coordinates and timestamp, so the bounds are taken
    on the log as it is and copies are removed only among the window's records:
    a short window never reads or shuffles the rest of the log.
    """
    return distinct_records(records_between(log, start, end))


def window_start_of(ts: Column, span_start, width_us: int = TEN_MINUTES_US) -> Column:
    """Start of the tiling window of width ``width_us`` (aligned to span_start) holding ts."""
    origin = to_micros(span_start)
    idx = F.floor((F.unix_micros(ts) - F.lit(origin)) / F.lit(width_us))
    return F.timestamp_micros(F.lit(origin) + idx * F.lit(width_us))


def tile_windows(records_with_arrival: DataFrame, span_start, span_end,
                 width_us: int = TEN_MINUTES_US) -> DataFrame:
    """Assign each record its arrival window; records arriving outside the span are dropped."""
    s, e = ts_literal(span_start), ts_literal(span_end)
    return (records_with_arrival
            .where((F.col("arrival_ts") >= s) & (F.col("arrival_ts") < e))
            .withColumn("window_start", window_start_of(F.col("arrival_ts"), span_start, width_us)))


def window_starts(span_start, span_end, width_us: int = TEN_MINUTES_US) -> Column:
    """Generator column: every window start of the tiling of [span_start, span_end).

    Used as ``df.select(key, window_starts(...))`` to give each row of a small
    dimension (topics) its grid of windows without a join.
    """
    s, e = to_micros(span_start), to_micros(span_end)
    last = s + ((e - s) // width_us - 1) * width_us
    step = F.expr(f"make_dt_interval(0, 0, 0, {width_us / 1_000_000})")
    return F.explode(F.sequence(F.timestamp_micros(F.lit(s)), F.timestamp_micros(F.lit(last)), step))


def previous_offsets(records: DataFrame, block_offsets: int = DEFAULT_BLOCK_OFFSETS) -> DataFrame:
    """``topic, partition, offset, prev_offset``: the next lower present offset (NULL for the first).

    Like the arrival time, computed in bounded offset blocks: a lag inside each
    block, and the greatest offset of the earlier blocks for a block's first row.
    """
    narrow = records.select(*COORDINATES).withColumn(
        "_block", F.floor(F.col("offset") / F.lit(block_offsets)))
    in_block = Window.partitionBy("topic", "partition", "_block").orderBy("offset")
    narrow = narrow.withColumn("_lag", F.lag("offset").over(in_block))
    per_block = narrow.groupBy("topic", "partition", "_block").agg(F.max("offset").alias("_bmax"))
    earlier = Window.partitionBy("topic", "partition").orderBy("_block") \
        .rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.select("topic", "partition", "_block",
                                 F.max("_bmax").over(earlier).alias("_before"))
    return (narrow.join(per_block, ["topic", "partition", "_block"])
            .select(*COORDINATES, F.coalesce("_lag", "_before").alias("prev_offset")))


def arrivals_in_span(log: DataFrame, span_start, span_end,
                     block_offsets: int = DEFAULT_BLOCK_OFFSETS) -> DataFrame:
    """Distinct records that arrived in [span_start, span_end), tiled into 10-minute windows.

    Only the span's offsets are read.  In each partition they begin with the
    first record stamped at or after the start, so the running maximum inside
    them is the running maximum of the whole partition.
    """
    inside = records_between(log, span_start, span_end)
    arrival = arrival_times(distinct_records(inside.select(*COORDINATES, "timestamp")), block_offsets)
    return tile_windows(distinct_records(inside).join(arrival, COORDINATES), span_start, span_end)

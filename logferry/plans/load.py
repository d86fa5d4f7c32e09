"""Loading the log into lake tables: one window, many windows, many topics.

The steps of a load, in order: decode the payload with the spec's fields,
convert the timestamp field, derive ``event_date`` and stamp ``processed_at``,
drop rows with a NULL primary key, keep one row per dedup key tuple.  Output
columns are the declared fields in declared order, then ``kafka_timestamp,
kafka_partition, kafka_offset, event_date, processed_at``.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logferry.functions.decode import (decode_frame, event_date_of, parse_timestamp_column,
                                       union_fields, value_text)
from logferry.operators.cleaning import dedup_by_keys, drop_null_key, first_per_key
from logferry.sinks.tables import Lake, append, ensure_table
from logferry.sources.kafka import read_window
from logferry.sources.log_table import arrivals_in_span, for_topics, scan_window, to_micros, ts_literal
from logferry.specs import METADATA_COLUMNS, JobSpec, spec_at, versions_of

OUTPUT_TAIL = ["kafka_timestamp", "kafka_partition", "kafka_offset", "event_date", "processed_at"]


def stamp(processed_at: datetime | str | None) -> Column:
    """One processing time for the whole load: the caller's clock, or the query's start time."""
    if processed_at is None:
        return F.current_timestamp()
    return ts_literal(processed_at)


def decode_records(records: DataFrame, versions: list[JobSpec],
                   version: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded payload fields plus ``kafka_timestamp, kafka_partition, kafka_offset``.

    ``version`` picks the spec version per row when several are in play.
    ``keep`` names extra input columns to carry along (e.g. ``window_start``).
    """
    for spec in versions:
        reserved = [n for n in spec.field_names if n in METADATA_COLUMNS]
        if reserved:
            raise ValueError(f"spec {spec.topic} v{spec.version} declares reserved fields {reserved}")
    text = value_text(F.col("value"))
    keep_cols = [F.col("timestamp").alias("kafka_timestamp"),
                 F.col("partition").alias("kafka_partition"),
                 F.col("offset").alias("kafka_offset"), *[F.col(c) for c in keep]]
    return decode_frame(records, text, version, versions, keep_cols)


def derive_columns(decoded: DataFrame, spec: JobSpec,
                   processed_at: datetime | str | None = None) -> DataFrame:
    """Convert the timestamp field, then add ``event_date`` and ``processed_at``."""
    df = parse_timestamp_column(decoded, spec.timestamp_field, spec.timestamp_format)
    return (df.withColumn("event_date", event_date_of(df, spec.partition_source))
              .withColumn("processed_at", stamp(processed_at)))


def clean(df: DataFrame, spec: JobSpec, scope: tuple[str, ...] = ()) -> DataFrame:
    return dedup_by_keys(drop_null_key(decoded_rows(df), spec.primary_key), spec.dedup_keys, scope)


def decoded_rows(df: DataFrame, name: str | None = None) -> DataFrame:
    """Report the decoded row count to query listeners.

    The observation also keeps the key filter that follows from being pushed
    below the decoding projection, where Spark would copy the JSON parse into
    the filter and parse every payload twice.
    """
    return df.observe(name or f"decoded_rows_{uuid.uuid4().hex[:8]}", F.count(F.lit(1)).alias("rows"))


def output_order(df: DataFrame, field_names: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    return df.select(*field_names, *OUTPUT_TAIL, *keep)


def version_column(versions: list[JobSpec], at: Column) -> Column:
    """The spec version in effect at ``at``: the latest effective_from <= at."""
    expr = None
    for spec in sorted(versions, key=lambda s: s.effective_from):
        cond = at >= ts_literal(spec.effective_from)
        expr = F.when(cond, F.lit(spec.version)) if expr is None else \
            F.when(cond, F.lit(spec.version)).otherwise(expr)
    return expr if expr is not None else F.lit(None).cast("int")


def _same_rules(versions: list[JobSpec]) -> bool:
    rules = {(s.timestamp_field, s.timestamp_format, s.partition_source, s.primary_key,
              tuple(s.dedup_keys)) for s in versions}
    return len(rules) == 1


def transform_versions(records: DataFrame, versions: list[JobSpec], version: Column,
                       processed_at=None, scope: tuple[str, ...] = ()) -> DataFrame:
    """Decode and clean records whose spec version varies per row (by ``version``)."""
    keep = tuple(scope)
    if _same_rules(versions):
        decoded = decode_records(records, versions, version, keep)
        out = clean(derive_columns(decoded, versions[-1], processed_at), versions[-1], scope)
        names = [f.name for f in _all_fields(versions)]
        return output_order(out, names, keep)
    parts = []
    names = [f.name for f in _all_fields(versions)]
    for spec in versions:
        sub = records.where(version == F.lit(spec.version))
        decoded = decode_records(sub, [spec], None, keep)
        out = clean(derive_columns(decoded, spec, processed_at), spec, scope)
        parts.append(out)
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p, allowMissingColumns=True)
    return output_order(merged, names, keep)


def _all_fields(versions):
    return union_fields(versions)


@dataclass
class LoadResult:
    topic: str
    status: str
    rows_read: int | None = None
    null_key_dropped: int | None = None
    duplicates_dropped: int | None = None
    rows_written: int | None = None
    created_table: bool = False
    problems: tuple[str, ...] = field(default_factory=tuple)


def counted_batch(decoded: DataFrame, spec: JobSpec, processed_at=None,
                  scope: tuple[str, ...] = ()) -> DataFrame:
    """The load's rows before the key filter, with ``_nokey`` and ``_copies`` per kept row.

    Rows with a NULL primary key are not dropped yet: they are grouped among
    themselves (never as duplicates of keyed rows) so that every count of the
    load can be taken after the dedup shuffle, in the stage that writes.
    """
    derived = derive_columns(decoded, spec, processed_at)
    nokey = F.col(spec.primary_key).isNull() if spec.primary_key else F.lit(False)
    flagged = derived.withColumn("_nokey", nokey)
    if spec.dedup_keys:
        missing = [k for k in spec.dedup_keys if k not in flagged.columns]
        if missing:
            raise ValueError(f"dedup keys {missing} are not columns of the batch")
        grouped = first_per_key(flagged, spec.dedup_keys, scope=tuple(scope) + ("_nokey",),
                                with_copies=True)
    else:
        grouped = flagged.withColumn("_copies", F.lit(1).cast("bigint"))
    return grouped.select(*spec.field_names, *OUTPUT_TAIL, *scope, "_nokey", "_copies")


def load_counts() -> list[Column]:
    """Rows read, NULL-key drops and rows written, over a counted batch."""
    return [F.sum("_copies").alias("rows_read"),
            F.coalesce(F.sum(F.when(F.col("_nokey"), F.col("_copies"))), F.lit(0)).alias("null_key"),
            F.count_if(~F.col("_nokey")).alias("rows_written")]


def load_window(spark: SparkSession, log: DataFrame, specs: list[JobSpec], topic: str,
                start, end, lake: Lake, table: str | None = None,
                processed_at=None) -> LoadResult:
    """Load one arrival window of a topic from the stored log into its table.

    The spec in effect at the window's start is validated before anything is read.
    """
    spec = spec_at(specs, topic, start)
    if spec is None:
        return LoadResult(topic, "invalid_spec", problems=("no_spec_in_effect",))
    if not spec.valid:
        return LoadResult(topic, "invalid_spec", problems=spec.problems)
    return load_records(scan_window(for_topics(log, topic), start, end), spec, lake, table, processed_at)


def load_from_broker(spark: SparkSession, servers: str, spec: JobSpec, start, end, lake: Lake,
                     table: str | None = None, processed_at=None) -> LoadResult:
    """Load one arrival window of the spec's topic straight from a Kafka broker into its table."""
    if not spec.valid:
        return LoadResult(spec.topic, "invalid_spec", problems=spec.problems)
    records = read_window(spark, servers, spec.topic, to_micros(start) // 1000, to_micros(end) // 1000)
    return load_records(records, spec, lake, table, processed_at)


def load_records(records: DataFrame, spec: JobSpec, lake: Lake, table: str | None = None,
                 processed_at=None) -> LoadResult:
    """Decode, clean and append the distinct records of one window, read by a valid spec.

    An empty window ends without creating or writing anything (one cheap
    emptiness test); otherwise the table is created if absent and the batch
    appended.  The counts are observed in the stage that writes, after the
    dedup shuffle, so a stage run again after a lost executor cannot count
    twice.
    """
    topic, target = spec.topic, table or spec.table
    if records.isEmpty():
        return LoadResult(topic, "empty", rows_read=0)
    batch = counted_batch(decode_records(records, [spec]), spec, processed_at)
    rows = batch.where(~F.col("_nokey")).drop("_nokey", "_copies")
    created = ensure_table(lake, target, rows)
    counts = Observation("load")
    append(lake, target, batch, observe=(counts, load_counts()), keep=("_nokey", "_copies"),
           where=~F.col("_nokey"))
    c = counts.get
    rows_read, null_key, written = int(c["rows_read"]), int(c["null_key"]), int(c["rows_written"])
    return LoadResult(topic, "loaded", rows_read, null_key, rows_read - null_key - written,
                      written, created)


def window_batch(log: DataFrame, specs: list[JobSpec], topic: str, start, end,
                 processed_at=None) -> DataFrame:
    """The cleaned rows a load of one window would append (no table involved)."""
    spec = spec_at(specs, topic, start)
    if spec is None:
        raise ValueError(f"no spec of {topic} in effect at {start}")
    spec.require_valid()
    records = scan_window(for_topics(log, topic), start, end)
    decoded = decode_records(records, [spec])
    return output_order(clean(derive_columns(decoded, spec, processed_at), spec), spec.field_names)


def windowed_records(log: DataFrame, topics, span_start, span_end) -> DataFrame:
    """Distinct records of ``topics`` with their arrival time and 10-minute arrival window."""
    return arrivals_in_span(for_topics(log, topics), span_start, span_end)


def interval_batches(log: DataFrame, specs: list[JobSpec], topic: str, span_start, span_end,
                     processed_at=None) -> DataFrame:
    """Rows of a backfill of ``topic`` over consecutive 10-minute arrival windows.

    Every window uses the spec version in effect at its start and is
    deduplicated on its own: the result equals loading the windows one by one,
    in a single job.  A ``window_start`` column tells the windows apart.
    """
    versions = versions_of(specs, topic)
    if not versions:
        raise ValueError(f"no spec for {topic}")
    tiled = windowed_records(log, topic, span_start, span_end)
    ver = version_column(versions, F.col("window_start"))
    tiled = tiled.withColumn("_version", ver).where(F.col("_version").isNotNull())
    invalid = [s.version for s in versions if not s.valid]
    if invalid:
        tiled = tiled.where(~F.col("_version").isin(invalid))
    valid = [s for s in versions if s.valid]
    return transform_versions(tiled, valid, F.col("_version"), processed_at, scope=("window_start",))

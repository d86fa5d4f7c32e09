"""Streaming jobs over the log: late-data routing, volumes, all-time dedup and the window load.

Each job runs its streaming query until the available input is consumed
(``availableNow``), takes in all that is new at once and returns the table it
maintains.  Run again with the same folders, a job resumes from its checkpoint.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logferry.functions.decode import is_json_object, value_text
from logferry.operators.log_profiles import lagging
from logferry.plans.load import (OUTPUT_TAIL, decode_records, derive_columns, transform_versions,
                                 version_column)
from logferry.session import cut_lineage, scratch_root
from logferry.sinks.tables import Lake, append, ensure_table, merge_by_coordinates, merge_first_by_keys
from logferry.sources.log_table import COORDINATES, arrivals_in_span, window_start_of
from logferry.specs import versions_of
from logferry.streaming.arrival_log import ArrivalLog, Reports
from logferry.streaming.log_stream import Inbox, read_if_written, read_log_stream, run_to_end, window_volumes
from logferry.tables import Tables

SPAN_START, SPAN_END = "2025-02-03 00:00:00", "2025-02-17 00:00:00"


@dataclass(frozen=True)
class StreamFolders:
    """Where a streaming job keeps its checkpoint, staged input and output tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def staged(self) -> str:
        return f"{self.root}/staged"

    @property
    def progress(self) -> str:
        return f"{self.root}/progress"

    def lake(self, spark: SparkSession) -> Lake:
        """The job's tables: under its output folder, in databases named after the folder.

        The name is the same on every restart of the job and differs between
        jobs, so two jobs in one session never write to each other's tables.
        """
        tag = hashlib.sha1(self.root.encode()).hexdigest()[:10]
        return Lake(spark, self.output, database_suffix=f"_{tag}")


def _folders(spark: SparkSession, folders: StreamFolders | None) -> StreamFolders:
    return folders or StreamFolders(scratch_root(spark))


def log_source(tables_dir: str) -> str:
    """Glob naming the log's record files in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/log_records*.parquet"


def _arrival_log(spark: SparkSession, records: DataFrame, folders: StreamFolders, find) -> ArrivalLog:
    """Stream records into an arrival log until the available input is consumed."""
    log = ArrivalLog(spark, folders.staged, find)
    run_to_end(records.writeStream.foreachBatch(log.add), folders.checkpoint)
    log.catch_up()
    return log


def stream_late_records(spark: SparkSession, tables_dir: str, folders: StreamFolders | None = None,
                        source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Divert records more than ten minutes behind their partition into a late-data table."""
    Tables(spark, tables_dir)
    stream = read_log_stream(spark, source or log_source(tables_dir), max_files_per_trigger)
    late = _arrival_log(spark, stream.select(*COORDINATES, "timestamp"), _folders(spark, folders),
                        lambda records: lagging(records).select(*COORDINATES, "block", "timestamp", "lateness_ms"))
    return late.findings().select(*COORDINATES, "timestamp", "lateness_ms")


def silent_meters(spark: SparkSession, tables_dir: str, topic: str = "iot.meter-readings", hours: int = 12,
                  folders: StreamFolders | None = None, source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Report each time a key of a topic sends nothing for more than ``hours``.

    Of each key only its first and last arrival in every hour are kept, as no longer silence fits between.
    """
    Tables(spark, tables_dir)
    f = _folders(spark, folders)
    stream = read_log_stream(spark, source or log_source(tables_dir), max_files_per_trigger)
    log = _arrival_log(spark, stream.where(F.col("topic") == topic).select(*COORDINATES, "timestamp", "key"), f, lambda records: records.where(
        F.col("key").isNotNull()).groupBy("topic", "partition", "block", "key", F.date_trunc("hour", "arrival_ts").alias("hour")).agg(
        F.min("arrival_ts").alias("first"), F.max("arrival_ts").alias("last")))
    seen = log.findings().groupBy("key", "hour").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    following = F.lead("first").over(Window.partitionBy("key").orderBy("hour"))
    silences = seen.withColumn("_next", F.coalesce(following, log.greatest_timestamp(topic))).where(
        F.col("_next") > F.col("last") + F.expr(f"INTERVAL {hours} HOURS"))
    return Reports(spark, f.output).bring_to(silences.select(value_text(F.col("key")).alias("key_text"), F.col("last").alias("last_seen")))


def unpaid_orders(spark: SparkSession, tables_dir: str, orders: str = "shop.orders", payments: str = "shop.payments", hours: int = 1,
                  folders: StreamFolders | None = None, source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Report orders for which no payment arrived within ``hours`` of their first record, before or after it.

    An order is judged once the payments have moved past that time.
    """
    Tables(spark, tables_dir)
    f = _folders(spark, folders)
    stream = read_log_stream(spark, source or log_source(tables_dir), max_files_per_trigger).where(F.col("topic").isin(orders, payments))
    named = stream.select(*COORDINATES, "timestamp", F.from_json(value_text(F.col("value")), "order_id string")["order_id"].alias("order_id"))
    log = _arrival_log(spark, named, f, lambda records: records.where(F.col("order_id").isNotNull()).select(
        "topic", "partition", "block", "order_id", "arrival_ts").distinct())
    found, wait = log.findings(), F.expr(f"INTERVAL {hours} HOURS")
    seen = found.where(F.col("topic") == orders).groupBy("order_id").agg(F.min("arrival_ts").alias("first_seen")).where(
        F.col("first_seen") + wait < log.greatest_timestamp(payments))
    paid = found.where(F.col("topic") == payments).select(F.col("order_id").alias("_paid"), "arrival_ts")
    unpaid = seen.join(paid, (F.col("order_id") == F.col("_paid")) & F.col("arrival_ts").between(
        F.col("first_seen") - wait, F.col("first_seen") + wait), "left_anti")
    return Reports(spark, f.output).bring_to(unpaid)


def stream_window_volume(spark: SparkSession, tables_dir: str, folders: StreamFolders | None = None,
                         source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records and bytes per topic and 10-minute record-time window, kept current as the log streams.

    Coordinates and sizes of all records are staged, and each run recounts the
    days that its records add to.  So records count once however often they
    are exported, and in whatever order and files they arrive.
    """
    Tables(spark, tables_dir)
    f = _folders(spark, folders)
    stream = read_log_stream(spark, source or log_source(tables_dir), max_files_per_trigger)

    narrow = stream.select(*COORDINATES, "timestamp", F.octet_length("value").alias("value_bytes"),
                           F.to_date("timestamp").alias("day"))

    inbox = Inbox(spark, f.staged, f.progress)
    run_to_end(narrow.writeStream.foreachBatch(inbox.add), f.checkpoint)
    days = [r["day"] for r in inbox.new().select("day").distinct().collect()]
    if days:
        volumes = window_volumes(inbox.records().where(F.col("day").isin(days)))
        volumes.withColumn("day", F.to_date("window_start")).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f.output)
        inbox.mark_taken()
    return spark.read.parquet(f.output).drop("day")


def stream_dedup_all_time(spark: SparkSession, tables_dir: str, topic: str = "iot.meter-readings",
                          folders: StreamFolders | None = None, source: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a topic into a table holding each dedup key tuple once across all time.

    The new records of each run are merged into the table: for a key tuple, the
    first record by (log time, partition, offset) wins whenever it arrives.  The
    table itself is the dedup state, so it survives restarts.
    """
    t = Tables(spark, tables_dir)
    f = _folders(spark, folders)
    spec = versions_of(t.specs, topic)[-1].require_valid()
    lake = f.lake(spark)
    name = spec.table
    stream = read_log_stream(spark, source or log_source(tables_dir), max_files_per_trigger)
    records = stream.where(F.col("topic") == topic).select("partition", "offset", "timestamp", "value")
    inbox = Inbox(spark, f.staged, f.progress)
    run_to_end(records.writeStream.foreachBatch(inbox.add), f.checkpoint)
    new = inbox.new().dropDuplicates(["partition", "offset"])
    merge_first_by_keys(lake, name, derive_columns(decode_records(new, [spec]), spec), list(spec.dedup_keys))
    inbox.mark_taken()
    return lake.read(name).select(*spec.field_names, "kafka_timestamp", "kafka_partition",
                                  "kafka_offset")


class WindowLoader:
    """Loads arrival windows of one topic from a stream, and corrects them when more records turn up.

    Every micro-batch's records are staged, and ``flush`` loads what they complete.
    A window is complete when every partition seen has moved past its end, or
    when the caller says that the log has ended.  A complete window is decoded with its own spec version,
    cleaned and appended to the table; dropped records go to a quarantine table.

    For each loaded window a count and a checksum of its records are kept.
    Files may bring a partition's records in any order, which adds records to
    loaded windows or moves them to others.  Such windows no longer match and
    are loaded again: their rows replace all rows of the same records.  The
    same happens to a window whose load was interrupted.
    """

    def __init__(self, spark: SparkSession, t: Tables, topic: str, folders: StreamFolders,
                 span_start: str, span_end: str):
        self.spark, self.t, self.topic, self.f = spark, t, topic, folders
        self.span_start, self.span_end = span_start, span_end
        self.versions = versions_of(t.specs, topic)
        self.valid = [s for s in self.versions if s.valid]
        self.lake = folders.lake(spark)
        self.table = self.valid[-1].table
        self.quarantine = self.table + "_quarantine"

    def stage(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.f.staged}/batch={batch_id}")

    def flush(self, final: bool) -> None:
        """Load every complete window whose records differ from those last loaded.

        To decide, only coordinates and timestamps of the staged records are read.
        """
        staged = read_if_written(self.spark, self.f.staged)
        if staged is None:
            return
        narrow = staged.select(*COORDINATES, "timestamp")
        windows = arrivals_in_span(narrow, self.span_start, self.span_end).groupBy("window_start").agg(
            F.count(F.lit(1)).alias("records"), F.bit_xor(F.xxhash64("partition", "offset")).alias("checksum"))
        if not final:
            frontier = narrow.groupBy("partition").agg(F.max("timestamp").alias("high")) \
                .agg(F.min("high").alias("frontier"))
            windows = windows.join(F.broadcast(frontier), F.expr(
                "window_start + INTERVAL 10 MINUTES <= frontier")).drop("frontier")
        done = read_if_written(self.spark, f"{self.f.progress}/done")
        if done is not None:
            last = done.groupBy("window_start").agg(F.max_by(F.struct("records", "checksum"), "loaded_at").alias("last"))
            windows = windows.join(last, "window_start", "left").where(
                ~F.struct("records", "checksum").eqNullSafe(F.col("last"))).drop("last")
        # At most one row per window of the span; fixed before anything is loaded.
        windows = self.spark.createDataFrame(windows.collect(), "window_start timestamp, records long, checksum long")
        if windows.isEmpty():
            return
        started = read_if_written(self.spark, f"{self.f.progress}/started")
        again = started is not None and not windows.join(started, "window_start", "left_semi").isEmpty()
        windows.select("window_start").write.mode("append").parquet(f"{self.f.progress}/started")
        span = windows.agg(F.min("window_start").alias("first"), F.max("window_start").alias("last")).first()
        rows = arrivals_in_span(staged.drop("batch"), span["first"], span["last"] + timedelta(minutes=10)) \
            .withColumn("window_start", window_start_of(F.col("arrival_ts"), self.span_start)) \
            .join(F.broadcast(windows.select("window_start")), "window_start")
        self._load(rows, merge=again)
        self._mark_done(windows)

    def _mark_done(self, windows: DataFrame) -> None:
        windows.withColumn("loaded_at", F.current_timestamp()).write.mode("append").parquet(f"{self.f.progress}/done")

    def _load(self, rows: DataFrame, merge: bool) -> None:
        ver = version_column(self.versions, F.col("window_start"))
        rows = rows.withColumn("_version", ver).where(
            F.col("_version").isin([s.version for s in self.valid]))
        # Both tables need it: one takes these rows, the other all that are not among them.
        loaded = cut_lineage(transform_versions(rows, self.valid, F.col("_version"), scope=("window_start",)))
        first_cols = [f.name for f in self.valid[0].fields]
        ensure_table(self.lake, self.table,
                     loaded.select(*[c for c in loaded.columns if c in first_cols],
                                   "kafka_timestamp", "kafka_partition", "kafka_offset",
                                   "event_date", "processed_at"))
        records = rows.select(F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"))

        def write(lake: Lake, name: str, batch: DataFrame) -> None:
            if merge:
                merge_by_coordinates(lake, name, batch, removed=records)
            else:
                append(lake, name, batch)

        write(self.lake, self.table, loaded.drop("window_start"))
        spec = self.valid[-1]
        nokey = F.col(spec.primary_key).isNull() if spec.primary_key else F.lit(False)
        text = value_text(F.col("value"))
        raw = rows.select("*", text.alias("_text")).withColumn("_object", is_json_object(F.col("_text")))
        keyed = decode_records(raw, self.valid, F.col("_version"), keep=("_text", "_object"))
        kept = loaded.select("kafka_partition", "kafka_offset", F.lit(True).alias("_kept"))
        joined = keyed.select("kafka_partition", "kafka_offset", "kafka_timestamp", F.col("_text").alias("value_text"), "_object",
                              nokey.alias("_nokey")).join(kept, ["kafka_partition", "kafka_offset"], "left")
        reason = (F.when(F.col("_kept"), None).when(F.col("value_text").isNull(), "tombstone").when(~F.col("_object"), "unparseable")
                  .when(F.col("_nokey"), "missing_key").when(F.col("_kept").isNull(), "duplicate"))
        bad = (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
               .select("kafka_partition", "kafka_offset", "kafka_timestamp", "reason", "value_text",
                       F.to_date("kafka_timestamp").alias("event_date")))
        ensure_table(self.lake, self.quarantine, bad)
        write(self.lake, self.quarantine, bad)


def _stream_load(spark: SparkSession, tables_dir: str, topic: str, folders: StreamFolders | None,
                 source: str | None, max_files_per_trigger: int | None, span_start: str,
                 span_end: str, end_of_log: bool) -> WindowLoader:
    t = Tables(spark, tables_dir)
    f = _folders(spark, folders)
    loader = WindowLoader(spark, t, topic, f, span_start, span_end)
    stream = read_log_stream(spark, source or log_source(tables_dir), max_files_per_trigger)
    run_to_end(stream.where(F.col("topic") == topic).writeStream.foreachBatch(loader.stage), f.checkpoint)
    loader.flush(final=end_of_log)
    return loader


def stream_ingest_log(spark: SparkSession, tables_dir: str, topic: str = "shop.orders",
                      folders: StreamFolders | None = None, source: str | None = None,
                      max_files_per_trigger: int | None = None, span_start: str = SPAN_START,
                      span_end: str = SPAN_END, end_of_log: bool = True) -> DataFrame:
    """Load a topic from the streamed log in 10-minute arrival windows; return the table.

    ``end_of_log`` also writes windows that still wait for a lagging partition;
    if records for them follow after a restart, they are corrected.
    """
    loader = _stream_load(spark, tables_dir, topic, folders, source, max_files_per_trigger,
                          span_start, span_end, end_of_log)
    cols = list(dict.fromkeys([f.name for s in loader.valid for f in s.fields] + OUTPUT_TAIL))
    return loader.lake.read(loader.table).select(*cols)


def stream_quarantine_bad_records(spark: SparkSession, tables_dir: str, topic: str = "shop.orders",
                                  folders: StreamFolders | None = None, source: str | None = None,
                                  max_files_per_trigger: int | None = None, span_start: str = SPAN_START,
                                  span_end: str = SPAN_END, end_of_log: bool = True) -> DataFrame:
    """The streamed load's quarantine table: every dropped record with its reason."""
    loader = _stream_load(spark, tables_dir, topic, folders, source, max_files_per_trigger,
                          span_start, span_end, end_of_log)
    return loader.lake.read(loader.quarantine).select(
        "kafka_partition", "kafka_offset", "kafka_timestamp", "reason", "value_text")

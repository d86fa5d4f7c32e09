"""Jobs that load topics into lake tables, and the counts that account for them.

Each job takes the session and the folder holding the input tables; window
and topic parameters default to the loader's standard runs.
"""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logferry.functions.decode import is_json_object, union_fields, value_text
from logferry.operators.cleaning import first_per_key
from logferry.plans import schedule
from logferry.plans.all_topics import keyed_records, load_groups
from logferry.plans.all_topics import window_counts as counts_all
from logferry.plans.load import (OUTPUT_TAIL, LoadResult, decode_records, derive_columns,
                                 interval_batches, load_records, load_window, version_column, window_batch,
                                 windowed_records)
from logferry.session import cut_lineage, scratch_root
from logferry.sinks.tables import (Lake, add_new_columns, align_to_table, describe_columns,
                                   merge_by_coordinates)
from logferry.sinks.tables import append as append_rows
from logferry.sinks.tables import ensure_table as create_if_absent
from logferry.sources.log_table import COORDINATES, distinct_records, for_topics, records_between, scan_window
from logferry.specs import JobSpec, spec_at, spec_from_json, versions_of
from logferry.tables import Tables

ORDERS = "shop.orders"
ORDERS_TABLE = "lake.raw.shop_orders"
SPAN_START, SPAN_END = "2025-02-03 00:00:00", "2025-02-17 00:00:00"

#: A job config with only the keys that this load needs; all others keep their defaults.
PAYMENTS_CONFIG = """{
  "app_name": "payments-direct", "topic": "shop.payments", "table": "lake.raw.payments_direct",
  "primary_key": "payment_id", "dedup_keys": ["payment_id"],
  "fields": [{"name": "payment_id", "type": "string"}, {"name": "amount", "type": "decimal(12,2)"},
             {"name": "method", "type": "string"}, {"name": "authorized_at", "type": "timestamp"}]
}"""

COUNT_SCHEMA = ("topic string, status string, rows_read bigint, null_key_dropped bigint, "
                "duplicates_dropped bigint, rows_written bigint")


def fresh_lake(spark: SparkSession, root: str | None = None) -> Lake:
    """A lake whose tables are private to this run (own folder, own database names)."""
    return Lake(spark, root or scratch_root(spark), database_suffix="_" + uuid.uuid4().hex[:8])


def results_frame(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    rows = [(r.topic, r.status, r.rows_read, r.null_key_dropped, r.duplicates_dropped,
             r.rows_written) for r in results]
    return spark.createDataFrame(rows, COUNT_SCHEMA)


def ingest_window(spark: SparkSession, tables_dir: str, topic: str = ORDERS,
                  start: str = "2025-02-05 00:00:00", end: str = "2025-02-12 00:00:00",
                  lake: Lake | None = None, processed_at=None) -> DataFrame:
    """Load one arrival window of a topic into its table; return the table's rows."""
    t = Tables(spark, tables_dir)
    lake = lake or fresh_lake(spark)
    result = load_window(spark, t.log, t.specs, topic, start, end, lake, processed_at=processed_at)
    spec_table = next(s.table for s in t.specs if s.topic == topic)
    if result.status != "loaded":
        return window_batch(t.log, t.specs, topic, start, end, processed_at).limit(0)
    return lake.read(spec_table).select(*spec_at(t.specs, topic, start).field_names, *OUTPUT_TAIL)


def load_with_job_config(spark: SparkSession, tables_dir: str, topic: str = "shop.payments",
                         table: str = "lake.raw.payments_direct", start_ms: int = 1738540800000,
                         end_ms: int = 1739750400000, config: str = PAYMENTS_CONFIG,
                         lake: Lake | None = None, processed_at=None) -> DataFrame:
    """Load one window of the stored log by a job config given as JSON; return the table's rows.

    ``topic`` and ``table`` take precedence over those in the config.  A missing
    argument, bad JSON or an unsupported type is refused before the log is read.
    A window without records creates no table and returns no rows.
    """
    given = {"topic": topic, "table": table, "start_ms": start_ms, "end_ms": end_ms, "config": config}
    missing = [name for name, value in given.items() if value is None or value == ""]
    if missing:
        raise ValueError(f"missing arguments: {missing}")
    spec = replace(spec_from_json(spark, config), topic=topic, table=table).require_valid()
    start, end = (datetime.fromtimestamp(ms / 1000, timezone.utc) for ms in (start_ms, end_ms))
    lake = lake or fresh_lake(spark)
    records = scan_window(for_topics(Tables(spark, tables_dir).log, topic), start, end)
    load_records(records, spec, lake, processed_at=processed_at)
    if lake.exists(table):
        return lake.read(table).select(*spec.field_names, *OUTPUT_TAIL)
    return derive_columns(decode_records(records, [spec]), spec).select(*spec.field_names, *OUTPUT_TAIL).limit(0)


def stage_row_counts(spark: SparkSession, tables_dir: str, topic: str = ORDERS,
                     start: str = "2025-02-05 00:00:00", end: str = "2025-02-12 00:00:00",
                     lake: Lake | None = None) -> DataFrame:
    """Rows read, dropped for a NULL key, dropped as duplicates and written by one load.

    The counts are observed on the load's own write, not recomputed afterwards.
    """
    t = Tables(spark, tables_dir)
    result = load_window(spark, t.log, t.specs, topic, start, end, lake or fresh_lake(spark))
    row = (result.rows_read or 0, result.null_key_dropped or 0, result.duplicates_dropped or 0,
           result.rows_written or 0)
    return spark.createDataFrame(
        [row], "rows_read bigint, null_key_dropped bigint, duplicates_dropped bigint, "
               "rows_written bigint")


# --- many windows ---------------------------------------------------------------------------

def _valid_topics(t: Tables) -> list[str]:
    return sorted({s.topic for s in t.specs if s.valid})


def ingest_intervals_rows(t: Tables, topic: str = ORDERS, span_start: str = SPAN_START,
                          span_end: str = SPAN_END, processed_at=None) -> DataFrame:
    """Rows of a 10-minute-window backfill of ``topic`` (with ``window_start``)."""
    return interval_batches(t.log, t.specs, topic, span_start, span_end, processed_at)


def load_intervals(lake: Lake, t: Tables, topic: str, span_start: str, span_end: str,
                   table: str | None = None, processed_at=None,
                   one_file_per_window: bool = False) -> str:
    """Backfill ``topic`` over consecutive windows in one job and append to its table.

    The table is created from the first version's columns when absent; columns
    of later versions are added when the backfill meets them.  Windows without
    records contribute nothing.  ``one_file_per_window`` lays the rows out as
    separate per-window appends would (one file per window and date).
    """
    name = table or next(s.table for s in t.specs if s.topic == topic)
    rows = ingest_intervals_rows(t, topic, span_start, span_end, processed_at)
    first = [s for s in t.specs if s.topic == topic and s.valid][0]
    first_cols = [f.name for f in first.fields] + OUTPUT_TAIL
    create_if_absent(lake, name, rows.select(*[c for c in rows.columns if c in first_cols]))
    if one_file_per_window:
        n = max(1, rows.select("window_start").distinct().count())
        rows = rows.repartition(n, "window_start")
        add_new_columns(lake, name, rows.drop("window_start"))
        align_to_table(lake, name, rows).write.insertInto(lake.identifier(name))
    else:
        append_rows(lake, name, rows.drop("window_start"))
    return name


def ingest_intervals(spark: SparkSession, tables_dir: str, topic: str = ORDERS,
                     span_start: str = SPAN_START, span_end: str = SPAN_END,
                     lake: Lake | None = None, processed_at=None) -> DataFrame:
    """Backfill a topic as consecutive 10-minute arrival windows; return the loaded table.

    What each window read, dropped and wrote goes to the table ``<table>_counts``.
    """
    t = Tables(spark, tables_dir)
    lake = lake or fresh_lake(spark)
    name = load_intervals(lake, t, topic, span_start, span_end, processed_at=processed_at)
    counts = counts_all(t, span_start, span_end, [topic]).withColumn("event_date", F.to_date("window_start"))
    create_if_absent(lake, name + "_counts", counts)
    append_rows(lake, name + "_counts", counts)
    declared = union_fields([s for s in versions_of(t.specs, topic) if s.valid])
    return lake.read(name).select(*[f.name for f in declared], *OUTPUT_TAIL)


def ingest_topics(spark: SparkSession, tables_dir: str, start: str = "2025-02-10 00:00:00",
                  end: str = "2025-02-11 00:00:00", lake: Lake | None = None) -> DataFrame:
    """Load one window of every topic with its own spec and table; report each outcome.

    Invalid specs are refused before reading, empty windows end without a
    table, and a topic that fails does not stop the others.
    """
    t = Tables(spark, tables_dir)
    lake = lake or fresh_lake(spark)
    topics = sorted({s.topic for s in t.specs})
    results = []
    for topic in topics:
        try:
            results.append(load_window(spark, t.log, t.specs, topic, start, end, lake))
        except Exception as exc:  # the other topics still load
            results.append(LoadResult(topic, "failed", problems=(str(exc)[:200],)))
    return results_frame(spark, results)


def window_row_reconciliation(spark: SparkSession, tables_dir: str, span_start: str = SPAN_START,
                              span_end: str = SPAN_END) -> DataFrame:
    """Per topic and 10-minute window: read = NULL-key drops + duplicate drops + written."""
    return counts_all(Tables(spark, tables_dir), span_start, span_end)


def window_event_date_spread(spark: SparkSession, tables_dir: str, span_start: str = SPAN_START,
                             span_end: str = SPAN_END) -> DataFrame:
    """Per topic and window with rows written: how many event_date partitions the load touches."""
    _, written = load_groups(Tables(spark, tables_dir), span_start, span_end)
    return written.groupBy("topic", "window_start").agg(
        F.countDistinct("event_date").alias("dates"),
        F.min("event_date").alias("min_date"), F.max("event_date").alias("max_date"),
        F.count_if(F.col("event_date").isNull()).alias("null_dates"))


def loaded_rows_by_event_date(spark: SparkSession, tables_dir: str, span_start: str = SPAN_START,
                              span_end: str = SPAN_END) -> DataFrame:
    """Rows each topic's table would hold per event_date after a full backfill."""
    _, written = load_groups(Tables(spark, tables_dir), span_start, span_end)
    return written.groupBy("topic", "event_date").agg(F.count(F.lit(1)).alias("rows"))


def late_arrival_impact(spark: SparkSession, tables_dir: str, span_start: str = SPAN_START,
                        span_end: str = SPAN_END) -> DataFrame:
    """Rows that each window adds to dates before its own day, and whether those dates were compacted already.

    The nightly compaction at 03:00 merges the files of every date before its
    own day, so later rows for such a date leave new small files behind.
    """
    _, written = load_groups(Tables(spark, tables_dir), span_start, span_end)
    late = written.where(F.col("event_date") < F.to_date("window_start"))
    compacted_at = F.date_add("event_date", 1).cast("timestamp") + F.expr("INTERVAL 3 HOURS")
    return late.groupBy("topic", "window_start", "event_date").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "reopens_compacted", F.col("window_start") >= compacted_at)


def table_completeness(spark: SparkSession, tables_dir: str, span_start: str = SPAN_START,
                       span_end: str = SPAN_END) -> DataFrame:
    """Per topic and event_date: rows a full backfill would hold, and how many of them no successful run loaded."""
    t = Tables(spark, tables_dir)
    _, written = load_groups(t, span_start, span_end)
    expected = written.groupBy("topic", "window_start", "event_date").agg(F.count(F.lit(1)).alias("_rows"))
    successes = t.runs.where(F.col("state") == "success")
    loaded = schedule.run_slots(successes, span_start, span_end).select(
        "topic", schedule.slot_start(F.col("slot"), span_start).alias("window_start"),
        F.lit(True).alias("_loaded")).distinct()
    missing = F.col("_loaded").isNull()
    return expected.join(loaded, ["topic", "window_start"], "left").groupBy("topic", "event_date").agg(
        F.sum("_rows").alias("expected_rows"),
        F.sum(F.when(missing, F.col("_rows")).otherwise(0)).alias("missing_rows"),
        F.count_if(missing).alias("missing_windows"))


def _keyed_window_rows(t: Tables, topic: str, span_start: str,
                       span_end: str) -> tuple[DataFrame, JobSpec]:
    versions = [s for s in versions_of(t.specs, topic) if s.valid]
    tiled = windowed_records(t.log, topic, span_start, span_end)
    tiled = tiled.withColumn("_version", version_column(versions_of(t.specs, topic),
                                                        F.col("window_start")))
    tiled = tiled.where(F.col("_version").isin([s.version for s in versions]))
    decoded = decode_records(tiled, versions, F.col("_version"), keep=("window_start",))
    return derive_columns(decoded, versions[-1]), versions[-1]


def duplicate_groups(spark: SparkSession, tables_dir: str, topic: str = ORDERS,
                     span_start: str = SPAN_START, span_end: str = SPAN_END) -> DataFrame:
    """Each group of records sharing the dedup keys within one window, with its survivor."""
    t = Tables(spark, tables_dir)
    rows, spec = _keyed_window_rows(t, topic, span_start, span_end)
    keyed = rows.where(F.col(spec.primary_key).isNotNull()) if spec.primary_key else rows
    keyed = keyed.select("window_start", *spec.dedup_keys, "kafka_timestamp", "kafka_partition",
                         "kafka_offset")
    firsts = first_per_key(keyed, spec.dedup_keys, scope=("window_start",), with_copies=True)
    return firsts.where(F.col("_copies") > 1).select(
        "window_start", *spec.dedup_keys, F.col("_copies").alias("copies"),
        F.col("kafka_partition").alias("kept_partition"), F.col("kafka_offset").alias("kept_offset"))


def cross_window_duplicates(spark: SparkSession, tables_dir: str, topic: str = ORDERS,
                            span_start: str = SPAN_START, span_end: str = SPAN_END) -> DataFrame:
    """Dedup key tuples that survive in two or more windows, and so land twice in the table."""
    t = Tables(spark, tables_dir)
    spec = [s for s in t.specs if s.topic == topic and s.valid][-1]
    rows = ingest_intervals_rows(t, topic, span_start, span_end)
    return (rows.groupBy(*spec.dedup_keys).agg(
                F.countDistinct("window_start").alias("windows"),
                F.min("window_start").alias("first_window"),
                F.max("window_start").alias("last_window"))
            .where(F.col("windows") >= 2))


def quarantine_rows(t: Tables, topic: str = ORDERS, span_start: str = SPAN_START,
                    span_end: str = SPAN_END) -> DataFrame:
    """Every record of the span a backfill would drop, with the first reason that applies.

    Reasons: ``tombstone`` (NULL value), ``unparseable`` (not one JSON object),
    ``missing_key`` (NULL primary key), ``duplicate`` (not the survivor of its
    window's key group).  Together with the loaded rows they account for every
    record of the span.  Payloads are decoded once; the texts of dropped records
    are fetched afterwards.
    """
    fault = F.when(F.col("value").isNull(), "tombstone").when(
        ~is_json_object(value_text(F.col("value"))), "unparseable").alias("_fault")
    keyed = cut_lineage(keyed_records(t, span_start, span_end, [topic], fault))
    kept = keyed.where("not _nokey").groupBy("window_start", "_group").agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("_first")).select("_first.partition", "_first.offset")
    reason = F.coalesce("_fault", F.when(F.col("_nokey"), "missing_key").otherwise("duplicate"))
    dropped = keyed.join(kept, ["partition", "offset"], "left_anti").select(
        "topic", "partition", "offset", reason.alias("reason"))
    payloads = records_between(for_topics(t.log, topic), span_start, span_end) \
        .select(*COORDINATES, "timestamp", "value")
    return distinct_records(payloads.join(dropped, COORDINATES)).select(
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_timestamp"), "reason", value_text(F.col("value")).alias("value_text"))


def quarantine_bad_records(spark: SparkSession, tables_dir: str, topic: str = ORDERS,
                           span_start: str = SPAN_START, span_end: str = SPAN_END) -> DataFrame:
    """Backfill a topic and route the records it drops to a side table with their reason; return that table."""
    lake = fresh_lake(spark)
    _, side = backfill_with_quarantine(Tables(spark, tables_dir), lake, topic, span_start, span_end)
    return lake.read(side).select("kafka_partition", "kafka_offset", "kafka_timestamp", "reason", "value_text")


def reload_pending_windows(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Load every slot again that was never loaded, record the attempts, and return the slots with their reason."""
    pending = schedule.resume_pending_windows(spark, tables_dir)
    reload_slots(spark, Tables(spark, tables_dir), pending, lake or fresh_lake(spark))
    return pending


def reload_double_loaded_slots(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Reload every slot that was loaded more than once, so that each record is held once; return the slots."""
    doubled = schedule.double_loaded_slots(spark, tables_dir)
    reload_slots(spark, Tables(spark, tables_dir), doubled.withColumnRenamed("slot_start", "interval_start"),
                 lake or fresh_lake(spark))
    return doubled


def ensure_table(spark: SparkSession, tables_dir: str, topic: str = ORDERS,
                 start: str = "2025-02-05 00:00:00", end: str = "2025-02-12 00:00:00",
                 lake: Lake | None = None) -> DataFrame:
    """Create a topic's table from its first batch if absent (twice: the second is a no-op).

    Returns the table's columns: name, Spark type, position in batch order,
    and whether it is the partition column.
    """
    t = Tables(spark, tables_dir)
    lake = lake or fresh_lake(spark)
    batch = window_batch(t.log, t.specs, topic, start, end)
    name = next(s.table for s in t.specs if s.topic == topic)
    create_if_absent(lake, name, batch)
    create_if_absent(lake, name, batch)
    return describe_columns(lake, name, batch.columns)


# --- reloads, side tables and current state -------------------------------------------------

def reload_slots(spark: SparkSession, t: Tables, slots: DataFrame, lake: Lake,
                 attempts_table: str = "lake.ops.load_attempts", merge: bool = True) -> DataFrame:
    """Load the given (topic, interval_start) slots again, as one backfill per topic.

    ``slots`` is what :func:`logferry.plans.schedule.resume_pending_windows` or
    ``double_loaded_slots`` list.  Each slot is a 10-minute arrival window
    loaded with its own spec version; rows are merged on record coordinates
    (``merge``), so a slot already partly or doubly loaded ends up holding each
    record once.  Every attempt is recorded with its outcome in
    ``attempts_table``.  Returns the attempts.
    """
    slots = slots.select("topic", F.col("interval_start").alias("window_start")).distinct()
    attempts = []
    for topic in sorted({s.topic for s in t.specs}):
        valid = [s for s in versions_of(t.specs, topic) if s.valid]
        mine = slots.where(F.col("topic") == topic).select("window_start")
        span = mine.agg(F.min("window_start").alias("a"), F.max("window_start").alias("b")).first()
        if span["a"] is None:
            continue
        if not valid:
            attempts.append(mine.select(F.lit(topic).alias("topic"), "window_start",
                                        F.lit("invalid_spec").alias("state")))
            continue
        end = span["b"] + timedelta(minutes=10)
        rows = interval_batches(t.log, t.specs, topic, span["a"], end) \
            .join(F.broadcast(mine), "window_start", "left_semi")
        name = valid[-1].table
        first_cols = [f.name for f in valid[0].fields] + OUTPUT_TAIL
        created = create_if_absent(lake, name, rows.select(*[c for c in rows.columns if c in first_cols]))
        if merge and not created:  # a new table holds nothing to merge with
            merge_by_coordinates(lake, name, rows.drop("window_start"))
        else:
            append_rows(lake, name, rows.drop("window_start"))
        usable = version_column(versions_of(t.specs, topic), F.col("window_start")).isin([s.version for s in valid])
        attempts.append(mine.select(F.lit(topic).alias("topic"), "window_start", F.when(
            usable, "success").otherwise("invalid_spec").alias("state")))
    schema = "topic string, window_start timestamp, state string"
    out = spark.createDataFrame([], schema)
    for a in attempts:
        out = out.unionByName(a)
    out = out.select("topic", F.col("window_start").alias("interval_start"),
                     (F.col("window_start") + F.expr("INTERVAL 10 MINUTES")).alias("interval_end"),
                     F.lit("manual").alias("run_type"), "state",
                     F.current_timestamp().alias("attempted_at"),
                     F.to_date("window_start").alias("event_date"))
    create_if_absent(lake, attempts_table, out)
    append_rows(lake, attempts_table, out)
    return out


def backfill_with_quarantine(t: Tables, lake: Lake, topic: str = ORDERS, span_start: str = SPAN_START,
                             span_end: str = SPAN_END, processed_at=None) -> tuple[str, str]:
    """Backfill a topic and write every dropped record, with its reason, to a side table.

    The loaded table is exactly what the backfill alone writes; the side table
    (``<table>_quarantine``) accounts for every other record of the span.
    """
    name = load_intervals(lake, t, topic, span_start, span_end, processed_at=processed_at)
    bad = quarantine_rows(t, topic, span_start, span_end).withColumn(
        "event_date", F.to_date("kafka_timestamp"))
    side = name + "_quarantine"
    create_if_absent(lake, side, bad)
    append_rows(lake, side, bad)
    return name, side

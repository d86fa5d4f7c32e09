"""Scheduler history: which 10-minute slots of each topic are loaded, pending or loaded twice.

The scheduler records one row per attempt to load one topic for one interval
(``load_runs``): 10-minute slots for scheduled runs, longer intervals for
manual ones.  A run covers slot ``[T, T+10 min)`` when its interval contains
the slot.  Coverage is computed by giving each run the range of slot indexes
it contains (bounded by the span) and exploding it, so every question here is
a grouped aggregate over (topic, slot).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logferry.sources.log_table import TEN_MINUTES_US, to_micros
from logferry.tables import Tables

SPAN_START = "2025-02-03 00:00:00"
AS_OF = "2025-02-17 00:00:00"


def slot_count(span_start, span_end, width_us: int = TEN_MINUTES_US) -> int:
    """Slots [T, T+width) with T from span_start and T+width <= span_end."""
    return max(0, (to_micros(span_end) - to_micros(span_start)) // width_us)


def slot_start(index: Column, span_start, width_us: int = TEN_MINUTES_US) -> Column:
    return F.timestamp_micros(F.lit(to_micros(span_start)) + index * F.lit(width_us))


def run_slots(runs: DataFrame, span_start, span_end, width_us: int = TEN_MINUTES_US) -> DataFrame:
    """One row per (run, slot index) for every slot of the span a run's interval contains."""
    origin = F.lit(to_micros(span_start))
    n = slot_count(span_start, span_end, width_us)
    first = F.ceil((F.unix_micros("interval_start") - origin) / F.lit(width_us))
    last = F.floor((F.unix_micros("interval_end") - origin) / F.lit(width_us)) - 1
    lo, hi = F.greatest(first, F.lit(0)), F.least(last, F.lit(n - 1))
    return (runs.where(F.col("interval_start").isNotNull() & F.col("interval_end").isNotNull())
            .withColumn("_lo", lo.cast("bigint")).withColumn("_hi", hi.cast("bigint"))
            .where(F.col("_lo") <= F.col("_hi"))
            .withColumn("slot", F.explode(F.sequence("_lo", "_hi")))
            .drop("_lo", "_hi"))


def slot_grid(topics: DataFrame, span_start, span_end, width_us: int = TEN_MINUTES_US) -> DataFrame:
    """Every (topic, slot index) of the span, generated per topic without a join."""
    n = slot_count(span_start, span_end, width_us)
    return topics.select("topic", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                       F.lit(n - 1).cast("bigint"))).alias("slot"))


def slot_status(runs: DataFrame, span_start, span_end) -> DataFrame:
    """Per (topic, slot) with any covering run: loaded, in progress, attempted, loads, manual loads."""
    covered = run_slots(runs, span_start, span_end)
    success = F.col("state") == "success"
    return covered.groupBy("topic", "slot").agg(
        F.max(success).alias("loaded"),
        F.max(F.col("state").isin("running", "queued")).alias("in_progress"),
        F.count_if(success).alias("loads"),
        F.count_if(success & (F.col("run_type") == "manual")).alias("manual_loads"))


def _spec_topics(t: Tables) -> DataFrame:
    return t.specs_table.select("topic").distinct()


def resume_pending_windows(spark: SparkSession, tables_dir: str, span_start: str = SPAN_START,
                           as_of: str = AS_OF) -> DataFrame:
    """Each topic's slots never loaded successfully and not in progress, with the reason."""
    t = Tables(spark, tables_dir)
    status = slot_status(t.runs, span_start, as_of)
    grid = slot_grid(_spec_topics(t), span_start, as_of)
    joined = grid.join(status, ["topic", "slot"], "left")
    pending = joined.where(~F.coalesce("loaded", F.lit(False)) & ~F.coalesce("in_progress", F.lit(False)))
    start = slot_start(F.col("slot"), span_start)
    return pending.select(
        "topic", start.alias("interval_start"),
        (start + F.expr("INTERVAL 10 MINUTES")).alias("interval_end"),
        F.when(F.col("loaded").isNotNull(), "failed").otherwise("never_run").alias("reason"))


def load_freshness(spark: SparkSession, tables_dir: str, span_start: str = SPAN_START,
                   as_of: str = AS_OF) -> DataFrame:
    """Per topic: end of the unbroken run of loaded slots from the span start, and the lag behind as_of."""
    t = Tables(spark, tables_dir)
    n = slot_count(span_start, as_of)
    status = slot_status(t.runs, span_start, as_of)
    topics = _spec_topics(t)
    grid = slot_grid(topics, span_start, as_of)
    first_gap = (grid.join(status.where(F.col("loaded")), ["topic", "slot"], "left_anti")
                 .groupBy("topic").agg(F.min("slot").alias("_gap")))
    last_success = (t.runs.where(F.col("state") == "success").groupBy("topic")
                    .agg(F.max("interval_end").alias("last_success_end")))
    out = topics.join(first_gap, "topic", "left").join(last_success, "topic", "left")
    complete = slot_start(F.coalesce(F.col("_gap"), F.lit(n)), span_start)
    lag = ((F.lit(to_micros(as_of)) - F.unix_micros(complete)) / 1000).cast("bigint")
    return out.select("topic", complete.alias("complete_until"), "last_success_end",
                      lag.alias("lag_ms"))


def run_attempt_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: scheduled slots run, first-try and retried successes, final failures, open slots."""
    everything = Tables(spark, tables_dir).runs
    runs = everything.where(F.col("run_type") == "scheduled")
    per_slot = runs.groupBy("topic", "interval_start").agg(
        F.max(F.col("state").isin("running", "queued")).alias("_open"),
        F.min(F.when(F.col("state") == "success", F.col("try_number"))).alias("_ok_try"),
        F.count(F.lit(1)).alias("_attempts"))
    is_open = F.col("_open")
    ok = ~is_open & F.col("_ok_try").isNotNull()
    summary = per_slot.groupBy("topic").agg(
        F.count(F.lit(1)).alias("slots"),
        F.count_if(ok & (F.col("_ok_try") == 1)).alias("first_try"),
        F.count_if(ok & (F.col("_ok_try") > 1)).alias("retried"),
        F.count_if(~is_open & F.col("_ok_try").isNull()).alias("failed"),
        F.count_if(is_open).alias("open"),
        F.sum("_attempts").alias("attempts"))
    # A topic that only ever ran by hand has zeros.
    return everything.select("topic").distinct().join(summary, "topic", "left").na.fill(0)


def double_loaded_slots(spark: SparkSession, tables_dir: str, span_start: str = SPAN_START,
                        span_end: str = AS_OF) -> DataFrame:
    """Slots covered by two or more successful runs (rows the append-only table holds twice)."""
    status = slot_status(Tables(spark, tables_dir).runs, span_start, span_end)
    return status.where(F.col("loads") >= 2).select(
        "topic", slot_start(F.col("slot"), span_start).alias("slot_start"), "loads", "manual_loads")


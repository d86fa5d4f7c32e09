"""Sessions of meters, kept in a table that every load of readings updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logferry.session import cut_lineage
from logferry.sinks.tables import STATE_BUCKET, Lake, ensure_table, replace_partitions

PAUSE = "6 hours"
BUCKETS = 64
_SESSION = ["meter_id", "session_start", "session_end", "readings"]


def joined_sessions(sessions: DataFrame, pause: str = PAUSE, within: tuple[str, ...] = ("meter_id",)) -> DataFrame:
    """Join sessions of a meter that begin less than ``pause`` after another one's end."""
    order = Window.partitionBy(*within).orderBy("session_start", "session_end")
    before = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce((F.col("session_start") >= before + F.expr(f"INTERVAL {pause}")).cast("int"), F.lit(0))
    return sessions.withColumn("_opens", opens).withColumn("_number", F.sum("_opens").over(order)) \
        .groupBy(*within, "_number").agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                                            F.sum("readings").alias("readings")).select(*_SESSION)


def sessions_of(readings: DataFrame, pause: str = PAUSE) -> DataFrame:
    """Group each meter's readings: one pause after another begins a new session.

    Readings are grouped day by day first, which leaves a few sessions a day to join even of a meter
    that sends most of all readings.  Readings without a meter or a time belong to none.
    """
    known = readings.where(F.col("meter_id").isNotNull() & F.col("recorded_at").isNotNull()).select(
        "meter_id", F.col("recorded_at").alias("session_start"), F.col("recorded_at").alias("session_end"),
        F.lit(1).alias("readings"), F.to_date("recorded_at").alias("day"))
    return joined_sessions(joined_sessions(known, pause, ("meter_id", "day")), pause)


def merge_sessions(lake: Lake, name: str, readings: DataFrame, load: int, pause: str = PAUSE) -> None:
    """Add a load of readings to the session table, whenever they were recorded.

    A late reading extends a session or joins two.  Loads are numbered upwards.  Every bucket of meters
    remembers the last load it took, so a load that is repeated, or that failed halfway, counts once.
    """
    bucket = F.pmod(F.xxhash64("meter_id"), F.lit(BUCKETS)).cast("int")
    # Read several times below, but the readings only once.
    new = cut_lineage(sessions_of(readings, pause)).withColumn("last_load", F.lit(load).cast("bigint")).withColumn(STATE_BUCKET, bucket)
    ensure_table(lake, name, new, partition_column=STATE_BUCKET)
    table = lake.read(name)
    taken = [r[0] for r in table.groupBy(STATE_BUCKET).agg(F.max("last_load").alias("last")).where(F.col("last") >= load).collect()]
    new = new.where(~F.col(STATE_BUCKET).isin(taken))
    touched = [r[0] for r in new.select(STATE_BUCKET).distinct().collect()]
    if touched:
        held = table.where(F.col(STATE_BUCKET).isin(touched)).select(*_SESSION)
        merged = joined_sessions(held.unionByName(new.select(*_SESSION)), pause)
        replace_partitions(lake, name, merged.withColumn("last_load", F.lit(load).cast("bigint")).withColumn(STATE_BUCKET, bucket),
                           purpose="sessions", partition_column=STATE_BUCKET)

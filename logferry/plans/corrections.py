"""Corrections of rows that are already loaded: erase an account, fill columns added by a later spec.

Both find the partitions that change first and rewrite only those; running a
correction again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logferry.plans.load import decode_records
from logferry.session import cut_lineage
from logferry.sinks.tables import PARTITION_COLUMN, Lake, on_dates, rewrite_dates
from logferry.sources.log_table import for_topics
from logferry.specs import JobSpec

RECORD = ["kafka_partition", "kafka_offset"]


def _dates(rows: DataFrame) -> list:
    return [r[0] for r in rows.select(PARTITION_COLUMN).distinct().collect()]


def erase_account(lake: Lake, log: DataFrame, tables: dict[str, str], key: str, account_id: int) -> DataFrame:
    """Delete an account's rows from the tables of several topics; return what each changed date lost and kept.

    ``tables`` maps topics to table names.  A row belongs to the account when
    its log record has the key ``key`` or its own ``account_id`` is the
    account's.  The files that held the rows are replaced.
    """
    report = lake.spark.createDataFrame(
        [], "topic string, event_date date, deleted_rows bigint, remaining_rows bigint")
    for topic, name in tables.items():
        table = lake.read(name)
        keyed = for_topics(log, topic).where(F.col("key") == F.lit(key).cast("binary")).select(
            F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
            F.lit(True).alias("_keyed")).distinct()
        owned = F.col("_keyed").isNotNull()
        if "account_id" in table.columns:
            owned |= F.coalesce(F.col("account_id") == account_id, F.lit(False))
        marked = table.join(keyed, RECORD, "left").withColumn("_owned", owned)
        changed = cut_lineage(marked.groupBy(PARTITION_COLUMN).agg(
            F.count_if("_owned").alias("deleted_rows"), F.count_if(~F.col("_owned")).alias("remaining_rows"))
            .where("deleted_rows > 0"))
        dates = _dates(changed)
        if dates:
            rewrite_dates(lake, name, dates, on_dates(marked, dates).where(~F.col("_owned")).select(*table.columns))
        report = report.unionByName(changed.select(F.lit(topic).alias("topic"), "*"))
    return report


def fill_new_columns(lake: Lake, name: str, log: DataFrame, spec: JobSpec, columns: list[str]) -> None:
    """Set columns that ``spec`` added, in rows loaded before it, from the log records those rows came from.

    Only rows in which all of ``columns`` are NULL are filled.  Rows loaded
    with ``spec`` itself keep their values, as their records decode the same.
    """
    table = lake.read(name)
    empty, sent = F.lit(True), F.lit(False)
    for c in columns:
        empty &= F.col(c).isNull()
        sent |= F.col(c).isNotNull()
    values = decode_records(for_topics(log, spec.topic), [spec]).where(sent).select(
        *RECORD, *[F.col(c).alias(f"_new_{c}") for c in columns]).dropDuplicates(RECORD)
    dates = _dates(table.where(empty).join(values, RECORD, "left_semi"))
    if dates:
        filled = on_dates(table, dates).withColumn("_empty", empty).join(values, RECORD, "left")
        rewrite_dates(lake, name, dates, filled.select(*[
            F.when(F.col("_empty"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
            for c in table.columns]))

"""What a stream of records shows about arrival times, right for whatever order and files the records come in.

The arrival time of a record is the greatest timestamp of its partition up to its offset, so a record
that turns up late changes those after it.  Offsets are cut into blocks.  Micro-batches are only kept,
and once the stream has been read, the log catches up with all new ones together.  It works out anew
the blocks from the first one that they add to, starting from the greatest timestamp of the blocks
before, of which only one row each is read.  When a partition's records come in order, that is the
newest block.  What is found is written beside earlier findings, under the number of the last
micro-batch, and readers take each block from the last time that it was worked out.  Nothing is ever
changed or deleted, and what is repeated after a failure writes the same again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logferry.sources.log_table import COORDINATES, distinct_records, prior_high
from logferry.streaming.log_stream import read_if_written

BLOCK_OFFSETS = 1 << 16


class ArrivalLog:
    """Findings about streamed records, kept below one folder of the job.

    ``find`` gets distinct records with ``block``, ``high`` (the greatest timestamp at lower offsets, NULL
    for a partition's first record) and ``arrival_ts``.  It returns rows that keep ``topic``,
    ``partition`` and ``block``, each of which depends on records of its own block only.
    """

    def __init__(self, spark: SparkSession, folder: str, find: Callable[[DataFrame], DataFrame], block_offsets: int = BLOCK_OFFSETS):
        self.spark, self.folder, self.find = spark, folder, find
        self.block = F.floor(F.col("offset") / block_offsets).alias("block")

    def _write(self, rows: DataFrame, table: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.folder}/{table}/batch={batch_id}")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Keep a micro-batch of records: coordinates, timestamp, and whatever columns ``find`` needs."""
        self._write(batch.select("*", self.block), "records", batch_id)

    def catch_up(self) -> None:
        """Take in the records that came since the last time."""
        starts, new = read_if_written(self.spark, f"{self.folder}/starts"), self._read("records")
        if starts is not None:
            new = new.where(F.col("batch") > F.lit(starts.agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0]))
        batch_id = new.agg(F.max("batch")).first()[0]
        if batch_id is None:
            if starts is not None:
                return
            batch_id = -1  # nothing has come yet, and readers find empty tables
        self._write(new.groupBy("topic", "partition", "block").agg(F.max("timestamp").alias("high")), "highs", batch_id)
        highs = self._read("highs")
        # One row for each partition of the topics: a number that the broker sets, not the data.
        first = highs.where(F.col("batch") == batch_id).groupBy("topic", "partition").agg(F.min("block").alias("first_block"))
        before = highs.join(first, ["topic", "partition"]).groupBy("topic", "partition", "first_block").agg(
            F.max(F.when(F.col("block") < F.col("first_block"), F.col("high"))).alias("before"))
        started = self.spark.createDataFrame(before.collect(), before.schema)
        touched = [(F.col("topic") == r["topic"]) & (F.col("partition") == r["partition"]) & (F.col("block") >= r["first_block"])
                                 for r in started.collect()]
        records = distinct_records(self._read("records").drop("batch").where(reduce(or_, touched, F.lit(False))))
        timed = records.join(prior_high(records), COORDINATES).join(F.broadcast(started), ["topic", "partition"]) \
            .withColumn("high", F.greatest("high", "before")).withColumn("arrival_ts", F.greatest("high", "timestamp"))
        self._write(self.find(timed.drop("before", "first_block")), "findings", batch_id)
        self._write(started.select("topic", "partition", "first_block"), "starts", batch_id)

    def findings(self) -> DataFrame:
        """All findings that have not been worked out anew since."""
        later = Window.partitionBy("topic", "partition").orderBy("batch").rowsBetween(1, Window.unboundedFollowing)
        replaced = self._read("starts").withColumn("replaced_from", F.min("first_block").over(later)).drop("first_block")
        return self._read("findings").join(F.broadcast(replaced), ["topic", "partition", "batch"]).where(
            F.col("replaced_from").isNull() | (F.col("block") < F.col("replaced_from"))).drop("batch", "replaced_from", "block")

    def greatest_timestamp(self, topic: str) -> Column:
        """The topic's greatest timestamp so far, as a literal; NULL before its first record."""
        return F.lit(self._read("highs").where(F.col("topic") == topic).agg(F.max("high")).first()[0]).cast("timestamp")


class Reports:
    """A table of reports that each run brings up to date by adding what is new and what no longer holds.

    A report that holds is listed once, however often it was written, withdrawn or found again.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _changes(self, schema) -> DataFrame:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return self.spark.read.schema(schema).parquet(self.folder) if files.exists(path) else self.spark.createDataFrame([], schema)

    def bring_to(self, reports: DataFrame) -> DataFrame:
        """Let the table hold exactly ``reports``, all different; return it."""
        columns = reports.columns
        found = reports.withColumn("change", F.lit(1))
        held = self._changes(found.schema).groupBy(*columns).agg(F.sum("change").alias("change")).where("change > 0")
        changes = found.unionByName(held.select(*columns, (-F.col("change")).cast("int").alias("change"))) \
            .groupBy(*columns).agg(F.sum("change").cast("int").alias("change")).where("change != 0")
        changes.write.mode("append").parquet(self.folder)
        return self._changes(found.schema).groupBy(*columns).agg(F.sum("change").alias("change")).where("change > 0").drop("change")

"""Structured Streaming over the message log.

The log arrives as a stream of record files (an archive being exported, or a broker topic), whose
records may be repeated.  Progress lives in the query's checkpoint, and every sink can take a
micro-batch twice, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logferry.sources.log_table import distinct_records

LOG_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]))),
])

#: A micro-batch takes files up to this size, so that many small files don't become as many jobs.
MICRO_BATCH_BYTES = 1 << 30


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                    schema: T.StructType = LOG_SCHEMA) -> DataFrame:
    """The log as a stream of Parquet record files under ``path`` (a folder or glob).

    Micro-batches are cut by size, or by number of files if that is given.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", MICRO_BATCH_BYTES)
    return reader.parquet(path)


def run_to_end(query_writer, checkpoint: str):
    """Start a writer with ``availableNow`` (consume what is there, then stop) and wait."""
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet folder of a job, or None if it has not been written yet."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return spark.read.parquet(path) if files.exists(folder) else None


class Inbox:
    """Records that a stream has delivered, kept by micro-batch until the job has taken them in.

    Micro-batches are only written.  The job then takes in all new ones at once, so that its work follows
    the records and not the number of files they came in.  What was not marked as taken, because the job
    stopped before, is new again in the next run.
    """

    def __init__(self, spark: SparkSession, staged: str, progress: str):
        self.spark, self.staged, self.marks = spark, staged, f"{progress}/taken"

    def add(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.staged}/batch={batch_id}")

    def records(self) -> DataFrame:
        return self.spark.read.parquet(self.staged)

    def new(self) -> DataFrame:
        marks = read_if_written(self.spark, self.marks)
        taken = None if marks is None else marks.agg(F.max("batch")).first()[0]
        return self.records() if taken is None else self.records().where(F.col("batch") > taken)

    def mark_taken(self) -> None:
        self.records().agg(F.max("batch").alias("batch")).coalesce(1).write.mode("append").parquet(self.marks)


def window_volumes(records: DataFrame, width: str = "10 minutes") -> DataFrame:
    """Records and value bytes per topic and record-time window, repeats counted once."""
    return (distinct_records(records).groupBy("topic", F.window("timestamp", width).alias("w"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.coalesce(F.sum("value_bytes"), F.lit(0)).cast("bigint").alias("value_bytes"))
            .select("topic", F.col("w.start").alias("window_start"), "records", "value_bytes"))

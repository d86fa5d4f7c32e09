"""Lays a date-partitioned table out so that lookups by either of two columns read few of a date's files.

Each date is cut into strips by the first column, and each strip into files by the second.  A value of the
first column then lies in the files of one strip, and a value of the second in about one file of each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logferry.session import cut_lineage
from logferry.sinks.tables import PARTITION_COLUMN, Lake, align_to_table, session_conf

#: Strips of a date, and the most files of one strip.
STRIPS, MOST_CELLS = 4, 64
#: Files that a date should have at least, if it has enough different values.
LEAST_FILES = 32
FILE_ROWS = 2_000_000


def _cuts(value: str, parts: int) -> Column:
    return F.percentile_approx(value, [i / parts for i in range(1, parts)], 10_000)


def _place(cuts: str, value: Column) -> Column:
    """How many cuts lie below a value; a NULL value comes first."""
    return F.coalesce(F.size(F.filter(cuts, lambda cut: cut < value)), F.lit(0))


def with_cells(rows: DataFrame, first: str, second: str, file_rows: int = FILE_ROWS) -> DataFrame:
    """Add ``cell``, the number of the file that each row belongs to within its date.

    Cuts are quantiles: of the different values of ``first``, so that no value is split over strips, and of
    the rows of a strip by ``second``.  A strip gets files by its share of the date's rows, and more where
    they would exceed ``file_rows`` rows, up to ``MOST_CELLS``.
    """
    rows = rows.withColumn("_date", F.coalesce(F.col(PARTITION_COLUMN).cast("string"), F.lit(""))).withColumn(
        "_order", F.col(second).cast("double"))
    strips = rows.where(F.col(first).isNotNull()).select("_date", first).distinct().groupBy("_date").agg(_cuts(first, STRIPS).alias("_strips"))
    rows = rows.join(strips, "_date", "left").withColumn("_strip", F.coalesce(_place("_strips", F.col(first)), F.lit(0)))
    sizes = rows.groupBy("_date", "_strip").agg(
        F.count(F.lit(1)).alias("_rows"), _cuts("_order", MOST_CELLS).alias("_cells"))
    totals = sizes.groupBy("_date").agg(F.sum("_rows").alias("_total"))
    files = F.least(F.lit(MOST_CELLS), F.greatest(F.lit(LEAST_FILES // STRIPS // 2), F.ceil(LEAST_FILES * F.col("_rows") / F.col("_total")),
                                                  F.ceil(F.col("_rows") / file_rows)))
    sizes = sizes.join(totals, "_date").select("_date", "_strip", "_cells", files.alias("_files"))
    cell = F.floor(_place("_cells", F.col("_order")) * F.col("_files") / MOST_CELLS)
    return rows.join(sizes, ["_date", "_strip"]).withColumn("cell", (F.col("_strip") * MOST_CELLS + cell).cast("int")) \
        .drop("_date", "_order", "_strips", "_strip", "_cells", "_files")


def cluster_table(lake: Lake, name: str, first: str, second: str) -> None:
    """Rewrite all dates of a table into files clustered by two columns; the rows stay the same.

    Rows are written aside before any file is replaced.  Every cell of a date goes to a task of its own.
    """
    rows = cut_lineage(with_cells(lake.read(name), first, second))
    dates = max(1, rows.select(PARTITION_COLUMN).distinct().count())
    tasks = STRIPS * MOST_CELLS * min(dates, 8)
    spread = F.pmod(F.xxhash64(PARTITION_COLUMN), F.lit(tasks)) + F.col("cell")
    dealt = rows.repartitionById(tasks, F.pmod(spread, F.lit(tasks)).cast("int"))
    with session_conf(lake.spark, spark__sql__sources__partitionOverwriteMode="dynamic"):
        align_to_table(lake, name, dealt).write.insertInto(lake.identifier(name), overwrite=True)


def files_per_lookup(table: DataFrame, first: str, second: str) -> DataFrame:
    """Per date: rows, files, and how many files cover a value of each column, on average over its values."""
    files = table.groupBy(PARTITION_COLUMN, F.col("_metadata.file_path").alias("_file")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.struct(F.min(c).alias("low"), F.max(c).alias("high")).alias(f"_{c}") for c in (first, second)])
    files = cut_lineage(files)
    report = files.groupBy(PARTITION_COLUMN).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"))
    for column, name in ((first, "first_files"), (second, "second_files")):
        values = table.where(F.col(column).isNotNull()).select(F.col(PARTITION_COLUMN).alias("_date"), F.col(column).alias("_value")).distinct()
        covering = values.join(files, F.col("_date").eqNullSafe(F.col(PARTITION_COLUMN))
                               & F.col("_value").between(F.col(f"_{column}.low"), F.col(f"_{column}.high"))) \
            .groupBy("_date", "_value").agg(F.count(F.lit(1)).alias("_files")).groupBy("_date").agg(F.avg("_files").alias(name))
        report = report.join(covering, F.col(PARTITION_COLUMN).eqNullSafe(F.col("_date")), "left").drop("_date")
    return report

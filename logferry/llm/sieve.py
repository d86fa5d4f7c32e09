"""Separates the few documents that some table has something to say about, without shuffling the rest.

To look up whole documents in a large table, Spark would send all texts over the network.  A table of
bits, one set for each listed id, has a fixed size, so that every task can hold it.  Rows whose bit is not
set are surely not listed and stay where they are; only the others have to be joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logferry.llm.shared import written

#: Rows of the table at most, each with 64 bits: about 25 MB in memory.  With more than some ten million
#: ids most bits are set, and most documents are joined after all.
WORDS = 1 << 19


def _word(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(WORDS))


def _bit(doc_id: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(F.xxhash64(doc_id), 58).cast("int"))


def separate(docs: DataFrame, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``docs`` whose ``doc_id`` may be among the ids in ``listed``, and rows whose id surely isn't.

    ``listed`` has one column of ids.  A null id is an id like any other.
    """
    ids = listed.select(F.col(listed.columns[0]).cast("long").alias("id"))
    bits = written(ids.groupBy(_word(F.col("id")).alias("word")).agg(F.bit_or(_bit(F.col("id"))).alias("bits")))
    doc_id = F.col("document.doc_id").cast("long")
    marked = docs.select(F.struct("*").alias("document")).join(F.broadcast(bits), _word(doc_id) == F.col("word"), "left") \
        .withColumn("listed", F.coalesce(F.col("bits").bitwiseAND(_bit(doc_id)) != 0, F.lit(False)))
    return marked.where("listed").select("document.*"), marked.where("not listed").select("document.*")

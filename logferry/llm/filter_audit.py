"""What each quality filter of a corpus removes, in every order in which the filters can run.

Whether a filter earns its place depends on what runs before it.  A document is described by the
set of filters it fails, as a bit mask.  For every mask a wide integer holds, in fields of 64 bits,
which step of each order removes such a document: 600 fields for five filters.  The integers of all
documents of a part of the corpus are added up as they are, and the fields of the sum are the counts
of all steps at once.  A field would overflow at 2^64 documents.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logferry.llm.shared import written
from logferry.llm.texts import WORD

FIELD_BITS = 64
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: The filters by letter: too few words, repeated words, capitals, markup signs, copy of an earlier text.
FILTERS = "ABCDE"
_REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
           "unique_fails long, good_lost long, toxic_lost long, shapley long")


def step_counters(filters: int) -> list[int]:
    """For each mask of failed filters, the wide integer with a 1 in the field of every step that removes it.

    Field ``order * filters + step`` belongs to a step of one of the orders, which are numbered as
    ``itertools.permutations`` lists them.
    """
    orders = list(permutations(range(filters)))
    counters = [0] * (1 << filters)
    for mask in range(1 << filters):
        for number, order in enumerate(orders):
            step = next((s for s, f in enumerate(order) if mask >> f & 1), None)
            if step is not None:
                counters[mask] |= 1 << FIELD_BITS * (number * filters + step)
    return counters


def unpack(total: int, fields: int) -> np.ndarray:
    """The counts held in the fields of a sum of wide integers."""
    return np.frombuffer(total.to_bytes(fields * FIELD_BITS // 8, "little"), "<u8").astype(np.int64)


def audit_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row for each part, order of the filters and step, with what that step does to the part's documents.

    ``counts`` has the columns ``part``, ``fails`` (mask; bit 0 is the first of ``filters``), ``good``,
    ``toxic`` (booleans) and ``documents`` (how many such documents there are).  Rows may repeat; they are
    added up before they are sent on, so a large part is no larger than a small one afterwards.
    """
    counters, size = step_counters(len(filters)), len(filters)
    orders = np.array(list(permutations(range(size))))
    names = np.array(list(filters))[orders]

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        def removed_of(some: pd.DataFrame) -> np.ndarray:
            total = sum(int(n) * counters[mask] for mask, n in zip(some["fails"], some["documents"], strict=True))
            return unpack(total, orders.size).reshape(orders.shape)

        removed = removed_of(rows)
        fails = np.array([rows["documents"][rows["fails"] // 2**f % 2 == 1].sum() for f in range(size)])
        last = np.array([removed[orders[:, -1] == f, -1][0] for f in range(size)])
        shapley = np.array([removed[orders == f].sum() for f in range(size)])
        return pd.DataFrame({
            "part": rows["part"].iloc[0],
            "filter_order": np.repeat(["".join(order) for order in names], size),
            "step": np.tile(np.arange(1, size + 1), len(orders)),
            "kept": (rows["documents"].sum() - removed.cumsum(axis=1)).ravel(),
            "removed": removed.ravel(),
            "redundant": (fails[orders] - removed).ravel(),
            "unique_fails": last[orders].ravel(),
            "good_lost": removed_of(rows[rows["good"]]).ravel(),
            "toxic_lost": removed_of(rows[rows["toxic"]]).ravel(),
            "shapley": shapley[orders].ravel()})

    return counts.groupBy("part", "fails", "good", "toxic").agg(F.sum("documents").alias("documents")) \
        .groupBy("part").applyInPandas(audit, _REPORT)


def text_faults(text: Column, words: Column) -> Column:
    """Mask of the filters A to D that a text with these words fails."""
    count, distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    faults = [count < 50, 100 * distinct < 65 * count, 100 * capitals > 5 * F.length(text), text.rlike(r"[#$%&*|]")]
    return sum((F.when(fault, 1 << bit).otherwise(0) for bit, fault in enumerate(faults)), F.lit(0))


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by source, failed filters and labels, as :func:`audit_orders` takes them.

    Every whole text is judged; a null text counts as an empty one, a null source as an empty name.
    A text fails filter E if a smaller doc_id has the same text, also if only the rows repeat; a null
    doc_id is the smallest.  Documents without a label, or with a null one, are neither good nor toxic.
    Texts are read once and never shuffled: their digests are, and one row stands for each group of
    copies, however large.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    judged = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
                         text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words")) \
        .select("doc_id", "part", text_faults(F.col("text"), F.col("words")).alias("fails"),
                F.unhex(F.sha2("text", 256)).alias("digest"))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    judged = written(judged.join(marks, "doc_id", "left").withColumns(
        {mark: F.coalesce(mark, F.lit(False)) for mark in ("good", "toxic")}))
    copy = 1 << FILTERS.index("E")
    group = ["part", "fails", "good", "toxic"]
    firsts = judged.groupBy("digest").agg(F.min(F.struct("doc_id", *group)).alias("first")).select("first.*")
    # All documents count as copies at first; then the first of each text moves to the group without that fault.
    changes = [judged.select(*group, F.lit(copy).alias("copy"), F.lit(1).alias("documents")),
               firsts.select(*group, F.lit(copy).alias("copy"), F.lit(-1).alias("documents")),
               firsts.select(*group, F.lit(0).alias("copy"), F.lit(1).alias("documents"))]
    return changes[0].unionByName(changes[1]).unionByName(changes[2]).groupBy(*group, "copy").agg(
        F.sum("documents").alias("documents")).where("documents > 0").withColumn("fails", F.expr("fails + copy")).drop("copy")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Audit five filters over all ``documents`` with their ``labels``, source by source."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return audit_orders(count_failures(docs, labels))

"""Mixing sources to target weights with weighted sampling without replacement.

Every source gets a token budget from its weight.  The budget is filled with complete passes
over the source first; what is left over is drawn from it by Efraimidis-Spirakis sampling: each
document waits an exponential time divided by its quality weight, and documents are taken in
order of arrival as long as they fit into the budget.  One that doesn't fit is skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from logferry.llm.shared import written
from logferry.llm.sieve import separate
from logferry.llm.texts import WORD

#: Arrival times are first summed in this many slices, so that only one slice a source is sorted.
SLICES = 4096


def arrival_time(doc_id: Column, quality: Column, seed: int = 17) -> Column:
    """The exponential waiting time of a document, shorter on average the higher its quality weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(doc_id.cast("string"), F.lit(seed)), 11) + F.lit(0.5)) / F.lit(2.0**53)
    return -F.log(uniform) / F.greatest(quality, F.lit(1e-9))


def _slice(arrival: Column) -> Column:
    return F.least(F.floor((1 - F.exp(-arrival)) * SLICES), F.lit(SLICES - 1)).cast("int")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   most_repeats: int = 2) -> DataFrame:
    """One row for each source of ``sizes`` (source, size): source, source_size, target.

    Sources in code point order, null last, take the ``weights`` in turn and split ``share`` times
    the size of all sources.  No target exceeds ``most_repeats`` times its source's size; the
    excess goes to the other sources by weight, again and again until none is above.  That fixed
    point is computed directly: in order of limit by weight, a source stays at its limit as long
    as an even share of what is left would exceed it.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last()))
    named = per_source.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), ((place - 1) % len(weights) + 1).cast("int")))
    everything = W.partitionBy()
    limited = named.select(
        "*", (F.lit(float(most_repeats)) * F.col("source_size")).alias("most"),
        (F.lit(float(share)) * F.sum("source_size").over(everything)).alias("total"))
    order = W.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onwards = order.rowsBetween(W.unboundedPreceding, -1), order.rowsBetween(0, W.unboundedFollowing)
    left = F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    full = limited.withColumn("full", F.col("most") / F.col("weight") <= left / F.sum("weight").over(onwards))
    level = ((F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(everything), F.lit(0.0)))
             / F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything))
    return full.select("source", "source_size", F.when(F.col("full"), F.col("most"))
                       .otherwise(F.col("weight") * level).alias("target"))


def _same_source(a: DataFrame, b: DataFrame) -> Column:
    return a["source"].eqNullSafe(b["source"])


def source_cuts(items: DataFrame, targets: DataFrame) -> DataFrame:
    """How to fill each source's target: complete passes, and which documents the rest takes.

    ``items`` holds source, size, document_size and arrival.  A cut takes the documents that fit
    into what is missing, up to the arrival where their sum would exceed it.  The document that
    stopped it is too large for what is missing then, so the next cut goes on without it, until
    less than a usual document is missing or none fits.  One more document, the one whose size
    comes nearest to what is still missing, closes the gap.
    """
    passes = F.coalesce(F.floor(F.col("target") / F.col("source_size")), F.lit(0))
    usual = items.groupBy("source").agg(F.avg("document_size").alias("usual"))
    rest = F.col("target") - passes * F.col("source_size")
    plan = written(targets.join(usual, _same_source(targets, usual)).select(
        targets["*"], "usual", passes.alias("passes"), rest.alias("missing"), (rest > 0).alias("open"),
        F.array().cast("array<struct<room:double,slice:int,last_arrival:double>>").alias("cuts")))
    while not plan.where("open").isEmpty():
        plan = _with_next_cut(items, plan)
    spare = items.join(plan.drop("source_size"), _same_source(items, plan)).where(~_chosen()) \
        .where("document_size > 0 and missing > 0")
    distance = F.abs(F.col("document_size") - F.col("missing"))
    nearest = spare.where(distance < F.col("missing")).groupBy(items["source"]).agg(
        F.min(F.struct(distance.alias("distance"), "arrival")).alias("extra"))
    return written(plan.join(nearest, _same_source(plan, nearest), "left").select(
        plan["*"], F.col("extra.arrival").alias("extra_arrival")))


def _with_next_cut(items: DataFrame, plan: DataFrame) -> DataFrame:
    """``plan`` with one more cut for each open source.

    The slice of arrival times in which the room runs out is found from sums by slice; only its
    rows are sorted.
    """
    todo = plan.where("open").select("source", "missing", "cuts")
    fitting = items.join(todo, _same_source(items, todo)).where(~_chosen()).where("document_size <= missing") \
        .select(items["source"], "size", "arrival", "missing", _slice(F.col("arrival")).alias("slice"))
    slices = fitting.groupBy("source", "slice", "missing").agg(F.sum("size").alias("size")).withColumn(
        "upto", F.sum("size").over(W.partitionBy("source").orderBy("slice")))
    edge = written(slices.groupBy("source").agg(
        F.coalesce(F.min(F.when(F.col("upto") > F.col("missing"), F.col("slice"))), F.lit(SLICES)).alias("edge"),
        F.coalesce(F.max(F.when(F.col("upto") <= F.col("missing"), F.col("upto"))), F.lit(0)).alias("before")))
    inside = fitting.join(edge, _same_source(fitting, edge)).where("slice = edge").select(
        fitting["source"], "arrival", "missing", (F.col("before") + F.sum("size").over(
            W.partitionBy(fitting["source"]).orderBy("arrival"))).alias("upto"))
    last = inside.where("upto <= missing").groupBy("source").agg(
        F.max("arrival").alias("last_arrival"), F.max("upto").alias("upto"))
    cut = edge.join(last, _same_source(edge, last), "left").select(
        edge["source"], "edge", "last_arrival", F.coalesce("upto", "before").alias("filled"))
    left = F.col("missing") - F.coalesce("filled", F.lit(0))
    added = F.struct(F.col("missing").alias("room"), F.col("edge").alias("slice"), "last_arrival")
    return written(plan.join(cut, _same_source(plan, cut), "left").select(
        *[plan[c] for c in ("source", "source_size", "target", "usual", "passes")], left.alias("missing"),
        F.coalesce((F.col("edge") < SLICES) & (F.col("filled") > 0) & (left >= F.col("usual")), F.lit(False)).alias("open"),
        F.when(F.col("edge").isNull(), F.col("cuts")).otherwise(F.concat("cuts", F.array(added))).alias("cuts")))


def _chosen() -> Column:
    """Whether the fractional part takes a document; null-safe."""
    return F.exists("cuts", lambda cut: (F.col("document_size") <= cut["room"]) & (
        (_slice(F.col("arrival")) < cut["slice"]) | F.coalesce(F.col("arrival") <= cut["last_arrival"], F.lit(False))))


def times_taken() -> Column:
    """How often the mix takes a document, from its arrival and its source's cuts."""
    extra = F.coalesce(F.col("arrival") == F.col("extra_arrival"), F.lit(False))
    return F.col("passes") + (_chosen() | extra).cast("long")


def _items(docs: DataFrame, quality: DataFrame | None) -> DataFrame:
    sized = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.coalesce(
        F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    if quality is None:
        weighted = sized.withColumn("quality", F.lit(1.0))
    else:
        known = quality.groupBy(F.col("doc_id").alias("known_id")).agg(F.max("weight").alias("quality"))
        weighted = sized.join(known, F.col("doc_id") == F.col("known_id"), "left").drop("known_id")
    together = F.sum("size").over(W.partitionBy("source", "doc_id"))  # rows of one document are taken together
    return written(weighted.select("doc_id", "source", "size", together.alias("document_size"), arrival_time(
        F.col("doc_id"), F.coalesce("quality", F.lit(1.0))).alias("arrival")))


def mix_sources(docs: DataFrame, quality: DataFrame | None = None, **targets: object) -> DataFrame:
    """How many words of each document go into the mix: one row for each row of ``docs``.

    Returns doc_id, size (words; 0 for a null text), source_size, target (both of its source) and
    taken (size times the number of repeats).  ``quality`` may give documents a ``weight`` by
    ``doc_id``; the others weigh 1.  A null source is a source of its own, the last one.  Rows with
    the same doc_id arrive together and are taken together.  An empty table gives an empty result.
    The outcome depends on the rows alone, not on their order or partitions.
    """
    items = _items(docs, quality)
    cuts = source_cuts(items, source_targets(items, **targets))
    return items.join(cuts, items["source"].eqNullSafe(cuts["source"])).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * times_taken()).alias("taken"))


def mixed_documents(docs: DataFrame, quality: DataFrame | None = None, **targets: object) -> DataFrame:
    """The mix itself: the rows of ``docs`` with their columns, each as often as the mix takes it.

    A document without a weight, and of one row, is judged where it is, by its size and its source's cuts.
    Only documents that may have to be taken more or less often than that are shuffled.
    """
    items = _items(docs, quality)
    cuts = source_cuts(items, source_targets(items, **targets))
    alone = items.withColumns({"document_size": F.col("size"), "arrival": arrival_time(F.col("doc_id"), F.lit(1.0))})
    judged = [rows.join(cuts, rows["source"].eqNullSafe(cuts["source"])).select("doc_id", times_taken().alias(name))
              for rows, name in ((items, "times"), (alone, "alone"))]
    others = written(judged[0].unionByName(judged[1], allowMissingColumns=True).groupBy(F.col("doc_id").alias("known_id")).agg(
        F.max("times").alias("times"), F.min("alone").alias("least"), F.max("alone").alias("most"))
        .where("times != least or times != most").select("known_id", "times"))
    looked_up, in_place = separate(docs, others.select("known_id"))

    def sized(rows: DataFrame) -> DataFrame:
        whole = rows.select(F.struct("*").alias("document"))
        size = F.coalesce(F.regexp_count(F.col("document.text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
        return whole.withColumns({"document_size": size, "arrival": arrival_time(F.col("document.doc_id").cast("long"), F.lit(1.0))}) \
            .join(cuts, F.col("document.source").cast("string").eqNullSafe(cuts["source"])).select("document", times_taken().alias("alone"))

    corrected = sized(looked_up).join(others, F.col("document.doc_id").eqNullSafe(F.col("known_id")), "left") \
        .select("document", F.coalesce("times", "alone").alias("times"))
    taken = sized(in_place).select("document", F.col("alone").alias("times")).unionByName(corrected).where("times > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).select("document.*")


def quality_weights(labels: DataFrame) -> DataFrame:
    """Sampling weights from quality labels: a good document arrives twice as fast as an unlabelled one."""
    return labels.where("doc_id is not null").select("doc_id", F.when(F.col("quality") == 1, 2.0).when(
        F.col("quality") == 0, 0.5).otherwise(1.0).alias("weight"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all ``documents``, good documents first according to ``labels``."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"),
                       quality_weights(spark.read.parquet(f"{folder}/labels.parquet")))

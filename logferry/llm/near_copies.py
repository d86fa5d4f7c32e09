"""Near-duplicate documents by MinHash sketches, banding and exact verification.

Documents are compared as sets of five-word shingles and belong together at a Jaccard similarity
of 0.8 or more.  Sketches come from ProbMinHash: every shingle is a Poisson process, each arrival
goes to a random register, and a register keeps its earliest arrival.  An element is dropped as
soon as its next arrival would be later than all registers of its document.  All different
shingles have the same rate, however often a text repeats them, so two registers agree with the
probability of just that Jaccard similarity.

Documents that share a band of registers may be similar.  They are gathered in clusters, and inside
a cluster all pairs are compared exactly, in blocks of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logferry.llm.components import connected_components, matrix_groups
from logferry.llm.shared import written
from logferry.llm.sieve import separate
from logferry.llm.texts import Shingles, mix, shingles, text_blocks

BANDS, ROWS = 24, 5
REGISTERS = BANDS * ROWS
SIMILAR = 0.8
#: A block of a cluster holds about so many documents and bytes at most; a longer text is a block of its own.
BLOCK_TEXTS, BLOCK_BYTES = 1000, 8 << 20


def sketches(found: Shingles, texts: int) -> np.ndarray:
    """ProbMinHash registers of each text: the shingle that arrived first, 0 where a text has none."""
    earliest = np.full(texts * REGISTERS, np.inf)
    keeper = np.zeros(texts * REGISTERS, np.uint64)
    text, value = found.text, found.value
    clock = np.zeros(len(value))
    latest = np.full(texts, np.inf)
    arrival = 0
    while len(value):
        arrival += 1
        clock = clock - np.log(((mix(value, 2 * arrival) >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53)
        going = clock < latest[text]
        text, value, clock = text[going], value[going], clock[going]
        slot = text * REGISTERS + (mix(value, 2 * arrival + 1) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(earliest, slot, clock)
        first = earliest[slot] == clock
        keeper[slot[first]] = value[first]
        if arrival < 6 or arrival % 8 == 0:
            some = np.unique(text)
            latest[some] = earliest.reshape(texts, REGISTERS)[some].max(axis=1)
    return keeper.reshape(texts, REGISTERS)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each text; texts that agree in a band have equal keys."""
    bands = registers.reshape(len(registers), BANDS, ROWS)
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(registers), 1))
    for row in range(ROWS):
        keys = mix(keys ^ bands[:, :, row], row)
    return keys.view(np.int64)


def sketched(docs: DataFrame) -> DataFrame:
    """doc_id, a digest of the text and its band keys; a text without words has neither."""
    schema = pa.schema([("doc_id", pa.int64()), ("digest", pa.binary()), ("size", pa.int64()),
                        ("bands", pa.list_(pa.int64()))])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                found = shingles(block)
                filled = np.bincount(found.text, minlength=len(block)) > 0
                keys = band_keys(sketches(found, len(block)))[filled]
                ends = np.concatenate([[0], np.cumsum(filled)]) * BANDS
                digests = [hashlib.md5(block.data[a:b]).digest() if ok else None for a, b, ok in zip(
                    block.offsets, block.offsets[1:], filled, strict=False)]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, len(block)), pa.array(digests, pa.binary()),
                    pa.array(np.diff(block.offsets), pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.reshape(-1)))], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sketch, "doc_id long, digest binary, size long, bands array<long>")


def similar_pairs(left: Shingles, right: Shingles, n: int, m: int) -> np.ndarray:
    """Which of ``n`` texts and ``m`` others have a Jaccard similarity of SIMILAR or more, as a matrix."""
    values, place = np.unique(np.concatenate([left.value, right.value]), return_inverse=True)
    at, to = place[:len(left.value)], place[len(left.value):]
    both = np.zeros(len(values), bool)
    both[at] = True
    seen = np.zeros(len(values), bool)
    seen[to] = True
    number = np.cumsum(both & seen) - 1
    a, b = (both & seen)[at], (both & seen)[to]
    rows, at, columns, to = left.text[a], number[at[a]], right.text[b], number[to[b]]
    shared = np.zeros((n, m), np.float32)
    by_value, by_other = np.argsort(at, kind="stable"), np.argsort(to, kind="stable")
    rows, at, columns, to = rows[by_value], at[by_value], columns[by_other], to[by_other]
    for low in range(0, int(number[-1]) + 1 if len(number) else 0, 4096):
        x, y = np.zeros((n, 4096), np.float32), np.zeros((m, 4096), np.float32)
        i, j = np.searchsorted(at, [low, low + 4096])
        x[rows[i:j], at[i:j] - low] = 1
        i, j = np.searchsorted(to, [low, low + 4096])
        y[columns[i:j], to[i:j] - low] = 1
        shared += x @ y.T
    sizes = np.bincount(left.text, minlength=n)[:, None] + np.bincount(right.text, minlength=m)
    return shared >= SIMILAR * (sizes - shared) - 1e-3


def _links(cell: pd.DataFrame) -> pd.DataFrame:
    """Links between the similar texts of two blocks of a cluster, or inside one: each text with its group's first."""
    blocks = cell["block"].to_numpy()
    sides = [cell[blocks == b] for b in np.unique(blocks)]
    sides = sides * 2 if len(sides) == 1 else sides
    found, ids = [], []
    for side in sides:
        parts = [(b.first, shingles(b)) for b in text_blocks(pa.array(side["text"], pa.string()), 1 << 24)]
        found.append(Shingles(np.concatenate([s.text + first for first, s in parts]),
                              np.concatenate([s.value for _, s in parts])))
        ids.append(side["doc_id"].to_numpy())
    roots = matrix_groups(similar_pairs(*found, *map(len, ids)), *ids)
    return pd.DataFrame({"a": np.concatenate(ids), "b": np.concatenate(roots)}).query("a != b").drop_duplicates()


def near_copies(docs: DataFrame) -> DataFrame:
    """The class of every document: one row for each row of ``docs`` with doc_id, digest, class_id and kept.

    ``class_id`` is the smallest doc_id of all documents that are linked to this one, directly or
    through others; ``kept`` marks that one.  Equal texts are always linked.  Texts that are null or
    have no words are classes of their own.  Rows with the same doc_id count as one document, and
    a null doc_id gives a null class, which is kept.  Columns other than doc_id and text are ignored.
    ``digest`` is the MD5 of the text's bytes, null for a text without words.

    Copies of one text are reduced to one before anything is compared.  Clusters of similar but
    different texts are compared in blocks, so a task holds a bounded number of texts.
    """
    rows = written(sketched(docs))
    texts = written(rows.where("digest is not null and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.first("size").alias("size"), F.first("bands").alias("bands")))
    keys = texts.select("first_id", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("first_id").alias("hub"), F.max("first_id").alias("last")) \
        .where("hub != last").select(F.col("band").alias("shared_band"), "hub")
    near = keys.join(shared, F.col("band") == F.col("shared_band")).where("first_id != hub").select("first_id", "hub")
    clusters = connected_components(near)
    clusters = written(clusters.unionByName(clusters.select(F.col("root").alias("node"), "root").distinct()))
    sized = texts.select("first_id", "size").join(clusters, F.col("first_id") == F.col("node"))
    blocks = sized.groupBy(F.col("root").alias("cluster")).agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_BYTES)).cast("int").alias("blocks"))
    members = written(clusters.join(blocks, F.col("root") == F.col("cluster")).select("node", "cluster", "blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    cells = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .join(members, F.col("doc_id") == F.col("node")).withColumn("block", block) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("doc_id", "text", "block", "cluster", F.least("block", "other").alias("low"),
                F.greatest("block", "other").alias("high"))
    links = cells.groupBy("cluster", "low", "high").applyInPandas(_links, "a long, b long")
    classes = connected_components(links)
    known = texts.select("digest", "first_id").join(classes, F.col("first_id") == F.col("node"), "left") \
        .select(F.col("digest").alias("known"), F.coalesce("root", "first_id").alias("class_id"))
    return rows.select("doc_id", "digest").join(known, F.col("digest") == F.col("known"), "left").select(
        "doc_id", "digest", F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("class_id")) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def first_of_each_class(docs: DataFrame) -> DataFrame:
    """``docs`` without near-duplicates: of each class the document of smallest doc_id stays, once.

    A row goes if its own doc_id and text are a copy, so an exact copy does not take along another
    text of the same doc_id.  Texts without words and rows without a doc_id stay.  Only rows that may
    have to go are shuffled.
    """
    classes = written(near_copies(docs)).where("digest is not null and doc_id is not null") \
        .groupBy(F.col("doc_id").alias("known_id"), F.col("digest").alias("known_digest")) \
        .agg(F.count("*").alias("rows"), F.bool_or("kept").alias("kept"))
    found = written(classes.where("not kept or rows > 1"))
    copies, repeated = found.where("not kept"), found.where("kept")
    docs, untouched = separate(docs, found.select("known_id"))

    def same(table: DataFrame) -> Column:
        return (docs["doc_id"] == table["known_id"]) & (F.unhex(F.md5(docs["text"])) == table["known_digest"])

    kept = docs.join(copies, same(copies), "left_anti")
    if repeated.isEmpty():
        return untouched.unionByName(kept)
    again = kept.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return untouched.unionByName(kept.join(repeated, same(repeated), "left_anti")).unionByName(again)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of near-duplicates among all ``documents``."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "class_id", "kept")

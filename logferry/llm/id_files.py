"""Token ids of whole texts, kept in files of packed 64-bit words.

A word begins with a selector of four bits, which says how many ids share the other 60 bits, and so
how many bits each has::

    selector   0  1  2  3  4  5  6  7  8  9 10 11
    ids       60 30 20 15 12 10  8  7  6  5  4  3
    bits       1  2  3  4  5  6  7  8 10 12 15 20

    selector 12: two ids of 30 bits; selector 13: one id of 60 bits

A slot with all bits set is an escape: its id stands in a list of 32-bit integers beside the words.
So a rare large id doesn't widen its neighbours.  Ids are packed in blocks of 1024, each of which
begins with a new word, and the ends of the blocks in both lists are kept.  Any block can thus be
decoded without those before it, and any number of blocks at once.

A set of files is a Parquet table of one row for each document, in ascending order of ``doc_id`` over
all files and in each of them.  Spark's writers and readers move the files, so that a task lost
halfway leaves nothing behind.  ``ids`` holds the documents, ``totals`` the number of ids in each file.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logferry.llm.texts import TextBlock, ragged, text_blocks
from logferry.session import checkpoint_root, scratch_root

BLOCK_IDS = 1024
#: Ids in a word, by selector; each takes 60 // count bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
ESCAPE_BITS = 32
TOKENIZER_FILE = "byte_bpe_50k.json"
#: Ids packed or decoded at once, bytes of text encoded at once, and bytes in one call of the tokenizer.
_IDS, _TEXT_BYTES, _JOINED = 1 << 20, 8 << 20, 1 << 10
#: Bytes that begin no white space.
_SOLID = np.ones(256, bool)
_SOLID[[*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = False
_PACKED = "file int, doc_id long, n_tokens long, words binary, escapes binary, word_ends array<int>, escape_ends array<int>"
_PACKED_ARROW = pa.schema([("file", pa.int32()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("words", pa.binary()), ("escapes", pa.binary()),
                           ("word_ends", pa.list_(pa.int32())), ("escape_ends", pa.list_(pa.int32()))])


def pack(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pack consecutive blocks of unsigned 32-bit ids: words, escaped ids, and how many of each every block has.

    For every position the selector is found that spends the fewest bits on an id, escapes included.
    All blocks then take one word after the other side by side.
    """
    gap, ends = int(COUNTS[0]), np.cumsum(sizes)
    shift = np.repeat(np.arange(len(sizes)) * gap, sizes)  # room behind each block, so that words may end in it
    spaced = np.zeros(len(ids) + (len(sizes) + 1) * gap, np.uint32)
    spaced[np.arange(len(ids)) + shift] = ids
    best, cost = np.zeros(len(spaced) - gap, np.int8), np.full(len(spaced) - gap, np.inf, np.float32)
    for selector, (count, width) in enumerate(zip(COUNTS.tolist(), WIDTHS.tolist(), strict=True)):
        wide = np.zeros(len(spaced) + 1, np.int32)
        np.cumsum(spaced >= (1 << min(width, 32)) - 1, out=wide[1:])
        if wide[-1] > len(ids) / 2:
            continue  # too narrow for most ids
        spent = (wide[count:count + len(best)] - wide[:len(best)]) * np.float32(ESCAPE_BITS / count) + np.float32(64 / count)
        best[spent < cost] = selector
        np.minimum(cost, spent, out=cost)
        if not wide[-1]:
            break  # wider slots only cost more
    starts, owners, block = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], np.flatnonzero(sizes)
    at = (ends - sizes)[block]
    while len(at):
        starts.append(at)
        owners.append(block)
        at = at + COUNTS[best[at + gap * block]]
        going = at < ends[block]
        at, block = at[going], block[going]
    starts, owners = np.concatenate(starts), np.concatenate(owners)
    order = np.argsort(starts)
    starts, owners = starts[order], owners[order]
    selectors = best[starts + gap * owners]
    taken = np.diff(starts, append=len(ids))
    words = selectors.astype(np.uint64) << np.uint64(60)
    width = np.repeat(WIDTHS[selectors].astype(np.uint8), taken)
    full = ((np.uint64(1) << np.arange(61, dtype=np.uint64)) - np.uint64(1))[width]
    escaped = ids >= full
    slots = np.where(escaped, full, ids) << (ragged(np.zeros(len(starts), np.int64), taken) * width).astype(np.uint64)
    if len(words):
        words |= np.bitwise_or.reduceat(slots, starts)
    escapes = np.concatenate([[0], np.cumsum(escaped)])
    return (words, ids[escaped].astype(np.uint32), np.bincount(owners, minlength=len(sizes)),
            escapes[ends] - escapes[ends - sizes])


def unpack(words: np.ndarray, escapes: np.ndarray, sizes: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """The ids of consecutive blocks, given each block's number of ids and of words."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    # Only the last word of a block may have fewer ids than slots.
    last = np.cumsum(word_counts)[word_counts > 0] - 1
    before = np.concatenate([[0], np.cumsum(counts)])
    first = np.cumsum(word_counts)[word_counts > 0] - word_counts[word_counts > 0]
    counts[last] -= before[last + 1] - before[first] - sizes[word_counts > 0]
    width = np.repeat(WIDTHS[selectors], counts).astype(np.uint64)
    slot = ragged(np.zeros(len(words), np.int64), counts).astype(np.uint64)
    full = (np.uint64(1) << width) - np.uint64(1)
    ids = (np.repeat(words, counts) >> (slot * width)) & full
    ids[ids == full] = escapes
    return ids.astype(np.uint32)


def row_groups(sizes: np.ndarray, limit: int = _IDS) -> Iterator[tuple[int, int]]:
    """Cut consecutive rows into groups of about ``limit`` in total size, as (first, number of rows)."""
    edges = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    edges = np.concatenate([[0], edges, [len(sizes)]])
    return ((int(a), int(b - a)) for a, b in zip(edges, edges[1:], strict=False) if b > a)


class PartEncoder:
    """Encodes texts part by part, and every different part once, with a byte-level tokenizer.

    A part ends before a single space with something else behind it.  No token crosses such a place,
    whatever is around it, so that the ids of a text are those of its parts.  Parts stay known from one
    block of texts to the next until there are ``most_parts`` of them.  ``definition`` is the JSON text
    of a tokenizer file.
    """

    def __init__(self, definition: str, most_parts: int = 1 << 20):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task on each core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # the name of a special token in a text is ordinary text
        tokens = self.tokenizer.get_vocab(with_added_tokens=True)
        self.token_bytes = np.zeros(max(tokens.values()) + 1, np.int64)
        self.token_bytes[list(tokens.values())] = [len(token) for token in tokens]
        self.most_parts = most_parts
        self._forget()

    def _forget(self) -> None:
        self.parts, self.ids, self.ends = pa.array([], pa.large_binary()), np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, parts: pa.Array, joined: int) -> None:
        """Encode parts that are not known yet, first the ``joined`` ones that begin with a space: these in one go."""
        sizes = pc.binary_length(parts).to_numpy()
        groups = [*row_groups(sizes[:joined], _JOINED), *((i, 1) for i in range(joined, len(parts)))]
        texts = [b"".join(parts.slice(first, rows).to_pylist()).decode() for first, rows in groups]
        for start in range(0, len(texts), 4096):
            found = self.tokenizer.encode_batch_fast(texts[start:start + 4096], add_special_tokens=False)
            some = np.concatenate([np.array(encoding.ids, np.uint32) for encoding in found])
            first, last = groups[start][0], sum(groups[start:start + 4096][-1])
            counts = np.searchsorted(np.cumsum(self.token_bytes[some]), np.cumsum(sizes[first:last]), "right")
            self.ends = np.concatenate([self.ends, self.ends[-1] + counts])
            self.ids = np.concatenate([self.ids, some])
        self.parts = pa.concat_arrays([self.parts, parts])

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block, one after the other, and how many each text has."""
        if not len(block.data):
            return np.zeros(0, np.uint32), np.zeros(len(block), np.int64)
        follows = np.append(block.data[1:], 0x20)
        opens = (block.data == 0x20) & _SOLID[follows]
        opens[block.offsets[:-1][block.offsets[:-1] < len(opens)]] = True
        starts = np.flatnonzero(opens)
        edges = np.append(starts, len(opens))
        parts = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(block.data)])
        different = parts.dictionary_encode()
        if len(self.parts) + len(different.dictionary) > self.most_parts:
            self._forget()
        place = pc.fill_null(pc.index_in(different.dictionary, value_set=self.parts), -1).to_numpy().copy()
        new = np.flatnonzero(place < 0)
        if len(new):
            leading = pc.starts_with(different.dictionary.take(pa.array(new)), b" ").to_numpy(zero_copy_only=False)
            new = new[np.argsort(~leading, kind="stable")]
            place[new] = len(self.parts) + np.arange(len(new))
            self._learn(different.dictionary.take(pa.array(new)), int(leading.sum()))
        known = place[different.indices.to_numpy()]
        counts = np.diff(self.ends)[known]
        total = np.concatenate([[0], np.cumsum(counts)])
        return self.ids[ragged(self.ends[known], counts)], np.diff(total[np.searchsorted(starts, block.offsets)])


@lru_cache(maxsize=1)
def _encoder(definition: str) -> PartEncoder:
    """The encoder of this process, which keeps the parts it knows from one task to the next."""
    return PartEncoder(definition)


def file_ranges(docs: DataFrame, files: int) -> np.ndarray:
    """The greatest ``doc_id`` of each file, if the documents are dealt to at most ``files`` files in order."""
    ranges = docs.select(F.col("doc_id").cast("long")).where("doc_id is not null").repartitionByRange(files, "doc_id") \
        .withColumn("file", F.spark_partition_id()).groupBy("file").agg(F.max("doc_id").alias("last"))
    return np.sort(np.array([row["last"] for row in ranges.collect()], np.int64))


def pack_texts(docs: DataFrame, tokenizer_path: str, end_id: int, last_ids: np.ndarray) -> DataFrame:
    """Tokenise and pack every whole text, with ``end_id`` after its own ids; rows stay where they are.

    ``last_ids`` tells which file each document belongs to.  The tokenizer must be a byte-level one.  A
    null text counts as an empty one and has the end id alone.  A task holds about eight million bytes of
    text at a time, or one longer text.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in batches:
            for block in text_blocks(batch.column(1), _TEXT_BYTES):
                ids, sizes = encoder.encode(block)
                keys = batch.column(0).slice(block.first, len(block))
                files = np.searchsorted(last_ids, pc.fill_null(keys, -2**63).to_numpy())
                yield _packed_rows([pa.array(files, pa.int32()), keys], *_with_end(ids, sizes, end_id))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, _PACKED)


def _with_end(ids: np.ndarray, sizes: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(ids, np.cumsum(sizes), end_id), sizes + 1


def _packed_rows(keys: list[pa.Array], ids: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    """One row for each document; ``sizes`` says how many of the ids each has."""
    block_sizes = _block_sizes(sizes)
    packed, at = [], 0
    for first, blocks in row_groups(block_sizes):
        some = block_sizes[first:first + blocks]
        packed.append(pack(ids[at:at + some.sum()], some))
        at += some.sum()
    words, escapes, word_counts, escape_counts = map(np.concatenate, zip(*packed, strict=True))
    blocks = -(-sizes // BLOCK_IDS)
    edges = np.concatenate([[0], np.cumsum(blocks)])
    data, block_ends = [], []
    for values, counts in ((words.astype("<u8"), word_counts), (escapes.astype("<u4"), escape_counts)):
        ends = np.concatenate([[0], np.cumsum(counts)])
        at = ends[edges]
        data.append(pa.array([values[a:b].tobytes() for a, b in zip(at, at[1:], strict=False)], pa.binary()))
        inside = pa.array(ends[1:] - np.repeat(at[:-1], blocks), pa.int32())
        block_ends.append(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), inside))
    return pa.RecordBatch.from_arrays([*keys, pa.array(sizes), *data, *block_ends], schema=_PACKED_ARROW)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the number of ids before each document in its own file, as the last column."""
    before = 0
    for batch in batches:
        sizes = batch.column("n_tokens").to_numpy()
        ends = before + np.cumsum(sizes)
        yield batch.append_column("place", pa.array(ends - sizes))
        before = int(ends[-1]) if len(ends) else before


def write_ids(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, files: int | None = None) -> None:
    """Tokenise ``docs`` and write the ids in ascending order of ``doc_id`` to new files below ``path``.

    There are at most ``files`` of them, by default as many as the session has shuffle partitions.  A null
    ``doc_id`` comes first; rows with the same one are ordered by their ids.  Which file a document goes to
    is settled from the ids alone, so that texts are tokenised once and only packed ids are shuffled.
    """
    spark = docs.sparkSession
    last_ids = file_ranges(docs, files or int(spark.conf.get("spark.sql.shuffle.partitions")))
    pack_texts(docs, tokenizer_path, end_id, last_ids).repartitionById(max(1, len(last_ids)), "file") \
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), F.xxhash64("words", "escapes"), "n_tokens") \
        .mapInArrow(_places, f"{_PACKED}, place long").write.parquet(f"{path}/ids")
    spark.read.parquet(f"{path}/ids").groupBy("file").agg(F.sum("n_tokens").alias("n_tokens")).write.parquet(f"{path}/totals")


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """The packed documents of a set of files, with start: the number of ids before each in all files.

    The ids before a file are added up from ``totals``, which has one row for each file.
    """
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{path}/totals").select("file", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("before"))
    return spark.read.parquet(f"{path}/ids").join(files, "file").select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "words", "escapes", "word_ends", "escape_ends")


def _block_sizes(n_tokens: np.ndarray) -> np.ndarray:
    blocks = -(-n_tokens // BLOCK_IDS)
    sizes = np.full(int(blocks.sum()), BLOCK_IDS)
    sizes[np.cumsum(blocks) - 1] = n_tokens - (blocks - 1) * BLOCK_IDS
    return sizes


def decode_documents(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The ids of all documents of a batch of :func:`stored_documents`, about a million at a time.

    Yields the first row, the ids of some consecutive documents, and where each one's begin and end.
    """
    n_tokens = batch.column("n_tokens").to_numpy()
    for first, rows in row_groups(n_tokens):
        part = batch.slice(first, rows)
        ends = part.column("word_ends")
        word_ends, blocks = ends.flatten().to_numpy(), pc.list_value_length(ends).to_numpy()
        word_counts = np.diff(word_ends, prepend=0)
        opening = np.cumsum(blocks) - blocks
        word_counts[opening] = word_ends[opening]
        words, escapes = (np.frombuffer(b"".join(part.column(c).to_pylist()), kind)
                          for c, kind in (("words", "<u8"), ("escapes", "<u4")))
        ids = unpack(words, escapes, _block_sizes(n_tokens[first:first + rows]), word_counts)
        yield first, ids, np.concatenate([[0], np.cumsum(n_tokens[first:first + rows])])


def document_span(document: dict, first: int, last: int) -> np.ndarray:
    """Ids ``first`` to ``last`` (exclusive) of one stored document, decoding only the blocks that hold them."""
    low, high = first // BLOCK_IDS, -(-min(last, document["n_tokens"]) // BLOCK_IDS)
    if high <= low:
        return np.zeros(0, np.uint32)
    word_ends, escape_ends = ([0, *document[c]] for c in ("word_ends", "escape_ends"))
    ids = unpack(np.frombuffer(document["words"], "<u8")[word_ends[low]:word_ends[high]],
                 np.frombuffer(document["escapes"], "<u4")[escape_ends[low]:escape_ends[high]],
                 _block_sizes(np.array([document["n_tokens"]]))[low:high], np.diff(word_ends[low:high + 1]))
    return ids[first - low * BLOCK_IDS:last - low * BLOCK_IDS]


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a set of files: doc_id, start, n_tokens and their token_ids."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, ids, ends in decode_documents(batch):
                rows = batch.slice(first, len(ends) - 1)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(i) for i in range(3)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int64()))],
                    names=["doc_id", "start", "n_tokens", "token_ids"])

    return stored_documents(spark, path).mapInArrow(decode, "doc_id long, start long, n_tokens long, token_ids array<long>")


def id_checksums(spark: SparkSession, path: str) -> DataFrame:
    """For each document of a set of files: doc_id, start, n_tokens and the CRC-32 of its ids as 32-bit integers."""
    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, ids, ends in decode_documents(batch):
                rows = batch.slice(first, len(ends) - 1)
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(ends, ends[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([*(rows.column(i) for i in range(3)), pa.array(sums, pa.int64())],
                                                 names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return stored_documents(spark, path).mapInArrow(checksum, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenizer_file(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """Path of a tokenizer in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def stored_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all ``documents`` to new files, read them back and return each document's checksum."""
    root = checkpoint_root(spark) or scratch_root(spark)
    path = f"{root.rstrip('/')}/token-ids-{uuid.uuid4().hex}"
    write_ids(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer_file(), end_id=0)
    return id_checksums(spark, path)

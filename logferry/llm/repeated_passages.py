"""Removal of passages that occur elsewhere, found by recompression of the word sequence.

Recompression replaces runs of one word, and then round by round pairs of neighbouring symbols, by
new symbols.  Names are hashes of what they replace, so all tasks agree on them, and which pairs are
replaced depends on the symbols alone.  Equal passages therefore turn into equal symbols, but for
a few at their ends.  Each symbol carries its context, the words that decided how it came about:
wherever these words occur again, the symbol does too.

Every window of words is filed under one symbol whose context it contains.  Only windows under the
same symbol can be equal, so only they are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logferry.llm.shared import written
from logferry.llm.texts import mix, ragged, range_hashes, sequence_hashes, span_hashes, text_blocks

WINDOW = 20
ROUNDS = 3


def recompress(words: np.ndarray, bounds: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols after some rounds of pairs: names, and start and end of each context, as word positions.

    ``words`` are hashes, ``bounds`` says where each text begins and the last one ends.  Whether a
    symbol has a neighbour matters as much as which, so at the ends of a text contexts reach one
    word beyond it, where no window does.
    """
    name = words.copy()
    low, high = np.arange(len(words)), np.arange(len(words)) + 1
    first = np.zeros(len(words) + 1, bool)
    first[bounds] = True
    first = first[:-1]
    if not len(name):
        return name, low, high
    for step in range(rounds + 1):
        last = np.append(first[1:], True)
        # contexts together with those of the symbol before and of the symbol after
        before_low = np.where(first, low - 1, np.minimum(low, np.append(0, low[:-1])))
        before_high = np.where(first, high, np.maximum(high, np.append(0, high[:-1])))
        after_low = np.where(last, low, np.minimum(low, np.append(low[1:], 0)))
        after_high = np.where(last, high + 1, np.maximum(high, np.append(high[1:], 0)))
        if step == 0:  # runs of one word; where a word stands alone, its neighbours differ from it
            head = np.flatnonzero(first | np.append(True, name[1:] != name[:-1]))
            length = np.diff(np.append(head, len(name)))
            low_new = np.minimum.reduceat(np.minimum(before_low, after_low), head)
            high_new = np.maximum.reduceat(np.maximum(before_high, after_high), head)
            name = np.where(length > 1, mix(name[head] + length.astype(np.uint64), 100), name[head])
        else:
            left = (mix(name, 200 + step) & np.uint64(1)).astype(bool)  # may begin a pair; the others may end one
            begins = left & ~last & np.append(~left[1:], False)
            head = np.flatnonzero(~np.append(False, begins[:-1]))
            onwards = left[head]  # what comes after decided; else what comes before
            low_new = np.where(onwards, after_low[head], before_low[head])
            high_new = np.where(onwards, after_high[head], before_high[head])
            after = np.minimum(head + 1, len(name) - 1)
            name = np.where(begins[head], mix(name[head] ^ mix(name[after], 300 + step), 400 + step), name[head])
        first, low, high = first[head], low_new, high_new
    return name, low, high


def filed_windows(words: np.ndarray, bounds: np.ndarray, length: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of ``length`` words inside one text: start, key and hash.

    The key stands for one symbol of the window, by its name and the words of its context: of the
    symbols whose context lies inside, the one with the smallest hash, so that neighbouring windows
    mostly share it.  A window without such a symbol is its own key.
    """
    hashes = sequence_hashes(words, length)
    text_end = np.repeat(bounds[1:], np.diff(bounds))[:len(hashes)]
    start = np.flatnonzero(np.arange(len(hashes)) + length <= text_end)
    name, low, high = recompress(words, bounds)
    usable = high - low <= length
    usable &= (low >= 0) & (high <= len(words))
    name, low, high = name[usable], low[usable], high[usable]
    name = mix(name ^ range_hashes(words, low, high))
    none = np.uint64(2**64 - 1)
    best, reach = np.full(len(words) + length, none), np.zeros(len(words) + length, np.int64)
    order = np.lexsort((name, high, low))  # of equal beginnings the shortest context, which is inside if any is
    order = order[np.append(True, low[order][1:] != low[order][:-1])] if len(order) else order
    best[low[order]], reach[low[order]] = name[order], high[order]
    chosen = np.full(len(start), none)
    for ahead in range(length):
        at = start + ahead
        np.minimum(chosen, np.where(reach[at] <= start + length, best[at], none), out=chosen)
    return start, np.where(chosen == none, mix(hashes[start], 9), chosen), hashes[start]


_FILED = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()), ("hashes", pa.binary()),
                    ("covered", pa.int32())])


def _file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows by key: neighbouring windows of one key are one row, with the eight bytes of hash of each.

    Windows that occur earlier in the same block of texts are settled here: they need no comparison
    and become rows without hashes that say how many windows from ``start`` on are repeats.
    """
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            ids = np.asarray(batch.column(0).slice(block.first, len(block)).to_numpy(zero_copy_only=False), np.int64)
            word_start, word_end, bounds = block.words()
            start, key, value = filed_windows(span_hashes(block.data, word_start, word_end), bounds)
            text = np.searchsorted(bounds, start, "right") - 1
            doc, start = ids[text], start - bounds[text]
            order = np.lexsort((start, doc, value))
            same = np.append(False, (value[order][1:] == value[order][:-1]) & (
                (doc[order][1:] != doc[order][:-1]) | (start[order][1:] != start[order][:-1]))) \
                if len(order) else np.zeros(0, bool)
            settled = np.zeros(len(start), bool)
            settled[order] = same
            new = np.ones(len(start), bool)
            new[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1) | (settled[1:] != settled[:-1]) \
                | (~settled[1:] & (key[1:] != key[:-1]))
            head = np.flatnonzero(new)
            count = np.diff(np.append(head, len(start)))
            done = settled[head]
            sizes = np.where(done, 0, count) * 8
            hashes = pa.Array.from_buffers(pa.binary(), len(head), [None, pa.py_buffer(
                np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.py_buffer(value[~settled].astype("<u8").tobytes())])
            keys = np.where(done, mix(doc[head].astype(np.uint64)), key[head]).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(keys), pa.array(doc[head]), pa.array(start[head].astype(np.int32)), hashes,
                pa.array(np.where(done, count, 0).astype(np.int32))], schema=_FILED)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among rows sorted by key, doc_id and start: doc_id, start and how many windows from there on.

    Between batches only the different windows of the last key are remembered.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("covered", pa.int32())])
    last_key, known, known_doc, known_start = None, np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        key, doc, start, covered = (batch.column(i).to_numpy() for i in (0, 1, 2, 4))
        yield pa.RecordBatch.from_arrays([c.filter(pa.array(covered > 0)) for c in (
            batch.column(1), batch.column(2), batch.column(4))], schema=schema)
        offsets = np.frombuffer(batch.column(3).buffers()[1], np.int32)[batch.column(3).offset:][:len(key) + 1] // 8
        values = np.frombuffer(batch.column(3).buffers()[2] or b"", "<u8")
        new = np.append(True, key[1:] != key[:-1])
        group = np.cumsum(new) - 1
        ends_open = group == group[-1]
        several = np.bincount(group)[group] > 1
        rows = np.flatnonzero((covered == 0) & (several | ends_open | (key == last_key)))
        count = np.diff(offsets)[rows]
        row = np.repeat(rows, count)
        value, place = values[ragged(offsets[rows], count)], group[row].astype(np.uint64)
        at = start[row].astype(np.int64) + ragged(np.zeros(len(rows), np.int64), count)
        docs, old = doc[row], 0
        if last_key is not None and key[0] == last_key:
            value, docs, at = np.append(known, value), np.append(known_doc, docs), np.append(known_start, at)
            old = len(known)
            place = np.append(np.zeros(old, np.uint64), place)
        # rows are in order, so the first of equals is the earliest
        half = place << np.uint64(32) | value >> np.uint64(32)
        order = np.argsort(half, kind="stable")
        same_half = half[order][1:] == half[order][:-1]
        differs = value[order][1:] != value[order][:-1]
        if (same_half & differs).any():  # different windows may agree in half of their hashes
            order = np.lexsort((value, half))
            differs = value[order][1:] != value[order][:-1]
        fresh = np.append(True, ~same_half | differs)[:len(order)]
        origin = order[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
        again = np.zeros(len(value), bool)
        again[order] = (docs[order] != docs[origin]) | (at[order] != at[origin])
        keep = order[fresh & (place[order] == group[-1])]
        last_key, known, known_doc, known_start = key[-1], value[keep], docs[keep], at[keep]
        hit = np.flatnonzero(again)
        hit = hit[hit >= old]
        docs, at = docs[hit], at[hit]
        if len(hit):
            head = np.flatnonzero(np.append(True, (docs[1:] != docs[:-1]) | (at[1:] != at[:-1] + 1)))
            yield pa.RecordBatch.from_arrays([
                pa.array(docs[head]), pa.array(at[head].astype(np.int32)),
                pa.array(np.diff(np.append(head, len(at))).astype(np.int32))], schema=schema)


def remove_repeats(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """Remove every word that a repeated window of WINDOW words covers, from every whole text.

    A window is repeated if its words also start earlier: in a document of smaller doc_id, or
    earlier in the same one.  All windows are judged on the texts as they are.  Returns doc_id,
    n_words, n_removed and kept_sha256 (of the kept words, joined by single spaces), and with
    ``with_text`` the kept_text.  Null and empty texts have no words.  Rows without a doc_id are
    neither changed nor compared.  Rows that repeat a doc_id and its text don't count as repeats of
    each other.  Other columns are ignored.
    """
    slim = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    filed = slim.where("doc_id is not null and text is not null").mapInArrow(
        _file, "key long, doc_id long, start int, hashes binary, covered int")
    repeats = filed.repartition("key").sortWithinPartitions("key", "doc_id", "start") \
        .mapInArrow(_compare, "doc_id long, start int, covered int")
    spans = written(repeats.groupBy(F.col("doc_id").alias("cut_id")).agg(
        F.collect_list("start").alias("starts"), F.collect_list("covered").alias("counts")))
    fields = [("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string())]
    schema = pa.schema(fields + [("kept_text", pa.string())] * with_text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                starts, ends, bounds = block.words()
                kept, removed = [], []
                for i in range(len(block)):
                    a, b = bounds[i], bounds[i + 1]
                    begin, count = batch.column(2)[block.first + i].as_py(), batch.column(3)[block.first + i].as_py()
                    change = np.zeros(b - a + 1, np.int64)
                    if begin:
                        np.add.at(change, begin, 1)
                        np.add.at(change, np.array(begin) + count + WINDOW - 1, -1)
                    keep = np.cumsum(change)[:-1] == 0
                    s, e = starts[a:b][keep], ends[a:b][keep]
                    joined = np.full(int((e - s + 1).sum()), 32, np.uint8)
                    to = np.cumsum(e - s + 1) - (e - s + 1)
                    joined[ragged(to, e - s)] = block.data[ragged(s, e - s)]
                    kept.append(joined[:-1].tobytes())
                    removed.append(b - a - len(s))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, len(block)), pa.array(np.diff(bounds), pa.int64()),
                    pa.array(removed, pa.int64()), pa.array([hashlib.sha256(k).hexdigest() for k in kept]),
                    *[pa.array([k.decode() for k in kept], pa.string())] * with_text], schema=schema)

    return slim.join(spans, F.col("doc_id") == F.col("cut_id"), "left").select("doc_id", "text", "starts", "counts") \
        .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * with_text)


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` without the passages that an earlier one holds."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))

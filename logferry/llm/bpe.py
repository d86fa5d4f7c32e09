"""Byte-level BPE encoding and decoding of whole texts with padded numpy matrices.

A vocabulary is a list of ranks, one byte string each; ids are ranks.  A text is cut into
pieces by the split pattern of the vocabulary, and every piece is merged on its own: again and
again the leftmost adjacent pair of lowest rank becomes one token, until no pair is in the
vocabulary.  Here all different pieces of a block of texts are merged together.  Pieces of
similar length are the rows of one matrix; each round merges one pair in every row, closes the
gap and retires the rows that are done.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logferry.llm.texts import TextBlock, mix, ragged, span_hashes, text_blocks

RANK_FILE = "byte_bpe_50k.tiktoken"
_NONE = np.int32(2**31 - 1)
_LETTER, _NUMBER, _OTHER, _SPACE = 1, 2, 3, 0
#: Pieces longer than this are merged with a heap; a matrix would need as many rounds as bytes.
_MATRIX_WIDTH = 512
#: Bytes of text encoded at a time; the tables made on the way take many times as much memory.
_BLOCK_BYTES = 1 << 20


def _character_classes() -> np.ndarray:
    """The class of every code point, by the same Unicode tables that the tiktoken library matches with."""
    table = np.full(0x110000, _OTHER, np.uint8)
    points = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    alphabet = {bytes([b]): b for b in range(256)}
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        matcher = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=alphabet, special_tokens={})
        found = bytes(matcher.encode_ordinary(points)).decode("utf-8")
        table[np.frombuffer(found.encode("utf-32-le"), "<u4")] = kind
    return table


@dataclass
class BytePairVocabulary:
    """Token bytes by rank, and a hash table from pairs of tokens to the token they merge into."""

    token_bytes: np.ndarray
    token_starts: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    single: np.ndarray
    classes: np.ndarray
    probes: int = 0

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> BytePairVocabulary:
        """Tables for a vocabulary of any ranks; every single byte must be a token."""
        size = max(ranks.values()) + 1
        lengths = np.zeros(size, np.int64)
        for token, rank in ranks.items():
            lengths[rank] = len(token)
        ordered = sorted(ranks.items(), key=lambda x: x[1])
        pairs, merged = [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs.append(left << 32 | right)
                    merged.append(rank)
        slots = 1 << max(4, (4 * len(pairs)).bit_length())
        keys, values = np.full(slots, -1, np.int64), np.full(slots, _NONE, np.int32)
        left = np.array(pairs, np.int64)
        rank = np.array(merged, np.int32)
        at = (mix(left.astype(np.uint64)) & np.uint64(slots - 1)).astype(np.int64)
        probes = 0
        while len(left):  # linear probing: each slot goes to one of the pairs that want it
            free = np.flatnonzero(keys[at] == -1)
            keys[at[free]] = left[free]
            placed = keys[at] == left
            values[at[placed]] = rank[placed]
            left, rank, at = left[~placed], rank[~placed], (at[~placed] + 1) & (slots - 1)
            probes += 1
        return cls(np.frombuffer(b"".join(t for t, _ in ordered), np.uint8),
                   np.concatenate([[0], np.cumsum(lengths)]), keys, values,
                   np.array([ranks[bytes([b])] for b in range(256)], np.int32), _character_classes(), probes)

    @classmethod
    def from_file(cls, path: str) -> BytePairVocabulary:
        """Read a rank file: one line for each token, its bytes in base64 and its rank."""
        with open(path, "rb") as lines:
            return cls.from_ranks({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank each pair merges into, or the largest integer if it merges into none."""
        pair = left.astype(np.int64) << 32 | right
        at = (mix(pair.view(np.uint64)) & np.uint64(len(self.pair_keys) - 1)).astype(np.int64)
        out = np.full(len(pair), _NONE, np.int32)
        found = self.pair_keys[at]
        hit = found == pair
        out[hit] = self.pair_ranks[at[hit]]
        left_over = np.flatnonzero(~hit & (found != -1))
        while len(left_over):
            at[left_over] = (at[left_over] + 1) & (len(self.pair_keys) - 1)
            found = self.pair_keys[at[left_over]]
            hit = found == pair[left_over]
            out[left_over[hit]] = self.pair_ranks[at[left_over[hit]]]
            left_over = left_over[~hit & (found != -1)]
        return out


def piece_starts(block: TextBlock, classes: np.ndarray) -> np.ndarray:
    """Byte positions at which the split pattern begins a new piece, in all texts of a block.

    The pattern, for reference::

        's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

    So a piece is a run of one class with one space before it, or white space of which the last
    character stays behind when something follows, or an English contraction.
    """
    data = block.data
    byte_at = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), "<u4")
    n = len(points)
    kind = classes[points]
    space = kind == _SPACE
    first = np.zeros(n + 1, bool)
    first[np.searchsorted(byte_at, block.offsets)] = True
    first[n] = True
    begins = first[:n].copy()
    begins[1:] |= np.where(space[1:], ~space[:-1], (kind[1:] != kind[:-1]) & (points[:-1] != 32))
    begins[:-1] |= space[:-1] & ~space[1:] & ~first[1:n]
    quotes = np.flatnonzero((points == 39) & begins)
    quotes = quotes[quotes + 1 < n]
    quotes = quotes[~first[quotes + 1]]
    one = points[quotes + 1]
    two = np.where((quotes + 2 < n) & ~first[np.minimum(quotes + 2, n)], points[np.minimum(quotes + 2, n - 1)], 0)
    taken = np.where(np.isin(one, [ord(c) for c in "stmd"]), 1, 0)
    for a, b in ("re", "ve", "ll"):
        taken[(one == ord(a)) & (two == ord(b))] = 2
    quotes, taken = quotes[taken > 0], taken[taken > 0]
    begins[quotes + 1] = False
    rest = quotes + 1 + taken
    inside = rest < n
    begins[rest[inside]] |= kind[rest[inside]] == _LETTER
    return byte_at[begins]


def _merge_long(vocabulary: BytePairVocabulary, ids: list[int]) -> list[int]:
    """Merge one long piece with a heap of pairs, lowest rank and leftmost first."""
    n = len(ids)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    ranks = vocabulary.merged(np.array(ids[:-1], np.int32), np.array(ids[1:], np.int32))
    heap = [(int(ranks[i]), int(i), ids[i], ids[i + 1]) for i in np.flatnonzero(ranks != _NONE)]
    heapq.heapify(heap)
    alive = [True] * n
    while heap:
        rank, i, left, right = heapq.heappop(heap)
        j = after[i]
        if not alive[i] or j >= n or ids[i] != left or ids[j] != right:
            continue
        ids[i], alive[j], after[i] = rank, False, after[j]
        if after[j] < n:
            before[after[j]] = i
        pairs = [(a, b) for a, b in ((before[i], i), (i, after[i])) if a >= 0 and b < n]
        new = vocabulary.merged(np.array([ids[a] for a, _ in pairs], np.int32),
                                np.array([ids[b] for _, b in pairs], np.int32)) if pairs else []
        for (a, b), r in zip(pairs, new, strict=True):
            if r != _NONE:
                heapq.heappush(heap, (int(r), a, ids[a], ids[b]))
    return [x for x, ok in zip(ids, alive, strict=True) if ok]


def merge_pieces(vocabulary: BytePairVocabulary, data: np.ndarray, starts: np.ndarray,
                 lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of each byte span of ``data``, one after the other, and how many each has."""
    counts = np.ones(len(starts), np.int64)
    parts: list[tuple[np.ndarray, np.ndarray]] = []
    low = 0
    for width in (1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 64, 128, 256, _MATRIX_WIDTH):
        rows = np.flatnonzero((lengths > low) & (lengths <= width))
        low = width
        if not len(rows):
            continue
        inside = np.arange(width) < lengths[rows, None]
        at = np.minimum(starts[rows, None] + np.arange(width), len(data) - 1)
        ids = np.where(inside, vocabulary.single[data[at]], -1)
        ranks = np.full((len(rows), width - 1), _NONE, np.int32)
        pairs = inside[:, 1:]
        ranks[pairs] = vocabulary.merged(ids[:, :-1][pairs], ids[:, 1:][pairs])
        while len(rows):
            if ids.shape[1] > 1:
                best = ranks.argmin(axis=1)
                rank = ranks[np.arange(len(rows)), best]
                going = rank != _NONE
            else:
                going = np.zeros(len(rows), bool)
            if not going.all():
                done = ids[~going]
                solid = done >= 0
                counts[rows[~going]] = solid.sum(axis=1)
                parts.append((rows[~going], done[solid]))
                ids, ranks, rows = ids[going], ranks[going], rows[going]
                if not len(rows):
                    break
                best, rank = best[going], rank[going]
            line = np.arange(len(rows))
            ids[line, best] = rank
            columns = np.arange(ids.shape[1])
            ids = ids[columns != best[:, None] + 1].reshape(len(rows), -1)
            ranks = ranks[columns[:-1] != best[:, None]].reshape(len(rows), -1)
            for side in (-1, 0):  # the pairs that the new token forms with its neighbours
                at = best + side
                fits = np.flatnonzero((at >= 0) & (at + 1 < ids.shape[1]))
                fits = fits[ids[fits, at[fits] + 1] >= 0]
                at = at[fits]
                ranks[fits, at] = vocabulary.merged(ids[fits, at], ids[fits, at + 1])
    for row in np.flatnonzero(lengths > _MATRIX_WIDTH):
        piece = data[starts[row]:starts[row] + lengths[row]]
        ids = _merge_long(vocabulary, vocabulary.single[piece].tolist())
        counts[row] = len(ids)
        parts.append((np.array([row]), np.array(ids, np.int32)))
    counts[lengths == 0] = 0
    first = np.cumsum(counts) - counts
    out = np.empty(int(counts.sum()), np.int32)
    for rows, ids in parts:
        out[ragged(first[rows], counts[rows])] = ids
    return out, counts


def encode_block(vocabulary: BytePairVocabulary, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts of a block, one after the other, and where each text's ids begin and end."""
    if not len(block.data):
        return np.zeros(0, np.int32), np.zeros(len(block) + 1, np.int64)
    starts = piece_starts(block, vocabulary.classes)
    ends = np.append(starts[1:], len(block.data))
    _, sample, piece = np.unique(span_hashes(block.data, starts, ends), return_index=True, return_inverse=True)
    ids, counts = merge_pieces(vocabulary, block.data, starts[sample], (ends - starts)[sample])
    first = np.cumsum(counts) - counts
    each = counts[piece]
    total = np.concatenate([[0], np.cumsum(each)])
    return ids[ragged(first[piece], each)], total[np.searchsorted(starts, block.offsets)]


def decode(vocabulary: BytePairVocabulary, ids: np.ndarray) -> np.ndarray:
    """The bytes that a sequence of token ids stands for."""
    starts = vocabulary.token_starts
    return vocabulary.token_bytes[ragged(starts[ids], starts[ids + 1] - starts[ids])]


def rank_file(folder: str | None = None, name: str = RANK_FILE) -> str:
    """Path of a rank file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_texts(docs: DataFrame, vocabulary_path: str, with_ids: bool = False) -> DataFrame:
    """Encode and decode every whole text: one row for each row of ``docs``.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (over the ids as little-endian 32-bit
    integers) and ``decoded_sha256`` (over the decoded bytes), and with ``with_ids`` the
    ``token_ids`` themselves.  A null text counts as an empty one, which has no tokens.  Repeated
    rows stay repeated, a null ``doc_id`` stays null, and other columns are ignored.  Nothing is
    shuffled; a task encodes about a million bytes of text at a time, or one longer text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(BytePairVocabulary.from_file(vocabulary_path))
    fields = [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
              ("decoded_sha256", pa.string())] + [("token_ids", pa.list_(pa.int32()))] * with_ids
    schema = pa.schema(fields)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        for batch in batches:
            keys = batch.column(0)
            for block in text_blocks(batch.column(1), _BLOCK_BYTES):
                ids, ends = encode_block(vocabulary, block)
                plain = decode(vocabulary, ids)
                sizes = np.concatenate([[0], np.cumsum(np.diff(vocabulary.token_starts)[ids])])
                packed = ids.astype("<u4")
                columns = [
                    keys.slice(block.first, len(block)),
                    pa.array(np.diff(ends), pa.int64()),
                    pa.array([hashlib.sha256(packed[a:b]).hexdigest() for a, b in zip(ends, ends[1:], strict=False)]),
                    pa.array([hashlib.sha256(plain[a:b]).hexdigest()
                              for a, b in zip(sizes[ends], sizes[ends[1:]], strict=False)]),
                ]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    declared = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, declared + ", token_ids array<int>" * with_ids)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every text of ``documents``."""
    return encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), rank_file())

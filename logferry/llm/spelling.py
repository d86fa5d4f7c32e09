"""Groups rare spellings of a word under the frequent spelling that they differ from by one character.

The vocabulary is indexed by position: for every position and letter a bit set tells which words have
that letter there.  A word is looked up in all words of its block at once, 64 to a machine word.  Going
through its letters, sets of candidates are carried along: those equal so far, and those with exactly
one character replaced, missing or added so far.  Where a character is missing or added, the letters
after it are compared at the shifted position.

Two words one character apart share the first half or the last half of the shorter one, so that only
words with a half in common need to be in the same block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logferry.llm.shared import written

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Entries that one block should hold; a half that more words share is spread over several blocks.
BLOCK_ENTRIES = 1 << 13
#: Words looked up at the same time.
_QUERIES = 1 << 10


def corpus_words(docs: DataFrame, least_length: int = 7, noise: int = 31) -> DataFrame:
    """How often each word of at least ``least_length`` characters occurs in the whole texts: word, n.

    A word is a run of the letters A to Z and U+00C0 to U+00FF, of which only A to Z are lower-cased.
    To have misspellings to find, a run loses one character where ``noise`` divides the CRC-32 of
    ``<doc_id>:<run>``; that checksum also chooses the character.  A null text has no words, a null
    doc_id counts as an empty one.
    """
    lowered = F.translate(F.col("text").cast("string"), CAPITALS, CAPITALS.lower())
    runs = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc"),
                       F.explode(F.regexp_extract_all(lowered, F.lit(r"[a-zÀ-ÿ]+"), F.lit(0))).alias("run")) \
        .where(F.length("run") >= least_length)
    chance = F.crc32(F.concat_ws(":", "doc", "run").cast("binary"))
    shorter = F.expr("overlay(run placing '' from int(chance % length(run)) + 1 for 1)")
    return runs.withColumn("chance", chance).select(
        F.when(F.col("chance") % noise == 0, shorter).otherwise(F.col("run")).alias("word")) \
        .where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


class PositionIndex:
    """Bit sets over some words: who has which letter at which position, and who has which length."""

    def __init__(self, words: np.ndarray, length: int):
        """``words`` are rows of code points, padded with zeros, of ``length`` or ``length + 1`` letters."""
        self.length, self.size = length, len(words)
        self.letters, self.sets = [], []
        for column in words.T:
            letters, row = np.unique(column, return_inverse=True)
            members = np.zeros((len(letters) + 1, len(words)), bool)  # the last set is empty, for other letters
            members[row, np.arange(len(words))] = True
            self.letters.append(letters)
            self.sets.append(self._pack(members))
        self.long = self._pack((words[:, length] != 0)[None])[0]
        self.short = self._pack((words[:, length] == 0)[None])[0]

    @staticmethod
    def _pack(members: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(members), -(-members.shape[1] // 64) * 64), bool)
        padded[:, :members.shape[1]] = members
        return np.packbits(padded, axis=1, bitorder="little").view("<u8")

    def having(self, letters: np.ndarray, position: int) -> np.ndarray:
        """For each of some letters, the words that have it at ``position``."""
        known = self.letters[position]
        at = np.minimum(np.searchsorted(known, letters), len(known) - 1)
        return self.sets[position][np.where(known[at] == letters, at, len(known))]

    def near(self, words: np.ndarray, half: int, first_half: bool) -> np.ndarray:
        """For each of some words of one length, the indexed words that are exactly one character away.

        Only pairs that share their first ``half`` letters are returned, or only those that don't.
        """
        longer = bool(words[0, self.length])
        equal = np.full((len(words), len(self.short)), ~np.uint64(0))
        other, added = np.zeros_like(equal), np.zeros_like(equal)  # one letter replaced or missing; one added
        start = None
        for i in range(self.length + longer):
            if i == half:
                start = equal
            here = self.having(words[:, i], i)
            if longer:
                other = equal | (other & self.having(words[:, i], i - 1)) if i else equal
            else:
                added = (equal | added) & self.having(words[:, i], i + 1)
                other = (other & here) | (equal & ~here)
            equal = equal & here
        found = other & self.short if longer else (other & self.short) | ((equal | added) & self.long)
        return found & (start if first_half else ~start)


def _best_neighbours(block: pd.DataFrame) -> pd.DataFrame:
    """For each word of a block: how many neighbours it has there, and the most frequent of them."""
    length, first_half = int(block["short"].iloc[0]), bool(block["first_half"].iloc[0])
    # The first neighbour in this order is the one to keep.
    block = block.sort_values(["word"]).sort_values("n", ascending=False, kind="stable").reset_index(drop=True)
    points = np.array(block["word"].tolist(), f"<U{length + 1}").view(np.uint32).reshape(len(block), length + 1)
    indexed = np.flatnonzero(block["indexed"].to_numpy())
    if not len(indexed):
        return pd.DataFrame({"word": [], "n_near": [], "form_n": [], "form": []})
    index = PositionIndex(points[indexed], length)
    rows, counts, best = [], [], []
    for longer in (False, True):
        queries = np.flatnonzero((points[:, length] != 0) == longer)
        for start in range(0, len(queries), _QUERIES):
            some = queries[start:start + _QUERIES]
            near = index.near(points[some], length // 2, first_half)
            count = np.bitwise_count(near).sum(axis=1, dtype=np.int64)
            hit = np.flatnonzero(count)
            word = (near[hit] != 0).argmax(axis=1)
            bits = near[hit, word]
            lowest = np.bitwise_count((bits & (~bits + np.uint64(1))) - np.uint64(1))
            rows.append(some[hit])
            counts.append(count[hit])
            best.append(indexed[word * 64 + lowest])
    rows, counts, best = map(np.concatenate, (rows, counts, best))
    return pd.DataFrame({"word": block["word"].to_numpy()[rows], "n_near": counts,
                         "form_n": block["n"].to_numpy()[best], "form": block["word"].to_numpy()[best]})


def nearest_words(words: DataFrame, block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """For each word with any word one character away: how many there are, and the most frequent.

    ``words`` has different words and their counts: word, n.  Returns word, n_near, form_n and form; of
    equally frequent words the smallest in code-point order is the form.

    A word enters four blocks, two as the shorter word of a pair and two as the longer one.  If more
    words share a half than a block should hold, each is indexed in one of several blocks and looked
    up in all of them.  So no block grows with the vocabulary.
    """
    size = F.length("word")
    entries = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("short")) \
        .withColumn("first_half", F.explode(F.array(F.lit(True), F.lit(False)))) \
        .withColumn("shared", F.when(F.col("first_half"), F.expr("left(word, short div 2)"))
                    .otherwise(F.expr("right(word, short - short div 2)")))
    half = ["short", "first_half", "shared"]
    sizes = written(entries.groupBy(*half).agg(F.count(F.lit(1)).alias("entries")))
    # Written, so that Spark knows how small these tables are and needn't send entries of one length to one task.
    crowded = written(sizes.where(F.col("entries") > block_entries).select(*half, F.ceil(F.col("entries") / block_entries).alias("slices")))
    lengths = written(sizes.groupBy("short").agg(F.ceil(F.sum("entries") / block_entries).alias("blocks")))
    own = F.pmod(F.xxhash64("word"), F.col("slices"))
    placed = entries.join(crowded, half, "left").join(lengths, "short").withColumn(
        "slice", F.explode(F.when(F.col("slices").isNull(), F.array(F.lit(-1).cast("long"))).otherwise(
            F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))))
    block = F.when(F.col("slices").isNull(), F.pmod(F.xxhash64("shared"), F.col("blocks"))).otherwise(F.xxhash64("shared", "slice"))
    placed = placed.select("word", "n", "short", "first_half", F.col("slices").isNotNull().alias("crowded"), block.alias("block"),
                           F.coalesce(F.col("slice") == own, F.lit(True)).alias("indexed"))
    found = placed.groupBy("short", "first_half", "crowded", "block").applyInPandas(
        _best_neighbours, "word string, n_near long, form_n long, form string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best")) \
        .select("word", "n_near", (-F.col("best.n")).alias("form_n"), "best.form")


def follow_forms(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to: word, root.  ``forms`` has word and form.

    Every round halves the way that is left, which is short, as each form is far more frequent than the last.
    """
    roots = written(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not roots.where("moved").isEmpty():
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
    return roots.select("word", "root")


def group_spellings(words: DataFrame, ratio: int = 10) -> DataFrame:
    """The form of each word, its most frequent near word, if that is at least ``ratio`` times as frequent.

    ``words`` has different words and their counts: word, n.  Returns word, form, root (the form of the
    form and so on), n, n_near (how many words are one character away) and form_n.
    """
    words = written(words)
    near = written(nearest_words(words))
    known = written(words.join(near, "word", "left").withColumn("common", F.coalesce(F.col("form_n") >= ratio * F.col("n"), F.lit(False))).select(
        "word", F.when(F.col("common"), F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("common"), F.col("form_n")).alias("form_n")))
    roots = follow_forms(known.where(F.col("form").isNotNull()))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Group the spellings of all words that occur at least twice in ``documents``."""
    return group_spellings(corpus_words(spark.read.parquet(f"{folder}/documents.parquet")).where("n >= 2"))

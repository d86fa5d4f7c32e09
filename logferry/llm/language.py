"""Language identification with a byte convolutional network trained in numpy.

The network reads windows of a fixed number of bytes.  Every byte has a small learned vector;
filters of several widths slide over them, the strongest response of each filter in the window is
kept, and a softmax layer turns these into a probability for each language.  A text is cut into
windows from its first to its last byte, and its probabilities are the mean over its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logferry.llm.shared import written
from logferry.llm.texts import TextBlock, text_blocks

UNKNOWN = "und"
WINDOW = 256
_WIDTHS, _FILTERS, _SIZE = (2, 3, 4), 16, 8
_LONGEST = max(_WIDTHS)


@dataclass
class ByteNetwork:
    """Weights of the network; shorter filters have zeros behind their last byte."""

    languages: list[str]
    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    dense: np.ndarray
    offset: np.ndarray

    @classmethod
    def untrained(cls, languages: list[str], rng: np.random.Generator) -> ByteNetwork:
        n = _FILTERS * len(_WIDTHS)
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        return cls(languages, draw(256, _SIZE), draw(_LONGEST * _SIZE, n) * _width_mask(),
                   np.zeros(n, np.float32), draw(n, len(languages)), np.zeros(len(languages), np.float32))

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All filter responses of each window, and their maxima over the positions."""
        n, size = windows.shape
        embedded = self.vectors[windows]
        places = size - _LONGEST + 1
        patches = np.lib.stride_tricks.as_strided(
            embedded, (n, places, _LONGEST * _SIZE), embedded.strides[:2] + embedded.strides[2:], writeable=False)
        responses = (patches.reshape(n * places, -1) @ self.filters).reshape(n, places, -1)
        return responses, responses.max(axis=1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Softmax over the languages for each window."""
        scores = np.maximum(self.pooled(windows)[1] + self.bias, 0) @ self.dense + self.offset
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def _width_mask() -> np.ndarray:
    """Which weights each filter may use: a filter of width w sees w bytes."""
    width = np.repeat(_WIDTHS, _FILTERS)
    return (np.arange(_LONGEST * _SIZE)[:, None] // _SIZE < width).astype(np.float32)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 12,
          batch: int = 64, rate: float = 0.004, seed: int = 5) -> ByteNetwork:
    """Fit a network to labelled windows by gradient descent with Adam steps."""
    rng = np.random.default_rng(seed)
    net = ByteNetwork.untrained(languages, rng)
    names = ("vectors", "filters", "bias", "dense", "offset")
    moments = {name: [np.zeros_like(getattr(net, name)) for _ in range(2)] for name in names}
    mask, step = _width_mask(), 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for rows in np.array_split(order, max(1, len(order) // batch)):
            x, y = windows[rows], labels[rows]
            responses, strongest = net.pooled(x)
            where = responses.argmax(axis=1)
            hidden = np.maximum(strongest + net.bias, 0)
            scores = hidden @ net.dense + net.offset
            scores = np.exp(scores - scores.max(axis=1, keepdims=True))
            error = scores / scores.sum(axis=1, keepdims=True)
            error[np.arange(len(x)), y] -= 1
            error /= len(x)
            back = (error @ net.dense.T) * (hidden > 0)
            bytes_seen = x[np.arange(len(x))[:, None, None], where[:, :, None] + np.arange(_LONGEST)]
            patches = net.vectors[bytes_seen].reshape(len(x), len(net.bias), -1)
            into = (back[:, :, None] * net.filters.T).reshape(-1, _SIZE)
            vectors = np.zeros_like(net.vectors)
            np.add.at(vectors, bytes_seen.reshape(-1), into)
            slopes = {"vectors": vectors, "filters": np.einsum("nf,nfk->kf", back, patches) * mask,
                      "bias": back.sum(axis=0), "dense": hidden.T @ error, "offset": error.sum(axis=0)}
            step += 1
            for name in names:
                first, second = moments[name]
                first += 0.1 * (slopes[name] - first)
                second += 0.001 * (slopes[name] ** 2 - second)
                getattr(net, name)[...] -= rate * (first / (1 - 0.9**step)) / (
                    np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return net


def cut_windows(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The text that each window of a block belongs to, and where the window starts in the block's bytes."""
    counts = np.maximum(1, -(-np.diff(block.offsets) // WINDOW))
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    return text, block.offsets[text] + place * WINDOW


def window_bytes(block: TextBlock, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The bytes of some windows, padded with zeros behind the end of their text."""
    at = starts[:, None] + np.arange(WINDOW)
    data = block.data if len(block.data) else np.zeros(1, np.uint8)
    return np.where(at < block.offsets[text + 1][:, None], data[np.minimum(at, len(data) - 1)], 0).astype(np.uint8)


def fit_network(labelled: DataFrame, texts_per_language: int = 500, windows_per_text: int = 3,
                most_texts: int = 100_000) -> ByteNetwork | None:
    """Train on a bounded sample of ``labelled`` (doc_id, text, lang); None if there is nothing to learn from.

    The sample holds texts of every language, chosen by a hash of doc_id: about ``texts_per_language``
    of each, or fewer where there are so many languages that these would be over ``most_texts``.  Of
    each text it takes up to ``windows_per_text`` windows spread over it.
    """
    usable = labelled.where("lang is not null and text is not null and length(text) > 0")
    counts = written(usable.groupBy("lang").count())
    languages = sorted(row["lang"] for row in counts.select("lang").collect())
    if not languages:
        return None
    wanted = min(texts_per_language, max(1, most_texts // len(languages)))
    chance = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("sample")), 11)) / F.lit(2.0**53)
    starts = F.transform(F.sequence(F.lit(0), F.lit(windows_per_text - 1)), lambda i: (
        F.floor(i * F.greatest(F.length("text") - WINDOW, F.lit(0)) / max(1, windows_per_text - 1)) + 1).cast("int"))
    cuts = F.array_distinct(F.transform(starts, lambda at: F.substring(F.col("text"), at, F.lit(WINDOW))))
    rows = usable.select("doc_id", "lang", "text").join(counts, "lang").where(chance * F.col("count") < wanted) \
        .select("doc_id", "lang", cuts.alias("cuts")).limit(2 * wanted * len(languages)).collect()
    rows = sorted(rows, key=lambda r: (r["doc_id"] is None, r["doc_id"], r["cuts"]))
    texts = [(cut.encode()[:WINDOW], r["lang"]) for r in rows for cut in r["cuts"]]
    texts += [(text[:len(text) // 6], lang) for text, lang in texts[::3]]  # short texts exist as well
    windows = np.zeros((len(texts), WINDOW), np.uint8)
    for row, (text, _) in zip(windows, texts, strict=True):
        row[:len(text)] = np.frombuffer(text, np.uint8)
    places = {lang: i for i, lang in enumerate(languages)}
    return train(windows, np.array([places[lang] for _, lang in texts]), languages)


def _predicted(texts: pa.Array, network: ByteNetwork) -> Iterator[tuple[int, list[str], np.ndarray]]:
    """Blocks of consecutive texts: the first one's place, and the language and score of each."""
    for block in text_blocks(texts):
        text, starts = cut_windows(block)
        mean = np.zeros((len(block), len(network.languages)))
        for i in range(0, len(text), 128):
            some = slice(i, i + 128)
            np.add.at(mean, text[some], network.probabilities(window_bytes(block, text[some], starts[some])))
        mean /= np.bincount(text, minlength=len(block))[:, None]
        best = mean.argmax(axis=1)
        known = np.diff(block.offsets) > 0
        score = np.where(known, np.clip(mean[np.arange(len(best)), best], 0, 1), 0.0)
        yield block.first, [network.languages[i] if ok else UNKNOWN for i, ok in zip(best, known, strict=True)], score


def predict_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """The language of every whole text: doc_id, lang_pred and score (its mean probability).

    Texts that are null, empty or without any letter get ``und`` and score 0, as do all texts if
    there is no network.  Every row of ``docs`` gives one row, repeated rows included; columns
    other than doc_id and text are ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, languages, score in _predicted(batch.column(1), network):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(score)), pa.array(languages),
                                                  pa.array(score)], schema=schema)

    readable = F.when(F.col("text").rlike(r"\p{L}"), F.col("text").cast("string"))
    slim = docs.select(F.col("doc_id").cast("long"), readable.alias("text"))
    if network is None:
        return slim.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return slim.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def readable_documents(docs: DataFrame, network: ByteNetwork | None, least_score: float) -> DataFrame:
    """The rows of ``docs`` whose text has letters and a language of at least ``least_score``, with all their columns.

    Every row is judged by its own text, whatever its doc_id.  Without a network, letters are enough.
    """
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if network is None:
        return docs.where(letters)
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents, spelled = batch.columns
            texts = pc.if_else(spelled, documents.field(place), None)
            score = np.concatenate([s for _, _, s in _predicted(texts, network)]) if len(texts) else np.zeros(0)
            good = pc.and_(spelled, pa.array(score >= least_score))
            yield pa.RecordBatch.from_arrays([documents.filter(good)], schema=pa.schema([batch.schema.field(0)]))

    whole = docs.select(F.struct("*").alias("document"), letters.alias("spelled"))
    return whole.mapInArrow(keep, whole.select("document").schema).select("document.*")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure accuracy on: a third, by checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all ``documents``, learnt from those that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    network = fit_network(docs.where(~held_out(F.col("doc_id"))))
    return predict_languages(docs, network).select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                                                   "lang_pred", "score")

"""Personal data in texts: exact patterns, widened by a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers that are written
out in full.  Other mentions of digits or addresses are uncertain: the second mention of a phone
number may lack its country code.  All mentions of a document form a chain; mentions of one value
are linked across any distance through a node that stands for the value.  Message passing over
chain and links gives each mention the probability of every kind, so that equal things get equal
labels.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
_LABELS = ("other", *KINDS)
# The digit patterns start at the first digit of a run: later starts in the same run match no more.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: What else may be personal data: seven digits or more with separators, standing alone.
_NUMBERISH = re.compile(r"(?<![\w.@/=+-])\+?\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,}(?![\w@/=-])")
_DIGITS = re.compile(r"[0-9]+")

Span = tuple[int, int, str]


def _luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            free = found.end()
            yield start, free, "email"
        at = text.find("@", max(at + 1, free))


def base_spans(text: str) -> list[Span]:
    """All spans that the four patterns find, by start and then in the order of KINDS."""
    spans = list(_emails(text)) if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), m.end(), "ip"))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            spans.append((m.start(), m.end(), "card"))
    if "+" in text:
        spans.extend((m.start(), m.end(), "phone") for m in _PHONE.finditer(text)
                     if 10 <= sum(map(len, _DIGITS.findall(m[0]))) <= 15)
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


@dataclass(frozen=True)
class Mention:
    """A stretch of text that may be personal data; ``label`` is -1 where no pattern decides."""

    start: int
    end: int
    features: tuple[int, ...]
    same: str
    label: int


_FEATURES = 40
#: How much less likely personal data is where no pattern matches, in log odds: about what one look-alike adds.
_DOUBT = 6.0
_SKIP = 10.0


def mentions(text: str, spans: list[Span]) -> list[Mention]:
    """The chain of mentions of a text: what the patterns found and what else looks alike.

    Features describe the digits and separators and the word before, but not the country code
    sign, which the patterns use up: a mention without it must still be recognisable.
    """
    found = {(a, b): _LABELS.index(kind) for a, b, kind in spans}
    taken = sorted(found)
    starts = [a for a, _ in taken]
    for m in _NUMBERISH.finditer(text):
        near = bisect_right(starts, m.end() - 1)
        if all(taken[i][1] <= m.start() for i in range(max(0, near - 2), near)):
            found.setdefault(m.span(), -1)
    out = []
    for (a, b), label in sorted(found.items()):
        shown = text[a:b]
        digits = "".join(_DIGITS.findall(shown))
        before = text[max(0, a - 24):a].split()[-1:]
        word = int(hashlib.md5(before[0].lower().encode()).hexdigest()[:4], 16) % 8 if before else 8
        features = (0, 1 + min(19, len(digits)), 21 + min(3, shown.count(".")), 25 + ("@" in shown),
                    27 + ("(" in shown), 29 + (" " in shown or "-" in shown), 31 + word)
        same = shown.lower() if "@" in shown else digits[-7:]
        out.append(Mention(a, b, features, same, label))
    return out


@dataclass
class SkipChain:
    """Log-linear weights: of features by label, of neighbouring labels, and of equal labels for look-alikes."""

    unary: np.ndarray
    chain: np.ndarray
    skip: float

    def potentials(self, line: list[Mention]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The field of a document: scores of each node's labels, linked nodes, and scores of each link's labels.

        The first nodes are the mentions.  Every value that is repeated and undecided somewhere has
        one more node, which all its mentions are linked to, so that distance doesn't matter.
        Repeats of a value aren't independent evidence: its undecided mentions share one vote, and
        the doubt counts once for all of them.
        """
        n, k = len(line), len(_LABELS)
        groups: dict[str, list[int]] = defaultdict(list)
        for i, m in enumerate(line):
            groups[m.same].append(i)
        vote, own, shared = np.ones(n), np.zeros((n, k)), []
        links, scores = [], []
        for members in groups.values():
            undecided = [i for i in members if line[i].label < 0]
            vote[undecided] = 1 / max(1, len(undecided))
            if undecided and len(members) > 1:
                links += [(i, n + len(shared)) for i in members]
                scores += [np.eye(k) * self.skip] * len(members)
                shared.append(np.eye(k)[0] * _DOUBT)
            else:
                own[undecided, 0] = _DOUBT
        for i, m in enumerate(line):
            if m.label >= 0:
                own[i] = np.where(np.arange(k) == m.label, 0.0, -50.0)
            else:
                own[i] += vote[i] * np.log(_softmax(self.unary[:, list(m.features)].sum(axis=1)) + 1e-6)
            if i and m.same != line[i - 1].same:
                links.append((i - 1, i))
                scores.append(self.chain * min(vote[i - 1], vote[i]))
        return np.vstack([own, *shared]), np.array(links, int).reshape(-1, 2), np.array(scores).reshape(-1, k, k)

    def label_probabilities(self, line: list[Mention], rounds: int = 100) -> np.ndarray:
        """Loopy sum-product message passing, until messages settle; mentions that a pattern decided keep their label."""
        own, links, pair = self.potentials(line)
        a, b = links.T
        to_b, to_a = np.zeros((len(links), len(_LABELS))), np.zeros((len(links), len(_LABELS)))
        belief = own
        for _ in range(rounds if len(links) else 0):
            new_b = np.logaddexp.reduce(pair + (belief[a] - to_a)[:, :, None], axis=1)
            new_a = np.logaddexp.reduce(pair + (belief[b] - to_b)[:, None, :], axis=2)
            new_b = 0.5 * to_b + 0.5 * (new_b - new_b.max(axis=1, keepdims=True))
            new_a = 0.5 * to_a + 0.5 * (new_a - new_a.max(axis=1, keepdims=True))
            change = max(np.abs(new_b - to_b).max(), np.abs(new_a - to_a).max())
            to_b, to_a, belief = new_b, new_a, own.copy()
            np.add.at(belief, b, to_b)
            np.add.at(belief, a, to_a)
            if change < 1e-5:
                break
        return _softmax(belief[:len(line)])


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


def fit_chain(lines: list[list[Mention]], steps: int = 200, rate: float = 0.5) -> SkipChain:
    """Maximise the pseudo-likelihood of the mentions that a pattern decided, given those around them."""
    k = len(_LABELS)
    model = SkipChain(np.zeros((k, _FEATURES)), np.zeros((k, k)), _SKIP)
    x, y, before, after, alike = [], [], [], [], []
    for line in lines:
        line = [m for m in line if m.label >= 0]
        groups: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(k))
        for m in line:
            groups[m.same][m.label] += 1
        around = [np.zeros(k), *np.eye(k)[[m.label for m in line]], np.zeros(k)]
        for i, m in enumerate(line):
            x.append(np.isin(np.arange(_FEATURES), m.features).astype(float))
            y.append(m.label)
            before.append(around[i])
            after.append(around[i + 2])
            alike.append(np.minimum(groups[m.same] - around[i + 1], 1))
    if not x:
        return model
    x, before, after, alike = (np.array(v) for v in (x, before, after, alike))
    for _ in range(steps):
        scores = x @ model.unary.T + before @ model.chain + after @ model.chain.T + model.skip * alike
        error = np.eye(k)[y] - _softmax(scores)
        model.unary += rate * (error.T @ x / len(x) - 1e-3 * model.unary)
        model.chain += rate * ((before.T @ error + error.T @ after) / len(x) - 1e-2 * model.chain)
        model.skip += rate * ((error * alike).sum() / len(x) - 1e-3 * (model.skip - _SKIP))
    return model


def find_spans(text: str, model: SkipChain, least: float = 0.9) -> tuple[list[Span], list[Span]]:
    """The spans of the patterns alone, and all spans: with those of at least probability ``least``."""
    base = base_spans(text)
    line = mentions(text, base)
    if all(m.label >= 0 for m in line):
        return base, base
    added = []
    for m, chances in zip(line, model.label_probabilities(line), strict=True):
        best = int(chances.argmax())
        if m.label < 0 and best and chances[best] >= least:
            added.append((m.start, m.end, _LABELS[best]))
    return base, sorted(base + added, key=lambda s: (s[0], KINDS.index(s[2])))


def learn_from(docs: DataFrame, texts: int = 2000) -> SkipChain:
    """Fit the field on the ``texts`` documents that come first by a hash of their id, of those with digits or ``@``.

    Fitting reads up to 20,000 characters of each; finding reads all of every text.
    """
    likely = docs.where(F.col("text").rlike("[0-9]{3}|@")).withColumn("sample_order", F.xxhash64("doc_id", F.lit("sample")))
    first = likely.select("sample_order").orderBy("sample_order").limit(texts).agg(F.max("sample_order")).first()[0]
    rows = likely.where(F.col("sample_order") <= first).select(F.substring("text", 1, 20000).alias("text")) \
        .limit(2 * texts).collect() if first is not None else []
    rows.sort()
    return fit_chain([line for r in rows if (line := mentions(r["text"], base_spans(r["text"])))])


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)


def _masked(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in angle brackets; overlapping spans give one mark."""
    out, at = [], 0
    for a, b, kind in spans:
        if a >= at:
            out += [text[at:a], f"<{kind}>"]
        at = max(at, b)
    return "".join([*out, text[at:]])


def _find(texts: pa.Array, model: SkipChain) -> Iterator[tuple[int, str, list[Span], list[Span]]]:
    """Row, text, pattern spans and all spans of those texts that have any."""
    likely = pc.fill_null(pc.match_substring_regex(texts, "[0-9@]"), False)
    for row in np.flatnonzero(likely.to_numpy(zero_copy_only=False)):
        text = texts[row].as_py()
        base, spans = find_spans(text, model)
        if spans:
            yield int(row), text, base, spans


def find_private_data(docs: DataFrame, model: SkipChain) -> DataFrame:
    """Personal data in every whole text: one row for each row of ``docs``.

    Returns doc_id, the number of spans the patterns found of each kind (n_email, n_ip, n_card,
    n_phone), base_sha256 (over the list of these spans) and spans (all spans, as
    ``kind:start:end`` in code points).  A null text counts as an empty one.  Repeated rows stay
    repeated; other columns are ignored.
    """
    names = [f"n_{kind}" for kind in KINDS]
    schema = pa.schema([("doc_id", pa.int64()), *[(name, pa.int64()) for name in names],
                        ("base_sha256", pa.string()), ("spans", pa.string())])
    nothing = hashlib.sha256(b"").hexdigest()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.zeros((batch.num_rows, len(KINDS)), np.int64)
            digests, listed = [nothing] * batch.num_rows, [""] * batch.num_rows
            for row, _, base, spans in _find(batch.column(1), model):
                for _, _, kind in base:
                    counts[row, KINDS.index(kind)] += 1
                digests[row] = hashlib.sha256(_listed(base).encode()).hexdigest()
                listed[row] = _listed(spans)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, counts.T), pa.array(digests),
                                              pa.array(listed)], schema=schema)

    declared = ", ".join(["doc_id long", *[f"{name} long" for name in names], "base_sha256 string", "spans string"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(find, declared)


def masked_documents(docs: DataFrame, model: SkipChain) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind; null texts stay null, all else stays as it is."""
    place = docs.columns.index("text")

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place)
            changed = {row: _masked(text, spans) for row, text, _, spans in _find(texts, model)}
            if changed:
                rows = np.zeros(len(texts), bool)
                rows[list(changed)] = True
                texts = pc.replace_with_mask(texts, pa.array(rows), pa.array(list(changed.values()), texts.type))
            yield pa.RecordBatch.from_arrays([*batch.columns[:place], texts, *batch.columns[place + 1:]],
                                             schema=batch.schema)

    return docs.mapInArrow(mask, docs.schema)


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return find_private_data(docs, learn_from(docs))

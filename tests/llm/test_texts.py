"""Operators on texts against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from logferry.llm import bpe, language, mixing, near_copies, private_data, repeated_passages, token_totals
from tests.llm.conftest import DOCS, documents

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("aeilnorst", k=rng.randint(1, 7))) for _ in range(words)]


def test_tokens_equal_the_tiktoken_library(spark, odd_documents):
    with open(bpe.rank_file(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    known = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    texts = ["".join(rng.choices(["'s", "'", "ll", " ", "\n", "a", "the", "9", "日", "!", "\u0085"], k=30))
             for _ in range(300)] + ["ab" * 2000]
    docs = documents(spark, list(enumerate(texts, 10))).unionByName(odd_documents)
    got = bpe.encode_texts(docs, bpe.rank_file(), with_ids=True).collect()
    want = sorted((known.encode_ordinary(r["text"] or ""), sha((r["text"] or "").encode())) for r in docs.collect())
    assert sorted((r["token_ids"], r["decoded_sha256"]) for r in got) == want
    assert all(r["n_tokens"] == len(r["token_ids"]) and r["ids_sha256"] == sha(
        np.array(r["token_ids"], "<u4").tobytes()) for r in got)


def test_repeated_passages_equal_a_search_through_all_windows(spark, odd_documents):
    shared = prose(1, 45)
    rng = random.Random(4)
    texts = {i: " ".join([*prose(i, rng.randint(0, 60)), *shared[rng.randint(0, 20):rng.randint(22, 45)],
                          *["so"] * rng.randint(0, 50), *prose(i + 999, 9)]) for i in range(10, 60)}
    seen, want = set(), {}
    for i, text in sorted(texts.items()):
        words, gone = text.split(), set()
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        kept = " ".join(w for at, w in enumerate(words) if at not in gone)
        want[i] = (len(words), len(gone), sha(kept.encode()), kept)
    got = repeated_passages.remove_repeats(documents(spark, list(texts.items())), with_text=True).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want
    odd = {r["doc_id"]: r for r in repeated_passages.remove_repeats(odd_documents).collect()}
    assert odd[1]["n_words"] == odd[2]["n_words"] == odd[3]["n_words"] == 0
    assert odd[5]["n_removed"] == 59999 and odd[4]["n_removed"] == 0
    assert repeated_passages.remove_repeats(spark.createDataFrame([], DOCS)).count() == 0


def test_passages_that_agree_in_half_their_hash_stay(spark):
    line = "all rights reserved by the owners of this page who can be asked for leave to copy"
    ends = ["44 54 4", "21 33 18", "46 1 12", "22 45 21"]  # two pairs with equal upper halves of their window's hash
    docs = documents(spark, [(i, f"{line} {end}") for i, end in enumerate([*ends, ends[1]])])
    got = repeated_passages.remove_repeats(docs.repartitionByRange(5, "doc_id")).collect()
    assert {r["doc_id"]: r["n_removed"] for r in got} == {0: 0, 1: 0, 2: 0, 3: 0, 4: 20}


def test_near_copies_equal_a_comparison_of_all_pairs(spark, odd_documents):
    rng, texts = random.Random(3), {}
    for group in range(12):
        words = prose(group, 120)
        for copy in range(6):
            changed = [w if rng.random() > 0.006 * copy else "new" for w in words]
            texts[group * 10 + copy + 10] = " ".join(changed)
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(116)} for i, t in texts.items()}
    want = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            for j in texts:
                if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                    want[i] = want[j] = min(want[i], want[j])
    got = near_copies.near_copies(documents(spark, list(texts.items()))).collect()
    assert sum(r["class_id"] != want[r["doc_id"]] for r in got) <= 2
    assert all(r["kept"] == (r["doc_id"] == r["class_id"]) for r in got)
    odd = near_copies.near_copies(odd_documents)
    assert odd.count() == 8 and odd.where("kept").count() == 8
    assert near_copies.near_copies(spark.createDataFrame([], DOCS)).count() == 0


def test_near_copies_are_found_however_often_lines_repeat(spark):
    texts = {}
    for i in range(0, 120, 2):
        words = prose(i, 200)
        texts[i] = " ".join(words)
        texts[i + 1] = " ".join(words[:60] * 100 + words[60:190] + prose(i + 1, 10))
    got = near_copies.near_copies(documents(spark, list(texts.items()))).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == {i: i - i % 2 for i in texts}


def test_languages_are_told_apart_on_unseen_texts(spark, odd_documents):
    """Three made-up languages with letters of their own."""
    rng = random.Random(5)
    letters = {"aa": "abcde the ", "bb": "fghij und ", "cc": "élmno que "}
    docs = documents(spark, [(i, "".join(rng.choices(letters[lang], k=300)), lang) for i in range(10, 130)
                             for lang in [list(letters)[i % 3]]])
    network = language.fit_network(docs.where(~language.held_out(F.col("doc_id"))), texts_per_language=60)
    unseen = docs.where(language.held_out(F.col("doc_id"))).select("doc_id", "lang")
    right = language.predict_languages(docs, network).join(unseen, "doc_id").select(F.avg((
        F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.9
    many = documents(spark, [(i, f"text {i}", f"l{i // 2}") for i in range(600)])
    assert len(language.fit_network(many, texts_per_language=1, windows_per_text=2).languages) == 300
    odd = language.predict_languages(odd_documents, network).collect()
    assert len(odd) == 8 and {r["doc_id"] for r in odd if r["lang_pred"] == "und"} == {1, 2, 3}
    assert all(0 <= r["score"] <= 1 for r in odd)
    assert language.fit_network(spark.createDataFrame([], DOCS)) is None
    assert {r["lang_pred"] for r in language.predict_languages(odd_documents, None).collect()} == {"und"}


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """The four patterns as they are defined, without any shortcut."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(d[::-1])) % 10 == 0
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    return [(m.start(), m.end(), kind) for kind, rule, fits in rules for m in re.finditer(rule, text) if fits(m)]


def test_private_data(spark, odd_documents):
    """Made-up numbers and addresses."""
    rng = random.Random(6)
    for _ in range(5000):
        text = "".join(rng.choices("01234559@@..+- ()a%é1127", k=rng.randint(1, 60)))
        assert sorted(private_data.base_spans(text)) == sorted(plain_spans(text))
    texts = [f"ring +1 (456) 555-{2000 + i} or 456 555-{2000 + i}, card 4337166598464399" for i in range(40)]
    docs = documents(spark, [*enumerate(texts, 10), (90, "only 456 555-2000 here, version 2.0.1")])
    model = private_data.learn_from(docs)
    got = {r["doc_id"]: r for r in private_data.find_private_data(docs, model).collect()}
    assert got[10]["n_phone"] == got[10]["n_card"] == 1 and got[10]["spans"].count("phone") == 2
    assert got[90]["spans"] == ""
    masked = private_data.masked_documents(docs, model)
    assert masked.columns == docs.columns
    assert masked.where("doc_id = 10").first()["text"] == "ring <phone> or <phone>, card <card>"
    odd = private_data.find_private_data(odd_documents, private_data.learn_from(odd_documents)).collect()
    assert len(odd) == 8 and {r["spans"] for r in odd} == {""}


@pytest.fixture(scope="module")
def phone_model():
    """Learnt from made-up numbers and addresses."""
    texts = [f"ring +1 (456) 555-{2000 + i} or mail me{i}@a.example, card 4337166598464399, host 10.0.0.{i}"
             for i in range(40)]
    return private_data.fit_chain([private_data.mentions(t, private_data.base_spans(t)) for t in texts])


@pytest.mark.parametrize("between", [" or ", " then 10.0.0.7 and ", " order 7654321, ", " id 8812345678 and 99123456 "])
def test_repeated_numbers_are_found_however_often(phone_model, between):
    """A made-up number, written once with its country code and then many times without it."""
    for times in [*range(1, 12), 50, 400]:
        text = "ring +1 (456) 555-2001" + f"{between}456 555-2001" * times
        _, spans = private_data.find_spans(text, phone_model)
        assert sum(text[a:b].endswith("555-2001") and kind == "phone" for a, b, kind in spans) == times + 1
        assert all(text[a:b].endswith("555-2001") or kind == "ip" for a, b, kind in spans)
        alone = f"{between}456 555-2001" * times
        base, spans = private_data.find_spans(alone, phone_model)
        assert spans == base


def test_message_passing_equals_enumeration(phone_model):
    """Probabilities of short chains with made-up numbers, against the sum over all labellings."""
    for text in ["ring +1 (456) 555-2001 or 456 555-2001 or 456 555-2001", "456 555-2001, 10.0.0.1, 7654321 and 12345678"]:
        line = private_data.mentions(text, private_data.base_spans(text))
        own, links, pair = phone_model.potentials(line)
        want = np.zeros_like(own)
        for labels in itertools.product(range(own.shape[1]), repeat=len(own)):
            score = sum(own[i, x] for i, x in enumerate(labels)) + sum(
                scores[labels[a], labels[b]] for (a, b), scores in zip(links, pair, strict=True))
            want[range(len(own)), labels] += np.exp(score)
        want = (want / want.sum(axis=1, keepdims=True))[:len(line)]
        assert np.abs(phone_model.label_probabilities(line) - want).max() < 1e-3


@pytest.mark.parametrize("share", [1.5, 0.4])
def test_mix_reaches_its_targets(spark, odd_documents, share):
    rng = random.Random(7)
    docs = documents(spark, [(i, " ".join(prose(i, rng.randint(0, 30))), "en", rng.choice([None, "a", "b", "c", "d"]))
                             for i in range(10, 900)])
    rows = mixing.mix_sources(docs, share=share).collect()
    sources = {r["doc_id"]: r["source"] for r in docs.collect()}
    size, target, taken = {}, {}, {}
    for r in rows:
        source = sources[r["doc_id"]]
        size[source], target[source] = r["source_size"], r["target"]
        taken[source] = taken.get(source, 0) + r["taken"]
        assert r["taken"] <= 2 * r["size"]
    want, left = {}, sorted(size, key=lambda s: (s is None, s))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(left)}
    while True:  # share out, fix what is above its limit, and share out the rest again
        rest = share * sum(size.values()) - sum(want.values())
        even = {s: rest * weights[s] / sum(weights[x] for x in left) for s in left}
        above = [s for s in left if even[s] > 2 * size[s]]
        if not above:
            break
        want |= {s: 2 * size[s] for s in above}
        left = [s for s in left if s not in above]
    assert target == pytest.approx(want | even)
    assert all(abs(taken[s] - target[s]) <= 15 for s in taken)
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(5), share=share).collect())
    assert mixing.mix_sources(odd_documents).count() == 8
    assert mixing.mix_sources(spark.createDataFrame([], DOCS)).count() == 0


def test_mix_goes_on_after_a_document_that_does_not_fit(spark):
    docs = documents(spark, [(100 * s + i, "word " * (1200 if i == 0 else 900 if i == 1 else 20), "en", f"s{s:02}")
                             for s in range(20) for i in range(100)])
    taken = {}
    for r in mixing.mix_sources(docs, weights=(1,), share=0.25).collect():
        assert r["target"] == pytest.approx(1015)
        taken[r["doc_id"] // 100] = taken.get(r["doc_id"] // 100, 0) + r["taken"]
    assert len(taken) == 20 and all(abs(t - 1015) <= 20 for t in taken.values())


def test_token_totals_follow_changes_and_commit_once(spark, scratch, odd_documents):
    totals = token_totals.TokenTotals(spark, f"{scratch}/totals")
    assert totals.totals().count() == 0
    docs = documents(spark, [(10, "one two", "en", "a"), (11, "three", "en", "a"), (12, "four", None, None)])
    count = lambda rows: token_totals.count_tokens(rows, bpe.rank_file(), "v1")
    assert totals.commit("load", count(docs)) and not totals.commit("load", count(docs))
    read = lambda: {(r["source"], r["lang"]): (r["documents"], r["tokens"]) for r in totals.totals().collect()}
    assert read()[("a", "en")][0] == 2 and read()[(None, None)][0] == 1
    edited = documents(spark, [(11, "three more words", "en", "a")])
    totals.commit("edit", token_totals.revised(count(docs.where("doc_id = 11")), count(edited)))
    totals.commit("drop", token_totals.removed(count(docs.where("doc_id = 12"))))
    whole = count(docs.where("doc_id = 10").unionByName(edited)).agg(F.sum("tokens")).first()[0]
    assert read() == {("a", "en"): (2, whole)}
    assert totals.commit("odd", count(odd_documents)) and totals.totals().agg(F.sum("documents")).first()[0] == 10
    assert os.listdir(f"{scratch}/totals")

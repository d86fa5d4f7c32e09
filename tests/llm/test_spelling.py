"""Spelling groups equal a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from logferry.llm import spelling
from tests.llm.conftest import documents


def _near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[i:] == b[i + 1:] or (len(a) == len(b) and a[i + 1:] == b[i + 1:])


def _expected(counts, ratio=10):
    forms, rows = {}, {}
    for word, n in counts.items():
        near = sorted((-counts[other], other) for other in counts if _near(word, other))
        if near and -near[0][0] >= ratio * n:
            forms[word] = near[0][1]
        rows[word] = (n, len(near))
    out = set()
    for word, (n, near) in rows.items():
        root = word
        while root in forms:
            root = forms[root]
        out.add((word, forms.get(word), root, n, near, counts.get(forms.get(word))))
    return out


def _made_up_counts():
    """Words of two to twelve letters from small alphabets, so that many are near, with steep counts."""
    random.seed(5)
    words = {"".join(random.choices("abé", k=random.choice((7, 8, 9)))) for _ in range(600)}
    words |= {w[:i] + c + w[i + d:] for w in list(words)[:200] for i, c, d in ((3, "z", 1), (0, "", 1), (len(w), "a", 0), (4, "ba", 1))}
    words |= {"aa", "a", "ab", "b", "xxxxxxxxxxxxx", "xxxxxxxxxxxxxx", "x" * 5000, "x" * 5001}
    return {word: int(10 ** random.uniform(0, 5)) for word in words}


def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    counts = _made_up_counts()
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    expected = _expected(counts)
    assert {tuple(r) for r in spelling.group_spellings(words).collect()} == expected
    assert any(form != root for _, form, root, *_ in expected if form)
    # Blocks so small that many halves are spread over several of them.
    wanted = {(w, near) for w, _, _, _, near, _ in expected if near}
    assert {(r["word"], r["n_near"]) for r in spelling.nearest_words(words, block_entries=20).collect()} == wanted


def test_words_of_texts(spark, odd_documents):
    rows = [(number, "Straßenbahn ÉCOLESUP ×÷abcdefgh don't separated-words Separated 𝒳wordword " * 9) for number in range(40)]
    docs = odd_documents.unionByName(documents(spark, rows))
    expected = Counter()
    for row in docs.collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", row["text"] or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            chance = zlib.crc32(f"{'' if row['doc_id'] is None else row['doc_id']}:{run}".encode())
            at = chance % len(run)
            word = run[:at] + run[at + 1:] if chance % 31 == 0 else run
            if len(word) >= 7:
                expected[word] += 1
    assert {r["word"]: r["n"] for r in spelling.corpus_words(docs).collect()} == expected
    assert "Écolesup" in expected and "écolesup" not in expected


def test_no_words_give_no_rows(spark, odd_documents):
    assert spelling.group_spellings(spelling.corpus_words(odd_documents.limit(0))).count() == 0

"""The filter audit equals a run of every order, document by document."""

from __future__ import annotations

import re
from itertools import permutations

from logferry.llm import filter_audit
from tests.llm.conftest import documents

MARKS = "doc_id long, quality int, toxic int, source string"


def _fails(doc_id, text, all_texts):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
             "E": any(other == text and number < doc_id for number, other in all_texts)}
    return {name for name, failed in tests.items() if failed}


def _expected(rows, good, toxic):
    texts = [(r[0], r[1] or "") for r in rows]
    out = {}
    for part in {r[3] or "" for r in rows}:
        docs = [(r[0], _fails(r[0], r[1] or "", texts)) for r in rows if (r[3] or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d, fails in left if name in fails]
                left = [(d, fails) for d, fails in left if name not in fails]
                shapley[name] += len(gone)
                out[part, order, step] = [
                    len(left), len(gone), sum(name in f for _, f in docs) - len(gone), sum(f == {name} for _, f in docs),
                    len(set(gone) & good), len(set(gone) & toxic)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return out


def test_audit_equals_running_every_order(spark):
    plain = " ".join(f"w{i}é" for i in range(60))  # made-up texts, each failing other filters
    rows = [(1, plain, None, "a"), (2, plain, None, "b"), (3, plain + " #", None, "a"), (4, "Short", None, "a"),
            (5, None, None, None), (6, "", None, "a"), (7, "word " * 90, None, ""), (8, plain.upper(), None, "b"),
            (9, "x|" * 40000, None, "b"), (10, "Short", None, None), (11, "word \x85 x " * 30, None, "b")]
    labels = spark.createDataFrame([(2, 1, 0, "x"), (3, 1, 1, "x"), (4, None, 1, "x"), (4, None, None, "x"), (99, 1, 1, "x")], MARKS)
    report = filter_audit.audit_orders(filter_audit.count_failures(documents(spark, rows), labels)).collect()
    got = {tuple(r)[:3]: list(r)[3:] for r in report}
    assert len(got) == len(report) == 3 * 600
    assert got == _expected(rows, {2, 3}, {3, 4})


def test_wide_fields_hold_large_counts(spark):
    counts = spark.createDataFrame([("p", 31, True, False, 2**40)] * 3 + [("p", 0, False, False, 5)],
                                   "part string, fails int, good boolean, toxic boolean, documents long")
    for row in filter_audit.audit_orders(counts).collect():
        assert row["removed"] == row["good_lost"] == (3 * 2**40 if row["step"] == 1 else 0) and row["kept"] == 5


def test_odd_and_empty_tables(spark, odd_documents):
    labels = spark.createDataFrame([], MARKS)
    report = filter_audit.audit_orders(filter_audit.count_failures(odd_documents, labels))
    first = report.where("step = 1").groupBy("filter_order").sum("kept", "removed").first()
    assert first[1] + first[2] == odd_documents.count()
    assert filter_audit.audit_orders(filter_audit.count_failures(odd_documents.limit(0), labels)).count() == 0

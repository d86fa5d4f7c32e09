"""Documents looked up through the table of bits are those that a join over all documents finds."""

from __future__ import annotations

import pytest

from logferry.llm import mixing, near_copies, sieve
from tests.llm.conftest import documents


@pytest.mark.parametrize("words", [sieve.WORDS, 4])
def test_listed_documents_are_never_passed_over(spark, odd_documents, monkeypatch, words):
    monkeypatch.setattr(sieve, "WORDS", words)
    docs = odd_documents.unionByName(documents(spark, [(number, "text") for number in range(100, 2000)]))
    listed = spark.createDataFrame([(None,), (4,), (4,), (-1,), *[(number,) for number in range(500, 700)]], "id long")
    may, others = sieve.separate(docs, listed)
    assert may.columns == others.columns == docs.columns
    assert sorted(may.union(others).collect(), key=str) == sorted(docs.collect(), key=str)
    ids = [r["doc_id"] for r in may.collect()]
    assert {None, 4, *range(500, 700)} <= set(ids) and (words == 4 or len(ids) < 250)


def test_mix_takes_documents_as_often_as_planned(spark, odd_documents):
    rows = [(number, "word " * (number % 70 + 1), None, "abc"[number % 3]) for number in range(100, 700)]
    docs = odd_documents.unionByName(documents(spark, rows))
    quality = spark.createDataFrame([(number, 20.0 if number % 4 else 0.05) for number in range(100, 700, 2)], "doc_id long, weight double")
    planned = mixing.mix_sources(docs, quality).where("size > 0").groupBy("doc_id").agg({"taken": "sum"})
    taken = mixing.mixed_documents(docs, quality)
    assert taken.columns == docs.columns
    sizes = taken.selectExpr("doc_id", "size(split(trim(text), '[ \\n\\t]+')) as size", "trim(text) as text").where("text != '' and coalesce(doc_id, 0) != 3")
    assert {tuple(r) for r in sizes.groupBy("doc_id").agg({"size": "sum"}).collect()} == {tuple(r) for r in planned.where("`sum(taken)` > 0").collect()}


def test_first_of_each_class_keeps_every_other_row(spark, odd_documents):
    base = " ".join(f"word{i}" for i in range(200))
    rows = [(number, base + f" {number}") for number in range(100, 140)] + [(number, f"{number} " * 30) for number in range(200, 260)]
    docs = odd_documents.unionByName(documents(spark, [*rows, (300, base + " 100")]))
    kept = near_copies.first_of_each_class(docs)
    classes = near_copies.near_copies(docs).where("kept or digest is null or doc_id is null").selectExpr("doc_id").distinct()
    assert {r[0] for r in kept.select("doc_id").collect()} == {r[0] for r in classes.collect()}
    assert kept.where("doc_id between 100 and 140 or doc_id = 300").count() == 1 and kept.where("doc_id = 4").count() == 1

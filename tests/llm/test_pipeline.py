"""The stages of the corpus pipeline, one by one and together, on texts made up for the tests."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.conftest import documents
from tests.llm.test_texts import prose


@pytest.fixture()
def corpus(spark, odd_documents, scratch):
    """Sixty texts with a near copy of each tenth, a contact line, odd rows, and labels for some."""
    texts = {i: " ".join(prose(i, 80)) for i in range(10, 70)}
    rows = [(i, t, "aa", "web" if i % 3 else "books") for i, t in texts.items()]
    rows += [(100 + i, texts[i] + " end", "aa", "web") for i in range(10, 70, 10)]
    rows += [(200, "write to someone@example.org " + " ".join(prose(200, 60)), "aa", "web")]
    docs = documents(spark, rows).unionByName(odd_documents)
    docs = docs.selectExpr("*", "length(text) as n_chars", "1 as times", "true as spelled", "'z' as copy", "0 as kept")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(10, 1, 0), (11, 0, 0), (None, None, None)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{scratch}/labels.parquet")
    return spark.read.parquet(f"{scratch}/documents.parquet"), scratch


def test_stages_decide_by_each_row(spark, corpus):
    docs, folder = corpus
    ids = lambda rows: sorted((r["doc_id"] for r in rows.collect()), key=lambda i: (i is None, i))
    readable = corpus_pipeline.keep_readable(spark, docs, folder)
    assert set(ids(docs)) - set(ids(readable)) == {1, 2, 3} and readable.columns == docs.columns
    single = corpus_pipeline.drop_near_copies(spark, docs, folder)
    assert single.columns == docs.columns
    assert ids(single) == [1, 2, 3, 4, 5, 6, *range(10, 70), 200, None]
    masked = corpus_pipeline.mask_private_data(spark, docs, folder)
    assert masked.columns == docs.columns
    assert masked.where("doc_id = 200").first()["text"].startswith("write to <email> ")
    mixed = corpus_pipeline.mix_by_weight(spark, docs, folder)
    assert mixed.columns == docs.columns and set(ids(mixed)) <= set(ids(docs))


def test_texts_that_share_a_doc_id_are_judged_alone(spark):
    copied, other = " ".join(prose(1, 50)), " ".join(prose(2, 50))
    docs = documents(spark, [(1, copied), (2, copied), (2, other), (3, other), (4, "..."), (5, None)])
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert {(r["doc_id"], r["text"]) for r in kept} == {(1, copied), (2, other), (4, "..."), (5, None)} and len(kept) == 4


def test_whole_pipeline(spark, corpus, scratch):
    docs, folder = corpus
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.count() and tokens.where("n_tokens = 0 or doc_id > 100 and doc_id < 200").isEmpty()
    docs.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(f"{scratch}/none/labels.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").isEmpty()

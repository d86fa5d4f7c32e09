"""Packed token ids: exact round trips, and the files of a small corpus."""

from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from logferry.llm import id_files
from logferry.llm.texts import text_blocks
from tests.llm.conftest import documents


@pytest.mark.parametrize("high", [2, 200, 50257, 2**31, 2**32])
def test_packing_round_trip(high):
    random = np.random.default_rng(high)
    sizes = np.array([1, 1024, 3, 1000, 1024, 17])
    ids = np.minimum(random.integers(0, high, sizes.sum()), random.integers(0, 2**32, sizes.sum())).astype(np.uint32)
    ids[random.random(len(ids)) < 0.01] = high - 1
    words, escapes, word_counts, escape_counts = id_files.pack(ids, sizes)
    assert word_counts.sum() == len(words) and escape_counts.sum() == len(escapes)
    assert (id_files.unpack(words, escapes, sizes, word_counts) == ids).all()
    assert len(words) * 8 + len(escapes) * 4 <= len(ids) * 8


def test_rare_large_ids_cost_little():
    ids = np.full(1024, 9, np.uint32)
    ids[::100] = 50000
    words, escapes, *_ = id_files.pack(ids, np.array([1024]))
    assert len(words) * 8 + len(escapes) * 4 < 1024


def test_parts_give_the_ids_of_whole_texts():
    """Made-up texts full of white space, signs and special names."""
    encoder = id_files.PartEncoder(Path(id_files.tokenizer_file()).read_text(), most_parts=2000)
    pieces = ["one", "Two", "'s", "'ll", "é", "\u00a0", "\u3000", "漢字", "12", ",", "...", " ", " ", " ", "  ", "\n", "\t", "\x1c", "\x85",
              "<|endoftext|>", "\U0001f642", "\u2003", "\u200b"]
    random = np.random.default_rng(3)
    for _ in range(5):
        texts = ["".join(random.choice(pieces, size)) for size in random.integers(0, 60, 700)]
        ids, sizes = encoder.encode(next(text_blocks(pa.array(texts))))
        found = [part.tolist() for part in np.split(ids, np.cumsum(sizes))[:-1]]
        assert found == [encoder.tokenizer.encode(text).ids for text in texts]


def test_files_hold_every_text_in_order(spark, scratch, odd_documents, monkeypatch):
    monkeypatch.setattr(id_files, "_TEXT_BYTES", 5000)
    rows = [(number * 7 % 1000 + 10, f"text <|endoftext|> {number} " * (number % 40)) for number in range(500)]
    docs = odd_documents.unionByName(documents(spark, rows))
    id_files.write_ids(docs, scratch + "/ids", id_files.tokenizer_file(), end_id=0, files=5)
    assert spark.read.parquet(scratch + "/ids/totals").count() == 5
    tokenizer = Tokenizer.from_file(id_files.tokenizer_file())
    tokenizer.encode_special_tokens = True
    expected = sorted((-1 if r["doc_id"] is None else r["doc_id"], [*tokenizer.encode(r["text"] or "").ids, 0]) for r in docs.collect())
    stored = id_files.read_ids(spark, scratch + "/ids").orderBy("start").collect()
    assert [(-1 if r["doc_id"] is None else r["doc_id"], r["token_ids"]) for r in stored] == expected
    sums = {r["start"]: r for r in id_files.id_checksums(spark, scratch + "/ids").collect()}
    start = 0
    for _, ids in expected:
        assert (sums[start]["n_tokens"], sums[start]["ids_crc32"]) == (len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)
    long = id_files.stored_documents(spark, scratch + "/ids").where("n_tokens > 5000").first().asDict()
    ids = next(ids for number, ids in expected if number == long["doc_id"])
    for first, last in ((0, 10), (1020, 1030), (2048, 4096), (len(ids) - 3, len(ids) + 9), (7, 7)):
        assert id_files.document_span(long, first, last).tolist() == ids[first:last]


def test_no_documents_give_no_rows(spark, scratch, odd_documents):
    id_files.write_ids(odd_documents.limit(0), scratch + "/ids", id_files.tokenizer_file(), end_id=0)
    assert id_files.id_checksums(spark, scratch + "/ids").count() == 0

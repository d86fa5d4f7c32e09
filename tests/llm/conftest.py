"""Small tables for the operators on training data; all texts in them are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

DOCS = "doc_id long, text string, lang string, source string, band string, slice int, digest string"


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents from (doc_id, text[, lang[, source]]), with extra columns named like those the operators use."""
    return spark.createDataFrame([(*row, *[None] * (4 - len(row)), "x", 1, "y") for row in rows], DOCS)


@pytest.fixture()
def odd_documents(spark) -> DataFrame:
    """Nulls in every column, an empty and a blank text, a repeated row and a very long text."""
    return documents(spark, [(1, None), (2, ""), (3, " \n\t"), (4, "one two"), (4, "one two"), (None, "three four"),
                             (5, "word " * 60000, "en", "a"), (6, "été \U0001f642 don't", None, "b")])

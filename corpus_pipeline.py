"""Turns raw documents into tokenised training data, one stage after the other.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet and
read again as the next stage's ``docs``.  All but the last return the columns of ``docs``.  Null and
empty texts go in the first stage; rows with a null doc_id, repeated rows, extra columns and empty
tables pass through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logferry.llm import bpe, language, mixing, near_copies, private_data
from logferry.llm.shared import written

#: Below this mean probability of the best language a text is taken for noise.
LEAST_LANGUAGE_SCORE = 0.3


def keep_readable(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or of no recognisable language; the others keep all their columns."""
    network = language.fit_network(docs.where(~language.held_out(F.col("doc_id"))))
    return language.readable_documents(docs, network, LEAST_LANGUAGE_SCORE)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of smallest doc_id of each group of near-duplicates."""
    return near_copies.first_of_each_class(docs)


def mask_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind, such as ``<email>``."""
    masked = private_data.masked_documents(docs, private_data.learn_from(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample the sources to their target weights; a document taken twice becomes two rows."""
    return mixing.mixed_documents(docs, mixing.quality_weights(spark.read.parquet(f"{folder}/labels.parquet")))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text, with digests of the ids and of the text they decode to."""
    return bpe.encode_texts(docs, bpe.rank_file(), with_ids=True)


STAGES = [
    ("language", keep_readable),
    ("near copies", drop_near_copies),
    ("private data", mask_private_data),
    ("source mix", mix_by_weight),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder`` and return the result of the last one."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)

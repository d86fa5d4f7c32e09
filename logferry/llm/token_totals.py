"""Token totals of a growing corpus, kept up to date by signed changes.

A batch of changes (documents added, removed, or counted anew) is reduced to one signed row for
each source, language and tokenizer version, and committed under a batch id.  Totals are the sum
of all committed rows.  Committing a batch id again changes nothing, so a failed or repeated load
can simply be run again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logferry.llm.bpe import RANK_FILE, BytePairVocabulary, encode_block, rank_file
from logferry.llm.texts import text_blocks
from logferry.session import checkpoint_root, scratch_root

KEYS = ["source", "lang", "tokenizer_version"]
_DELTA = "source string, lang string, tokenizer_version string, documents long, tokens long"


def count_tokens(docs: DataFrame, vocabulary_path: str, tokenizer_version: str) -> DataFrame:
    """Tokens of each whole text: source, lang, tokenizer_version, documents (1) and tokens.

    A null text counts as a document without tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(BytePairVocabulary.from_file(vocabulary_path))
    schema = pa.schema([("source", pa.string()), ("lang", pa.string()), ("tokens", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                tokens = np.diff(encode_block(shared.value, block)[1])
                yield pa.RecordBatch.from_arrays([batch.column(i).slice(block.first, len(block)) for i in (0, 1)]
                                                 + [pa.array(tokens, pa.int64())], schema=schema)

    slim = docs.select(*[F.col(c).cast("string") for c in ("source", "lang", "text")])
    return slim.mapInArrow(count, "source string, lang string, tokens long").select(
        "source", "lang", F.lit(tokenizer_version).alias("tokenizer_version"),
        F.lit(1).cast("long").alias("documents"), "tokens")


def removed(counts: DataFrame) -> DataFrame:
    """The change that takes counted documents away again."""
    return counts.select(*KEYS, (-F.col("documents")).alias("documents"), (-F.col("tokens")).alias("tokens"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """The change from one count of some documents to another, such as after an edit or with a new tokenizer."""
    return removed(before).unionByName(after)


class TokenTotals:
    """Committed changes below one folder: ``batch=<id>/attempt=<random>``, each attempt one small table.

    Of several finished attempts at one batch only one counts, so commits may be repeated and even
    run at the same time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _attempts(self) -> dict[str, str]:
        """The attempt that counts for each committed batch, by batch id."""
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/batch=*/attempt=*/_SUCCESS")
        files = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        paths = sorted(file.getPath().getParent().toString() for file in files or [])
        return {path.split("/batch=")[1].split("/")[0]: path for path in reversed(paths)}

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Add the signed ``changes`` once; False if ``batch_id`` was committed before.

        ``changes`` hold KEYS, documents and tokens; null sources and languages are groups of their own.
        """
        if not batch_id.replace("-", "").replace("_", "").isalnum():
            raise ValueError(f"a batch id has letters, digits, '-' and '_' only: {batch_id!r}")
        if batch_id in self._attempts():
            return False
        changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")) \
            .write.parquet(f"{self.folder}/batch={batch_id}/attempt={uuid.uuid4().hex}")
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer version; groups that are empty again are left out."""
        paths = list(self._attempts().values())
        rows = self.spark.read.schema(_DELTA).parquet(*paths) if paths else self.spark.createDataFrame([], _DELTA)
        return rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")) \
            .where("documents != 0 or tokens != 0")


def new_totals(spark: SparkSession) -> TokenTotals:
    """Empty totals in a new folder that every machine of the cluster can read."""
    root = checkpoint_root(spark) or scratch_root(spark)
    return TokenTotals(spark, f"{root.rstrip('/')}/token-totals-{uuid.uuid4().hex}")


def corpus_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals after loading all ``documents`` as one batch into a new set of totals."""
    totals = new_totals(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    totals.commit("initial-load", count_tokens(docs, rank_file(), RANK_FILE.partition(".")[0]))
    return totals.totals()

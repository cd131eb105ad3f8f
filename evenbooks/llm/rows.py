"""Shared operator utilities: the document key, the word pattern, and join and broadcast helpers."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The hash is only needed to distinguish documents with duplicate or null ids.
DOCUMENT_KEY = ("doc_id", "text_hash")

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB to limit Python worker memory, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, str(4 << 20))


def document_key() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def text_bytes() -> Column:
    """Cast `text` to UTF-8 bytes, keeping the column name and treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary").alias("text")


def is_finite(vector_col: str) -> Column:
    """Check that a vector is non-null and all its components are finite."""
    return F.coalesce(
        F.forall(vector_col, lambda component: F.abs(component) < float("inf")),
        F.lit(False),
    )


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `results`, which must be unique on `DOCUMENT_KEY`, replacing columns with the same names.

    The results grow with the corpus, so this uses a shuffle hash join, which avoids sorting the texts.
    """
    lookup = results.hint("shuffle_hash").alias("found")
    result_cols = results.drop(*DOCUMENT_KEY).columns
    same_id = F.col("docs.doc_id").eqNullSafe(F.col("found.doc_id"))
    same_text = F.xxhash64("docs.text") == F.col("found.text_hash")
    joined = (
        docs.drop(*result_cols).alias("docs").join(lookup, same_id & same_text, "left")
    )
    return joined.select("docs.*", *[f"found.{name}" for name in result_cols])


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model, using cloudpickle to include its class definitions."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())

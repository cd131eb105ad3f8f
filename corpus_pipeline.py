"""Five-stage `evenbooks.llm` pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last return the `documents` schema
and drop any extra column, regardless of its name. Every stage returns empty output for empty input.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbooks.llm import (
    language_id,
    minhash,
    mixing,
    packing,
    queries,
    substrings,
    tokens,
)
from evenbooks.scratch import drop_materialized, temporary_tables

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language models on the labelled documents, drop rejected documents, and relabel the rest.

    Documents whose text is null or has no letters are dropped. Unlabelled documents are classified as
    usual, but if no document has a label, there are no known languages and all are dropped.
    """
    predictions = language_id.identify_languages(
        docs.select(*COLUMNS), language_id.fit_languages(docs)
    )
    return (
        predictions.filter(~F.col("rejected"))
        .withColumn("lang", F.col("lang_pred"))
        .select(*COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster. Texts without words are always kept."""
    return minhash.drop_near_duplicates(docs.select(*COLUMNS))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated substring of at least 200 bytes, and drop documents that become blank.

    Documents with nothing to remove are unchanged, even if their text is null or empty.
    """
    deduped = substrings.remove_repeated_substrings(
        docs.select(*COLUMNS), whole_characters=True
    )
    has_repeats = F.size("spans") > 0
    remainder = F.col("kept").cast("string")
    return _replace_text(
        deduped.filter(~has_repeats | remainder.rlike(r"\S")),
        F.when(has_repeats, remainder).otherwise(F.col("text")),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document appears once per epoch and keeps its id.

    The last document of a source may be truncated. Documents without words are excluded.
    """
    mixed = mixing.apply_mix(
        docs.select(*COLUMNS), mixing.plan_mix(docs, queries.SOURCE_WEIGHTS)
    )
    return _replace_text(mixed, F.col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, treating null text as empty, and pack the tokens into sequences of 1024 ids."""
    return packing.pack(
        tokens.tokenize(docs, queries.resolve_tokenizer_file(), end_id=0)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the `documents` table in `sf_dir`, materializing each result in the shared folder.

    Once a result is materialized, the previous result and the stage's temporary tables are deleted.
    """
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with temporary_tables() as keep:
            previous, docs = docs, keep(stage(spark, docs, sf_dir))
        drop_materialized(previous)
    return docs


def _replace_text(docs: DataFrame, text: Column) -> DataFrame:
    return (
        docs.withColumn("text", text)
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(*COLUMNS)
    )

"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbooks.llm import (
    embedding_dedup,
    language_id,
    minhash,
    mixing,
    packing,
    substrings,
    token_files,
    tokens,
    top_k,
)
from evenbooks.llm.main_text import extract_main_text, fit_extractor
from evenbooks.scratch import new_scratch_path

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
}
SOURCE_WEIGHTS = (5, 2, 1)


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    reader = spark.read.schema(TABLES[table]) if table in TABLES else spark.read
    return reader.parquet(f"{sf_dir}/{table}.parquet")


def resolve_tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the byte-level BPE vocabulary in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )


def load_reference_sql(name: str) -> str:
    """Load the reference DuckDB SQL that the named query is tested against."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text()


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each vector's matches at a cosine similarity of at least 0.9, and its resulting duplicate cluster."""
    return embedding_dedup.near_duplicate_vectors(read(spark, sf_dir, "embeddings"))


def top_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five quantized vectors by inner product for each vector whose id is divisible by 50."""
    vectors = top_k.quantize(read(spark, sf_dir, "embeddings"))
    return top_k.top_k_inner_products(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors
    )


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using word bigrams and a Jaccard similarity of at least 0.8."""
    return minhash.near_duplicates(
        read(spark, sf_dir, "documents"), minhash.MinMaxHash(shingle_words=2)
    )


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated substrings of 200 bytes or more, returning per-document stats and a hash of the rest."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return substrings.remove_repeated_substrings(
        read(spark, sf_dir, "documents")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page, along with its length in characters."""
    pages = read(spark, sf_dir, "pages")
    extracted = extract_main_text(pages, fit_extractor(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences, returning each chunk's position and token id checksum."""
    chunks = packing.pack(
        tokens.tokenize(
            read(spark, sf_dir, "documents"), resolve_tokenizer_file(), end_id=0
        )
    )
    return _with_checksum(chunks)


def range_coded_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to compressed token files, then read them back and checksum their token ids."""
    output_dir = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        read(spark, sf_dir, "documents"), output_dir, resolve_tokenizer_file(), end_id=2
    )
    return _with_checksum(token_files.read_token_files(spark, output_dir))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan how many words to sample from each document for a corpus-sized mix, capped at three epochs."""
    return mixing.plan_mix(read(spark, sf_dir, "documents"), SOURCE_WEIGHTS).drop(
        "text_hash"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)
    )
    docs = read(spark, sf_dir, "documents").withColumn("held_out", held_out)
    predictions = language_id.identify_languages(
        docs, language_id.fit_languages(docs.filter(~F.col("held_out")))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")

"""Write a corpus as compressed token ids, and read it back.

A token folder holds two Parquet tables, which Spark commits like any other output:

- `segments`: runs of whole documents ordered by `doc_id`. Each row has a `segment` id, the `doc_ids`
  and `lengths` of its documents, their total `n_tokens`, and their token ids as range-coded `blocks`.
- `index`: the global token offset, `segment_start`, of each `segment`. It is written last.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbooks.llm.arrays import (
    Batches,
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
)
from evenbooks.llm.range_coder import decode_block, encode_block
from evenbooks.llm.rows import text_bytes
from evenbooks.llm.tokens import TOKEN_ID_DTYPE, broadcast_encoder
from evenbooks.operators.skew import Running, broadcast_if_small, scan_in_slices

_SEGMENT_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, n_tokens long, blocks array<binary>"
)
# Segments are large and already compressed, so Parquet should check its buffer size after every row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.block.size": str(32 << 20),
}


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    block_ids: int = 1 << 20,
) -> None:
    """Tokenize each `text` in full, append `end_id`, and write the ids to a new folder, ordered by `doc_id`.

    Token ids are split into blocks of at most `block_ids`, each compressed and checksummed independently.

    A null or empty text produces only `end_id`, and a long text spans as many blocks as it needs. Every
    row is written: null `doc_id` values sort first, and duplicates are ordered by text hash. Empty input
    produces a folder that reads back as empty. Other columns are ignored.
    """
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_file)

    def encode_partition(batches: Batches) -> Batches:
        for documents in _coalesce_batches(
            encoder.value.encode_batches(batches, end_id), block_ids
        ):
            yield _encode_segment(documents, block_ids)

    sorted_docs = docs.select(F.col("doc_id").cast("long"), text_bytes()).orderBy(
        "doc_id", F.xxhash64("text")
    )
    segments = sorted_docs.mapInArrow(encode_partition, _SEGMENT_SCHEMA).withColumn(
        "segment", F.monotonically_increasing_id()
    )
    segments.write.options(**_PARQUET_OPTIONS).parquet(f"{folder}/segments")

    sizes = _read_segments(spark, folder).select("segment", "n_tokens")
    index = scan_in_slices(
        sizes, [], ["segment"], {"segment_start": Running(F.sum, F.col("n_tokens"))}
    )
    index.select("segment", "segment_start").fillna(0).hint("rebalance").write.parquet(
        f"{folder}/index"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, global token offset `start`, `n_tokens` and `ids`.

    The read fails if a block does not match its checksums.
    """
    index = spark.read.schema("segment long, segment_start long").parquet(
        f"{folder}/index"
    )
    segments = _read_segments(spark, folder).join(broadcast_if_small(index), "segment")
    return segments.mapInArrow(
        _decode_segments, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_SEGMENT_SCHEMA}, segment long").parquet(
        f"{folder}/segments"
    )


def _coalesce_batches(batches: Batches, max_tokens: int) -> Iterator[pa.Table]:
    """Combine consecutive batches of tokenized documents while their total stays within `max_tokens`."""
    buffer, buffered_tokens = [], 0
    for batch in batches:
        batch_tokens = batch["n_tokens"].to_numpy().sum()
        if buffer and buffered_tokens + batch_tokens > max_tokens:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_tokens = [], 0
        buffer.append(batch)
        buffered_tokens += batch_tokens
    if buffer:
        yield pa.Table.from_batches(buffer)


def _encode_segment(documents: pa.Table, block_ids: int) -> pa.RecordBatch:
    ids = flatten_bytes(documents["ids"].combine_chunks())[0].view(TOKEN_ID_DTYPE)
    encoded_blocks = [
        encode_block(ids[start : start + block_ids])
        for start in range(0, len(ids), block_ids)
    ]
    list_offsets = [0, documents.num_rows]
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays(
                list_offsets, documents["doc_id"].combine_chunks()
            ),
            "lengths": pa.ListArray.from_arrays(
                list_offsets, documents["n_tokens"].combine_chunks()
            ),
            "n_tokens": [len(ids)],
            "blocks": [encoded_blocks],
        }
    )


def _decode_segments(segments: Batches) -> Batches:
    for batch in segments:
        for row in range(batch.num_rows):
            encoded_blocks, lengths = (
                batch["blocks"][row].as_py(),
                batch["lengths"][row].values,
            )
            ids = np.concatenate([decode_block(block) for block in encoded_blocks])
            offsets = lengths_to_offsets(lengths.to_numpy())
            if offsets[-1] != len(ids):
                raise ValueError(
                    f"a segment holds {len(ids)} ids where its documents have {offsets[-1]}"
                )
            documents = {
                "doc_id": batch["doc_ids"][row].values,
                "start": offsets[:-1] + batch["segment_start"][row].as_py(),
                "n_tokens": lengths,
                "ids": binary_array(ids, offsets),
            }
            yield pa.record_batch(documents)

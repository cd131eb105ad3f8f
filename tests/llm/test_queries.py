"""Test the built-in corpus queries on the smallest sample against SQL or Python reference implementations."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from evenbooks.llm import queries
from tests.helpers import assert_same_rows, collect_row_counts
from tests.llm.test_substrings import remove_duplicate_substrings
from tests.llm.test_tokens import encode_with_reference_tokenizer
from tests.sql import assert_matches_sql


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    table = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize(
    "name", ["embedding_duplicates", "top_inner_products", "document_duplicates"]
)
def test_matches_sql(spark, folder, name):
    assert_matches_sql(
        getattr(queries, name)(spark, folder), queries.load_reference_sql(name), folder
    )


def test_repeated_substrings(spark, folder, texts):
    encoded = [text.encode() for text in texts.values()]
    expected = Counter(
        (
            doc_id,
            len(text),
            len(text) - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, text, (spans, deduplicated) in zip(
            texts, encoded, remove_duplicate_substrings(encoded, 200)
        )
    )
    assert_same_rows(
        collect_row_counts(queries.repeated_substrings(spark, folder)), expected
    )


def test_range_coded_tokens(spark, folder, texts):
    encoded = encode_with_reference_tokenizer(list(texts.values()), 2)
    offsets = np.cumsum([0, *map(len, encoded)]).tolist()
    expected = Counter(zip(texts, offsets, map(len, encoded), map(checksum, encoded)))
    assert_same_rows(
        collect_row_counts(queries.range_coded_tokens(spark, folder)), expected
    )


def test_packed_sequences(spark, folder, texts):
    encoded = dict(zip(texts, encode_with_reference_tokenizer(list(texts.values()), 0)))
    chunks = queries.packed_sequences(spark, folder).collect()
    assert all(
        chunk.ids_crc32
        == checksum(encoded[chunk.doc_id][chunk.start :][: chunk.length])
        for chunk in chunks
    )
    total_tokens = sum(map(len, encoded.values()))
    assert sum(chunk.length for chunk in chunks) == total_tokens
    assert total_tokens >= 0.99 * 1024 * max(chunk.sequence_id for chunk in chunks)

"""Test that tokenization, range coding and token files reproduce the reference tokenizer's ids exactly."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from evenbooks.llm import tokens
from evenbooks.llm.queries import resolve_tokenizer_file
from evenbooks.llm.range_coder import decode_block, encode_block
from evenbooks.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_edge_case_ids,
)

TEXT_FRAGMENTS = [
    *" \n\t\r,.'1×éß中😀\x00\x1c\u00a0\u2003\u0085",
    " ",
    " ",
    "the",
    "s",
    "ll",
    "Мир",
    "<|endoftext|>",
    "long" * 7,
]


def encode_with_reference_tokenizer(
    texts: list, end_id: int, path: str | None = None
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path or resolve_tokenizer_file())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]
        for text in texts
    ]


def unpack_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, tokens.TOKEN_ID_DTYPE).tolist()


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("cached_words", [50, 100_000])
def test_splitting_and_caching_preserve_token_ids(
    monkeypatch, vocabulary, cached_words
):
    monkeypatch.setattr(tokens, "_CACHED_WORDS", cached_words)
    monkeypatch.setattr(tokens, "_CACHED_ID_BYTES", 8 * cached_words)
    rng = random.Random(0)
    path = Path(resolve_tokenizer_file()).with_name(vocabulary)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(4000)
    ] + EDGE_CASE_TEXTS
    texts += [None] * 1000 + [prose(rng, 300)]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    batches = tokens.Encoder(path.read_text()).encode_batches(table.to_batches(500), 2)
    assert [
        unpack_token_ids(ids) for batch in batches for ids in batch["ids"].to_pylist()
    ] == encode_with_reference_tokenizer(texts, 2, str(path))


@pytest.mark.parametrize("length", [1, 2, 255, 257, 10_001, 200_000])
def test_range_coder_round_trips_varied_distributions(length):
    rng = np.random.default_rng(length)
    cases = [
        np.zeros(length),
        rng.integers(0, 1 << 22, length),
        rng.zipf(1.3, length) % 50_000,
        np.arange(length) % 7,
    ]
    for ids in cases:
        assert (
            decode_block(encode_block(ids.astype(tokens.TOKEN_ID_DTYPE))) == ids
        ).all()


def test_each_context_order_improves_compression():
    def compute_bits_per_token(ids: np.ndarray) -> float:
        return (
            8 * len(encode_block(ids.astype(tokens.TOKEN_ID_DTYPE).ravel())) / ids.size
        )

    rng = np.random.default_rng(0)
    first, second, third = rng.integers(0, 64, (3, 100_000))
    assert 6 < compute_bits_per_token(first) < 6.5
    assert compute_bits_per_token(np.where(second < 56, 0, first)) < 1.8
    assert compute_bits_per_token(np.stack([first, first + 64], axis=1)) < 4.2
    dependent_ids, independent_ids = (
        [first, second + 64, last + 128] for last in (first ^ second, third)
    )
    assert (
        compute_bits_per_token(np.stack(dependent_ids, axis=1))
        < compute_bits_per_token(np.stack(independent_ids, axis=1)) - 1.5
    )


def test_corrupted_block_raises_checksum_error():
    encoded = encode_block(np.arange(1000, dtype=tokens.TOKEN_ID_DTYPE))
    # Simulate corruption with a truncated block, a flipped bit and an empty block.
    for corrupted in (
        encoded[:-1],
        encoded[:40] + bytes([encoded[40] ^ 1]) + encoded[41:],
        b"",
    ):
        with pytest.raises(ValueError, match="checksum"):
            decode_block(corrupted)


def test_token_files_contain_all_documents_in_doc_id_order(spark, tmp_path):
    rng = random.Random(1)
    rows = with_edge_case_ids(
        [
            *EDGE_CASE_TEXTS,
            prose(rng, 60_000),
            *[prose(rng, rng.randrange(300)) for _ in range(60)],
        ]
    )
    rng.shuffle(rows)
    write_token_files(
        make_documents_df(spark, rows),
        str(tmp_path),
        resolve_tokenizer_file(),
        end_id=2,
        block_ids=20_000,
    )
    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )

    expected = zip(rows, encode_with_reference_tokenizer([text for _, text in rows], 2))
    assert Counter(
        (row.doc_id, *unpack_token_ids(row.ids)) for row in actual
    ) == Counter((row[0], *ids) for row, ids in expected)
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == np.cumsum(
        [0] + [len(unpack_token_ids(row.ids)) for row in actual[:-1]]
    ).tolist()
    assert all(row.n_tokens == len(unpack_token_ids(row.ids)) for row in actual)


def test_empty_input_writes_empty_token_files(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []), str(tmp_path), resolve_tokenizer_file(), end_id=2
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []

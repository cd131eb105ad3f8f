"""Test that sequence packing preserves every token, respects the context window and keeps padding low."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from evenbooks.llm.packing import pack, assemble_sequences
from evenbooks.llm.packing_plan import (
    full_combinations,
    nonnegative_least_squares,
    plan_patterns,
)
from evenbooks.llm.queries import resolve_tokenizer_file
from evenbooks.llm.tokens import tokenize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_colliding_columns,
    with_edge_case_ids,
)
from tests.llm.test_tokens import unpack_token_ids, encode_with_reference_tokenizer


def make_random_histogram(seed: int, window: int = 48) -> np.ndarray:
    rng = np.random.default_rng(seed)
    counts = rng.integers(0, 10 ** rng.integers(1, 7, window - 1)) * (
        rng.random(window - 1) < 0.7
    )
    return np.array([0, *counts, 0])


@pytest.mark.parametrize("seed", range(6))
def test_repeat_counts_are_least_squares_optimal(seed):
    histogram = make_random_histogram(seed)
    combinations = full_combinations(histogram)
    triples = itertools.combinations_with_replacement(
        [0, *np.flatnonzero(histogram)], 3
    )
    assert set(map(tuple, combinations.T)) == {
        triple for triple in triples if sum(triple) == 48
    }

    repeats = nonnegative_least_squares(combinations, histogram.astype(float))
    packing_matrix = (combinations[:, None] == np.arange(1, 49)[:, None]).sum(axis=0)
    gradient = (
        packing_matrix.T @ (histogram[1:] - packing_matrix @ repeats) / histogram.max()
    )
    assert (
        repeats.min() >= 0
        and gradient.max() < 1e-6
        and np.abs(gradient[repeats > 0]).max() < 1e-6
    )


@pytest.mark.parametrize("seed", range(6))
def test_patterns_cover_histogram_exactly(seed):
    histogram = make_random_histogram(seed)
    patterns = plan_patterns(histogram)
    assert all(pattern.filled <= 48 for pattern in patterns)
    assert [
        sum(lengths[length] * repeats for lengths, repeats in patterns)
        for length in range(49)
    ] == list(histogram)


@pytest.mark.parametrize("kind", ["varied", "all too long to share"])
def test_packs_every_token_exactly_once(spark, kind):
    rng, window = random.Random(2), 64
    varied_texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        prose(rng, 5000),
        *[prose(rng, rng.randrange(40)) for _ in range(300)],
    ]
    rows = with_edge_case_ids(varied_texts if kind == "varied" else [" a" * 39] * 50)
    tokenized_df = with_colliding_columns(
        tokenize(make_documents_df(spark, rows), resolve_tokenizer_file(), end_id=0)
    )
    packed_df = pack(tokenized_df, window, max_padding=0.02)
    chunks = packed_df.collect()

    expected = zip(rows, encode_with_reference_tokenizer([text for _, text in rows], 0))
    assert Counter(
        (chunk.doc_id, chunk.doc_tokens, *indexed_token)
        for chunk in chunks
        for indexed_token in enumerate(unpack_token_ids(chunk.ids), chunk.start)
    ) == Counter(
        (row[0], len(ids), *indexed_token)
        for row, ids in expected
        for indexed_token in enumerate(ids)
    )

    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert (chunk.offset, chunk.length) == (
            len(sequences[chunk.sequence_id]),
            len(unpack_token_ids(chunk.ids)),
        )
        sequences[chunk.sequence_id] += unpack_token_ids(chunk.ids)
    assert list(sequences) == list(range(len(sequences)))
    assert {len(ids) for ids in list(sequences.values())[:-1]} <= {window - 1, window}
    for row in assemble_sequences(packed_df, window, pad_id=7).collect():
        ids = sequences.pop(row.sequence_id)
        assert unpack_token_ids(row.ids) == ids + [7] * (window - len(ids)) * (
            len(ids).bit_count() > 1
        )
    assert not sequences


def test_empty_input_returns_no_rows(spark):
    assert (
        pack(
            tokenize(make_documents_df(spark, []), resolve_tokenizer_file(), end_id=0)
        ).collect()
        == []
    )

"""Test substring deduplication against a brute-force sliding-window count."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from evenbooks.llm.substrings import remove_repeated_substrings
from evenbooks.llm.suffix_array import suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_edge_case_ids,
)


def test_suffixes_are_sorted():
    rng = np.random.default_rng(0)
    texts = [
        list(text)
        for length in range(10)
        for text in itertools.product([1, 2], repeat=length)
    ]
    alphabets = [1], [1, 2, 3], [7, 1 << 25]
    texts += [
        rng.choice(symbols, length).tolist()
        for symbols in alphabets
        for length in range(200, 206)
    ]
    for text in texts:
        assert suffix_array(np.array(text, np.int64)).tolist() == sorted(
            range(len(text)), key=lambda i: text[i:]
        )


def remove_duplicate_substrings(texts: list[bytes], window: int) -> list[tuple]:
    substring_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    results = []
    for text in texts:
        is_removed = np.zeros(len(text), bool)
        for i in range(len(text) - window + 1):
            if substring_counts[text[i : i + window]] > 1:
                is_removed[i : i + window] = True
        spans = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).reshape(-1, 2)
        results.append(
            (
                tuple(map(tuple, spans.tolist())),
                np.frombuffer(text, np.uint8)[~is_removed].tobytes(),
            )
        )
    return results


def make_corpus(window: int) -> list[tuple]:
    rng = random.Random(window)

    def make_random_text(length: int) -> str:
        return "".join(rng.choices("abcdefghijklmnop", k=length))

    exact_window = make_random_text(window)
    too_short = make_random_text(window - 1)
    split_text = make_random_text(window)
    passage = prose(rng, window)
    texts = [
        *EDGE_CASE_TEXTS,
        "z" * window,
        "y" * (window + 1),
        "xé" * window,
        exact_window,
        f"1{exact_window}2",
    ]
    texts += [
        f"1{too_short}2",
        f"3{too_short}4",
        split_text,
        split_text[: window // 2],
        split_text[window // 2 :],
    ]
    texts += [f"{passage} {prose(rng, 25_000)} {passage[5:]}"]
    for _ in range(60):
        start = rng.randrange(2 * window)
        prefix = make_random_text(rng.randrange(window))
        texts.append(
            prefix
            + passage[start : start + rng.randrange(4 * window)]
            + make_random_text(window)
        )
    return with_edge_case_ids(texts)


@pytest.mark.parametrize("window, anchor_passages", [(200, 4096), (200, 3), (9, 4096)])
def test_removed_spans_match_brute_force(spark, window, anchor_passages):
    rows = make_corpus(window)
    actual = remove_repeated_substrings(
        make_documents_df(spark, rows), window, anchor_passages=anchor_passages
    ).collect()
    expected = remove_duplicate_substrings(
        [(text or "").encode() for _, text in rows], window
    )
    assert Counter(
        (row.doc_id, row.text, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in actual
    ) == Counter(row + result for row, result in zip(rows, expected))
    assert {(row.anchor, row.text_hash, row.found) for row in actual} == {
        ("own anchor", "own text_hash", "own found")
    }


@pytest.mark.usefixtures("small_tasks")
def test_whole_characters_preserves_utf8_boundaries(spark):
    # In UTF-8, é and ũ share their last byte, and é and è share their first byte.
    docs_df = make_documents_df(spark, [(1, "aé0123456789éb"), (2, "cũ0123456789èd")])
    results = remove_repeated_substrings(docs_df, 10, whole_characters=True).collect()
    assert sorted(row.kept.decode() for row in results) == ["aééb", "cũèd"]


def test_handles_large_highly_repetitive_documents(spark):
    rng = random.Random(0)
    passage = rng.randbytes(100).hex()
    fillers = [rng.randbytes(100).hex() for _ in range(10_000)]
    docs_df = make_documents_df(
        spark, [(1, "a" * 2_000_000), (2, passage.join(fillers))]
    )
    rows_by_id = {
        row.doc_id: row for row in remove_repeated_substrings(docs_df).collect()
    }
    assert (rows_by_id[1].spans, rows_by_id[1].kept) == ([(0, 2_000_000)], b"")
    assert (
        len(rows_by_id[2].spans) == 9999 and passage.encode() not in rows_by_id[2].kept
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).collect() == []

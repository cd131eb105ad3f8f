"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from evenbooks.llm.minhash import MinMaxHash, drop_near_duplicates, near_duplicates
from evenbooks.llm.shingles import min_max_signatures, shingle_sets
from tests.helpers import assert_same_rows, collect_row_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_min_component_ids,
    prose,
    with_edge_case_ids,
)


def get_shingles(text: str | None, shingle_size: int) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def make_corpus() -> list[tuple]:
    """Build variants above and below the similarity threshold, a chain of edits, and texts sharing a passage."""
    rng = random.Random(5)

    def replace_random_words(text: str, num_edits: int) -> str:
        words = text.split()
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = prose(rng, 1)
        return " ".join(words)

    texts = [
        *EDGE_CASE_TEXTS,
        "X",
        "É",
        "é",
        "A b",
        "a\tB\n",
        "w" * 99 + "a",
        "w" * 99 + "b",
        "1 2 3 4 5",
        "1 2 3 4 5 6",
    ]
    for num_words, num_variants in ((60, 70), (100, 6), (20_000, 2)):
        original = prose(rng, num_words)
        texts += [
            replace_random_words(original, rng.randrange(5))
            for _ in range(num_variants)
        ]
    passage = prose(rng, 80)
    texts += [f"{passage} {prose(rng, rng.randrange(5, 30))}" for _ in range(30)]
    texts += itertools.accumulate(
        range(25),
        lambda text, _: replace_random_words(text, 2),
        initial=prose(rng, 100),
    )
    return with_edge_case_ids(texts)


def compute_shingles_and_similar_pairs(
    rows: list[tuple], shingle_size: int
) -> tuple[list[set], list[tuple[int, int]]]:
    doc_shingles = [get_shingles(text, shingle_size) for _, text in rows]
    pairs = itertools.combinations(enumerate(doc_shingles), 2)
    return doc_shingles, [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]


@pytest.mark.parametrize(
    "search",
    [MinMaxHash(2), MinMaxHash(2, block_sets=1)],
    ids=["whole groups", "small blocks"],
)
def test_clusters_match_brute_force(spark, search):
    rows = make_corpus()
    doc_shingles, edges = compute_shingles_and_similar_pairs(rows, search.shingle_words)
    ids = [doc_id for doc_id, _ in rows]
    expected = [
        (i, len(shingles), min_id, i == min_id)
        for i, shingles, min_id in zip(
            ids, doc_shingles, get_min_component_ids(ids, edges)
        )
    ]
    assert_same_rows(
        collect_row_counts(near_duplicates(make_documents_df(spark, rows), search)),
        Counter(expected),
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = [
        *make_corpus(),
        *[(900, "a row that is there twice")] * 2,
        *[(None, "a row without an id")] * 2,
    ]
    representative_indices = get_min_component_ids(
        list(range(len(rows))), compute_shingles_and_similar_pairs(rows, 5)[1]
    )
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert_same_rows(
        collect_row_counts(deduplicated_df),
        collect_row_counts(
            make_documents_df(spark, [rows[i] for i in set(representative_indices)])
        ),
    )


def test_min_and_max_signatures_estimate_jaccard_similarity():
    texts = pa.array(
        [" ".join(map(str, range(start, start + 300))) for start in (0, 100)]
    )
    shingles, offsets = shingle_sets(texts, 1)
    signature_a, signature_b = min_max_signatures(
        shingles, offsets[:-1], 4000, seed=0
    ).T
    assert [
        matches.mean() for matches in np.split(signature_a == signature_b, 2)
    ] == pytest.approx([0.5, 0.5], abs=0.03)


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicates(make_documents_df(spark, [])).collect() == []

"""Embedding deduplication and top-k search, tested against brute-force dot products."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from evenbooks.llm import top_k
from evenbooks.llm.cross_polytope import (
    CrossPolytopeTables,
    collide,
    hadamard_transform,
    normalize_rows,
)
from evenbooks.llm.embedding_dedup import near_duplicate_vectors
from tests.helpers import assert_same_rows, collect_row_counts, make_df
from tests.llm.corpus import get_min_component_ids, with_colliding_columns

INVALID_EMBEDDINGS = [None, [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0]]


def make_embeddings_df(spark, rows):
    return with_colliding_columns(
        make_df(spark, "vec_id long, embedding array<double>", rows)
    )


def make_vectors_with_similarity(
    rng, unit_vectors: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - unit_vectors * (unit_vectors * noise).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + (1 - cosine**2) ** 0.5 * orthogonal


def test_fast_transform_matches_hadamard_matrix():
    assert hadamard_transform(np.eye(16)).tolist() == [
        [(-1) ** (i & j).bit_count() for i in range(16)] for j in range(16)
    ]


@pytest.mark.parametrize("vectors", [100, 50_000, 10**8])
def test_recall_at_threshold_holds_across_index_sizes(vectors):
    rng = np.random.default_rng(1)
    index = CrossPolytopeTables.tuned(
        64, vectors, cosine=0.9, recall=0.99, probes=8, seed=0
    )
    unit_vectors = normalize_rows(rng.normal(size=(500, 64)))
    assert (
        collide(
            *index.hashes(unit_vectors),
            *index.hashes(make_vectors_with_similarity(rng, unit_vectors, 0.9)),
        )
        .any(axis=0)
        .mean()
        >= 0.97
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"block_vectors": 100, "tables_at_once": 50}], ids=["passes", "tiles"]
)
def test_near_duplicate_links_and_components_match_brute_force(spark, sizes):
    rng = np.random.default_rng(2)
    base_vectors = normalize_rows(rng.normal(size=(800, 48)))
    similar_vectors = [
        make_vectors_with_similarity(rng, base_vectors[:50], 0.901),
        make_vectors_with_similarity(rng, base_vectors[50:100], 0.899) * 5,
        base_vectors[[200] * 5],
    ]
    vectors = np.vstack(
        [
            base_vectors,
            *similar_vectors,
            make_vectors_with_similarity(rng, base_vectors[[300] * 200], 0.948),
        ]
    )
    ids = [*range(len(vectors) - 2), 7, None]
    is_linked = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = get_min_component_ids(ids, zip(*np.nonzero(is_linked)))
    expected = [
        (i, degree, component_id, i == component_id)
        for i, degree, component_id in zip(
            ids, is_linked.sum(axis=1).tolist(), component_ids
        )
    ]

    singleton_rows = list(
        enumerate(
            [*INVALID_EMBEDDINGS * 2, [], [0.0] * 48, [0.0] * 48, [*vectors[0], 0.0]],
            start=5000,
        )
    )
    extreme_rows = [(6000, [1e300, 1e300]), (6001, [1e-300, 1e-300])]
    expected += [(i, 0, i, True) for i, _ in singleton_rows] + [
        (6000, 1, 6000, True),
        (6001, 1, 6000, False),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*zip(ids, vectors.tolist()), *singleton_rows, *extreme_rows]
    )
    assert_same_rows(
        collect_row_counts(
            near_duplicate_vectors(embeddings_df, recall=1 - 1e-7, **sizes)
        ),
        Counter(expected),
    )


def compute_top_k_dot_products(
    queries: list[tuple], items: list[tuple], k: int
) -> Counter:
    results = Counter()
    for query_id, query in queries:
        candidates = [row for row in items if row[0] != query_id]
        scores = sorted(
            (-sum(a * b for a, b in zip(query, item)), vec_id)
            for vec_id, item in candidates
        )
        results.update(
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], start=1)
        )
    return results


@pytest.mark.parametrize(
    "sizes",
    [{}, {"block_queries": 16, "shard_items": 3}],
    ids=["one tile", "many tiles"],
)
def test_top_k_inner_products_match_brute_force(spark, sizes):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(120, 6)) * rng.lognormal(size=(120, 1))).tolist()
    vectors += (
        [[1.0] * 6] * 12
        + [[0.0] * 6, [], [-3.0]]
        + [[2e6 + 0.004, last] for last in (1.0, 1.004, 0.004)]
    )
    rows = [*enumerate(vectors), (137, vectors[137])]
    items_df = top_k.quantize(
        make_embeddings_df(
            spark, [*rows, *enumerate(INVALID_EMBEDDINGS, start=500), (None, [9.0])]
        )
    )
    quantized_rows = [
        (vec_id, [int(np.floor(256 * x)) for x in vector]) for vec_id, vector in rows
    ]
    items_df = with_colliding_columns(items_df)
    result_df = top_k.top_k_inner_products(
        items_df.filter("vec_id >= 100"), items_df, **sizes
    )
    assert_same_rows(
        collect_row_counts(result_df),
        compute_top_k_dot_products(
            [row for row in quantized_rows if row[0] >= 100], quantized_rows, 5
        ),
    )


def test_large_norm_vectors_work_as_queries_and_candidates(spark):
    # The dot product of the first two vectors is far below the int64 minimum, but neither is in the other's top k.
    rows = list(
        enumerate([[1e8, 0.0], [-1e12, 1.0], [1.0, 0.5], [-1.0, 0.5], [0.25, 1.0]])
    )
    quantized_rows = [
        (vec_id, [int(256 * x) for x in vector]) for vec_id, vector in rows
    ]
    items_df = top_k.quantize(make_embeddings_df(spark, rows))
    assert_same_rows(
        collect_row_counts(
            top_k.top_k_inner_products(items_df, items_df, k=2, shard_items=2)
        ),
        compute_top_k_dot_products(quantized_rows, quantized_rows, 2),
    )


@pytest.mark.parametrize("other", [1e8, -1e8, 1e30])
def test_int64_overflow_raises(spark, other):
    items_df = top_k.quantize(make_embeddings_df(spark, [(1, [1e8]), (2, [other])]))
    with pytest.raises(PySparkException, match="does not fit 64 bits"):
        top_k.top_k_inner_products(items_df, items_df).collect()


def test_coordinate_pruning_applies_to_close_neighbours(monkeypatch):
    selected = []
    original_prune = top_k._prune_by_coordinates

    def prune_spy(*args):
        result = original_prune(*args)
        selected.extend(result[0])
        return result

    monkeypatch.setattr(top_k, "_prune_by_coordinates", prune_spy)
    monkeypatch.setattr(top_k, "_QUERIES_AT_ONCE", 16)
    rng = np.random.default_rng(4)
    vectors = (
        (normalize_rows(rng.normal(size=(5000, 3))) * rng.uniform(990, 1000, (5000, 1)))
        .astype(int)
        .tolist()
    )
    items = pa.table(
        {
            "row": range(5000),
            "vec_id": range(5000),
            "vector": vectors,
            "least": [-(10**9)] * 5000,
        }
    )
    actual = (
        top_k._search_tile(items[:40], items, 5)
        .select(["query_id", "vec_id", "score"])
        .to_pydict()
        .values()
    )
    expected = compute_top_k_dot_products(
        list(enumerate(vectors[:40])), list(enumerate(vectors)), 5
    )
    assert set(zip(*actual)) == {
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    }
    assert selected


def test_handles_empty_and_small_inputs(spark):
    assert near_duplicate_vectors(make_embeddings_df(spark, [])).collect() == []
    items_df = top_k.quantize(make_embeddings_df(spark, [(1, [1.0]), (2, [-1.0])]))
    assert collect_row_counts(
        top_k.top_k_inner_products(items_df, items_df)
    ) == Counter([(1, 1, 2, -65536), (2, 1, 1, -65536)])
    assert (
        top_k.top_k_inner_products(items_df, items_df.limit(0)).collect()
        == top_k.top_k_inner_products(items_df.limit(0), items_df).collect()
        == []
    )

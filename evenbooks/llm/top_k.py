"""Exact maximum inner product search with length-based and coordinate-based pruning.

Follows LEMP (Teflioudi, Gemulla and Mykytiuk, 2015). An inner product is the product of two lengths
(L2 norms) and a cosine, so a query's current k-th best score gives a cosine threshold for each bucket
of similar-length vectors. A threshold above 1 skips the bucket; otherwise it determines the pruning method.
"""

import math
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenbooks.llm.arrays import (
    to_padded_matrix,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
)
from evenbooks.llm.rows import is_finite
from evenbooks.operators.skew import get_shuffle_partitions
from evenbooks.scratch import materialize_as_table, temporary_tables

# Length classes are 9% apart. Vectors of 64-bit integers have norms below 2^80, which bounds the class count.
_CLASSES_PER_DOUBLING = 8
_NUM_LENGTH_CLASSES = 80 * _CLASSES_PER_DOUBLING
# Maximum components per block or shard, and the minimum for a shard to justify its own task.
_MOST_COMPONENTS = 1 << 22
_FEWEST_COMPONENTS = 1 << 19
_QUERIES_AT_ONCE = 4096
_VECTORS_PER_BUCKET = 1024
_FOCUS_COORDINATES = 3
# Approximate cost of an inner product of two gathered vectors, relative to one in a matrix multiplication.
_GATHER_COST = 16
# Bounds are computed in floating point, and relaxed by this tolerance so that rounding drops no candidates.
_TOLERANCE = 1e-7
_NO_SCORE = -(2**63)
_OVERFLOW_MESSAGE = "the product of query %s and item %s does not fit 64 bits; quantize with a smaller scale"


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and an integer `vector` holding floor(scale * x) for each x in `embedding`.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. All others are
    kept regardless of length. Raises if a scaled component overflows 64 bits.
    """
    error_message = F.format_string(
        "a component of vector %s does not fit 64 bits; use a smaller scale", "vec_id"
    )

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(
            (scaled >= -(2.0**63)) & (scaled < 2.0**63), F.floor(scaled)
        ).otherwise(F.raise_error(error_message))

    valid_embeddings = embeddings.filter(F.isnotnull("vec_id") & is_finite("embedding"))
    return valid_embeddings.select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", quantize_component).alias("vector"),
    )


def top_k_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int = 5,
    block_queries: int | None = None,
    shard_items: int | None = None,
) -> DataFrame:
    """Find the `k` items with the highest inner product for each query. Inputs use the `quantize` output schema.

    Items are sharded by descending length, and queries are hash-partitioned into blocks. Each query
    searches the first shard, then only shards with items long enough to improve on those results.
    Neither side is broadcast, and a task holds one block and one shard.

    Each block shuffles the items it searches, so blocks run sequentially to bound disk usage. By
    default, blocks and shards are as large as a task can hold without leaving any task idle.

    Returns `query_id`, a 1-based `rank`, `vec_id` and `score`. Ties go to the smaller `vec_id`, and with
    fewer than `k` items all are returned. An item with the query's id is never returned; otherwise
    duplicate queries and items count separately. Vectors with fewer dimensions are zero-padded.
    The result is empty if either input is empty. Other columns are ignored. A score that overflows
    64 bits raises only if it is in a query's top k.
    """
    with temporary_tables() as persist_result:
        queries, items = _materialize_vectors(queries), _materialize_vectors(items)
        class_counts = np.zeros(_NUM_LENGTH_CLASSES, np.int64)
        n_queries, width = queries.agg(F.count("*"), F.max("width")).first()
        class_stats = items.groupBy(_length_class(F.col("length"))).agg(
            F.count("*"), F.max("width")
        )
        for length_class, count, max_width in class_stats.collect():
            class_counts[length_class], width = count, max(width or 1, max_width)
        max_rows, min_rows = (
            math.ceil(components / (width or 1))
            for components in (_MOST_COMPONENTS, _FEWEST_COMPONENTS)
        )
        shard_items = shard_items or int(
            np.clip(
                class_counts.sum() // get_shuffle_partitions(items) + 1,
                min_rows,
                max_rows,
            )
        )
        blocks = max(1, math.ceil(n_queries / (block_queries or max_rows)))
        block_candidates = _search_blocks(
            queries,
            items,
            k,
            blocks,
            F.lit(lengths_to_offsets(class_counts)),
            shard_items,
        )
        return reduce(
            DataFrame.union,
            [
                persist_result(_select_top_k(candidates, k))
                for candidates in block_candidates
            ],
        )


def _search_blocks(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    blocks: int,
    class_offsets: Column,
    shard_items: int,
) -> list[DataFrame]:
    """Return each query block's candidates. `class_offsets` holds the item count before each length class."""

    def get_shard(position: Column) -> Column:
        return F.floor(position / shard_items)

    item_class = _length_class(F.col("length"))
    items = items.withColumn(
        "shard",
        get_shard(
            class_offsets[item_class]
            + F.pmod(
                F.xxhash64("row"),
                class_offsets[item_class + 1] - class_offsets[item_class],
            )
        ),
    )
    query_block = F.pmod(F.xxhash64("row"), F.lit(blocks))
    queries = queries.withColumn("block", query_block)

    initial_queries = queries.withColumns(
        {"shard": F.lit(0).cast("long"), "least": F.lit(_NO_SCORE)}
    )
    all_blocks = F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1))
    first_shard_items = items.filter("shard = 0").withColumn(
        "block", F.explode(all_blocks)
    )
    initial_candidates = materialize_as_table(
        _search_shards(initial_queries, first_shard_items, k)
    )
    thresholds = initial_candidates.groupBy("row").agg(
        F.when(F.count("score") == k, F.min("score")).alias("least")
    )
    queries = materialize_as_table(queries.join(thresholds, "row", "left"))
    min_length = F.when(
        F.col("least") > 0, F.try_divide("least", "length") * (1 - _TOLERANCE)
    ).otherwise(0)
    candidate_shards = F.sequence(
        F.lit(0),
        F.greatest(
            get_shard(class_offsets[_length_class(min_length) + 1] - 1), F.lit(0)
        ),
    )

    def search_block(block: int) -> DataFrame:
        probes = (
            queries.filter(query_block == block)
            .withColumn("shard", F.explode(candidate_shards))
            .filter("shard > 0")
        )
        probes = probes.withColumn("least", F.coalesce("least", F.lit(_NO_SCORE)))
        probed_items = items.join(probes.select("block", "shard").distinct(), "shard")
        return initial_candidates.filter(query_block == block).union(
            _search_shards(probes, probed_items, k)
        )

    return [search_block(block) for block in range(blocks)]


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    )
    top_k = candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
    overflow = F.raise_error(F.format_string(_OVERFLOW_MESSAGE, "query_id", "vec_id"))
    return top_k.withColumn("score", F.coalesce("score", overflow))


def _materialize_vectors(vectors: DataFrame) -> DataFrame:
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    derived_columns = {
        "row": F.monotonically_increasing_id(),
        "length": length,
        "width": F.size("vector"),
    }
    return materialize_as_table(
        vectors.select("vec_id", "vector").withColumns(derived_columns)
    )


def _length_class(length: Column) -> Column:
    """Map a vector length to its log-scale class index, numbered from longest to shortest."""
    return (
        _NUM_LENGTH_CLASSES - 1 - F.floor(F.log2(length + 1) * _CLASSES_PER_DOUBLING)
    ).cast("int")


def _search_shards(queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Search each (`block`, `shard`) pair independently. Scores below the 64-bit range are null."""
    tile_items = items.select("block", "shard", "vec_id", "vector").toDF(
        "item_block", "item_shard", "vec_id", "vector"
    )
    tiles = queries.groupBy("block", "shard").cogroup(
        tile_items.groupBy("item_block", "item_shard")
    )
    schema = "row long, query_id long, vec_id long, score long"
    return tiles.applyInArrow(
        lambda query_table, item_table: _search_tile(query_table, item_table, k), schema
    )


def _search_tile(queries: pa.Table, items: pa.Table, k: int) -> pa.Table:
    width = max(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 1
        for table in (queries, items)
    )
    item_vectors = _Vectors(
        to_padded_matrix(items["vector"].combine_chunks(), width), items["vec_id"]
    )
    longest_first = np.argsort(-item_vectors.lengths, kind="stable")
    classes = np.floor(
        np.log2(item_vectors.lengths[longest_first] + 1) * _CLASSES_PER_DOUBLING
    )
    bounds = run_bounds(classes, np.arange(len(classes)) // _VECTORS_PER_BUCKET)
    buckets = [
        item_vectors.take(longest_first[start:stop]) for start, stop in pairwise(bounds)
    ]
    query_batches = [
        queries.slice(start, _QUERIES_AT_ONCE)
        for start in range(0, len(queries) or 1, _QUERIES_AT_ONCE)
    ]
    return pa.concat_tables(
        _search_buckets(batch, buckets, width, k) for batch in query_batches
    )


def _search_buckets(
    queries: pa.Table, buckets: list["_Vectors"], width: int, k: int
) -> pa.Table:
    query_vectors = _Vectors(
        to_padded_matrix(queries["vector"].combine_chunks(), width), queries["vec_id"]
    )
    thresholds = queries["least"].to_numpy().copy()
    top_k = np.zeros((4, 0), np.int64)
    for bucket in buckets:
        query, item = _find_candidates(query_vectors, bucket, thresholds, k)
        scores, underflow = _exact_inner_products(query_vectors, bucket, query, item)
        top_k = np.hstack(
            [
                top_k,
                np.stack([query, bucket.ids[item], scores, underflow])[
                    :, scores >= thresholds[query]
                ],
            ]
        )
        top_k = top_k[:, np.lexsort((top_k[1], top_k[3], ~top_k[2], top_k[0]))]
        rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
        thresholds[top_k[0, rank == k - 1]] = top_k[2, rank == k - 1]
        top_k = top_k[:, rank < k]
    query, vec_id, score, underflow = np.ascontiguousarray(top_k)
    score = pa.array(score, mask=underflow > 0)
    return pa.table(
        {
            "row": queries["row"].take(query),
            "query_id": query_vectors.ids[query],
            "vec_id": vec_id,
            "score": score,
        }
    )


class _Vectors:
    def __init__(self, values: np.ndarray, ids: np.ndarray | pa.ChunkedArray):
        self.values = values.astype(np.int64)
        self.ids = np.asarray(ids)
        self.lengths = np.linalg.norm(values, axis=1)
        self.units = values / np.maximum(self.lengths, 1)[:, None]

    def take(self, indices: np.ndarray) -> "_Vectors":
        return _Vectors(self.values[indices], self.ids[indices])


def _exact_inner_products(
    queries: _Vectors, items: _Vectors, query: np.ndarray, item: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs' exact inner products and a mask of 64-bit underflows, which are clamped to `_NO_SCORE`.

    Positive overflow raises, since the query's best score must then overflow too.
    """
    scores = np.einsum("ij,ij->i", queries.values[query], items.values[item])
    underflow = np.zeros(len(query), bool)
    for pair in np.flatnonzero(
        queries.lengths[query] * items.lengths[item] >= 2.0**63 * (1 - _TOLERANCE)
    ):
        exact_score = queries.values[query[pair]].astype(object) @ items.values[
            item[pair]
        ].astype(object)
        if exact_score >= 2**63:
            raise OverflowError(
                _OVERFLOW_MESSAGE % (queries.ids[query[pair]], items.ids[item[pair]])
            )
        scores[pair], underflow[pair] = (
            max(exact_score, _NO_SCORE),
            exact_score < _NO_SCORE,
        )
    return scores, underflow


def _find_candidates(
    queries: _Vectors, bucket: _Vectors, least: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket's candidate (query, item) index pairs, using the cheaper pruning method per query."""
    cosines = least / np.maximum(queries.lengths * bucket.lengths[0], 1) - _TOLERANCE
    min_lengths = least / np.maximum(queries.lengths, 1) * (1 - _TOLERANCE)
    long_enough = np.searchsorted(-bucket.lengths, -min_lengths, side="right")

    prunable = np.flatnonzero((cosines > 0) & (cosines <= 1))
    selected, query, item = _prune_by_coordinates(
        queries.units[prunable], bucket, cosines[prunable], long_enough[prunable]
    )
    long_enough[prunable[selected]] = 0
    pairs = [np.stack([prunable[query], item])]
    if (scan_queries := np.flatnonzero(long_enough)).size:
        prefix = np.arange(long_enough.max())
        id_order = prefix[np.argsort(bucket.ids[prefix], kind="stable")]
        query, item = _prune_by_matmul(
            queries.take(scan_queries), bucket.take(id_order), least[scan_queries], k
        )
        pairs.append(np.stack([scan_queries[query], id_order[item]]))
    query, item = np.hstack(pairs)
    not_self_match = queries.ids[query] != bucket.ids[item]
    return query[not_self_match], item[not_self_match]


def _prune_by_coordinates(
    units: np.ndarray, bucket: _Vectors, cosines: np.ndarray, long_enough: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the queries for which coordinate pruning is cheaper than length pruning, and their candidate pairs.

    If an item is within some angle of a query, their angles to any axis differ by at most that angle.
    """
    focus_coords = np.argsort(-np.abs(units), axis=1)[:, :_FOCUS_COORDINATES]
    angles = np.arccos(np.take_along_axis(units, focus_coords, axis=1).clip(-1, 1))
    max_angle = np.arccos(cosines)[:, None]
    low = np.cos(np.minimum(angles + max_angle, np.pi)) - _TOLERANCE
    high = np.cos(np.maximum(angles - max_angle, 0)) + _TOLERANCE

    # Concatenate one sorted list per coordinate, offsetting each into its own range to keep the result sorted.
    sort_order = np.argsort(bucket.units.T, axis=1)
    values = (
        np.take_along_axis(bucket.units.T, sort_order, axis=1)
        + 4 * np.arange(len(sort_order))[:, None]
    ).ravel()
    starts, stops = (
        np.searchsorted(values, bound[:, 0] + 4 * focus_coords[:, 0])
        for bound in (low, high)
    )
    selected = np.flatnonzero((stops - starts) * _GATHER_COST < long_enough)
    counts = (stops - starts)[selected]
    query = np.repeat(selected, counts)
    item = sort_order.ravel()[concat_ranges(starts[selected], counts)]
    item_coords = bucket.units[item[:, None], focus_coords[query]]
    is_feasible = ((item_coords >= low[query]) & (item_coords <= high[query])).all(
        axis=1
    )
    return selected, query[is_feasible], item[is_feasible]


def _prune_by_matmul(
    queries: _Vectors, items: _Vectors, least: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Score all pairs by matrix multiplication and return the top-k candidates. `items` must be sorted by id."""
    scores = queries.values.astype(float) @ items.values.astype(float).T
    scores[queries.ids[:, None] == items.ids] = -np.inf
    kth = min(k, len(items.ids))
    least = np.where(least == _NO_SCORE, -np.inf, least)
    threshold = np.maximum(least, np.partition(scores, -kth, axis=1)[:, -kth])[:, None]
    # Small products are exact in floating point, so only the first k ties need rescoring.
    is_tie = scores == threshold
    is_candidate = (scores > threshold) | is_tie & (
        is_tie.cumsum(axis=1, dtype=np.int16) <= k
    )
    upper_bound = queries.lengths * items.lengths.max()
    is_inexact = upper_bound >= 2**52
    is_candidate[is_inexact] = (
        scores[is_inexact]
        >= threshold[is_inexact] - upper_bound[is_inexact, None] * _TOLERANCE
    )
    return np.nonzero(is_candidate)

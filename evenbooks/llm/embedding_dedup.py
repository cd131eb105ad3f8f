"""Near-duplicate detection for embeddings using multiprobe cross-polytope LSH."""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbooks.llm.arrays import Batches, iter_groups, list_array, to_padded_matrix
from evenbooks.llm.cross_polytope import CrossPolytopeTables, collide, normalize_rows
from evenbooks.llm.rows import is_finite
from evenbooks.llm.tiles import TILE_KEY, assign_tiles, spanning_edges
from evenbooks.operators.graphs import connected_components
from evenbooks.operators.skew import broadcast_if_small
from evenbooks.scratch import materialize_as_table, temporary_tables

_HASH_BATCH_SIZE = 256


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    probes: int = 8,
    seed: int = 0,
    block_vectors: int = 768,
    tables_at_once: int = 3,
) -> DataFrame:
    """Match `embedding` vectors with cosine similarity of at least `threshold` and find their connected components.

    Every vector is hashed. The number of tables is chosen so that `recall` of the pairs at exactly the
    threshold collide in a probed bucket; more similar pairs collide more often. Candidate pairs are
    verified in double precision, so no match is below the threshold. Identical vectors are deduplicated
    before the search, cells larger than `block_vectors` are split across tasks, and pairs are counted
    within each task rather than emitted.

    Each table shuffles the vectors once, and a billion vectors need about 70 tables. Each pass searches
    `tables_at_once` tables, which bounds disk usage without affecting the result.

    Returns one row per input row with `vec_id`, `n_links` (the number of other rows it matches directly),
    `component_id` (the minimum id in its component, including its own) and `kept` (whether it has that id).

    Null, empty and zero vectors, and those with a null or non-finite element, match nothing. Vectors of
    different lengths never match. Duplicate rows match each other. Null ids are ignored when taking the
    minimum. Empty input returns no rows. Other columns, including labels, are ignored.
    """
    is_valid = is_finite("embedding") & F.exists("embedding", lambda x: x != 0)
    digest = F.struct(
        *[F.xxhash64(F.lit(half), "embedding").alias(half) for half in ("high", "low")]
    )
    hashed = embeddings.select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.when(is_valid, digest).alias("digest"),
    )
    deduped = hashed.dropna(subset="digest").groupBy("digest", "embedding")
    deduped = deduped.agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("least_id")
    )
    with temporary_tables():
        vectors = materialize_as_table(
            deduped.withColumn("node", F.monotonically_increasing_id())
        )
        num_vectors, dimension = vectors.agg(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        index = CrossPolytopeTables.tuned(
            dimension or 1, num_vectors, threshold, recall, probes, seed
        )
        passes = [
            slice(start, start + tables_at_once)
            for start in range(0, index.tables, tables_at_once)
        ]
        matches = [
            _search_cells(
                _assign_cells(vectors, index, tables), index, threshold, block_vectors
            )
            for tables in passes
        ]
        results = broadcast_if_small(
            _assign_components(vectors, reduce(DataFrame.union, matches))
        )

    component_id = F.coalesce("component_id", "vec_id")
    return hashed.join(results, "digest", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _assign_cells(
    vectors: DataFrame, index: CrossPolytopeTables, tables: slice
) -> DataFrame:
    """Return one row per vector and hash table in `tables`, with the cell id as `group`."""

    def compute_cells(embeddings: pa.Array) -> pa.Array:
        chunks = [
            embeddings[start : start + _HASH_BATCH_SIZE]
            for start in range(0, len(embeddings), _HASH_BATCH_SIZE)
        ]
        cells = np.concatenate(
            [
                index.cells(
                    normalize_rows(_rescale_vectors(chunk, index.width)), tables
                ).T
                for chunk in chunks
            ]
        )
        return list_array(
            cells.ravel(), np.arange(len(embeddings) + 1) * cells.shape[1]
        )

    cells = F.arrow_udf(compute_cells, "array<long>")("embedding")
    return vectors.select(
        "node", "copies", "embedding", F.explode(cells).alias("group")
    )


def _search_cells(
    members: DataFrame, index: CrossPolytopeTables, threshold: float, block_vectors: int
) -> DataFrame:
    """Find matches within each cell. Materializing the result frees the shuffle files for the next pass."""
    tiled = assign_tiles(members, block_vectors, F.lit(1), F.lit(False))
    sorted_tiles = tiled.repartition(*TILE_KEY).sortWithinPartitions(*TILE_KEY)
    search = partial(_search_tiles, index=index, threshold=threshold)
    return materialize_as_table(
        sorted_tiles.mapInArrow(search, "node long, links long, target long")
    )


def _assign_components(vectors: DataFrame, matches: DataFrame) -> DataFrame:
    """Return `digest`, `n_links` and `component_id` for each vector with a match or an exact duplicate."""
    edges = (
        matches.filter("node != target")
        .select(F.col("node").alias("source"), "target")
        .distinct()
    )
    nodes = (
        vectors.join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components(materialize_as_table(edges)), "node", "left")
        .select(
            "digest",
            "least_id",
            F.coalesce("component", "node").alias("component"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    matched_nodes = materialize_as_table(nodes.filter("n_links > 0"))
    min_ids = broadcast_if_small(
        matched_nodes.groupBy("component").agg(F.min("least_id").alias("component_id"))
    )
    return matched_nodes.join(min_ids, "component").select(
        "digest", "n_links", "component_id"
    )


def _rescale_vectors(embeddings: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to float64 and scale by powers of two to avoid overflow or underflow when squaring."""
    vectors = to_padded_matrix(embeddings, width).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _search_tiles(
    batches: Batches, index: CrossPolytopeTables, threshold: float
) -> Batches:
    """For each matched node in a tile, yield its count of matching rows there and a node in the same component."""
    for tile in iter_groups(batches, TILE_KEY):
        table = tile["group"][0].as_py() >> index.cell_bits
        vectors = _rescale_vectors(tile["embedding"], index.width)
        probed = index.probed(normalize_rows(vectors), slice(table, table + 1))[:, 0]
        left, right = _find_similar_pairs(vectors, probed, threshold)
        sides = tile["side"].to_numpy()
        lengths = pc.list_value_length(tile["embedding"]).to_numpy()
        is_valid_pair = (sides[left] + sides[right] == 0) & (
            lengths[left] == lengths[right]
        )
        left, right = _drop_previously_found_pairs(
            vectors, left[is_valid_pair], right[is_valid_pair], index, table
        )
        if left.size:
            adjacency = np.zeros((len(vectors), len(vectors)), bool)
            adjacency[left, right] = adjacency[right, left] = True
            nodes = tile["node"].to_numpy()
            match_counts = adjacency @ tile["copies"].to_numpy()
            source_indices, target_indices = spanning_edges(adjacency)
            targets = nodes.copy()
            targets[source_indices] = nodes[target_indices]
            yield pa.record_batch(
                {"node": nodes, "links": match_counts, "target": targets}
            ).filter(match_counts > 0)


def _find_similar_pairs(
    vectors: np.ndarray, probed: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each bucket's vectors with those that probe it, and return the unique pairs that meet `threshold`."""
    sq_norms = (vectors * vectors).sum(axis=1)
    is_similar = np.zeros((len(vectors), len(vectors)), bool)
    probe_mask = np.zeros((probed.max() + 1, len(vectors)), bool)
    probe_mask[probed, np.arange(len(vectors))] = True
    for bucket in np.unique(probed[0]):
        members = np.flatnonzero(probed[0] == bucket)[:, None]
        queries = np.flatnonzero(probe_mask[bucket])
        dot_products = vectors[members[:, 0]] @ vectors[queries].T
        is_similar[members, queries] = (
            dot_products / np.sqrt(sq_norms[members] * sq_norms[queries]) >= threshold
        )
    return np.nonzero(np.triu(is_similar | is_similar.T, 1))


def _drop_previously_found_pairs(
    vectors: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    index: CrossPolytopeTables,
    table: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that collide in an earlier table, so that each pair is counted once without a shuffle."""
    is_paired = np.zeros(len(vectors), bool)
    is_paired[left] = is_paired[right] = True
    if table and left.size:
        cells, probed = index.hashes(normalize_rows(vectors[is_paired]), slice(table))
        positions = np.cumsum(is_paired) - 1
        for prev in range(table):
            pair_hashes = [
                (cells[prev, positions[side]], probed[:, prev, positions[side]])
                for side in (left, right)
            ]
            is_new = ~collide(*pair_hashes[0], *pair_hashes[1])
            left, right = left[is_new], right[is_new]
    return left, right

"""Find near-duplicate candidates with min-max hashing and verify them on their full shingle sets."""

from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbooks.llm.arrays import (
    Batches,
    list_array,
    lengths_to_offsets,
    run_bounds,
    slice_batches,
    align_batches_to_groups,
)
from evenbooks.llm.rows import (
    DOCUMENT_KEY,
    document_key,
    limit_arrow_batch_size,
    text_bytes,
)
from evenbooks.llm.shingles import (
    band_buckets,
    min_max_signatures,
    shingle_sets,
    pairwise_jaccard_matches,
)
from evenbooks.llm.tiles import TILE_KEY, assign_tiles, spanning_edges
from evenbooks.operators.graphs import connected_components
from evenbooks.operators.skew import broadcast_if_small
from evenbooks.scratch import materialize_as_table, temporary_tables

_SLICE_BYTES = 512 << 10
# Each set counts as at least this many shingles, which bounds a block's set count as well as its size.
_MIN_WEIGHT = 1024
# Counting a group's shingles costs about as much as comparing each member against this many blocks.
_PRUNING_THRESHOLD_BLOCKS = 16


class MinMaxHash(NamedTuple):
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the default bands, the false negative rate is 1 in 200,000 at a similarity of exactly 0.8 and
    1 in 170 million at 0.85. A task holds two blocks of about `block_sets` sets at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    rows: int = 6
    seed: int = 0
    block_sets: int = 512

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, so rounding never drops a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6)


def near_duplicates(docs: DataFrame, search: MinMaxHash = MinMaxHash()) -> DataFrame:
    """Cluster documents connected by a shingle-set Jaccard similarity at or above the threshold.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Returns one row per input row with
    `doc_id`, `n_shingles`, `component_id` (the minimum id in its connected component) and `kept`
    (whether `doc_id` equals `component_id`).

    Text shorter than a shingle yields one shingle, and long text is not truncated. Text that is null or
    has no words never matches. Duplicate rows get identical results. Null ids are ignored when choosing
    the minimum. Empty input returns no rows. Other columns are ignored.
    """
    component_id = F.coalesce("first.doc_id", "doc_id")
    return _assign_duplicate_groups(docs, search).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, search: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Keep exactly one row per `near_duplicates` group, even when ids are null or duplicated.

    All columns pass through, regardless of their names.
    """
    grouped = _assign_duplicate_groups(docs, search).filter(F.isnotnull("first"))
    dedup_flags = broadcast_if_small(
        grouped.groupBy(F.struct(*DOCUMENT_KEY).alias("key")).agg(
            F.bool_or(F.struct(*DOCUMENT_KEY) == F.col("first")).alias("stays"),
            F.count("*").alias("copies"),
        )
    )
    keyed_docs = docs.select(
        F.struct(*document_key()).alias("key"), F.struct("*").alias("row")
    )
    deduplicated = keyed_docs.join(
        dedup_flags.filter("NOT stays OR copies > 1"), "key", "left_anti"
    )
    if not (duplicate_keys := dedup_flags.filter("stays AND copies > 1")).isEmpty():
        deduplicated = deduplicated.union(
            keyed_docs.join(duplicate_keys, "key", "left_semi").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def _assign_duplicate_groups(docs: DataFrame, search: MinMaxHash) -> DataFrame:
    """Return each row's key, `n_shingles` and `first`, its group's canonical key (null for singletons)."""
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(*document_key(), text_bytes())
    schema = "doc_id long, text_hash long, n_shingles long, digest binary, buckets array<long>"
    profiles = texts.mapInArrow(partial(_compute_profiles, search=search), schema)
    profiles = materialize_as_table(
        profiles.withColumn("row", F.monotonically_increasing_id())
    )

    # Collapse identical shingle sets into one node so exact duplicates add no work downstream.
    distinct_sets = (
        profiles.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("row").alias("node"), F.count("*").alias("n"))
    )
    duplicate_sets = broadcast_if_small(distinct_sets.filter("n > 1").drop("n"))
    rows = profiles.join(duplicate_sets, "digest", "left").withColumn(
        "node", F.coalesce("node", "row")
    )
    with temporary_tables():
        components = _find_components(rows.filter("node = row"), texts, search)

    rows = rows.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    canonical_key = F.min_by(
        F.struct(*DOCUMENT_KEY), F.struct(F.isnull("doc_id"), *DOCUMENT_KEY)
    )
    groups = (
        rows.groupBy("component")
        .agg(canonical_key.alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    return rows.join(broadcast_if_small(groups), "component", "left").select(
        *DOCUMENT_KEY, "n_shingles", "first"
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, search: MinMaxHash
) -> DataFrame:
    """Find the connected components of similar nodes that share an LSH bucket, in two passes.

    The first pass compares each node only within a block of nodes with the same leader (the minimum node
    across its buckets). This takes linear time and connects most of even a very large group. The second
    pass compares all pairs in buckets that still span multiple components, skipping pairs within the
    bucket's largest component.
    """
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    collisions = materialize_as_table(
        entries.join(broadcast_if_small(buckets.filter("n > 1").drop("n")), "bucket")
    )
    leaders = collisions.groupBy("node").agg(F.min("leader").alias("leader"))
    node_cols = [
        "node",
        "leader",
        "n_shingles",
        F.greatest("n_shingles", F.lit(_MIN_WEIGHT)).alias("weight"),
    ]
    candidate_keys = broadcast_if_small(
        nodes.join(leaders, "node").select(
            F.struct(*DOCUMENT_KEY).alias("key"), *node_cols
        )
    )
    candidate_texts = (
        texts.select(F.struct(*DOCUMENT_KEY).alias("key"), "text")
        .join(candidate_keys, "key")
        .drop("key")
    )
    candidates = materialize_as_table(candidate_texts.dropDuplicates(["node"]))
    capacity = search.block_sets * _MIN_WEIGHT

    block_counts = (
        candidates.groupBy("leader")
        .agg(F.ceil(F.sum("weight") / capacity).alias("blocks"))
        .filter("blocks > 1")
    )
    # Hash-partition oversized groups twice with different salts, so overlapping blocks connect the group.
    salted_tiles = [
        F.pmod(F.xxhash64(F.lit(salt), "node"), "blocks") * 2 + salt
        for salt in range(2)
    ]
    tiles = F.when(F.isnull("blocks"), F.array(F.lit(0))).otherwise(
        F.array(*salted_tiles)
    )
    blocks = candidates.join(
        broadcast_if_small(block_counts), "leader", "left"
    ).withColumn("tile", F.explode(tiles))
    edges = _find_verified_edges(blocks.withColumnRenamed("leader", "group"), search)
    components = broadcast_if_small(connected_components(edges))

    members = materialize_as_table(
        _unresolved_bucket_members(collisions, components).join(candidates, "node")
    )
    is_resolved = F.col("component") == F.col("group")
    unresolved_loads = (
        members.filter(~is_resolved).groupBy("group").agg(F.sum("weight").alias("load"))
    )
    if not (
        skewed_groups := unresolved_loads.filter(
            F.col("load") > _PRUNING_THRESHOLD_BLOCKS * capacity
        )
    ).isEmpty():
        prunable = _find_prunable_members(
            members.join(broadcast_if_small(skewed_groups), "group", "left_semi"),
            search,
        )
        members = materialize_as_table(
            members.join(prunable, ["group", "node"], "left_anti")
        )
    tiled = assign_tiles(members, capacity, F.col("weight"), is_resolved)
    # Replace node ids with component ids so only edges between different components are returned.
    new_edges = _find_verified_edges(
        tiled.withColumn("node", F.col("component")), search
    )
    return (
        components
        if new_edges.isEmpty()
        else broadcast_if_small(connected_components(edges.union(new_edges)))
    )


def _unresolved_bucket_members(
    collisions: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the nodes of buckets spanning multiple components, with the bucket's largest component as `group`."""
    with_sizes = components.join(
        broadcast_if_small(components.groupBy("component").count()), "component"
    )
    labelled = collisions.join(
        broadcast_if_small(with_sizes), "node", "left"
    ).withColumn("component", F.coalesce("component", "node"))
    buckets = labelled.groupBy("bucket").agg(
        F.max_by("component", F.struct("count", "component")).alias("group"),
        (F.min("component") != F.max("component")).alias("is_mixed"),
    )
    unresolved_buckets = broadcast_if_small(buckets.filter("is_mixed").drop("is_mixed"))
    return (
        labelled.join(unresolved_buckets, "bucket")
        .select("group", "node", "component")
        .distinct()
    )


def _find_prunable_members(members: DataFrame, search: MinMaxHash) -> DataFrame:
    """Return members with too many shingles unique within their group to reach the similarity threshold.

    These documents share a bucket only because of a common passage. Finding them takes linear time.
    """

    def compute_shingles(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            shingles, offsets = shingle_sets(batch["text"], search.shingle_words)
            yield batch.drop_columns("text").append_column(
                "shingles", list_array(shingles.view(np.int64), offsets)
            )

    texts = members.select("group", "node", "n_shingles", "text")
    shingled = texts.mapInArrow(
        compute_shingles, "group long, node long, n_shingles long, shingles array<long>"
    )
    shared_count = F.col("n_shingles") - F.col("count")
    return (
        shingled.withColumn("shingle", F.explode("shingles"))
        .groupBy("group", "shingle")
        .agg(
            F.count("*").alias("owners"),
            F.max("node").alias("node"),
            F.max("n_shingles").alias("n_shingles"),
        )
        .filter("owners = 1")
        .groupBy("group", "node", "n_shingles")
        .count()
        .filter(
            shared_count * search.ratio.denominator
            < F.col("n_shingles") * search.ratio.numerator
        )
    )


def _find_verified_edges(tiled: DataFrame, search: MinMaxHash) -> DataFrame:
    sorted_tiles = (
        tiled.select(*TILE_KEY, "node", "text")
        .repartition(*TILE_KEY)
        .sortWithinPartitions(*TILE_KEY)
    )
    return materialize_as_table(
        sorted_tiles.mapInArrow(
            partial(_links, search=search), "source long, target long"
        )
    )


def _compute_profiles(batches: Batches, search: MinMaxHash) -> Batches:
    permutations = (search.bands * search.rows + 1) // 2
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        shingles, offsets = shingle_sets(batch["text"], search.shingle_words)
        sizes = np.diff(offsets)
        signatures = min_max_signatures(
            shingles, offsets[:-1][sizes > 0], permutations, search.seed
        )
        buckets = band_buckets(signatures, search.bands, search.rows)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": sizes,
                "digest": [
                    xxhash.xxh3_128_digest(shingles[start:stop])
                    for start, stop in pairwise(offsets)
                ],
                "buckets": list_array(
                    buckets.ravel(), lengths_to_offsets((sizes > 0) * search.bands)
                ),
            }
        )


def _links(batches: Batches, search: MinMaxHash) -> Batches:
    for batch in align_batches_to_groups(
        slice_batches(batches, "text", _SLICE_BYTES), TILE_KEY
    ):
        shingles, offsets = shingle_sets(batch["text"], search.shingle_words)
        nodes, edges = batch["node"].to_numpy(), []
        for start, stop in pairwise(
            run_bounds(*[batch[key].to_numpy() for key in TILE_KEY])
        ):
            tile_sets = shingles[offsets[start] : offsets[stop]], np.diff(
                offsets[start : stop + 1]
            )
            edges.append(
                nodes[
                    start
                    + np.stack(
                        spanning_edges(
                            pairwise_jaccard_matches(*tile_sets, search.ratio)
                        )
                    )
                ]
            )
        source, target = np.concatenate(edges, axis=1)
        yield pa.record_batch(
            {"source": source[source != target], "target": target[source != target]}
        )

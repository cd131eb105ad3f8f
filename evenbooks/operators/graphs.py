"""Graph algorithms that traverse document links to any depth in a logarithmic number of iterations."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenbooks.operators.skew import (
    HOT_GROUP_ROWS,
    broadcast_if_small,
    get_threshold,
    get_shuffle_partitions,
)
from evenbooks.scratch import (
    drop_materialized,
    materialize,
    materialize_and_measure,
    materialize_as_table,
)


def connected_components(edges: DataFrame, _depth: int = 0) -> DataFrame:
    """Label each `node` with a `component`, identified by one of its nodes. `source` and `target` must be non-null.

    Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component
    analysis", 2020) with larger steps. Each task contracts a bounded partition of the edges. Nodes that
    span partitions connect the local components into a smaller graph, which is solved recursively.
    """
    symmetric_edges = edges.select("source", "target").union(
        edges.select("target", "source")
    )
    num_partitions = _slice_count(symmetric_edges)
    if num_partitions == 1:
        return materialize(
            _components_within_partitions(
                edges.select("source", "target").repartition(1), _depth
            )
        )

    # Range partitioning co-locates a node's edges, but still splits a node with too many for one task.
    partitioned_edges = symmetric_edges.repartitionByRange(
        num_partitions, "source", "target"
    )
    local_components = materialize(
        _components_within_partitions(partitioned_edges, seed=_depth)
    )

    # A node occurs at most once per partition, which bounds the window size.
    labeled_nodes = local_components.withColumn(
        "chosen", F.min("component").over(Window.partitionBy("node"))
    )
    contracted_edges = labeled_nodes.filter(
        F.col("component") != F.col("chosen")
    ).select(F.col("component").alias("source"), F.col("chosen").alias("target"))
    merged_components = connected_components(
        materialize(contracted_edges.distinct()), _depth + 1
    )
    return materialize(
        local_components.groupBy("node")
        .agg(F.min("component").alias("chosen"))
        .join(
            broadcast_if_small(merged_components.withColumnRenamed("node", "chosen")),
            "chosen",
            "left",
        )
        .select("node", F.coalesce("component", "chosen").alias("component"))
    )


def find_roots(parents: DataFrame) -> DataFrame:
    """Return the `root` and `depth` (number of edges) of each `node`, given its single `parent`.

    Other columns come from the path's last edge. If a path leads into a cycle, all columns but `node`
    are null. Each iteration doubles the distance covered (pointer jumping). Once an iteration resolves
    no path, the rest are all cyclic, because a path to a root has a node at every smaller depth.
    """
    last_edge_columns = ["root", *parents.drop("node", "parent").columns]
    initial_state = {"depth": F.lit(1).cast("long"), "ended": F.lit(False)}
    paths = parents.withColumnRenamed("parent", "root").withColumns(initial_state)
    prev_paths, prev_unresolved_count = paths, None
    while True:
        paths, unresolved_count = materialize_and_measure(
            paths, F.count_if(~F.col("ended")), materialize_as_table
        )
        drop_materialized(prev_paths)
        if unresolved_count in (0, prev_unresolved_count):
            break
        prev_paths = paths
        paths = _double_paths(paths, last_edge_columns)
        prev_unresolved_count = unresolved_count
    return paths.select(
        "node",
        *[
            F.when(F.col("ended"), F.col(name)).alias(name)
            for name in ("depth", *last_edge_columns)
        ],
    )


def _slice_count(edges: DataFrame) -> int:
    """Return enough partitions to keep tasks busy, or more if one would exceed ten times the hot group threshold."""
    size_ratio = edges.count() / get_threshold(edges, HOT_GROUP_ROWS)
    return math.ceil(
        max(1, min(size_ratio, get_shuffle_partitions(edges)), size_ratio / 10)
    )


def _double_paths(paths: DataFrame, last_edge_columns: Sequence[str]) -> DataFrame:
    """Extend each unresolved path with the path starting at its endpoint, or mark it ended if there is none."""
    next_paths = paths.select(
        F.col("node").alias("root"),
        F.struct(*last_edge_columns, "depth", "ended").alias("next"),
    )
    terminal_state = F.struct(
        *last_edge_columns,
        F.lit(0).cast("long").alias("depth"),
        F.lit(True).alias("ended"),
    )
    extended_paths = (
        paths.filter(~F.col("ended"))
        .join(next_paths, "root", "left")
        .select(
            "node",
            F.col("depth").alias("covered"),
            F.coalesce("next", terminal_state).alias("next"),
        )
        .select("node", "covered", "next.*")
        .withColumn("depth", F.col("covered") + F.col("depth"))
    )
    return paths.filter("ended").unionByName(extended_paths.drop("covered"))


def _components_within_partitions(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-hash node of its connected component within the partition.

    Hashes are the same across tasks, so tasks that see the same neighbourhood tend to pick the same label.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        endpoints = pa.concat_arrays(
            [*table["source"].chunks, *table["target"].chunks]
        ).dictionary_encode()
        node_hashes = np.empty(len(endpoints.dictionary), np.int64)
        node_hashes[endpoints.indices] = np.concatenate(
            [table["source_lot"], table["target_lot"]]
        )
        hash_order = np.argsort(node_hashes, kind="stable")
        nodes = endpoints.dictionary.take(hash_order)
        left, right = np.split(np.argsort(hash_order)[endpoints.indices], 2)

        labels = np.arange(len(nodes))
        while (left != right).any():
            np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
            while (labels != labels[labels]).any():
                labels = labels[labels]
            left, right = labels[left], labels[right]
        yield pa.record_batch({"node": nodes, "component": nodes.take(labels)})

    hashed_edges = edges.withColumns(
        {f"{name}_lot": F.xxhash64(F.lit(seed), name) for name in ("source", "target")}
    )
    node_type = dict(edges.dtypes)["source"]
    return hashed_edges.mapInArrow(
        label_nodes, f"node {node_type}, component {node_type}"
    )

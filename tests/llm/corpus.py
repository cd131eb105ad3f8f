"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbooks.llm.queries import TABLES
from tests.helpers import make_df

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "anchor bucket component copies digest document epoch found group ids key kept node rank row score size "
    "spans start taken target text_hash tile weight"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "é😀 \u00a0 中文\u2003",
    "12 345",
    "a" * 3000,
]


def prose(rng: random.Random, num_words: int, alphabet: str = "abcdefghé") -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def make_documents_df(spark, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples of its leading columns, and add the colliding columns."""
    records = [dict(zip(("doc_id", "text", "lang", "source"), row)) for row in rows]
    return with_colliding_columns(make_df(spark, TABLES["documents"], records))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(f"own {name}")
            for name in COLLIDING_COLUMNS
            if name not in df.columns
        }
    )


def with_edge_case_ids(texts: list) -> list[tuple]:
    """Assign sequential IDs to the texts, then append a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate(texts))
    return [*rows, rows[-1], (0, "another text under a repeated id"), (None, texts[-2])]


def get_min_component_ids(ids: list, edges: Iterable[tuple[int, int]]) -> list:
    """Return the minimum non-null ID in each node's connected component. Nodes are indices into `ids`."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]

"""Train the node classifier on a sample of a crawl and extract the main text of every page."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbooks.llm.arrays import run_bounds, slice_batches
from evenbooks.llm.main_text.boosting import BoostedTrees
from evenbooks.llm.main_text.dom import LABEL_ATTRIBUTE, Forest, parse
from evenbooks.llm.main_text.features import (
    CONTENT,
    ancestor_sums,
    subtree_sums,
    decode,
    is_kind,
    nearest_marked_ancestor,
    node_features,
    root_indices,
    text_lengths,
)
from evenbooks.llm.main_text.layouts import generate_training_page
from evenbooks.llm.rows import limit_arrow_batch_size

_SLICE_BYTES = 1 << 20


def fit_extractor(
    pages: DataFrame,
    sample_pages: int = 200,
    sample_page_bytes: int = 100_000,
    generated_pages: int = 1200,
    trees: int = 80,
    depth: int = 6,
    seed: int = 0,
) -> BoostedTrees:
    """Train a main-text node classifier on a bounded sample of `html` plus synthetic pages.

    A page counts as labelled if it marks its main text with `data-main` attributes or has exactly one
    article element. At most `sample_pages` labelled pages, of up to `sample_page_bytes` each, are
    sampled by hash.
    """
    is_labelled = F.col("html").contains(LABEL_ATTRIBUTE) | (
        F.regexp_count("html", F.lit(r"<article[\s>]")) == 1
    )
    sample_key = F.pmod(F.xxhash64(F.lit(seed), "html"), F.lit(2**53)) / 2**53
    # Downsample first so the final top-k stays small regardless of the number of tasks.
    sample_fraction = 10 * sample_pages / max(pages.count(), 1)
    candidates = pages.filter(
        (sample_key < sample_fraction) & (F.octet_length("html") <= sample_page_bytes)
    )
    sample = (
        candidates.filter(is_labelled)
        .select("html")
        .distinct()
        .orderBy(sample_key)
        .take(sample_pages)
    )

    generated = [
        generate_training_page(seed * generated_pages + i)
        for i in range(generated_pages)
    ]
    forest = parse([row.html for row in sample] + generated)
    return BoostedTrees.fit(
        node_features(forest), labelled_nodes(forest), trees, depth, seed
    )


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add a `text` column with the main text of the full `html` document.

    Menus, headers, footers, notices, adverts and comments are removed. The model scores every node, and
    the best-scoring selection that is consistent between ancestors and descendants is kept. Character
    references are decoded, whitespace within a block is collapsed, and blocks are joined in document
    order with a single space. No shuffle is required.

    A page that is null, empty or has no main text yields an empty string. Markup may be malformed, long
    or arbitrarily nested. Nodes with a tied score are excluded. Duplicate rows and empty inputs need no
    special handling. An existing `text` column is replaced; all other columns pass through.
    """
    limit_arrow_batch_size(pages.sparkSession)

    def extract(html: pa.Array) -> pa.Array:
        texts = []
        for batch in slice_batches(
            [pa.record_batch({"html": html})], "html", _SLICE_BYTES
        ):
            forest = parse(
                [
                    (page or b"").decode(errors="replace")
                    for page in batch["html"].to_pylist()
                ]
            )
            texts += extract_selected_text(
                forest, decode(forest.parent, model.log_odds(node_features(forest)))
            )
        return pa.array(texts, pa.string())

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a downstream filter.
    return pages.withColumn(
        "text",
        F.arrow_udf(extract, "string").asNondeterministic()(
            F.col("html").cast("binary")
        ),
    )


def labelled_nodes(forest: Forest) -> np.ndarray:
    """Return a mask of main-text nodes from each page's labels, falling back to its article landmarks."""
    by_label = forest.label[nearest_marked_ancestor(forest, forest.label >= 0)] == 1
    is_landmark = forest.tag_roles == CONTENT
    is_article = is_landmark & (subtree_sums(forest, is_landmark) == 1)
    in_article = ancestor_sums(forest, is_article) > 0
    in_boilerplate = (
        ancestor_sums(forest, (forest.roles & ~CONTENT > 0) & in_article & ~is_article)
        > 0
    )
    by_landmark = in_article & (
        ~in_boilerplate | is_kind(forest, "title")[forest.parent]
    )
    is_main = np.where(
        subtree_sums(forest, forest.label >= 0)[root_indices(forest)] > 0,
        by_label,
        by_landmark,
    )
    return subtree_sums(forest, is_main * text_lengths(forest)) > 0


def extract_selected_text(forest: Forest, is_selected: np.ndarray) -> Sequence[str]:
    """Return the text of each page's selected nodes, preserving word boundaries around excluded nodes."""
    blocks = forest.block.tolist()
    fragments = [
        " " * (block != prev_block)
        + (text if selected else " " * (text[:1].isspace() or text[-1:].isspace()))
        for text, selected, block, prev_block in zip(
            forest.texts, is_selected.tolist(), blocks, [None, *blocks]
        )
    ]
    return [
        " ".join("".join(fragments[start:stop]).split())
        for start, stop in pairwise(run_bounds(root_indices(forest)))
    ]

"""Compute DOM node features and decode classifier scores into a consistent node selection."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from evenbooks.llm.arrays import lengths_to_offsets
from evenbooks.llm.main_text.dom import KINDS, ROLES, Forest

CONTENT, _FORM = (1 << list(ROLES).index(role) for role in ("content", "form"))


def subtree_sums(forest: Forest, values: np.ndarray) -> np.ndarray:
    """Sum `values` over each node and its descendants."""
    prefix_sums = lengths_to_offsets(values)
    return prefix_sums[forest.end] - prefix_sums[:-1]


def ancestor_sums(forest: Forest, values: np.ndarray) -> np.ndarray:
    """Sum `values` over each node and its ancestors."""
    return np.cumsum(
        values - np.bincount(forest.end, values, len(values) + 1)[:-1].astype(np.int64)
    )


def text_lengths(forest: Forest) -> np.ndarray:
    return np.array([len(text.strip()) for text in forest.texts])


def is_kind(forest: Forest, *kinds: str) -> np.ndarray:
    return np.isin(forest.kind, [list(KINDS).index(kind) for kind in kinds])


def root_indices(forest: Forest) -> np.ndarray:
    """Return the index of each node's page root."""
    index = np.arange(len(forest.parent))
    return np.maximum.accumulate(index * (forest.parent == index))


def nearest_marked_ancestor(forest: Forest, is_marked: np.ndarray) -> np.ndarray:
    """Return each node's nearest marked ancestor (including itself), or its root if there is none."""
    ancestors = np.where(is_marked, np.arange(len(forest.parent)), forest.parent)
    while (ancestors != ancestors[ancestors]).any():
        ancestors = ancestors[ancestors]
    return ancestors


def node_features(forest: Forest) -> np.ndarray:
    """Build the feature matrix, with shape (n_features, n_nodes)."""
    builder = _NodeFeatureBuilder(forest)
    return np.array(
        [*builder.density(), *builder.hints(), *builder.place(), *builder.siblings()],
        np.float32,
    )


class _NodeFeatureBuilder:
    """Precomputes shared node statistics and builds each feature group from them."""

    def __init__(self, forest: Forest):
        self.forest = forest
        self.parent = forest.parent
        self.root = root_indices(forest)
        self.index = np.arange(len(self.parent))
        self.size = forest.end - self.index
        own_chars = text_lengths(forest)
        self.chars = subtree_sums(forest, own_chars)
        self.link_density = _safe_ratio(
            subtree_sums(forest, forest.link_chars), self.chars
        )
        self.titles, self.paragraphs = (
            subtree_sums(forest, is_kind(forest, kind))
            for kind in ("title", "paragraph")
        )

        # Wrapper classes like "has-sidebar" also match boilerplate hints. Detect wrappers by their title and paragraphs.
        self.is_hinted = forest.roles & ~CONTENT > 0
        self.is_named = forest.tag_roles & ~(CONTENT | _FORM) > 0
        is_wrapper = (self.titles > 0) & (self.paragraphs > 0) & ~self.is_named
        self.set_aside = ancestor_sums(forest, self.is_hinted & ~is_wrapper)
        self.prose = subtree_sums(
            forest, np.maximum(own_chars - forest.link_chars, 0) * (self.set_aside == 0)
        )

        # A box or cell with one text node acts as a paragraph. With several, it is a block container.
        self.is_container = is_kind(forest, "box", "item") & (
            subtree_sums(forest, is_kind(forest, "text")) > 1
        )
        element = np.where(is_kind(forest, "text"), self.parent, self.index)
        self.container = np.where(
            self.is_container[element], element, self.parent[element]
        )

    def density(self) -> list[np.ndarray]:
        sentence_breaks = pc.count_substring(
            pa.array(self.forest.texts, pa.large_string()), ". "
        ).to_numpy()
        page_prose_fraction = _safe_ratio(self.prose, self.prose[self.root])
        return [
            self.chars,
            _safe_ratio(self.chars, self.size),
            _safe_ratio(subtree_sums(self.forest, sentence_breaks), self.chars),
            _safe_ratio(self.prose, self.chars),
            self.link_density,
            page_prose_fraction,
            page_prose_fraction[self.container],
        ]

    def hints(self) -> list[np.ndarray]:
        forest = self.forest
        is_content = ((forest.roles == CONTENT) | (forest.tag_roles == CONTENT)) & (
            self.set_aside == 0
        )
        content_counts = subtree_sums(forest, is_content)
        landmark = nearest_marked_ancestor(forest, is_content)
        return [
            *[forest.roles >> bit & 1 for bit in range(len(ROLES))],
            *[
                ancestor_sums(forest, flags)
                for flags in (self.is_named, self.is_hinted, is_content)
            ],
            self.set_aside,
            content_counts,
            content_counts[self.root],
            self.titles[landmark] * is_content[landmark],
            _safe_ratio(self.prose, self.prose[self.root])[landmark],
            (ancestor_sums(forest, is_content) > 0)
            * (self.titles + ancestor_sums(forest, is_kind(forest, "title"))),
        ]

    def place(self) -> list[np.ndarray]:
        """Return depth and position features, relative to the page and to the article body.

        The article body is the element that scores highest on prose length and headings.
        """
        forest = self.forest
        is_root = self.parent == self.index
        own_prose = self._of_children(
            self.prose * ~self.is_container * ~is_kind(forest, "list")
        )
        has_title, has_heading = (
            self._of_children(is_kind(forest, kind)) > 0
            for kind in ("title", "heading")
        )
        score = (
            own_prose + has_title * 4 * (own_prose + 100) + has_heading * own_prose
        ) * (self.set_aside == 0)
        best_score = np.maximum.reduceat(score, np.flatnonzero(is_root))[
            np.cumsum(is_root) - 1
        ]
        is_body = (score == best_score) & (score > 0)
        in_body = ancestor_sums(forest, is_body)
        bodies_before = np.cumsum(is_body)
        # An article may span several containers. Its root is the smallest element containing a title and the body.
        has_body_and_title = (subtree_sums(forest, is_body) > 0) & (
            subtree_sums(forest, has_title & (self.set_aside == 0)) > 0
        )
        is_article_root = has_body_and_title & (
            self._of_children(has_body_and_title) == 0
        )
        return [
            ancestor_sums(forest, np.ones_like(self.index)),
            _safe_ratio(self.index - self.root, self.size[self.root]),
            _safe_ratio(score, best_score)[self.container],
            bodies_before - bodies_before[self.root],
            in_body,
            subtree_sums(forest, is_body),
            ancestor_sums(forest, self.is_container * in_body),
            ancestor_sums(forest, is_article_root),
        ]

    def siblings(self) -> list[np.ndarray]:
        forest, container = self.forest, self.container
        child_counts = self._of_children(np.ones(len(self.index)))
        next_node = np.minimum(forest.end, len(self.index) - 1)
        is_linked_heading = is_kind(forest, "heading") & (self.link_density > 0.9)
        is_teaser = (self._of_children(is_linked_heading) > 0) & (self.titles == 0)
        return [
            forest.kind,
            forest.kind[self.parent],
            self.paragraphs,
            *[self.titles[nodes] for nodes in (self.index, container, self.root)],
            child_counts[container],
            _safe_ratio(self.chars, child_counts)[container],
            _safe_ratio(self._of_children(is_kind(forest, "paragraph")), child_counts)[
                container
            ],
            self.link_density[container],
            (is_teaser * (1 - _safe_ratio(self.prose, self.prose[self.root])))[
                nearest_marked_ancestor(forest, is_teaser)
            ],
            self.link_density[next_node] * (forest.end < forest.end[self.parent]),
        ]

    def _of_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.parent, values * (self.parent != self.index), len(self.index)
        )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def decode(parent: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Return the most likely node selection in which every selected node's parent is also selected.

    A bottom-up pass adds each positive score to the parent's score. A top-down pass then selects a node
    if its score is positive and its parent is selected. High-confidence paragraphs can therefore pull in
    an uncertain container, while a high-confidence menu excludes all of its items.
    """
    parents = parent.tolist()
    scores = log_odds.tolist()
    for node in reversed(range(len(parents))):
        if scores[node] > 0 and parents[node] != node:
            scores[parents[node]] += scores[node]
    is_selected = [score > 0 for score in scores]
    for node, parent_node in enumerate(parents):
        is_selected[node] = is_selected[node] and is_selected[parent_node]
    return np.array(is_selected, bool)

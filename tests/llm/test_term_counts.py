"""Test document frequencies against brute-force counts on synthetic texts."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from evenbooks.llm import term_counts
from evenbooks.llm.rows import broadcast
from tests.helpers import collect_row_counts, make_df
from tests.llm.corpus import prose


@pytest.mark.parametrize("cells", [1, 1000])
def test_counts_are_exact_regardless_of_bitmap_filter_saturation(
    spark, monkeypatch, cells
):
    monkeypatch.setattr(term_counts, "_MOST_CELLS", cells)
    monkeypatch.setattr(term_counts, "_SLICE_BYTES", 500)
    monkeypatch.setattr(term_counts, "_PENDING_HASHES", 20)
    texts = [prose(random.Random(seed), 30, "aé") for seed in range(40)] + [
        None,
        "",
        "end",
        "start",
        "start",
    ]
    words = texts[0].split()
    terms = [
        *words,
        *map(" ".join, zip(words, words[1:])),
        "start",
        "end start",
        "unseen",
    ]
    input_dfs = make_df(spark, "term string", zip(terms)), make_df(
        spark, "text string", zip(texts)
    )
    expected = {
        (term, sum(f" {term} " in f" {text} " for text in texts if text))
        for term in terms
    }
    assert collect_row_counts(term_counts.document_frequencies(*input_dfs)) == Counter(
        expected
    )


def test_bitmap_filter_drops_most_unrequested_terms_before_shuffle(spark):
    terms_df = make_df(spark, "term string", [(f"word{i}",) for i in range(100)])
    bitmap_filter = term_counts._build_bitmap_filter(
        terms_df.mapInArrow(term_counts._hash_terms, "term string, hash long")
    )
    text_batch = pa.record_batch(
        {"text": [" ".join(f"word{i}" for i in range(10_000))]}
    )
    (filtered_batch,) = term_counts._count_filtered_terms(
        [text_batch], broadcast(spark, bitmap_filter)
    )
    assert 100 <= filtered_batch.num_rows < 1000

"""Test that data mixing is deterministic and meets each source's word budget exactly."""

import random
from collections import Counter

import pytest

from evenbooks.llm.mixing import apply_mix, plan_mix
from tests.helpers import collect_row_counts, make_df
from tests.llm.corpus import make_documents_df, prose


def make_corpus() -> list[tuple]:
    """Build sources with 10, 2000, 40, 0 and 100 words, including edge-case rows."""
    rng = random.Random(0)
    rows = [
        (0, prose(rng, 10), None, "B"),
        (1, None, None, "B"),
        (2, prose(rng, 1000), None, "a"),
    ]
    rows += [(doc_id, prose(rng, 20), None, "a") for doc_id in range(10, 60)]
    rows += [(3, "four equal\twords\n here", None, "b")] * 10
    rows += [
        (4, " ", None, "é"),
        (None, prose(rng, 70), None, None),
        (0, prose(rng, 30), None, None),
    ]
    return rows


def test_plan_caps_targets_at_three_epochs_and_meets_budgets_exactly(spark):
    docs_df = make_documents_df(spark, make_corpus())
    plan_df = plan_mix(docs_df, [5, 2, 1])
    rows = plan_df.collect()
    # Sources B, b, é and null hit the epoch cap, leaving 2150 - 30 - 120 - 0 - 300 words for source a.
    targets = {"B": 30, "a": 1700, "b": 120, "é": 0, None: 300}
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert {
        source: sum(row.taken for row in rows if row.source == source)
        for source in targets
    } == targets
    assert Counter(row[:2] for row in rows) == Counter(
        (row[0], len((row[1] or "").split())) for row in make_corpus()
    )
    assert all(row.taken <= 3 * row.size for row in rows)
    assert sum(row.size > 0 and row.taken % row.size > 0 for row in rows) <= 1
    assert collect_row_counts(plan_mix(docs_df.repartition(3), [5, 2, 1])) == Counter(
        map(tuple, rows)
    )


@pytest.mark.usefixtures("small_tasks")
def test_mixed_corpus_matches_planned_word_counts(spark):
    docs_df = make_documents_df(spark, make_corpus())
    weights_df = make_df(
        spark,
        "source string, weight double",
        [("a", 1825.0), ("b", 70.0), (None, 255.0)],
    )
    mixed_rows = apply_mix(docs_df, plan_mix(docs_df, weights_df)).collect()
    word_counts = Counter(row.source for row in mixed_rows for _ in row.text.split())
    assert word_counts == {"a": 1825, "b": 70, None: 255}
    assert Counter(
        (row.epoch, row.text) for row in mixed_rows if row.source == "b"
    ) == {
        (0, "four equal\twords\n here"): 10,
        (1, "four equal\twords\n here"): 7,
        (1, "four equal"): 1,
    }
    assert {(row.key, row.row, row.size) for row in mixed_rows} == {
        ("own key", "own row", "own size")
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None, "a")]], ids=["no rows", "no words"]
)
def test_plan_selects_no_words_from_empty_corpus(spark, rows):
    assert collect_row_counts(
        plan_mix(make_documents_df(spark, rows), [1]), "target", "taken"
    ) == Counter([(0.0, 0)] * len(rows))

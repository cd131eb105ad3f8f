"""Test character n-gram models against the Kneser-Ney formula and language predictions against held-out labels."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import SparkSession

from evenbooks.llm import kneser_ney, queries
from evenbooks.llm.kneser_ney import KneserNey, cross_entropies, probabilities
from evenbooks.llm.language_id import fit_languages, identify_languages
from evenbooks.llm.stored_models import StoredModels
from tests.helpers import collect_row_counts, make_df, get_query_plan
from tests.llm.corpus import make_documents_df, prose

ALPHABETS = {"one": "aeilnrst", "two": "aouklmpz"}


def compute_reference_probability(
    counts: Counter, ngram: str, alphabet_size: int
) -> float:
    if not ngram:
        return 1 / alphabet_size
    lower_order_prob = compute_reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:], alphabet_size
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
    if not context_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def get_ngram_probabilities(
    model: KneserNey | StoredModels, ngrams: list[str]
) -> np.ndarray:
    if isinstance(model, StoredModels):
        ngrams_df = make_df(
            SparkSession.active(),
            "gram binary",
            [(ngram.encode("utf-32-le"),) for ngram in ngrams],
        )
        bits = {
            row.gram.decode("utf-32-le"): row.bits[0]
            for row in model.bits_of(ngrams_df).collect()
        }
        return 0.5 ** np.array([bits[ngram] for ngram in ngrams])
    return probabilities(
        [model], np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32)
    )[0]


def count_stored_ngrams(model: StoredModels, lang: str) -> list[int]:
    counts_by_length = Counter(
        len(row.gram) for row in model._discounted.collect() if lang in row.discounted
    )
    return [counts_by_length[length] for length in sorted(counts_by_length)]


def test_probabilities_match_reference_and_sum_to_one(spark, monkeypatch):
    texts = [prose(random.Random(seed), 15, "abcé") for seed in range(3)] + [""]
    rows = [(0, text.upper(), "one") for text in texts] + [(1, "abba cab", "two")]
    model = fit_languages(make_documents_df(spark, rows), order=3)["one"].model
    trigram_counts = Counter(
        ("\n\n" + text)[i : i + 3] for text in texts for i in range(len(text))
    )
    for context in ("ab", "é ", "\n\n", "?a", "??"):
        ngrams = [context + char for char in "abcé ?"]
        probs = get_ngram_probabilities(model, ngrams)
        assert probs == pytest.approx(
            [
                compute_reference_probability(trigram_counts, ngram, 6)
                for ngram in ngrams
            ]
        )
        assert probs.sum() == pytest.approx(1)

    monkeypatch.setattr(kneser_ney, "_CHARACTERS_AT_ONCE", 4)
    bits = -np.log2(
        [
            compute_reference_probability(trigram_counts, "\n\nabc écba"[i : i + 3], 6)
            for i in range(8)
        ]
    )
    assert cross_entropies([model], [b"a", "abc écba".encode()])[:, 0] == pytest.approx(
        [bits[0], bits.mean()]
    )


def test_bounded_model_preserves_probability_mass_of_rare_ngrams(spark):
    # "a" is followed by "b" half of the time, and by one of ten rare letters otherwise.
    rare_letters = "cdefghijkl"
    training_df = make_documents_df(
        spark, [(0, "".join(f"aba{letter}" for letter in rare_letters) * 5000, "one")]
    )
    model = fit_languages(training_df, order=2, max_grams=4)["one"].model
    probs = get_ngram_probabilities(
        model, [f"a{char}" for char in f"ab{rare_letters}?"]
    )
    assert (
        count_stored_ngrams(model, "one") == [len(f"ab{rare_letters}"), 23]
        and len(model.frequent[0].hashes) == 4
    )
    assert probs.sum() == pytest.approx(1)
    assert probs[1] == pytest.approx(0.5, abs=0.05) and probs[2:-1].min() > 0.01

    minimal_model = fit_languages(training_df, order=2, max_grams=1)["one"].model
    assert get_ngram_probabilities(
        minimal_model, [f"a{char}" for char in f"ab{rare_letters}?"]
    ).sum() == pytest.approx(1)


def test_bounded_models_use_full_ngram_budget_and_keep_all_unigrams(spark):
    rows = [(0, "xy" * 50, "small"), (1, "abcdefghijklmnop" * 50 + "é", "large")]
    languages = fit_languages(make_documents_df(spark, rows), order=2, max_grams=14)
    ngram_counts = {
        name: count_stored_ngrams(language.model, name)
        for name, language in languages.items()
    }
    assert ngram_counts == {"small": [2, 3], "large": [17, 18]}
    assert len(languages["large"].model.frequent[0].hashes) * len(languages) == 14


@pytest.mark.parametrize("max_grams", [1, 200])
def test_scores_are_independent_of_max_grams(
    spark, small_tasks, monkeypatch, max_grams
):
    monkeypatch.setattr(kneser_ney, "_CHARACTERS_AT_ONCE", 300)
    rng = random.Random(1)
    rows = [
        (n, prose(rng, 30, letters), lang)
        for n in range(30)
        for lang, letters in ALPHABETS.items()
    ]
    texts = [
        rows[0][1],
        rows[0][1],
        rows[1][1],
        prose(rng, 200, "aeklmж"),
        "a",
        "12",
        "",
        None,
    ]
    docs_df = make_documents_df(
        spark, [(n, text, None) for n, text in enumerate(texts)]
    )
    in_memory_results, stored_results = (
        sorted(
            identify_languages(
                docs_df, fit_languages(make_documents_df(spark, rows), max_grams=limit)
            ).collect()
        )
        for limit in (1_000_000, max_grams)
    )
    for actual, expected in zip(stored_results, in_memory_results, strict=True):
        approx_scores = {
            name: pytest.approx(expected[name], abs=1e-9)
            for name in ("cross_entropy", "score")
            if actual[name]
        }
        assert actual.asDict() == expected.asDict() | approx_scores


@pytest.mark.parametrize("max_grams", [1_000_000, 3000])
def test_identifies_known_languages_and_rejects_other_text(spark, max_grams):
    rng = random.Random(0)
    training_rows = [
        (n, prose(rng, 80, letters), lang)
        for n in range(60)
        for lang, letters in ALPHABETS.items()
    ]
    training_rows += [(1, None, "x"), (2, "12", "y"), (3, "z", None)]
    languages = fit_languages(
        make_documents_df(spark, training_rows), max_grams=max_grams
    )
    assert list(languages) == ["one", "two"]

    known_rows = [
        (None, prose(rng, num_words, ALPHABETS[lang]), lang)
        for num_words in (8, 50, 30_000)
        for lang in ALPHABETS
    ]
    unknown_rows = [(1, prose(rng, 50, "бвгджфxq"), "one"), (2, "a#$%&{}~^" * 20, None)]
    non_alpha_rows = [(3, text, "one") for text in (None, "", "12 + 3", "12 + 3")]
    predictions_df = identify_languages(
        make_documents_df(spark, known_rows + unknown_rows + non_alpha_rows), languages
    )
    rows = predictions_df.collect()
    assert [(row.lang_pred, row.rejected) for row in rows[:6]] == [
        (row[2], False) for row in known_rows
    ]
    assert all(row.rejected and row.lang_pred in ALPHABETS for row in rows[6:8])
    assert [(row.lang_pred, row.score, row.rejected) for row in rows[8:]] == [
        ("und", 0, True)
    ] * 4
    assert all(
        0 <= row.score <= 1
        and (row.score < 0.5) == row.rejected
        and row.key == "own key"
        for row in rows
    )
    # Scores from stored models are broadcast to avoid shuffling the documents.
    exchanges = re.findall(
        r"^\(\d+\) (\w*Exchange)", get_query_plan(predictions_df), re.MULTILINE
    )
    assert set(exchanges) == ({"BroadcastExchange"} if max_grams == 3000 else set())


def test_empty_training_set_predicts_undetermined_language(spark):
    empty_df = make_documents_df(spark, [])
    languages = fit_languages(empty_df)
    assert identify_languages(empty_df, languages).collect() == []
    predictions_df = identify_languages(
        make_documents_df(spark, [(1, "text")]), languages
    )
    assert collect_row_counts(predictions_df, "lang_pred", "rejected") == {
        ("und", True): 1
    }


def test_predictions_match_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = (
        queries.document_languages(spark, data_dir)
        .join(queries.read(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    held_out = [row for row in rows if row.held_out]
    assert 0.2 < len(held_out) / len(rows) < 0.3
    assert sum(row.lang_pred == row.lang for row in held_out) >= 0.95 * len(held_out)
    assert sum(row.rejected for row in held_out) <= 0.03 * len(held_out)

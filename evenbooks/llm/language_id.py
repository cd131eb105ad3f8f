"""Language identification using the character n-gram model with the lowest cross-entropy."""

import math
from collections import defaultdict
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbooks.llm.arrays import (
    Batches,
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    slice_batches,
)
from evenbooks.llm.kneser_ney import (
    CODE_POINT_DTYPE,
    KneserNey,
    extract_character_ngrams,
    cross_entropies,
    estimate_discounted_ngrams,
)
from evenbooks.llm.rows import broadcast, limit_arrow_batch_size, text_bytes
from evenbooks.llm.stored_models import StoredModels
from evenbooks.scratch import materialize_as_table, temporary_tables

UNDETERMINED = "und"

_CALIBRATION_FOLDS = 10
_SLICE_BYTES = 8 << 20
_MAX_PENDING_COUNTS = 1_000_000
# Odds assigned to a text whose cross-entropy equals the median for its language.
_TYPICAL_ODDS = 99.0
# About three standard deviations of one character's bits. Scales by 1/sqrt(n) for a mean over n characters.
_CHANCE_BITS = 6.0

Model = KneserNey | StoredModels


class LanguageProfile(NamedTuple):
    """A language model with its typical cross-entropy and rejection threshold, in bits per character."""

    model: Model
    typical_bits: float
    limit_bits: float


def fit_languages(
    docs: DataFrame,
    order: int = 4,
    max_grams: int = 1_000_000,
    false_rejection_rate: float = 0.001,
) -> dict[str, LanguageProfile]:
    """Fit and calibrate a Kneser-Ney model for each `lang` on the full `text` of all rows.

    N-gram counting and probability estimation run in Spark over all documents, without pruning.
    `max_grams` only bounds task memory and does not affect scores: models with more n-grams than
    that, excluding unigrams, stay in tables as `StoredModels`.

    For calibration, a 10% holdout is scored by models fitted on the remaining texts. A language's
    rejection threshold is the midpoint between the cross-entropies of its own and other languages' texts,
    or higher if more than `false_rejection_rate` of its correctly classified texts would be rejected.

    Rows with a null `lang` or no letters are ignored. Duplicate rows are counted each time.
    """
    limit_arrow_batch_size(docs.sparkSession)
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    labelled = docs.filter(F.col("lang").isNotNull() & _has_letter())
    labelled = labelled.select("lang", text_bytes(), is_holdout.alias("spared"))
    with temporary_tables() as persist:
        ngrams = materialize_as_table(
            estimate_discounted_ngrams(
                _count_corpus_ngrams(labelled, order), ["count", "unspared"], order
            )
        )
        is_unigram = F.octet_length("gram") == CODE_POINT_DTYPE.itemsize
        alphabet_size = ngrams.filter(is_unigram).select("gram").distinct().count() + 1
        if ngrams.filter(~is_unigram).count() <= max_grams:
            local_ngrams = ngrams.drop("occurrences").toArrow()
            models, calibration_models = (
                _build_models(local_ngrams, column, order, alphabet_size)
                for column in ("count", "unspared")
            )
        else:
            models = _build_stored_models(
                ngrams, "count", order, alphabet_size, max_grams, persist
            )
            calibration_models = _build_stored_models(
                ngrams,
                "unspared",
                order,
                alphabet_size,
                max_grams,
                materialize_as_table,
            )
        calibration_stats = _calibrate(
            labelled.filter("spared"), calibration_models, false_rejection_rate
        )

    def build_profile(name: str, model: Model) -> LanguageProfile:
        # Without calibration data, a model must beat a uniform distribution over its alphabet.
        uniform_bits = math.log2(model.alphabet)
        typical_bits, tail_bits, foreign_bits = calibration_stats.get(
            name, (uniform_bits / 2, uniform_bits, uniform_bits)
        )
        return LanguageProfile(
            model,
            typical_bits,
            max(
                (typical_bits + (foreign_bits or uniform_bits)) / 2,
                tail_bits,
                1.25 * typical_bits,
            ),
        )

    return {name: build_profile(name, model) for name, model in models.items()}


def identify_languages(
    docs: DataFrame, languages: dict[str, LanguageProfile]
) -> DataFrame:
    """Add `lang_pred`, `cross_entropy`, `score` and `rejected`, based only on the full `text`.

    `lang_pred` is the language with the lowest `cross_entropy` in bits per character; ties go to the
    name that sorts first. `score` is 0.99 for a typical text of that language and 0.5 at its calibrated
    threshold, which is slightly higher for short texts. A text above the threshold is `rejected` as
    noise or an unknown language.

    Null texts and texts without letters are labelled `und`, scored 0 and rejected, as are all texts if
    `languages` is empty. Rows are scored independently, so duplicates and empty inputs need no special
    handling. Only stored models require a shuffle. Existing columns with the four output names are
    overwritten; all others pass through.
    """
    names = sorted(languages)
    # Store the short-text margin in `score` temporarily, so text is not carried through a join just for its length.
    length_margin = F.try_divide(F.lit(_CHANCE_BITS), F.sqrt(F.octet_length("text")))
    docs = docs.withColumns(
        {"cross_entropy": F.lit(None), "lang_pred": F.lit(None), "score": length_margin}
    )
    models = {name: languages[name].model for name in names}
    entropies = F.col("cross_entropy")
    min_entropy = F.array_min(entropies)
    best_index = F.array_position(entropies, min_entropy).cast("int") - 1

    def select_for_best_model(values: list, data_type: str) -> Column:
        return F.get(F.lit(values).cast(f"array<{data_type}>"), best_index)

    typical_bits = select_for_best_model(
        [languages[name].typical_bits for name in names], "double"
    )
    limit_bits = select_for_best_model(
        [languages[name].limit_bits for name in names], "double"
    ) + F.col("score")
    score = 1 / (
        1
        + F.pow(
            F.lit(_TYPICAL_ODDS),
            F.try_divide(min_entropy - limit_bits, limit_bits - typical_bits),
        )
    )
    output_columns = {
        "lang_pred": F.coalesce(
            select_for_best_model(names, "string"), F.lit(UNDETERMINED)
        ),
        "cross_entropy": min_entropy,
        "score": F.coalesce(score, F.lit(0.0)),
        "rejected": F.coalesce(min_entropy > limit_bits, F.lit(True)),
    }
    return _with_cross_entropies(
        docs, models, F.when(_has_letter(), text_bytes())
    ).withColumns(output_columns)


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _count_corpus_ngrams(labelled: DataFrame, order: int) -> DataFrame:
    """Count n-grams by `lang` and `gram`, over all texts (`count`) and excluding the holdout (`unspared`)."""

    def count_partition(batches: Batches) -> Batches:
        pending = []
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            pending += _count_batch_ngrams(batch, order)
            if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
                pending = [_merge_counts(pending)]
                if len(pending[0]) > _MAX_PENDING_COUNTS // 2:
                    yield from pending.pop().to_batches()
        if pending:
            yield from _merge_counts(pending).to_batches()

    partial_counts = labelled.mapInArrow(
        count_partition, "lang string, gram binary, count long, unspared long"
    )
    return materialize_as_table(
        partial_counts.groupBy("lang", "gram").agg(
            F.sum("count").alias("count"), F.sum("unspared").alias("unspared")
        )
    )


def _count_batch_ngrams(batch: pa.RecordBatch, order: int) -> list[pa.Table]:
    grouped_texts = defaultdict(list)
    for lang, text, is_holdout in zip(*batch.to_pydict().values()):
        grouped_texts[lang, is_holdout].append(text)
    tables = []
    for (lang, is_holdout), texts in grouped_texts.items():
        for extracted in extract_character_ngrams(texts, order):
            counts = extracted.counts()
            ngrams = binary_array(
                extracted.grams.ravel(), np.arange(len(counts) + 1) * order
            )
            columns = {
                "lang": pa.repeat(lang, len(counts)),
                "gram": ngrams,
                "count": counts,
            }
            tables.append(
                pa.table({**columns, "unspared": counts * (not is_holdout)}).filter(
                    counts > 0
                )
            )
    return tables


def _merge_counts(counts: list[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(counts).group_by(["lang", "gram"], use_threads=False)
    sums = grouped.aggregate([("count", "sum"), ("unspared", "sum")])
    return sums.select(["lang", "gram", "count_sum", "unspared_sum"]).rename_columns(
        counts[0].column_names
    )


def _build_models(
    ngrams: pa.Table, column: str, order: int, alphabet_size: int
) -> dict[str, KneserNey]:
    def extract_level(rows: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
        rows = rows.filter(
            pc.binary_length(pc.field("gram")) == length * CODE_POINT_DTYPE.itemsize
        )
        return (
            flatten_bytes(rows["gram"].combine_chunks())[0]
            .view(CODE_POINT_DTYPE)
            .reshape(-1, length),
            rows[column].to_numpy(),
        )

    def build_model(rows: pa.Table) -> KneserNey:
        return KneserNey(
            [extract_level(rows, length) for length in range(1, order + 1)],
            alphabet_size,
        )

    observed = ngrams.filter(pc.field(column).is_valid())
    return {
        name: build_model(observed.filter(pc.field("lang") == name))
        for name in sorted(observed["lang"].unique().to_pylist())
    }


def _build_stored_models(
    ngrams: DataFrame,
    column: str,
    order: int,
    alphabet_size: int,
    max_grams: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> dict[str, StoredModels]:
    observed = ngrams.select(
        "lang", "gram", "occurrences", F.col(column).alias("discounted")
    ).dropna()
    names = sorted(row.lang for row in observed.select("lang").distinct().collect())
    return (
        dict.fromkeys(
            names,
            StoredModels(observed, names, order, alphabet_size, max_grams, materialize),
        )
        if names
        else {}
    )


def _calibrate(
    holdout: DataFrame, models: dict[str, Model], false_rejection_rate: float
) -> dict[str, tuple]:
    """Return each model's median and upper-quantile cross-entropy on its own language, and its median on others."""
    if not models:
        return {}
    scored = _with_cross_entropies(holdout, models, F.col("text")).withColumnRenamed(
        "cross_entropy", "all"
    )
    per_model = scored.select(
        "lang",
        F.array_min("all").alias("best"),
        F.posexplode("all").alias("index", "bits"),
    )
    is_own_language = F.col("lang") == F.col("model")
    true_positive_bits = F.when(
        is_own_language & (F.col("bits") == F.col("best")), F.col("bits")
    )
    quantiles = (
        per_model.withColumn("model", F.lit(list(models))[F.col("index")])
        .groupBy("model")
        .agg(
            F.percentile_approx(
                true_positive_bits, [0.5, 1 - false_rejection_rate]
            ).alias("own"),
            F.percentile_approx(F.when(~is_own_language, F.col("bits")), 0.5).alias(
                "foreign"
            ),
        )
    )
    return {
        row.model: (*row.own, row.foreign) for row in quantiles.collect() if row.own
    }


def _with_cross_entropies(
    docs: DataFrame, models: dict[str, Model], text: Column
) -> DataFrame:
    """Set `cross_entropy` to an array with the bits per character of binary `text` under each model."""
    if not any(isinstance(model, StoredModels) for model in models.values()):
        return docs.withColumn(
            "cross_entropy", _cross_entropies(docs, list(models.values()), text)
        )
    stored_models, *other_models = set(models.values())
    if other_models:
        raise ValueError(
            "languages with stored models must come from one call of fit_languages"
        )
    return stored_models.with_cross_entropies(docs, text, list(models))


def _cross_entropies(docs: DataFrame, models: list[KneserNey], text: Column) -> Column:
    """Return the bits per character of binary `text` under each model, or an empty array for null text."""
    # In-memory models are bounded by `max_grams`, so they can be broadcast.
    broadcast_models = broadcast(docs.sparkSession, models)

    def score_slice(texts: pa.Array) -> pa.Array:
        is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
        bits = (
            cross_entropies(
                broadcast_models.value, texts.drop_null().to_pylist()
            ).ravel()
            if broadcast_models.value
            else np.zeros(0)
        )
        return list_array(
            bits, lengths_to_offsets(is_valid * len(broadcast_models.value))
        )

    def score_batch(texts: pa.Array) -> pa.Array:
        slices = slice_batches([pa.record_batch({"text": texts})], "text", _SLICE_BYTES)
        return pa.concat_arrays(
            [score_slice(batch_slice["text"]) for batch_slice in slices]
        )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    return F.arrow_udf(score_batch, "array<double>").asNondeterministic()(text)

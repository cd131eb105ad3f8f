"""Sample corpus sources to match target mixture weights, with exact word budgets."""

import re
from collections.abc import Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbooks.llm.rows import DOCUMENT_KEY, WORD_PATTERN, document_key
from evenbooks.operators.skew import (
    Running,
    broadcast_if_small,
    with_row_number,
    scan_in_slices,
)
from evenbooks.scratch import materialize, materialize_as_table

Weights = DataFrame | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document.

    `weights` is either a DataFrame of `source` and `weight`, where missing sources get weight 0, or a
    list assigned cyclically to the sources in code point order, nulls last. The total budget, `fraction`
    of all words, is split across sources by weight. Each target is capped at `max_epochs` times the
    source size, and the excess is redistributed to the other sources by weight.

    Each source is repeated for as many full epochs as its rounded target allows. For the remainder, its
    documents are sorted by a seeded hash, and a distributed prefix sum of their sizes finds the word at
    which the budget ends. No text is shuffled, no source has to fit in one task, and the result is
    deterministic.

    Returns one row per input row with `doc_id`, `size` in words, `source_size`, `target`, `taken`
    (including repeats), `source`, and the `text_hash` required by `apply_mix`. Null or empty text has
    size 0, and a null source is treated as its own source. Rows with null or duplicate ids are each
    counted, and the order of identical rows does not affect the result. Empty input returns no rows.
    Other columns are ignored.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_sizes = materialize_as_table(
        docs.select(*document_key(), "source", word_count.alias("size"))
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = broadcast_if_small(
        _allocate_source_budgets(
            materialize(_weighted(sources, weights)), fraction, max_epochs
        )
    )

    hashed = doc_sizes.withColumn("lot", F.xxhash64(F.lit(seed), *DOCUMENT_KEY))
    prefix_sums = scan_in_slices(
        hashed,
        ["source"],
        ["lot", *DOCUMENT_KEY],
        {"before": Running(F.sum, F.col("size"))},
    )
    budget = F.round("target").cast("long")
    full_epochs = F.call_function("div", budget, F.greatest("source_size", F.lit(1)))
    remaining_budget = (
        budget - full_epochs * F.col("source_size") - F.coalesce("before", F.lit(0))
    )
    sampled_words = full_epochs * F.col("size") + F.greatest(
        F.least(remaining_budget, "size"), F.lit(0)
    )
    plan = prefix_sums.join(targets, F.col("source").eqNullSafe(F.col("target_source")))
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "text_hash",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus, emitting each row of `docs` once per epoch in which `plan` samples it.

    The row that exhausts a source's budget has its `text` truncated after the last sampled word. A
    zero-based `epoch` column is added or replaced. All other columns pass through, regardless of name.
    """
    # Identical rows are adjacent in a source's sort order, so their allocations can be derived from the sum.
    allocations = plan.groupBy(F.struct(*DOCUMENT_KEY, "source").alias("key")).agg(
        F.count("*").alias("copies"),
        F.max("size").alias("size"),
        F.sum("taken").alias("taken"),
    )
    # This table has one row per document, so always use a shuffle join rather than a broadcast.
    allocations = materialize_as_table(allocations.filter("taken > 0")).hint(
        "shuffle_hash"
    )
    keyed_docs = docs.drop("epoch").select(
        F.struct(*document_key(), "source").alias("key"), F.struct("*").alias("row")
    )
    rows = keyed_docs.join(allocations.filter("copies = 1"), "key").withColumn(
        "copy", F.lit(0)
    )
    if not (duplicate_keys := allocations.filter("copies > 1")).isEmpty():
        duplicates = materialize(
            keyed_docs.join(duplicate_keys, "key").withColumn(
                "tie", F.monotonically_increasing_id()
            )
        )
        rows = rows.unionByName(
            with_row_number(duplicates, ["key"], ["tie"], "copy", scan_in_slices).drop(
                "tie"
            )
        )

    last_epoch = F.call_function(
        "div", F.col("taken") - 1, F.col("size") * F.col("copies")
    )
    remaining_words = F.col("taken") - (
        F.col("epoch") * F.col("copies") + F.col("copy")
    ) * F.col("size")
    epoch_rows = rows.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), last_epoch))
    ).filter(remaining_words > 0)
    truncated_text = F.arrow_udf(_truncate_to_words, "string")(
        F.when(remaining_words < F.col("size"), F.col("row.text")), remaining_words
    )
    output_row = F.col("row").withField("text", F.coalesce(truncated_text, "row.text"))
    return epoch_rows.select(output_row.alias("row"), "epoch").select("row.*", "epoch")


def _weighted(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(F.col("source").alias("named")).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        joined = sources.join(
            source_weights, F.col("source").eqNullSafe(F.col("named")), "left"
        )
        return joined.select(
            *sources.columns, F.greatest("weight", F.lit(0.0)).alias("weight")
        )
    ranked = with_row_number(
        sources, [], [F.asc_nulls_last("source")], "rank", scan_in_slices
    )
    weight_array = F.lit([float(weight) for weight in weights])
    return ranked.select(
        *sources.columns,
        weight_array[(F.col("rank") % len(weights)).cast("int")].alias("weight"),
    )


def _allocate_source_budgets(
    sources: DataFrame, fraction: float, max_epochs: int
) -> DataFrame:
    """Allocate budgets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")

    def sum_or_zero(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))

    rate = 0.0
    while True:
        is_capped = weight * rate > cap
        total_words, capped_words, uncapped_weight = sources.agg(
            sum_or_zero(F.col("source_size")),
            sum_or_zero(F.when(is_capped, cap)),
            sum_or_zero(F.when(~is_capped, weight)),
        ).first()
        next_rate = (
            (fraction * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            break
        rate = next_rate
    target = F.least(weight * rate, cap.cast("double"))
    return sources.select(
        F.col("source").alias("target_source"), "source_size", target.alias("target")
    )


def _truncate_to_words(texts: pa.Array, counts: pa.Array) -> pa.Array:
    def truncate(text: str, count: int) -> str:
        return text[
            : next(islice(re.finditer(WORD_PATTERN, text), count - 1, None)).end()
        ]

    pairs = zip(texts.cast(pa.large_binary()).to_pylist(), counts.to_pylist())
    return pa.array(
        [
            text and truncate(text.decode(errors="replace"), count)
            for text, count in pairs
        ],
        pa.string(),
    )

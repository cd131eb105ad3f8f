"""Anomaly scoring of journal documents relative to their document type.

The model is a histogram per document type and feature (Goldstein and Dengel, "Histogram-based Outlier
Score", 2012). A document's score sums each feature's rarity in bits relative to its most frequent value,
so every score can be explained to an auditor. Training is a grouped count, and scoring is a join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenbooks.functions.money import debit_credit_totals
from evenbooks.functions.text import fold, tidy
from evenbooks.operators.documents import document_key
from evenbooks.operators.enrichment import with_labels
from evenbooks.operators.skew import broadcast_if_small, rank_descending
from evenbooks.scratch import materialize
from evenbooks.settings import Settings
from evenbooks.sources.store import TableStore

HISTOGRAMS_TABLE = "trait_histograms"

# Account kinds that the model distinguishes. Unlisted kinds map to "other".
ACCOUNT_KINDS = (
    "other",
    "bank",
    "savings",
    "time_deposit",
    "clearing",
    "tax",
    "payable",
    "income",
    "expense",
)

# Score for a feature value not seen during training.
_UNSEEN_BITS = 30

_BIN_KEY = ["document_type", "trait", "value"]
_REPORT_COLUMNS = (
    "document_number",
    "document_type",
    "posting_date",
    "line_count",
    "total_dr",
)


def journal_anomaly_scores(
    store: TableStore, journal: DataFrame, accounts: DataFrame, settings: Settings
) -> DataFrame:
    """Fit histograms on the silver journal, store them, and rank its documents by descending anomaly score."""
    documents = materialize(extract_document_features(journal, accounts, settings))
    histograms = store.full_refresh(HISTOGRAMS_TABLE, fit_histograms(documents))
    return rank_descending(
        score_documents(documents, histograms), "anomaly_score", "anomaly_rank"
    )


def extract_document_features(
    journal: DataFrame, accounts: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per document with its report columns and low-cardinality string features."""
    # Encode document types and account kinds as integers, because aggregating strings would require a sort.
    document_types = ["UNKNOWN", *sorted(settings.document_types)]
    account_kinds = accounts.select(
        "account", _index_or_zero(ACCOUNT_KINDS, F.col("account_kind")).alias("kind")
    )
    documents = (
        with_labels(journal, account_kinds, "account")
        .withColumn("kind_bit", F.expr("shiftleft(1, coalesce(kind, 0))"))
        .groupBy(document_key())
        .agg(
            F.get(
                F.lit(document_types),
                F.max(_index_or_zero(document_types, fold("document_type"))),
            ).alias("document_type"),
            F.min("posting_date").alias("posting_date"),
            F.count("*").alias("line_count"),
            *debit_credit_totals(),
            F.bit_or(F.when(F.isnotnull("amount_dr"), F.col("kind_bit"))).alias(
                "debited"
            ),
            F.bit_or(F.when(F.isnotnull("amount_cr"), F.col("kind_bit"))).alias(
                "credited"
            ),
            F.max(F.datediff("posting_date", "document_date")).alias("delay"),
            F.bool_and(tidy("je_text").isNull()).alias("unexplained"),
        )
    )
    return documents.select(
        *_REPORT_COLUMNS,
        *[
            expr.cast("string").alias(name)
            for name, expr in _feature_expressions(settings).items()
        ],
    )


def fit_histograms(documents: DataFrame) -> DataFrame:
    """Compute the `documents` count and rarity in `bits` for each document type, feature and value."""
    max_count = F.max("documents").over(Window.partitionBy("document_type", "trait"))
    return (
        _unpivot_profile_features(documents)
        .groupBy(*_BIN_KEY)
        .agg(F.sum("count").alias("documents"))
        .withColumn("bits", F.log2(max_count / F.col("documents")).cast("decimal(8,4)"))
    )


def score_documents(documents: DataFrame, histograms: DataFrame) -> DataFrame:
    """Replace the feature columns with `anomaly_score` and `main_reason`, which is null when the score is zero."""
    bits = F.nvl("bits", F.lit(_UNSEEN_BITS))
    rarest_feature = F.max(
        F.when(
            bits > 0, F.struct(bits, F.concat_ws("=", "trait", "value").alias("reason"))
        )
    )
    scores = (
        _unpivot_profile_features(documents)
        .join(histograms, _BIN_KEY, "left")
        .groupBy(*_profile_columns(documents))
        .agg(
            F.sum(bits).cast("double").alias("anomaly_score"),
            rarest_feature.reason.alias("main_reason"),
        )
    )
    return documents.join(
        broadcast_if_small(scores), _profile_columns(documents)
    ).select(*_REPORT_COLUMNS, "anomaly_score", "main_reason")


def _profile_columns(documents: DataFrame) -> list[str]:
    return ["document_type", *documents.drop(*_REPORT_COLUMNS).columns]


def _unpivot_profile_features(documents: DataFrame) -> DataFrame:
    """Count documents per profile (type and feature values), then unpivot to one row per profile and feature."""
    feature_columns = documents.drop(*_REPORT_COLUMNS).columns
    feature_map = F.map_from_arrays(F.lit(feature_columns), F.array(*feature_columns))
    return (
        documents.groupBy(*_profile_columns(documents))
        .count()
        .select("*", F.explode(feature_map).alias("trait", "value"))
    )


def _feature_expressions(settings: Settings) -> dict[str, Column]:
    amount = F.greatest("total_dr", "total_cr")
    delay_bin = F.signum("delay").cast("int") * _floor_power_of_two(F.abs("delay"))
    return {
        "accounts": F.concat_ws(
            " to ", _kind_names("credited"), _kind_names("debited")
        ),
        "amount_digits": F.floor(F.log10(F.greatest(amount, F.lit(1)))) + 1,
        "whole_thousands": amount % 1000 == 0,
        "lines_from": _floor_power_of_two(F.col("line_count")),
        "unbalanced": F.col("total_dr") != F.col("total_cr"),
        "days_to_post_from": F.nvl(delay_bin.cast("string"), F.lit("unknown")),
        "weekend": F.weekday("posting_date") >= 5,
        "future_date": F.col("posting_date") > settings.run_date,
        "no_text": F.col("unexplained"),
    }


def _index_or_zero(names: Sequence[str], name: Column) -> Column:
    """Return the index of `name` in `names`, or zero if it is not found."""
    return F.greatest(F.array_position(F.lit(list(names)), name) - 1, F.lit(0)).cast(
        "int"
    )


def _kind_names(mask: str) -> Column:
    return F.concat_ws(
        "/",
        *[
            F.when(F.getbit(mask, F.lit(bit)) == 1, kind)
            for bit, kind in enumerate(ACCOUNT_KINDS)
        ],
    )


def _floor_power_of_two(count: Column) -> Column:
    """Round `count` down to the lower edge of its histogram bin: 0, 1, 2, 4, 8 and so on."""
    return (
        F.when(count == 0, 0)
        .otherwise(F.pow(2, F.length(F.bin(count)) - 1))
        .cast("long")
    )

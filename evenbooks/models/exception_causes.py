"""Predict the root cause of deposit exceptions from historical controller reviews.

The features mirror a controller's manual checks: whether a single ledger line equals the variance,
whether that line is a duplicate or a manual entry, whether the variance reverses within a few days,
and whether it looks like a transposition error.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenbooks.functions.text import fold, tidy
from evenbooks.models.training import (
    PREDICTIONS,
    report_quality,
    train_forest,
    with_probabilities,
)
from evenbooks.operators.deposits import RECON_KEY, recon_deposits
from evenbooks.operators.movements import deposit_scope, fact_deposits_movement
from evenbooks.operators.skew import broadcast_if_small
from evenbooks.operators.status import is_exception
from evenbooks.scratch import materialize
from evenbooks.settings import Settings
from evenbooks.sources.store import TableStore

_NEARBY_DAYS = 7


def exception_cause_model(
    store: TableStore,
    journal: DataFrame,
    subledger: DataFrame,
    reviews: DataFrame,
    settings: Settings,
    holdout_start_date: date,
    manual_types: Collection[str] = ("MN",),
) -> DataFrame:
    """Train on reviewed exceptions before `holdout_start_date` and score all exceptions from that date on.

    Publishes the model, its predictions and its accuracy on the reviewed holdout exceptions to `store`.
    """
    features = build_exception_features(journal, subledger, settings, manual_types)
    feature_columns = features.drop(*RECON_KEY, "status").columns
    exceptions = materialize(
        features.join(latest_causes(reviews), list(RECON_KEY), "left")
    )
    is_holdout = F.col("posting_date") >= holdout_start_date
    training_set = exceptions.filter(~is_holdout & F.isnotnull("cause"))
    causes = _causes_by_frequency(training_set)
    class_names = F.lit(causes).cast("array<string>")

    with store.transaction() as txn:
        labelled = training_set.withColumn(
            "label", F.array_position(class_names, F.col("cause")) - 1
        )
        train_forest(txn, labelled, feature_columns, len(causes))
        txn.notes["causes"] = causes
        confidence = F.array_max("probabilities")
        predicted_index = F.array_position("probabilities", confidence).cast("int")
        scored = with_probabilities(txn, exceptions.filter(is_holdout)).select(
            *RECON_KEY,
            "status",
            F.try_element_at(class_names, predicted_index).alias("predicted_cause"),
            F.round(confidence, 6).alias("confidence"),
            "cause",
        )
        txn.replace(PREDICTIONS, scored)
        reviewed = txn.read(PREDICTIONS).dropna(subset="cause")
        report_quality(
            txn,
            reviewed.agg(
                F.count("*").alias("reviewed_exceptions"),
                F.avg((F.col("cause") == F.col("predicted_cause")).cast("int")).alias(
                    "accuracy"
                ),
                F.avg((F.col("cause") == F.get(class_names, 0)).cast("int")).alias(
                    "commonest_cause_accuracy"
                ),
            ),
        )
    return txn.read(PREDICTIONS).drop("cause")


def latest_causes(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null cause for each posting date and transaction code."""
    return (
        reviews.dropna(subset="cause")
        .groupBy("posting_date", fold("transaction_code").alias("transaction_code"))
        .agg(F.max_by("cause", F.struct("reviewed_at", "review_id")).alias("cause"))
    )


def build_exception_features(
    journal: DataFrame,
    subledger: DataFrame,
    settings: Settings,
    manual_types: Collection[str],
) -> DataFrame:
    """Reconcile the silver tables and return each exception with its status and model features."""
    recon = recon_deposits(fact_deposits_movement(journal, subledger, settings))
    exceptions = materialize(recon.filter(is_exception()))
    line_features = _ledger_line_features(
        deposit_scope(journal, settings), exceptions, manual_types
    )

    debit = F.col("variance_dr")
    credit = F.col("variance_cr")
    magnitude = F.greatest(F.abs(debit), F.abs(credit))
    window = Window.partitionBy("transaction_code").orderBy(F.unix_date("posting_date"))
    nearby = F.collect_list(F.struct(debit, credit)).over(
        window.rangeBetween(-_NEARBY_DAYS, _NEARBY_DAYS)
    )
    has_offsetting_variance = F.exists(
        "nearby",
        lambda other: ((debit != 0) & (other.variance_dr == -debit))
        | ((credit != 0) & (other.variance_cr == -credit)),
    )
    return (
        exceptions.withColumn("nearby", nearby)
        .join(line_features, list(RECON_KEY), "left")
        .select(
            *line_features.columns,
            "status",
            "gl_rows",
            "sl_rows",
            has_offsetting_variance.alias("turns_around"),
            F.size("nearby").alias("nearby_exceptions"),
            F.log1p(magnitude).alias("size"),
            F.signum(debit + credit).alias("direction"),
            (magnitude * 100 % 9 == 0).alias("like_swapped_digits"),
            F.try_divide(magnitude, F.greatest("sl_dr", "sl_cr")).alias(
                "share_of_subledger"
            ),
        )
    )


def _ledger_line_features(
    deposit_lines: DataFrame, exceptions: DataFrame, manual_types: Collection[str]
) -> DataFrame:
    """Aggregate features from the ledger lines that match an exception on code and on posting or document date."""
    dates_differ = F.col("document_date") != F.col("posting_date")
    join_dates = F.array("posting_date", F.when(dates_differ, F.col("document_date")))
    lines = deposit_lines.select(
        F.posexplode(join_dates).alias("posted_elsewhere", "posting_date"),
        fold("transaction_code").alias("transaction_code"),
        tidy("reference_key_3").alias("reference"),
        "amount_dr",
        "amount_cr",
        fold("document_type").isin(*manual_types).alias("manual"),
        dates_differ.alias("moved"),
    )
    equals_variance = (F.col("amount_dr") == F.abs("variance_dr")) | (
        F.col("amount_cr") == F.abs("variance_cr")
    )
    variances = broadcast_if_small(
        exceptions.select(*RECON_KEY, "variance_dr", "variance_cr")
    )
    # Materialize after the join so the aggregations don't inherit its partitioning of one task per date and code.
    entries = (
        materialize(
            lines.join(variances, list(RECON_KEY)).select(
                *lines.columns, equals_variance.alias("explains")
            )
        )
        .groupBy(
            *RECON_KEY,
            "posted_elsewhere",
            "reference",
            "amount_dr",
            "amount_cr",
            "explains",
        )
        .agg(
            F.count("*").alias("copies"),
            F.bool_or("manual").alias("manual"),
            F.bool_or("moved").alias("moved"),
        )
    )
    posted_on_date = F.col("posted_elsewhere") == 0
    conditions = {
        "posted": posted_on_date,
        "copied": posted_on_date & (F.col("copies") > 1),
        "manual": posted_on_date & F.col("manual"),
        "unreferenced": posted_on_date & F.isnull("reference"),
        "moved_in": posted_on_date & F.col("moved"),
        "moved_out": ~posted_on_date,
    }
    return entries.groupBy(*RECON_KEY).agg(
        *[F.count_if(cond).alias(f"{name}_lines") for name, cond in conditions.items()],
        *[
            F.bool_or(cond & F.col("explains")).alias(f"{name}_line_explains")
            for name, cond in conditions.items()
        ],
    )


def _causes_by_frequency(examples: DataFrame) -> list[str]:
    return [
        row.cause
        for row in examples.groupBy("cause")
        .count()
        .orderBy(F.desc("count"), "cause")
        .collect()
    ]

"""Apply the bank matching rules in priority order, each to the lines that earlier rules left unmatched."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenbooks.functions.logic import first_matching_label
from evenbooks.functions.money import total
from evenbooks.operators.matching.date_window import pair_nearest_dates
from evenbooks.operators.skew import broadcast_if_small
from evenbooks.operators.status import MATCHED, VARIANCE
from evenbooks.schemas import TOTAL
from evenbooks.scratch import materialize, materialize_as_table

OPEN = "OPEN"

_REFERENCE_KEYS = ["account", "posting_date", "reference"]
_DOCUMENT_KEYS = ["account", "document_number"]


def apply_match_rules(recon: DataFrame, max_days: int = 3) -> DataFrame:
    """Label each line of `recon_bank` with the first `match_rule` that applies, or 'OPEN' if none does.

    The rule order is 'EXACT' pairs, 'BATCH' (lines with one reference that balance), 'VARIANCE' pairs,
    'DATE WINDOW' (equal amounts on nearby dates) and 'DOCUMENT' (the total of a document's unmatched lines).
    `match_id` is the minimum line id in a match, and `match_variance` is its statement total minus its ledger total.
    """
    indexed = materialize_as_table(
        recon.withColumn("row", F.monotonically_increasing_id())
    )
    status = F.col("status")
    rule = first_matching_label(
        {
            "EXACT": status == MATCHED,
            "BATCH": F.isnotnull("batch_id"),
            VARIANCE: status == VARIANCE,
        }
    )
    labeled = materialize_as_table(
        indexed.join(
            broadcast_if_small(_find_balanced_batches(indexed)), _REFERENCE_KEYS, "left"
        ).withColumns(
            {
                "match_rule": rule,
                "match_id": F.when(rule == "BATCH", F.col("batch_id")).otherwise(
                    F.col("line_id")
                ),
            }
        )
    )

    unmatched = labeled.filter(F.isnull("match_rule")).drop("match_rule", "match_id")
    unmatched = unmatched.withColumn(
        "amount", F.coalesce("statement_amount", "gl_amount")
    )
    statement = unmatched.dropna(subset="statement_amount")
    ledger = unmatched.dropna(subset="gl_amount")
    date_matches = pair_nearest_dates(
        statement, ledger, ["document_number", "reference", "row"], max_days
    )
    date_matches = materialize(
        date_matches.select("line_id", "row", F.lit("DATE WINDOW").alias("match_rule"))
    )
    still_unmatched = statement.join(date_matches, "line_id", "anti"), ledger.join(
        date_matches, "row", "anti"
    )
    document_matches = _match_whole_documents(*still_unmatched, max_days)
    matches = materialize(
        date_matches.union(document_matches.withColumn("match_rule", F.lit("DOCUMENT")))
    )
    matches = matches.withColumnRenamed("line_id", "match_id")

    result_dfs = [
        labeled.dropna(subset="match_rule"),
        statement.join(
            matches.drop("row").distinct(),
            F.col("line_id") == F.col("match_id"),
            "left",
        ),
        ledger.join(matches, "row", "left"),
    ]
    variance = F.when(F.col("match_rule") == VARIANCE, F.col("variance")).when(
        F.isnotnull("match_rule"), 0
    )
    match_columns = [
        F.coalesce("match_rule", F.lit(OPEN)).alias("match_rule"),
        "match_id",
    ]
    match_columns.append(variance.cast(TOTAL).alias("match_variance"))
    return reduce(
        DataFrame.union, [unpivot_recon_lines(df, *match_columns) for df in result_dfs]
    )


def unpivot_recon_lines(recon: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Unpivot each `recon_bank` row into one row per `side` (statement or GL) that has an amount."""
    is_statement = F.col("side") == "STATEMENT"
    return (
        recon.withColumn("side", F.explode(F.lit(["STATEMENT", "GL"])))
        .select(
            "side",
            F.when(is_statement, F.col("line_id")).alias("line_id"),
            F.when(~is_statement, F.col("document_number")).alias("document_number"),
            *_REFERENCE_KEYS,
            F.when(is_statement, F.col("statement_amount"))
            .otherwise(F.col("gl_amount"))
            .alias("amount"),
            *extra_columns,
        )
        .dropna(subset="amount")
    )


def _find_balanced_batches(recon: DataFrame) -> DataFrame:
    """Return references whose unmatched statement and ledger lines balance, with the minimum line id as `batch_id`."""
    unmatched = recon.filter((F.col("status") != MATCHED) & F.isnotnull("reference"))
    is_balanced = F.bool_or(F.col("status") == VARIANCE) & (total("variance") == 0)
    batches = unmatched.groupBy(*_REFERENCE_KEYS).agg(
        F.when(is_balanced, F.min("line_id")).alias("batch_id")
    )
    return batches.dropna(subset="batch_id")


def _match_whole_documents(
    statement: DataFrame, ledger: DataFrame, max_days: int
) -> DataFrame:
    """Pair a statement `line_id` with each `row` of a document whose unmatched lines sum to its amount.

    The document needs at least two such lines, all within `max_days` of the statement line. Ambiguous
    matches, where either side has more than one candidate, stay open.
    """
    join_keys = ["account", "amount", "posting_date"]
    documents = ledger.groupBy(*_DOCUMENT_KEYS).agg(
        total("amount").alias("amount"),
        (F.max("posting_date") - max_days).alias("first_day"),
        (F.min("posting_date") + max_days).alias("last_day"),
        F.count("*").alias("size"),
    )
    eligible_documents = documents.filter("size > 1 AND first_day <= last_day")
    statement_counts = statement.groupBy(*join_keys).agg(
        F.count("*").alias("askers"), F.min("line_id").alias("line_id")
    )
    candidates = materialize(
        eligible_documents.withColumn(
            "posting_date", F.explode(F.sequence("first_day", "last_day"))
        )
        .join(statement_counts, join_keys)
        .withColumn("askers", F.sum("askers").over(Window.partitionBy(*_DOCUMENT_KEYS)))
    )
    unambiguous = candidates.filter("askers = 1").join(
        candidates.groupBy("line_id").count().filter("count = 1"), "line_id"
    )
    matches = broadcast_if_small(unambiguous.select(*_DOCUMENT_KEYS, "line_id"))
    return (
        ledger.select(*_DOCUMENT_KEYS, "row")
        .join(matches, _DOCUMENT_KEYS)
        .select("line_id", "row")
    )

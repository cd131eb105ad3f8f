"""Match a statement line to the sum of several ledger lines with no common reference.

Banks typically settle related lines together, so heuristic groups are tried first: lines with the same
document, narrative or direction, on one day or across the date window. A group can match in full or with
one line excluded, e.g. a returned item in a batch. This pass is linear and has no group size limit.
The remaining lines go through an exhaustive subset-sum search. That is exponential and prone to false
positives on large inputs, so statement lines with too many candidates are reported as 'SEARCH INCOMPLETE'.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenbooks.functions.hashing import row_hash
from evenbooks.functions.money import null_safe_difference, total
from evenbooks.functions.text import tidy
from evenbooks.operators.matching.subset_sums import match_subset_sums
from evenbooks.operators.skew import (
    broadcast_if_small,
    with_row_number,
    apply_per_group,
)
from evenbooks.scratch import materialize, materialize_as_table

# Attributes that ledger lines are grouped by in addition to account, in priority order.
GROUPING_BASES = ("DOCUMENT", "NARRATIVE", "DIRECTION", "NOTHING")
EXPLAINED = "EXPLAINED"
INCOMPLETE = "SEARCH INCOMPLETE"

_DAY_KEYS = ["account", "statement_date"]
_GROUP_KEYS = [*_DAY_KEYS, "basis", "common", "first_day", "last_day"]


def bank_match_subsets(
    statement: DataFrame, ledger: DataFrame, max_days: int = 3, max_candidates: int = 20
) -> DataFrame:
    """Return one 'EXPLAINED' row per ledger line in each group that sums exactly to an unmatched statement line.

    `ledger` must include `je_text`. Every line in a group is within `max_days` of the statement line.
    Each statement line matches at most one group, and no ledger line is used twice. An unexplained line with
    more than `max_candidates` unmatched ledger lines in its date window gets one 'SEARCH INCOMPLETE' row.
    If a statement line has no output row, no group of the unused ledger lines matches it.
    """
    statement = statement.select(
        "line_id", "account", F.col("posting_date").alias("statement_date"), "amount"
    )
    gl_lines = _with_gl_line_id(ledger.filter(F.col("amount") != 0))
    heuristic_matches = _match_by_heuristics(statement, gl_lines, max_days)

    unmatched_gl = materialize(gl_lines.join(heuristic_matches, "gl_line", "left_anti"))
    over_limit = (
        _explode_date_window(unmatched_gl, max_days)
        .groupBy(*_DAY_KEYS)
        .count()
        .filter(F.col("count") > max_candidates)
    )
    unexplained = materialize(
        statement.join(heuristic_matches, "line_id", "left_anti").join(
            broadcast_if_small(over_limit), _DAY_KEYS, "left"
        )
    )
    subset_matches = match_subset_sums(
        unexplained.filter(F.isnull("count")).drop("count"), unmatched_gl, max_days
    )
    subset_matches = subset_matches.withColumns(
        {"basis": F.lit(len(GROUPING_BASES) - 1), "is_partial": F.lit(False)}
    )

    matches = heuristic_matches.unionByName(subset_matches)
    sizes = broadcast_if_small(
        matches.groupBy("line_id").agg(F.count("*").alias("gl_lines"))
    )
    explained = (
        matches.join(gl_lines.drop("account"), "gl_line")
        .join(sizes, "line_id")
        .join(statement, "line_id")
    )
    return explained.unionByName(
        unexplained.dropna(subset="count"), allowMissingColumns=True
    ).select(
        "line_id",
        *_DAY_KEYS,
        F.col("amount").alias("statement_amount"),
        F.when(F.isnull("gl_line"), INCOMPLETE).otherwise(EXPLAINED).alias("status"),
        F.lit(list(GROUPING_BASES))[F.col("basis")].alias("grouped_by"),
        "is_partial",
        "gl_lines",
        "gl_date",
        "document_number",
        "gl_reference",
        "gl_amount",
    )


def _with_gl_line_id(ledger: DataFrame) -> DataFrame:
    """Add a content-based `gl_line` id to each line so that tie-breaking is deterministic across runs."""
    renames = {
        "posting_date": "gl_date",
        "reference": "gl_reference",
        "amount": "gl_amount",
    }
    gl_lines = ledger.select(
        "account", *renames, "document_number", "je_text"
    ).withColumnsRenamed(renames)
    ranked = _with_rank(gl_lines, gl_lines.columns, ["gl_amount"])
    return materialize_as_table(
        ranked.select(*gl_lines.columns, row_hash(*ranked.columns).alias("gl_line"))
    )


def _with_rank(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    return apply_per_group(
        df, keys, lambda group, scan: with_row_number(group, keys, order, "rank", scan)
    )


def _explode_date_window(gl_lines: DataFrame, max_days: int) -> DataFrame:
    dates = F.sequence(F.date_sub("gl_date", max_days), F.date_add("gl_date", max_days))
    return gl_lines.withColumn("statement_date", F.explode(dates))


def _match_by_heuristics(
    statement: DataFrame, gl_lines: DataFrame, max_days: int
) -> DataFrame:
    """Iteratively match statement lines to heuristic groups of ledger lines.

    Conflicts over a ledger line are resolved by match priority, and rejected statement lines are retried.
    """
    matches = []
    while True:
        members = _build_group_members(statement, gl_lines, max_days)
        candidates = materialize_as_table(_build_candidate_matches(statement, members))
        # Variants of a group overlap, so keep only the best one to avoid join fan-out on large groups.
        best = candidates.groupBy(*_GROUP_KEYS).agg(
            F.min_by(
                F.struct(*candidates.drop(*_GROUP_KEYS).columns), _match_priority()
            ).alias("bid")
        )
        pairs = members.join(
            broadcast_if_small(best.select(*_GROUP_KEYS, "bid.*")), _GROUP_KEYS
        )
        # A ledger line belongs to a fixed number of groups, which bounds the window partition size.
        is_outranked = _match_priority() > F.min(_match_priority()).over(
            Window.partitionBy("gl_line")
        )
        pairs = materialize(
            pairs.filter(~F.equal_null("gl_line", "left_out")).withColumn(
                "is_beaten", is_outranked
            )
        )
        accepted = pairs.join(
            broadcast_if_small(pairs.filter("is_beaten").select("line_id").distinct()),
            "line_id",
            "left_anti",
        )
        matches.append(
            materialize_as_table(
                accepted.select("line_id", "gl_line", "basis", "is_partial")
            )
        )

        rejected = candidates.select(*statement.columns).join(
            matches[-1], "line_id", "left_anti"
        )
        statement = materialize_as_table(rejected)
        if statement.isEmpty():
            return reduce(DataFrame.union, matches)
        gl_lines = materialize_as_table(
            gl_lines.join(matches[-1], "gl_line", "left_anti")
        )


def _build_group_members(
    statement: DataFrame, gl_lines: DataFrame, max_days: int
) -> DataFrame:
    """Return one row per ledger line and group it belongs to, for each statement date in its date window."""

    def date_range(first_day: Column, last_day: Column) -> Column:
        return F.struct(first_day.alias("first_day"), last_day.alias("last_day"))

    gl_date = F.col("gl_date")
    stmt_date = F.col("statement_date")
    grouping_values = F.array(
        "document_number", tidy("je_text"), F.signum("gl_amount").cast("string")
    )
    return (
        _explode_date_window(gl_lines, max_days)
        .join(
            broadcast_if_small(statement.select(*_DAY_KEYS).distinct()),
            _DAY_KEYS,
            "left_semi",
        )
        .select("*", F.posexplode(grouping_values).alias("basis", "common"))
        .dropna(subset="common")
        .select(
            "*",
            F.inline(
                F.array(
                    date_range(gl_date, gl_date),
                    date_range(stmt_date - max_days, stmt_date + max_days),
                )
            ),
        )
    )


def _build_candidate_matches(statement: DataFrame, members: DataFrame) -> DataFrame:
    """Pair statement lines with groups (full or minus one line) by rank within each account, date and amount."""
    ref_hash = F.xxhash64("gl_reference")
    has_single_reference = (F.count("gl_reference") == F.count("*")) & (
        F.min(ref_hash) == F.max(ref_hash)
    )
    groups = members.groupBy(*_GROUP_KEYS).agg(
        total("gl_amount").alias("amount"),
        F.count("*").alias("size"),
        F.max(F.abs(F.datediff("gl_date", "statement_date"))).alias("days_apart"),
        has_single_reference.alias("one_reference"),
    )
    groups = broadcast_if_small(groups.filter("size > 1 AND NOT one_reference"))
    partial_groups = members.join(groups.filter("size > 2"), _GROUP_KEYS).select(
        *_GROUP_KEYS,
        "days_apart",
        null_safe_difference("amount", "gl_amount").alias("amount"),
        F.col("gl_line").alias("left_out"),
    )
    group_totals = groups.unionByName(
        partial_groups, allowMissingColumns=True
    ).withColumns(
        {
            "is_partial": F.isnotnull("left_out"),
            "days": F.datediff("last_day", "first_day"),
        }
    )
    join_keys = [*_DAY_KEYS, "amount"]
    candidates = materialize(
        group_totals.join(
            statement.select(*join_keys).distinct(), join_keys, "left_semi"
        )
    )
    candidates = _with_rank(
        candidates,
        join_keys,
        [
            "is_partial",
            "basis",
            "days",
            "days_apart",
            "first_day",
            "common",
            "left_out",
        ],
    )
    return _with_rank(statement, join_keys, ["line_id"]).join(
        candidates, [*join_keys, "rank"]
    )


def _match_priority() -> Column:
    """Return a sort key that orders matches from strongest to weakest."""
    return F.struct("is_partial", "basis", "days_apart", "line_id")

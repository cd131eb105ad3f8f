"""Data quality rules, and functions to count, list and sample their violations.

Rules are column expressions rather than queries, so any number of them can be evaluated in one table scan.
"""

from collections.abc import Collection, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbooks.functions.logic import any_of
from evenbooks.functions.text import fold


class Rule(NamedTuple):
    """A named check on one column. A row violates it when `fails` is true; a null result counts as passing."""

    check_name: str
    column_name: str
    fails: Column


class Profile(NamedTuple):
    """A named value-count profile of a string expression, covering all values or only duplicates."""

    check_name: str
    column_name: str
    value: Column
    repeats_only: bool = False


def all_values(column: str) -> Profile:
    return Profile("values", column, fold(column))


def repeats(column: str) -> Profile:
    return Profile("repeated", column, fold(column), repeats_only=True)


def not_null(column: str, negate: bool = False) -> Rule:
    """Require the column to be non-null, or null if `negate` is set."""
    return (
        Rule("filled", column, F.isnotnull(column))
        if negate
        else Rule("null", column, F.isnull(column))
    )


def has_length(
    column: str, length: int, null_fails: bool = True, folded: bool = True
) -> Rule:
    """Require an identifier to have exactly `length` characters, ignoring trailing spaces.

    Case folding can change the length, e.g. the German sharp s (U+00DF) becomes 'SS'.
    """
    text = fold(column) if folded else F.rtrim(column)
    return Rule(
        "length", column, F.coalesce(F.length(text) != length, F.lit(null_fails))
    )


def within_date_range(
    column: str, start_date: date, end_date: date, null_fails: bool = False
) -> list[Rule]:
    """Require a date between `start_date` and `end_date` inclusive, with one rule per type of failure."""
    return [
        not_before(column, start_date),
        not_after(column, end_date),
        *([not_null(column)] if null_fails else []),
    ]


def not_before(column: str, start_date: date) -> Rule:
    return Rule("too_old", column, F.col(column) < start_date)


def not_after(column: str, end_date: date) -> Rule:
    return Rule("future", column, F.col(column) > end_date)


def one_of(
    column: str,
    allowed: Collection[str],
    name: str = "domain",
    null_fails: bool = False,
) -> Rule:
    """Require the normalized value to be one of the `allowed` values, which must be uppercase."""
    return Rule(
        name, column, F.coalesce(~fold(column).isin(*allowed), F.lit(null_fails))
    )


def not_containing(column: str, substring: str, name: str = "contains") -> Rule:
    return Rule(name, column, F.col(column).contains(substring))


def not_negative(
    column: str, name: str = "negative", among: Column | None = None
) -> Rule:
    """Require a non-null, non-negative amount. If `among` is given, only rows matching it are checked."""
    is_invalid = F.isnull(column) | (F.col(column) < 0)
    return Rule(name, column, is_invalid if among is None else among & is_invalid)


def run_suite(
    df: DataFrame, rules: Sequence[Rule], profiles: Sequence[Profile] = ()
) -> DataFrame:
    """Compute the violation count for each rule (including zeros) and the value counts for each profile.

    Returns `check_name`, `column_name`, `column_value` and `row_count`, using one scan and one shuffle.
    """
    checks = [*profiles, *rules]
    # A violated rule emits its own index as the value. If the value were a constant, Catalyst would drop it
    # from the join key below and reshuffle all counts on the low-cardinality index alone.
    value_exprs = [profile.value for profile in profiles]
    value_exprs += [
        F.when(rule.fails, str(i)) for i, rule in enumerate(rules, start=len(profiles))
    ]
    index, value = F.col("index"), F.col("value")
    is_profile = index < len(profiles)
    counts = (
        df.select(F.posexplode(F.array(*value_exprs)).alias("index", "value"))
        .filter(is_profile | value.isNotNull())
        .groupBy("index", "value")
        .count()
    )
    rule_keys = df.sparkSession.range(
        len(profiles), len(checks), numPartitions=1
    ).select(
        F.col("id").cast("int").alias("index"),
        F.col("id").cast("string").alias("value"),
    )
    repeats_only = index.isin(
        [i for i, profile in enumerate(profiles) if profile.repeats_only]
    )
    return (
        counts.filter(~repeats_only | (F.col("count") > 1))
        .join(rule_keys.hint("shuffle_hash"), ["index", "value"], "full")
        .select(
            F.lit([check.check_name for check in checks])[index].alias("check_name"),
            F.lit([check.column_name for check in checks])[index].alias("column_name"),
            F.when(is_profile, value).alias("column_value"),
            F.nvl("count", F.lit(0)).alias("row_count"),
        )
    )


def list_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each failing row once per violated rule, with `check_name` and `column_name` prepended."""
    return _explode_matches(df, [(_rule_labels(rule), rule.fails) for rule in rules])


def sample_violations(df: DataFrame, rule: Rule, sample_size: int) -> DataFrame:
    """Return up to `sample_size` failing rows, selected by row hash so that the sample is deterministic."""
    sample = (
        df.filter(rule.fails)
        .orderBy(F.xxhash64(*df.columns), *df.columns)
        .limit(sample_size)
    )
    return sample.select(F.lit(rule.check_name).alias("check_name"), *df.columns)


def lookup_rows(df: DataFrame, lookups: Mapping[str, str]) -> DataFrame:
    """Return the rows matching each column/value pair in `lookups`, comparing normalized strings."""
    labeled_conditions = [
        (
            F.struct(F.lit(column).alias("lookup_column")),
            fold(column) == fold(F.lit(value)),
        )
        for column, value in lookups.items()
    ]
    return _explode_matches(df, labeled_conditions)


def _rule_labels(rule: Rule) -> Column:
    return F.struct(
        F.lit(rule.check_name).alias("check_name"),
        F.lit(rule.column_name).alias("column_name"),
    )


def _explode_matches(
    df: DataFrame, labeled_conditions: Sequence[tuple[Column, Column]]
) -> DataFrame:
    """Return each row once per matching (labels, condition) pair, with the label fields prepended."""
    matched_labels = F.array(
        *[F.when(condition, labels) for labels, condition in labeled_conditions]
    )
    return (
        df.filter(any_of(condition for _, condition in labeled_conditions))
        .withColumn("hit", F.explode(matched_labels))
        .filter(F.isnotnull("hit"))
        .select("hit.*", *df.columns)
    )

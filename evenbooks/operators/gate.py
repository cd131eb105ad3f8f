"""Data quality checks for the release gate. Each is configured with a table and column and finds violating rows."""

from collections.abc import Callable, Collection, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbooks.functions.logic import any_of
from evenbooks.functions.text import fold, starts_with_any
from evenbooks.operators import quality
from evenbooks.operators.skew import broadcast_if_small

Tables = Mapping[str, DataFrame]


class Check(NamedTuple):
    """A data quality check on `table`. It fails if `find` returns any rows, unless it is `informational`."""

    table: str
    find: Callable[[Tables], DataFrame]
    informational: bool = False


def check_nulls(
    table: str, column: str, negate: bool = False, informational: bool = False
) -> Check:
    """Build a check that flags null values, or non-null values if `negate` is set."""
    return _check_from_condition(
        table, quality.not_null(column, negate).fails
    )._replace(informational=informational)


def dates_outside(
    table: str, column: str, start_date: date, end_date: date, null_fails: bool = False
) -> Check:
    rules = quality.within_date_range(column, start_date, end_date, null_fails)
    return _check_from_condition(table, any_of(rule.fails for rule in rules))


def check_prefix(table: str, column: str, prefixes: Collection[str]) -> Check:
    return _check_from_condition(
        table, F.isnotnull(column) & ~starts_with_any(fold(column), prefixes)
    )


def check_unique(table: str, column: str) -> Check:
    """Build a check that flags rows with duplicate normalized values. Nulls are ignored."""

    def find_duplicates(tables: Tables) -> DataFrame:
        counts = tables[table].groupBy(fold(column).alias("repeated_value")).count()
        duplicate_values = broadcast_if_small(counts.filter("count > 1"))
        return tables[table].join(
            duplicate_values, fold(column) == F.col("repeated_value"), "semi"
        )

    return Check(table, find_duplicates)


def check_foreign_key(
    table: str, column: Column | str, parent_table: str, parent_column: str
) -> Check:
    """Build a check that flags rows whose normalized key is missing from `parent_table`. Nulls are ignored."""

    def find_orphans(tables: Tables) -> DataFrame:
        parent_keys = broadcast_if_small(
            tables[parent_table]
            .select(fold(parent_column).alias("known_value"))
            .distinct()
        )
        return (
            tables[table]
            .filter(F.isnotnull(column))
            .join(parent_keys, fold(column) == F.col("known_value"), "anti")
        )

    return Check(table, find_orphans)


def _check_from_condition(table: str, condition: Column) -> Check:
    return Check(table, lambda tables: tables[table].filter(condition))

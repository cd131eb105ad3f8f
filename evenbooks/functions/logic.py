"""Boolean and conditional expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | Column | None = None
) -> Column:
    """Return the first label whose condition is true."""
    (label, condition), *rest = cases.items()
    case_expr = F.when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def yes_no(condition: Column) -> Column:
    """Return 'Yes' if the condition is true, and 'No' if it is false or null."""
    return F.when(condition, "Yes").otherwise("No")


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row, however many downstream filters reference it.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    repeat a parse for every predicate on its result. Wrapping it in a generator blocks that pushdown,
    while filters on other columns still reach the scan.
    """
    return F.explode(F.array(expr))

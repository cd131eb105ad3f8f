"""Exact decimal arithmetic for monetary values. Amounts are decimal(18,2) and totals are decimal(28,2)."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from evenbooks.schemas import MONEY, TOTAL

_MONEY = MONEY.simpleString()
_TOTAL = TOTAL.simpleString()


def parse_amount(text: Column, thousands: str = ",", point: str = ".") -> Column:
    """Parse text such as `-1,234.505` as an amount, rounding half away from zero.

    Returns null on overflow or if the text is not a plain number. An empty `thousands` disallows digit grouping.
    """
    # The cast validates the position of signs, decimal points and spaces, but accepts exponents and tabs.
    has_invalid_character = text.rlike(f"[^-+ 0-9{re.escape(thousands + point)}]")
    number = F.replace(text, F.lit(thousands)) if thousands else text
    if point != ".":
        number = F.replace(number, F.lit(point), F.lit("."))
    return F.when(~has_invalid_character, number.try_cast(_MONEY))


def zero_if_null(amount: Column | str) -> Column:
    return F.nvl(amount, F.lit(0))


def signed_amount(
    debit: Column | str = "amount_dr", credit: Column | str = "amount_cr"
) -> Column:
    """Return a line's amount with debits positive and credits negative. A line has at most one of the two."""
    return zero_if_null(F.coalesce(debit, F.negative(credit)))


def total(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning zero if there are none."""
    return zero_if_null(F.sum(amount)).cast(_TOTAL)


def sum_if(condition: Column, amount: str) -> Column:
    """Sum `amount` over the rows that match the condition."""
    return total(F.when(condition, F.col(amount)))


def null_safe_difference(left: Column | str, right: Column | str) -> Column:
    """Return `left` minus `right`, treating null as zero."""
    return (zero_if_null(left) - zero_if_null(right)).cast(_TOTAL)


def debit_credit_totals() -> list[Column]:
    """Return aggregates that sum `amount_dr` and `amount_cr` as `total_dr` and `total_cr`."""
    return [total("amount_dr").alias("total_dr"), total("amount_cr").alias("total_cr")]

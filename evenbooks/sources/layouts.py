"""CSV layouts for the ledger, subledger and bank statements. To support a new bank, add a `Layout`."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from evenbooks.functions.dates import ISO_DATE
from evenbooks.functions.money import null_safe_difference
from evenbooks.schemas import DATE, GL_JOURNAL, MONEY, SL_AGGREGATES, TEXT, Declaration


@dataclass(frozen=True)
class Layout:
    """Schema and parsing options for a source file format.

    Attributes:
        name: The layout name under which these files are delivered.
        fields: The fields in file order. Columns are mapped by position, never by header name.
        thousands: The thousands separator for amounts, or an empty string if none is allowed.
        signed_amount: For bank statements, builds the signed amount: positive for inflows, null if missing.
    """

    name: str
    fields: Declaration
    separator: str = ","
    date_pattern: str = ISO_DATE
    thousands: str = ","
    point: str = "."
    signed_amount: Callable[[], Column] | None = None


def _amount_as_is() -> Column:
    return F.col("amount")


def _deposit_less_withdrawal() -> Column:
    has_amount = F.coalesce("deposit", "withdrawal").isNotNull()
    return F.when(
        has_amount, null_safe_difference("deposit", "withdrawal").try_cast(MONEY)
    )


def _amount_signed_by_direction() -> Column:
    direction = F.col("direction")
    amount = F.col("amount")
    return F.when(direction == "C", amount).when(direction == "D", -amount)


def _statement_schema(**fields) -> Declaration:
    return Declaration("statement", fields)


GL_LAYOUT = Layout("GL", GL_JOURNAL)

SL_LAYOUT = Layout("SL", SL_AGGREGATES, thousands="")

STATEMENT_LAYOUTS = (
    Layout(
        "BANK_A",
        _statement_schema(
            account=TEXT,
            posting_date=DATE,
            reference=TEXT,
            description=TEXT,
            amount=MONEY,
        ),
        signed_amount=_amount_as_is,
    ),
    Layout(
        "BANK_B",
        _statement_schema(
            posting_date=DATE,
            account=TEXT,
            description=TEXT,
            reference=TEXT,
            withdrawal=MONEY,
            deposit=MONEY,
        ),
        date_pattern="MM/dd/yyyy",
        signed_amount=_deposit_less_withdrawal,
    ),
    Layout(
        "BANK_C",
        _statement_schema(
            account=TEXT,
            posting_date=DATE,
            reference=TEXT,
            amount=MONEY,
            direction=TEXT,
            description=TEXT,
        ),
        separator=";",
        date_pattern="dd.MM.yyyy",
        thousands=".",
        point=",",
        signed_amount=_amount_signed_by_direction,
    ),
)

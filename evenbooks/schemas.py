"""Schemas and maximum string lengths for all input and layer tables. All columns are nullable."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

MONEY = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)
DATE = DateType()
TEXT = StringType()
TIME = TimestampNTZType()


@dataclass(frozen=True)
class Declaration:
    """A table's name and column types. `VarcharType` lengths are validated, but values are never truncated."""

    name: str
    types: Mapping[str, DataType]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def widths(self) -> dict[str, int]:
        return {
            name: data_type.length
            for name, data_type in self.types.items()
            if isinstance(data_type, VarcharType)
        }

    @property
    def schema(self) -> StructType:
        storage_types = {**self.types, **dict.fromkeys(self.widths, TEXT)}
        return StructType(
            [StructField(name, data_type) for name, data_type in storage_types.items()]
        )

    def columns_of(self, data_type: DataType) -> list[str]:
        return [
            name
            for name, declared_type in self.types.items()
            if declared_type == data_type
        ]


GL_JOURNAL = Declaration(
    "gl_journal",
    {
        "cleared_open_items_symbol": VarcharType(50),
        "company_code": VarcharType(20),
        "account": VarcharType(20),
        "document_number": VarcharType(50),
        "document_type": VarcharType(10),
        "document_date": DATE,
        "posting_date": DATE,
        "reference_key_3": VarcharType(50),
        "amount_in_local_currency": VarcharType(30),
        "local_currency": VarcharType(10),
        "tax_code": VarcharType(10),
        "clearing_document": VarcharType(30),
        "je_text": VarcharType(300),
        "profit_center": VarcharType(10),
        "cost_center": VarcharType(10),
        "transaction_code": VarcharType(50),
    },
)

SL_AGGREGATES = Declaration(
    "sl_aggregates",
    {
        "transaction_posting_date": DATE,
        "transaction_type_code": VarcharType(100),
        "transaction_category": VarcharType(5),
        "transaction_reversal_flag": VarcharType(5),
        "transaction_total_amount": MONEY,
    },
)

SL_POSTINGS = Declaration(
    "sl_postings",
    {
        "posting_id": LongType(),
        "transaction_reference": TEXT,
        "transaction_posting_date": DATE,
        "transaction_type_code": TEXT,
        "transaction_category": TEXT,
        "transaction_reversal_flag": TEXT,
        "transaction_amount": MONEY,
        "booked_at": TIME,
        "updated_at": TIME,
    },
)

STATEMENT_LINES = Declaration(
    "statement_lines",
    {
        "line_id": LongType(),
        "account": TEXT,
        "posting_date": DATE,
        "reference": TEXT,
        "amount": MONEY,
        "description": TEXT,
        "statement_id": LongType(),
        "line_no": IntegerType(),
        "balance": MONEY,
    },
)

EXPORT_LINES = Declaration(
    "export_lines",
    {
        "file_name": TEXT,
        "line_no": IntegerType(),
        "layout": TEXT,
        "file_month": DATE,
        "delivered_at": TIME,
        "line_text": TEXT,
    },
)

EXCEPTION_REVIEWS = Declaration(
    "exception_reviews",
    {
        "review_id": LongType(),
        "posting_date": DATE,
        "transaction_code": TEXT,
        "cause": TEXT,
        "reviewed_at": TIME,
    },
)

MANUAL_MATCHES = Declaration(
    "manual_matches",
    {
        "match_id": LongType(),
        "line_id": LongType(),
        "document_number": TEXT,
        "matched_at": TIME,
    },
)

DEPOSIT_PREFIXES = Declaration(
    "deposit_prefixes", {"prefix": TEXT, "description": TEXT}
)

DOCUMENT_TYPES = Declaration(
    "document_types",
    {"document_type": TEXT, "description": TEXT, "is_reversal": BooleanType()},
)

GL_ACCOUNTS = Declaration(
    "gl_accounts", {"account": TEXT, "account_label": TEXT, "account_kind": TEXT}
)

PROFIT_CENTERS = Declaration("profit_centers", {"profit_center": TEXT, "branch": TEXT})

SILVER_GL = Declaration(
    "gl_journal",
    {
        "cleared_open_items_symbol": VarcharType(50),
        "company_code": VarcharType(20),
        "account": VarcharType(20),
        "document_number": VarcharType(50),
        "document_type": VarcharType(10),
        "document_type_description": VarcharType(100),
        "document_date": DATE,
        "posting_date": DATE,
        "is_prior_period_adjustment": VarcharType(10),
        "reference_key_3": VarcharType(50),
        "amount_dr": MONEY,
        "amount_cr": MONEY,
        "local_currency": VarcharType(10),
        "tax_code": VarcharType(10),
        "clearing_document": VarcharType(30),
        "je_text": VarcharType(300),
        "profit_center": VarcharType(10),
        "cost_center": VarcharType(10),
        "transaction_code": VarcharType(50),
        "is_deposit_reversal": VarcharType(10),
        "dwh_create_date": TIME,
        "dwh_source_file": VarcharType(255),
    },
)

SILVER_SL = Declaration(
    "sl_aggregates",
    {
        "transaction_posting_date": DATE,
        "transaction_type_code": VarcharType(100),
        "transaction_category": VarcharType(20),
        "transaction_reversal_flag": VarcharType(20),
        "sl_amount_dr": MONEY,
        "sl_amount_cr": MONEY,
        "dwh_create_date": TIME,
        "dwh_source_file": VarcharType(255),
    },
)

FACT_DEPOSITS_MOVEMENT = Declaration(
    "fact_deposits_movement",
    {
        "posting_date": DATE,
        "gl_transaction_code": VarcharType(50),
        "gl_account_num": VarcharType(50),
        "gl_amount_dr": MONEY,
        "gl_amount_cr": MONEY,
        "gl_deposit_reversal": VarcharType(20),
        "sl_transaction_code": VarcharType(50),
        "sl_amount_dr": MONEY,
        "sl_amount_cr": MONEY,
        "sl_deposit_reversal": VarcharType(50),
        "source_system": VarcharType(20),
    },
)

DIM_TRANSACTION_CODES = Declaration(
    "dim_transaction_codes",
    {
        "transaction_code": VarcharType(50),
        "transaction_base_code": VarcharType(100),
        "normal_or_reversal": VarcharType(50),
        "source_system": VarcharType(50),
        "is_active": BooleanType(),
        "date_created": TIME,
    },
)

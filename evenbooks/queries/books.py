"""Access to the input tables and the intermediate DataFrames that most queries share."""

from datetime import date, datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from evenbooks import schemas
from evenbooks.operators import bank, cleansing, deposits, movements
from evenbooks.schemas import Declaration
from evenbooks.scratch import new_scratch_path
from evenbooks.settings import Settings
from evenbooks.sources.store import TableStore
from evenbooks.sources.tables import (
    read_table,
    with_deposit_prefixes,
    with_document_types,
)

# Session config key for the queries' as-of timestamp.
RUN_TIME = "spark.evenbooks.runTime"
DEFAULT_RUN_TIME = "2025-12-31 12:00:00"

# A month is closed once this many days of the following month have passed.
DAYS_TO_CLOSE = 2


class SourceTables:
    """Input tables stored at `<folder>/<name>.parquet`.

    Settings tables are opt-in, so a query depends only on the tables it uses. Set `prefixes` for
    deposit queries, and `types` for document type descriptions and reversals.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        prefixes: bool = False,
        types: bool = False,
    ):
        self.spark = spark
        self.folder = folder
        self.settings = Settings(
            datetime.fromisoformat(spark.conf.get(RUN_TIME, DEFAULT_RUN_TIME))
        )
        if prefixes:
            self.settings = with_deposit_prefixes(
                self.settings, self.table(schemas.DEPOSIT_PREFIXES)
            )
        if types:
            self.settings = with_document_types(
                self.settings, self.table(schemas.DOCUMENT_TYPES)
            )

    def table(self, schema: Declaration) -> DataFrame:
        return read_table(self.spark, self.folder, schema)

    def new_store(self, purpose: str) -> TableStore:
        return TableStore(self.spark, new_scratch_path(self.spark, purpose))

    @property
    def month_start(self) -> date:
        """The first day of the open accounting month."""
        return self.settings.run_date.replace(day=1)

    @property
    def quarter_start(self) -> date:
        return self.month_start.replace(month=(self.month_start.month - 1) // 3 * 3 + 1)

    @property
    def last_close(self) -> datetime:
        """The close timestamp of the previous accounting month."""
        return datetime.combine(self.month_start, datetime.min.time()) + timedelta(
            DAYS_TO_CLOSE
        )

    @cached_property
    def raw_journal(self) -> DataFrame:
        return self.table(schemas.GL_JOURNAL)

    @cached_property
    def raw_subledger(self) -> DataFrame:
        return self.table(schemas.SL_AGGREGATES)

    @cached_property
    def statements(self) -> DataFrame:
        return self.table(schemas.STATEMENT_LINES)

    @cached_property
    def accounts(self) -> DataFrame:
        return self.table(schemas.GL_ACCOUNTS)

    @cached_property
    def archive(self) -> DataFrame:
        return self.table(schemas.EXPORT_LINES)

    @cached_property
    def lines(self) -> DataFrame:
        """The rows and amounts of the silver `journal`, for queries that do not need its label columns."""
        return cleansing.filter_valid_lines(self.raw_journal)

    @cached_property
    def journal(self) -> DataFrame:
        return cleansing.silver_gl(self.raw_journal, self.settings)

    @cached_property
    def subledger(self) -> DataFrame:
        return cleansing.silver_sl(self.raw_subledger, self.settings)

    @cached_property
    def fact(self) -> DataFrame:
        return movements.fact_deposits_movement(
            self.journal, self.subledger, self.settings
        )

    @cached_property
    def deposits_recon(self) -> DataFrame:
        return deposits.recon_deposits(self.fact)

    def bank_sides(self, with_texts: bool = False) -> tuple[DataFrame, DataFrame]:
        """Return the statement and ledger lines for bank accounts, optionally with their free-text columns."""
        statement = bank.prepare_statement_lines(
            self.statements, *(["description"] if with_texts else [])
        )
        ledger = bank.gl_bank_lines(
            self.lines, self.accounts, *(["je_text"] if with_texts else [])
        )
        return statement, ledger

    def bank_recon(self, with_texts: bool = False) -> DataFrame:
        return bank.recon_bank(*self.bank_sides(with_texts))

"""Business settings for a pipeline run."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime


@dataclass(frozen=True)
class Settings:
    """Job configuration. Jobs never read the system clock, so every run is reproducible.

    Attributes:
        run_time: Audit timestamp for loaded rows. Later dates are treated as future dates.
        deposit_prefixes: Maps uppercase deposit transaction code prefixes to their categories.
        document_types: Maps uppercase document types to their descriptions.
        reversal_types: The document types that reverse another document.
        currency: The ledger currency.
        earliest_date: Minimum valid date. Earlier dates are treated as data entry errors.
        strict_amounts: Fail the load on an unparseable amount instead of quarantining the line.
    """

    run_time: datetime
    deposit_prefixes: Mapping[str, str] = field(default_factory=dict)
    document_types: Mapping[str, str] = field(default_factory=dict)
    reversal_types: frozenset[str] = frozenset()
    currency: str = "XTS"
    earliest_date: date = date(2020, 1, 1)
    strict_amounts: bool = False

    @property
    def run_date(self) -> date:
        return self.run_time.date()

    @property
    def year_start(self) -> date:
        return date(self.run_time.year, 1, 1)

    @property
    def year_end(self) -> date:
        return date(self.run_time.year, 12, 31)

"""The landing zone, where the source systems drop their monthly files.

    <root>/layout=GL/file_month=2025-09-01/delivered_at=20251002T060000/<one or more files>

Each delivery is a full snapshot of its month and supersedes earlier deliveries for that layout and month.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbooks.schemas import DATE, TEXT, TIME
from evenbooks.sources.files import HadoopFileSystem
from evenbooks.sources.layouts import GL_LAYOUT, SL_LAYOUT, STATEMENT_LAYOUTS, Layout
from evenbooks.sources.lines import read_lines


@dataclass(frozen=True, order=True)
class Delivery:
    """A single partition directory in the landing zone."""

    delivered_at: datetime
    layout: str
    file_month: date
    folder: str

    @property
    def series(self) -> str:
        """The layout and month key shared by deliveries that supersede one another."""
        return f"{self.layout}_{self.file_month}"

    @property
    def label(self) -> str:
        """The unique ID of this delivery. Labels within a series sort chronologically."""
        return f"{self.series}_{self.delivered_at:%Y%m%dT%H%M%S.%f}"


class Landing:
    """Lists and reads the deliveries under `root`. Pass `before` for a point-in-time view."""

    def __init__(self, spark: SparkSession, root: str, before: datetime = datetime.max):
        self.spark = spark
        self.root = root.rstrip("/")
        self.before = before
        self._files = HadoopFileSystem(spark, root)
        # Fail fast: if a mistyped path were treated as an empty landing zone, a refresh would empty the warehouse.
        if not self._files.exists(root):
            raise FileNotFoundError(f"there is no landing zone at {root}")

    def deliveries(self, layout: Layout) -> list[Delivery]:
        """List all deliveries for a layout, oldest first. Only directory names are read."""
        folders = self._files.matching(
            self.root, f"layout={layout.name}/file_month=*/delivered_at=*"
        )
        deliveries = []
        for folder in folders:
            file_month, delivered_at = (
                unquote(segment).partition("=")[2]
                for segment in folder.path.split("/")[-2:]
            )
            deliveries.append(
                Delivery(
                    datetime.fromisoformat(delivered_at),
                    layout.name,
                    date.fromisoformat(file_month),
                    folder.path,
                )
            )
        return sorted(
            delivery for delivery in deliveries if delivery.delivered_at < self.before
        )

    def current(self, layout: Layout) -> list[Delivery]:
        """Return the latest delivery for each month."""
        return sorted(
            {
                delivery.file_month: delivery for delivery in self.deliveries(layout)
            }.values()
        )

    def current_folders(self, layout: Layout) -> list[str]:
        return [delivery.folder for delivery in self.current(layout)]

    def current_ledger_folders(self) -> tuple[list[str], list[str]]:
        """Return the latest delivery folders as a (general ledger, subledger) tuple."""
        return self.current_folders(GL_LAYOUT), self.current_folders(SL_LAYOUT)

    def current_statement_folders(
        self, layouts: Sequence[Layout] = STATEMENT_LAYOUTS
    ) -> dict[str, list[str]]:
        return {layout.name: self.current_folders(layout) for layout in layouts}

    def read(self, deliveries: Sequence[Delivery]) -> DataFrame:
        """Read the deliveries' data lines, adding the `delivery` label, `file_month` and `delivered_at` columns."""

        def read_delivery(
            folders: list[str],
            label: str | None,
            file_month: date | None,
            delivered_at: str | None,
        ) -> DataFrame:
            return read_lines(self.spark, folders).withColumns(
                {
                    "delivery": F.lit(label).cast(TEXT),
                    "file_month": F.lit(file_month).cast(DATE),
                    "delivered_at": F.lit(delivered_at).cast(TIME),
                }
            )

        dfs = [
            read_delivery(
                [delivery.folder],
                delivery.label,
                delivery.file_month,
                str(delivery.delivered_at),
            )
            for delivery in deliveries
        ]
        return reduce(DataFrame.union, dfs or [read_delivery([], None, None, None)])

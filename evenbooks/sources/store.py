"""Versioned Parquet tables with atomic multi-table commits.

Overwriting a Parquet directory loses the existing data if the write fails, and exposes partial results
to readers while it runs. Instead, every write goes to a new directory under `data/`. A small commit file
under `log/` then lists each table's directories, and readers use the latest commit. Files are never
modified or deleted, so earlier versions remain readable for audits.
"""

import json
import logging
import time
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from evenbooks.errors import ConcurrentWriteError
from evenbooks.operators.skew import repartition_by_group_size
from evenbooks.sources.files import HadoopFileSystem

logger = logging.getLogger(__name__)

UNPARTITIONED = "all"


class TableStore:
    """Versioned tables under one root directory. Supports concurrent readers and a single writer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = HadoopFileSystem(spark, root)
        self._seen_version = 0

    def latest_version(self) -> int:
        """Return the latest committed version. Lists the log once, then probes forward from the cached version."""
        version = self._seen_version
        if not version:
            file_name = self.files.last_name(f"{self.root}/log", "*.json")
            version = int(file_name.removesuffix(".json")) if file_name else 0
        while self.files.exists(self.log_path(version + 1)):
            version += 1
        self._seen_version = version
        return version

    def snapshot(self, version: int | None = None) -> "Snapshot":
        """Return a snapshot of all tables as of `version`, defaulting to the latest."""
        return Snapshot(self, self.latest_version() if version is None else version)

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        return self.snapshot().read(table, partitions)

    def read_folders(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        """Read the Parquet directories at `paths`, which are relative to the store root."""
        if not paths:
            return self.spark.range(0).select(
                *[
                    F.lit(None).cast(field.dataType).alias(field.name)
                    for field in schema
                ]
            )
        return self.spark.read.schema(schema).parquet(
            *[f"{self.root}/{path}" for path in paths]
        )

    @contextmanager
    def transaction(self) -> Iterator["Draft"]:
        """Yield a draft of the next version, and commit it if the block modifies it and exits without error."""
        draft = Draft(self, self.latest_version())
        initial_entry = draft.log_entry()
        yield draft
        if draft.log_entry() != initial_entry:
            self.publish(draft)

    def publish(self, draft: "Draft") -> None:
        try:
            self.files.create_text(self.log_path(draft.version + 1), draft.log_entry())
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} changed after version {draft.version}"
            ) from error
        draft.version += 1

    def full_refresh(self, table: str, df: DataFrame, **options) -> DataFrame:
        """Overwrite a table and return the stored result. `options` are passed to `Draft.replace`."""
        with self.transaction() as draft:
            draft.replace(table, df, **options)
        return draft.read(table)

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List data directories not referenced by the retained versions. Safe to delete if no writer is running."""
        latest_version = self.latest_version()
        live_dirs = {
            path.split("/")[1]
            for version in range(
                max(latest_version - keep_versions, 0) + 1, latest_version + 1
            )
            for table_metadata in self.snapshot(version).tables.values()
            for path in table_metadata["parts"].values()
        }
        return [
            entry.path
            for entry in self.files.matching(f"{self.root}/data", "*")
            if entry.name not in live_dirs
        ]

    def log_path(self, version: int) -> str:
        return f"{self.root}/log/{version:010d}.json"


class Snapshot:
    """A store's tables at one version, with the job's commit metadata in `notes`.

    Each table consists of labelled partitions, such as months, that can be read and replaced independently.
    """

    def __init__(self, store: TableStore, version: int):
        log_entry = (
            json.loads(store.files.read_text(store.log_path(version)))
            if version
            else {}
        )
        self.store = store
        self.version = version
        self.tables: dict[str, dict] = log_entry.get("tables", {})
        self.notes: dict = log_entry.get("notes", {})

    def parts(self, table: str) -> dict[str, str]:
        """Map partition labels to paths relative to the store root. Empty if the table does not exist."""
        return dict(self.tables.get(table, {}).get("parts", {}))

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others."""
        if table not in self.tables:
            raise LookupError(f"{self.store.root} has no table {table}")
        paths = [
            path
            for label, path in self.parts(table).items()
            if partitions is None or label in partitions
        ]
        return self.store.read_folders(
            paths, StructType.fromJson(self.tables[table]["schema"])
        )

    def read_days(
        self,
        table: str,
        start_date: date,
        end_date: date,
        date_column: str = "posting_date",
    ) -> DataFrame:
        """Read an inclusive date range from a table partitioned by month of `date_column`, pruning other months."""
        min_label = start_date.replace(day=1).isoformat()
        max_label = end_date.isoformat()
        months = [
            label
            for label in self.parts(table)
            if label == UNPARTITIONED or min_label <= label <= max_label
        ]
        return self.read(table, months).filter(
            F.col(date_column).between(start_date, end_date)
        )

    def has_rows(self, table: str) -> bool:
        return bool(self.parts(table)) and not self.read(table).isEmpty()

    def create_views(self, prefix: str = "") -> None:
        """Register each table as a temporary view named after the table, with an optional prefix."""
        for table in self.tables:
            self.read(table).createOrReplaceTempView(prefix + table)


class Draft(Snapshot):
    """The uncommitted next version of a store, with read-your-writes semantics."""

    def replace(
        self,
        table: str,
        df: DataFrame,
        part: Column | None = None,
        order: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with `df`, partitioning by `part` and sorting each file by `order`."""
        if part is None:
            output_dir = self.write(
                table, df.sortWithinPartitions(*order) if order else df
            )
            self.set_parts(table, df.schema, {UNPARTITIONED: output_dir})
        else:
            labelled_df = df.withColumn("part", part)
            # Both strategies give each task few partitions, so file count scales with data size, not tasks x partitions.
            range_keys = ["part", *order, F.xxhash64(*df.columns)]
            shuffled_df = (
                labelled_df.repartitionByRange(*range_keys)
                if order
                else labelled_df.hint("rebalance", "part")
            )
            sorted_df = shuffled_df.sortWithinPartitions("part", *order)
            self.set_parts(
                table, df.schema, self.parts_in(self.write(table, sorted_df, "part"))
            )

    def split(
        self,
        df: DataFrame,
        target_table: Column,
        tables: Mapping[str, Sequence[str]],
        part: Column | str = UNPARTITIONED,
        replacing: Collection[str] | None = None,
        gather: bool = False,
    ) -> None:
        """Write multiple tables in a single pass, routing each row to the table named by `target_table`.

        `tables` maps each table to its columns. `part` is a partition label or a column of labels. The new
        partitions replace those listed in `replacing`, by default all existing ones. Set `gather` to repartition
        input that is not already clustered by `part`; otherwise every task writes a file per partition.
        """
        columns = dict.fromkeys(
            name for table_columns in tables.values() for name in table_columns
        )
        routed_df = df.select(
            *columns, target_table.alias("table"), F.lit(part).alias("part")
        )
        if gather:
            routed_df = repartition_by_group_size(routed_df, ["table", "part"])
        output_dir = self.write(next(iter(tables)), routed_df, "table", "part")
        for table, table_columns in tables.items():
            existing_partitions = {} if replacing is None else self.parts(table)
            retained_partitions = {
                label: path
                for label, path in existing_partitions.items()
                if label not in replacing
            }
            schema = StructType([routed_df.schema[name] for name in table_columns])
            self.set_parts(
                table,
                schema,
                retained_partitions | self.parts_in(f"{output_dir}/table={table}"),
            )

    def append(self, table: str, df: DataFrame) -> None:
        """Append `df` to the table as a new partition."""
        self.set_parts(
            table,
            df.schema,
            self.parts(table) | {uuid.uuid4().hex: self.write(table, df)},
        )

    def write(self, name: str, df: DataFrame, *partition_by: str) -> str:
        """Write `df` to a new directory, not yet registered with any table, and record the write duration."""
        output_dir = f"data/{name}-{uuid.uuid4().hex}"
        start_time = time.monotonic()
        df.write.partitionBy(*partition_by).parquet(f"{self.store.root}/{output_dir}")
        elapsed_seconds = round(time.monotonic() - start_time, 3)
        self.notes.setdefault("seconds", {})[name] = elapsed_seconds
        logger.info("wrote %s/%s in %.1f s", self.store.root, name, elapsed_seconds)
        return output_dir

    def parts_in(self, directory: str) -> dict[str, str]:
        """Map partition labels to paths for a directory partitioned by the `part` column."""
        dir_names = [
            entry.name
            for entry in self.store.files.matching(
                f"{self.store.root}/{directory}", "part=*"
            )
        ]
        return {name.removeprefix("part="): f"{directory}/{name}" for name in dir_names}

    def set_parts(
        self, table: str, schema: StructType, partitions: Mapping[str, str]
    ) -> None:
        self.tables[table] = {"schema": schema.jsonValue(), "parts": dict(partitions)}

    def log_entry(self) -> str:
        return json.dumps({"tables": self.tables, "notes": self.notes})

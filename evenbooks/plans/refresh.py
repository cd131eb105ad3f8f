"""Daily job that loads the ledger and subledger exports and publishes the deposits reconciliation."""

import hashlib
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from evenbooks.concurrency import run_in_parallel
from evenbooks.operators import controls, suites
from evenbooks.plans.layers import (
    CONTROL_TOTALS,
    Warehouse,
    read_ledgers,
    write_bronze,
    write_gold,
    write_recon,
    write_silver,
)
from evenbooks.settings import Settings
from evenbooks.sources.files import HadoopFileSystem
from evenbooks.sources.store import Draft, Snapshot

logger = logging.getLogger(__name__)

JOURNAL_CHECKS = "gl_checks"
SUBLEDGER_CHECKS = "sl_checks"


def warehouse_refresh(
    warehouse: Warehouse,
    gl_folders: Sequence[str],
    sl_folders: Sequence[str],
    settings: Settings,
    run_id: str | None = None,
    allow_empty: bool = False,
) -> Snapshot:
    """Load and validate bronze, silver and gold in order, and return the published gold snapshot.

    A layer is published only if its control totals match the upstream layer. A failure raises
    `LayerError`. A rerun with the same `run_id` and unchanged files resumes at the first incomplete
    layer. A source with no files overwrites existing rows only if `allow_empty` is set.
    """
    run_id = run_id or uuid.uuid4().hex

    def load_layer(
        layer: str, source_version: int | str, write_tables: Callable[[Draft], None]
    ) -> Snapshot:
        completion_marker = {"run_id": run_id, "source_version": source_version}
        snapshot = getattr(warehouse, layer).snapshot()
        if snapshot.notes.get("completion") == completion_marker:
            logger.info("run %s has already loaded the %s layer", run_id, layer)
            return snapshot
        with warehouse.loading(layer) as draft:
            write_tables(draft)
            draft.notes["completion"] = completion_marker
        return draft

    fingerprint = _fingerprint_sources(warehouse.spark, gl_folders, sl_folders)
    bronze = load_layer(
        "bronze",
        fingerprint,
        lambda draft: _refresh_bronze(
            draft, gl_folders, sl_folders, settings, allow_empty
        ),
    )
    silver = load_layer(
        "silver", bronze.version, lambda draft: _refresh_silver(draft, bronze, settings)
    )
    return load_layer(
        "gold", silver.version, lambda draft: _refresh_gold(draft, silver, settings)
    )


def _refresh_bronze(
    draft: Draft,
    gl_folders: Sequence[str],
    sl_folders: Sequence[str],
    settings: Settings,
    allow_empty: bool,
) -> None:
    write_bronze(draft, gl_folders, sl_folders, allow_empty)
    journal, subledger = read_ledgers(draft)
    run_in_parallel(
        draft.store.spark,
        lambda: draft.replace(
            JOURNAL_CHECKS, suites.profile_bronze_gl(journal, settings)
        ),
        lambda: draft.replace(
            SUBLEDGER_CHECKS, suites.profile_bronze_sl(subledger, settings)
        ),
    )


def _refresh_silver(draft: Draft, bronze: Snapshot, settings: Settings) -> None:
    raw_tables = read_ledgers(bronze)
    write_silver(draft, *raw_tables, settings)
    journal, subledger = read_ledgers(draft)

    def validate_control_totals() -> None:
        totals = controls.bronze_totals(*raw_tables, settings).union(
            controls.silver_totals(journal, subledger, settings)
        )
        draft.replace(CONTROL_TOTALS, totals)
        controls.check_control_totals(
            draft.read(CONTROL_TOTALS), controls.SILVER_CONTROL_RULES
        )

    run_in_parallel(
        draft.store.spark,
        validate_control_totals,
        lambda: draft.replace(
            JOURNAL_CHECKS, suites.validate_silver_gl(journal, settings)
        ),
    )


def _refresh_gold(draft: Draft, silver: Snapshot, settings: Settings) -> None:
    write_gold(draft, *read_ledgers(silver), settings)
    write_recon(draft, silver.read(CONTROL_TOTALS))


def _fingerprint_sources(spark: SparkSession, *sources: Sequence[str]) -> str:
    """Hash the source file listings. The hash changes when a file is added, removed or rewritten."""
    files = [
        [
            HadoopFileSystem(spark, folder).files_below(folder) or folder
            for folder in folders
        ]
        for folders in sources
    ]
    return hashlib.sha256(repr(files).encode()).hexdigest()

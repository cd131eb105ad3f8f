"""Control totals that verify no rows or amounts are lost between the raw tables and the reconciliation.

Each stage's totals are aggregated from its own rows, never derived from another stage's totals.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbooks.errors import ControlError
from evenbooks.functions.hashing import multiset_hash
from evenbooks.functions.money import total, sum_if
from evenbooks.operators import cleansing
from evenbooks.operators.deposits import recon_deposits
from evenbooks.operators.movements import GL, SL, fact_deposits_movement, coalesce_sides
from evenbooks.scratch import materialize
from evenbooks.settings import Settings

# Maps each stage to the downstream stages whose totals must sum to its own.
SILVER_CONTROL_RULES = {"bronze": ("rejected", "silver")}
GOLD_CONTROL_RULES = {"silver": ("out_of_scope", "fact"), "fact": ("recon",)}

_CONTROL_COLUMNS = ("row_count", "total_dr", "total_cr")


def control_totals(
    raw_journal: DataFrame, raw_subledger: DataFrame, settings: Settings
) -> DataFrame:
    """Compute totals for all six stages of both sources from the raw tables. Raise if a control rule fails."""
    journal = cleansing.silver_gl(raw_journal, settings)
    subledger = cleansing.silver_sl(raw_subledger, settings)
    fact = fact_deposits_movement(journal, subledger, settings)
    totals = materialize(
        bronze_totals(raw_journal, raw_subledger, settings)
        .union(silver_totals(journal, subledger, settings))
        .union(gold_totals(fact, recon_deposits(fact)))
    )
    check_control_totals(totals, SILVER_CONTROL_RULES | GOLD_CONTROL_RULES)
    return totals


def bronze_totals(
    journal: DataFrame, subledger: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the 'bronze' and 'rejected' stage totals from the raw tables."""
    gl_df = cleansing.validate_journal(journal)
    sl_df = _rename_amount_columns(cleansing.sl_split_dr_cr(subledger))
    return _aggregate_stage_totals(
        gl_df, GL, bronze=F.lit(True), rejected=F.isnotnull("reason")
    ).union(
        _aggregate_stage_totals(
            sl_df,
            SL,
            bronze=F.lit(True),
            rejected=~cleansing.is_valid_subledger_row(settings),
        )
    )


def silver_totals(
    journal: DataFrame, subledger: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the 'silver' and 'out_of_scope' stage totals from the silver tables."""
    is_out_of_scope = ~cleansing.is_deposit_line(settings).eqNullSafe(True)
    return _aggregate_stage_totals(
        journal, GL, silver=F.lit(True), out_of_scope=is_out_of_scope
    ).union(
        _aggregate_stage_totals(
            _rename_amount_columns(subledger),
            SL,
            silver=F.lit(True),
            out_of_scope=F.lit(False),
        )
    )


def gold_totals(fact: DataFrame, recon: DataFrame) -> DataFrame:
    """Compute the 'fact' and 'recon' stage totals from the movement fact table and its reconciliation."""
    recon_structs = [
        F.struct(
            F.lit(source).alias("source_system"),
            F.lit("recon").alias("stage"),
            F.coalesce(F.sum(f"{source.lower()}_rows"), F.lit(0)).alias("row_count"),
            F.lit(None).cast("long").alias("no_amount_rows"),
            total(f"{source.lower()}_dr").alias("total_dr"),
            total(f"{source.lower()}_cr").alias("total_cr"),
        )
        for source in (GL, SL)
    ]
    gl_totals, sl_totals = (
        _aggregate_stage_totals(
            coalesce_sides(fact).filter(F.col("source_system") == source),
            source,
            fact=F.lit(True),
        )
        for source in (GL, SL)
    )
    return gl_totals.union(sl_totals).union(
        recon.agg(F.array(*recon_structs).alias("stages")).select(F.inline("stages"))
    )


def check_control_totals(totals: DataFrame, rules: Mapping[str, Sequence[str]]) -> None:
    """Raise unless each stage's row count, debits and credits equal the sums over its downstream stages."""
    totals_by_stage = {(row.source_system, row.stage): row for row in totals.collect()}
    violations = []
    for source in (GL, SL):
        for upstream, downstream_stages in rules.items():
            for metric in _CONTROL_COLUMNS:
                expected = totals_by_stage[source, upstream][metric]
                actual = sum(
                    totals_by_stage[source, stage][metric]
                    for stage in downstream_stages
                )
                if expected != actual:
                    violations.append(
                        f"{source} {metric}: {upstream} has {expected}, {' + '.join(downstream_stages)} {actual}"
                    )
    if violations:
        raise ControlError("; ".join(violations))


def require_same_rows(description: str, expected: DataFrame, actual: DataFrame) -> None:
    """Raise unless both DataFrames hold the same multiset of rows. Compares checksums to avoid shuffling rows."""
    checksums = [
        df.agg(F.count("*"), multiset_hash(*df.columns)) for df in (expected, actual)
    ]
    expected_stats, actual_stats = DataFrame.union(*checksums).collect()
    if expected_stats != actual_stats:
        raise ControlError(
            f"{description} differ: expected {expected_stats[0]} rows and found {actual_stats[0]}, or other values"
        )


def _rename_amount_columns(subledger: DataFrame) -> DataFrame:
    return subledger.withColumnsRenamed(
        {"sl_amount_dr": "amount_dr", "sl_amount_cr": "amount_cr"}
    )


def _aggregate_stage_totals(
    df: DataFrame, source: str, **stage_conditions: Column
) -> DataFrame:
    """Aggregate the rows matching each stage's condition in a single pass, returning one row per stage."""
    is_missing_amount = F.isnull("amount_dr") & F.isnull("amount_cr")
    stage_structs = [
        F.struct(
            F.lit(source).alias("source_system"),
            F.lit(stage).alias("stage"),
            F.count_if(condition).alias("row_count"),
            F.count_if(condition & is_missing_amount).alias("no_amount_rows"),
            sum_if(condition, "amount_dr").alias("total_dr"),
            sum_if(condition, "amount_cr").alias("total_cr"),
        )
        for stage, condition in stage_conditions.items()
    ]
    return df.agg(F.array(*stage_structs).alias("stages")).select(F.inline("stages"))

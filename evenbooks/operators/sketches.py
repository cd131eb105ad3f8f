"""Approximate profiling with mergeable sketches. The input is scanned once and only sketches are shuffled.

Each scan task emits one sketch per group. Sketches are merged in two stages, first by the salt column
`_lane`, so that no single task has to read the sketches from every other task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbooks.functions.dates import month_start
from evenbooks.functions.text import fold
from evenbooks.schemas import MONEY

_SALT_BUCKETS = 64

# 2**15 HyperLogLog registers have a standard error of 0.6 percent.
_HLL_BITS = 15
# A KLL sketch of this size has a rank error of up to about 0.1 percent of the row count.
_KLL_SIZE = 2_500
# With this many counters, the count error for a frequent value is at most 0.04 percent of the row count.
_MAX_TRACKED_VALUES = 10_000

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct_profile(
    df: DataFrame, date_column: str, columns: Sequence[str]
) -> DataFrame:
    """Estimate distinct counts of normalized values per column for each month, 'NONE' (null date) and 'ALL'."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("non_null_rows"),
            # Hash values first because the sketch ignores empty strings.
            F.hll_sketch_agg(
                F.when(F.isnotnull(name), F.xxhash64(fold(name))), _HLL_BITS
            ).alias("sketch"),
        )
        for name in columns
    ]
    scopes = F.array(
        F.coalesce(F.date_format("month", "yyyy-MM"), F.lit("NONE")), F.lit("ALL")
    )
    # Placeholder rows ensure the 'ALL' scope is present even when the input is empty.
    placeholder_df = df.sparkSession.range(0, 1, numPartitions=1).select(
        F.lit("ALL").alias("scope"),
        F.explode(F.lit(list(columns))).alias("column_name"),
    )
    return (
        _with_salt(df)
        .groupBy("_lane", month_start(date_column).alias("month"))
        .agg(F.array(*profiles).alias("profiles"))
        .withColumn("scope", F.explode(scopes))
        .select("scope", F.inline("profiles"))
        .unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("scope", "column_name")
        .agg(
            F.nvl(F.sum("non_null_rows"), F.lit(0)).alias("non_null_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def approx_amount_quantiles(
    journal: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Estimate quantiles of silver journal line amounts per account.

    Amounts are sketched as integer cents, so every estimate exactly matches a posted amount.
    """
    amounts_df = journal.select(
        fold("account").alias("account"),
        F.coalesce("amount_dr", "amount_cr").alias("size"),
    )
    account_sketches = (
        _with_salt(amounts_df.dropna(subset="size"))
        .groupBy("_lane", "account")
        .agg(
            F.count("*").alias("line_count"),
            F.max("size").alias("max_amount"),
            F.kll_sketch_agg_bigint(
                (F.col("size") * 100).cast("long"), _KLL_SIZE
            ).alias("sketch"),
        )
        .groupBy("account")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.max("max_amount").alias("max_amount"),
            F.kll_merge_agg_bigint("sketch", _KLL_SIZE).alias("sketch"),
        )
    )

    def estimate_quantile(quantile: float) -> Column:
        cents = F.kll_sketch_get_quantile_bigint("sketch", F.lit(quantile))
        return (cents.cast("decimal(20,0)") / 100).cast(MONEY)

    estimates = [
        estimate_quantile(quantile).alias(name) for name, quantile in quantiles.items()
    ]
    return account_sketches.select("account", "line_count", *estimates, "max_amount")


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.005
) -> DataFrame:
    """Find the frequent normalized values in each column.

    Includes every value with a frequency of at least `min_support`, and none below half that threshold.
    """
    max_tracked = max(_MAX_TRACKED_VALUES, int(50 / min_support))
    # At most 2 / min_support values can reach half the threshold. Add one because nulls are tracked too.
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(int(2 / min_support) + 1)
    )
    partial_sketches = (
        _with_salt(df)
        .groupBy("_lane")
        .agg(
            F.count("*").alias("all_rows"),
            *[
                F.call_function(
                    "approx_top_k_accumulate", fold(name), F.lit(max_tracked)
                ).alias(name)
                for name in columns
            ],
        )
    )
    return (
        partial_sketches.unpivot("all_rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            F.sum("all_rows").alias("all_rows"),
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), F.lit(max_tracked)
            ).alias("sketch"),
        )
        .select("column_name", "all_rows", F.inline(top_k))
        .filter(
            F.isnotnull("item")
            & (F.col("count") >= F.col("all_rows") * min_support * 0.75)
        )
        .select(
            "column_name",
            F.col("item").alias("column_value"),
            F.col("count").alias("approx_count"),
        )
    )


def _with_salt(df: DataFrame) -> DataFrame:
    return df.withColumn("_lane", F.spark_partition_id() % _SALT_BUCKETS)

"""Exact value profiling for string columns. Values are normalized with `fold`, and null counts as a value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenbooks.functions.text import fold


def distinct_values(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct values of one column, or the distinct combinations of several."""
    return df.select(*[fold(name).alias(name) for name in columns]).distinct()


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each value in each column, using one scan and one shuffle."""
    values = df.select(
        F.posexplode(F.array(*map(fold, columns))).alias("index", "column_value")
    )
    counts = values.groupBy("index", "column_value").agg(
        F.count("*").alias("row_count")
    )
    return counts.select(
        F.lit(list(columns))[F.col("index")].alias("column_name"),
        "column_value",
        "row_count",
    )


def repeated_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the duplicate values in each column, with their counts."""
    return value_counts(df, columns).filter(F.col("row_count") > 1)


def frequency_ranking(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rank each column's duplicate values by descending row count. Ties share a rank and leave a gap.

    Ranks are computed over the distinct counts. These sum to at most the table's row count n, so a
    column has fewer than sqrt(2n) of them: few enough for one window partition and a broadcast join.
    """
    counts = repeated_values(df, columns)
    higher_counts_window = (
        Window.partitionBy("column_name")
        .orderBy(F.desc("row_count"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = F.coalesce(F.sum("count").over(higher_counts_window), F.lit(0)) + 1
    ranks = (
        counts.groupBy("column_name", "row_count")
        .count()
        .withColumn("frequency_rank", rank)
    )
    return counts.join(F.broadcast(ranks), ["column_name", "row_count"]).select(
        *counts.columns, "frequency_rank"
    )

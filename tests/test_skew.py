"""Hot groups give the same answers as ordinary ones, from many tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from evenbooks.operators.skew import (
    Running,
    broadcast_if_small,
    with_row_number,
    apply_per_group,
    rank_descending,
    scan_in_window,
)
from tests.helpers import collect_row_counts, make_df, get_query_plan, session_settings

pytestmark = pytest.mark.usefixtures("small_tasks")


def test_running_values_of_hot_groups_equal_those_of_a_window(spark):
    draw = random.Random(1)
    values = [
        (
            draw.choice(["hot", None, str(draw.randrange(30))]),
            n,
            draw.choice([None, n % 17]),
        )
        for n in range(400)
    ]
    rows = make_df(spark, "key string, n int, value int", values)
    running = {
        combine.__name__: Running(combine, F.col("value"))
        for combine in (F.sum, F.min, F.max)
    }

    def job(rows, scan):
        return scan(rows, ["key"], [F.desc("n")], running)

    assert collect_row_counts(
        apply_per_group(rows, ["key"], job)
    ) == collect_row_counts(job(rows, scan_in_window))


def test_a_hot_group_of_identical_rows_is_spread_over_tasks(spark):
    copies = spark.range(2000).select(
        F.lit("same").alias("key"), F.lit(1).alias("value")
    )

    def job(rows, scan):
        return with_row_number(rows, ["key"], ["value"], "position", scan).withColumn(
            "task", F.spark_partition_id()
        )

    tasks = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, tasks):
        result = apply_per_group(copies, ["key"], job)
        assert sorted(collect_row_counts(result, "position").elements()) == [
            (position,) for position in range(2000)
        ]
        assert max(collect_row_counts(result, "task").values()) < 2000 / 3


def test_ranks_equal_those_of_a_single_window(spark):
    rows = spark.range(300).withColumn(
        "size", F.greatest(F.col("id") * 7 % 90, F.lit(30))
    )
    expected = rows.select(F.rank().over(Window.orderBy(F.desc("size"))), "*")
    assert collect_row_counts(
        rank_descending(rows, "size", "rank")
    ) == collect_row_counts(expected)


def test_a_hot_key_is_split_when_joined_to_a_large_aggregate(spark):
    rows = spark.range(0, 60_000, numPartitions=8).withColumn(
        "key", F.greatest(F.col("id") % 6000, F.lit(5000))
    )
    thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, thresholds):
        joined = rows.join(broadcast_if_small(rows.groupBy("key").count()), "key")
        assert len(joined.collect()) == 60_000
        assert "skew=true" in get_query_plan(joined)

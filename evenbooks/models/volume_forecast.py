"""Forecast deposit line counts per day and prefix to help detect bad exports.

Volumes are modelled as Poisson counts whose mean is a prefix's level times a weekday factor. Both
have closed-form estimates. The journal is aggregated once; later steps use one row per prefix and
day, so their input size depends on the settings rather than on journal volume.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenbooks.models.training import PREDICTIONS, report_quality
from evenbooks.scratch import materialize
from evenbooks.settings import Settings
from evenbooks.sources.store import TableStore

BASELINE_WEEKS = 8

# Weight recent weeks most heavily, but shrink towards the long-term level because spikes are temporary.
_LEVEL_WEIGHT_BY_HALF_LIFE_DAYS = {7: 0.75, 180: 0.25}
# Prior strength: a prefix needs about this many lines on a weekday for its own seasonality to get 50% weight.
_PATTERN_PRIOR_LINES = 500


def deposit_volume_forecast(
    store: TableStore,
    journal: DataFrame,
    settings: Settings,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Forecast each prefix from `start_date` to `end_date`, fitting only on the full history before `start_date`.

    Publishes the forecast to `store`, along with its absolute error and that of a naive baseline:
    the mean of the same weekday over the last eight weeks.
    """
    volumes = daily_volumes(
        journal, settings, start_date - timedelta(weeks=BASELINE_WEEKS), end_date
    )
    with store.transaction() as txn:
        txn.replace(PREDICTIONS, _forecast(volumes, start_date))
        errors = [
            F.sum(F.abs(F.col(f"{method}_lines") - F.col("actual_lines"))).alias(
                f"{method}_error"
            )
            for method in ("forecast", "yardstick")
        ]
        report_quality(txn, txn.read(PREDICTIONS).agg(*errors))
    return txn.read(PREDICTIONS).drop("yardstick_lines")


def daily_volumes(
    journal: DataFrame, settings: Settings, start_date: date, end_date: date
) -> DataFrame:
    """Count lines per prefix and day, filling gaps with zero. A code counts towards every prefix it matches.

    The date range begins at the first deposit line or at `start_date`, whichever is earlier.
    """
    prefixes = sorted(settings.deposit_prefixes)
    code_prefixes = [
        F.substring(F.upper("transaction_code"), 1, length)
        for length in set(map(len, prefixes))
    ]
    counts = materialize(
        journal.filter(F.col("posting_date") <= end_date)
        .select(
            F.explode(F.array_distinct(F.array(*code_prefixes))).alias("prefix"),
            "posting_date",
        )
        .filter(F.col("prefix").isin(prefixes))
        .groupBy("prefix", "posting_date")
        .count()
    )
    date_spine = (
        counts.agg(F.least(F.min("posting_date"), F.lit(start_date)).alias("first_day"))
        .select(
            "first_day",
            F.explode(F.lit(prefixes).cast("array<string>")).alias("prefix"),
        )
        .select("prefix", F.explode(F.sequence("first_day", F.lit(end_date))), F.lit(0))
    )
    return (
        counts.union(date_spine)
        .groupBy("prefix", "posting_date")
        .agg(F.sum("count").alias("actual_lines"))
    )


def _forecast(volumes: DataFrame, start_date: date) -> DataFrame:
    age = F.datediff(F.lit(start_date), "posting_date")
    actual = F.col("actual_lines")
    by_prefix = Window.partitionBy("prefix")
    by_weekday = Window.partitionBy("weekday")
    by_prefix_weekday = Window.partitionBy("prefix", "weekday")

    def sum_history(value: Column, window: Window) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("is_history"), value)).over(window), F.lit(0.0)
        )

    def estimate_rate(exposure: str, weight: Column | float = 1.0) -> Column:
        rate = F.try_divide(
            sum_history(actual * weight, by_prefix),
            sum_history(F.col(exposure) * weight, by_prefix),
        )
        return F.coalesce(rate, F.lit(0.0))

    # Exclude the days before a prefix was first used, since they would bias its level.
    first_use_age = F.max(F.when(actual > 0, age)).over(by_prefix)
    expected = estimate_rate("common_factor") * sum_history(
        F.col("common_factor"), by_prefix_weekday
    )
    prefix_factor = (sum_history(actual, by_prefix_weekday) + _PATTERN_PRIOR_LINES) / (
        expected + _PATTERN_PRIOR_LINES
    )
    level = sum(
        weight * estimate_rate("factor", F.pow(0.5, age / half_life))
        for half_life, weight in _LEVEL_WEIGHT_BY_HALF_LIFE_DAYS.items()
    )
    # The median minimizes absolute error, and for count data it is slightly below the mean.
    median = F.when(F.col("mean") >= 1, F.col("mean") - 0.3).otherwise(0.0)
    baseline = F.avg(F.when(age.between(1, 7 * BASELINE_WEEKS), actual)).over(
        by_prefix_weekday
    )
    return (
        volumes.withColumn("weekday", F.weekday("posting_date"))
        .withColumn("common_factor", F.avg(F.when(age > 0, actual)).over(by_weekday))
        .withColumn("is_history", age.between(1, first_use_age))
        .withColumn("factor", F.col("common_factor") * prefix_factor)
        .withColumns({"mean": level * F.col("factor"), "yardstick_lines": baseline})
        .filter(age <= 0)
        .select(
            "prefix",
            "posting_date",
            "actual_lines",
            F.round(median, 4).alias("forecast_lines"),
            "yardstick_lines",
        )
    )

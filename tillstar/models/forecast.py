"""Weekly unit demand forecast by store and category."""

from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import truncate_to_day, start_of_day
from tillstar.functions.money import (
    from_hundredths,
    to_hundredths,
    safe_divide,
    sum_or_zero,
)
from tillstar.functions.nulls import is_positive
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import read_star

WEEKS_PER_YEAR = 52
# Lookback windows for the current level and the flat baseline. Week 0 is the first forecast week.
LEVEL_WEEKS = range(-26, 0)
BASELINE_WEEKS = range(-8, 0)
# Number of sales lines at which a category's seasonal lift and the chain-wide lift get equal weight.
SEASON_PRIOR_LINES = 1000


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_week: date = date(2023, 11, 6),
    weeks: int = 8,
) -> DataFrame:
    """Return actual, baseline and forecast weekly units per store and category, starting at ``first_week``.

    The forecast is the recent level times the seasonal lift of the same weeks a year earlier,
    relative to the level that preceded them. Store-level data is too noisy to estimate the lift,
    so it is computed per category and chain-wide. The forecast only uses data before ``first_week``.
    """
    if not 0 < weeks <= WEEKS_PER_YEAR:
        raise ValueError(f"weeks must be from 1 to {WEEKS_PER_YEAR}")
    week_offset = F.floor(
        F.datediff(truncate_to_day("transaction_date"), F.lit(first_week)) / 7
    )
    weekly_sales = materialize(
        read_star(spark, data_dir)
        .sales_having("store_name", "category", "transaction_date")
        .where(
            is_positive("qty")
            & (
                F.col("transaction_date")
                < start_of_day(first_week + timedelta(weeks=weeks))
            )
        )
        .groupBy("store_name", "category", week_offset.alias("week"))
        .agg(
            sum_or_zero(to_hundredths("qty")).alias("units"),
            F.count("*").alias("lines"),
        )
    )
    return (
        weekly_sales.groupBy("store_name", "category")
        .agg(
            F.min("week").alias("first_sold"),
            (_sum_over_weeks("units", LEVEL_WEEKS) / 100).alias("recent_units"),
            (
                _sum_over_weeks("units", BASELINE_WEEKS) / (100 * len(BASELINE_WEEKS))
            ).alias("baseline_units"),
            F.array(
                *(
                    _sum_over_weeks("units", range(week, week + 1))
                    for week in range(weeks)
                )
            ).alias("actuals"),
        )
        .where(F.col("first_sold") < 0)
        .join(_weekly_factors(weekly_sales.where(F.col("week") < 0), weeks), "category")
        .select("*", F.posexplode("actuals").alias("ahead", "actual"))
        .select(
            "store_name",
            "category",
            F.date_add(F.lit(first_week), F.col("ahead") * 7).alias("week_start"),
            from_hundredths("actual").alias("actual_units"),
            "baseline_units",
            (F.col("recent_units") * F.get("factors", "ahead")).alias("forecast_units"),
        )
    )


def _weekly_factors(history: DataFrame, weeks: int) -> DataFrame:
    """Return ``factors`` per category: one multiplier of the total ``LEVEL_WEEKS`` units per forecast week."""
    season = range(-WEEKS_PER_YEAR, weeks - WEEKS_PER_YEAR)
    preseason = range(season.start - len(LEVEL_WEEKS), season.start)
    # Chain-wide weekly totals. This collects at most 78 rows.
    chain_totals = dict(
        history.where(F.col("week") >= preseason.start)
        .groupBy("week")
        .sum("units")
        .collect()
    )

    def get_nonzero_totals(week_range: range) -> list[int]:
        """Return chain-wide weekly totals, treating weeks without sales as missing data rather than low demand."""
        return [chain_totals[week] for week in week_range if chain_totals.get(week)]

    lift, seasonal_indices = F.lit(1.0), [1.0] * weeks
    if get_nonzero_totals(season) and get_nonzero_totals(preseason):
        season_mean = fmean(get_nonzero_totals(season))
        chain_lift = season_mean / fmean(get_nonzero_totals(preseason))
        category_lift = safe_divide(
            _sum_over_weeks("units", season) / len(get_nonzero_totals(season)),
            _sum_over_weeks("units", preseason) / len(get_nonzero_totals(preseason)),
        )
        sample_size = F.least(
            _sum_over_weeks("lines", season), _sum_over_weeks("lines", preseason)
        )
        lift = chain_lift + F.coalesce(
            category_lift - chain_lift, F.lit(0.0)
        ) * sample_size / (sample_size + SEASON_PRIOR_LINES)
        # Shrink the indices halfway toward 1, since a single year's weekly variation is partly noise.
        seasonal_indices = [
            (1 + (chain_totals.get(week) or season_mean) / season_mean) / 2
            for week in season
        ]
    factors = F.transform(
        F.lit(seasonal_indices),
        lambda x: x * F.col("lift") / max(len(get_nonzero_totals(LEVEL_WEEKS)), 1),
    )
    return (
        history.groupBy("category")
        .agg(lift.alias("lift"))
        .select("category", factors.alias("factors"))
    )


def _sum_over_weeks(col_name: str, weeks: range) -> Column:
    return sum_or_zero(
        F.when(F.col("week").between(weeks[0], weeks[-1]), F.col(col_name))
    )

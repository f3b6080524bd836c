"""Churn prediction: which shoppers will make no purchase in the coming months."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.shoppers import purchase_days
from tillstar.sources.scratch import materialize, materialize_with_metrics
from tillstar.sources.tables import read_star

LOOKBACK_WINDOWS_DAYS = (90, 180, 365)


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2023, 10, 1),
    months: int = 3,
    training_periods: int = 4,
) -> DataFrame:
    """Return each shopper's probability of no purchase in the ``months`` from ``cutoff``, and the actual outcome.

    A logistic regression is trained on snapshots at earlier cutoffs, whose labels were all known by
    ``cutoff``. Later sales only determine ``churned``, so they cannot leak into the model. ``training_periods``
    is the number of those cutoffs, spaced ``months`` apart, and so bounds the labelled rows per shopper.
    """
    shoppers = materialize(purchase_days(read_star(spark, data_dir)))
    training_cutoffs = F.array(
        *(
            F.add_months(F.lit(cutoff), -months * (period + 1))
            for period in range(training_periods)
        )
    )
    examples, metrics = materialize_with_metrics(
        _build_examples_as_of(shoppers, F.explode(training_cutoffs), months).drop(
            "customer_email"
        ),
        total=F.count("*"),
        churned=F.count_if("churned"),
    )
    if 0 < metrics["churned"] < metrics["total"]:
        probability = _fit_probability_expr(examples)
    else:
        # A classifier needs both classes in the training data, so fall back to the Laplace-smoothed base rate.
        probability = F.lit((metrics["churned"] + 1) / (metrics["total"] + 2))
    scoring_examples = _build_examples_as_of(shoppers, F.lit(cutoff), months)
    return scoring_examples.select(
        "customer_email", "churned", probability.alias("churn_probability")
    )


def _fit_probability_expr(examples: DataFrame) -> Column:
    """Fit the model and return it as a column expression over ``features``, so executors need no model to score."""
    labelled = examples.select(
        array_to_vector("features"), F.col("churned").cast("double")
    ).toDF("features", "label")
    model = LogisticRegression(regParam=0.01, tol=1e-5).fit(labelled)
    terms = (
        F.col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients.toArray())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _build_examples_as_of(
    shoppers: DataFrame, cutoff: Column, months: int
) -> DataFrame:
    """Build point-in-time ``features`` and the ``churned`` label for each shopper with a purchase before the cutoff."""
    cutoff_col = F.col("cutoff")
    all_ages = F.transform("days", lambda day: F.datediff(cutoff_col, day))
    recency = F.array_min("ages")
    tenure = F.array_max("ages")
    visits = F.size("ages")
    # Expected number of visits since the last purchase, at the shopper's visit rate while active.
    missed_visits = recency * visits / (tenure - recency + 30)
    recent_visits = [
        _count_visits_within(window_days) for window_days in LOOKBACK_WINDOWS_DAYS
    ]
    features = F.array(
        *map(F.log1p, (recency, tenure, visits, missed_visits, *recent_visits)),
        recency / 365
    )
    return (
        shoppers.withColumn("cutoff", cutoff)
        .where(F.array_min("days") < cutoff_col)
        .withColumn("ages", F.filter(all_ages, lambda age: age > 0))
        .select(
            "customer_email",
            features.alias("features"),
            (
                ~F.exists(
                    "days",
                    lambda day: (day >= cutoff_col)
                    & (day < F.add_months(cutoff_col, months)),
                )
            ).alias("churned"),
        )
    )


def _count_visits_within(days: int) -> Column:
    return F.size(F.filter("ages", lambda age: age <= days))

"""Customer segmentation by k-means on recency, frequency and monetary (RFM) metrics."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.money import from_hundredths
from tillstar.operators.shoppers import compute_rfm_metrics
from tillstar.session import run_concurrently
from tillstar.sources.scratch import materialize_with_metrics
from tillstar.sources.tables import read_star

# k-means converges to a local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 3
# A smaller standard deviation is rounding error in a constant feature and must not be scaled to unit variance.
STDDEV_EPSILON = 1e-12


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2024, 1, 1),
    segments: int = 5,
) -> DataFrame:
    """Assign each shopper a k-means segment, numbered in ascending order of mean spend.

    The RFM metrics are heavy-tailed, so they are log-transformed and standardized before clustering.
    """
    rfm = compute_rfm_metrics(read_star(spark, data_dir), as_of)
    log_features = {
        name: F.log1p(F.greatest(name, F.lit(0)))
        for name in ("recency_days", "frequency", "monetary")
    }
    shoppers, feature_stats = materialize_with_metrics(
        rfm.withColumn("monetary", from_hundredths("cents")).drop("cents"),
        **{
            name: F.array(F.avg(value), F.stddev_pop(value))
            for name, value in log_features.items()
        },
    )
    if shoppers.isEmpty():
        return shoppers.withColumn("segment", F.lit(1))
    scaled_features = [
        (log_features[name] - mean) / stddev if stddev > STDDEV_EPSILON else F.lit(0.0)
        for name, (mean, stddev) in feature_stats.items()
    ]
    features_df = shoppers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    clustered = _fit_best_kmeans(features_df, segments).transform(features_df)
    mean_spend = dict(clustered.groupBy("prediction").avg("monetary").collect())
    segment = F.array_position(
        F.lit(sorted(mean_spend, key=mean_spend.get)), F.col("prediction")
    ).cast("int")
    return clustered.select(*shoppers.columns, segment.alias("segment"))


def _fit_best_kmeans(features_df: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit one model per seed and return the one with the fewest empty clusters, breaking ties by training cost."""

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, initSteps=num_clusters, maxIter=100, tol=0.01
        ).fit(features_df)

    def selection_key(model: KMeansModel) -> tuple[int, float]:
        return model.summary.clusterSizes.count(0), model.summary.trainingCost

    return min(
        run_concurrently(features_df.sparkSession, fit, range(NUM_INITIALIZATIONS)),
        key=selection_key,
    )

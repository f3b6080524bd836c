"""Category imputation for SKUs with a missing category."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.nulls import all_not_null
from tillstar.sources.scratch import materialize_with_metrics
from tillstar.sources.tables import read_star

# Terms are hashed into this many features, so the model size does not grow with the product catalog.
HASHED_FEATURES = 1 << 16
SMOOTHING = 0.1


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every SKU using naive Bayes on its latest product name and supplier.

    ``role`` is ``missing`` for SKUs that need imputation. Labelled SKUs ending in 0 are held out
    as ``test``, so prediction accuracy can be measured directly from the output.
    """
    latest_attributes = F.max_by(
        F.struct("product_name", "supplier", "category"), "product_id"
    ).alias("newest")
    is_holdout = F.col("sku").endswith("0")
    role = (
        F.when(F.col("known_category").isNull(), "missing")
        .when(is_holdout, "test")
        .otherwise("train")
    )
    is_train = F.col("role") == "train"
    skus, metrics = materialize_with_metrics(
        read_star(spark, data_dir)
        .products.where(all_not_null("sku"))
        .groupBy("sku")
        .agg(latest_attributes)
        .select("sku", "newest.*")
        .withColumn("known_category", F.nullif(F.lower("category"), F.lit("")))
        .select(
            "sku", role.alias("role"), "known_category", _feature_terms().alias("terms")
        ),
        train=F.count_if(is_train),
    )
    if metrics["train"]:
        predictions = _predict_categories(skus, examples=skus.where(is_train))
    else:
        predictions = skus.withColumn("predicted_category", F.lit(None).cast("string"))
    return predictions.select("sku", "role", "known_category", "predicted_category")


def _predict_categories(skus: DataFrame, examples: DataFrame) -> DataFrame:
    stages = [
        StringIndexer(
            inputCol="known_category", outputCol="label", handleInvalid="keep"
        ),
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=HASHED_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=SMOOTHING),
    ]
    model = Pipeline(stages=stages).fit(examples)
    categories = F.lit(model.stages[0].labels)
    return model.transform(skus).withColumn(
        "predicted_category", F.get(categories, F.col("prediction").cast("int"))
    )


def _feature_terms() -> Column:
    """Tokenize the product name and append the supplier as a single term, prefixed to avoid collisions with words."""
    name, supplier = (
        F.lower(F.coalesce(column, F.lit("")))
        for column in ("product_name", "supplier")
    )
    words = F.regexp_extract_all(name, F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.array_append(words, F.concat(F.lit("supplier:"), supplier))

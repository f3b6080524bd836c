"""Price elasticity of demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.money import is_plausible, safe_divide
from tillstar.operators.salting import with_group_totals
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import read_star


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per category, the percentage change in line item quantity for a 1% increase in the SKU's price.

    Fits a least squares regression of ln(quantity) on ln(price) with SKU fixed effects. The slope is the
    pooled within-SKU covariance divided by the pooled within-SKU variance. Each product has one price,
    so sales can be pre-aggregated to a line count and a sum of log quantities per product.
    """
    line_count = F.col("lines")
    log_price = F.log("unit_price")
    is_repriced = F.col("repriced")
    products = materialize(
        read_star(spark, data_dir)
        .where((F.col("qty") > 0) & is_plausible("qty"))
        .totals_having("category", "sku", "unit_price", log_units=F.sum(F.log("qty")))
        .where((F.col("unit_price") > 0) & is_plausible("unit_price"))
    )
    sku_means = {
        "price_level": F.sum(line_count * log_price) / F.sum(line_count),
        "units_level": F.sum("log_units") / F.sum(line_count),
    }
    centered_log_price = log_price - F.col("price_level")
    centered_log_units = F.col("log_units") - line_count * F.col("units_level")
    return (
        with_group_totals(products, ["category", "sku"], "product_id", **sku_means)
        .groupBy("category", "sku")
        .agg(
            F.sum(line_count).alias("lines"),
            (F.min("unit_price") < F.max("unit_price")).alias("repriced"),
            F.sum(centered_log_price * centered_log_units).alias("covariation"),
            F.sum(centered_log_price * centered_log_price * line_count).alias(
                "variation"
            ),
        )
        .groupBy("category")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("*").alias("sku_count"),
            F.count_if(is_repriced).alias("repriced_skus"),
            safe_divide(
                F.sum(F.when(is_repriced, F.col("covariation"))), F.sum("variation")
            ).alias("elasticity"),
        )
    )

"""Performance reports for categories, SKUs and suppliers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import truncate_to_day, within_years
from tillstar.functions.money import (
    exact_product,
    from_hundredths,
    from_ten_thousandths,
    to_hundredths,
    is_plausible,
    safe_divide,
    sum_or_zero,
)
from tillstar.functions.nulls import all_not_null, is_positive
from tillstar.operators.ordering import add_running_totals
from tillstar.sources.scratch import materialize, materialize_with_metrics
from tillstar.sources.tables import read_star


def category_margin_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, cost and gross margin per sub-category, per category and in total.

    Only sales with a valid quantity, amount and cost are included. ``level`` distinguishes subtotal
    rows from rows with a null category or sub-category.
    """
    level = F.when(F.grouping("category") == 1, "total").when(
        F.grouping("sub_category") == 1, "category"
    )
    return (
        read_star(spark, data_dir)
        .where(is_plausible("qty") & is_plausible("line_amount"))
        .totals_with(
            "category", "sub_category", "cost_price", units=F.sum(to_hundredths("qty"))
        )
        .where(is_plausible("cost_price"))
        .withColumn("cost", exact_product(F.col("units"), to_hundredths("cost_price")))
        .rollup("category", "sub_category")
        .agg(
            level.otherwise("sub_category").alias("level"),
            F.sum("lines").alias("line_count"),
            from_hundredths(F.sum("cents")).alias("revenue"),
            from_ten_thousandths(F.sum("cost")).alias("cost"),
        )
        .select("level", "category", "sub_category", "line_count", "revenue", "cost")
        .withColumn("margin", (F.col("revenue") - F.col("cost")).cast("decimal(24,4)"))
        .withColumn("margin_rate", safe_divide(F.col("margin"), F.col("revenue")))
    )


def year_over_year_by_sku(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """Compare each SKU's revenue in ``year`` with the prior year and label it new, dropped or continued."""
    prior, current = F.col("earlier"), F.col("later")
    is_current = F.year(truncate_to_day("transaction_date")) == year
    cents = F.coalesce(to_hundredths("line_amount"), F.lit(0))
    return (
        read_star(spark, data_dir)
        .sales_having("sku", "transaction_date")
        .where(within_years("transaction_date", year - 1, year))
        .groupBy("sku")
        .agg(
            F.sum(F.when(~is_current, cents)).alias("earlier"),
            F.sum(F.when(is_current, cents)).alias("later"),
        )
        .select(
            "sku",
            from_hundredths(prior).alias(f"revenue_{year - 1}"),
            from_hundredths(current).alias(f"revenue_{year}"),
            from_hundredths(F.zeroifnull(current) - F.zeroifnull(prior)).alias(
                "revenue_change"
            ),
            F.when(prior.isNull(), "new")
            .when(current.isNull(), "dropped")
            .otherwise("continued")
            .alias("status"),
        )
    )


def top_products_per_store(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Return each store's top SKUs by net revenue, including ties, with their share of store revenue.

    Spark applies the rank limit before the shuffle, so a large store does not send all its SKUs to one task.
    """
    per_sku = (
        read_star(spark, data_dir)
        .totals_having("store_name", "sku")
        .groupBy("store_name", "sku")
        .agg(F.sum("cents").alias("cents"))
    )
    store_totals = per_sku.groupBy("store_name").agg(
        F.sum("cents").alias("store_cents")
    )
    share = F.when(
        F.col("store_cents") > 0, safe_divide(F.col("cents"), F.col("store_cents"))
    )
    return (
        per_sku.withColumn(
            "revenue_rank",
            F.rank().over(Window.partitionBy("store_name").orderBy(F.desc("cents"))),
        )
        .where(F.col("revenue_rank") <= top_n)
        .join(store_totals, "store_name")
        .withColumns({"revenue": from_hundredths("cents"), "store_share": share})
        .select("store_name", "sku", "revenue", "revenue_rank", "store_share")
    )


def abc_classification(
    spark: SparkSession, data_dir: str, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank SKUs with positive net revenue and classify each by the cumulative share of higher-ranked SKUs."""
    revenues = (
        read_star(spark, data_dir)
        .totals_having("sku")
        .groupBy("sku")
        .agg(F.sum("cents").alias("cents"))
    )
    per_sku, metrics = materialize_with_metrics(
        revenues.where(F.col("cents") > 0), cents=sum_or_zero("cents")
    )
    total = F.lit(metrics["cents"])
    scaled_preceding_cents = exact_product(
        F.col("cents_so_far") - F.col("cents"), F.lit(100)
    )
    abc_class = F.when(
        scaled_preceding_cents < exact_product(total, F.lit(a_percent)), "A"
    ).when(scaled_preceding_cents < exact_product(total, F.lit(b_percent)), "B")
    return add_running_totals(
        per_sku,
        [F.desc("cents"), "sku"],
        position=F.lit(1),
        cents_so_far=F.col("cents"),
    ).select(
        "sku",
        from_hundredths("cents").alias("revenue"),
        "position",
        safe_divide(F.col("cents_so_far"), total).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def supplier_scorecard(
    spark: SparkSession, data_dir: str, min_sales: int = 10
) -> DataFrame:
    """Summarize the SKUs and categories sold, revenue and return rate for each supplier."""
    sold, returned = (
        F.sum(F.greatest(sign * to_hundredths("qty"), F.lit(0))) for sign in (1, -1)
    )
    categories = F.array_join(F.sort_array(F.collect_set("category")), "|")
    return (
        read_star(spark, data_dir)
        .totals_with("supplier", "sku", "category", sold=sold, returned=returned)
        .where(all_not_null("supplier"))
        .groupBy("supplier")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count_distinct("sku").alias("sku_count"),
            F.when(F.count("category") > 0, categories).alias("categories"),
            from_hundredths(F.sum("cents")).alias("revenue"),
            from_hundredths(F.sum("sold")).alias("units_sold"),
            from_hundredths(F.sum("returned")).alias("units_returned"),
            safe_divide(F.sum("returned"), F.sum("sold")).alias("return_rate"),
        )
        .where(F.col("line_count") >= min_sales)
    )


def assortment_gaps(
    spark: SparkSession, data_dir: str, year: int = 2023, top_n: int = 50
) -> DataFrame:
    """Find the regional best sellers, by number of sales in ``year``, that each store in the region did not sell."""
    store_sku_counts = materialize(
        read_star(spark, data_dir)
        .sales_having("store_region", "store_name", "sku", "transaction_date")
        .where(is_positive("qty") & within_years("transaction_date", year, year))
        .groupBy("store_region", "store_name", "sku")
        .count()
    )
    rank_window = Window.partitionBy("store_region").orderBy(
        F.desc("region_lines"), "sku"
    )
    top_skus = (
        store_sku_counts.groupBy("store_region", "sku")
        .agg(F.sum("count").alias("region_lines"))
        .withColumn("region_rank", F.row_number().over(rank_window))
        .where(F.col("region_rank") <= top_n)
    )
    return (
        store_sku_counts.select("store_region", "store_name")
        .distinct()
        .join(top_skus, "store_region")
        .join(store_sku_counts, ["store_region", "store_name", "sku"], "left_anti")
        .select("store_region", "store_name", "sku", "region_rank", "region_lines")
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 price history for each SKU, using the highest price charged on each day.

    The windows run over one row per SKU and day, so partition size is bounded by the number of days,
    regardless of sales volume.
    """
    sku_window = Window.partitionBy("sku").orderBy("valid_from")
    return (
        read_star(spark, data_dir)
        .sales_having("sku", "unit_price", "transaction_date")
        .where(is_positive("qty"))
        .groupBy("sku", truncate_to_day("transaction_date").alias("valid_from"))
        .agg(F.max(to_hundredths("unit_price")).alias("price"))
        .where(all_not_null("price"))
        .withColumn("previous", F.lag("price").over(sku_window))
        .where(~F.col("price").eqNullSafe(F.col("previous")))
        .select(
            "sku",
            "valid_from",
            F.date_sub(F.lead("valid_from").over(sku_window), 1).alias("valid_to"),
            from_hundredths("price").alias("unit_price"),
            from_hundredths("previous").alias("previous_price"),
        )
    )

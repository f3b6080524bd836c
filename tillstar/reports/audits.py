"""Data quality checks for the warehouse, which does not enforce constraints."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.money import (
    exact_product,
    from_hundredths,
    from_ten_thousandths,
    to_hundredths,
    is_plausible,
    safe_divide,
    revenue_cents,
    rounds_above_zero,
    sum_or_zero,
)
from tillstar.operators.modelling import normalize_stored_dimension
from tillstar.operators.salting import with_group_totals
from tillstar.schema import DIMENSIONS, STAR_KEYS, Dimension
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import read_star


def warehouse_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row count and maximum surrogate key. The two are equal after a full refresh."""
    return read_star(spark, data_dir).summarize(
        lambda name, table: table.agg(
            F.count("*").alias("row_count"), F.max(STAR_KEYS[name]).alias("max_id")
        )
    )


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unreferenced rows, orphaned sales and duplicate attribute tuples for each dimension."""
    star = read_star(spark, data_dir)

    def audit_dimension(dimension: Dimension) -> DataFrame:
        dimension_rows = normalize_stored_dimension(
            star.tables()[dimension.name], dimension
        )
        sales_per_key = star.sales.groupBy(dimension.key).agg(
            F.count("*").alias("sales")
        )
        key_usage = dimension_rows.select(
            dimension.key, F.lit(True).alias("is_member")
        ).join(sales_per_key, dimension.key, "full")
        duplicate_counts = (
            dimension_rows.groupBy(*dimension.attributes)
            .agg((F.count("*") - 1).alias("repeats"))
            .select("repeats")
        )
        orphan_sales = F.when(F.col("is_member").isNull(), F.col("sales"))
        return key_usage.unionByName(duplicate_counts, allowMissingColumns=True).agg(
            F.lit(dimension.name).alias("dimension"),
            F.count("is_member").alias("member_count"),
            F.count_if(F.col("is_member") & F.col("sales").isNull()).alias(
                "unused_members"
            ),
            sum_or_zero(orphan_sales).alias("orphan_sales"),
            F.count(orphan_sales).alias("orphan_keys"),
            sum_or_zero("repeats").alias("repeated_tuples"),
        )

    return reduce(DataFrame.union, map(audit_dimension, DIMENSIONS))


def transaction_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each transaction's amount equals the sum of its lines minus its discount."""
    star = read_star(spark, data_dir)
    line_totals = star.sales.groupBy("transaction_id").agg(
        F.count("*").alias("line_count"),
        F.count(to_hundredths("line_amount")).alias("priced_lines"),
        revenue_cents().alias("cents"),
    )
    line_count = F.col("line_count")
    difference = F.col("gap")
    all_priced = (line_count > 0) & (F.col("priced_lines") == line_count)
    gross_cents = to_hundredths("transaction_amount") + to_hundredths(
        "transaction_discount"
    )
    status = (
        F.when(line_count == 0, "no_lines")
        .when(difference.isNull(), "incomplete")
        .when(difference == 0, "balanced")
    )
    return (
        star.transactions.join(line_totals, "transaction_id", "left")
        .fillna({"line_count": 0, "cents": 0})
        .withColumn("gap", F.when(all_priced, gross_cents - F.col("cents")))
        .select(
            "transaction_id",
            "line_count",
            from_hundredths("cents").alias("lines_total"),
            from_hundredths(difference).alias("difference"),
            status.otherwise("mismatch").alias("status"),
        )
    )


def merged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction keys shared by multiple customers or stores because their transaction attributes match.

    A cheap min/max pass finds these few keys first, so the distinct counts run only on their sales.
    """
    sales = read_star(spark, data_dir).sales
    is_merged = (F.min("customer_id") < F.max("customer_id")) | (
        F.min("store_id") < F.max("store_id")
    )
    merged_keys = materialize(
        sales.groupBy("transaction_id")
        .agg(is_merged.alias("is_merged"))
        .where("is_merged")
    )
    return (
        sales.join(merged_keys, "transaction_id", "left_semi")
        .groupBy("transaction_id")
        .agg(
            F.count_distinct("customer_id", "store_id").alias("basket_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.count_distinct("store_id").alias("store_count"),
            F.count("*").alias("line_count"),
            from_hundredths(revenue_cents()).alias("revenue"),
        )
    )


def pricing_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose line amount differs from the list price total by more than a cent, or is below cost."""
    star = read_star(spark, data_dir)
    sales = star.sales.where(rounds_above_zero("qty") & is_plausible("line_amount"))
    prices = star.products.withColumns(
        {"price": to_hundredths("unit_price"), "cost": to_hundredths("cost_price")}
    )
    units = F.col("units")
    charged = F.col("cents") * 100
    price_gap = from_ten_thousandths(charged - exact_product(units, F.col("price")))
    loss = from_ten_thousandths(
        F.greatest(exact_product(units, F.col("cost")) - charged, F.lit(0))
    )
    return (
        sales.withColumns(
            {"units": to_hundredths("qty"), "cents": to_hundredths("line_amount")}
        )
        .join(prices, "product_id")
        .withColumns({"price_gap": price_gap, "loss": loss})
        .select(
            "sale_id",
            "sku",
            safe_divide(F.col("cents"), units).alias("charged_unit_price"),
            "price_gap",
            (F.abs("price_gap") * 100 > 1).eqNullSafe(True).alias("off_list"),
            "loss",
            (F.col("loss") > 0).alias("below_cost"),
        )
        .where("off_list OR below_cost")
    )


def unusually_large_sales(
    spark: SparkSession, data_dir: str, factor: int = 5, min_peers: int = 10
) -> DataFrame:
    """Find likely data entry errors: quantities over ``factor`` times the mean of the same SKU's other sales."""
    star = read_star(spark, data_dir).where(rounds_above_zero("qty"))
    product_totals = materialize(
        star.totals_having("sku", sold=F.sum(to_hundredths("qty")))
    )
    sku_totals = with_group_totals(
        product_totals,
        ["sku"],
        "product_id",
        sku_sales=F.sum("lines"),
        sku_units=F.sum("sold"),
    )
    units = F.col("units")
    peer_count = F.col("sku_sales") - 1
    peer_units = F.col("sku_units") - units
    return (
        star.sales.withColumn("units", to_hundredths("qty"))
        .join(
            materialize(
                sku_totals.select("product_id", "sku", "sku_sales", "sku_units")
            ),
            "product_id",
        )
        .where(peer_count >= min_peers)
        .where(
            exact_product(units, peer_count) > exact_product(peer_units, F.lit(factor))
        )
        .select(
            "sale_id",
            "sku",
            from_hundredths(units).alias("qty"),
            peer_count.alias("peer_count"),
            safe_divide(peer_units, peer_count * 100).alias("peer_mean_qty"),
        )
    )

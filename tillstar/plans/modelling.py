"""Build the dimension and fact tables from ``raw_sales`` without loading them into a warehouse."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.money import from_hundredths, revenue_cents
from tillstar.operators.cleaning import clean_prepared_lines, normalize_lines, is_refund
from tillstar.operators.modelling import (
    build_dimension,
    build_star,
    join_on_attributes,
    normalize_stored_dimension,
)
from tillstar.plans.cleaning import clean_sales_lines
from tillstar.schema import (
    CUSTOMERS,
    POSITION_COLUMN,
    PRODUCTS,
    STORES,
    TRANSACTIONS,
    Dimension,
)
from tillstar.session import run_concurrently
from tillstar.sources.scratch import materialize_compressed
from tillstar.sources.tables import read_raw_sales, read_star
from tillstar.star import Star


def build_star_from_raw_sales(spark: SparkSession, data_dir: str) -> Star:
    return build_star(materialize_compressed(clean_sales_lines(spark, data_dir)))


def build_customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension, keyed in order of first appearance.

    A change of tier or city creates a new row. Anonymous customers share one row.
    """
    return _build_dimension_from_raw_sales(spark, data_dir, CUSTOMERS)


def build_store_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store dimension, keyed in order of first appearance. A change of manager creates a new row."""
    return _build_dimension_from_raw_sales(spark, data_dir, STORES)


def build_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, keyed in order of first appearance. Each price of a SKU gets its own row."""
    return _build_dimension_from_raw_sales(spark, data_dir, PRODUCTS)


def build_transaction_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transaction dimension, keyed in order of first appearance.

    The source has no receipt number, so purchases with identical attributes share a row.
    """
    return _build_dimension_from_raw_sales(spark, data_dir, TRANSACTIONS)


def build_sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table: one row per cleaned line, with a surrogate key, four foreign keys and measures."""
    return build_star_from_raw_sales(spark, data_dir).sales


def raw_to_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net revenue by store region and product category directly from the raw export.

    Each cleaned line is one sale and each distinct attribute tuple is one customer, so this matches
    the report on the loaded star schema without assigning surrogate keys or joining.
    """
    per_customer = (
        clean_sales_lines(spark, data_dir)
        .groupBy("store_region", "category", *CUSTOMERS.attributes)
        .agg(
            F.count("*").alias("lines"),
            revenue_cents().alias("cents"),
            F.count_if(is_refund()).alias("refunds"),
        )
    )
    return per_customer.groupBy("store_region", "category").agg(
        F.sum("lines").alias("line_count"),
        from_hundredths(F.sum("cents")).alias("revenue"),
        F.sum("refunds").alias("refund_lines"),
        F.count("*").alias("customer_count"),
    )


def dimension_key_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the stored customer, store and product keys to the surrogate keys a full refresh would assign.

    The status is ``kept`` for rows with both keys, ``dropped`` with no new key and ``added`` with no old key.
    """
    stored_tables = read_star(spark, data_dir).tables()
    old_id, new_id = F.col("old_id"), F.col("new_id")
    status = (
        F.when(old_id.isNull(), "added")
        .when(new_id.isNull(), "dropped")
        .otherwise("kept")
    )

    def build_crosswalk(dimension: Dimension) -> DataFrame:
        old = normalize_stored_dimension(
            stored_tables[dimension.name], dimension
        ).withColumnRenamed(dimension.key, "old_id")
        new = _build_dimension_from_raw_sales(
            spark, data_dir, dimension
        ).withColumnRenamed(dimension.key, "new_id")
        joined = join_on_attributes(old, new, dimension, "full")
        return joined.select(
            F.lit(dimension.name).alias("dimension"),
            old_id,
            new_id,
            status.alias("status"),
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, build_crosswalk, (CUSTOMERS, STORES, PRODUCTS)),
    )


def _build_dimension_from_raw_sales(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    """Build one dimension without deduplicating the lines, so unused columns can be pruned.

    This is safe because a duplicate line is never the first occurrence of a dimension row.
    """
    lines = clean_prepared_lines(normalize_lines(read_raw_sales(spark, data_dir)))
    return build_dimension(
        lines.select(POSITION_COLUMN, *dimension.attributes), dimension
    )

"""Star schema exports for downstream tools, written to ``<location>/flat_sales`` and ``<location>/receipts``.

Each export is staged and replaces the previous one only once complete. ``location`` defaults to a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import truncate_to_day
from tillstar.functions.money import from_hundredths, to_hundredths, revenue_cents
from tillstar.schema import BASKET_KEYS
from tillstar.sources.folders import Folder, escape_glob
from tillstar.sources.scratch import new_scratch_path
from tillstar.sources.tables import read_star

FLAT_SALES, RECEIPTS = "flat_sales", "receipts"

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def denormalized_sales_export(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write one denormalized row per sale, partitioned by ``sale_month``, and read the export back."""
    month = F.coalesce(
        F.date_format(truncate_to_day("transaction_date"), "yyyy-MM"), F.lit("unknown")
    )
    # Rebalance to avoid small files while still splitting skewed months across tasks.
    flat_sales = (
        read_star(spark, data_dir)
        .flatten()
        .withColumn("sale_month", month)
        .hint("rebalance", "sale_month")
    )
    target = Folder(spark, location or new_scratch_path(spark, "export"))
    with target.replacing(FLAT_SALES) as staging_path:
        flat_sales.write.partitionBy("sale_month").parquet(staging_path)
    return spark.read.schema(flat_sales.schema).parquet(
        escape_glob(target.path(FLAT_SALES))
    )


def receipt_documents(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write one JSON Lines record per receipt, with nested line items, and read the export back."""
    star = read_star(spark, data_dir)
    amounts = [
        from_hundredths(to_hundredths(name)).alias(name)
        for name in ("qty", "line_amount")
    ]
    items = F.sort_array(
        F.collect_list(F.struct("sale_id", "sku", "product_name", *amounts))
    )
    receipts = (
        star.sales_with("sku", "product_name")
        .groupBy(*BASKET_KEYS)
        .agg(items.alias("items"), from_hundredths(revenue_cents()).alias("total"))
    )
    documents = star.describe(receipts, "transaction_date", "store_name").select(
        *BASKET_KEYS, "transaction_date", "store_name", "items", "total"
    )
    target = Folder(spark, location or new_scratch_path(spark, "export"))
    with target.replacing(RECEIPTS) as staging_path:
        documents.write.options(**_JSON_OPTIONS).json(staging_path)
    return (
        spark.read.schema(documents.schema)
        .options(**_JSON_OPTIONS)
        .json(escape_glob(target.path(RECEIPTS)))
    )

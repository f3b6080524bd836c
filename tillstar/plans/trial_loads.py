"""Dry-run loads of ``raw_sales`` against a scratch copy of the stored star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.money import sum_or_zero
from tillstar.plans import loads, withdrawal
from tillstar.plans.cleaning import clean_sales_lines
from tillstar.plans.modelling import build_star_from_raw_sales
from tillstar.schema import CUSTOMERS, STAR_KEYS
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import read_raw_sales, read_star
from tillstar.sources.warehouse import Warehouse


def warehouse_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the tables built from the export as is, and report row counts and duplicate keys per table."""
    warehouse = Warehouse.in_scratch(spark)
    rows_before = loads.load_tables(warehouse, read_star(spark, data_dir).tables())
    rows_appended = loads.load_tables(
        warehouse, build_star_from_raw_sales(spark, data_dir).tables(), mode="append"
    )

    def summarize_append(name: str, table: DataFrame) -> DataFrame:
        key_counts = table.groupBy(STAR_KEYS[name]).count()
        return key_counts.agg(
            F.lit(rows_before[name]).cast("bigint").alias("rows_before"),
            F.lit(rows_appended[name]).cast("bigint").alias("rows_appended"),
            sum_or_zero("count").alias("rows_after"),
            F.count_if(F.col("count") > 1).alias("repeated_ids"),
        )

    return warehouse.star().summarize(summarize_append)


def warehouse_load_if_absent(
    spark: SparkSession,
    data_dir: str,
    existing: tuple[str, ...] = ("stores", "products"),
) -> DataFrame:
    """Load the export into a warehouse that has only the ``existing`` tables, leaving those unchanged."""
    warehouse = Warehouse.in_scratch(spark)
    stored_tables = read_star(spark, data_dir).tables()
    loads.load_tables(warehouse, {name: stored_tables[name] for name in existing})
    outcomes = loads.load_missing_tables(
        warehouse, build_star_from_raw_sales(spark, data_dir)
    )
    return warehouse.star().summarize(
        lambda name, table: table.agg(
            F.lit(outcomes[name]).alias("outcome"), F.count("*").alias("row_count")
        )
    )


def incremental_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the export into the stored star schema and return the newly added sales."""
    warehouse = Warehouse.in_scratch(spark)
    loads.load_tables(warehouse, read_star(spark, data_dir).tables())
    base_version = warehouse.version()
    loads.merge_lines(warehouse, clean_sales_lines(spark, data_dir))
    return warehouse.appended_since(base_version, "sales")


def upsert_customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export and return the current record for each email, marked inserted, updated or unchanged."""
    warehouse = Warehouse.in_scratch(spark)
    loads.initialize_customer_master(warehouse, read_star(spark, data_dir).customers)
    changes = loads.update_customer_master(
        warehouse, clean_sales_lines(spark, data_dir)
    )
    return (
        warehouse.table(loads.CUSTOMER_MASTER)
        .join(changes.select("customer_email", "action"), "customer_email", "left")
        .select(
            *CUSTOMERS.attributes,
            F.coalesce("action", F.lit("unchanged")).alias("action")
        )
    )


def withdraw_export_file(
    spark: SparkSession, data_dir: str, file_no: int | None = None
) -> DataFrame:
    """Load the export, roll back one of its files (by default the first), and return the deleted rows' keys."""
    warehouse = Warehouse.in_scratch(spark)
    raw_sales = read_raw_sales(spark, data_dir)
    withdrawal.load_with_file_lineage(warehouse, raw_sales)
    keys_before = materialize(withdrawal.read_primary_keys(warehouse))
    withdrawal.withdraw_file(
        warehouse,
        raw_sales.agg(F.min("file_no")).first()[0] if file_no is None else file_no,
    )
    deleted_keys = keys_before.join(
        withdrawal.read_primary_keys(warehouse), keys_before.columns, "left_anti"
    )
    return deleted_keys.withColumnRenamed("id", "removed_id")

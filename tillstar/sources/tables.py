"""Readers for the input tables, each stored as a ``<table>.parquet`` file or folder in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.schema import (
    DELIVERIES_SCHEMA,
    STAR_SCHEMAS,
    UPLOADS_SCHEMA,
    require_cell_columns,
)
from tillstar.sources.folders import Folder
from tillstar.sources.warehouse import VERSIONS_FOLDER, Warehouse
from tillstar.star import Star

# File names of the star schema tables in an unversioned data folder.
STAR_FILES = {
    "customers": "dim_customers",
    "stores": "dim_stores",
    "products": "dim_products",
    "transactions": "dim_transactions",
    "sales": "fact_sales",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales export with ``row_pos`` and ``file_no``. Raises if any of the 29 columns is missing."""
    raw_df = spark.read.parquet(table_path(data_dir, "raw_sales"))
    require_cell_columns(raw_df.columns)
    return raw_df


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV files uploaded by stores, one file per row."""
    return spark.read.schema(UPLOADS_SCHEMA).parquet(table_path(data_dir, "uploads"))


def read_stock_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stock deliveries recorded by stores. Returns an empty DataFrame if this optional table is missing."""
    table_exists = Folder(spark, data_dir).holds("stock_deliveries.parquet")
    return spark.read.schema(DELIVERIES_SCHEMA).parquet(
        *[table_path(data_dir, "stock_deliveries")] * table_exists
    )


def read_console_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema("request_id bigint, query_text string").parquet(
        table_path(data_dir, "console_requests")
    )


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the star schema from ``data_dir``, which is either a published warehouse or an unversioned data folder."""
    if Folder(spark, data_dir).holds(VERSIONS_FOLDER):
        return Warehouse(spark, data_dir).star()
    paths = {
        name: table_path(data_dir, file_name) for name, file_name in STAR_FILES.items()
    }
    return Star(
        **{
            name: spark.read.schema(STAR_SCHEMAS[name]).parquet(path)
            for name, path in paths.items()
        }
    )

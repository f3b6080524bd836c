"""Roll back an export file that was loaded by mistake, preserving the surrogate keys of the remaining rows."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.cleaning import clean_prepared_lines, deduplicate_lines
from tillstar.operators.modelling import build_star
from tillstar.operators.ordering import add_row_numbers
from tillstar.schema import (
    CLEAN_COLUMNS,
    DIMENSIONS,
    POSITION_COLUMN,
    STAR_KEYS,
    Dimension,
)
from tillstar.session import run_concurrently
from tillstar.sources.scratch import materialize, scratch_scope
from tillstar.sources.warehouse import Warehouse

SALE_FILES = "sale_files"


def load_with_file_lineage(warehouse: Warehouse, raw_sales: DataFrame) -> None:
    """Overwrite the star schema from ``raw_sales`` and record each sale's source files in ``sale_files``."""
    with scratch_scope(warehouse.spark), warehouse.publishing(
        label=f"files-{uuid4().hex}"
    ) as publication:
        deduplicated = deduplicate_lines(
            raw_sales, gather=["file_no"]
        ).withColumnRenamed("file_no", "files")
        lines = materialize(
            clean_prepared_lines(deduplicated).select(
                POSITION_COLUMN, "files", *CLEAN_COLUMNS
            )
        )
        numbered = add_row_numbers(
            lines.select(POSITION_COLUMN, "files"), [POSITION_COLUMN], "sale_id"
        )
        lineage = numbered.select("sale_id", F.explode("files").alias("file_no"))
        publication.load_all({**build_star(lines).tables(), SALE_FILES: lineage})


def withdraw_file(warehouse: Warehouse, file_no: int) -> bool:
    """Delete the sales that came only from this file, then delete unreferenced dimension rows.

    Sales that also appear in another file or were merged in later are retained. All tables are updated
    atomically, and deleted keys are never reused. Return False without changing anything if the file
    has no remaining sales.
    """
    with warehouse.publishing() as publication:
        tables = publication.draft.tables
        if (
            SALE_FILES not in tables
            or tables[SALE_FILES].origin != tables["sales"].origin
        ):
            raise LookupError(
                f"{warehouse.folder.location} does not record which files brought its sales"
            )
        lineage = publication.table(SALE_FILES)
        is_withdrawn = F.col("file_no") == file_no
        if lineage.where(is_withdrawn).isEmpty():
            return False
        sales_to_delete = (
            lineage.groupBy("sale_id")
            .agg(F.bool_and(is_withdrawn).alias("goes"))
            .where("goes")
        )
        publication.rewrite(
            "sales",
            publication.table("sales").join(sales_to_delete, "sale_id", "left_anti"),
        )
        publication.rewrite(SALE_FILES, lineage.where(~is_withdrawn))

        def delete_unreferenced_rows(dimension: Dimension) -> None:
            referenced_keys = (
                publication.table("sales").select(dimension.key).distinct()
            )
            publication.rewrite(
                dimension.name,
                publication.table(dimension.name).join(referenced_keys, dimension.key),
            )

        run_concurrently(warehouse.spark, delete_unreferenced_rows, DIMENSIONS)
    return True


def read_primary_keys(warehouse: Warehouse) -> DataFrame:
    """Return the ``table_name`` and ``id`` of every row in the star schema."""
    return warehouse.star().summarize(
        lambda name, table: table.select(F.col(STAR_KEYS[name]).alias("id"))
    )

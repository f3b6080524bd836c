"""Schema definitions for the sales export and the star schema built from it."""

from collections.abc import Iterable
from dataclasses import dataclass

# The 29 columns that every export must have.
CELL_COLUMNS = (
    "transaction_date",
    "payment_method",
    "cashier_name",
    "transaction_amount",
    "transaction_discount",
    "customer_first_name",
    "customer_last_name",
    "customer_email",
    "customer_phone",
    "customer_city",
    "customer_province",
    "customer_loyalty_tier",
    "customer_since",
    "store_name",
    "store_city",
    "store_province",
    "store_region",
    "store_manager",
    "sku",
    "product_name",
    "category",
    "sub_category",
    "unit_price",
    "cost_price",
    "supplier",
    "qty",
    "line_amount",
    "stock_on_hand",
    "reorder_threshold",
)
MEASURE_COLUMNS = ("qty", "line_amount", "stock_on_hand", "reorder_threshold")
DATE_COLUMNS = ("transaction_date", "customer_since")
NUMBER_COLUMNS = (
    "transaction_amount",
    "transaction_discount",
    "unit_price",
    "cost_price",
    *MEASURE_COLUMNS,
)
TEXT_COLUMNS = tuple(
    name for name in CELL_COLUMNS if name not in DATE_COLUMNS + NUMBER_COLUMNS
)
CLEAN_COLUMNS = (*CELL_COLUMNS, "transaction_type")

# A row's unique position in its export, in ascending order. All surrogate keys are derived from it.
POSITION_COLUMN = "row_pos"
# Values of any columns beyond the required 29. Used for deduplication but never loaded into the star schema.
EXTRA_CELLS = "extra_cells"
# Names of the extra columns, for rows that come from files with different headers.
EXTRA_NAMES = "extra_names"


@dataclass(frozen=True)
class Dimension:
    """A dimension table. Its natural key is the full tuple of ``attributes``, not just an email or a SKU."""

    name: str
    key: str
    attributes: tuple[str, ...]


CUSTOMERS = Dimension(
    "customers",
    "customer_id",
    tuple(c for c in CELL_COLUMNS if c.startswith("customer_")),
)
STORES = Dimension(
    "stores", "store_id", tuple(c for c in CELL_COLUMNS if c.startswith("store_"))
)
PRODUCTS = Dimension(
    "products",
    "product_id",
    (
        "sku",
        "product_name",
        "category",
        "sub_category",
        "unit_price",
        "cost_price",
        "supplier",
    ),
)
TRANSACTIONS = Dimension(
    "transactions",
    "transaction_id",
    (
        "transaction_date",
        "payment_method",
        "cashier_name",
        "transaction_amount",
        "transaction_discount",
        "transaction_type",
    ),
)
DIMENSIONS = (CUSTOMERS, STORES, PRODUCTS, TRANSACTIONS)

SALE_KEYS = ("sale_id", "transaction_id", "customer_id", "store_id", "product_id")
# Purchases with identical transaction attributes share a key, so all three keys are needed to identify a receipt.
BASKET_KEYS = ("transaction_id", "customer_id", "store_id")
# Inventory grain: one SKU at one store.
STORE_SKU_KEYS = ("store_name", "sku")

# Columns of the five star schema tables, in load order. Each table's primary key comes first.
STAR_COLUMNS = {
    **{
        dimension.name: (dimension.key, *dimension.attributes)
        for dimension in DIMENSIONS
    },
    "sales": (*SALE_KEYS, *MEASURE_COLUMNS),
}
STAR_KEYS = {table: columns[0] for table, columns in STAR_COLUMNS.items()}

_CLEAN_TYPES = {
    **dict.fromkeys(SALE_KEYS, "bigint"),
    **dict.fromkeys(DATE_COLUMNS, "timestamp_ntz"),
    **dict.fromkeys(NUMBER_COLUMNS, "double"),
}


def _to_ddl_schema(columns: Iterable[str]) -> str:
    return ", ".join(f"{name} {_CLEAN_TYPES.get(name, 'string')}" for name in columns)


STAR_SCHEMAS = {
    table: _to_ddl_schema(columns) for table, columns in STAR_COLUMNS.items()
}
CLEAN_SCHEMA = _to_ddl_schema(CLEAN_COLUMNS)
RAW_SALES_SCHEMA = ", ".join(
    [
        f"{POSITION_COLUMN} bigint",
        "file_no int",
        *(f"{name} string" for name in CELL_COLUMNS),
    ]
)
DELIVERIES_SCHEMA = (
    "store_name string, sku string, delivered_at timestamp_ntz, units double"
)
UPLOADS_SCHEMA = (
    "upload_id bigint, file_name string, uploaded_at timestamp_ntz, content string"
)


class ExportError(ValueError):
    """Non-retryable error raised when an export is malformed.

    ``verdict`` is the error code: ``empty``, ``open_quote``, ``long_record`` or ``missing_columns``.
    """

    def __init__(self, message: str, verdict: str):
        super().__init__(message)
        self.verdict = verdict


def require_cell_columns(columns: Iterable[str]) -> None:
    """Raise an ``ExportError`` listing any required columns that are missing from ``columns``."""
    missing = sorted(set(CELL_COLUMNS).difference(columns))
    if missing:
        raise ExportError(
            f"The export lacks required columns: {', '.join(missing)}",
            "missing_columns",
        )

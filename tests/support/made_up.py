"""Test data builders. All people, addresses and corrupted values are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillstar.schema import (
    CELL_COLUMNS,
    DATE_COLUMNS,
    NUMBER_COLUMNS,
    RAW_SALES_SCHEMA,
    STAR_SCHEMAS,
    UPLOADS_SCHEMA,
)
from tillstar.sources.tables import STAR_FILES

NAN, INFINITY = float("nan"), float("inf")

SCHEMAS = {
    "raw_sales": RAW_SALES_SCHEMA,
    "uploads": UPLOADS_SCHEMA,
    "export_blocks": "block_no bigint, content string",
    "console_requests": "request_id bigint, submitted_at timestamp_ntz, query_text string",
    **{file: STAR_SCHEMAS[name] for name, file in STAR_FILES.items()},
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

DEFAULT_LINE = {
    "transaction_date": "03/04/2024",
    "payment_method": "Card",
    "cashier_name": "Sam Dube",
    "transaction_amount": "100.00",
    "transaction_discount": "0",
    "customer_first_name": "anne-marie",
    "customer_last_name": "O'BRIEN",
    "customer_email": "Anne@Example.COM",
    "customer_phone": "0820000001",
    "customer_city": "Eastport",
    "customer_province": "Coast",
    "customer_loyalty_tier": "Gold",
    "customer_since": "15/01/2020",
    "store_name": "Harbour",
    "store_city": "Eastport",
    "store_province": "Coast",
    "store_region": "East",
    "store_manager": "Lee Park",
    "sku": "SKU-1",
    "product_name": "Notebook",
    "category": "Stationery",
    "sub_category": "Paper",
    "unit_price": "50.00",
    "cost_price": "30.00",
    "supplier": "Acme",
    "qty": "2",
    "line_amount": "100.00",
    "stock_on_hand": "40",
    "reorder_threshold": "10",
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "NA",
    " NA",
    "none",
    "#N/A N/A",
    "a,b",
    'say "hi"',
    '"',
    "two\nlines",
    "cr\r\nlf",
    "end\r",
)
EDGE_CASE_NAMES = (
    "\xa0ÉLISE ",
    "d'ARCY-ñu\x1f",
    "van  der 3berg",
    "x\U0001f600y",
    "\ttab\n",
    "back\\slash",
)
EDGE_CASE_NUMBERS = (
    None,
    "",
    " ",
    "50",
    "+50.00",
    "5000E-2",
    " 1.005 ",
    "-2.675",
    "0",
    "-0",
    "5.",
    ".5",
    "1e13",
    "-inf",
)
INVALID_NUMBERS = ("$5.00", "5,00", "5d", "NaN", "NAN", "0x1p3", "1 0", "tbc\r", "\r\n")
EDGE_CASE_DATES = (
    None,
    "2024-03-10 2:30",
    "10/3/2024 02:30:00",
    "04/13/2024",
    "5 mar 2024",
    "2024-04-03",
    "4/3/2024",
)
INVALID_DATES = ("31/02/2024", "2024-04-03T10:00:00Z", "soon", " ")


def make_line(**overrides) -> dict:
    return {**DEFAULT_LINE, **overrides}


def add_row_positions(
    lines: list[dict], file_no: int = 1, start: int = 1
) -> list[dict]:
    return [
        {"row_pos": position, "file_no": file_no, **line}
        for position, line in enumerate(lines, start)
    ]


def to_csv_text(lines: list[dict], header=CELL_COLUMNS, line_end: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(
        [header, *([line.get(name) for name in header] for line in lines)]
    )
    return buffer.getvalue()


def make_arrow_table(schema: str, rows: list[dict] | list[tuple]) -> pa.Table:
    column_types = {
        name: ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(", "))
    }
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(column_types, row))
            for row in rows
        ],
        pa.schema(column_types),
    )


def make_df(
    spark: SparkSession, schema: str, rows: list[dict] | list[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_raw_sales_df(spark: SparkSession, lines: list[dict]) -> DataFrame:
    return make_df(spark, RAW_SALES_SCHEMA, add_row_positions(lines))


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    pq.write_table(make_arrow_table(SCHEMAS[table_name], rows), path)


def write_csv(path: Path, lines: list[dict], **csv_options) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(to_csv_text(lines, **csv_options).encode())
    return str(path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables as Parquet and return the directory. Omitted tables are empty and omitted fields are null."""
    data_dir.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def read_table(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def generate_edge_case_lines(rng: random.Random, count: int) -> list[dict]:
    """Generate sales lines with dirty values. About a third duplicate the first line; some repeat other lines."""
    lines = [make_line()]
    while len(lines) < count:
        line = make_line(
            sku=f"SKU-{rng.randrange(6)}",
            store_name=rng.choice(["Harbour", "harbour", "Online Store"]),
        )
        line |= {
            "customer_email": f"Buyer{rng.randrange(30)}@example.com",
            "stock_on_hand": str(rng.randrange(20)),
        }
        for name in rng.sample(CELL_COLUMNS, 5):
            if name in NUMBER_COLUMNS:
                line[name] = rng.choice(
                    EDGE_CASE_NUMBERS[3:]
                    if name == "stock_on_hand"
                    else EDGE_CASE_NUMBERS + INVALID_NUMBERS
                )
            else:
                line[name] = rng.choice(
                    EDGE_CASE_DATES + INVALID_DATES
                    if name in DATE_COLUMNS
                    else EDGE_CASE_TEXTS + EDGE_CASE_NAMES
                )
        near_duplicate = {
            **rng.choice(lines),
            "qty": rng.choice(EDGE_CASE_NUMBERS + INVALID_NUMBERS),
        }
        lines.append(
            rng.choices(
                [lines[0], rng.choice(lines), near_duplicate, line], [6, 1, 2, 9]
            )[0]
        )
    return lines


def generate_edge_case_uploads(rng: random.Random) -> list[str]:
    valid_csv = to_csv_text(generate_edge_case_lines(rng, 30))
    lines_with_notes = [
        make_line(note=note) for note in ("a", "a", "b", "NA", None, " a")
    ]
    return [
        valid_csv,
        "",
        " \t\n\r\n",
        "\N{BYTE ORDER MARK}"
        + to_csv_text(generate_edge_case_lines(rng, 20), line_end="\r\n"),
        to_csv_text([]),
        to_csv_text([]).rstrip(),
        to_csv_text(generate_edge_case_lines(rng, 20), header=CELL_COLUMNS[::-1]),
        to_csv_text(lines_with_notes, header=("note", *CELL_COLUMNS, "", "two\nlines")),
        to_csv_text([make_line()], header=(*CELL_COLUMNS, "sku")).removesuffix(
            "SKU-1\n"
        )
        + "other",
        to_csv_text(
            [make_line()], header=(*CELL_COLUMNS[3:], "Payment_Method", " cashier_name")
        ),
        to_csv_text([make_line()]).replace(",", ";"),
        to_csv_text([make_line()]).rstrip() + ",\n",
        to_csv_text([make_line()]) + 'x,"cut off\n',
        to_csv_text([make_line()]) + 'x,"cut after a doubled quote""',
        "\n\n"
        + to_csv_text([make_line()])
        + '\n  \n1/1/2024,12" pipe, "padded","closed"tail,"NA"\n""\n,\nlone\rreturn\n  ',
        to_csv_text([make_line(product_name='long, "name" ' * 20_000)]),
        valid_csv,
    ]


def generate_edge_case_star(rng: random.Random) -> dict[str, list[dict]]:
    """Generate star schema tables with ties, nulls, NaN, half cents, orphan foreign keys and key skew.

    One hot key per dimension accounts for about a third of the sales.
    """

    def random_number(*typical_values: float) -> float | None:
        return rng.choice(
            typical_values
            if rng.random() < 0.85
            else (None, NAN, 1e12, -3e15, 0.0, 0.004, 1.005, -2.675)
        )

    def random_foreign_key(dim_rows: list[dict], key_column: str) -> int:
        return rng.choices(
            [
                dim_rows[0][key_column],
                rng.choice(dim_rows)[key_column],
                rng.randrange(90_000, 90_003),
            ],
            [33, 65, 2],
        )[0]

    edge_case_timestamps = [
        datetime(2021, 12, 31, 23, 59, 59, 999_999),
        datetime(2023, 3, 12, 2, 30),
        datetime(2024, 1, 1),
        None,
    ]
    timestamps = [
        datetime(2022, 1, 1)
        + timedelta(days=6 * rng.randrange(122), hours=rng.choice([0, 9, 17]))
        for _ in range(150)
    ]
    customers = [
        {
            "customer_id": 3 * index - 20,
            "customer_first_name": rng.choice(
                ["Ann", "Anne", "Änne", "ANN", "\U0001d49cnn", "", "unknown"]
            ),
            "customer_last_name": rng.choice(
                ["Lee", "lee", "Leee", "Ébert", "Zed", ""]
            ),
            "customer_email": rng.choice(
                [None, "", "a@b@c", "@x", "É@X.org"]
                + [f"buyer{rng.randrange(90)}@example.com"] * 25
            ),
            "customer_phone": rng.choice(
                [None, "000", "n/a", "12"]
                + [f"(0) {rng.randrange(150):03}-5", "٣" * 5] * 5
            ),
            "customer_city": rng.choice([None, "", "Westport"] + ["Eastport"] * 9),
            "customer_loyalty_tier": rng.choice(["Bronze", "Gold", "gold", ""]),
            "customer_since": rng.choice(
                [None, datetime(2019, 3, 10, 2, 30)] + [datetime(2020, 1, 15)] * 6
            ),
        }
        for index in range(150)
    ]
    stores = [
        {
            "store_id": index,
            "store_name": rng.choice(
                [None, "", "Harbour", "harbour", "Hill", "Online Store"]
            ),
            "store_region": rng.choice([None, "", "East", "East", "West"]),
        }
        for index in range(14)
    ]
    products = [
        {
            "product_id": 2**40 + index,
            "sku": rng.choice([None, ""] + [f"SKU-{rng.randrange(12)}"] * 12),
            "product_name": rng.choice(
                [None, "DELUXE pan", 'Deluxe "12"\nframe', "Plain cup \U0001f600"]
            ),
            "category": rng.choice([None, "", "Toys", "TOYS", "Home"]),
            "sub_category": rng.choice([None, "Small", "Large"]),
            "unit_price": random_number(10.0, 10.01, 12.5, 50.0),
            "cost_price": random_number(6.0, 10.005, 30.0),
            "supplier": rng.choice([None, "", "Acme", "Bolt"]),
        }
        for index in range(45)
    ]
    transactions = [
        {
            "transaction_id": 5 * index,
            "transaction_date": rng.choice(edge_case_timestamps * 3 + timestamps),
            "payment_method": rng.choice(
                [None, "", "Card", "Card", "CARD", " Cash", "cash", "Mobile", "Voucher"]
            ),
            "cashier_name": rng.choice([None, "Sam", "sam", "Kim"]),
            "transaction_amount": random_number(20.0, 19.99, -10.0, 100.0),
            "transaction_discount": random_number(0.0, 0.01, 1.0, 7.77) or 0.0,
            "transaction_type": rng.choice(["Sale", "Sale", "Refund"]),
        }
        for index in range(600)
    ]
    customers[0] |= {"customer_email": "buyer1@example.com"}
    stores[0] |= {
        name: value for name, value in DEFAULT_LINE.items() if name.startswith("store_")
    }
    stores[1] |= {**stores[0], "store_id": -1}
    products[0] |= {"sku": "SKU-1", "unit_price": 10.0, "cost_price": 6.0}
    transactions[0] |= {
        "transaction_date": datetime(2023, 5, 5, 9),
        "transaction_discount": 12.34,
    }
    sales = [
        {
            "sale_id": 7 * index + 2**33 * (index % 2),
            "transaction_id": random_foreign_key(transactions, "transaction_id"),
            "customer_id": random_foreign_key(customers, "customer_id"),
            "store_id": random_foreign_key(stores, "store_id"),
            "product_id": random_foreign_key(products, "product_id"),
            "qty": random_number(
                1.0, 1.0, 2.0, 2.0, 0.125, 10.0, -1.0, rng.choice([1.0, 3.0, 90.0])
            ),
            "line_amount": random_number(10.0, 20.0, 20.01, 99.995, 1000.0, -10.0),
            "stock_on_hand": random_number(-2.0, 0.0, 5.0, 10.0, 40.0),
            "reorder_threshold": random_number(5.0, 10.0),
        }
        for index in range(2000)
    ]
    products.append({**products[0], "product_id": 1})
    tables = (customers, stores, products, transactions, sales)
    return {
        file: rng.sample(rows, len(rows))
        for file, rows in zip(STAR_FILES.values(), tables)
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    # row_pos values have gaps, can be negative, and are independent of file_no.
    raw_sales = [
        {
            "row_pos": index - 5 + index // 300 * 10**12,
            "file_no": rng.choice([2, 10, 11]),
            **line,
        }
        for index, line in enumerate(generate_edge_case_lines(rng, 900))
    ]
    uploads = [
        {
            "upload_id": 10 * index,
            "file_name": "../same.csv",
            "uploaded_at": datetime(2025, 1, 1),
            "content": content,
        }
        for index, content in enumerate(generate_edge_case_uploads(rng))
    ]
    tables = {
        "raw_sales": rng.sample(raw_sales, len(raw_sales)),
        "uploads": uploads[::-1],
        **generate_edge_case_star(rng),
    }
    lines_with_notes = [
        {**line, "note": rng.choice(EDGE_CASE_TEXTS)}
        for line in generate_edge_case_lines(rng, 40)
    ]
    export = "\N{BYTE ORDER MARK}" + to_csv_text(
        lines_with_notes, header=("note", *CELL_COLUMNS[::-1], "sku"), line_end="\r\n"
    )
    offsets = sorted([0, *rng.choices(range(len(export)), k=3000), len(export)])
    blocks = [
        {"block_no": 3 * index, "content": export[start:end]}
        for index, (start, end) in enumerate(pairwise(offsets))
    ]
    return {**tables, "export_blocks": rng.sample(blocks, len(blocks))}

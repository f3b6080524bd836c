import sqlite3
from contextlib import closing
from datetime import datetime

import pytest

from tests.support import made_up
from tests.support.compare import assert_same_rows, collect_rows
from tillstar.plans.console import (
    Console,
    QueryError,
    console_result_cells,
    sql_console,
)
from tillstar.schema import STAR_COLUMNS
from tillstar.sources.tables import STAR_FILES

# One query per SQL feature group. Where the dialects differ, the second query is the SQLite equivalent.
FEATURE_QUERIES = {
    "filters": (
        """SELECT DISTINCT sku, CASE WHEN unit_price BETWEEN 10 AND 50 THEN 'mid' ELSE 'other' END AS band,
        CAST(cost_price AS INTEGER) AS cost FROM products
        WHERE category IN ('Toys', 'Clothing') AND lower(product_name) LIKE '%e%' AND supplier IS NOT NULL""",
    ),
    "joins": (
        """SELECT store_region, p.category, count(sale_id) AS n FROM sales JOIN stores USING (store_id)
        LEFT JOIN products p ON p.product_id = sales.product_id AND line_amount > p.unit_price GROUP BY 1, 2""",
    ),
    "subqueries": (
        """SELECT store_id, (SELECT max(qty) FROM sales WHERE sales.store_id = stores.store_id) AS most FROM stores
        WHERE NOT EXISTS (SELECT 1 FROM sales WHERE sales.store_id = stores.store_id AND qty < 0)
        AND store_city IN (SELECT customer_city FROM customers)""",
    ),
    "recursion": (
        """SELECT * FROM (WITH RECURSIVE units(n) AS (SELECT 1 UNION ALL SELECT n + 1 FROM units WHERE n < 9)
        SELECT n, count(sale_id) AS sold FROM units LEFT JOIN sales ON qty = n GROUP BY n)""",
    ),
    "aggregates": (
        """SELECT store_id, count(DISTINCT customer_id) AS buyers, avg(qty) AS mean, min(qty) AS least,
        sum(line_amount) FILTER (WHERE qty > 1) AS bulk FROM sales GROUP BY store_id HAVING count(*) > 20""",
    ),
    "ranking": (
        """SELECT product_id, rank() OVER w AS r, dense_rank() OVER w AS d, percent_rank() OVER w AS p,
        cume_dist() OVER w AS c, ntile(3) OVER (PARTITION BY category ORDER BY product_id) AS t
        FROM products WINDOW w AS (PARTITION BY category ORDER BY unit_price)""",
    ),
    "frames": (
        """SELECT sale_id, lag(qty) OVER w AS earlier, lead(qty) OVER w AS later, nth_value(qty, 2) OVER w AS second,
        sum(qty) OVER (PARTITION BY store_id ORDER BY sale_id ROWS 3 PRECEDING) AS moving
        FROM sales WINDOW w AS (PARTITION BY store_id ORDER BY sale_id)""",
    ),
    "paging": (
        "SELECT product_id FROM products ORDER BY unit_price DESC NULLS FIRST, product_id LIMIT 10 OFFSET 5",
    ),
    "sets": (
        """SELECT * FROM (SELECT store_id AS id FROM stores INTERSECT SELECT customer_id FROM customers)
        UNION SELECT * FROM (SELECT product_id FROM products EXCEPT SELECT product_id FROM sales)""",
    ),
    "strings": (
        """SELECT lower(substr(sku, 1, 3)) || '/' || replace(trim(supplier), ' ', '_') AS tag,
        length(product_name) AS size, instr(product_name, ' ') AS space, printf('%05d', product_id) AS code
        FROM products""",
    ),
    "dates": (
        """SELECT date_format(date_add(date(transaction_date), 7), 'yyyy-MM') AS month,
        max(datediff(transaction_date, '2022-01-01')) AS days FROM transactions GROUP BY 1""",
        """SELECT strftime('%Y-%m', transaction_date, '+7 days') AS month,
        max(CAST(julianday(transaction_date) - julianday('2022-01-01') AS INTEGER)) AS days
        FROM transactions GROUP BY 1""",
    ),
    "arithmetic": (
        """SELECT sale_id, abs(qty) AS size, line_amount / nullif(qty, 0) AS price, round(qty) AS whole,
        ifnull(stock_on_hand, -1.0) AS stock FROM sales""",
    ),
    "json": (
        "SELECT get_json_object(to_json(named_struct('name', product_name)), '$.name') AS name FROM products",
        "SELECT json_extract(json_object('name', product_name), '$.name') AS name FROM products",
    ),
    "array": (
        "SELECT sku, explode(collect_list(product_id)) AS id FROM products GROUP BY sku",
        """SELECT sku, value AS id
        FROM (SELECT sku, json_group_array(product_id) AS ids FROM products GROUP BY sku), json_each(ids)""",
    ),
    "map": (
        "SELECT explode(map('city', store_city, 'region', store_region)) AS (part, name) FROM stores",
        """SELECT key AS part, value AS name
        FROM stores, json_each(json_object('city', store_city, 'region', store_region))""",
    ),
}


@pytest.fixture(scope="module")
def console(spark, sample_dir):
    return Console(spark, sample_dir)


@pytest.fixture(scope="module")
def sqlite(sample_dir):
    """Yield a connection to an in-memory SQLite database loaded with the five star schema tables."""
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.row_factory = sqlite3.Row
        for name, columns in STAR_COLUMNS.items():
            rows = made_up.read_table(sample_dir, STAR_FILES[name])
            values = (
                [
                    str(cell) if isinstance(cell, datetime) else cell
                    for cell in map(row.get, columns)
                ]
                for row in rows
            )
            connection.execute(f"CREATE TABLE {name} ({', '.join(columns)})")
            connection.executemany(
                f"INSERT INTO {name} VALUES ({', '.join('?' * len(columns))})", values
            )
        yield connection


@pytest.mark.parametrize("feature", FEATURE_QUERIES)
def test_query_results_match_sqlite(console, sqlite, feature):
    queries = FEATURE_QUERIES[feature]
    expected = [dict(row) for row in sqlite.execute(queries[-1])]
    assert expected
    assert_same_rows(console.query(queries[0]), expected)


def test_stored_request_results_match_sqlite(spark, sqlite, sample_dir):
    expected_outcomes, expected_cells = [], []
    for request in made_up.read_table(sample_dir, "console_requests"):
        query, request_id = (request["query_text"] or "").strip(), request["request_id"]
        outcome = {
            "request_id": request_id,
            "status": "rejected" if query else "empty",
            "column_names": None,
            "row_count": None,
        }
        if query.lower().startswith("select"):
            try:
                cursor = sqlite.execute(query)
                rows = [
                    [None if cell is None else str(cell) for cell in row]
                    for row in cursor
                ]
                outcome |= {
                    "status": "ok",
                    "column_names": [column[0] for column in cursor.description],
                    "row_count": len(rows),
                }
                expected_cells += [
                    {"request_id": request_id, "cells": row} for row in rows
                ]
            except sqlite3.Error:
                outcome["status"] = "error"
        expected_outcomes.append(outcome)

    outcomes_df = sql_console(spark, sample_dir)
    assert_same_rows(outcomes_df.drop("message"), expected_outcomes)
    assert all(
        bool(row["message"]) == (row["status"] != "ok")
        for row in collect_rows(outcomes_df)
    )
    assert_same_rows(console_result_cells(spark, sample_dir), expected_cells)


@pytest.mark.parametrize(
    ("text", "status"),
    [
        (None, "empty"),
        (" \t\xa0\n", "empty"),
        ("DROP VIEW sales", "rejected"),
        ("/* note */ SELECT 1", "rejected"),
        (
            "WITH x AS (SELECT * FROM stores) INSERT INTO stores SELECT * FROM x",
            "rejected",
        ),
        ("SELECT 1; DROP VIEW sales", "error"),
        ("SELECT * FROM staging_data", "error"),
        ("SELECT reflect('java.lang.System', 'getProperty', 'user.dir')", "error"),
        (
            "SELECT (SELECT max(try_reflect('java.lang.System', 'lineSeparator')) FROM stores)",
            "error",
        ),
        ("SELECT TRANSFORM(sku) USING 'cat' FROM products", "error"),
    ],
)
def test_only_single_select_on_star_schema_is_allowed(console, text, status):
    with pytest.raises(QueryError) as exc_info:
        console.query(text)
    assert exc_info.value.status == status
    assert console.fetch("SELECT * FROM sales", max_rows=1)["row_count"] > 1


def test_cannot_access_other_tables_views_or_files(spark, console, sample_dir):
    spark.range(1).createOrReplaceTempView("private_view")
    spark.range(1).createOrReplaceGlobalTempView("shared_view")
    spark.range(1).write.saveAsTable("catalog_table")
    forbidden_sources = [
        "private_view",
        "global_temp.shared_view",
        "catalog_table",
        "IDENTIFIER('catalog' || '_table')",
    ]
    for source in [*forbidden_sources, f"parquet.`{sample_dir}/raw_sales.parquet`"]:
        assert "error" in console.fetch(f"SELECT * FROM {source} AS sales")
        assert "error" in console.fetch(
            f"SELECT * FROM stores WHERE EXISTS (SELECT 1 FROM {source})"
        )


def test_fetch_returns_strings_and_flags_truncation(console):
    query = "select -3 AS a, NULL AS a, 'null' AS `b.c`, TIMESTAMP_NTZ '2024-03-10 02:30:00' AS d, '${env:HOME}' AS e;"
    assert console.fetch(query) == {
        "columns": ["a", "a", "b.c", "d", "e"],
        "rows": [["-3", None, "null", "2024-03-10 02:30:00", "${env:HOME}"]],
        "row_count": 1,
        "truncated": False,
    }
    page = console.fetch("SELECT store_id FROM stores ORDER BY store_id", max_rows=2)
    assert (page["rows"], page["truncated"]) == ([["1"], ["2"]], True)


def test_full_result_is_counted_and_saved(spark, console, sample_dir, tmp_path):
    sales_count = len(made_up.read_table(sample_dir, "fact_sales"))
    assert console.fetch("SELECT * FROM sales")["row_count"] == sales_count
    save_result = console.save("SELECT qty, qty FROM sales", str(tmp_path / "result"))
    assert save_result == {"columns": ["qty", "qty_"], "row_count": sales_count}
    assert spark.read.parquet(str(tmp_path / "result")).count() == sales_count
    assert (
        "already exists" in console.save("SELECT 1", str(tmp_path / "result"))["error"]
    )


def test_runtime_failure_does_not_affect_other_requests(spark, tmp_path):
    queries = [
        "SELECT raise_error(store_name) FROM stores",
        "SELECT store_id, store_id FROM stores",
        "SELECT * FROM sales",
    ]
    requests = [
        {"request_id": request_id, "query_text": query}
        for request_id, query in enumerate(queries + queries[1:2])
    ]
    data_dir = made_up.write_tables(
        tmp_path,
        console_requests=requests,
        dim_stores=[{"store_id": 7, "store_name": "Hill"}],
    )
    outcomes = sorted(
        sql_console(spark, data_dir)
        .select("request_id", "status", "row_count")
        .collect()
    )
    assert outcomes == [(0, "error", None), (1, "ok", 1), (2, "ok", 0), (3, "ok", 1)]
    assert sorted(console_result_cells(spark, data_dir).collect()) == [
        (1, ["7", "7"]),
        (3, ["7", "7"]),
    ]

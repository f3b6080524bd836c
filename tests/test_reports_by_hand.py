"""Compare reports with hand-calculated results for ties and boundary cases. All people and values are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import made_up
from tests.support.made_up import to_csv_text, make_line
from tillstar.catalog import jobs
from tillstar.schema import CELL_COLUMNS, SALE_KEYS, STAR_KEYS
from tillstar.sources.tables import STAR_FILES

NOON = datetime(2023, 6, 1, 12)
DEFAULT_SALE = {
    "transaction_date": NOON,
    "transaction_type": "Sale",
    "customer_email": "a@example.com",
    "store_name": "Hill",
    "store_region": "East",
    "sku": "A",
    "qty": 1.0,
    "line_amount": 10.0,
    "reorder_threshold": 5.0,
}


def star(*sales):
    """Build star schema tables with sale IDs from 1. Each sale gets its own dimension rows unless it sets a key."""
    rows = [
        dict.fromkeys(SALE_KEYS, sale_id) | DEFAULT_SALE | sale
        for sale_id, sale in enumerate(sales, 1)
    ]
    return {
        file: list({row[STAR_KEYS[name]]: row for row in rows[::-1]}.values())
        for name, file in STAR_FILES.items()
    }


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, tables, *columns):
        result_df = jobs()[name](
            spark, made_up.write_tables(tmp_path, **tables)
        ).select(*columns or "*")
        rows = result_df.collect()
        return sorted(
            tuple(str(value) if isinstance(value, Decimal) else value for value in row)
            for row in rows
        )

    return run_report


def test_leftover_cents_are_allocated_by_largest_remainder_then_smallest_id(report):
    def make_transaction(transaction_id, discount, *amounts):
        return [
            {
                "transaction_id": transaction_id,
                "transaction_discount": discount,
                "line_amount": amount,
            }
            for amount in amounts
        ]

    sales = [
        *make_transaction(1, 1.0, 5.0, 5.0, 5.0, -5.0, None),
        *make_transaction(2, 0.1, 1.0, 2.0),
        *make_transaction(3, 2.0, -1.0),
    ]
    assert report(
        "discount_allocation", star(*sales), "sale_id", "discount_share", "net_amount"
    ) == [
        (1, "0.34", "4.66"),
        (2, "0.33", "4.67"),
        (3, "0.33", "4.67"),
        (4, "0.00", "-5.00"),
        (5, "0.00", None),
        (6, "0.03", "0.97"),
        (7, "0.07", "1.93"),
        (8, "0.00", "-1.00"),
    ]


def test_refund_lookback_window_is_exactly_ninety_days(report):
    timestamps = [
        NOON + timedelta(days=90),
        NOON + timedelta(days=90, microseconds=1),
        NOON,
        NOON - timedelta(seconds=1),
    ]
    refunds = [{"qty": -1.0, "transaction_date": ts} for ts in timestamps]
    tables = star(
        {},
        {"store_name": "Harbour"},
        {"sku": "B"},
        *refunds,
        {"qty": -1.0, "customer_email": ""},
    )
    expected = [
        (4, 2, 90),
        (5, None, None),
        (6, 2, 0),
        (7, None, None),
        (8, None, None),
    ]
    assert report("match_refunds_to_sales", tables) == expected


def test_low_stock_threshold_is_inclusive_and_sale_id_breaks_timestamp_ties(report):
    later = NOON + timedelta(days=100)
    readings = [(NOON, 5.0), (NOON, None), (NOON, 2.0), (later, 5.5), (later, -1.0)]
    tables = star(
        *({"transaction_date": ts, "stock_on_hand": stock} for ts, stock in readings)
    )
    expected = [
        (1, "Hill", "A", NOON, later, 2, 2),
        (5, "Hill", "A", later, None, 1, -1),
    ]
    assert report("low_stock_spells", tables) == expected


def test_month_end_stock_is_forward_filled_from_latest_reading(report):
    october_end = datetime(2023, 10, 31, 23, 59, 59)
    december_start = datetime(2023, 12, 1)
    readings = [
        ("A", october_end, 9.0),
        ("A", october_end, 2.0),
        ("B", december_start, -3.0),
    ]
    readings.append(("A", datetime(2024, 1, 1), 7.0))
    tables = star(
        *(
            {
                "sku": sku,
                "transaction_date": ts,
                "stock_on_hand": stock,
                "cost_price": 1.005,
            }
            for sku, ts, stock in readings
        )
    )
    assert report(
        "month_end_stock_value",
        tables,
        "month_end",
        "sku_count",
        "units",
        "stock_value",
    ) == [
        (date(2023, 10, 31), 1, "2.00", "2.0200"),
        (date(2023, 11, 30), 1, "2.00", "2.0200"),
        (date(2023, 12, 31), 2, "2.00", "2.0200"),
    ]


def test_tied_customers_get_the_higher_rfm_score(report):
    purchases = [
        ("a", 31, 1.0),
        ("a", 1, 1.0),
        ("b", 30, 2.0),
        ("c", 30, 3.0),
        ("d", 2, 4.0),
        ("e", 1, 5.0),
    ]
    sales = [
        {
            "customer_email": email,
            "transaction_date": datetime(2023, 12, day, 23),
            "line_amount": amount,
        }
        for email, day, amount in purchases
    ]
    post_cutoff_sale = {"customer_email": "e", "transaction_date": datetime(2024, 1, 1)}
    assert report("customer_rfm_scores", star(*sales, post_cutoff_sale)) == [
        ("a", 1, 2, "2.00", 5, 5, 2),
        ("b", 2, 1, "2.00", 4, 4, 2),
        ("c", 2, 1, "3.00", 4, 4, 3),
        ("d", 30, 1, "4.00", 2, 4, 4),
        ("e", 31, 1, "5.00", 1, 4, 5),
    ]


def test_abc_class_upper_bounds_are_inclusive(report):
    revenue = {"top": 80.0, "next": 15.0, "b": 2.5, "B": 2.5, "returned": -4.0}
    tables = star(
        *({"sku": sku, "line_amount": amount} for sku, amount in revenue.items())
    )
    assert report(
        "abc_classification", tables, "position", "sku", "cumulative_share", "abc_class"
    ) == [
        (1, "top", 0.8, "A"),
        (2, "next", 0.95, "B"),
        (3, "B", 0.975, "C"),
        (4, "b", 1.0, "C"),
    ]


def test_returning_manager_starts_a_new_tenure(report):
    month_managers = [
        (1, "Ann"),
        (2, "Ann"),
        (3, "Bo"),
        (3, "Bo"),
        (3, "Ann"),
        (4, "Bo"),
        (5, "Ann"),
        (6, "Ann"),
        (7, None),
    ]
    tables = star(
        *(
            {"transaction_date": datetime(2023, month, 1), "store_manager": manager}
            for month, manager in month_managers
        )
    )
    assert report("store_manager_tenures", tables) == [
        ("Hill", "Ann", date(2023, 1, 1), date(2023, 2, 1), 2, 32, None),
        ("Hill", "Ann", date(2023, 5, 1), date(2023, 6, 1), 2, 32, "Bo"),
        ("Hill", "Bo", date(2023, 3, 1), date(2023, 4, 1), 4, 32, "Ann"),
    ]


@pytest.mark.parametrize("step", [1, 1000])
def test_misparsed_date_is_detected_regardless_of_row_position_gaps(report, step):
    date_strings = [
        "2/5/2024",
        "3/5/2024",
        "5/3/2024",
        "3/5/2024",
        "1/1/2024",
        "4/5/2024",
        "4/5/2024",
    ]
    raw_lines = [
        make_line(row_pos=index * step, file_no=1, transaction_date=text)
        for index, text in enumerate(date_strings)
    ]
    actual = report("misread_dates", {"raw_sales": raw_lines})
    assert actual == [
        (2 * step, "5/3/2024", date(2024, 3, 5), date(2024, 5, 3), date(2024, 5, 3))
    ]


def test_stores_with_equal_revenue_share_a_rank(report):
    store_sales = [("a", 10.0), ("b", 4.0), ("b", 6.0), ("c", 1.005)]
    tables = star(
        *({"store_name": name, "line_amount": amount} for name, amount in store_sales),
        {"store_region": None},
    )
    assert report("store_league_table", tables) == [
        ("East", "a", "10.00", 1, 1, "0.00"),
        ("East", "b", "10.00", 1, 2, "0.00"),
        ("East", "c", "1.01", 3, 3, "8.99"),
    ]


def test_revenue_totals_table_sizes_and_unsold_products(report):
    tables = star(
        {},
        {"customer_id": 1, "transaction_type": "Refund", "line_amount": -2.5},
        {"line_amount": None},
    )
    tables["dim_products"].append({"product_id": 9, "sku": "idle"})
    assert report("region_category_revenue", tables) == [
        ("East", None, 3, "7.50", 1, 2)
    ]
    assert report("unsold_products", tables, "product_id", "sku") == [(9, "idle")]
    expected_sizes = [
        ("customers", 2, 3),
        ("products", 4, 9),
        ("sales", 3, 3),
        ("stores", 3, 3),
        ("transactions", 3, 3),
    ]
    assert report("warehouse_table_sizes", tables) == expected_sizes


def test_unparseable_values_are_grouped_by_pattern_and_column_stays_string(report):
    tables = {
        "raw_sales": made_up.add_row_positions(
            [make_line(qty=qty) for qty in ("2", "$15.00", " $5.5", "NA")]
        )
    }
    assert report("unreadable_values", tables) == [("qty", "$9.9", 2, 2, "$15.00")]
    typed_rows = report(
        "typed_raw_sales", tables, "row_pos", "qty", "stock_on_hand", "unit_price"
    )
    assert (typed_rows[0], typed_rows[3]) == ((1, "2", 40, 50.0), (4, None, 40, 50.0))


def test_header_fix_is_suggested_only_for_close_matches(report):
    renamed = {"store_name": "Store Name", "supplier": "suplier", "qty": "units"}
    upload = {
        "upload_id": 1,
        "content": to_csv_text(
            [], header=[renamed.get(name, name) for name in CELL_COLUMNS]
        ),
    }
    expected = [
        (1, "qty", None),
        (1, "store_name", "Store Name"),
        (1, "supplier", "suplier"),
    ]
    assert report("upload_header_fixes", {"uploads": [upload]}) == expected


def test_reverted_customer_attributes_start_a_new_scd2_version(report):
    day_tiers = [(9, "Gold"), (1, "Gold"), (5, "Gold"), (5, "Silver"), (2, "Gold")]
    raw_lines = made_up.add_row_positions(
        [
            make_line(transaction_date=f"{day}/1/2024", customer_loyalty_tier=tier)
            for day, tier in day_tiers
        ]
    )
    columns = ("version_no", "customer_loyalty_tier", "valid_from", "valid_to")
    assert report("stream_customer_history", {"raw_sales": raw_lines}, *columns) == [
        (1, "Gold", date(2024, 1, 1), date(2024, 1, 4)),
        (2, "Silver", date(2024, 1, 5), date(2024, 1, 8)),
        (3, "Gold", date(2024, 1, 9), None),
    ]

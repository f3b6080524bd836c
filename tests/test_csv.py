"""Tests for reading CSV exports and uploads. All malformed files are synthetic."""

import gzip
import random
from collections import defaultdict
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import made_up, plain_csv
from tests.support.compare import assert_same_rows, run_sql
from tests.support.made_up import to_csv_text, make_line
from tillstar.operators.cleaning import clean_lines
from tillstar.operators.csv_documents import read_documents, validate_documents
from tillstar.plans.uploads import (
    parse_uploaded_csv,
    upload_run_counts,
    validate_uploads,
)
from tillstar.schema import EXTRA_CELLS, ExportError


@pytest.fixture(params=["whole", "cut"])
def both_ways(request, settings):
    if request.param == "cut":
        settings(make_split_config(900, lines_per_batch=3))


def make_split_config(split_bytes, lines_per_batch):
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.maxPartitionNum": "8",
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(lines_per_batch),
    }


def expected_validation_results(uploads):
    return [
        {
            "upload_id": upload["upload_id"],
            **plain_csv.validate_content(upload["content"]),
        }
        for upload in uploads
    ]


def expected_records(uploads):
    return [
        {"upload_id": upload["upload_id"], "record_no": record_no, **cells}
        for upload in uploads
        for record_no, (cells, _) in enumerate(
            plain_csv.parse_sales_lines(upload["content"]), 1
        )
    ]


def expected_export(*contents):
    lines = [
        cells
        for content in contents
        for cells, _ in plain_csv.parse_sales_lines(content)
    ]
    return [{"line_no": line_no, **cells} for line_no, cells in enumerate(lines, 1)]


@given(st.lists(st.text('ab ,,""\n\n\r\t', max_size=25), min_size=150, max_size=200))
def test_parsing_arbitrary_text_matches_csv_module(spark, bodies):
    uploads = [
        {"upload_id": upload_id, "content": content}
        for upload_id, content in enumerate(
            header + body for body in bodies for header in ("", to_csv_text([]))
        )
    ]
    documents_df = made_up.make_df(
        spark, "upload_id bigint, content string", uploads
    ).repartition(2)
    assert_same_rows(
        validate_documents(documents_df), expected_validation_results(uploads)
    )
    assert_same_rows(
        read_documents(documents_df).drop(EXTRA_CELLS), expected_records(uploads)
    )


def test_uploads_are_validated(spark, data_dir):
    assert_same_rows(
        validate_uploads(spark, data_dir),
        expected_validation_results(made_up.read_table(data_dir, "uploads")),
    )


def test_uploads_are_parsed(spark, data_dir):
    assert_same_rows(
        parse_uploaded_csv(spark, data_dir),
        expected_records(made_up.read_table(data_dir, "uploads")),
    )


def test_run_counts_are_computed_per_upload(spark, awkward_dir, tmp_path):
    counts_sql = """
        -- uses: line_members
        SELECT
          count(DISTINCT customer) AS customer_rows, count(DISTINCT store) AS store_rows,
          count(DISTINCT product) AS product_rows, count(DISTINCT receipt) AS transaction_rows, count(*) AS sale_rows
        FROM line_members
    """

    def compute_row_counts(lines):
        return run_sql(
            counts_sql,
            made_up.write_tables(tmp_path, raw_sales=made_up.add_row_positions(lines)),
        )[0]

    expected = []
    for upload in made_up.read_table(awkward_dir, "uploads"):
        lines = plain_csv.parse_sales_lines(upload["content"])
        lines_by_extra_cells = defaultdict(list)
        for cells, extra_cells in lines:
            lines_by_extra_cells[extra_cells].append(cells)
        row_counts = {
            "input_rows": len(lines),
            **compute_row_counts([cells for cells, _ in lines]),
        }
        row_counts["sale_rows"] = sum(
            compute_row_counts(group)["sale_rows"]
            for group in lines_by_extra_cells.values()
        )
        is_valid = plain_csv.validate_content(upload["content"])["verdict"] == "ok"
        outcome = (
            {"status": "Completed", **row_counts}
            if is_valid
            else {"status": "Failed", **dict.fromkeys(row_counts)}
        )
        expected.append(
            {
                "upload_id": upload["upload_id"],
                "file_name": upload["file_name"],
                **outcome,
            }
        )
    assert_same_rows(upload_run_counts(spark, awkward_dir), expected)


def test_clean_lines_reports_all_missing_columns(spark):
    with pytest.raises(ExportError, match="qty, sku"):
        clean_lines(made_up.make_raw_sales_df(spark, [make_line()]).drop("sku", "qty"))

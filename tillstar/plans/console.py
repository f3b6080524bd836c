"""Ad-hoc, read-only SQL over the five star schema tables."""

import json
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from tillstar.schema import STAR_COLUMNS, STAR_KEYS
from tillstar.session import SPARK_ERRORS, run_concurrently, create_isolated_session
from tillstar.sources.scratch import new_scratch_path
from tillstar.sources.tables import read_console_requests, read_star

# Error messages for empty and non-SELECT queries.
EMPTY_MESSAGE = "Query cannot be empty"
REJECTED_MESSAGE = "Only SELECT queries are allowed"

# Plan nodes that let a SELECT execute arbitrary code: reflect() and TRANSFORM ... USING.
_CODE_EXECUTION_NODES = (
    ".CallMethodViaReflection",
    ".TryReflect",
    ".ScriptTransformation",
)
# Disable querying files by path and ${env:NAME} variable substitution.
_SESSION_SETTINGS = {
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
}
_OUTCOME_SCHEMA = pa.schema(
    {
        "request_ids": pa.list_(pa.int64()),
        "status": pa.string(),
        "column_names": pa.list_(pa.string()),
        "row_count": pa.int64(),
        "message": pa.string(),
    }
)


class QueryError(Exception):
    """Raised when a query is invalid or fails. ``status`` is ``empty``, ``rejected`` or ``error``."""

    def __init__(self, status: str, message: str):
        super().__init__(message)
        self.status = status


class Console:
    """Runs Spark SQL queries over ``customers``, ``stores``, ``products``, ``transactions`` and ``sales``.

    Queries run in an isolated session that has only these five views and cannot read files by
    path. All queries read the table snapshot that was current when the console was created.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._session = create_isolated_session(spark, _SESSION_SETTINGS)
        read_star(self._session, data_dir).register_views()

    def query(self, query_text: str | None) -> DataFrame:
        """Return a lazy DataFrame for a single SELECT. Any other statement raises ``QueryError`` without running.

        A leading WITH is also rejected, because a CTE can be followed by an INSERT.
        """
        statement = (query_text or "").strip()
        if not statement:
            raise QueryError("empty", EMPTY_MESSAGE)
        if not statement.lower().startswith("select"):
            raise QueryError("rejected", REJECTED_MESSAGE)
        try:
            result = self._session.sql(statement)
        except SPARK_ERRORS as error:
            raise QueryError("error", _summarize_error(error)) from error
        if any(map(_is_external_reference, _plan_nodes(result))):
            raise QueryError(
                "error",
                f"A query may only read {', '.join(STAR_COLUMNS)} and may not run external code",
            )
        return result

    def fetch(self, query_text: str | None, max_rows: int = 1000) -> dict[str, Any]:
        """Return ``columns``, the total ``row_count`` and up to ``max_rows`` rows as strings, or ``error`` on failure.

        ``truncated`` indicates whether rows were omitted. Use ``save`` to get the full result.
        """
        try:
            result = self.query(query_text)
            rows = [row.cells for row in as_text_cells(result).take(max_rows + 1)]
            row_count = (
                len(rows)
                if len(rows) <= max_rows
                else _write_and_count(result, _write_to_noop_sink)
            )
        except (QueryError, *SPARK_ERRORS) as error:
            return {"error": _summarize_error(error)}
        preview = rows[:max_rows]
        return {
            "columns": result.columns,
            "rows": preview,
            "row_count": row_count,
            "truncated": row_count > max_rows,
        }

    def save(self, query_text: str | None, location: str) -> dict[str, Any]:
        """Write the full result to a new Parquet directory and return ``columns`` and ``row_count``, or ``error``.

        The write runs on the executors. Duplicate column names get trailing underscores to make them unique.
        """
        try:
            result, column_names = self.query(query_text), []
            for name in result.columns:
                while name.lower() in map(str.lower, column_names):
                    name += "_"
                column_names.append(name)
            row_count = _write_and_count(
                result.toDF(*column_names), lambda df: df.write.parquet(location)
            )
            return {"columns": column_names, "row_count": row_count}
        except (QueryError, *SPARK_ERRORS) as error:
            return {"error": _summarize_error(error)}


def as_text_cells(result: DataFrame) -> DataFrame:
    """Convert each row to ``cells``, an array of its values cast to strings, preserving nulls."""
    by_position = result.toDF(*(f"c{index}" for index in range(len(result.columns))))
    return by_position.select(
        F.array(*(F.col(name).cast("string") for name in by_position.columns)).alias(
            "cells"
        )
    )


def sql_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every request in ``console_requests`` and report its status, columns and row count, or why it failed."""
    outcome_records = _run_requests(
        spark, data_dir, lambda result, _request_ids: _write_to_noop_sink(result)
    )
    outcomes = spark.createDataFrame(
        pa.Table.from_pylist(outcome_records, _OUTCOME_SCHEMA)
    )
    return outcomes.select(
        F.explode("request_ids").alias("request_id"), *outcomes.columns[1:]
    )


def console_result_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full results of all successful requests, with each row as an array of strings.

    The executors write each result to a separate path, so a query that fails midway adds no partial rows.
    """
    result_paths = []

    def write_result(result: DataFrame, request_ids: list[int]) -> None:
        path = new_scratch_path(spark, "result")
        request_id = F.explode(F.lit(request_ids).cast("array<bigint>"))
        as_text_cells(result).select(
            request_id.alias("request_id"), "cells"
        ).write.parquet(path)
        result_paths.append(path)

    _run_requests(spark, data_dir, write_result)
    return spark.read.schema("request_id bigint, cells array<string>").parquet(
        *result_paths
    )


def table_preview(
    spark: SparkSession, data_dir: str, table: str = "customers", rows: int = 10
) -> DataFrame:
    """Return the first rows of a star schema table ordered by surrogate key, which is also load order."""
    return (
        read_star(spark, data_dir).tables()[table].orderBy(STAR_KEYS[table]).limit(rows)
    )


def _run_requests(
    spark: SparkSession, data_dir: str, sink: Callable[[DataFrame, list[int]], None]
) -> list[dict]:
    """Run the distinct queries concurrently and return one outcome per query.

    The query strings are collected because only the driver can plan a query. Result rows are never collected.
    """
    console = Console(spark, data_dir)

    def run_request(request: Row) -> dict:
        try:
            result = console.query(request.query_text)
            row_count = _write_and_count(result, lambda df: sink(df, request.ids))
            outcome = {
                "status": "ok",
                "column_names": result.columns,
                "row_count": row_count,
            }
        except QueryError as error:
            outcome = {"status": error.status, "message": str(error)}
        except SPARK_ERRORS as error:
            outcome = {"status": "error", "message": _summarize_error(error)}
        return {"request_ids": request.ids, **outcome}

    queries = (
        read_console_requests(spark, data_dir)
        .groupBy("query_text")
        .agg(F.collect_list("request_id").alias("ids"))
    )
    return run_concurrently(spark, run_request, queries.toLocalIterator())


def _write_and_count(result: DataFrame, write: Callable[[DataFrame], None]) -> int:
    observation = Observation()
    write(result.observe(observation, F.count("*").alias("rows")))
    return observation.get["rows"]


def _write_to_noop_sink(result: DataFrame) -> None:
    # A plain count() would prune the columns and hide any errors in evaluating them.
    result.write.format("noop").mode("append").save()


def _plan_nodes(result: DataFrame) -> list[dict]:
    """Return every operator and expression in the analyzed plan, including subqueries."""
    nodes = []

    def collect_node(node: dict) -> dict:
        nodes.append(node)
        return node

    json.loads(
        result._jdf.queryExecution().analyzed().toJSON(), object_hook=collect_node
    )
    return nodes


def _is_external_reference(node: dict) -> bool:
    """Return whether a plan node executes external code or reads a table outside the console's views.

    Catalog tables and global views resolve to qualified names; the console's own views do not.
    """
    node_class = str(node.get("class"))
    return node_class.endswith(_CODE_EXECUTION_NODES) or (
        node_class.endswith(".SubqueryAlias") and bool(node["identifier"]["qualifier"])
    )


def _summarize_error(error: Exception) -> str:
    """Return the first line of the error message, without the query plan or stack trace."""
    message = str(
        error.java_exception if isinstance(error, Py4JJavaError) else error
    ).strip()
    return message.splitlines()[0] if message else type(error).__name__

"""Materialize intermediate tables in the cluster's shared checkpoint folder.

Writing a table truncates lineage and survives executor loss. Unlike a cached DataFrame, the result
is also a columnar file of known size, so downstream steps benefit from column pruning and Spark can
tell whether it is small enough to broadcast.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillstar.session import get_large_table_codec, is_single_machine
from tillstar.sources.folders import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)
_application_folders: dict[tuple[str, str], TemporaryFolder] = {}


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to the system temp directory only in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_machine(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path, deleted when the enclosing ``scratch_scope`` exits or, without one, on application exit."""
    return (_scope_folder.get() or _get_application_folder(spark)).path(
        f"{prefix}-{uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block on exit, so long-running jobs do not accumulate them."""
    folder = TemporaryFolder(spark, get_checkpoint_folder(spark))
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and return a DataFrame that reads from it."""
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, "table"))


def materialize_compressed(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but use the large-table codec for stronger compression."""
    return _write_and_read_back(
        rows,
        new_scratch_path(rows.sparkSession, "table"),
        get_large_table_codec(rows.sparkSession),
    )


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df``, then delete the intermediate scratch tables it created."""
    path = new_scratch_path(spark, "table")
    with scratch_scope(spark):
        return _write_and_read_back(build_df(), path)


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and also return the values of ``aggregates``, observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get


def _write_and_read_back(
    rows: DataFrame, path: str, codec: str | None = None
) -> DataFrame:
    rows.write.parquet(path, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    app_id = spark.sparkContext.applicationId
    checkpoint_dir = get_checkpoint_folder(spark)
    if (app_id, checkpoint_dir) not in _application_folders:
        _application_folders[app_id, checkpoint_dir] = TemporaryFolder(
            spark, checkpoint_dir
        )
    return _application_folders[app_id, checkpoint_dir]

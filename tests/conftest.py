import os
from pathlib import Path

import hypothesis
import pytest

from tests.support import made_up
from tillstar.schema import CELL_COLUMNS
from tillstar.session import build_session

# Each example covers a whole table of values and runs a Spark job, so a few examples are enough.
hypothesis.settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Thousands of tiny jobs each generate code that runs once, so JIT optimisation costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Use a time zone with daylight saving to check that local timestamps are never shifted.
        "spark.sql.session.timeZone": "America/New_York",
        # Small inputs would otherwise be coalesced into one partition, hiding bugs at partition boundaries.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def grouped_lines(spark, monkeypatch):
    """Record the input row count of each ``groupBy`` on all cell columns, which buffers and shuffles entire rows."""
    row_counts, df_class = [], type(spark.range(0))
    original_group_by = df_class.groupBy

    def counting_group_by(df, *columns):
        if set(CELL_COLUMNS) <= {name for name in columns if isinstance(name, str)}:
            row_counts.append(df.count())
        return original_group_by(df, *columns)

    monkeypatch.setattr(df_class, "groupBy", counting_group_by)
    return row_counts


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")

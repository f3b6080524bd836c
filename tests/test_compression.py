"""Tests for the Parquet compression codec of large tables, whose size grows with sales volume."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tillstar.sources import scratch
from tillstar.sources.warehouse import Warehouse


def get_compression_codecs(df):
    footers = (pq.read_metadata(urlparse(file).path) for file in df.inputFiles())
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


@pytest.mark.parametrize(
    ("chosen", "codec"),
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_large_tables_default_to_zstd_unless_session_sets_codec(
    spark, settings, chosen, codec
):
    settings(chosen)
    warehouse = Warehouse.in_scratch(spark)
    warehouse.load("numbers", spark.range(100))
    assert get_compression_codecs(warehouse.table("numbers")) == {codec}
    assert get_compression_codecs(scratch.materialize_compressed(spark.range(100))) == {
        codec
    }

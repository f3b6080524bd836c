"""Tests for profiling CSV files with arbitrary headers."""

import math

import pytest

from tests.support import made_up
from tillstar.plans.profiling import profile_csv_file
from tillstar.plans.uploads import profile_any_csv
from tillstar.schema import ExportError

CSV_CONTENT = (
    "n,,n,flag,mixed\n1,0.1,NA,TRUE,1\n2,0.1,,false,x\n4,0.1,inf,true\n 3,,NA,False,2\n"
)
NULL_NUMERIC_STATS = (None,) * 8
EXPECTED_PROFILE = [
    (
        1,
        "n",
        "integer",
        4,
        0,
        4,
        2.5,
        pytest.approx(math.sqrt(5 / 3)),
        1,
        1.75,
        2.5,
        3.25,
        4,
    ),
    (2, "", "float", 4, 1, 3, 0.1, 0, 0.1, 0.1, 0.1, 0.1, 0.1),
    (3, "n", "float", 4, 3, 0, *NULL_NUMERIC_STATS[1:]),
    (4, "flag", "boolean", 4, 0, *NULL_NUMERIC_STATS),
    (5, "mixed", "text", 4, 1, *NULL_NUMERIC_STATS),
]


def test_each_parseable_upload_is_profiled_independently(spark, tmp_path):
    contents = [CSV_CONTENT, "only a header", "n\n7", "", "a\n1,2", 'a\n"open']
    uploads = [
        {"upload_id": upload_id, "content": content}
        for upload_id, content in enumerate(contents)
    ]
    assert sorted(
        profile_any_csv(
            spark, made_up.write_tables(tmp_path, uploads=uploads)
        ).collect()
    ) == [
        *((0, *column) for column in EXPECTED_PROFILE),
        (1, 1, "only a header", "text", 0, 0, *NULL_NUMERIC_STATS),
        (2, 1, "n", "integer", 1, 0, 1, 7, None, 7, 7, 7, 7, 7),
    ]


def test_file_profile_matches_upload_profile_and_malformed_file_is_rejected(
    spark, tmp_path
):
    (tmp_path / "any.csv").write_text(CSV_CONTENT)
    assert (
        sorted(profile_csv_file(spark, str(tmp_path / "any.csv")).collect())
        == EXPECTED_PROFILE
    )
    (tmp_path / "long.csv").write_text("a\n1,2")
    with pytest.raises(ExportError, match="more fields"):
        profile_csv_file(spark, str(tmp_path / "long.csv"))

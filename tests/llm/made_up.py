"""Small synthetic corpora, including the edge-case rows that every operator must handle."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support.compare import collect_rows

SYLLABLES = "ka lo mi ne su ta ri po ve du xa bé ñi zu".split()

# Names chosen to collide with the operators' output and temporary columns.
CONFLICTING_COLUMN_NAMES = (
    "size score kept spans key row id variant label count content hub node block salt source_size target taken "
    "n_words n_hit item_ids secrets log_ratio lang_pred rejected keep_id group_size n_tokens n_shingles "
    "_key _salt _word _bits _spans _score _kept _digest _group _share _copy _findings _statistics _block dotted.name"
).split()


def random_text(rng: random.Random, num_words: int, syllables=SYLLABLES) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text, source)`` rows with nulls, blanks, a long text, a duplicate row and a duplicate id."""
    rng = random.Random(1)
    duplicate_row = (9005, random_text(rng, 60), "b")
    return [
        (9001, None, "a"),
        (9002, "", None),
        (9003, " \t\r\n", "a"),
        (9004, random_text(rng, 50_000), "a"),
        duplicate_row,
        duplicate_row,
        (9006, random_text(rng, 40), None),
        (9006, random_text(rng, 45), "b"),
        (None, random_text(rng, 50), "b"),
        (-7, "Ünï \U0001f600 \x00 end", "é"),
    ]


def corpus(spark, rows) -> DataFrame:
    """Build a multi-partition documents DataFrame from rows of ``doc_id``, ``text`` and an optional ``source``."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, (*row, "a"))) for row in rows], schema
    )
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(documents: DataFrame) -> DataFrame:
    return documents.withColumns(
        {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def assert_columns_preserved(rows: list[dict], replaced=()) -> None:
    assert rows
    assert all(
        row[name] == f"own {name}"
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
        if name not in replaced
    )


def row_multiset(rows: DataFrame | list[dict], *columns: str) -> Counter:
    """Return the selected columns of the rows as a multiset of tuples."""
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return Counter(tuple(row[column] for column in columns) for row in rows)


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]

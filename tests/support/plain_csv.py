"""Reference CSV parser built on Python's ``csv`` module, used to compute expected test results."""

import csv
import re
import sys

from tillstar.functions.text import MISSING_MARKERS
from tillstar.schema import CELL_COLUMNS

# The csv module treats a bare carriage return as a record terminator, so substitute a placeholder while parsing.
_BARE_CR_PLACEHOLDER = "\U000f0000"
_EOF_SENTINEL = "\U000f0001"

csv.field_size_limit(sys.maxsize)


def parse_records(content: str) -> list[list[str]] | None:
    """Return the header and data records, or None if the content ends inside a quoted field."""
    text = re.sub(
        r"\r(?!\n)", _BARE_CR_PLACEHOLDER, content.removeprefix("\N{BYTE ORDER MARK}")
    )
    lines = [f"{line}\n" for line in (*text.split("\n"), _EOF_SENTINEL)]
    reader = csv.reader(lines)
    records = [
        fields for fields in reader if lines[reader.line_num - 1].strip(" \t\r\n")
    ]
    if records.pop() != [_EOF_SENTINEL]:
        return None
    return [
        [field.replace(_BARE_CR_PLACEHOLDER, "\r") for field in fields]
        for fields in records
    ]


def validate_content(content: str) -> dict:
    records = parse_records(content)
    if not records:
        null_fields = dict.fromkeys(
            (
                "missing_columns",
                "extra_columns",
                "record_count",
                "short_records",
                "long_records",
            )
        )
        return {"verdict": "open_quote" if records is None else "empty", **null_fields}
    header, *data = records
    missing_columns = sorted(set(CELL_COLUMNS) - set(header))
    long_records = sum(len(fields) > len(header) for fields in data)
    return {
        "verdict": (
            "long_record"
            if long_records
            else "missing_columns" if missing_columns else "ok"
        ),
        "missing_columns": missing_columns,
        "extra_columns": [name for name in header if name not in CELL_COLUMNS],
        "record_count": len(data),
        "short_records": sum(len(fields) < len(header) for fields in data),
        "long_records": long_records,
    }


def parse_sales_lines(content: str) -> list[tuple[dict, tuple]]:
    """Return the 29 required cells and any extra cells per data record, or an empty list if validation fails."""
    if validate_content(content)["verdict"] != "ok":
        return []
    header, *data = parse_records(content)
    column_indices = {name: header.index(name) for name in CELL_COLUMNS}
    lines = []
    for fields in data:
        cells = [None if field in MISSING_MARKERS else field for field in fields] + [
            None
        ] * (len(header) - len(fields))
        extra_cells = tuple(
            cell
            for index, cell in enumerate(cells)
            if index not in column_indices.values()
        )
        lines.append(
            (
                {name: cells[index] for name, index in column_indices.items()},
                extra_cells,
            )
        )
    return lines

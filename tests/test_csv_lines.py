"""Parsing of CSV text lines: values, inferred types and headers that drift.

All lines are made up for these tests, with deliberate faults in some.
"""

import datetime as dt

import pytest

from stratum.sources import csv_lines
from stratum.spec import ColumnSpec, TableSpec

SPEC = TableSpec(
    "counts",
    keys=(ColumnSpec("date", "date"), ColumnSpec("location_key", "string")),
    measures=(ColumnSpec("cases", "bigint"), ColumnSpec("share", "double")),
)
FILES = {
    1: ["\ufeffdate,location_key,cases,share\r", "2022-10-03,AA, 7 ,1e3\r", "", "2022-10-03,AA,12.0,NaN", "2022-10-03,,1,.5"],
    2: ["cases,note,date,location_key", '-3,"a, ""b""",2022-10-04,"B,B"', "12.5,,2022-10-04,NA", "1,,03-10-2022,CC"],
    3: ["date,location_key"],
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(f, n, line) for f, text in FILES.items() for n, line in enumerate(text, 1)]
    return spark.createDataFrame(rows, "file_id bigint, line_no bigint, line string").repartition(3)


def test_cells_are_bound_by_name_and_typed(lines):
    day = lambda n: dt.date(2022, 10, n)
    assert sorted(map(tuple, csv_lines.parse_lines(lines, SPEC).collect())) == [
        (1, 2, day(3), "AA", 7, 1000.0, True),
        (1, 4, day(3), "AA", 12, None, True),
        (1, 5, day(3), None, 1, 0.5, False),
        (2, 2, day(4), "B,B", -3, None, True),
        (2, 3, day(4), "NA", None, None, False),
        (2, 4, None, "CC", 1, None, False),
    ]


def test_validity_needs_no_typed_columns(lines):
    told = csv_lines.cells_by_name(lines).select("file_id", "line_no", csv_lines.is_valid(SPEC))
    parsed = csv_lines.parse_lines(lines, SPEC).select("file_id", "line_no", "valid")
    assert sorted(map(tuple, told.collect())) == sorted(map(tuple, parsed.collect()))


def test_types_are_inferred_from_all_cells(lines):
    found = {(r.file_id, r.column_name): r.inferred_type for r in csv_lines.infer_types(lines).collect()}
    assert found == {
        (1, "date"): "date", (1, "location_key"): "string", (1, "cases"): "double", (1, "share"): "double",
        (2, "cases"): "double", (2, "note"): "string", (2, "date"): "string", (2, "location_key"): "string",
        (3, "date"): "string", (3, "location_key"): "string",
    }


def test_headers_are_compared_with_declared_columns(spark, lines):
    files = spark.createDataFrame([(f, "counts") for f in FILES], "file_id bigint, feed string")
    drift = csv_lines.header_drift(lines, files, {"counts": SPEC.column_names}).drop("feed")
    assert sorted(map(tuple, drift.collect())) == [
        (1, [], [], False, False),
        (2, ["share"], ["note"], True, False),
        (3, ["cases", "share"], [], False, True),
    ]


def test_columns_follow_a_header(lines):
    parsed = csv_lines.parse_lines(lines, SPEC)
    assert csv_lines.select_like_header(parsed, '\ufeffcases,"note",date\r').columns == ["cases", "date"]

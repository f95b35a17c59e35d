"""Resolving delivered files into one row per key, against a brute-force replay."""

import datetime as dt

from pyspark.sql import functions as F
from stratum.operators.resolve import current_state, newest_per_key, settle_files
from stratum.spec import ColumnSpec, TableSpec

SPEC = TableSpec(
    "feed", (ColumnSpec("date", "date"), ColumnSpec("location_key", "string")),
    (ColumnSpec("m1", "double"), ColumnSpec("m2", "double")), update=("m1",),
)
SCHEMA = "file_id bigint, edition string, delivered_at timestamp, date date, location_key string, m1 double, m2 double"
D = dt.date(2022, 1, 1)


def t(h):
    return dt.datetime(2022, 9, 1, h)


ROWS = [
    # file 1: a repeat (counts once), a NaN that equals a NULL, a NULL key
    (1, "full", t(1), D, "XA", 1.0, 10.0),
    (1, "full", t(1), D, "XA", 1.0, 10.0),
    (1, "full", t(1), D, "NA", float("nan"), 5.0),
    (1, "full", t(1), D, "NA", None, 5.0),
    (1, "full", t(1), None, "XB", 1.0, 1.0),
    # file 2: later; conflicting rows for XA are set aside, NA updated
    (2, "full", t(2), D, "XA", 2.0, 20.0),
    (2, "full", t(2), D, "XA", 3.0, 30.0),
    (2, "full", t(2), D, "NA", 7.0, None),
    # file 3 delivered at the same time as file 2 but with a larger id: applies after it
    (3, "latest", t(2), D, "xa ", 4.0, 40.0),
]


def replay(rows):
    """Apply files one at a time, as sequential upserts."""
    files = sorted({(r[2], r[0]) for r in rows})
    table = {}
    for when, fid in files:
        in_file = [r for r in rows if r[0] == fid and r[3] is not None and r[4] is not None]
        by_key = {}
        for r in in_file:
            vals = tuple(None if isinstance(v, float) and v != v else v for v in r[5:])
            by_key.setdefault((r[3], r[4]), set()).add(vals)
        for key, vals in by_key.items():
            if len(vals) != 1:
                continue
            (m1, m2), = vals
            if key in table:
                table[key] = (m1, table[key][1])
            else:
                table[key] = (m1, m2)
    return sorted((k[0], k[1], v[0], v[1]) for k, v in table.items())


def test_current_state_equals_sequential_replay(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = current_state(df, SPEC, editions=("full", "latest")).select(*SPEC.column_names).collect()
    assert sorted(tuple(r) for r in got) == replay(ROWS)


def test_settle_sets_conflicts_aside(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).withColumn("m1", F.when(F.isnan("m1"), None).otherwise(F.col("m1")))
    applied, conflicts = settle_files(df, SPEC.key_names, SPEC.measure_names)
    assert [(r.file_id, r.location_key) for r in conflicts.collect()] == [(2, "XA")]
    assert applied.where("file_id = 1").count() == 2


def test_newest_per_key_leaves_out_conflicts(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    full = newest_per_key(df, SPEC, edition="full").collect()
    assert sorted((r.location_key, r.m1) for r in full) == [("NA", 7.0)]

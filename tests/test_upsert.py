"""Keyed upsert: the standard MERGE rules on small hand-made tables."""

import pytest
from pyspark.sql import functions as F

from stratum.operators.upsert import ambiguous_matches, outcome_counts, upsert

SCHEMA = "k string, a int, b int"
TARGET = [("A", 1, 10), ("B", 2, 20), ("C", 3, 30), ("E", 9, 90), (None, 4, 40)]
SOURCE = [("A", 5, 50), ("B", None, 60), ("D", 7, 70), ("E", 9, 99), (None, 8, 80)]


def frames(spark):
    return spark.createDataFrame(TARGET, SCHEMA), spark.createDataFrame(SOURCE, SCHEMA)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, v) for v in t))


def expect(*tuples):
    return sorted(tuples, key=lambda t: tuple((v is None, v) for v in t))


def test_update_all_insert_all(spark):
    t, s = frames(spark)
    out = upsert(t, s, ["k"])
    assert rows(out) == expect(("A", 5, 50), ("B", None, 60), ("C", 3, 30), ("D", 7, 70), ("E", 9, 99),
                               (None, 4, 40), (None, 8, 80))


def test_listed_update_keeps_other_columns(spark):
    t, s = frames(spark)
    out = upsert(t, s, ["k"], update=["a"])
    assert rows(out) == expect(("A", 5, 10), ("B", None, 20), ("C", 3, 30), ("D", 7, 70), ("E", 9, 90),
                               (None, 4, 40), (None, 8, 80))


def test_listed_insert_leaves_other_columns_null(spark):
    t, s = frames(spark)
    out = upsert(t, s, ["k"], update=["a"], insert=["k", "a"])
    assert rows(out) == expect(("A", 5, 10), ("B", None, 20), ("C", 3, 30), ("D", 7, None), ("E", 9, 90),
                               (None, 4, 40), (None, 8, None))


def test_key_plus_attribute_adds_rows(spark):
    t, s = frames(spark)
    out = upsert(t, s, ["k", "a"])
    assert rows(out) == expect(("A", 1, 10), ("A", 5, 50), ("B", 2, 20), ("B", None, 60), ("C", 3, 30),
                               ("D", 7, 70), ("E", 9, 99), (None, 4, 40), (None, 8, 80))


def test_expression_assignment(spark):
    t, s = frames(spark)
    out = upsert(t, s, ["k"], update={"b": F.col("b") * 2}, insert={"k": "k", "a": F.lit(0)})
    assert ("A", 1, 100) in rows(out) and ("D", 0, None) in rows(out)


def test_two_source_rows_for_a_target_key_fail(spark):
    t = spark.createDataFrame([("A", 1, 10)], SCHEMA)
    s = spark.createDataFrame([("A", 2, 20), ("A", 3, 30)], SCHEMA)
    with pytest.raises(Exception, match="more than one source row"):
        upsert(t, s, ["k"]).collect()
    amb = ambiguous_matches(t, s, ["k"]).collect()
    assert [(r.k, r.source_rows) for r in amb] == [("A", 2)]


def test_duplicate_new_keys_are_all_inserted_and_target_duplicates_updated(spark):
    t = spark.createDataFrame([("A", 1, 10), ("A", 1, 11)], SCHEMA)
    s = spark.createDataFrame([("A", 5, 50), ("N", 1, 1), ("N", 2, 2)], SCHEMA)
    out = rows(upsert(t, s, ["k"]))
    assert out == expect(("A", 5, 50), ("A", 5, 50), ("N", 1, 1), ("N", 2, 2))


def test_empty_sides(spark):
    t, s = frames(spark)
    empty = spark.createDataFrame([], SCHEMA)
    assert rows(upsert(t, empty, ["k"])) == rows(t)
    assert rows(upsert(empty, s, ["k"])) == rows(s)


def test_extra_source_column_ignored_missing_assigned_column_fails(spark):
    t, s = frames(spark)
    out = upsert(t, s.withColumn("extra", F.lit(1)), ["k"])
    assert out.columns == ["k", "a", "b"]
    with pytest.raises(Exception):
        upsert(t, s.drop("b"), ["k"]).collect()


def test_idempotent_and_counts(spark):
    t, s = frames(spark)
    s = s.where(F.col("k").isNotNull())
    once = upsert(t, s, ["k"])
    assert rows(upsert(once, s, ["k"])) == rows(once)
    c = outcome_counts(upsert(t, s, ["k"], action_col="_a"), "_a").first()
    assert (c.rows_kept, c.rows_updated, c.rows_inserted) == (2, 3, 1)

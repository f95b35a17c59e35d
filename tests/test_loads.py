"""Loads that stop, fail or repeat: what they leave in the tables."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stratum.feeds import EPIDEMIOLOGY, FEEDS, bronze_table_name
from stratum.plans.audit import audit_log
from stratum.plans.backfill import backfill
from stratum.plans.bronze import QUARANTINE_TABLE, load_bronze, load_csv, refresh_latest
from stratum.plans.workspace import Workspace
from stratum.sources.tables import Warehouse

TABLE = bronze_table_name("epidemiology")


def delivered(spark, rows, edition="full"):
    """Rows of (file, date, location, new_confirmed), as a parsed feed has them."""
    base = spark.createDataFrame(
        [(f, edition, dt.datetime(2023, 1, f), d, k, n) for f, d, k, n in rows],
        "file_id bigint, edition string, delivered_at timestamp, date date, location_key string, new_confirmed bigint",
    )
    others = {m: F.lit(None).cast("bigint") for m in EPIDEMIOLOGY.measure_names if m != "new_confirmed"}
    return base.withColumns(others)


def held(wh):
    return {(r.date, r.location_key, r.new_confirmed) for r in wh.read(TABLE).collect()}


def day(n):
    return dt.date(2022, 3, 1) + dt.timedelta(days=n)


def test_backfill_resumes_by_date(spark):
    first = [(1, day(n), k, n) for n in range(10, 40, 2) for k in ("AA", "BB")] + [(1, None, "AA", 1), (1, day(12), "CC", 1), (1, day(12), "CC", 2)]
    earlier = [(2, day(n), "AA", n) for n in range(0, 9)]
    wh = Workspace.fresh(spark, "resume").warehouse
    assert backfill(wh, delivered(spark, first), EPIDEMIOLOGY, days=7, stop_after=2) == 2
    everything = delivered(spark, first + earlier)
    backfill(wh, everything, EPIDEMIOLOGY, days=7)
    whole = Workspace.fresh(spark, "whole").warehouse
    load_bronze(whole, everything, EPIDEMIOLOGY)
    assert held(wh) == held(whole) and len(held(wh)) == 39
    reasons = [r.reason for r in wh.read(QUARANTINE_TABLE).collect()]
    assert sorted(reasons) == ["conflicting_duplicate", "conflicting_duplicate", "null_key"]


def test_failed_overwrite_keeps_the_table(spark):
    wh = Workspace.fresh(spark, "failing").warehouse
    wh.overwrite(spark.range(5), "numbers")
    with pytest.raises(Exception, match="made to fail"):
        wh.overwrite(spark.range(5).select(F.raise_error(F.lit("made to fail")).cast("bigint").alias("id")), "numbers")
    assert wh.read("numbers").count() == 5


def test_overwrite_that_fails_while_filling_keeps_the_table(spark, monkeypatch):
    wh = Workspace.fresh(spark, "filling").warehouse
    wh.overwrite(spark.range(5), "numbers")
    rename = wh.rename

    def broken(table, to):
        if to == "numbers" and "__new_" in table:
            raise OSError("disk full")
        rename(table, to)

    monkeypatch.setattr(wh, "rename", broken)
    with pytest.raises(OSError):
        wh.overwrite(spark.range(7), "numbers")
    assert wh.read("numbers").count() == 5
    monkeypatch.setattr(wh, "rename", rename)
    wh.overwrite(wh.read("numbers").select(F.col("id").alias("n"), (F.col("id") % 2).alias("p")), "numbers", ["p"])
    assert wh.read_by_name("numbers", ["n", "p"]).where("p = 1").count() == 2
    assert [t.name for t in spark.catalog.listTables(wh.database)] == ["numbers"]


def test_merge_reads_only_touched_partitions(spark):
    wh = Workspace.fresh(spark, "pruned").warehouse
    wh.overwrite(spark.range(7).select(F.col("id").alias("k"), F.lit("old").alias("v"), F.when(F.col("id") < 6, F.col("id")).alias("p")), "t", ["p"])
    # Files between the touched partitions are deliberately corrupted: who reads them fails.
    for path in Path(wh.location("t").removeprefix("file:")).glob("p=[1-4]/*.parquet"):
        path.write_bytes(b"no longer a table")
        path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
    source = spark.createDataFrame([(0, "new", 0), (9, "new", 5)], "k bigint, v string, p bigint")
    _, rows = wh.touched(wh.read("t"), source, ["p"])
    assert "dynamicpruning" in rows._jdf.queryExecution().executedPlan().toString()
    wh.merge("t", source, ["k", "p"], partition_by=["p"]).cleanup()
    wh.merge("t", source.where("k < 0").unionByName(spark.createDataFrame([(8, "new", None)], source.schema)), ["k", "p"], partition_by=["p"]).cleanup()
    held = wh.read("t", ["k", "v", "p"])
    assert {tuple(r) for r in held.where("p IN (0, 5) OR p IS NULL").collect()} == {
        (0, "new", 0), (5, "old", 5), (9, "new", 5), (6, "old", None), (8, "new", None)
    }
    with pytest.raises(Exception, match="parquet"):
        held.where("p = 3").collect()


def test_merge_leaves_other_partitions_alone(spark):
    wh = Workspace.fresh(spark, "merge").warehouse
    schema = "k string, v int, p int"
    wh.overwrite(spark.createDataFrame([("a", 1, 1), ("b", 2, 2), ("c", 3, 3), ("d", 4, None)], schema), "t", ["p"])
    files = lambda: {r.p: r.f for r in wh.read("t").select("p", F.input_file_name().alias("f")).collect()}
    before = files()
    source = spark.createDataFrame([("a", 10, 1), ("c", 30, 3), ("e", 50, None)], schema)
    wh.merge("t", source, ["k", "p"], partition_by=["p"]).cleanup()
    assert {tuple(r) for r in wh.read("t", ["k", "v", "p"]).collect()} == {("a", 10, 1), ("b", 2, 2), ("c", 30, 3), ("d", 4, None), ("e", 50, None)}
    assert files()[2] == before[2] and files()[1] != before[1]


def test_refresh_is_audited_after_publishing(spark, monkeypatch):
    wh = Workspace.fresh(spark, "audit").warehouse
    load_bronze(wh, delivered(spark, [(1, day(1), "AA", 1)]), EPIDEMIOLOGY)
    latest = delivered(spark, [(2, day(1), "AA", 5), (2, None, "AA", 1)], "latest")
    publish = wh.publish

    def broken(*args, **kwargs):
        raise OSError("disk full")

    monkeypatch.setattr(wh, "publish", broken)
    with pytest.raises(OSError):
        refresh_latest(wh, {"epidemiology": latest}, FEEDS)
    monkeypatch.setattr(wh, "publish", publish)
    assert held(wh) == {(day(1), "AA", 1)}
    refresh_latest(wh, {"epidemiology": latest}, FEEDS)
    assert held(wh) == {(day(1), "AA", 5)}
    log = [r.status for r in audit_log(wh).where("job = 'refresh_epidemiology'").orderBy("started_at").collect()]
    assert log == ["failed", "succeeded"]
    assert wh.read(QUARANTINE_TABLE).where("reason = 'null_key'").count() == 1


def test_csv_files_load_by_column_name(spark, tmp_path):
    # File contents made up for the test, with deliberate faults.
    files = {
        "2022-04-01.csv": "\ufeffdate,location_key,new_confirmed,new_deceased\r\n2022-03-01,AA,1,7\r\n\r\n2022-03-02,AA,2,\r\n,BB,3,\r\n",
        "2022-04-02.csv": 'note,new_confirmed,location_key,date\n"a, b",10,AA,2022-03-01\nx,many,AA,2022-03-02\nx,4.0,"CC",2022-03-02\nx,5,DD,2022/03/02\n',
        "2022-04-03.csv": "date,location_key\n",
        "2022-04-04.csv": "",
    }
    # The newest delivery is written first: the name tells the order, not the file's time.
    for name in sorted(files, reverse=True):
        (tmp_path / name).write_text(files[name], encoding="utf-8", newline="")
    wh = Workspace.fresh(spark, "csv").warehouse
    arrived = F.to_timestamp(F.regexp_extract("path", r"([0-9-]{10})\.csv$", 1))
    result = load_csv(wh, str(tmp_path), EPIDEMIOLOGY, delivered_at=arrived)
    assert held(wh) == {(day(0), "AA", 10), (day(1), "AA", 2), (day(1), "CC", 4)}
    assert (result.rows_inserted, result.rows_updated) == (3, 1)
    reasons = sorted((r.reason, r.location_key) for r in wh.read(QUARANTINE_TABLE).collect())
    assert reasons == [("bad_cell", "AA"), ("bad_cell", "DD"), ("null_key", "BB")]
    assert load_csv(wh, str(tmp_path / "2022-04-01.csv"), EPIDEMIOLOGY).mode == "merge"
    assert held(wh) == {(day(0), "AA", 1), (day(1), "AA", 2), (day(1), "CC", 4)}


def test_each_broken_rule_is_counted_during_the_load(spark):
    wh = Workspace.fresh(spark, "rules").warehouse
    rows = [(1, day(1), "AA", 1), (1, None, "AA", 1), (1, day(2), None, 1), (1, day(2), None, 2), (1, day(1), "AA_BBB_00001", 1)]
    result = load_bronze(wh, delivered(spark, rows), EPIDEMIOLOGY)
    logged = audit_log(wh).first()
    assert logged.violations == {"date_null": 1, "location_key_null": 2, "location_key_length": 1}
    assert result.rows_quarantined == logged.rows_quarantined == 3 and logged.rows_read == 5


def test_merge_replaces_rows_of_keys_with_spaces(spark):
    wh = Workspace.fresh(spark, "spaces").warehouse
    keys = [" XH", "XH", "xa ", "a b", "it's", "a:b", "a%b"]
    wh.overwrite(spark.createDataFrame([(k, 1, 1) for k in keys], "k string, d int, v int"), "t", ["k"])
    newer = spark.createDataFrame([(k, 1, 2) for k in keys], "k string, d int, v int")
    wh.merge("t", newer, ["d", "k"], partition_by=["k"], columns=["k", "d", "v"])
    assert sorted(map(tuple, wh.read("t", ["k", "d", "v"]).collect())) == sorted((k, 1, 2) for k in keys)
    assert wh.read_by_name("t", ["k"]).count() == len(keys)


def test_only_a_table_that_exists_is_replaced_by_renaming(spark, monkeypatch):
    wh, renamed, rename = Workspace.fresh(spark, "renamed").warehouse, [], Warehouse.rename
    monkeypatch.setattr(Warehouse, "rename", lambda self, table, to: renamed.append(to) or rename(self, table, to))
    rows = lambda v: spark.createDataFrame([(k, 1, v) for k in (" XH", "XH", "a%b")], "k string, d int, v int")
    with pytest.raises(Exception, match="made to fail"):
        wh.overwrite(rows(0).withColumn("v", F.raise_error(F.lit("made to fail")).cast("int")), "t", ["k"])
    assert not wh.exists("t")
    wh.overwrite(rows(1), "t", ["k"])
    assert renamed == []
    wh.overwrite(rows(2), "t", ["k"])
    assert len(renamed) == 2
    wh.merge("t", rows(3), ["d", "k"], partition_by=["k"], columns=["k", "d", "v"])
    assert sorted(map(tuple, wh.read("t", ["k", "d", "v"]).collect())) == [(" XH", 1, 3), ("XH", 1, 3), ("a%b", 1, 3)]


def test_rows_of_one_file_conflict_across_editions(spark):
    wh = Workspace.fresh(spark, "editions").warehouse
    rows = delivered(spark, [(1, day(0), "AA", 1)]).unionByName(delivered(spark, [(1, day(0), "AA", 1), (1, day(1), "AA", 2)], "latest"))
    load_bronze(wh, rows, EPIDEMIOLOGY, editions=("full", "latest"))
    assert held(wh) == {(day(1), "AA", 2)}
    assert [r.reason for r in wh.read(QUARANTINE_TABLE).collect()] == ["conflicting_duplicate"] * 2

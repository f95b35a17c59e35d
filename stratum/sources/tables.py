"""Catalog tables: declare, read, overwrite and merge into partitioned Parquet tables.

All writes go through Spark's own writers.  A merge never writes into a table
while reading it: merged rows are first staged to a fresh directory under the
warehouse root, so a failing job leaves the target untouched, and then
published.  When the table's partition columns are part of the merge key, a
row cannot change partition, so only the partitions the source touches are
read and rewritten (dynamic partition overwrite); files of other partitions
stay as they were.

This gives up the atomic commit of a transactional table format: it assumes
one writer per table, and a crash while publishing can leave some partitions
rewritten and others not.  The staged copy stays in place until publishing
succeeds, so a rerun (upserts are idempotent) repairs it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import all_of, any_key_null
from ..operators.upsert import Assignment, upsert


@contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    """Set a session option for the duration of a block, then restore it."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


@contextmanager
def listing(spark: SparkSession):
    """List a table's directories with a few tasks for each core, not with one for each directory."""
    tasks = 4 * spark.sparkContext.defaultParallelism
    with session_conf(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(tasks)):
        yield


@contextmanager
def partitioned_write(spark: SparkSession):
    """Settings for writing a table with many partition directories.

    Writes are rebalanced on the partition columns, and adaptive execution sizes the tasks. A
    directory costs a task more than its bytes do, so tasks may be smaller than for other work.
    """
    with listing(spark), session_conf(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k"):
        yield


def storage_order(columns: Sequence[str], partition_by: Sequence[str]) -> list[str]:
    """Column order of a partitioned table on disk: partition columns last."""
    return [c for c in columns if c not in partition_by] + list(partition_by)


def read_stored(spark: SparkSession, paths: str | list[str], schema: T.StructType, partition_by: Sequence[str] = (), **options: str) -> DataFrame:
    """Read table directories with the declared schema, columns in declared order.

    Passing the schema keeps partition values typed as declared: a key such as ``'007'`` or ``'NA'`` stays text.
    """
    by_name = {f.name: f for f in schema.fields}
    stored = T.StructType([by_name[c] for c in storage_order(schema.names, partition_by)])
    with listing(spark):
        return spark.read.options(**options).schema(stored).parquet(*([paths] if isinstance(paths, str) else paths)).select(*schema.names)


def _ddl_type(dt: T.DataType) -> str:
    return dt.simpleString()


class Warehouse:
    """A catalog database whose files live under one root directory.

    ``root`` should be shared storage every executor can reach; the database
    location, staging directories and checkpoints all live below it.
    """

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self._staged: set[str] = set()

    # -- naming and catalog ------------------------------------------------
    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def ensure_database(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/{self.database}.db'"
        )

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(table, self.database)

    def declare(self, table: str, schema: T.StructType, partition_by: Sequence[str] = ()) -> None:
        """Create the database and an empty typed table if they are missing.

        Declaring again changes nothing and keeps existing rows.
        """
        self.ensure_database()
        cols = ", ".join(f"`{f.name}` {_ddl_type(f.dataType)}" for f in schema.fields)
        parts = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_by)})" if partition_by else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({cols}) USING parquet{parts}")

    def columns(self, table: str) -> list:
        """Catalog column entries (name, dataType, isPartition) in storage order."""
        return self.spark.catalog.listColumns(table, self.database)

    def location(self, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").where(F.col("col_name") == "Location")
        return rows.select("data_type").first()[0]

    def is_empty(self, table: str) -> bool:
        """True when the table is missing or holds no row."""
        if not self.exists(table):
            return True
        with listing(self.spark):
            return self.spark.table(self.name(table)).isEmpty()

    def drop(self, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")

    # -- reads ---------------------------------------------------------------
    def read(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read a table, columns in the given (declared) order.

        A partitioned table is opened at its catalog location with its
        catalog schema, so its files are listed once, here, rather than at
        every action on the result.
        """
        cat = self.spark.table(self.name(table))
        parts = [c.name for c in self.columns(table) if c.isPartition]
        if parts:
            with listing(self.spark):
                df = self.spark.read.schema(cat.schema).parquet(self.location(table))
        else:
            df = cat
        return df.select(*columns) if columns else df

    def read_by_name(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read a table through the catalog by its name."""
        df = self.spark.table(self.name(table))
        return df.select(*columns) if columns else df

    def read_path(self, path: str, schema: T.StructType, partition_by: Sequence[str] = ()) -> DataFrame:
        """Open a table's directory with the declared schema."""
        return read_stored(self.spark, path, schema, partition_by)

    # -- writes --------------------------------------------------------------
    def overwrite(self, df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> None:
        """Replace the table's rows and schema (a full load).

        The rows are written once: to the table itself if it is missing, else to a new one that then takes the
        name. A load that fails on the way leaves the old table as it was, or none. Output is rebalanced on the
        partition columns so each partition gets few, reasonably sized files; adaptive execution splits oversized ones.
        """
        self.ensure_database()
        run = uuid.uuid4().hex[:12]
        replaced = self.exists(table)
        new, old = (f"{table}__new_{run}", f"{table}__old_{run}") if replaced else (table, None)
        self.declare(new, df.schema, partition_by)
        try:
            self.publish(df, new, partition_by, dynamic=False)
            if replaced:
                self.rename(table, old)
                try:
                    self.rename(new, table)
                except BaseException:
                    self.rename(old, table)
                    raise
        except BaseException:
            self.drop(new)
            raise
        if replaced:
            self.drop(old)

    def rename(self, table: str, to: str) -> None:
        """Give a table another name.

        The catalog then holds folders of partition values with spaces or escaped characters under names that are
        escaped once more. They are set right, or a merge would add files beside the old ones.
        """
        self.spark.sql(f"ALTER TABLE {self.name(table)} RENAME TO {self.name(to)}")
        if not any(c.isPartition for c in self.columns(to)):
            return
        folders = self.spark.sql(f"SHOW PARTITIONS {self.name(to)}").where("partition RLIKE '[^A-Za-z0-9_=/.-]'").collect()
        root = self.location(to) if folders else ""
        text = lambda value: "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        for (folder,) in folders:
            pairs = [part.split("=", 1) for part in folder.split("/")]
            values = ", ".join(f"`{unquote(column)}` = {text(unquote(value))}" for column, value in pairs)
            self.spark.sql(f"ALTER TABLE {self.name(to)} PARTITION ({values}) SET LOCATION {text(f'{root}/{folder}')}")

    def overwrite_at(self, df: DataFrame, table: str, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` as an external table at ``path``, replacing what was there."""
        self.ensure_database()
        out = df.hint("rebalance", *partition_by) if partition_by else df
        writer = out.write.mode("overwrite").format("parquet").option("path", path)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with partitioned_write(self.spark):
            writer.saveAsTable(self.name(table))

    def append(self, df: DataFrame, table: str) -> None:
        self.ensure_database()
        if self.exists(table):
            cols = self.spark.table(self.name(table)).columns
            df.select(*cols).write.insertInto(self.name(table))
        else:
            df.write.format("parquet").saveAsTable(self.name(table))

    def staging_path(self, label: str) -> str:
        path = f"{self.root}/_staging/{label}-{uuid.uuid4().hex[:12]}"
        self._staged.add(path)
        return path

    def stage(self, df: DataFrame, label: str) -> tuple[str, DataFrame]:
        """Write ``df`` to a fresh staging directory and read it back.

        This cuts the lineage (the staged copy survives lost executors) and
        lets a table be rewritten from rows that were computed from it.
        """
        path = self.staging_path(label)
        df.write.parquet(path)
        staged = self.spark.read.schema(df.schema).parquet(path)
        return path, staged

    def remove_staged(self, path: str) -> None:
        """Delete a staging directory this warehouse created."""
        if path not in self._staged:
            raise ValueError("only staging directories of this run can be removed")
        jvm = getattr(self.spark, "_jvm", None)
        if jvm is None:
            return
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark._jsc.hadoopConfiguration())
        fs.delete(hpath, True)

    def publish(self, staged: DataFrame, table: str, partition_by: Sequence[str] = (), *, dynamic: bool) -> None:
        """Insert staged rows into the table, replacing its data.

        With ``dynamic`` only the partitions present in ``staged`` are
        replaced; otherwise the whole table is.
        """
        cols = self.spark.table(self.name(table)).columns
        out = staged.select(*cols)
        if partition_by:
            out = out.hint("rebalance", *partition_by)
        mode = "dynamic" if dynamic else "static"
        with session_conf(self.spark, "spark.sql.sources.partitionOverwriteMode", mode), partitioned_write(self.spark):
            out.write.insertInto(self.name(table), overwrite=True)

    def touched(self, target: DataFrame, source: DataFrame, partition_by: Sequence[str]) -> tuple[str, DataFrame]:
        """The target's rows in partitions that the source touches, and the staged table that picks them.

        The source's partition values become a small table, joined by plain equality and filtered to their
        own range. For such a join Spark looks up the values before it scans the target and reads their
        partitions alone, however far apart they lie. NULL equals nothing, so rows with a NULL partition
        value are picked apart, and only if the source has some.
        """
        path, values = self.stage(source.select(*partition_by).distinct(), "partitions")
        ends = values.agg(*[f(p).alias(f"{n}_{p}") for p in partition_by for n, f in (("low", F.min), ("high", F.max))]).first()
        inside = all_of([F.col(p).between(F.lit(ends[f"low_{p}"]), F.lit(ends[f"high_{p}"])) for p in partition_by])
        rows = target.join(values.where(inside), list(partition_by), "left_semi").select(*target.columns)
        nulls = values.where(any_key_null(list(partition_by)))
        if not nulls.isEmpty():
            some = target.where(any_key_null(list(partition_by)))
            rows = rows.unionByName(some.join(nulls, all_of([some[p].eqNullSafe(nulls[p]) for p in partition_by]), "left_semi"))
        return path, rows

    def stage_merge(
        self,
        table: str,
        source: DataFrame,
        on: Sequence[str],
        update: Assignment = None,
        insert: Assignment = None,
        partition_by: Sequence[str] = (),
        *,
        columns: Sequence[str] | None = None,
        carry: Sequence[str] = (),
        target: DataFrame | None = None,
        stored: bool = False,
    ) -> "StagedMerge":
        """Compute an upsert into a table and stage it, without publishing.

        ``target`` defaults to the table read by name; pass a frame read by
        path to merge into a table opened by its directory.  With ``stored``
        the source comes straight from files, such as a staged copy, and is
        not written once more to be read twice.  The staged rows
        carry an ``_action`` column ('kept', 'updated', 'inserted') and the
        ``carry`` columns, for counting.
        """
        if target is None:
            target = self.read(table, columns)
        elif columns:
            target = target.select(*columns)
        prune = bool(partition_by) and set(partition_by) <= set(on)
        extra = []
        if prune:
            # The source is needed twice (its partition values, then the
            # join); stage it once rather than computing it twice.
            if not stored:
                src_path, source = self.stage(source, f"{table}_source")
                extra.append(src_path)
            values_path, target = self.touched(target, source, partition_by)
            extra.append(values_path)
        merged = upsert(target, source, on, update, insert, action_col="_action", carry=carry)
        path, staged = self.stage(merged, table)
        return StagedMerge(self, table, path, staged, tuple(partition_by), prune, extra)

    def merge(self, table: str, source: DataFrame, on: Sequence[str], update: Assignment = None,
              insert: Assignment = None, partition_by: Sequence[str] = (), **kw) -> "StagedMerge":
        """Upsert ``source`` into a table and publish the result."""
        staged = self.stage_merge(table, source, on, update, insert, partition_by, **kw)
        staged.publish()
        return staged


class StagedMerge:
    """Merged rows waiting in a staging directory to replace a table's data."""

    def __init__(self, warehouse: Warehouse, table: str, path: str, rows: DataFrame,
                 partition_by: tuple[str, ...], dynamic: bool, extra_paths: list[str] | None = None):
        self.warehouse = warehouse
        self.table = table
        self.path = path
        self.rows = rows
        self.partition_by = partition_by
        self.dynamic = dynamic
        self.extra_paths = extra_paths or []

    def publish(self) -> None:
        self.warehouse.publish(self.rows, self.table, self.partition_by, dynamic=self.dynamic)

    def counts(self, applied_col: str | None = None) -> dict:
        """Inserted keys and updated rows of the merge.

        With ``applied_col`` (settled rows per source key) a key updated by
        several files counts once per file, as sequential upserts would.
        """
        a = F.col("_action")
        if applied_col:
            upd = F.sum(
                F.when(a == "updated", F.col(applied_col)).when(a == "inserted", F.col(applied_col) - 1).otherwise(0)
            )
        else:
            upd = F.count_if(a == "updated")
        row = self._count_row(a, upd)
        return {"inserted": row["inserted"], "updated": int(row["updated"] or 0), "kept": row["kept"]}

    def _count_row(self, a, upd):
        return self.rows.agg(
            F.count_if(a == "inserted").alias("inserted"), upd.alias("updated"), F.count_if(a == "kept").alias("kept")
        ).first()

    def cleanup(self) -> None:
        for p in [self.path, *self.extra_paths]:
            self.warehouse.remove_staged(p)

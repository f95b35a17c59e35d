"""Bronze jobs: load a feed's files into its typed table and keep it current.

``load_bronze`` loads the full edition: it declares the table if missing,
sets aside rows that cannot be loaded, and then either overwrites the table
(when it is missing or empty) or upserts into it.  ``refresh_latest`` applies
the latest-edition files of every feed to tables that must already exist,
rewriting only the partitions those files touch.

Both reduce the sequence of delivered files to one row per key with the
grouped aggregations of :mod:`stratum.operators.resolve`, then write once.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ..feeds import FILE_COLUMNS, bronze_table_name
from ..functions.columns import any_key_null
from ..operators.contract import broken_rules
from ..operators.resolve import file_keys, normalized, resolve_keys, settle_files
from ..sources.csv_lines import read_csv_files
from ..sources.releases import Releases
from ..sources.tables import StagedMerge, Warehouse
from ..spec import TableSpec
from .audit import audited

QUARANTINE_TABLE = "quarantine"


def _set_aside(rows: DataFrame, spec: TableSpec, feed: str, reason: str) -> DataFrame:
    """Rows in the columns of the quarantine table."""
    date = F.col("date") if "date" in spec.key_names else F.lit(None).cast("date")
    return rows.select(
        F.lit(feed).alias("feed"), "file_id", date.alias("date"), "location_key", F.lit(reason).alias("reason")
    )


def _settle_once(warehouse: Warehouse, rows: DataFrame, spec: TableSpec, kept: list[str]) -> tuple[list[str], DataFrame, DataFrame]:
    """Settle and resolve a feed's files and stage the result, as the load, its counts and the quarantine all use it.

    Returns the staging paths, one row per key as :func:`~stratum.operators.resolve.resolve_keys` makes it, and the
    conflicts of :func:`~stratum.operators.resolve.settle_files`. These are few and staged on their own, so
    that looking for their rows needs no shuffle of the feed.
    """
    keys = spec.key_names
    files = file_keys(normalized(rows, spec), keys, spec.measure_names, whole_files=True)
    path, held = warehouse.stage(resolve_keys(files, keys, spec.updated, kept, usable=F.col("uniform")), f"{spec.name}_settled")
    refused = held.where(F.size("refused") > 0).select(*keys, F.inline("refused"))
    refused_path, conflicts = warehouse.stage(refused, f"{spec.name}_conflicts")
    return [path, refused_path], held.where("applied_rows > 0").drop("refused"), conflicts


def quarantine_rows(rows: DataFrame, spec: TableSpec, feed: str | None = None, conflicts: DataFrame | None = None) -> DataFrame:
    """Rows of a feed that cannot be loaded, with the reason.

    ``null_key`` when a key part is NULL; otherwise ``conflicting_duplicate``
    when the row's file holds another row with the same key and a differing
    value.  One row per distinct quarantined row per file: feed, file_id,
    date (NULL for dimensions), location_key, reason.  NaN counts as NULL, so
    NaN values alone never quarantine a row.  ``conflicts`` are those of the
    settled rows, if known.
    """
    feed = feed or spec.name
    rows = normalized(rows, spec)
    keys = spec.key_names
    whole = [*FILE_COLUMNS, *keys, *spec.measure_names]
    nulls = _set_aside(rows.where(any_key_null(keys)).select(*whole).distinct(), spec, feed, "null_key")
    if conflicts is None:
        _, conflicts = settle_files(rows, keys, spec.measure_names)
    conflicting = rows.join(conflicts.select("file_id", *keys), ["file_id", *keys], "left_semi")
    return nulls.unionByName(_set_aside(conflicting.select(*whole).distinct(), spec, feed, "conflicting_duplicate"))


def quarantine(warehouse: Warehouse, rows: DataFrame, spec: TableSpec, conflicts: DataFrame | None = None) -> int:
    """Append the rows that cannot be loaded to the quarantine table; returns how many."""
    counted = Observation()
    warehouse.append(quarantine_rows(rows, spec, conflicts=conflicts).observe(counted, F.count(F.lit(1)).alias("n")), QUARANTINE_TABLE)
    return counted.get["n"]


@dataclass
class LoadResult:
    table: str
    rows_read: int
    rows_inserted: int
    rows_updated: int
    rows_quarantined: int = 0
    mode: str = "overwrite"


def load_bronze(
    warehouse: Warehouse,
    rows: DataFrame,
    spec: TableSpec,
    *,
    editions: tuple[str, ...] = ("full",),
    force_full: bool = False,
    job: str | None = None,
    table: str | None = None,
    write_quarantine: bool = True,
) -> LoadResult:
    """Load a feed's files into its bronze table.

    Files apply in delivery order; repeats count once; NULL-key rows and keys
    with conflicting rows in a file are quarantined.  A missing or empty
    target (or ``force_full``) is overwritten, rows and schema; otherwise the
    rows are upserted by key, updating the spec's update list and inserting
    every column.  Appends one audit row, also on failure; it tells how many rows break each rule of the
    feed's contract.
    """
    table = table or bronze_table_name(spec.name)
    keys = spec.key_names
    with audited(warehouse, job or table) as rec:
        if not force_full:
            warehouse.declare(table, spec.schema(), spec.partition_by)
        inp = rows.where(F.col("edition").isin(*editions))
        seen = Observation()
        # The rules are counted while the load reads its rows, not by another scan.
        broken = broken_rules(spec)
        inp = inp.observe(seen, F.count(F.lit(1)).alias("rows_read"), *[F.count_if(c).alias(rule) for rule, c in broken.items()])
        settled_paths, state, conflicts = _settle_once(warehouse, inp, spec, spec.kept)
        if write_quarantine:
            rec.rows_quarantined = quarantine(warehouse, rows.where(F.col("edition").isin(*editions)), spec, conflicts)
        if force_full or warehouse.is_empty(table):
            wrote = Observation()
            out = state.observe(
                wrote, F.count(F.lit(1)).alias("keys"), F.sum("applied_rows").alias("applied")
            )
            warehouse.overwrite(out.select(*spec.column_names), table, spec.partition_by)
            m = wrote.get
            inserted, updated, mode = m["keys"], int(m["applied"] or 0) - m["keys"], "overwrite"
        else:
            staged = warehouse.merge(
                table,
                state.select(*spec.column_names, "applied_rows"),
                keys,
                update=spec.updated,
                insert=None,
                partition_by=spec.partition_by,
                columns=spec.column_names,
                carry=["applied_rows"],
                stored=True,
            )
            c = staged.counts("applied_rows")
            staged.cleanup()
            inserted, updated, mode = c["inserted"], c["updated"], "merge"
        for path in settled_paths:
            warehouse.remove_staged(path)
        rec.rows_read = seen.get["rows_read"]
        rec.violations = {rule: seen.get[rule] for rule in broken}
        rec.rows_inserted, rec.rows_updated = inserted, updated
    return LoadResult(table, rec.rows_read, inserted, updated, rec.rows_quarantined or 0, mode)


def load_csv(
    warehouse: Warehouse, path: str | list[str], spec: TableSpec, *, delivered_at: Column | None = None, **options
) -> LoadResult:
    """Load CSV files into their bronze table, as :func:`load_bronze` loads parsed rows.

    A row with a cell that fails its type is not loaded, so that it blanks no
    good value; it is quarantined as ``bad_cell``, once for each line.
    ``delivered_at`` is that of :func:`~stratum.sources.csv_lines.read_csv_files`;
    ``options`` go to :func:`load_bronze`.
    """
    rows = read_csv_files(warehouse.spark, path, spec, delivered_at=delivered_at)
    result = load_bronze(warehouse, rows.where("NOT failed").drop("failed"), spec, **options)
    if options.get("write_quarantine", True):
        warehouse.append(_set_aside(rows.where("failed"), spec, spec.name, "bad_cell"), QUARANTINE_TABLE)
    return result


@dataclass
class RefreshOutcome:
    feed: str
    rows_updated: int
    rows_inserted: int
    rows_quarantined: int
    rows_after: int
    touched_path: str | None = None


def load_or_merge(warehouse: Warehouse, df: DataFrame, table: str, spec: TableSpec, *,
                  update=None, insert=None) -> str:
    """Overwrite a missing or empty table with ``df``, else upsert ``df`` into it by key.

    Returns ``'overwrite'`` or ``'merge'``.
    """
    if warehouse.is_empty(table):
        warehouse.overwrite(df.select(*spec.column_names), table, spec.partition_by)
        return "overwrite"
    staged = warehouse.merge(
        table, df, spec.key_names, update=update if update is not None else spec.updated, insert=insert,
        partition_by=spec.partition_by, columns=spec.column_names,
    )
    staged.cleanup()
    return "merge"


def stage_refresh(
    warehouse: Warehouse, rows: DataFrame, spec: TableSpec, *, table: str | None = None, target: DataFrame | None = None
) -> tuple[StagedMerge, dict, DataFrame]:
    """Compute and stage one feed's latest-edition refresh, without publishing.

    Returns the staged merge, its counts and the conflicts of the files, which can be read until the merge is cleaned up.

    Unless ``target`` is given, the table is opened by its storage directory and must exist.  A new key
    gets the keys and the refresh insert list, other measures NULL; an
    existing key takes the update list from its last applied row.
    """
    table = table or bronze_table_name(spec.name)
    if target is None:
        if not warehouse.exists(table):
            raise RuntimeError(f"refresh target {warehouse.name(table)} does not exist")
        target = warehouse.read_path(warehouse.location(table), spec.schema(), spec.partition_by)
    keys = spec.key_names
    latest = rows.where(F.col("edition") == "latest")
    seen = Observation()
    latest = latest.observe(
        seen, F.count(F.lit(1)).alias("rows_read"), F.count_if(any_key_null(keys)).alias("null_keys")
    )
    settled_paths, source, conflicts = _settle_once(warehouse, latest, spec, [])
    staged = warehouse.stage_merge(
        table,
        source.select(*keys, *spec.updated, "applied_rows"),
        keys,
        update=spec.updated,
        insert=keys + spec.inserted_on_refresh,
        partition_by=spec.partition_by,
        columns=spec.column_names,
        carry=["applied_rows"],
        target=target,
        stored=True,
    )
    staged.extra_paths += settled_paths
    counts = staged.counts("applied_rows")
    set_aside = conflicts.agg(F.sum("rows_in_file")).first()[0] or 0
    m = seen.get
    counts["rows_read"] = m["rows_read"]
    counts["quarantined"] = int(m["null_keys"]) + int(set_aside)
    return staged, counts, conflicts


def refresh_latest(
    warehouse: Warehouse,
    feeds: dict[str, DataFrame],
    specs: dict[str, TableSpec],
    *,
    together: bool = True,
    job_prefix: str = "refresh_",
    keep_touched: bool = False,
    releases: Releases | None = None,
) -> list[RefreshOutcome]:
    """Apply every latest-edition file of each feed to its bronze table.

    With ``together`` all feeds are computed and staged before any table is
    published, so a failure in one feed leaves every table as it was, and the
    tables change one after the other at the end.  With ``releases`` the tables are those of its current
    release, and all change in one step, with the next release.  Rows set aside go to the quarantine
    table.  Appends one audit row per feed.  With
    ``keep_touched`` the keys each feed inserted or updated are written next
    to the staged data (``touched_path``) for incremental downstream builds.
    """
    staged: list[tuple[str, StagedMerge, dict, DataFrame]] = []
    touched = {}
    outcomes = []
    release = releases.current() if releases else None

    def finish(feed: str, sm: StagedMerge) -> None:
        if keep_touched:
            touched[feed] = warehouse.staging_path(f"touched_{feed}").replace("/_staging/", "/_touched/")
            sm.rows.where(F.col("_action") != "kept").select(*specs[feed].key_names).write.parquet(touched[feed])
        if not releases:
            sm.publish()

    # An audit row closes when its job does: after publishing.
    with ExitStack() as refresh:
        for feed, rows in feeds.items():
            with ExitStack() as alone:
                rec = (refresh if together else alone).enter_context(audited(warehouse, f"{job_prefix}{feed}"))
                target = release.read(bronze_table_name(feed), specs[feed]) if release else None
                sm, counts, conflicts = stage_refresh(warehouse, rows, specs[feed], target=target)
                rec.rows_read, rec.rows_inserted, rec.rows_updated = counts["rows_read"], counts["inserted"], counts["updated"]
                staged.append((feed, sm, counts, conflicts))
                if not together:
                    finish(feed, sm)
        if together:
            for feed, sm, *_ in staged:
                finish(feed, sm)
        if releases:
            release = releases.publish({bronze_table_name(f): (sm.rows.select(*specs[f].column_names), specs[f]) for f, sm, *_ in staged})
        for feed, sm, _, conflicts in staged:
            latest = feeds[feed].where(F.col("edition") == "latest")
            warehouse.append(quarantine_rows(latest, specs[feed], conflicts=conflicts), QUARANTINE_TABLE)
            sm.cleanup()
    for feed, sm, counts, _ in staged:
        table = bronze_table_name(feed)
        after = (release.read(table, specs[feed]) if release else warehouse.read(table)).count()
        outcomes.append(
            RefreshOutcome(feed, counts["updated"], counts["inserted"], counts["quarantined"], after, touched.get(feed))
        )
    return outcomes

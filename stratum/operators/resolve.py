"""Turning delivered files into one current row per key.

Feeds arrive as many files; the same key is restated by later files, and a
single file may repeat a row or, worse, carry two different rows for one key.
Applying the files one at a time, in delivery order, as keyed upserts gives
the current table.  That sequential process collapses into two grouped
aggregations, which is how it runs here:

1. :func:`settle_files` groups by ``(file, key)``.  Whole-row repeats inside
   a file count once; a key with differing rows in one file is set aside for
   that file.
2. :func:`resolve_keys` groups by key.  The measures a later row updates come
   from the last applied row (``max_by`` on the delivery order); the measures
   a later row does not touch come from the row that first inserted the key
   (``min_by``).

Hardly any row repeats another one, so grouping before a shuffle would save nothing but cost sorting
and spilling.  Rows are therefore dealt out by key first, as delivered; both aggregations and joins on
the key then find what they need in the same task.  Until then a row's measures travel as one column,
``row``: code for dozens of columns grows too long for the JVM to compile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..feeds import FILE_COLUMNS
from ..functions.columns import all_of, any_key_null, delivery_order, no_key_null, with_nan_as_null
from ..spec import TableSpec


def normalized(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Feed rows with NaN counted as NULL in the double measures."""
    return with_nan_as_null(rows, spec.double_measures())


def null_key_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.where(any_key_null(keys))


def packed(rows: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """The file columns, the keys and, as one column ``row``, the measures."""
    return rows.select(*FILE_COLUMNS, *keys, F.struct(*measures).alias("row"))


def file_keys(rows: DataFrame, keys: list[str], measures: list[str], *, whole_files: bool = False) -> DataFrame:
    """One packed row per ``(file, key)``, with ``rows_in_file`` and whether these are ``uniform``.

    A file with rows of several editions or deliveries counts as one file for each of them or, with ``whole_files``, as
    one in which such rows differ.
    """
    dealt = packed(rows.where(no_key_null(keys)), keys, measures).repartition(*keys)
    marks = FILE_COLUMNS[1:] if whole_files else []
    # Keys come first, so that the order also serves to group by key alone.
    grouped = dealt.groupBy(*keys, *[c for c in FILE_COLUMNS if c not in marks]).agg(
        *[f(c).alias(n + c) for c in [*marks, "row"] for n, f in (("", F.min), ("_most_", F.max))], F.count(F.lit(1)).alias("rows_in_file")
    )
    uniform = all_of([F.col(c).eqNullSafe(F.col(f"_most_{c}")) for c in [*marks, "row"]])
    return grouped.select(*FILE_COLUMNS, *keys, "row", "rows_in_file", uniform.alias("uniform"))


def settle_files(rows: DataFrame, keys: list[str], measures: list[str]) -> tuple[DataFrame, DataFrame]:
    """Reduce each file to at most one row per key.

    Returns ``(applied, conflicts)``.  ``applied`` has one row per
    ``(file, key)`` whose rows in that file are all equal (NULL equal to
    NULL), with the file columns, the keys, the measures and ``rows_in_file``.
    ``conflicts`` lists the ``(file, key)`` pairs whose rows differ, with
    their ``rows_in_file``.  Rows with
    a NULL key part appear in neither; see :func:`null_key_rows`.
    """
    files = file_keys(rows, keys, measures)
    applied = files.where("uniform").select(*FILE_COLUMNS, *keys, "row.*", "rows_in_file")
    return applied, files.where("NOT uniform").select(*FILE_COLUMNS, *keys, "rows_in_file")


def resolve_keys(
    files: DataFrame,
    keys: list[str],
    updated: list[str],
    kept: list[str],
    order: Column | None = None,
    first_eligible: Column | None = None,
    usable: Column | None = None,
) -> DataFrame:
    """Collapse packed rows to one row per key, as sequential upserts would.

    ``updated`` measures take the value of the last row in ``order``;
    ``kept`` measures take the value of the first row, among rows where
    ``first_eligible`` holds (all rows by default), and are NULL when no row
    is eligible.  Extra columns: ``applied_rows`` (settled rows of the key),
    ``last_file_id``, ``last_delivered_at`` and ``has_first``.

    With ``usable`` only rows where it holds are applied, and ``refused`` lists the others with their file
    columns and ``rows_in_file``; a key may then have no applied row.
    """
    order = order if order is not None else delivery_order()
    order = order if usable is None else F.when(usable, order)
    first_order = order if first_eligible is None else F.when(first_eligible, order)
    aggs = [
        F.count(order).alias("applied_rows"),
        F.max_by(F.struct("file_id", "delivered_at", "row"), order).alias("_last"),
        F.count(first_order).alias("_eligible"),
    ]
    if kept:
        aggs.append(F.min_by("row", first_order).alias("_first"))
    if usable is not None:
        aggs.append(F.collect_list(F.when(~usable, F.struct(*FILE_COLUMNS, "rows_in_file"))).alias("refused"))
    return files.groupBy(*keys).agg(*aggs).select(
        *keys,
        *[F.col(f"_last.row.{m}").alias(m) for m in updated],
        *[F.col(f"_first.{m}").alias(m) for m in kept],
        "applied_rows",
        F.col("_last.file_id").alias("last_file_id"),
        F.col("_last.delivered_at").alias("last_delivered_at"),
        (F.col("_eligible") > 0).alias("has_first"),
        *([] if usable is None else ["refused"]),
    )


def current_state(
    rows: DataFrame,
    spec: TableSpec,
    *,
    editions: tuple[str, ...] = ("full",),
    full_first: bool = False,
    kept_from: str | None = None,
) -> DataFrame:
    """One row per key: the table that applying the given editions leaves.

    With ``editions=("full",)`` this is a bronze load; with
    ``("full", "latest")`` and ``full_first=True`` it is a bronze load followed
    by a latest-edition refresh.  ``kept_from`` restricts which edition may
    supply the measures a later row never updates (a refresh inserts new keys
    without them).  Columns: the spec's keys and measures in declared order
    plus the bookkeeping columns of :func:`resolve_keys`.
    """
    rows = normalized(rows.where(F.col("edition").isin(*editions)), spec)
    eligible = None if kept_from is None else (F.col("edition") == kept_from)
    resolved = resolve_keys(
        file_keys(rows, spec.key_names, spec.measure_names).where("uniform"),
        spec.key_names,
        spec.updated,
        spec.kept,
        order=delivery_order(full_first=full_first),
        first_eligible=eligible,
    )
    return resolved.select(
        *spec.column_names, "applied_rows", "last_file_id", "last_delivered_at", "has_first"
    )


def bronze_state(rows: DataFrame, spec: TableSpec, *, with_refresh: bool = True) -> DataFrame:
    """The bronze table of a feed, keys and measures in declared order.

    ``with_refresh`` adds the latest-edition refresh on top of the full load.
    """
    if with_refresh:
        state = current_state(rows, spec, editions=("full", "latest"), full_first=True, kept_from="full")
    else:
        state = current_state(rows, spec, editions=("full",))
    return state.select(*spec.column_names)


def newest_per_key(rows: DataFrame, spec: TableSpec, edition: str = "latest") -> DataFrame:
    """Per key, the row of the last delivered file of ``edition`` holding it.

    Repeats in that file count once; a key whose rows differ in that file, or
    with a NULL key part, is left out.  Columns: keys and all measures.
    """
    rows = normalized(rows.where(F.col("edition") == edition), spec)
    keys = spec.key_names
    # A key is usable only when its newest file holds it without conflict, so conflicting files compete as well.
    last = file_keys(rows, keys, spec.measure_names).groupBy(*keys).agg(
        F.max_by(F.struct("uniform", "row"), delivery_order()).alias("_r")
    )
    return last.where("_r.uniform").select(*keys, *[F.col(f"_r.row.{m}").alias(m) for m in spec.measure_names])

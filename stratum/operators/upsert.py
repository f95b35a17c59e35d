"""Keyed upsert (``MERGE``) as a DataFrame operator.

Stock Parquet tables do not support ``MERGE INTO``, so the merge is computed
as a full outer join of target and source on the key columns, and the caller
persists the result (see :mod:`stratum.sources.tables`).  The rules are the
standard ``MERGE`` rules:

1. a matched row takes the source value, even when it is NULL;
2. rows only in the target are kept; there is no delete clause;
3. a NULL key never matches, so such a source row is inserted on every run;
4. two source rows matching one target row is an error;
5. duplicate target rows are each updated and stay duplicated;
6. the target's schema wins: extra source columns are ignored and a missing
   assigned column is an analysis error.

``update`` and ``insert`` are ``None`` (every target column, by name), a list
of column names (taken from the source by name) or a mapping from target
column to a ``Column`` expression over the source.  Columns not assigned keep
their target value on update and are NULL on insert.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import all_of, any_key_null

Assignment = None | Sequence[str] | Mapping[str, Column | str]

AMBIGUOUS_MESSAGE = "upsert: a target row is matched by more than one source row"


def _assignments(spec: Assignment, target_columns: list[str]) -> dict[str, Column]:
    if spec is None:
        return {c: F.col(c) for c in target_columns}
    if isinstance(spec, Mapping):
        out = {}
        for c, e in spec.items():
            if c not in target_columns:
                raise ValueError(f"upsert: {c!r} is not a target column")
            out[c] = F.expr(e) if isinstance(e, str) else e
        return out
    for c in spec:
        if c not in target_columns:
            raise ValueError(f"upsert: {c!r} is not a target column")
    return {c: F.col(c) for c in spec}


def _spread(df: DataFrame, on: Sequence[str]) -> Column:
    """A further key that deals rows with a NULL key, which match nothing, over all tasks."""
    return F.when(any_key_null(list(on)), F.xxhash64(*df.columns)).otherwise(F.lit(0).cast("bigint"))


def upsert(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    update: Assignment = None,
    insert: Assignment = None,
    *,
    action_col: str | None = None,
    check_ambiguous: bool = True,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Merge ``source`` into ``target`` on equal ``on`` columns.

    Returns the merged rows in the target's column order and types.  With
    ``action_col`` an extra string column tells for each row whether it was
    ``'kept'``, ``'updated'`` or ``'inserted'``.  ``carry`` names source
    columns passed through (NULL for kept rows), e.g. for audit counts.
    """
    on = list(on)
    tcols = target.columns
    types = dict(target.dtypes)
    upd = _assignments(update, tcols)
    ins = _assignments(insert, tcols)

    src_cols = [F.col(k).alias(f"__sk{i}") for i, k in enumerate(on)]
    src_cols += [e.alias(f"__u_{c}") for c, e in upd.items()]
    src_cols += [e.alias(f"__i_{c}") for c, e in ins.items()]
    src_cols += [F.col(c).alias(f"__c_{c}") for c in carry]
    src_cols.append(F.lit(True).alias("__s"))
    if check_ambiguous:
        # Partitioning the window by the join keys lets the join below reuse
        # the same shuffle, so the check costs a sort, not an exchange.
        src_cols.append(F.count(F.lit(1)).over(Window.partitionBy(*[F.col(k) for k in on], "__spread")).alias("__n"))
    s = source.withColumn("__spread", _spread(source, on)).select(*src_cols, F.col("__spread").alias("__s_spread"))
    t = target.withColumns({"__t": F.lit(True), "__spread": _spread(target, on)})

    cond = all_of([*[t[k] == s[f"__sk{i}"] for i, k in enumerate(on)], t["__spread"] == s["__s_spread"]])
    j = t.join(s, cond, "full_outer")

    matched = t["__t"].isNotNull() & s["__s"].isNotNull()
    source_only = t["__t"].isNull()
    if check_ambiguous:
        j = j.where(F.when(matched & (s["__n"] > 1), F.raise_error(F.lit(AMBIGUOUS_MESSAGE))).otherwise(F.lit(True)))

    out = []
    for c in tcols:
        on_update = s[f"__u_{c}"] if c in upd else t[c]
        on_insert = s[f"__i_{c}"] if c in ins else F.lit(None)
        out.append(
            F.when(matched, on_update).when(source_only, on_insert).otherwise(t[c]).cast(types[c]).alias(c)
        )
    if action_col:
        out.append(
            F.when(matched, F.lit("updated")).when(source_only, F.lit("inserted")).otherwise(F.lit("kept")).alias(action_col)
        )
    out += [s[f"__c_{c}"].alias(c) for c in carry]
    return j.select(*out)


def ambiguous_matches(target: DataFrame, source: DataFrame, on: Sequence[str]) -> DataFrame:
    """Target keys that two or more source rows would update.

    One row per such key with ``source_rows``, the number of matching source
    rows (whole-row repeats each counted).  Source keys absent from the target
    may repeat freely.  The source is pre-aggregated per key before the join,
    so a hot key never travels as more than one row per map task.
    """
    on = list(on)
    counts = source.groupBy(*on).agg(F.count(F.lit(1)).alias("source_rows")).where(F.col("source_rows") > 1)
    present = target.select(*on).where(all_of([F.col(k).isNotNull() for k in on])).distinct()
    return counts.join(present, on=on, how="left_semi").select(*on, "source_rows")


def outcome_counts(merged: DataFrame, action_col: str) -> DataFrame:
    """One row: how many merged rows were kept, updated and inserted."""
    a = F.col(action_col)
    return merged.agg(
        F.count_if(a == "kept").alias("rows_kept"),
        F.count_if(a == "updated").alias("rows_updated"),
        F.count_if(a == "inserted").alias("rows_inserted"),
    )

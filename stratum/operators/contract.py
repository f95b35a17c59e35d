"""Column contracts: conform rows to a declared schema and report violations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import any_key_null, any_of
from ..spec import TableSpec


def conform(df: DataFrame, spec: TableSpec, leading: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Conform rows to ``spec``.

    Returns ``(kept, removed)``.  ``kept`` has ``leading`` columns (as they
    are), then the spec's columns in declared order and types; a NaN measure
    becomes NULL; a column absent from the input takes its default, or NULL.
    Rows with a NULL key part are removed (they go to quarantine).  Keys are
    neither trimmed nor re-cased.
    """
    leading = leading or []
    cols = [F.col(c) for c in leading]
    for c in spec.columns:
        if c.name in df.columns:
            e = F.col(c.name).cast(c.data_type)
            if c.type == "double" and c.name not in spec.key_names:
                e = F.when(F.isnan(e), F.lit(None).cast("double")).otherwise(e)
        else:
            e = F.lit(c.default).cast(c.data_type)
        cols.append(e.alias(c.name))
    typed = df.select(*cols)
    bad = any_key_null(spec.key_names)
    return typed.where(~bad), typed.where(bad)


def broken_rules(spec: TableSpec, *, check_length: bool = True) -> dict[str, Column]:
    """For each rule of a contract, whether a row breaks it.

    Rules: ``date_null`` (daily tables), ``location_key_null``, ``location_key_length`` (longer than the
    declared maximum, counted in characters) and ``measure_nan`` (any double measure is NaN).
    """
    rules = {}
    for c in spec.keys:
        rules[f"{c.name}_null"] = F.col(c.name).isNull()
        if check_length and c.max_length is not None:
            rules[f"{c.name}_length"] = F.coalesce(F.char_length(F.col(c.name)) > c.max_length, F.lit(False))
    if spec.double_measures():
        rules["measure_nan"] = any_of([F.coalesce(F.isnan(F.col(m)), F.lit(False)) for m in spec.double_measures()])
    return rules


def violations(df: DataFrame, spec: TableSpec, *, check_length: bool = True) -> DataFrame:
    """Rule violations per row, exploded: one row per (input row, broken rule). The input is not changed."""
    told = [F.when(broken, F.lit(rule)) for rule, broken in broken_rules(spec, check_length=check_length).items()]
    return df.withColumn("rule", F.explode(F.array_compact(F.array(*told))))

"""Column expressions shared by the operators.

Everything here returns a built-in Spark ``Column``, so it stays inside
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: list[Column]) -> Column:
    """AND of a list of conditions (TRUE for an empty list)."""
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def any_of(conditions: list[Column]) -> Column:
    """OR of a list of conditions (FALSE for an empty list)."""
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def nan_to_null(name: str) -> Column:
    """A double column with NaN turned into NULL; other values unchanged."""
    c = F.col(name)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c).alias(name)


def with_nan_as_null(df, columns: list[str]):
    """Return ``df`` with NaN replaced by NULL in the given double columns."""
    if not columns:
        return df
    wanted = set(columns)
    return df.select(*[nan_to_null(c) if c in wanted else F.col(c) for c in df.columns])


def any_key_null(keys: list[str]) -> Column:
    return any_of([F.col(k).isNull() for k in keys])


def no_key_null(keys: list[str]) -> Column:
    return all_of([F.col(k).isNotNull() for k in keys])


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def delivery_order(*, full_first: bool = False) -> Column:
    """Sort key giving the order in which delivered files apply.

    Files apply by ``delivered_at`` then ``file_id``.  With ``full_first`` the
    whole full edition applies before any latest-edition file, which is the
    order of a bronze load followed by a snapshot refresh.
    """
    parts = []
    if full_first:
        parts.append(F.when(F.col("edition") == "full", F.lit(0)).otherwise(F.lit(1)).alias("edition_rank"))
    parts += [F.col("delivered_at"), F.col("file_id")]
    return F.struct(*parts)


def key_problems(key: Column) -> Column:
    """Array of format problems of a location key.

    'whitespace' when it starts or ends with a space, 'lowercase' when it
    holds a lower-case letter, 'over_10_chars' when it is longer than ten
    characters.
    """
    return F.filter(
        F.array(
            F.when(key.startswith(" ") | key.endswith(" "), F.lit("whitespace")),
            F.when(key.rlike(r"\p{Ll}"), F.lit("lowercase")),
            F.when(F.char_length(key) > 10, F.lit("over_10_chars")),
        ),
        lambda x: x.isNotNull(),
    )

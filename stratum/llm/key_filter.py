"""Keep rows that have no partner out of the shuffle of a join.

The keys of the small side set bits in a bitmap of fixed length, which is broadcast as a table of
64-bit words. Rows whose bit is not set have no partner for certain; only the others need the join.
Where the keys fill the bitmap, more rows are shuffled than need be; results don't change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: At most so many rows are broadcast, about 50 MB in an executor.
WORD_BITS = 20


def _matched(rows: DataFrame, keys: DataFrame, on: tuple[str, ...], how: str) -> DataFrame:
    hashed = f"xxhash64({', '.join(on)})"
    word = f"shiftrightunsigned({hashed}, {64 - WORD_BITS})"
    bit = f"shiftleft(1L, CAST({hashed} & 63 AS INT))"
    words = keys.groupBy(F.expr(word).alias("_word")).agg(F.bit_or(F.expr(bit)).alias("_bits"))
    return rows.join(F.broadcast(words), F.expr(f"{word} = _word AND (_bits & {bit}) <> 0"), how)


def perhaps_among(rows: DataFrame, keys: DataFrame, *on: str) -> DataFrame:
    """All rows whose columns ``on`` are found in ``keys``, and few others. Types must be equal on both sides."""
    return _matched(rows, keys, on, "left_semi")


def parted(rows: DataFrame, keys: DataFrame, *on: str) -> tuple[DataFrame, DataFrame]:
    """All rows in two parts: those whose columns ``on`` are not in ``keys`` for certain, and the others."""
    return _matched(rows, keys, on, "left_anti"), perhaps_among(rows, keys, *on)


def without(rows: DataFrame, keys: DataFrame, *on: str) -> DataFrame:
    """The rows whose columns ``on`` are not found in ``keys``, exactly. NULL equals nothing."""
    certain, suspects = parted(rows, keys, *on)
    return certain.unionByName(suspects.join(keys.select(*on), list(on), "left_anti"))

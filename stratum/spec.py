"""Declarative table specifications.

A :class:`TableSpec` says everything the loaders need to know about a table:
its key, its measure columns and their types, how it is partitioned on
disk, and which columns a keyed upsert updates or inserts.  The operators in
:mod:`stratum.operators` take these lists as plain arguments, so they work for
any table, not only the public-health feeds declared in :mod:`stratum.feeds`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

_TYPE_NAMES = {
    "date": T.DateType(),
    "string": T.StringType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "int": T.IntegerType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
}


def spark_type(name: str) -> T.DataType:
    """Map a short SQL type name to a Spark data type."""
    return _TYPE_NAMES[name]


@dataclass(frozen=True)
class ColumnSpec:
    """One column of a table contract.

    ``default`` is used when an input lacks the column entirely; ``max_length``
    enables the opt-in length check on string columns.
    """

    name: str
    type: str
    nullable: bool = True
    default: object = None
    max_length: int | None = None

    @property
    def data_type(self) -> T.DataType:
        return spark_type(self.type)


@dataclass(frozen=True)
class TableSpec:
    """A keyed table: keys first, then measures, in declared order.

    ``update`` lists the measures a later row overwrites on a key match; the
    other measures keep the value the key was first inserted with.
    ``refresh_insert`` lists the measures a snapshot refresh writes for a new
    key (the others stay NULL).  ``None`` means every measure.
    """

    name: str
    keys: tuple[ColumnSpec, ...]
    measures: tuple[ColumnSpec, ...]
    partition_by: tuple[str, ...] = ()
    update: tuple[str, ...] | None = None
    refresh_insert: tuple[str, ...] | None = None
    daily: bool = field(default=True)

    @property
    def key_names(self) -> list[str]:
        return [c.name for c in self.keys]

    @property
    def measure_names(self) -> list[str]:
        return [c.name for c in self.measures]

    @property
    def columns(self) -> tuple[ColumnSpec, ...]:
        return self.keys + self.measures

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def updated(self) -> list[str]:
        return list(self.update) if self.update is not None else self.measure_names

    @property
    def kept(self) -> list[str]:
        """Measures that keep their first value when a key is updated."""
        upd = set(self.updated)
        return [m for m in self.measure_names if m not in upd]

    @property
    def inserted_on_refresh(self) -> list[str]:
        if self.refresh_insert is not None:
            return list(self.refresh_insert)
        return self.updated

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.data_type, c.nullable) for c in self.columns])

    def type_of(self, column: str) -> str:
        for c in self.columns:
            if c.name == column:
                return c.type
        raise KeyError(column)

    def double_measures(self) -> list[str]:
        return [c.name for c in self.measures if c.type == "double"]

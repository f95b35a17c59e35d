"""Backfill a bronze table in consecutive date ranges, one upsert per range.

Each range's rows are resolved and upserted on their own; because the ranges
split the keys by date, the table after the last range equals one full load.
The dates of each finished range are recorded in a table, and what is left is
worked out from them: a stopped backfill resumes where it was, and dates that
arrived meanwhile outside the finished ranges are loaded too.  Each upsert
reads and rewrites only the date partitions of its range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..feeds import bronze_table_name
from ..sources.tables import Warehouse
from ..spec import TableSpec
from .bronze import QUARANTINE_TABLE, load_bronze, quarantine_rows

PROGRESS_TABLE = "backfill_progress"


def finished_ranges(warehouse: Warehouse, table: str) -> list[tuple[dt.date | None, dt.date | None]]:
    """First and last date of each finished range of a backfill into ``table``.

    Rows without a date are a range of their own, with NULL for both.
    """
    if not warehouse.exists(PROGRESS_TABLE):
        return []
    rows = warehouse.read(PROGRESS_TABLE).where(F.col("table_name") == table)
    return [tuple(r) for r in rows.select("range_start", "range_end").collect()]


def backfill(warehouse: Warehouse, rows: DataFrame, spec: TableSpec, *, days: int = 90,
             edition: str = "full", stop_after: int | None = None) -> int:
    """Load ``edition`` rows range by range, leaving out the dates of finished ranges.

    ``stop_after`` stops after that many ranges in this call (to pause a long
    backfill).  Conflicting rows and rows with a NULL key are quarantined.
    Returns the number of date ranges finished so far.
    """
    table = bronze_table_name(spec.name)
    rows = rows.where(F.col("edition") == edition)
    finished = finished_ranges(warehouse, table)

    def record(start: dt.date | None, end: dt.date | None) -> None:
        row = warehouse.spark.createDataFrame([(table, start, end)], "table_name string, range_start date, range_end date")
        warehouse.append(row, PROGRESS_TABLE)
        finished.append((start, end))

    if (None, None) not in finished:
        warehouse.append(quarantine_rows(rows.where(F.col("date").isNull()), spec), QUARANTINE_TABLE)
        record(None, None)
    ran = 0
    while stop_after is None or ran < stop_after:
        left = rows.where(F.col("date").isNotNull())
        for start, end in finished:
            if start is not None:
                left = left.where(~F.col("date").between(F.lit(start), F.lit(end)))
        first, last = left.agg(F.min("date"), F.max("date")).first()
        if first is None:
            break
        later = [start - dt.timedelta(days=1) for start, _ in finished if start is not None and start > first]
        end = min([first + dt.timedelta(days=days - 1), last, *later])
        part = rows.where(F.col("date").between(F.lit(first), F.lit(end)))
        load_bronze(warehouse, part, spec, editions=(edition,), job=f"backfill_{spec.name}_{first}")
        record(first, end)
        ran += 1
    return sum(start is not None for start, _ in finished)

"""Load audit: one row per job run, appended to an audit table.

A job wraps its work in :func:`audited`.  The row records the outcome, the
row counts the job reports and its timing; a failing job still writes its
row (status ``failed`` and the error message) and then re-raises.
"""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import types as T

from ..sources.tables import Warehouse

AUDIT_TABLE = "load_audit"

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("job", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_inserted", T.LongType()),
        T.StructField("rows_updated", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("duration_s", T.DoubleType()),
        T.StructField("error", T.StringType()),
        T.StructField("rows_quarantined", T.LongType()),
        T.StructField("violations", T.MapType(T.StringType(), T.LongType())),
    ]
)


@dataclass
class AuditRecord:
    job: str
    started_at: dt.datetime
    status: str = "running"
    rows_read: int | None = None
    rows_inserted: int | None = None
    rows_updated: int | None = None
    ended_at: dt.datetime | None = None
    error: str | None = None
    rows_quarantined: int | None = None
    violations: dict[str, int] | None = None

    def as_row(self) -> Row:
        ended = self.ended_at or dt.datetime.now(dt.timezone.utc)
        return Row(
            job=self.job,
            status=self.status,
            rows_read=self.rows_read,
            rows_inserted=self.rows_inserted,
            rows_updated=self.rows_updated,
            started_at=self.started_at,
            ended_at=ended,
            duration_s=(ended - self.started_at).total_seconds(),
            error=self.error,
            rows_quarantined=self.rows_quarantined,
            violations=self.violations,
        )


@contextmanager
def audited(warehouse: Warehouse, job: str):
    """Run a block as an audited job; yields the record to fill in."""
    rec = AuditRecord(job=job, started_at=dt.datetime.now(dt.timezone.utc))
    try:
        yield rec
        rec.status = "succeeded"
    except BaseException as e:
        rec.status = "failed"
        rec.error = f"{type(e).__name__}: {e}"
        raise
    finally:
        rec.ended_at = dt.datetime.now(dt.timezone.utc)
        row = warehouse.spark.createDataFrame([rec.as_row()], AUDIT_SCHEMA)
        warehouse.append(row, AUDIT_TABLE)


def audit_log(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(AUDIT_TABLE, [f.name for f in AUDIT_SCHEMA.fields])

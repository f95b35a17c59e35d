"""Shared plumbing: Arrow functions that add columns to a table of texts, and written tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.workspace import shared_root


def map_batches(df: DataFrame, function: Callable, schema: str | T.StructType) -> DataFrame:
    """``mapInArrow`` whose Python workers find this package.

    Workers look for it where it lies on this machine. Elsewhere it must be installed or passed
    with ``--py-files``. They live on between tasks, so each task hands back the memory that Arrow kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from function(batches)
        finally:
            pa.default_memory_pool().release_unused()

    places = df.sparkSession.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    if root not in places.get("PYTHONPATH", "").split(os.pathsep):
        places["PYTHONPATH"] = os.pathsep.join(filter(None, (root, places.get("PYTHONPATH"))))
    return df.mapInArrow(run, schema)


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """The texts of a batch; NULL counts as the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]


def annotate(
    docs: DataFrame,
    added: str,
    start: Callable[[], Callable[[pa.RecordBatch], dict[str, pa.Array]]],
) -> DataFrame:
    """Add columns that a Python function computes for whole Arrow batches.

    ``added`` declares the new columns as DDL. ``start`` runs once in each task and returns the
    function that maps a batch to its new columns. Rows, their order and the other columns stay;
    a column of ``docs`` that has the name of a new one is replaced, whatever its letter case.
    """
    new = T.StructType.fromDDL(added)
    taken = {f.name.lower() for f in new}
    kept = [f.name for f in docs.schema if f.name.lower() not in taken]
    schema = T.StructType([f for f in docs.schema if f.name in kept] + list(new))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            if batch.num_rows:
                made = compute(batch)
                arrays = [batch.column(c) for c in kept] + [made[f.name] for f in new]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return map_batches(docs, run, schema)


def lowest(rows: DataFrame, size: int, total: int, mark: Column, *keys: str) -> DataFrame:
    """The ``size`` of about ``total`` rows with the lowest ``mark``, a 64-bit hash; ``keys`` order equal marks.

    Rows above a mark that somewhat more than ``size`` rows should stay under are dropped where they are read,
    so that one task doesn't gather the more of them the larger the table. Where marks repeat much, a few
    rows less may be left.
    """
    share = (1.1 * size + 100) / max(total, 1)
    low = rows.where(mark <= F.lit(int(share * 2**64) - 2**63)) if share < 1 else rows
    return low.orderBy(mark, *keys).limit(size)


def written(df: DataFrame, label: str) -> DataFrame:
    """Write a table to a new folder in the shared checkpoint folder and read it back.

    What was written survives lost executors and is not computed again.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

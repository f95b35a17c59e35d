"""Where a job run keeps its tables, staging files and checkpoints.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``;
every executor reaches it, so staged data and stream checkpoints survive a
lost executor.  Only a local-mode session without that setting gets a fresh
folder of its own, as tests do.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from ..sources.tables import Warehouse


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a fresh local one only in local mode."""
    root = None
    sc = getattr(spark, "sparkContext", None)
    try:
        root = sc.getCheckpointDir() if sc is not None else None
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    master = sc.master if sc is not None else ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="stratum-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


@dataclass
class Workspace:
    """One job run: a catalog database and a folder, both fresh."""

    spark: SparkSession
    root: str
    database: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> "Workspace":
        run = uuid.uuid4().hex[:10]
        base = shared_root(spark).rstrip("/")
        return cls(spark, f"{base}/stratum/{label}-{run}", f"stratum_{label}_{run}")

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.root, self.database)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

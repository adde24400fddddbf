"""Stored tables: where builds write their results, and how they replace them.

Builds write Parquet under a shared folder.  The folder comes from the
session: ``spark.ledgerline.storeDir`` when set, else the cluster's
``spark.checkpoint.dir`` (which must name storage every executor can reach).
Each source directory gets its own namespace, so builds over different inputs
never overwrite each other.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.versions import VersionedTables

STORE_DIR_CONF = "spark.ledgerline.storeDir"

# Layout version of stored tables; a new layout never reads tables of an older one.
STORE_LAYOUT = "layout-4"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session.

    On a cluster it must be configured (``spark.checkpoint.dir``, storage all
    executors reach).  Only a single-machine ``local`` session without one gets
    a folder of its own, since there every task runs on this machine.
    """
    for key in (STORE_DIR_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        folder = tempfile.mkdtemp(prefix="ledgerline-")
        spark.conf.set(STORE_DIR_CONF, folder)
        return folder
    raise RuntimeError(
        "No shared folder configured: set spark.checkpoint.dir (or "
        f"{STORE_DIR_CONF}) to storage that all executors can reach.")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the configured shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark) + "/checkpoints")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and truncate its plan.

    Used where a long plan would otherwise be recomputed by several consumers;
    the data survives the loss of the executors that computed it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(rows: DataFrame, limit: int = 100_000) -> DataFrame:
    """``rows`` marked for a broadcast if there are at most ``limit`` of them, else as they are.

    For narrow rows that are cheap to count, such as stored ones, whose size Spark's planner does not know.
    """
    return F.broadcast(rows) if rows.limit(limit + 1).count() <= limit else rows


def source_tag(source_dir: str) -> str:
    """A readable, collision-free folder name for one source directory."""
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", source_dir.rstrip("/").split("/")[-1]) or "source"
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{base}-{digest}"


@dataclass(frozen=True)
class TableStore:
    """A folder of named Parquet tables that builds replace whole."""

    root: str

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str) -> "TableStore":
        return cls(f"{shared_dir(spark)}/ledgerline/{STORE_LAYOUT}/{source_tag(source_dir)}")

    def _versions(self, spark: SparkSession, name: str) -> VersionedTables:
        return VersionedTables(spark, f"{self.root}/{name}")

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Store ``df`` as the new version of table ``name`` and return the stored
        table (a fresh scan with a short plan).

        The earlier version stays in force until the new one is complete, and
        stays readable to those who hold it.
        """
        version = self._versions(df.sparkSession, name).latest().next()
        stored = version.write(df, "rows")
        version.commit()
        return stored

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return self._versions(spark, name).latest().read("rows")

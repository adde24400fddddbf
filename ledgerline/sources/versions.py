"""Stored tables that change together, one committed run at a time.

Spark writes them as Parquet partitioned by run and bucket.  A run adds the
buckets it touches beside the earlier ones and changes no file that is there
already.  Its last step is one line in ``_commits``.  Readers take each bucket
from the newest committed run that wrote it, so a stop at any moment leaves the
previous tables in force, earlier results stay readable, and a rerun starts
afresh.  One run at a time may write; if two do, only one of them comes into force.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT = "run string, after string, meta string"
_FOLDER = re.compile(r"^(.*/_run=([^/]+)/_bucket=(-?\d+))/[^/]*$")


@dataclass(frozen=True)
class VersionedTables:
    """A folder of tables with one history of commits."""

    spark: SparkSession
    root: str

    def latest(self) -> Version:
        """The last committed version; before the first commit it has number 0 and no tables."""
        try:
            commits = {c.run: c for c in self.spark.read.schema(COMMIT).json(f"{self.root}/_commits").collect()}
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            commits = {}
        runs, run = [], max(commits, default=None)
        meta = json.loads(commits[run].meta) if run else {}
        while run:
            runs.append(run)
            run = commits[run].after
        return Version(self, tuple(runs), meta)

    def publish(self, version: Version) -> None:
        """Make ``version`` the latest: written last, after every table of the version."""
        run, *earlier = version.runs
        self.spark.range(1).select(
            F.lit(run).alias("run"), F.lit(earlier[0] if earlier else None).cast("string").alias("after"),
            F.lit(json.dumps(version.meta)).alias("meta")).write.mode("append").json(f"{self.root}/_commits")


@dataclass(frozen=True)
class Version:
    """The tables as of one run: ``runs`` names it and the committed ones before it, newest first."""

    store: VersionedTables
    runs: tuple[str, ...]
    meta: dict
    written: set[str] = field(default_factory=set)

    @property
    def number(self) -> int:
        return len(self.runs)

    def next(self) -> Version:
        """A new version that starts with this one's tables; ``commit`` publishes it."""
        return Version(self.store, (f"r{self.number + 1:08d}-{uuid.uuid4().hex[:12]}", *self.runs), dict(self.meta))

    @property
    def is_first(self) -> bool:
        """No version was committed before this one, so it has to write every table."""
        return self.number == 1

    def _folders(self, rows: DataFrame) -> tuple[dict[int, tuple[str, str]], set[str]]:
        """The run and folder that hold each bucket of this version, and all other folders of the table."""
        found = {m.groups() for m in map(_FOLDER.match, rows.inputFiles()) if m}
        newest: dict[int, tuple[str, str]] = {}
        for folder, run, bucket in found:
            if run in self.runs:
                newest[int(bucket)] = max(newest.get(int(bucket), ("", "")), (run, folder))
        return newest, {folder for folder, _, _ in found} - {folder for _, folder in newest.values()}

    def read(self, table: str, buckets: list[int] | None = None) -> DataFrame:
        """The table, or only its rows in ``buckets``."""
        rows = self.store.spark.read.parquet(f"{self.store.root}/{table}")
        wanted: dict[str, list[int]] = {}
        for bucket, (run, _) in self._folders(rows)[0].items():
            if buckets is None or bucket in buckets:
                wanted.setdefault(run, []).append(bucket)
        chosen = reduce(Column.__or__, [(F.col("_run") == run) & F.col("_bucket").isin(which)
                                        for run, which in wanted.items()], F.lit(False))
        return rows.where(chosen & F.col("_filled")).drop("_filled", "_run", "_bucket")

    def unused_folders(self, table: str) -> list[str]:
        """Folders that hold nothing of this version: replaced buckets and leftovers of stopped runs.

        Once no reader needs an earlier version any more, they can be removed.
        """
        return sorted(self._folders(self.store.spark.read.parquet(f"{self.store.root}/{table}"))[1])

    def write(self, df: DataFrame, table: str) -> DataFrame:
        """Replace the whole table, kept as one bucket, and return it."""
        df.withColumn("_filled", F.lit(True)).write.parquet(f"{self.store.root}/{table}/_run={self.runs[0]}/_bucket=0")
        self.written.add(table)
        return self.read(table)

    def write_buckets(self, df: DataFrame, table: str, bucket: Column, touched: list[int]) -> None:
        """Replace the ``touched`` buckets by ``df``, whose rows all belong to them.

        Each gets one unfilled row as well, so a bucket that lost all its rows replaces the earlier one too.
        A bucket too large for one task is written by several, each to a file of its own.
        """
        if not touched and not self.is_first:
            return
        marks = self.store.spark.range(1).select(
            F.explode(F.lit(touched or [0])).alias("_bucket"), F.lit(False).alias("_filled"))
        df.withColumns({"_bucket": bucket, "_filled": F.lit(True)}).unionByName(marks, allowMissingColumns=True) \
            .hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(f"{self.store.root}/{table}/_run={self.runs[0]}")
        self.written.add(table)

    def commit(self, **meta) -> None:
        self.meta.update(meta)
        self.store.publish(self)

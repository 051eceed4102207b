"""The table store: Parquet folders written as whole snapshots.

A snapshot is written to a fresh folder and only then named in a small
pointer file, so a failed run leaves the previous snapshot readable.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (overwriting) and return the stored table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)  # an empty table has no files to read it from


def fingerprint(df: DataFrame) -> str:
    """A name for the rows of ``df``, whatever their order; another one as soon as a value changes."""
    digest = F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)"))
    again = F.sum(F.xxhash64(F.lit(1), *df.columns).cast("decimal(20,0)"))
    return "_".join(str(value or 0) for value in df.agg(F.count("*"), digest, again).first())


class SnapshotStore:
    """Named tables published together under one root folder.

    ``publish`` writes every table of a snapshot into a new folder, then
    creates one empty marker folder ``commits/<time>_<id>`` naming it.
    Creating a folder is a single atomic call, and readers follow the newest
    marker, so they see either the old or the new snapshot, never a mix.  A
    failed run leaves no marker and the previous snapshot stays current.  The
    root must be shared storage on a cluster.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(conf), jvm

    def current(self) -> str | None:
        """Folder of the published snapshot, or None before the first one."""
        fs, jvm = self._fs()
        commits = jvm.org.apache.hadoop.fs.Path(f"{self.root}/commits")
        if not fs.exists(commits):
            return None
        names = sorted(st.getPath().getName() for st in fs.listStatus(commits))
        if not names:
            return None
        return f"{self.root}/snapshots/{names[-1].split('_', 1)[1]}"

    def read(self, name: str) -> DataFrame | None:
        folder = self.current()
        if folder is None:
            return None
        return self.spark.read.parquet(f"{folder}/{name}")

    def publish(
        self, tables: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None,
        derived: Callable[[Callable[[str], DataFrame]], dict[str, DataFrame]] | None = None,
    ) -> str:
        """Write all tables to a new snapshot folder, then add its commit marker.

        ``derived`` makes further tables of the same snapshot.  It gets a
        function that reads those written before by name.
        """
        snap = uuid.uuid4().hex
        folder = f"{self.root}/snapshots/{snap}"

        def write(name: str, df: DataFrame) -> None:
            writer = df.write.mode("errorifexists")
            cols = (partition_by or {}).get(name)
            if cols:
                writer = writer.partitionBy(*cols)
            writer.parquet(f"{folder}/{name}")

        for name, df in tables.items():
            write(name, df)
        if derived:
            for name, df in derived(lambda n: self.spark.read.parquet(f"{folder}/{n}")).items():
                write(name, df)
        fs, jvm = self._fs()
        stamp = f"{time.time_ns():020d}"
        fs.mkdirs(jvm.org.apache.hadoop.fs.Path(f"{self.root}/commits/{stamp}_{snap}"))
        return folder

    def staging(self) -> str:
        """A new folder name for the intermediate tables of one load."""
        return f"{self.root}/staging/{uuid.uuid4().hex}"

    def discard(self, staging: str) -> None:
        """Delete a folder named by :meth:`staging`, once its load is published."""
        fs, jvm = self._fs()
        fs.delete(jvm.org.apache.hadoop.fs.Path(staging), True)

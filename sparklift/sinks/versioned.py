"""A small keyed table kept current by upserts, one committed version per update.

Streaming aggregations emit the new absolute values of the keys a micro-batch changed. Applying
them means rewriting the table; rewriting in place would lose rows if the job died half-way. Each
update is therefore written as a new version folder built from the previous version, and readers
take the newest version that finished (it has Spark's ``_SUCCESS`` marker). A replayed micro-batch
rebuilds the same version from the same predecessor, so replays are harmless.

This suits tables whose size grows with keys, not with events: daily summaries, per-campaign
results and per-run state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


@dataclass
class VersionedTable:
    path: str
    keys: list[str]
    partition_col: str | None = None

    def _versions(self, spark: SparkSession) -> list[int]:
        fs, root, jvm = _fs(spark, self.path)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("version=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            ):
                found.append(int(name.split("=", 1)[1]))
        return sorted(found)

    def latest(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The newest committed version (strictly older than ``before`` when given)."""
        versions = [v for v in self._versions(spark) if before is None or v < before]
        if not versions:
            return None
        return spark.read.parquet(f"{self.path}/version={versions[-1]}")

    def upsert(self, updates: DataFrame, version: int) -> None:
        """Write version ``version``: the previous version with ``updates`` replacing its keys."""
        spark = updates.sparkSession
        previous = self.latest(spark, before=version)
        merged = updates
        if previous is not None:
            kept = previous.join(updates.select(*self.keys), self.keys, "left_anti")
            merged = kept.unionByName(updates)
        writer = merged.write.mode("overwrite")
        if self.partition_col:
            writer = writer.partitionBy(self.partition_col)
        writer.parquet(f"{self.path}/version={version}")

    def read(self, spark: SparkSession, columns: list[str]) -> DataFrame | None:
        current = self.latest(spark)
        return None if current is None else current.select(*[F.col(c) for c in columns])

"""Session settings and shared-storage locations used by every job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows at or below which a derived lookup table is broadcast to the executors.
BROADCAST_MAX_ROWS = 200_000


def use_utc(spark: SparkSession) -> SparkSession:
    """Read input alike in every session: zone-less times are UTC, and of a repeated JSON key the last counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which every executor can
    reach. Only a local session may name none (as in tests); sparklift then creates a private
    temporary folder and registers it as the checkpoint directory.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="sparklift-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, one per run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whichever file system the path names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and continue from the stored rows.

    Later plans then start from a leaf instead of repeating (and re-planning) the whole lineage,
    and a lost executor costs a re-read of the stored rows, not a recomputation.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it.

    The count is a real bound, not an estimate. Above the bound the frame is returned unchanged and
    the join is planned as a shuffle join, where adaptive execution can still split skewed keys.
    The frame is materialised first, so the count and the join read the same rows.
    """
    df = cut_lineage(df)
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


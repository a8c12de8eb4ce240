"""Writers for the stored tables.

All writes are Parquet folders that Spark commits atomically per job, so a retried task or a
rerun after a lost executor never leaves half-written files visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import utc_date
from ..tables import CANONICAL_COLUMNS


def content_tag(rows: DataFrame, *columns: str) -> str:
    """A name for a batch that depends on its rows alone: another batch gets another name, and a replay,
    in any order and from any files, gets the same."""
    row = rows.select(F.xxhash64(*columns).alias("h")).agg(F.count("*"), F.coalesce(F.sum(F.col("h").cast("decimal(38,0)")), F.lit(0))).first()
    return f"{row[0]}-{int(row[1]) % (1 << 64):016x}"


def replace_batch(rows: DataFrame, path: str, batch_id: str, partition_col: str | None = None) -> None:
    """Write a batch into partitions of its own, replacing what an earlier run of the same batch wrote.

    A large partition is split over several tasks and files, small ones share a task.
    """
    columns = [partition_col, "batch_id"] if partition_col else ["batch_id"]
    (
        rows.withColumn("batch_id", F.lit(batch_id))
        .hint("rebalance", *columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(path)
    )


def with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", utc_date("timestamp"))


def write_events(events: DataFrame, path: str, extra_columns: tuple[str, ...] = ()) -> None:
    """Append canonical events to the day-partitioned event table.

    Rows are clustered by date, then type and user inside each file, so date filters prune whole
    folders and type or user filters skip row groups by their min/max statistics.
    """
    cols = CANONICAL_COLUMNS + list(extra_columns)
    out = with_event_date(events.select(*cols))
    (
        out.hint("rebalance", "event_date")
        .sortWithinPartitions("event_date", "event_type", "user_anonymous_id")
        .write.mode("append")
        .partitionBy("event_date")
        .parquet(path)
    )


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the partitions it holds."""
    (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def read_back(spark, path: str, columns: list[str]) -> DataFrame:
    """Read a written table with its columns in the given order (partition columns come last on
    disk)."""
    return spark.read.parquet(path).select(*[F.col(c) for c in columns])


def land_raw_payloads(payloads: DataFrame, path: str) -> None:
    """Store raw payload text untouched, one line per payload, in folders by batch timestamp.
    Payloads are written byte for byte; nothing is parsed or rewritten."""
    (
        payloads.select(F.date_format("batch_ts", "yyyy-MM-dd'T'HH-mm-ss'Z'").alias("batch"), "payload")
        .hint("rebalance", "batch")
        .write.mode("append")
        .partitionBy("batch")
        .text(path)
    )


def read_landed(spark, path: str) -> DataFrame:
    """Landed payloads with their batch timestamp."""
    from pyspark.sql import types as T

    landed = spark.read.option("basePath", path).schema(
        T.StructType([T.StructField("value", T.StringType()), T.StructField("batch", T.StringType())])
    ).text(path)
    return landed.select(
        F.to_timestamp(F.col("batch"), "yyyy-MM-dd'T'HH-mm-ss'Z'").alias("batch_ts"),
        F.col("value").alias("payload"),
    )

"""Running Structured Streaming queries to completion over the data available now.

Every stream here writes through ``foreachBatch`` with a checkpoint: Spark records each
micro-batch's input offsets before running it and commits them after, so a stopped or failed query
restarts from the last committed batch, and the batch writers are idempotent for the batch id they
are given, so a replayed batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..tables import SCHEMAS


def table_stream(spark: SparkSession, source: str, name: str, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files of a known table under ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def stream_source_path(tables_dir: str, name: str) -> str:
    """A glob that matches the files of ``<name>.parquet`` whether it is one file or a folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parq[u]et"


def run_until_caught_up(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    query_name: str | None = None,
) -> None:
    """Process everything available now in micro-batches, then stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def batch_tag(checkpoint: str, batch_id: int) -> str:
    """A partition value naming one micro-batch of one query.

    Batch ids restart at 0 for every new checkpoint, so the tag also carries a digest of the
    checkpoint location: two queries writing into one table never replace each other's batches,
    while a restarted query (same checkpoint) replaces exactly what its failed attempt wrote.
    """
    import hashlib

    writer = hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:10]
    return f"{writer}-{batch_id:012d}"

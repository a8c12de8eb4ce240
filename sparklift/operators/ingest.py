"""Routing of raw messages into stored events and dead letters, shared by batch and streaming.

One pass decodes, projects and validates every message; valid rows become stored-event rows with
their insert key, and every rejected message becomes a dead letter with the reason of the stage
that rejected it. The same functions serve a whole table in batch and one micro-batch in a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import filter_computed, utc_date
from ..sinks.keyed import KeyedEventTable
from ..sinks.tables import replace_batch
from ..sources.messages import canonical_json, canonicalize, decode_envelopes, raw_text
from ..tables import CANONICAL_COLUMNS

STORED_COLUMNS = CANONICAL_COLUMNS + ["ingest_key", "event_date"]
DEAD_LETTER_COLUMNS = ["message_id", "publish_time", "reason", "raw_text", "canonical_json"]
# Rejections made after projection, which keep the projected columns in the dead letter.
PROJECTION_REASONS = ["missing field", "bad timestamp", "bad revenue"]
# Columns that rank competing rows of one insert key: the earliest publish, then message id.
ARRIVAL_ORDER = ["_publish_time", "_message_id"]


def route_messages(messages: DataFrame) -> DataFrame:
    """Every message with its canonical columns, ``is_valid`` and ``reason``, in one pass."""
    decoded = decode_envelopes(messages, passthrough=("payload",), with_variant=True)
    return canonicalize(
        decoded, keep=["message_id", "publish_time", "insert_id", "payload"], include_rejected=True
    )


def stored_rows(routed: DataFrame) -> DataFrame:
    """Valid events as stored rows: canonical columns, insert key, event date, arrival order."""
    valid = filter_computed(routed, F.col("is_valid"))
    return valid.select(
        *CANONICAL_COLUMNS,
        F.col("insert_id").alias("ingest_key"),
        utc_date("timestamp").alias("event_date"),
        F.col("publish_time").alias("_publish_time"),
        F.col("message_id").alias("_message_id"),
    )


def dead_letters(routed: DataFrame) -> DataFrame:
    """Every rejected message with the reason, its payload as text, and for rows rejected after
    projection (other than malformed JSON) the canonical columns as a JSON object."""
    rejected = filter_computed(routed, ~F.col("is_valid"))
    return rejected.select(
        "message_id",
        "publish_time",
        "reason",
        raw_text().alias("raw_text"),
        F.when(F.col("reason").isin(*PROJECTION_REASONS), canonical_json()).alias("canonical_json"),
    )


def message_table(path: str) -> KeyedEventTable:
    """The stored event table written by message ingestion, keyed by insert key, first arrival
    (smallest publish time, then message id) winning."""
    return KeyedEventTable(path=path, key="ingest_key", order=ARRIVAL_ORDER, keep="first")


def ingest_batch(messages: DataFrame, batch_id: str, table_path: str, dead_letter_path: str | None) -> None:
    """Ingest one batch of messages: dead letters to their own folder for this batch (replaced on
    a replay), valid events merged into the stored table once per insert key."""
    routed = route_messages(messages).persist()
    try:
        if dead_letter_path:
            replace_batch(dead_letters(routed), dead_letter_path, batch_id)
        message_table(table_path).merge_batch(stored_rows(routed), batch_id)
    finally:
        routed.unpersist()


def read_stored(spark, table_path: str) -> DataFrame:
    """The stored events of message ingestion, one row per insert key plus every keyless row."""
    stored = message_table(table_path).read(spark)
    if stored is None:
        return spark.createDataFrame([], schema=_stored_schema(spark))
    return stored.select(*STORED_COLUMNS)


def _stored_schema(spark):
    from ..tables import CANONICAL_SCHEMA
    from pyspark.sql import types as T

    return T.StructType(
        CANONICAL_SCHEMA.fields
        + [T.StructField("ingest_key", T.StringType()), T.StructField("event_date", T.DateType())]
    )

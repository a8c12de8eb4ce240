"""Table names, stored schemas and the reader for a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The ten columns of a stored event, in table order.
CANONICAL_COLUMNS = [
    "event_id",
    "user_anonymous_id",
    "user_id",
    "timestamp",
    "event_type",
    "source_platform",
    "marketing_channel",
    "campaign_id",
    "revenue_usd",
    "properties",
]

CANONICAL_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("user_anonymous_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("source_platform", T.StringType()),
        T.StructField("marketing_channel", T.StringType()),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("revenue_usd", T.DoubleType()),
        T.StructField("properties", T.StringType()),
    ]
)

# The columns a lift model reads from the event table.
MODEL_INPUT_COLUMNS = [
    "event_id",
    "timestamp",
    "event_type",
    "revenue_usd",
    "marketing_channel",
    "campaign_id",
    "user_anonymous_id",
]

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField(
            "attributes",
            T.ArrayType(
                T.StructType(
                    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
                )
            ),
        ),
        T.StructField("payload", T.BinaryType()),
    ]
)

JOB_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("job_id", T.StringType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("params", T.StringType()),
        T.StructField("priority", T.IntegerType()),
    ]
)

JOB_UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("job_id", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("parameters", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("completed_at", T.TimestampType()),
        T.StructField("failed_at", T.TimestampType()),
        T.StructField("error", T.StringType()),
        T.StructField("analysis_id", T.StringType()),
        T.StructField("result_rows", T.LongType()),
    ]
)

CSV_UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("object_path", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("content", T.StringType()),
    ]
)

WEB_SESSION_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("channel", T.StringType()),
    ]
)

SCHEMAS = {
    "event_log": CANONICAL_SCHEMA,
    "web_sessions": WEB_SESSION_SCHEMA,
    "message_stream": MESSAGE_SCHEMA,
    "job_requests": JOB_REQUEST_SCHEMA,
    "job_updates": JOB_UPDATE_SCHEMA,
    "csv_uploads": CSV_UPLOAD_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table of a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(tables_dir, name))


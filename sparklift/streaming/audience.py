"""The retargeting audience: users who filled a cart and haven't bought since, kept current from the event topic.

Spark's state store holds each user's latest cart and latest purchase by event time. Every micro-batch stores the
users whose times changed, in a partition of its own, which is also the list of users to add to or take off an
advertising audience. Times only move forward, so the greatest stored ones are right whatever the order of arrival, and
a batch that runs again after a failure replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import filter_computed, is_present
from ..operators.ingest import route_messages
from ..sinks.tables import replace_batch
from .runner import batch_tag

CART_TYPES = ["add_to_cart"]
PURCHASE_TYPES = ["conversion", "purchase"]
IS_MEMBER = "cart_at IS NOT NULL AND (bought_at IS NULL OR bought_at < cart_at)"


def last_cart_and_purchase(messages: DataFrame) -> DataFrame:
    """Each user's latest cart and purchase among the valid events of topic messages."""
    routed = route_messages(messages)
    events = filter_computed(routed, F.col("is_valid") & is_present("user_anonymous_id") & F.col("event_type").isin(CART_TYPES + PURCHASE_TYPES))
    return events.groupBy("user_anonymous_id").agg(
        F.max(F.when(F.col("event_type").isin(CART_TYPES), F.col("timestamp"))).alias("cart_at"),
        F.max(F.when(F.col("event_type").isin(PURCHASE_TYPES), F.col("timestamp"))).alias("bought_at"),
    )


def follow_audience(messages: DataFrame, root: str) -> None:
    """Bring the audience under ``root`` up to date with a stream of messages; a later run goes on from there."""
    checkpoint = f"{root}/checkpoint"

    def store(changed: DataFrame, batch_id: int) -> None:
        replace_batch(changed.withColumn("is_member", F.expr(IS_MEMBER)), f"{root}/changes", batch_tag(checkpoint, batch_id))

    stream = last_cart_and_purchase(messages).writeStream.outputMode("update").foreachBatch(store)
    stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def read_audience(spark: SparkSession, root: str) -> DataFrame:
    """The users in the audience now, with the time of their cart."""
    schema = "user_anonymous_id string, cart_at timestamp, bought_at timestamp"
    times = spark.read.schema(schema).parquet(f"{root}/changes").groupBy("user_anonymous_id")
    times = times.agg(F.max("cart_at").alias("cart_at"), F.max("bought_at").alias("bought_at"))
    return times.where(IS_MEMBER).select("user_anonymous_id", "cart_at")

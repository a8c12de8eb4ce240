"""One profile per person, uniting the anonymous and the signed-in ids that the person used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_present, revenue_value
from .components import connected_components

PROFILE_COLUMNS = ["profile_id", "anonymous_ids", "user_ids", "events", "conversions", "revenue", "first_seen", "last_seen"]


def customer_profiles(events: DataFrame) -> DataFrame:
    """Ids, activity and revenue of each person.

    An event with both ids links them, and links chain without limit. NULL and ``""`` are no id; events
    without any are left out. ``profile_id`` is ``a:`` and the smallest anonymous id, or ``u:`` and the smallest
    signed-in id of a person who has no other.

    The prefixes keep equal texts of the two kinds apart and put anonymous ids first, so the smallest node of a
    component is the profile's id. Events are summed per id before any join, so busy ids cost one row a task.
    """
    anonymous = F.when(is_present("user_anonymous_id"), F.concat(F.lit("a:"), "user_anonymous_id"))
    signed_in = F.when(is_present("user_id"), F.concat(F.lit("u:"), "user_id"))
    rows = events.select(anonymous.alias("a"), signed_in.alias("u"), "event_type", "timestamp", revenue_value().alias("revenue"))
    activity = rows.where("a IS NOT NULL OR u IS NOT NULL").groupBy(F.coalesce("a", "u").alias("node")).agg(
        F.count("*").alias("events"),
        F.count_if(F.col("event_type") == "conversion").alias("conversions"),
        F.sum("revenue").alias("revenue"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    people = connected_components(rows.where("a IS NOT NULL AND u IS NOT NULL").select("a", "u"))
    ids = activity.join(people, "node", "full").withColumn("profile_id", F.coalesce("root", "node"))

    def of_kind(prefix: str):
        return F.sort_array(F.collect_list(F.when(F.startswith("node", F.lit(prefix)), F.substring("node", 3, 1 << 30))))

    return ids.groupBy("profile_id").agg(
        of_kind("a:").alias("anonymous_ids"),
        of_kind("u:").alias("user_ids"),
        F.sum("events").alias("events"),
        F.sum("conversions").alias("conversions"),
        F.sum("revenue").alias("revenue"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )

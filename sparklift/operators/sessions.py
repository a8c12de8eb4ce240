"""Sessionisation of each user's events, split by inactivity.

A per-user window would put every event of one user in one task, and a crawler can own a large
share of all events. The user's timeline is therefore cut into fixed time buckets (an hour by
default): windows run per (user, bucket), and the only cross-bucket facts, the previous bucket's
last event time and the last session start before a bucket, come from one small row per
(user, bucket), ordered per user. No task holds more than one user-hour of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def sessionize(
    events: DataFrame,
    gap_minutes: int = 30,
    user_col: str = "user_anonymous_id",
    bucket_micros: int = HOUR_MICROS,
    conversion_event: str = "conversion",
) -> DataFrame:
    """One row per session: user, start and end time, event count, the channel of its earliest
    event (ties by event id, then channel, NULL first) and its conversions.

    A session starts at a user's first event and at every event more than ``gap_minutes`` after
    the user's previous event; a gap of exactly ``gap_minutes`` stays in the session.
    """
    gap = gap_minutes * 60 * 1_000_000
    ev = events.where(F.col(user_col).isNotNull()).select(
        F.col(user_col).alias("_user"),
        F.unix_micros("timestamp").alias("_t"),
        "timestamp",
        "event_id",
        "marketing_channel",
        "event_type",
    ).withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_micros)))

    per_user = Window.partitionBy("_user").orderBy("_b")
    buckets = (
        ev.groupBy("_user", "_b")
        .agg(F.max("_t").alias("_bmax"))
        .withColumn("_prev_bucket_max", F.lag("_bmax").over(per_user))
        .select("_user", "_b", "_prev_bucket_max")
    )
    in_bucket = Window.partitionBy("_user", "_b").orderBy("_t")
    prev_t = F.coalesce(F.lag("_t").over(in_bucket), F.col("_prev_bucket_max"))
    # Read twice below (per-bucket last starts, then the assignment), so computed once.
    flagged = (
        ev.join(buckets, ["_user", "_b"])
        .withColumn("_start", F.when(prev_t.isNull() | (F.col("_t") - prev_t > F.lit(gap)), F.col("_t")))
        .persist()
    )
    carried = (
        flagged.groupBy("_user", "_b")
        .agg(F.max("_start").alias("_last_start"))
        .withColumn(
            "_carry",
            F.last("_last_start", ignorenulls=True).over(
                per_user.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select("_user", "_b", "_carry")
    )
    running = in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    assigned = flagged.join(carried, ["_user", "_b"]).withColumn(
        "_session", F.coalesce(F.max("_start").over(running), F.col("_carry"))
    )
    first_key = F.struct(F.col("_t"), F.col("event_id"), F.col("marketing_channel"))
    return (
        assigned.groupBy("_user", "_session")
        .agg(
            F.max("_t").alias("_end"),
            F.count(F.lit(1)).alias("event_count"),
            F.min(first_key)["marketing_channel"].alias("first_channel"),
            F.count_if(F.col("event_type") == F.lit(conversion_event)).alias("conversions"),
        )
        .select(
            F.col("_user").alias(user_col),
            F.timestamp_micros("_session").alias("session_start"),
            F.timestamp_micros("_end").alias("session_end"),
            "event_count",
            "first_channel",
            "conversions",
        )
    )


def funnel(
    events: DataFrame,
    steps: tuple[str, str, str] = ("page_view", "add_to_cart", "conversion"),
    by: str = "campaign_id",
    user_col: str = "user_anonymous_id",
    bucket_micros: int = HOUR_MICROS,
) -> DataFrame:
    """Per group, users reaching each of three ordered steps.

    Step 1 is a user's earliest first-step event; step 2 their earliest second-step event at or
    after it; step 3 any third-step event at or after step 2. Events are first reduced to one row
    per (group, user, hour); step 2 then comes from the hours after the step-1 hour (those
    summary rows) and from the events of the step-1 hour itself, so no task ever holds more
    than one user's hourly summaries or one user-hour of events.
    """
    s1_type, s2_type, s3_type = steps
    rows = events.where(F.col(by).isNotNull() & F.col(user_col).isNotNull()).select(
        by, user_col, "event_type", "timestamp", F.floor(F.unix_micros("timestamp") / F.lit(bucket_micros)).alias("_b")
    )
    hourly = rows.groupBy(by, user_col, "_b").agg(
        F.min(F.when(F.col("event_type") == s1_type, F.col("timestamp"))).alias("_s1"),
        F.min(F.when(F.col("event_type") == s2_type, F.col("timestamp"))).alias("_a"),
        F.max(F.when(F.col("event_type") == s3_type, F.col("timestamp"))).alias("_c"),
    )
    per_user = hourly.groupBy(by, user_col).agg(F.min("_s1").alias("_s1"), F.max("_c").alias("_last3"))
    first_hour = per_user.where(F.col("_s1").isNotNull()).select(
        by, user_col, "_s1", F.floor(F.unix_micros("_s1") / F.lit(bucket_micros)).alias("_b1")
    )
    later = (
        hourly.join(first_hour, [by, user_col])
        .where(F.col("_b") > F.col("_b1"))
        .groupBy(by, user_col)
        .agg(F.min("_a").alias("_later"))
    )
    same_hour = (
        rows.where(F.col("event_type") == s2_type)
        .join(first_hour.withColumnRenamed("_b1", "_b"), [by, user_col, "_b"])
        .where(F.col("timestamp") >= F.col("_s1"))
        .groupBy(by, user_col)
        .agg(F.min("timestamp").alias("_same"))
    )
    users = (
        per_user.join(later, [by, user_col], "left")
        .join(same_hour, [by, user_col], "left")
        .withColumn("_s2", F.least("_same", "_later"))
    )
    counts = users.groupBy(by).agg(
        F.count_if(F.col("_s1").isNotNull()).alias("step1_users"),
        F.count_if(F.col("_s2").isNotNull()).alias("step2_users"),
        F.count_if(F.col("_s2").isNotNull() & (F.col("_last3") >= F.col("_s2"))).alias("step3_users"),
    )
    groups = events.where(F.col(by).isNotNull()).select(by).distinct()
    full = groups.join(counts, by, "left").select(
        by,
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("step1_users", "step2_users", "step3_users")],
    )
    return full.select(
        by,
        "step1_users",
        "step2_users",
        "step3_users",
        F.when(F.col("step1_users") > 0, F.col("step2_users") / F.col("step1_users")).alias("step2_rate"),
        F.when(F.col("step2_users") > 0, F.col("step3_users") / F.col("step2_users")).alias("step3_rate"),
    )

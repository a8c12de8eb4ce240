"""Default split dates: the median event time of each group.

The exact median is found by distributed selection, not by sorting a group or holding its values
in one task (Spark's ``median`` keeps every distinct value of a group in one aggregation buffer,
which a campaign holding a third of all events would overflow). Each pass counts events per
(group, time bucket), locates the bucket holding the middle rank with a running count over the
bucket counts, and narrows to that bucket. Bucket widths shrink from about 4.5 minutes to 16
milliseconds to single microseconds, so three passes always end on the exact values, and no task
ever holds more than one group's bucket counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import broadcast_if_small, cut_lineage

# Bit widths of the time buckets (in microseconds) for the successive passes.
_PASSES = (28, 14, 0)
# When every chosen bucket holds at most this many events, the next pass goes straight to exact
# values instead of the next bucket width.
DIRECT_LIMIT = 2_000_000


def _locate(counts: DataFrame, keys: list[str]) -> DataFrame:
    """For each (keys, target) pick the bucket whose running count covers the residual rank."""
    w = Window.partitionBy(*keys, "which").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    return (
        counts.withColumn("_before", F.coalesce(F.sum("cnt").over(w), F.lit(0)))
        .where((F.col("_before") <= F.col("rank")) & (F.col("rank") < F.col("_before") + F.col("cnt")))
        .select(*keys, "which", "n", "bucket", "cnt", (F.col("rank") - F.col("_before")).alias("rank"))
    )


def exact_median_split(events: DataFrame, by: Sequence[str] = ("campaign_id",), ts: str = "timestamp") -> DataFrame:
    """One row per non-NULL group: ``n_events`` and ``split``, the exact median of its times.

    For an even count the split is the midpoint of the two middle times, rounded up to the whole
    microsecond, so that ``timestamp >= split`` puts the upper middle event in the post period.
    """
    keys = list(by)
    vals = events.where(F.col(keys[0]).isNotNull()).select(*keys, F.unix_micros(F.col(ts)).alias("v"))
    first_counts = vals.groupBy(*keys, F.shiftright("v", _PASSES[0]).alias("bucket")).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    sizes = first_counts.groupBy(*keys).agg(F.sum("cnt").alias("n"))
    targets = sizes.select(
        *keys,
        "n",
        F.explode(
            F.array(
                F.struct(F.lit("lo").alias("which"), F.floor((F.col("n") - 1) / 2).alias("rank")),
                F.struct(F.lit("hi").alias("which"), F.ceil((F.col("n") - 1) / 2).alias("rank")),
            )
        ).alias("t"),
    ).select(*keys, "n", "t.which", F.col("t.rank").cast("long").alias("rank"))

    prev_shift = None
    passes = list(_PASSES)
    while passes:
        shift = passes.pop(0)
        if prev_shift is None:
            # First pass: bucket counts per group, then both middle ranks look them up.
            counts = first_counts.join(targets, keys)
        else:
            # Later passes: only the events inside each target's bucket of the previous pass.
            bucketed = vals.withColumns(
                {"bucket": F.shiftright("v", shift), "_prev": F.shiftright("v", prev_shift)}
            )
            scoped = bucketed.join(
                broadcast_if_small(targets.drop("cnt").withColumnRenamed("bucket", "_prev")), keys + ["_prev"]
            )
            counts = scoped.groupBy(*keys, "which", "n", "rank", "bucket").agg(
                F.count(F.lit(1)).alias("cnt")
            )
        targets = cut_lineage(_locate(counts, keys))
        prev_shift = shift
        if passes and passes[-1] == 0 and shift != 0:
            widest = targets.agg(F.max("cnt")).first()[0]
            if widest is None or widest <= DIRECT_LIMIT:
                passes = [0]

    picked = targets.groupBy(*keys, "n").agg(
        F.max(F.when(F.col("which") == "lo", F.col("bucket"))).alias("lo"),
        F.max(F.when(F.col("which") == "hi", F.col("bucket"))).alias("hi"),
    )
    return picked.select(
        *keys,
        F.col("n").alias("n_events"),
        F.timestamp_micros(F.shiftright(F.col("lo") + F.col("hi") + F.lit(1), 1)).alias("split"),
    )


def approx_median_split(
    events: DataFrame,
    by: Sequence[str] = ("campaign_id",),
    ts: str = "timestamp",
    accuracy: int = 10_000,
) -> DataFrame:
    """One row per non-NULL group: exact ``n_events`` and an approximate median time.

    ``percentile_approx`` keeps a fixed-size quantile sketch per group, merged map-side, so a
    group's memory does not grow with its size. The returned time is one of the group's times,
    with rank error at most ``n / accuracy``.
    """
    keys = list(by)
    return (
        events.where(F.col(keys[0]).isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.percentile_approx(F.unix_micros(F.col(ts)), 0.5, accuracy).alias("_v"),
        )
        .select(*keys, "n_events", F.timestamp_micros("_v").alias("split"))
    )

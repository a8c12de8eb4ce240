"""Named estimation jobs over the stored event table.

Each job is a function of ``(spark, tables_dir)`` with the production defaults as keyword
arguments: it reads the ``event_log`` table of the folder and returns the job's result as a lazy
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import broadcast_if_small, use_utc
from ..operators import did, median
from ..operators.fingerprint import group_fingerprint
from ..tables import MODEL_INPUT_COLUMNS, read_table

DEFAULT_SPLIT = "2025-11-01T00:00:00Z"
DEFAULT_CHANNEL = "paid_search"
# The marketing channels an analysis can treat.
MARKETING_CHANNELS = ["paid_search", "social", "email", "display", "affiliate", "referral"]
FLAGSHIP_CAMPAIGN = "cmp_fw25_brand_always_on"


def events_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "event_log")


def did_cells_job(spark, tables_dir, split=DEFAULT_SPLIT, channel=DEFAULT_CHANNEL, outcome="conversion"):
    """The four treatment-by-period cells of every campaign."""
    return did.did_cells(events_table(spark, tables_dir), split, channel, outcome)


def did_effect_job(spark, tables_dir, split=DEFAULT_SPLIT, channel=DEFAULT_CHANNEL, outcome="conversion"):
    """DiD lift of the channel on the outcome for every campaign, in one pass."""
    return did.did_effect(events_table(spark, tables_dir), split, channel, outcome)


def did_effect_revenue_job(spark, tables_dir, split=DEFAULT_SPLIT, channel=DEFAULT_CHANNEL):
    """DiD lift on revenue per event (NULL and NaN revenue as 0, refunds kept)."""
    return did.did_effect(events_table(spark, tables_dir), split, channel, "revenue")


def did_effect_by_platform_job(spark, tables_dir, split=DEFAULT_SPLIT, channel=DEFAULT_CHANNEL):
    """DiD lift per (campaign, source platform), all groups in one pass."""
    return did.did_effect(
        events_table(spark, tables_dir), split, channel, "conversion", by=("campaign_id", "source_platform")
    )


def did_channel_sweep_job(spark, tables_dir, split=DEFAULT_SPLIT, channels=tuple(MARKETING_CHANNELS)):
    """DiD lift of each marketing channel in turn against all other traffic, per campaign."""
    return did.did_channel_sweep(events_table(spark, tables_dir), split, list(channels), "conversion")


def median_split_job(spark, tables_dir):
    """Each campaign's default split: the exact median of its event times."""
    return median.exact_median_split(events_table(spark, tables_dir))


def approx_median_split_job(spark, tables_dir, accuracy=10_000):
    """Each campaign's approximate median event time, rank error at most n / accuracy."""
    return median.approx_median_split(events_table(spark, tables_dir), accuracy=accuracy)


def did_effect_median_split_job(spark, tables_dir, channel=DEFAULT_CHANNEL, outcome="conversion"):
    """DiD lift per campaign, each campaign split at its own exact median time."""
    events = events_table(spark, tables_dir)
    splits = median.exact_median_split(events).select("campaign_id", "split")
    # One row per campaign, broadcast when its counted size allows.
    with_split = events.join(broadcast_if_small(splits), "campaign_id")
    est = did.did_effect(with_split, F.col("split"), channel, outcome, by=("campaign_id", "split"))
    return est.select("campaign_id", "split", *did.EFFECT_COLUMNS)


def data_fingerprint_job(spark, tables_dir):
    """A repeatable digest of each campaign's model input."""
    events = events_table(spark, tables_dir).where(F.col("campaign_id").isNotNull())
    return group_fingerprint(events.select(*MODEL_INPUT_COLUMNS), MODEL_INPUT_COLUMNS, ["campaign_id"])


def parallel_trends_check_job(spark, tables_dir, split=DEFAULT_SPLIT):
    """Did treated and control conversion rates move in parallel before the split?"""
    return did.parallel_trends(events_table(spark, tables_dir), split)


def cuped_did_effect_job(spark, tables_dir, split=DEFAULT_SPLIT, window_days=30):
    """DiD lift per campaign, made more precise by what each user had converted before."""
    return did.cuped_did_effect(events_table(spark, tables_dir), split, window_days)


def did_diagnostics_job(spark, tables_dir, split=DEFAULT_SPLIT, channel=DEFAULT_CHANNEL, outcome="conversion"):
    """Each campaign's fitted coefficients with the fingerprint of its input."""
    events = events_table(spark, tables_dir).where(F.col("campaign_id").isNotNull())
    flagged = did.with_did_flags(events, split, channel, outcome)
    coefs = did.coefficient_table(did.cell_moments(flagged, ["campaign_id"]), ["campaign_id"])
    prints = group_fingerprint(events.select(*MODEL_INPUT_COLUMNS), MODEL_INPUT_COLUMNS, ["campaign_id"])
    return coefs.join(prints.select("campaign_id", F.col("fingerprint").alias("input_hash")), "campaign_id")


# Reference SQL (DuckDB, over tables registered under their names) stating what the jobs above
# return, for testing them.
SPLIT_SQL_LITERAL = "TIMESTAMPTZ '2025-11-01 00:00:00+00'"

DID_CELLS_SQL = f"""
SELECT campaign_id, is_treatment, is_post,
       count(*)::BIGINT AS event_count,
       sum(y)::DOUBLE AS outcome_sum,
       count(DISTINCT user_anonymous_id)::BIGINT AS unique_users,
       sum(y) / count(*) AS rate,
       var_pop(y) * count(*) AS ss
FROM (
  SELECT campaign_id, user_anonymous_id,
         coalesce(marketing_channel = 'paid_search', false) AS is_treatment,
         timestamp >= {SPLIT_SQL_LITERAL} AS is_post,
         CASE WHEN event_type = 'conversion' THEN 1.0 ELSE 0.0 END AS y
  FROM event_log WHERE campaign_id IS NOT NULL
)
GROUP BY campaign_id, is_treatment, is_post
"""

MEDIAN_SPLIT_SQL = """
WITH ranked AS (
  SELECT campaign_id, epoch_us(timestamp) AS v,
         row_number() OVER (PARTITION BY campaign_id ORDER BY epoch_us(timestamp)) - 1 AS rn,
         count(*) OVER (PARTITION BY campaign_id) AS n
  FROM event_log WHERE campaign_id IS NOT NULL
)
SELECT campaign_id, n::BIGINT AS n_events,
       to_timestamp(0) + to_microseconds(((min(v) + max(v) + 1) // 2)::BIGINT) AS split
FROM ranked WHERE rn IN ((n - 1) // 2, n // 2)
GROUP BY campaign_id, n
"""

"""Approximate answers stay inside their stated error bounds on every row."""

import math

from pyspark.sql import functions as F
from sparklift.plans import estimation


def test_approximate_median_within_rank_bound(spark, sf001, odd):
    for tables in (sf001, odd):
        splits = {r.campaign_id: (r.n_events, r.split) for r in estimation.approx_median_split_job(spark, tables).collect()}
        events = spark.read.parquet(f"{tables}/event_log.parquet").where(F.col("campaign_id").isNotNull())
        for cid, (n, split) in splits.items():
            rows = events.where(F.col("campaign_id") == cid)
            below = rows.where(F.col("timestamp") < F.lit(split)).count()
            at_or_below = rows.where(F.col("timestamp") <= F.lit(split)).count()
            assert below <= math.ceil(0.51 * n)
            assert at_or_below >= math.floor(0.49 * n)

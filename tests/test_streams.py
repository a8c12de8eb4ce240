"""Streaming aggregates end equal to their batch jobs, including across a restart."""

import os

import pytest
from pyspark.sql import functions as F

from sparklift.plans import estimation, ingestion, maintenance, streams
from sparklift.streaming import aggregates, audience
from sparklift.streaming.runner import table_stream


def _rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(round(v, 9) if isinstance(v, float) and v == v else v for v in r))
    return sorted(out, key=str)


def test_streaming_lift_equals_batch(spark, sf001, tmp_path):
    got = streams.streaming_did_effect_job(spark, sf001, str(tmp_path / "d"))
    assert _rows(got) == _rows(estimation.did_effect_job(spark, sf001))


def test_run_state_stream_in_any_order_across_restart(spark, sf001, tmp_path):
    updates = spark.read.parquet(f"{sf001}/job_updates.parquet")
    landing = tmp_path / "landing"
    # Later updates land first: arrival order differs from update order.
    parts = updates.withColumn("_p", (F.abs(F.hash("update_id")) % 3)).orderBy(F.desc("update_id"))
    root = str(tmp_path / "runs")
    for p in range(3):
        parts.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(str(landing / f"batch{p}"))
        stream = table_stream(spark, str(landing / "batch*"), "job_updates", max_files=1)
        aggregates.run_run_state(spark, stream, root)
    assert _rows(aggregates.read_run_state(spark, root)) == _rows(maintenance.run_state_job(spark, sf001))


def test_cart_audience_in_any_order_across_restarts(spark, sf001, tmp_path):
    messages = spark.read.parquet(f"{sf001}/message_stream.parquet")
    events = ingestion.canonical_events_job(spark, sf001).where("is_valid AND user_anonymous_id <> ''").collect()
    carts, purchases = {}, {}
    for e in events:
        times = {"add_to_cart": carts, "conversion": purchases, "purchase": purchases}.get(e.event_type)
        if times is not None:
            times[e.user_anonymous_id] = max(times.get(e.user_anonymous_id, e.timestamp), e.timestamp)
    expected = sorted((user, at) for user, at in carts.items() if user not in purchases or purchases[user] < at)
    assert expected and len(expected) < len(carts)
    assert sorted(map(tuple, streams.live_cart_audience_job(spark, sf001).collect())) == expected
    parts = messages.withColumn("_p", F.abs(F.hash("message_id")) % 3).orderBy(F.desc("publish_time"))
    for p in (2, 0, 1):
        parts.where(F.col("_p") == p).drop("_p").repartition(2).write.parquet(str(tmp_path / f"landing/batch{p}"))
        stream = table_stream(spark, str(tmp_path / "landing/batch*"), "message_stream", max_files=1)
        audience.follow_audience(stream, str(tmp_path / "audience"))
    assert sorted(map(tuple, audience.read_audience(spark, str(tmp_path / "audience")).collect())) == expected

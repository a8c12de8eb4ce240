"""Named streaming jobs: the daily summary, every campaign's lift and every run's state, kept
current from a stream. Each is a function of ``(spark, tables_dir)``; it streams the table's
files until caught up and returns the maintained table."""

from __future__ import annotations

from ..config import fresh_path, use_utc
from ..operators.did import EFFECT_COLUMNS
from ..streaming import aggregates, audience
from ..streaming.runner import stream_source_path, table_stream
from .estimation import DEFAULT_CHANNEL, DEFAULT_SPLIT
from .reporting import DAILY_METRIC_COLUMNS


def stream_daily_metrics_job(spark, tables_dir, work_dir=None, max_files=None):
    """The daily event-metrics summary maintained incrementally from the event stream."""
    use_utc(spark)
    root = work_dir or fresh_path(spark, "stream_metrics")
    events = table_stream(spark, stream_source_path(tables_dir, "event_log"), "event_log", max_files)
    table = aggregates.run_daily_metrics(spark, events, root)
    return table.read(spark, DAILY_METRIC_COLUMNS)


def streaming_did_effect_job(spark, tables_dir, work_dir=None, split=DEFAULT_SPLIT, channel=DEFAULT_CHANNEL, max_files=None):
    """Every campaign's DiD lift kept current as events stream in."""
    use_utc(spark)
    root = work_dir or fresh_path(spark, "stream_lift")
    events = table_stream(spark, stream_source_path(tables_dir, "event_log"), "event_log", max_files)
    table = aggregates.run_streaming_did(spark, events, root, split, channel)
    return table.read(spark, ["campaign_id", *EFFECT_COLUMNS])


def stream_run_state_job(spark, tables_dir, work_dir=None, max_files=None):
    """The current state of every analysis run, from the status log read as a stream."""
    use_utc(spark)
    root = work_dir or fresh_path(spark, "stream_runs")
    updates = table_stream(spark, stream_source_path(tables_dir, "job_updates"), "job_updates", max_files)
    aggregates.run_run_state(spark, updates, root)
    return aggregates.read_run_state(spark, root)


def live_cart_audience_job(spark, tables_dir, work_dir=None, max_files=None):
    """Users who filled a cart and haven't bought since, kept current from the event topic."""
    use_utc(spark)
    root = work_dir or fresh_path(spark, "cart_audience")
    messages = table_stream(spark, stream_source_path(tables_dir, "message_stream"), "message_stream", max_files)
    audience.follow_audience(messages, root)
    return audience.read_audience(spark, root)

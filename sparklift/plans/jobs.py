"""Named analysis-run jobs: answering queued requests in batch or as a stream, and the
command-line single analysis. Each is a function of ``(spark, tables_dir)``."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import cut_lineage, fresh_path, path_exists, use_utc
from ..functions.columns import to_utc_timestamp_literal
from ..operators import did, requests
from ..operators.models import ModelRegistry, default_registry, run_registered_model
from ..sinks.keyed import KeyedEventTable
from ..sinks.tables import content_tag, replace_batch
from ..streaming.runner import batch_tag, run_until_caught_up, stream_source_path, table_stream
from ..tables import MODEL_INPUT_COLUMNS, read_table
from .estimation import events_table


def _now_literal(run_time) -> F.Column:
    if run_time is None:
        run_time = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    return to_utc_timestamp_literal(run_time)


def recorded_run_time(spark: SparkSession, root: str, batch_id: str) -> dt.datetime | None:
    """When a batch that was recorded before ran."""
    if not path_exists(spark, f"{root}/status_log"):
        return None
    log = spark.read.parquet(f"{root}/status_log").where(F.col("batch_id") == F.lit(batch_id))
    micros = log.agg(F.unix_micros(F.max("started_at"))).first()[0]
    return None if micros is None else dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=micros)


def record_answers(answers: DataFrame, root: str, run_time, batch_id: str | None = None) -> None:
    """Append the status log and the stamped results of answered requests. Both go into this
    batch's own partitions, so rerunning the batch replaces them; on whatever day that is, the batch keeps the run
    time it was first recorded with. A batch is named by its requests unless it comes with a name."""
    batch_id = batch_id or content_tag(answers, "message_id", "publish_time")
    now = _now_literal(recorded_run_time(answers.sparkSession, root, batch_id) or run_time)
    replace_batch(requests.status_log(answers, now), f"{root}/status_log", batch_id)
    replace_batch(requests.stamped_results(answers, now), f"{root}/results", batch_id, "analysis_date")


def analysis_job_run(events: DataFrame, job_requests: DataFrame, root: str, run_time=None) -> DataFrame:
    """Answer every queued request in one plan; record status and results; return the answers."""
    requests.answer_requests(events, job_requests).write.mode("overwrite").parquet(f"{root}/answers")
    answers = events.sparkSession.read.parquet(f"{root}/answers")
    record_answers(answers, root, run_time)
    return answers.select(*requests.ANSWER_COLUMNS)


def analysis_job_run_job(spark, tables_dir, work_dir=None, run_time=None):
    """Every queued analysis request answered against the event table in one pass."""
    root = work_dir or fresh_path(spark, "analysis_runs")
    events = events_table(spark, tables_dir)
    return analysis_job_run(events, read_table(spark, tables_dir, "job_requests"), root, run_time)


def answers_table(path: str) -> KeyedEventTable:
    """Answers keyed by message id; the first publish of a message wins."""
    return KeyedEventTable(
        path=path, key="message_id", order=["publish_time"], keep="first", partition_col="answer_date"
    )


def _worker_batch(events: DataFrame, batch: DataFrame, batch_id: str, root: str, run_time) -> None:
    spark = batch.sparkSession
    table = answers_table(f"{root}/answers")
    answered = table.stored_keys(spark, exclude_batch=batch_id)
    fresh = batch if answered is None else batch.join(answered, "message_id", "left_anti")
    answers = cut_lineage(requests.answer_requests(events, fresh))
    record_answers(answers, root, run_time, batch_id)
    table.merge_batch(answers.withColumn("answer_date", F.to_date(F.col("publish_time"))), batch_id)


def stream_job_worker(spark: SparkSession, tables_dir: str, source: str, root: str, run_time=None, max_files=None) -> None:
    """Answer the job queue as a stream, each message once across micro-batches and restarts."""
    events = events_table(spark, tables_dir)
    stream = table_stream(spark, source, "job_requests", max_files)
    checkpoint = f"{root}/checkpoint"
    run_until_caught_up(
        stream, lambda df, batch_id: _worker_batch(events, df, batch_tag(checkpoint, batch_id), root, run_time), checkpoint
    )


def stream_job_worker_job(spark, tables_dir, work_dir=None, run_time=None):
    """The analysis worker run as a stream over the job queue."""
    root = work_dir or fresh_path(spark, "job_worker")
    stream_job_worker(spark, tables_dir, stream_source_path(tables_dir, "job_requests"), root, run_time)
    return answers_table(f"{root}/answers").read(spark).select(*requests.ANSWER_COLUMNS)


SINGLE_COLUMNS = [
    "status",
    "model_name",
    "client_id",
    "campaign_id",
    "data_rows",
    "result_rows",
    "effect_size",
    "standard_error",
    "p_value",
    "confidence_interval_lower",
    "confidence_interval_upper",
    "error",
]


def run_single_analysis(
    events: DataFrame,
    model: str,
    params: dict,
    client_id: str,
    results_path: str,
    run_time=None,
    analysis_id: str | None = None,
    registry: ModelRegistry | None = None,
) -> DataFrame:
    """Run one named analysis, append its stamped result, and return the run summary.

    ``did`` works on the campaign that ``params`` names; every other model of the registry (by default the built-in ones)
    on all events. An unknown model or a missing campaign is an error raised before any data is read.
    """
    if model != requests.SUPPORTED_MODEL:
        registry = registry or default_registry()
        return run_registered_model(events, registry, model, params, client_id, results_path, run_time, analysis_id).select(SINGLE_COLUMNS)
    campaign = params.get("campaign_id")
    if not campaign:
        raise ValueError(requests.MISSING_CAMPAIGN)
    channel = params.get("treatment_channel", "paid_search")
    metric = params.get("outcome_metric", "conversion")
    split = params.get("split_date")
    rows = events.where(F.col("campaign_id") == F.lit(campaign)).select(*MODEL_INPUT_COLUMNS)
    if split is None:
        from ..operators.median import exact_median_split

        split_col = exact_median_split(rows).select("split")
        rows = rows.join(split_col.withColumn("campaign_id", F.lit(campaign)), "campaign_id")
        split_value = F.col("split")
    else:
        split_value = split
    est = did.did_effect(rows, split_value, channel, metric)
    requested = events.sparkSession.createDataFrame([(campaign,)], "campaign_id string")
    est = did.did_guard_requested(requested, est, ["campaign_id"])
    now = _now_literal(run_time)
    aid = analysis_id or str(uuid.uuid4())
    params_json = json.dumps(params, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    stamped = est.select(
        F.lit(aid).alias("analysis_id"),
        now.alias("analysis_timestamp"),
        F.lit(client_id).alias("client_id"),
        F.lit(model).alias("model_name"),
        F.lit("1.0.0").alias("model_version"),
        F.lit(params_json).alias("model_parameters"),
        "*",
    ).withColumn("analysis_date", F.to_date(now))
    stamped.write.mode("append").partitionBy("analysis_date").parquet(results_path)
    stored = events.sparkSession.read.parquet(results_path).where(F.col("analysis_id") == F.lit(aid))
    return stored.select(
        F.lit("success").alias("status"),
        "model_name",
        "client_id",
        "campaign_id",
        F.col("n_events").alias("data_rows"),
        F.lit(1).cast("long").alias("result_rows"),
        "effect_size",
        "standard_error",
        "p_value",
        "confidence_interval_lower",
        "confidence_interval_upper",
        "error",
    )


def run_single_analysis_job(
    spark,
    tables_dir,
    model="did",
    client_id="cli-local",
    params=None,
    results_path=None,
    run_time=None,
    registry=None,
):
    """The command-line entry point: one named analysis with given parameters."""
    params = params or {
        "campaign_id": "cmp_fw25_brand_always_on",
        "split_date": "2025-11-01",
        "treatment_channel": "paid_search",
        "outcome_metric": "conversion",
    }
    use_utc(spark)
    path = results_path or fresh_path(spark, "single_results")
    return run_single_analysis(events_table(spark, tables_dir), model, params, client_id, path, run_time, registry=registry)

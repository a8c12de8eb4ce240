"""Analysis runs: their current state merged from the append-only status log, and the lookups and
listings the run-history pages make."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import iso_utc_micros_text, utc_date

RUN_STATE_COLUMNS = [
    "job_id",
    "status",
    "client_id",
    "model_name",
    "priority",
    "parameters",
    "created_at",
    "started_at",
    "completed_at",
    "failed_at",
    "error",
    "analysis_id",
    "result_rows",
]

_FIELDS = [c for c in RUN_STATE_COLUMNS if c not in ("job_id", "status")]


def run_state(updates: DataFrame) -> DataFrame:
    """Current state of every run. Updates are ordered by (updated_at, update_id); status is the
    last update's, and every other field comes from the last update that names it.

    Each field is the maximum of a struct (updated_at, update_id, value) over the updates where
    the value is set: a plain aggregate, combined map-side and independent of arrival order.
    """
    order = [F.col("updated_at"), F.col("update_id")]
    aggs = [F.max(F.struct(*order, F.col("status").alias("v")))["v"].alias("status")]
    for c in _FIELDS:
        aggs.append(F.max(F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("v"))))["v"].alias(c))
    return updates.groupBy("job_id").agg(*aggs).select(*RUN_STATE_COLUMNS)


def lookup_runs(state: DataFrame, lookups: DataFrame) -> DataFrame:
    """Status of each requested (job_id, client_id): found only when the run belongs to exactly
    that client; anything else is not found and gives no row."""
    asked = lookups.where(F.col("job_id").isNotNull() & F.col("client_id").isNotNull()).select(
        "job_id", "client_id"
    ).distinct()
    return state.join(asked, ["job_id", "client_id"], "inner").select(
        "job_id",
        "status",
        "created_at",
        "started_at",
        "completed_at",
        "failed_at",
        "error",
        "analysis_id",
        "result_rows",
    )


def list_runs(state: DataFrame, client_id: str, status: str | None = None, limit: int = 50) -> DataFrame:
    """One client's newest runs, ISO-8601 UTC timestamps, newest ``created_at`` first."""
    rows = state.where(F.col("client_id") == F.lit(client_id))
    if status is not None:
        rows = rows.where(F.col("status") == F.lit(status))
    top = rows.orderBy(F.desc_nulls_last("created_at"), F.asc("job_id")).limit(limit)
    return top.select(
        "job_id",
        "model_name",
        "status",
        "error",
        "analysis_id",
        *[iso_utc_micros_text(c).alias(c) for c in ("created_at", "started_at", "completed_at", "failed_at")],
    )


def recent_lifts(results: DataFrame, limit: int = 50) -> DataFrame:
    """The newest stored results across all clients, with the reader's column names; ties broken
    by analysis id. A top-k: each partition keeps its best ``limit`` rows, merged once."""
    return (
        results.orderBy(F.desc("analysis_timestamp"), F.asc("analysis_id"))
        .limit(limit)
        .select(
            "analysis_id",
            "model_name",
            "campaign_id",
            F.col("effect_size").alias("lift_estimate"),
            F.col("confidence_interval_lower").alias("confidence_interval_low"),
            F.col("confidence_interval_upper").alias("confidence_interval_high"),
            "analysis_timestamp",
        )
    )


def top_k_per_group(df: DataFrame, group: str, order: list, k: int, salt_buckets: int = 64, salt_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, with their rank.

    A group holding a large share of the rows is first cut into ``salt_buckets`` slices (by a hash
    of ``salt_col``); each slice keeps only its own top ``k`` and the final ranking sorts at most
    ``k * salt_buckets`` rows per group, so no task sorts a whole hot group.
    """
    from pyspark.sql import Window

    salt = F.abs(F.xxhash64(F.col(salt_col or df.columns[0]))) % F.lit(salt_buckets)
    sliced = Window.partitionBy(group, "_slice").orderBy(*order)
    pre = df.withColumn("_slice", salt).withColumn("_r", F.row_number().over(sliced)).where(F.col("_r") <= k)
    final = Window.partitionBy(group).orderBy(*order)
    return pre.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k).drop("_slice", "_r")


def top_lifts_per_client(results: DataFrame, k: int = 3) -> DataFrame:
    """For every client, the ``k`` completed analyses with the largest estimated lift (ties by
    campaign, then job id)."""
    rows = results.where(
        F.col("client_id").isNotNull() & F.col("job_id").isNotNull() & F.col("effect_size").isNotNull()
    )
    ranked = top_k_per_group(
        rows, "client_id", [F.desc("effect_size"), F.asc("campaign_id"), F.asc("job_id")], k, salt_col="job_id"
    )
    return ranked.select("client_id", F.col("rank").cast("int").alias("rank"), "job_id", "campaign_id", "effect_size")


def registry_records(runs: DataFrame) -> DataFrame:
    """Lineage rows of completed runs: a fresh registry id, the job, model and campaign, a hash of
    the key-sorted parameter JSON, and the run's creation time."""
    from .requests import sorted_params_json

    return runs.select(
        F.expr("uuid()").alias("registry_id"),
        "job_id",
        F.lit("did").alias("model_name"),
        "campaign_id",
        F.sha2(sorted_params_json(F.col("params")), 256).alias("params_hash"),
        F.col("created_at"),
    )


def service_levels(updates: DataFrame) -> DataFrame:
    """Per day of queueing and model: how many runs finish or fail, and how long they wait and take.

    A run waits from its creation to its first start, and its turnaround ends with the completion or
    failure that is its last status. Percentiles are exact values in seconds over runs that have both times.
    """
    first_start = updates.groupBy(F.col("job_id").alias("_job")).agg(F.min("started_at").alias("first_start"))
    runs = run_state(updates).join(first_start, F.col("job_id").eqNullSafe(F.col("_job")))
    completed, failed = F.col("status") == "completed", F.col("status") == "failed"

    def seconds(end: Column) -> Column:
        return (F.unix_micros(end) - F.unix_micros("created_at")) / 1_000_000

    timed = runs.select(
        utc_date("created_at").alias("queued_date"),
        "model_name",
        F.coalesce(completed, F.lit(False)).alias("completed"),
        F.coalesce(failed, F.lit(False)).alias("failed"),
        seconds(F.col("first_start")).alias("wait"),
        seconds(F.when(completed, F.col("completed_at")).when(failed, F.col("failed_at"))).alias("turnaround"),
    )
    percentiles = [
        F.expr(f"percentile_disc({share / 100}) WITHIN GROUP (ORDER BY {name})").alias(f"{name}_p{share}")
        for name in ("wait", "turnaround")
        for share in (50, 95)
    ]
    counted = timed.groupBy("queued_date", "model_name").agg(
        F.count("*").alias("jobs"), F.count_if("completed").alias("completed"), F.count_if("failed").alias("failed"), *percentiles
    )
    ended = F.col("completed") + F.col("failed")
    return counted.select(
        "queued_date",
        "model_name",
        "jobs",
        "completed",
        "failed",
        (F.col("jobs") - ended).alias("unfinished"),
        F.try_divide("failed", ended).alias("failure_rate"),
        "wait_p50",
        "wait_p95",
        "turnaround_p50",
        "turnaround_p95",
    )

"""Streaming aggregates kept current as events and status updates arrive.

Each is a stateful Structured Streaming aggregation in update mode: Spark keeps the running sums
per key in its checkpointed state store and emits, per micro-batch, the new absolute values of the
keys that changed. Those rows are upserted into a versioned table. There is no watermark, so a
late row, however old, updates its key; state grows with the number of keys (days, campaigns,
runs), not with the number of events.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import utc_date
from ..operators import did
from ..operators.runs import RUN_STATE_COLUMNS
from ..operators.summaries import clean_revenue
from ..sinks.tables import replace_batch
from ..sinks.versioned import VersionedTable
from .runner import batch_tag


def _upsert_updates(table: VersionedTable, finish: Callable[[DataFrame], DataFrame] | None = None):
    def handle(updates: DataFrame, batch_id: int) -> None:
        if updates.isEmpty():
            return
        rows = finish(updates) if finish else updates
        table.upsert(rows, batch_id)

    return handle


def daily_metrics_stream(events: DataFrame) -> DataFrame:
    """Running count and revenue per (UTC date, event type)."""
    return events.groupBy(utc_date("timestamp").alias("event_date"), "event_type").agg(
        F.count(F.lit(1)).alias("count"), F.sum(clean_revenue()).alias("revenue_usd")
    )


def run_daily_metrics(spark: SparkSession, events: DataFrame, root: str) -> VersionedTable:
    table = VersionedTable(f"{root}/summary", ["event_date", "event_type"], partition_col="event_date")
    stream = daily_metrics_stream(events)
    writer = stream.writeStream.outputMode("update").foreachBatch(_upsert_updates(table))
    writer.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return table


def did_cells_stream(
    events: DataFrame, split, treatment_channel: str = "paid_search", outcome_metric: str = "conversion"
) -> DataFrame:
    """Running count, sum and sum of squares of the outcome in each campaign's four cells."""
    flagged = did.with_did_flags(events.where(F.col("campaign_id").isNotNull()), split, treatment_channel, outcome_metric)
    aggs = []
    for c in did.CELLS:
        in_cell = (F.col("is_treatment") == F.lit(c[0] == "1")) & (F.col("is_post") == F.lit(c[1] == "1"))
        y = F.when(in_cell, F.col("outcome"))
        aggs += [
            F.count(y).alias(f"n{c}"),
            F.coalesce(F.sum(y), F.lit(0.0)).alias(f"s{c}"),
            F.coalesce(F.sum(y * y), F.lit(0.0)).alias(f"q{c}"),
        ]
    return flagged.groupBy("campaign_id").agg(*aggs)


def effect_from_sums(sums: DataFrame) -> DataFrame:
    """DiD statistics from running cell sums (n, sum, sum of squares)."""
    moments = sums.select(
        "campaign_id",
        *[
            e
            for c in did.CELLS
            for e in (
                F.col(f"n{c}"),
                F.col(f"s{c}"),
                F.when(
                    F.col(f"n{c}") > 0,
                    F.greatest(F.col(f"q{c}") - F.col(f"s{c}") * F.col(f"s{c}") / F.col(f"n{c}"), F.lit(0.0)),
                ).alias(f"ss{c}"),
            )
        ],
    )
    return did.effect_from_moments(moments, ["campaign_id"])


def run_streaming_did(spark: SparkSession, events: DataFrame, root: str, split, channel="paid_search", outcome="conversion") -> VersionedTable:
    table = VersionedTable(f"{root}/lift", ["campaign_id"])
    stream = did_cells_stream(events, split, channel, outcome)
    writer = stream.writeStream.outputMode("update").foreachBatch(_upsert_updates(table, effect_from_sums))
    writer.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return table


def run_state_stream(updates: DataFrame) -> DataFrame:
    """Each run's latest value of every field, ordered by (updated_at, update_id), not arrival."""
    order = [F.col("updated_at"), F.col("update_id")]
    aggs = [F.max(F.struct(*order, F.col("status").alias("v"))).alias("status")]
    for c in RUN_STATE_COLUMNS[2:]:
        aggs.append(F.max(F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("v")))).alias(c))
    return updates.groupBy("job_id").agg(*aggs)


def _unwrap_run_state(rows: DataFrame) -> DataFrame:
    return rows.select("job_id", *[F.col(f"{c}.v").alias(c) for c in RUN_STATE_COLUMNS[1:]])


def run_run_state(spark: SparkSession, updates: DataFrame, root: str) -> None:
    """Bring the runs under ``root`` up to date. A micro-batch writes only the runs that it changed, in a partition of its own."""
    checkpoint = f"{root}/checkpoint"

    def store(changed: DataFrame, batch_id: int) -> None:
        replace_batch(_unwrap_run_state(changed), f"{root}/run_state", batch_tag(checkpoint, batch_id))

    writer = run_state_stream(updates).writeStream.outputMode("update").foreachBatch(store)
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def read_run_state(spark: SparkSession, root: str) -> DataFrame:
    """Every run as the last micro-batch that changed it left it."""
    state = F.max_by(F.struct(*RUN_STATE_COLUMNS[1:]), "batch_id").alias("state")
    return spark.read.parquet(f"{root}/run_state").groupBy("job_id").agg(state).select("job_id", "state.*")

"""Cohorts for one analysis: the campaign's events in a window around the split, with the
treatment, period and outcome columns, and the quality gate that must pass before a model runs."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import revenue_value, to_utc_timestamp_literal
from ..tables import MODEL_INPUT_COLUMNS
from .did import post_flag, treatment_flag


def window_bounds(split, window_days: int) -> tuple[Column, Column]:
    s = to_utc_timestamp_literal(split)
    span = F.make_dt_interval(F.lit(window_days))
    return s - span, s + span


def in_window(split, window_days: int) -> Column:
    """Both ends inclusive: split - window <= timestamp <= split + window."""
    lo, hi = window_bounds(split, window_days)
    return F.col("timestamp").between(lo, hi)


def analysis_view(
    events: DataFrame,
    campaign_id: str,
    split,
    treatment_channel: str = "paid_search",
    window_days: int = 30,
) -> DataFrame:
    """The cohort of one DiD job: the campaign's model-input events inside the window, with
    ``is_treatment``, ``is_post``, ``conversion_outcome`` and ``revenue_outcome``.

    The campaign and time filters reach the Parquet scan as pushed filters.
    """
    return (
        events.where((F.col("campaign_id") == F.lit(campaign_id)) & in_window(split, window_days))
        .select(*MODEL_INPUT_COLUMNS)
        .withColumns(
            {
                "is_treatment": treatment_flag(treatment_channel),
                "is_post": post_flag(split),
                "conversion_outcome": F.coalesce(
                    (F.col("event_type") == F.lit("conversion")).cast("int"), F.lit(0)
                ),
                "revenue_outcome": revenue_value("revenue_usd"),
            }
        )
    )


def register_cohort_view(cohort: DataFrame, prefix: str = "analysis") -> str:
    """Register a cohort under a name unique to this run; drop it with ``drop_cohort_view``."""
    name = f"{prefix}_{uuid.uuid4().hex}"
    cohort.createOrReplaceTempView(name)
    return name


def drop_cohort_view(spark, name: str) -> None:
    spark.catalog.dropTempView(name)


def gate_aggregates(cohort_flag: Column, treated: Column) -> list[Column]:
    """The gate's counts over the rows where ``cohort_flag`` holds."""
    return [
        F.count_if(cohort_flag).alias("row_count"),
        F.count_distinct(F.when(cohort_flag, F.col("user_anonymous_id"))).alias("unique_users"),
        F.count_if(cohort_flag & treated).alias("treatment_events"),
        F.count_if(cohort_flag & ~treated).alias("control_events"),
    ]


def gate_verdict(min_rows: int = 100, min_users: int = 10) -> list[Column]:
    too_few_rows = F.col("row_count") < F.lit(min_rows)
    too_few_users = F.col("unique_users") < F.lit(min_users)
    passed = ~too_few_rows & ~too_few_users
    reason = (
        F.when(too_few_rows, F.format_string("Insufficient data: %d rows", F.col("row_count")))
        .when(too_few_users, F.format_string("Insufficient users: %d users", F.col("unique_users")))
    )
    return [passed.alias("passed"), reason.alias("reason")]


def quality_gate(
    events: DataFrame,
    split,
    window_days: int = 30,
    min_rows: int = 100,
    min_users: int = 10,
    treatment_channel: str = "paid_search",
    by: Sequence[str] = ("campaign_id",),
) -> DataFrame:
    """Row, user and arm counts of every group's windowed cohort, with a pass or fail verdict.

    Fails with ``Insufficient data`` below ``min_rows`` rows, then ``Insufficient users`` below
    ``min_users`` distinct users. Arm sizes are reported, not enforced. Groups with no row in the
    window still get a row, with zero counts. One aggregation over the groups' rows.
    """
    by = list(by)
    cohort = in_window(split, window_days)
    treated = treatment_flag(treatment_channel)
    counts = (
        events.where(F.col(by[0]).isNotNull())
        .groupBy(*by)
        .agg(*gate_aggregates(cohort, treated))
    )
    return counts.select(
        *by, "row_count", "unique_users", "treatment_events", "control_events", *gate_verdict(min_rows, min_users)
    )

"""Duplicate handling for the event table: keep-latest reduction, duplicate audit, idempotent
appends and anonymised export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import utc_date
from ..tables import CANONICAL_COLUMNS

_VERSION_ORDER = [c for c in CANONICAL_COLUMNS if c != "event_id"]
# Versions compare by time first, then the remaining columns in table order.
_VERSION_ORDER = ["timestamp"] + [c for c in _VERSION_ORDER if c != "timestamp"]


def latest_versions(events: DataFrame, key: str = "event_id") -> DataFrame:
    """One row per key: the version with the greatest timestamp (compared as instants); ties go to
    the greatest remaining columns in table order, NULL lowest, text by code point, NaN above all
    numbers. Exact repeats collapse.

    The winning row is the maximum of a struct ordered that way, a plain ``max`` that Spark
    combines map-side, so a key repeated a million times costs one partial row per task.
    """
    best = events.groupBy(key).agg(F.max(F.struct(*_VERSION_ORDER)).alias("_v"))
    return best.select(key, *[F.col(f"_v.{c}").alias(c) for c in _VERSION_ORDER]).select(*CANONICAL_COLUMNS)


def duplicate_audit(events: DataFrame) -> DataFrame:
    """Per UTC date of each id's earliest time: ids, ids with repeats, exact repeated rows and ids
    with conflicting versions. Whole rows compare all columns, NULL equal to NULL, NaN to NaN
    (Spark's grouping already treats them so)."""
    whole = events.groupBy(*CANONICAL_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = whole.groupBy("event_id").agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_versions"),
        F.min("timestamp").alias("_first"),
    )
    return (
        per_id.groupBy(utc_date("_first").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("ids"),
            F.count_if(F.col("_rows") > 1).alias("repeated_ids"),
            F.sum(F.col("_rows") - F.col("_versions")).alias("exact_repeats"),
            F.count_if(F.col("_versions") >= 2).alias("version_conflicts"),
        )
    )


def anonymize_events(events: DataFrame, salt: str = "lift-export-2025:") -> DataFrame:
    """Replace user identifiers with salted SHA-256 hex and drop free-form properties.

    Equal ids give equal hashes, so the export still joins on users; NULL stays NULL.
    """

    def salted(c: str):
        return F.sha2(F.concat(F.lit(salt), F.col(c)), 256)

    return events.select(
        "event_id",
        salted("user_anonymous_id").alias("user_hash"),
        salted("user_id").alias("user_id_hash"),
        "timestamp",
        "event_type",
        "source_platform",
        "marketing_channel",
        "campaign_id",
        "revenue_usd",
    )


def first_per_key(rows: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """Among rows sharing a non-NULL key keep the one smallest by ``order_cols``; rows with a
    NULL key are all kept. The choice is a ``min`` of a struct, combined map-side."""
    keyed = rows.where(F.col(key).isNotNull())
    others = [c for c in rows.columns if c not in order_cols]
    best = keyed.groupBy(key).agg(F.min(F.struct(*order_cols, *[c for c in others if c != key])).alias("_r"))
    firsts = best.select(key, *[F.col(f"_r.{c}").alias(c) for c in order_cols + [c for c in others if c != key]])
    return firsts.select(*rows.columns).unionByName(rows.where(F.col(key).isNull()))

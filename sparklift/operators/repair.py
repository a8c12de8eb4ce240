"""Repair of a stored event table: one spelling per value, one row per event, unusable rows set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import broadcast_if_small, cut_lineage
from ..functions.columns import has_text
from .dedupe import latest_versions

RESPELLED = ["event_type", "source_platform", "marketing_channel"]


def quarantine_reason() -> Column:
    """Why an event can't be used; NULL for a usable one."""
    blank = {name: ~F.coalesce(has_text(name), F.lit(False)) for name in ("event_type", "source_platform")}
    return (
        F.when(F.coalesce("event_id", F.lit("")) == "", F.lit("no event_id"))
        .when(blank["event_type"], F.lit("blank event_type"))
        .when(blank["source_platform"], F.lit("blank source_platform"))
    )


def common_spellings(counts: DataFrame, column: str) -> DataFrame:
    """The values of a column that have a more frequent spelling, with it: columns ``column`` and ``respelled``.

    Spellings agree once they are lower-cased and without white space, ``-`` and ``_``. Among equally frequent
    ones, the smallest counts.
    """
    plain = F.regexp_replace(F.lower(column), r"(?U)[\s_-]+", "")
    values = counts.where(F.col(column).isNotNull()).groupBy(column).agg(F.sum("n").alias("n")).withColumn("plain", plain)
    best = values.groupBy("plain").agg(F.min_by(column, F.struct(-F.col("n"), column)).alias("respelled"))
    return values.join(best, "plain").where(F.col(column) != F.col("respelled")).select(column, "respelled")


def repair_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired events, one row per ``event_id``, and the unusable ones, unchanged but for their ``reason``.

    Types, platforms and channels take their most frequent spelling; a blank channel and a revenue that isn't a
    number become NULL. Of each event's rows, the latest version stays. Repairing the result changes nothing.
    """
    judged = events.withColumn("reason", quarantine_reason())
    usable = judged.where("reason IS NULL").drop("reason")
    usable = usable.withColumns(
        {
            "marketing_channel": F.when(has_text("marketing_channel"), F.col("marketing_channel")),
            "revenue_usd": F.when(~F.isnan("revenue_usd"), F.col("revenue_usd")),
        }
    )
    # Few combinations of the three columns occur, so one pass over the events counts all spellings.
    counts = cut_lineage(usable.groupBy(*RESPELLED).agg(F.count("*").alias("n")))
    for column in RESPELLED:
        usable = usable.join(broadcast_if_small(common_spellings(counts, column)), column, "left")
        usable = usable.withColumn(column, F.coalesce("respelled", column)).drop("respelled")
    return latest_versions(usable), judged.where("reason IS NOT NULL")

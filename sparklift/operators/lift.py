"""Other lift views of a campaign: mean difference, CUPED, power and a sequential DiD monitor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import to_utc_timestamp_literal, utc_date
from .did import CELLS, in_groups, outcome_value, post_flag, treatment_flag


def mean_lift(
    events: DataFrame,
    treatment_channel: str = "paid_search",
    outcome_metric: str = "conversion",
    by: Sequence[str] = ("campaign_id",),
) -> DataFrame:
    """Treated minus control mean outcome per group, or of all events without ``by``, with no time period."""
    by = list(by)
    treated = treatment_flag(treatment_channel)
    y = outcome_value(outcome_metric)
    return (
        in_groups(events, by)
        .groupBy(*by)
        .agg(
            F.avg(F.when(treated, y)).alias("treatment_mean"),
            F.avg(F.when(~treated, y)).alias("control_mean"),
            F.count_if(treated).alias("treated_events"),
            F.count_if(~treated).alias("control_events"),
        )
        .select(
            *by,
            "treatment_mean",
            "control_mean",
            (F.col("treatment_mean") - F.col("control_mean")).alias("effect_size"),
            "treated_events",
            "control_events",
        )
    )


def cuped_lift(
    events: DataFrame,
    split,
    treatment_channel: str = "paid_search",
    conversion_event: str = "conversion",
) -> DataFrame:
    """User-level lift on post-split conversions, variance-reduced with pre-split conversions.

    Users are first reduced to one row per (campaign, user); every campaign statistic then comes
    from one aggregation of user-level moments: theta = cov(X, Y) / var(X), the adjusted arm
    means are mean(Y) - theta * (mean(X) - overall mean X), and var(Y_adj) is
    var(Y) - 2 theta cov(X, Y) + theta^2 var(X).
    """
    s = to_utc_timestamp_literal(split)
    is_conv = F.col("event_type") == F.lit(conversion_event)
    users = (
        events.where(F.col("campaign_id").isNotNull() & F.col("user_anonymous_id").isNotNull())
        .groupBy("campaign_id", "user_anonymous_id")
        .agg(
            F.max(treatment_flag(treatment_channel).cast("int")).alias("t"),
            F.count_if(is_conv & (F.col("timestamp") >= s)).cast("double").alias("y"),
            F.count_if(is_conv & (F.col("timestamp") < s)).cast("double").alias("x"),
        )
    )
    treated = F.col("t") == 1
    stats = users.groupBy("campaign_id").agg(
        F.count_if(treated).alias("users_treated"),
        F.count_if(~treated).alias("users_control"),
        F.covar_samp("x", "y").alias("_cov"),
        F.var_samp("x").alias("_vx"),
        F.var_samp("y").alias("_vy"),
        F.avg("x").alias("_mx"),
        F.avg(F.when(treated, F.col("y"))).alias("_my_t"),
        F.avg(F.when(~treated, F.col("y"))).alias("_my_c"),
        F.avg(F.when(treated, F.col("x"))).alias("_mx_t"),
        F.avg(F.when(~treated, F.col("x"))).alias("_mx_c"),
    )
    theta = F.when(F.col("_vx").isNotNull() & (F.col("_vx") != 0), F.col("_cov") / F.col("_vx")).otherwise(F.lit(0.0))
    staged = stats.withColumn("theta", theta)
    raw = F.col("_my_t") - F.col("_my_c")
    adj = raw - F.col("theta") * (F.col("_mx_t") - F.col("_mx_c"))
    var_adj = (
        F.col("_vy")
        - F.lit(2.0) * F.col("theta") * F.coalesce(F.col("_cov"), F.lit(0.0))
        + F.col("theta") * F.col("theta") * F.coalesce(F.col("_vx"), F.lit(0.0))
    )
    return staged.select(
        "campaign_id",
        "users_treated",
        "users_control",
        "theta",
        raw.alias("raw_effect"),
        adj.alias("cuped_effect"),
        F.when(F.col("_vy").isNotNull() & (F.col("_vy") != 0), F.lit(1.0) - var_adj / F.col("_vy")).alias(
            "variance_reduction"
        ),
    )


def _normal_quantile(p: float) -> float:
    from statistics import NormalDist

    return NormalDist().inv_cdf(p)


def power_analysis(
    events: DataFrame,
    split,
    treatment_channel: str = "paid_search",
    alpha: float = 0.05,
    power: float = 0.8,
    relative_mde: float = 0.1,
    conversion_event: str = "conversion",
    z_alpha: float | None = None,
    z_power: float | None = None,
) -> DataFrame:
    """Events per arm needed to detect a relative lift of the baseline conversion rate, by the
    two-proportion normal approximation, and whether the post period already has them.

    The baseline is the control arm's pre-split conversion rate per event.
    """
    za = z_alpha if z_alpha is not None else round(_normal_quantile(1 - alpha / 2), 6)
    zb = z_power if z_power is not None else round(_normal_quantile(power), 6)
    treated = treatment_flag(treatment_channel)
    post = post_flag(split)
    conv = F.col("event_type") == F.lit(conversion_event)
    stats = (
        events.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(
            F.count_if(~treated & ~post).alias("_n00"),
            F.count_if(~treated & ~post & conv).alias("_s00"),
            F.count_if(treated & post).alias("treated_post"),
            F.count_if(~treated & post).alias("control_post"),
        )
    )
    p = F.when(F.col("_n00") > 0, F.col("_s00") / F.col("_n00"))
    staged = stats.withColumn("baseline_rate", p)
    b = F.col("baseline_rate")
    delta = F.lit(relative_mde) * b
    needed = F.ceil(F.lit((za + zb) ** 2) * F.lit(2.0) * b * (F.lit(1.0) - b) / (delta * delta))
    staged = staged.withColumn(
        "required_per_arm", F.when(b.isNotNull() & (b > 0) & (b < 1), needed.cast("long"))
    )
    r = F.col("required_per_arm")
    return staged.select(
        "campaign_id",
        "baseline_rate",
        "required_per_arm",
        "treated_post",
        "control_post",
        F.when(r.isNotNull(), (F.col("treated_post") >= r) & (F.col("control_post") >= r)).alias("powered"),
    )


def sequential_lift(
    events: DataFrame,
    split,
    treatment_channel: str = "paid_search",
    outcome_metric: str = "conversion",
) -> DataFrame:
    """Daily cumulative DiD per campaign from the split's date to the campaign's last event date.

    Events are reduced to per-(campaign, day, cell) sums first; days before the split's date are
    folded into the split's date, since every as-of date includes them. Running sums over the
    few day rows of each campaign then give each date's cells without re-reading events.
    """
    s = to_utc_timestamp_literal(split)
    split_day = utc_date(s)
    flagged = events.where(F.col("campaign_id").isNotNull()).select(
        "campaign_id",
        utc_date("timestamp").alias("_day"),
        treatment_flag(treatment_channel).alias("is_treatment"),
        post_flag(split).alias("is_post"),
        outcome_value(outcome_metric).alias("y"),
    )
    aggs = []
    for c in CELLS:
        in_cell = (F.col("is_treatment") == F.lit(c[0] == "1")) & (F.col("is_post") == F.lit(c[1] == "1"))
        aggs += [
            F.count_if(in_cell).alias(f"n{c}"),
            F.coalesce(F.sum(F.when(in_cell, F.col("y"))), F.lit(0.0)).alias(f"s{c}"),
            F.coalesce(F.sum(F.when(in_cell, F.col("y") * F.col("y"))), F.lit(0.0)).alias(f"q{c}"),
        ]
    daily = flagged.groupBy("campaign_id", F.greatest(F.col("_day"), split_day).alias("as_of_date")).agg(*aggs)
    last_day = flagged.groupBy("campaign_id").agg(F.max("_day").alias("_last"))
    grid = last_day.select(
        "campaign_id", F.explode(F.sequence(split_day, F.col("_last"))).alias("as_of_date")
    )
    running = Window.partitionBy("campaign_id").orderBy("as_of_date").rowsBetween(Window.unboundedPreceding, 0)
    cum = grid.join(daily, ["campaign_id", "as_of_date"], "left").select(
        "campaign_id",
        "as_of_date",
        *[
            F.sum(F.coalesce(F.col(f"{k}{c}"), F.lit(0))).over(running).alias(f"{k}{c}")
            for c in CELLS
            for k in ("n", "s", "q")
        ],
    )
    n = {c: F.col(f"n{c}") for c in CELLS}
    m = {c: F.col(f"s{c}") / n[c] for c in CELLS}
    full = n["00"] > 0
    for c in CELLS[1:]:
        full = full & (n[c] > 0)
    total_n = n["00"] + n["01"] + n["10"] + n["11"]
    within = sum(
        (F.greatest(F.col(f"q{c}") - F.col(f"s{c}") * F.col(f"s{c}") / n[c], F.lit(0.0)) for c in CELLS),
        F.lit(0.0),
    )
    inv_n = sum((F.lit(1.0) / n[c] for c in CELLS), F.lit(0.0))
    effect = (m["11"] - m["10"]) - (m["01"] - m["00"])
    se = F.when(total_n > 4, F.sqrt(within / (total_n - 4) * inv_n))
    out = cum.where(full).select(
        "campaign_id", "as_of_date", effect.alias("effect_size"), se.alias("standard_error"), total_n.alias("n_events")
    )
    return out.select(
        "campaign_id",
        "as_of_date",
        "effect_size",
        "standard_error",
        F.when(F.col("standard_error") > 0, F.col("effect_size") / F.col("standard_error")).alias("z"),
        "n_events",
    )


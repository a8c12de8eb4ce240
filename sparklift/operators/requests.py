"""Answering analysis requests from the job queue, many at once, in one plan.

Each request names a campaign, a split (or none, meaning the campaign's median time), a treatment
channel and an outcome. Joining the events to the requests would copy every event of a popular
campaign once per request, so the events are first reduced to per-(campaign, channel, day) sums.
Each request then reads the running totals at its split day: days before it are pre, later days
post. Only a split that is not at midnight needs the events of its own day, and only those are
read again, for the distinct (campaign, split) pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import broadcast_if_small, cut_lineage
from ..functions.columns import parse_json, parse_split_text, revenue_value, utc_date
from . import did
from .median import exact_median_split

UNKNOWN_MODEL = "Unknown model: "
MISSING_CAMPAIGN = "campaign_id is required for DID analysis"
UNREADABLE_SPLIT = "split_date is not a date: "
SUPPORTED_MODEL = "did"

ANSWER_COLUMNS = [
    "message_id",
    "job_id",
    "client_id",
    "model_name",
    "status",
    "error",
    "campaign_id",
    "split",
    "effect_size",
    "standard_error",
    "p_value",
    "confidence_interval_lower",
    "confidence_interval_upper",
    "n_events",
]


def params_object(params: Column) -> Column:
    """The parameters as a VARIANT object; NULL, unparseable or non-object text counts as {}."""
    parsed = parse_json(params)
    return F.when(F.startswith(F.schema_of_variant(parsed), F.lit("OBJECT")), parsed).otherwise(
        F.parse_json(F.lit("{}"))
    )


def sorted_params_json(params: Column) -> Column:
    """Parameters re-serialised with keys sorted (VARIANT objects keep their keys sorted)."""
    return F.to_json(params_object(params))


def parse_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct message, with its parameters and, for requests that cannot run, the
    failure: an unknown model (checked first), a missing campaign, or a split that is no date."""
    reqs = requests.dropDuplicates(["message_id"])
    staged = reqs.withColumn("_p", params_object(F.col("params")))
    p = F.col("_p")
    campaign = F.try_variant_get(p, "$.campaign_id", "string")
    staged = staged.select(
        "*",
        campaign.alias("campaign_id"),
        parse_split_text(F.try_variant_get(p, "$.split_date", "string")).alias("_split_given"),
        F.coalesce(F.try_variant_get(p, "$.treatment_channel", "string"), F.lit("paid_search")).alias("_channel"),
        F.coalesce(F.try_variant_get(p, "$.outcome_metric", "string"), F.lit("conversion")).alias("_metric"),
        F.nullif(F.trim(F.try_variant_get(p, "$.split_date", "string")), F.lit("")).alias("_split_text"),
        F.to_json(p).alias("_params_json"),
    )
    model = F.col("model_name")
    error = F.when(
        model.isNull() | (model != F.lit(SUPPORTED_MODEL)),
        F.concat(F.lit(UNKNOWN_MODEL), F.coalesce(model, F.lit("None"))),
    ).when(F.col("campaign_id").isNull() | (F.col("campaign_id") == F.lit("")), F.lit(MISSING_CAMPAIGN)).when(
        F.col("_split_text").isNotNull() & F.col("_split_given").isNull(), F.concat(F.lit(UNREADABLE_SPLIT), F.col("_split_text"))
    )
    return staged.withColumn("_failure", error).drop("_p", "_split_text")


DAILY_SUMS = ["n", "nc", "sr", "sr2"]


def _daily_sums() -> list[Column]:
    """Rows, conversions, and the sum and sum of squares of revenue."""
    r = revenue_value("revenue_usd")
    return [
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("event_type") == F.lit("conversion")).alias("nc"),
        F.sum(r).alias("sr"),
        F.sum(r * r).alias("sr2"),
    ]


def _arm_sums(suffix: str) -> list[Column]:
    """The sums of ``_daily_sums`` for rows of the treated channel (``t_``) and all others (``c_``)."""
    treated = F.coalesce(F.col("marketing_channel") == F.col("_channel"), F.lit(False))
    return [F.sum(F.when(arm, F.col(m)).otherwise(0)).alias(f"{name}_{suffix}_{m}") for name, arm in (("t", treated), ("c", ~treated)) for m in DAILY_SUMS]


def totals_at_splits(daily: DataFrame, asked: DataFrame) -> DataFrame:
    """For each campaign, treated channel and split day asked for, the sums before that day (``pre``) and of all days.

    The split days are sorted in between the days of their campaign and read the running totals there, so the
    cost depends on days and on the different channels asked for, not on how many requests there are.
    """
    pair = ["campaign_id", "_channel"]
    pairs = broadcast_if_small(asked.select(pair).distinct())
    days = daily.join(pairs, "campaign_id").groupBy(*pair, F.col("_day").alias("_split_day")).agg(*_arm_sums("day"))
    splits = asked.select(*pair, "_split_day").distinct().withColumn("_is_split", F.lit(True))
    rows = days.unionByName(splits, allowMissingColumns=True)
    whole = Window.partitionBy(*pair)
    before = whole.orderBy("_split_day", F.desc("_is_split")).rowsBetween(Window.unboundedPreceding, -1)
    sums = [(f"{arm}_day_{m}", f"{arm}_{{}}_{m}") for arm in "tc" for m in DAILY_SUMS]
    rows = rows.select(
        *pair, "_split_day", "_is_split", *(F.sum(day).over(frame).alias(name.format(period)) for day, name in sums for period, frame in (("pre", before), ("all", whole)))
    )
    return rows.where("_is_split").drop("_is_split")


def answer_runnable(events: DataFrame, runnable: DataFrame, alpha: float = 0.05) -> DataFrame:
    """DiD statistics for each runnable request (message_id, campaign_id, _split_given,
    _channel, _metric), over all of its campaign's events, with no window."""
    campaigns = runnable.select("campaign_id").distinct()
    ev = events.join(broadcast_if_small(campaigns), "campaign_id", "left_semi")
    needs_median = runnable.where(F.col("_split_given").isNull()).select("campaign_id").distinct()
    medians = exact_median_split(ev.join(broadcast_if_small(needs_median), "campaign_id", "left_semi"))
    asked = runnable.join(medians.select("campaign_id", F.col("split").alias("_median")), "campaign_id", "left")
    # One row per request; read three times below, so computed once.
    asked = cut_lineage(
        asked.withColumn("split", F.coalesce("_split_given", "_median")).withColumn("_split_day", utc_date("split"))
    )

    daily = ev.groupBy("campaign_id", "marketing_channel", utc_date("timestamp").alias("_day")).agg(*_daily_sums())
    midnight = F.unix_micros("split") % F.lit(86_400_000_000) == 0
    cuts = asked.where(F.col("split").isNotNull() & ~midnight).select("campaign_id", "split", "_split_day").distinct()
    split_day_pre = (
        ev.withColumn("_split_day", utc_date("timestamp"))
        .join(broadcast_if_small(cuts), ["campaign_id", "_split_day"])
        .where(F.col("timestamp") < F.col("split"))
        .groupBy("campaign_id", "split", "marketing_channel")
        .agg(*_daily_sums())
    )

    def chosen(prefix: str, metric: Column = F.col("_metric")) -> list[Column]:
        """Rows, and sum and sum of squares of the outcome that the request asks for."""
        n, conversions, revenue, squares = (F.col(f"{prefix}_{m}") for m in DAILY_SUMS)
        total = F.when(metric == "conversion", conversions).when(metric == "revenue", revenue).otherwise(n)
        square = F.when(metric == "conversion", conversions).when(metric == "revenue", squares).otherwise(n)
        return [n.alias(f"{prefix}_n"), total.alias(f"{prefix}_s"), square.alias(f"{prefix}_q")]

    by_day = asked.join(broadcast_if_small(totals_at_splits(daily, asked)), ["campaign_id", "_channel", "_split_day"])
    by_day = by_day.select("message_id", *(c for arm in "tc" for period in ("pre", "all") for c in chosen(f"{arm}_{period}")))
    exact = asked.join(split_day_pre, ["campaign_id", "split"]).groupBy("message_id", "_metric").agg(*_arm_sums("x"))
    exact = exact.select("message_id", *(c for arm in "tc" for c in chosen(f"{arm}_x")))
    sums = asked.select("message_id", "split").join(by_day, "message_id", "left").join(exact, "message_id", "left")

    def v(name: str, default=0):
        return F.coalesce(F.col(name), F.lit(default))

    cells = {}
    for arm in ("t", "c"):
        pre = {k: v(f"{arm}_pre_{k}") + v(f"{arm}_x_{k}") for k in ("n", "s", "q")}
        allv = {k: v(f"{arm}_all_{k}") for k in ("n", "s", "q")}
        post = {k: allv[k] - pre[k] for k in ("n", "s", "q")}
        cells[("1" if arm == "t" else "0") + "0"] = pre
        cells[("1" if arm == "t" else "0") + "1"] = post
    moments = sums.select(
        "message_id",
        "split",
        *[
            expr
            for cell, c in cells.items()
            for expr in (
                c["n"].cast("long").alias(f"n{cell}"),
                c["s"].cast("double").alias(f"s{cell}"),
                F.when(c["n"] > 0, F.greatest(c["q"] - c["s"] * c["s"] / c["n"], F.lit(0.0))).alias(f"ss{cell}"),
            )
        ],
    )
    est = did.effect_from_moments(moments, ["message_id", "split"], alpha)
    return est.withColumn(
        "error", F.when(F.col("n_events") == 0, F.lit(did.NO_DATA)).otherwise(F.col("error"))
    )


def answer_requests(events: DataFrame, requests: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Every distinct request answered: failed requests with their error, the rest completed with
    the DiD statistics of their campaign (``no data`` when it has no events)."""
    # One row per request, read by every step below, so parsed once.
    parsed = cut_lineage(parse_requests(requests))
    runnable = parsed.where(F.col("_failure").isNull()).select(
        "message_id", "campaign_id", "_split_given", "_channel", "_metric"
    )
    stats = answer_runnable(events, runnable, alpha)
    joined = parsed.join(stats, "message_id", "left")
    failed = F.col("_failure").isNotNull()
    return joined.select(
        "message_id",
        "job_id",
        "client_id",
        "model_name",
        F.when(failed, F.lit("failed")).otherwise(F.lit("completed")).alias("status"),
        F.when(failed, F.col("_failure")).otherwise(F.col("error")).alias("error"),
        "campaign_id",
        F.when(~failed, F.col("split")).alias("split"),
        *[
            F.when(~failed, F.col(c)).alias(c)
            for c in ("effect_size", "standard_error", "p_value", "confidence_interval_lower", "confidence_interval_upper")
        ],
        F.when(~failed, F.coalesce(F.col("n_events"), F.lit(0).cast("long"))).alias("n_events"),
        "publish_time",
        "priority",
        "_params_json",
    )


def analysis_id(key: Column) -> Column:
    """A repeatable UUID-shaped id derived from a request key."""
    h = F.sha2(key, 256)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )


def stamped_results(answers: DataFrame, run_time: Column, model_version: str = "1.0.0") -> DataFrame:
    """Stored result rows of completed requests: stamped with analysis id and time, client,
    model and version, and key-sorted parameter JSON; partitioned by analysis date."""
    done = answers.where(F.col("status") == "completed")
    return done.select(
        analysis_id(F.col("message_id")).alias("analysis_id"),
        run_time.alias("analysis_timestamp"),
        "client_id",
        F.lit(SUPPORTED_MODEL).alias("model_name"),
        F.lit(model_version).alias("model_version"),
        F.col("_params_json").alias("model_parameters"),
        "job_id",
        "campaign_id",
        "split",
        "effect_size",
        "standard_error",
        "p_value",
        "confidence_interval_lower",
        "confidence_interval_upper",
        "n_events",
        "error",
        utc_date(run_time).alias("analysis_date"),
    )


def status_log(answers: DataFrame, run_time: Column) -> DataFrame:
    """The status updates of each answered job: queued (with the request's fields), running, then
    completed or failed, as an append-only log."""
    base = answers.where(F.col("job_id").isNotNull())
    queued = base.select(
        "job_id",
        F.lit(1).alias("seq"),
        F.col("publish_time").alias("updated_at"),
        F.lit("queued").alias("status"),
        "client_id",
        "model_name",
        "priority",
        F.col("_params_json").alias("parameters"),
        F.col("publish_time").alias("created_at"),
        F.lit(None).cast("timestamp").alias("started_at"),
        F.lit(None).cast("timestamp").alias("completed_at"),
        F.lit(None).cast("timestamp").alias("failed_at"),
        F.lit(None).cast("string").alias("error"),
        F.lit(None).cast("string").alias("analysis_id"),
        F.lit(None).cast("long").alias("result_rows"),
    )
    none_s = F.lit(None).cast("string")
    none_t = F.lit(None).cast("timestamp")
    running = base.select(
        "job_id", F.lit(2).alias("seq"), run_time.alias("updated_at"), F.lit("running").alias("status"),
        none_s.alias("client_id"), none_s.alias("model_name"), F.lit(None).cast("int").alias("priority"),
        none_s.alias("parameters"), none_t.alias("created_at"), run_time.alias("started_at"),
        none_t.alias("completed_at"), none_t.alias("failed_at"), none_s.alias("error"),
        none_s.alias("analysis_id"), F.lit(None).cast("long").alias("result_rows"),
    )
    done = F.col("status") == "completed"
    finished = base.select(
        "job_id", F.lit(3).alias("seq"), run_time.alias("updated_at"), F.col("status"),
        none_s.alias("client_id"), none_s.alias("model_name"), F.lit(None).cast("int").alias("priority"),
        none_s.alias("parameters"), none_t.alias("created_at"), none_t.alias("started_at"),
        F.when(done, run_time).alias("completed_at"), F.when(~done, run_time).alias("failed_at"),
        F.col("error"), F.when(done, analysis_id(F.col("message_id"))).alias("analysis_id"),
        F.when(done, F.lit(1).cast("long")).alias("result_rows"),
    )
    return queued.unionByName(running).unionByName(finished)

"""Lift models beyond the 2x2 difference-in-differences, and the registry through which users add
their own.

Every model reduces events to per-unit (user, day or campaign) rows with Spark aggregations first;
model fitting then runs on those rows with Spark ML (distributed) or, where the data is a small
panel bounded by campaigns and days rather than events, with numpy inside ``applyInPandas``.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import sys
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import broadcast_if_small, cut_lineage
from ..functions.columns import revenue_value, to_utc_timestamp_literal, utc_date
from . import did
from .lift import mean_lift

# Functions here run inside Python workers; they travel by value, so executors need only
# numpy and pandas, not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ---- model registry and standard stamping ------------------------------------------------


@dataclass
class LiftModel:
    """A table-to-table lift model: ``fit(events, by, params)`` returns one row per group with
    at least ``effect_size``; ``confidence_interval_lower``/``_upper``, ``p_value`` and
    ``diagnostics`` are optional."""

    name: str
    fit: Callable[[DataFrame, list[str], dict], DataFrame]
    version: str = "1.0.0"


@dataclass
class ModelRegistry:
    models: dict[str, LiftModel] = field(default_factory=dict)

    def register(self, model: LiftModel) -> None:
        if not isinstance(model, LiftModel) or not callable(getattr(model, "fit", None)):
            raise ValueError("only LiftModel instances with a fit function can be registered")
        self.models[model.name] = model

    def get(self, name: str) -> LiftModel | None:
        return self.models.get(name)

    def require(self, name: str) -> LiftModel:
        """The model of that name; an unknown one is an error that lists those there are."""
        if name not in self.models:
            raise ValueError(f"Unknown model: {name}; registered are {', '.join(self.list())}")
        return self.models[name]

    def list(self) -> list[str]:
        return sorted(self.models)


def _did_model(events: DataFrame, by: list[str], params: dict) -> DataFrame:
    if params.get("campaign_id"):
        events = events.where(F.col("campaign_id") == params["campaign_id"])
    return did.did_effect(
        events,
        params.get("split_date", "2025-11-01T00:00:00Z"),
        params.get("treatment_channel", "paid_search"),
        params.get("outcome_metric", "conversion"),
        by=by,
    )


def _mean_lift_model(events: DataFrame, by: list[str], params: dict) -> DataFrame:
    return mean_lift(events, params.get("treatment_channel", "paid_search"), params.get("outcome_metric", "conversion"), by)


def default_registry() -> ModelRegistry:
    """The built-in models: ``did`` and the plug-in example ``mean_lift``."""
    registry = ModelRegistry()
    registry.register(LiftModel("did", _did_model))
    registry.register(LiftModel("mean_lift", _mean_lift_model))
    return registry


RUN_STATISTICS = [
    "campaign_id", "treatment_mean", "control_mean", "effect_size", "standard_error", "p_value",
    "confidence_interval_lower", "confidence_interval_upper", "error",
]
OUTPUT_CONTRACT = ["effect_size", "confidence_interval_lower", "confidence_interval_upper", "p_value", "diagnostics"]


def stamp_results(results: DataFrame, model: LiftModel, params: dict, client_id: str, run_time, analysis_id: str) -> DataFrame:
    """Add the standard stamp to a model's output: analysis id and time, model name and version,
    client and key-sorted parameter JSON, each only when the model did not set it; diagnostics
    become JSON text. Missing output-contract columns are NULL."""
    stamps = {
        "analysis_id": F.lit(analysis_id),
        "analysis_timestamp": to_utc_timestamp_literal(run_time),
        "model_name": F.lit(model.name),
        "client_id": F.lit(client_id),
        "model_version": F.lit(model.version),
        "model_parameters": F.lit(json.dumps(params, sort_keys=True, separators=(",", ":"), ensure_ascii=False)),
    }
    out = results.withColumns({k: v for k, v in stamps.items() if k not in results.columns})
    for c in OUTPUT_CONTRACT:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast("string" if c == "diagnostics" else "double"))
    diag_type = out.schema["diagnostics"].dataType
    if not isinstance(diag_type, T.StringType):
        out = out.withColumn("diagnostics", F.to_json("diagnostics"))
    return out.withColumn("analysis_date", utc_date("analysis_timestamp"))


def apply_model(
    events: DataFrame,
    registry: ModelRegistry,
    model_name: str,
    params: dict,
    client_id: str,
    results_path: str,
    run_time,
    analysis_id: str,
    by: Sequence[str] = ("campaign_id",),
) -> DataFrame:
    """Run a registered model per group, stamp its output and append it to the results table."""
    model = registry.require(model_name)
    stamped = stamp_results(model.fit(events, list(by), params), model, params, client_id, run_time, analysis_id)
    stamped.write.mode("append").partitionBy("analysis_date").parquet(results_path)
    # models differ in their columns, and the table holds those of all
    results = events.sparkSession.read.option("mergeSchema", "true").parquet(results_path)
    return results.where(F.col("analysis_id") == F.lit(analysis_id))


def run_registered_model(
    events: DataFrame,
    registry: ModelRegistry,
    model_name: str,
    params: dict,
    client_id: str,
    results_path: str,
    run_time=None,
    analysis_id: str | None = None,
) -> DataFrame:
    """One registered model run by its name over all of ``events``: its result is stored, and returned as a run summary.

    While it runs, the model's view of the events has a name of its own. An unknown name is an error that lists the
    registered ones, raised before any data is read. Statistics that a model doesn't give are NULL.
    """
    registry.require(model_name)
    spark = events.sparkSession
    analysis_id = analysis_id or str(uuid.uuid4())
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    view = f"analysis_{uuid.uuid4().hex}"
    events.createOrReplaceTempView(view)
    try:
        rows = spark.table(view)
        data_rows = rows.count()
        done = apply_model(rows, registry, model_name, params, client_id, results_path, run_time, analysis_id, by=())
    finally:
        spark.catalog.dropTempView(view)
    given = {name: F.col(name) if name in done.columns else F.lit(None) for name in RUN_STATISTICS}
    return done.select(
        F.lit("success").alias("status"),
        "model_name",
        "client_id",
        F.lit(data_rows).cast("long").alias("data_rows"),
        F.lit(1).cast("long").alias("result_rows"),
        *(value.cast("string" if name in ("campaign_id", "error") else "double").alias(name) for name, value in given.items()),
    )


# ---- user connectors -----------------------------------------------------------------------


@dataclass
class Connector:
    """A raw-record-to-event mapping run incrementally: ``transform`` maps raw rows (already past
    the cursor) to event columns; ``cursor_col`` orders raw records within a ``source_col``."""

    name: str
    transform: Callable[[DataFrame], DataFrame]
    cursor_col: str
    source_col: str


def conform_events(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Columns matched by name onto the canonical event schema: missing ones NULL, types cast."""
    from ..tables import CANONICAL_SCHEMA

    cols = []
    for f in CANONICAL_SCHEMA.fields:
        cols.append((F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name))
    return df.select(*cols, *extra)


def apply_connector(raw: DataFrame, connector: Connector, cursors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records past each source's saved cursor mapped to conformed events, plus the advanced
    cursors (greatest processed cursor value per source, else the saved one)."""
    saved = cursors.select(F.col(connector.source_col), F.col("since_id").alias("_cursor"))
    fresh = raw.join(broadcast_if_small(saved), connector.source_col, "left").where(
        F.col("_cursor").isNull() | (F.col(connector.cursor_col) > F.col("_cursor"))
    )
    events = conform_events(connector.transform(fresh.drop("_cursor")), extra=[connector.source_col])
    newest = fresh.groupBy(connector.source_col).agg(F.max(connector.cursor_col).alias("_newest"))
    advanced = cursors.join(newest, connector.source_col, "full_outer").select(
        connector.source_col, F.coalesce("_newest", "since_id").alias("since_id")
    )
    return events, advanced


# ---- Shapley credit -----------------------------------------------------------------


def shapley_channel_credit(events: DataFrame, channels: Sequence[str], conversion_event: str = "conversion") -> DataFrame:
    """Conversions credited to channels by their Shapley value.

    Each user's coalition is the set of channels they touched; a coalition's value is the
    number of converting users whose coalition is contained in it. Users are reduced to one
    bitmask row each, coalitions to at most 2^channels rows, and the value function and the
    Shapley sums are computed from those rows by exploding each coalition into its supersets, so
    the work after the first aggregation is bounded by the number of channels, not by data.
    """
    channels = list(channels)
    n = len(channels)
    bit = F.lit(0)
    for i, ch in enumerate(channels):
        bit = bit + F.when(F.col("marketing_channel") == F.lit(ch), F.lit(1 << i)).otherwise(F.lit(0))
    users = (
        events.where(F.col("user_anonymous_id").isNotNull())
        .groupBy("user_anonymous_id")
        .agg(
            F.bit_or(bit).alias("mask"),
            F.max((F.col("event_type") == F.lit(conversion_event)).cast("int")).alias("converted"),
        )
    )
    coalitions = users.groupBy("mask").agg(F.sum("converted").alias("conv"))
    all_masks = F.sequence(F.lit(0), F.lit((1 << n) - 1))
    supersets = coalitions.select(
        F.explode(F.filter(all_masks, lambda s: F.bitwise_not(s).bitwiseAND(F.col("mask")) == 0)).alias("s"), "conv"
    )
    value = supersets.groupBy("s").agg(F.sum("conv").alias("v"))
    fact = [math.factorial(k) for k in range(n + 1)]
    weights = F.array(*[F.lit(fact[k] * fact[n - k - 1] / fact[n]) for k in range(n)])
    terms = value.select(
        F.col("s"), F.col("v"), F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("i")
    ).where(F.col("s").bitwiseAND(F.expr("shiftleft(1, i)")) == 0)
    with_i = value.select(F.col("s").alias("si"), F.col("v").alias("vi"))
    joined = terms.join(with_i, F.col("si") == F.col("s").bitwiseOR(F.expr("shiftleft(1, i)")))
    size = F.bit_count(F.col("s"))
    contrib = joined.select(
        "i", (F.element_at(weights, (size + 1).cast("int")) * (F.col("vi") - F.col("v"))).alias("c")
    )
    names = F.array(*[F.lit(c) for c in channels])
    credit = contrib.groupBy("i").agg(F.sum("c").alias("conversions"))
    total = F.sum("conversions").over(Window.partitionBy())
    return credit.select(
        F.element_at(names, (F.col("i") + 1).cast("int")).alias("marketing_channel"),
        "conversions",
        (F.col("conversions") / total).alias("share"),
    )


# ---- hierarchical pooling ----------------------------------------------------------------


def hierarchical_lift(estimates: DataFrame, z: float = 1.959964) -> DataFrame:
    """Partial pooling of per-campaign estimates under a normal hierarchical model.

    Each campaign's effect is drawn from N(mu, tau^2) and observed with its standard error. The
    hyperparameters are estimated by the DerSimonian-Laird method of moments; each campaign's
    posterior is normal with precision-weighted mean. Only two scalars leave the executors.
    """
    usable = estimates.where(F.col("effect_size").isNotNull() & (F.col("standard_error") > 0))
    w = F.lit(1.0) / (F.col("standard_error") * F.col("standard_error"))
    s = usable.agg(
        F.count(F.lit(1)).alias("k"),
        F.sum(w).alias("sw"),
        F.sum(w * w).alias("sw2"),
        F.sum(w * F.col("effect_size")).alias("swy"),
        F.sum(w * F.col("effect_size") * F.col("effect_size")).alias("swy2"),
    ).first()
    if s is None or not s["k"]:
        tau2, mu = 0.0, None
    else:
        mu_fixed = s["swy"] / s["sw"]
        q = s["swy2"] - s["sw"] * mu_fixed * mu_fixed
        denom = s["sw"] - s["sw2"] / s["sw"]
        tau2 = max(0.0, (q - (s["k"] - 1)) / denom) if denom > 0 else 0.0
        mu = _pooled_mean(usable, tau2)
    se2 = F.col("standard_error") * F.col("standard_error")
    prior_mean = F.lit(mu).cast("double")
    if tau2 > 0:
        precision = F.lit(1.0) / se2 + F.lit(1.0 / tau2)
        post_mean = (F.col("effect_size") / se2 + prior_mean / F.lit(tau2)) / precision
        post_sd = F.sqrt(F.lit(1.0) / precision)
        shrink = se2 / (se2 + F.lit(tau2))
    else:
        # No spread between campaigns: all share the pooled mean, known as well as all of them together tell.
        pooled_sd = s["sw"] ** -0.5 if s is not None and s["k"] else None
        post_mean, post_sd, shrink = prior_mean, F.lit(pooled_sd).cast("double"), F.lit(1.0)
    ok = F.col("effect_size").isNotNull() & (F.col("standard_error") > 0)
    return estimates.select(
        "campaign_id",
        "effect_size",
        "standard_error",
        F.when(ok, post_mean).alias("posterior_mean"),
        F.when(ok, post_sd).alias("posterior_sd"),
        F.when(ok, post_mean - F.lit(z) * post_sd).alias("credible_interval_lower"),
        F.when(ok, post_mean + F.lit(z) * post_sd).alias("credible_interval_upper"),
        F.when(ok, shrink).alias("shrinkage"),
        prior_mean.alias("prior_mean"),
        F.lit(math.sqrt(tau2)).alias("prior_sd"),
    )


def _pooled_mean(usable: DataFrame, tau2: float) -> float:
    w = F.lit(1.0) / (F.col("standard_error") * F.col("standard_error") + F.lit(tau2))
    r = usable.agg((F.sum(w * F.col("effect_size")) / F.sum(w)).alias("mu")).first()
    return r["mu"]


# ---- user-level units for propensity and double machine learning -------------------------


def user_units(events: DataFrame, split, treatment_channel: str = "paid_search", conversion_event: str = "conversion") -> DataFrame:
    """One row per (campaign, user): exposure (any row on the treatment channel), post-split
    conversions (outcome) and pre-split covariates."""
    s = to_utc_timestamp_literal(split)
    pre = F.col("timestamp") < s
    conv = F.col("event_type") == F.lit(conversion_event)
    return (
        events.where(F.col("campaign_id").isNotNull() & F.col("user_anonymous_id").isNotNull())
        .groupBy("campaign_id", "user_anonymous_id")
        .agg(
            F.max(did.treatment_flag(treatment_channel).cast("int")).alias("treated"),
            F.count_if(conv & ~pre).cast("double").alias("y"),
            F.count_if(pre).cast("double").alias("pre_events"),
            F.count_if(pre & conv).cast("double").alias("pre_conversions"),
            F.sum(F.when(pre, revenue_value("revenue_usd")).otherwise(0.0)).alias("pre_revenue"),
            F.count_distinct(F.when(pre, F.col("source_platform"))).cast("double").alias("platforms"),
            F.count_if(pre & F.col("user_id").isNotNull()).cast("double").alias("identified_events"),
        )
    )


COVARIATES = ["pre_events", "pre_conversions", "pre_revenue", "platforms", "identified_events"]


def _feature_pipeline(label: str | None = None):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    stages = [
        StringIndexer(inputCol="campaign_id", outputCol="_campaign_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_campaign_idx"], outputCols=["_campaign_vec"]),
        VectorAssembler(inputCols=COVARIATES + ["_campaign_vec"], outputCol="features"),
    ]
    return Pipeline(stages=stages)


def propensity_matching(units: DataFrame, strata: int = 10) -> DataFrame:
    """Average effect on the treated by subclassification on a learned propensity score.

    A logistic regression (Spark ML, distributed) predicts exposure from the pre-period
    covariates and the campaign; users are matched within equal-width propensity strata of
    their campaign, and each stratum's treated-minus-control outcome is weighted by its treated
    users. Strata lacking either arm are left out and counted.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import vector_to_array

    feats = _feature_pipeline().fit(units).transform(units)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)
    scored = model.fit(feats.withColumn("label", F.col("treated").cast("double"))).transform(feats)
    p = vector_to_array("probability")[1]
    stratum = F.least(F.floor(p * F.lit(strata)), F.lit(strata - 1)).cast("int")
    cells = scored.select("campaign_id", "treated", "y", stratum.alias("stratum")).groupBy("campaign_id", "stratum").agg(
        F.count_if(F.col("treated") == 1).alias("nt"),
        F.count_if(F.col("treated") == 0).alias("nc"),
        F.avg(F.when(F.col("treated") == 1, F.col("y"))).alias("yt"),
        F.avg(F.when(F.col("treated") == 0, F.col("y"))).alias("yc"),
    )
    both = (F.col("nt") > 0) & (F.col("nc") > 0)
    per_campaign = cells.groupBy("campaign_id").agg(
        F.sum("nt").alias("treated_users"),
        F.sum("nc").alias("control_users"),
        F.count_if(both).alias("matched_strata"),
        F.sum(F.when(both, F.col("nt"))).alias("_matched_treated"),
        F.sum(F.when(both, F.col("nt") * (F.col("yt") - F.col("yc")))).alias("_weighted"),
        (F.sum(F.col("nt") * F.col("yt")) / F.sum("nt") - F.sum(F.col("nc") * F.col("yc")) / F.sum("nc")).alias("naive_difference"),
    )
    return per_campaign.select(
        "campaign_id",
        "treated_users",
        "control_users",
        "matched_strata",
        F.col("_matched_treated").alias("matched_treated_users"),
        (F.col("_weighted") / F.col("_matched_treated")).alias("att"),
        "naive_difference",
    )


def double_ml(units: DataFrame, folds: int = 5, seed: int = 17) -> DataFrame:
    """Partially linear double machine learning with cross-fitting.

    Users are split into folds by a hash of their id. For each fold, outcome and exposure models
    (Spark ML linear and logistic regressions on the pre-period covariates and campaign) are fit
    on the other folds and predict the fold; the campaign's effect is the regression of outcome
    residuals on exposure residuals, with a heteroskedasticity-robust standard error.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import vector_to_array
    from pyspark.ml.regression import LinearRegression

    fold = (F.abs(F.xxhash64("user_anonymous_id", F.lit(seed))) % F.lit(folds)).cast("int")
    feats = _feature_pipeline().fit(units).transform(units.withColumn("fold", fold))
    feats = feats.withColumn("d", F.col("treated").cast("double"))
    parts = []
    for k in range(folds):
        train = feats.where(F.col("fold") != k)
        test = feats.where(F.col("fold") == k)
        y_model = LinearRegression(featuresCol="features", labelCol="y", regParam=0.01).fit(train)
        d_model = LogisticRegression(featuresCol="features", labelCol="d", regParam=0.01, maxIter=50).fit(train)
        scored = y_model.transform(test).withColumnRenamed("prediction", "y_hat")
        scored = d_model.setPredictionCol("_d_class").transform(scored.drop("rawPrediction", "probability"))
        parts.append(
            scored.select("campaign_id", "y", "d", "y_hat", vector_to_array("probability")[1].alias("d_hat"))
        )
    residuals = parts[0]
    for p in parts[1:]:
        residuals = residuals.unionByName(p)
    r = residuals.select("campaign_id", (F.col("y") - F.col("y_hat")).alias("ry"), (F.col("d") - F.col("d_hat")).alias("rd"))
    stats = r.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum(F.col("rd") * F.col("ry")).alias("sxy"),
        F.sum(F.col("rd") * F.col("rd")).alias("sxx"),
    )
    theta = F.col("sxy") / F.col("sxx")
    with_theta = r.join(stats, "campaign_id").withColumn("theta", F.when(F.col("sxx") > 0, theta))
    robust = with_theta.groupBy("campaign_id", "users", "theta", "sxx").agg(
        F.sum(F.pow(F.col("rd") * (F.col("ry") - F.col("theta") * F.col("rd")), 2)).alias("meat")
    )
    se = F.sqrt(F.col("meat")) / F.col("sxx")
    return robust.select(
        "campaign_id",
        "users",
        F.col("theta").alias("effect_size"),
        se.alias("standard_error"),
        (F.col("theta") - F.lit(1.959964) * se).alias("confidence_interval_lower"),
        (F.col("theta") + F.lit(1.959964) * se).alias("confidence_interval_upper"),
    )


# ---- synthetic control -------------------------------------------------------------------

SYNTH_SCHEMA = (
    "campaign_id string, donors int, pre_days int, post_days int, pre_rmse double, "
    "post_actual double, post_synthetic double, lift double, weights string"
)


def _simplex_weights(x: np.ndarray, y: np.ndarray, iters: int = 2000) -> np.ndarray:
    """Non-negative weights summing to one that minimise ||x w - y||^2 (projected gradient)."""
    k = x.shape[1]
    w = np.full(k, 1.0 / k)
    step = 1.0 / max(np.linalg.norm(x, 2) ** 2, 1e-12)
    for _ in range(iters):
        w = w - step * (x.T @ (x @ w - y))
        u = np.sort(w)[::-1]
        css = np.cumsum(u)
        rho = np.nonzero(u * np.arange(1, k + 1) > (css - 1))[0][-1]
        w = np.maximum(w - (css[rho] - 1) / (rho + 1.0), 0.0)
    return w


DONOR_POOLS = 64


def synthetic_control(events: DataFrame, split, conversion_event: str = "conversion") -> DataFrame:
    """Each campaign's daily conversions compared with a weighted mix of the other campaigns
    fitted on the days before the split; lift is the mean post-split gap per day.

    Every campaign belongs to one of 64 donor pools by a hash of its id, and the mix is made from the
    pools' daily averages, without the campaign itself in its own pool. So all campaigns serve as
    donors, while a fit reads at most 64 series and the work grows with campaigns, not with their
    square. The panel has a row for every day on which any campaign has events. ``weights`` holds the
    weight of every pool, and ``donors`` the number of campaigns in them.
    """
    s_day = utc_date(to_utc_timestamp_literal(split))
    daily = cut_lineage(
        events.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id", utc_date("timestamp").alias("day"))
        .agg(F.count_if(F.col("event_type") == F.lit(conversion_event)).cast("double").alias("rate"))
        .withColumn("pool", F.pmod(F.xxhash64("campaign_id"), F.lit(DONOR_POOLS)).cast("int"))
    )
    # The pools' sums are at most 64 values for each day, whatever the number of campaigns.
    sums = daily.groupBy("pool", "day").agg(F.sum("rate").alias("rate")).toPandas().pivot(index="day", columns="pool", values="rate")
    sums = sums.fillna(0.0).sort_index()
    members = dict(daily.groupBy("pool").agg(F.count_distinct("campaign_id")).collect())
    sizes = np.array([members[pool] for pool in sums.columns], float)
    after = daily.select("day").distinct().withColumn("post", F.col("day") >= s_day).toPandas().set_index("day")["post"]
    post = after.reindex(sums.index).to_numpy(dtype=bool)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf.set_index("day")["rate"].reindex(sums.index).fillna(0.0).to_numpy()
        own = sums.columns == pdf["pool"].iloc[0]
        left = sizes - own
        used = left > 0
        if not used.any():
            return pd.DataFrame([], columns=[c.split()[0] for c in SYNTH_SCHEMA.split(", ")])
        x = (sums.to_numpy() - np.outer(y, own))[:, used] / left[used]
        w = _simplex_weights(x[~post], y[~post]) if (~post).any() else np.full(x.shape[1], 1.0 / x.shape[1])
        gap = y - x @ w
        weights = {str(pool): float(weight) for pool, weight in zip(sums.columns[used], w, strict=True)}
        return pd.DataFrame(
            [{
                "campaign_id": pdf["campaign_id"].iloc[0],
                "donors": int(left.sum()),
                "pre_days": int((~post).sum()),
                "post_days": int(post.sum()),
                "pre_rmse": float(np.sqrt(np.mean(gap[~post] ** 2))) if (~post).any() else None,
                "post_actual": float(y[post].mean()) if post.any() else None,
                "post_synthetic": float((y - gap)[post].mean()) if post.any() else None,
                "lift": float(gap[post].mean()) if post.any() else None,
                "weights": json.dumps(weights, sort_keys=True),
            }]
        )

    return daily.groupBy("campaign_id").applyInPandas(fit, SYNTH_SCHEMA)


# ---- media mix -----------------------------------------------------------------------------


def media_mix(
    events: DataFrame,
    channels: Sequence[str],
    decay: float = 0.5,
    lag_days: int = 14,
) -> DataFrame:
    """Daily revenue split into a base (intercept and weekday seasonality) and incremental parts
    per channel, from adstocked, log-saturated daily channel activity.

    Events are reduced to one row per day; days without events count when they lie between active days at
    most ``lag_days`` apart, so a stray date adds no empty years. A day weighs as much in the fit as there
    are events around it, so a date from a wrong clock hardly moves it. Adstock weighs the activity of the
    last ``lag_days`` geometrically. Spark sums the products that least squares needs, and the fit
    keeps every channel's effect at zero or above. One row per component.
    """
    channels = list(channels)
    daily = events.groupBy(utc_date("timestamp").alias("day")).agg(
        F.sum(revenue_value("revenue_usd")).alias("revenue"),
        F.count("*").cast("double").alias("events"),
        *[F.count_if(F.col("marketing_channel") == F.lit(ch)).cast("double").alias(f"x_{i}") for i, ch in enumerate(channels)],
    )
    daily = cut_lineage(daily.where(F.col("day").isNotNull()))
    by_day = Window.orderBy("day")
    following = F.lead("day").over(by_day)
    gap_end = F.when(F.date_diff(following, "day") <= lag_days, F.date_sub(following, 1)).otherwise(F.col("day"))
    grid = daily.select("day", gap_end.alias("end")).select(F.explode(F.sequence("day", "end")).alias("day"))
    feats = grid.join(daily, "day", "left").na.fill(0.0)
    for i in range(len(channels)):
        lagged = [
            F.when(F.date_diff("day", F.lag("day", k).over(by_day)) == k, F.lag(f"x_{i}", k).over(by_day)) if k else F.col(f"x_{i}")
            for k in range(lag_days)
        ]
        stock = sum((F.coalesce(x, F.lit(0.0)) * F.lit(decay**k) for k, x in enumerate(lagged)), F.lit(0.0))
        feats = feats.withColumn(f"a_{i}", stock)
    around = Window.orderBy(F.unix_date("day")).rangeBetween(-lag_days, lag_days)
    feats = cut_lineage(feats.withColumn("weight", F.sum("events").over(around) / (2 * lag_days + 1)))
    means = feats.agg(F.count("*"), *[F.avg(f"a_{i}") for i in range(len(channels))]).first()
    spark = events.sparkSession
    schema = "component string, coefficient double, revenue double, share double"
    if not means[0]:
        return spark.createDataFrame([], schema)
    inputs = [F.log1p(F.col(f"a_{i}") / F.lit(means[i + 1] or 1.0)) for i in range(len(channels))]
    inputs += [F.lit(1.0), *[(F.dayofweek("day") == d).cast("double") for d in range(2, 8)]]
    terms = feats.select("weight", *[x.alias(f"f_{i}") for i, x in enumerate(inputs)], F.col("revenue").alias(f"f_{len(inputs)}"))
    names = terms.columns[1:]
    sums = terms.agg(*[F.sum(F.col("weight") * F.col(a) * F.col(b)) for a in names for b in names], *[F.sum(name) for name in names]).first()
    products, plain = np.split(np.array(sums, float), [len(names) ** 2])
    products = products.reshape(len(names), len(names))
    coef = _least_squares_from_products(products, len(channels))
    parts, whole = plain[: len(channels)] * coef[: len(channels)], float(plain[-1])
    rows = [("base", float(coef[len(channels)]), whole - float(parts.sum()))]  # all that no channel explains
    rows += [(ch, float(coef[i]), float(parts[i])) for i, ch in enumerate(channels)]
    return spark.createDataFrame([(*row, row[2] / whole if whole else None) for row in rows], schema)


def _least_squares_from_products(products: np.ndarray, bounded: int) -> np.ndarray:
    """Coefficients that minimise the squared error, with the first ``bounded`` ones at zero or above.

    ``products`` are the sums of products of all inputs and, last, the outcome. The best bounded fit is an
    unbounded fit of some subset of the bounded inputs, so every subset is tried; they are few channels.
    """
    free = list(range(bounded, len(products) - 1))
    best, least = np.zeros(len(products) - 1), np.inf
    for subset in range(1 << bounded):
        used = [i for i in range(bounded) if subset >> i & 1] + free
        coef = np.linalg.lstsq(products[np.ix_(used, used)], products[used, -1], rcond=1e-12)[0]
        error = products[-1, -1] - 2 * coef @ products[used, -1] + coef @ products[np.ix_(used, used)] @ coef
        if (coef[: len(used) - len(free)] >= 0).all() and error < least - 1e-9 * abs(products[-1, -1]):
            least, best = error, np.zeros(len(products) - 1)
            best[used] = coef
    return best

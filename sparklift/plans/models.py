"""Named jobs for the wider model family: registered models and connectors, Shapley credit,
hierarchical pooling, propensity matching, double machine learning, synthetic control and media
mix. Each is a function of ``(spark, tables_dir)``."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from ..config import fresh_path, use_utc
from ..functions.columns import utc_date
from ..operators import did, models
from ..operators.channel_credit import TOUCH_CHANNELS
from ..sinks.tables import content_tag, replace_batch
from ..sources import orders
from ..tables import read_table
from .estimation import DEFAULT_SPLIT, events_table
from .ingestion import saved_cursors


def apply_model_job(spark, tables_dir, model_name="mean_lift", params=None, client_id="cli-local", results_path=None):
    """A registered model (by default the plug-in example ``mean_lift``) run per campaign through
    the registry, stamped and appended to the results table."""
    params = params or {"treatment_channel": "paid_search", "outcome_metric": "conversion"}
    registry = models.default_registry()
    path = results_path or fresh_path(spark, "model_results")
    now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    events = events_table(spark, tables_dir).where(F.col("campaign_id").isNotNull())
    return models.apply_model(events, registry, model_name, params, client_id, path, now, str(uuid.uuid4()))


def custom_lift() -> models.LiftModel:
    """A plug-in as a caller writes one: the difference of mean conversion between paid search and all other rows."""

    def fit(view, by, params):
        treated = F.coalesce(F.col("marketing_channel") == "paid_search", F.lit(False))
        metric = F.coalesce(F.col("event_type") == "conversion", F.lit(False)).cast("double")
        means = view.groupBy(*by).agg(
            F.avg(F.when(treated, metric)).alias("treatment_mean"),
            F.avg(F.when(~treated, metric)).alias("control_mean"),
        )
        return means.withColumn("effect_size", F.col("treatment_mean") - F.col("control_mean"))

    return models.LiftModel("custom_lift", fit)


def registered_model_run_job(
    spark, tables_dir, model="custom_lift", client_id="cli-local", params=None, results_path=None, run_time=None, analysis_id=None
):
    """One registered model run by its name over all stored events; its stamped result is appended and summarised."""
    registry = models.default_registry()
    registry.register(custom_lift())
    registry.require(model)
    path = results_path or fresh_path(spark, "model_results")
    done = models.run_registered_model(
        events_table(spark, tables_dir), registry, model, params or {}, client_id, path, run_time, analysis_id
    )
    return done.select(
        "status", "model_name", "client_id", "data_rows", "result_rows", "treatment_mean", "control_mean", "effect_size"
    )


def order_connector() -> models.Connector:
    """The shop-order mapping expressed as a user connector: page rows to purchase events."""

    def transform(rows):
        return orders.orders_to_events(orders.latest_copy(rows))

    return models.Connector("shop_orders", transform, cursor_col="order_id", source_col="shop_domain")


def apply_connector_job(spark, tables_dir, work_dir=None):
    """A user's raw-record mapping run behind the saved cursors and conformed to the event schema.

    The events and the advanced cursors are stored, so a later run with the same ``work_dir`` adds only
    records that are new since. Returns the events stored so far.
    """
    use_utc(spark)
    root = work_dir or fresh_path(spark, "connector_events")
    flat = orders.flatten_orders(read_table(spark, tables_dir, "order_pages")).withColumn(
        "order_id", F.try_variant_get("order", "$.id", "bigint")
    )
    cursors = saved_cursors(spark, root, read_table(spark, tables_dir, "connector_state"))
    tag = content_tag(cursors, "shop_domain", "since_id")
    events, advanced = models.apply_connector(flat, order_connector(), cursors.select("shop_domain", "since_id"))
    replace_batch(events.withColumn("event_date", utc_date("timestamp")), f"{root}/events", tag, "event_date")
    replace_batch(advanced.withColumn("connector", F.lit("shop_orders")), f"{root}/cursors", tag)
    return spark.read.parquet(f"{root}/events").select(*events.columns, "event_date")


def shapley_channel_credit_job(spark, tables_dir):
    """Conversions credited to channels by Shapley value over the channel sets users saw."""
    return models.shapley_channel_credit(events_table(spark, tables_dir), TOUCH_CHANNELS)


def bayesian_hierarchical_lift_job(spark, tables_dir, split=DEFAULT_SPLIT):
    """Campaign lifts pooled across campaigns: posterior means and credible intervals."""
    estimates = did.did_effect(events_table(spark, tables_dir), split).persist()
    return models.hierarchical_lift(estimates)


def propensity_score_matching_job(spark, tables_dir, split=DEFAULT_SPLIT):
    """Campaign lift by matching treated and control users on a learned exposure propensity."""
    units = models.user_units(events_table(spark, tables_dir), split).persist()
    return models.propensity_matching(units)


def double_ml_effect_job(spark, tables_dir, split=DEFAULT_SPLIT):
    """Campaign lift by double machine learning with cross-fitted outcome and exposure models."""
    units = models.user_units(events_table(spark, tables_dir), split).persist()
    return models.double_ml(units)


def synthetic_control_job(spark, tables_dir, split=DEFAULT_SPLIT):
    """Each campaign against a weighted mix of the other campaigns fitted before the split."""
    return models.synthetic_control(events_table(spark, tables_dir), split)


def media_mix_model_job(spark, tables_dir):
    """Daily revenue split into base and per-channel incremental parts."""
    return models.media_mix(events_table(spark, tables_dir), TOUCH_CHANNELS)

"""Lift models on made-up events with a known effect."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from sparklift.operators import did, models, requests

SPLIT = "2025-11-01"
START = dt.date(2025, 10, 2)
COLUMNS = "event_id string, user_anonymous_id string, user_id string, timestamp timestamp, event_type string, source_platform string, marketing_channel string, campaign_id string, revenue_usd double"


def as_events(spark, days):
    """One event for each (day, campaign, type, channel, revenue, times), and one stray event in 1970."""
    rows = [(dt.datetime.combine(day, dt.time(12)), *rest) for day, *rest in days]
    frame = spark.createDataFrame([*rows, (dt.datetime(1970, 1, 1), "c0", "page_view", None, None, 1)], "timestamp timestamp, campaign_id string, event_type string, marketing_channel string, revenue_usd double, times int")
    return frame.withColumn("n", F.explode(F.sequence(F.lit(1), "times"))).selectExpr(
        "'e' AS event_id", "concat('u', n) AS user_anonymous_id", "CAST(NULL AS STRING) AS user_id", "timestamp", "event_type", "'web' AS source_platform", "marketing_channel", "campaign_id", "revenue_usd"
    )


def test_synthetic_control_finds_the_planted_lift_with_every_day_and_weight(spark):
    days = []
    for k in range(60):
        day = START + dt.timedelta(days=k)
        for c in range(12):
            times = 10 + (k * (c % 3 + 1)) % 7 + (5 if c == 0 and day >= dt.date(2025, 11, 1) else 0)
            days.append((day, f"c{c}", "conversion", None, None, times))
    rows = {row.campaign_id: row for row in models.synthetic_control(as_events(spark, days), SPLIT).collect()}
    assert len(rows) == 12 and {(row.donors, row.pre_days, row.post_days) for row in rows.values()} == {(11, 31, 30)}
    assert rows["c0"].lift == pytest.approx(5, abs=0.7) and rows["c1"].lift == pytest.approx(0, abs=0.1)
    assert all(sum(json.loads(row.weights).values()) == pytest.approx(1) for row in rows.values())


def test_media_mix_recovers_the_base_and_never_has_negative_effects(spark):
    days = []
    for k in range(90):
        day, touches = START + dt.timedelta(days=k), (k * 7) % 13
        days += [(day, "c1", "click", "email", None, touches)] * (touches > 0)
        days += [(day, "c1", "click", "social", None, 1 + k % 5)]
        days += [(day, "c1", "purchase", None, 1000.0 - 20.0 * (k % 5), 1)]
    rows = {row.component: row for row in models.media_mix(as_events(spark, days), ["email", "social"]).collect()}
    assert sum(row.share for row in rows.values()) == pytest.approx(1, abs=1e-3)
    assert rows["email"].coefficient >= 0 and rows["social"].coefficient == 0 and rows["base"].share > 0.9


def test_pooled_lifts_have_a_width_without_spread_between_campaigns(spark):
    frame = spark.createDataFrame([("a", 0.1, 0.2), ("b", 0.1, 0.1), ("c", None, None)], "campaign_id string, effect_size double, standard_error double")
    rows = {row.campaign_id: row for row in models.hierarchical_lift(frame).collect()}
    assert rows["a"].posterior_sd == rows["b"].posterior_sd == pytest.approx((1 / 0.04 + 1 / 0.01) ** -0.5)


def test_covariates_look_only_before_the_split(spark):
    events = as_events(spark, [(dt.date(2025, 11, 9), "c1", "conversion", "paid_search", 5.0, 3)])
    unit = models.user_units(events, SPLIT).where("campaign_id = 'c1'").first()
    assert unit.y == 1 and all(unit[name] == 0 for name in models.COVARIATES)


def test_a_missing_prepared_table_is_no_data(spark, tmp_path):
    row = did.prepared_analysis(spark, str(tmp_path / "none"), str(tmp_path / "none.csv")).first()
    assert (row.lift, row.error) == (None, did.NO_DATA)


def test_a_split_that_is_no_date_fails_its_request(spark):
    splits = ["2025-11-01", "soon", "", None]
    rows = [(f"m{k}", None, f"j{k}", "c", "did", json.dumps({"campaign_id": "c1"} | ({"split_date": x} if x is not None else {})), 5) for k, x in enumerate(splits)]
    frame = spark.createDataFrame(rows, "message_id string, publish_time timestamp, job_id string, client_id string, model_name string, params string, priority int")
    failures = {row.message_id: row._failure for row in requests.parse_requests(frame).collect()}
    assert failures == {"m0": None, "m1": "split_date is not a date: soon", "m2": None, "m3": None}

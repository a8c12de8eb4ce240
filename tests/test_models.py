"""The wider model family: registry and stamping, connectors, Shapley credit against brute
force, hierarchical pooling, and the user-level estimators on the test tables."""

import datetime as dt
import itertools
import json
import math

import pytest
from pyspark.sql import functions as F

from sparklift.operators import models
from sparklift.tables import CANONICAL_COLUMNS, CANONICAL_SCHEMA


def test_apply_model_stamps_and_stores(spark, sf001, tmp_path):
    events = spark.read.parquet(f"{sf001}/event_log.parquet").where(F.col("campaign_id").isNotNull())
    out = models.apply_model(
        events, models.default_registry(), "did", {"split_date": "2025-11-01"}, "client-a",
        str(tmp_path / "results"), dt.datetime(2025, 12, 1, 12, 0), "analysis-1",
    )
    rows = out.collect()
    assert rows and all(r.model_name == "did" and r.model_version == "1.0.0" and r.client_id == "client-a" for r in rows)
    assert json.loads(rows[0].model_parameters) == {"split_date": "2025-11-01"}
    assert {str(r.analysis_date) for r in rows} == {"2025-12-01"}
    with pytest.raises(ValueError):
        models.apply_model(events, models.default_registry(), "psm", {}, "c", str(tmp_path / "r2"), dt.datetime(2025, 1, 1), "x")


def test_conform_events_by_name(spark):
    df = spark.createDataFrame([("9", 3.5, "extra")], "event_id string, revenue_usd double, notes string")
    out = models.conform_events(df)
    assert out.columns == CANONICAL_COLUMNS
    assert out.first().revenue_usd == 3.5 and out.first().campaign_id is None


def _brute_force_shapley(masks_conversions, n):
    def value(s):
        return sum(c for m, c in masks_conversions if m & ~s == 0)

    phi = [0.0] * n
    perms = list(itertools.permutations(range(n)))
    for order in perms:
        s = 0
        for i in order:
            phi[i] += value(s | (1 << i)) - value(s)
            s |= 1 << i
    return [p / len(perms) for p in phi]


def test_shapley_matches_permutation_average(spark):
    channels = ["paid_search", "social", "email"]
    # made-up touches: users with different channel sets, some converting
    spec = [("u1", ["paid_search"], True), ("u2", ["paid_search", "social"], True), ("u3", ["social"], False),
            ("u4", ["email", "social"], True), ("u5", [], True), ("u6", ["email"], True), ("u7", ["paid_search", "email", "social"], True)]
    rows = []
    for user, chans, conv in spec:
        for i, ch in enumerate(chans):
            rows.append((f"{user}-{i}", user, None, dt.datetime(2025, 1, 1), "click", "web", ch, "c", None, None))
        if conv:
            rows.append((f"{user}-c", user, None, dt.datetime(2025, 1, 2), "conversion", "web", None, "c", None, None))
    got = {r.marketing_channel: r.conversions for r in models.shapley_channel_credit(spark.createDataFrame(rows, CANONICAL_SCHEMA), channels).collect()}
    masks = []
    for _, chans, conv in spec:
        m = sum(1 << channels.index(c) for c in chans)
        masks.append((m, 1 if conv else 0))
    want = _brute_force_shapley(masks, len(channels))
    for i, ch in enumerate(channels):
        assert got.get(ch, 0.0) == pytest.approx(want[i])


def test_hierarchical_pooling_shrinks_toward_the_mean(spark):
    est = spark.createDataFrame(
        [("a", 1.0, 0.5), ("b", -1.0, 0.5), ("c", 3.0, 0.5), ("d", 0.0, None)],
        "campaign_id string, effect_size double, standard_error double",
    )
    rows = {r.campaign_id: r for r in models.hierarchical_lift(est).collect()}
    mu = rows["a"].prior_mean
    assert mu == pytest.approx(1.0)
    for k in "abc":
        r = rows[k]
        assert abs(r.posterior_mean - mu) <= abs(r.effect_size - mu) + 1e-12
        assert r.credible_interval_lower < r.posterior_mean < r.credible_interval_upper
    assert rows["d"].posterior_mean is None


def test_user_level_estimators_run(spark, sf001):
    events = spark.read.parquet(f"{sf001}/event_log.parquet")
    units = models.user_units(events, "2025-11-01T00:00:00Z").persist()
    psm = models.propensity_matching(units).collect()
    assert psm and all(r.treated_users + r.control_users > 0 for r in psm)
    dml = models.double_ml(units, folds=2).collect()
    assert dml and any(r.effect_size is not None and math.isfinite(r.effect_size) for r in dml)

"""Difference-in-differences estimators: exact small cases, an independent least-squares fit,
and invariances."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparklift.functions.stats import t_quantiles, t_two_sided_p_values
from sparklift.operators import did, lift
from sparklift.operators.cohort import quality_gate
from sparklift.operators.fingerprint import group_fingerprint
from sparklift.operators.median import approx_median_split, exact_median_split
from sparklift.tables import CANONICAL_SCHEMA, MODEL_INPUT_COLUMNS

SPLIT = "2024-01-10"


def _event(eid, day, revenue, channel, user="u", campaign="c1", etype="conversion", hour=0):
    return (eid, user, None, dt.datetime(2024, 1, day, hour), etype, "web", channel, campaign, revenue, None)


def _frame(spark, rows):
    return spark.createDataFrame(rows, CANONICAL_SCHEMA)


@pytest.fixture()
def non_zero_effect(spark):
    # control pre 1, 3; control post 3, 5; treated pre 2, 4; treated post 9, 11
    rows = [
        _event("a", 1, 1.0, None), _event("b", 2, 3.0, None),
        _event("c", 15, 3.0, None), _event("d", 16, 5.0, None),
        _event("e", 1, 2.0, "paid_search"), _event("f", 2, 4.0, "paid_search"),
        _event("g", 15, 9.0, "paid_search"), _event("h", 16, 11.0, "paid_search"),
    ]
    return _frame(spark, rows)


def test_non_zero_effect_and_inference(non_zero_effect):
    r = did.did_effect(non_zero_effect, SPLIT, "paid_search", "revenue").collect()[0]
    assert r.effect_size == pytest.approx(5.0)
    assert r.standard_error == pytest.approx(2.0)
    assert r.p_value == pytest.approx(0.066767, abs=1e-6)
    assert r.confidence_interval_lower == pytest.approx(-0.552890, abs=1e-6)
    assert r.confidence_interval_upper == pytest.approx(10.552890, abs=1e-6)
    assert r.r_squared == pytest.approx(0.906433, abs=1e-6)
    assert (r.treatment_pre_mean, r.control_pre_mean, r.n_observations, r.n_events) == (3.0, 2.0, 4, 8)
    assert r.error is None


def test_shift_and_swap(spark, non_zero_effect):
    shifted = non_zero_effect.withColumn(
        "revenue_usd",
        F.when((F.col("marketing_channel") == "paid_search") & (F.dayofmonth("timestamp") > 10), F.col("revenue_usd") + 2.5).otherwise(F.col("revenue_usd")),
    )
    assert did.did_effect(shifted, SPLIT, "paid_search", "revenue").first().effect_size == pytest.approx(7.5)
    swapped = non_zero_effect.withColumn(
        "marketing_channel", F.when(F.col("marketing_channel").isNull(), F.lit("paid_search")).otherwise(F.lit(None))
    )
    assert did.did_effect(swapped, SPLIT, "paid_search", "revenue").first().effect_size == pytest.approx(-5.0)


def test_four_rows_give_point_estimate_only(spark):
    rows = [_event("e1", 1, 10.0, "paid_search"), _event("e2", 5, 15.0, None), _event("e3", 15, 20.0, "paid_search"), _event("e4", 20, 25.0, None)]
    r = did.did_effect(_frame(spark, rows), SPLIT, "paid_search", "revenue").first()
    assert r.effect_size == pytest.approx(0.0)
    assert r.standard_error is None and r.p_value is None and r.r_squared is None
    assert r.n_observations == 4 and r.n_events == 4


def test_missing_cell_is_an_error(spark):
    rows = [_event("e1", 1, 10.0, "paid_search"), _event("e2", 5, 15.0, None), _event("e3", 15, 20.0, None)]
    r = did.did_effect(_frame(spark, rows), SPLIT, "paid_search", "revenue").first()
    assert r.error == did.INSUFFICIENT_CELLS
    assert r.effect_size is None and r.n_observations is None and r.n_events == 3


def test_event_at_split_is_post(spark):
    rows = [_event("a", 1, 1.0, None), _event("b", 10, 3.0, None), _event("c", 1, 2.0, "paid_search"), _event("d", 10, 4.0, "paid_search")]
    cells = did.did_cells(_frame(spark, rows), SPLIT, "paid_search", "revenue").collect()
    assert {(c.is_treatment, c.is_post) for c in cells} == {(False, False), (False, True), (True, False), (True, True)}


def test_matches_least_squares_on_test_tables(spark, sf001):
    events = spark.read.parquet(f"{sf001}/event_log.parquet").where(F.col("campaign_id").isNotNull())
    got = {r.campaign_id: r for r in did.did_effect(events, "2025-11-01T00:00:00Z").collect()}
    rows = events.select(
        "campaign_id",
        did.treatment_flag().cast("double").alias("t"),
        did.post_flag("2025-11-01T00:00:00Z").cast("double").alias("p"),
        did.outcome_value().alias("y"),
    ).toPandas()
    checked = 0
    for cid, g in rows.groupby("campaign_id"):
        r = got[cid]
        if r.error is not None:
            continue
        x = np.column_stack([np.ones(len(g)), g.t, g.p, g.t * g.p])
        beta, *_ = np.linalg.lstsq(x, g.y.to_numpy(), rcond=None)
        resid = g.y.to_numpy() - x @ beta
        dof = len(g) - 4
        cov = (resid @ resid / dof) * np.linalg.inv(x.T @ x)
        se = math.sqrt(cov[3, 3])
        assert r.effect_size == pytest.approx(beta[3], abs=1e-9)
        assert r.standard_error == pytest.approx(se, rel=1e-7)
        t = beta[3] / se
        assert r.p_value == pytest.approx(float(t_two_sided_p_values([t], [dof])[0]), rel=1e-9)
        checked += 1
    assert checked > 5


def test_t_distribution_against_tables():
    # two-sided 5% critical values of Student's t, from standard tables
    table = {1: 12.7062, 2: 4.3027, 5: 2.5706, 10: 2.2281, 30: 2.0423, 120: 1.9799}
    for dof, crit in table.items():
        assert t_quantiles([0.975], [dof])[0] == pytest.approx(crit, abs=1e-4)
        assert t_two_sided_p_values([crit], [dof])[0] == pytest.approx(0.05, abs=1e-4)
    assert t_two_sided_p_values([1.959964], [1e9])[0] == pytest.approx(0.05, abs=1e-6)


def test_channel_sweep_equals_single_channel_runs(spark, sf001):
    events = spark.read.parquet(f"{sf001}/event_log.parquet")
    sweep = {(r.campaign_id, r.treatment_channel): r for r in did.did_channel_sweep(events, "2025-11-01T00:00:00Z", ["paid_search", "email"]).collect()}
    for ch in ["paid_search", "email"]:
        for r in did.did_effect(events, "2025-11-01T00:00:00Z", ch).collect():
            s = sweep[(r.campaign_id, ch)]
            assert s.n_events == r.n_events and s.error == r.error
            for c in ("effect_size", "standard_error", "p_value", "r_squared"):
                a, b = getattr(s, c), getattr(r, c)
                assert (a is None and b is None) or a == pytest.approx(b, rel=1e-7, abs=1e-12), c


def test_grouped_equals_single_group(spark, sf001):
    events = spark.read.parquet(f"{sf001}/event_log.parquet")
    by_platform = {(r.campaign_id, r.source_platform): r for r in did.did_effect(events, "2025-11-01T00:00:00Z", by=("campaign_id", "source_platform")).collect()}
    one = did.did_effect(events.where(F.col("source_platform") == "web"), "2025-11-01T00:00:00Z").collect()
    for r in one:
        g = by_platform[(r.campaign_id, "web")]
        assert g.n_events == r.n_events
        assert (g.effect_size is None and r.effect_size is None) or g.effect_size == pytest.approx(r.effect_size)


def test_median_odd_even_and_approximate(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [("c1", base + dt.timedelta(seconds=s)) for s in (5, 1, 3)] + [("c2", base), ("c2", base + dt.timedelta(microseconds=3))]
    df = spark.createDataFrame(rows, "campaign_id string, timestamp timestamp")
    got = {r.campaign_id: (r.n_events, r.split) for r in exact_median_split(df).collect()}
    assert got["c1"] == (3, base + dt.timedelta(seconds=3))
    assert got["c2"] == (2, base + dt.timedelta(microseconds=2))
    approx = {r.campaign_id: r.n_events for r in approx_median_split(df).collect()}
    assert approx == {"c1": 3, "c2": 2}


def test_hourly_fixture_gate_and_split(spark):
    # 100 hourly events, alternate rows treated, four events per user
    rows = [
        (f"e{i}", f"u{i // 4}", None, dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), "conversion", "web",
         "paid_search" if i % 2 == 0 else None, "c1", 10.0 + i, None)
        for i in range(100)
    ]
    df = _frame(spark, rows)
    gate = quality_gate(df, "2024-01-01T12:00:00", window_days=30).first()
    assert (gate.row_count, gate.unique_users, gate.passed) == (100, 25, True)
    gate99 = quality_gate(df.where(F.col("event_id") != "e99"), "2024-01-01T12:00:00", 30).first()
    assert (gate99.passed, gate99.reason) == (False, "Insufficient data: 99 rows")
    r = did.did_effect(df, "2024-01-01T12:00:00", "paid_search", "revenue").first()
    assert r.effect_size == pytest.approx(0.0, abs=1e-9)


def test_fingerprint_laws(spark, sf001):
    events = spark.read.parquet(f"{sf001}/event_log.parquet").where(F.col("campaign_id").isNotNull()).select(*MODEL_INPUT_COLUMNS)
    base = {r.campaign_id: r.fingerprint for r in group_fingerprint(events, MODEL_INPUT_COLUMNS, ["campaign_id"]).collect()}
    shuffled = group_fingerprint(events.repartition(7).orderBy(F.rand(3)), MODEL_INPUT_COLUMNS, ["campaign_id"]).collect()
    assert {r.campaign_id: r.fingerprint for r in shuffled} == base
    assert all(len(v) == 64 for v in base.values())
    one = events.limit(1)
    repeated = group_fingerprint(events.unionByName(one), MODEL_INPUT_COLUMNS, ["campaign_id"]).collect()
    assert sum(base[r.campaign_id] != r.fingerprint for r in repeated) == 1
    pair = spark.createDataFrame([("c", "a", None)], "campaign_id string, x string, y string")
    swapped = spark.createDataFrame([("c", None, "a")], "campaign_id string, x string, y string")
    empty = spark.createDataFrame([("c", "a", "")], "campaign_id string, x string, y string")
    prints = {group_fingerprint(d, ["x", "y"], ["campaign_id"]).first().fingerprint for d in (pair, swapped, empty)}
    assert len(prints) == 3


def test_mean_lift_plugin_example(spark):
    rows = [_event(f"e{i}", 1, None, "paid_search" if t else None, etype="conversion" if m else "view") for i, (m, t) in enumerate([(1, 0), (1, 1), (0, 0), (1, 1)])]
    r = lift.mean_lift(_frame(spark, rows)).first()
    assert (r.treatment_mean, r.control_mean, r.effect_size) == (1.0, 0.5, 0.5)


def test_median_through_every_refinement_pass(spark, sf001, monkeypatch):
    from oracle import assert_matches

    from sparklift.operators import median
    from sparklift.plans.estimation import MEDIAN_SPLIT_SQL

    monkeypatch.setattr(median, "DIRECT_LIMIT", 0)
    events = spark.read.parquet(f"{sf001}/event_log.parquet")
    assert_matches(median.exact_median_split(events), sf001, MEDIAN_SPLIT_SQL)


def _adjusted_by_hand(events, split, window=dt.timedelta(days=30)):
    """The adjusted lift event by event, from the deviations of each event from its cell's mean."""
    history = {}
    for e in events:
        if e.event_type == "conversion" and e.timestamp and e.timestamp < split - window:
            history[e.user_anonymous_id] = history.get(e.user_anonymous_id, 0) + 1
    history.pop(None, None)
    out = {}
    for campaign in {e.campaign_id for e in events} - {None}:
        cells = {}
        for e in events:
            if e.campaign_id == campaign and e.timestamp and abs(e.timestamp - split) <= window:
                xy = history.get(e.user_anonymous_id, 0), float(e.event_type == "conversion")
                cells.setdefault((e.marketing_channel == "paid_search", e.timestamp >= split), []).append(xy)
        if len(cells) < 4:
            out[campaign] = None
            continue
        means = {k: np.mean(v, axis=0) for k, v in cells.items()}
        dx, dy = np.concatenate([np.array(v) - means[k] for k, v in cells.items()]).T
        theta = dx @ dy / (dx @ dx) if dx @ dx > 0 else 0.0
        left, free = ((dy - theta * dx) ** 2).sum(), len(dx) - 4
        m = {k: y - theta * x for k, (x, y) in means.items()}
        effect = m[True, True] - m[True, False] - m[False, True] + m[False, False]
        error = math.sqrt(left / free * sum(1 / len(v) for v in cells.values())) if free else None
        out[campaign] = effect, error, theta, 1 - left / (dy @ dy) if dy @ dy > 0 else None, len(dx)
    return out


@pytest.mark.parametrize("scale", ["tiny", "odd"])
def test_adjusted_lift_matches_event_by_event_computation(spark, request, scale):
    events = spark.read.parquet(f"{request.getfixturevalue(scale)}/event_log.parquet")
    wanted = _adjusted_by_hand(events.collect(), dt.datetime(2025, 11, 1))
    plain = {r.campaign_id: r for r in did.did_effect(
        events.where("timestamp BETWEEN '2025-10-02' AND '2025-12-01'"), "2025-11-01").collect()}
    rows = did.cuped_did_effect(events, "2025-11-01").collect()
    assert {r.campaign_id for r in rows} == set(wanted) and len(rows) == len(wanted)
    for r in rows:
        if wanted[r.campaign_id] is None:
            assert r.error and r.effect_size is r.theta is r.variance_reduction is r.unadjusted_effect is None
            continue
        got = r.effect_size, r.standard_error, r.theta, r.variance_reduction, r.n_events
        for a, b in zip(got, wanted[r.campaign_id], strict=True):
            assert a == (b if b is None else pytest.approx(b, rel=1e-9, abs=1e-12))
        assert r.unadjusted_effect == pytest.approx(plain[r.campaign_id].effect_size, abs=1e-12)
        assert r.unadjusted_standard_error == pytest.approx(plain[r.campaign_id].standard_error)
        assert r.variance_reduction is None or r.variance_reduction >= 0


def test_adjustment_removes_what_earlier_conversions_explain(spark):
    """Made-up users: those who converted before convert again, the others never do."""
    rows = []
    for u in range(40):
        loyal = u % 2 == 0
        if loyal:
            rows.append(_event(f"h{u}", 1, 0.0, None, f"u{u}"))
        channel = "paid_search" if u % 4 < 2 else None
        for day in (15, 25):
            rows.append(_event(f"{u}-{day}", day, 0.0, channel, f"u{u}", etype="conversion" if loyal else "page_view"))
    r = did.cuped_did_effect(_frame(spark, rows), "2024-01-20", window_days=10).first()
    assert (r.theta, r.variance_reduction, r.effect_size, r.standard_error) == (1.0, 1.0, 0.0, 0.0)
    assert r.unadjusted_standard_error > 0.1 and r.n_events == 80
    assert did.cuped_did_effect(_frame(spark, []), "2024-01-20").collect() == []

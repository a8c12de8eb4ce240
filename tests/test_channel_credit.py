"""Channel-credit jobs against a brute-force join of every conversion with its touches."""

import re

import pytest
from oracle import assert_matches

from sparklift.operators import channel_credit as A
from sparklift.plans import channel_credit as P

CASES = [
    ("first_touch", P.first_touch_channel_credit_job, P.FIRST_TOUCH_SQL),
    ("last_touch", P.last_touch_channel_credit_job, P.LAST_TOUCH_SQL),
    ("linear", P.linear_channel_credit_job, P.LINEAR_SQL),
    ("position", P.position_based_channel_credit_job, P.POSITION_SQL),
    ("time_decay", P.time_decay_channel_credit_job, P.TIME_DECAY_SQL),
    ("paths", P.conversion_paths_job, P.CONVERSION_PATHS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_credit_matches_brute_force(spark, request, which, name, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_matches(job(spark, tables_dir), tables_dir, sql, tol=1e-7)


@pytest.mark.parametrize("job", [c[1] for c in CASES[:5]], ids=[c[0] for c in CASES[:5]])
def test_credits_sum_to_conversions(spark, sf001, job):
    from pyspark.sql import functions as F

    total = job(spark, sf001).agg(F.sum("conversions")).first()[0]
    events = spark.read.parquet(f"{sf001}/event_log.parquet")
    n = events.where((F.col("event_type") == "conversion") & F.col("user_anonymous_id").isNotNull()).count()
    assert abs(total - n) < 1e-6


def test_a_user_with_very_many_touches_has_a_path(spark):
    # made-up traffic of one busy user: 100,000 touches in 29 days, changing the channel every 1,000
    events = spark.range(100_000).selectExpr(
        "'busy' AS user_anonymous_id", "timestamp_seconds(1759276800 + id * 25) AS timestamp", "CAST(id AS STRING) AS event_id",
        "IF(id DIV 1000 % 2 = 0, 'email', 'social') AS marketing_channel", "IF(id % 10000 = 9999, 'conversion', 'view') AS event_type", "1.0D AS revenue_usd",
    )
    paths = A.conversion_paths(A.conversion_channel_paths(events)).collect()
    assert sorted(len(r.path) for r in paths) == list(range(10, 101, 10)) and all(r.path[:2] == ["email", "social"] for r in paths)


def test_overlapping_paths_of_a_user_are_kept_once(spark, monkeypatch):
    # made-up traffic of one busy user: 3,000 touches that change the channel every time, and 1,000 conversions
    events = spark.range(3000).selectExpr(
        "'busy' AS user_anonymous_id", "timestamp_seconds(1759276800 + id * 60) AS timestamp", "CAST(id AS STRING) AS event_id",
        "IF(id % 2 = 0, 'email', 'social') AS marketing_channel", "IF(id % 3 = 2, 'conversion', 'view') AS event_type", "1.0D AS revenue_usd",
    )
    monkeypatch.setattr(A, "PATH_ENTRIES_IN_PART", 100_000)
    users = A.conversion_channel_paths(events)
    assert [(len(r.letters), r.entries) for r in users.collect()] == [(3000, sum(range(3, 3001, 3)))]
    paths = sorted((r.path for r in A.conversion_paths(users).collect()), key=len)
    assert paths == [["email", "social"] * (n // 2) + ["email"] * (n % 2) for n in range(3, 3001, 3)]


def test_touches_are_shuffled_once_for_both_ends_of_a_lookback(spark, tiny):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then shows which shuffles are reused
    try:
        windows = A.conversion_windows(spark.read.parquet(f"{tiny}/event_log.parquet"), 90)
        plan = windows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    by_bucket = re.findall(r"(\w*Exchange)\b.*hashpartitioning\(user#\d+, b#\d+L?, ", plan)
    assert sorted(by_bucket) == ["Exchange", "ReusedExchange"]


def test_lookbacks_side_by_side(spark, sf001):
    sweep = {(r.rule, r.marketing_channel): r for r in P.credit_window_sweep_job(spark, sf001).collect()}
    for rule, job in (("first", P.first_touch_channel_credit_job), ("last", P.last_touch_channel_credit_job), ("linear", P.linear_channel_credit_job)):
        rows = {channel: r for (of, channel), r in sweep.items() if of == rule}
        named = {r.marketing_channel: r for r in job(spark, sf001).collect()}
        for channel, r in rows.items():
            assert (r.conversions_30d, r.revenue_30d) == pytest.approx((named[channel].conversions, named[channel].revenue) if channel in named else (0, 0))
        totals = [sum(r[f"conversions_{days}d"] for r in rows.values()) for days in (7, 14, 30, 90)]
        assert totals == pytest.approx([totals[0]] * 4) and set(named) <= set(rows)
        without = [rows[None][f"conversions_{days}d"] for days in (7, 14, 30, 90)]
        assert without == sorted(without, reverse=True) and without[0] > without[3]

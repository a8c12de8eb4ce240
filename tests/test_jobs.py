"""Answering the job queue: each request against an independent single-campaign estimate, the
stream worker against the batch run, and the command-line run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparklift.operators import did, requests
from sparklift.operators.models import default_registry
from sparklift.plans import jobs, models


@pytest.fixture(scope="module")
def answers(spark, sf001, tmp_path_factory):
    return jobs.analysis_job_run_job(spark, sf001, str(tmp_path_factory.mktemp("runs"))).collect()


def test_failures_and_one_answer_per_message(spark, sf001, answers):
    msgs = spark.read.parquet(f"{sf001}/job_requests.parquet")
    assert len(answers) == msgs.select("message_id").distinct().count()
    for r in answers:
        if r.model_name != "did":
            assert (r.status, r.error) == ("failed", f"Unknown model: {r.model_name if r.model_name is not None else 'None'}")
            assert r.split is None and r.effect_size is None
        elif r.status == "failed":
            assert r.error == requests.MISSING_CAMPAIGN


def test_each_answer_matches_a_single_campaign_estimate(spark, sf001, answers):
    events = spark.read.parquet(f"{sf001}/event_log.parquet")
    parsed = {r.message_id: r for r in requests.parse_requests(spark.read.parquet(f"{sf001}/job_requests.parquet")).collect()}
    checked = 0
    for r in answers:
        if r.status != "completed":
            continue
        p = parsed[r.message_id]
        rows = did.did_effect(events.where(F.col("campaign_id") == r.campaign_id), F.lit(r.split).cast("timestamp"), p._channel, p._metric).collect()
        if not rows:
            assert (r.error, r.n_events) == (did.NO_DATA, 0)
            continue
        e = rows[0]
        assert e.n_events == r.n_events and e.error == r.error
        for c in ("effect_size", "standard_error", "p_value", "confidence_interval_lower", "confidence_interval_upper"):
            a, b = getattr(e, c), getattr(r, c)
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-7, abs=1e-12), c
        checked += 1
    assert checked > 20


def test_stream_worker_equals_batch_run(spark, sf001, answers, tmp_path):
    streamed = jobs.stream_job_worker_job(spark, sf001, str(tmp_path / "worker")).collect()
    assert sorted(map(tuple, streamed)) == sorted(map(tuple, answers))


def test_single_analysis(spark, sf001, tmp_path):
    row = jobs.run_single_analysis_job(spark, sf001, results_path=str(tmp_path / "r")).first()
    assert row.status == "success" and row.result_rows == 1 and row.data_rows > 0
    with pytest.raises(ValueError):
        jobs.run_single_analysis_job(spark, sf001, model="psm", results_path=str(tmp_path / "r"))
    with pytest.raises(ValueError):
        jobs.run_single_analysis_job(spark, sf001, params={"split_date": "2025-11-01"}, results_path=str(tmp_path / "r"))
    none = jobs.run_single_analysis_job(spark, sf001, params={"campaign_id": "no-such-campaign"}, results_path=str(tmp_path / "r")).first()
    assert none.error == did.NO_DATA and none.data_rows == 0 and none.effect_size is None


def test_a_rerun_on_another_day_stores_nothing_twice(spark, sf001, tmp_path):
    for day in (1, 2):
        jobs.analysis_job_run_job(spark, sf001, str(tmp_path), dt.datetime(2026, 1, day, 23, 59))
    results = spark.read.parquet(str(tmp_path / "results"))
    assert results.count() == results.select("analysis_id").distinct().count() > 0
    assert results.select("analysis_timestamp").distinct().count() == 1


def test_parameters_with_anything_after_the_object_count_as_none(spark):
    texts = ['{"campaign_id":"c"}', '{"campaign_id":"c"} junk', '{"campaign_id":"c"}, "end"] junk', "[1]", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "params string").select(requests.sorted_params_json(F.col("params")))
    assert [row[0] for row in rows.collect()] == [texts[0], *["{}"] * 5]

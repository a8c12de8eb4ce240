import numpy as np
import pandas as pd
import pytest

from sparklift.plans import estimation, models


def test_trends_match_a_plain_fit_of_each_arm(spark, odd):
    events = spark.read.parquet(f"{odd}/event_log.parquet").select("campaign_id", "timestamp", "marketing_channel", "event_type").toPandas()
    rows = {row.campaign_id: row for row in estimation.parallel_trends_check_job(spark, odd).collect()}
    assert rows.keys() == set(events.campaign_id.dropna())
    end = pd.Timestamp("2025-11-01")
    for name, group in events[(events.timestamp < end) & (events.timestamp >= end - pd.Timedelta(days=30))].groupby("campaign_id"):
        slopes, rss, spread = [], 0.0, 0.0
        for treated in (True, False):
            arm = group[(group.marketing_channel == "paid_search") == treated]
            x, y = (arm.timestamp - end).dt.total_seconds().to_numpy() / 86400, (arm.event_type == "conversion").to_numpy(float)
            if len(np.unique(x)) < 2:
                break
            slope, level = np.polyfit(x, y, 1)
            slopes.append(slope)
            rss += ((y - slope * x - level) ** 2).sum()
            spread += 1 / ((x - x.mean()) ** 2).sum()
        row = rows[name]
        assert row.treated_events + row.control_events == len(group)
        if len(slopes) == 2 and len(group) > 4:
            assert row.trend_gap == pytest.approx(slopes[0] - slopes[1], abs=1e-9)
            assert row.standard_error == pytest.approx((rss / (len(group) - 4) * spread) ** 0.5, rel=1e-6, abs=1e-9)
            assert row.p_value is None or row.parallel == (row.p_value >= 0.05)
        else:
            assert row.p_value is None and row.parallel is None


def test_any_registered_model_runs_by_name(spark, tiny, tmp_path):
    events = spark.read.parquet(f"{tiny}/event_log.parquet").toPandas()
    path = str(tmp_path / "results")
    row = models.registered_model_run_job(spark, tiny, results_path=path).first()
    treated, metric = events.marketing_channel == "paid_search", (events.event_type == "conversion").astype(float)
    assert (row.status, row.data_rows, row.result_rows) == ("success", len(events), 1)
    assert row.effect_size == pytest.approx(metric[treated].mean() - metric[~treated].mean())
    models.registered_model_run_job(spark, tiny, results_path=path)
    assert spark.read.parquet(path).count() == 2 and not [t for t in spark.catalog.listTables() if t.name.startswith("analysis_")]
    with pytest.raises(ValueError, match="custom_lift, did, mean_lift"):
        models.registered_model_run_job(spark, tiny, "DID")


def test_diagnostics_name_every_coefficient(spark, tiny):
    diagnostics = estimation.did_diagnostics_job(spark, tiny)
    effects = {row.campaign_id: row.effect_size for row in estimation.did_effect_job(spark, tiny).where("effect_size IS NOT NULL").collect()}
    assert diagnostics.count() > 0 and effects.keys() <= {row.campaign_id for row in diagnostics.select("campaign_id").distinct().collect()}

"""Daily shop syncs planned as one, against the same runs done day by day in plain Python."""

import json
from collections import defaultdict

import pytest

from sparklift.plans import ingestion


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_runs_match_going_day_by_day(spark, request, which, tmp_path):
    tables = request.getfixturevalue(which)
    days = defaultdict(list)
    for page in spark.read.parquet(f"{tables}/order_pages.parquet").collect():
        days[page.fetched_at.date(), page.shop_domain].append(page)
    cursors = {r.shop_domain: r.since_id for r in spark.read.parquet(f"{tables}/connector_state.parquet").collect()}
    expected = {}
    for (day, shop), pages in sorted(days.items()):
        before, orders = cursors.get(shop), {}
        for page in sorted(pages, key=lambda p: (p.fetched_at, p.page_id)):
            try:
                found = json.loads(page.body)["orders"]
            except (ValueError, KeyError, TypeError):
                found = []
            orders |= {o["id"]: o for o in found or [] if before is None or o["id"] > before}
        cursors[shop] = max(orders, default=before)
        revenue = sum(float(o.get("total_price") or 0) for o in orders.values())
        expected[shop, day] = (len(pages), len(orders), pytest.approx(revenue), before, cursors[shop])
    got = {tuple(row)[:2]: tuple(row)[2:] for row in ingestion.scheduled_shop_sync_job(spark, tables, str(tmp_path)).collect()}
    assert got == expected
    stored = spark.read.parquet(str(tmp_path / "events")).count()
    assert stored == sum(n for _, n, *_ in expected.values()) > 0
    again = ingestion.scheduled_shop_sync_job(spark, tables, str(tmp_path)).collect()
    assert {row.new_orders for row in again} == {0} and spark.read.parquet(str(tmp_path / "events")).count() == stored

"""CSV uploads, shop orders, HTTP batches, push delivery and idempotent merges against
plain-Python statements of their rules."""

import json
import re

import pytest
import reference_ingest as ref
from pyspark.sql import functions as F

from sparklift.operators import ingest
from sparklift.plans import ingestion as I


@pytest.fixture(scope="module", params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_csv_header_audit(spark, tables):
    uploads = spark.read.parquet(f"{tables}/csv_uploads.parquet").collect()
    got = {r.object_path: (r.ok, list(r.missing)) for r in I.csv_header_audit_job(spark, tables).collect()}
    for u in uploads:
        header = ref.csv_records(u.content)[0]
        missing = [c for c in ref.CANONICAL if c not in header]
        assert got[u.object_path] == (not missing, missing)


def _expected_csv_rows(spark, tables):
    rows = []
    for u in spark.read.parquet(f"{tables}/csv_uploads.parquet").collect():
        records = ref.csv_records(u.content)
        header, body = records[0], records[1:]
        if any(c not in header for c in ref.CANONICAL):
            continue
        for rec in body:
            cell = {}
            for c in ref.CANONICAL:
                i = header.index(c)
                v = rec[i] if i < len(rec) else None
                cell[c] = None if v in (None, "") else v
            ts = ref.parse_time(cell["timestamp"])
            if any(cell[c] is None for c in ("event_id", "timestamp", "event_type", "source_platform")) or ts is None:
                continue
            props = cell["properties"]
            if props is not None:
                try:
                    json.loads(props)
                except ValueError:
                    props = "{}"
            rows.append((cell["event_id"], ts, ref.float_or_none(cell["revenue_usd"]), props, u.object_path))
    return rows


def _key(r):
    return (r[0], str(r[1]), str(r[4]))


def test_csv_upload_ingest(spark, tables, tmp_path):
    got = I.csv_upload_ingest_job(spark, tables, str(tmp_path / "csv"))
    assert got.columns == I.DATED_COLUMNS
    want = sorted(_expected_csv_rows(spark, tables), key=lambda r: (r[0], str(r[1])))
    rows = sorted(((r.event_id, r.timestamp, r.revenue_usd, r.properties) for r in got.collect()), key=lambda r: (r[0], str(r[1])))
    assert len(rows) == len(want)
    for g, w in zip(rows, want):
        assert g[0] == w[0] and g[1] == w[1]
        assert ref.close(g[2], w[2])
        assert ref.same_json(g[3], w[3])


def test_csv_stream_equals_batch(spark, sf001, tmp_path):
    got = I.csv_arrival_stream_ingest_job(spark, sf001, str(tmp_path / "stream"))
    want = _expected_csv_rows(spark, sf001)
    assert sorted((r.event_id, r.object_path) for r in got.collect()) == sorted((w[0], w[4]) for w in want)


def test_shop_order_sync(spark, tables, tmp_path):
    pages = spark.read.parquet(f"{tables}/order_pages.parquet").collect()
    cursors = {r.shop_domain: r.since_id for r in spark.read.parquet(f"{tables}/connector_state.parquet").collect()}
    best = {}
    for p in pages:
        try:
            body = json.loads(p.body)
        except ValueError:
            continue
        for o in (body.get("orders") or []) if isinstance(body, dict) else []:
            cursor = cursors.get(p.shop_domain)
            if cursor is not None and not o["id"] > cursor:
                continue
            rank = (p.fetched_at, p.page_id)
            key = (p.shop_domain, o["id"])
            if key not in best or rank > best[key][0]:
                best[key] = (rank, o)
    got = {r.event_id: r for r in I.shop_order_sync_job(spark, tables, str(tmp_path / "shop")).collect()}
    assert len(got) == len(best)
    for (_, oid), (_, o) in best.items():
        r = got[str(oid)]
        price = o.get("total_price")
        assert ref.close(r.revenue_usd, 0.0 if price is None else float(price))
        customer = o.get("customer")
        assert r.user_id == (None if customer is None else str(customer["id"]))
        assert r.timestamp == ref.parse_time(o["created_at"])
        assert json.loads(r.properties) == {"raw": o}
        assert r.event_type == "purchase" and r.source_platform == "shopify"


def test_api_event_ingest(spark, tables):
    want = []
    for b in spark.read.parquet(f"{tables}/api_batches.parquet").collect():
        try:
            events = ref.loads(b.body)
        except ValueError:
            continue
        if not isinstance(events, list) or not all(isinstance(e, dict) for e in events):
            continue

        def bad(e):
            for k in ("event_id", "timestamp", "event_type", "source_platform"):
                if not isinstance(e.get(k), str):
                    return True
            if not e["event_type"].strip() or not e["source_platform"].strip():
                return True
            rev = e.get("revenue_usd")
            if rev is not None:
                if isinstance(rev, bool) or not isinstance(rev, (int, float, str)):
                    return True
                if isinstance(rev, str) and ref.float_or_none(rev) is None:
                    return True
            props = e.get("properties")
            return props is not None and not isinstance(props, dict)

        if any(bad(e) for e in events):
            continue
        for i, e in enumerate(events):
            want.append((b.request_id, i, e))
    got = {(r.request_id, r.position): r for r in I.api_event_ingest_job(spark, tables).collect()}
    assert len(got) == len(want)
    for rid, pos, e in want:
        r = got[(rid, pos)]
        payload = json.loads(r.payload)
        assert set(payload) == set(ref.CANONICAL)
        for k in ref.CANONICAL:
            v = e.get(k)
            if k == "revenue_usd" and isinstance(v, str):
                v = float(v)
            assert payload[k] == v or (isinstance(v, float) and ref.close(payload[k], v)), (k, payload[k], v)
        if e["event_id"]:
            assert r.insert_id == e["event_id"]
        else:
            assert re.fullmatch(r"[0-9a-f]{32}", r.insert_id)


def test_idempotent_merge_law(spark, sf001, tmp_path):
    path = str(tmp_path / "merged")
    appended = I.event_idempotent_merge_job(spark, sf001, path)
    keys = [r.ingest_key for r in appended.collect() if r.ingest_key is not None]
    assert len(keys) == len(set(keys))
    stored = spark.read.parquet(f"{sf001}/event_log.parquet").select(F.col("event_id").alias("key"))
    assert not set(keys) & {r.key for r in stored.collect()}
    merged_keys = stored.unionByName(appended.select(F.col("ingest_key").alias("key")))
    batch = ingest.stored_rows(ingest.route_messages(spark.read.parquet(f"{sf001}/message_stream.parquet")))
    again = I.idempotent_append(merged_keys, batch, str(tmp_path / "again"), "merge-1")
    assert again.where(F.col("ingest_key").isNotNull()).count() == 0


def test_push_ingest_stores_each_event_id_once(spark, tables, tmp_path):
    got = I.push_event_ingest_job(spark, tables, str(tmp_path / "push"))
    ids = [r.event_id for r in got.collect() if r.event_id != ""]
    assert len(ids) == len(set(ids))
    assert got.where(F.col("event_id").isNull() | F.col("timestamp").isNull()).count() == 0


def test_api_end_to_end_stores_first_arrival_per_event_id(spark, sf001, tmp_path):
    got = I.api_ingest_end_to_end_job(spark, sf001, str(tmp_path / "e2e")).collect()
    published = I.api_event_ingest_job(spark, sf001).join(
        spark.read.parquet(f"{sf001}/api_batches.parquet").select("request_id", "received_at"), "request_id"
    ).collect()
    first = {}
    for r in sorted(published, key=lambda r: (r.received_at, r.request_id, r.position)):
        if r.event_id and r.event_id not in first:
            first[r.event_id] = r
    stored = {r.event_id: r for r in got}
    assert len(stored) == len(got)
    assert set(stored) <= set(first)
    for eid, r in stored.items():
        payload = json.loads(first[eid].payload)
        assert r.event_type == payload["event_type"] and r.ingest_key == eid
    assert all(r.event_id != "" for r in got)

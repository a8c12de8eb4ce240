"""Message decoding, projection, dead letters and stream ingestion against plain-Python rules."""

import datetime as dt
import os

import pytest
import reference_ingest as ref
from pyspark.sql import functions as F

from sparklift.operators import ingest
from sparklift.plans import ingestion as I
from sparklift.sources import messages


def _naive(ts):
    return None if ts is None else ts.replace(tzinfo=None)


@pytest.fixture(scope="module", params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def _messages(spark, tables):
    return spark.read.parquet(f"{tables}/message_stream.parquet")


def test_decode_matches_rules(spark, tables):
    msgs = _messages(spark, tables)
    got = {(r.message_id, r.event_json, r.insert_id, r.reason) for r in messages.decode_envelopes(msgs).collect()}
    want = set()
    for r in msgs.collect():
        ej, iid, reason = ref.decode(bytes(r.payload), [a.asDict() for a in r.attributes] if r.attributes else None)
        want.add((r.message_id, ej, iid, reason))
    assert got == want


def test_canonical_matches_rules(spark, tables):
    msgs = _messages(spark, tables)
    decoded = messages.decode_envelopes(msgs)
    got = {}
    for r in messages.canonicalize(decoded, keep=["message_id", "event_json"]).collect():
        got.setdefault((r.message_id, r.event_json), r)
    assert got
    for (mid, ej), r in got.items():
        row, reason = ref.canonical(ej)
        assert r.reason == reason, (ej, r.reason, reason)
        assert r.is_valid == (reason is None)
        for c in ref.CANONICAL:
            g, w = getattr(r, c), row[c]
            if c == "properties":
                assert ref.same_json(g, w), (c, g, w)
            elif c == "revenue_usd":
                assert ref.close(g, w), (c, g, w)
            elif c == "timestamp":
                assert g == w, (c, g, w, ej)
            else:
                assert g == w, (c, g, w)


def test_dead_letters_and_valid_rows_partition_the_messages(spark, tables):
    msgs = _messages(spark, tables)
    routed = ingest.route_messages(msgs)
    valid = ingest.stored_rows(routed).count()
    dead = ingest.dead_letters(routed)
    assert valid + dead.count() == msgs.count()
    projected = dead.where(F.col("reason").isin(*ingest.PROJECTION_REASONS))
    assert projected.where(F.col("canonical_json").isNull()).count() == 0


def _expected_stored(spark, tables):
    """Valid events; one per non-null insert key (smallest publish time, message id)."""
    msgs = _messages(spark, tables).collect()
    best, keyless = {}, []
    for r in msgs:
        ej, iid, reason = ref.decode(bytes(r.payload), [a.asDict() for a in r.attributes] if r.attributes else None)
        if reason:
            continue
        row, why = ref.canonical(ej)
        if why:
            continue
        rank = (_naive(r.publish_time), r.message_id)
        item = (rank, row["event_id"], row["timestamp"], iid)
        if iid is None:
            keyless.append(item)
        elif iid not in best or rank < best[iid][0]:
            best[iid] = item
    return sorted((e, t, k) for _, e, t, k in list(best.values()) + keyless)


def test_stream_ingest_stores_each_key_once(spark, tables, tmp_path):
    got = ingest_result = I.stream_event_ingest_job(spark, tables, str(tmp_path / "run"))
    rows = sorted((r.event_id, r.timestamp, r.ingest_key) for r in got.collect())
    assert rows == _expected_stored(spark, tables)
    assert ingest_result.columns == ingest.STORED_COLUMNS


def _batch_files(checkpoint, batch_id):
    """The input files a micro-batch read, from the stream's checkpoint."""
    import json

    with open(os.path.join(checkpoint, "sources", "0", str(batch_id))) as fh:
        lines = fh.read().splitlines()[1:]
    return [json.loads(line)["path"] for line in lines]


def test_stream_ingest_survives_restart_and_replay(spark, sf001, tmp_path):
    from sparklift.streaming.runner import batch_tag

    msgs = _messages(spark, sf001).withColumn("_part", F.abs(F.hash("message_id")) % 6)
    landing = tmp_path / "landing"
    root = tmp_path / "run"
    cp = f"{root}/cp"

    def land(part):
        msgs.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(str(tmp_path / f"tmp{part}"))
        src = next(p for p in os.listdir(tmp_path / f"tmp{part}") if p.endswith(".parquet"))
        os.makedirs(landing, exist_ok=True)
        os.replace(tmp_path / f"tmp{part}" / src, landing / f"part{part}.parquet")

    for part in range(3):
        land(part)
    I.stream_event_ingest(spark, str(landing), f"{root}/events", cp, f"{root}/dead", max_files=1)
    # The query stops; more files arrive; the same query restarts from its checkpoint.
    for part in range(3, 6):
        land(part)
    I.stream_event_ingest(spark, str(landing), f"{root}/events", cp, f"{root}/dead", max_files=2)
    # A replay of an already-applied micro-batch (same input, same batch) changes nothing.
    first = spark.read.parquet(*_batch_files(cp, 0))
    ingest.ingest_batch(first, batch_tag(cp, 0), f"{root}/events", None)
    got = sorted((r.event_id, r.timestamp, r.ingest_key) for r in ingest.read_stored(spark, f"{root}/events").collect())
    assert got == _expected_stored(spark, sf001)


def test_latest_mode_keeps_newest_version(spark, tables, tmp_path):
    got = I.stream_event_ingest_latest_job(spark, tables, str(tmp_path / "latest"))
    routed = ingest.route_messages(_messages(spark, tables))
    valid = routed.where("is_valid")
    want = valid.groupBy("event_id").agg(F.max("timestamp").alias("timestamp"))
    assert sorted(map(tuple, got.select("event_id", "timestamp").collect())) == sorted(map(tuple, want.collect()))

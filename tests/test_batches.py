"""Batches stored one after another: earlier ones stay, replays add nothing. All rows are made up."""

import datetime as dt
import json

from pyspark.sql import functions as F

from sparklift.functions.columns import parse_json
from sparklift.operators import channel_credit
from sparklift.plans import ingestion, models
from sparklift.sources import csv_uploads
from sparklift.tables import CANONICAL_COLUMNS

NOON = dt.datetime(2025, 11, 5, 12)


def pushed(spark, ids, **fields):
    event = {"timestamp": "2025-11-05T12:00:00Z", "event_type": "click", "source_platform": "web"} | fields
    rows = []
    for k in ids:
        inner = json.dumps(event | {"event_id": k}).encode()
        rows.append((f"m-{k}", NOON, None, inner))
    frame = spark.createDataFrame(rows, "message_id string, publish_time timestamp, attributes array<struct<key:string,value:string>>, inner binary")
    envelope = F.concat(F.lit('{"message":{"data":"'), F.regexp_replace(F.base64("inner"), r"\s", ""), F.lit('"}}'))
    return frame.select("message_id", "publish_time", "attributes", F.encode(envelope, "UTF-8").alias("payload"))


def test_pushed_batches_of_one_day_all_stay(spark, tmp_path):
    path = str(tmp_path / "pushed")
    for ids in (["a", "b"], ["c"], ["a", "b"], ["b", "d"]):
        ingestion.push_event_ingest(pushed(spark, ids), path).collect()
    assert sorted(row.event_id for row in ingestion.push_table(path).read(spark).collect()) == ["a", "b", "c", "d"]
    assert spark.read.parquet(path).count() == 4


def test_a_push_with_an_empty_type_and_text_for_revenue_is_refused(spark, tmp_path):
    answers = ingestion.push_event_ingest(pushed(spark, ["a"], event_type="", revenue_usd="abc"), str(tmp_path / "p")).collect()
    assert [row.status for row in answers] == [500]


def test_merged_batches_know_the_keys_of_earlier_ones(spark, tmp_path):
    schema = "event_id string, ingest_key string, event_date date, _publish_time timestamp, _message_id string"
    existing, path = spark.createDataFrame([("old",)], "key string"), str(tmp_path / "merged")

    def batch(*keys):
        return spark.createDataFrame([(k, k, NOON.date(), NOON, f"m-{k}-{len(keys)}") for k in keys], schema)

    appended = [ingestion.idempotent_append(existing, batch(*keys), path).count() for keys in (["old", "a"], ["a", "b", "c"], ["old", "a"])]
    assert appended == [1, 2, 1] and spark.read.parquet(path).count() == 3


def upload(spark, path, rows):
    text = "\r\n".join([",".join(CANONICAL_COLUMNS), *rows])
    return spark.createDataFrame([(path, NOON, len(text), text)], "object_path string, uploaded_at timestamp, size_bytes long, content string")


def test_uploads_of_one_day_all_stay_however_many_quotes_a_row_has(spark, tmp_path):
    properties = json.dumps({f"key{k}": k for k in range(10_000)})
    quoted = '"' + properties.replace('"', '""') + '"'
    first = upload(spark, "a.csv", [f"e1,u,,2025-11-05T10:00:00Z,click,web,email,c,1.5,{quoted}"])
    second = upload(spark, "b.csv", ['e2,u,"x, ""y""\nz",2025-11-05T11:00:00Z,click,web,,,,{"a":1} x'])
    for batch in (first, second, first):
        ingestion.load_csv_uploads(batch, str(tmp_path))
    rows = {row.event_id: row for row in ingestion.read_csv_events(spark, str(tmp_path)).collect()}
    assert rows.keys() == {"e1", "e2"} and rows["e1"].properties == properties
    assert (rows["e2"].user_id, rows["e2"].properties) == ('x, "y"\nz', "{}")
    assert spark.read.parquet(f"{tmp_path}/events").count() == 2


def test_fields_are_split_at_commas_outside_quotes(spark):
    for record, fields in {"": [None], ",": [None, None], 'a,"b,c",': ["a", "b,c", None], 'x"y,"q""r"s,"open,z': ['x"y', '"q""r"s', '"open', "z"]}.items():
        assert spark.range(1).select(csv_uploads._fields(F.lit(record)).alias("f")).first().f == fields


def test_json_is_one_whole_value(spark):
    cases = {'{"a":1}': '{"a":1}', ' {"a":1} ': '{"a":1}', '{"a":1} x': None, '{"a":1}]': None, '{"a":1}],["b"': None, '{"a":1},{"b":2}': None, '{"a":1,"a":2}': '{"a":2}', "": None, "[]": "[]"}
    ingestion.use_utc(spark)
    frame = spark.createDataFrame(list(cases.items()), "text string, expected string")
    assert [row.text for row in frame.select("*", F.to_json(parse_json(F.col("text"))).alias("got")).collect() if row.got != row.expected] == []


def test_connectors_resume_from_the_cursors_they_saved(spark, tiny, tmp_path):
    for job in (ingestion.shop_order_sync_job, models.apply_connector_job):
        root = str(tmp_path / job.__name__)
        first = job(spark, tiny, root).count()
        assert first > 0 and job(spark, tiny, root).count() == first
        cursors = ingestion.saved_cursors(spark, root, spark.read.parquet(f"{tiny}/connector_state.parquet"))
        assert cursors.count() == cursors.select("shop_domain").distinct().count() and cursors.where("since_id > 0").count() > 0


def test_credit_does_not_depend_on_how_rows_are_dealt_out(spark, tiny):
    events = spark.read.parquet(f"{tiny}/event_log.parquet")

    def credit(rows):
        found = channel_credit.linear_credit(channel_credit.conversion_windows(rows)).collect()
        return {row.marketing_channel: round(row.conversions, 6) for row in found}

    assert credit(events) == credit(events.repartition(8)) == credit(events.orderBy(F.rand(1)))

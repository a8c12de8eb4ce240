"""HTTP ingest batches: the front-door contract check and one topic message per accepted event.

A batch is accepted only when every event in it passes, so the check is a ``forall`` over the
parsed array inside each row: no shuffle, no grouping by request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import filter_computed, float_text_to_double, has_text, parse_json, seal
from ..tables import CANONICAL_COLUMNS

_NUMERIC_VARIANT_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]


def _get(e: Column, key: str) -> Column:
    return F.try_variant_get(e, f"$.{key}", "variant")


def _type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_null(v: Column) -> Column:
    return v.isNull() | F.coalesce(F.is_variant_null(v), F.lit(True))


def _is_string(v: Column) -> Column:
    return F.coalesce(_type(v) == F.lit("STRING"), F.lit(False))


def _is_number(v: Column) -> Column:
    t = _type(v)
    return F.coalesce(t.isin(*_NUMERIC_VARIANT_TYPES) | F.startswith(t, F.lit("DECIMAL")), F.lit(False))


def _revenue_number(v: Column) -> Column:
    """Revenue as a double: a JSON number, or numeric text; NULL otherwise."""
    return (
        F.when(_is_number(v), F.try_variant_get(v, "$", "double"))
        .when(_is_string(v), float_text_to_double(F.try_variant_get(v, "$", "string")))
    )


def event_passes(e: Column) -> Column:
    """The front-door rule for one event (a VARIANT object)."""
    required = [_is_string(_get(e, k)) for k in ("event_id", "timestamp", "event_type", "source_platform")]
    ok = F.startswith(_type(e), F.lit("OBJECT"))
    for r in required:
        ok = ok & r
    for k in ("event_type", "source_platform"):
        ok = ok & F.coalesce(has_text(F.try_variant_get(e, f"$.{k}", "string")), F.lit(False))
    rev = _get(e, "revenue_usd")
    ok = ok & (_is_null(rev) | _revenue_number(rev).isNotNull())
    props = _get(e, "properties")
    ok = ok & (_is_null(props) | F.startswith(_type(props), F.lit("OBJECT")))
    return F.coalesce(ok, F.lit(False))


def check_batches(batches: DataFrame) -> DataFrame:
    """Per request: ``accepted`` (every event passes; ``[]`` is accepted) and ``events``, the
    parsed array of events, NULL when the body is not a JSON array."""
    parsed = batches.select("*", parse_json(F.col("body")).alias("_v"))
    arr = F.when(F.startswith(_type(F.col("_v")), F.lit("ARRAY")), F.try_variant_get("_v", "$", "array<variant>"))
    staged = parsed.select("*", arr.alias("events"))
    return seal(
        staged.select(
            "*",
            F.coalesce(F.forall("events", event_passes), F.lit(False)).alias("accepted"),
        ).drop("_v")
    )


def batch_responses(checked: DataFrame) -> DataFrame:
    """The answer to each request: 202 with the number of accepted events, or 422."""
    return checked.select(
        "request_id",
        F.when(F.col("accepted"), F.lit(202)).otherwise(F.lit(422)).alias("status"),
        F.when(F.col("accepted"), F.size("events")).otherwise(F.lit(0)).alias("accepted_events"),
    )


def publish_messages(checked: DataFrame) -> DataFrame:
    """One message per event of every accepted batch.

    ``payload`` is a JSON object of the ten canonical keys, null where absent, revenue as a
    number and the other values as sent; ``insert_id`` is the event id, or a fresh random
    32-hex-digit id when the event id is empty.
    """
    accepted = filter_computed(checked, F.col("accepted"))
    events = accepted.select(
        "request_id", "received_at", F.posexplode("events").alias("position", "_e")
    )
    e = F.col("_e")
    fields = []
    for c in CANONICAL_COLUMNS:
        if c == "revenue_usd":
            fields.append(_revenue_number(_get(e, c)).alias(c))
        else:
            fields.append(_get(e, c).alias(c))
    payload = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    event_id = F.try_variant_get(e, "$.event_id", "string")
    fresh_id = F.regexp_replace(F.uuid(), "-", "")
    return events.select(
        "request_id",
        "received_at",
        F.col("position").cast("int").alias("position"),
        event_id.alias("event_id"),
        F.try_variant_get(e, "$.event_type", "string").alias("event_type"),
        F.try_variant_get(e, "$.source_platform", "string").alias("source_platform"),
        F.when(event_id != F.lit(""), event_id).otherwise(fresh_id).alias("insert_id"),
        payload.alias("payload"),
    )


def as_topic_messages(published: DataFrame) -> DataFrame:
    """Published events as topic messages: UTF-8 payload bytes, the three attributes, the
    request's receive time as publish time, and a message id that sorts in arrival order."""
    attrs = F.array(
        *[
            F.struct(F.lit(k).alias("key"), F.col(k).alias("value"))
            for k in ("event_type", "source_platform", "insert_id")
        ]
    )
    return published.select(
        F.concat_ws(":", F.col("request_id"), F.lpad(F.col("position").cast("string"), 10, "0")).alias("message_id"),
        F.col("received_at").alias("publish_time"),
        attrs.alias("attributes"),
        F.encode(F.col("payload"), "UTF-8").alias("payload"),
    )

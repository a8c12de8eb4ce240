"""Raw topic messages to canonical events.

A message payload is UTF-8 JSON of one event, a push envelope ``{"message": {"data": <base64>,
"attributes": {...}}}`` or a bare envelope ``{"data": ..., "attributes": ...}``. Decoding and
projection are built-in Spark expressions on a parsed VARIANT value (parsed once per row), so
they stay inside whole-stage code generation and run identically in batch and in streaming.
Bad input never fails a task: it becomes a rejection reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import decimal_text_to_double, filter_computed, is_present, parse_event_time, parse_json, seal
from ..tables import CANONICAL_COLUMNS

# Standard base64: groups of four from the standard alphabet, '=' padding only at the end.
BASE64_PATTERN = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"
_JSON_OBJECT_START = r"^[ \t\r\n]*\{"
_NUMERIC_VARIANT_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]

DECODED_COLUMNS = ["message_id", "publish_time", "event_json", "insert_id", "reason"]


def _field(v: Column, name: str) -> Column:
    """The value at a top-level key as a VARIANT; SQL NULL when the key is absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def _is_object(v: Column) -> Column:
    return F.startswith(F.schema_of_variant(v), F.lit("OBJECT"))


def _attribute(attrs: Column, key: str) -> Column:
    """The value of ``key`` in an array of key/value structs."""
    return F.try_element_at(F.filter(attrs, lambda a: a["key"] == F.lit(key)), F.lit(1))["value"]


def _text_value(fv: Column) -> Column:
    """Strings as they are; any other non-null JSON value as its JSON text."""
    is_null = fv.isNull() | F.coalesce(F.is_variant_null(fv), F.lit(True))
    is_string = F.schema_of_variant(fv) == F.lit("STRING")
    return F.when(~is_null, F.when(is_string, F.variant_get(fv, "$", "string")).otherwise(F.to_json(fv)))


def decode_envelopes(
    messages: DataFrame, passthrough: tuple[str, ...] = (), with_variant: bool = False
) -> DataFrame:
    """One row per message: its event JSON text and insert id, or a rejection reason.

    Reasons, in order: ``invalid utf-8``; ``malformed json`` (not JSON, or not an object);
    ``missing message`` (push envelope whose message is not an object); ``missing data`` (absent,
    null or empty); ``bad base64``; ``invalid utf-8`` (decoded bytes). The insert id is the
    envelope's ``attributes.insert_id``, else the message attributes' ``insert_id``; empty is NULL.

    The work is staged in narrow projections so that the parsed value and each extracted field
    are computed once per row. ``passthrough`` names input columns to carry along; with
    ``with_variant`` the parsed value of a plain event is carried too (``_event_variant``), so
    projection need not parse it again.
    """
    extra = [c for c in passthrough if c not in ("message_id", "publish_time", "attributes")]
    text = F.col("payload").cast("string")
    s1 = messages.select(
        "message_id",
        "publish_time",
        "attributes",
        *extra,
        text.alias("_text"),
        F.is_valid_utf8(text).alias("_utf8"),
    )
    s2 = s1.select("*", F.when(F.col("_utf8"), parse_json(F.col("_text"))).alias("_v"))
    v = F.col("_v")
    s3 = s2.select(
        "*",
        (v.isNotNull() & F.regexp(F.col("_text"), F.lit(_JSON_OBJECT_START))).alias("_obj"),
        _field(v, "message").alias("_message"),
        (_field(v, "data").isNotNull() & _field(v, "event_id").isNull() & _field(v, "id").isNull()).alias("_bare_keys"),
    )
    is_push = F.col("_obj") & F.col("_message").isNotNull()
    is_bare = F.col("_obj") & F.col("_message").isNull() & F.col("_bare_keys")
    s4 = s3.select(
        "message_id",
        "publish_time",
        "attributes",
        *extra,
        "_text",
        "_utf8",
        "_v",
        "_obj",
        F.when(is_push, F.lit("push")).when(is_bare, F.lit("bare")).otherwise(F.lit("event")).alias("_kind"),
        F.when(is_push, F.col("_message")).when(is_bare, v).alias("_body"),
    )
    body = F.col("_body")
    s5 = s4.select(
        "*",
        F.coalesce(_is_object(body), F.lit(False)).alias("_body_obj"),
        _field(body, "data").alias("_data_v"),
        F.nullif(F.try_variant_get(body, "$.attributes.insert_id", "string"), F.lit("")).alias("_env_id"),
        F.nullif(_attribute(F.col("attributes"), "insert_id"), F.lit("")).alias("_col_id"),
    )
    s6 = s5.select("*", _text_value(F.col("_data_v")).alias("_data"))
    s7 = s6.select("*", F.try_to_binary(F.col("_data"), F.lit("base64")).cast("string").alias("_decoded"))
    envelope = F.col("_kind") != "event"
    data = F.col("_data")
    reason = (
        F.when(~F.col("_utf8"), F.lit("invalid utf-8"))
        .when(~F.col("_obj"), F.lit("malformed json"))
        .when((F.col("_kind") == "push") & ~F.col("_body_obj"), F.lit("missing message"))
        .when(envelope & ~F.coalesce(is_present(data), F.lit(False)), F.lit("missing data"))
        .when(envelope & ~F.regexp(data, F.lit(BASE64_PATTERN)), F.lit("bad base64"))
        .when(envelope & ~F.is_valid_utf8(F.col("_decoded")), F.lit("invalid utf-8"))
    )
    s8 = s7.select("*", reason.alias("reason"))
    ok = F.col("reason").isNull()
    return seal(
        s8.select(
            "message_id",
            "publish_time",
            F.when(ok, F.when(envelope, F.col("_decoded")).otherwise(F.col("_text"))).alias("event_json"),
            F.when(ok, F.when(envelope, F.coalesce("_env_id", "_col_id")).otherwise(F.col("_col_id"))).alias("insert_id"),
            "reason",
            *extra,
            *([F.when(ok & ~envelope, F.col("_v")).alias("_event_variant")] if with_variant else []),
        )
    )


_TEXT_KEYS = [
    "event_id",
    "id",
    "user_anonymous_id",
    "user_id",
    "timestamp",
    "event_type",
    "source_platform",
    "marketing_channel",
    "campaign_id",
]


def canonicalize(decoded: DataFrame, keep: list[str] | None = None, include_rejected: bool = False) -> DataFrame:
    """One row per decoded row with event JSON: the ten typed canonical columns, ``is_valid`` and
    ``reason`` (``malformed json``, ``missing field``, ``bad timestamp``, ``bad revenue``).

    ``missing field``: event_id, timestamp, event_type or source_platform NULL or empty (white
    space passes). Timestamps follow the event time forms; revenue is a JSON number or decimal
    text. An unparseable value is NULL in its column. Numbers and booleans in text columns become
    their JSON text; ``event_id`` falls back to ``id`` when NULL or empty; ``properties`` is the
    JSON text of any non-null value.

    With ``include_rejected`` every decoded row is kept: rows the decoder rejected keep its reason
    and NULL columns, so one pass yields both the valid events and the dead letters. ``bad_revenue`` then
    tells of an unparseable revenue whatever the first reason is.
    """
    keep = list(keep) if keep is not None else ["message_id"]
    if include_rejected:
        source = decoded.withColumnRenamed("reason", "_decode_reason")
        keep = keep + ["_decode_reason"]
    else:
        source = filter_computed(decoded, F.col("event_json").isNotNull())
    parsed = parse_json(F.col("event_json"))
    if "_event_variant" in decoded.columns:
        parsed = F.coalesce(F.col("_event_variant"), parsed)
    s1 = source.select(
        *keep,
        parsed.alias("_v"),
        F.regexp(F.col("event_json"), F.lit(_JSON_OBJECT_START)).alias("_starts_obj"),
    )
    v = F.col("_v")
    s2 = s1.select(
        *keep,
        (v.isNotNull() & F.col("_starts_obj")).alias("_obj"),
        *[_field(v, k).alias(f"_f_{k}") for k in _TEXT_KEYS + ["revenue_usd", "properties"]],
    )
    rev = F.col("_f_revenue_usd")
    props = F.col("_f_properties")
    s3 = s2.select(
        *keep,
        "_obj",
        *[_text_value(F.col(f"_f_{k}")).alias(f"_s_{k}") for k in _TEXT_KEYS],
        "_f_revenue_usd",
        F.schema_of_variant(rev).alias("_rev_type"),
        (rev.isNull() | F.coalesce(F.is_variant_null(rev), F.lit(True))).alias("_rev_null"),
        F.when(props.isNotNull() & ~F.is_variant_null(props), F.to_json(props)).alias("properties"),
    )
    rev_type = F.col("_rev_type")
    rev_numeric = rev_type.isin(*_NUMERIC_VARIANT_TYPES) | F.startswith(rev_type, F.lit("DECIMAL"))
    revenue = (
        F.when(F.col("_rev_null"), F.lit(None).cast("double"))
        .when(rev_numeric, F.try_variant_get(rev, "$", "double"))
        .when(rev_type == "STRING", decimal_text_to_double(F.try_variant_get(rev, "$", "string")))
    )
    s4 = s3.select(
        *keep,
        "_obj",
        F.when(is_present("_s_event_id"), F.col("_s_event_id")).otherwise(F.col("_s_id")).alias("event_id"),
        F.col("_s_user_anonymous_id").alias("user_anonymous_id"),
        F.col("_s_user_id").alias("user_id"),
        F.col("_s_timestamp").alias("_ts_text"),
        parse_event_time("_s_timestamp").alias("timestamp"),
        F.col("_s_event_type").alias("event_type"),
        F.col("_s_source_platform").alias("source_platform"),
        F.col("_s_marketing_channel").alias("marketing_channel"),
        F.col("_s_campaign_id").alias("campaign_id"),
        "_rev_null",
        revenue.alias("revenue_usd"),
        "properties",
    )
    bad_revenue = ~F.col("_rev_null") & F.col("revenue_usd").isNull()
    missing = ~(
        is_present("event_id") & is_present("_ts_text") & is_present("event_type") & is_present("source_platform")
    )
    reason = (
        F.when(~F.col("_obj"), F.lit("malformed json"))
        .when(missing, F.lit("missing field"))
        .when(F.col("timestamp").isNull(), F.lit("bad timestamp"))
        .when(bad_revenue, F.lit("bad revenue"))
    )
    if include_rejected:
        reason = F.coalesce(F.col("_decode_reason"), reason)
    s5 = s4.select("*", reason.alias("reason"))
    obj = F.col("_obj")
    return seal(
        s5.select(
            *[k for k in keep if k != "_decode_reason"],
            *[F.when(obj, F.col(c)).alias(c) for c in CANONICAL_COLUMNS],
            F.col("reason").isNull().alias("is_valid"),
            "reason",
            *([F.coalesce(obj & bad_revenue, F.lit(False)).alias("bad_revenue")] if include_rejected else []),
        )
    )


def canonical_json(prefix: str = "") -> Column:
    """The ten canonical columns as a JSON object with explicit nulls."""
    return F.to_json(
        F.struct(*[F.col(prefix + c).alias(c) for c in CANONICAL_COLUMNS]),
        {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    )


def raw_text() -> Column:
    """The payload as UTF-8 text, NULL when it is not valid UTF-8."""
    return F.try_validate_utf8(F.col("payload").cast("string"))


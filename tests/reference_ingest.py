"""Plain-Python statements of the ingestion rules, applied row by row to small tables, used to
check the Spark jobs. They favour clarity over speed."""

from __future__ import annotations

import base64
import binascii
import csv
import datetime as dt
import io
import json
import math
import re

CANONICAL = [
    "event_id", "user_anonymous_id", "user_id", "timestamp", "event_type", "source_platform",
    "marketing_channel", "campaign_id", "revenue_usd", "properties",
]
BASE64 = re.compile(r"(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?")
EVENT_TIME = re.compile(r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?")
DECIMAL = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def _reject_constants(x):
    raise ValueError(x)


def loads(text):
    """Strict JSON: no NaN or Infinity literals, no repeated keys."""

    def no_dupes(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(pairs)

    return json.loads(text, parse_constant=_reject_constants, object_pairs_hook=no_dupes)


def decode(payload: bytes, attributes):
    """(event_json, insert_id, reason) for one message."""
    col_id = None
    for a in attributes or []:
        if a["key"] == "insert_id":
            col_id = a["value"] or None
            break
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return None, None, "invalid utf-8"
    try:
        obj = loads(text)
    except ValueError:
        return None, None, "malformed json"
    if not isinstance(obj, dict):
        return None, None, "malformed json"
    if "message" in obj:
        body = obj["message"]
        if not isinstance(body, dict):
            return None, None, "missing message"
    elif "data" in obj and "event_id" not in obj and "id" not in obj:
        body = obj
    else:
        return text, col_id, None
    data = body.get("data")
    if data is None or data == "":
        return None, None, "missing data"
    if not isinstance(data, str) or not BASE64.fullmatch(data):
        return None, None, "bad base64"
    try:
        raw = base64.b64decode(data, validate=True)
    except (binascii.Error, ValueError):
        return None, None, "bad base64"
    try:
        decoded = raw.decode("utf-8")
    except UnicodeDecodeError:
        return None, None, "invalid utf-8"
    attrs = body.get("attributes")
    env_id = attrs.get("insert_id") if isinstance(attrs, dict) else None
    if not isinstance(env_id, str) or env_id == "":
        env_id = None
    return decoded, env_id or col_id, None


def parse_time(text):
    if not isinstance(text, str):
        return None
    m = EVENT_TIME.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s))
    except ValueError:
        return None
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    base = base.replace(microsecond=micros)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        base = base - sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return base


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def canonical(event_json: str):
    """(columns dict, reason) for one decoded event."""
    try:
        obj = loads(event_json)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return {c: None for c in CANONICAL}, "malformed json"
    row = {c: _text(obj.get(c)) for c in CANONICAL if c not in ("revenue_usd", "properties", "event_id")}
    eid = _text(obj.get("event_id"))
    row["event_id"] = eid if eid not in (None, "") else _text(obj.get("id"))
    props = obj.get("properties")
    row["properties"] = None if props is None else json.dumps(props)
    rev = obj.get("revenue_usd")
    bad_rev = False
    if rev is None:
        row["revenue_usd"] = None
    elif isinstance(rev, bool):
        row["revenue_usd"], bad_rev = None, True
    elif isinstance(rev, (int, float)):
        row["revenue_usd"] = float(rev)
    elif isinstance(rev, str) and DECIMAL.fullmatch(rev):
        row["revenue_usd"] = float(rev)
    else:
        row["revenue_usd"], bad_rev = None, True
    ts_text = row["timestamp"]
    row["timestamp"] = parse_time(ts_text)
    if any(row[c] in (None, "") for c in ("event_id", "event_type", "source_platform")) or ts_text in (None, ""):
        reason = "missing field"
    elif row["timestamp"] is None:
        reason = "bad timestamp"
    elif bad_rev:
        reason = "bad revenue"
    else:
        reason = None
    return row, reason


def same_json(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    return json.loads(a) == json.loads(b)


def csv_records(content: str):
    """Records of an RFC 4180 file; blank lines skipped."""
    return [r for r in csv.reader(io.StringIO(content, newline="")) if r]


def float_or_none(text):
    if text is None:
        return None
    try:
        return float(text)
    except ValueError:
        return None


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)

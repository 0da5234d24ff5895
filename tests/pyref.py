"""Plain-Python statements of the decoding and alerting rules, used as
brute-force checks in the tests."""

from __future__ import annotations

import json
import math

MIN_EPOCH = -62135596800
MAX_EPOCH = 253402300799


def as_object(raw: bytes | None):
    """The payload as a dict when it is exactly one UTF-8 JSON object."""
    if raw is None:
        return None
    try:
        obj = json.loads(bytes(raw).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def json_int(v):
    return v if type(v) is int and -(2**63) <= v < 2**63 else None


def json_str_or_int(v):
    if type(v) is str:
        return v
    if type(v) is int:
        return str(v)
    return None


def json_num(v):
    return float(v) if type(v) in (int, float) else None


def decode_reading(raw):
    d = as_object(raw)
    if d is None:
        return None, None, None
    return json_int(d.get("timestamp")), json_str_or_int(d.get("sensor_id")), json_num(d.get("temperature"))


def severity(t):
    if t is None:
        return "NORMAL"
    if math.isnan(t) or t > 90:
        return "CRITICAL"
    if t > 80:
        return "HIGH"
    if t > 70:
        return "MEDIUM"
    return "NORMAL"


def same(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b

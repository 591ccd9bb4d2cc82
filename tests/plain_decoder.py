"""A plain-Python decoder of topic values, used as a brute-force check of the Spark decoder."""

from __future__ import annotations

import json
import math

FIELDS = ["vendor_id", "timestamp", "lat", "lon", "day_of_week", "fare_amount", "tip_amount", "total_profit"]
MAX_MS = 253402300799999


def _number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def decode(value: bytes | None) -> tuple:
    """(reason, fields...) for one record, following the served-table rules."""
    if value is None or len(value) == 0:
        return ("empty",) + (None,) * len(FIELDS)
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return ("not_utf8",) + (None,) * len(FIELDS)
    try:
        obj = json.loads(text)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return ("not_json",) + (None,) * len(FIELDS)
    ts = obj.get("timestamp")
    if not _number(ts):
        return ("no_timestamp",) + (None,) * len(FIELDS)
    t = float(ts)
    if not math.isfinite(t) or math.floor(t) < 0 or math.floor(t) > MAX_MS:
        return ("bad_timestamp",) + (None,) * len(FIELDS)
    out = []
    for f in FIELDS:
        v = obj.get(f)
        if f == "timestamp":
            out.append(int(math.floor(t)))
        elif not _number(v):
            out.append(None)
        elif f in ("vendor_id", "day_of_week"):
            fv = float(v)
            out.append(int(fv) if math.isfinite(fv) and fv == math.floor(fv) and abs(fv) < 2**31 else None)
        else:
            out.append(float(v))
    return (None,) + tuple(out)

"""Plain-Python reference decoders for topic records and market API bodies,
written from the feed rules, used to check the Spark jobs row for row."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$")
DAY_FIRST = re.compile(r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$")
UTC = dt.timezone.utc


def _iso(text: str):
    m = re.match(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(.*)$", text)
    y, mo, d, h, mi, s, _frac, zone = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0))
    except ValueError:
        return None
    if zone in ("", None):
        return base
    if zone == "Z":
        return base
    sign = 1 if zone[0] == "+" else -1
    digits = zone[1:].replace(":", "")
    offset = dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:4] or 0))
    return base - sign * offset


def event_time(value):
    """UTC naive datetime truncated to the second, or None."""
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, float)):
        if isinstance(value, float) and (math.isnan(value) or math.isinf(value)):
            return None
        return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=math.floor(value))
    if not isinstance(value, str):
        return None
    text = value.strip()
    if ISO.match(text):
        return _iso(text)
    if DAY_FIRST.match(text):
        try:
            return dt.datetime.strptime(text, "%d/%m/%Y %H:%M")
        except ValueError:
            return None
    return None


def _num(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v.strip())
        except ValueError:
            return None
    return None


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def _no_constants(name):
    raise ValueError(name)


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def _parse(line: str):
    try:
        obj = json.loads(line, parse_constant=_no_constants, object_pairs_hook=_no_repeats)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) and line.lstrip().startswith("{") else None


def decode(records, fields):
    """(rows, rejects) for records (topic, partition, offset, value)."""
    rows, rejects = [], []
    for topic, part, offset, value in records:
        if value is None:
            continue
        for i, line in enumerate(value.split("\n"), start=1):
            if not line.strip():
                continue
            obj = _parse(line)
            if obj is None:
                rejects.append((topic, part, offset, i, line, "malformed"))
                continue
            ts = event_time(obj.get("timestamp"))
            if ts is None:
                rejects.append((topic, part, offset, i, line, "bad_time"))
                continue
            out = []
            for name, kind in fields.items():
                if name == "timestamp":
                    out.append(ts)
                elif kind == "double":
                    out.append(_num(obj.get(name)))
                else:
                    out.append(_text(obj.get(name)))
            rows.append(tuple(out))
    return rows, rejects


def time_texts(records):
    """Time field text (None for numbers and missing fields) of every line
    that parses as a JSON object."""
    out = []
    for _, _, _, value in records:
        if value is None:
            continue
        for line in value.split("\n"):
            if not line.strip():
                continue
            obj = _parse(line)
            if obj is not None:
                v = obj.get("timestamp")
                out.append(v if isinstance(v, str) else None)
    return out


def market_items(responses, as_of: dt.datetime):
    """Rows (response_id, timestamp, zone, price, volume) of stored API bodies."""
    rows = []
    for rid, area, status, body in responses:
        if status != 200:
            continue
        try:
            obj = json.loads(body)
        except ValueError:
            continue
        data = obj.get("data") if isinstance(obj, dict) else None
        if not isinstance(data, list):
            continue
        for item in data:
            if not isinstance(item, dict):
                continue
            vals = []
            ok = True
            for key in ("price", "volume"):
                if key not in item:
                    vals.append(0.0)
                    continue
                v = _num(item[key])
                if v is None:
                    ok = False
                vals.append(v)
            if not ok:
                continue
            ts = event_time(item["timestamp"]) if "timestamp" in item and item["timestamp"] is not None else as_of
            rows.append((rid, ts, area, vals[0], vals[1]))
    return rows

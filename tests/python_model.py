"""A plain-Python model of the log-metric rules, used as a brute-force check.

It works row by row on small inputs and shares no code with the library,
so agreement between the two is evidence that both read the rules alike.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import re
from collections import defaultdict

NUMBER = re.compile(r"[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*")
PLAIN_INT = re.compile(r"[+-]?[0-9]+")
ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})")
UTC = dt.timezone.utc


def to_double(text):
    if text is None or not NUMBER.fullmatch(text):
        return None
    core = text.strip("".join(chr(i) for i in range(0x21)))
    if core[-1] in "fFdD" and core not in ("NaN",) and not core.endswith("Infinity"):
        core = core[:-1]
    return float(core)


def holds(value, f):
    op, operand = f["operation"], f["value"]
    if op in (">", "<", ">=", "<="):
        v, o = to_double(value), to_double(operand)
        if v is None or o is None or math.isnan(v) or math.isnan(o):
            return False
        return {">": v > o, "<": v < o, ">=": v >= o, "<=": v <= o}[op]
    if op == "=":
        return value == operand
    if op == "!=":
        return value != operand
    return False


def judge(content, rule, mode="last"):
    """(counted, reason) for one log and one rule."""
    applicable = [f for f in (rule["filters"] or []) if content.get(f["name"]) is not None]
    for f in applicable:
        if f["operation"] in (">", "<", ">=", "<="):
            if to_double(content[f["name"]]) is None or to_double(f["value"]) is None:
                return False, "non_numeric_filter_value"
    verdicts = [holds(content[f["name"]], f) for f in applicable]
    if mode == "last":
        ok = verdicts[-1] if verdicts else True
    else:
        ok = all(verdicts)
    if not ok:
        return False, None
    rt = content.get("rt")
    if rt is not None and to_double(rt) is None:
        return False, "non_numeric_rt"
    status = content.get("status")
    if status is None or not PLAIN_INT.fullmatch(status) or not (-(2**31) <= int(status) < 2**31):
        return False, "bad_status"
    return True, None


def distinct(seq):
    out = []
    for x in seq:
        if x not in out:
            out.append(x)
    return out


def norm_periods(periods):
    return distinct(periods if periods is not None else [60])


def measures(content, rule):
    rt = content.get("rt")
    dims = tuple(content.get(k) if content.get(k) is not None else "undefined" for k in distinct(rule["groupby"]))
    return dims, (0.0 if rt is None else to_double(rt)), (1 if int(content["status"]) < 400 else 0)


def epoch_ms(t: dt.datetime) -> int:
    return int(round(t.timestamp() * 1000)) if t.microsecond % 1000 == 0 else int(t.timestamp() * 1_000_000) // 1000


def rollup(buckets):
    """buckets: {(rule_id, dims, periods_tuple, minute_ms): [rt, count, success]} -> metric rows."""
    out = defaultdict(lambda: [0.0, 0, 0])
    for (rid, dims, periods, m), (rt, c, s) in buckets.items():
        for p in periods:
            if p < 60:
                continue
            for j in range(1, min(p // 60, 60) + 1):
                key = (rid, dims, p, m + 60000 * j - p * 1000)
                acc = out[key]
                acc[0] += rt
                acc[1] += c
                acc[2] += s
    return out


def add_bucket(buckets, rule, content, date_time):
    dims, rt, ok = measures(content, rule)
    m = (epoch_ms(date_time) // 60000) * 60000
    key = (rule["rule_id"], dims, tuple(norm_periods(rule["periods"])), m)
    acc = buckets.setdefault(key, [0.0, 0, 0])
    acc[0] += rt
    acc[1] += 1
    acc[2] += ok


def group_key(rule, content):
    vals = "".join(content.get(k) if content.get(k) is not None else "undefined" for k in rule["groupby"])
    return hashlib.sha1(f"{rule['rule_id']}{vals}".encode()).hexdigest()


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def loads(text):
    return json.loads(text, object_pairs_hook=_no_duplicates, parse_constant=_reject_constant)


def number_text(v):
    if isinstance(v, int):
        return str(v)
    return repr(float(v))


def parse_message(value: bytes | None):
    """(reason, level, source, tag, date_time, content) of one raw message."""
    try:
        text = value.decode("utf-8") if value is not None else None
    except UnicodeDecodeError:
        return ("encoding", None, None, None, None, None)
    try:
        doc = loads(text) if text is not None else None
    except (ValueError, TypeError):
        doc = None
    if not isinstance(doc, dict):
        return ("json", None, None, None, None, None)
    content = doc.get("content")
    if not isinstance(content, dict) or any(
        isinstance(v, bool) or not (v is None or isinstance(v, (str, int, float))) for v in content.values()
    ):
        return ("content", None, None, None, None, None)
    t = doc.get("dateTime")
    if not isinstance(t, str) or not ISO.fullmatch(t):
        return ("time", None, None, None, None, None)
    try:
        when = dt.datetime.fromisoformat(t.replace("Z", "+00:00")).astimezone(UTC)
    except ValueError:
        return ("time", None, None, None, None, None)

    def text_of(v):
        if v is None:
            return None
        if isinstance(v, str):
            return v
        return json.dumps(v) if isinstance(v, (dict, list, bool)) else number_text(v)

    cmap = {k: (None if v is None else v if isinstance(v, str) else number_text(v)) for k, v in content.items()}
    return (None, text_of(doc.get("level")), text_of(doc.get("source")), text_of(doc.get("tag")), when, cmap)


def poll_reason(http_status, body):
    """Reason a rule poll is ignored, or None with the parsed rules."""
    if http_status is None:
        return "no_reply", None
    if http_status != 200:
        return "http_status", None
    try:
        doc = loads(body) if body is not None else None
    except (ValueError, TypeError):
        doc = None
    if not isinstance(doc, dict):
        return "json", None
    code, data = doc.get("code"), doc.get("data")
    if isinstance(code, bool) or not isinstance(code, int) or not isinstance(data, list):
        return "shape", None
    rules = []
    for r in data:
        if not isinstance(r, dict):
            return "shape", None
        rid = r.get("id")
        if isinstance(rid, bool) or not isinstance(rid, int) or not (-(2**31) <= rid < 2**31):
            return "shape", None
        if not all(isinstance(r.get(k), list) for k in ("groupby", "results", "filters")):
            return "shape", None
        if any(
            not isinstance(f, dict) or not all(isinstance(f.get(k), str) for k in ("name", "operation", "value"))
            for f in r["filters"]
        ):
            return "shape", None
        periods = r.get("periods")
        if periods is not None and not isinstance(periods, list):
            return "shape", None
        rules.append(
            {
                "rule_id": rid,
                "groupby": [str(g) for g in r["groupby"]],
                "filters": [{k: f[k] for k in ("name", "operation", "value")} for f in r["filters"]],
                "periods": norm_periods(periods),
            }
        )
    return None, sorted(rules, key=lambda x: x["rule_id"])


def versions(polls):
    """polls: (poll_id, fetched_at, http_status, body) -> [(from, to, rules)]."""
    valid = []
    for pid, fetched, status, body in sorted(polls, key=lambda p: (p[1], p[0])):
        reason, rules = poll_reason(status, body)
        if reason is None:
            valid.append((fetched, rules))
    starts = []
    for fetched, rules in valid:
        if not starts or starts[-1][1] != rules:
            starts.append((fetched, rules))
    out = []
    for i, (fetched, rules) in enumerate(starts):
        end = starts[i + 1][0] if i + 1 < len(starts) else None
        out.append((fetched, end, [r for r in rules if r["periods"]]))
    return out

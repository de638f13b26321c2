"""Jobs without SQL, compared with the plain-Python model on the small tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import duckdb
import pytest

import python_model as RM
from compare import _norm, diff, rows_of_spark
from rollwise.plans import log_metrics, messages, streaming_jobs

MC = ["rule_id", "dim_values", "period", "start_ms", "rt", "count", "success_count"]
TYPED = ["kafka_partition", "kafka_offset", "level", "date_time", "source", "tag", "content"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def world(request, data_dir):
    base = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    msgs = con.execute(
        f"select kafka_partition, kafka_offset, broker_ts, msg_key, msg_value from '{base}/log_messages.parquet'"
    ).fetchall()
    polls = con.execute(f"select poll_id, fetched_at, http_status, body from '{base}/rule_snapshots.parquet'").fetchall()
    logs = con.execute(f"select event_id, date_time, content from '{base}/log_events.parquet'").fetchall()
    rules = [
        {"rule_id": a, "groupby": b, "filters": c, "periods": d}
        for a, b, c, d in con.execute(f"select rule_id, groupby, filters, periods from '{base}/metric_rules.parquet'").fetchall()
    ]
    parsed = [(p, o, b, k, v, RM.parse_message(bytes(v) if v is not None else None)) for p, o, b, k, v in msgs]
    return {"base": base, "parsed": parsed, "polls": polls, "logs": logs, "rules": rules, "versions": RM.versions(polls)}


def expect(rows):
    return Counter(tuple(_norm(v, 12) for v in r) for r in rows)


def check(spark, df, cols, rows):
    problems = diff(rows_of_spark(df, cols), expect(rows))
    assert not problems, problems


def versioned_pairs(world, log_rows):
    out = []
    for lid, t, content in log_rows:
        if t is None:
            continue
        for vf, vt, rules in world["versions"]:
            if vf <= t and (vt is None or t < vt):
                for r in rules:
                    if RM.judge(content, r)[0]:
                        out.append((lid, r, vf, t, content))
    return out


def metric_rows(pairs):
    buckets = {}
    for _, r, _, t, content in pairs:
        RM.add_bucket(buckets, r, content, t)
    return [(k[0], k[1], k[2], k[3], v[0], v[1], v[2]) for k, v in RM.rollup(buckets).items()]


def usable(world):
    return [(p, o, m[1], m[4], m[2], m[3], m[5]) for p, o, b, k, v, m in world["parsed"] if m[0] is None]


def test_parse(spark, world):
    check(spark, messages.log_json_parse(spark, world["base"]), TYPED, usable(world))


def test_ingest_to_table(spark, world):
    check(spark, streaming_jobs.log_ingest_to_table(spark, world["base"]), TYPED, usable(world))


def test_reject_report(spark, world):
    counts = Counter(
        (b.replace(minute=0, second=0, microsecond=0), m[0]) for p, o, b, k, v, m in world["parsed"] if m[0] is not None
    )
    check(spark, messages.log_reject_report(spark, world["base"]), ["hour", "reason", "messages"], [(h, r, n) for (h, r), n in counts.items()])


def test_stream_ingest(spark, world):
    def text(x):
        try:
            return None if x is None else bytes(x).decode("utf-8")
        except UnicodeDecodeError:
            return None

    rows = [(p, o, b, text(k), text(v)) for p, o, b, k, v, m in world["parsed"]]
    check(spark, streaming_jobs.log_stream_ingest(spark, world["base"]), ["kafka_partition", "kafka_offset", "broker_ts", "msg_key", "value"], rows)


def test_stream_metrics_drop_late_logs(spark, world):
    logs = sorted(((b, p, o), m[4], m[5]) for p, o, b, k, v, m in world["parsed"] if m[0] is None)
    by_log = defaultdict(list)
    for pair in versioned_pairs(world, logs):
        by_log[pair[0]].append(pair)
    seen, kept = None, []
    for pos, t, _ in logs:
        if pos not in by_log:
            continue
        minute_end = dt.datetime.fromtimestamp(((RM.epoch_ms(t) // 60000) * 60000 + 60000) / 1000, dt.timezone.utc)
        if seen is None or minute_end > seen - dt.timedelta(seconds=60):
            kept.extend(by_log[pos])
        seen = t if seen is None else max(seen, t)
    check(spark, streaming_jobs.log_metrics_stream(spark, world["base"]), MC, metric_rows(kept))


def test_metric_merge(spark, world):
    buckets = defaultdict(lambda: [0.0, 0, 0])
    sources = [(t, c) for _, t, c in world["logs"]] + [(m[4], m[5]) for *_, m in world["parsed"] if m[0] is None]
    for t, c in sources:
        if t is None:
            continue
        for r in world["rules"]:
            if RM.judge(c, r)[0]:
                dims, rt, ok = RM.measures(c, r)
                acc = buckets[(r["rule_id"], dims, (RM.epoch_ms(t) // 60000) * 60000)]
                acc[0] += rt
                acc[1] += 1
                acc[2] += ok
    rows = [(k[0], k[1], k[2], v[0], v[1], v[2]) for k, v in buckets.items()]
    check(spark, messages.metric_merge(spark, world["base"]), ["rule_id", "dim_values", "minute_ms", "rt", "count", "success_count"], rows)


def test_json_messages(spark, world):
    import hashlib
    import json

    out = log_metrics.metric_json_encode(spark, world["base"]).collect()
    rules = {r["rule_id"]: r for r in world["rules"]}
    assert out, "no messages"
    for row in out[:200]:
        rule = rules[row.rule_id]
        pos = {g: i for i, g in enumerate(RM.distinct(rule["groupby"]))}
        values = "".join(row.dim_values[pos[g]] for g in rule["groupby"])
        assert row.msg_key == hashlib.sha1(f"{row.rule_id}{values}".encode()).hexdigest() + str(row.period)
        doc = json.loads(row.value)
        assert doc["metaData"] == {"datasource": str(row.rule_id), "timestamp": row.start_ms, "period": str(row.period)}
        assert doc["periods"] == "undefined" and doc["key"] == row.msg_key and row.topic == "log-metrics"
        assert doc["dimensions"] == {g: row.dim_values[i] for g, i in pos.items()}
        assert doc["values"]["count"] >= 1 and doc["values"]["success_count"] <= doc["values"]["count"]

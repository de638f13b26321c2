"""The metrics stream over a rule change: what counts, and what is worked out only once."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from rollwise.plans import streaming_jobs

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def write_inputs(spark, base: str, logs: list[tuple], last_poll: int = 200) -> None:
    """Messages made up for the test, as (offset, arrival second, time second), and two rule versions."""
    at = lambda second: START + timedelta(seconds=second)
    value = lambda second: json.dumps({"dateTime": at(second).isoformat(), "content": {"rt": "1", "status": "200"}}).encode()
    rows = [(0, offset, at(arrival), None, value(time), "t") for offset, arrival, time in logs]
    schema = "kafka_partition int, kafka_offset bigint, broker_ts timestamp, msg_key binary, msg_value binary, topic string"
    spark.createDataFrame(rows, schema).write.parquet(f"{base}/log_messages.parquet")
    rule = lambda number: {"id": number, "groupby": [], "results": [], "periods": [60], "filters": []}
    polls = [(i, at(second), 200, json.dumps({"code": 0, "data": [rule(i)]})) for i, second in enumerate((0, 200))]
    polls.append((2, at(last_poll), 200, polls[1][3]))
    spark.createDataFrame(polls, "poll_id bigint, fetched_at timestamp, http_status int, body string").write.parquet(
        f"{base}/rule_snapshots.parquet"
    )


def counts(metrics) -> dict:
    return {(r.rule_id, r.start_ms // 1000 - int(START.timestamp())): r["count"] for r in metrics.collect()}


def test_repeated_late_and_unplaced_messages(spark, scratch):
    logs = [(0, 10, 10), (0, 10, 10)]  # one message twice
    logs += [(None, 20, 20)]  # has no offset
    logs += [(1, 30, 190), (2, 40, 15)]  # the second is late
    logs += [(3, 210, 250), (4, 220, 260), (4, 220, 260), (5, 400, 390), (6, 410, 30)]
    write_inputs(spark, scratch, logs, last_poll=500)
    got = counts(streaming_jobs.log_metrics_stream_rule_change(spark, scratch))
    assert got == {(0, 0): 2, (0, 180): 1, (1, 240): 3, (1, 360): 1}


def test_held_logs_count_under_the_last_rules(spark, scratch):
    write_inputs(spark, scratch, [(0, 10, 10), (1, 210, 250), (2, 220, 260)])
    got = counts(streaming_jobs.log_metrics_stream_rule_change(spark, scratch))
    assert got == {(0, 0): 1, (1, 240): 2}

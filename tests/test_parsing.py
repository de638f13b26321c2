"""Parsing of timed lines, raw log messages and rule polls."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from rollwise.plans import timed_lines as TL

UTC = dt.timezone.utc
RAW_SCHEMA = "kafka_partition int, kafka_offset bigint, broker_ts timestamp, msg_key binary, msg_value binary, topic string"


def test_timed_line_examples(spark):
    lines = ["U7,1772409601501;Calder", "u7 1772409601501.5 x", " u1 5 x", "u1 5", "u1 abc x", "", "a b c d e"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_id bigint, line string")
    got = {r.line_id: (r.reason, r.uid, r.ts, r.data) for r in TL.parse_lines(df).collect()}
    assert got[0][0] is None and got[0][1:] == ("u7", dt.datetime(2026, 3, 2, 0, 0, 1, 501000), "calder")
    assert got[1][0] is None and got[1][3] == "5"
    assert got[2][0] == "bad_time"  # the leading empty piece makes "u1" the time
    assert got[3][0] == "too_few_pieces" and got[5][0] == "too_few_pieces"
    assert got[4][0] == "bad_time" and got[6][0] == "bad_time"


def late_flags(spark, batches):
    rows, lid = [], 0
    for batch in batches:
        for sec in batch:
            rows.append((lid, f"u1 {1704067200000 + sec * 1000} x"))
            lid += 1
    parsed = TL.accepted(TL.parse_lines(spark.createDataFrame(rows, "line_id bigint, line string")))
    flagged = TL.with_lateness(TL.with_watermark(parsed))
    return [(r.line_id, r.is_late) for r in flagged.orderBy("line_id").collect()]


def test_late_lines_against_running_watermark(spark):
    flags = late_flags(spark, [[1, 9, 75], [5, 12], [999]])
    # 5 arrives after 75 moved the watermark to 15: its window 0-10 closed; 12's window is open.
    assert flags == [(0, False), (1, False), (2, False), (3, True), (4, False), (5, False)]


def raw(spark, values, keys=None):
    t0 = dt.datetime(2026, 3, 2, tzinfo=UTC)
    keys = keys or [b"gw"] * len(values)
    rows = [(0, i, t0 + dt.timedelta(seconds=i), keys[i], v, "logs") for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def msg(obj) -> bytes:
    return json.dumps(obj).encode()


GOOD = {"level": "INFO", "dateTime": "2024-01-01T00:00:10.000Z", "source": "web", "tag": "t", "content": {"status": "200"}}


def poll_rows(spark, polls):
    t0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [(i, t0 + dt.timedelta(seconds=s), st, b) for i, (s, st, b) in enumerate(polls)]
    return spark.createDataFrame(rows, "poll_id bigint, fetched_at timestamp, http_status int, body string")


RULE = {"id": 1, "groupby": ["api"], "results": [], "filters": [], "periods": [60, 60]}

"""Values at the edge of what the parsers and joins accept; all rows are made up here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rollwise.functions import rules, text
from rollwise.plans import business, sequences, timed_lines


def test_a_final_line_break_is_part_of_the_text(spark):
    row = spark.createDataFrame([("200\n", "200", "a  ")], "bad string, good string, line string").select(
        rules.is_plain_int(F.col("bad")), rules.is_plain_int(F.col("good")), text.whitespace_tokens(F.col("line"))
    )
    assert tuple(row.first()) == (False, True, ["a", " "])


def test_line_times_may_be_far_away(spark):
    lines = spark.createDataFrame([("u 253402300800000 x",), ("u 9223372036854775807 x",)], "line string")
    got = timed_lines.parse_lines(lines).select("reason", F.unix_millis("ts")).collect()
    assert [tuple(r) for r in got] == [(None, 253402300800000), ("bad_time", None)]


def test_segments_of_a_null_key(spark):
    rows = [(None, 1, "view"), (None, 2, "signup"), (7, 3, "signup")]
    events = spark.createDataFrame(rows, "user_id int, event_id int, event_type string")
    got = sequences.marker_segments_of(events, ["user_id"], ["event_id"], "event_type", F.col("event_type") == "signup")
    assert [(r["user_id"], r["text"], r["count"]) for r in got.collect()] == [(None, "view ", 1)]


def test_no_record_has_a_route(spark, scratch):
    records = spark.createDataFrame([(1, 5)], "arrival_seq long, biz_id int")
    business.write_routes(records, f"{scratch}/routes")
    assert business.read_routes(spark, f"{scratch}/routes").count() == 0

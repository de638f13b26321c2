"""Tokenizers, word counts, count windows, marker segments and ordered helpers."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from rollwise.functions import text as X
from rollwise.operators import ordered
from rollwise.plans import sequences as Q
from rollwise.plans import text_jobs as T

VERSE = [
    "To be, or not to be,--that is the question:--",
    "Whether 'tis nobler in the mind to suffer",
    "The slings and arrows of outrageous fortune",
    "Or to take arms against a sea of troubles,",
]


def test_word_count_of_verse(spark):
    counts = {r.word: r["count"] for r in T.count_words(spark.createDataFrame([(v,) for v in VERSE], "line string")).collect()}
    assert sum(counts.values()) == 34 and len(counts) == 26
    assert counts["to"] == 4 and counts["the"] == 3
    assert counts["be"] == counts["of"] == counts["or"] == 2


def test_word_tokens_are_ascii_words_after_unicode_lowercase(spark):
    df = spark.createDataFrame([("Café don't ÜBER 日本 x_1",)], "line string")
    assert df.select(X.word_tokens(F.col("line"))).first()[0] == ["caf", "don", "t", "ber", "x_1"]


def test_whitespace_tokens(spark):
    cases = {"a  b ": ["a", "", "b"], " a": ["", "a"], "": [""], "  ": [], "a\tb c": ["a", "b c"]}
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r.line: r.t for r in df.select("line", X.whitespace_tokens(F.col("line")).alias("t")).collect()}
    assert got == cases


def test_recode_then_window_count(spark):
    import datetime as dt

    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    lines = spark.createDataFrame(
        [(i, t0 + dt.timedelta(seconds=i), v) for i, v in enumerate(["23", "hello", "23", "23 23", " 23"])],
        "line_id bigint, arrival_ts timestamp, line string",
    )
    recoded = lines.select("arrival_ts", T.recode(F.col("line")).alias("value")).where(F.col("value").isNotNull())
    tokens = recoded.select("arrival_ts", F.explode(X.whitespace_tokens(F.col("value"))).alias("token"))
    rows = T.windowed_counts(tokens, "arrival_ts", "token").collect()
    assert [(r.word, r["count"]) for r in rows] == [("123+++++", 2)]


def kv(spark, values, key=1):
    return spark.createDataFrame([(i, key, v) for i, v in enumerate(values)], "seq bigint, key bigint, value bigint")


def test_count_window_average(spark):
    out = Q.count_window_groups(kv(spark, [3, 5, 7, 4, 2]), ["key"], ["seq"], "value").collect()
    assert [(r.key, r.group_no, r.average) for r in out] == [(1, 0, 5)]
    neg = Q.count_window_groups(kv(spark, [-1, -2, -4]), ["key"], ["seq"], "value").collect()
    assert [r.average for r in neg] == [-2]


def test_count_window_skips_nulls(spark):
    out = Q.count_window_groups(kv(spark, [3, None, 5, 7]), ["key"], ["seq"], "value").collect()
    assert [(r.average, r.last_order.seq) for r in out] == [(5, 3)]


def segments(spark, values):
    out = Q.marker_segments_of(kv(spark, values), ["key"], ["seq"], "value", F.col("value") == 1)
    return sorted((r.marker_order.seq, r.text, r["count"]) for r in out.collect())


def test_marker_segments(spark):
    values = [1, 2, 3, 4, 5, 1, 3, 4, 5, 6, 7, 1, 4, 5, 3, 9, 9, 2, 1]
    assert [(t, c) for _, t, c in segments(spark, values)] == [
        ("2 3 4 5 ", 4),
        ("3 4 5 6 7 ", 5),
        ("4 5 3 9 9 2 ", 6),
    ]
    assert segments(spark, [7, 1, 1, 8]) == [(1, "7 ", 1)]


def test_ordered_helpers_agree_across_range_counts(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice([1, 1, 1, 2, 3, None]), rng.randint(-50, 50)) for i in range(400)]
    df = spark.createDataFrame(rows, "seq bigint, key bigint, value bigint")
    results = []
    for ranges in (1, 7, 64):
        pm = ordered.prefix_max_before(df, ["seq"], "value", "pm", ranges=ranges)
        nx = ordered.next_in_order(df, ["seq"], "value", "nx", ranges=ranges)
        pos = ordered.position_in_key(df, ["key"], ["seq"], "pos", ranges=ranges)
        cnt = ordered.running_count_before(df, ["key"], ["seq"], F.col("value") > 0, "cnt", ranges=ranges)
        results.append(
            (
                sorted((r.seq, r.pm) for r in pm.collect()),
                sorted((r.seq, r.nx) for r in nx.collect()),
                sorted((r.seq, r.pos) for r in pos.collect()),
                sorted((r.seq, r.cnt) for r in cnt.collect()),
            )
        )
    w = Window.orderBy("seq")
    expected_pm = sorted(
        (r.seq, r.pm) for r in df.withColumn("pm", F.max("value").over(w.rowsBetween(Window.unboundedPreceding, -1))).collect()
    )
    expected_pos = sorted(
        (r.seq, r.pos)
        for r in df.withColumn("pos", F.row_number().over(Window.partitionBy("key").orderBy("seq")) - 1).collect()
    )
    assert results[0] == results[1] == results[2]
    assert results[0][0] == expected_pm
    assert results[0][2] == expected_pos


def test_odd_filter_counts(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([0, 1, 2, 3, -3, None, 9])], "seq bigint, value bigint")
    kept = df.where(Q.is_odd(F.col("value")))
    assert sorted(r.value for r in kept.collect()) == [-3, 1, 3, 9]
    counts = df.agg(F.count_if(Q.is_odd(F.col("value"))).alias("k"), F.count_if(~Q.is_odd(F.col("value"))).alias("d")).first()
    assert (counts.k, counts.d) == (4, 3)

"""Rule matching, measures and rollups on small hand-made logs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from rollwise.functions import rules as R
from rollwise.operators import fanout, rollup
from rollwise.plans.events_metrics import RULE_SCHEMA

B = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
B_MS = 1704067200000

LOG_SCHEMA = "event_id bigint, date_time timestamp, content map<string,string>"


def logs_df(spark, rows):
    return spark.createDataFrame(
        [(i, B + dt.timedelta(seconds=s) if s is not None else None, c) for i, s, c in rows], LOG_SCHEMA
    )


def rules_df(spark, rules):
    rows = [(i, g, [tuple(f) for f in fs], p) for i, g, fs, p in rules]
    df = spark.createDataFrame(rows, RULE_SCHEMA)
    return df.withColumn("periods", R.normalized_periods(F.col("periods")))


X1_LOGS = [
    (1, 10, {"api": "a", "status": "200", "rt": "10"}),
    (2, 50, {"api": "a", "status": "500", "rt": "30"}),
    (3, 60, {"api": "a", "status": "399"}),
    (4, 70, {"status": "400", "rt": "5"}),
]
X1_RULES = [
    (1, ["api"], [], [30, 60, 90, 180]),
    (2, [], [("status", "=", "200"), ("rt", ">", "20")], [60]),
    (3, [], [("rt", "<=", "10")], None),
    (4, [], [("api", "~", "a")], [60]),
]


def metrics(spark, logs, rules, mode="last"):
    pairs = fanout.candidate_pairs(logs_df(spark, logs), rules_df(spark, rules), mode)
    out = rollup.period_rollup(rollup.minute_buckets(fanout.counted_pairs(pairs)))
    return {
        (r.rule_id, tuple(r.dim_values), r.period, (r.start_ms - B_MS) // 1000): (r["rt"], r["count"], r["success_count"])
        for r in out.collect()
    }


def matched(spark, logs, rules, mode):
    pairs = fanout.counted_pairs(fanout.candidate_pairs(logs_df(spark, logs), rules_df(spark, rules), mode))
    return sorted((r.rule_id, r.event_id) for r in pairs.collect())


def test_matching_last_and_all_modes(spark):
    last = matched(spark, X1_LOGS, X1_RULES, "last")
    assert last == [(1, 1), (1, 2), (1, 3), (1, 4), (2, 2), (3, 1), (3, 3), (3, 4), (4, 4)]
    every = matched(spark, X1_LOGS, X1_RULES, "all")
    assert every == [(1, 1), (1, 2), (1, 3), (1, 4), (3, 1), (3, 3), (3, 4), (4, 4)]


def test_rollup_matches_worked_example(spark):
    got = metrics(spark, X1_LOGS, X1_RULES)
    expected = {
        (1, ("a",), 60, 0): (40.0, 2, 1),
        (1, ("a",), 60, 60): (0.0, 1, 1),
        (1, ("a",), 90, -30): (40.0, 2, 1),
        (1, ("a",), 90, 30): (0.0, 1, 1),
        (1, ("a",), 180, -120): (40.0, 2, 1),
        (1, ("a",), 180, -60): (40.0, 3, 2),
        (1, ("a",), 180, 0): (40.0, 3, 2),
        (1, ("a",), 180, 60): (0.0, 1, 1),
        (1, ("undefined",), 60, 60): (5.0, 1, 0),
        (1, ("undefined",), 90, 30): (5.0, 1, 0),
        (1, ("undefined",), 180, -60): (5.0, 1, 0),
        (1, ("undefined",), 180, 0): (5.0, 1, 0),
        (1, ("undefined",), 180, 60): (5.0, 1, 0),
        (2, (), 60, 0): (30.0, 1, 0),
        (3, (), 60, 0): (10.0, 1, 1),
        (3, (), 60, 60): (5.0, 2, 1),
        (4, (), 60, 60): (5.0, 1, 0),
    }
    assert got == expected


def test_long_period_covers_one_hour_stamped_at_period_start(spark):
    got = metrics(spark, X1_LOGS, [(1, ["api"], [], [7200])])
    starts_a = sorted(k[3] for k in got if k[1] == ("a",))
    assert len(starts_a) == 61 and starts_a[0] == -7140 and starts_a[-1] == -3540
    assert len([k for k in got if k[1] == ("undefined",)]) == 60


def test_sliding_sums_equal_summing_every_window(spark):
    rng = random.Random(4)
    minutes = [rng.randrange(-150, 150) for _ in range(60)] + [7, 7]
    rows = [(rng.choice(["a", None]), m * 60000, float(i), 1, i % 2) for i, m in enumerate(minutes)]
    buckets = spark.createDataFrame(rows, "k string, minute_ms bigint, rt double, count bigint, success_count bigint")
    for width in (1, 2, 7, 60):
        want: dict = {}
        for k, ms, *measures in rows:
            for first in range(ms // 60000 - width + 1, ms // 60000 + 1):
                want[k, first] = [a + b for a, b in zip(want.get((k, first), [0, 0, 0]), measures)]
        got = rollup.sliding_sums(buckets, ["k"], F.lit(width)).collect()
        assert {(r.k, r.first_minute): [r["rt"], r["count"], r["success_count"]] for r in got} == want
        assert len(got) == len(want)


@pytest.mark.parametrize("step", ["rollup", "merge"])
def test_larger_tables_are_summed_in_more_tasks(spark, step):
    def tasks(groups: int) -> int:
        buckets = spark.range(groups * 10).select(
            F.lit(1).alias("rule_id"),
            F.array(F.sha1((F.col("id") % groups).cast("string"))).alias("dim_values"),
            (F.floor(F.col("id") / groups) * 60000).cast("bigint").alias("minute_ms"),
            F.array(F.lit(60).cast("bigint")).alias("periods"),
            F.rand(1).alias("rt"),
            F.lit(1).cast("bigint").alias("count"),
            F.lit(1).cast("bigint").alias("success_count"),
        )
        summed = rollup.period_rollup(buckets) if step == "rollup" else rollup.merge_buckets(buckets)
        return summed.rdd.getNumPartitions()

    assert tasks(100) <= 4 < tasks(40_000)


def test_repeated_periods_count_once(spark):
    once = metrics(spark, X1_LOGS, [(1, ["api"], [], [60])])
    twice = metrics(spark, X1_LOGS, [(1, ["api"], [], [60, 60])])
    assert once == twice


@pytest.mark.parametrize(
    "content, reason",
    [
        ({"api": "a", "rt": "10"}, "bad_status"),
        ({"api": "a", "status": "200.0", "rt": "10"}, "bad_status"),
        ({"api": "a", "status": " 200", "rt": "10"}, "bad_status"),
        ({"api": "a", "status": "200", "rt": "fast"}, "non_numeric_rt"),
        ({"api": "a", "status": "200", "rt": ""}, "non_numeric_rt"),
    ],
)
def test_bad_measures_are_set_aside(spark, content, reason):
    pairs = fanout.candidate_pairs(logs_df(spark, [(9, 5, content)]), rules_df(spark, [(1, ["api"], [], [60])]))
    rows = pairs.collect()
    assert [(r.rule_id, r.reason) for r in rows] == [(1, reason)]


def test_non_numeric_compared_value_is_set_aside_even_if_later_filter_fails(spark):
    rule = (5, [], [("rt", ">", "1"), ("api", "=", "zzz")], [60])
    pairs = fanout.candidate_pairs(logs_df(spark, [(1, 5, {"api": "a", "rt": "x", "status": "200"})]), rules_df(spark, [rule]))
    assert [r.reason for r in pairs.collect()] == ["non_numeric_filter_value"]


def test_nan_is_numeric_but_never_compares(spark):
    logs = [(1, 5, {"rt": "NaN", "status": "200"})]
    assert matched(spark, logs, [(1, [], [("rt", ">", "1")], [60])], "last") == []
    assert matched(spark, logs, [(1, [], [("rt", "<=", "1")], [60])], "last") == []
    pairs = fanout.counted_pairs(fanout.candidate_pairs(logs_df(spark, logs), rules_df(spark, [(1, [], [], [60])])))
    import math

    assert math.isnan(pairs.collect()[0].rt)


def test_text_equality_is_exact_and_null_values_are_absent(spark):
    logs = [(1, 5, {"status": "200.0"}), (2, 5, {"status": None, "api": "b"})]
    rules = [(1, ["api"], [("status", "=", "200")], [60])]
    pairs = fanout.candidate_pairs(logs_df(spark, logs), rules_df(spark, rules)).collect()
    # Log 1 does not match (text differs); log 2 skips the filter, then has no status.
    assert [(r.event_id, r.reason) for r in pairs] == [(2, "bad_status")]


def test_logs_without_time_never_match(spark):
    assert matched(spark, [(1, None, {"status": "200"})], [(1, [], [], [60])], "last") == []


def test_group_keys_collide_but_groups_stay_apart(spark):
    logs = [(1, 5, {"api": "1a", "status": "200"}), (2, 5, {"api": "a", "status": "200"})]
    rules = rules_df(spark, [(1, ["api"], [], [60]), (11, ["api"], [], [60])])
    pairs = fanout.counted_pairs(fanout.candidate_pairs(logs_df(spark, logs), rules))
    values = R.group_values_all(F.col("content"), F.col("groupby"))
    keyed = pairs.select("rule_id", "dim_values", R.group_key(F.col("rule_id"), values).alias("k")).collect()
    by = {(r.rule_id, r.dim_values[0]): r.k for r in keyed}
    # "1" + "1a" and "11" + "a" hash alike, yet the buckets keep them apart.
    assert by[(1, "1a")] == by[(11, "a")]
    assert len(rollup.minute_buckets(pairs).collect()) == 4


def test_group_key_of_rule_and_values(spark):
    df = spark.createDataFrame([(1, ["a"])], "rule_id int, vals array<string>")
    assert df.select(R.group_key(F.col("rule_id"), F.col("vals"))).first()[0] == "9b2c3280ccea0ba408270c45185bfbcd36164237"


def test_compiled_and_array_paths_agree(spark, monkeypatch):
    logs = X1_LOGS + [(5, 20, {"api": "b", "status": "200", "rt": "25"}), (6, 30, {"api": "a", "status": "x"})]
    compiled = metrics(spark, logs, X1_RULES)
    monkeypatch.setattr(fanout, "MAX_COMPILED_RULES", 0)
    inline = metrics(spark, logs, X1_RULES)
    monkeypatch.setattr(fanout, "MAX_INLINE_RULES", 2)
    chunked = metrics(spark, logs, X1_RULES)
    assert compiled == inline == chunked


def test_versioned_rules_follow_validity(spark):
    versions = spark.createDataFrame(
        [(B + dt.timedelta(seconds=30), B + dt.timedelta(seconds=65), 1, ["api"], [], [60])],
        "version_from timestamp, valid_to timestamp, rule_id int, groupby array<string>, "
        "filters array<struct<name:string,operation:string,value:string>>, periods array<bigint>",
    )
    pairs = fanout.counted_pairs(fanout.candidate_pairs_versioned(logs_df(spark, X1_LOGS), versions))
    assert sorted(r.event_id for r in pairs.collect()) == [2, 3]


def test_versioned_salted_join_agrees(spark, monkeypatch):
    versions = spark.createDataFrame(
        [(B + dt.timedelta(seconds=30), None, 1, ["api"], [], [60])],
        "version_from timestamp, valid_to timestamp, rule_id int, groupby array<string>, "
        "filters array<struct<name:string,operation:string,value:string>>, periods array<bigint>",
    )
    monkeypatch.setattr(fanout, "MAX_BROADCAST_ROWS", 0)
    pairs = fanout.counted_pairs(fanout.candidate_pairs_versioned(logs_df(spark, X1_LOGS), versions))
    assert sorted(r.event_id for r in pairs.collect()) == [2, 3, 4]


def test_routes_land_in_their_own_folders(spark, data_dir, scratch):
    import os

    from rollwise.plans import business

    recs = business.records(spark, f"{data_dir}/sf0.001")
    out = os.path.join(scratch, "routes")
    business.write_routes(recs, out)
    assert sorted(n for n in os.listdir(out) if n.startswith("route=")) == ["route=1", "route=2"]
    ones = spark.read.parquet(os.path.join(out, "route=1"))
    assert ones.count() == recs.where("biz_id = 1").count()

"""Anomaly flags against a brute-force baseline."""

from __future__ import annotations

import random
import statistics

from rollwise.plans.log_stats import flag_anomalies


def test_flags_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for group in ("a", "b"):
        for minute in range(0, 180):
            if rng.random() < 0.2:
                continue
            count = rng.randint(8, 12) if minute != 150 else 60
            ok = count - rng.randint(0, 2) if minute != 120 else 0
            rows.append((1, [group], minute * 60000, 0.0, count, ok))
    df = spark.createDataFrame(rows, "rule_id int, dim_values array<string>, minute_ms bigint, rt double, count bigint, success_count bigint")
    got = {(r.dim_values[0], r.minute_ms // 60000): r.is_anomaly for r in flag_anomalies(df, 60, 10, 3.0).collect()}
    for group in ("a", "b"):
        series = [(m // 60000, c, s / c) for _, g, m, _, c, s in rows if g == [group]]
        for minute, count, ratio in series:
            past = [(c, r) for m, c, r in series if minute - 60 <= m < minute]
            flag = False
            if len(past) >= 10:
                for value, values in ((count, [c for c, _ in past]), (ratio, [r for _, r in past])):
                    sd = statistics.stdev(values)
                    if sd > 0 and abs(value - statistics.mean(values)) / sd > 3.0:
                        flag = True
            assert got[(group, minute)] == flag, (group, minute)
    assert got[("a", 150)] or got[("b", 150)]

"""Statistics over typed logs: response-time quantiles, distinct users, anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollwise.functions import rules as R
from rollwise.plans import log_metrics
from rollwise.session import use_utc

# Rank error of the quantile sketch: 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_rt_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 response time per API path and event minute.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    partial sketches across the shuffle, so a hot path costs no more memory
    than a quiet one.
    """
    use_utc(spark)
    logs = log_metrics.typed_logs(spark, base_dir)
    api = R.content_value(F.col("content"), "api")
    rt = R.number_value(R.content_value(F.col("content"), "rt"))
    usable = logs.select(F.date_trunc("minute", "date_time").alias("minute_start"), api.alias("api"), rt.alias("rt")).where(
        F.col("minute_start").isNotNull() & F.col("api").isNotNull() & F.col("rt").isNotNull() & ~F.isnan("rt")
        & (F.abs("rt") != float("inf"))
    )
    q = F.percentile_approx("rt", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    out = usable.groupBy("api", "minute_start").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        "api", "minute_start", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")
    )


def approx_distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users per API path and hour.

    Counted exactly: the planner first reduces to distinct (api, hour, uid)
    with partial aggregation, then counts, which is as parallel as a sketch
    and exact for small groups.
    """
    use_utc(spark)
    logs = log_metrics.typed_logs(spark, base_dir)
    api = R.content_value(F.col("content"), "api")
    uid = R.content_value(F.col("content"), "uid")
    usable = logs.select(F.date_trunc("hour", "date_time").alias("hour"), api.alias("api"), uid.alias("uid")).where(
        F.col("hour").isNotNull() & F.col("api").isNotNull() & F.col("uid").isNotNull()
    )
    return usable.groupBy("api", "hour").agg(F.count_distinct("uid").alias("users"))


def flag_anomalies(
    buckets: DataFrame, history_minutes: int = 60, min_history: int = 10, threshold: float = 3.0
) -> DataFrame:
    """Score minute buckets against the same group's preceding ``history_minutes``.

    The baseline is the mean and sample standard deviation of the group's
    buckets strictly before the current minute within the history window. A
    bucket is anomalous when it has at least ``min_history`` baseline buckets
    and its count or success ratio lies more than ``threshold`` deviations
    from the baseline mean. The window is partitioned by group and ordered by
    minute; a group's series holds at most one row per minute, whatever the
    log volume.
    """
    scored = buckets.withColumn("success_ratio", F.col("success_count") / F.col("count"))
    history = (
        Window.partitionBy("rule_id", "dim_values")
        .orderBy("minute_ms")
        .rangeBetween(-history_minutes * 60000, -1)
    )
    stats = scored.select(
        "*",
        F.count(F.lit(1)).over(history).alias("history_buckets"),
        F.avg("count").over(history).alias("count_mean"),
        F.stddev_samp("count").over(history).alias("count_std"),
        F.avg("success_ratio").over(history).alias("ratio_mean"),
        F.stddev_samp("success_ratio").over(history).alias("ratio_std"),
    )

    def z(value: str, mean: str, std: str):
        return F.when(F.col(std) > 0, (F.col(value) - F.col(mean)) / F.col(std))

    with_z = stats.withColumn("count_z", z("count", "count_mean", "count_std")).withColumn(
        "ratio_z", z("success_ratio", "ratio_mean", "ratio_std")
    )
    flagged = (F.col("history_buckets") >= min_history) & (
        (F.abs(F.coalesce("count_z", F.lit(0.0))) > threshold) | (F.abs(F.coalesce("ratio_z", F.lit(0.0))) > threshold)
    )
    return with_z.select(
        "rule_id",
        "dim_values",
        "minute_ms",
        "count",
        "success_ratio",
        "history_buckets",
        "count_mean",
        "count_z",
        "ratio_mean",
        "ratio_z",
        flagged.alias("is_anomaly"),
    )


def metric_anomaly_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minute buckets of every rule group flagged against the group's recent pattern."""
    return flag_anomalies(log_metrics.minute_tumble(spark, base_dir))

"""Rule-driven log metrics over typed logs and a static rule set.

Logs (``event_id, date_time, content map<string,string>``) are matched
against every rule; matched pairs are summed per event minute and rolled
up over each rule's trailing periods. The same building blocks serve the
per-pair views (fan-out, group keys), the bucket views (minute tumble,
hour slide) and the reports built on the rolled-up metrics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollwise.functions import rules as R
from rollwise.operators import fanout, ordered, rollup
from rollwise.session import new_work_dir, use_utc
from rollwise.sources.tables import read_table

METRIC_COLUMNS = ("rule_id", "dim_values", "period", "start_ms", "rt", "count", "success_count")
METRIC_SCHEMA = (
    "rule_id int, dim_values array<string>, period bigint, start_ms bigint, rt double, count bigint, success_count bigint"
)
LATENESS_SECONDS = 60


def typed_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "log_events", "event_id", "date_time", "content")


def static_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rule table with periods made distinct and defaulted."""
    rules = read_table(spark, base_dir, "metric_rules", "rule_id", "groupby", "filters", "periods")
    return rules.withColumn("periods", R.normalized_periods(F.col("periods")))


def rule_pairs(spark: SparkSession, base_dir: str, mode: str = "last") -> DataFrame:
    use_utc(spark)
    return fanout.candidate_pairs(typed_logs(spark, base_dir), static_rules(spark, base_dir), mode)


def counted(spark: SparkSession, base_dir: str, mode: str = "last") -> DataFrame:
    return fanout.counted_pairs(rule_pairs(spark, base_dir, mode))


def rule_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per log and matching rule, with the measures that feed the metrics."""
    return counted(spark, base_dir).select(
        "event_id", "rule_id", "date_time", "minute_ms", "dim_values", "rt", "count", "success_count"
    )


def rule_filter_all_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matching where every applicable filter must hold (instead of the last one)."""
    return counted(spark, base_dir, mode="all").select("event_id", "rule_id", "rt", "success_count")


def rule_group_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each counted pair labelled with the SHA-1 group key of its rule and values."""
    pairs = counted(spark, base_dir)
    values = R.group_values_all(F.col("content"), F.col("groupby"))
    return pairs.select("event_id", "rule_id", R.group_key(F.col("rule_id"), values).alias("group_key"))


def minute_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup.minute_buckets(counted(spark, base_dir))


def minute_tumble(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rule group and event minute: summed rt, request count and successes."""
    return rollup.minute_buckets(counted(spark, base_dir), keep_periods=False)


def hour_slide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minute buckets summed in 60-minute windows sliding by one minute."""
    return rollup.hour_slide(minute_tumble(spark, base_dir))


def log_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rolled-up metrics as a lazy DataFrame."""
    return rollup.period_rollup(minute_buckets(spark, base_dir)).select(*METRIC_COLUMNS)


def write_log_metrics(spark: SparkSession, base_dir: str, out_dir: str) -> tuple[str, str]:
    """Write the metric table and the set-aside pairs; return both paths.

    Logs are matched once for each output. There are many more pairs than logs, so
    keeping the pairs would cost more than matching again.
    """
    pairs = rule_pairs(spark, base_dir)
    metrics_path, rejects_path = f"{out_dir}/metrics", f"{out_dir}/rejects"
    fanout.rejected_pairs(pairs).write.mode("overwrite").parquet(rejects_path)
    metrics = rollup.period_rollup(rollup.minute_buckets(fanout.counted_pairs(pairs)))
    metrics.select(*METRIC_COLUMNS).write.mode("overwrite").parquet(metrics_path)
    return metrics_path, rejects_path


def log_metrics_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The batch metric job: writes metrics and rejected pairs, returns the metrics."""
    metrics_path, _ = write_log_metrics(spark, base_dir, new_work_dir(spark, "log_metrics_batch"))
    return spark.read.parquet(metrics_path)


def metric_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Success ratio and mean response time of every metric row."""
    m = log_metrics(spark, base_dir)
    return m.select(
        "rule_id",
        "dim_values",
        "period",
        "start_ms",
        "count",
        (F.col("success_count") / F.col("count")).alias("success_ratio"),
        (F.col("rt") / F.col("count")).alias("mean_rt"),
    )


def top_groups_per_period(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` groups with most requests per rule, period and period start."""
    m = log_metrics(spark, base_dir)
    w = Window.partitionBy("rule_id", "period", "start_ms").orderBy(F.desc("count"), F.asc("dim_values"))
    return (
        m.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("rule_id", "period", "start_ms", F.col("rank").cast("int").alias("rank"), "dim_values", "count")
    )


def encode_metrics(metrics: DataFrame, rules: DataFrame, topic: str = "log-metrics") -> DataFrame:
    """Metric rows as messages: key text, JSON value and topic.

    The key is the hex SHA-1 of the rule id followed by the value of every
    group-by entry (repeats included), then the period as text. Rules are
    joined back by id; adaptive execution broadcasts the rule side when its
    measured size allows.
    """
    keyed = metrics.join(rules.select("rule_id", "groupby"), "rule_id", "inner")
    distinct_keys = F.array_distinct(F.col("groupby"))
    all_values = F.transform(
        F.col("groupby"), lambda g: F.element_at(F.col("dim_values"), F.array_position(distinct_keys, g).cast("int"))
    )
    messages = as_messages(keyed, R.group_key(F.col("rule_id"), all_values), distinct_keys, topic)
    return messages.select("rule_id", "dim_values", "period", "start_ms", "msg_key", "value", "topic")


def as_messages(metrics: DataFrame, group_key: Column, dim_names: Column, topic: str) -> DataFrame:
    """Add ``msg_key``, ``value`` and ``topic`` to metric rows.

    A response time that is not a finite number has no JSON form and becomes null.
    """
    msg_key = F.concat(group_key, F.col("period").cast("string"))
    rt = F.col("rt").cast("double")
    value = F.to_json(
        F.struct(
            msg_key.alias("key"),
            F.struct(
                F.col("rule_id").cast("string").alias("datasource"),
                F.col("start_ms").alias("timestamp"),
                F.col("period").cast("string").alias("period"),
            ).alias("metaData"),
            F.map_from_arrays(dim_names, F.col("dim_values")).alias("dimensions"),
            F.struct(
                F.when(F.abs(rt) < float("inf"), rt).alias("rt"),
                F.col("count").cast("double").alias("count"),
                F.col("success_count").cast("double").alias("success_count"),
            ).alias("values"),
            F.lit("undefined").alias("periods"),
        ),
        {"ignoreNullFields": "false"},
    )
    return metrics.withColumns({"msg_key": msg_key, "value": value, "topic": F.lit(topic)})


def metric_json_encode(spark: SparkSession, base_dir: str, topic: str = "log-metrics") -> DataFrame:
    """Every metric row as a message for a message sink."""
    return encode_metrics(log_metrics(spark, base_dir), static_rules(spark, base_dir), topic)


def matched_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logs with at least one counted rule match (each log once)."""
    return counted(spark, base_dir).select("event_id", "date_time").dropDuplicates(["event_id"])


def watermark_trace(matched: DataFrame, lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Watermark before each matched log in arrival order, and whether it is late.

    The watermark is the largest event time among earlier matched logs minus
    the lateness; a log is late when its minute ends at or before it.
    """
    traced = ordered.prefix_max_before(matched, ["event_id"], "date_time", "_seen")
    watermark = F.col("_seen") - F.make_interval(secs=F.lit(lateness_seconds))
    minute_end = F.timestamp_millis(R.minute_start_ms(F.col("date_time")) + F.lit(60000))
    return traced.select(
        "event_id",
        "date_time",
        watermark.alias("watermark"),
        F.coalesce(minute_end <= watermark, F.lit(False)).alias("is_late"),
    )


def metric_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watermark trace over matched logs in arrival order, flagging late ones."""
    return watermark_trace(matched_logs(spark, base_dir))


def late_log_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event hour: matched logs and those that arrived after their minute closed."""
    traced = watermark_trace(matched_logs(spark, base_dir))
    hour = F.date_trunc("hour", F.col("date_time"))
    return traced.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("matched"), F.count_if(F.col("is_late")).alias("late")
    )


def rule_reject_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set-aside (log, rule) pairs per event hour, rule and reason.

    The metric jobs skip pairs whose compared value, ``rt`` or ``status``
    cannot be read; this report counts them so a bad producer or a bad rule
    shows up instead of silently lowering the metrics.
    """
    pairs = rule_pairs(spark, base_dir)
    hour = F.date_trunc("hour", F.col("date_time"))
    return (
        pairs.where(F.col("reason").isNotNull())
        .groupBy(hour.alias("hour"), "rule_id", "reason")
        .agg(F.count(F.lit(1)).alias("pairs"))
    )

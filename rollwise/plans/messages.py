"""Jobs over the raw message topic: parsing, quarantine, dedup and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.operators import fanout, rollup
from rollwise.plans import log_metrics
from rollwise.session import materialize, new_work_dir, use_utc
from rollwise.sources import messages as M
from rollwise.sources.tables import read_table


def raw_messages(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, base_dir, "log_messages", *columns)


def write_parsed(parsed: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the typed log table and the quarantine table from one parse."""
    parsed = materialize(parsed.sparkSession, M.to_store(parsed), "parsed_messages")
    typed_path, quarantine_path = f"{out_dir}/typed", f"{out_dir}/quarantine"
    M.rejected_messages(parsed).write.mode("overwrite").parquet(quarantine_path)
    M.usable_logs(parsed).write.mode("overwrite").parquet(typed_path)
    return typed_path, quarantine_path


def log_json_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed logs from the raw topic; unusable messages go to a quarantine table."""
    use_utc(spark)
    parsed = M.parse_messages(raw_messages(spark, base_dir))
    typed_path, _ = write_parsed(parsed, new_work_dir(spark, "log_json_parse"))
    return spark.read.parquet(typed_path)


def log_reject_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly count of unusable messages by reason, by arrival hour."""
    use_utc(spark)
    parsed = M.parse_messages(raw_messages(spark, base_dir, "broker_ts", "msg_value"))
    # One count per known reason and hour, then unpivoted: no filter touches
    # the reason itself, so the parse is never pushed below the spread of
    # the input and runs once per message.
    reasons = (M.REASON_ENCODING, M.REASON_JSON, M.REASON_CONTENT, M.REASON_TIME)
    wide = parsed.groupBy(F.date_trunc("hour", "broker_ts").alias("hour")).agg(
        *[F.count_if(F.col("reason") == r).alias(r) for r in reasons]
    )
    long = wide.unpivot("hour", list(reasons), "reason", "messages")
    return long.where(F.col("messages") > 0)


def log_message_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first arrival of each distinct message and how many copies it has."""
    raw = raw_messages(spark, base_dir, "kafka_partition", "kafka_offset", "broker_ts", "msg_key", "msg_value")
    return M.first_copies(raw).select("kafka_partition", "kafka_offset", "copies")


def ingest_offset_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per partition: offset range, message count, missing offsets and time range."""
    raw = raw_messages(spark, base_dir, "kafka_partition", "kafka_offset", "broker_ts")
    # Offsets are first reduced to distinct (partition, offset) pairs so the
    # distinct count is a plain count; the rest are combinable sums and extremes.
    per_offset = raw.groupBy("kafka_partition", "kafka_offset").agg(
        F.count(F.lit(1)).alias("_n"), F.min("broker_ts").alias("_t0"), F.max("broker_ts").alias("_t1")
    )
    agg = per_offset.groupBy("kafka_partition").agg(
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
        F.sum("_n").cast("bigint").alias("messages"),
        F.count(F.lit(1)).alias("_distinct"),
        F.min("_t0").alias("first_ts"),
        F.max("_t1").alias("last_ts"),
    )
    return agg.select(
        "kafka_partition",
        "first_offset",
        "last_offset",
        "messages",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("_distinct")).alias("missing"),
        "first_ts",
        "last_ts",
    )


def approx_top_hosts(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` busiest producing hosts by message count.

    Counts per host are combinable and exact; the top-k is a bounded
    ``TakeOrderedAndProject`` (each task keeps ``k`` rows).
    """
    raw = raw_messages(spark, base_dir, "msg_key")
    counts = raw.groupBy(M.decode_text(F.col("msg_key")).alias("host")).agg(F.count(F.lit(1)).alias("est"))
    return counts.orderBy(F.desc("est"), F.asc_nulls_first("host")).limit(k)


def metric_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minute buckets from typed logs and from the raw topic, merged into one table."""
    use_utc(spark)
    rules = log_metrics.static_rules(spark, base_dir)
    typed = log_metrics.typed_logs(spark, base_dir).select("date_time", "content")
    # Parsed once into a table in the work folder, then filtered: a filter on
    # the reason before the write would be pushed below the parse and parse
    # every message twice.
    parsed = materialize(
        spark, M.parse_messages(raw_messages(spark, base_dir)).select("reason", "date_time", "content"), "parsed_logs"
    )
    usable = parsed.where(F.col("reason").isNull()).select("date_time", "content")
    parts = []
    for logs in (typed, usable):
        pairs = fanout.counted_pairs(fanout.candidate_pairs(logs, rules))
        parts.append(rollup.minute_buckets(pairs, keep_periods=False))
    return rollup.merge_buckets(*parts)

"""Event-time jobs over timed lines (``uid epoch_millis data``).

Parsing keeps the first three pieces of the lower-cased line split at
non-word runs; a line with fewer pieces or a non-numeric time is set aside
with a reason. The watermark before a line is the largest event time among
parsed lines that arrived earlier (by ``line_id``) minus the allowed
disorder; a line is late when its whole event-time window ended at or
before that watermark. The running maximum over arrival order is computed
by :func:`rollwise.operators.ordered.prefix_max_before`, which splits the
order into ranges instead of walking it in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.functions import text as X
from rollwise.operators import ordered
from rollwise.session import materialize, new_work_dir, use_utc
from rollwise.sources.tables import read_table

DISORDER_SECONDS = 60
WINDOW_SECONDS = 10

REASON_PIECES = "too_few_pieces"
REASON_TIME = "bad_time"

# Epoch milliseconds that fit a timestamp, which counts microseconds in 64 bits.
MAX_MS = (2**63 - 1) // 1000


def parse_lines(raw: DataFrame) -> DataFrame:
    """Add ``uid, ts_ms, ts, data`` and ``reason`` (null when the line parses)."""
    uid, time, data = X.timed_line_pieces(F.col("line"))
    ms = X.epoch_millis_text(time)
    in_range = ms <= MAX_MS
    reason = F.when(data == "", F.lit(REASON_PIECES)).when(~F.coalesce(in_range, F.lit(False)), F.lit(REASON_TIME))
    return raw.select(
        "*",
        uid.alias("uid"),
        ms.alias("ts_ms"),
        data.alias("data"),
        reason.alias("reason"),
    ).withColumn("ts", F.when(F.col("reason").isNull(), F.timestamp_millis("ts_ms")))


def parsed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    raw = read_table(spark, base_dir, "timed_lines", "line_id", "line")
    return parse_lines(raw)


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select("line_id", "uid", "ts_ms", "ts", "data")


def parse_timed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of the parsable lines; rejected lines are written with a reason."""
    parsed = parsed_lines(spark, base_dir).persist()
    try:
        work = new_work_dir(spark, "parse_timed_lines")
        parsed.where(F.col("reason").isNotNull()).select("line_id", "line", "reason").write.mode(
            "overwrite"
        ).parquet(f"{work}/rejects")
        accepted(parsed).select("line_id", "uid", "ts", "data").write.mode("overwrite").parquet(f"{work}/lines")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{work}/lines")


def with_watermark(lines: DataFrame, disorder_seconds: int = DISORDER_SECONDS) -> DataFrame:
    """Add ``watermark_ms``: the largest earlier ``ts_ms`` minus the disorder."""
    traced = ordered.prefix_max_before(lines, ["line_id"], "ts_ms", "_seen_ms")
    return traced.withColumn("watermark_ms", F.col("_seen_ms") - F.lit(disorder_seconds * 1000)).drop("_seen_ms")


def with_lateness(lines: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Add the line's epoch-aligned window and ``is_late`` against ``watermark_ms``."""
    size = window_seconds * 1000
    start_ms = F.floor(F.col("ts_ms") / F.lit(size)).cast("bigint") * F.lit(size)
    return lines.withColumn("window_start_ms", start_ms).withColumn(
        "is_late", F.coalesce(F.col("window_start_ms") + F.lit(size) <= F.col("watermark_ms"), F.lit(False))
    )


def line_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time of each parsed line, stored once: tracing the watermark reads it several times."""
    return materialize(spark, accepted(parsed_lines(spark, base_dir)).select("line_id", "ts_ms"), "line_times")


def line_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each parsed line in arrival order with the watermark in force before it."""
    traced = with_watermark(line_times(spark, base_dir))
    return traced.select("line_id", F.timestamp_millis("ts_ms").alias("ts"), F.timestamp_millis("watermark_ms").alias("watermark"))


def late_data_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each parsed line with its 10-second window and whether it arrived too late."""
    flagged = with_lateness(with_watermark(line_times(spark, base_dir)))
    return flagged.select("line_id", F.timestamp_millis("window_start_ms").alias("window_start"), "is_late")


def members(lines: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per uid and event-time window, the ascending list of member times (ms)."""
    size = window_seconds * 1000
    start_ms = F.floor(F.col("ts_ms") / F.lit(size)).cast("bigint") * F.lit(size)
    grouped = lines.groupBy("uid", start_ms.alias("_start")).agg(F.sort_array(F.collect_list("ts_ms")).alias("members"))
    return grouped.select(
        "uid",
        F.timestamp_millis("_start").alias("window_start"),
        F.timestamp_millis(F.col("_start") + F.lit(size)).alias("window_end"),
        "members",
    )


def window_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Member times per user and 10-second window; no line is dropped."""
    return members(accepted(parsed_lines(spark, base_dir)))

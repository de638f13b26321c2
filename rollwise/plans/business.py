"""Business-record jobs: the switch gate and the id router."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.operators import asof
from rollwise.session import new_work_dir, use_utc
from rollwise.sources.tables import read_table

RECORD_COLUMNS = ("arrival_seq", "biz_name", "biz_id", "ts_sec", "attr", "data")
# Switch values that let records through; compared exactly, no trimming.
OPEN_VALUES = ("0", "1")
# Business ids that have their own output.
ROUTES = ("1", "2")


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "biz_records", *RECORD_COLUMNS)


def switch_spans(configs: DataFrame) -> DataFrame:
    """Switch values with the interval each was in force."""
    spans = asof.intervals(configs.select("poll_id", "fetched_at", "config"), "fetched_at", ["fetched_at", "poll_id"])
    return spans.select("fetched_at", "valid_to", "config")


def gate(recs: DataFrame, configs: DataFrame) -> DataFrame:
    """Records whose switch value in force at ``ts_sec`` is exactly "0" or "1"."""
    timed = recs.withColumn("_t", F.timestamp_seconds("ts_sec"))
    open_spans = switch_spans(configs).where(F.col("config").isin(*OPEN_VALUES))
    joined = asof.asof_join(timed, "_t", open_spans, "fetched_at")
    return joined.select(*RECORD_COLUMNS)


def config_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pass business records only while the switch in force is "0" or "1"."""
    use_utc(spark)
    configs = read_table(spark, base_dir, "gate_configs", "poll_id", "fetched_at", "config")
    return gate(records(spark, base_dir), configs)


def route(recs: DataFrame) -> DataFrame:
    """Records with their route (``biz_id`` as text); only routes "1" and "2" kept."""
    r = F.col("biz_id").cast("string")
    return recs.withColumn("route", r).where(r.isin(*ROUTES))


def write_routes(recs: DataFrame, out: str) -> None:
    """Write routed records under ``out``, one ``route=<id>`` folder per route."""
    route(recs).write.mode("overwrite").partitionBy("route").parquet(out)


def read_routes(spark: SparkSession, out: str) -> DataFrame:
    """Written records with their route; none if no record had one."""
    return spark.read.schema("arrival_seq long, route string").parquet(out)


def split_select(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route records into one output folder per route and return what was written."""
    out = f"{new_work_dir(spark, 'split_select')}/routes"
    write_routes(records(spark, base_dir), out)
    return read_routes(spark, out)

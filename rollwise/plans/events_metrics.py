"""The log-metrics job run on the shared ``events`` table.

Each event becomes a log: its time is ``ts`` read as UTC, and its content
holds ``event_type``, the integer ``k`` of ``props``, ``rt`` (the value as
text) and ``status`` ("500" for errors, else "200"). Three fixed rules give
per-minute metrics over 1, 5 and 60 minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollwise.functions import rules as R
from rollwise.operators import fanout, rollup
from rollwise.plans.log_metrics import METRIC_COLUMNS
from rollwise.session import use_utc
from rollwise.sources.tables import read_table

RULE_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.IntegerType(), False),
        T.StructField("groupby", T.ArrayType(T.StringType()), False),
        T.StructField(
            "filters",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("name", T.StringType()),
                        T.StructField("operation", T.StringType()),
                        T.StructField("value", T.StringType()),
                    ]
                )
            ),
            False,
        ),
        T.StructField("periods", T.ArrayType(T.LongType())),
    ]
)

# The three rules of the events job: (id, group-by keys, filters, periods).
EVENT_RULES = [
    (1, ["event_type"], [], [60, 300, 3600]),
    (2, ["event_type", "region"], [("rt", ">", "100")], [60]),
    (3, [], [("event_type", "!=", "view"), ("k", "<", "50")], [300]),
]


def events_as_logs(events: DataFrame) -> DataFrame:
    """Map ``events`` rows to logs (``event_id, date_time, content``)."""
    k = F.get_json_object(F.col("props"), "$.k")
    entries = [
        ("event_type", F.col("event_type")),
        ("k", k),
        ("rt", F.col("value").cast("string")),
        ("status", F.when(F.col("event_type") == "error", F.lit("500")).otherwise(F.lit("200"))),
    ]
    # Absent fields stay out of the map (a missing k or a null value).
    content = F.map_filter(
        F.create_map(*[x for name, v in entries for x in (F.lit(name), v)]), lambda _, v: v.isNotNull()
    )
    return events.select("event_id", F.col("ts").cast("timestamp").alias("date_time"), content.alias("content"))


def event_rules(spark: SparkSession) -> DataFrame:
    rows = [(i, g, [tuple(f) for f in fs], p) for i, g, fs, p in EVENT_RULES]
    rules = spark.createDataFrame(rows, RULE_SCHEMA)
    return rules.withColumn("periods", R.normalized_periods(F.col("periods")))


def events_log_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-minute metrics over 1, 5 and 60 minutes for the events table."""
    use_utc(spark)
    events = read_table(spark, base_dir, "events", "event_id", "ts", "event_type", "value", "props")
    pairs = fanout.candidate_pairs(events_as_logs(events), event_rules(spark))
    buckets = rollup.minute_buckets(fanout.counted_pairs(pairs))
    return rollup.period_rollup(buckets).select(*METRIC_COLUMNS)

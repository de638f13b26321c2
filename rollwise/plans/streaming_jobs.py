"""Streaming jobs over the input tables, each run until it has caught up.

Every job keeps its checkpoint and outputs in a fresh folder under the
shared work root, runs with ``availableNow`` (so running it again with the
same folders resumes where it stopped) and returns its output table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.plans import business, log_metrics, metric_upsert, rule_versions, timed_lines
from rollwise.session import new_work_dir, ship_package, use_utc
from rollwise.sources.tables import read_path_stream, read_table, table_path
from rollwise.streaming import ingest, rule_changes, sinks, stateful, switched, watermarked
from rollwise.streaming.runner import read_batches, run_available, write_batch


def local_folder(path: str) -> str:
    """A folder path usable by plain file IO on executors (shared mounts only)."""
    if path.startswith("file:"):
        return path[len("file:") :].replace("///", "/", 1) if path.startswith("file:///") else path[len("file:") :]
    if "://" in path:
        raise ValueError(f"folder writers need a mounted shared folder, not {path}")
    return path


def log_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The topic as a stream of raw messages with their position, decoded as UTF-8."""
    work = new_work_dir(spark, "log_stream_ingest")
    src = table_path(base_dir, "log_messages")
    ingest.copy_stream(spark, src, f"{work}/out", f"{work}/checkpoint", transform=ingest.decoded_messages)
    return spark.read.parquet(f"{work}/out")


def resumable_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incremental, exactly-once copy of the topic into a table."""
    work = new_work_dir(spark, "resumable_ingest")
    ingest.copy_stream(spark, table_path(base_dir, "log_messages"), f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def text_line_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text lines read as a stream, unchanged, exactly once."""
    work = new_work_dir(spark, "text_line_ingest")
    ingest.copy_stream(spark, table_path(base_dir, "socket_lines"), f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def split_select_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records routed by id into one output folder per route, as a stream."""
    work = new_work_dir(spark, "split_select_stream")

    def routed(stream: DataFrame) -> DataFrame:
        return business.route(stream).select("arrival_seq", "route")

    ingest.copy_stream(
        spark, table_path(base_dir, "biz_records"), f"{work}/routes", f"{work}/checkpoint", routed, ["route"]
    )
    return business.read_routes(spark, f"{work}/routes")


def log_ingest_to_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continuous ingest of the topic into a typed log table plus a quarantine table."""
    use_utc(spark)
    work = new_work_dir(spark, "log_ingest_to_table")
    typed, _ = ingest.ingest_typed_logs(spark, table_path(base_dir, "log_messages"), work, f"{work}/checkpoint")
    return read_batches(spark, typed).drop("batch_id")


def word_count_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running word counts over the lines read as a stream."""
    work = new_work_dir(spark, "word_count_stream")
    stateful.running_word_counts(spark, table_path(base_dir, "socket_lines"), f"{work}/updates", f"{work}/checkpoint")
    return stateful.current_word_counts(read_batches(spark, f"{work}/updates"))


def live_windowed_word_count(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """White-space tokens per word and 5-second window of arrival, counted as lines come in.

    Run it again with the same ``work`` folder to go on with the lines that came since.
    """
    use_utc(spark)
    work = work or new_work_dir(spark, "live_windowed_word_count")
    lines = table_path(base_dir, "socket_lines")
    stateful.windowed_word_counts(spark, lines, f"{work}/updates", f"{work}/checkpoint", time_col="arrival_ts")
    return stateful.current_window_counts(read_batches(spark, f"{work}/updates"))


def count_window_average_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count-window averages with per-key partial groups kept in state."""
    ship_package(spark)
    work = new_work_dir(spark, "count_window_average_stream")
    stateful.keyed_state_stream(
        spark,
        table_path(base_dir, "keyed_values"),
        f"{work}/out",
        f"{work}/checkpoint",
        stateful.count_window_handler(3),
        stateful.COUNT_WINDOW_OUT,
        stateful.COUNT_WINDOW_STATE,
    )
    return spark.read.parquet(f"{work}/out")


def marker_segments_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marker segments with per-key open buffers kept in state."""
    ship_package(spark)
    work = new_work_dir(spark, "marker_segments_stream")
    stateful.keyed_state_stream(
        spark,
        table_path(base_dir, "keyed_values"),
        f"{work}/out",
        f"{work}/checkpoint",
        stateful.segment_handler(1),
        stateful.SEGMENT_OUT,
        stateful.SEGMENT_STATE,
    )
    return spark.read.parquet(f"{work}/out")


def event_time_window_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Timed lines as a stream: parse, drop late lines, list window members per user."""
    use_utc(spark)
    work = new_work_dir(spark, "event_time_window_job")
    kept = watermarked.timed_line_windows(spark, table_path(base_dir, "timed_lines"), work, f"{work}/checkpoint")
    return timed_lines.members(read_batches(spark, kept).drop("batch_id"))


def log_metrics_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flagship stream: topic to rolled-up rule metrics, with late logs dropped."""
    use_utc(spark)
    work = new_work_dir(spark, "log_metrics_stream")
    watermarked.log_metric_buckets(
        spark,
        table_path(base_dir, "log_messages"),
        lambda: rule_versions.versioned_rules(spark, base_dir),
        work,
        f"{work}/checkpoint",
    )
    return metric_upsert.read_metrics(spark, work)


def log_metrics_stream_rule_change(spark: SparkSession, base_dir: str, change: datetime | None = None) -> DataFrame:
    """Rehearse a restart of the metrics stream under new rules.

    The job first gets only the messages and rule polls from before ``change``, the
    start of a rule version (by default the last), and stops. Started again, it gets
    the rest. The metrics are those of a run without a stop. With fewer than two
    versions there is no stop.
    """
    use_utc(spark)
    work = new_work_dir(spark, "log_metrics_stream_rule_change")
    messages, polls = read_table(spark, base_dir, "log_messages"), rule_versions.polls(spark, base_dir)
    if change is None:
        versions = rule_versions.rule_version_table(spark, base_dir)
        # The first version starts where no other ends.
        change = versions.agg(F.max("valid_to")).first()[0]

    def arrive_and_run(arriving: DataFrame, polled: DataFrame) -> rule_changes.KnownRules:
        arriving.write.mode("append").parquet(f"{work}/topic")
        stream = read_path_stream(spark, f"{work}/topic")
        known = rule_changes.known_rules(spark, polled)
        rule_changes.run_metrics(spark, stream, lambda: known, f"{work}/out", f"{work}/checkpoint")
        return known

    if change is not None:
        earlier = F.coalesce(F.col("broker_ts") < F.lit(change), F.lit(False))
        arrive_and_run(messages.where(earlier), polls.where(F.col("fetched_at") < F.lit(change)))
        messages = messages.where(~earlier)
    known = arrive_and_run(messages, polls)
    return rule_changes.current_metrics(spark, known, f"{work}/out")


def run_topic_job(spark: SparkSession, base_dir: str, work: str, topic: str = "log-metrics") -> None:
    """Send the final metrics of the messages that have arrived; goes on where it stopped in ``work``."""
    use_utc(spark)
    watermarked.log_metric_buckets(
        spark,
        read_path_stream(spark, table_path(base_dir, "log_messages")),
        lambda: rule_versions.versioned_rules(spark, base_dir),
        work,
        f"{work}/checkpoint",
        topic=topic,
    )


def sent_metrics(spark: SparkSession, work: str) -> DataFrame:
    """The distinct messages of the output topic, read back into metric rows."""
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{work}/topic")
    value = (
        "metaData struct<datasource: string, timestamp: bigint, period: string>, dimensions map<string, string>, "
        "values struct<rt: double, count: double, success_count: double>"
    )
    read = messages.withColumn("v", F.from_json("value", value)).withColumn("dim_names", F.sort_array(F.map_keys("v.dimensions")))
    return read.select(
        "msg_key",
        F.col("v.metaData.datasource").cast("int").alias("rule_id"),
        "dim_names",
        F.transform("dim_names", lambda name: F.element_at("v.dimensions", name)).alias("dim_values"),
        F.col("v.metaData.period").cast("bigint").alias("period"),
        F.col("v.metaData.timestamp").alias("start_ms"),
        "v.values.rt",
        *(F.col(f"v.values.{c}").cast("bigint").alias(c) for c in ("count", "success_count")),
        "topic",
    ).distinct()


def log_topic_to_metric_topic(spark: SparkSession, base_dir: str, topic: str = "log-metrics") -> DataFrame:
    """Log messages in, metric messages out: each metric is sent once, when no log can change it any more."""
    work = new_work_dir(spark, "log_topic_to_metric_topic")
    run_topic_job(spark, base_dir, work, topic)
    watermarked.send_open_metrics(spark, work, topic)
    return sent_metrics(spark, work)


MESSAGE_SCHEMA = "msg_key string, value string, topic string"


def metric_stream_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metric messages delivered at least once to a message sink; returns the sink's content."""
    ship_package(spark)
    work = new_work_dir(spark, "metric_stream_sink")
    log_metrics.metric_json_encode(spark, base_dir).select("msg_key", "value", "topic").write.parquet(
        f"{work}/messages"
    )
    sink = local_folder(f"{work}/sink")
    sinks.deliver_messages(
        spark,
        f"{work}/messages",
        f"{work}/checkpoint",
        lambda batch_id, part: sinks.FolderMessageWriter(sink, batch_id, part),
    )
    return spark.read.schema(MESSAGE_SCHEMA).option("pathGlobFilter", "*.jsonl").json(f"{work}/sink")


CHUNK_SCHEMA = "arrival_seq bigint, biz_name string, attr int, chunk_id string"


def buffered_sink(spark: SparkSession, base_dir: str, threshold: int = 1000) -> DataFrame:
    """Business pairs delivered in chunks of ``threshold``; returns what the writer received."""
    ship_package(spark)
    work = new_work_dir(spark, "buffered_sink")
    sink = local_folder(f"{work}/sink")
    sinks.deliver_chunks(
        spark,
        table_path(base_dir, "biz_records"),
        f"{work}/checkpoint",
        lambda: sinks.FolderChunkWriter(sink),
        ["arrival_seq", "biz_name", "attr"],
        threshold,
    )
    return spark.read.schema(CHUNK_SCHEMA).option("pathGlobFilter", "*.jsonl").json(f"{work}/sink")


def run_switch_job(spark: SparkSession, base_dir: str, work: str, routes: Sequence[str] = business.ROUTES) -> None:
    """Gate and route what has arrived of records and switch polls; goes on where it stopped in ``work``."""
    use_utc(spark)
    records, polls = (read_path_stream(spark, table_path(base_dir, name)) for name in ("biz_records", "gate_configs"))
    switched.gate_and_route(spark, records, polls, f"{work}/out", f"{work}/checkpoint", routes)


def config_gate_stream(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """The switch gate as a stream: records pass by the poll in force at their time, however late it arrives."""
    work = work or new_work_dir(spark, "config_gate_stream")
    run_switch_job(spark, base_dir, work, routes=())
    return switched.gated_records(spark, f"{work}/out")


def switch_and_route_job(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Business records with every output they reach: ``gated``, or the route of their id."""
    work = work or new_work_dir(spark, "switch_and_route_job")
    run_switch_job(spark, base_dir, work)
    outputs = {"gated": switched.gated_records(spark, f"{work}/out")}
    outputs |= {route: switched.routed_records(spark, f"{work}/out", route) for route in business.ROUTES}
    named = [df.select("arrival_seq", F.lit(name).alias("output"), *business.RECORD_COLUMNS[1:]) for name, df in outputs.items()]
    return reduce(DataFrame.unionByName, named)

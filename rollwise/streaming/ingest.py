"""Streaming ingest: raw topic copies, text lines, routed records and typed logs.

The message topic and the line feeds are read as file streams (a Kafka
source has the same shape: ``format("kafka")`` gives partition, offset,
timestamp, key and value, and needs only the column mapping below).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.sources import messages as M
from rollwise.sources.tables import read_path_stream, spread_small_input
from rollwise.streaming.runner import run_available, store_batch, write_batch


def kafka_records(stream: DataFrame) -> DataFrame:
    """Map a Kafka source stream to the raw message columns used here."""
    return stream.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        "topic",
    )


def decoded_messages(stream: DataFrame) -> DataFrame:
    """Position, arrival time and UTF-8 texts of key and value (null if not UTF-8)."""
    return stream.select(
        "kafka_partition",
        "kafka_offset",
        "broker_ts",
        M.decode_text(F.col("msg_key")).alias("msg_key"),
        M.decode_text(F.col("msg_value")).alias("value"),
    )


def copy_stream(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    transform=None,
    partition_by: list[str] | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append every new input file's rows (optionally transformed) to a Parquet table.

    The file sink and the checkpointed source offsets together make the copy
    exactly-once across stops and restarts.
    """
    stream = read_path_stream(spark, source, max_files_per_trigger)
    if transform is not None:
        stream = transform(stream)
    writer = stream.writeStream.format("parquet").option("path", out).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    run_available(writer, checkpoint)


def ingest_typed_logs(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> tuple[str, str]:
    """Parse the topic into a typed log table and a quarantine table.

    Both tables are written from one parse per micro-batch; each batch goes
    to its own folder so a replay replaces rather than duplicates it.
    """
    typed_root, quarantine_root = f"{out}/typed", f"{out}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = M.parse_messages(spread_small_input(spark, batch))
        parsed = store_batch(M.to_store(parsed), f"{out}/parsed", batch_id)
        write_batch(M.rejected_messages(parsed), quarantine_root, batch_id)
        write_batch(M.usable_logs(parsed), typed_root, batch_id)

    stream = read_path_stream(spark, source, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(handle), checkpoint)
    return typed_root, quarantine_root

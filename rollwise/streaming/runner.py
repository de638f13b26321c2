"""Running streaming queries and writing their outputs idempotently.

Jobs run with ``trigger(availableNow=True)``: each run takes everything
that arrived since the last committed offsets in the checkpoint and stops,
so a job can be stopped anywhere and started again with no gap or repeat.
File sinks are exactly-once through their own commit log. ``foreachBatch``
outputs are written under ``batch_id=<n>`` folders with overwrite, so a
micro-batch replayed after a failure replaces its own earlier output
instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rollwise.sources.tables import is_directory


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all input available now, commit, and stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows to its own folder, replacing any earlier attempt."""
    df.write.mode("overwrite").format(fmt).save(batch_path(root, batch_id))


def store_batch(df: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Write one micro-batch's rows and read them back, for steps that need them more than once."""
    write_batch(df, root, batch_id)
    return df.sparkSession.read.schema(df.schema).parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """All rows written by :func:`write_batch` (with a ``batch_id`` column), or None."""
    if not is_directory(spark, root):
        return None
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(root)


def read_batches_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """Rows of the batches committed before ``batch_id`` (a replayed batch ignores its own)."""
    df = read_batches(spark, root)
    if df is None:
        return None
    return df.where(F.col("batch_id") < batch_id)

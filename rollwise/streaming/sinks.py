"""Delivering stream rows to external writers from the executors.

Rows never pass through the driver: ``foreachBatch`` hands each micro-batch
to ``mapInPandas``, and every task gives its Arrow batches to the writer for
its own partition.

* :func:`deliver_messages` sends each row at least once: a failed send is
  retried with back-off, a send that still fails raises and fails the
  batch (and so the query, which resumes from its last checkpoint), and the
  writer is flushed before the task ends, so every checkpointed batch has
  been delivered.
* :func:`deliver_chunks` cuts each task's rows into chunks of ``threshold``
  and gives every chunk an id ``<batch>-<partition>-<n>``; the tail chunk is
  flushed at the end of the partition, so nothing waits past its batch.
  A writer that ignores chunk ids it has already seen turns replays into
  exactly-once delivery.

The bundled writers append JSON lines to files under a folder that all
executors can reach (one file per task attempt or per chunk). A message
broker writer follows the same ``send``/``flush``/``close`` shape.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable, Iterable, Iterator

import pandas as pd

from pyspark.sql import DataFrame, SparkSession

from rollwise.sources.tables import read_path_stream
from rollwise.streaming.runner import run_available


# Rows turned into text at once. The allocator does not give the memory of long texts
# back, so with whole batches a task's memory would grow with the rows it has written.
ROWS_PER_WRITE = 500


def _write_json_lines(file, rows: pd.DataFrame) -> None:
    for start in range(0, len(rows), ROWS_PER_WRITE):
        part = rows.iloc[start : start + ROWS_PER_WRITE]
        file.write(part.to_json(orient="records", lines=True, force_ascii=False).rstrip("\n") + "\n")


class FolderMessageWriter:
    """Appends message batches as JSON lines to a new file in ``folder`` (one per task attempt)."""

    def __init__(self, folder: str, batch_id: int, partition_id: int):
        os.makedirs(folder, exist_ok=True)
        name = f"batch{batch_id}-part{partition_id}-{uuid.uuid4().hex[:8]}.jsonl"
        self._path = os.path.join(folder, name)
        self._tmp = self._path + ".pending"
        self._fh = open(self._tmp, "w", encoding="utf-8")

    def send(self, messages: pd.DataFrame) -> None:
        _write_json_lines(self._fh, messages)

    def flush(self) -> None:
        self._fh.flush()
        os.fsync(self._fh.fileno())

    def close(self) -> None:
        self._fh.close()
        os.replace(self._tmp, self._path)


class FolderChunkWriter:
    """Writes each chunk to ``<folder>/<chunk_id>.jsonl``; a repeated chunk id replaces itself."""

    def __init__(self, folder: str):
        os.makedirs(folder, exist_ok=True)
        self._folder = folder

    def write_chunk(self, chunk_id: str, rows: pd.DataFrame) -> None:
        path = os.path.join(self._folder, f"{chunk_id}.jsonl")
        tmp = f"{path}.{uuid.uuid4().hex[:8]}.pending"
        with open(tmp, "w", encoding="utf-8") as fh:
            _write_json_lines(fh, rows.assign(chunk_id=chunk_id))
        os.replace(tmp, path)


def _send_with_retry(writer, messages: pd.DataFrame, retries: int, backoff_seconds: float) -> None:
    for attempt in range(retries + 1):
        try:
            writer.send(messages)
            return
        except Exception:
            if attempt == retries:
                raise
            time.sleep(backoff_seconds * (2**attempt))


DELIVERED_SCHEMA = "partition int, delivered long"


def deliver_messages(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    writer_factory: Callable[[int, int], object],
    columns: Iterable[str] = ("msg_key", "value", "topic"),
    retries: int = 3,
    backoff_seconds: float = 0.2,
    max_files_per_trigger: int | None = None,
) -> None:
    """Stream rows of ``source`` to writers, at least once (see module notes).

    Each task hands its Arrow batches to its writer as they come; a failed
    send of a batch is retried, and the writer is flushed before the task
    reports success.
    """
    cols = list(columns)

    def handle(batch: DataFrame, batch_id: int) -> None:
        def per_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            from pyspark import TaskContext

            part = TaskContext.get().partitionId()
            writer = writer_factory(batch_id, part)
            delivered = 0
            try:
                for frame in frames:
                    _send_with_retry(writer, frame, retries, backoff_seconds)
                    delivered += len(frame)
                writer.flush()
            finally:
                writer.close()
            yield pd.DataFrame({"partition": [part], "delivered": [delivered]})

        batch.select(*cols).mapInPandas(per_partition, DELIVERED_SCHEMA).write.format("noop").mode("overwrite").save()

    stream = read_path_stream(spark, source, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(handle), checkpoint)


def deliver_chunks(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    writer_factory: Callable[[], object],
    columns: Iterable[str],
    threshold: int = 1000,
    max_files_per_trigger: int | None = None,
) -> None:
    """Stream rows of ``source`` to a chunk writer in chunks of ``threshold`` per task."""
    cols = list(columns)
    if threshold < 1:
        raise ValueError("threshold must be at least 1")

    def handle(batch: DataFrame, batch_id: int) -> None:
        def per_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            from pyspark import TaskContext

            writer = writer_factory()
            part = TaskContext.get().partitionId()
            pending: list[pd.DataFrame] = []
            held = 0
            n = 0
            delivered = 0
            for frame in frames:
                pending.append(frame)
                held += len(frame)
                if held < threshold:
                    continue
                rows = pd.concat(pending, ignore_index=True)
                full = (len(rows) // threshold) * threshold
                for start in range(0, full, threshold):
                    writer.write_chunk(f"{batch_id}-{part}-{n}", rows.iloc[start : start + threshold])
                    n += 1
                delivered += full
                pending, held = [rows.iloc[full:]], len(rows) - full
            if held:
                # The tail is flushed at the end of the partition, never held back.
                writer.write_chunk(f"{batch_id}-{part}-{n}", pd.concat(pending, ignore_index=True))
                delivered += held
            yield pd.DataFrame({"partition": [part], "delivered": [delivered]})

        batch.select(*cols).mapInPandas(per_partition, DELIVERED_SCHEMA).write.format("noop").mode("overwrite").save()

    stream = read_path_stream(spark, source, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(handle), checkpoint)

"""Per-key state carried across micro-batches.

* Count-window averages keep ``(values in the open group, their sum, next
  group number)`` per key.
* Marker segments keep the open segment's text and value count per key.
* Word counts keep running counts in Spark's own aggregation state.

The pandas handlers see one key's rows of one micro-batch (Arrow batches,
already split by key by the shuffle) and sort them by the order column;
the input must arrive in order per key across micro-batches, as a topic or
an appended table does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rollwise.functions import text as X
from rollwise.sources.tables import read_path_stream
from rollwise.streaming.runner import run_available, write_batch

COUNT_WINDOW_OUT = "key long, group_no long, last_seq long, average long"
COUNT_WINDOW_STATE = "n long, total long, group_no long"
SEGMENT_OUT = "key long, marker_seq long, text string, count long"
SEGMENT_STATE = "text string, count long"


def _ordered_values(batches: Iterator[pd.DataFrame]) -> pd.DataFrame:
    frames = [b[b["value"].notna()] for b in batches]
    if not frames:
        return pd.DataFrame({"seq": pd.Series(dtype="int64"), "value": pd.Series(dtype="int64")})
    rows = pd.concat(frames).sort_values("seq")
    return rows.assign(value=rows["value"].astype("int64"))


def count_window_handler(n: int):
    """Per-key handler: emit the truncated mean of every completed group of ``n`` values."""

    def handle(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        count, total, group_no = state.get if state.exists else (0, 0, 0)
        rows = _ordered_values(batches)
        if rows.empty:
            if not state.exists:
                state.update((count, total, group_no))
            return
        # Position in the open group's sequence: the carried values come first.
        group = (count + np.arange(len(rows))) // n
        agg = rows.assign(g=group).groupby("g").agg(size=("value", "size"), sum=("value", "sum"), last=("seq", "max"))
        agg.loc[0, "size"] += count
        agg.loc[0, "sum"] += total
        full = agg[agg["size"] == n]
        sums = full["sum"].to_numpy(dtype="int64")
        averages = np.sign(sums) * (np.abs(sums) // n)
        tail = agg.iloc[-1]
        last_g = int(agg.index[-1])
        if tail["size"] == n:
            state.update((0, 0, group_no + last_g + 1))
        else:
            state.update((int(tail["size"]), int(tail["sum"]), group_no + last_g))
        if len(full):
            yield pd.DataFrame(
                {
                    "key": key[0],
                    "group_no": group_no + full.index.to_numpy(dtype="int64"),
                    "last_seq": full["last"].to_numpy(dtype="int64"),
                    "average": averages,
                }
            )

    return handle


def segment_handler(marker: int):
    """Per-key handler: a marker emits the values buffered since the previous marker."""

    def handle(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        text, count = state.get if state.exists else ("", 0)
        rows = _ordered_values(batches)
        if rows.empty:
            if not state.exists:
                state.update((text, count))
            return
        is_marker = (rows["value"] == marker).to_numpy()
        # Segment of a value: how many markers came before it in this batch.
        seg = np.cumsum(is_marker) - is_marker
        values = rows[~is_marker].assign(seg=seg[~is_marker], piece=lambda d: d["value"].astype(str) + " ")
        texts = values.groupby("seg")["piece"].agg("".join)
        sizes = values.groupby("seg")["piece"].size()
        markers = rows["seq"].to_numpy()[is_marker]
        out = []
        for i, marker_seq in enumerate(markers):
            seg_text = texts.get(i, "")
            seg_count = int(sizes.get(i, 0))
            if i == 0:
                seg_text, seg_count = text + seg_text, count + seg_count
            if seg_count:
                out.append((key[0], int(marker_seq), seg_text, seg_count))
        tail = len(markers)
        tail_text, tail_count = texts.get(tail, ""), int(sizes.get(tail, 0))
        if tail == 0:
            tail_text, tail_count = text + tail_text, count + tail_count
        state.update((tail_text, tail_count))
        if out:
            yield pd.DataFrame(out, columns=["key", "marker_seq", "text", "count"])

    return handle


def keyed_state_stream(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    handler,
    output_schema: str,
    state_schema: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Run a per-key stateful handler over ``seq, key, value`` rows into a Parquet table."""
    stream = read_path_stream(spark, source, max_files_per_trigger).select("seq", "key", "value")
    # Nulls take no part; in pandas they would also turn the numbers into floats.
    stream = stream.where(F.col("value").isNotNull())
    result = stream.groupBy("key").applyInPandasWithState(
        handler, output_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )
    run_available(result.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)


def running_word_counts(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Running word counts; each micro-batch appends the words whose count changed.

    The counts live in the checkpointed aggregation state; the output table
    holds ``word, count, batch_id`` and the latest batch per word is current.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    stream = read_path_stream(spark, source, max_files_per_trigger).select("line")
    counts = stream.select(F.explode(X.word_tokens(F.col("line"))).alias("word")).groupBy("word").count()
    run_available(counts.writeStream.outputMode("update").foreachBatch(handle), checkpoint)


def current_word_counts(updates: DataFrame) -> DataFrame:
    """The latest count of every word from the update log."""
    return updates.groupBy("word").agg(F.max_by("count", "batch_id").alias("count"))


def windowed_word_counts(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    time_col: str | None = None,
    seconds: int = 5,
    max_files_per_trigger: int | None = None,
) -> None:
    """White-space token counts per tumbling window, as a stream.

    Windows are taken over ``time_col`` when given (a replayed arrival time)
    or over the processing time at which each micro-batch is read. Counts
    live in the aggregation state; each micro-batch appends the windows it
    changed, tagged with ``batch_id``, and the latest row per window and word
    is current.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    stream = read_path_stream(spark, source, max_files_per_trigger)
    stamp = F.col(time_col) if time_col else F.current_timestamp()
    tokens = stream.select(stamp.alias("_t"), F.explode(X.whitespace_tokens(F.col("line"))).alias("word"))
    counts = tokens.groupBy(F.window("_t", f"{seconds} seconds").alias("w"), "word").count()
    flat = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count")
    run_available(flat.writeStream.outputMode("update").foreachBatch(handle), checkpoint)


def current_window_counts(updates: DataFrame) -> DataFrame:
    """The latest count of every (window, word) from the update log."""
    return updates.groupBy("window_start", "window_end", "word").agg(F.max_by("count", "batch_id").alias("count"))

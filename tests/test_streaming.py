"""Streaming jobs: stopping and resuming gives the batch answer, once."""

from __future__ import annotations

import json
import os
import random
import time
from datetime import datetime, timedelta, timezone

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rollwise.plans import sequences, streaming_jobs
from rollwise.plans.text_jobs import count_words
from rollwise.streaming import ingest, sinks, stateful, switched
from rollwise.streaming.runner import read_batches, write_batch


def split_table(src: str, dest: str, order: str, parts: int) -> list[str]:
    """Write ``src`` as ``parts`` files in ``dest`` in ``order``; return their paths."""
    table = pq.read_table(src).sort_by(order)
    os.makedirs(dest, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        # Distinct modification times keep the files in arrival order.
        time.sleep(0.02)
        paths.append(path)
    return paths


def staged(src: str, scratch: str, order: str, parts: int = 3) -> tuple[str, list[str]]:
    """Stage all parts in a hidden folder, then publish them one by one into the input folder."""
    hold = os.path.join(scratch, "hold")
    paths = split_table(src, hold, order, parts)
    inbox = os.path.join(scratch, "in")
    os.makedirs(inbox, exist_ok=True)
    return inbox, paths


def publish(inbox: str, path: str) -> None:
    os.link(path, os.path.join(inbox, os.path.basename(path)))
    time.sleep(0.02)


def test_resumable_copy_has_no_gap_or_repeat(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001/log_messages.parquet"
    inbox, parts = staged(src, scratch, "kafka_offset")
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    schema = spark.read.parquet(src).schema
    publish(inbox, parts[0])
    ingest.copy_stream(spark, inbox, out, ck)
    for p in parts[1:]:
        publish(inbox, p)
    ingest.copy_stream(spark, inbox, out, ck, max_files_per_trigger=1)
    ingest.copy_stream(spark, inbox, out, ck)
    got = spark.read.schema(schema).parquet(out)
    assert got.count() == spark.read.parquet(src).count()
    assert got.exceptAll(spark.read.parquet(src)).count() == 0
    assert spark.read.parquet(src).exceptAll(got).count() == 0


def test_count_windows_and_segments_survive_restarts(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001/keyed_values.parquet"
    inbox, parts = staged(src, scratch, "seq", parts=4)
    runs = [
        ("cw", stateful.count_window_handler(3), stateful.COUNT_WINDOW_OUT, stateful.COUNT_WINDOW_STATE),
        ("seg", stateful.segment_handler(1), stateful.SEGMENT_OUT, stateful.SEGMENT_STATE),
    ]
    for i, p in enumerate(parts):
        publish(inbox, p)
        if i % 2 == 1 or i == len(parts) - 1:
            for name, handler, out_schema, state_schema in runs:
                stateful.keyed_state_stream(
                    spark, inbox, f"{scratch}/{name}", f"{scratch}/{name}-ck", handler, out_schema, state_schema, 1
                )
    batch_cw = sequences.count_window_groups(spark.read.parquet(src), ["key"], ["seq"], "value")
    expected_cw = sorted((r.key, r.group_no, r.last_order.seq, r.average) for r in batch_cw.collect())
    got_cw = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/cw").collect())
    assert got_cw == expected_cw
    batch_seg = sequences.marker_segments_of(spark.read.parquet(src), ["key"], ["seq"], "value", F.col("value") == 1)
    expected_seg = sorted((r.key, r.marker_order.seq, r.text, r["count"]) for r in batch_seg.collect())
    got_seg = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/seg").collect())
    assert got_seg == expected_seg


def test_running_word_counts_equal_batch(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001/socket_lines.parquet"
    inbox, parts = staged(src, scratch, "line_id")
    for p in parts:
        publish(inbox, p)
        stateful.running_word_counts(spark, inbox, f"{scratch}/updates", f"{scratch}/ck")
    got = {r.word: r["count"] for r in stateful.current_word_counts(read_batches(spark, f"{scratch}/updates")).collect()}
    expected = {r.word: r["count"] for r in count_words(spark.read.parquet(src)).collect()}
    assert got == expected


def test_metrics_are_the_same_for_a_stop_at_any_rule_change(spark, scratch):
    # Made-up logs and polls: (arrival second, time second, status). Rules change at 200 and 400.
    logs = [(10, 10, "a"), (20, 230, "b"), (30, 25, "a"), (40, 90, "b"), (150, 450, "c"), (160, 140, "a"), (170, 345, "b")]
    logs += [(210, 190, "a"), (220, 215, "a"), (390, 380, "b"), (410, 395, "b"), (420, 405, "c"), (430, 900, "c"), (440, 850, "b"), (450, 460, "c")]
    at = lambda second: datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=second)
    values = [json.dumps({"dateTime": at(time).isoformat(), "content": {"s": s, "rt": "1", "status": "200"}}).encode() for _, time, s in logs]
    schema = "kafka_partition int, kafka_offset bigint, broker_ts timestamp, msg_key binary, msg_value binary, topic string"
    rows = [(0, i, at(arrival), None, value, "t") for i, ((arrival, *_), value) in enumerate(zip(logs, values))]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/log_messages.parquet")
    rule = lambda s: {"id": 1, "groupby": ["s"], "results": [], "periods": [60, 120], "filters": [{"name": "s", "operation": "=", "value": s}]}
    polls = [(i, at(second), 200, json.dumps({"code": 0, "data": [rule(s)]})) for i, (second, s) in enumerate([(0, "a"), (200, "b"), (400, "c")])]
    spark.createDataFrame(polls, "poll_id bigint, fetched_at timestamp, http_status int, body string").write.parquet(
        f"{scratch}/rule_snapshots.parquet"
    )
    as_rows = lambda df: sorted((tuple(r.dim_values), r.period, r.start_ms, r.rt, r["count"], r.success_count) for r in df.collect())
    want = as_rows(streaming_jobs.log_metrics_stream(spark, scratch))
    assert want
    for change in (at(200), None):
        assert as_rows(streaming_jobs.log_metrics_stream_rule_change(spark, scratch, change)) == want


def test_message_sent_in_two_batches_is_read_back_once(spark, scratch):
    # A metric message made up for the test.
    value = {
        "metaData": {"datasource": "7", "timestamp": 60000, "period": "60"},
        "dimensions": {"b": "2", "a": "1"},
        "values": {"rt": 1.5, "count": 2.0, "success_count": 1.0},
    }
    sent = spark.createDataFrame([("k60", json.dumps(value), "log-metrics")], streaming_jobs.MESSAGE_SCHEMA)
    for batch in (0, 1):
        write_batch(sent, f"{scratch}/topic", batch)
    rows = [tuple(r) for r in streaming_jobs.sent_metrics(spark, scratch).collect()]
    assert rows == [("k60", 7, ["a", "b"], ["1", "2"], 60, 60000, 1.5, 2, 1, "log-metrics")]


def records_and_polls(seed: int = 4):
    """Business records over three hours and polls that switch every few minutes, made up for the test."""
    rng = random.Random(seed)
    start = 1_772_400_000
    records = [(i, f"{i % 4}", i % 4, start + rng.randrange(3 * 3600), i, None) for i in range(200)]
    times = [start + 600 + 60 * rng.randrange(150) for _ in range(40)]
    polls = [(i, datetime.fromtimestamp(t, timezone.utc), rng.choice(["0", "1", "off", " 1"])) for i, t in enumerate(times)]
    return records, polls


@pytest.mark.parametrize("order", ["polls last", "polls first", "mixed"])
def test_switch_job_is_the_same_for_any_arrival(spark, scratch, order):
    records, polls = records_and_polls()
    tables = {
        "biz_records": (records, switched.RECORD_SCHEMA),
        "gate_configs": (polls, "poll_id bigint, fetched_at timestamp, config string"),
    }
    # Each table arrives in three files; the job is stopped and started again between the steps.
    steps = {
        "polls last": [("biz_records", 0), ("biz_records", 1), ("biz_records", 2), ("gate_configs", 0), ("gate_configs", 1), ("gate_configs", 2)],
        "polls first": [("gate_configs", 0), ("gate_configs", 1), ("gate_configs", 2), ("biz_records", 0), ("biz_records", 1), ("biz_records", 2)],
        "mixed": [("biz_records", 2), ("gate_configs", 1), ("biz_records", 0), ("gate_configs", 2), ("gate_configs", 0), ("biz_records", 1)],
    }[order]
    for name, (_, schema) in tables.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
    for i in range(0, 6, 2):
        for name, part in steps[i : i + 2]:
            rows, schema = tables[name]
            spark.createDataFrame(rows[part::3], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}.parquet")
        result = streaming_jobs.switch_and_route_job(spark, scratch, f"{scratch}/work")
    got = sorted((r["arrival_seq"], r["output"]) for r in result.collect())
    expected = []
    for seq, _, biz_id, ts_sec, *_ in records:
        before = [(fetched_at, poll_id, config) for poll_id, fetched_at, config in polls if fetched_at.timestamp() <= ts_sec]
        if before and max(before)[2] in ("0", "1"):
            expected.append((seq, "gated"))
        if biz_id in (1, 2):
            expected.append((seq, str(biz_id)))
    assert got == sorted(expected)


def test_chunks_of_threshold_with_tail_flushed(spark, scratch):
    import json

    inbox = os.path.join(scratch, "in")
    os.makedirs(inbox)
    spark.createDataFrame([(f"k{i}", i) for i in range(7)], "key string, value int").coalesce(1).write.parquet(
        f"{inbox}/data"
    )
    sink = os.path.join(scratch, "sink")
    sinks.deliver_chunks(spark, f"{inbox}/data", f"{scratch}/ck", lambda: sinks.FolderChunkWriter(sink), ["key", "value"], 3)
    sizes = sorted(
        sum(1 for line in open(os.path.join(sink, f)) if line.strip()) for f in os.listdir(sink) if f.endswith(".jsonl")
    )
    assert sizes == [1, 3, 3]
    delivered = [
        json.loads(line)["value"] for f in os.listdir(sink) if f.endswith(".jsonl") for line in open(os.path.join(sink, f)) if line.strip()
    ]
    assert sorted(delivered) == list(range(7))


class FlakyWriter(sinks.FolderMessageWriter):
    """Fails every other send once, as a broker hiccup would."""

    def __init__(self, *args):
        super().__init__(*args)
        self._n = 0

    def send(self, messages):
        self._n += 1
        if self._n % 2 == 1:
            raise ConnectionError("made-up transient failure for the test")
        super().send(messages)


def test_messages_delivered_at_least_once_with_retries(spark, scratch):
    inbox = os.path.join(scratch, "in")
    rows = [(f"key{i}", f'{{"n": {i}}}', "t") for i in range(50)]
    spark.createDataFrame(rows, "msg_key string, value string, topic string").repartition(3).write.parquet(f"{inbox}/m")
    sink = os.path.join(scratch, "sink")
    sinks.deliver_messages(
        spark, f"{inbox}/m", f"{scratch}/ck", lambda b, p: FlakyWriter(sink, b, p), backoff_seconds=0.0
    )
    got = spark.read.schema("msg_key string, value string, topic string").option("pathGlobFilter", "*.jsonl").json(sink)
    assert sorted(tuple(r) for r in got.distinct().collect()) == sorted(rows)


def test_messages_are_turned_into_text_in_small_parts(scratch):
    class Lengths:
        def __init__(self):
            self.texts = []

        def write(self, text):
            self.texts.append(text)

    rows = pd.DataFrame({"msg_key": [f"k{i}" for i in range(10_000)], "value": ["é" * 50] * 10_000, "topic": "t"})
    writer = sinks.FolderMessageWriter(scratch, 0, 0)
    writer.close()
    writer._fh = Lengths()
    writer.send(rows)
    writer.send(rows.head(0))
    texts = writer._fh.texts
    assert max(map(len, texts)) < sum(map(len, texts)) / 10
    assert [json.loads(line) for line in "".join(texts).splitlines()] == rows.to_dict("records")


def test_windowed_word_count_stream_replays_arrival_time(spark, data_dir, scratch):
    from rollwise.plans import text_jobs

    src = f"{data_dir}/sf0.001/socket_lines.parquet"
    inbox, parts = staged(src, scratch, "line_id")
    for p in parts:
        publish(inbox, p)
        stateful.windowed_word_counts(spark, inbox, f"{scratch}/updates", f"{scratch}/ck", time_col="arrival_ts")
    got = stateful.current_window_counts(read_batches(spark, f"{scratch}/updates"))
    expected = text_jobs.windowed_word_count(spark, f"{data_dir}/sf0.001")
    cols = ["window_start", "window_end", "word", "count"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(tuple(r) for r in expected.select(*cols).collect())


def test_windowed_word_count_stream_on_processing_time(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001/socket_lines.parquet"
    inbox, parts = staged(src, scratch, "line_id", parts=1)
    publish(inbox, parts[0])
    stateful.windowed_word_counts(spark, inbox, f"{scratch}/updates", f"{scratch}/ck")
    got = stateful.current_window_counts(read_batches(spark, f"{scratch}/updates"))
    total = got.agg({"count": "sum"}).first()[0]
    lines = spark.read.parquet(src)
    from rollwise.functions import text as X
    from pyspark.sql import functions as F

    assert total == lines.select(F.explode(X.whitespace_tokens(F.col("line")))).count()

"""Sharding: what must hold for every row, on rows made here."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from rollwise.llm import sharding
from rollwise.session import materialize


def sharded(spark, texts, shards):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "slot")
    stored = materialize(spark, sharding.keyed_texts(docs.withColumn("doc_id", docs.slot)), "test-texts")
    return sharding.with_shards(stored, shards).collect()


def check(rows, texts, shards):
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    slots, sizes = defaultdict(list), [0] * shards
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").encode()) + 1
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    return sizes


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = [f"text {i % 700} " + "é" * (i % 700 % 90) for i in range(2000)] + [None, "", None, "x" * 3000]
    rows = sharded(spark, texts, 5)
    sizes = check(rows, texts, 5)
    assert max(sizes) - min(sizes) < 0.02 * sum(sizes) / 5
    shards = defaultdict(set)
    for r in rows:
        shards[texts[r["doc_id"]] or ""].add(r["shard"])
    assert all(len(found) == 1 for found in shards.values())


@pytest.mark.parametrize("hot", [None, "one text that most rows have"])
def test_a_text_with_most_rows_is_subdivided(spark, monkeypatch, hot):
    monkeypatch.setattr(sharding, "ROWS_PER_RANGE", 50)
    texts = [hot] * 1500 + [f"another text, number {i}" for i in range(500)]
    rows = sharded(spark, texts, 4)
    sizes = check(rows, texts, 4)
    assert max(sizes) - min(sizes) < 0.03 * sum(sizes) / 4
    if hot:
        assert all(n > 250 for n in Counter(r["shard"] for r in rows if r["doc_id"] < 1500).values())


def test_fewer_rows_than_shards_and_none(spark):
    assert not sharded(spark, [], 3)
    assert sorted(r["shard"] for r in sharded(spark, ["a", "b"], 3)) == [0, 1]


def test_range_of_counts_borders(spark):
    for borders in ([], [5], [-3, 0, 4, 9, 2**62]):
        keys = [-(2**63), -3, -1, 0, 5, 9, 10, 2**62, 2**63 - 1]
        rows = spark.createDataFrame([(k,) for k in keys], "key long").select("key", sharding.range_of("key", borders).alias("at"))
        assert [r["at"] for r in rows.collect()] == [sum(b <= k for b in borders) for k in keys]


def test_written_shards_hold_all_rows(spark, scratch):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(50)], "doc_id long, text string")
    sharding.write_shards(docs, f"{scratch}/shards", 3)
    found = spark.read.parquet(f"{scratch}/shards")
    assert sorted((r["doc_id"], r["text"]) for r in found.collect()) == [(i, f"text {i}") for i in range(50)]
    assert found.select("shard").distinct().count() == 3

"""Stages of the corpus pipeline, on rows made here."""

from __future__ import annotations

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string"


def test_classifier_stage_learns_from_documents_dropped_before(spark, scratch):
    rng = random.Random(6)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(60)) + "."
    # Odd ids are good texts, even ones are shouted; all are made up for the test.
    rows = [(i, prose() if i % 2 else prose().upper().replace(" ", "!! ")) for i in range(200)]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    documents.write.parquet(f"{scratch}/documents.parquet")
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)], "doc_id long, quality int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    # No labelled bad text has reached this stage.
    docs = documents.where("doc_id % 2 = 1 or doc_id >= 120")
    kept = corpus_pipeline.drop_low_quality(spark, docs, scratch)
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(1, 200, 2))


def test_near_duplicates_are_dropped_by_row(spark, scratch):
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcd")
    # Repeated rows, copies without an id, and two texts that share an id.
    rows = [(1, one), (1, one), (None, two), (None, two), (3, three), (4, four), (4, three), (None, None)]
    spark.createDataFrame(rows, DOCUMENTS).coalesce(1).write.parquet(f"{scratch}/docs")
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(f"{scratch}/docs"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, one), (None, two), (3, three), (4, four), (None, None)], key=str)


def test_stored_rows_have_numbers_of_their_own(spark, scratch):
    rows = spark.range(100).repartition(3)
    rows.write.option("maxRecordsPerFile", 9).parquet(f"{scratch}/rows")
    stored = spark.read.parquet(f"{scratch}/rows").withColumn("row", corpus_pipeline.stored_row())
    assert len({r["row"] for r in stored.collect()}) == 100

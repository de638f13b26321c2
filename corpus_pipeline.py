"""From raw documents to packed training sequences, one stage after another.

Every stage takes (spark, docs, base_dir) and returns a DataFrame; its result
is written as Parquet and read again as the next stage's ``docs``. All stages
but the last return the columns of ``documents``. ``base_dir`` holds the tables
that the first two stages learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.llm import jaccard_join, packing, quality_classifier, quality_rules, queries, secret_scan
from rollwise.session import materialize
from rollwise.sources.tables import table_path


def drop_rejected_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    judged = quality_rules.judge(docs.select(F.struct("*").alias("document"), "text"), queries.fitted_log_ratios(spark, docs, base_dir))
    # Stored first: as a filter, the verdict would be computed anew for every measure in it.
    return materialize(spark, judged.select("document", "kept"), "judged-documents").where("kept").select("document.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier takes for good.

    It learns from the whole ``documents`` table: most labelled bad texts are
    among those that earlier stages dropped.
    """
    known = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    measured = quality_classifier.with_statistics(known).drop("text")
    labels = spark.read.parquet(table_path(base_dir, "labels"))
    model = queries.fitted_classifier(spark, materialize(spark, measured, "text-statistics"), labels)
    scored = quality_classifier.with_score(quality_classifier.with_statistics(docs, result="_statistics"), model, "_statistics", "_score")
    return scored.where(F.col("_score") >= queries.GOOD_SCORE).select(*docs.columns)


def stored_row() -> Column:
    """A number for each row of a Parquet table that Spark wrote.

    It is made of the numbers in the file's name, those of the task and of the
    task's file, and the row's place in the file.
    """
    number = lambda part: F.regexp_extract("_metadata.file_name", r"^part-(\d+)-.*-c(\d+)\.", part).cast("long")
    return F.shiftleft(number(1), 42) + F.shiftleft(number(2), 34) + F.col("_metadata.row_index")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the first one stored.

    Two documents are near duplicates from 80 % equal shingles of five words.
    """
    # Ids may repeat or be missing, so rows are told apart by where they are stored.
    numbered = docs.withColumn("_row", stored_row())
    groups = jaccard_join.near_duplicates(numbered.select("_row", "text"), percent=80, shingle_words=5, key="_row")
    others = groups.where("component_id <> _row").select("_row")
    return numbered.join(materialize(spark, others, "duplicates"), "_row", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace the secrets in all texts; no document is dropped."""
    clean = secret_scan.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    pieces = packing.token_pieces(docs, queries.tokenizer_file("byte_bpe_50k.tiktoken"))
    return packing.pack(materialize(spark, pieces, "token-pieces"))


STAGES = [
    ("quality rules", drop_rejected_documents),
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs

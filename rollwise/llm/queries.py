"""The operators applied to the standard tables, one function per job.

Each function takes the session and the folder that holds the tables, runs one
operator over a whole table and returns one row per input row (or per piece,
or per result), with digests in place of bulky values.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.llm import (
    jaccard_join,
    language_id,
    packing,
    piece_codec,
    quality_classifier,
    quality_rules,
    secret_scan,
    sharding,
    token_alignment,
    url_reputation,
    vector_search,
    warc,
)
from rollwise.session import materialize
from rollwise.sources.tables import table_path

# Labelled documents that stand for the trusted target of the quality rules.
TRUSTED_DOCUMENTS = 20_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; its folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


# Rules of the URL filter: host and beginning of the path.
BLOCKED_URLS = ("net/", "example.com/de/")
ALLOWED_URLS = ("example.net/en/", "org/fr/")
# Words of visible text from which a page counts as useful.
USEFUL_WORDS = 50

# Shards that the documents are dealt to.
SHARDS = 16

# Probability from which a document counts as good.
GOOD_SCORE = 0.3


def _table(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name)).select(*columns)


def fitted_log_ratios(spark: SparkSession, docs: DataFrame, base_dir: str) -> list[float]:
    """Log ratios of the labelled good documents against all of ``docs``."""
    trusted = quality_rules.trusted_ids(_table(spark, base_dir, "labels", "doc_id", "quality", "toxic"), TRUSTED_DOCUMENTS)
    marked = docs.select("doc_id", "text").join(
        F.broadcast(trusted.withColumn("_trusted", F.lit(True))), "doc_id", "left"
    )
    return quality_rules.fit_log_ratios(marked, F.coalesce("_trusted", F.lit(False)))


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures, log ratio and verdict of the quality rules for every document."""
    docs = _table(spark, base_dir, "documents", "doc_id", "text")
    judged = quality_rules.judge(docs, fitted_log_ratios(spark, docs, base_dir))
    return judged.select("doc_id", *quality_rules.MEASURES, "log_ratio", "base_failed", "kept")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; three quarters of them may teach it.

    Documents whose id hashes to 2 (mod 4) are held out to measure accuracy.
    """
    docs = _table(spark, base_dir, "documents", "doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    trees = language_id.fit(docs.where(~held_out))
    found = language_id.with_language(docs.select("doc_id", "text"), trees)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = secret_scan.with_secrets(_table(spark, base_dir, "documents", "doc_id", "text"))
    spans = F.col("secrets")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter(spans, lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    return found.select(
        "doc_id",
        *(count(kind) for kind in secret_scan.BASE_KINDS),
        F.sha2(secret_scan.spans_text(base), 256).alias("base_sha256"),
        secret_scan.spans_text(spans).alias("spans"),
    )


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and the text decoded from them."""
    docs = _table(spark, base_dir, "documents", "doc_id", "text")
    coded = piece_codec.with_pieces(docs, tokenizer_file("piece_bpe_32k.model"))
    return coded.select(
        "doc_id",
        F.size("pieces.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("pieces.ids", ","), 256).alias("ids_sha256"),
        F.sha2(F.col("pieces.decoded"), 256).alias("decoded_sha256"),
    )


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common its links are."""
    docs = _table(spark, base_dir, "documents", "doc_id", "text")
    aligned = token_alignment.with_alignment(docs, tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"))
    groups = F.col("alignment.groups")
    digests = aligned.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        *(f"alignment.{name}" for name in ("n_a", "n_b", "n_groups", "n_links", "pairs", "times")),
        F.when(groups == "", "").otherwise(F.sha2(groups, 256)).alias("groups_sha256"),
    )
    counted = token_alignment.with_link_counts(materialize(spark, digests, "aligned-tokens"), "row")
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard of every document, and its place there; all shards have about as many bytes."""
    docs = _table(spark, base_dir, "documents", "doc_id", "text")
    keyed = sharding.keyed_texts(docs).withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    return sharding.with_shards(materialize(spark, keyed.drop("text"), "keyed-texts"), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    docs = _table(spark, base_dir, "documents", "doc_id", "text")
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return packing.pack(materialize(spark, pieces, "token-pieces")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five vectors with the largest inner product, for every fiftieth vector."""
    rows = _table(spark, base_dir, "embeddings", "vec_id", "embedding")
    vectors = rows.where(vector_search.usable(F.col("embedding"))).select(
        F.monotonically_increasing_id().alias("row"),
        F.col("vec_id").alias("id"),
        vector_search.integer_components(F.col("embedding")).alias("vector"),
    )
    # Stored, so that vectors and queries have the same row numbers.
    vectors = materialize(spark, vectors, "numbered-vectors")
    return vector_search.top_k(vectors, vectors.where(F.col("id") % 50 == 0), k=5, row="row")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of every document whose members are linked by 90 % equal three-word shingles."""
    return jaccard_join.near_duplicates(_table(spark, base_dir, "documents", "doc_id", "text"), percent=90, shingle_words=3)


def fitted_classifier(
    spark: SparkSession, measured: DataFrame, labels: DataFrame
) -> quality_classifier.Discriminant:
    """Quality classifier from documents with statistics and a table of labels."""
    known = measured.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id")
    return quality_classifier.fit(known.where(F.col("label").isin(0, 1)))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; four fifths of the labels may teach it."""
    docs = _table(spark, base_dir, "documents", "doc_id", "text")
    measured = quality_classifier.with_statistics(docs).drop("text")
    measured = materialize(spark, measured, "text-statistics")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = _table(spark, base_dir, "labels", "doc_id", "quality").where(~held_out)
    scored = quality_classifier.with_score(measured, fitted_classifier(spark, measured, labels))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to WARC archives and return what the archives hold."""
    pages = _table(spark, base_dir, "pages", "page_id", "url", "html")
    files = warc.write_archives(pages, warc.archive_folder(spark), date="2026-01-01T00:00:00Z")
    records = warc.read_archives(files, payloads=False).where("problem is null")
    page_id = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    return records.select(
        page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", page_id("refers_to")).alias("refers_to"),
    )


def judged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by URL rules and the reputation of its host.

    The outcome of a page is whether its text, without markup, is long enough
    to be useful.
    """
    pages = _table(spark, base_dir, "pages", "page_id", "url", "html")
    visible = F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    useful = F.coalesce(F.regexp_count(visible, F.lit(r"\S+")) >= USEFUL_WORDS, F.lit(False))
    outcomes = url_reputation.with_url_parts(pages).select("host", useful.alias("good"))
    judged = url_reputation.judge_urls(pages.select("page_id", "url"), outcomes, BLOCKED_URLS, ALLOWED_URLS)
    return judged.select("page_id", "host", "path", "rule", "verdict", "good_share_bound")

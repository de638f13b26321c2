"""Quality rules for documents, in built-in Spark functions only.

Every document is measured (words, symbols, repeated lines, repeated word
windows) and scored against multinomials over hashed n-grams of words and of
characters: those of a trusted target set and those of the raw corpus. The score
is the mean log ratio per n-gram, so it does not depend on the length, and a
fixed threshold decides. Words and characters have half a say each, though a
text has several times more n-grams of characters.

Defined results for odd input: a null or blank text has no words, fails the
word-count rule and scores 0; rows repeat as often as they occur; an empty
table gives an empty result. Extra columns of the input are kept; columns that
have the name of a measure are replaced by it.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than the six ASCII blanks.
BLANKS = r"[\x20\x09-\x0D]+"
NOT_BLANK = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
# Every three neighbouring characters; a match is empty, so the next one may overlap.
TRIGRAM = r"(?s)(?=(...))"

# Number of hash buckets for each kind of n-gram; bounds the model's size.
BUCKETS = 8192
# Weight, in n-grams, of the prior belief that target and corpus agree.
PRIOR_COUNT = 20

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Mean log ratio (nats per n-gram) below which a document is unlike the target.
MIN_LOG_RATIO = -0.4

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def words_of(text: Column) -> Column:
    """The words of a text in order; an empty array for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def runs(items: str, n: int) -> Column:
    """Every run of ``n`` neighbours in an array column, as an array of structs.

    A struct has the same hash as its fields, and needs no look into the array for each of them.
    """
    count = F.greatest(F.size(items) - (n - 1), F.lit(0))
    return F.arrays_zip(*(F.slice(items, k, count).alias(f"item{k}") for k in range(1, n + 1)))


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``_words`` and the columns of :data:`MEASURES`.

    A word counts as repeated when any three-word window that holds it occurs
    twice or more in the text. Windows are compared by a 64-bit hash: sorting
    (hash, position) pairs brings equal windows together, so the work stays
    n log n for any text.
    """
    blank_free = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(blank_free, "\n"), lambda line: line.rlike(NOT_BLANK))
    df = docs.withColumns({"_words": words_of(F.col(text)), "_lines": lines})
    df = df.withColumn("_windows", F.transform(runs("_words", 3), lambda window: F.xxhash64(window)))
    # Most texts repeat no window; only the others pay for the sort.
    pairs = F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    df = df.withColumn("_pairs", pairs)

    def position_if_repeated(pair: Column, k: Column) -> Column:
        before, after = F.get("_pairs", k - 1)["h"], F.get("_pairs", k + 1)["h"]
        return F.when(before.eqNullSafe(pair["h"]) | after.eqNullSafe(pair["h"]), pair["i"])

    starts = F.sort_array(F.array_compact(F.transform("_pairs", position_if_repeated)))
    # Each repeated window adds the words that the one before it did not cover.
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda acc, i: F.struct((acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"), i.alias("last")),
        lambda acc: acc["n"],
    )
    measures = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(SYMBOLS)),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
    }
    return df.withColumns({name: value.cast("long") for name, value in measures.items()}).drop(
        "_lines", "_windows", "_pairs"
    )


def _bucket(buckets: int, *parts: Column) -> Column:
    return F.pmod(F.xxhash64(*parts), F.lit(buckets)).cast("int")


def _buckets(items: str, n: int, buckets: int) -> Column:
    """Hash bucket of every run of ``n`` neighbours in an array column."""
    return F.transform(F.col(items) if n == 1 else runs(items, n), lambda run: _bucket(buckets, run))


def word_ngrams(buckets: int = BUCKETS) -> Column:
    """Hash buckets of every word and every pair of neighbours in a column ``_words``.

    They tell topics, languages and the order of words apart.
    """
    return F.concat(_buckets("_words", 1, buckets), _buckets("_words", 2, buckets))


def char_ngrams(text: Column) -> Column:
    """Every three characters of the whole text, not hashed yet; they also cover words that occur once."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TRIGRAM), F.lit(1))


def fit_log_ratios(raw: DataFrame, trusted: Column, text: str = "text", buckets: int = BUCKETS) -> list[float]:
    """Log ratio of every hash bucket: trusted share over corpus share.

    The buckets of words come first, then as many of characters.

    ``raw`` is the whole corpus, ``trusted`` a condition that marks its target
    documents. All n-grams of all documents are counted on the executors; the
    driver receives one row per bucket. A bucket's count in the target is set
    against the count expected from the corpus, both raised by ``PRIOR_COUNT``,
    so buckets with little evidence stay near 0. With no trusted text all are 0.
    """
    texts = raw.select(F.col(text).alias("text"), words_of(F.col(text)).alias("_words"), trusted.alias("trusted"))
    texts = texts.withColumns({"_word_ngrams": word_ngrams(buckets), "_char_ngrams": char_ngrams(F.col("text"))})
    # A plain explode would first compute the whole array once more, to see whether it is empty.
    of_words = texts.select("trusted", F.lit(0).alias("kind"), F.explode_outer("_word_ngrams").alias("bucket"))
    of_chars = texts.select("trusted", F.lit(1).alias("kind"), F.explode_outer("_char_ngrams").alias("ngram"))
    of_chars = of_chars.select("trusted", "kind", F.when(F.col("ngram").isNotNull(), _bucket(buckets, F.col("ngram"))).alias("bucket"))
    counts = []
    for ngrams in (of_words, of_chars):
        totals = ngrams.groupBy("kind", "bucket").agg(F.count("*").alias("n"), F.count_if("trusted").alias("n_trusted"))
        counts += totals.where("bucket is not null").collect()
    ratios = [0.0] * (2 * buckets)
    for kind in (0, 1):
        rows = [r for r in counts if r["kind"] == kind]
        n_all, n_trusted = sum(r["n"] for r in rows), sum(r["n_trusted"] for r in rows)
        for row in rows if n_trusted else []:
            expected = n_trusted * row["n"] / n_all
            ratio = (row["n_trusted"] + PRIOR_COUNT) / (expected + PRIOR_COUNT)
            ratios[kind * buckets + row["bucket"]] = round(math.log(ratio), 3)
    return ratios


def judge(
    docs: DataFrame, log_ratios: list[float], text: str = "text", min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add the measures, ``log_ratio``, ``base_failed`` and ``kept`` to every document."""
    buckets = len(log_ratios) // 2

    def mean_ratio(ngrams: Column, ratios: list[float], bucket: Callable[[Column], Column]) -> Column:
        # A constant array, folded once by the optimizer; one row per bucket is known to fit.
        table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")

        def mean(items: Column) -> Column:
            total = F.aggregate(items, F.lit(0.0), lambda acc, ngram: acc + F.get(table, bucket(ngram)))
            return total / F.greatest(F.size(items), F.lit(1))

        # The n-grams are several times larger than the text. As the only item of an array they
        # have a name for both uses, without being copied into a column.
        return F.transform(F.array(ngrams), mean)[0]

    df = with_measures(docs, text)
    of_words = mean_ratio(word_ngrams(buckets), log_ratios[:buckets], lambda bucket: bucket)
    of_chars = mean_ratio(char_ngrams(F.col(text)), log_ratios[buckets:], lambda ngram: _bucket(buckets, ngram))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return (
        df.withColumn("log_ratio", (of_words + of_chars) / 2)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= min_log_ratio))
        .drop("_words")
    )


def trusted_ids(labels: DataFrame, bound: int) -> DataFrame:
    """Ids of at most ``bound`` documents labelled good and not toxic.

    The ones with the smallest hashes are taken, so the choice is the same in
    every run; the bound keeps the list small enough to broadcast.
    """
    good = labels.where((F.col("quality") == 1) & (F.col("toxic") == 0) & F.col("doc_id").isNotNull())
    return good.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(bound)

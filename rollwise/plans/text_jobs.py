"""Word counts, tokenizers and windowed counts over text lines.

Lines come from ``socket_lines`` (``line_id, arrival_ts, line``) or from the
``text`` of ``documents``. Tokenizing is a built-in ``split``/``explode``;
counting is a combinable aggregation, so a word that makes up a third of
all tokens is summed map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.functions import text as X
from rollwise.session import use_utc
from rollwise.sources.tables import read_table

RECODE_FROM = "23"
RECODE_TO = "123+++++"


def lines(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, base_dir, "socket_lines", *columns)


def count_words(text: DataFrame, column: str = "line") -> DataFrame:
    words = text.select(F.explode(X.word_tokens(F.col(column))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequencies of lower-cased ASCII word tokens over all lines."""
    return count_words(lines(spark, base_dir, "line"))


def documents_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word frequencies over the text of the documents table."""
    return count_words(read_table(spark, base_dir, "documents", "text"), "text")


def tokenize_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per word token of each line, with its position."""
    src = lines(spark, base_dir, "line_id", "line")
    return src.select("line_id", F.posexplode(X.word_tokens(F.col("line"))).alias("pos", "word"))


def tokenize_whitespace(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per white-space token of each line, with its position."""
    src = lines(spark, base_dir, "line_id", "line")
    return src.select("line_id", F.posexplode(X.whitespace_tokens(F.col("line"))).alias("pos", "token"))


def recode(line):
    """The recoded value of a line: only the exact line "23" has one."""
    return F.when(line == RECODE_FROM, F.lit(RECODE_TO))


def value_recode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines equal to "23" become "123+++++"; every other line is dropped."""
    src = lines(spark, base_dir, "line_id", "line")
    return src.select("line_id", recode(F.col("line")).alias("value")).where(F.col("value").isNotNull())


def windowed_counts(df: DataFrame, time_col: str, token_col: str, seconds: int = 5) -> DataFrame:
    win = F.window(time_col, f"{seconds} seconds")
    out = df.groupBy(win.alias("w"), F.col(token_col).alias("word")).agg(F.count(F.lit(1)).alias("count"))
    return out.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count"
    )


def windowed_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """White-space tokens counted per word in 5-second windows of arrival time."""
    use_utc(spark)
    src = lines(spark, base_dir, "arrival_ts", "line")
    tokens = src.select("arrival_ts", F.explode(X.whitespace_tokens(F.col("line"))).alias("token"))
    return windowed_counts(tokens, "arrival_ts", "token")


def recoded_window_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recode, split on white space, and count per 5-second arrival window."""
    use_utc(spark)
    src = lines(spark, base_dir, "arrival_ts", "line")
    recoded = src.select("arrival_ts", recode(F.col("line")).alias("value")).where(F.col("value").isNotNull())
    tokens = recoded.select("arrival_ts", F.explode(X.whitespace_tokens(F.col("value"))).alias("token"))
    return windowed_counts(tokens, "arrival_ts", "token")


def approx_top_words(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent word tokens with their counts (a bounded top-k)."""
    counts = word_count(spark, base_dir).withColumnRenamed("count", "est")
    return counts.orderBy(F.desc("est"), F.asc("word")).limit(k)


def approx_distinct_words_per_hour(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct word tokens per arrival hour."""
    use_utc(spark)
    src = lines(spark, base_dir, "arrival_ts", "line")
    words = src.select(F.date_trunc("hour", "arrival_ts").alias("hour"), F.explode(X.word_tokens(F.col("line"))).alias("w"))
    return words.groupBy("hour").agg(F.approx_count_distinct("w", rsd).alias("words"))

"""Minute buckets and their trailing-period rollups.

The metric pipeline sums matched pairs in two aggregations, so that a hot
group cannot burden a single task; the second only sees one row a minute of it:

1. ``minute_buckets``: one row per (rule, group values, periods, minute).
   The minute in the key spreads even a rule without group-by fields over
   all reducers, and map-side partial sums shrink the shuffle to at most one
   row per key and input partition.
2. ``period_rollup``: every bucket feeds the rows of the whole minutes ``E``
   whose trailing period covers it. For period ``p`` (seconds) the row
   ``(group, p, E)`` sums the buckets ``m`` with ``max(E - p, E - 3600) <= m < E``,
   i.e. ``E = m + 60 j`` for ``j = 1 .. min(p div 60, 60)``. The row is stamped
   with the period start ``E - p``. Periods under 60 s give nothing.

A bucket lies in up to 60 such rows, but it isn't copied to each of them. Time is
cut into blocks as long as the trailing span, so a span is the end of one block
and the beginning of the next. Running sums from both ends of every block hold
these parts, and a result row adds up two of them at most (:func:`sliding_sums`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollwise.session import size_shuffles

MEASURES = ("rt", "count", "success_count")

# Longest span summed by one rollup row: sixty one-minute buckets.
HORIZON_MINUTES = 60


def _sums() -> list:
    return [
        F.sum("rt").alias("rt"),
        F.sum("count").cast("bigint").alias("count"),
        F.sum("success_count").cast("bigint").alias("success_count"),
    ]


def minute_buckets(pairs: DataFrame, keep_periods: bool = True, labels: Sequence[str] = ()) -> DataFrame:
    """Sum counted pairs per rule, group values and event minute.

    With ``keep_periods`` the rule's period list is part of the key, so a
    rule whose periods change between versions keeps each bucket with the
    periods that applied to it. ``labels`` are further columns of the key.
    """
    keys = ["rule_id", "dim_values", *labels, "minute_ms"] + (["periods"] if keep_periods else [])
    return pairs.groupBy(*keys).agg(*_sums())


def merge_buckets(*bucket_tables: DataFrame) -> DataFrame:
    """Add up bucket tables that share the bucket key (the metric merge step).

    Few rows have the same key, so they are dealt out first: summing what one task
    reads would keep almost all of it in memory.
    """
    union = bucket_tables[0]
    for t in bucket_tables[1:]:
        union = union.unionByName(t)
    keys = [c for c in union.columns if c not in MEASURES]
    size_shuffles(union.sparkSession)
    return union.repartition(*keys).groupBy(*keys).agg(*_sums())


def sliding_sums(buckets: DataFrame, keys: Sequence[str], width: Column) -> DataFrame:
    """Sums of the buckets in every window of ``width`` minutes that holds one.

    Windows start on every minute. The result has the ``keys``, ``first_minute``
    (minutes since the epoch) and the measures. ``width`` depends on keys only.
    Only sums are added, never subtracted, so large values leave no rounding error
    in later windows.

    Rows are dealt out by the keys once, for the running sums and for the results. A key
    has one row a minute, however many logs it has.
    """
    size_shuffles(buckets.sparkSession)
    minute, start = F.col("_minute"), F.col("_block")
    placed = buckets.repartition(*keys).withColumn("_width", width.cast("bigint")).withColumn(
        "_minute", F.floor(F.col("minute_ms") / F.lit(60000)).cast("bigint")
    )
    placed = placed.withColumn("_block", minute - F.pmod(minute, F.col("_width")))
    block = Window.partitionBy(*keys, "_width", "_block").orderBy("_minute")
    until_here = block.rowsBetween(Window.unboundedPreceding, 0)
    from_here = block.rowsBetween(0, Window.unboundedFollowing)
    block_end = start + F.col("_width")
    summed = placed.select(
        *keys,
        "_width",
        "_minute",
        "_block",
        F.coalesce(F.lag("_minute").over(block), start - 1).alias("_previous"),
        F.least(F.lead("_minute").over(block), block_end - 1).alias("_next"),
        F.struct(*(F.sum(m).over(until_here).alias(m) for m in MEASURES)).alias("_head"),
        F.struct(*(F.sum(m).over(from_here).alias(m) for m in MEASURES)).alias("_tail"),
    )
    # The windows, by their first minute, that take the same part of this block.
    parts = F.array(
        F.struct((F.col("_previous") + 1).alias("low"), minute.alias("high"), F.col("_tail").alias("sums")),
        F.struct((minute + 1 - F.col("_width")).alias("low"), (F.col("_next") - F.col("_width")).alias("high"), F.col("_head").alias("sums")),
    )
    spread = (
        summed.select(*keys, F.explode(parts).alias("_part"))
        .where("_part.low <= _part.high")
        .select(*keys, "_part.sums.*", F.explode(F.sequence("_part.low", "_part.high")).alias("first_minute"))
    )
    return spread.groupBy(*keys, "first_minute").agg(*_sums())


def period_rollup(buckets: DataFrame, labels: Sequence[str] = ()) -> DataFrame:
    """Roll minute buckets up over each of their periods (see module notes).

    ``labels`` are columns of the key beside the rule and its group values.
    """
    keys = ["rule_id", "dim_values", *labels, "period"]
    by_period = buckets.select(
        "rule_id", "dim_values", *labels, "minute_ms", *MEASURES, F.explode("periods").alias("period")
    ).where(F.col("period") >= 60)
    width = F.least(F.floor(F.col("period") / 60), F.lit(HORIZON_MINUTES))
    end_ms = (F.col("first_minute") + width) * F.lit(60000)
    start_ms = (end_ms - F.col("period") * F.lit(1000)).cast("bigint").alias("start_ms")
    return sliding_sums(by_period, keys, width).select(*keys, start_ms, *MEASURES)


def hour_slide(buckets: DataFrame, length_minutes: int = 60) -> DataFrame:
    """Sums of buckets in windows of ``length_minutes`` sliding by one minute."""
    out = sliding_sums(buckets, ["rule_id", "dim_values"], F.lit(length_minutes))
    start_ms = F.col("first_minute") * F.lit(60000)
    return out.select(
        "rule_id",
        "dim_values",
        F.timestamp_millis(start_ms).alias("window_start"),
        F.timestamp_millis(start_ms + F.lit(length_minutes * 60000)).alias("window_end"),
        *MEASURES,
    )

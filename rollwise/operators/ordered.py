"""Order-dependent operators that stay parallel.

Arrival-order semantics (a watermark is "the largest event time seen so
far", a count window is "the next three values of this key") would
naively need one task to walk the whole table, or a whole key. These
helpers cut the order into ranges instead:

* the order key is split into ranges at approximate quantiles (a few dozen
  numbers reach the driver), so ranges hold similar row counts even when
  the key is skewed;
* each range is processed by an ordinary partitioned window;
* the per-range summaries (one row per range) are combined in a tiny
  window and broadcast back -- their size is bounded by the range count.

The same idea with ``(key, range)`` chunks gives a per-key position that
splits a hot key over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Inputs up to this many rows form a single range (one window partition of
# bounded size); larger ones get one range per ROWS_PER_RANGE rows.
SINGLE_RANGE_ROWS = 200_000
ROWS_PER_RANGE = 1_000_000
MAX_RANGES = 4096
DEFAULT_RANGES = None


def _range_bounds(df: DataFrame, numeric: Column, ranges: int | None) -> list[float]:
    if ranges is None:
        n = df.count()
        if n <= SINGLE_RANGE_ROWS:
            return []
        ranges = min(MAX_RANGES, -(-n // ROWS_PER_RANGE))
    if ranges <= 1:
        return []
    probs = [i / ranges for i in range(1, ranges)]
    bounds = df.select(numeric.cast("double").alias("_x")).approxQuantile("_x", probs, 0.1 / ranges)
    return sorted(set(b for b in bounds if b is not None))


def _search(x: Column, bounds: list[float], lo: int, hi: int) -> Column:
    """Number of bounds <= x, as a balanced CASE tree."""
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(x >= F.lit(bounds[mid]), _search(x, bounds, mid + 1, hi)).otherwise(
        _search(x, bounds, lo, mid)
    )


def range_index(df: DataFrame, numeric: Column, ranges: int | None = DEFAULT_RANGES) -> Column:
    """Index of the quantile range that ``numeric`` falls in (monotone in it).

    With ``ranges`` None the count of rows decides: small inputs are one
    range, larger ones get a range per ``ROWS_PER_RANGE`` rows.
    """
    bounds = _range_bounds(df, numeric, ranges)
    if not bounds:
        return F.lit(0)
    x = numeric.cast("double")
    # Nulls sort after every value, as in an ascending ORDER BY ... NULLS LAST.
    return F.when(x.isNull(), F.lit(len(bounds) + 1)).otherwise(_search(x, bounds, 0, len(bounds)))


def _asc(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` where null equals null (a null key is a group too)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def prefix_max_before(
    df: DataFrame,
    order_cols: Sequence[str],
    value: str,
    out_col: str,
    ranges: int | None = DEFAULT_RANGES,
) -> DataFrame:
    """Add ``out_col``: the max of ``value`` over all rows strictly earlier in order.

    ``order_cols`` must give a total order; the first one must be numeric or
    a timestamp and non-decreasing along the order.
    """
    return prefix_maxima_before(df, order_cols, {out_col: value}, ranges)


def prefix_maxima_before(
    df: DataFrame, order_cols: Sequence[str], values: dict[str, str], ranges: int | None = DEFAULT_RANGES
) -> DataFrame:
    """The same for several columns in one pass; ``values`` maps each new column to its source.

    The input is scanned several times: store it first if it is costly to compute.
    """
    first = F.col(order_cols[0])
    lead_key = F.unix_micros(first) if dict(df.dtypes)[order_cols[0]].startswith("timestamp") else first
    ranged = df.withColumn("_range", range_index(df, lead_key, ranges))
    earlier = Window.partitionBy("_range").orderBy(*_asc(order_cols)).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select("*", *(F.max(value).over(earlier).alias(f"_local_{out}") for out, value in values.items()))
    per_range = ranged.groupBy("_range").agg(*(F.max(value).alias(out) for out, value in values.items()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_range.select("_range", *(F.max(out).over(before).alias(f"_carried_{out}") for out in values))
    return local.join(F.broadcast(carried), "_range", "left").select(
        *df.columns, *(F.greatest(f"_local_{out}", f"_carried_{out}").alias(out) for out in values)
    )


def next_in_order(
    df: DataFrame,
    order_cols: Sequence[str],
    value: str,
    out_col: str,
    ranges: int | None = DEFAULT_RANGES,
) -> DataFrame:
    """Add ``out_col``: ``value`` of the next row in the total order (null for the last)."""
    first = F.col(order_cols[0])
    lead_key = F.unix_micros(first) if dict(df.dtypes)[order_cols[0]].startswith("timestamp") else first
    ranged = df.withColumn("_range", range_index(df, lead_key, ranges))
    within = Window.partitionBy("_range").orderBy(*_asc(order_cols))
    local = ranged.withColumn("_local", F.lead(value).over(within))
    order_struct = F.struct(*order_cols)
    heads = ranged.groupBy("_range").agg(F.min_by(value, order_struct).alias("_head"))
    following = heads.select("_range", F.lead("_head").over(Window.orderBy("_range")).alias("_carried"))
    # The last row of a range takes the first row of the next non-empty range.
    last_in_range = F.lead(F.lit(1)).over(within).isNull()
    return (
        local.withColumn("_is_last", last_in_range)
        .join(F.broadcast(following), "_range", "left")
        .withColumn(out_col, F.when(F.col("_is_last"), F.col("_carried")).otherwise(F.col("_local")))
        .drop("_range", "_local", "_carried", "_is_last")
    )


def position_in_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    out_col: str = "pos",
    ranges: int | None = DEFAULT_RANGES,
) -> DataFrame:
    """Add ``out_col``: the 0-based position of each row within its key, in order.

    A key's rows are cut into chunks by quantile ranges of the first order
    column; chunk sizes are counted in parallel, their running totals per key
    give each chunk's offset, and a window per (key, chunk) numbers the rows.
    A key holding a third of the table is spread over all the chunks.
    """
    first = F.col(order_cols[0])
    lead_key = F.unix_micros(first) if dict(df.dtypes)[order_cols[0]].startswith("timestamp") else first
    chunked = df.withColumn("_chunk", range_index(df, lead_key, ranges))
    sizes = chunked.groupBy(*key_cols, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*key_cols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*key_cols, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*key_cols, "_chunk").orderBy(*_asc(order_cols))
    return (
        join_null_safe(chunked, offsets, [*key_cols, "_chunk"])
        .withColumn(out_col, (F.row_number().over(within) - 1 + F.col("_offset")).cast("bigint"))
        .drop("_chunk", "_offset")
    )


def running_count_before(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    flag: Column,
    out_col: str,
    ranges: int | None = DEFAULT_RANGES,
) -> DataFrame:
    """Add ``out_col``: per key, how many earlier rows have ``flag`` true."""
    first = F.col(order_cols[0])
    lead_key = F.unix_micros(first) if dict(df.dtypes)[order_cols[0]].startswith("timestamp") else first
    chunked = df.withColumn("_chunk", range_index(df, lead_key, ranges)).withColumn(
        "_flag", F.coalesce(flag, F.lit(False)).cast("bigint")
    )
    sizes = chunked.groupBy(*key_cols, "_chunk").agg(F.sum("_flag").alias("_n"))
    before = Window.partitionBy(*key_cols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*key_cols, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = (
        Window.partitionBy(*key_cols, "_chunk").orderBy(*_asc(order_cols)).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        join_null_safe(chunked, offsets, [*key_cols, "_chunk"])
        .withColumn(out_col, (F.coalesce(F.sum("_flag").over(within), F.lit(0)) + F.col("_offset")).cast("bigint"))
        .drop("_chunk", "_offset", "_flag")
    )

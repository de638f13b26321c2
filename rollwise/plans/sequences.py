"""Per-key sequence jobs: count-window averages, marker segments and the odd filter.

Order within a key is an explicit column (``seq``, or ``ts`` then
``event_id``). Positions and running marker counts come from
:mod:`rollwise.operators.ordered`, which cuts a key into ordered chunks so
that a key holding a large share of the rows is still spread over many
tasks. The groups that follow (three values, one segment) are ordinary
aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rollwise.operators import ordered
from rollwise.session import use_utc
from rollwise.sources.tables import read_table

WINDOW_SIZE = 3
MARKER = 1
EVENT_MARKER = "signup"


def keyed_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "keyed_values", "seq", "key", "value")


def count_window_groups(
    df: DataFrame, key_cols: list[str], order_cols: list[str], value: str, n: int = WINDOW_SIZE
) -> DataFrame:
    """Consecutive groups of ``n`` values per key; full groups only.

    Returns ``*key_cols, group_no, last_order (struct of order columns of the
    n-th value), average`` where average is the sum divided by ``n`` truncated
    toward zero.
    """
    present = df.where(F.col(value).isNotNull())
    positioned = ordered.position_in_key(present, key_cols, order_cols, "_pos")
    grouped = positioned.groupBy(*key_cols, (F.col("_pos") / n).cast("bigint").alias("group_no")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(value).alias("_sum"),
        F.max(F.struct(*order_cols)).alias("last_order"),
    )
    return grouped.where(F.col("_n") == n).select(
        *key_cols, "group_no", "last_order", F.expr(f"_sum div {n}").alias("average")
    )


def count_window_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key, the truncated mean of each consecutive three values."""
    out = count_window_groups(keyed_values(spark, base_dir), ["key"], ["seq"], "value")
    return out.select("key", "group_no", F.col("last_order.seq").alias("last_seq"), "average")


def events_count_window_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count-window averages of three over event values (x100, rounded) per user, in time order."""
    use_utc(spark)
    events = read_table(spark, base_dir, "events", "event_id", "ts", "user_id", "value")
    scaled = events.withColumn("ts", F.col("ts").cast("timestamp")).withColumn(
        "v", F.round(F.col("value") * 100).cast("bigint")
    )
    out = count_window_groups(scaled, ["user_id"], ["ts", "event_id"], "v")
    return out.select("user_id", "group_no", "average")


def marker_segments_of(
    df: DataFrame, key_cols: list[str], order_cols: list[str], value: str, is_marker: Column
) -> DataFrame:
    """Values between markers per key, emitted by the closing marker.

    Each non-marker value belongs to segment = number of markers before it;
    the marker with that many markers before it closes the segment. Empty
    segments and the open tail give nothing. Returns ``*key_cols,
    marker_order (struct), text, count``.
    """
    present = df.where(F.col(value).isNotNull()).withColumn("_marker", F.coalesce(is_marker, F.lit(False)))
    counted = ordered.running_count_before(present, key_cols, order_cols, F.col("_marker"), "_seg")
    markers = counted.where(F.col("_marker")).select(*key_cols, "_seg", F.struct(*order_cols).alias("marker_order"))
    values = counted.where(~F.col("_marker"))
    # Only segments that a marker closes are gathered; the open tail is filtered out first.
    closed = ordered.join_null_safe(values, markers, [*key_cols, "_seg"])
    segments = closed.groupBy(*key_cols, "_seg", "marker_order").agg(
        F.sort_array(F.collect_list(F.struct(F.struct(*order_cols).alias("o"), F.col(value).cast("string").alias("v")))).alias(
            "_items"
        )
    )
    return segments.select(
        *key_cols,
        "marker_order",
        F.concat(F.array_join(F.transform("_items", lambda i: i["v"]), " "), F.lit(" ")).alias("text"),
        F.size("_items").cast("bigint").alias("count"),
    )


def marker_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key, the values between markers (value 1) as text with their count."""
    out = marker_segments_of(keyed_values(spark, base_dir), ["key"], ["seq"], "value", F.col("value") == MARKER)
    return out.select("key", F.col("marker_order.seq").alias("marker_seq"), "text", "count")


def events_marker_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, the event types between signups, closed by each signup."""
    events = read_table(spark, base_dir, "events", "event_id", "user_id", "event_type")
    out = marker_segments_of(
        events, ["user_id"], ["event_id"], "event_type", F.col("event_type") == EVENT_MARKER
    )
    return out.select("user_id", F.col("marker_order.event_id").alias("marker_event_id"), "text", "count")


def is_odd(value: Column) -> Column:
    return F.coalesce(value % 2 != 0, F.lit(False))


def keep_odd(df: DataFrame, value: str = "value") -> tuple[DataFrame, Observation]:
    """Rows with an odd ``value``, and an observation that counts the others.

    The count is gathered in the same pass as the filter (an observed metric
    of the query); read ``observation.get["dropped"]`` after an action.
    """
    observation = Observation("odd_filter")
    observed = df.observe(observation, F.count_if(~is_odd(F.col(value))).alias("dropped"))
    return observed.where(is_odd(F.col(value))), observation


def parity_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Odd values kept; the dropped rows are counted in the same pass."""
    kept, _ = keep_odd(keyed_values(spark, base_dir).select("seq", "value"))
    return kept


def filter_drop_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many rows the odd filter keeps and drops, in one aggregation."""
    src = keyed_values(spark, base_dir).select("value")
    odd = is_odd(F.col("value"))
    return src.agg(F.count_if(odd).alias("kept"), F.count_if(~odd).alias("dropped"))

"""Dealing rows to shards of nearly equal size, in built-in Spark functions only.

Rows are ordered by a key and cut into ranges of it, many more than shards:

1. A sample of keys is drawn, larger rows more often. Its quantiles are the
   borders, so that ranges hold about the same number of bytes.
2. Rows fall into ranges; a range's rows and bytes are summed.
3. A range that is still overfull, as one key alone can be, is subdivided.
4. The ranges are dealt to the shards, largest first, each to the emptiest.

Only step 2 touches the rows, and only a few numbers per range reach the driver.
Rows with equal keys share a shard, unless they alone overfill a range.

Defined results for odd input: a null text is as large as an empty one, and
equal to it; ids do not matter, so they may repeat or be missing; a row larger
than a shard's share is still one row of one shard; an empty table gives an
empty result; extra columns are kept, and a column that has the name of a result
is replaced.
"""

from __future__ import annotations

import heapq
import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from rollwise.session import materialize

# Ranges per shard: enough for shards to differ by little.
RANGES_PER_SHARD = 64
# Rows a range may have; more rows make more ranges. A range is numbered by one task.
ROWS_PER_RANGE = 500_000
# Keys drawn for each range.
SAMPLES_PER_RANGE = 16
# A range is overfull from so many times the bytes or rows it should have.
OVERFULL = 2
MAX_KEY = 2**63 - 1


def _constants(values: list[int]) -> Column:
    """An array of numbers in the plan, folded once by the optimizer."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def text_size(text: str) -> Column:
    """Bytes of a text in UTF-8, and one for its end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def splitters(rows: DataFrame, ranges: int) -> list[int]:
    """Keys that begin the second and later ranges of ``rows`` (key, size, row).

    The key of a row is drawn with a chance in proportion to its size: the rows
    with the least -ln(u) / size are the sample, u being a hash of the row's number.
    """
    u = (F.pmod(F.xxhash64("row"), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    drawn = rows.orderBy(-F.log(u) / F.col("size"), "row").select("key").limit(ranges * SAMPLES_PER_RANGE)
    keys = sorted(r["key"] for r in drawn.collect())
    return sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)}) if keys else []


def range_of(key: str, borders: list[int]) -> Column:
    """Number of borders at or below a key, by binary search."""
    steps = [1 << i for i in reversed(range(len(borders).bit_length()))]
    if not borders:
        return F.lit(0)
    table = _constants(borders)
    return F.aggregate(
        F.array(*map(F.lit, steps)),
        F.lit(0),
        # Past the end there is no border, and the comparison with null fails.
        lambda at, step: F.when(F.get(table, at + step - 1) <= F.col(key), at + step).otherwise(at),
    )


def dealt(sizes: list[int], shards: int) -> list[int]:
    """A shard for each size: the largest first, each to the emptiest shard."""
    filled = [(0, shard) for shard in range(shards)]
    found = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        total, shard = filled[0]
        heapq.heapreplace(filled, (total + sizes[i], shard))
        found[i] = shard
    return found


def with_shards(rows: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot``, the place in the shard without gaps from 0.

    ``rows`` needs ``row``, a number of its own, ``key`` (long) and ``size``
    (long, above 0). It is read several times, so it should be a stored table.
    """
    rows = rows.drop("shard", "slot")
    n_rows, n_bytes = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = max(shards * RANGES_PER_SHARD, math.ceil(n_rows / ROWS_PER_RANGE))
    borders = splitters(rows, ranges)
    totals = (F.count("*").alias("n"), F.sum("size").alias("bytes"))

    def fill(group: Row) -> float:
        return max(group["bytes"] * ranges / n_bytes, group["n"] / ROWS_PER_RANGE)

    # A key that fills a range alone is cut out of it. Such keys have a range's
    # share of the bytes or rows each, so there are at most twice as many as ranges.
    overfull = [0] * (len(borders) + 1)
    for group in rows.groupBy(range_of("key", borders).alias("range")).agg(*totals).collect():
        overfull[group["range"]] = int(fill(group) > OVERFULL)
    crowded = rows.where(F.get(_constants(overfull), range_of("key", borders)) == 1).groupBy("key").agg(*totals)
    own_share = (F.col("bytes") * ranges > n_bytes) | (F.col("n") > ROWS_PER_RANGE)
    heavy = {group["key"] for group in crowded.where(own_share).collect()}
    borders = sorted({*borders, *heavy, *(key + 1 for key in heavy if key < MAX_KEY)})

    # What is still overfull is divided: one key's rows by their number, others by their key.
    ranged = rows.withColumn("_range", range_of("key", borders))
    by_row, by_key = [1] * (len(borders) + 1), [1] * (len(borders) + 1)
    for group in ranged.groupBy("_range").agg(*totals).collect():
        at = group["_range"]
        if fill(group) > 1 and at and borders[at - 1] in heavy:
            by_row[at] = math.ceil(fill(group))
        elif fill(group) > OVERFULL:
            by_key[at] = math.ceil(fill(group))
    first = [0, *accumulate(map(max, by_row, by_key))]
    part = lambda column, parts: F.pmod(F.xxhash64(column), F.get(_constants(parts), F.col("_range")))
    piece = F.get(_constants(first), F.col("_range")) + part("row", by_row) + part("key", by_key)
    pieces = ranged.withColumn("_piece", piece.cast("int")).drop("_range")

    # Deal the pieces; each takes the slots after those of the pieces before it.
    sizes, counts = [0] * first[-1], [0] * first[-1]
    for group in pieces.groupBy("_piece").agg(*totals).collect():
        sizes[group["_piece"]], counts[group["_piece"]] = group["bytes"], group["n"]
    shard_of, starts, used = dealt(sizes, shards), [], [0] * shards
    for shard, n in zip(shard_of, counts):
        starts.append(used[shard])
        used[shard] += n
    place = F.row_number().over(Window.partitionBy("_piece").orderBy("row")) - 1
    return pieces.withColumns(
        {
            "shard": F.get(_constants(shard_of), F.col("_piece")).cast("int"),
            "slot": F.get(_constants(starts), F.col("_piece")) + place,
        }
    ).drop("_piece")


def keyed_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Documents with ``row``, ``key`` and ``size``; equal texts have equal keys.

    The numbers are those of Spark's partitions: store the result before use.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumns(
        {"row": F.monotonically_increasing_id(), "key": F.xxhash64(whole), "size": text_size(text)}
    )


def write_shards(docs: DataFrame, folder: str, shards: int, text: str = "text") -> None:
    """Write the documents to ``folder``, one subfolder ``shard=<n>`` for each shard."""
    stored = materialize(docs.sparkSession, keyed_texts(docs, text), "keyed-texts")
    with_shards(stored, shards).drop("row", "key", "size").write.partitionBy("shard").parquet(folder)

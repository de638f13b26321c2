"""Exact top-k search by inner product with vector approximations.

Vectors are stored in blocks. Beside its exact components, each block keeps an
approximation: the cell of every component on a coarse grid. For a block of
queries, the cells of all vectors are scanned first; they bound every score from
both sides. Exact vectors are then read in the order of their upper bound, until
no unread vector can reach the k-th best score, so the result is exact.

Every block of queries meets every block of vectors once, and each such meeting
returns at most k results per query, which are merged per query.

Defined results for odd input: vectors that are null, empty or hold a null or
non-finite component take no part; equal scores are ranked by the smaller id;
rows with repeated ids are separate candidates and separate queries; with fewer than k candidates all are
returned; an empty table gives an empty result; other columns are not returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollwise.session import materialize, ship_package

# Width of a grid cell, in units of the integer components.
CELL = 16
# Vectors per block and queries per block; they bound a task's memory.
BLOCK_ROWS = 8192
QUERY_ROWS = 512


def integer_components(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component, computed in double precision."""
    return F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def _small(numbers: np.ndarray) -> bytes:
    """Whole numbers in the fewest bytes each that hold all of them."""
    low, high = numbers.min(), numbers.max()
    fits = next(t for t in (np.int8, np.int16, np.int32, np.int64) if np.iinfo(t).min <= low and high <= np.iinfo(t).max)
    return numbers.astype(fits).tobytes()


def _numbers(data: bytes, rows: int, components: int) -> np.ndarray:
    """The array that :func:`_small` stored."""
    return np.frombuffer(data, f"i{len(data) // (rows * components)}").reshape(rows, components)


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack (row, id, vector) rows into blocks, within the partitions they are in."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Vectors of different length never meet in a score.
            for _, same in batch.groupby(batch["vector"].map(len)):
                for at in range(0, len(same), rows):
                    part = same.iloc[at : at + rows]
                    exact = np.array(part["vector"].tolist(), np.int64)
                    numbers, ids = (part[name].to_numpy(np.int64).tobytes() for name in ("row", "id"))
                    block = numbers, ids, exact.shape[1], _small(exact // CELL), _small(exact)
                    yield pd.DataFrame([block], columns=["rows", "ids", "components", "cells", "exact"])

    return vectors.mapInPandas(pack, "rows binary, ids binary, components int, cells binary, exact binary")


def _bounds(cells: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Middle of the possible scores per query and vector, and half their width.

    A component in cell c lies from c * CELL to (c + 1) * CELL - 1.
    """
    middle = queries.astype(np.float64) @ (cells * float(CELL) + (CELL - 1) / 2).T
    return middle, np.abs(queries).sum(axis=1) * ((CELL - 1) / 2)


def _best(rows, ids, exact, query_row, query, k, middle, half) -> list[tuple[int, int]]:
    """The k best (score, id) of one block for one query, best first."""
    others = np.flatnonzero(rows != query_row)
    if len(others) > k:
        # The k best lower bounds are a floor for the k-th best score.
        floor = np.partition(middle[others], len(others) - k)[len(others) - k] - half
        others = others[middle[others] + half >= floor - 0.5]
    others = others[np.argsort(-middle[others], kind="stable")]
    best: list[tuple[int, int]] = []
    for at in range(0, len(others), 32):
        read = others[at : at + 32]
        if len(best) >= k and middle[read[0]] + half + 0.5 < -best[k - 1][0]:
            break
        best += zip((-(exact[read] @ query)).tolist(), ids[read].tolist())
        best = sorted(best)[:k]
    return [(-score, vec_id) for score, vec_id in best]


def top_k(vectors: DataFrame, queries: DataFrame, k: int, row: str = "id") -> DataFrame:
    """The k best vectors for every query: (query_id, rank, vec_id, score).

    Both inputs have columns ``id`` (a whole number) and ``vector`` (an array of
    whole numbers). ``row`` names the column of whole numbers that tells rows
    apart, in both inputs alike; it must be another one than ``id`` if ids repeat.
    A query does not find its own row, and each query row has its own k results.
    """
    spark = vectors.sparkSession
    vectors, queries = (df.select(F.col(row).alias("row"), "id", "vector") for df in (vectors, queries))
    ship_package(spark)
    stored = materialize(spark, _blocks(vectors, BLOCK_ROWS), "vector-blocks")
    asked = materialize(spark, _blocks(queries, QUERY_ROWS).drop("cells"), "query-blocks")
    # A block of queries is copied once for each block of vectors it meets.
    asked = asked.toDF("query_rows", "query_ids", "query_components", "queries")
    pairs = stored.crossJoin(asked)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples(index=False):
                if pair.components != pair.query_components:
                    continue
                rows, ids = np.frombuffer(pair.rows, np.int64), np.frombuffer(pair.ids, np.int64)
                asking = [np.frombuffer(data, np.int64).tolist() for data in (pair.query_rows, pair.query_ids)]
                exact, cells = (_numbers(data, len(ids), pair.components) for data in (pair.exact, pair.cells))
                wanted = _numbers(pair.queries, len(asking[0]), pair.components).astype(np.int64)
                middle, half = _bounds(cells, wanted)
                found = [
                    (query_row, query_id, vec_id, score)
                    for i, (query_row, query_id) in enumerate(zip(*asking))
                    for score, vec_id in _best(rows, ids, exact, query_row, wanted[i], k, middle[i], half[i])
                ]
                yield pd.DataFrame(found, columns=["query_row", "query_id", "vec_id", "score"])

    found = pairs.mapInPandas(search, "query_row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")

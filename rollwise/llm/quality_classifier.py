"""Quality classifier: regularised quadratic discriminant on text statistics.

Each text becomes a few statistics, put on a log scale so that they are close
to normal. Good and bad texts get a normal distribution each, whose covariance
is shrunk towards the pooled one and then towards its own diagonal. The score
comes from the difference of the log densities, with the Cholesky factor of
each covariance inverted once.

Defined results for odd input: a null text is scored as the empty text; texts
of any length are read whole; with labels of one kind only, every text scores as
that kind's share, and 0.5 without labels; extra columns are kept, and a column
that has the name of the result is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.llm.batches import text_slices
from rollwise.session import ship_package

# Weight of the pooled covariance, then of the covariance without correlations.
POOLED, DIAGONAL = 0.1, 0.1

UPPER = bytes(range(ord("A"), ord("Z") + 1))
DIGITS = b"0123456789"
SENTENCE_MARKS = b".,;:?'\"-"
OTHER_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in SENTENCE_MARKS)


def statistics(text: str) -> list[float]:
    """Length, variety and make-up of a text, as logarithms of smoothed ratios."""
    words = text.split()
    data = text.encode("utf-8", "replace")
    size = len(data)
    share = lambda part, whole: (part + 1) / (whole + 1)
    of = lambda chars: share(size - len(data.translate(None, chars)), size)
    values = [
        len(words) + 1,
        share(size, len(words)),
        share(len(set(words)), len(words)),
        share(sum(map(str.__eq__, words, words[1:])), len(words)),
        of(UPPER),
        of(DIGITS),
        of(SENTENCE_MARKS),
        of(OTHER_MARKS),
    ]
    return np.log(values).tolist()


def with_statistics(docs: DataFrame, text: str = "text", result: str = "statistics") -> DataFrame:
    """Add the statistics of each text as an array."""

    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in text_slices(batches):
            yield pd.Series([statistics(t or "") for t in texts])

    ship_package(docs.sparkSession)
    return docs.withColumn(result, F.pandas_udf(compute, "array<double>")(F.col(text)))


@dataclass
class Discriminant:
    """Per class (bad, good): log of its share, mean, inverse Cholesky factor."""

    log_shares: list[float]
    means: list[np.ndarray]
    inverse_factors: list[np.ndarray]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the good class for each row of statistics."""
        densities = []
        for share, mean, inverse in zip(self.log_shares, self.means, self.inverse_factors):
            distance = ((rows - mean) @ inverse.T) ** 2
            densities.append(share + np.log(np.diag(inverse)).sum() - distance.sum(axis=1) / 2)
        return 1 / (1 + np.exp(np.clip(densities[0] - densities[1], -500, 500)))


def fit(labelled: DataFrame, label: str = "label", column: str = "statistics") -> Discriminant:
    """Fit both classes to all rows of (statistics, label 0 or 1).

    Counts, sums and products are added up per task; the driver receives two
    small rows from each.
    """

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = {}
        for batch in batches:
            for value, part in batch.groupby("label")["rows"]:
                rows = np.column_stack([np.ones(len(part)), np.array(part.tolist())])
                total[value] = total.get(value, 0) + rows.T @ rows
        for value, products in total.items():
            yield pd.DataFrame({"label": [value], "products": [products.ravel()]})

    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(label).cast("int").alias("label"), F.col(column).alias("rows")).dropna()
    parts = rows.mapInPandas(moments, "label int, products array<double>").collect()
    width = len(statistics("")) + 1
    products = [np.zeros((width, width)) for _ in range(2)]
    for part in parts:
        products[part["label"]] += np.array(part["products"]).reshape(width, width)
    return _regularised(products)


def _regularised(products: list[np.ndarray]) -> Discriminant:
    """Discriminant from each class's product matrix of (1, statistics)."""
    counts = [m[0, 0] for m in products]
    means = [m[0, 1:] / max(n, 1) for m, n in zip(products, counts)]
    scatters = [m[1:, 1:] - n * np.outer(mean, mean) for m, n, mean in zip(products, counts, means)]
    pooled = sum(scatters) / max(sum(counts), 1)
    if not min(counts):
        means = [means[int(counts[1] > 0)]] * 2
    inverse = []
    for scatter, n in zip(scatters, counts):
        own = scatter / n if n and min(counts) else pooled
        mixed = (1 - POOLED) * own + POOLED * pooled
        mixed = (1 - DIAGONAL) * mixed + DIAGONAL * np.diag(np.diag(mixed)) + 1e-6 * np.eye(len(mixed))
        inverse.append(np.linalg.inv(np.linalg.cholesky(mixed)))
    shares = [np.log((n + 1) / (sum(counts) + 2)) for n in counts]
    return Discriminant(shares, means, inverse)


def with_score(rows: DataFrame, model: Discriminant, column: str = "statistics", result: str = "score") -> DataFrame:
    """Add the probability that a text is good, from its statistics."""

    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.score(np.array(batch.tolist())) if len(batch) else [], dtype=float)

    ship_package(rows.sparkSession)
    return rows.withColumn(result, F.pandas_udf(compute, "double")(F.col(column)))

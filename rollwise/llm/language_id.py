"""Language identification by prediction by partial matching.

Every language has a tree of byte contexts up to four bytes long, with counts
taken once from sample texts. A byte's probability comes from the longest
context that was followed by it before; each shorter context on the way costs
an escape. The language under which a text has the shortest code is predicted.

As the counts are frozen, the code length of a byte depends on the five last
bytes only. The trees are therefore stored as sorted arrays of byte strings
with one code length per language, and texts are scored with array lookups.

Defined results for odd input: a text that is null or has no letter is ``und``
with score 0; texts of any length are read whole; ties go to the language that
sorts first; without sample texts every text is ``und``; extra columns are kept
and a column that has the name of the result is replaced.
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

UNDETERMINED = "und"
# Longest byte string held in a tree: a context of four bytes and its successor.
DEPTH = 5
# Texts per language that the counts come from, on average. More change little;
# the bound keeps the trees small enough to send to every task.
SAMPLE_TEXTS = 600

# Bytes scored at a time.
CHUNK = 1 << 16


@dataclass
class ContextTrees:
    """Frozen statistics of all languages.

    ``grams[n]`` holds the known strings of n bytes as sorted numbers and
    ``costs[n]`` the code length, in bits, of their last byte per language;
    ``contexts[n]`` and ``escapes[n]`` hold the known contexts of n bytes and
    the price of leaving them for the next shorter one.
    """

    languages: list[str]
    grams: list[np.ndarray]
    costs: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]


def _normalized(text: str) -> bytes:
    return text.lower().encode("utf-8", "replace")


def _strings(data: bytes, length: int) -> np.ndarray:
    """The ``length`` bytes (at most 8) that end at each position, as numbers.

    Positions near the start are filled up with zero bytes.
    """
    padded = b"\0" * 7 + data
    windows = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.int64)
    return windows & ((1 << (8 * length)) - 1)


def _lookup(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the values in a sorted table, and whether they are in it."""
    at = np.searchsorted(table, values)
    at[at == len(table)] = 0
    return at, table[at] == values if len(table) else np.zeros(len(values), bool)


def sample_texts(docs: DataFrame, lang: str, key: str, per_language: int = SAMPLE_TEXTS) -> DataFrame:
    """About ``per_language`` rows of each language, chosen by a hash of ``key``."""
    known = docs.where(F.col(lang).isNotNull() & F.col("text").isNotNull())
    sizes = {r[lang]: r["n"] for r in known.groupBy(lang).agg(F.count("*").alias("n")).collect()}
    keep = F.lit(False)
    for name, size in sizes.items():
        share = int(min(1.0, per_language / size) * 1_000_000)
        keep = keep | ((F.col(lang) == name) & (F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share))
    return known.where(keep)


def count_strings(docs: DataFrame, lang: str, text: str = "text") -> DataFrame:
    """Occurrences of every string of :data:`DEPTH` bytes per language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                parts = [_strings(_normalized(t), DEPTH) for t in texts if t]
                if parts:
                    grams, n = np.unique(np.concatenate(parts), return_counts=True)
                    yield pd.DataFrame({"lang": name, "gram": grams, "n": n})

    ship_package(docs.sparkSession)
    rows = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    return rows.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def build_trees(counts: pd.DataFrame) -> ContextTrees:
    """Turn counted strings (lang, gram, n) into frozen code lengths.

    In a context seen N times with D different successors, a successor seen n
    times has probability n / (N + D) and the escape D / (N + D).
    """
    languages = sorted(counts["lang"].unique())
    grams = [np.zeros(0, np.int64)] * (DEPTH + 1)
    costs = [np.zeros((0, len(languages)))] * (DEPTH + 1)
    contexts = [np.zeros(0, np.int64)] * DEPTH
    escapes = [np.zeros((0, len(languages)))] * DEPTH
    # Below the empty context, all bytes are equally likely.
    grams[0], costs[0] = np.zeros(1, np.int64), np.full((1, len(languages)), 8.0)
    column = counts["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy(np.int64)
    for length in range(1, DEPTH + 1):
        suffix = counts["gram"].to_numpy() & ((1 << (8 * length)) - 1)
        grams[length], row = np.unique(suffix, return_inverse=True)
        seen = np.zeros((len(grams[length]), len(languages)))
        np.add.at(seen, (row, column), counts["n"].to_numpy())
        contexts[length - 1], context = np.unique(grams[length] >> 8, return_inverse=True)
        total = np.zeros((len(contexts[length - 1]), len(languages)))
        kinds = np.zeros_like(total)
        np.add.at(total, context, seen)
        np.add.at(kinds, context, seen > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            # A context that the language never had costs nothing to leave.
            escapes[length - 1] = np.where(total > 0, np.log2((total + kinds) / kinds), 0.0)
            own = np.log2((total + kinds)[context] / seen)
        shorter = grams[length] & ((1 << (8 * (length - 1))) - 1)
        fallback = escapes[length - 1][context] + costs[length - 1][_lookup(grams[length - 1], shorter)[0]]
        costs[length] = np.where(seen > 0, own, fallback).astype(np.float32)
    return ContextTrees(languages, grams, costs, contexts, escapes)


class Slots:
    """Hash table from the longest known strings to their rows.

    A row sits in the slot that a multiplication picks; of rows that meet
    there, one stays, and the others are found by binary search.
    """

    MULTIPLIER = 0x9E3779B97F4A7C15

    def __init__(self, grams: np.ndarray):
        self.grams = grams
        self.shift = np.uint64(64 - max(8, int(len(grams) * 4).bit_length()))
        self.rows = np.zeros(1 << (64 - int(self.shift)), np.int32)
        self.rows[self._slot(grams)] = np.arange(len(grams), dtype=np.int32)

    def _slot(self, values: np.ndarray) -> np.ndarray:
        return (values.astype(np.uint64) * np.uint64(self.MULTIPLIER)) >> self.shift

    def lookup(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = self.rows[self._slot(values)]
        known = self.grams[at] == values
        missed = np.flatnonzero(~known)
        at[missed], known[missed] = _lookup(self.grams, values[missed])
        return at, known


def code_lengths(trees: ContextTrees, slots: Slots, data: bytes) -> np.ndarray:
    """Bits per position and language for a string of bytes."""
    strings = _strings(data, DEPTH)
    at, known = slots.lookup(strings)
    bits = trees.costs[DEPTH][at]
    left = np.flatnonzero(~known)
    rest, total = strings[left], np.zeros((len(left), len(trees.languages)), np.float32)
    open_rows = np.arange(len(left))
    for length in range(DEPTH - 1, -1, -1):
        at, known = _lookup(trees.contexts[length], rest >> 8)
        total[open_rows[known]] += trees.escapes[length][at[known]]
        rest = rest & ((1 << (8 * length)) - 1)
        at, known = _lookup(trees.grams[length], rest)
        total[open_rows[known]] += trees.costs[length][at[known]]
        open_rows, rest = open_rows[~known], rest[~known]
    bits[left] = total
    return bits


def _total_bits(trees: ContextTrees, slots: Slots, texts: list[bytes]) -> np.ndarray:
    """Code length of every text per language. Texts are joined up to a chunk
    of bytes, and zero bytes between them keep their contexts apart."""
    totals = np.zeros((len(texts), len(trees.languages)))
    gap = b"\0" * (DEPTH - 1)

    def score(joined: list[bytes], owners: list[int]) -> None:
        bits = code_lengths(trees, slots, gap.join(joined))
        start = 0
        for part, owner in zip(joined, owners):
            totals[owner] += bits[start : start + len(part)].sum(axis=0, dtype=np.float64)
            start += len(part) + len(gap)

    joined, owners, size = [], [], 0
    for owner, text in enumerate(texts):
        for at in range(0, len(text), CHUNK):
            part = text[at : at + CHUNK]
            if size + len(part) > CHUNK and joined:
                score(joined, owners)
                joined, owners, size = [], [], 0
            joined.append(part)
            owners.append(owner)
            size += len(part)
    if joined:
        score(joined, owners)
    return totals


def predict(trees: ContextTrees, slots: Slots, texts: list[str | None]) -> pd.DataFrame:
    """Best language of each text and its share of the total probability."""
    wordy = np.array([bool(t) and any(map(str.isalpha, t)) for t in texts], bool)
    names = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if trees.languages and wordy.any():
        bits = _total_bits(trees, slots, [_normalized(t) for t, w in zip(texts, wordy) if w])
        best = bits.argmin(axis=1)
        names[wordy] = np.array(trees.languages, object)[best]
        scores[wordy] = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
    return pd.DataFrame({"lang": names, "score": scores})


def with_language(docs: DataFrame, trees: ContextTrees, text: str = "text", result: str = "language") -> DataFrame:
    """Add the predicted language and its score, as a struct (lang, score)."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(trees)

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        trees = shared.value
        slots = Slots(trees.grams[DEPTH])
        for texts in text_slices(batches):
            yield predict(trees, slots, texts)

    return docs.withColumn(result, identify(F.col(text)))


def fit(docs: DataFrame, lang: str = "lang", key: str = "doc_id", per_language: int = SAMPLE_TEXTS) -> ContextTrees:
    """Learn the trees from a sample of texts of known language."""
    return build_trees(count_strings(sample_texts(docs, lang, key, per_language), lang).toPandas())

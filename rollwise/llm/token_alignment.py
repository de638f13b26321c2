"""Aligning the tokens that two tokenizers make of the same text.

Both token lists cover the same bytes, so a token is placed by where it ends.
The ends that both lists have are the borders that cut them into groups, and
within a group every two tokens that share a byte are linked.

The first tokenizer is byte-level, the second a SentencePiece model. The links
tell which ids stand for the same text across a corpus:
:func:`with_link_counts` counts the documents that hold each linked pair of ids.

Defined results for odd input: a text that is null or empty, or that one of the
tokenizers does not keep byte for byte, has no tokens, no groups and no links;
texts of any length are read whole; repeated rows count as often as they occur;
an empty table gives an empty result; extra columns are kept, and a column that
has the name of a result is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.llm.batches import text_slices
from rollwise.llm.packing import load_encoder
from rollwise.session import materialize, ship_package

SPACE = "▁"
# At most so many pairs of ids are broadcast with their counts.
BROADCAST_PAIRS = 500_000

RESULT = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"


def links(lengths_a: np.ndarray, lengths_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All two tokens that share a byte, in the order of the text.

    Returns the index of each link's token on both sides, and whether that token
    ends where the link does. Between two neighbouring ends, of whichever side,
    lies one token of each, so every end makes one link.
    """
    ends_a, ends_b = np.cumsum(lengths_a), np.cumsum(lengths_b)
    is_end = np.zeros((2, ends_a[-1] + 1), bool)
    is_end[0, ends_a] = is_end[1, ends_b] = True
    here_a, here_b = is_end[:, is_end.any(axis=0)]
    return np.cumsum(here_a) - here_a, np.cumsum(here_b) - here_b, here_a, here_b


class Aligner:
    """Aligns texts; built once by each worker, from the content of the tokenizers' files."""

    def __init__(self, byte_level_ranks: bytes, piece_model: bytes):
        import sentencepiece

        self._byte_level = load_encoder(byte_level_ranks)
        self._pieces = pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self._lengths_a = np.zeros(self._byte_level.n_vocab, np.int64)
        for token in self._byte_level.token_byte_values():
            self._lengths_a[self._byte_level.encode_single_token(token)] = len(token)
        bytes_b = [
            bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace(SPACE, " ").encode()
            for i, piece in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))
        ]
        self._lengths_b = np.array(list(map(len, bytes_b)))
        self._starts_b = np.cumsum(self._lengths_b) - self._lengths_b
        self._bytes_b = np.frombuffer(b"".join(bytes_b), np.uint8)
        # What each id adds to the text of groups: first as one of several, then as the last of its side.
        sides = ((len(self._lengths_a), "|"), (len(self._lengths_b), ";"))
        self._labels = np.array([f"{i}{sign}".encode() for size, last in sides for i in range(size) for sign in (",", last)])

    def align(self, text: str | None) -> tuple:
        """The fields of :data:`RESULT` for one text."""
        ids_b = self._pieces.encode(text or "", return_type="numpy").astype(np.int64)
        # The byte-level tokenizer keeps all bytes.
        if not text or self._piece_bytes(ids_b) != b" " + text.encode():
            return 0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int32)
        ids_a = self._byte_level.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64)
        token_a, token_b, ends_a, ends_b = links(self._lengths_a[ids_a], self._lengths_b[ids_b])
        pairs, times = np.unique(ids_a[token_a] << 32 | ids_b[token_b], return_counts=True)
        closed = ends_a & ends_b
        groups = self._group_text(ids_a, ids_b, closed, ends_a, ends_b)
        return len(ids_a), len(ids_b), np.count_nonzero(closed), len(closed), groups, pairs, times.astype(np.int32)

    def _piece_bytes(self, ids: np.ndarray) -> bytes:
        """The bytes that the pieces stand for, one after another."""
        lengths = self._lengths_b[ids]
        shifts = self._starts_b[ids] - (np.cumsum(lengths) - lengths)
        at = np.repeat(shifts, lengths)
        return self._bytes_b[at + np.arange(len(at))].tobytes()

    def _group_text(self, ids_a: np.ndarray, ids_b: np.ndarray, closed: np.ndarray, *ends: np.ndarray) -> str:
        """The ids of all groups as text; ``closed`` marks the last link of each group."""
        group = np.cumsum(closed) - closed
        # Group by group, first the tokens of one side, then those of the other.
        order = np.argsort(np.concatenate([2 * group[end] + side for side, end in enumerate(ends)]), kind="stable")
        last = np.concatenate([closed[end] for end in ends])
        labels = self._labels[(2 * np.concatenate([ids_a, ids_b + len(self._lengths_a)]) + last)[order]].view(np.uint8)
        # Short labels are filled up with zeros; the last sign of the text separates nothing.
        return labels[labels != 0][:-1].tobytes().decode()


def with_alignment(
    docs: DataFrame, ranks_file: str, piece_file: str, text: str = "text", result: str = "alignment"
) -> DataFrame:
    """Add the alignment of each text, preceded by a space, as a struct.

    ``ranks_file`` lists the byte-level vocabulary, ``piece_file`` is the model.

    ``n_a`` and ``n_b`` are the numbers of tokens, ``n_groups`` and ``n_links``
    those of groups and links. ``groups`` lists the ids of each group like
    ``a1,a2|b1;a3|b2,b3``. ``pairs`` has every linked pair of ids once, as
    ``a * 2**32 + b``, and ``times`` how often it is linked.
    """
    spark = docs.sparkSession
    ship_package(spark)
    files = []
    for path in (ranks_file, piece_file):
        with open(path, "rb") as file:
            files.append(file.read())
    files = spark.sparkContext.broadcast(files)
    names = [field.split()[0] for field in RESULT.split(", ")]

    @F.pandas_udf(RESULT)
    def align(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(*files.value)
        for texts in text_slices(batches):
            yield pd.DataFrame(dict(zip(names, zip(*map(aligner.align, texts)))))

    return docs.withColumn(result, align(F.col(text)))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Every linked pair of ids with ``n_docs``, the documents that hold it, and
    ``best``, whether no other partner of its first id is held by more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs"))
    counts = counts.withColumn("a", F.shiftright("pair", 32))
    # One row per id of the first vocabulary.
    most = counts.groupBy("a").agg(F.max("n_docs").alias("most"))
    return counts.join(most, "a").select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def with_link_counts(aligned: DataFrame, key: str) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to documents with ``pairs`` and ``times``.

    ``count_sum`` adds up, over a document's links, how many documents hold the
    pair; ``n_best`` counts the links whose pair is the best for its first id.
    ``key`` numbers the rows; ``aligned`` is read several times.

    Pairs of common words are in most documents. Those in at least one of
    ``BROADCAST_PAIRS`` equal shares of all rows are broadcast, as there are
    no more than that many of them. No other pair has enough rows to burden a task.
    """
    counts = materialize(aligned.sparkSession, pair_counts(aligned), "linked-pairs")
    share = (counts.agg(F.sum("n_docs")).first()[0] or 0) / BROADCAST_PAIRS
    common, rare = F.broadcast(counts.where(F.col("n_docs") >= share)), counts.where(F.col("n_docs") < share)
    linked = aligned.select(key, F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    linked = linked.select(key, F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))

    def summed(counted: DataFrame) -> DataFrame:
        return counted.groupBy(key).agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"),
        )

    both = summed(linked.join(common, "pair")).unionByName(
        summed(linked.join(common.select("pair"), "pair", "left_anti").join(rare, "pair"))
    )
    totals = both.groupBy(key).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("n_best", "count_sum").join(totals, key, "left").fillna(0, ["n_best", "count_sum"])

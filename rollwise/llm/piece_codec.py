"""Encoding and decoding with a merge-type SentencePiece vocabulary.

Such an encoder starts from characters and keeps merging the neighbouring pair
whose union is the best-scored piece, the leftmost first. Three facts make the
result computable in one pass over the text:

* the encoding of a text, cut after any piece, encodes the text up to there;
* a sequence is the encoding of its text exactly if every piece stands for
  itself and every two neighbours stay apart when encoded alone;
* so each prefix has exactly one possible last piece.

The table of last pieces is filled from left to right: an automaton lists the
pieces that end at a character, and the one that is compatible with the last
piece before it is kept. The ids are then read off backwards.

Defined results for odd input: a null text is encoded as the empty text, which
has no ids; texts of any length are read whole; equal rows give equal results;
extra columns are kept, and a column that has the name of the result is
replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.llm.batches import text_slices
from rollwise.session import ship_package

SPACE = "▁"
# Encoded words kept at hand by each worker, twice over at most.
REMEMBERED_WORDS = 150_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with ids and scores, and the ids that stand for single bytes."""

    pieces: dict[str, int]
    scores: dict[str, float]
    bytes_of: list[bytes]
    byte_ids: list[int]


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a model file. Models that rewrite characters are refused."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    probe = " a  ①ﬁ\t"
    if model.normalize(probe) != SPACE + probe.replace(" ", SPACE):
        raise ValueError(f"{model_file}: only models that keep all characters are supported")
    pieces, scores, bytes_of, byte_ids = {}, {}, [], [0] * 256
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            value = int(piece[3:5], 16)
            byte_ids[value] = i
            bytes_of.append(bytes([value]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            bytes_of.append(b"" if model.is_control(i) else " ⁇ ".encode())
        else:
            pieces[piece], scores[piece] = i, model.get_score(i)
            bytes_of.append(piece.replace(SPACE, " ").encode())
    return Vocabulary(pieces, scores, bytes_of, byte_ids)


def word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Expression for the parts that a text can be cut into before encoding.

    No merge crosses a cut if no piece holds the characters on both sides. In
    most vocabularies that is true between a letter and anything else but a
    leading space; characters that break the rule are not taken as letters.
    """
    odd = ""
    while len(odd) < 50:
        letter = rf"[^\W\d_{odd}]"
        mixed = re.compile(rf"({letter})(?!{letter})[^{SPACE}]|(?!{letter})[^{SPACE}]({letter})|[^{SPACE}]{SPACE}")
        found = next(filter(None, map(mixed.search, pieces)), None)
        if found is None:
            return re.compile(rf"{SPACE}*{letter}+|{SPACE}*(?:(?!{letter})[^{SPACE}])+|{SPACE}+")
        if not (found[1] or found[2]):
            break
        odd += found[1] or found[2]
    return re.compile("(?s:.+)")


class _Words(dict):
    """Encodings of the words met lately; an unknown word is encoded on access."""

    def __init__(self, encode):
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.older.get(word)
        if ids is None:
            ids = self.encode(word)
        if len(self) >= REMEMBERED_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids


class Codec:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._cut = word_pattern(vocabulary.pieces).findall
        self._histories: dict[int, tuple] = {}
        self._compatible: dict[int, bool] = {}
        self._words = _Words(self._encode_by_prefixes)
        self._automaton = None

    def __reduce__(self):
        return Codec, (self.vocabulary,)

    def _merges(self, piece: str) -> tuple[list[str], list[float], list[str], list[str]]:
        """What is left of a piece encoded alone, the score of each merge on the
        way, and the symbols at its left and right end before and after each."""
        scores, symbols = self.vocabulary.scores, list(piece)
        order, left, right = [], [symbols[0]], [symbols[-1]]
        while True:
            best, at = None, -1
            for i in range(len(symbols) - 1):
                score = scores.get(symbols[i] + symbols[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return symbols, order, left, right
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            order.append(best)
            left.append(symbols[0])
            right.append(symbols[-1])

    def _build_automaton(self) -> None:
        """Automaton over the pieces that stand for themselves when encoded."""
        import ahocorasick

        self._automaton = ahocorasick.Automaton()
        for piece, i in self.vocabulary.pieces.items():
            rest, order, left, right = self._merges(piece)
            if len(rest) == 1:
                self._histories[i] = order, left, right
                self._automaton.add_word(piece, (i, len(piece)))
        self._automaton.make_automaton()

    def _stay_apart(self, first: int, second: int) -> bool:
        """Whether two pieces, encoded together, do not merge across their border.

        Both are rebuilt merge by merge, best score first and left before right;
        they fail when a union across the border is due before the next merge.
        """
        scores = self.vocabulary.scores
        merges_a, _, ends = self._histories[first]
        merges_b, starts, _ = self._histories[second]
        i = j = 0
        while True:
            across = scores.get(ends[i] + starts[j])
            next_a = merges_a[i] if i < len(merges_a) else None
            next_b = merges_b[j] if j < len(merges_b) else None
            if across is not None and (next_a is None or across > next_a) and (next_b is None or across >= next_b):
                return False
            if next_a is None and next_b is None:
                return True
            if next_b is None or (next_a is not None and next_a >= next_b):
                i += 1
            else:
                j += 1

    def _encode_by_prefixes(self, text: str) -> tuple[int, ...]:
        if self._automaton is None:
            self._build_automaton()
        compatible = self._compatible
        # Last piece of each prefix: its id and length. -1 marks borders that
        # nothing merges across: the start and characters without a piece.
        last, lengths = [-1] * (len(text) + 1), [0] * (len(text) + 1)
        for end, (piece, length) in self._automaton.iter(text):
            end += 1
            if lengths[end]:
                continue
            before = last[end - length]
            if before >= 0:
                pair = before << 32 | piece
                fits = compatible.get(pair)
                if fits is None:
                    fits = compatible[pair] = self._stay_apart(before, piece)
                if not fits:
                    continue
            elif end > length and lengths[end - length]:
                continue
            last[end], lengths[end] = piece, length
        ids, at = [], len(text)
        while at:
            if lengths[at]:
                ids.append(last[at])
                at -= lengths[at]
            else:
                ids.extend(self.vocabulary.byte_ids[b] for b in reversed(text[at - 1].encode("utf-8", "replace")))
                at -= 1
        return tuple(reversed(ids))

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, without begin and end ids."""
        if not text:
            return np.zeros(0, np.int32)
        words = self._words
        marked = SPACE + text.replace(" ", SPACE)
        return np.fromiter(chain.from_iterable([words[w] for w in self._cut(marked)]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids; the space that encoding puts in front is taken off."""
        joined = b"".join(map(self.vocabulary.bytes_of.__getitem__, ids.tolist()))
        return joined.decode("utf-8", "replace").removeprefix(" ")


def with_pieces(docs: DataFrame, model_file: str, text: str = "text", result: str = "pieces") -> DataFrame:
    """Add each text's ids and the text decoded from them, as a struct (ids, decoded)."""
    spark = docs.sparkSession
    ship_package(spark)
    codec = spark.sparkContext.broadcast(Codec(load_vocabulary(model_file)))

    @F.pandas_udf("ids array<int>, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in text_slices(batches):
            ids = [codec.value.encode(t or "") for t in texts]
            yield pd.DataFrame({"ids": ids, "decoded": [codec.value.decode(i) for i in ids]})

    return docs.withColumn(result, encode(F.col(text)))

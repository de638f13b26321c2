"""Packing documents into training sequences of fixed length.

Documents are cut into pieces that fit a sequence, and the pieces are packed
into as few sequences as the method can. Only lengths matter for that, and
there are at most as many lengths as a sequence has tokens, so the plan is made
on their histogram, whatever the number of documents:

1. Dominance reduction: a piece and its partner are fixed for good if no other
   content of the sequence could be better (:func:`dominating_partner`).
2. What remains is packed best-fit, longest first.

The plan says how many sequences hold which lengths. A piece finds its place by
its rank among the pieces of its length, which is counted without sorting.

Defined results for odd input: a null text is packed as the empty text, that is
one end token; repeated rows are packed as often as they occur; an empty table
gives no pieces; of the input's columns only the key is returned.
"""

from __future__ import annotations

import base64
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate, chain, islice, repeat

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollwise.session import materialize, ship_package

CAPACITY = 2048
END_ID = 0
END_OF_TEXT = "<|endoftext|>"
# What the vocabulary takes as words: contractions, then letters, numbers or
# other signs with the space before them, then white space.
WORDS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

# Content of a sequence: (length, number of pieces of it), in their order.
Content = tuple[tuple[int, int], ...]


def cut(n_tokens: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; all but the first are full."""
    first = n_tokens % capacity or min(n_tokens, capacity)
    starts = [0, *range(first, n_tokens, capacity)]
    return [(a, b - a) for a, b in zip(starts, [*starts[1:], n_tokens])]


def dominating_partner(left: Counter, lengths: list[int], length: int, capacity: int = CAPACITY) -> int | None:
    """The piece that surely belongs beside one of ``length``; 0 if none fits.

    The longest piece that fits is surely best if it fills the sequence, if no
    two others fit, or if at most two do and they are together no longer: they
    can then take its place elsewhere. ``None`` if none of this holds.
    """
    room = capacity - length
    others = chain.from_iterable(repeat(x, left[x] - (x == length)) for x in lengths)
    fitting = sum(total <= room for total in accumulate(islice(others, 3)))
    if not fitting:
        return 0
    at = bisect_right(lengths, room) - 1
    if lengths[at] == length and left[length] == 1:
        at -= 1
    partner = lengths[at]
    if partner == room or fitting == 1 or fitting == 2 and partner >= _largest_pair(lengths, room):
        return partner
    return None


def _largest_pair(lengths: list[int], room: int) -> int:
    """Largest sum of two of the lengths that fits the room."""
    best, low, high = 0, 0, bisect_right(lengths, room) - 1
    while low <= high:
        total = lengths[low] + lengths[high]
        if total <= room:
            best, low = max(best, total), low + 1
        else:
            high -= 1
    return best


def fix_dominating_sets(left: Counter, capacity: int = CAPACITY) -> list[tuple[int, Content]]:
    """Take what can be packed for good out of ``left`` (length: pieces).

    Returns (number of sequences, content). Taking pieces away never makes a
    fixed set worse, so all copies of a pair are fixed at once.
    """
    fixed, lengths, changed = [], sorted(left), True
    while changed:
        changed = False
        for length in reversed(lengths):
            while left[length] and (partner := dominating_partner(left, lengths, length, capacity)) is not None:
                if partner == length:
                    n = left[length] // 2
                    content = ((length, 2),)
                else:
                    n = min(left[length], left[partner]) if partner else left[length]
                    content = ((length, 1), (partner, 1)) if partner else ((length, 1),)
                for taken, each in content:
                    left[taken] -= n * each
                fixed.append((n, content))
                lengths = [x for x in lengths if left[x]]
                changed = True
    return fixed


def best_fit(left: Counter, capacity: int = CAPACITY) -> list[tuple[int, Content]]:
    """Pack (length: pieces) best-fit, longest first; (number of sequences, content).

    Sequences with equal content are handled together. A piece goes into the
    fullest sequence that has room, and the next ones of its length follow it
    while they fit.
    """
    groups: dict[int, list[tuple[int, Content]]] = defaultdict(list)
    rooms: list[int] = []

    def put(room: int, n: int, content: Content) -> None:
        if n:
            if not groups[room]:
                insort(rooms, room)
            groups[room].append((n, content))

    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                copies, content = groups[room].pop()
                if not groups[room]:
                    rooms.pop(at)
                each = room // length
            else:
                room, content, each = capacity, (), capacity // length
                copies = -(-n // each)
            full = min(copies, n // each)
            rest = n - full * each if full < copies else 0
            put(room - each * length, full, (*content, (length, each)))
            put(room - rest * length, min(rest, 1), (*content, (length, rest)))
            put(room, copies - full - min(rest, 1), content)
            n -= full * each + rest
    return [group for same_room in groups.values() for group in same_room]


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Places for all pieces: one row per length and kind of sequence.

    Pieces of ``length`` with a rank of ``first`` or more fill the sequences
    from ``sequence`` on, ``each`` in every one, starting at ``offset``. The
    number of rows depends on the capacity, not on the number of pieces.
    """
    left = Counter({length: n for length, n in counts.items() if n})
    kinds: Counter = Counter()
    for n, content in fix_dominating_sets(left, capacity) + best_fit(left, capacity):
        kinds[content] += n
    rows, used, sequence = [], Counter(), 0
    for content, n in kinds.items():
        offset = 0
        for length, each in content:
            rows.append((length, used[length], sequence, each, offset))
            used[length] += n * each
            offset += length * each
        sequence += n
    columns = ["length", "first", "sequence", "each", "offset"]
    return pd.DataFrame(rows, columns=columns, dtype=np.int64).sort_values(["length", "first"], ignore_index=True)


def load_encoder(ranks: bytes):
    """Byte-level BPE encoder from the text of a rank file (base64 token, id).

    The end-of-text marker has the id after the last rank, also inside a text.
    """
    import tiktoken

    tokens = {base64.b64decode(token): int(i) for token, i in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding(
        "byte-level", pat_str=WORDS, mergeable_ranks=tokens, special_tokens={END_OF_TEXT: len(tokens)}
    )


def token_pieces(
    docs: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY
) -> DataFrame:
    """Pieces of all documents: their tokens' place, number and checksum.

    ``task`` and ``nth`` number the pieces of each length: ``nth`` counts them
    within a task. The result must be stored before it is used twice.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(ranks_file, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    columns = ["key", "piece", "start", "length", "ids_crc32", "task", "nth"]

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, task, seen = load_encoder(ranks.value), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for value, content in batch.itertuples(index=False):
                ids = np.append(encoder.encode_to_numpy(content or "", allowed_special="all"), END_ID).astype("<u4")
                for number, (start, length) in enumerate(cut(len(ids), capacity)):
                    checksum = zlib.crc32(ids[start : start + length])
                    rows.append((value, number, start, length, checksum, task, seen[length]))
                    seen[length] += 1
            yield pd.DataFrame(rows, columns=columns)

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, piece int, start long, length long, ids_crc32 long, task int, nth long"
    return rows.mapInPandas(tokenize, schema).withColumnRenamed("key", key)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each stored piece its ``sequence_id`` and ``offset``."""
    spark = pieces.sparkSession
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    ranks = materialize(spark, per_task.withColumn("earlier", earlier), "piece-ranks")
    counts = {r["length"]: r["n"] for r in ranks.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.sparkContext.broadcast(plan_sequences(counts, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, positions: pd.Series) -> pd.DataFrame:
        table = places.value
        # Lengths and ranks in one number, so that one search finds the row.
        starts = (table["length"].to_numpy() << 48) + table["first"].to_numpy()
        wanted = (lengths.to_numpy() << 48) + positions.to_numpy()
        row = table.iloc[np.searchsorted(starts, wanted, side="right") - 1]
        within = positions.to_numpy() - row["first"].to_numpy()
        each = row["each"].to_numpy()
        return pd.DataFrame(
            {
                "sequence_id": row["sequence"].to_numpy() + within // each,
                "offset": row["offset"].to_numpy() + within % each * lengths.to_numpy(),
            }
        )

    ranked = pieces.join(ranks.select("length", "task", "earlier"), ["length", "task"])
    placed = ranked.withColumn("_place", place("length", F.col("earlier") + F.col("nth")))
    return placed.select("*", "_place.*").drop("_place", "task", "nth", "earlier")

"""Repairing the structure of conversations with the fewest edits.

The roles of a sound conversation follow a grammar: perhaps a system turn, then
user and assistant in turn, the assistant last. Each turn of a damaged one is
kept (K), given another role (R) or deleted (D), and missing turns are inserted
with an empty text (I). Blank and repeated turns must go. The edits in order are
the conversation's audit; of the cheapest ones the first in ASCII order is taken.

The turns are aligned to the alternating string of every feasible length with
the edit-distance recurrence (:func:`distances`). Lengths share one table, as the
shorter strings are ends of the longer ones. Only the band of cells that an
alignment within the cost at hand can touch is filled; the band is widened until
the best cost found lies within it. The audits of all lengths with that cost are
traced back and compared.

A long conversation is cut into parts that different tasks align, once for every
state in which a part can begin and end. A conversation then chooses among the
costs of its parts, which are a few numbers each.

Defined results for odd input: a missing role or text is one space; turns without
a number come first; turns with equal numbers are ordered by role and text;
conversations without an id are one conversation; an empty table gives an empty
result; other columns are not used.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.operators.ordered import join_null_safe
from rollwise.session import materialize, ship_package

# Turns of a conversation that are aligned together.
PART_TURNS = 256

DELETE, INSERT, RELABEL = 3, 2, 2
FAULTS = ("blank", "duplicate", "truncated", "illegal")
# What came before: nothing, a system turn, an assistant's or a user's.
NOTHING, SYSTEM, ASSISTANT, USER = range(4)
# Inserts that complete a conversation which ends in each state.
ENDINGS = {NOTHING: "", SYSTEM: "II", ASSISTANT: "", USER: "I"}
FOLLOWING = {"su", "ua", "au"}

NOT_BLANK = r"[^\x20\x09-\x0D]"
CUT_SHORT = r"[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*\z"
NO_WAY = 1 << 40

# A turn to align: the initial of its role, whether it must go, whether it is
# truncated, and how many repetitions follow it.
Turn = tuple[str, bool, bool, int]


def expected(last: str, left: int) -> str:
    """Role that begins the last ``left`` turns of an alternating string."""
    return last if left % 2 else "au"[last == "a"]


class Alignment:
    """Edit distances between the turns from each one on and all ends of a string.

    ``plain[i][left]`` is the cost of turning the turns from ``i`` on into the last
    ``left`` ones of the alternating string that ends with ``last``;
    ``system[i][left]`` puts a system turn in front of them. Cells that no alignment
    within ``bound`` passes are left out. A turn is inserted before a given one,
    never at the end.
    """

    def __init__(self, turns: list[Turn], last: str, bound: int):
        self.turns, self.last = turns, last
        n = len(turns)
        width = n + bound // INSERT + 2
        self.plain = [[NO_WAY] * width for _ in range(n + 1)]
        self.system = [[NO_WAY] * width for _ in range(n + 1)]
        self.plain[n][0] = 0
        for i in range(n - 1, -1, -1):
            initial, must_go, truncated, _ = turns[i]
            row, below = self.plain[i], self.plain[i + 1]
            first, after_first = self.system[i], self.system[i + 1]
            for left in range(max(0, n - i - 1 - bound // DELETE), min(width, n - i + bound // INSERT + 1)):
                best = below[left] + DELETE
                if left:
                    best = min(best, row[left - 1] + INSERT)
                    if not must_go:
                        change = 0 if initial == expected(last, left) else RELABEL
                        best = min(best, below[left - 1] + change + truncated)
                row[left] = best
                first[left] = after_first[left] + DELETE
                if initial == "s" and not must_go:
                    first[left] = min(first[left], below[left] + truncated)

    def audit(self, left: int, system: bool) -> str:
        """The cheapest edits for a whole string, the first ones in ASCII order."""
        edits, i = [], 0
        while i < len(self.turns):
            initial, _, _, repeats = self.turns[i]
            table = self.system if system else self.plain
            cost = table[i][left]
            if cost == table[i + 1][left] + DELETE:
                edits.append("D")
            elif system:
                edits.append("K")
                system = False
            elif left and cost == table[i][left - 1] + INSERT:
                edits.append("I")
                left -= 1
                continue
            else:
                edits.append("K" if initial == expected(self.last, left) else "R")
                left -= 1
            edits.append("D" * repeats)
            i += 1
        return "".join(edits)

    def cheapest(self, before: int, after: int) -> tuple[int, str]:
        """Cost and audit of the best string that leads from one state to another."""
        first = "a" if before == USER else "u"
        cells = [(False, left) for left in range(1, len(self.plain[0])) if expected(self.last, left) == first]
        if before == NOTHING:
            cells += [(True, left) for _, left in cells]
        if before == after:
            cells.append((False, 0))
        costs = [(self.system if system else self.plain)[0][left] for system, left in cells]
        least = min(costs)
        if least >= NO_WAY:
            return least, ""
        return least, min(self.audit(left, system) for (system, left), cost in zip(cells, costs) if cost == least)


def plans(turns: list[Turn]) -> dict[tuple[int, int], tuple[int, str]]:
    """Cost and audit of the cheapest edits for each (state before, state after)."""
    repeated = DELETE * sum(turn[3] for turn in turns)
    deleted = ["D" * (1 + turn[3]) for turn in turns]
    all_gone = DELETE * len(turns), "".join(deleted)
    found = {(NOTHING, NOTHING): all_gone, (SYSTEM, SYSTEM): all_gone}
    kept = [
        (all_gone[0] - DELETE + turn[2], "".join([*deleted[:i], "K" + deleted[i][1:], *deleted[i + 1 :]]))
        for i, turn in enumerate(turns)
        if turn[0] == "s" and not turn[1]
    ]
    if kept:
        found[NOTHING, SYSTEM] = min(kept)
    # The cost at hand: repair every fault where it is.
    illegal = sum(a[0] + b[0] not in FOLLOWING for a, b in zip(turns, turns[1:]))
    bound = 4 + 2 * illegal + sum(DELETE if turn[1] else turn[2] for turn in turns)
    for last, after in (("a", ASSISTANT), ("u", USER)):
        while True:
            alignment = Alignment(turns, last, bound)
            best = {(before, after): alignment.cheapest(before, after) for before in ENDINGS}
            if max(cost for cost, _ in best.values()) <= bound:
                break
            bound *= 2
        found |= best
    return {states: (cost + repeated, audit) for states, (cost, audit) in found.items()}


def chosen(parts: list[list[dict]]) -> list[int]:
    """Index of the plan to take for each part of a conversation, in order.

    Costs from each state to the end come first; of the plans that lead there at
    the least cost, the one whose audit ranks first is taken. No audit of a part is
    the beginning of another, so that is the first audit of the conversation.
    """
    ahead = {state: INSERT * len(ending) for state, ending in ENDINGS.items()}
    to_end = [ahead]
    for options in reversed(parts):
        costs = dict.fromkeys(ENDINGS, NO_WAY)
        for plan in options:
            costs[plan["before"]] = min(costs[plan["before"]], plan["cost"] + ahead[plan["after"]])
        ahead = costs
        to_end.append(ahead)
    to_end.reverse()
    state, picks = NOTHING, []
    for options, here, ahead in zip(parts, to_end, to_end[1:]):
        best = [
            (plan["rank"], i)
            for i, plan in enumerate(options)
            if plan["before"] == state and plan["cost"] + ahead[plan["after"]] == here[state]
        ]
        picks.append(min(best)[1])
        state = options[picks[-1]]["after"]
    return picks


def repaired(roles: list[str], texts: list[str], repeats: list[int], audit: str, before: int) -> list[dict]:
    """The turns that an audit leaves of the given ones."""
    given = ((role, text) for role, text, n in zip(roles, texts, repeats) for role, text in [(role, text)] * (1 + n))
    turns, following = [], "assistant" if before == USER else "user"
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(given)
        if edit == "D":
            continue
        role = role if edit == "K" else following
        turns.append({"role": role, "text": text})
        following = "assistant" if role[0] == "u" else "user"
    return turns


PLAN = "struct<before: int, after: int, cost: long, rank: int, audit: string>"
PART = (
    "conversation string, part long, blank long, duplicate long, truncated long, illegal long, first string, last string, "
    f"roles array<string>, texts array<string>, repeats array<long>, plans array<{PLAN}>"
)


def _part(conversation: str | None, part: int, rows: list) -> dict:
    """A row of :data:`PART` from consecutive turns."""
    turns = [(r.role[:1], r.blank or not r.is_first, r.cut_short, r.copies - 1) for r in rows]
    found = plans(turns)
    ranks = {audit: i for i, audit in enumerate(sorted({audit for _, audit in found.values()}))}
    return {
        "conversation": conversation,
        "part": part,
        "blank": sum(r.copies for r in rows if r.blank),
        "duplicate": sum(r.copies - r.is_first for r in rows if not r.blank),
        "truncated": sum(r.is_first and r.cut_short and not r.blank for r in rows),
        # Repetitions of a turn have its role.
        "illegal": sum(a[0] + b[0] not in FOLLOWING for a, b in zip(turns, turns[1:])) + sum(t[3] for t in turns),
        "first": turns[0][0],
        "last": turns[-1][0],
        "roles": [r.role for r in rows],
        "texts": [r.text for r in rows],
        "repeats": [t[3] for t in turns],
        "plans": [
            {"before": before, "after": after, "cost": cost, "rank": ranks[audit], "audit": audit}
            for (before, after), (cost, audit) in found.items()
        ],
    }


def _parts(batches: Iterator[pd.DataFrame], part_turns: int) -> Iterator[pd.DataFrame]:
    """Cut sorted turns into parts; their numbers rise in the order of the turns."""
    number = TaskContext.get().partitionId() << 33
    rows = (row for batch in batches for row in batch.itertuples(index=False))
    done = []
    for conversation, turns in groupby(rows, key=lambda row: row.conversation):
        while part := list(islice(turns, part_turns)):
            done.append(_part(conversation, number, part))
            number += 1
            if len(done) >= 1000:
                yield pd.DataFrame(done)
                done = []
    if done:
        yield pd.DataFrame(done)


def repair(
    turns: DataFrame,
    conversation: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """The parts of all conversations with their faults and their repaired turns.

    ``conversation`` is the id as text, ``part`` rises along the conversation.
    ``audit`` has the edits of the part, ``cost`` what they cost, and ``turns`` what
    they leave (role, text). ``first`` and ``last`` are initials of the given roles.
    """
    spark = turns.sparkSession
    ship_package(spark)
    given = turns.select(
        F.col(conversation).cast("string").alias("conversation"),
        F.col(order).alias("order"),
        *(F.coalesce(F.col(c), F.lit(" ")).alias(name) for c, name in ((role, "role"), (text, "text"))),
    )
    # Repeated rows are counted before they are dealt out.
    rows = given.groupBy(*given.columns).agg(F.count("*").alias("copies")).withColumn("digest", F.sha2("text", 256))
    said = ["conversation", "role", "digest"]
    first = given.select("conversation", "role", F.sha2("text", 256).alias("digest"), F.struct("order").alias("at"))
    first = first.groupBy(*said).agg(F.min("at").alias("first"))
    flagged = join_null_safe(rows, first, said).select(
        "conversation",
        "order",
        "role",
        "text",
        "copies",
        F.struct("order").eqNullSafe(F.col("first")).alias("is_first"),
        (~F.col("text").rlike(NOT_BLANK)).alias("blank"),
        F.col("text").rlike(CUT_SHORT).alias("cut_short"),
    )
    sorting = ["conversation", "order", "role", "text"]
    dealt = flagged.repartitionByRange(*sorting).sortWithinPartitions(*sorting).drop("order")
    parts = materialize(spark, dealt.mapInPandas(lambda batches: _parts(batches, part_turns), PART), "conversation-parts")

    @F.pandas_udf("array<int>")
    def choose(options: pd.Series) -> pd.Series:
        return options.map(lambda parts: chosen([part["plans"] for part in parts]))

    costs = F.transform("plans", lambda plan: plan.dropFields("audit"))
    listed = parts.groupBy("conversation").agg(
        F.sort_array(F.collect_list(F.struct("part", costs.alias("plans")))).alias("parts"), F.max("part").alias("last_part")
    )
    picks = listed.select("last_part", F.explode(F.arrays_zip(F.col("parts.part").alias("part"), choose("parts").alias("pick"))))
    picked = parts.join(picks.select("last_part", "col.*"), "part").withColumn("plan", F.get("plans", F.col("pick")))
    ending = F.when(F.col("part") == F.col("last_part"), F.get(F.array(*map(F.lit, ENDINGS.values())), F.col("plan.after")))
    picked = picked.withColumn("ending", F.coalesce(ending, F.lit("")))
    picked = picked.withColumn("audit", F.concat("plan.audit", "ending"))

    @F.pandas_udf("array<struct<role: string, text: string>>")
    def apply(roles: pd.Series, texts: pd.Series, repeats: pd.Series, audits: pd.Series, befores: pd.Series) -> pd.Series:
        return pd.Series([repaired(*row) for row in zip(roles, texts, repeats, audits, befores)], dtype=object)

    return picked.select(
        "conversation",
        "part",
        *FAULTS,
        "first",
        "last",
        (F.col("plan.cost") + INSERT * F.length("ending")).alias("cost"),
        "audit",
        apply("roles", "texts", "repeats", "audit", "plan.before").alias("turns"),
    )


SUMMARY = (
    "conversation string, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parts = (row for batch in batches for row in batch.itertuples(index=False))
    columns = [field.split()[0] for field in SUMMARY.split(", ")]
    done = []
    for conversation, found in groupby(parts, key=lambda part: part.conversation):
        totals, audits, digest, last, separator = [0] * 5, [], hashlib.sha256(), None, ""
        for part in found:
            counts = part.blank, part.duplicate, part.truncated, part.illegal, part.cost
            totals = [a + b for a, b in zip(totals, counts)]
            # The border between two parts is a pair of neighbours too.
            totals[3] += last is not None and last + part.first not in FOLLOWING
            last = part.last
            audits.append(part.audit)
            for turn in part.turns:
                digest.update(f"{separator}{turn['role']}:{turn['text']}".encode())
                separator = "\n"
        done.append((conversation, *totals, "".join(audits), digest.hexdigest()))
        if len(done) >= 1000:
            yield pd.DataFrame(done, columns=columns)
            done = []
    yield pd.DataFrame(done, columns=columns)


def summaries(parts: DataFrame) -> DataFrame:
    """One row per repaired conversation: its faults, the cost, the audit and a
    SHA-256 of the repaired turns, written as ``role:text`` lines.

    The parts of a conversation are read one after the other, never all at once.
    """
    sorted_parts = parts.repartition("conversation").sortWithinPartitions("conversation", "part")
    return sorted_parts.mapInPandas(_summaries, SUMMARY)


def missing_turns(turns: DataFrame, conversation: str = "conv_id", order: str = "turn") -> DataFrame:
    """Numbers that are missing between the first and the last turn: ``conversation``, ``gaps``."""
    numbers = turns.groupBy(F.col(conversation).cast("string").alias("conversation"))
    span = F.max(order) - F.min(order) + 1 - F.count_distinct(order)
    return numbers.agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"))

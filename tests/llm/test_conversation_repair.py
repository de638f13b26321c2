"""Conversation repair against a search through all edits, on turns made up here."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from rollwise.llm import conversation_repair

GRAMMAR = re.compile(r"(s?(ua)+)?")


def repaired_by_hand(turns):
    """Faults, cost, audit and repaired turns, from the cheapest edits of each prefix.

    For every sequence of initials that the turns so far can become, the cheapest
    edits are kept; inserting more turns than there are is never worth it.
    """
    turns = sorted((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in turns)
    seen, faults, rows = set(), {"blank": 0, "duplicate": 0, "truncated": 0}, []
    for _, _, role, text in turns:
        said = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        if fault:
            faults[fault] += 1
        seen.add((role, text))
        rows.append((role, text, fault))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))

    def begins(initials):
        return re.fullmatch(r"s?(ua)*u?", initials) is not None

    ways = {"": (0, "", ())}
    for role, text, fault in rows:
        ways = inserted(ways, begins, 2 * len(rows) + 2)
        following = {}
        for initials, (cost, audit, turns_so_far) in ways.items():
            options = [(initials, cost + 3, audit + "D", turns_so_far)]
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                if role:
                    options.append((initials + role[0], cost + extra, audit + "K", (*turns_so_far, (role, text))))
                options += [(initials + r[0], cost + 2 + extra, audit + "R", (*turns_so_far, (r, text))) for r in ("user", "assistant")]
            for key, *way in options:
                if begins(key) and (key not in following or tuple(way) < following[key]):
                    following[key] = tuple(way)
        ways = following
    ways = inserted(ways, begins, 2 * len(rows) + 2)
    cost, audit, left = min(way for initials, way in ways.items() if GRAMMAR.fullmatch(initials))
    text = "\n".join(f"{role}:{said}" for role, said in left)
    return (*faults.values(), illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())


def inserted(ways, begins, longest):
    """The ways with any number of turns inserted at the end."""
    ways, new = dict(ways), dict(ways)
    while new:
        more = {}
        for initials, (cost, audit, turns) in new.items():
            for role in ("user", "assistant"):
                key, way = initials + role[0], (cost + 2, audit + "I", (*turns, (role, "")))
                if begins(key) and len(key) <= longest and (key not in ways or way < ways[key]):
                    ways[key] = more[key] = way
        new = more
    return ways


@pytest.fixture(scope="module")
def conversations():
    """Made-up chat turns with every kind of damage."""
    rng = random.Random(11)
    roles = ["user", "assistant", "user", "assistant", "system", None, "", "tool"]
    texts = ["Hello.", "Yes!", "no end", "", " \n", None, "What?", "é. ", "cut  ", "A long answer."]
    made = [[(rng.choice([*range(8), None]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 9))] for _ in range(150)]
    sound = [[(0, "system", "S.")] * (i % 2) + [(j + 1, ("user", "assistant")[j % 2], f"Turn {j}.") for j in range(2 * i)] for i in range(1, 6)]
    return made + sound + [[(1, "user", "Again.")] * 5 + [(2, "assistant", "Fine.")]]


@pytest.mark.parametrize("part_turns", [256, 3, 1])
def test_repairs_equal_a_search_through_all_edits(spark, conversations, part_turns):
    rows = [(None if i == 3 else i, t, r, x, "extra") for i, turns in enumerate(conversations) for t, r, x in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string")
    found = conversation_repair.summaries(conversation_repair.repair(turns, part_turns=part_turns)).collect()
    assert len(found) == len(conversations)
    for row in found:
        given = conversations[3 if row["conversation"] is None else int(row["conversation"])]
        assert tuple(row)[1:] == repaired_by_hand(given), given


def test_long_conversation_with_many_faults(spark):
    # The same answer whether the conversation is aligned as a whole or in parts.
    rng = random.Random(2)
    rows = [(1, i, rng.choice(["user", "assistant"]), rng.choice([f"Made up {i}.", f"Made up {i}", "Often said."])) for i in range(150)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = []
    for part_turns in (1000, 16):
        found.append(conversation_repair.summaries(conversation_repair.repair(turns, part_turns=part_turns)).collect())
    assert found[0] == found[1]


def test_missing_turns_and_empty_table(spark):
    rows = [(1, 3), (1, 7), (1, 7), (1, None), (2, None), (3, 5)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long")
    gaps = {r["conversation"]: r["gaps"] for r in conversation_repair.missing_turns(turns).collect()}
    assert gaps == {"1": 3, "2": 0, "3": 0}
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_repair.summaries(conversation_repair.repair(empty)).count() == 0

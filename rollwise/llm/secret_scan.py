"""Secrets in documents: keyword automaton first, expressions only at its hits.

One Aho-Corasick automaton holds the keywords of every kind of secret and reads
each text once. A kind's regular expression is tried only where one of its
keywords starts, and kinds that embed a checksum must also pass it.

Defined results for odd input: a null or empty text has no secrets; a text of
any length is read whole; equal rows give equal results; extra columns are
kept, and a column that has the name of the result is replaced.
"""

from __future__ import annotations

import hashlib
import itertools
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollwise.llm.batches import text_slices
from rollwise.session import ship_package

SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"
REDACTED = "[secret]"

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def _any_case(word: str) -> Iterator[str]:
    """The word in every mix of upper and lower case letters."""
    return map("".join, itertools.product(*({c.lower(), c.upper()} for c in word)))


def has_crc32_tail(match: re.Match) -> bool:
    """Whether the last six characters are the CRC-32 of the rest, in base 62."""
    body, tail = match[1][:-6], match[1][-6:]
    value = 0
    for char in tail:
        value = value * 62 + BASE62.index(char)
    return value == zlib.crc32(body.encode())


def has_base58_check(match: re.Match) -> bool:
    """Whether the last four bytes are the double SHA-256 of those before them."""
    value = 0
    for char in match[0]:
        value = value * 58 + BASE58.index(char)
    data = value.to_bytes((value.bit_length() + 7) // 8, "big")
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


@dataclass(frozen=True)
class Kind:
    """A kind of secret. The expression starts with one of the keywords."""

    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    accept: Callable[[re.Match], bool]


# Four hexadecimal digits stand in for a keyword of bare hexadecimal strings:
# the first such group is also where the string starts.
KINDS = (
    Kind(
        "assign",
        tuple(x for w in ("password", "passwd", "secret", "token", "api_key", "apikey") for x in _any_case(w)),
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        lambda m: len(m[2]) >= 12,
    ),
    Kind("access", ("AKIA",), re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
    Kind(
        "hex",
        tuple(map("".join, itertools.product("0123456789abcdef", repeat=4))),
        re.compile(r"[0-9a-f]+"),
        lambda m: len(m[0]) >= 16,
    ),
    Kind(
        "repository_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        re.compile(r"gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
        has_crc32_tail,
    ),
    Kind("package_token", ("npm_",), re.compile(r"npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), has_crc32_tail),
    Kind("wallet_key", ("xprv",), re.compile(rf"xprv[{BASE58}]{{107}}(?![A-Za-z0-9])"), has_base58_check),
)
BASE_KINDS = ("assign", "access", "hex")


def keyword_automaton(kinds: tuple[Kind, ...] = KINDS):
    """Aho-Corasick automaton over all keywords; a hit gives (kind number, length)."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for number, kind in enumerate(kinds):
        for word in kind.keywords:
            automaton.add_word(word, (number, len(word)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str, automaton, kinds: tuple[Kind, ...] = KINDS) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all secrets, in order.

    Within a kind, matches are leftmost and do not overlap; one that is not
    accepted still takes up its characters.
    """
    found = []
    free_from = [0] * len(kinds)
    for last, (number, length) in automaton.iter(text):
        start = last - length + 1
        if start < free_from[number]:
            continue
        match = kinds[number].pattern.match(text, start)
        if match:
            free_from[number] = match.end()
            if kinds[number].accept(match):
                found.append((start, number, match.end()))
    return sorted(found)


def _spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    automaton = keyword_automaton()
    for texts in text_slices(batches):
        found = [find_secrets(text or "", automaton) for text in texts]
        yield pd.Series([[{"kind": KINDS[k].name, "start": s, "end": e} for s, k, e in spans] for spans in found])


def _redacted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    automaton = keyword_automaton()
    for texts in text_slices(batches):
        yield pd.Series([redact(text, automaton) for text in texts], dtype=object)


def redact(text: str | None, automaton) -> str | None:
    """The text with every secret replaced; secrets that overlap are one."""
    parts, at = [], 0
    for start, _, end in find_secrets(text or "", automaton):
        if start >= at:
            parts += [text[at:start], REDACTED]
        at = max(at, end)
    return "".join(parts) + text[at:] if parts else text


def with_secrets(docs: DataFrame, text: str = "text", result: str = "secrets") -> DataFrame:
    """Add the spans (kind, start, end in code points; end exclusive) of all secrets."""
    ship_package(docs.sparkSession)
    return docs.withColumn(result, F.pandas_udf(_spans, SPANS_TYPE)(F.col(text)))


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every secret in the text by :data:`REDACTED`."""
    ship_package(docs.sparkSession)
    return docs.withColumn(text, F.pandas_udf(_redacted, "string")(F.col(text)))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

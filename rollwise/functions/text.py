"""Tokenizers and line parsers as column expressions.

* ``word_tokens``: lower-case (Unicode rules), split at every run of
  characters outside ASCII letters, digits and underscore, drop empty
  pieces. "Café" gives "caf"; "don't" gives "don" and "t".
* ``whitespace_tokens``: remove trailing white space, then split at each
  single white-space character (space, tab, newline, vertical tab, form
  feed, carriage return), keeping case and empty tokens. "" gives one empty
  token; an all-white-space line gives none.
* ``timed_line_pieces``: lower-case, split at runs of non-word characters
  and take the first three pieces. Only the first can be empty, in a line that
  starts with such a run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NON_WORD_RUN = "[^a-z0-9_]+"
# One pass over the start of the line; nothing is tried twice.
FIRST_PIECES = "^([a-z0-9_]*+)(?:[^a-z0-9_]++([a-z0-9_]++))?+(?:[^a-z0-9_]++([a-z0-9_]++))?+"
WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"


def word_tokens(line: Column) -> Column:
    return F.filter(F.split(F.lower(line), NON_WORD_RUN, -1), lambda t: t != "")


def whitespace_tokens(line: Column) -> Column:
    stripped = F.regexp_replace(line, f"{WHITESPACE}+\\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, WHITESPACE, -1))
    )


def timed_line_pieces(line: Column) -> tuple[Column, Column, Column]:
    """The first three pieces; missing ones are empty."""
    return tuple(F.regexp_extract(F.lower(line), FIRST_PIECES, i) for i in (1, 2, 3))


def epoch_millis_text(piece: Column) -> Column:
    """The piece as a 64-bit count of epoch milliseconds, null if it is not one."""
    # A piece has no sign, point or space, so only plain digits can be cast.
    return piece.try_cast("bigint")

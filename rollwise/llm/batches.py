"""Bounded steps through the batches that Spark hands to Python."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd


def text_slices(batches: Iterator[pd.Series], rows: int = 500) -> Iterator[list[str | None]]:
    """The values of all batches in lists of at most ``rows``.

    What a step derives from its texts then stays small, whatever the batch
    size of the session. Missing values are ``None``.
    """
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield [None if value is None or value != value else value for value in batch.iloc[at : at + rows]]

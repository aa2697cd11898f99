"""Small batches for functions that run in Python tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd

ROWS = 500


def small(batches: Iterable[pd.DataFrame], rows: int = ROWS) -> Iterator[pd.DataFrame]:
    """The same rows in batches of at most ``rows``, so that what a function makes of a batch stays small."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start : start + rows].reset_index(drop=True)

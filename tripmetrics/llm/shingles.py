"""Hashes of word windows as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def window_hashes(hashes: Column, width: int) -> Column:
    """A hash for every run of ``width`` neighbouring elements of an array of longs, in order.

    Hashes of runs are paired into hashes of longer runs, so the work per element
    grows with the logarithm of ``width``. Shorter arrays give an empty array.
    """
    def longer(runs: Column, done: int) -> Column:
        if done == width:
            return runs
        step = min(done, width - done)
        left = F.greatest(F.size(runs) - step, F.lit(0))
        joined = F.zip_with(F.slice(runs, F.lit(1), left), F.slice(runs, F.lit(step + 1), left),
                            lambda a, b: F.xxhash64(a, b))
        return once(joined, lambda r: longer(r, done + step))

    return once(hashes, lambda h: longer(h, 1))

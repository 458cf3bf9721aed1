"""SuperMinHash signatures of shingle sets, in NumPy."""

from __future__ import annotations

import numpy as np

from tripmetrics.llm.arrays import Codes, ascii_lower, mix, not_space

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``words`` neighbouring words, as sorted 64-bit hashes.

    A to Z count as lower case; white space is the space and the characters 9 to
    13. A text with fewer words is one shingle, one without words has none.
    """
    runs = Codes(texts)
    runs.codes = ascii_lower(runs.codes)
    starts, ends, text = runs.runs(not_space(runs.codes))
    word = runs.hash_runs(starts, ends)
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    combined = word
    for k in range(1, words):
        combined = mix(combined[: len(combined) - 1] * _STEP + word[k:]) if len(combined) > 1 else combined[:0]
    sets = []
    for first, last in zip(bounds, bounds[1:]):
        if last - first >= words:
            sets.append(np.unique(combined[first:last - words + 1]))
        elif last > first:
            whole = word[first]
            for w in word[first + 1:last]:
                whole = mix(np.array([whole * _STEP + w]))[0]
            sets.append(mix(np.array([whole + np.uint64(last - first)])))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def superminhash(shingles: np.ndarray, size: int) -> np.ndarray:
    """The signature of a set of hashes: ``size`` values, each equal for two sets with their likeness as probability.

    Every element visits all registers in a random order of its own and offers
    the rank of the visit plus a random fraction; registers keep the least offer. An
    element thus spreads its good ranks over the registers, which gives less
    variance than independent hashes, and once every register holds a rank below the
    next visit's nothing can change any more.
    """
    best = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    order = None
    state = shingles
    row = np.arange(len(shingles))
    for rank in range(size if len(shingles) else 0):
        state = mix(state + _STEP)
        pick = rank + ((state >> np.uint64(32)) * np.uint64(size - rank) >> np.uint64(32)).astype(np.int64)
        if rank == 0:
            register, first = pick, pick
        else:
            if order is None:
                order = np.tile(np.arange(size, dtype=np.uint16), (len(shingles), 1))
                order[row, first], order[:, 0] = 0, first
            register = order[row, pick]
            order[row, pick] = order[:, rank]
        np.minimum.at(best, register, np.uint64(rank << 32) | (state & np.uint64(0xFFFFFFFF)))
        if best.max() < np.uint64((rank + 1) << 32):
            break
    return best


def bands(signature: np.ndarray, rows: int) -> np.ndarray:
    """One hash per band of ``rows`` neighbouring signature values; the band's number is part of the hash."""
    parts = signature.reshape(-1, rows)
    hashes = mix(np.arange(1, len(parts) + 1, dtype=np.uint64) * _STEP)
    for column in parts.T:
        hashes = mix(hashes + column)
    return hashes

"""Whole texts as NumPy arrays: word and character n-gram hashes without a Python loop over words.

Tasks that run Python get documents as Arrow batches. The helpers here cut a
batch into slices of bounded size, lay the code points of a slice end to end and
hash any run of them from one prefix sum, so the cost per character stays at a
few vector operations whatever the length of a document.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_000_000
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
SPACES = (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20)


def slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = SLICE_BYTES,
           max_rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` with about ``max_bytes`` of text each (one row at least, ``max_rows`` at most).

    For a column of lists, the bound counts their elements.
    """
    values = batch.column(column)
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    sizes = pc.fill_null(length(values), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // max_bytes + np.arange(len(sizes)) // max_rows
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)
            give_back_memory()


def give_back_memory() -> None:
    """Return freed memory to the system: Python workers live on, and would keep the largest slice's memory."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # NumPy's arrays come from the C library
    if trim is not None:
        trim(0)


def mix(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each 64-bit value (the splitmix64 finalizer)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _hashes_of(codes: np.ndarray) -> np.ndarray:
    return mix((codes.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE))


@lru_cache(maxsize=1)
def _common_hashes() -> np.ndarray:
    return _hashes_of(np.arange(0x10000))


def code_hashes(codes: np.ndarray) -> np.ndarray:
    """A hash of each code point, from a small table for all but the highest ones."""
    table = _common_hashes()
    hashes = table[np.minimum(codes, np.uint32(len(table) - 1))]
    high = np.flatnonzero(codes >= len(table))
    hashes[high] = _hashes_of(codes[high])
    return hashes


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=1)
def lower_case() -> np.ndarray:
    """For each code point, its lower-case form (itself where that is longer than one code point)."""
    forms = (chr(i).lower() for i in range(0x110000))
    return np.fromiter((ord(s) if len(s) == 1 else i for i, s in enumerate(forms)), np.uint32, 0x110000)


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Two short tables whose products are the powers of ``base`` up to ``n``: number i is ``high[i >> 12] * low[i & 4095]``.

    One table of all powers would stay in every Python worker, many times larger than its texts' share.
    """
    tables = []
    for step, size in ((pow(base, 4096, 1 << 64), (n >> 12) + 1), (base, 4096)):
        steps = np.full(size, step, np.uint64)
        steps[0] = 1
        tables.append(np.cumprod(steps, dtype=np.uint64))
    return tables[0], tables[1]


class Codes:
    """The code points of several texts end to end, one line feed after each.

    ``starts[i]`` and ``ends[i]`` bound text ``i``; a null text is empty.
    """

    def __init__(self, texts: Sequence[str | None]):
        texts = [t or "" for t in texts]
        joined = "\n".join(texts) + "\n"
        self.codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths

    def fold(self) -> "Codes":
        """Lower-case the letters and turn everything else into spaces."""
        low = lower_case()[self.codes]
        self.codes = np.where(letters()[low], low, np.uint32(0x20))
        return self

    def hash_runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each run ``[start, end)``: equal runs have equal hashes wherever they stand."""
        if not hasattr(self, "_sums"):
            self._sums = np.zeros(len(self.codes) + 1, np.uint64)
            terms = code_hashes(self.codes)
            terms *= np.multiply.outer(*powers(_BASE, len(terms))).reshape(-1)[: len(terms)]
            np.cumsum(terms, out=self._sums[1:])
            self._inverse = powers(_BASE_INVERSE, len(terms))
        sums, (high, low) = self._sums, self._inverse
        return mix((sums[ends] - sums[starts]) * high[starts >> 12] * low[starts & 4095] + (ends - starts).astype(np.uint64))

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximal runs where ``inside`` holds: starts, ends, and the text each belongs to."""
        edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=np.int8(0), append=np.int8(0)))
        starts, ends = edges[::2], edges[1::2]
        return starts, ends, np.searchsorted(self.ends, starts, side="right")


def not_space(codes: np.ndarray) -> np.ndarray:
    """Where a code point is neither a space nor one of the control characters 9 to 13."""
    return ~((codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D)))


def ascii_lower(codes: np.ndarray) -> np.ndarray:
    """``codes`` with A to Z in lower case."""
    return codes + np.where((codes >= 65) & (codes <= 90), np.uint32(32), np.uint32(0))


def lookup(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Row of each wanted hash in the sorted ``keys``, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)

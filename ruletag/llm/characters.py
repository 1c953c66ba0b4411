"""Texts of an Arrow batch as arrays of code points, a bounded number at a time."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTES_AT_ONCE = 400_000


@lru_cache(maxsize=1)
def _trim():
    """The C library's call that gives freed memory back to the system, where there is one."""
    return getattr(ctypes.CDLL(None), "malloc_trim", lambda _: 0)


def release_memory() -> None:
    """Return unused memory: a Python worker lives on for the tasks of later stages."""
    pa.default_memory_pool().release_unused()
    _trim()(0)


def text_runs(batch: pa.RecordBatch, column: str, size: int = BYTES_AT_ONCE) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Consecutive slices of ``batch`` with their texts (null: empty), at most ``size`` bytes each or one text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = done = 0
    while start < len(ends):
        stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
        part = batch.slice(start, stop - start)
        yield part, [t or "" for t in part.column(column).to_pylist()]
        start, done = stop, int(ends[stop - 1])
    release_memory()


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All code points in one array, and where each text starts (with the end as last item)."""
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=bounds[1:])
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4"), bounds


def window_sums(values: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum and number, per text, of the values of windows that lie wholly in the text.

    ``values[i]`` belongs to the window of ``width`` characters starting at ``i``.
    """
    total = np.zeros(len(values) + 1)
    np.cumsum(values, dtype=np.float64, out=total[1:])
    n = np.maximum(np.diff(bounds) - (width - 1), 0)
    start = np.minimum(bounds[:-1], len(values))
    return total[np.minimum(start + n, len(values))] - total[start], n


@lru_cache(maxsize=1)
def lower_letters() -> np.ndarray:
    """Per code point: that of its lower-case letter, or of a space if it is no letter."""
    out = np.full(0x110000, 32, np.uint32)
    for i in range(0x110000):
        if (c := chr(i)).isalpha():
            out[i] = ord(c.lower()[0])
    return out

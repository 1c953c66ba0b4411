"""Periodic runs: stretches of words that repeat with one period, such as lines pasted over and over.

A run is a stretch of words with smallest period q, at least four periods and six words long, that no neighbouring
word extends. For each scale B = 1, 2, 4, ... the words are cut into blocks of 2B words, one starting every B
words. The sum of squared differences between a block and the words after it, for all distances at once, comes
from a convolution of integer word codes by a number-theoretic transform. It is exact, so the distances without a mismatch
are those where the block occurs again. A run with B <= q < 2B holds a block whose nearest occurrence is at distance q;
from there the run is followed to both sides.

Most text has no block to transform: in a run every word recurs within its period, and blocks where one does not
are left out, as are blocks inside a run that is already known.

Texts are taken as words between ASCII white space, case and all. Null and empty texts have no runs. Very long texts
are searched whole; the memory needed is some 200 bytes per word of the longest one. Repeated rows give repeated results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import compress
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ruletag.llm.characters import text_runs
from ruletag.llm.shingles import word_hashes

PERIODS, LEAST_WORDS = 4, 6
PRIME, GENERATOR = 998_244_353, 3
P = np.uint64(PRIME)
NEVER = np.iinfo(np.int64).max
CELLS_AT_ONCE = 1 << 19


@lru_cache(maxsize=128)
def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    powers = np.array([1], np.uint64)
    step = pow(root, -1, PRIME) if inverse else root
    while len(powers) < half:
        powers = np.concatenate([powers, powers * np.uint64(pow(step, len(powers), PRIME)) % P])
    return powers


def transformed(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row (a power of two long), its values in bit-reversed order.

    The inverse takes that order and gives back the plain one.
    """
    size = rows.shape[1]
    halves = [1 << k for k in range(size.bit_length() - 1)]
    rows = rows.copy()
    for half in halves if inverse else reversed(halves):
        parts = rows.reshape(len(rows), -1, 2, half)
        low, high = parts[:, :, 0], parts[:, :, 1]
        if inverse:
            high = high * _roots(half, True) % P
            low, high = low + high, low + P - high
        else:
            low, high = low + high, (low + P - high) * _roots(half, False)
        parts[:, :, 0], parts[:, :, 1] = low % P, high % P
    return rows * np.uint64(pow(size, -1, PRIME)) % P if inverse else rows


def squared_differences(windows: np.ndarray) -> np.ndarray:
    """For each row of codes: sum of squared differences of its first half and the words 0, 1, ... places later."""
    size = windows.shape[1]
    half = size // 2
    squares = np.zeros((len(windows), size + 1), np.uint64)
    np.cumsum(windows * windows, axis=1, out=squares[:, 1:])
    block = np.zeros_like(windows)
    block[:, 0], block[:, half + 1 :] = windows[:, 0], windows[:, half - 1 : 0 : -1]
    products = transformed(transformed(windows) * transformed(block) % P, inverse=True)[:, :half]
    return squares[:, half : half + 1] + squares[:, half : 2 * half] - squares[:, :half] - np.uint64(2) * products


def _nearest(words: np.ndarray, starts: np.ndarray, scale: int) -> np.ndarray:
    """Distance below ``2 * scale`` at which each block occurs again first, or 0."""
    # So many codes that the sum of squares stays below the prime.
    codes = isqrt((PRIME - 1) // (2 * scale))
    found = np.zeros(len(starts), np.int64)
    at_once = max(1, CELLS_AT_ONCE // (4 * scale))
    for first in range(0, len(starts), at_once):
        own = starts[first : first + at_once]
        windows = words[own[:, None] + np.arange(4 * scale)]
        same = squared_differences((windows % codes).astype(np.uint64)) == 0
        same[:, 0] = False
        row = np.flatnonzero(same.any(axis=1))
        while len(row):
            # Different words can share a code, so the words themselves decide.
            distance = same[row].argmax(axis=1)
            later = np.take_along_axis(windows[row], distance[:, None] + np.arange(2 * scale), axis=1)
            right = (later == windows[row, : 2 * scale]).all(axis=1)
            found[first + row[right]] = distance[right]
            same[row, distance] = False
            row = row[~right]
            row = row[same[row].any(axis=1)]
    return found


def _reach(words: np.ndarray, at: int, distance: int, step: int) -> int:
    """The first place from ``at`` on, going by ``step`` (1 or -1), where the word ``distance`` later is another."""
    size = 64
    while True:
        low, high = (at, min(at + size, len(words) - distance)) if step > 0 else (max(0, at - size + 1), at + 1)
        differ = np.flatnonzero(words[low:high] != words[low + distance : high + distance])
        if len(differ):
            return int(low + differ[0 if step > 0 else -1])
        at = high if step > 0 else low - 1
        if at < 0 or at >= len(words) - distance:
            return at
        size *= 2


def periodic_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """(start, length, period) of all runs of a sequence of non-negative ids; none is over ``longest`` words."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    again = words[order[1:]] == words[order[:-1]]
    recurs = np.full(n, NEVER)
    recurs[order[:-1][again]] = (order[1:] - order[:-1])[again]
    padded = np.concatenate([words, -1 - np.arange(max(4, 2 * longest))])
    runs = np.zeros((0, 3), np.int64)
    scale = 1
    while PERIODS * scale <= longest:
        usable = np.maximum(recurs[:-1], recurs[1:]) < 2 * scale
        start, end = runs[:, 0], runs[:, 0] + runs[:, 1] - runs[:, 2] - 2 * scale
        first, last = -(-start // scale), end // scale + 1
        known = np.zeros(len(usable) + 1, np.int64)
        inside = last > first
        np.add.at(known, first[inside], 1)
        np.add.at(known, np.minimum(last[inside], len(usable)), -1)
        starts = np.flatnonzero(usable & (np.cumsum(known[:-1]) == 0)) * scale
        distance = _nearest(padded, starts, scale)
        new = []
        for d in np.unique(distance[distance >= scale]).tolist():
            own, i = starts[distance == d], 0
            while i < len(own):
                left, right = _reach(words, int(own[i]), d, -1) + 1, _reach(words, int(own[i]), d, 1)
                if right - left + d >= max(LEAST_WORDS, PERIODS * d):
                    new.append((left, right - left + d, d))
                i = max(i + 1, int(np.searchsorted(own, right)))
        runs = np.concatenate([runs, np.array(new, np.int64).reshape(-1, 3)])
        if len(recurs) % 2:
            recurs = np.append(recurs, NEVER)
        recurs = recurs.reshape(-1, 2).max(axis=1)
        scale *= 2
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in text_runs(batch, "text"):
            hashes, bounds = word_hashes(texts, keep_case=True)
            n = np.diff(bounds)
            ids = np.unique(hashes, return_inverse=True)[1]
            # A word of its own stands between two texts.
            marks = np.arange(len(texts))
            ids = np.insert(ids, bounds[1:], len(ids) + marks)
            bounds = bounds + np.arange(len(bounds))
            runs = periodic_runs(ids, int(n.max(initial=0)))
            owner = np.searchsorted(bounds, runs[:, 0], side="right") - 1
            dropped = np.zeros(len(ids) + 1, np.int64)
            np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
            np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(dropped) == 0
            changed = set(owner.tolist())
            shorter = []
            for i, text in enumerate(texts):
                words = text.encode("utf-8", "surrogatepass").split()
                shorter.append(b" ".join(compress(words, kept[bounds[i] : bounds[i + 1]]) if i in changed else words))
            fields = [pa.array(runs[:, 0] - bounds[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
            ends = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
            listed = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays(
                [part.column("_id"), pa.array(n), listed, pa.array(shorter, pa.binary()).cast(pa.string())], names=["_id", "n_words", "runs", "text"]
            )


def find_periodic_runs(documents: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``id_col``, ``n_words``, ``runs`` and ``text`` for each document with a ``text``.

    ``runs`` has ``start`` (a word number from 0), ``length`` and ``period`` of each run, by start and then period.
    The new ``text`` keeps one period of each run; its words are joined by single spaces.
    """
    rows = documents.select(F.col(id_col).alias("_id"), "text")
    kind = rows.schema["_id"].dataType.simpleString()
    found = rows.mapInArrow(_search, f"_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")
    return found.withColumnRenamed("_id", id_col)


def run_digests(runs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """A row of plain columns per document from :func:`find_periodic_runs`: number of runs, the longest one, and digests.

    The longest run is the first in case of a tie, and null without runs.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return runs.withColumn("_longest", longest).select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.start")).alias("start"),
        F.col("_longest.length").alias("length"),
        (-F.col("_longest.period")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )

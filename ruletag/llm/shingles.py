"""Word shingles of texts as sets of 64-bit hashes, computed for many texts at once.

Words are runs of bytes other than ASCII white space, with A-Z in lower case unless ``keep_case``; with ``fold``,
all letters are in lower case and ASCII punctuation separates words, too.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
#: ASCII characters other than letters and digits become spaces.
LETTERS_ONLY = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256))


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    out = []
    for base in (BASE, BASE_INVERSE):
        p = np.full(1 << bits, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(texts: list[str], fold: bool = False, keep_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the index of each text's first word (with the end as last item)."""
    if fold:
        raw = [t.lower().encode("utf-8", "surrogatepass").translate(LETTERS_ONLY) for t in texts]
    else:
        raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    joined = b" ".join(raw)
    data = np.frombuffer(b" " + (joined if keep_case else joined.lower()) + b" ", np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    up, down = _powers(max(19, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    first = np.cumsum([1, *(len(r) + 1 for r in raw)])
    return mix((sums[end] - sums[start]) * down[start]), np.searchsorted(start, first)


def runs_of(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words starting at each position."""
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        runs = mix(runs + words[k : k + len(runs)])
    return runs


def shingle_sets(texts: list[str], width: int = 5) -> list[np.ndarray]:
    """Sorted distinct shingles per text; a shorter text is one shingle, one without words none."""
    words, bounds = word_hashes(texts)
    runs = runs_of(words, width)
    out = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - start >= width:
            own = np.sort(runs[start : end - width + 1])
            out.append(own[np.append(True, own[1:] != own[:-1])])
        else:
            own = np.full(min(1, end - start), end - start, np.uint64)
            for word in words[start:end]:
                own = mix(own + word)
            out.append(own)
    return out

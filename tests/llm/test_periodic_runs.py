"""Periodic runs against a search of all periods, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from ruletag.llm.periodic_runs import find_periodic_runs, periodic_runs, run_digests, squared_differences


def all_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            if not equal and start is not None:
                if i - start + period >= max(6, 4 * period):
                    found.setdefault((start, i - start + period), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("letters", [1, 2, 3, 6])
def test_runs_equal_a_search_of_all_periods(letters):
    rng = random.Random(letters)
    for _ in range(300):
        words = [rng.randrange(letters) for _ in range(rng.randint(1, 90))]
        start, period = rng.randrange(len(words)), rng.randint(1, 14)
        for i in range(start + period, rng.randint(start, len(words))):
            words[i] = words[i - period]
        found = periodic_runs(np.array(words), len(words)).tolist()
        assert [tuple(r) for r in found] == sorted(all_runs(words), key=lambda r: (r[0], r[2]))


def test_squared_differences_are_exact():
    rows = np.random.default_rng(1).integers(0, 3000, (5, 64), dtype=np.uint64)
    plain = [[int(((r[:32].astype(int) - r[d : d + 32].astype(int)) ** 2).sum()) for d in range(32)] for r in rows]
    assert squared_differences(rows).tolist() == plain


def test_documents_with_runs(spark):
    long = " ".join(f"w{i % 7000}" for i in range(30_000))
    texts = {1: None, 2: "", 3: " \n ", 4: "a b c", 5: "go  go\tgo go go go now", 6: "go go go go go go now", 7: "Go go " * 5, 8: long, 9: "x y " * 4 + "z " * 7 + "x y " * 4}
    rows = [(i, t, "x", 0) for i, t in texts.items()] * 2
    found = find_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int"))
    digests = run_digests(found).collect()
    assert len(digests) == 2 * len(texts) and len({tuple(r) for r in digests}) == len(texts)
    for r in digests:
        words = (texts[r.doc_id] or "").split()
        runs = [(0, 30_000, 7000)] if r.doc_id == 8 else all_runs(words)
        drop = {i for start, length, period in runs for i in range(start + period, start + length)}
        best = max(runs, key=lambda x: (x[1], -x[0], -x[2]), default=None)
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *(best or (None,) * 3))
        assert r.exponent_milli == (1000 * best[1] // best[2] if best else None)
        assert r.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % x for x in runs).encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(" ".join(w for i, w in enumerate(words) if i not in drop).encode()).hexdigest()


def test_no_documents(spark):
    assert find_periodic_runs(spark.createDataFrame([], "doc_id string, text string")).collect() == []

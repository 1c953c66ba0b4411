"""Spelling variants against all pairs of words, on words made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from ruletag.llm.spelling_variants import near_words, spelling_variants, text_words


def one_edit(a: str, b: str) -> bool:
    """Whether deleting, inserting or replacing a single letter of ``a`` gives ``b``."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(words: list[str | None]) -> dict[str, tuple]:
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 6 and n >= 5}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    form = {w: x for w, x in best.items() if counts[x] >= 5 * counts[w]}
    out = {}
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, n, len(near[w]), counts.get(form.get(w)))
    return out


def test_variants_equal_all_pairs(spark):
    rng = random.Random(3)
    words: list[str | None] = [None, ""] * 9 + ["short"] * 9 + ["aaaaaa"] * 40 + ["aaaaaaa"] * 8 + ["aaaaaaaa"] * 5 + ["éeeeee"] * 30 + ["eeeeee"] * 5
    for _ in range(60):
        word = "".join(rng.choice("abcdeé") for _ in range(rng.randint(6, 9)))
        n = rng.choice([1, 30, 150, 800])
        words += [word] * n
        for size in (n // 5, n // 30):
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + word[at + 1 :], word[:at] + "x" + word[at:], word[:at] + "y" + word[at + 1 :]])
            words += [word] * size
    found = spelling_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int")).collect()
    want = expected(words)
    assert len(found) == len(want) and any(root != form for form, root, *_ in want.values() if form)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == want


def test_signatures_are_not_broadcast(spark, capsys):
    near_words(spark.createDataFrame([("letter", 9), ("letters", 5)], "word string, n long"), 6).explain()
    assert "BroadcastExchange" not in capsys.readouterr().out


def test_no_words_give_no_variants(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []


def test_words_are_runs_of_latin_letters(spark):
    rows = [(1, "ÉTÉ Don't 3x\nçA"), (2, None), (3, ""), (4, "日本 42"), (5, "w" * 100_000)]
    found = text_words(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.word) for r in found) == [(1, "don"), (1, "t"), (1, "x"), (1, "ÉtÉ"), (1, "ça"), (5, "w" * 100_000)]

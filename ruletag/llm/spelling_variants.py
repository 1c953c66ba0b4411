"""Spelling variants: words one letter apart, each traced to the common word it is a form of.

Words at edit distance one have letter multisets that differ in at most two places. The multisets
are taken as binary vectors, with a dimension for the first ``a``, one for the second ``a`` and so on, and
joined as PartEnum does for a Hamming distance of at most two: the dimensions are dealt out to ``PARTS``
parts, and a signature is the projection of a word's vector on all but two of them. Two vectors that
differ in two dimensions agree on at least one choice of parts, so an equi-join on signatures misses no pair.
A signature also holds the first or the last letters of the word, since one edit leaves either end as it
is. That keeps unrelated words with similar letters apart. The pairs found are verified by their edit distance.

Words are compared by code points. Null words don't count, nor do those that are shorter than ``min_length``
or rarer than ``min_count``; an empty table gives an empty result. Repeated rows are occurrences like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ruletag.llm.characters import code_points
from ruletag.llm.shingles import mix
from ruletag.llm.tables import stored

PARTS = 6
WORDS_AT_ONCE = 20_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(documents: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(``id_col``, ``word``) for each run of Latin letters in ``text``, with A-Z in lower case; null texts have none."""
    runs = F.regexp_extract_all("text", F.lit("[A-Za-zÀ-ÿ]+"), F.lit(0))
    return documents.select(id_col, F.explode(runs).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def signatures(words: list[str], end: int) -> np.ndarray:
    """A row of signatures per word, from its letters and its first or last ``end`` ones."""
    codes, bounds = code_points(words)
    owner = np.repeat(np.arange(len(words), dtype=np.uint64), np.diff(bounds))
    # Equal letters of a word are numbered, which makes them different dimensions.
    letters = np.sort(owner << np.uint64(32) | codes)
    first = np.flatnonzero(np.append(True, letters[1:] != letters[:-1]))
    number = np.arange(len(letters)) - np.repeat(first, np.diff(np.append(first, len(letters))))
    dimension = mix((letters & np.uint64(0xFFFFFFFF)) + (number.astype(np.uint64) << np.uint64(32)) + np.uint64(1))
    sums = np.zeros((len(words), PARTS), np.uint64)
    np.add.at(sums, (owner, dimension % np.uint64(PARTS)), mix(dimension))

    ends = []
    for start in (bounds[:-1], bounds[1:] - end):
        run = np.full(len(words), len(ends) + 1, np.uint64)
        for k in range(end):
            run = mix(run + codes[start + k])
        ends.append(run)
    whole = sums.sum(axis=1, dtype=np.uint64)
    out = []
    for i, (a, b) in enumerate(combinations(range(PARTS), 2)):
        rest = mix(whole - sums[:, a] - sums[:, b] + np.uint64(i + 1))
        out += [mix(rest + run) for run in ends]
    return np.stack(out, axis=1)


def _sign(end: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, WORDS_AT_ONCE):
                part = batch.slice(start, WORDS_AT_ONCE)
                found = signatures(part.column("word").to_pylist(), end)
                row = np.repeat(np.arange(len(found)), found.shape[1])
                columns = [pa.array(found.reshape(-1).view(np.int64)), *(c.take(pa.array(row)) for c in part.columns)]
                yield pa.RecordBatch.from_arrays(columns, names=["signature", "word", "n"])

    return sign


def near_words(counts: DataFrame, min_length: int) -> DataFrame:
    """(``word``, ``n``, ``other``, ``other_n``) for all ordered pairs of words at edit distance one.

    ``counts`` has distinct words of at least ``min_length`` (two or more) code points.
    """
    signed = counts.select("word", "n").mapInArrow(_sign(min_length // 2), "signature long, word string, n long")
    others = signed.select("signature", F.col("word").alias("other"), F.col("n").alias("other_n"))
    near = (F.col("word") < F.col("other")) & (F.levenshtein("word", "other", 1) == 1)
    # Words have dozens of signatures each, which the size of their file doesn't tell: neither side may be broadcast.
    pairs = signed.join(others.hint("merge"), "signature").where(near).select("word", "n", "other", "other_n").distinct()
    back = F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    return pairs.select(F.inline(F.array(F.struct("word", "n", "other", "other_n"), back)))


def root_words(forms: DataFrame) -> DataFrame:
    """(``word``, ``root``) where ``forms`` (``word``, ``form``) lead; each step doubles the distance followed."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        step = roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved"))
        step = stored(step, "root-words")
        roots = step.select("word", "root")
        if not step.where("_moved").head(1):
            return roots


def spelling_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each word; ``words`` has a row per occurrence.

    A word's form is the most frequent word one letter away (the first in code-point order if several are), if it
    occurs at least ``ratio`` times as often; ``ratio`` must exceed 1. Its root is where forms lead, itself without one.
    """
    counts = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = stored(counts.where(F.col("n") >= min_count), "word-counts")
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word")))
    near = near_words(counts, min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("_best"))
    joined = counts.join(near, "word", "left")
    common = -F.col("_best.n") >= ratio * F.col("n")
    joined = joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(common, F.col("_best.word")).alias("form"), F.when(common, -F.col("_best.n")).alias("form_n"),
    )
    joined = stored(joined, "word-forms")
    roots = root_words(joined.where("form IS NOT NULL"))
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

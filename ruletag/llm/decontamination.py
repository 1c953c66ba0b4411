"""Benchmark decontamination: find the documents that contain test items.

The test items form an inverted index with BM25 weights, each item's scaled so that its own text
scores 1. Every document is cut into overlapping passages long enough to hold any item, and each
passage queries the index. As in block-max WAND, items lie in blocks with the largest weight of each
term, and a block is scored only if the sum of these bounds over the passage reaches the
threshold. An item found is then verified: the share ``overlap`` of the words of its question, and of its answer,
must occur in the passage in their places, give or take a few words put in or left out in between. So copies are found in which
some words were changed. An answer may always differ in one word, unless it has no other.

``benchmark`` has ``item_id`` and either ``question`` and ``answer`` or ``text``, whose last sentence then is
the answer; items with one sentence have a question only. Items without words find nothing. Letter
case and punctuation don't count. Null and empty texts contain no item. Very long texts are searched whole, in overlapping
stretches. Equal documents give equal rows; a repeated item id gives one row with the best score.

Term rarity and mean length are taken over all items. The index is broadcast at about a kilobyte an item, ``ITEMS_AT_ONCE`` items at most; a larger
benchmark takes several passes with the same result.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ruletag.llm.characters import text_runs
from ruletag.llm.shingles import word_hashes
from ruletag.llm.tables import read_table

ITEMS_AT_ONCE = 100_000
BLOCK_ITEMS = 16
SHARD_ITEMS = 256
K1, B = 1.2, 0.75
#: Places by which words of a copied item may be shifted against each other.
SHIFT = 3
#: Words of a text that are searched at once.
WORDS_AT_ONCE = 200_000


@dataclass
class Item:
    item_id: object
    words: np.ndarray
    parts: list[np.ndarray]  # words of question and answer


@dataclass
class Statistics:
    """Words of a benchmark with the number of items that hold each, and the items' number and mean length."""

    terms: np.ndarray
    found: np.ndarray
    items: int
    mean: float


@dataclass
class Shard:
    """Index of items of similar length; terms are word hashes, sorted."""

    terms: np.ndarray
    postings: tuple[np.ndarray, np.ndarray, np.ndarray]  # term, item and weight
    items: list[Item]

    def weights(self) -> tuple[np.ndarray, np.ndarray]:
        """A row per term and a last one for other words, with a column per item; and the largest weight per block of items."""
        out = np.zeros((len(self.terms) + 1, -(-len(self.items) // BLOCK_ITEMS) * BLOCK_ITEMS), np.float32)
        term, item, weight = self.postings
        out[term, item] = weight
        return out, out.reshape(len(out), -1, BLOCK_ITEMS).max(axis=2)


def _parts(question: str | None, answer: str | None, text: str | None) -> tuple[str, str]:
    if text is None:
        return question or "", answer or ""
    sentences = re.split(r"(?<=[.!?])\s+", text.strip())
    return " ".join(sentences[:-1]) or text, sentences[-1] if len(sentences) > 1 else ""


def read_items(rows: list[tuple[object, str | None, str | None, str | None]]) -> list[Item]:
    """Items with words, from rows of (id, question, answer, text)."""
    items = []
    for item_id, *texts in rows:
        words, bounds = word_hashes(list(_parts(*texts)), fold=True)
        if len(words):
            items.append(Item(item_id, words, [words[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True) if b > a]))
    return items


def item_statistics(slices: Iterable[list[Item]]) -> Statistics:
    terms, found, items, length = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0, 0
    for own in slices:
        terms, place = np.unique(np.concatenate([terms, *(np.unique(x.words) for x in own)]), return_inverse=True)
        found = np.bincount(place, np.append(found, np.ones(len(place) - len(found), np.int64)), len(terms)).astype(np.int64)
        items, length = items + len(own), length + sum(len(x.words) for x in own)
    return Statistics(terms, found, items, length / items if items else 0.0)


def build_index(items: list[Item], known: Statistics) -> list[Shard]:
    items = sorted(items, key=lambda x: len(x.words))
    rarity = np.log(1 + (known.items - known.found + 0.5) / (known.found + 0.5))
    shards = []
    for start in range(0, len(items), SHARD_ITEMS):
        own = items[start : start + SHARD_ITEMS]
        used = np.unique(np.concatenate([x.words for x in own]))
        postings = []
        for i, x in enumerate(own):
            t, tf = np.unique(x.words, return_counts=True)
            w = rarity[np.searchsorted(known.terms, t)] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(x.words) / known.mean))
            postings.append((np.searchsorted(used, t), np.full(len(t), i), w / w.sum()))
        shards.append(Shard(used, tuple(np.concatenate(x) for x in zip(*postings, strict=True)), own))
    return shards


def words_in_place(part: np.ndarray, passage: np.ndarray) -> int:
    """The most words of ``part`` that stand in the passage in their places, shifted by at most ``SHIFT`` against each other."""
    word, place = np.nonzero(part[:, None] == passage[None, :])
    if not len(word):
        return 0
    shift = place - word
    best = 0
    for s in np.unique(shift):
        near = (shift >= s) & (shift <= s + SHIFT)
        if near.sum() > best:
            best = max(best, len(np.unique(word[near])))
    return best


def contains(passage: np.ndarray, item: Item, overlap: float) -> bool:
    """Whether the question and the answer of an item overlap with a passage."""
    for number, part in enumerate(item.parts):
        needed = int(np.ceil(overlap * len(part)))
        if number:
            needed = max(1, min(needed, len(part) - 1))
        if np.isin(part, passage).sum() < needed or words_in_place(part, passage) < needed:
            return False
    return True


def _search(
    shard: Shard, weights: np.ndarray, block_max: np.ndarray, words: np.ndarray, threshold: float, overlap: float
) -> Iterator[tuple[object, float]]:
    """Items found in a text given by its word hashes, with their scores."""
    half = len(shard.items[-1].words) + SHIFT
    at = np.minimum(np.searchsorted(shard.terms, words), len(shard.terms) - 1)
    at = np.where(shard.terms[at] == words, at, len(shard.terms))
    starts = np.arange(0, len(words), half)
    bound = np.add.reduceat(block_max[at], starts, axis=0)
    bound[:-1] += bound[1:]
    for passage in np.flatnonzero((bound >= threshold).any(axis=1)):
        span = slice(starts[passage], starts[passage] + 2 * half)
        terms = np.unique(at[span])
        for block in np.flatnonzero(block_max[terms].sum(axis=0) >= threshold):
            first = block * BLOCK_ITEMS
            scores = weights[terms, first : first + BLOCK_ITEMS].sum(axis=0)
            for i in np.flatnonzero(scores >= threshold):
                if contains(words[span], shard.items[first + i], overlap):
                    yield shard.items[first + i].item_id, float(scores[i])


def _finder(index, threshold: float, overlap: float, item_type: pa.DataType):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_runs(batch, "text"):
                words, bounds = word_hashes(texts, fold=True)
                rows: dict[tuple[int, object], float] = {}
                for shard in index.value:
                    weights, block_max = shard.weights()
                    # Stretches overlap by the longest item.
                    overhang = len(shard.items[-1].words) + SHIFT
                    for i in np.flatnonzero(np.diff(bounds)).tolist():
                        for start in range(bounds[i], bounds[i + 1], WORDS_AT_ONCE):
                            stretch = words[start : min(start + WORDS_AT_ONCE + overhang, bounds[i + 1])]
                            for item, score in _search(shard, weights, block_max, stretch, threshold, overlap):
                                rows[i, item] = max(score, rows.get((i, item), 0.0))
                yield pa.RecordBatch.from_arrays(
                    [part.column("_id").take(pa.array([i for i, _ in rows], pa.int64())), pa.array([x for _, x in rows], item_type), pa.array(rows.values(), pa.float64())],
                    names=["_id", "item_id", "score"],
                )

    return find


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", threshold: float = 0.6, overlap: float = 0.8
) -> DataFrame:
    """(``id_col``, ``item_id``, ``score``) for each test item that a document contains."""
    columns = [F.col(c) if c in benchmark.columns else F.lit(None).cast("string").alias(c) for c in ("question", "answer", "text")]
    items = benchmark.select("item_id", *columns)
    passes = items.count() // ITEMS_AT_ONCE + 1
    rows = documents.select(F.col(id_col).alias("_id"), "text")
    id_type, item_type = rows.schema["_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()

    def read_slice(k: int) -> list[Item]:
        own = items.where(F.pmod(F.xxhash64(*items.columns), F.lit(passes)) == k).toArrow()
        return read_items(list(zip(*(c.to_pylist() for c in own.columns), strict=True)))

    known = item_statistics(read_slice(k) for k in range(passes))
    found = None
    for k in range(passes):
        index = documents.sparkSession.sparkContext.broadcast(build_index(read_slice(k), known))
        finder = _finder(index, threshold, overlap, to_arrow_type(items.schema["item_id"].dataType))
        part = rows.mapInArrow(finder, f"_id {id_type}, item_id {item_type}, score double")
        found = part if found is None else found.union(part)
    return found.withColumnRenamed("_id", id_col)


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document contains, with the document's id."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

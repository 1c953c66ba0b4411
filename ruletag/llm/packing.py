"""Packing of tokenised documents into training sequences of a fixed length.

Each document becomes its token ids and an end token; longer ones are cut into full
sequences, with the remainder as first piece. How pieces of which length share a sequence is decided
on the histogram of piece lengths alone, which has one entry per length whatever the
corpus: all patterns of two or three lengths that fill a sequence exactly are enumerated, their
repeat counts fitted to the histogram by non-negative least squares and rounded down,
and the residual lengths packed best-fit, longest first. Spark then ranks the pieces of each
length and looks their place up by rank.

Null texts count as empty: one end token. Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ruletag.llm.characters import text_runs
from ruletag.llm.tables import read_table, stored

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_TOKEN = 2
CACHED_CHUNKS = 200_000
ROWS_PER_RANKING = 50_000


class TokenIds:
    """Token ids of texts as little-endian 32-bit integers, remembered by space-separated chunk.

    The tokenizer never joins a chunk with its neighbours, unless the space between
    them stands within a longer run of white space; such texts are encoded whole.
    """

    inner_space = re.compile(r"\s \s")

    def __init__(self, vocabulary: bytes) -> None:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
        self.encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.chunks: dict[str, bytes] = {}

    def plain(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        if self.inner_space.search(text):
            return self.plain(text)
        first, *rest = text.split(" ")
        known = self.chunks
        if len(known) > CACHED_CHUNKS:
            known.clear()
        for chunk in set(rest).difference(known):
            known[chunk] = self.plain(" " + chunk)
        return self.plain(first) + b"".join(map(known.__getitem__, rest))


@lru_cache(maxsize=1)
def token_ids(vocabulary: bytes) -> TokenIds:
    return TokenIds(vocabulary)


def _pieces(vocabulary, capacity: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = token_ids(vocabulary.value), END_TOKEN.to_bytes(4, "little")
        for batch in batches:
            for part, texts in text_runs(batch, "text"):
                rows, columns = [], []
                for row, text in enumerate(texts):
                    ids = encode(text) + end
                    total = len(ids) // 4
                    first = (total - 1) % capacity + 1
                    start = 0
                    for piece, stop in enumerate(range(first, total + 1, capacity)):
                        rows.append(row)
                        columns.append((piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                        start = stop
                piece, start, length, crc = np.array(columns, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)],
                    names=["_id", "piece", "start", "length", "ids_crc32"],
                )

    return cut


def exact_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Rows of three lengths, ascending, that add up to ``capacity``; 0 stands for no piece."""
    have = np.zeros(capacity + 1, bool)
    have[lengths] = True
    short = np.concatenate([[0], lengths[lengths <= capacity // 2]])
    a, b = np.meshgrid(short, short, indexing="ij")
    a, b = a[a <= b], b[a <= b]
    c = capacity - a - b
    fits = (c >= b) & (b > 0)
    fits[fits] = have[c[fits]]
    return np.stack([a[fits], b[fits], c[fits]], axis=1)


def fit_counts(patterns: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Repeat counts x >= 0 of the patterns that minimise the squared error against the histogram."""
    if not len(patterns):
        return np.zeros(0)
    target = histogram.astype(float).copy()
    target[0] = 0
    used = patterns > 0

    def times(x: np.ndarray) -> np.ndarray:
        return np.bincount(patterns[used], np.repeat(x, used.sum(axis=1)), len(histogram))

    # Each length's row is scaled by how many patterns use it, which evens out the curvature.
    weight = 1 / np.maximum(times(np.ones(len(patterns))), 1)
    weight[0] = 0
    x = y = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(steps):
        gradient = ((times(y) - target) * weight)[patterns].sum(axis=1)
        new = np.maximum(y - gradient / 3, 0)
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        y = new + (pace - 1) / faster * (new - x)
        x, pace = new, faster
    return x


def best_fit(histogram: np.ndarray, capacity: int) -> list[tuple[tuple[tuple[int, int], ...], int]]:
    """Best-fit decreasing on counts: (pieces of one sequence as (length, number), repeats)."""
    open_bins: list[list[tuple[tuple[tuple[int, int], ...], int]]] = [[] for _ in range(capacity + 1)]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        left = int(histogram[length])
        while left:
            space = next((s for s in range(length, capacity) if open_bins[s]), capacity)
            pattern, repeats = open_bins[space].pop() if open_bins[space] else ((), left)
            each = min(space // length, left)
            filled = min(repeats, left // each)
            if pattern and repeats > filled:
                open_bins[space].append((pattern, repeats - filled))
            open_bins[space - each * length].append(((*pattern, (length, each)), filled))
            left -= each * filled
    return [x for bins in open_bins for x in bins]


def packing_plan(histogram: np.ndarray, capacity: int) -> list[tuple[tuple[tuple[int, int], ...], int]]:
    """Which lengths share a sequence, and in how many sequences, for all pieces counted."""
    left = histogram.astype(np.int64).copy()
    plan = []
    if left[capacity]:
        plan.append((((capacity, 1),), int(left[capacity])))
        left[capacity] = 0
    patterns = exact_patterns(np.flatnonzero(left), capacity)
    wanted = np.floor(fit_counts(patterns, left)).astype(np.int64)
    for i in np.argsort(-wanted, kind="stable")[: np.count_nonzero(wanted)]:
        lengths, numbers = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
        repeats = int(min(wanted[i], (left[lengths] // numbers).min()))
        if repeats:
            left[lengths] -= repeats * numbers
            plan.append((tuple(zip(lengths.tolist(), numbers.tolist(), strict=True)), repeats))
    return plan + best_fit(left, capacity)


def _slots(plan: list[tuple[tuple[tuple[int, int], ...], int]], capacity: int) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset, pieces per sequence) by length and rank."""
    rank = np.zeros(capacity + 1, np.int64)
    sequence, out = 0, []
    for pattern, repeats in plan:
        offset = 0
        for length, each in pattern:
            out.append((length, rank[length], sequence, offset, each))
            rank[length] += each * repeats
            offset += each * length
        sequence += repeats
    slots = np.array(out, np.int64).reshape(-1, 5)
    return slots[np.lexsort((slots[:, 1], slots[:, 0]))]


def _place(slots):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = slots.value
        keys = table[:, 0] << 48 | table[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            length_, first, sequence, offset, each = table[np.searchsorted(keys, length << 48 | rank, side="right") - 1].T
            within = rank - first
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence + within // each), pa.array(offset + within % each * length_)],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    return place


def pack_documents(documents: DataFrame, vocabulary_file: str, id_col: str = "doc_id", capacity: int = 1024) -> DataFrame:
    """One row per piece: its place in its document, its ids' checksum and its place in a sequence.

    ``vocabulary_file`` holds byte-level BPE ranks (one base64 token and its id per line).
    """
    spark = documents.sparkSession
    with open(vocabulary_file, "rb") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    rows = documents.select(F.col(id_col).alias("_id"), "text")
    kind = rows.schema["_id"].dataType.simpleString()
    columns = f"_id {kind}, piece int, start long, length long, ids_crc32 long"
    pieces = stored(rows.mapInArrow(_pieces(vocabulary, capacity), columns), "pieces")

    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[row["length"]] = row["count"]
    slots = spark.sparkContext.broadcast(_slots(packing_plan(counts, capacity), capacity))

    # Rank the pieces of a length in parts, so that a frequent length is no single task.
    parts = int(counts.max()) // ROWS_PER_RANKING + 1
    pieces = pieces.withColumn("_part", F.pmod(F.xxhash64("_id", "piece"), F.lit(parts)))
    sizes = pieces.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    own = Window.partitionBy("length", "_part").orderBy("_id", "piece", "start", "ids_crc32")
    ranked = (
        pieces.withColumn("_row", F.row_number().over(own) - 1)
        .join(sizes, ["length", "_part"])
        .select("_id", "piece", "start", "length", "ids_crc32", (F.col("_row") + F.col("_before")).alias("_rank"))
    )
    return ranked.mapInArrow(_place(slots), f"{columns}, sequence_id long, offset long").withColumnRenamed("_id", id_col)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of at most 1024 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(read_table(spark, folder, "documents"), vocabulary)

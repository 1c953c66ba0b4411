"""Exact Jaccard join of documents on word shingles, as components of linked documents.

Jaccard distance is a metric, which the join uses twice:

1. Regions. Most documents share nothing and lie at distance 1 from one another, so pivot documents
   cannot tell them apart. The first pivots are therefore the shingles that come first
   in random orders (MinHash): documents meet in a cell if four such pivots agree, and join the
   region of the cell's smallest document unless a 192-bit sketch shows that they are far apart.
   Two documents at the threshold miss all 48 cells once in 10**11 times.
2. Links. In a region the smallest document is the pivot, and its distance to all others is
   computed exactly. Documents within the threshold are linked to it and need no further comparison
   among themselves. Each document outside that ball becomes a pivot in turn and is compared
   with those whose distance from the first pivot lies within the window that the triangle
   inequality allows. Large regions are dealt out in blocks that all hold the pivot; documents
   outside its ball are then compared with the other blocks as well.

Equal shingle sets are joined once. Texts that are null or have no word have an empty set and are linked
with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruletag.llm.characters import text_runs
from ruletag.llm.components import connected_components
from ruletag.llm.shingles import mix, shingle_sets
from ruletag.llm.tables import few_ids, read_table, stored

BANDS, ROWS = 48, 4
BLOCK_SHINGLES = 1_000_000
#: Bits of 192 that may differ between sketches in one region: a Jaccard similarity of about 0.4.
FAR_BITS = 58

_SEEDS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64))
FACTORS = (_SEEDS[: BANDS * ROWS].astype(np.uint32) | np.uint32(1))[:, None]
MASKS = _SEEDS[BANDS * ROWS :].astype(np.uint32)[:, None]


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    low = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 4096):
        h = (short[None, i : i + 4096] ^ MASKS) * FACTORS
        h ^= h >> np.uint32(15)
        np.minimum(low, h.min(axis=1), out=low)
    return low


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    position = np.arange(1, BANDS + 1, dtype=np.uint64)
    for batch in batches:
        for part, texts in text_runs(batch, "text"):
            sets = shingle_sets(texts)
            low = np.array([min_hashes(s) for s in sets], np.uint32).reshape(-1, BANDS, ROWS).astype(np.uint64)
            cells = np.broadcast_to(position, (len(sets), BANDS)).copy()
            for k in range(ROWS):
                cells = mix(cells + low[:, :, k])
            bits = np.packbits(mix(low).reshape(len(sets), -1) & np.uint64(1) > 0, axis=1).view("<i8")
            sums = np.array([(s.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(s + np.uint64(1)))) for s in sets], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    *(pa.array(sums[:, i]) for i in (0, 1)),
                    pa.FixedSizeListArray.from_arrays(pa.array(cells.view(np.int64).reshape(-1)), BANDS).cast(pa.list_(pa.int64())),
                    *(pa.array(np.ascontiguousarray(bits[:, i])) for i in range(3)),
                ],
                names=["id", "n", "f1", "f2", "cells", "b0", "b1", "b2"],
            )


FEATURES = "id long, n long, f1 long, f2 long, cells array<long>, b0 long, b1 long, b2 long"


class Region:
    """Documents of one region (or block of it) with an index from shingle to document."""

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.sets, self.percent = sets, percent
        self.sizes = np.array([len(s) for s in sets])
        flat = np.concatenate(sets)
        order = np.argsort(flat, kind="stable")
        self.shingles, self.owners = flat[order], np.repeat(np.arange(len(sets)), self.sizes)[order]

    def common(self, shingles: np.ndarray) -> np.ndarray:
        """Number of shingles each document shares with the given set."""
        low = np.searchsorted(self.shingles, shingles, "left")
        n = np.searchsorted(self.shingles, shingles, "right") - low
        at = np.arange(n.sum()) + np.repeat(low - (np.cumsum(n) - n), n)
        return np.bincount(self.owners[at], minlength=len(self.sets))

    def similar(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each document is linked to the set, and its distance from it."""
        both = self.common(shingles)
        either = self.sizes + len(shingles) - both
        return 100 * both >= self.percent * either, 1 - both / either

    def roots(self) -> tuple[np.ndarray, np.ndarray]:
        """The first linked document of each one's component, and the distances from document 0."""
        linked, distance = self.similar(self.sets[0])
        root = np.where(linked, 0, np.arange(len(self.sets)))
        reach = 1 - self.percent / 100 + 1e-9
        for i in np.flatnonzero(~linked):
            window = (abs(distance - distance[i]) <= reach) & (root != root[i])
            if window.any():
                for other in np.unique(root[window & self.similar(self.sets[i])[0]]):
                    a, b = sorted((root[i], other))
                    root[root == b] = a
        return root, distance


def _regions(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, list[tuple]]]:
    """Rows (columns ``keys``, ``id``, ``first`` and ``text``), which arrive sorted by the keys, by key with their sets."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            for part, texts in text_runs(batch, "text"):
                columns = [part.column(c).to_pylist() for c in (*keys, "id", "first")]
                yield from zip(*columns, shingle_sets(texts), strict=True)

    for key, group in groupby(rows(), lambda r: r[: len(keys)]):
        yield key, [r[len(keys) :] for r in group]


def _link_blocks(percent: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (region, block), docs in _regions(batches, ["region", "block"]):
            docs.sort(key=lambda d: d[0])
            root, distance = Region([d[2] for d in docs], percent).roots()
            ids = np.array([d[0] for d in docs])
            yield pa.RecordBatch.from_pydict(
                {"id": ids, "root": ids[root], "region": np.full(len(ids), region), "block": np.full(len(ids), block), "distance": distance}
            )

    return link


def _link_across(percent: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, docs in _regions(batches, ["region", "block", "other"]):
            outside, inside = [d for d in docs if d[1]], [d for d in docs if not d[1]]
            if outside and inside:
                block, ids = Region([d[2] for d in inside], percent), np.array([d[0] for d in inside])
                found = [(d[0], other) for d in outside for other in ids[block.similar(d[2])[0]].tolist()]
                u, v = zip(*found, strict=True) if found else ((), ())
                yield pa.RecordBatch.from_pydict({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})

    return link


def _exact_links(documents: DataFrame, regions: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """Edges (u, v) that connect exactly the linked documents of each region."""
    sizes = regions.groupBy("region").agg(F.ceil(F.sum("n") / block_shingles).cast("long").alias("blocks"))
    placed = regions.join(sizes, "region").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    # The pivot, a region's smallest document, belongs to all of its blocks.
    own = F.when(F.col("id") == F.col("region"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("block"))
    placed = few_ids(placed.select("id", "region", "blocks", F.explode(own).alias("block")), "region-blocks")
    by_block = documents.join(placed, "id").withColumn("first", F.col("id") == F.col("region"))
    columns = ["region", "block", "id", "first", "text"]
    linked = by_block.select(*columns).repartition("region", "block").sortWithinPartitions("region", "block")
    linked = stored(linked.mapInArrow(_link_blocks(percent), "id long, root long, region long, block long, distance double"), "region-links")
    edges = linked.select(F.col("id").alias("u"), F.col("root").alias("v"))
    if not placed.where("blocks > 1").head(1):
        return edges

    # Documents outside the pivot's ball also meet the blocks with documents in their window.
    split = linked.join(placed.where("blocks > 1").select("region").distinct(), "region")
    outer = split.where("root != region").select("region", F.col("block").alias("other"), F.col("id").alias("_id"), "distance")
    window = outer.groupBy("region", "other").agg(F.min("distance").alias("_from"), F.max("distance").alias("_to"))
    reach = 1 - percent / 100 + 1e-9
    near = split.join(window, "region").where(
        (F.col("block") != F.col("other")) & F.col("distance").between(F.col("_from") - reach, F.col("_to") + reach)
    )
    near = near.select("region", "block", "other", "id", F.lit(False).alias("first"))
    probes = near.select("region", "block", "other").distinct().join(outer, ["region", "other"])
    probes = probes.select("region", "block", "other", F.col("_id").alias("id"), F.lit(True).alias("first"))
    pairs = documents.join(near.union(probes).distinct(), "id").select("region", "block", "other", "id", "first", "text")
    pairs = pairs.repartition("region", "block", "other").sortWithinPartitions("region", "block", "other")
    return edges.union(pairs.mapInArrow(_link_across(percent), "u long, v long"))


def near_duplicate_components(
    documents: DataFrame, id_col: str = "doc_id", percent: int = 80, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """(``id_col``, ``n_shingles``, ``component_id``) for each document (integer ids, column ``text``).

    Two documents are linked if their sets of five-word shingles have a Jaccard similarity of
    at least ``percent`` percent; a component is named by its smallest id.
    """
    rows = documents.select(F.col(id_col).cast("long").alias("id"), "text")
    features = stored(rows.mapInArrow(_features, FEATURES), "shingle-features")
    same = features.where("n > 0").groupBy("n", "f1", "f2").agg(F.min("id").alias("id"))
    distinct = stored(features.join(same.select("id"), "id"), "distinct-sets")

    cells = distinct.select("id", F.explode("cells").alias("cell"))
    pivots = cells.groupBy("cell").agg(F.min("id").alias("pivot"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    pairs = cells.join(pivots, "cell").where("id != pivot").select("id", "pivot").distinct()
    sketch = [f"b{i}" for i in range(3)]
    sides = distinct.select("id", *sketch), distinct.select(F.col("id").alias("pivot"), *(F.col(b).alias(f"p{b}") for b in sketch))
    differing = sum((F.bit_count(F.col(b).bitwiseXOR(F.col(f"p{b}"))) for b in sketch), F.lit(0))
    close = pairs.join(sides[0], "id").join(sides[1], "pivot").where(differing <= FAR_BITS)
    regions = connected_components(close.select(F.col("id").alias("u"), F.col("pivot").alias("v")), "regions")
    regions = regions.select(F.col("u").alias("id"), F.col("v").alias("region"))
    regions = regions.union(regions.select(F.col("region").alias("id"), "region").distinct())
    regions = regions.join(distinct.select("id", "n"), "id")

    components = connected_components(_exact_links(rows, regions, percent, block_shingles), "near-duplicates")
    first = F.coalesce(F.col("v"), F.col("first"))
    named = same.select("n", "f1", "f2", F.col("id").alias("first")).join(components, F.col("first") == F.col("u"), "left")
    return features.join(named.select("n", "f1", "f2", first.alias("_component")), ["n", "f1", "f2"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("_component", "id").alias("component_id")
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near-duplicates of every document."""
    return near_duplicate_components(read_table(spark, folder, "documents"))

"""Language identification: multinomial naive Bayes over hashed character trigrams.

Training takes at most ``training_rows`` documents of each language, chosen by a hash of
their id, and counts the trigrams of their whole texts. The table of log-probabilities has
a fixed size per language (``BUCKETS`` floats) and at most ``max_languages`` languages, the
most frequent ones, so it can be broadcast. Documents are scored whole, in numpy batches.

A document with null text or without any letter gets language ``und`` and score 0. Rows with
a null language are scored but not learned from. Without training rows every document
gets ``und``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ruletag.llm.characters import code_points, lower_letters, text_runs, window_sums
from ruletag.llm.tables import read_table

BITS = 15
BUCKETS = 1 << BITS
WIDTH = 3
UNDETERMINED = "und"


def trigram_buckets(codes: np.ndarray) -> np.ndarray:
    """Bucket of the trigram starting at each letter array position."""
    if len(codes) < WIDTH:
        return np.zeros(0, np.int64)
    h = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77) ^ codes[2:] * np.uint32(0xC2B2AE3D)
    h ^= h >> np.uint32(15)
    return (h * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BITS)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    rows: dict[str, int] = {}
    for batch in batches:
        for part, texts in text_runs(batch, "text"):
            codes, bounds = code_points(texts)
            buckets = trigram_buckets(lower_letters()[codes])
            for lang, start, end in zip(part.column("lang").to_pylist(), bounds[:-1], bounds[1:], strict=True):
                own = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                own += np.bincount(buckets[start : max(start, end - WIDTH + 1)], minlength=BUCKETS)
                rows[lang] = rows.get(lang, 0) + 1
    yield pa.RecordBatch.from_pydict(
        {"lang": list(counts), "n": [rows[x] for x in counts], "counts": [c.tobytes() for c in counts.values()]},
        schema=pa.schema([("lang", pa.string()), ("n", pa.int64()), ("counts", pa.binary())]),
    )


def train(labelled: DataFrame, id_col: str, training_rows: int = 5000, max_languages: int = 500) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities per bucket, from rows (id, text, lang)."""
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages)
    share = F.least(F.lit(1.0), training_rows / F.col("count"))
    chosen = (F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 20)) / float(1 << 20)) < share
    sample = labelled.join(F.broadcast(sizes), "lang").where(chosen).select(F.col(id_col).alias("_id"), "lang", "text")
    # Few, equal parts: each returns one fixed-size table per language.
    found = sample.repartition(8, "_id").select("lang", "text").mapInArrow(_count_trigrams, "lang string, n long, counts binary")
    totals: dict[str, np.ndarray] = {}
    for row in found.toLocalIterator():
        totals[row["lang"]] = totals.get(row["lang"], 0) + np.frombuffer(row["counts"], np.int64)
    languages = sorted(totals)
    table = np.array([totals[x] for x in languages], np.float64).reshape(len(languages), BUCKETS) + 0.5
    return languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def _predictor(languages: list[str], table) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_p = table.value
        names = np.array([*languages, UNDETERMINED], object)
        for batch in batches:
            for part, texts in text_runs(batch, "text"):
                codes, bounds = code_points(texts)
                letters = lower_letters()[codes]
                # One space on either side of the text makes a trigram of a single letter, too.
                has_letter = np.add.reduceat(np.append(letters != 32, False), bounds[:-1], dtype=np.int64) > 0
                has_letter &= np.diff(bounds) > 0
                buckets = trigram_buckets(letters)
                best = np.full(len(texts), len(languages))
                score = np.zeros(len(texts))
                if languages:
                    sums = np.array([window_sums(row[buckets], bounds, WIDTH)[0] for row in log_p])
                    for i in np.flatnonzero(has_letter & (np.diff(bounds) < WIDTH)):
                        padded = np.frombuffer(f" {texts[i]} ".encode("utf-32-le"), "<u4")
                        sums[:, i] = log_p[:, trigram_buckets(lower_letters()[padded])].sum(axis=1)
                    top = sums.max(axis=0)
                    best = np.where(has_letter, sums.argmax(axis=0), best)
                    score = np.where(has_letter, 1 / np.exp(sums - top).sum(axis=0), score)
                kept = part.drop_columns(["text"])
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, pa.array(names[best], pa.string()), pa.array(score, pa.float64())],
                    names=[*kept.schema.names, "lang_pred", "score"],
                )

    return predict


def identify_languages(documents: DataFrame, learn_from: Column, id_col: str = "doc_id", **limits: int) -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` for each document (columns ``text``, ``lang``).

    Rows where ``learn_from`` is true and the language is known may be used for training.
    """
    labelled = documents.where(learn_from).select(id_col, "text", "lang")
    languages, table = train(labelled, id_col, **limits)
    shared = documents.sparkSession.sparkContext.broadcast(table)
    rows = documents.select(id_col, "text")
    schema = f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, lang_pred string, score double"
    return rows.mapInArrow(_predictor(languages, shared), schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three of four id hash classes."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = identify_languages(documents, F.col("doc_id").isNotNull() & ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

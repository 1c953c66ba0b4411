"""Quality classifier: perplexity under an interpolated modified Kneser-Ney model of characters.

The model predicts each character from the four before it. It is trained on trusted documents (good and
not toxic by their labels). All its tables are Spark tables with a row per n-gram, so they may grow with the
corpus: tasks count the five-grams of their texts, and counts, continuation counts and probabilities follow
by grouping and joining on n-grams.

For scoring, documents are taken in slices of some megabytes. Each slice asks for its distinct five-grams,
which are joined with the model, and meets the answers in one task. Texts are shuffled once, compressed.

A document has two scores. One is its mean negative log-probability per character, pulled towards
the model's own mean by ``PRIOR_CHARS`` characters so that a short text isn't judged on chance. The other is its
share of surprising words, which finds a few insults in a long text that reads well otherwise. A word is surprising
if its own mean, pulled towards the model's by ``PRIOR_LETTERS`` letters, exceeds nearly all those in trusted text of its language by a margin.

One in ``HELD_OUT`` trusted documents isn't learned from: the limits of both scores are high quantiles of these
documents in the same language, plus a margin. Languages without such documents, and null ones, use the limits
over all of them.

Null and empty texts score the model's mean and are kept. Without trusted documents nothing is
rejected. Equal texts get equal scores. Texts are read twice, once to ask and once to score, and both times in
the same order: ``documents`` must be a stored table, not the outcome of a shuffle, or the job stops with an error.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ruletag.llm.characters import code_points, lower_letters, text_runs, window_sums
from ruletag.llm.shingles import mix, runs_of
from ruletag.llm.tables import WorkTables, few_ids, read_table, stored

ORDER = 5
#: Stands before each text, so that its first characters have a context, too.
START = "\x02" * (ORDER - 1)
PRIOR_CHARS = 60
PRIOR_LETTERS = 3
#: Words without surprise added to each text, so that a short one isn't judged on chance.
PRIOR_WORDS = 50
HELD_OUT = 4
SLICE_CHARS = 32_000_000
#: Distinct n-grams that a task counts before it passes them on.
GRAMS_AT_ONCE = 1_000_000
#: Runs of texts that are compressed as one, and how hard.
PARTS_TOGETHER, PACK_LEVEL = 8, 6
#: Slices whose n-grams one task merges before they are shuffled.
SLICES_TOGETHER = 8
#: Word scores are counted in steps of this size.
STEP = 0.05


def whole_grams(bounds: np.ndarray) -> np.ndarray:
    """Where n-grams start that lie wholly in one text."""
    inside = np.ones(bounds[-1], bool)
    for back in range(1, ORDER):
        inside[bounds[1:] - back] = False
    return np.flatnonzero(inside)


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """Hash of the n-gram starting at each position."""
    return runs_of(mix(codes.astype(np.uint64) + np.uint64(1)), ORDER)


class GramCounts:
    """Distinct n-grams of many texts with their counts."""

    def __init__(self) -> None:
        self.hashes, self.counts, self.grams = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros((0, ORDER), np.uint32)
        self.waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.n_waiting = 0

    def add(self, texts: list[str]) -> None:
        codes, bounds = code_points([START + t for t in texts])
        at = whole_grams(bounds)
        found, first, n = np.unique(gram_hashes(codes)[at], return_index=True, return_counts=True)
        self.waiting.append((found, n, codes[at[first][:, None] + np.arange(ORDER)]))
        self.n_waiting += len(found)
        # Merging costs as much as the table is long, so it waits for as many new rows.
        if self.n_waiting > max(len(self.hashes), GRAMS_AT_ONCE // 4):
            self.merge()

    def merge(self) -> None:
        hashes, counts, grams = (np.concatenate(x) for x in zip((self.hashes, self.counts, self.grams), *self.waiting, strict=True))
        self.hashes, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        self.counts = np.bincount(place, counts, len(first)).astype(np.int64)
        self.grams = grams[first]
        self.waiting, self.n_waiting = [], 0

    def texts(self) -> pa.Array:
        """The n-grams as strings, with the other columns in their order: sorted, as neighbours that begin alike compress well."""
        self.merge()
        codes = self.grams.astype(np.uint64)
        shift = np.uint64(21)
        order = np.lexsort((codes[:, 3] << shift | codes[:, 4], (codes[:, 0] << shift | codes[:, 1]) << shift | codes[:, 2]))
        self.hashes, self.counts, self.grams = self.hashes[order], self.counts[order], self.grams[order]
        sizes = (1 + (self.grams >= 0x80) + (self.grams >= 0x800) + (self.grams >= 0x10000)).sum(axis=1)
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        joined = self.grams.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass")
        return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(ends), pa.py_buffer(joined))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = GramCounts()
    for batch in batches:
        for _, texts in text_runs(batch, "text"):
            total.add(texts)
            if len(total.hashes) >= GRAMS_AT_ONCE:
                yield pa.RecordBatch.from_arrays([total.texts(), pa.array(total.counts)], names=["gram", "n"])
                total = GramCounts()
    yield pa.RecordBatch.from_arrays([total.texts(), pa.array(total.counts)], names=["gram", "n"])


def _slices(batches: Iterator[pa.RecordBatch], take) -> Iterator[tuple[int, list]]:
    """Name of each slice, which follows from its texts alone, and ``take(part, texts)`` of its parts."""
    name, size, taken = hashlib.blake2b(digest_size=8), 0, []
    for batch in batches:
        for part, texts in text_runs(batch, "text"):
            for text in texts:
                name.update(b"%d " % len(text) + text.encode("utf-8", "surrogatepass"))
            size += sum(map(len, texts))
            taken.append(take(part, texts))
            if size >= SLICE_CHARS:
                yield int.from_bytes(name.digest(), "little", signed=True), taken
                name, size, taken = hashlib.blake2b(digest_size=8), 0, []
    if taken:
        yield int.from_bytes(name.digest(), "little", signed=True), taken


def _ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    own = GramCounts()
    for name, _ in _slices(batches, lambda part, texts: own.add(texts)):
        grams = own.texts()
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(grams), name)), grams], names=["slice", "gram"])
        own = GramCounts()


def _compress(parts: list[pa.RecordBatch]) -> bytes:
    """Rows as a compressed Arrow stream; texts taken together compress better."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, parts[0].schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", PACK_LEVEL))) as writer:
        writer.write_table(pa.Table.from_batches(parts).combine_chunks())
    return sink.getvalue().to_pybytes()


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packed, waiting = [], []

    def take(part: pa.RecordBatch, texts: list[str]) -> None:
        waiting.append(part)
        if len(waiting) >= PARTS_TOGETHER:
            packed.append(_compress(waiting))
            waiting.clear()

    for name, _ in _slices(batches, take):
        if waiting:
            packed.append(_compress(waiting))
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(packed), pa.int64()), pa.array(packed, pa.binary())], names=["slice", "part"])
        packed.clear()
        waiting.clear()


def _shorter(start: int, length: int) -> Column:
    return F.substring("gram", start, length)


def train(counts: DataFrame, tables: WorkTables) -> DataFrame:
    """``gram``, ``n`` and ``log_p`` of its last character, for each row of ``counts`` (``gram``, ``n``; n may be 0).

    The highest order uses the counts, each lower one the number of distinct characters seen
    before its n-grams; three discounts per order come from the counts of counts.
    """
    steps = WorkTables(counts.sparkSession)
    orders = {ORDER: steps.stored(counts, f"grams-{ORDER}")}
    for k in range(ORDER - 1, 0, -1):
        shorter = orders[k + 1].groupBy(_shorter(2, k).alias("gram")).agg(F.count_if(F.col("n") > 0).alias("n"))
        orders[k] = steps.stored(shorter, f"grams-{k}")
    few = None
    for k, grams in orders.items():
        own = grams.agg(F.lit(k).alias("k"), F.count_if(F.col("n") > 0).alias("all"), *(F.count_if(F.col("n") == i).alias(f"n{i}") for i in (1, 2, 3, 4)))
        few = own if few is None else few.union(own)
    sizes = {row["k"]: row for row in few.collect()}

    # Characters that were never seen share the place of one.
    p = None
    for k in range(1, ORDER + 1):
        n1, n2, n3, n4 = (sizes[k][f"n{i}"] for i in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2) if n1 else 0.5
        cut = [min(max(i - (i + 1) * y * b / a if a else i / 2, 0.1 * i), 0.9 * i) for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        n = F.col("n")
        off = F.when(n == 0, 0.0).when(n == 1, cut[0]).when(n == 2, cut[1]).otherwise(cut[2])
        sums = [F.sum("n").alias("total"), F.sum(off).alias("spare")]
        if k == 1:
            rows = orders[k].withColumn("lower", F.lit(1 / (sizes[1]["all"] + 1))).join(F.broadcast(orders[k].agg(*sums)))
        else:
            # Joined on parts of the n-gram, so that these aren't shuffled beside it.
            contexts = orders[k].groupBy(_shorter(1, k - 1).alias("context")).agg(*sums)
            rows = orders[k].join(contexts, _shorter(1, k - 1) == F.col("context")).join(p, _shorter(2, k - 1) == F.col("ending"))
        own = F.when(F.col("total") > 0, (n - off + F.col("spare") * F.col("lower")) / F.col("total")).otherwise(F.col("lower"))
        if k < ORDER:
            p = rows.select(F.col("gram").alias("ending"), own.alias("lower"))
    model = tables.stored(rows.select("gram", "n", F.log(own).cast("float").alias("log_p")), "gram-probabilities")
    steps.drop()
    return model


def word_scores(log_p: np.ndarray, codes: np.ndarray, bounds: np.ndarray, mean: float) -> tuple[np.ndarray, np.ndarray]:
    """Number of its text and score of each word; ``log_p`` has a value per n-gram start."""
    letter = np.concatenate([[False], lower_letters()[codes] != 32, [False]])
    edges = np.flatnonzero(letter[1:] != letter[:-1])
    start, end = edges[::2], edges[1::2]
    total = np.concatenate([np.zeros(ORDER), np.cumsum(log_p, dtype=np.float64)])
    own = (PRIOR_LETTERS * mean + total[start] - total[end]) / (PRIOR_LETTERS + end - start)
    return np.searchsorted(bounds, start, side="right") - 1, own


def _runs(packed: pa.BinaryScalar) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    for batch in pa.ipc.open_stream(packed.as_buffer()):
        yield from text_runs(batch, "text")


def _scorer(mean: float):
    def score(parts: pa.Table, answers: pa.Table) -> pa.Table:
        grams = "".join(answers.column("gram").to_pylist()).encode("utf-32-le", "surrogatepass")
        hashes = gram_hashes(np.frombuffer(grams, "<u4"))[::ORDER]
        order = np.argsort(hashes)
        hashes, log_p = np.append(hashes[order], np.uint64(0)), np.append(answers.column("log_p").to_numpy()[order], np.float32(0))
        out = []
        for packed in parts.column("part"):
            for batch, texts in _runs(packed):
                codes, bounds = code_points([START + t for t in texts])
                grams, whole = gram_hashes(codes), whole_grams(bounds)
                at = np.searchsorted(hashes[:-1], grams)
                if (hashes[at[whole]] != grams[whole]).any():
                    raise RuntimeError("the documents were not the same when read again")
                found = np.zeros(len(grams), np.float32)
                found[whole] = log_p[at[whole]]
                total, n = window_sums(found, bounds, ORDER)
                text, surprise = word_scores(found, codes, bounds, mean)
                steps = (surprise / STEP).astype(np.int64)
                width = int(steps.max(initial=0)) + 1
                words = np.bincount(text * width + steps, minlength=len(n) * width).astype(np.int32)
                columns = {
                    "_id": batch.column("_id"),
                    "_lang": batch.column("_lang"),
                    "_score": pa.array((PRIOR_CHARS * mean - total) / (n + PRIOR_CHARS)),
                    "_words": pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1, dtype=np.int32) * width), pa.array(words)),
                }
                out.append(pa.table(columns))
        return pa.concat_tables(out)

    return score


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, x: a + x)


def judge_quality(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", quantile: float = 0.995, margin: float = 0.2, word_quantile: float = 0.9999
) -> DataFrame:
    """``id_col``, ``lang``, ``perplexity``, ``max_perplexity`` and ``kept`` for each document.

    ``documents`` has ``text`` and ``lang``; ``labels`` has ``quality`` and ``toxic``.
    """
    rows = documents.select(F.col(id_col).alias("_id"), F.col("lang").alias("_lang"), "text")
    good = labels.where("quality = 1 AND coalesce(toxic, 0) = 0").select(F.col(id_col).alias("_id")).distinct()
    good = few_ids(good, "trusted-ids")
    held_out = F.pmod(F.xxhash64("_id"), F.lit(HELD_OUT)) == 0
    parts = {row["held"] for row in rows.select("_id").join(good, "_id", "left_semi").select(held_out.alias("held")).distinct().collect()}
    if not parts:
        return documents.select(
            id_col, "lang", F.lit(None).cast("double").alias("perplexity"), F.lit(None).cast("double").alias("max_perplexity"), F.lit(True).alias("kept")
        )
    # Too few to part: all of them serve both ends.
    learned, judged = (good.where(~held_out), good.where(held_out)) if len(parts) == 2 else (good, good)

    tables = WorkTables(documents.sparkSession)
    asked = tables.stored(rows.mapInArrow(_ask, "slice long, gram string"), "asked-grams")
    counts = rows.join(learned, "_id", "left_semi").select("text").mapInArrow(_count, "gram string, n long")
    merged = asked.select("gram", F.lit(0).cast("long")).coalesce(len(asked.inputFiles()) // SLICES_TOGETHER + 1)
    counts = counts.union(merged).groupBy("gram").agg(F.sum("n").alias("n"))
    model = train(counts, tables)
    mean = model.agg(-F.sum(F.col("n") * F.col("log_p")) / F.nullif(F.sum("n"), F.lit(0))).first()[0] or 0.0

    packed = rows.mapInArrow(_pack, "slice long, part binary").groupBy("slice")
    answers = asked.join(model.select("gram", "log_p"), "gram").select("slice", "gram", "log_p").groupBy("slice")
    kind = rows.schema["_id"].dataType.simpleString()
    scores = packed.cogroup(answers).applyInArrow(_scorer(mean), f"_id {kind}, _lang string, _score double, _words array<int>")
    scores = stored(scores, "perplexity")
    tables.drop()

    steps = scores.join(judged, "_id", "left_semi").select("_lang", F.posexplode("_words").alias("step", "n"))
    steps = steps.groupBy("_lang", "step").agg(F.sum("n").alias("n"))
    usual = F.percentile("step", word_quantile, F.col("n"))
    overall = steps.agg(usual.alias("_all"))
    usual = steps.where("_lang IS NOT NULL").groupBy(F.col("_lang").alias("_l")).agg(usual.alias("_own"))
    first = (F.coalesce("_own", "_all", F.lit(0.0)) + margin / STEP).cast("int") + 2
    surprising = _sum(F.slice("_words", first, F.size("_words"))) / (_sum(F.col("_words")) + PRIOR_WORDS)
    scores = scores.join(few_ids(usual, "usual-words"), F.col("_lang") == F.col("_l"), "left").join(F.broadcast(overall))
    scores = scores.select("_id", "_lang", "_score", surprising.alias("_share"))

    trusted = scores.join(judged, "_id", "left_semi")
    # Exact over rounded scores: few distinct values to merge, and the same limit in every run.
    limits = [F.percentile(F.round("_score", 3), quantile) + margin, F.percentile(F.round("_share", 4), quantile) + 0.0001]
    by_lang = trusted.where("_lang IS NOT NULL").groupBy(F.col("_lang").alias("_l")).agg(*(x.alias(f"_own{i}") for i, x in enumerate(limits)))
    overall = trusted.agg(*(x.alias(f"_all{i}") for i, x in enumerate(limits)))
    most, most_words = (F.coalesce(f"_own{i}", f"_all{i}") for i in (0, 1))
    return (
        scores.join(few_ids(by_lang, "language-limits"), F.col("_lang") == F.col("_l"), "left")
        .join(F.broadcast(overall))
        .select(
            F.col("_id").alias(id_col),
            F.col("_lang").alias("lang"),
            F.exp("_score").alias("perplexity"),
            F.exp(most).alias("max_perplexity"),
            ((F.col("_score") <= most) & (F.col("_share") <= most_words)).alias("kept"),
        )
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity and verdict for every document, by a model of the trusted ones."""
    return judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))

"""Rule-based quality filter whose cutoffs follow each language and source.

Per document the filter counts words, symbols, repeated lines and repeated word triples.
Instead of one fixed cutoff per measure, every (language, source) pair gets its own fence,
read from mergeable KLL quantile sketches: the median plus a multiple of the distance from
the median to the upper quartile, never closer to the median than the measure's
smallest spread. That distance is at most the one in the whole language, so that a source with much junk
doesn't widen its own fence. Pairs with few documents use the merged sketches of their language.

Everything is DataFrame functions, so documents never leave the JVM. Sketches have a fixed
size and are merged map-side; a source that holds most of the corpus is no hot spot.

Null texts count as empty; null languages and sources form groups of their own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ruletag.llm.tables import read_table, stored

SPACE_CHARS = " \t\n\u000b\f\r"
SPACES = r"[\x20\x09-\x0D]+"
NOT_SYMBOLS = r"[^#*$%&|<>]+"


@dataclass(frozen=True)
class Measure:
    """A share per document, and the least distance of its fence from the median."""

    name: str
    part: str
    whole: str
    least_spread: float

    @property
    def value(self) -> Column:
        return F.col(self.part) / F.greatest(F.col(self.whole), F.lit(1))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def word_array(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACE_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES))


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words found at least twice in the text."""

    def triples(w: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
        )

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = _let(
            ordered,
            lambda s: F.sort_array(
                F.transform(
                    F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"])),
                    lambda x: x["i"],
                )
            ),
        )
        # Windows may overlap: each start adds the words its predecessor did not cover.
        return F.aggregate(
            starts,
            F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
            lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")),
            lambda a: a["n"],
        )

    none = F.lit(0).cast("long")
    return F.when(F.size(words) < 4, none).otherwise(
        _let(triples(words), lambda t: F.when(F.size(F.array_distinct(t)) == F.size(t), none).otherwise(covered(t)))
    )


def text_counts(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` without its text, with the counts the rules use."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE_CHARS)) != "")
    counted = _let(
        word_array(text), lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("repeated"))
    )
    counts = F.struct(
        counted.alias("words"),
        F.length(F.regexp_replace(text, SPACES, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, NOT_SYMBOLS, "")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))).alias("lines"),
    )
    kept = [c for c in documents.columns if c not in (text_col, *RESULTS) and not c.startswith("_")]
    return documents.select(*kept, counts.alias("_counts")).select(
        *kept,
        F.col("_counts.words.n").alias("n_words"),
        F.col("_counts.word_chars").alias("word_chars"),
        F.col("_counts.n_symbols").alias("n_symbols"),
        (F.col("_counts.lines.n") - F.col("_counts.lines.distinct")).cast("long").alias("n_dup_lines"),
        F.col("_counts.lines.n").cast("long").alias("n_lines"),
        F.col("_counts.words.repeated").alias("n_repeat_words"),
    )


RESULTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words", "base_failed", "kept")
MEASURES = (
    Measure("symbol_share", "n_symbols", "word_chars", 0.04),
    Measure("repeat_share", "n_repeat_words", "n_words", 0.25),
    Measure("duplicate_line_share", "n_dup_lines", "n_lines", 0.3),
)


def adaptive_fences(
    counts: DataFrame, group_cols: tuple[str, str], spreads: float = 6.0, min_group: int = 100
) -> DataFrame:
    """One row per (language, source) with the upper fence of each measure."""
    lang, source = group_cols
    by_pair = counts.groupBy(lang, source).agg(
        F.count(F.lit(1)).alias("_n"), *(F.kll_sketch_agg_double(m.value.cast("double")).alias(m.name) for m in MEASURES)
    )
    by_pair = stored(by_pair, "quality-sketches")
    by_lang = by_pair.groupBy(F.col(lang).alias("_lang")).agg(
        *(F.kll_merge_agg_double(m.name).alias(f"_all_{m.name}") for m in MEASURES)
    )

    def fence(m: Measure) -> Column:
        whole = F.col(f"_all_{m.name}")
        own = F.when(F.col("_n") >= min_group, F.col(m.name)).otherwise(whole)
        (middle, upper), (all_middle, all_upper) = ([F.kll_sketch_get_quantile_double(x, F.lit(q)) for q in (0.5, 0.75)] for x in (own, whole))
        return middle + F.greatest(F.lit(m.least_spread), spreads * F.least(upper - middle, all_upper - all_middle))

    return by_pair.join(by_lang, F.col(lang).eqNullSafe(F.col("_lang"))).select(
        F.col(lang).alias("_lang"), F.col(source).alias("_source"), *(fence(m).alias(f"_max_{m.name}") for m in MEASURES)
    )


def apply_quality_rules(
    documents: DataFrame,
    text_col: str = "text",
    group_cols: tuple[str, str] = ("lang", "source"),
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """``documents`` without text, with counts, ``base_failed`` and ``kept``.

    Columns of ``documents`` that have the name of a result, or start with ``_``, are left out.

    ``base_failed``: under ``min_words`` words, or over ``max_repeat_percent`` percent of
    them repeated. ``kept``: not failed, and no measure above its group's fence.
    """
    lang, source = group_cols
    counts = stored(text_counts(documents, text_col), "quality-counts")
    fences = adaptive_fences(counts, group_cols)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    inside = F.lit(True)
    for m in MEASURES:
        inside = inside & (m.value <= F.col(f"_max_{m.name}"))
    return (
        counts.join(fences, F.col(lang).eqNullSafe(F.col("_lang")) & F.col(source).eqNullSafe(F.col("_source")), "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & F.coalesce(inside, F.lit(True)))
        .drop("_lang", "_source", *(f"_max_{m.name}" for m in MEASURES))
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the adaptive quality rules for every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return apply_quality_rules(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )

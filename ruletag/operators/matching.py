"""Matching user documents to value rules.

Two rule forms exist:

* **exact** — the attribute written as decimal text equals the rule text (case and spaces
  count): an equi-join on the text.
* **range** — the attribute's date key lies between the rule's start and end, compared as
  strings, both ends inclusive: an equi-join on a four-digit prefix (the year), followed by the
  comparison. Each band is repeated for the years it spans, at most 10,000.

Rules stay a DataFrame and the joins carry no hints: Spark broadcasts the rules when their measured size is
small, and otherwise shuffles both sides, where adaptive execution splits values
that many documents share.

Documents whose key is null never match. A (user, tag) pair may be returned more than
once; callers reduce matches to per-user tag sets with a partially aggregated
``collect_set``, so a hot user key (a shared guest account) is combined map-side before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ruletag.functions.dates import date_key
from ruletag.functions.rules import attribute_text, range_end, range_start


def exact_rule_values(rules: DataFrame) -> DataFrame:
    """(id, rule) rows as (_value, tag): rule text and tag id as text; null rules dropped."""
    return rules.where(F.col("rule").isNotNull()).select(
        F.col("rule").alias("_value"), F.col("id").cast("string").alias("tag")
    )


def range_bands(rules: DataFrame) -> DataFrame:
    """(id, rule) rows as (tag, _start, _end); rules with a missing bound are dropped."""
    return (
        rules.select(
            F.col("id").cast("string").alias("tag"),
            range_start(F.col("rule")).alias("_start"),
            range_end(F.col("rule")).alias("_end"),
        )
        .where(F.col("_start").isNotNull() & F.col("_end").isNotNull())
    )


def keyed_documents(source: DataFrame, key: str) -> DataFrame:
    """Documents with a non-null user key, the key renamed to ``userId``."""
    return source.where(F.col(key).isNotNull()).withColumn("userId", F.col(key).cast("bigint"))


def exact_matches(
    source: DataFrame, key: str, attribute: str, rules: DataFrame, *, value: Column | None = None
) -> DataFrame:
    """(userId, tag) for documents with a non-null key; tag null when no rule matched.

    A pair may repeat (callers reduce to distinct pairs or per-user sets). ``value`` overrides the compared text (defaults to the attribute as decimal text).
    """
    docs = keyed_documents(source, key).select(
        "userId", (attribute_text(F.col(attribute)) if value is None else value).alias("_value")
    )
    return docs.join(exact_rule_values(rules), "_value", "left").select("userId", "tag")


def year_prefix(text: Column) -> Column:
    """The first four characters as a number that never decreases as ``text`` grows as a string.

    From the first character that is no digit on, nines stand for one above ``9`` and zeros for one
    below ``0`` or a missing one.
    """
    digits = F.regexp_extract(text, "^[0-9]{0,4}", 0)
    after = F.substring(text, F.length(digits) + 1, F.lit(1))
    filler = F.when(after > "9", F.lit("9999")).otherwise(F.lit("0000"))
    return F.substring(F.concat(digits, filler), 1, 4).cast("int")


def range_matches(
    source: DataFrame,
    key: str,
    attribute: str,
    rules: DataFrame,
    *,
    key_column: Column | None = None,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Every (userId, tag) with ``start <= date_key(attribute) <= end``; a pair may repeat.

    With ``keep_unmatched`` documents in no band give a row with a null tag.
    """
    docs = keyed_documents(source, key).select(
        "userId",
        (date_key(F.col(attribute)) if key_column is None else key_column).alias("_key"),
    )
    if not keep_unmatched:
        docs = docs.where(F.col("_key").isNotNull())
    bands = range_bands(rules).where(F.col("_start") <= F.col("_end"))
    years = F.explode(F.sequence(year_prefix(F.col("_start")), year_prefix(F.col("_end"))))
    inside = (F.col("_key") >= F.col("_start")) & (F.col("_key") <= F.col("_end"))
    same_year = F.col("_year") == year_prefix(F.col("_key"))
    how = "left" if keep_unmatched else "inner"
    return docs.join(bands.withColumn("_year", years), same_year & inside, how).select("userId", "tag")


def magnitude(number: Column) -> Column:
    """Digits before the decimal point (0 below 1, negative for negative numbers); never decreases as ``number`` grows."""
    digits = F.length(F.floor(F.abs(number)).cast("string"))
    size = F.when(F.abs(number) < 1, 0).otherwise(digits)
    return F.when(number < 0, -size).otherwise(size)


def number_matches(figures: DataFrame, figure: str, rules: DataFrame, kind: str = "decimal(38,6)") -> DataFrame:
    """(userId, tag) for each row of ``figures`` whose figure lies between a rule's bounds, compared as numbers.

    An equi-join on the magnitude, for which each band is repeated, comes before the comparison.
    """
    start, end = F.col("_start").cast(kind), F.col("_end").cast(kind)
    bands = range_bands(rules).select("tag", start.alias("_from"), end.alias("_to")).where("_from <= _to")
    bands = bands.withColumn("_size", F.explode(F.sequence(magnitude(F.col("_from")), magnitude(F.col("_to")))))
    rows = figures.select("userId", F.col(figure).cast(kind).alias("_figure"))
    inside = (F.col("_size") == magnitude(F.col("_figure"))) & F.col("_figure").between(F.col("_from"), F.col("_to"))
    return rows.join(bands, inside).select("userId", "tag")


def new_tag_sets(matches: DataFrame) -> DataFrame:
    """Per user: (userId, new) where new is the array of distinct matched tags (maybe empty)."""
    return matches.groupBy("userId").agg(F.collect_set("tag").alias("new"))


def distinct_matches(matches: DataFrame) -> DataFrame:
    """Distinct (userId, tagsId) pairs of matched documents (unmatched rows dropped)."""
    return matches.where(F.col("tag").isNotNull()).select(
        "userId", F.col("tag").alias("tagsId")
    ).distinct()


def matches_with_unmatched(matches: DataFrame) -> DataFrame:
    """One row per distinct (userId, tag); a user with no match gets one row with a null tag."""
    return new_tag_sets(matches).select("userId", F.explode_outer("new").alias("tagsId"))

"""Finding the same person in two tables by name, birthday, mobile number, e-mail and gender.

Values may be mistyped, outdated, written differently or missing. Pairs of rows worth a look share a key: the mobile number or
the name with the birthday, each with at most one letter left out (so that one typing error does not hide them), or the e-mail address.

A pair is compared field by field, as equal, near (one typing error) or different; a missing value says nothing. How often each outcome
is seen between different people comes from random pairs and from the frequencies of values. How often it is seen for one person is fitted
by expectation maximisation over the pairs found, so no known links are needed. Together they give the odds that two rows are one person.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ruletag.operators.literal import literal_frame

#: Fields in the order in which a pair's outcomes are written; those with a near outcome first.
FIELDS = ("name", "mobile", "email", "birthday", "gender")
NEAR_FIELDS = FIELDS[:3]
EQUAL, NEAR, DIFFERENT, MISSING = "=", "~", "x", "-"
#: First guess of how often each outcome is seen for one person.
FIRST_GUESS = {EQUAL: 0.8, NEAR: 0.05, DIFFERENT: 0.15}
#: Random pairs that are compared to learn how often different people agree.
RANDOM_PAIRS = 1_000_000
ROUNDS = 30
LONGEST_TYPED = 24
#: Keys that a person has, about.
KEYS_EACH = 16
#: Marks that a row of a bitmap holds, and the most rows of one (64 MB).
MARKS, MOST_BITMAPS = 32_768, 16_384
PLACEHOLDER_BIRTHDAY = "19700101"


def clean_person(name: Column, birthday: Column, mobile: Column, email: Column, gender: Column) -> list[Column]:
    """The fields in one way of writing; placeholders, unreadable dates and empty values become null."""
    parts = [F.regexp_extract(birthday, r"^\s*(\d{4})[-/](\d{1,2})[-/](\d{1,2})(?!\d)", i) for i in (1, 2, 3)]
    day = F.when(parts[0] != "", F.concat(parts[0], F.lpad(parts[1], 2, "0"), F.lpad(parts[2], 2, "0")))
    digits = F.regexp_replace(mobile, "[^0-9]", "")

    def known(value: Column, *placeholders: str) -> Column:
        return F.when(~value.isin("", *placeholders), value)

    return [
        known(F.lower(F.regexp_replace(name, r"[\s　]+", ""))).alias("name"),
        F.when(digits.rlike("[1-9]"), digits).alias("mobile"),
        known(F.lower(F.regexp_replace(email, r"\s+", ""))).alias("email"),
        known(day, PLACEHOLDER_BIRTHDAY, "00000000").alias("birthday"),
        gender.alias("gender"),
    ]


def _typed(text: Column) -> Column:
    """``text`` and, unless it is long, all forms of it with a letter left out."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.when(F.length(text).between(1, LONGEST_TYPED), F.array_append(shorter, text)).otherwise(F.array(text))


def with_keys(people: DataFrame) -> DataFrame:
    """A row of ``people`` for each key it can be found by."""
    by_mobile = F.transform(_typed(F.col("mobile")), lambda m: F.xxhash64(F.lit("mobile"), m))
    by_name = F.transform(_typed(F.col("name")), lambda n: F.xxhash64(F.lit("name"), n, "birthday"))
    by_email = F.array(F.xxhash64(F.lit("email"), "email"))
    nothing = F.array().cast("array<bigint>")
    keys = F.concat(
        F.when(F.col("mobile").isNotNull(), by_mobile).otherwise(nothing),
        F.when(F.col("name").isNotNull() & F.col("birthday").isNotNull(), by_name).otherwise(nothing),
        F.when(F.col("email").isNotNull(), by_email).otherwise(nothing),
    )
    return people.withColumn("key", F.explode(F.array_distinct(keys)))


def likely_met(rows: DataFrame, others: DataFrame, column: str, n: int) -> DataFrame:
    """``rows`` without most of those whose ``column`` has a value that ``others`` lack; none that meets another is lost.

    The values of ``others``, about ``n``, are marked in a bitmap of bounded size, so that the rows left out needn't be shuffled.
    """
    bitmaps = min(16 * n // MARKS + 1, MOST_BITMAPS)
    place = F.xxhash64(column)
    bitmap, mark = F.pmod(place, F.lit(bitmaps)), F.shiftrightunsigned(place, 40) % MARKS
    # Marks are brought together first: a bitmap from every task would be larger than they are.
    marks = others.select(bitmap.alias("_bitmap"), mark.alias("_mark")).repartition("_bitmap")
    marks = marks.groupBy("_bitmap").agg(F.bitmap_construct_agg("_mark").alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", (mark / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.expr("getbit(_byte, _bit)")
    met = rows.withColumn("_bitmap", bitmap).join(F.broadcast(marks), "_bitmap")
    return met.withColumns({"_byte": byte, "_bit": (mark % 8).cast("int")}).where(marked == 1).select(*rows.columns)


def outcomes() -> Column:
    """The outcomes of a pair, a letter per field; the second row's fields start with ``u_``."""

    def outcome(field: str) -> Column:
        a, b = F.col(field), F.col(f"u_{field}")
        found = F.when(a.isNull() | b.isNull(), MISSING).when(a == b, EQUAL)
        if field in NEAR_FIELDS:
            found = found.when(F.levenshtein(a, b, 1) == 1, NEAR)
        return found.otherwise(DIFFERENT)

    return F.concat(*map(outcome, FIELDS))


def _shares(counts: dict[str, float], start: float = 0.0) -> list[dict[str, float]]:
    """Per field the share of each outcome among the pairs where neither value is missing."""
    found = []
    for i, field in enumerate(FIELDS):
        n = defaultdict(lambda: start)
        for pattern, count in counts.items():
            n[pattern[i]] += count
        kinds = [EQUAL, DIFFERENT, *([NEAR] if field in NEAR_FIELDS else [])]
        total = sum(n[k] for k in kinds) or 1.0
        found.append({k: n[k] / total for k in kinds})
    return found


def fit_odds(pairs: dict[str, int], by_chance: list[dict[str, float]], prior: float) -> dict[str, float]:
    """The odds that a pair with these outcomes is one person, by expectation maximisation.

    ``pairs`` counts the pairs found by their outcomes, ``by_chance`` has the shares between different people, and ``prior`` is the chance
    that two rows picked at random are one person.
    """
    same = [{k: FIRST_GUESS[k] for k in shares} for shares in by_chance]
    odds = {}
    for _ in range(ROUNDS):
        for pattern in pairs:
            ratios = [same[i][k] / by_chance[i][k] for i, k in enumerate(pattern) if k != MISSING]
            odds[pattern] = prior / (1 - prior) * math.prod(ratios)
        same = _shares({p: n * odds[p] / (1 + odds[p]) for p, n in pairs.items()}, start=0.5)
    return odds


def link_people(leads: DataFrame, users: DataFrame, pairs_path: str, least: float = 0.7) -> DataFrame:
    """(lead_id, userId, confidence) for each lead of whom a user is the same person with probability ``least`` or more.

    Both tables have the columns of :func:`clean_person`, ``leads`` a unique ``lead_id`` and ``users`` a ``userId``, which may repeat.
    The pairs found are written to ``pairs_path``, a new folder.
    """
    spark = leads.sparkSession
    others = users.select("userId", *(F.col(f).alias(f"u_{f}") for f in FIELDS))
    n_leads, n_users = leads.count(), users.count()
    if not n_leads or not n_users:
        return literal_frame(spark, [], StructType([leads.schema["lead_id"], users.schema["userId"], StructField("confidence", DoubleType())]))

    # Rows meet by a random number instead of a key.
    groups = n_leads * n_users // RANDOM_PAIRS + 1
    mixed = leads.withColumn("_g", F.pmod(F.xxhash64("lead_id"), F.lit(groups)))
    others = likely_met(others.withColumn("_g", F.pmod(F.xxhash64("userId", F.lit(1)), F.lit(groups))), mixed, "_g", n_leads)
    random = mixed.join(others, "_g").select(outcomes().alias("outcomes"))
    by_chance = _shares({r[0]: r[1] for r in random.groupBy("outcomes").count().collect()}, start=0.5)
    for shares, field in zip(by_chance, FIELDS, strict=True):
        # Few random pairs are equal; how often they would be follows from the values' frequencies.
        n = users.where(F.col(field).isNotNull()).groupBy(field).count()
        squares, total = n.agg(F.sum(F.col("count").cast("double") ** 2), F.sum("count")).first()
        if total:
            shares[EQUAL] = squares / total**2

    keyed = with_keys(leads)
    others = likely_met(with_keys(users), keyed, "key", KEYS_EACH * n_leads).select("key", "userId", *(F.col(f).alias(f"u_{f}") for f in FIELDS))
    # Rows have many keys each, which the size of their file doesn't tell: neither side may be broadcast.
    found = keyed.join(others.hint("merge"), "key")
    found.select("lead_id", "userId", outcomes().alias("outcomes")).distinct().write.parquet(pairs_path)
    found = spark.read.parquet(pairs_path)
    odds = fit_odds({r[0]: r[1] for r in found.groupBy("outcomes").count().collect()}, by_chance, 1 / n_users)
    table = literal_frame(spark, list(odds.items()), StructType([StructField("outcomes", StringType()), StructField("odds", DoubleType())]))
    best = found.join(table, "outcomes").groupBy("lead_id", "userId").agg(F.max("odds").alias("odds"))
    chosen = best.groupBy("lead_id").agg(F.max(F.struct("odds", "userId")).alias("_best"), F.sum("odds").alias("_all"))
    confidence = F.col("_best.odds") / (1 + F.col("_all"))
    return chosen.select("lead_id", F.col("_best.userId").alias("userId"), confidence.alias("confidence")).where(F.col("confidence") >= least)

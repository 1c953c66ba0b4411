"""How likely users are to stay away, learned from who stayed away before."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ruletag.operators.sessions import MICROS

DAY = 24 * 3600 * MICROS
AHEAD_DAYS = 30
FIGURES = ("away", "days", "recent", "pace", "overdue")


def visit_figures(visits: DataFrame, end: int) -> DataFrame:
    """One row per user of ``visits`` (userId, at) up to ``end``: how long away, how often there, and how overdue.

    Days are counted back from ``end`` and each counts once, so repeated rows change nothing.
    """
    ago = F.floor((F.lit(end) - F.col("at")) / DAY).alias("ago")
    days = visits.where(F.col("at") <= end).groupBy("userId", ago).agg(F.max("at").alias("at"))
    users = days.groupBy("userId").agg(
        ((F.lit(end) - F.max("at")) / DAY).alias("_away"),
        F.max("ago").alias("_first"),
        F.min("ago").alias("_last"),
        F.count(F.lit(1)).alias("_days"),
        F.count_if(F.col("ago") < AHEAD_DAYS).alias("_recent"),
    )
    # The usual gap of a user with one day is unknown; the length of the period ahead stands for it.
    gap = (F.col("_first") - F.col("_last") + AHEAD_DAYS) / F.col("_days")
    return users.select(
        "userId",
        F.log1p("_away").alias("away"),
        F.log1p("_days").alias("days"),
        F.log1p("_recent").alias("recent"),
        F.log1p(gap).alias("pace"),
        F.log1p(F.col("_away") / gap).alias("overdue"),
    )


def stayed_away(visits: DataFrame, end: int) -> DataFrame:
    """(userId, gone): 1 for users of ``visits`` up to ``end`` without a visit in the period ahead of it, else 0."""
    ahead = F.max((F.col("at") > end) & (F.col("at") <= end + AHEAD_DAYS * DAY))
    users = visits.groupBy("userId").agg(ahead.alias("_back"), F.min("at").alias("_first"))
    return users.where(F.col("_first") <= end).select("userId", (~F.col("_back")).cast("int").alias("gone"))


def lapse_risks(visits: DataFrame, end: int) -> DataFrame:
    """(userId, risk): the chance in whole percent that a user of ``visits`` (userId, at) has no visit in the 30 days after ``end``.

    Only visits up to ``end`` are looked at. The model learns from the users there were 30 days before ``end``, by who came back
    since. Where nobody or everybody did, or there is no earlier user, that share (or one half) is everyone's risk.
    """
    visits = visits.where(F.col("at") <= end)
    before = end - AHEAD_DAYS * DAY
    past = visit_figures(visits, before).join(stayed_away(visits, before), "userId")
    users, gone = past.agg(F.count(F.lit(1)), F.sum("gone")).first()
    now = visit_figures(visits, end)
    if not users or gone in (0, users):
        share = gone / users if users else 0.5
        return now.select("userId", F.lit(round(100 * share)).cast("int").alias("risk"))
    learner = LogisticRegression(labelCol="gone", regParam=1e-4, maxIter=50)
    model = Pipeline(stages=[VectorAssembler(inputCols=list(FIGURES), outputCol="features"), learner]).fit(past)
    chance = F.get(vector_to_array("probability"), F.lit(1))
    return model.transform(now).select("userId", F.round(100 * chance).cast("int").alias("risk"))


def risk_quality(risks: DataFrame, outcome: DataFrame) -> dict:
    """How well ``risks`` (userId, risk) foretold ``outcome`` (userId, gone).

    ``ordered`` is the share of pairs of a user who stayed away and one who came back in which the first has the higher risk, ties
    counting half. ``expected`` and ``gone`` are the mean risk and the percentage who stayed away.
    """
    per_risk = risks.join(outcome, "userId").groupBy("risk").agg(F.sum("gone").alias("gone"), F.sum(1 - F.col("gone")).alias("back"))
    below = Window.orderBy("risk").rowsBetween(Window.unboundedPreceding, -1)  # at most 101 rows
    pairs = F.col("gone") * (F.coalesce(F.sum("back").over(below), F.lit(0)) + F.col("back") / 2)
    total = per_risk.withColumn("_pairs", pairs).agg(F.sum("_pairs"), F.sum("gone"), F.sum("back"), F.sum(F.col("risk") * (F.col("gone") + F.col("back"))))
    right, gone, back, risk = total.first()
    if not gone or not back:
        return {"ordered": None, "expected": None, "gone": None}
    return {"ordered": right / (gone * back), "expected": risk / (gone + back), "gone": 100 * gone / (gone + back)}

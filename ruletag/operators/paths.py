"""Sequences of actions that many sessions share."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ruletag.operators.sessions import CHUNK_SECONDS, MICROS, user_sessions

DAY = CHUNK_SECONDS * MICROS


def session_actions(rows: DataFrame) -> DataFrame:
    """(actions): each session's actions in order, from distinct ``rows`` (userId, at, visit_id, action).

    Actions are trimmed and in lower case; sessions without any are left out.
    """
    sessions = user_sessions(rows.select("userId", "at"))
    days = F.explode(F.sequence(F.floor(F.col("start") / DAY), F.floor(F.col("end") / DAY))).alias("_day")
    action = F.lower(F.trim("action")).alias("action")
    done = rows.select("userId", "at", "visit_id", action, F.floor(F.col("at") / DAY).alias("_day")).where("action != ''")
    inside = done.join(sessions.select("userId", "start", "end", days), ["userId", "_day"]).where("at BETWEEN start AND end")
    ordered = F.sort_array(F.collect_list(F.struct("at", "visit_id", "action")))
    return inside.groupBy("userId", "start").agg(ordered["action"].alias("actions")).select("actions")


def shared_paths(sessions: DataFrame, folder: str, per_sessions: int = 100, goal: str = "buy") -> DataFrame:
    """(path, sessions, bought) for each path of two or more actions that at least one in ``per_sessions`` sessions contain.

    ``bought`` counts those that have the action ``goal`` anywhere. Paths grow by one action a round: what is left of each
    session after the earliest place where it contains a path gives the actions that can follow. Sessions with equal rests
    are one row with a count. Rounds are tables in ``folder``.
    """
    spark = sessions.sparkSession
    bought = F.count_if(F.array_contains("actions", goal))
    rests = sessions.groupBy("actions").agg(F.count(F.lit(1)).alias("sessions"), bought.alias("bought"))
    rests.select(F.array().cast("array<string>").alias("path"), F.col("actions").alias("rest"), "sessions", "bought").write.parquet(f"{folder}/rests-0")
    rests = spark.read.parquet(f"{folder}/rests-0")
    total = rests.agg(F.sum("sessions")).first()[0] or 0
    figures = [F.sum(c).alias(c) for c in ("sessions", "bought")]
    for length in count(1):
        steps = rests.select("path", "rest", "sessions", "bought", F.explode(F.array_distinct("rest")).alias("_next"))
        after = F.slice("rest", F.array_position("rest", F.col("_next")).cast("int") + 1, F.size("rest"))
        steps = steps.select(F.concat("path", F.array("_next")).alias("path"), after.alias("rest"), "sessions", "bought")
        steps.groupBy("path", "rest").agg(*figures).write.parquet(f"{folder}/rests-{length}")
        steps = spark.read.parquet(f"{folder}/rests-{length}")
        steps.groupBy("path").agg(*figures).where(F.col("sessions") * per_sessions >= total).write.parquet(f"{folder}/paths/length={length}")
        found = spark.read.parquet(f"{folder}/paths/length={length}")
        if found.isEmpty():
            return spark.read.parquet(f"{folder}/paths").where("length > 1").select("path", "sessions", "bought")
        rests = steps.where(F.size("rest") > 0).join(found.select("path"), "path", "left_semi")

"""Visits as sessions of users.

Rows of one device or user can be very many (public devices, a shared guest account). They are therefore handled
per stretch of time first, and only the few rows that remain are put together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

GAP_SECONDS = 30 * 60
CHUNK_SECONDS = 24 * 3600
MICROS = 1_000_000


def microseconds(rows: DataFrame, column: str) -> Column:
    """A time as a number; of a time without a zone, the clock's reading, so that no summer time is applied to it."""
    time = F.col(column)
    if not isinstance(rows.schema[column].dataType, TimestampNTZType):
        return F.unix_micros(time)
    minutes = (F.unix_date(F.to_date(time)).cast("bigint") * 24 + F.hour(time)) * 60 + F.minute(time)
    return minutes * 60 * MICROS + (F.date_part(F.lit("SECOND"), time) * MICROS).cast("bigint")


def with_later_login(visits: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """(userId, at): all visits with a user, at a time in microseconds.

    A visit without one belongs to the first login on its device at the same time or up to ``gap_seconds`` later, of several
    at that time to the smallest id; a visit that no login follows is left out.
    """
    gap = gap_seconds * MICROS
    rows = visits.select("userId", "device_id", microseconds(visits, "ts").alias("at"))
    known = rows.where("userId IS NOT NULL").select("userId", "at")
    slot = F.floor(F.col("at") / gap)
    open_ = rows.where("userId IS NULL AND device_id IS NOT NULL").select("device_id", slot.alias("slot"), "at", F.lit(None).cast("bigint").alias("login"))
    logins = rows.where("userId IS NOT NULL AND device_id IS NOT NULL").groupBy("device_id", "at").agg(F.min("userId").alias("login"))
    # A login counts in its own stretch of time and in the one before.
    logins = logins.select("device_id", F.explode(F.array(slot, slot - 1)).alias("slot"), "at", "login")
    later = Window.partitionBy("device_id", "slot").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    next_login = F.last(F.when(F.col("login").isNotNull(), F.struct("at", "login")), ignorenulls=True).over(later)
    found = open_.union(logins).withColumn("_next", next_login).where("login IS NULL")
    found = found.where(F.col("_next.at") - F.col("at") <= gap).select(F.col("_next.login").alias("userId"), "at")
    return known.union(found)


def user_sessions(rows: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """(userId, start, end) of each session of ``rows`` (userId, at); a new one starts ``gap_seconds`` or more after the row before."""
    gap = gap_seconds * MICROS

    def joined(spans: DataFrame, by: list[str]) -> DataFrame:
        order = Window.partitionBy(*by).orderBy("start", "end")
        begins = F.coalesce(F.col("start") - F.lag("end").over(order) >= gap, F.lit(True))
        numbered = spans.withColumn("_new", begins.cast("int")).withColumn("_session", F.sum("_new").over(order))
        return numbered.groupBy(*by, "_session").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("_session")

    spans = rows.select("userId", F.floor(F.col("at") / (CHUNK_SECONDS * MICROS)).alias("chunk"), F.col("at").alias("start"), F.col("at").alias("end"))
    return joined(joined(spans.distinct(), ["userId", "chunk"]).drop("chunk"), ["userId"])


def session_figures(sessions: DataFrame) -> DataFrame:
    """(userId, sessions, minutes): number of sessions and their mean length in whole minutes."""
    length = F.sum(F.col("end") - F.col("start"))
    return sessions.groupBy("userId").agg(F.count(F.lit(1)).alias("sessions"), length.alias("_length")).select(
        "userId", "sessions", F.expr(f"_length div (sessions * {60 * MICROS})").alias("minutes")
    )

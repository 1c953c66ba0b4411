"""The version of a record that was in force at a moment.

One key can own a large share of all rows (a shared guest account). Events and versions are therefore compared within short
stretches of time, and only the last version of each stretch is carried to the later ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRETCH = 3600 * 1_000_000


def in_force(events: DataFrame, versions: DataFrame, key: str, version: Column, stretch: int = STRETCH) -> DataFrame:
    """``events`` (``key``, ``at``, ...) with the greatest ``version`` of the same key whose ``at`` isn't later, or null, as ``version``.

    ``version`` is a struct of columns of ``versions`` that begins with ``at``. A version counts from its very time on.
    Events with a null key get none.
    """
    slot = F.floor(F.col("at") / stretch).alias("_slot")
    versions = versions.where(F.col(key).isNotNull()).select(key, slot, "at", version.alias("_version"), F.lit(None).alias("_event"))
    rows = events.select(key, slot, "at", F.lit(None).alias("_version"), F.struct(*events.columns).alias("_event")).union(versions)

    earlier = Window.partitionBy(key).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(key, "_slot").agg(F.max("_version").alias("_last"))
    carried = carried.select(key, "_slot", F.max("_last").over(earlier).alias("_carried")).where("_carried IS NOT NULL")

    until_now = Window.partitionBy(key, "_slot").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("_version", F.max("_version").over(until_now)).where("_event IS NOT NULL").join(carried, [key, "_slot"], "left")
    return found.select("_event.*", F.coalesce("_version", "_carried").alias("version"))

"""Tags for what users did lately, which lapse when the action isn't repeated.

Each micro-batch commits the last time of every user's tagged actions, and the greatest time seen so far comes from
the same rows. A tag is held while its action is less than ``KEPT_DAYS`` older than that time. Time thus moves on with every
committed batch, and tags lapse for users who don't return, too. A maximum doesn't depend on the order of rows, on repeats or on
how they were cut into batches, so late rows count by their own time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ruletag.operators.matching import exact_rule_values, new_tag_sets
from ruletag.operators.profiles import merged_profile
from ruletag.plans.store import VersionedTable
from ruletag.streaming.sinks import FOLD_EVERY, batch_committer, batch_versions, file_stream, start

LAST_ACTIONS = "last_actions"
KEPT_DAYS = 14


def last_actions(rows: DataFrame) -> DataFrame:
    """(userId, tag, ts): the last time of each; the row without user and tag has the time of the whole stream."""
    return rows.groupBy("userId", "tag").agg(F.max("ts").alias("ts"))


def held_tags(actions: DataFrame, kept_days: int = KEPT_DAYS) -> DataFrame:
    """Rows of ``actions`` whose tag has not lapsed, with the stream's own row."""
    now = actions.agg(F.max("ts")).scalar()
    return actions.where(F.col("ts") > now - F.make_dt_interval(F.lit(kept_days)))


def stream_activity(
    spark: SparkSession,
    rules: DataFrame,
    visits_path: str,
    visits_schema: StructType,
    table: VersionedTable,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    stream_name: str = "visits",
    fold_every: int = FOLD_EVERY,
) -> StreamingQuery | None:
    """Commit each batch's last actions (until caught up, or continuously with ``trigger``); ``rules`` (id, rule) name actions."""
    visits = file_stream(spark, visits_path, visits_schema, max_files_per_trigger).select("userId", "action", "ts")
    values = exact_rule_values(rules)

    def tagged(batch: DataFrame, batch_id: int) -> DataFrame:
        # The last time of each action is taken first: it leaves few rows to match.
        seen = batch.groupBy("userId", F.col("action").alias("_value")).agg(F.max("ts").alias("ts"))
        found = seen.join(values, "_value", "left").withColumn("_known", F.col("userId").isNotNull() & F.col("tag").isNotNull())
        user, tag = (F.when(F.col("_known"), F.col(c)).alias(c) for c in ("userId", "tag"))
        return last_actions(found.select(user, tag, "ts"))

    # Folding drops lapsed tags, so the table doesn't grow with the age of the stream.
    commit = batch_committer(table, stream_name, LAST_ACTIONS, tagged, lambda rows: held_tags(last_actions(rows)), fold_every)
    writer = visits.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint)
    return start(writer, trigger)


def profile_with_activity(table: VersionedTable, profile: DataFrame, stream_name: str = "visits") -> DataFrame:
    """The stored profile with the tags that are held after the last committed batch."""
    versions = batch_versions(table, stream_name)
    if not versions:
        return profile.select("userId", "tagsId")
    actions = last_actions(profile.sparkSession.read.parquet(*[c.path for c in versions]))
    held = held_tags(actions).where("userId IS NOT NULL")
    return merged_profile(profile, new_tag_sets(held.select("userId", "tag")))

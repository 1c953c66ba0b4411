"""Continuous upsert of per-user tag-set updates into the profile.

Updates (userId, tagsId) are read as a stream. Each micro-batch is checked (no null or
repeated userId within the batch, enforced inside the job) and committed once per batch
id. Reading the profile takes, per userId, the update of the latest committed batch and
upserts it into the initial profile, replacing tagsId whole (a null update overwrites).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ruletag.operators.profiles import checked_updates, upsert
from ruletag.plans.store import VersionedTable
from ruletag.streaming.sinks import FOLD_EVERY, batch_committer, batch_versions, file_stream, start

TAG_UPDATES = "tag_updates"


def latest_updates(updates: DataFrame) -> DataFrame:
    """Per user the update of the latest batch."""
    last = updates.groupBy("userId").agg(F.max(F.struct("_batch", "tagsId")).alias("_w"))
    return last.select("userId", F.col("_w.tagsId").alias("tagsId"), F.col("_w._batch").alias("_batch"))


def stream_profile_updates(
    spark: SparkSession,
    updates_path: str,
    updates_schema: StructType,
    table: VersionedTable,
    checkpoint: str,
    *,
    key_column: str = "id",
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    stream_name: str = "updates",
    fold_every: int = FOLD_EVERY,
) -> StreamingQuery | None:
    """Commit arriving updates as batch versions (until caught up, or continuously with ``trigger``)."""
    updates = file_stream(spark, updates_path, updates_schema, max_files_per_trigger).select(F.col(key_column).alias("userId"), "tagsId")

    def checked(batch: DataFrame, batch_id: int) -> DataFrame:
        return checked_updates(batch, "userId").withColumn("_batch", F.lit(batch_id).cast("bigint"))

    commit = batch_committer(table, stream_name, TAG_UPDATES, checked, latest_updates, fold_every)
    writer = updates.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint)
    return start(writer, trigger)


def profile_after_updates(table: VersionedTable, profile: DataFrame, stream_name: str = "updates") -> DataFrame:
    """The initial profile with every committed batch applied (latest batch wins per user)."""
    versions = batch_versions(table, stream_name)
    if not versions:
        return profile.select("userId", "tagsId")
    applied = profile.sparkSession.read.parquet(*[c.path for c in versions])
    winners = latest_updates(applied).select("userId", "tagsId")
    return upsert(profile.select("userId", "tagsId"), winners, "userId", ["tagsId"], validate=False)

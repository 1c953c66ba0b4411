"""Continuous keyed copy of user fields into a mirror table.

Documents are read as a stream. Each micro-batch is reduced to its latest document per
id (by ``modified``, then ``doc_id``) and committed as one version holding
(id, birthday, modified, doc_id). Reading the mirror folds all versions with the same
latest-wins rule and upserts the winners into the initial target, so a late document
older than one already applied never overwrites it and batch boundaries do not matter.
The per-id document time lives in the committed versions, which survive restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ruletag.operators.latest import latest_per_key
from ruletag.operators.profiles import upsert
from ruletag.plans.store import VersionedTable
from ruletag.streaming.sinks import FOLD_EVERY, batch_committer, batch_versions, file_stream, start

LATEST_DOCS = "latest_docs"
COPIED = ("id", "birthday", "modified", "doc_id")


def stream_keyed_copy(
    spark: SparkSession,
    docs_path: str,
    docs_schema: StructType,
    table: VersionedTable,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    stream_name: str = "docs",
    fold_every: int = FOLD_EVERY,
) -> StreamingQuery | None:
    """Copy arriving documents as latest-per-id versions (until caught up, or continuously with ``trigger``)."""
    docs = file_stream(spark, docs_path, docs_schema, max_files_per_trigger).select(*COPIED)

    def latest(batch: DataFrame, batch_id: int) -> DataFrame:
        return latest_per_key(batch, "id")

    commit = batch_committer(table, stream_name, LATEST_DOCS, latest, lambda rows: latest_per_key(rows, "id"), fold_every)
    writer = docs.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint)
    return start(writer, trigger)


def mirror_after_copy(table: VersionedTable, target: DataFrame, stream_name: str = "docs") -> DataFrame:
    """The initial target with every committed batch applied (latest document wins per id)."""
    versions = batch_versions(table, stream_name)
    spark = target.sparkSession
    if not versions:
        return target
    applied = spark.read.parquet(*[c.path for c in versions])
    winners = latest_per_key(applied, "id").select("id", "birthday")
    return upsert(target, winners, "id", ["birthday"], validate=False)

"""Continuous gender tagging of arriving user documents.

User documents are read as a file stream with the table's declared schema. Each
micro-batch is matched against the gender model's value rules and reduced to new tag
sets per user, which are committed as a tag-delta version of the profile (once per batch
id). Unusable documents (null id, or a code no rule matches) are written to a quarantine
folder per batch. Because merging is an add-only set union, the profile after any
sequence of batches — of any size, in any arrival order, with repeats, across restarts
from the checkpoint — equals one batch run over all documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ruletag.operators.matching import new_tag_sets
from ruletag.plans.models import GENDER, PreparedModel, TagModel, prepare, quarantine_for
from ruletag.plans.store import TAG_DELTA, ProfileStore, VersionedTable
from ruletag.streaming.sinks import batch_committer, batch_versions, file_stream, start

QUARANTINE = "quarantine"


def stream_model_tags(
    spark: SparkSession,
    model: TagModel,
    catalog: DataFrame,
    tables,
    docs_path: str,
    docs_schema: StructType,
    store: ProfileStore,
    checkpoint: str,
    quarantine_dir: str | None = None,
    *,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    stream_name: str = "docs",
) -> StreamingQuery | None:
    """Tag arriving documents into tag deltas of ``store``.

    By default every available file is processed and the call returns when done; with
    a ``trigger`` the stream keeps running and its query is returned. Restarting with the same ``checkpoint`` resumes after the last processed batch.
    Quarantined documents are committed per batch to a versioned table at
    ``quarantine_dir`` (read it with :func:`quarantined`).
    """
    prepared = prepare(spark, model, catalog, tables)
    d = prepared.descriptor
    rules = prepared.rules
    docs = file_stream(spark, docs_path, docs_schema, max_files_per_trigger).select(*d.fields)

    def tags_of(batch: DataFrame, batch_id: int) -> DataFrame:
        return new_tag_sets(model.matcher(batch, rules, d))

    commit_tags = batch_committer(store, stream_name, TAG_DELTA, tags_of)

    def held_of(batch: DataFrame, batch_id: int) -> DataFrame:
        return quarantine_for(PreparedModel(model, d, rules, batch))

    commit_held = None
    if quarantine_dir is not None:
        commit_held = batch_committer(VersionedTable(spark, quarantine_dir), stream_name, QUARANTINE, held_of)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # a few narrow columns, read for both tables
        if commit_held is not None:
            commit_held(batch, batch_id)
        commit_tags(batch, batch_id)
        batch.unpersist()

    writer = (
        docs.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
    )
    return start(writer, trigger)


def stream_gender_tags(spark, catalog, tables, docs_path, docs_schema, store, checkpoint, quarantine_dir=None, **kw):
    """:func:`stream_model_tags` for the gender model."""
    return stream_model_tags(spark, GENDER, catalog, tables, docs_path, docs_schema, store, checkpoint, quarantine_dir, **kw)


def quarantined(spark: SparkSession, quarantine_dir: str, stream_name: str = "docs") -> DataFrame | None:
    """All quarantined documents of committed batches (None before the first batch)."""
    versions = batch_versions(VersionedTable(spark, quarantine_dir), stream_name)
    if not versions:
        return None
    return spark.read.parquet(*[c.path for c in versions])

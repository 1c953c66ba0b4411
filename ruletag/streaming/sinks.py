"""Exactly-once batch sinks for ``foreachBatch``.

Structured Streaming may replay a micro-batch after a failure with the same batch id.
Each batch is committed as one version of a :class:`~ruletag.plans.store.VersionedTable`
whose metadata records the stream name and batch id; a replayed batch that is already
committed is skipped, so every batch lands exactly once. Versions hold only the batch's own rows;
every ``FOLD_EVERY`` batches they are folded into one, so a reader has few of them to combine.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ruletag.plans.store import VersionedTable


FOLD_EVERY = 50


def batch_committer(
    table: VersionedTable,
    stream: str,
    kind: str,
    transform: Callable[[DataFrame, int], DataFrame],
    fold: Callable[[DataFrame], DataFrame] | None = None,
    fold_every: int = FOLD_EVERY,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing ``transform(batch, batch_id)`` once per batch id.

    The committed batch ids are read from the table once, when the first batch arrives
    (which covers a batch replayed after a restart), and then tracked in memory, so a
    long-running stream does not re-read its markers for every batch.

    ``fold`` reduces the rows of several versions to one version that stands for all of them.
    """
    committed: set | None = None
    unfolded = 0

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal committed, unfolded
        if committed is None:
            unfolded = len(batch_versions(table, stream))
            committed = {c.meta.get("batch") for c in table.commits() if c.meta.get("stream") == stream}
        if batch_id in committed:
            return
        table.commit(transform(batch, batch_id), kind, {"stream": stream, "batch": batch_id})
        committed.add(batch_id)
        unfolded += 1
        if fold is not None and unfolded >= fold_every:
            rows = batch.sparkSession.read.parquet(*[c.path for c in batch_versions(table, stream)])
            table.commit(fold(rows), kind, {"stream": stream, "batch": batch_id, "folded": True})
            unfolded = 1

    return commit_batch


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything available, re-raising failures."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def start(writer, trigger: dict | None) -> StreamingQuery | None:
    """Start a stream writer.

    With no ``trigger`` the stream processes everything available and stops (the call
    waits and returns None); otherwise it runs with the given trigger, for example
    ``{"processingTime": "1 minute"}``, and the running query is returned.
    """
    if trigger is None:
        run_until_caught_up(writer.trigger(availableNow=True).start())
        return None
    return writer.trigger(**trigger).start()


def batch_versions(table: VersionedTable, stream: str) -> list:
    """Versions that hold all committed batches of one stream: the last folded one and those after it."""
    versions = [c for c in table.commits() if c.meta.get("stream") == stream]
    folded = [i for i, c in enumerate(versions) if c.meta.get("folded")]
    return versions[folded[-1] :] if folded else versions


def file_stream(spark, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a table location, whether a folder of files or one file.

    A file stream watches a folder; a table stored as one file is watched through its
    folder with a filter on its file name.
    """
    from ruletag.plans import files

    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if files.is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)

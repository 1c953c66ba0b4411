"""Streams over several files and restarts end where one batch run ends."""

import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ruletag import jobs
from ruletag.plans.store import ProfileStore, VersionedTable
from ruletag.sources.tables import ParquetTables
from ruletag.streaming.gender_tagging import stream_gender_tags
from ruletag.streaming.keyed_copy import mirror_after_copy, stream_keyed_copy
from ruletag.streaming.profile_upsert import profile_after_updates, stream_profile_updates


def _split_copy(spark, path, parts, order_col=None):
    """The table rewritten as several files, in a shuffled arrival order."""
    out = tempfile.mkdtemp(prefix="ruletag-stream-") + "/t"
    df = spark.read.parquet(path)
    df.repartition(parts, F.xxhash64(*df.columns)).write.parquet(out)
    return out, df.schema


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_gender_stream_many_batches_with_restart(spark, sf001):
    tables = ParquetTables(sf001)
    docs_dir, schema = _split_copy(spark, tables.path("user_docs"), 6)
    work = tempfile.mkdtemp(prefix="ruletag-stream-")
    store = ProfileStore(spark, f"{work}/profile", base=tables.path("user_profile"))
    catalog = spark.read.parquet(tables.path("tag_catalog"))
    stream_gender_tags(spark, catalog, tables, docs_dir, schema, store, f"{work}/cp", f"{work}/q", max_files_per_trigger=2)
    first = len(store.commits())
    stream_gender_tags(spark, catalog, tables, docs_dir, schema, store, f"{work}/cp", f"{work}/q", max_files_per_trigger=2)
    assert len(store.commits()) == first >= 3  # restart applies no batch twice
    assert _rows(store.current()) == _rows(jobs.gender_model(spark, sf001))


def test_keyed_copy_stream_late_rows_lose(spark, sf001):
    tables = ParquetTables(sf001)
    docs_dir, schema = _split_copy(spark, tables.path("user_docs"), 5)
    work = tempfile.mkdtemp(prefix="ruletag-stream-")
    table = VersionedTable(spark, f"{work}/copies")
    stream_keyed_copy(spark, docs_dir, schema, table, f"{work}/cp", max_files_per_trigger=1)
    got = mirror_after_copy(table, spark.read.parquet(tables.path("user_mirror")))
    assert _rows(got) == _rows(jobs.keyed_copy(spark, sf001))


def test_profile_upsert_stream(spark, sf001):
    tables = ParquetTables(sf001)
    upd_dir, schema = _split_copy(spark, tables.path("user_mirror"), 4)
    work = tempfile.mkdtemp(prefix="ruletag-stream-")
    table = VersionedTable(spark, f"{work}/updates")
    stream_profile_updates(spark, upd_dir, schema, table, f"{work}/cp", max_files_per_trigger=1)
    stream_profile_updates(spark, upd_dir, schema, table, f"{work}/cp", max_files_per_trigger=1)
    got = profile_after_updates(table, spark.read.parquet(tables.path("user_profile")))
    assert _rows(got) == _rows(jobs.profile_upsert(spark, sf001))


def test_gender_stream_quarantine_matches_batch(spark, sf001):
    from ruletag.plans.models import GENDER, prepare, quarantine_for
    from ruletag.streaming.gender_tagging import quarantined

    tables = ParquetTables(sf001)
    docs_dir, schema = _split_copy(spark, tables.path("user_docs"), 3)
    work = tempfile.mkdtemp(prefix="ruletag-stream-")
    store = ProfileStore(spark, f"{work}/profile", base=tables.path("user_profile"))
    catalog = spark.read.parquet(tables.path("tag_catalog"))
    stream_gender_tags(spark, catalog, tables, docs_dir, schema, store, f"{work}/cp", f"{work}/q", max_files_per_trigger=1)
    held = quarantined(spark, f"{work}/q")
    batch = quarantine_for(prepare(spark, GENDER, catalog, tables))
    assert _rows(held.select("id", "gender", "reasons")) == _rows(batch.select("id", "gender", "reasons"))


def test_continuous_trigger_returns_running_query(spark, sf001):
    tables = ParquetTables(sf001)
    work = tempfile.mkdtemp(prefix="ruletag-stream-")
    table = VersionedTable(spark, f"{work}/copies")
    docs = tables.path("user_docs")
    query = stream_keyed_copy(spark, docs, spark.read.parquet(docs).schema, table, f"{work}/cp",
                              trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = mirror_after_copy(table, spark.read.parquet(tables.path("user_mirror")))
    assert _rows(got) == _rows(jobs.keyed_copy(spark, sf001))


@pytest.mark.parametrize("stream, read, source, target, job", [
    (stream_keyed_copy, mirror_after_copy, "user_docs", "user_mirror", jobs.keyed_copy),
    (stream_profile_updates, profile_after_updates, "user_mirror", "user_profile", jobs.profile_upsert),
])
def test_stream_stopped_while_committing_resumes_and_folds(spark, sf001, stream, read, source, target, job):
    tables = ParquetTables(sf001)
    folder, schema = _split_copy(spark, tables.path(source), 5)
    work = tempfile.mkdtemp(prefix="ruletag-stream-")
    stops = [3, 4]  # the third version is a batch, the fourth a batch or a fold

    def stop(version, meta):
        if stops and version == stops[0]:
            stops.pop(0)
            raise RuntimeError("stopped after the data was written")

    for _ in range(2):
        table = VersionedTable(spark, f"{work}/versions")
        table.before_publish = stop
        with pytest.raises(StreamingQueryException):
            stream(spark, folder, schema, table, f"{work}/cp", max_files_per_trigger=1, fold_every=3)
    table = VersionedTable(spark, f"{work}/versions")
    stream(spark, folder, schema, table, f"{work}/cp", max_files_per_trigger=1, fold_every=3)
    assert {c.meta["batch"] for c in table.commits()} == set(range(5)) and any(c.meta.get("folded") for c in table.commits())
    assert _rows(read(table, spark.read.parquet(tables.path(target)))) == _rows(job(spark, sf001))

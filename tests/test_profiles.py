"""Upserts, the versioned profile store, first runs and restarts."""

import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ruletag import jobs
from ruletag.operators.catalog_checks import catalog_validation, model_problems
from ruletag.operators.profiles import upsert
from ruletag.plans.models import CATALOG_RUN, GENDER, prepare, run_catalog, run_model
from ruletag.plans.store import ProfileStore
from ruletag.sources.catalog import model_rule
from ruletag.sources.tables import ParquetTables


def scratch():
    return tempfile.mkdtemp(prefix="ruletag-test-")


def test_upsert_insert_update_keep(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "id bigint, birthday string, tagsId string")
    updates = spark.createDataFrame([(2, None), (3, "c")], "id bigint, birthday string")
    rows = {r["id"]: tuple(r) for r in upsert(target, updates, "id", ["birthday"]).collect()}
    assert rows == {1: (1, "a", "x"), 2: (2, None, "y"), 3: (3, "c", None)}
    again = upsert(upsert(target, updates, "id", ["birthday"]), updates, "id", ["birthday"])
    assert {r["id"]: tuple(r) for r in again.collect()} == rows


@pytest.mark.parametrize("bad", [[(2, "x"), (2, "y")], [(None, "x")]])
def test_upsert_rejects_bad_keys(spark, bad):
    target = spark.createDataFrame([(1, "a")], "userId bigint, tagsId string")
    updates = spark.createDataFrame(bad, "userId bigint, tagsId string")
    with pytest.raises(PySparkException):
        upsert(target, updates, "userId", ["tagsId"]).collect()


def test_model_rule_missing_fails(spark, sf001):
    catalog = spark.read.parquet(f"{sf001}/tag_catalog.parquet")
    assert [tuple(r) for r in model_rule(catalog, 14).collect()][0][0] == 14
    with pytest.raises(PySparkException):
        model_rule(catalog, 123456).collect()


def test_one_model_check_agrees_with_catalog_validation(spark, odd):
    catalog = spark.read.parquet(f"{odd}/tag_catalog.parquet")
    full = {r["id"]: list(r["problems"]) for r in catalog_validation(catalog).where(F.col("kind") == "model").collect()}
    for model_id, problems in full.items():
        assert model_problems(catalog, model_id) == problems, model_id


def test_bootstrap_absent_vs_unreadable(spark, sf001):
    root = scratch()
    catalog = spark.read.parquet(f"{sf001}/tag_catalog.parquet")
    store = ProfileStore(spark, f"{root}/store", base=f"{root}/absent")
    out = run_model(spark, GENDER, catalog, ParquetTables(sf001), store).profile
    assert out.count() == spark.read.parquet(f"{sf001}/user_docs.parquet").where("id is not null").select("id").distinct().count()
    # A profile folder holding something that is not a table must stop the run.
    broken = f"{root}/broken"
    os.makedirs(broken)
    with open(f"{broken}/part-0.parquet", "w") as fh:
        fh.write("not parquet")
    bad_store = ProfileStore(spark, f"{root}/store2", base=broken)
    with pytest.raises(Exception):
        run_model(spark, GENDER, catalog, ParquetTables(sf001), bad_store).profile.collect()
    assert bad_store.commits() == []


def test_rerun_changes_nothing(spark, sf001):
    catalog = spark.read.parquet(f"{sf001}/tag_catalog.parquet")
    root = scratch()
    store = ProfileStore(spark, root, base=f"{sf001}/user_profile.parquet")
    first = run_model(spark, GENDER, catalog, ParquetTables(sf001), store).profile
    first_rows = sorted(map(tuple, first.collect()), key=str)
    second = run_model(spark, GENDER, catalog, ParquetTables(sf001), store).profile
    assert sorted(map(tuple, second.collect()), key=str) == first_rows
    assert [c.version for c in store.commits()] == [1, 2]


def test_model_order_does_not_matter(spark, sf001):
    catalog = spark.read.parquet(f"{sf001}/tag_catalog.parquet")
    base = f"{sf001}/user_profile.parquet"
    a, _ = run_catalog(spark, catalog, ParquetTables(sf001), ProfileStore(spark, scratch(), base), "r", CATALOG_RUN)
    b, report = run_catalog(spark, catalog, ParquetTables(sf001), ProfileStore(spark, scratch(), base), "r", tuple(reversed(CATALOG_RUN)))
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    rejected = [r for r in report if r["status"] == "rejected"]
    assert [r["model_id"] for r in rejected] == [25] and rejected[0]["problems"] == ["duplicate_values"]


def test_interrupted_run_equals_uninterrupted(spark, sf001):
    full = sorted(map(tuple, jobs.catalog_run_all(spark, sf001).collect()), key=str)
    stops = (("delta", 4), ("publish", 14), ("delta", 30), ("publish", -1))
    resumed = jobs.interrupted_catalog_run(spark, sf001, stops=stops)
    assert sorted(map(tuple, resumed.collect()), key=str) == full


def test_source_scan_rejects_invalid_descriptor(spark, sf001):
    from ruletag.plans.models import ModelRejected, TagModel, exact_matcher

    from ruletag.sources.descriptors import source_descriptors

    catalog = spark.read.parquet(f"{sf001}/tag_catalog.parquet")
    invalid = [r["id"] for r in source_descriptors(catalog).where(~F.col("valid")).collect()]
    assert invalid
    for model_id in invalid:
        with pytest.raises(ModelRejected) as rejected:
            prepare(spark, TagModel(model_id, exact_matcher), catalog, ParquetTables(sf001))
        assert "bad_descriptor" in rejected.value.problems


def test_scan_missing_only_when_absent(spark, sf001):
    from ruletag.sources.descriptors import SourceDescriptor
    from ruletag.sources.tables import read_source

    root = scratch()
    os.makedirs(f"{root}/broken.parquet")
    with open(f"{root}/broken.parquet/part-0.parquet", "w") as fh:
        fh.write("not parquet")
    d = SourceDescriptor(1, "t", "n", "broken", "_doc", "broken", ("id", "birthday"))
    with pytest.raises(Exception):
        read_source(spark, d, ParquetTables(root), missing_ok=True, schema=jobs.ARCHIVED_SCHEMA).collect()
    gone = SourceDescriptor(1, "t", "n", "gone", "_doc", "gone", ("id", "birthday"))
    empty = read_source(spark, gone, ParquetTables(root), missing_ok=True, schema=jobs.ARCHIVED_SCHEMA)
    assert empty.count() == 0 and empty.columns == ["id", "birthday"]


def test_tree_paths_deep_chain_and_broken_link(spark):
    from ruletag.operators.catalog_checks import tag_tree_paths

    # A chain of depth 11 (more than the checkpoint interval), a second root and a row
    # whose parent is missing; names are generated.
    rows = [(1, "n1", None)] + [(i, f"n{i}", i - 1) for i in range(2, 12)] + [(20, "root2", None), (21, "x", 99), (22, "y", 21)]
    catalog = spark.createDataFrame(rows, "id bigint, name string, pid bigint")
    got = {r["id"]: (r["path"], r["depth"]) for r in tag_tree_paths(catalog, checkpoint_every=2).collect()}
    assert got[11] == (" / ".join(f"n{i}" for i in range(1, 12)), 11)
    assert got[1] == ("n1", 1) and got[20] == ("root2", 1)
    assert got[21] == (None, None) and got[22] == (None, None)


def test_bucketed_snapshots_merge_without_shuffling_the_profile(spark, sf001):
    from ruletag.operators.profiles import merged_profile

    catalog = spark.read.parquet(f"{sf001}/tag_catalog.parquet")
    tables = ParquetTables(sf001)
    plain = ProfileStore(spark, scratch(), base=f"{sf001}/user_profile.parquet")
    bucketed = ProfileStore(spark, scratch(), base=f"{sf001}/user_profile.parquet", buckets=8)
    for store in (plain, bucketed):
        run_model(spark, GENDER, catalog, tables, store)
    first = bucketed.commits()[-1]
    spark.sql(f"DROP TABLE {first.meta['table']}")  # as in a new session: registered again from its folder
    merged = merged_profile(bucketed.current(), prepare(spark, GENDER, catalog, tables).new_sets())
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan
    lines = plan.splitlines()
    scans = [i for i, line in enumerate(lines) if "ruletag_profile_" in line and "FileScan" in line]
    assert scans
    for i in scans:  # the operator right above the profile scan is not a shuffle
        assert "Exchange" not in lines[i - 1]
    a = run_model(spark, GENDER, catalog, tables, plain).profile
    b = run_model(spark, GENDER, catalog, tables, bucketed).profile
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_delta_runs_then_compaction_equal_snapshot_runs(spark, sf001):
    from ruletag.plans.models import AGE_BAND, REGISTER_COHORT

    catalog = spark.read.parquet(f"{sf001}/tag_catalog.parquet")
    tables = ParquetTables(sf001)
    base = f"{sf001}/user_profile.parquet"
    snap, delta = ProfileStore(spark, scratch(), base), ProfileStore(spark, scratch(), base)
    for model in (GENDER, AGE_BAND, REGISTER_COHORT):
        expected = run_model(spark, model, catalog, tables, snap).profile
        got = run_model(spark, model, catalog, tables, delta, as_delta=True).profile
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    commit = delta.compact({"step": "compact"})
    assert [c.kind for c in delta.commits()] == ["tag_delta"] * 3 + ["snapshot"]
    assert sorted(map(tuple, delta.read_commit(commit).collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_failed_write_leaves_previous_version_current(spark, sf001):
    store = ProfileStore(spark, scratch(), base=f"{sf001}/user_profile.parquet")
    good = spark.read.parquet(f"{sf001}/user_profile.parquet")
    store.commit_snapshot(good, {"step": "first"})
    before = sorted(map(tuple, store.current().collect()), key=str)
    failing = good.withColumn("tagsId", F.when(F.col("userId") > 0, F.raise_error(F.lit("stop"))).otherwise(F.col("tagsId")))
    with pytest.raises(Exception):
        store.commit_snapshot(failing, {"step": "second"})
    assert [c.meta["step"] for c in store.commits()] == ["first"]
    assert sorted(map(tuple, store.current().collect()), key=str) == before


def test_bucketed_version_retry_after_failed_publish(spark, sf001):
    store = ProfileStore(spark, scratch(), base=f"{sf001}/user_profile.parquet", buckets=4)
    profile = spark.read.parquet(f"{sf001}/user_profile.parquet")

    def crash(version, meta):
        raise RuntimeError("stopped before commit")

    store.before_publish = crash
    with pytest.raises(RuntimeError):
        store.commit_snapshot(profile)
    store.before_publish = None
    commit = store.commit_snapshot(profile)  # same version number, new attempt
    assert commit.version == 1 and store.read_commit(commit).count() == profile.count()


def test_version_diff_equals_run_diff(spark, sf001):
    catalog = spark.read.parquet(f"{sf001}/tag_catalog.parquet")
    store = ProfileStore(spark, scratch(), base=f"{sf001}/user_profile.parquet")
    run_model(spark, GENDER, catalog, ParquetTables(sf001), store)
    got = sorted(map(tuple, store.diff(0, 1).collect()), key=str)
    assert got == sorted(map(tuple, jobs.profile_run_diff(spark, sf001).collect()), key=str)
    assert all(not removed for _, _, removed in got)  # merging only adds

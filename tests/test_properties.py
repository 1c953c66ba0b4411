"""Properties that hold for every profile-producing job."""

import pytest
from pyspark.sql import functions as F

from ruletag import jobs
from ruletag.operators.latest import latest_per_key
from ruletag.operators.profiles import merged_profile
from ruletag.plans.models import GENDER, prepare
from ruletag.sources.tables import ParquetTables

PROFILE_JOBS = ["gender_model", "age_model", "age_model_merged", "policy_age_model", "register_cohort_model",
                "custom_tag_model", "profile_bootstrap", "gender_model_latest", "profile_upsert", "catalog_run_all"]


@pytest.mark.parametrize("name", PROFILE_JOBS)
def test_profile_keys_stay_unique(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    counts = df.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("userId").alias("d"),
                    F.count_if(F.col("userId").isNull()).alias("nulls")).first()
    assert counts["n"] == counts["d"] and counts["nulls"] == 0


def test_partitioning_changes_nothing(spark, sf001):
    tables = ParquetTables(sf001)
    catalog = spark.read.parquet(tables.path("tag_catalog"))
    p = prepare(spark, GENDER, catalog, tables)
    profile = spark.read.parquet(tables.path("user_profile"))
    a = merged_profile(profile, p.new_sets())
    p.source = p.source.repartition(13)
    b = merged_profile(profile.repartition(5), p.new_sets())
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_latest_ignores_arrival_order_and_repeats(spark, odd):
    docs = spark.read.parquet(f"{odd}/user_docs.parquet")
    a = latest_per_key(docs, "id")
    b = latest_per_key(docs.unionByName(docs).repartition(9, F.rand(3)), "id")
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


@pytest.mark.parametrize("name", ["gender_inference", "user_segments", "model_coverage", "stale_gender_tags"])
def test_odd_rows_run(spark, odd, name):
    assert getattr(jobs, name)(spark, odd).count() >= 0

"""Approximate counts and mined tags meet their accuracy bounds."""

from pyspark.sql import functions as F

from ruletag import jobs
from ruletag.operators.latest import latest_per_key
from ruletag.operators.mining import demographic_segments, infer_gender


def test_approx_counts_within_bound(spark, sf001):
    exact = {r["tag_id"]: r["users"] for r in jobs.tag_user_counts(spark, sf001).collect()}
    approx = {r["tag_id"]: r["users_est"] for r in jobs.tag_user_counts_approx(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for tag, n in exact.items():
        if n < 100:
            assert approx[tag] == n, tag
        else:
            assert abs(approx[tag] - n) <= 0.1 * n, tag


def test_approx_counts_do_not_depend_on_partitioning(spark, sf001):
    from ruletag.operators.reports import tag_user_counts_approx

    profile = spark.read.parquet(f"{sf001}/user_profile.parquet")
    a = {r[0]: r[1] for r in tag_user_counts_approx(profile).collect()}
    b = {r[0]: r[1] for r in tag_user_counts_approx(profile.repartition(7)).collect()}
    for tag in a:
        assert abs(a[tag] - b[tag]) <= 0.1 * max(a[tag], 1)


def test_gender_inference_holdout_accuracy(spark, sf001):
    latest = latest_per_key(spark.read.parquet(f"{sf001}/user_docs.parquet"), "id")
    result = infer_gender(latest)
    assert result.holdout_size > 100
    assert result.holdout_accuracy >= 0.75
    preds = result.predictions
    unknown = latest.where((F.col("id") != 1) & (F.col("gender").isNull() | F.col("gender").isin(0, 3))).count()
    assert preds.count() == unknown
    bad = preds.where(~F.col("predicted_gender").isin(1, 2) | (F.col("confidence") < 0) | (F.col("confidence") > 1))
    assert bad.count() == 0


def test_segments_cover_every_user_once(spark, sf001):
    latest = latest_per_key(spark.read.parquet(f"{sf001}/user_docs.parquet"), "id")
    seg = demographic_segments(latest, k=5)
    assert seg.count() == latest.count() == seg.select("userId").distinct().count()
    assert seg.where((F.col("segment") < 0) | (F.col("segment") >= 5)).count() == 0

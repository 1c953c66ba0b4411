"""Document changes applied in one run and in several give the same profile."""

from pyspark.sql import functions as F

from ruletag.jobs import incremental_refresh, keyed_copy_updates
from ruletag.operators.sessions import user_sessions
from ruletag.plans import incremental
from ruletag.plans.incremental import apply_changes
from ruletag.plans.store import ProfileStore
from tests.rows import diff, spark_rows


def tables(spark, folder, *names):
    return [spark.read.parquet(f"{folder}/{n}.parquet") for n in names]


def test_several_runs_equal_one(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "MOST_TABLES", 3)  # so that state tables are folded, too
    catalog, docs, changes = tables(spark, sf001, "tag_catalog", "user_docs", "doc_changes")
    store = ProfileStore(spark, f"{tmp_path}/profile", base=f"{sf001}/user_profile.parquet")
    last = changes.agg(F.max("change_id")).first()[0]
    for part in (0.2, 0.5, 0.5, 1):  # the third run finds nothing new
        commit = apply_changes(spark, catalog, docs, changes.where(F.col("change_id") <= part * last), store)
    assert commit.meta["last_change"] == last and len(commit.meta["supports"]) <= 3
    expected, got = spark_rows(incremental_refresh(spark, sf001)), spark_rows(store.read_commit(commit))
    assert got == expected, diff(expected, got)


def test_tag_stays_until_its_last_document_goes(spark, tmp_path):
    # Made-up catalog, documents and changes: user 7 has two documents with gender 1.
    descriptor = "inType=x##esNodes=x##esIndex=d##esType=x##selectFields=id,"
    rules = [(4, descriptor + "gender", 3, 4), (14, descriptor + "birthday", 3, 4), (5, "1", 4, 5), (6, "2", 4, 5), (15, "19800101-19891231", 14, 5)]
    catalog = spark.createDataFrame(rules, "id long, rule string, pid long, level int").withColumn("name", F.lit("x")).withColumn("state", F.lit(1))
    docs = spark.createDataFrame([("a", 7, 1, "1985-02-03"), ("b", 7, 1, None)], "doc_id string, id long, gender int, birthday string")
    feed = [(1, "a", "delete", None, None), (2, "b", "delete", None, None), (3, "c", "upsert", 8, 2), (4, "c", "other", 9, 1)]
    changes = spark.createDataFrame([(*row, None) for row in feed], "change_id long, doc_id string, op string, id long, gender int, birthday string")
    spark.createDataFrame([(7, "99, 15,5"), (1, " 5")], "userId long, tagsId string").write.parquet(f"{tmp_path}/base")
    store = ProfileStore(spark, f"{tmp_path}/profile", base=f"{tmp_path}/base")
    seen = []
    for last in (1, 2, 4):
        profile = store.read_commit(apply_changes(spark, catalog, docs, changes.where(F.col("change_id") <= last), store))
        seen.append({r.userId: r.tagsId for r in profile.collect()})
    assert seen == [{7: "5,99", 1: " 5"}, {7: "99", 1: " 5"}, {7: "99", 1: " 5", 8: "6"}]


def test_sessions_across_days(spark):
    minute = 60 * 1_000_000
    times = [0, 29, 59, 1430, 1445, 1474, 1504]
    rows = spark.createDataFrame([(1, t * minute) for t in times] * 2, "userId long, at long")
    found = sorted((r.start // minute, r.end // minute) for r in user_sessions(rows).collect())
    assert found == [(0, 29), (59, 59), (1430, 1474), (1504, 1504)]


def test_copy_from_an_absent_source_changes_nothing(spark, tmp_path):
    assert keyed_copy_updates(spark, f"{tmp_path}/gone.parquet").count() == 0

"""Keeping model tags right from a feed of document changes.

A tag stays as long as a document supports it. The number of documents behind each (user, tag) pair is kept beside the
profile, so a run reads the documents that changed, takes away what they supported before and adds what they
support now. All documents are matched in the first run only.

Each profile version names the last change applied and the state tables it rests on, in its commit marker. A
run that stops early leaves no marker, and the next one starts from the last good version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruletag.operators.refresh import refreshed_profile
from ruletag.plans.models import AGE_BAND, GENDER, TagModel
from ruletag.plans.store import Commit, ProfileStore
from ruletag.plans.workspace import new_work_dir
from ruletag.sources.catalog import value_rules
from ruletag.sources.descriptors import descriptor_for

#: State tables that are read together before they are folded into one.
MOST_TABLES = 20
SOURCE = "documents"


def document_supports(docs: DataFrame, catalog: DataFrame, models: Sequence[TagModel], sign: int = 1) -> DataFrame:
    """(userId, tag, n): ``sign`` times the number of documents that give each user each tag."""
    found = None
    for model in models:
        own = model.matcher(docs, value_rules(catalog, model.model_id), descriptor_for(catalog, model.model_id)).select("userId", "tag")
        found = own if found is None else found.union(own)
    return found.where("tag IS NOT NULL").groupBy("userId", "tag").agg((sign * F.count(F.lit(1))).alias("n"))


def _summed(supports: DataFrame) -> DataFrame:
    return supports.groupBy("userId", "tag").agg(F.sum("n").alias("n")).where("n != 0")


def _latest(states: DataFrame) -> DataFrame:
    """The last known state of each changed document."""
    rest = [c for c in states.columns if c not in ("doc_id", "change_id")]
    return states.groupBy("doc_id").agg(F.max(F.struct("change_id", *rest)).alias("_s")).select("doc_id", "_s.*")


def apply_changes(
    spark: SparkSession,
    catalog: DataFrame,
    docs: DataFrame,
    changes: DataFrame,
    store: ProfileStore,
    models: Sequence[TagModel] = (GENDER, AGE_BAND),
) -> Commit:
    """Commit the profile after all ``changes`` (change_id, doc_id, op and the document's fields) not applied yet.

    ``docs`` is the table of documents as it was before the first change ever applied. An ``upsert`` sets a document's fields, a
    ``delete`` removes it, and other operations do nothing. A touched user, one who had or gets a changed document, loses the
    models' tags that no document supports any more and keeps all others; untouched users keep their stored text.
    """
    known = next((c.meta for c in reversed(store.commits()) if "last_change" in c.meta), {"last_change": None, "supports": [], "states": []})
    fields = list(dict.fromkeys(f for m in models for f in descriptor_for(catalog, m.model_id).fields))
    key = descriptor_for(catalog, models[0].model_id).key_field
    work = new_work_dir(spark, "document-changes")
    docs = docs.select("doc_id", *fields)

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    feed = changes.where(F.col("op").isin("upsert", "delete")).select("change_id", "doc_id", "op", *fields)
    if known["last_change"] is not None:
        feed = feed.where(F.col("change_id") > known["last_change"])
    feed = saved(feed, "feed")
    now = saved(_latest(feed), "states")
    changed = now.select("doc_id")

    before = docs.join(changed, "doc_id", "left_semi")
    if known["states"]:
        states = _latest(spark.read.parquet(*known["states"])).join(changed, "doc_id", "left_semi")
        before = before.join(states, "doc_id", "left_anti").union(states.where("op = 'upsert'").select("doc_id", *fields))
    before = saved(before, "before")
    supports = known["supports"]
    if not supports:
        saved(document_supports(docs, catalog, models), "all-supports")
        supports = [f"{work}/all-supports"]
    difference = document_supports(now.where("op = 'upsert'"), catalog, models).union(document_supports(before, catalog, models, -1))
    saved(_summed(difference), "supports")

    touched = before.select(key).union(feed.where("op = 'upsert'").select(key)).where(F.col(key).isNotNull())
    touched = saved(touched.select(F.col(key).cast("bigint").alias("userId")).distinct(), "touched")
    supports, states = [*supports, f"{work}/supports"], [*known["states"], f"{work}/states"]
    matches = _summed(spark.read.parquet(*supports).join(touched, "userId", "left_semi")).select("userId", "tag")
    owned = catalog.where(F.col("pid").isin([m.model_id for m in models])).select(F.col("id").cast("string").alias("tag"), F.lit(SOURCE).alias("source"))
    present = touched.select("userId", F.lit(SOURCE).alias("source"), F.lit(True).alias("listed"))
    if len(supports) > MOST_TABLES:
        saved(_summed(spark.read.parquet(*supports)), "all-supports")
        saved(_latest(spark.read.parquet(*states)), "all-states")
        supports, states = [f"{work}/all-supports"], [f"{work}/all-states"]
    last = feed.agg(F.max("change_id")).first()[0]
    meta = {"last_change": known["last_change"] if last is None else last, "supports": supports, "states": states}
    return store.commit_snapshot(refreshed_profile(store.current(), matches, owned, present), meta)

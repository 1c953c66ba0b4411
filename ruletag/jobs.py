"""Runnable jobs over a folder of tables.

Each job takes a SparkSession and the folder holding the tables (``<folder>/<table>.parquet``:
tag_catalog, user_docs, user_profile and others that the job names) and returns a
DataFrame. Jobs that write (profile runs, upserts, copies) write to a fresh folder under
the session's checkpoint directory, never over their inputs, and return what they read
back from the committed result.
"""

from __future__ import annotations

import json
import logging

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ruletag.functions.dates import date_key as date_key_expr
from ruletag.functions.tags import tag_text
from ruletag.functions.text import increment_age as increment_age_expr
from ruletag.functions.text import name_length as name_length_expr
from ruletag.functions.text import upper_name as upper_name_expr
from ruletag.operators import catalog_checks, reports
from ruletag.operators.audiences import audience_members, contact_list
from ruletag.operators.history import in_force
from ruletag.operators.lapse import AHEAD_DAYS, DAY, lapse_risks, risk_quality, stayed_away
from ruletag.operators.latest import latest_per_key
from ruletag.operators.linkage import clean_person, link_people
from ruletag.operators.literal import literal_frame
from ruletag.operators.mining import CODE_COLUMNS, GUEST_ID, cohort_segments, demographic_segments, infer_gender
from ruletag.operators.matching import (
    distinct_matches,
    exact_matches,
    matches_with_unmatched,
    new_tag_sets,
    number_matches,
    range_matches,
)
from ruletag.operators.paths import session_actions, shared_paths
from ruletag.operators.people import connected, device_links, person_tags
from ruletag.operators.profiles import (
    holding_all,
    merged_profile,
    normalized_profile,
    seen_users_merge,
    tag_set_diff,
    upsert,
)
from ruletag.operators.profiles import profile_tags_long as profile_tags_long_op
from ruletag.operators.refresh import refreshed_profile
from ruletag.operators.sessions import microseconds, session_figures, user_sessions, with_later_login
from ruletag.operators.tag_sets import frequent_tag_sets as frequent_tag_sets_op
from ruletag.plans import files
from ruletag.plans.incremental import apply_changes
from ruletag.plans.models import (
    AGE_BAND,
    AGE_BAND_REPLACE,
    CATALOG_RUN,
    CLIENT_GENDER,
    GENDER,
    JOB,
    JOB_GROUP,
    POLICY_AGE,
    REGISTER_COHORT,
    VIP_LEVEL,
    TagModel,
    prepare,
    quarantine_for,
    run_catalog,
    run_model,
)
from ruletag.plans.store import ProfileStore, VersionedTable
from ruletag.plans.workspace import new_work_dir
from ruletag.sources import catalog as catalog_src
from ruletag.sources.descriptors import descriptor_for
from ruletag.sources.descriptors import source_descriptors as source_descriptors_op
from ruletag.sources.tables import CatalogTables, ParquetTables, is_missing_path, read_source
from ruletag.streaming.activity_tags import profile_with_activity, stream_activity
from ruletag.streaming.gender_tagging import stream_gender_tags
from ruletag.streaming.keyed_copy import mirror_after_copy, stream_keyed_copy
from ruletag.streaming.profile_upsert import profile_after_updates, stream_profile_updates

GENDER_MODEL_ID = 4
AGE_MODEL_ID = 14
SEGMENT_MODEL_ID = 101
# Catalog models on visits, with the figure each of them bands.
SESSION_FIGURES = {210: "sessions", 220: "minutes"}
ACTIVITY_MODEL_ID = 201
LAPSE_MODEL_ID = 230
# Catalog models whose value rules are date bands.
RANGE_MODEL_IDS = (14, 30, 35, 51)
# Audience example: male users born in the 1980s.
AUDIENCE_TAGS = ("5", "18")
# A model whose descriptor names a table that no longer exists.
ARCHIVED_AGE_MODEL_ID = 51
ARCHIVED_SCHEMA = StructType([StructField("id", LongType()), StructField("birthday", StringType())])

log = logging.getLogger("ruletag.jobs")


def _tables(folder: str) -> ParquetTables:
    return ParquetTables(folder)


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return _tables(folder).read(spark, name)


def _catalog(spark, folder):
    return _read(spark, folder, "tag_catalog")


def _profile_path(folder: str) -> str:
    return _tables(folder).path("user_profile")


# -- catalog ---------------------------------------------------------------------------
def value_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Value rules (direct children) of the gender model."""
    return catalog_src.value_rules(_catalog(spark, folder), GENDER_MODEL_ID)


def model_rule(spark: SparkSession, folder: str) -> DataFrame:
    """The age model's own descriptor rule; fails when the model is missing."""
    return catalog_src.model_rule(_catalog(spark, folder), AGE_MODEL_ID)


def source_descriptors(spark: SparkSession, folder: str) -> DataFrame:
    """Every model's descriptor parsed into its source fields, with a validity flag."""
    return source_descriptors_op(_catalog(spark, folder))


def catalog_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Problems that stop each model or value rule from being used."""
    return catalog_checks.catalog_validation(_catalog(spark, folder))


def range_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Start and end bounds of every range value rule."""
    return catalog_checks.range_bounds(_catalog(spark, folder), RANGE_MODEL_IDS)


def band_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of overlapping bands under one range model."""
    return catalog_checks.band_overlaps(_catalog(spark, folder), RANGE_MODEL_IDS)


def tag_tree_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Full name path of every catalog tag from its root."""
    return catalog_checks.tag_tree_paths(_catalog(spark, folder))


# -- sources ---------------------------------------------------------------------------
def source_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The age model's source, reduced to the fields its descriptor lists."""
    cat = _catalog(spark, folder)
    return read_source(spark, descriptor_for(cat, AGE_MODEL_ID), _tables(folder))


def scan_missing_as_empty(spark: SparkSession, folder: str) -> DataFrame:
    """The archived age model's source: its table is gone, so zero rows with the declared schema."""
    cat = _catalog(spark, folder)
    d = descriptor_for(cat, ARCHIVED_AGE_MODEL_ID)
    return read_source(spark, d, _tables(folder), missing_ok=True, schema=ARCHIVED_SCHEMA)


def profile_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Stored profiles as they are."""
    return _read(spark, folder, "user_profile").select("userId", "tagsId")


# -- documents -------------------------------------------------------------------------
def latest_user_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Latest document per user (greatest modified, then doc_id), despite repeats and late rows."""
    return latest_per_key(_read(spark, folder, "user_docs"), "id")


def date_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's birthday as the yyyyMMdd key band rules compare."""
    docs = _read(spark, folder, "user_docs")
    return docs.select("doc_id", "id", date_key_expr(F.col("birthday")).alias("birth_key"))


def upper_name(spark: SparkSession, folder: str) -> DataFrame:
    """Upper-cased usernames."""
    docs = _read(spark, folder, "user_docs")
    return docs.select("doc_id", upper_name_expr(F.col("username")).alias("name_upper"))


def name_length(spark: SparkSession, folder: str) -> DataFrame:
    """Username lengths in code points."""
    docs = _read(spark, folder, "user_docs")
    return docs.select("doc_id", name_length_expr(F.col("username")).alias("name_length"))


def increment_age(spark: SparkSession, folder: str) -> DataFrame:
    """Policy holders' insured age plus one."""
    holders = _read(spark, folder, "policy_holders")
    return holders.select("user_id", increment_age_expr(F.col("insured_age")).alias("next_age"))


def user_docs_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Documents the tagging jobs cannot use, with reasons; written to their own table.

    The other documents are ``reports.usable_documents`` of the same table, unchanged.
    """
    docs = _read(spark, folder, "user_docs")
    rules = catalog_src.value_rules(_catalog(spark, folder), GENDER_MODEL_ID)
    held = reports.quarantine_reasons(docs, rules).where(F.size("reasons") > 0).select("doc_id", "id", "reasons")
    out = new_work_dir(spark, "user_docs_quarantine")
    held.write.parquet(out)
    log.info("quarantined documents at %s", out)
    return spark.read.parquet(out)


# -- matching --------------------------------------------------------------------------
def _prepared(spark, folder, model: TagModel):
    return prepare(spark, model, _catalog(spark, folder), _tables(folder))


def range_tag_match(spark: SparkSession, folder: str) -> DataFrame:
    """Every age band each user falls into (one row per user and band)."""
    p = _prepared(spark, folder, AGE_BAND)
    return distinct_matches(p.matches())


def exact_tag_match(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's gender tags; users with no matching document get one null row.

    Documents whose code matches no rule (or whose key is null) are written to a side
    table in the run's folder, so they can be inspected.
    """
    p = _prepared(spark, folder, GENDER)
    unmatched = f"{new_work_dir(spark, 'exact_tag_match')}/unmatched"
    quarantine_for(p).write.parquet(unmatched)
    log.info("%d documents match no gender rule; written to %s", spark.read.parquet(unmatched).count(), unmatched)
    return matches_with_unmatched(p.matches())


def model_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Users a gender run and an age run would tag or leave untagged."""
    g = _prepared(spark, folder, GENDER)
    a = _prepared(spark, folder, AGE_BAND)
    docs = _tables(folder).read(spark, g.descriptor.source)
    return reports.model_coverage(
        docs,
        g.descriptor.key_field,
        (GENDER_MODEL_ID, g.descriptor.attribute_field, g.rules),
        (AGE_MODEL_ID, a.descriptor.attribute_field, a.rules),
    )


def untagged_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users none of whose documents falls into an age band."""
    p = _prepared(spark, folder, AGE_BAND)
    d = p.descriptor
    return reports.untagged_users(p.source, d.key_field, d.attribute_field, p.rules)


# -- profile reports -------------------------------------------------------------------
def profile_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Stored tag sets in one canonical text form."""
    return normalized_profile(_read(spark, folder, "user_profile"))


def profile_tags_long(spark: SparkSession, folder: str) -> DataFrame:
    """One row per user and tag."""
    return profile_tags_long_op(_read(spark, folder, "user_profile"))


def tag_user_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Users per tag, with the tag's catalog name."""
    return reports.tag_user_counts(_read(spark, folder, "user_profile"), _catalog(spark, folder))


def tag_user_counts_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based estimate of users per tag."""
    return reports.tag_user_counts_approx(_read(spark, folder, "user_profile"))


def conflicting_model_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Users holding several tags of one model."""
    return reports.conflicting_model_tags(_read(spark, folder, "user_profile"), _catalog(spark, folder))


def orphan_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Stored profiles of users no longer in the user documents."""
    return reports.orphan_profiles(_read(spark, folder, "user_profile"), _read(spark, folder, "user_docs"))


def audience_by_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Users holding every tag of the audience set."""
    return holding_all(_read(spark, folder, "user_profile"), AUDIENCE_TAGS)


def profile_tag_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each profile with the catalog names of its tags."""
    return reports.profile_tag_names(_read(spark, folder, "user_profile"), _catalog(spark, folder))


def audience_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated users that any two catalog tags reach together, in common or one without the other, from one stored sketch per tag."""
    path = f"{new_work_dir(spark, 'audience_reach')}/sketches"
    reports.tag_sketches(_read(spark, folder, "user_profile"), _catalog(spark, folder)).write.parquet(path)
    return reports.pair_reach(spark.read.parquet(path))


def audience_export(spark: SparkSession, folder: str) -> DataFrame:
    """Contact lists of the gender and age audiences, each in its own folder, no number twice; users left out are counted beside them."""
    audiences = _catalog(spark, folder).where(F.col("pid").isin(GENDER_MODEL_ID, AGE_MODEL_ID)).select("id")
    docs = latest_per_key(_read(spark, folder, "user_docs").select("id", "mobile", "modified", "doc_id"), "id")
    work = new_work_dir(spark, "audience_export")
    audience_members(_read(spark, folder, "user_profile"), audiences, docs).write.parquet(f"{work}/members")
    members = spark.read.parquet(f"{work}/members")
    left_out = members.groupBy("tag_id").agg(F.count_if(F.col("mobile").isNull()).alias("left_out"))
    left_out.write.parquet(f"{work}/left_out")
    lists = contact_list(members)
    lists.write.partitionBy("tag_id").parquet(f"{work}/lists")
    return spark.read.schema(lists.schema).parquet(f"{work}/lists").select("tag_id", "mobile", "userId")


def tags_at_visit(spark: SparkSession, folder: str) -> DataFrame:
    """Every visit of a known user with the gender and age tags of the user's document in force at that moment."""
    catalog = _catalog(spark, folder)
    gender, age = (descriptor_for(catalog, m.model_id) for m in (GENDER, AGE_BAND))
    docs = _read(spark, folder, "user_docs").withColumn("at", microseconds(_read(spark, folder, "user_docs"), "modified"))
    docs = docs.withColumnRenamed(gender.key_field, "userId")
    visits = _read(spark, folder, "visits").where("userId IS NOT NULL").select("visit_id", "userId", "ts").distinct()
    visits = visits.select("visit_id", "userId", microseconds(visits, "ts").alias("at"))
    work = new_work_dir(spark, "tags_at_visit")
    version = F.struct("at", "doc_id", gender.attribute_field, age.attribute_field)
    found = in_force(visits, docs, "userId", version).select("visit_id", "userId", "version.*")
    found.write.parquet(f"{work}/documents")
    found = spark.read.parquet(f"{work}/documents")
    matches = exact_matches(found, "visit_id", gender.attribute_field, catalog_src.value_rules(catalog, GENDER_MODEL_ID)).union(
        range_matches(found, "visit_id", age.attribute_field, catalog_src.value_rules(catalog, AGE_MODEL_ID))
    )
    tags = new_tag_sets(matches).select(F.col("userId").alias("visit_id"), tag_text(F.col("new")).alias("tagsId"))
    return found.join(tags, "visit_id", "left").select("visit_id", "userId", "doc_id", "tagsId")


def visit_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of actions that at least one in a hundred sessions contain, and how many of those sessions buy."""
    visits = _read(spark, folder, "visits")
    known = visits.where(F.col("userId").isNotNull() & (F.col("userId") != GUEST_ID))
    rows = known.select("userId", microseconds(visits, "ts").alias("at"), "visit_id", "action").distinct()
    return shared_paths(session_actions(rows), new_work_dir(spark, "visit_paths"))


def model_tag_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Holders of each model's tags and their share of all stored profiles."""
    return reports.model_tag_shares(_read(spark, folder, "user_profile"), _catalog(spark, folder))


def stale_gender_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Stored gender tags that the user's latest document no longer gives."""
    p = _prepared(spark, folder, GENDER)
    d = p.descriptor
    raw = _tables(folder).read(spark, d.source).select(*dict.fromkeys([*d.fields, "modified", "doc_id"]))
    latest = latest_per_key(raw, d.key_field).select(*d.fields)
    now = GENDER.matcher(latest, p.rules, d)
    tags = p.rules.select(F.col("id").cast("string").alias("tag"))
    return reports.stale_model_tags(_read(spark, folder, "user_profile"), now, tags)


# -- profile runs ----------------------------------------------------------------------
def _store(spark, folder, name, base=None) -> ProfileStore:
    return ProfileStore(spark, new_work_dir(spark, name), base=_profile_path(folder) if base is None else base)


def _run(spark, folder, model: TagModel, name: str, quarantine: bool = False) -> DataFrame:
    store = _store(spark, folder, name)
    qpath = f"{store.root}/quarantine" if quarantine else None
    run = run_model(spark, model, _catalog(spark, folder), _tables(folder), store, quarantine_path=qpath)
    return run.profile


def gender_model(spark: SparkSession, folder: str) -> DataFrame:
    """Gender tags merged into the stored profile; unusable documents quarantined."""
    return _run(spark, folder, GENDER, "gender_model", quarantine=True)


def age_model(spark: SparkSession, folder: str) -> DataFrame:
    """Age-band tags replacing each matched user's stored tags."""
    return _run(spark, folder, AGE_BAND_REPLACE, "age_model")


def age_model_merged(spark: SparkSession, folder: str) -> DataFrame:
    """Age-band tags merged into the stored profile."""
    return _run(spark, folder, AGE_BAND, "age_model_merged")


def policy_age_model(spark: SparkSession, folder: str) -> DataFrame:
    """Insurance clients' age-band tags merged into the stored profile."""
    return _run(spark, folder, POLICY_AGE, "policy_age_model")


def register_cohort_model(spark: SparkSession, folder: str) -> DataFrame:
    """Registration-year tags merged into the stored profile."""
    return _run(spark, folder, REGISTER_COHORT, "register_cohort_model")


def trimmed_exact_matcher(source: DataFrame, rules: DataFrame, d) -> DataFrame:
    """A user-written matcher: exact matching that ignores spaces around rule text."""
    return exact_matches(source, d.key_field, d.attribute_field, rules.withColumn("rule", F.trim("rule")))


# The job model with a custom matcher that tolerates padded rule text.
JOB_TRIMMED = TagModel(8, trimmed_exact_matcher, "merge", "job (trimmed rules)")


def custom_tag_model(spark: SparkSession, folder: str) -> DataFrame:
    """A model with a user-written matcher (job codes, rule text trimmed), merged into the profile."""
    return _run(spark, folder, JOB_TRIMMED, "custom_tag_model")


def profile_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """First gender run when no profile exists yet: the new tags alone become the profile."""
    work = new_work_dir(spark, "profile_bootstrap")
    store = ProfileStore(spark, f"{work}/store", base=f"{work}/no-profile-yet")
    return run_model(spark, GENDER, _catalog(spark, folder), _tables(folder), store).profile


def profile_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Gender tags merged with stored tags, for the users the model saw only."""
    p = _prepared(spark, folder, GENDER)
    return seen_users_merge(_read(spark, folder, "user_profile"), p.new_sets())


def gender_model_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Gender run using each user's latest document only."""
    cat = _catalog(spark, folder)
    tables = _tables(folder)
    p = prepare(spark, GENDER, cat, tables)
    d = p.descriptor
    raw = tables.read(spark, d.source).select(*dict.fromkeys([*d.fields, "modified", "doc_id"]))
    latest = latest_per_key(raw, d.key_field).select(*d.fields)
    new_sets = new_tag_sets(GENDER.matcher(latest, p.rules, d))
    store = _store(spark, folder, "gender_model_latest")
    commit = store.commit_snapshot(merged_profile(store.current(), new_sets), {"model_id": GENDER_MODEL_ID})
    return store.read_commit(commit)


def profile_run_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Tags the gender run would add to or remove from each stored profile."""
    p = _prepared(spark, folder, GENDER)
    after = merged_profile(_read(spark, folder, "user_profile"), p.new_sets(), keep_stored=True)
    added, removed = tag_set_diff(F.col("stored"), F.col("tagsId"))
    diff = after.select("userId", added.alias("added"), removed.alias("removed"))
    return diff.where((F.size("added") > 0) | (F.size("removed") > 0))


# Models whose own tags a refresh replaces.
REFRESHED = (GENDER, JOB, AGE_BAND, POLICY_AGE, REGISTER_COHORT)


def profile_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The stored profile with each model's old tags replaced by what users match now."""
    prepared = [_prepared(spark, folder, model) for model in REFRESHED]
    sources: dict[str, DataFrame] = {}
    for name in {p.descriptor.source for p in prepared}:
        own = [p.descriptor for p in prepared if p.descriptor.source == name]
        fields = dict.fromkeys(f for d in own for f in d.fields)
        rows = _read(spark, folder, name)
        if name == "user_docs":
            rows = latest_per_key(rows.select(*dict.fromkeys([*fields, "modified", "doc_id"])), own[0].key_field)
        sources[name] = rows.select(*fields)
    matches = owned = present = None
    for p in prepared:
        d = p.descriptor
        found = p.model.matcher(sources[d.source], p.rules, d).select("userId", "tag")
        tags = p.rules.select(F.col("id").cast("string").alias("tag"), F.lit(d.source).alias("source"))
        matches = found if matches is None else matches.union(found)
        owned = tags if owned is None else owned.union(tags)
    for name, rows in sources.items():
        key = next(p.descriptor.key_field for p in prepared if p.descriptor.source == name)
        # Insurance clients without any tag get no profile of their own.
        users = rows.where(F.col(key).isNotNull()).select(
            F.col(key).cast("bigint").alias("userId"), F.lit(name).alias("source"), F.lit(name == "user_docs").alias("listed")
        )
        present = users if present is None else present.union(users)
    store = _store(spark, folder, "profile_refresh")
    commit = store.commit_snapshot(refreshed_profile(store.current(), matches, owned, present.distinct()))
    return store.read_commit(commit)


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Gender and age tags kept right from a feed of changed documents; a tag goes with the last document behind it."""
    store = _store(spark, folder, "incremental_refresh")
    docs, changes = (_read(spark, folder, name) for name in ("user_docs", "doc_changes"))
    return store.read_commit(apply_changes(spark, _catalog(spark, folder), docs, changes, store))


def session_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Users tagged by number and mean length of their sessions, merged into the profile; visits before a login count."""
    catalog = _read(spark, folder, "activity_catalog")
    visits = _read(spark, folder, "visits").select("visit_id", "ts", "userId", "device_id")
    figures = session_figures(user_sessions(with_later_login(visits)))
    store = _store(spark, folder, "session_tags")
    matches = None
    for model_id, figure in SESSION_FIGURES.items():
        found = number_matches(figures, figure, catalog_src.value_rules(catalog, model_id))
        matches = found if matches is None else matches.union(found)
    return store.read_commit(store.commit_snapshot(merged_profile(store.current(), new_tag_sets(matches))))


def person_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Every account with its person, known by shared devices, and the tags of all that person's accounts."""
    visits, profile = _read(spark, folder, "visits"), _read(spark, folder, "user_profile")
    uses = visits.where(F.col("userId").isNotNull() & (F.col("userId") != GUEST_ID)).select("device_id", "userId")
    work = new_work_dir(spark, "person_profiles")
    links = connected(device_links(uses), f"{work}/links").withColumnRenamed("node", "userId")
    accounts = uses.select("userId").union(profile.where(F.col("userId") != GUEST_ID).select("userId")).distinct()
    accounts.join(links, "userId", "left").select("userId", F.coalesce("root", "userId").alias("personId")).write.parquet(f"{work}/accounts")
    accounts = spark.read.parquet(f"{work}/accounts")
    tags = person_tags(profile_tags_long_op(profile), accounts)
    persons = accounts.select("personId").distinct().join(tags, "personId", "left").select("personId", tag_text(F.col("tags")).alias("tagsId"))
    persons.write.parquet(f"{work}/persons")
    return accounts.join(spark.read.parquet(f"{work}/persons"), "personId").select("userId", "personId", "tagsId")


def profile_version_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Tags each user gained or lost between the first and the third version of a profile."""
    store = ProfileStore(spark, new_work_dir(spark, "profile_version_diff"))
    store.commit_snapshot(_read(spark, folder, "user_profile"))
    for model in (GENDER, AGE_BAND_REPLACE):
        run_model(spark, model, _catalog(spark, folder), _tables(folder), store)
    versions = [c.version for c in store.commits()]
    return store.diff(versions[0], versions[2])


def order_stats_models(spark: SparkSession, folder: str) -> DataFrame:
    """Customers tagged by their last order, number of orders and total spend."""
    cat = _read(spark, folder, "model_catalog")
    last, number, spend = (descriptor_for(cat, model_id) for model_id in (110, 120, 130))
    price = F.coalesce(F.nanvl(F.col(spend.attribute_field).cast("double"), F.lit(0.0)), F.lit(0.0)).cast("decimal(28,6)")
    # All three models read one table by one key, so it is aggregated once.
    if {(d.source, d.key_field) for d in (number, spend)} != {(last.source, last.key_field)}:
        raise ValueError("the order models must share their table and key")
    orders = _read(spark, folder, last.source)
    figures = orders.where(F.col(last.key_field).isNotNull()).groupBy(F.col(last.key_field).cast("bigint").alias("userId")).agg(
        F.date_format(F.max(last.attribute_field), "yyyyMMdd").alias("last_order"),
        F.count(F.lit(1)).alias("orders"),
        F.round(F.sum(price), 2).alias("spend"),
    )
    matches = None
    for d, figure in ((last, "last_order"), (number, "orders"), (spend, "spend")):
        found = number_matches(figures, figure, catalog_src.value_rules(cat, d.model_id))
        matches = found if matches is None else matches.union(found)
    store = ProfileStore(spark, new_work_dir(spark, "order_stats_models"))
    return store.read_commit(store.commit_snapshot(merged_profile(None, new_tag_sets(matches))))


def frequent_tag_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of two or more tags that at least one in a thousand users hold together."""
    return frequent_tag_sets_op(_read(spark, folder, "user_profile"))


def catalog_run_all(spark: SparkSession, folder: str) -> DataFrame:
    """All catalog models run one after another against one profile; invalid ones reported."""
    store = _store(spark, folder, "catalog_run_all")
    profile, report = run_catalog(spark, _catalog(spark, folder), _tables(folder), store, "run-1", CATALOG_RUN)
    _publish_report(spark, store, report)
    return profile


def _publish_report(spark: SparkSession, store: ProfileStore, report: list[dict]) -> None:
    files.publish_text(spark, f"{store.root}/_reports/run-1.json", json.dumps(report))
    for entry in report:
        log.info("model %s: %s %s", entry["model_id"], entry["status"], ",".join(entry["problems"]))


def mixed_source_run(spark: SparkSession, folder: str) -> DataFrame:
    """Models over Parquet files and registered tables run against one profile; unknown kinds reported."""
    catalog, models = _read(spark, folder, "model_catalog"), (CLIENT_GENDER, VIP_LEVEL, JOB_GROUP)
    for name in ("user_docs", "policy_holders"):
        _read(spark, folder, name).createOrReplaceTempView(name)
    store = _store(spark, folder, "mixed_source_run")
    kinds = {"parquet": _tables(folder), "table": CatalogTables()}
    profile, report = run_catalog(spark, catalog, kinds, store, "run-1", models)
    _publish_report(spark, store, report)
    return profile


class StopRun(RuntimeError):
    """Raised to stop a run at a chosen point, as a crash would."""


def interrupted_catalog_run(spark: SparkSession, folder: str, stops=(("publish", 4), ("delta", 8), ("publish", -1))) -> DataFrame:
    """The multi-model run stopped at each of ``stops`` and restarted until it finishes.

    A stop is (step, model_id): "delta" stops before a model's tags are written,
    "publish" after a version's data is written but before it is committed (model_id -1
    for the final compaction). Every restart resumes from the committed versions.
    """
    store = _store(spark, folder, "interrupted_catalog_run")
    pending = list(stops)

    def on_step(step, model_id):
        if pending and pending[0] == (step, model_id):
            pending.pop(0)
            raise StopRun(f"stopped before {step} of model {model_id}")

    def before_publish(version, meta):
        model_id = meta.get("model_id", -1) if meta.get("step") == "model" else -1
        if pending and pending[0] == ("publish", model_id):
            pending.pop(0)
            raise StopRun(f"stopped while committing version {version}")

    store.before_publish = before_publish
    for _ in range(len(stops) + 1):
        try:
            profile, _ = run_catalog(spark, _catalog(spark, folder), _tables(folder), store, "run-1", CATALOG_RUN, on_step=on_step)
            return profile
        except StopRun:
            continue
    raise RuntimeError("run did not finish")


# -- upserts and copies ----------------------------------------------------------------
def profile_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Mirror tag sets upserted into the stored profile by user id; written apart."""
    updates = _read(spark, folder, "user_mirror").select(F.col("id").alias("userId"), "tagsId")
    result = upsert(_read(spark, folder, "user_profile").select("userId", "tagsId"), updates, "userId", ["tagsId"])
    out = new_work_dir(spark, "profile_upsert")
    result.write.parquet(out)
    return spark.read.parquet(out)


def keyed_copy_updates(spark: SparkSession, docs_path: str) -> DataFrame:
    """Latest (id, birthday) per user from the documents; an absent source gives none."""
    try:
        docs = spark.read.parquet(docs_path).select("id", "birthday", "modified", "doc_id")
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return literal_frame(spark, [], ARCHIVED_SCHEMA)
    return latest_per_key(docs, "id").select("id", "birthday")


def keyed_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Latest id and birthday per user copied into the mirror, upserting on id; written apart."""
    updates = keyed_copy_updates(spark, _tables(folder).path("user_docs"))
    # One row per non-null id by construction, so the key check is not needed.
    result = upsert(_read(spark, folder, "user_mirror"), updates, "id", ["birthday"], validate=False)
    out = new_work_dir(spark, "keyed_copy")
    result.write.parquet(out)
    return spark.read.parquet(out)


# -- streaming -------------------------------------------------------------------------
def streaming_gender_tagging(spark: SparkSession, folder: str) -> DataFrame:
    """Gender tags from the document stream merged into the profile; run, then restarted."""
    tables = _tables(folder)
    work = new_work_dir(spark, "streaming_gender_tagging")
    store = ProfileStore(spark, f"{work}/profile", base=_profile_path(folder))
    docs_path = tables.path("user_docs")
    schema = spark.read.parquet(docs_path).schema
    for _ in range(2):  # the second start resumes from the checkpoint and finds nothing new
        stream_gender_tags(
            spark, _catalog(spark, folder), tables, docs_path, schema, store, f"{work}/checkpoint", f"{work}/quarantine"
        )
    commit = store.compact({"step": "compact"})
    return store.read_commit(commit) if commit is not None else store.current()


def streaming_keyed_copy(spark: SparkSession, folder: str) -> DataFrame:
    """The mirror kept up to date from the document stream (latest document wins per id)."""
    tables = _tables(folder)
    work = new_work_dir(spark, "streaming_keyed_copy")
    table = VersionedTable(spark, f"{work}/copies")
    docs_path = tables.path("user_docs")
    schema = spark.read.parquet(docs_path).schema
    for _ in range(2):
        stream_keyed_copy(spark, docs_path, schema, table, f"{work}/checkpoint")
    result = mirror_after_copy(table, _read(spark, folder, "user_mirror"))
    result.write.parquet(f"{work}/mirror")
    return spark.read.parquet(f"{work}/mirror")


def streaming_profile_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The profile with a stream of mirror tag-set updates applied by user id."""
    tables = _tables(folder)
    work = new_work_dir(spark, "streaming_profile_upsert")
    table = VersionedTable(spark, f"{work}/updates")
    path = tables.path("user_mirror")
    schema = spark.read.parquet(path).schema
    for _ in range(2):
        stream_profile_updates(spark, path, schema, table, f"{work}/checkpoint")
    result = profile_after_updates(table, _read(spark, folder, "user_profile"))
    result.write.parquet(f"{work}/profile")
    return spark.read.parquet(f"{work}/profile")


def expiring_activity_tags(spark: SparkSession, folder: str) -> DataFrame:
    """The profile with tags for what users did in the last 14 days of the visits' stream; run, then restarted."""
    work = new_work_dir(spark, "expiring_activity_tags")
    table = VersionedTable(spark, f"{work}/actions")
    rules = catalog_src.value_rules(_read(spark, folder, "activity_catalog"), ACTIVITY_MODEL_ID)
    path = _tables(folder).path("visits")
    schema = spark.read.parquet(path).schema
    for _ in range(2):
        stream_activity(spark, rules, path, schema, table, f"{work}/checkpoint")
    profile_with_activity(table, _read(spark, folder, "user_profile")).write.parquet(f"{work}/profile")
    return spark.read.parquet(f"{work}/profile")


# -- mined tags ------------------------------------------------------------------------
def _latest_docs_persisted(spark, folder, columns) -> DataFrame:
    docs = _read(spark, folder, "user_docs").select(*dict.fromkeys(["id", *columns, "modified", "doc_id"]))
    return latest_per_key(docs, "id").persist(StorageLevel.MEMORY_AND_DISK)


def gender_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted gender for users whose code is unknown; hold-out accuracy saved beside it."""
    latest = _latest_docs_persisted(spark, folder, ["gender", "username"])
    result = infer_gender(latest)
    work = new_work_dir(spark, "gender_inference")
    metrics = {"holdout_accuracy": result.holdout_accuracy, "holdout_users": result.holdout_size}
    log.info("gender inference hold-out accuracy %.4f on %d users", result.holdout_accuracy, result.holdout_size)
    files.publish_text(spark, f"{work}/metrics.json", json.dumps(metrics))
    result.predictions.write.parquet(f"{work}/predictions")
    latest.unpersist()
    return spark.read.parquet(f"{work}/predictions")


def user_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Demographic segment of every user (k-means over latest documents), saved as a table."""
    latest = _latest_docs_persisted(spark, folder, ["birthday", "registerTime", *CODE_COLUMNS])
    work = new_work_dir(spark, "user_segments")
    demographic_segments(latest).write.parquet(f"{work}/segments")
    latest.unpersist()
    return spark.read.parquet(f"{work}/segments")


def linked_clients(spark: SparkSession, folder: str) -> DataFrame:
    """The user each client lead is, with the probability; quality on a fifth of the known links saved beside it."""
    leads, docs = _read(spark, folder, "client_leads"), _read(spark, folder, "user_docs")
    sex = F.when(F.col("gender") == 1, "M").when(F.col("gender") == 2, "F")
    users = docs.where(F.col("id").isNotNull() & (F.col("id") != GUEST_ID))
    columns = [F.col(c) for c in ("birthday", "mobile", "email")]
    users = users.select(F.col("id").alias("userId"), *clean_person(F.col("username"), *columns, sex)).distinct()
    work = new_work_dir(spark, "linked_clients")
    users.write.parquet(f"{work}/users")
    # A fifth of the known links is searched like the unknown ones, to see how many come out right.
    held_out = F.col("userId").isNotNull() & (F.pmod(F.xxhash64("lead_id"), F.lit(5)) == 0)
    searched = leads.where(F.col("userId").isNull() | held_out).select("lead_id", *clean_person(F.col("name"), *columns, F.col("gender")))
    link_people(searched, spark.read.parquet(f"{work}/users"), f"{work}/pairs").write.parquet(f"{work}/found")

    links = spark.read.parquet(f"{work}/found").withColumnRenamed("userId", "_found")
    both = leads.select("lead_id", "userId").join(links, "lead_id", "left")
    right, wrong = F.count_if(F.col("userId") == F.col("_found")), F.count_if(F.col("userId") != F.col("_found"))
    known, n_right, n_wrong = both.where(held_out).agg(F.count(F.lit(1)), right, wrong).first()
    metrics = {"held_out": known, "found": n_right / known if known else None, "wrong": n_wrong / known if known else None}
    log.info("of %d known links held out, %d were found and %d went to another user", known, n_right, n_wrong)
    files.publish_text(spark, f"{work}/metrics.json", json.dumps(metrics))
    given = F.col("userId").isNotNull()
    return both.select("lead_id", F.coalesce("userId", "_found").alias("userId"), F.when(given, 1.0).otherwise(F.col("confidence")).alias("confidence"))


def lapse_risk_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Users' risk to stay away for the next 30 days, with its tag; the profile with these tags and the quality on the last 30 days are saved."""
    visits = _read(spark, folder, "visits")
    end = visits.select(microseconds(visits, "ts").alias("at")).agg(F.max("at")).first()[0] or 0
    visits = visits.where(F.col("userId").isNotNull() & (F.col("userId") != GUEST_ID)).select("userId", microseconds(visits, "ts").alias("at"))
    work = new_work_dir(spark, "lapse_risk_tags")
    before = end - AHEAD_DAYS * DAY
    quality = risk_quality(lapse_risks(visits, before), stayed_away(visits, before))
    log.info("lapse risk on the last %d days: %s", AHEAD_DAYS, quality)
    files.publish_text(spark, f"{work}/metrics.json", json.dumps(quality))

    lapse_risks(visits, end).write.parquet(f"{work}/risks")
    risks = spark.read.parquet(f"{work}/risks")
    rules = catalog_src.value_rules(_read(spark, folder, "activity_catalog"), LAPSE_MODEL_ID)
    tags = number_matches(risks, "risk", rules)
    store = _store(spark, folder, "lapse_risk_profile")
    owned = rules.select(F.col("id").cast("string").alias("tag"), F.lit("visits").alias("source"))
    present = risks.select("userId", F.lit("visits").alias("source"), F.lit(True).alias("listed"))
    store.commit_snapshot(refreshed_profile(store.current(), tags, owned, present), {"model_id": LAPSE_MODEL_ID})
    return risks.join(tags, "userId", "left").select("userId", "risk", F.col("tag").alias("tagsId"))


def segment_tags_model(spark: SparkSession, folder: str) -> DataFrame:
    """Birth and registration cohorts mined from the latest documents, merged into the profile as catalog tags."""
    rules = catalog_src.value_rules(_read(spark, folder, "model_catalog"), SEGMENT_MODEL_ID)
    latest = _latest_docs_persisted(spark, folder, ["birthday", "registerTime"])
    segments = cohort_segments(latest.where(F.col("id") != GUEST_ID), k=rules.count())
    store = _store(spark, folder, "segment_tags_model")
    new_sets = new_tag_sets(exact_matches(segments, "userId", "segment", rules))
    commit = store.commit_snapshot(merged_profile(store.current(), new_sets), {"model_id": SEGMENT_MODEL_ID})
    latest.unpersist()
    return store.read_commit(commit)

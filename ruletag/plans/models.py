"""Tag models: from catalog rules to an updated profile.

A model is a catalog id, a *matcher* and a mode. Running it:

1. validates the model (descriptor usable, has value rules, no two rules with one text);
2. resolves its source from the descriptor and reads only the listed fields;
3. runs the matcher over (source, rules) giving per-document (userId, tag) matches;
4. reduces matches to one new tag set per user (partially aggregated);
5. merges (or, in replace mode, replaces) the new sets into the profile and commits the
   result as a new profile version, written apart from the version being read.

Matchers are plain functions, so a team adds a model by writing one::

    def vip_matcher(source, rules, descriptor):
        return exact_matches(source, descriptor.key_field, descriptor.attribute_field, rules)

The key field (first listed field) becomes ``userId``; exact matchers keep unmatched
documents (tag null) so every seen user gets a row, range matchers keep matches only.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruletag.operators.catalog_checks import model_problems
from ruletag.operators.matching import exact_matches, new_tag_sets, range_matches
from ruletag.operators.profiles import MERGE, REPLACE, merged_profile
from ruletag.operators.reports import rule_texts
from ruletag.plans.store import Commit, ProfileStore
from ruletag.sources.catalog import value_rules
from ruletag.sources.descriptors import SourceDescriptor, descriptor_for
from ruletag.sources.tables import read_source

Matcher = Callable[[DataFrame, DataFrame, SourceDescriptor], DataFrame]

log = logging.getLogger("ruletag.models")


class ModelRejected(ValueError):
    """A model that cannot run, with the problems found."""

    def __init__(self, model_id: int, problems: Sequence[str]):
        super().__init__(f"model {model_id} rejected: {', '.join(problems)}")
        self.model_id = model_id
        self.problems = list(problems)


def exact_matcher(source: DataFrame, rules: DataFrame, d: SourceDescriptor) -> DataFrame:
    """Attribute as decimal text equals the rule text."""
    return exact_matches(source, d.key_field, d.attribute_field, rules)


def range_matcher(source: DataFrame, rules: DataFrame, d: SourceDescriptor) -> DataFrame:
    """Date key of the attribute lies in the rule's ``start-end`` band (string order)."""
    return range_matches(source, d.key_field, d.attribute_field, rules)


EXACT = "exact"
RANGE = "range"
CUSTOM = "custom"


@dataclass(frozen=True)
class TagModel:
    """A catalog model id, its matcher, merge or replace mode, and its rule form.

    ``form`` is ``exact`` when rules are codes compared as text (documents whose code
    matches no rule are then quarantined), ``range`` for date bands, ``custom`` otherwise.
    """

    model_id: int
    matcher: Matcher
    mode: str = MERGE
    name: str = ""
    form: str = CUSTOM


# The catalog's built-in models and how their rules are written.
GENDER = TagModel(4, exact_matcher, MERGE, "gender", EXACT)
JOB = TagModel(8, exact_matcher, MERGE, "job", EXACT)
AGE_BAND = TagModel(14, range_matcher, MERGE, "age band", RANGE)
AGE_BAND_REPLACE = TagModel(14, range_matcher, REPLACE, "age band (replace)", RANGE)
MARRIAGE = TagModel(25, exact_matcher, MERGE, "marriage", EXACT)
POLICY_AGE = TagModel(30, range_matcher, MERGE, "policy client age", RANGE)
REGISTER_COHORT = TagModel(35, range_matcher, MERGE, "register cohort", RANGE)

# Models over several kinds of source.
CLIENT_GENDER = TagModel(140, exact_matcher, MERGE, "client gender", EXACT)
VIP_LEVEL = TagModel(150, exact_matcher, MERGE, "vip level", EXACT)
JOB_GROUP = TagModel(160, exact_matcher, MERGE, "job group", EXACT)

# Models of a full catalog run, in run order.
CATALOG_RUN = (GENDER, AGE_BAND, JOB, MARRIAGE, POLICY_AGE, REGISTER_COHORT)


@dataclass
class PreparedModel:
    model: TagModel
    descriptor: SourceDescriptor
    rules: DataFrame
    source: DataFrame

    def matches(self) -> DataFrame:
        return self.model.matcher(self.source, self.rules, self.descriptor)

    def new_sets(self) -> DataFrame:
        return new_tag_sets(self.matches())


def prepare(spark: SparkSession, model: TagModel, catalog: DataFrame, tables, *, validate: bool = True) -> PreparedModel:
    """Validate a model and resolve its rules and source (lazy DataFrames).

    ``tables`` is a table locator, or one per kind of source (the descriptor's ``inType``); a
    model whose kind has none is rejected.
    """
    if validate and (problems := model_problems(catalog, model.model_id)):
        raise ModelRejected(model.model_id, problems)
    descriptor = descriptor_for(catalog, model.model_id)
    if isinstance(tables, Mapping):
        if descriptor.in_type not in tables:
            raise ModelRejected(model.model_id, [f"unknown source kind: {descriptor.in_type}"])
        tables = tables[descriptor.in_type]
    return PreparedModel(model, descriptor, value_rules(catalog, model.model_id), read_source(spark, descriptor, tables))


@dataclass
class ModelRun:
    model: TagModel
    commit: Commit
    profile: DataFrame
    quarantine: DataFrame | None = None


def quarantine_for(prepared: PreparedModel) -> DataFrame:
    """Source rows a model cannot use, with sorted ``reasons``.

    ``null_id`` for a null user key; for exact-form models also ``unmatched_code`` when
    the attribute's text equals no rule.
    """
    d = prepared.descriptor
    src = prepared.source
    null_key = F.when(F.col(d.key_field).isNull(), F.lit("null_id"))
    if prepared.model.form != EXACT:
        reasons = F.array_compact(F.array(null_key))
        return src.withColumn("reasons", reasons).where(F.size("reasons") > 0)
    texts = rule_texts(prepared.rules)
    flagged = src.withColumn("_value", F.col(d.attribute_field).cast("string")).join(texts, "_value", "left")
    reasons = F.array_sort(F.array_compact(F.array(null_key, F.when(F.col("_hit").isNull(), F.lit("unmatched_code")))))
    return flagged.withColumn("reasons", reasons).where(F.size("reasons") > 0).drop("_value", "_hit")


def run_model(
    spark: SparkSession,
    model: TagModel,
    catalog: DataFrame,
    tables,
    store: ProfileStore,
    *,
    quarantine_path: str | None = None,
    as_delta: bool = False,
) -> ModelRun:
    """Run one model against the store's current profile and commit a new version.

    By default the merged profile is committed as a snapshot. With ``as_delta`` (merge
    mode only) just the model's new tag sets are committed, which costs in proportion to
    the model's matches; ``profile`` then folds pending deltas on read and
    :meth:`ProfileStore.compact` rewrites the profile once for many runs.
    """
    prepared = prepare(spark, model, catalog, tables)
    profile = store.current()
    new_sets = prepared.new_sets()
    quarantine = None
    if quarantine_path is not None:
        own = f"{quarantine_path}/{uuid.uuid4().hex[:12]}"
        quarantine_for(prepared).write.parquet(own)
        log.info("model %s quarantined documents at %s", model.model_id, own)
        quarantine = spark.read.parquet(own)
    meta = {"model_id": model.model_id, "mode": model.mode}
    if as_delta:
        if model.mode != MERGE:
            raise ValueError("only merge-mode models can be committed as deltas")
        commit = store.commit_tag_delta(new_sets, meta)
        return ModelRun(model, commit, store.current(), quarantine)
    commit = store.commit_snapshot(merged_profile(profile, new_sets, model.mode), meta)
    log.info("model %s committed profile version %s at %s", model.model_id, commit.version, store.root)
    return ModelRun(model, commit, store.read_commit(commit), quarantine)


def run_catalog(
    spark: SparkSession,
    catalog: DataFrame,
    tables,
    store: ProfileStore,
    run_id: str,
    models: Sequence[TagModel] = CATALOG_RUN,
    *,
    on_step: Callable[[str, int], None] | None = None,
) -> tuple[DataFrame, list[dict]]:
    """Run merge-mode models one after another against one profile; resumable.

    Each accepted model commits its new tag sets as a profile version tagged with
    ``run_id``; a model whose version is already committed for this run is skipped, so
    restarting after a stop resumes at the first uncommitted model. Invalid models are
    rejected before they run and reported. The run ends by compacting into a snapshot.
    Returns the final profile and one report entry per model.

    ``on_step(step, model_id)`` is called before each write ("delta" or "compact"); an
    exception from it stops the run there, as a crash would.
    """
    done = {
        c.meta.get("model_id")
        for c in store.commits()
        if c.meta.get("run") == run_id and c.meta.get("step") == "model"
    }
    report = []
    for model in models:
        if model.mode != MERGE:
            raise ValueError("a catalog run merges; replace-mode models run on their own")
        if model.model_id in done:
            report.append({"model_id": model.model_id, "status": "committed earlier", "problems": []})
            continue
        try:
            prepared = prepare(spark, model, catalog, tables)
        except ModelRejected as rejected:
            log.warning("model %s rejected: %s", model.model_id, ", ".join(rejected.problems))
            report.append({"model_id": model.model_id, "status": "rejected", "problems": rejected.problems})
            continue
        if on_step is not None:
            on_step("delta", model.model_id)
        store.commit_tag_delta(prepared.new_sets(), {"run": run_id, "step": "model", "model_id": model.model_id})
        report.append({"model_id": model.model_id, "status": "committed", "problems": []})
    if on_step is not None:
        on_step("compact", -1)
    commit = store.compact({"run": run_id, "step": "compact"})
    if commit is None:
        last = store.commits()
        return (store.read_commit(last[-1]) if last else store.current()), report
    return store.read_commit(commit), report

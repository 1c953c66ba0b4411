"""Reports over stored profiles and user documents.

Profile reports read tags as *clean tokens* (trimmed, empty dropped, distinct per user).
Lookups into the tag catalog are joins without hints, so Spark broadcasts the catalog when
its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ruletag.functions.tags import clean_tokens
from ruletag.operators.matching import exact_matches, new_tag_sets, range_matches
from ruletag.operators.profiles import profile_tags_long
from ruletag.sources.catalog import VALUE_LEVEL

# lgConfigK of the HLL sketches behind approximate user counts: 2^12 registers,
# about 1.6% relative standard error, exact while a tag holds few users.
HLL_LG_K = 12


def _names(catalog: DataFrame) -> DataFrame:
    return catalog.select(F.col("id").cast("string").alias("tag_id"), F.col("id").alias("_cid"), "name")


def tag_user_counts(profile: DataFrame, catalog: DataFrame) -> DataFrame:
    """(tag_id, name, users): distinct users per clean token, with the catalog name if any.

    Counting happens before the catalog join, so the join sees one row per tag.
    """
    counts = profile_tags_long(profile).groupBy("tag_id").agg(F.count(F.lit(1)).alias("users"))
    names = _names(catalog).select("tag_id", "name")
    return counts.join(names, "tag_id", "left").select("tag_id", "name", "users")


def tag_user_counts_approx(profile: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """(tag_id, users_est): HLL sketch estimate of distinct users per clean token.

    Sketches merge associatively, so the estimate does not depend on partitioning, and
    each tag holds a fixed-size sketch whatever its user count.
    """
    tokens = profile_tags_long(profile)
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg(F.col("userId"), lg_k))
    return tokens.groupBy("tag_id").agg(sketch.cast("double").alias("users_est"))


def profile_tag_names(profile: DataFrame, catalog: DataFrame) -> DataFrame:
    """(userId, names): catalog names of a user's known tags, ordered by tag id."""
    long = profile_tags_long(profile)
    named = long.join(_names(catalog), "tag_id", "inner")
    grouped = named.groupBy("userId").agg(F.array_sort(F.collect_list(F.struct("_cid", "name"))).alias("_n"))
    return (
        profile.select("userId")
        .join(grouped, "userId", "left")
        .select("userId", F.coalesce(F.transform("_n", lambda x: x["name"]), F.array().cast("array<string>")).alias("names"))
    )


def conflicting_model_tags(profile: DataFrame, catalog: DataFrame) -> DataFrame:
    """(userId, model_id, tags) for users holding two or more tags of one model.

    Value rules without a parent belong to no model.
    """
    values = catalog.where((F.col("level") == VALUE_LEVEL) & F.col("pid").isNotNull())
    long = profile_tags_long(profile)
    owners = values.select(F.col("id").cast("string").alias("tag_id"), F.col("pid").alias("model_id"))
    grouped = long.join(owners, "tag_id", "inner").groupBy("userId", "model_id").agg(
        F.array_sort(F.collect_set("tag_id")).alias("_t")
    )
    return grouped.where(F.size("_t") >= 2).select("userId", "model_id", F.array_join("_t", ",").alias("tags"))


def orphan_profiles(profile: DataFrame, docs: DataFrame, key: str = "id") -> DataFrame:
    """Profile rows whose userId is no non-null document key.

    Document keys are made distinct first (partially aggregated), so a hot key costs
    one row per partition in the anti join's shuffle.
    """
    ids = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("userId")).distinct()
    return profile.select("userId", "tagsId").join(ids, "userId", "left_anti")


def untagged_users(docs: DataFrame, key: str, attribute: str, rules: DataFrame) -> DataFrame:
    """Distinct non-null user keys none of whose documents falls into any band."""
    matches = range_matches(docs, key, attribute, rules, keep_unmatched=True)
    return matches.groupBy("userId").agg(F.count("tag").alias("_n")).where("_n = 0").select("userId")


def model_coverage(docs: DataFrame, key: str, exact: tuple[int, str, DataFrame], ranged: tuple[int, str, DataFrame]) -> DataFrame:
    """(model_id, users, tagged, untagged, matches) for one exact and one range model."""
    out = None
    coded = exact_matches(docs, key, exact[1], exact[2])
    banded = range_matches(docs, key, ranged[1], ranged[2], keep_unmatched=True)
    for model_id, matches in ((exact[0], coded), (ranged[0], banded)):
        per_user = new_tag_sets(matches)
        row = per_user.agg(
            F.count(F.lit(1)).alias("users"),
            F.count_if(F.size("new") > 0).alias("tagged"),
            F.sum(F.size("new")).alias("matches"),
        ).select(
            F.lit(model_id).cast("bigint").alias("model_id"),
            "users",
            "tagged",
            (F.col("users") - F.col("tagged")).alias("untagged"),
            F.coalesce(F.col("matches").cast("bigint"), F.lit(0).cast("bigint")).alias("matches"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def rule_texts(rules: DataFrame) -> DataFrame:
    """Distinct non-null rule texts as (_value, _hit)."""
    return rules.where(F.col("rule").isNotNull()).select(F.col("rule").alias("_value")).distinct().withColumn("_hit", F.lit(True))


def quarantine_reasons(docs: DataFrame, gender_rules: DataFrame) -> DataFrame:
    """Every document with its sorted ``reasons`` (empty when the document is usable).

    Reasons: ``null_id``; ``unmatched_gender`` (gender null or matching no rule text);
    ``bad_birth_key`` (a non-null birthday whose date key is not eight ASCII digits).
    """
    from ruletag.functions.dates import date_key, is_well_formed_key

    texts = rule_texts(gender_rules)
    tagged = docs.withColumn("_value", F.col("gender").cast("string")).join(texts, "_value", "left")
    reasons = F.array_compact(
        F.array(
            F.when(F.col("id").isNull(), F.lit("null_id")),
            F.when(F.col("_hit").isNull(), F.lit("unmatched_gender")),
            F.when(F.col("birthday").isNotNull() & ~is_well_formed_key(date_key(F.col("birthday"))), F.lit("bad_birth_key")),
        )
    )
    return tagged.withColumn("reasons", F.array_sort(reasons)).drop("_value", "_hit")


def usable_documents(docs: DataFrame, gender_rules: DataFrame) -> DataFrame:
    """The documents without any quarantine reason, with their own columns only."""
    return quarantine_reasons(docs, gender_rules).where(F.size("reasons") == 0).select(*docs.columns)


def model_tag_shares(profile: DataFrame, catalog: DataFrame) -> DataFrame:
    """(model_id, tag_id, name, users, share): holders of each value-rule tag and their share of profiles.

    Tags are clean tokens equal to a level-5 catalog id; ``share`` divides by the number
    of profile rows. Counting happens per token before the (small) catalog join.
    """
    counts = profile_tags_long(profile).groupBy("tag_id").agg(F.count(F.lit(1)).alias("users"))
    values = catalog.where(F.col("level") == VALUE_LEVEL).select(
        F.col("pid").alias("model_id"), F.col("id").cast("string").alias("tag_id"), "name"
    )
    total = profile.select(F.count(F.lit(1))).scalar()
    joined = counts.join(values, "tag_id", "inner")
    return joined.select("model_id", "tag_id", "name", "users", (F.col("users") / total).alias("share"))


def stale_model_tags(profile: DataFrame, latest_matches: DataFrame, model_tags: DataFrame) -> DataFrame:
    """(userId, stale): a model's stored tags that the user's current data no longer gives.

    ``latest_matches`` holds (userId, tag) from the user's latest document (tag null when
    nothing matched); ``model_tags`` the model's tag ids (tag). Only users with both a
    stored profile and a latest document are checked.
    """
    current = latest_matches.groupBy("userId").agg(F.collect_set("tag").alias("_now"))
    owned = model_tags.select(F.col("tag").alias("tag_id")).distinct()
    held = profile_tags_long(profile).join(owned, "tag_id", "inner")
    per_user = held.groupBy("userId").agg(F.collect_set("tag_id").alias("_held"))
    joined = per_user.join(current, "userId", "inner")
    stale = F.array_sort(F.array_except("_held", "_now"))
    return joined.select("userId", stale.alias("stale")).where(F.size("stale") > 0)


def tag_sketches(profile: DataFrame, catalog: DataFrame, log_size: int = 14) -> DataFrame:
    """(tag_id, users): a theta sketch of each catalog tag's users, of at most ``2 ** log_size`` hashes.

    Sketches of parts of the users, merged by ``theta_union_agg``, are as good as one of all.
    """
    tags = catalog.select(F.col("id").cast("string").alias("tag_id")).distinct()
    held = tags.join(profile_tags_long(profile), "tag_id", "left")
    return held.groupBy("tag_id").agg(F.theta_sketch_agg("userId", log_size).alias("users"))


def pair_reach(sketches: DataFrame, log_size: int = 14) -> DataFrame:
    """(tag_a, tag_b, any_of, both_of, only_a) for all pairs of tags, estimated from their sketches alone.

    The result has every pair of the catalog's tags by definition, so this join of one row per tag needs no key.
    """
    a = sketches.select(F.col("tag_id").alias("tag_a"), F.col("users").alias("_a"))
    b = sketches.select(F.col("tag_id").alias("tag_b"), F.col("users").alias("_b"))
    pairs = a.join(b, F.col("tag_a") < F.col("tag_b"))

    def users(sketch: Column) -> Column:
        return F.theta_sketch_estimate(sketch).cast("double")

    return pairs.select(
        "tag_a", "tag_b",
        users(F.theta_union("_a", "_b", log_size)).alias("any_of"),
        users(F.theta_intersection("_a", "_b")).alias("both_of"),
        users(F.theta_difference("_a", "_b")).alias("only_a"),
    )

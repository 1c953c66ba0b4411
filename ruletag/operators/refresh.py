"""Replace models' own tags by what users match now, keeping all other tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ruletag.functions.tags import tag_text
from ruletag.operators.profiles import profile_tags_long


def refreshed_profile(profile: DataFrame, matches: DataFrame, owned: DataFrame, present: DataFrame) -> DataFrame:
    """The profile (userId, tagsId) after a refresh.

    ``matches`` (userId, tag) is what users match now; ``owned`` (tag, source) the tags of the models that
    read a source; ``present`` (userId, source, listed) which users a source holds, ``listed`` if such a user
    gets a profile even without a tag. A user in no source keeps the stored text as it is.
    """
    tokens = profile_tags_long(profile).select("userId", F.col("tag_id").alias("tag")).join(owned.distinct(), "tag", "left")
    kept = tokens.join(present, ["userId", "source"], "left_anti").select("userId", "tag")
    now = kept.union(matches.where(F.col("tag").isNotNull()).select("userId", "tag"))
    sets = now.groupBy("userId").agg(F.collect_set("tag").alias("_tags"))
    users = present.groupBy("userId").agg(F.max("listed").alias("_listed"))
    new = users.join(sets, "userId", "left").select("userId", "_listed", tag_text(F.col("_tags")).alias("_new"))
    stored = profile.select("userId", "tagsId", F.lit(True).alias("_stored"))
    joined = stored.join(new, "userId", "full_outer").where(F.col("_stored") | F.col("_listed") | F.col("_new").isNotNull())
    return joined.select("userId", F.when(F.col("_listed").isNull(), F.col("tagsId")).otherwise(F.col("_new")).alias("tagsId"))

"""Combinations of tags that many users hold together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ruletag.functions.tags import clean_tokens


def frequent_tag_sets(profile: DataFrame, per_users: int = 1000) -> DataFrame:
    """(tags, users, lift) for each set of two or more tags held by at least one in ``per_users`` users.

    Only users with a tag count. ``lift`` compares the users of a set with the number expected if its tags
    were independent.
    """
    held = profile.select(clean_tokens(F.col("tagsId")).alias("items")).where(F.size("items") > 0)
    total = held.count()
    # Half a user below the bound, so that rounding never loses a set; the exact test follows.
    support = max(0.0, (total / per_users - 0.5) / max(total, 1))
    found = FPGrowth(itemsCol="items", minSupport=support).fit(held).freqItemsets.where(F.col("freq") * per_users >= total)
    single = found.where(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("tag"), (F.col("freq") / total).alias("share"))
    sets = found.where(F.size("items") > 1).select(F.sort_array("items").alias("tags"), F.col("freq").alias("users"))
    expected = sets.select("tags", "users", F.explode("tags").alias("tag")).join(single, "tag").groupBy("tags", "users").agg(F.product("share").alias("_p"))
    return expected.select("tags", "users", (F.col("users") / total / F.col("_p")).alias("lift"))

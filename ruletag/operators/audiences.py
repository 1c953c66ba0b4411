"""Contact lists for the users that hold a tag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ruletag.operators.mining import GUEST_ID
from ruletag.operators.profiles import profile_tags_long


def usable_mobile(mobile: Column) -> Column:
    """The number if it is exactly eleven digits and not all zeros, else null."""
    return F.when(mobile.rlike(r"^[0-9]{11}\z") & (mobile != "0" * 11), mobile)


def audience_members(profile: DataFrame, audiences: DataFrame, latest_docs: DataFrame) -> DataFrame:
    """(tag_id, userId, mobile): the users that hold each tag of ``audiences`` (id), with their current number.

    ``mobile`` is null for the shared guest and for users whose latest document, a row of ``latest_docs`` (id, mobile),
    has no usable number.
    """
    tags = audiences.select(F.col("id").alias("_id"), F.col("id").cast("string").alias("tag_id")).distinct()
    held = profile_tags_long(profile).join(tags, "tag_id").select(F.col("_id").alias("tag_id"), "userId")
    numbers = latest_docs.where(F.col("id") != GUEST_ID).select(F.col("id").alias("userId"), usable_mobile(F.col("mobile")).alias("mobile"))
    return held.join(numbers.where("mobile IS NOT NULL"), "userId", "left").select("tag_id", "userId", "mobile")


def contact_list(members: DataFrame) -> DataFrame:
    """(tag_id, mobile, userId): every number once per audience, for the smallest user id that has it."""
    return members.where("mobile IS NOT NULL").groupBy("tag_id", "mobile").agg(F.min("userId").alias("userId"))

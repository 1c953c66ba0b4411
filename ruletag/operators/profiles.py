"""Profile merge, upsert and tag-set reshaping.

A profile holds one row per ``userId`` with a comma-joined ``tagsId``. All operations
here are keyed by ``userId``: each is at most one shuffle on the key (new tag sets arrive
already aggregated per user, so the join reuses their partitioning), or no shuffle at
all when the operation works within a row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ruletag.functions.tags import clean_tokens, merge_tag_sets, raw_token_set, tag_text

MERGE = "merge"
REPLACE = "replace"


def merged_profile(
    profile: DataFrame | None, new_sets: DataFrame, mode: str = MERGE, keep_stored: bool = False
) -> DataFrame:
    """Apply per-user new tag sets (userId, new) to a stored profile (userId, tagsId).

    Output has one row per userId in either input. In ``merge`` mode tags are added to the
    stored set (:func:`merge_tag_sets`); in ``replace`` mode a user with new tags gets
    exactly those, and other users keep their stored value. ``keep_stored`` adds the
    stored value as ``stored`` for diffs.
    """
    new = new_sets.select("userId", "new")
    if profile is None:
        joined = new.withColumn("tagsId", F.lit(None).cast("string"))
    else:
        joined = profile.select("userId", "tagsId").join(new, "userId", "full_outer")
    if mode == MERGE:
        tags = merge_tag_sets(F.col("tagsId"), F.col("new"))
    elif mode == REPLACE:
        tags = F.when(F.size(F.col("new")) > 0, tag_text(F.col("new"))).otherwise(F.col("tagsId"))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    cols = [F.col("userId"), tags.alias("tagsId")]
    if keep_stored:
        cols.append(F.col("tagsId").alias("stored"))
    return joined.select(*cols)


def seen_users_merge(profile: DataFrame | None, new_sets: DataFrame) -> DataFrame:
    """Merge for the users the model saw only: stored-only users are left out."""
    new = new_sets.select("userId", "new")
    if profile is None:
        joined = new.withColumn("tagsId", F.lit(None).cast("string"))
    else:
        joined = new.join(profile.select("userId", "tagsId"), "userId", "left")
    return joined.select("userId", merge_tag_sets(F.col("tagsId"), F.col("new")).alias("tagsId"))


class InvalidUpdates(ValueError):
    """Raised (inside the job) when updates have a null or repeated key."""


def with_update_check(updates: DataFrame, key: str, name: str = "_present") -> DataFrame:
    """Add ``name``: True on every row, raising inside the job for a null or repeated key.

    One aggregate per key returns both the row and the number of rows, so the updates are read
    once and a hot key costs one row per input partition. The result is hash-partitioned on the
    key, which a following keyed join reuses.
    """
    others = [c for c in updates.columns if c != key]
    rows = updates.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.any_value(F.struct(*others)).alias("_row"))
    check = (
        F.when(F.col(key).isNull(), F.raise_error(F.lit(f"update with null {key}")))
        .when(F.col("_n") > 1, F.raise_error(F.concat(F.lit(f"repeated update {key} "), F.col(key).cast("string"))))
        .otherwise(F.lit(True))
    )
    return rows.select(key, "_row.*", check.alias(name))


def checked_updates(updates: DataFrame, key: str) -> DataFrame:
    """Updates that fail the job when read if a key is null or repeated."""
    return with_update_check(updates, key, "_checked").where(F.col("_checked")).drop("_checked")


def upsert(
    target: DataFrame | None,
    updates: DataFrame,
    key: str,
    columns: Sequence[str] | None = None,
    *,
    validate: bool = True,
) -> DataFrame:
    """Keyed upsert: insert new keys, replace the supplied columns of existing keys.

    A supplied null overwrites (columns are picked by a row-present marker, not by
    ``coalesce``). Target columns not supplied keep their values for existing keys and
    are null for inserted keys. Keys only in the target are unchanged. With ``validate``
    the marker itself raises for a null or repeated update key, so the check runs in
    the same job as the write and nothing is committed when it fails.
    """
    supplied = [c for c in (columns or updates.columns) if c != key]
    if not supplied:
        raise ValueError("an upsert must supply at least one column besides the key")
    checked = with_update_check(updates, key) if validate else updates.withColumn("_present", F.lit(True))
    upd = checked.select(key, *[F.col(c).alias(f"_u_{c}") for c in supplied], "_present")
    if target is None:
        return upd.select(key, *[F.when(F.col("_present"), F.col(f"_u_{c}")).alias(c) for c in supplied])
    out_cols = list(target.columns)
    joined = target.join(upd, key, "full_outer")
    picked: list[Column] = []
    for c in out_cols:
        if c == key:
            picked.append(F.col(key))
        elif c in supplied:
            picked.append(F.when(F.col("_present"), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c))
        else:
            picked.append(F.col(c))
    extra = [F.when(F.col("_present"), F.col(f"_u_{c}")).alias(c) for c in supplied if c not in out_cols]
    return joined.select(*picked, *extra)


def normalized_profile(profile: DataFrame) -> DataFrame:
    """Every stored tag set in canonical text: trimmed, distinct, sorted; null when empty."""
    return profile.select("userId", tag_text(clean_tokens(F.col("tagsId"))).alias("tagsId"))


def profile_tags_long(profile: DataFrame) -> DataFrame:
    """One row per (userId, clean token); users with no token give no row.

    Tokens are made distinct within the row, which is per user since userId is unique.
    """
    return profile.select("userId", F.explode(clean_tokens(F.col("tagsId"))).alias("tag_id"))


def holding_all(profile: DataFrame, tags: Iterable[str]) -> DataFrame:
    """Users whose clean tokens include every tag of ``tags`` (a narrow filter)."""
    wanted = F.array(*[F.lit(t) for t in sorted(set(tags))])
    tokens = clean_tokens(F.col("tagsId"))
    return profile.where(
        F.col("tagsId").isNotNull() & F.forall(wanted, lambda t: F.array_contains(tokens, t))
    ).select("userId")


def tag_set_diff(before: Column, after: Column) -> tuple[Column, Column]:
    """(added, removed): raw tokens in ``after`` not in ``before`` and vice versa, sorted."""
    b, a = raw_token_set(before), raw_token_set(after)
    return F.array_sort(F.array_except(a, b)), F.array_sort(F.array_except(b, a))

"""Column expressions over comma-joined tag sets.

A profile stores a user's tags as one string of tag ids joined by commas. Two readings
of that string are used:

* raw tokens: split at every comma, nothing trimmed, empty tokens kept. Merging uses
  this reading so that no stored token is ever lost or rewritten.
* clean tokens: split at commas, ASCII spaces trimmed, empty tokens dropped, repeats
  removed. Reports and normalisation use this reading.

All functions return Spark Columns and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def raw_tokens(tags: Column) -> Column:
    """Tokens of a stored tag string as written: untrimmed, empty tokens kept; null stays null."""
    return F.split(tags, ",", -1)


def clean_tokens(tags: Column) -> Column:
    """Distinct tokens trimmed of ASCII spaces with empty ones dropped; null stays null."""
    trimmed = F.regexp_replace(F.regexp_replace(tags, " *, *", ","), r"^ +| +\z", "")
    return F.array_remove(F.array_distinct(F.split(trimmed, ",", -1)), "")


def tag_text(tags: Column) -> Column:
    """Join an array of tag ids into canonical text: distinct, sorted as strings, comma-joined.

    An empty or null array gives null.
    """
    return F.when(F.size(tags) > 0, F.array_join(F.sort_array(F.array_distinct(tags)), ","))


def canonical_tags(tags: Column) -> Column:
    """Canonical form of a stored tag string: clean tokens, sorted, comma-joined; null when none."""
    return tag_text(clean_tokens(tags))


def merge_tag_sets(stored: Column, new_tags: Column) -> Column:
    """Add-only merge of new tag ids into a stored tag string.

    * no new tags (null or empty array): the stored value, untouched (null stays null);
    * nothing stored: the new tags as canonical text;
    * otherwise the union of the stored raw tokens and the new tags, deduplicated,
      sorted as strings and comma-joined.

    Stored tokens are never trimmed, so ``'5, 17'`` keeps ``' 17'`` and ``''`` gives ``',5'``.
    """
    has_new = new_tags.isNotNull() & (F.size(new_tags) > 0)
    union = F.array_join(F.sort_array(F.array_union(raw_tokens(stored), new_tags)), ",")
    return (
        F.when(~has_new, stored)
        .when(stored.isNull(), tag_text(new_tags))
        .otherwise(union)
    )


def raw_token_set(tags: Column) -> Column:
    """Distinct raw tokens of a tag string; null gives an empty array."""
    return F.coalesce(F.array_distinct(raw_tokens(tags)), F.array().cast("array<string>"))

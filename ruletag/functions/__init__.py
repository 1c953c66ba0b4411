"""Column-level building blocks: tag sets, date keys, rule parsing and text helpers."""

from ruletag.functions.dates import date_key, is_well_formed_key
from ruletag.functions.rules import attribute_text, range_end, range_start
from ruletag.functions.tags import (
    canonical_tags,
    clean_tokens,
    merge_tag_sets,
    raw_token_set,
    raw_tokens,
    tag_text,
)
from ruletag.functions.text import increment_age, name_length, upper_name

__all__ = [
    "attribute_text",
    "canonical_tags",
    "clean_tokens",
    "date_key",
    "increment_age",
    "is_well_formed_key",
    "merge_tag_sets",
    "name_length",
    "range_end",
    "range_start",
    "raw_token_set",
    "raw_tokens",
    "tag_text",
    "upper_name",
]

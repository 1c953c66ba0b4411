"""Parsing of value-rule text.

A range rule is written ``start-end``. It is split at every ``-``: the first part is the
start, the second the end, further parts are ignored and a missing part is null (so the
rule matches nothing). Nothing is trimmed and no form raises an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def range_start(rule: Column) -> Column:
    """First part of a range rule, or null."""
    return F.get(F.split(rule, "-", -1), 0)


def range_end(rule: Column) -> Column:
    """Second part of a range rule, or null when the rule has no ``-``."""
    return F.get(F.split(rule, "-", -1), 1)


def attribute_text(value: Column) -> Column:
    """An attribute as the text an exact rule is compared with (a double 1.0 gives '1.0')."""
    return value.cast("string")

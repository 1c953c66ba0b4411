"""Date keys compared by range rules.

Range rules hold ``yyyyMMdd`` bounds and are compared with keys as strings, so a key is
the first ten characters of the value written as text with every ``-`` removed. Nothing
is validated: ``1975-6-5`` gives ``197565`` and ``1975/06/15`` stays as it is. String
comparison is only meaningful for fixed-width keys; malformed keys simply fall outside
most bands.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(value: Column) -> Column:
    """``yyyyMMdd`` comparison key of a birthday-like value; null stays null.

    Strings are used as written. DATE values are written ``yyyy-MM-dd`` and timestamps
    ``yyyy-MM-dd HH:mm:ss`` before cutting, so all three give the same key for one day.
    Timestamps without a time zone are recommended, since a zoned timestamp is written
    in the session time zone.
    """
    return F.replace(F.substring(value.cast("string"), 1, 10), F.lit("-"), F.lit(""))


def is_well_formed_key(key: Column) -> Column:
    """True when a date key is exactly eight ASCII digits."""
    return key.rlike(r"^[0-9]{8}\z")

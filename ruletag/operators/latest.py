"""Latest version of each keyed document.

Documents arrive with repeats and late rows. The latest version of a key is the row with
the greatest ordering tuple (``modified`` then ``doc_id`` by default), whatever the
arrival order. It is computed as ``max(struct(order..., rest...))`` per key: an ordinary
aggregate with map-side partial aggregation, so a key holding a large share of all rows
is reduced inside each input partition before the shuffle, unlike a window ranking
which would send every row of that key to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, key: str, order: Sequence[str] = ("modified", "doc_id")
) -> DataFrame:
    """One row per non-null ``key``: the row with the greatest ``order`` tuple, all columns kept."""
    columns = df.columns
    rest = [c for c in columns if c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    latest = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(packed).alias("_latest"))
    # The key is taken from the grouping column itself so the result keeps the hash
    # partitioning of the aggregate and a following keyed join or window needs no shuffle.
    return latest.select(*[F.col(key) if c == key else F.col("_latest")[c].alias(c) for c in columns])

"""Accounts that belong to one person, recognised by the devices they share."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A device with more accounts is public and says nothing about who uses it.
MOST_ACCOUNTS = 20


def device_links(uses: DataFrame, most_accounts: int = MOST_ACCOUNTS) -> DataFrame:
    """(node, root): each account of a private device with the smallest one, from ``uses`` (device_id, userId)."""
    uses = uses.where("device_id IS NOT NULL AND userId IS NOT NULL").select("device_id", "userId").distinct()
    devices = uses.groupBy("device_id").agg(F.min("userId").alias("root"), F.count(F.lit(1)).alias("_n"))
    private = devices.where(F.col("_n").between(2, most_accounts)).select("device_id", "root")
    return uses.join(private, "device_id").where("userId > root").select(F.col("userId").alias("node"), "root").distinct()


def connected(links: DataFrame, folder: str) -> DataFrame:
    """(node, root): every linked node except the smallest of its connected set, with that smallest one.

    ``links`` holds pairs with ``root < node``. Each round hangs nodes under the smallest one known to their neighbours, once from
    above and once from below, so that the number of rounds grows with the logarithm of the longest chain. Rounds are
    tables in ``folder``.
    """
    spark = links.sparkSession
    seen = None
    for number in count():
        path = f"{folder}/round-{number}"
        links.write.parquet(path)
        links = spark.read.parquet(path)
        digest = F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))
        state = links.agg(F.count(F.lit(1)), digest).first()
        if state == seen:
            return links
        seen = state
        above = links.groupBy("node").agg(F.min("root").alias("least"))
        links = links.join(above.withColumnRenamed("node", "root"), "root", "left").select("node", F.coalesce("least", "root").alias("root")).distinct()
        least = links.groupBy("node").agg(F.min("root").alias("least"))
        ends = F.explode(F.array(F.col("node"), F.col("root"))).alias("node")
        links = links.join(least, "node").select(ends, F.col("least").alias("root")).where("node > root").distinct()


def person_tags(tags: DataFrame, persons: DataFrame) -> DataFrame:
    """(personId, tags): the distinct tags of each person's accounts, from (userId, tag_id) and (userId, personId)."""
    return tags.join(persons, "userId").groupBy("personId").agg(F.collect_set("tag_id").alias("tags"))

"""Reading corpus tables and keeping intermediate ones in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruletag.plans.files import delete_folder
from ruletag.plans.workspace import new_work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` under the checkpoint directory and read it back.

    Later steps then start from files that every executor can reach, so a lost executor
    costs its running tasks only.
    """
    path = new_work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


class WorkTables:
    """Tables that only the steps of one operator read; they go once its result is stored."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.paths = spark, []

    def stored(self, frame: DataFrame, name: str) -> DataFrame:
        path = new_work_dir(self.spark, name)
        self.paths.append(path)
        frame.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)

    def drop(self) -> None:
        for path in self.paths:
            delete_folder(self.spark, path)
        self.paths.clear()


BROADCAST_ROWS = 1_000_000


def few_ids(ids: DataFrame, name: str) -> DataFrame:
    """``ids`` (narrow rows of ids), stored, as the side of a join with a table of texts.

    Up to ``BROADCAST_ROWS`` rows, some tens of megabytes, are broadcast, so that the texts stay where they
    are; more rows are left to an ordinary shuffled join.
    """
    ids = stored(ids, name)
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids

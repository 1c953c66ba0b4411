"""The tag catalog: a parent-pointer tree of models and value rules.

Level-4 rows are models; their ``rule`` is a source descriptor. Level-5 rows whose
``pid`` is a model are its value rules; their ``id`` is the tag to assign and their
``rule`` a condition. The catalog is a small dimension table: jobs bring at most one
model's rules to the driver, behind a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CATALOG_COLUMNS = ("id", "name", "rule", "pid", "level", "state", "remark", "utime")

MODEL_LEVEL = 4
VALUE_LEVEL = 5


class CatalogTooLarge(ValueError):
    """Raised when rules that must be held in memory exceed the configured bound."""


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog stored as Parquet."""
    return spark.read.parquet(path)


def model_rows(catalog: DataFrame, model_id: int) -> DataFrame:
    """A model's own row and its direct children: ``id = m OR pid = m``, as (id, rule, pid)."""
    return catalog.where((F.col("id") == model_id) | (F.col("pid") == model_id)).select(
        "id", "rule", "pid"
    )


def value_rules(catalog: DataFrame, model_id: int) -> DataFrame:
    """Direct children of one model, whatever their state, as (id, rule)."""
    return catalog.where(F.col("pid") == model_id).select("id", "rule")


def model_rule(catalog: DataFrame, model_id: int) -> DataFrame:
    """The model's own (id, rule) row; evaluating it fails when the model does not exist.

    The check is part of the plan (a one-row left join and ``raise_error``), so no extra
    job runs and the failure surfaces whenever the result is read.
    """
    spark = catalog.sparkSession
    anchor = spark.range(1).select(F.lit(model_id).cast("bigint").alias("_want"))
    found = catalog.where(F.col("id") == model_id).select("id", "rule")
    joined = anchor.join(found, F.col("_want") == F.col("id"), "left")
    missing = F.raise_error(F.lit(f"catalog has no model with id {model_id}"))
    return joined.select(
        F.when(F.col("id").isNull(), missing.cast("bigint")).otherwise(F.col("id")).alias("id"),
        F.col("rule"),
    )


def collect_bounded(df: DataFrame, limit: int, what: str) -> list:
    """Collect a small relation to the driver, failing if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise CatalogTooLarge(f"{what} has more than {limit} rows")
    return rows


def id_text(column: str = "id") -> Column:
    """A catalog id as the decimal text that tag strings hold."""
    return F.col(column).cast("string")

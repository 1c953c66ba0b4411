"""Relational catalog access over JDBC.

Credentials come from Spark configuration (``spark.ruletag.jdbc.user``,
``spark.ruletag.jdbc.password``, ``spark.ruletag.jdbc.driver``) or from a properties dict
the caller builds from its own secret store; they are never written in code.

Large tables are read in parallel by id ranges (``partitionColumn``/``lowerBound``/
``upperBound``/``numPartitions``); otherwise JDBC reads in one task. Filters on the
DataFrame are pushed to the database, so :func:`jdbc_model_rows` transfers only the
model's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CONF_PREFIX = "spark.ruletag.jdbc."


def jdbc_properties(spark: SparkSession, prefix: str = CONF_PREFIX) -> dict[str, str]:
    """Connection properties (user, password, driver) taken from the session configuration."""
    props = {}
    for key in ("user", "password", "driver"):
        value = spark.conf.get(prefix + key, None)
        if value is not None:
            props[key] = value
    return props


def jdbc_table_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    *,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a whole table; split into id ranges when partition options are given."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties,
    )


def jdbc_model_rows(
    spark: SparkSession, url: str, table: str, model_id: int, properties: dict[str, str]
) -> DataFrame:
    """One model's row and its value rules, filtered in the database (pushed-down OR)."""
    catalog = spark.read.jdbc(url, table, properties=properties)
    return catalog.where((F.col("id") == model_id) | (F.col("pid") == model_id)).select(
        "id", "rule", "pid"
    )


def jdbc_overwrite(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Replace a table's contents with the DataFrame's rows."""
    df.write.jdbc(url, table, mode="overwrite", properties=properties)

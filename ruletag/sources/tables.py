"""Reading the user source a model's descriptor names.

A descriptor names an index (``source``) and the fields to keep. Where that index lives
is decided by a *table locator*, chosen by the caller:

* :class:`ParquetTables` — each source is ``<root>/<source>.parquet`` (files or a folder);
* :class:`CatalogTables` — each source is a table in the session catalog;
* :class:`ElasticsearchIndices` — each source is read through the Elasticsearch Spark
  connector from the given nodes (needs the connector on the classpath).

Only the listed fields are selected right after the scan, so Parquet reads prune to
them. An absent source can be treated as empty; any other read failure is raised. What Spark
reports for an absent one is each locator's ``absent``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ruletag.operators.literal import literal_frame
from ruletag.sources.descriptors import SourceDescriptor


class ParquetTables:
    """Sources stored as Parquet under one root folder."""

    absent = "PATH_NOT_FOUND"

    def __init__(self, root: str, suffix: str = ".parquet"):
        self.root = root.rstrip("/")
        self.suffix = suffix

    def path(self, source: str) -> str:
        return f"{self.root}/{source}{self.suffix}"

    def read(self, spark: SparkSession, source: str, schema: StructType | None = None) -> DataFrame:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(self.path(source))


class CatalogTables:
    """Sources registered as tables or views in the session catalog."""

    absent = "TABLE_OR_VIEW_NOT_FOUND"

    def __init__(self, database: str | None = None):
        self.database = database

    def read(self, spark: SparkSession, source: str, schema: StructType | None = None) -> DataFrame:
        name = source if self.database is None else f"{self.database}.{source}"
        return spark.read.table(name)


class ElasticsearchIndices:
    """Sources read through the Elasticsearch Spark connector.

    The connector itself returns no rows for an absent index if ``options`` has
    ``es.index.read.missing.as.empty``.
    """

    absent = None

    def __init__(self, nodes: str, options: dict[str, str] | None = None):
        self.nodes = nodes
        self.options = dict(options or {})

    def read(self, spark: SparkSession, source: str, schema: StructType | None = None) -> DataFrame:
        reader = spark.read.format("org.elasticsearch.spark.sql").option("es.nodes", self.nodes)
        for key, value in self.options.items():
            reader = reader.option(key, value)
        return reader.load(source)


def is_missing_path(error: AnalysisException) -> bool:
    """True only for a location that does not exist (not for one that cannot be read)."""
    return error.getCondition() == ParquetTables.absent


def read_source(
    spark: SparkSession,
    descriptor: SourceDescriptor,
    tables,
    *,
    missing_ok: bool = False,
    schema: StructType | None = None,
) -> DataFrame:
    """Read the descriptor's source keeping only its listed fields, in listed order.

    With ``missing_ok`` an absent source gives zero rows with ``schema`` (which must then
    be given); a source that exists but cannot be read still raises.
    """
    fields = list(descriptor.fields)
    try:
        df = tables.read(spark, descriptor.source)
    except AnalysisException as error:
        if missing_ok and error.getCondition() == tables.absent:
            if schema is None:
                raise ValueError("an absent source needs a declared schema") from error
            return literal_frame(spark, [], schema).select(*fields)
        raise
    return df.select(*fields)

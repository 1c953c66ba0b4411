"""Small relations built from rows already held by the driver.

Rules collected behind a size check are turned back into a relation as one literal
array of structs over a single-row range. The plan stays in the JVM (no Python worker
deserialises rows) and Catalyst folds the literal, so broadcasting it is cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def literal_frame(spark: SparkSession, rows: Sequence, schema: StructType) -> DataFrame:
    """A DataFrame with ``rows`` (tuples or Rows in ``schema`` order) and exactly ``schema``."""
    fields = schema.fields
    structs = [
        F.struct(*[F.lit(row[i]).cast(f.dataType).alias(f.name) for i, f in enumerate(fields)]) for row in rows
    ]
    array_type = f"array<struct<{','.join(f'`{f.name}`:{f.dataType.simpleString()}' for f in fields)}>>"
    values = F.array(*structs).cast(array_type) if structs else F.array().cast(array_type)
    return spark.range(1, numPartitions=1).select(F.inline(values))

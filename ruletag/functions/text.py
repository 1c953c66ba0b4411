"""Scalar text and number helpers used on user documents.

Each helper is a native Spark expression. The ``*_udf`` variants show the same logic
declared as a Python UDF in the three usual styles (bare decorator, decorator with a
declared return type, wrapping an existing function); they exist so user-written UDFs
can be checked against the native form, and they return null on null input like the
native forms. Prefer the native form in production: it stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType


def upper_name(name: Column) -> Column:
    """Unicode default upper-case mapping, independent of locale; null stays null."""
    return F.upper(name)


def name_length(name: Column) -> Column:
    """Number of Unicode code points; null stays null."""
    return F.length(name).cast("int")


def increment_age(age: Column) -> Column:
    """Age plus one as an integer; null stays null and values are not checked."""
    return (age + F.lit(1)).cast("int")


@F.udf
def upper_name_udf(name):
    return None if name is None else name.upper()


@F.udf(returnType=IntegerType())
def increment_age_udf(age):
    return None if age is None else int(age) + 1


def _code_points(name):
    return None if name is None else len(name)


name_length_udf = F.udf(_code_points, IntegerType())

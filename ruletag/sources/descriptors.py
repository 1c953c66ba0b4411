"""Source descriptors: which table a model reads and which fields it keeps.

A descriptor is ``key=value`` pairs joined by ``##`` with the keys inType, esNodes,
esIndex, esType and selectFields. Parsing runs as one Spark job over the whole catalog
(higher-order functions, no Python per row):

* the rule splits at every ``##``, from the left, and each piece at its first ``=``; the value keeps any later ``=``;
* a repeated key takes its last value;
* ``source`` is esIndex without one trailing ``/_doc``; ``fields`` is selectFields split
  at commas with each name trimmed;
* a descriptor is valid when the rule is present, every piece has ``=``, every key is one
  of the five names (case-sensitive) and all five are present.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ruletag.sources.catalog import MODEL_LEVEL

# The five descriptor keys, in the order they are usually written.
DESCRIPTOR_KEYS = ("inType", "esNodes", "esIndex", "esType", "selectFields")


class InvalidDescriptor(ValueError):
    """Raised when a model's descriptor cannot be used to read its source."""


@dataclass(frozen=True)
class SourceDescriptor:
    model_id: int
    in_type: str
    nodes: str
    index: str
    doc_type: str
    source: str
    fields: tuple[str, ...]

    @property
    def key_field(self) -> str:
        """The user key: the first listed field."""
        return self.fields[0]

    @property
    def attribute_field(self) -> str:
        """The attribute matched by value rules: the second listed field."""
        return self.fields[1]


def _pieces(rule: Column) -> Column:
    """The rule split at every ``##``, as (key, value); both null for a piece without ``=``."""
    return F.transform(
        F.split(rule, "##", -1),
        lambda p: F.when(
            F.contains(p, F.lit("=")),
            F.struct(F.substring_index(p, "=", 1).alias("key"), F.substring(p, F.instr(p, "=") + 1, F.length(p)).alias("value")),
        ),
    )


def _value_of(rule: Column, key: str) -> Column:
    """The value of the last piece whose key is ``key``, or null when no piece has that key."""
    return F.try_element_at(F.filter(_pieces(rule), lambda p: p["key"] == key), F.lit(-1))["value"]


def _well_formed(rule: Column) -> Column:
    """Every piece is ``key=value`` with one of the five keys, and all five keys occur."""
    keys = F.transform(_pieces(rule), lambda p: F.coalesce(p["key"], F.lit("")))
    return F.forall(keys, lambda k: k.isin(*DESCRIPTOR_KEYS)) & (F.size(F.array_distinct(keys)) == len(DESCRIPTOR_KEYS))


def descriptor_struct(rule: Column) -> Column:
    """The parsed descriptor as a struct (inType, esNodes, esIndex, esType, source, fields, valid)."""
    values = {k: _value_of(rule, k) for k in DESCRIPTOR_KEYS}
    return F.struct(
        values["inType"].alias("inType"),
        values["esNodes"].alias("esNodes"),
        values["esIndex"].alias("esIndex"),
        values["esType"].alias("esType"),
        F.regexp_replace(values["esIndex"], r"/_doc\z", "").alias("source"),
        F.transform(F.split(values["selectFields"], ",", -1), lambda f: F.trim(f)).alias("fields"),
        F.coalesce(_well_formed(rule), F.lit(False)).alias("valid"),
    )


def parse_descriptors(rules: DataFrame) -> DataFrame:
    """Parse (id, rule) rows into (id, inType, esNodes, esIndex, esType, source, fields, valid)."""
    return rules.select("id", descriptor_struct(F.col("rule")).alias("_d")).select("id", "_d.*")


def source_descriptors(catalog: DataFrame) -> DataFrame:
    """Parsed descriptors of every model (level-4 row) in the catalog."""
    return parse_descriptors(catalog.where(F.col("level") == MODEL_LEVEL).select("id", "rule"))


def to_descriptor(model_id: int, parsed) -> SourceDescriptor:
    """A validated :class:`SourceDescriptor` from a parsed descriptor row or struct."""
    if parsed is None or not parsed["valid"]:
        raise InvalidDescriptor(f"model {model_id} has an invalid source descriptor")
    fields = tuple(parsed["fields"])
    if len(fields) < 2 or any(f == "" for f in fields):
        raise InvalidDescriptor(f"model {model_id} must list a key field and an attribute field")
    return SourceDescriptor(
        model_id=model_id,
        in_type=parsed["inType"],
        nodes=parsed["esNodes"],
        index=parsed["esIndex"],
        doc_type=parsed["esType"],
        source=parsed["source"],
        fields=fields,
    )


def descriptor_for(catalog: DataFrame, model_id: int) -> SourceDescriptor:
    """Fetch and validate one model's descriptor (a single row reaches the driver)."""
    rows = parse_descriptors(catalog.where(F.col("id") == model_id).select("id", "rule")).take(2)
    if not rows:
        raise InvalidDescriptor(f"catalog has no model with id {model_id}")
    return to_descriptor(model_id, rows[0])

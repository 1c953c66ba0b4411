"""Catalog, descriptor and source readers."""

from ruletag.sources.catalog import (
    CatalogTooLarge,
    model_rows,
    model_rule,
    read_catalog,
    value_rules,
)
from ruletag.sources.descriptors import (
    InvalidDescriptor,
    SourceDescriptor,
    descriptor_for,
    parse_descriptors,
    source_descriptors,
)
from ruletag.sources.tables import (
    CatalogTables,
    ElasticsearchIndices,
    ParquetTables,
    read_source,
)

__all__ = [
    "CatalogTables",
    "CatalogTooLarge",
    "ElasticsearchIndices",
    "InvalidDescriptor",
    "ParquetTables",
    "SourceDescriptor",
    "descriptor_for",
    "model_rows",
    "model_rule",
    "parse_descriptors",
    "read_catalog",
    "read_source",
    "source_descriptors",
    "value_rules",
]

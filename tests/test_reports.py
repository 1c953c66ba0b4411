"""Profile reports on rows written by hand, and table locators."""

import pytest

from ruletag.operators.reports import conflicting_model_tags, profile_tag_names, usable_documents


def _rows(df):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()), key=str)


PROFILE = [(9, "1,2"), (10, "5, 6,5"), (11, "5,8"), (12, None), (13, "99"), (14, "6,5,8,9")]


@pytest.mark.parametrize("more", [0, 5000])
def test_catalog_reports(spark, more):
    # Made-up catalog: rules 1 and 2 have no parent; 5 and 6 belong to model 4, 8 and 9 to model 7.
    rows = [(1, "one", None, 5), (2, "two", None, 5), (5, "a", 4, 5), (6, "b", 4, 5), (8, "c", 7, 5), (9, "d", 7, 5)]
    rows += [(1000 + i, f"n{i}", 1, 5) for i in range(more)]
    catalog = spark.createDataFrame(rows, "id bigint, name string, pid bigint, level int")
    profile = spark.createDataFrame(PROFILE, "userId bigint, tagsId string")
    assert _rows(conflicting_model_tags(profile, catalog)) == [(10, 4, "5,6"), (14, 4, "5,6"), (14, 7, "8,9")]
    names = {r["userId"]: r["names"] for r in profile_tag_names(profile, catalog).collect()}
    assert names == {9: ["one", "two"], 10: ["a", "b"], 11: ["a", "c"], 12: [], 13: [], 14: ["a", "b", "c", "d"]}


def test_usable_documents_come_back_unchanged(spark):
    rows = [("d1", 1, 1, "1975-06-15"), ("d2", 2, 1, "19750615\n"), ("d3", None, 1, None), ("d4", 4, 3, None), ("d5", 5, 2, None)]
    docs = spark.createDataFrame(rows, "doc_id string, id bigint, gender int, birthday string")
    rules = spark.createDataFrame([(5, "1"), (6, "2")], "id bigint, rule string")
    assert _rows(usable_documents(docs, rules)) == [rows[0], rows[4]]


def test_catalog_table_locator_reads_like_parquet(spark, sf001):
    from ruletag.sources.descriptors import descriptor_for
    from ruletag.sources.tables import CatalogTables, ParquetTables, read_source

    catalog = spark.read.parquet(f"{sf001}/tag_catalog.parquet")
    d = descriptor_for(catalog, 14)
    spark.read.parquet(f"{sf001}/{d.source}.parquet").createOrReplaceTempView(d.source)
    try:
        via_catalog = read_source(spark, d, CatalogTables())
        via_files = read_source(spark, d, ParquetTables(sf001))
        assert via_catalog.columns == via_files.columns == list(d.fields)
        assert _rows(via_catalog) == _rows(via_files)
    finally:
        spark.catalog.dropTempView(d.source)

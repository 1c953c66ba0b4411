"""Descriptor parsing agrees with a plain-Python statement of the rules."""

from pyspark.sql import functions as F

from ruletag.sources.descriptors import DESCRIPTOR_KEYS, parse_descriptors, source_descriptors

EDGE_RULES = [
    "inType=Elasticsearch##esNodes=host:9200##esIndex=users##esType=_doc##selectFields=id,gender",
    "esType=_doc##selectFields=id, birthday##inType=x##esNodes=n##esIndex=users/_doc",
    "inType=a##esNodes=b##esIndex=a=b##esType=c##selectFields=id",
    "inType=a##esNodes=b##esIndex=first##esIndex=second##esType=c##selectFields=id,x",
    "inType=a##esNodes##esIndex=i##esType=c##selectFields=id",
    "inType=a##esNodes=b##esIndex=i##esType=c##selectFields=id##",
    "inType=a##esNodes=b##esIndex=i##esType=c##selectFields=id##esUser=reader",
    "inType=a##esNodes=b##esIndex=i##selectFields=id",
    "intype=a##esNodes=b##esIndex=i##esType=c##selectFields=id",
    "inType=a###esNodes=b##esIndex=i##esType=c##selectFields=id",
    "inType=a#####esNodes=b##esIndex=i##esType=c##selectFields=id",
    "",
    "##",
    "inType=##esNodes=##esIndex=##esType=##selectFields=",
    "inType=a#b##esNodes=b##esIndex=i/_doc/_doc##esType=c##selectFields= id , x ,",
    None,
]


def expected(rule):
    """Reference semantics written directly in Python."""
    if rule is None:
        return (None, None, None, None, None, None, False)
    pieces = rule.split("##")
    values, ok = {}, True
    for piece in pieces:
        if "=" not in piece:
            ok = False
            key = piece
            continue
        key, value = piece.split("=", 1)
        values[key] = value
        if key not in DESCRIPTOR_KEYS:
            ok = False
    ok = ok and all(k in values for k in DESCRIPTOR_KEYS)
    index = values.get("esIndex")
    source = index[: -len("/_doc")] if index is not None and index.endswith("/_doc") else index
    fields = None if values.get("selectFields") is None else tuple(f.strip(" ") for f in values["selectFields"].split(","))
    return (values.get("inType"), values.get("esNodes"), index, values.get("esType"), source, fields, ok)


def _parsed(df):
    out = {}
    for r in parse_descriptors(df).collect():
        out[r["id"]] = (r["inType"], r["esNodes"], r["esIndex"], r["esType"], r["source"],
                        None if r["fields"] is None else tuple(r["fields"]), r["valid"])
    return out


def test_edge_rules_match_reference(spark):
    df = spark.createDataFrame(list(enumerate(EDGE_RULES)), "id bigint, rule string")
    got = _parsed(df)
    for i, rule in enumerate(EDGE_RULES):
        assert got[i] == expected(rule), rule


def test_catalog_descriptors_match_reference(spark, sf001):
    catalog = spark.read.parquet(f"{sf001}/tag_catalog.parquet")
    models = catalog.where(F.col("level") == 4).select("id", "rule").collect()
    got = {r["id"]: r for r in source_descriptors(catalog).collect()}
    assert set(got) == {m["id"] for m in models}
    for m in models:
        r = got[m["id"]]
        row = (r["inType"], r["esNodes"], r["esIndex"], r["esType"], r["source"],
               None if r["fields"] is None else tuple(r["fields"]), r["valid"])
        assert row == expected(m["rule"]), m["id"]


def test_only_a_suffix_at_the_very_end_is_removed(spark):
    rule = "inType=x##esNodes=x##esIndex={}##esType=x##selectFields=id"
    rows = [(1, rule.format("i/_doc"), 4), (2, rule.format("i/_doc\n"), 4)]
    found = source_descriptors(spark.createDataFrame(rows, "id long, rule string, level int")).collect()
    assert {r[0]: r["source"] for r in found} == {1: "i", 2: "i/_doc\n"}

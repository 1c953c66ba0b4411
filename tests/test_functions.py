"""Column functions on small rows built here, including odd ones."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ruletag.functions import (
    canonical_tags,
    date_key,
    increment_age,
    merge_tag_sets,
    name_length,
    range_end,
    range_start,
    upper_name,
)
from ruletag.functions.text import increment_age_udf, name_length_udf, upper_name_udf


def one(spark, value, schema, expr):
    return spark.createDataFrame([(value,)], f"v {schema}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_date_key_forms(spark):
    cases = {
        "1975-06-15": "19750615",
        "1975-06-15T01:02:03Z": "19750615",
        "1975-06-15 01:02:03": "19750615",
        "1975-6-5": "197565",
        "1975/06/15": "1975/06/15",
        " 1975-06-15": " 1975061",
        "": "",
        None: None,
    }
    for raw, key in cases.items():
        assert one(spark, raw, "string", date_key) == key, raw
    assert one(spark, dt.date(1975, 6, 15), "date", date_key) == "19750615"
    assert one(spark, dt.datetime(1975, 6, 15, 23, 59), "timestamp_ntz", date_key) == "19750615"


def test_range_bounds_never_fail(spark):
    rows = [("1950",), ("1950-",), ("1-2-3",), (None,), ("19500101-19591231",), ("-",)]
    got = spark.createDataFrame(rows, "rule string").select(range_start("rule"), range_end("rule")).collect()
    assert [tuple(r) for r in got] == [("1950", None), ("1950", ""), ("1", "2"), (None, None), ("19500101", "19591231"), ("", "")]


def _merge(spark, new, stored):
    df = spark.createDataFrame([(new, stored)], "new array<string>, stored string")
    return df.select(merge_tag_sets(F.col("stored"), F.col("new")).alias("r")).first()["r"]


def test_merge_cases(spark):
    assert _merge(spark, ["5"], "5,17") == "17,5"
    assert _merge(spark, ["6"], "5,17") == "17,5,6"
    assert _merge(spark, None, "5,5") == "5,5"
    assert _merge(spark, [], "5,5") == "5,5"
    assert _merge(spark, ["5"], None) == "5"
    assert _merge(spark, None, None) is None
    assert _merge(spark, ["5"], "") == ",5"
    assert _merge(spark, ["17"], "5, 17") == " 17,17,5"


def test_canonical_tags(spark):
    rows = [("7, 16",), ("5,5,,",), (None,), ("",), (" , ",), ("99,1001, 5",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(canonical_tags(F.col("t"))).collect()]
    assert got == ["16,7", "5", None, None, None, "1001,5,99"]


# Names and ages below are made up for the test; they include case-less CJK, an ideographic
# space, a decomposed accent and the German sharp s.
NAMES = ["mILa7", "Óscar-P", "陈小满", "　wu ", "chloe\u0308", "groß", "", None]
AGES = [33, 71, 0, None, -1, 104, 26, 12]


def test_text_helpers_match_python_and_udfs(spark):
    df = spark.createDataFrame([(n, a) for n, a in zip(NAMES, AGES)], "name string, age int")
    rows = df.select(
        "name", "age",
        upper_name(F.col("name")).alias("u"), upper_name_udf(F.col("name")).alias("uu"),
        name_length(F.col("name")).alias("n"), name_length_udf(F.col("name")).alias("nu"),
        increment_age(F.col("age")).alias("a"), increment_age_udf(F.col("age")).alias("au"),
    ).collect()
    for r in rows:
        assert r["u"] == (None if r["name"] is None else r["name"].upper())
        assert r["u"] == r["uu"]
        assert r["n"] == (None if r["name"] is None else len(r["name"]))
        assert r["n"] == r["nu"]
        assert r["a"] == (None if r["age"] is None else r["age"] + 1)
        assert r["a"] == r["au"]


tags = st.lists(st.sampled_from(["5", "6", "17", "", " 17", "99"]), max_size=5)


@settings(max_examples=10, deadline=None)
@given(stored=st.one_of(st.none(), tags.map(",".join)), a=st.lists(st.sampled_from(["5", "6", "18"]), max_size=3),
       b=st.lists(st.sampled_from(["5", "6", "18"]), max_size=3))
def test_merge_laws(spark, stored, a, b):
    once = _merge(spark, a, stored)
    assert _merge(spark, a, once) == once  # idempotent
    if stored is not None and a:
        assert set(stored.split(",")) <= set(once.split(","))  # loses no stored token
    ab = _merge(spark, b, _merge(spark, a, stored))
    ba = _merge(spark, a, _merge(spark, b, stored))
    assert ab == ba  # order of models does not matter

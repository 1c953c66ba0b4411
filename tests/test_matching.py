"""Matching: any number of rules gives the stated matches; edge keys behave as specified."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ruletag.operators.matching import exact_matches, range_matches, year_prefix

BANDS = [(15, "19500101-19591231"), (16, "19600101-19691231"), (17, "19700101-19791231"),
         (22, "19650101-19741231"), (23, "1940"), (24, "19400101-19491231-old"), (25, "1-10"), (26, None)]
DOCS = [(1, "1975-06-15"), (2, "1950-01-01"), (3, "1959-12-31"), (4, None), (5, "1975-6-5"), (6, "9"),
        (7, "1968-02-02"), (None, "1955-01-01"), (8, "1945/01/01"), (9, "2030-01-01"), (10, "1970-01-01"),
        (1, "1975-06-15")]


def _set(df):
    """Distinct (user, tag) pairs: how often a pair repeats is not part of the result."""
    return sorted({(r["userId"], r["tag"]) for r in df.collect()}, key=str)


def test_range_edges(spark):
    docs = spark.createDataFrame(DOCS, "id bigint, birthday string")
    rules = spark.createDataFrame(BANDS, "id bigint, rule string")
    got = _set(range_matches(docs, "id", "birthday", rules))
    assert (2, "15") in got and (3, "15") in got  # both ends inclusive
    assert (5, "17") in got  # '197565' sorts inside the 1970s band
    assert all(u != 6 for u, _ in got)  # '9' is above '1-10' in string order
    assert (7, "16") in got and (7, "22") in got  # overlapping bands give both
    assert all(u not in (4, 9) for u, _ in got)
    assert all(t not in ("23", "26") for _, t in got)  # missing bound matches nothing
    assert (8, "24") in got  # extra parts ignored


def test_exact_text_compare(spark):
    docs = spark.createDataFrame([(1, 1), (2, 2), (3, 0), (4, None), (5, 3), (None, 1), (1, 2)], "id bigint, gender int")
    rules = spark.createDataFrame([(5, "1"), (6, "2"), (7, "0"), (57, None), (13, "5 ")], "id bigint, rule string")
    expected = {(1, "5"), (1, "6"), (2, "6"), (3, "7"), (4, None), (5, None)}
    assert set(_set(exact_matches(docs, "id", "gender", rules))) == expected


@pytest.mark.parametrize("n", [10, 20_000])
def test_rule_count_does_not_change_the_matches(spark, n):
    docs = spark.createDataFrame([(i, i % 12, f"{1900 + i}-03-04") for i in range(40)], "id bigint, code int, day string")
    codes = spark.range(n).selectExpr("id", "cast(id as string) AS rule")
    assert set(_set(exact_matches(docs, "id", "code", codes))) == {(i, str(i % 12) if i % 12 < n else None) for i in range(40)}
    years = spark.range(n).selectExpr("id", "concat(1900 + id, '0101-', 1900 + id, '1231') AS rule")
    # Five-digit years start with the same digits as others but hold longer bounds.
    found = {(u, t) for u, t in _set(range_matches(docs, "id", "day", years)) if int(t) < 8100}
    assert found == {(i, str(i)) for i in range(40) if i < n}


@given(texts=st.lists(st.text(alphabet="019/:a -", max_size=6), min_size=2, max_size=20))
@settings(max_examples=10, deadline=None)
def test_year_prefix_keeps_string_order(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", year_prefix(F.col("t")).alias("y")).collect()
    years = [r["y"] for r in sorted(rows, key=lambda r: r["t"])]
    assert years == sorted(years)


def test_plans_stay_in_the_jvm(spark, sf001):
    from ruletag import jobs

    for name in ("range_tag_match", "exact_tag_match", "gender_model", "profile_tag_names", "conflicting_model_tags"):
        plan = jobs.__dict__[name](spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "CartesianProduct" not in plan, name


def test_scans_prune_and_push_filters(spark, sf001):
    from ruletag import jobs

    plan = jobs.range_tag_match(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:bigint,birthday:string>" in plan
    assert "IsNotNull(id)" in plan
    catalog = spark.read.parquet(f"{sf001}/tag_catalog.parquet")
    from ruletag.sources.catalog import model_rows

    plan = model_rows(catalog, 4)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(EqualTo(id,4),EqualTo(pid,4))]" in plan


def test_many_bands_match_brute_force(spark):
    # One band per year and one per decade (overlapping), built from a rule, not typed in.
    bands = [(1000 + y, f"{y}0101-{y}1231") for y in range(1900, 2200)]
    bands += [(5000 + d, f"{d}0101-{d + 9}1231") for d in range(1900, 2200, 10)]
    keys = ["1975-06-15", "1900-01-01", "2199-12-31", "1899-12-31", "2200-01-01", "1975-6-5", "19", "",
            "1950/06/15", "2000-02-29 10:00:00", None, "abc", "1999-12-31T23:59:59Z"]
    docs = [(i % 7, k) for i, k in enumerate(keys * 4)]
    got = _set(range_matches(spark.createDataFrame(docs, "id bigint, birthday string"), "id", "birthday",
                             spark.createDataFrame(bands, "id bigint, rule string")))
    expected = set()
    for uid, raw in docs:
        if raw is None:
            continue
        key = raw[:10].replace("-", "")
        for tag, rule in bands:
            start, end = rule.split("-")[:2]
            if start <= key <= end:
                expected.add((uid, str(tag)))
    assert sorted(set(got)) == sorted(expected)


def test_hot_key_is_combined_before_the_shuffle(spark):
    from ruletag.operators.latest import latest_per_key
    from ruletag.operators.matching import new_tag_sets

    # One key holds a third of the rows (a shared account); the rows are generated.
    rows = [(1 if i % 3 == 0 else i, "1" if i % 2 else "2", f"2024-01-{i % 28 + 1:02d}", f"d{i}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "id bigint, gender string, modified string, doc_id string").repartition(6)
    rules = spark.createDataFrame([(5, "1"), (6, "2")], "id bigint, rule string")
    sets = new_tag_sets(exact_matches(docs, "id", "gender", rules))
    plan = sets._jdf.queryExecution().executedPlan().toString()
    assert plan.index("partial_collect_set") > plan.index("Exchange hashpartitioning")  # partial below the shuffle
    latest = latest_per_key(docs, "id", ("modified", "doc_id"))
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan and plan.index("partial_max") > plan.index("Exchange hashpartitioning")
    hot = {r["userId"]: sorted(r["new"]) for r in sets.collect()}[1]
    assert hot == ["5", "6"]
    assert latest.where("id = 1").first()["modified"] == "2024-01-28"


def test_code_shared_by_many_users(spark):
    # Generated rows: a third of users share one code, and one user repeats many times.
    rows = [(i, 1 if i % 3 == 0 else i % 50) for i in range(2000)] + [(7, 3)] * 500
    docs = spark.createDataFrame(rows, "id bigint, code int")
    rules = spark.createDataFrame([(100 + c, str(c)) for c in range(50)], "id bigint, rule string")
    assert set(_set(exact_matches(docs, "id", "code", rules))) == {(u, str(100 + c)) for u, c in rows}

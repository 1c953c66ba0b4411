"""Profile refresh, order figures and tag sets against plain restatements of their rules."""

from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from ruletag import jobs
from ruletag.operators.refresh import refreshed_profile
from ruletag.operators.tag_sets import frequent_tag_sets
from ruletag.sources.descriptors import SourceDescriptor
from ruletag.sources.tables import CatalogTables, ParquetTables, read_source


def tokens(text):
    return {t.strip(" ") for t in (text or "").split(",")} - {""}


def test_refresh_drops_stale_tags_only(spark):
    profile = spark.createDataFrame([(1, "5, 99,30"), (2, "6,5"), (3, "5,,5 "), (4, None)], "userId bigint, tagsId string")
    matches = spark.createDataFrame([(1, "6"), (2, None), (7, "30"), (5, None)], "userId bigint, tag string")
    owned = spark.createDataFrame([("5", "docs"), ("6", "docs"), ("30", "clients")], "tag string, source string")
    present = spark.createDataFrame(
        [(1, "docs", True), (2, "docs", True), (5, "docs", True), (7, "clients", False), (8, "clients", False)], "userId bigint, source string, listed boolean"
    )
    once = refreshed_profile(profile, matches, owned, present)
    expected = {1: "30,6,99", 2: None, 3: "5,,5 ", 4: None, 5: None, 7: "30"}
    assert {r.userId: r.tagsId for r in once.collect()} == expected
    assert {r.userId: r.tagsId for r in refreshed_profile(once, matches, owned, present).collect()} == expected


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_order_figures(spark, request, tables):
    folder = request.getfixturevalue(tables)
    per_user = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/orders.parquet").select("o_custkey", "o_orderdate", "o_totalprice").collect():
        if r.o_custkey is not None:
            per_user[r.o_custkey].append(r)
    rules = [r for r in spark.read.parquet(f"{folder}/model_catalog.parquet").collect() if r.pid in (110, 120, 130)]
    expected = {}
    for user, rows in per_user.items():
        days = [str(r.o_orderdate)[:10].replace("-", "") for r in rows if r.o_orderdate is not None]
        price = round(sum(0 if r.o_totalprice is None or r.o_totalprice != r.o_totalprice else r.o_totalprice for r in rows), 2)
        found = []
        for rule in rules:
            start, end = rule.rule.split("-")[:2]
            if rule.pid == 110:
                inside = bool(days) and start <= max(days) <= end
            else:
                inside = float(start) <= (len(rows) if rule.pid == 120 else price) <= float(end)
            found += [str(rule.id)] * inside
        if found:
            expected[user] = ",".join(sorted(found))
    assert {r.userId: r.tagsId for r in jobs.order_stats_models(spark, folder).collect()} == expected


def test_frequent_sets_equal_counting(spark, sf001):
    profile = spark.read.parquet(f"{sf001}/user_profile.parquet")
    held = [t for r in profile.collect() if (t := tokens(r.tagsId))]
    counts = Counter(frozenset(c) for t in held for n in range(1, len(t) + 1) for c in combinations(sorted(t), n))
    expected = {}
    for tags, n in counts.items():
        if len(tags) > 1 and 1000 * n >= len(held):
            chance = 1.0
            for tag in tags:
                chance *= counts[frozenset([tag])] / len(held)
            expected[tuple(sorted(tags))] = (n, pytest.approx(n / len(held) / chance))
    assert {tuple(r.tags): (r.users, r.lift) for r in frequent_tag_sets(profile).collect()} == expected


def test_version_diff_starts_from_the_stored_profile(spark, sf001):
    diff = jobs.profile_version_diff(spark, sf001).collect()
    stored = {r.userId: r.tagsId for r in spark.read.parquet(f"{sf001}/user_profile.parquet").collect()}
    assert diff and all(r.added or r.removed for r in diff)
    for r in diff:
        before = set() if stored.get(r.userId) is None else set(stored[r.userId].split(","))
        assert set(r.removed) <= before and not set(r.added) & before


def test_models_over_several_kinds_of_source(spark, sf001):
    tables = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("model_catalog", "user_docs", "policy_holders", "user_profile")}
    rules = [r for r in tables["model_catalog"].collect() if r.pid in (140, 150)]
    expected = {r.userId: r.tagsId for r in tables["user_profile"].collect()}
    new = defaultdict(set)
    for model, name in ((140, "policy_holders"), (150, "user_docs")):
        fields = next(r.rule for r in tables["model_catalog"].collect() if r.id == model).split("selectFields=")[1].split("##")[0].split(",")
        tag_of = {r.rule: str(r.id) for r in rules if r.pid == model}
        for user, value in tables[name].select(*(f.strip() for f in fields[:2])).collect():
            if user is not None:
                new[user] |= {tag_of[str(value)]} if value is not None and str(value) in tag_of else set()
    for user, tags in new.items():
        stored = expected.get(user)
        if tags or user not in expected:
            expected[user] = ",".join(sorted(tags | (set() if stored is None else set(stored.split(","))))) or None
    assert {r.userId: r.tagsId for r in jobs.mixed_source_run(spark, sf001).collect()} == expected


def test_segments_rise_with_birth_year_and_are_compact(spark, sf001):
    tag_ids = {str(r.id): int(r.rule) for r in spark.read.parquet(f"{sf001}/model_catalog.parquet").collect() if r.pid == 101}
    profile = {r.userId: tokens(r.tagsId) for r in jobs.segment_tags_model(spark, sf001).collect()}
    points = defaultdict(list)
    for r in jobs.latest_user_docs(spark, sf001).collect():
        if r.id is None or r.id == 1:
            continue
        (segment,) = (tag_ids[t] for t in profile[r.id] if t in tag_ids)
        key = (r.birthday or "")[:10].replace("-", "")
        try:
            points[segment].append((datetime.strptime(key if len(key) == 8 else "", "%Y%m%d").year, r.registerTime.timestamp()))
        except ValueError:
            points[segment] += []
    assert sorted(points) == [1, 2, 3, 4, 5, 6]
    means = [np.mean([p[0] for p in points[s]]) for s in sorted(points)]
    assert means == sorted(set(means))
    every = np.concatenate([np.array(p) for p in points.values() if p])
    within = sum(len(p) * (np.var(np.array(p) / every.std(axis=0), axis=0).sum()) for p in points.values() if p)
    assert within <= 0.35 * 2 * len(every)
    assert all(tokens(r.tagsId) <= profile[r.userId] for r in spark.read.parquet(f"{sf001}/user_profile.parquet").collect())


def test_absent_sources_count_as_empty_for_every_locator(spark, tmp_path):
    descriptor = SourceDescriptor(1, "table", "local", "no_such_table", "_doc", "no_such_table", ("id", "birthday"))
    for tables in (ParquetTables(str(tmp_path)), CatalogTables()):
        assert read_source(spark, descriptor, tables, missing_ok=True, schema=jobs.ARCHIVED_SCHEMA).columns == ["id", "birthday"]
        with pytest.raises(AnalysisException):
            read_source(spark, descriptor, tables)

"""Figures, paths and persons found in visits, against plain restatements."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ruletag import jobs
from ruletag.operators.history import in_force
from ruletag.operators.lapse import DAY, lapse_risks, risk_quality, stayed_away
from ruletag.operators.paths import session_actions, shared_paths
from ruletag.operators.people import connected, device_links
from ruletag.plans.store import VersionedTable
from ruletag.sources.catalog import value_rules
from ruletag.streaming.activity_tags import profile_with_activity, stream_activity
from tests.rows import diff, spark_rows


def contains(actions, path):
    rest = iter(actions)
    return all(step in rest for step in path)


def frequent(sessions, least):
    """All paths that at least ``least`` sessions contain, longer ones built from the shorter."""
    steps, level, found = {a for s in sessions for a in s}, [()], {}
    while level:
        level = [p + (a,) for p in level for a in steps]
        level = [p for p in level if sum(contains(s, p) for s in sessions) >= least]
        found |= {p: (sum(contains(s, p) for s in sessions), sum(contains(s, p) and "buy" in s for s in sessions)) for p in level}
    return {p: n for p, n in found.items() if len(p) > 1}


def test_paths_equal_brute_force(spark, tmp_path):
    sessions = [["view", "cart", "buy"], ["view", "view", "cart"], ["cart", "view", "buy"], ["view"], ["search", "view", "cart", "buy"], ["view", "view"]]
    frame = spark.createDataFrame([(s,) for s in sessions], "actions array<string>")
    got = {tuple(r.path): (r.sessions, r.bought) for r in shared_paths(frame, f"{tmp_path}/a", per_sessions=3).collect()}
    assert got == frequent(sessions, 2)
    assert shared_paths(frame.limit(0), f"{tmp_path}/b").count() == 0


def test_session_actions(spark):
    # Made-up visits around midnight: one session over two days, one after a gap of 30 minutes, one without an action.
    minute = DAY // 1440
    times = [(1430, 1, " View"), (1445, 3, "CART"), (1445, 2, "view"), (1450, 4, None), (1480, 5, "buy"), (3000, 6, "  ")]
    rows = spark.createDataFrame([(7, t * minute, i, a) for t, i, a in times], "userId long, at long, visit_id long, action string")
    assert sorted(r.actions for r in session_actions(rows).collect()) == [["buy"], ["view", "view", "cart"]]


def test_visit_paths_keep_their_shorter_forms(spark, sf001):
    found = {tuple(r.path): r for r in jobs.visit_paths(spark, sf001).collect()}
    assert found and all(r.bought <= r.sessions for r in found.values())
    for path, row in found.items():
        shorter = [path[:i] + path[i + 1 :] for i in range(len(path)) if len(path) > 2]
        assert all(found[s].sessions >= row.sessions for s in shorter)


def test_long_chain_is_one_person(spark, tmp_path):
    # Account n shares device n with account n + 1; device 0 is public; accounts 900 and 901 share another one.
    chain = [(n, a) for n in range(1, 300) for a in ((n * 37) % 300 + 2, ((n + 1) * 37) % 300 + 2)]
    public = [(0, a) for a in range(890, 920)]
    uses = spark.createDataFrame(chain + public + [(999, 900), (999, 901), (None, 5)], "device_id long, userId long")
    roots = {r.node: r.root for r in connected(device_links(uses), f"{tmp_path}/links").collect()}
    accounts = {a for _, a in chain}
    assert roots == {a: min(accounts) for a in accounts - {min(accounts)}} | {901: 900}
    assert connected(device_links(uses.limit(0)), f"{tmp_path}/none").count() == 0


def test_version_in_force(spark):
    events = spark.createDataFrame([(1, 5, "a"), (1, 40, "b"), (1, 4, "c"), (2, 9, "d"), (None, 9, "e")], "k long, at long, name string")
    versions = spark.createDataFrame([(1, 5, "x"), (1, 5, "y"), (1, 41, "z"), (None, 1, "n")], "k long, at long, v string")
    for stretch in (1, 10, 1000):
        found = in_force(events, versions, "k", F.struct("at", "v"), stretch)
        assert {r.name: r.version and r.version.v for r in found.collect()} == {"a": "y", "b": "y", "c": None, "d": None, "e": None}


def test_activity_stream_in_many_batches(spark, sf001, tmp_path):
    visits = spark.read.parquet(f"{sf001}/visits.parquet")
    visits.repartition(7, F.xxhash64("visit_id")).write.parquet(f"{tmp_path}/visits")
    rules = value_rules(spark.read.parquet(f"{sf001}/activity_catalog.parquet"), 201)
    table = VersionedTable(spark, f"{tmp_path}/actions")
    for _ in range(2):  # the second start finds nothing new
        stream_activity(spark, rules, f"{tmp_path}/visits", visits.schema, table, f"{tmp_path}/cp", max_files_per_trigger=2, fold_every=3)
    got = spark_rows(profile_with_activity(table, spark.read.parquet(f"{sf001}/user_profile.parquet")))
    expected = spark_rows(jobs.expiring_activity_tags(spark, sf001))
    assert got == expected, diff(expected, got)


@pytest.fixture
def work_dirs(monkeypatch, tmp_path):
    monkeypatch.setattr(jobs, "new_work_dir", lambda spark, name: f"{tmp_path}/{name}")
    return Path(tmp_path)


def test_lapse_risks_are_ordered_and_calibrated(spark, sf001, work_dirs):
    rows = jobs.lapse_risk_tags(spark, sf001).collect()
    assert len({r.userId for r in rows}) == len(rows) and all(0 <= r.risk <= 100 and r.tagsId for r in rows)
    quality = json.loads((work_dirs / "lapse_risk_tags" / "metrics.json").read_text())
    assert quality["ordered"] >= 0.75 and abs(quality["expected"] - quality["gone"]) <= 10


def test_lapse_risks_without_a_past(spark):
    visits = spark.createDataFrame([(1, 5), (2, 9)], "userId long, at long")
    assert {r.userId: r.risk for r in lapse_risks(visits, 10).collect()} == {1: 50, 2: 50}
    assert {r.userId: r.gone for r in stayed_away(visits, 5).collect()} == {1: 1}


def test_risk_quality(spark):
    risks = spark.createDataFrame([(1, 10), (2, 50), (3, 50), (4, 90)], "userId long, risk int")
    outcome = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (4, 1)], "userId long, gone int")
    assert risk_quality(risks, outcome) == {"ordered": 3.5 / 4, "expected": 50, "gone": 50}


def test_left_out_users_are_counted(spark, sf001, work_dirs):
    exported = jobs.audience_export(spark, sf001)
    folder = str(work_dirs / "audience_export")
    left_out = {r.tag_id: r.left_out for r in spark.read.parquet(f"{folder}/left_out").collect()}
    members = {r.tag_id: r["count"] for r in spark.read.parquet(f"{folder}/members").groupBy("tag_id").count().collect()}
    reached = {r.tag_id: r["count"] for r in exported.groupBy("tag_id").count().collect()}
    assert set(left_out) == set(members) and all(0 < left_out[t] <= members[t] - reached.get(t, 0) for t in members)

"""Linking people on made-up rows, and reach of tag pairs against exact counts."""

import itertools
import random

from pyspark.sql import functions as F

from ruletag import jobs
from ruletag.operators.linkage import clean_person, likely_met, link_people

FIELDS = ["name", "birthday", "mobile", "email", "gender"]


def people(spark, rows, key):
    frame = spark.createDataFrame(rows, f"{key} long, " + ", ".join(f"{f} string" for f in FIELDS))
    return frame.select(key, *clean_person(*map(F.col, FIELDS)))


def test_people_are_found_despite_typing_errors(spark, tmp_path):
    # Made-up people.
    rng = random.Random(1)
    users = [
        (i, "".join(rng.choices("abcdefghij", k=8)), f"19{rng.randint(50, 99)}-0{rng.randint(1, 9)}-{rng.randint(10, 28)}", f"1{rng.randint(10**9, 10**10 - 1)}", f"u{i}@example.org", rng.choice("MF"))
        for i in range(3000)
    ]
    leads = []
    for i, name, birthday, mobile, email, sex in users[:200]:
        changed = [(name[:3] + name[4:], birthday, mobile, None, sex), (name.upper(), birthday + " 10:00:00", "00000000000", "new@example.org", None), (None, None, mobile[:5] + "0" + mobile[6:], email.upper(), sex)]
        leads.append((i, *changed[i % 3]))
    leads += [(1000 + i, f"stranger{i}", "1970-01-01", None, f"s{i}@example.org", "M") for i in range(50)] + [(2000, *[None] * 5), (2001, *[""] * 5)]
    found = link_people(people(spark, leads, "lead_id"), people(spark, users, "userId"), f"{tmp_path}/pairs").collect()
    assert all(r.lead_id == r.userId and 0.7 <= r.confidence <= 1 for r in found) and len(found) >= 190


def test_unreadable_birthdays_are_unknown(spark):
    days = ["unknown", "", "0000-00-00", "1970-01-01", None, "1984/5/31", "1984-05-31 10:00:00"]
    rows = people(spark, [(i, None, day, None, None, None) for i, day in enumerate(days)], "lead_id").orderBy("lead_id").collect()
    assert [r.birthday for r in rows] == [None] * 5 + ["19840531"] * 2


def test_rows_that_meet_no_other_are_left_out_early(spark):
    rows = spark.range(-40_000, 40_000).select(F.col("id").alias("key"), F.lit("x").alias("name"))
    others = spark.range(-2000, 2000, 2).select(F.col("id").alias("key"))
    left = likely_met(rows, others, "key", 2000)
    assert left.columns == ["key", "name"] and left.join(others, "key").count() == 2000
    assert left.count() < 12_000
    assert likely_met(rows, others.limit(0), "key", 0).count() == 0


def test_no_people(spark, tmp_path):
    none = people(spark, [], "lead_id")
    assert link_people(none, people(spark, [], "userId"), f"{tmp_path}/pairs").collect() == []


def test_reach_is_close_to_exact(spark, sf001):
    holders = {}
    for r in jobs.profile_tags_long(spark, sf001).collect():
        holders.setdefault(r.tag_id, set()).add(r.userId)
    tags = sorted(str(r.id) for r in spark.read.parquet(f"{sf001}/tag_catalog.parquet").collect())
    found = {(r.tag_a, r.tag_b): r[2:] for r in jobs.audience_reach(spark, sf001).collect()}
    assert set(found) == set(itertools.combinations(tags, 2))
    for (a, b), estimates in found.items():
        x, y = holders.get(a, set()), holders.get(b, set())
        exact = len(x | y), len(x & y), len(x - y)
        assert all(abs(e - n) <= (0.05 * exact[0] if exact[0] >= 1000 else 1e-6) for e, n in zip(estimates, exact, strict=True))

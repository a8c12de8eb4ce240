"""People from linked ids against plain union-find, and repair of an event table run on its own result."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sparklift.config import cut_lineage
from sparklift.operators.components import connected_components
from sparklift.operators.profiles import customer_profiles
from sparklift.operators.repair import repair_events
from sparklift.tables import CANONICAL_COLUMNS, read_table


def plain_roots(edges):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(root)}


@pytest.mark.parametrize("edges", [[(k, k + 1) for k in range(1000)], [(7, k) for k in range(3000)], [(5, 5), (3, 9), (9, 3), (7, 9), (1, 2)], []])
def test_components_of_chains_hubs_and_loops(spark, edges, monkeypatch):
    monkeypatch.setattr("sparklift.operators.components.MOST_HUBS", 10)  # some nodes are hubs, others not
    rows = connected_components(spark.createDataFrame(edges, "x long, y long")).collect()
    assert dict(map(tuple, rows)) == plain_roots((a, b) for a, b in edges if a != b) and len(rows) == len({n for e in edges for n in e if e[0] != e[1]})


def test_each_step_of_a_components_search_has_a_small_plan(spark, monkeypatch, capsys):
    joins = []

    def explained(df):
        df.explain()
        joins.append(capsys.readouterr().out.count("Join"))
        return cut_lineage(df)

    monkeypatch.setattr("sparklift.operators.components.cut_lineage", explained)
    rows = connected_components(spark.createDataFrame([(k, k + 1) for k in range(40)], "x long, y long")).collect()
    assert {row.root for row in rows} == {0} and len(rows) == 41
    assert 1 <= max(joins) <= 4, joins


def plain_profiles(rows):
    nodes = [(f"a:{r.user_anonymous_id}" if r.user_anonymous_id else None, f"u:{r.user_id}" if r.user_id else None) for r in rows]
    root = plain_roots((a or u, u or a) for a, u in nodes if a or u)
    people = defaultdict(lambda: [set(), set(), 0, 0, 0.0, [], []])
    for r, (a, u) in zip(rows, nodes, strict=True):
        if not (a or u):
            continue
        p = people[root[a or u]]
        p[0] |= {r.user_anonymous_id} if a else set()
        p[1] |= {r.user_id} if u else set()
        p[2] += 1
        p[3] += r.event_type == "conversion"
        p[4] += r.revenue_usd if r.revenue_usd and r.revenue_usd == r.revenue_usd else 0
        p[5].append(r.timestamp)
    return {k: (sorted(a), sorted(u), n, c, pytest.approx(m, abs=1e-6), min(t), max(t)) for k, (a, u, n, c, m, t, _) in people.items()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_profiles_match_union_find(spark, request, which):
    events = read_table(spark, request.getfixturevalue(which), "event_log")
    got = {row[0]: tuple(row)[1:] for row in customer_profiles(events).collect()}
    assert got == plain_profiles(events.collect())


def test_long_chains_and_busy_ids_are_one_person(spark):
    # made-up users: a chain of 1,000 links, one signed-in id on many devices, equal texts of both kinds
    day = dt.datetime(2025, 10, 1)
    links = [(f"c{(k + 1) // 2:04}", f"c{k // 2:04}") for k in range(1000)] + [(f"d{k}", "kiosk") for k in range(800)]
    links += [("same", None), (None, "same"), ("", ""), (None, None)]
    events = spark.createDataFrame([(a, u, "view", day, None) for a, u in links], "user_anonymous_id string, user_id string, event_type string, timestamp timestamp, revenue_usd double")
    got = {row.profile_id: (len(row.anonymous_ids), len(row.user_ids), row.events) for row in customer_profiles(events).collect()}
    assert got == {"a:c0000": (501, 500, 1000), "a:d0": (800, 1, 800), "a:same": (1, 0, 1), "u:same": (0, 1, 1)}


def test_repair_keeps_every_row_somewhere_and_changes_nothing_twice(spark, odd, tmp_path):
    events = read_table(spark, odd, "event_log")
    clean, unusable = repair_events(events)
    clean.write.parquet(str(tmp_path / "clean"))
    clean = spark.read.parquet(str(tmp_path / "clean"))
    again, none = repair_events(clean)
    assert Counter(map(str, again.collect())) == Counter(map(str, clean.collect())) and none.count() == 0
    bad = unusable.select(CANONICAL_COLUMNS)
    assert bad.exceptAll(events.select(CANONICAL_COLUMNS)).count() == 0 and unusable.where("reason IS NULL").count() == 0
    usable_ids = events.join(unusable.select("event_id").distinct().withColumn("bad", F.lit(1)), "event_id", "left").where("bad IS NULL").select("event_id").distinct()
    assert usable_ids.join(clean, "event_id", "left_anti").count() == 0
    for column in ("event_type", "source_platform", "marketing_channel"):
        values = [r[0] for r in clean.select(column).distinct().collect() if r[0] is not None]
        assert len({"".join(v.lower().split()).replace("-", "").replace("_", "") for v in values}) == len(values)

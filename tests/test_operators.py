"""Operators on small rows built here, including the awkward ones (nulls, ties, cycles)."""

from __future__ import annotations

import datetime as dt
import hashlib
import random
import re
from decimal import Decimal

from pyspark.sql import functions as F

from plumbline.functions import surrogate_key
from plumbline.operators.audit import dependency_violations, duplicate_counts, grain_violations, orphans
from plumbline.operators.graph import connected_components, walk_to_root
from plumbline.operators.history import as_of_join, diff_snapshots, versions_from_changes
from plumbline.operators.rows import latest_per_key
from plumbline.operators.sketches import heavy_hitters
from plumbline.plans.sales import allocate_measure


def d(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day)


def test_surrogate_keys_never_collide(spark):
    rows = [("a", None), (None, "a"), ("a", ""), ("ab", "c"), ("a", "bc"), ("a", "N")]
    df = spark.createDataFrame(rows, "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    assert len(set(keys)) == 6
    assert keys[0] == hashlib.sha256("1:aN".encode()).hexdigest()


def test_versions_take_highest_seq_per_instant_and_collapse_repeats(spark):
    rows = [(1, d(1), 1, "A"), (1, d(2), 2, "A"), (1, d(3), 3, "B"), (1, d(3), 4, None), (1, d(5), 5, "A")]
    ch = spark.createDataFrame(rows, "k int, ts timestamp, seq int, tier string")
    got = versions_from_changes(ch, "k", "ts", "seq", ["tier"]).orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to, r.tier, r.is_current) for r in got] == [
        (d(1), d(3), "A", False), (d(3), d(5), None, False), (d(5), None, "A", True)]
    plan = versions_from_changes(ch, "k", "ts", "seq", ["tier"])._jdf.queryExecution().executedPlan().toString()
    moved_by = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert moved_by and not any(re.search(r"\bts#", keys) for keys in moved_by)  # changes meet by key and day at once


def test_delete_closes_the_open_version(spark):
    rows = [(1, d(1), 1, "I", "A"), (1, d(2), 2, "D", None), (1, d(3), 3, "D", None), (1, d(4), 4, "U", "A")]
    ch = spark.createDataFrame(rows, "k int, ts timestamp, seq int, op string, tier string")
    got = versions_from_changes(ch, "k", "ts", "seq", ["tier"], op="op").orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to, r.tier) for r in got] == [(d(1), d(2), "A"), (d(4), None, "A")]


def test_as_of_join_picks_the_version_valid_at_the_fact(spark):
    versions = spark.createDataFrame(
        [(1, d(1), d(3), "A"), (1, d(3), d(5), None), (1, d(5), None, "A"), (2, d(1), d(2), "X")],
        "k int, valid_from timestamp, valid_to timestamp, tier string")
    facts = spark.createDataFrame(
        [(10, 1, dt.datetime(2023, 12, 31)), (11, 1, d(1)), (12, 1, d(3)), (13, 1, d(9)), (14, 2, d(4)),
         (15, None, d(1))], "id int, k int, ts timestamp")
    got = {r.id: r.v_valid_from for r in as_of_join(facts, versions, "k", "ts", ["tier"], prefix="v_").collect()}
    assert got == {10: None, 11: d(1), 12: d(3), 13: d(5), 14: None, 15: None}


def test_diff_snapshots_tags_every_kind_of_change(spark):
    old = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (5, None), (6, "x"), (6, "y")], "k int, v string")
    new = spark.createDataFrame([(1, "a"), (2, "b"), (4, "d"), (5, None), (6, "x")], "k int, v string")
    got = {r.k: (r.change, r.changed_columns) for r in diff_snapshots(old, new, "k", ["v"]).collect()}
    assert got == {2: ("update", ["v"]), 3: ("delete", None), 4: ("insert", None), 6: ("ambiguous", None)}


def test_allocation_adds_up_to_the_cent(spark):
    header = spark.createDataFrame([(1, Decimal("100.00")), (2, Decimal("-100.00")), (3, Decimal("10.00")),
                                    (4, None)], "id int, amount decimal(18,2)")
    lines = spark.createDataFrame([(1, 1, 1), (1, 2, 1), (1, 3, 1), (2, 1, 1), (2, 2, 1), (2, 3, 1), (3, 1, 0),
                                   (3, 2, 0), (4, 1, 5)], "id int, n int, weight int")
    out = allocate_measure(header, lines, "id", "n", "amount", F.col("weight"), "share")
    got = {(r.id, r.n): r.share for r in out.collect()}
    assert [got[(1, n)] for n in (1, 2, 3)] == [Decimal("33.33"), Decimal("33.33"), Decimal("33.34")]
    assert sum(got[(2, n)] for n in (1, 2, 3)) == Decimal("-100.00")
    assert [got[(3, n)] for n in (1, 2)] == [Decimal("5.00"), Decimal("5.00")]
    assert got[(4, 1)] is None


def test_walk_flags_cycles_and_broken_parents(spark):
    nodes = spark.createDataFrame(
        [(1, None, "Root"), (2, 1, "Mid"), (3, 2, "Leaf"), (4, 5, "A"), (5, 4, "B"), (6, 99, "Lost")],
        "id int, parent int, name string")
    got = {r.id: (r.status, r.root_id, r.depth, r.path, r.visited) for r in
           walk_to_root(nodes, "id", "parent", "name").collect()}
    assert got[3] == ("ok", 1, 3, "Root > Mid > Leaf", [3, 2, 1])
    assert got[1] == ("ok", 1, 1, "Root", [1])
    assert got[4][:4] == ("cycle", None, None, None) and got[4][4] == [4, 5]
    assert got[6] == ("broken", None, None, None, [6])


def test_connected_components_match_union_find(spark):
    rng = random.Random(7)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(260)] + [(1000, 1001), (1001, 1002)]
    parent: dict[int, int] = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    vertices = {v for a, b in edges if a != b for v in (a, b)}
    members: dict[int, list[int]] = {}
    for v in vertices:
        members.setdefault(find(v), []).append(v)
    want = {v: min(ms) for ms in members.values() for v in ms}
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.vertex: r.component for r in connected_components(df).collect()}
    assert got == want


def test_heavy_hitters_bounds(spark):
    rng = random.Random(3)
    values = [0] * 3000 + [1] * 900 + [2] * 450 + [rng.randrange(10, 5000) for _ in range(25000)] + [None] * 50
    df = spark.createDataFrame([(v,) for v in values], "p long").repartition(6)
    n = sum(v is not None for v in values)
    got = {r.value: r.est_rows for r in heavy_hitters(df, "p", 0.015, k=200).collect()}
    truth = {0: 3000, 1: 900, 2: 450}
    for key, count in truth.items():
        if count >= 0.02 * n:
            assert key in got
    for key, est in got.items():
        true = truth.get(key, values.count(key))
        assert true >= 0.01 * n
        assert true - n / 201 <= est <= true
    large = 2 ** 53 + 1
    few = spark.createDataFrame([(large,), (large,), (None,)], "p long")
    assert [tuple(r) for r in heavy_hitters(few, "p", 0.9).collect()] == [(large, 2)]
    assert heavy_hitters(few.where("p IS NULL"), "p", 0.9).count() == 0


def test_latest_per_key_and_grain_checks_treat_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None, 1), (1, None, 1), (1, None, 2), (2, "x", 5)], "k int, v string, t int")
    assert {(r.k, r.t) for r in latest_per_key(df, ["k"], "t").collect()} == {(1, 2), (2, 5)}
    g = grain_violations(df, ["k"]).collect()
    assert [(r.k, r.row_count, r.distinct_rows) for r in g] == [(1, 3, 2)]
    dup = duplicate_counts(df, "t").collect()[0]
    assert (dup.rows, dup.distinct_rows, dup.duplicate_rows) == (4, 3, 1)


def test_orphans_and_dependencies(spark):
    child = spark.createDataFrame([(1, 10), (2, 99), (3, None), (4, 99)], "id int, k int")
    parent = spark.createDataFrame([(10, "a"), (None, "z")], "k int, sk string")
    got = {(r.key_value, r.tag, r.child_rows) for r in orphans(child, "k", parent, "k", "r").collect()}
    assert got == {("99", "missing", 2), (None, "null_key", 1)}
    dep = spark.createDataFrame([("b", 1), ("b", None), ("b", 2), ("c", 3)], "m string, p int")
    rows = dependency_violations(dep, F.col("m"), F.col("p"), "m -> p").collect()
    assert [(r.member, r.parent_count, r.parents) for r in rows] == [("b", 3, ["1", "2", None])]


def test_date_dimension_covers_every_day_with_iso_and_fiscal_fields(spark):
    from plumbline.operators.calendar import date_dimension

    dim = date_dimension(spark, dt.date(1995, 1, 1), dt.date(2001, 12, 31), fiscal_start_month=7)
    assert dim.count() == 2557
    first = dim.where(F.col("day_date") == dt.date(1995, 1, 1)).first()
    # 1 January 1995 was a Sunday in ISO week 52 of 1994.
    assert (first.date_key, first.weekday, first.iso_week, first.iso_year) == (19950101, 7, 52, 1994)
    assert (first.fiscal_year, first.quarter) == (1995, 1)
    july = dim.where(F.col("day_date") == dt.date(1995, 7, 1)).first()
    assert july.fiscal_year == 1996

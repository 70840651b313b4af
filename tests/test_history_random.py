"""History operators against brute-force versions on random feeds with a hot key spanning many days."""

from __future__ import annotations

import datetime as dt
import random

from plumbline.operators.history import as_of_join, neighbour, prefix_before, versions_from_changes

BASE = dt.datetime(2025, 1, 1)


def _feed(seed: int, n: int = 400):
    rng = random.Random(seed)
    rows, used = [], set()
    while len(rows) < n:
        key = 1 if rng.random() < 0.4 else rng.randrange(2, 12)  # key 1 is hot
        ts = BASE + dt.timedelta(hours=rng.randrange(0, 24 * 40))
        seq = rng.randrange(1000)
        if (key, ts, seq) in used:
            continue
        used.add((key, ts, seq))
        op = rng.choice(["I", "U", "U", "U", "D"])
        rows.append((key, ts, seq, op, None if op == "D" else rng.choice(["a", "b", None])))
    return rows


def _brute_versions(rows):
    out = []
    for key in sorted({r[0] for r in rows}):
        best = {}
        for r in rows:
            if r[0] == key and (r[1] not in best or r[2] > best[r[1]][2]):
                best[r[1]] = r
        changes = [best[t] for t in sorted(best)]
        open_v = None
        for _, ts, _, op, val in changes:
            if op == "D":
                if open_v is not None:
                    open_v[2] = ts
                    out.append(tuple(open_v))
                    open_v = None
            elif open_v is None or open_v[3] != val:
                if open_v is not None:
                    open_v[2] = ts
                    out.append(tuple(open_v))
                open_v = [key, ts, None, val]
        if open_v is not None:
            out.append(tuple(open_v))
    return sorted(out, key=lambda v: (v[0], v[1]))


def test_versions_match_a_sequential_walk(spark):
    for seed in (1, 2):
        rows = _feed(seed)
        df = spark.createDataFrame(rows, "k int, ts timestamp, seq int, op string, v string")
        got = sorted(((r.k, r.valid_from, r.valid_to, r.v) for r in
                      versions_from_changes(df, "k", "ts", "seq", ["v"], op="op").collect()),
                     key=lambda v: (v[0], v[1]))
        assert got == _brute_versions(rows)


def test_as_of_join_matches_a_scan_of_versions(spark):
    versions = _brute_versions(_feed(3))
    vdf = spark.createDataFrame(versions, "k int, valid_from timestamp, valid_to timestamp, v string")
    rng = random.Random(4)
    facts = [(i, 1 if rng.random() < 0.5 else rng.randrange(2, 14),
              BASE + dt.timedelta(minutes=rng.randrange(-600, 60 * 24 * 42))) for i in range(500)]
    fdf = spark.createDataFrame(facts, "id int, k int, ts timestamp")
    got = {r.id: (r.x_valid_from, r.x_v) for r in as_of_join(fdf, vdf, "k", "ts", ["v"], prefix="x_").collect()}
    for fid, key, ts in facts:
        match = [v for v in versions if v[0] == key and v[1] <= ts and (v[2] is None or ts < v[2])]
        assert got[fid] == ((match[0][1], match[0][3]) if match else (None, None))


def test_neighbours_and_prefixes_cross_day_boundaries(spark):
    rng = random.Random(5)
    rows = [(1 if rng.random() < 0.5 else 2, BASE + dt.timedelta(minutes=i * 37 + rng.randrange(30)), rng.randrange(9))
            for i in range(300)]
    df = spark.createDataFrame(rows, "k int, ts timestamp, x int")
    prev = {(r.k, r.ts): (r.p.x if r.p else None) for r in neighbour(df, "k", "ts", ["x"], "p").collect()}
    nxt = {(r.k, r.ts): (r.n.x if r.n else None) for r in
           neighbour(df, "k", "ts", ["x"], "n", forward=True).collect()}
    mx = {(r.k, r.ts): r.m for r in prefix_before(df, "k", ["ts"], "x", "max", "m", "ts").collect()}
    sm = {(r.k, r.ts): r.s for r in prefix_before(df, "k", ["ts"], "x", "sum", "s", "ts").collect()}
    for key in (1, 2):
        seq = sorted((ts, x) for k, ts, x in rows if k == key)
        for i, (ts, _) in enumerate(seq):
            assert prev[(key, ts)] == (seq[i - 1][1] if i else None)
            assert nxt[(key, ts)] == (seq[i + 1][1] if i + 1 < len(seq) else None)
            assert mx[(key, ts)] == (max(x for _, x in seq[:i]) if i else None)
            assert sm[(key, ts)] == sum(x for _, x in seq[:i])

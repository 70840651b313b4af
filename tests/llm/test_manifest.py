"""The Merkle tree against a plain recursive build."""

from __future__ import annotations

import random

import pytest

from plumbline.llm import manifest
from plumbline.llm.manifest import digest, leaf_digest

SCHEMA = "row long, source string, leaf string, shown string"


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf the siblings on its way up."""
    proofs: list[list[str]] = [[] for _ in leaves]
    nodes, of = leaves, list(range(len(leaves)))
    while len(nodes) > 1:
        for i, at in enumerate(of):
            run = at // 16 * 16
            proofs[i] += nodes[run:at] + nodes[at + 1:run + 16]
        nodes = [digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
        of = [at // 16 for at in of]
    return nodes[0], proofs


@pytest.mark.parametrize("height", [1, 3])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, height):
    monkeypatch.setattr(manifest, "HEIGHT", height)
    monkeypatch.setattr(manifest, "BLOCK", 16**height)
    rng = random.Random(5)
    sizes = {None: 3, "": 1, "a": 16, "b": 17, "big": 700, "é": 257, **{f"s{i}": 1 for i in range(14)}}
    rows = [(i, source, digest(str(i), str(source)), "") for source, n in sizes.items() for i in rng.sample(range(5000), n)]
    rows += [rows[0], rows[9]]
    rows = [(r, s, leaf, leaf if r % 5 else digest("forged", leaf)) for r, s, leaf, _ in rows]
    order = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0], r[2]))
    sources = list(dict.fromkeys(r[1] for r in order))
    trees = {s: plain_tree([r[2] for r in order if r[1] == s]) for s in sources}
    root, upper = plain_tree([trees[s][0] for s in sources])
    want = []
    for i, source in enumerate(sources):
        own = [r for r in order if r[1] == source]
        for (row, _, leaf, shown), proof in zip(own, trees[source][1], strict=True):
            want.append((row, leaf, trees[source][0], root, digest(*proof, *upper[i]), shown == leaf))
    got = manifest.prove(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(tuple(r)[:5] + (r.verified,) for r in got) == sorted(want)
    assert all((r.folded_root == root) == r.verified for r in got)


def test_small_and_empty_trees(spark):
    lone = manifest.prove(spark.createDataFrame([(1, None, "ab", "ab")], SCHEMA)).first()
    assert (lone.subroot, lone.root, lone.proof_sha256, lone.verified) == ("ab", "ab", digest(), True)
    assert manifest.prove(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_leaves_tell_null_from_text(spark):
    rows = spark.createDataFrame([(12, "é", None), (None, "-", "")], "a long, b string, c string")
    got = [r[0] for r in rows.select(leaf_digest(rows.a, rows.b, rows.c)).collect()]
    assert got == [digest("2:122:é-"), digest("-1:-0:")]

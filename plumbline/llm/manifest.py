"""A Merkle tree over a dataset, with a proof for every row that it belongs to the published root.

Every node has a label, and labels grow from the leaves to the root.  A queue ordered by label
hands the digests of the children to their parent (time-forward processing); a second sweep in
reversed order hands each node the digests that prove everything above it.  Tasks sweep blocks of
4,096 leaves, and Spark's sorted shuffle is the queue between the blocks: their roots are the
leaves of the next round.
"""

from __future__ import annotations

import hashlib
import heapq
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumbline.llm.corpus import fold, read_table, stored

#: Children of a node, and levels that a task sweeps at once.
CHILDREN, HEIGHT = 16, 3
BLOCK = CHILDREN**HEIGHT
#: Rows of one partition in the numbers that Spark gives them.
PARTITION = 33
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

Levels = list[list[str]]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def sweep_up(leaves: list[str], size: int) -> Levels:
    """The digests of all nodes over one block of a tree of ``size`` leaves, level by level."""
    levels = [leaves]
    queue = [(1, i // CHILDREN, i, leaf) for i, leaf in enumerate(leaves)] if size > 1 else []
    while queue:
        level, node = queue[0][:2]
        children = []
        while queue and queue[0][:2] == (level, node):
            children.append(heapq.heappop(queue)[3])
        if node == 0:
            levels.append([])
        levels[level].append(digest(*children))
        if level < HEIGHT and size > CHILDREN**level:
            heapq.heappush(queue, (level + 1, node // CHILDREN, node, levels[level][-1]))
    return levels


def sweep_down(levels: Levels, above: list[str]) -> list[list[str]]:
    """The proof of each leaf: for every level up to the root, what stands left and right of the node in its run."""
    proofs = [above]
    for nodes in reversed(levels[:-1]):
        runs = [nodes[i:i + CHILDREN] for i in range(0, len(nodes), CHILDREN)]
        proofs = [["".join(run[:i]), "".join(run[i + 1:]), *proof] for run, proof in zip(runs, proofs, strict=True)
                  for i in range(len(run))]
    return proofs


def _numbered(df: DataFrame, name: str, *order: str) -> DataFrame:
    """``df`` with the place of each row in ``order``, from 0, without sorting in one task."""
    rows = stored(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright("_id", PARTITION)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # One row for each partition.
    return rows.join(F.broadcast(sizes), part == F.col("_part")).withColumn(
        name, F.col("_before") + F.col("_id").bitwiseAND((1 << PARTITION) - 1)).drop("_id", "_part", "_before")


def _blocks(nodes: DataFrame) -> Any:
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK)).groupBy("tree", "block")


def _rounds(nodes: DataFrame, most: int) -> list[DataFrame]:
    """The nodes of all trees (tree, place, size, digest), and of each further round until every tree has one.

    ``size`` counts the nodes of a tree in that round, and ``most`` those of the largest tree.
    """
    def up(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        size = int(block["size"].iloc[0])
        top = sweep_up(block.digest.tolist(), size)[-1]
        return pd.DataFrame({"tree": block.tree[:1].tolist(), "place": [block.place.iloc[0] // BLOCK], "size": [-(-size // BLOCK)], "digest": top})

    rounds = [nodes]
    while most > 1:
        rounds.append(stored(_blocks(rounds[-1].select("tree", "place", "size", "digest")).applyInPandas(
            up, "tree long, place long, size long, digest string")))
        most = -(-most // BLOCK)
    return rounds


def _delivered(nodes: DataFrame, proofs: DataFrame, finish: Any, schema: str) -> DataFrame:
    """Hand the proof of each block's root on to the nodes of the block, as ``finish`` makes rows of them."""
    def down(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place").reset_index(drop=True)
        levels = sweep_up(block.digest.tolist(), int(block["size"].iloc[0]))
        return finish(block, sweep_down(levels, list(above.proof.iloc[0])), above.subroot.iloc[0])

    return _blocks(nodes).cogroup(proofs.withColumnRenamed("place", "block").groupBy("tree", "block")).applyInPandas(down, schema)


def _handed_on(block: pd.DataFrame, proofs: list[list[str]], subroot: str) -> pd.DataFrame:
    return pd.DataFrame({"tree": block.tree, "place": block.place, "proof": proofs, "subroot": subroot})


def _proved(block: pd.DataFrame, proofs: list[list[str]], subroot: str) -> pd.DataFrame:
    folded = []
    for node, proof in zip(block.shown, proofs, strict=True):
        for left, right in zip(proof[::2], proof[1::2], strict=True):
            node = digest(left, node, right)
        folded.append(node)
    return pd.DataFrame({"row": block.row, "leaf": block.digest, "subroot": subroot,
                         "proof_sha256": [digest(*proof) for proof in proofs], "folded_root": folded})


PROOF = "tree long, place long, proof array<string>, subroot string"


def prove(rows: DataFrame) -> DataFrame:
    """Build the tree over ``rows`` and check a row against it by its proof alone.

    ``rows`` has ``row`` (long), ``source``, ``leaf`` (the digest that goes into the tree) and ``shown`` (the digest of
    the row as it is shown to the checker).  Each source is a tree of its own, in the order of ``row``, then ``leaf``;
    their roots form the tree on top, a null source first.  Returns row, leaf, subroot, root, proof_sha256 (the digest of all
    siblings on the way up), folded_root and verified.  Rows repeated whole are leaves side by side.  No rows have no root.
    """
    leaves = _numbered(rows.select("row", "source", "leaf", "shown"), "number", "source", "row", "leaf")
    trees = stored(_numbered(leaves.groupBy("source").agg(F.min("number").alias("first"), F.count("*").alias("size")), "tree", "source"))
    count, most = trees.agg(F.count("*"), F.max("size")).first()
    names = trees.select(F.col("source").alias("_source"), "tree", "first", "size")
    nodes = leaves.join(names, F.col("source").eqNullSafe(F.col("_source"))).select(
        "tree", (F.col("number") - F.col("first")).alias("place"), "size", F.col("leaf").alias("digest"), "row", "shown")
    below = _rounds(nodes, most or 0)
    subroots = below[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(count).alias("size"), "digest")
    above = _rounds(subroots, count)
    root = above[-1].select("digest").first()
    root = root[0] if root else None
    proofs = above[-1].select("tree", "place", F.array().cast("array<string>").alias("proof"), F.lit("").alias("subroot"))
    for nodes_above in reversed(above[:-1]):
        proofs = _delivered(nodes_above, proofs, _handed_on, PROOF)
    proofs = proofs.drop("subroot").join(subroots.select("place", F.col("digest").alias("subroot")), "place").select(
        F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", "subroot")
    for nodes_below in reversed(below[1:-1]):
        proofs = _delivered(nodes_below, proofs, _handed_on, PROOF)
    proved = _delivered(nodes, proofs, _proved, "row long, leaf string, subroot string, proof_sha256 string, folded_root string")
    return proved.select("row", "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root",
                         (F.col("folded_root") == F.lit(root)).alias("verified"))


def leaf_digest(*values: Column) -> Column:
    """The SHA-256 of values written one after the other, each with its length in bytes, or as ``-`` if null."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def publish_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document against the root of the dataset, a fifth of them after their text was tampered with."""
    docs = read_table(spark, folder, "documents")
    text = F.col("text")
    lowered = F.when(fold("doc_id", 5) == 0, F.translate(text, CAPITALS, CAPITALS.lower())).otherwise(text)
    rest = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    rows = docs.select(F.col("doc_id").alias("row"), "source", leaf_digest(*rest, text).alias("leaf"), leaf_digest(*rest, lowered).alias("shown"))
    return prove(rows).withColumnRenamed("row", "doc_id")

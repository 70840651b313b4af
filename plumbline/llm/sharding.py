"""Hierarchical weighted hash tree: place rows by region, rack and shard.

A row descends the tree from the root.  At each node every child makes a draw
``-ln(u) / weight``, where ``u`` is a hash of the row's key and the child's name, and
the smallest draw wins.  A child is chosen in proportion to its weight, and its draw
depends on nothing but itself, so a changed weight moves rows only into or out of
the subtree that holds it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from plumbline.llm.corpus import read_table, stored


@dataclass(frozen=True)
class Node:
    """A shard (``shard`` set, no children) or a group of nodes; a group weighs what its children weigh."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def even_tree(shards: int, per_rack: int = 4, racks_per_region: int = 2) -> Node:
    """A tree of equal shards ``0 .. shards - 1``, filled rack by rack and region by region."""
    racks = [Node(f"rack{i // per_rack}", tuple(Node(f"shard{s}", shard=s) for s in range(i, min(i + per_rack, shards))))
             for i in range(0, shards, per_rack)]
    regions = [Node(f"region{i // racks_per_region}", tuple(racks[i:i + racks_per_region]))
               for i in range(0, len(racks), racks_per_region)]
    return Node("root", tuple(regions))


def with_new_region(tree: Node, shard: int) -> Node:
    """The tree with one more shard in a region of its own: rows move into that shard and nowhere else."""
    region = Node(f"region-of-{shard}", (Node(f"rack-of-{shard}", (Node(f"shard{shard}", shard=shard),)),))
    return Node(tree.name, (*tree.children, region))


def _draw(key: Column, node: Node) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(node.name)), 11)
    return -F.log((bits + 0.5) / F.lit(2.0 ** 53)) / F.lit(float(node.weight))


def shard_of(key: Column, node: Node) -> Column:
    """The shard that ``key`` reaches from ``node``; all null keys reach the same one."""
    if not node.children:
        return F.lit(node.shard)
    if len(node.children) == 1:
        return shard_of(key, node.children[0])
    winner = F.least(*(F.struct(_draw(key, c).alias("draw"), F.lit(i).alias("child"))
                       for i, c in enumerate(node.children)))["child"]
    last = len(node.children) - 1
    choice = F.when(winner == 0, shard_of(key, node.children[0]))
    for i in range(1, last):
        choice = choice.when(winner == i, shard_of(key, node.children[i]))
    return choice.otherwise(shard_of(key, node.children[last]))


def with_slots(placed: DataFrame, shard: str = "shard") -> DataFrame:
    """Number the rows of every shard from 0 without a gap, in column ``slot``.

    Rows are numbered within each stored partition and moved up by the rows that
    earlier partitions hold of the same shard, so no task sees a whole shard.
    """
    rows = stored(placed).withColumn("_part", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id())
    counts = rows.groupBy("_part", shard).agg(F.count("*").alias("_rows"))
    before = W.partitionBy(shard).orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    starts = counts.select("_part", shard, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(W.partitionBy("_part", shard).orderBy("_at")) - 1
    return (rows.withColumn("_within", within).join(starts, ["_part", shard])
            .withColumn("slot", (F.col("_start") + F.col("_within")).cast("long"))
            .drop("_part", "_at", "_within", "_start"))


def shard_documents(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Place every document in one of ``shards`` equal shards by its id alone.

    ``grown_shard`` is its place once the tree has one more shard, in a region of its own.
    A null text counts as empty.  Repeated rows get the same shard and a slot each.
    """
    tree = even_tree(shards)
    text = F.coalesce("text", F.lit(""))
    placed = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), tree).cast("int").alias("shard"),
        shard_of(F.col("doc_id"), with_new_region(tree, shards)).cast("int").alias("grown_shard"))
    return with_slots(placed).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")

"""Graph operators: walking parent pointers and connected components.

Both iterate joins until nothing changes.  Each round is a distributed join
(no driver-side loop over rows); only the emptiness of the frontier or the
number of changed labels comes back to the driver.  Lineage is cut with
``checkpoint()`` in the session's shared checkpoint folder so long iterations
neither grow the plan nor recompute from the start after an executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.session import checkpoint_dir


def walk_to_root(nodes: DataFrame, id_col: str, parent_col: str, label_col: str,
                 checkpoint_every: int = 4) -> DataFrame:
    """Follow ``parent_col`` from every node until a root, a missing parent or a cycle.

    Returns one row per node: ``status`` ('ok', 'broken' or 'cycle'), ``root_id``,
    ``depth`` (1 for a root) and ``path`` (labels from root to node, joined by
    ' > ') for ok rows, and ``visited``: the ids met on the walk, node first,
    up to the break.
    """
    spark = nodes.sparkSession
    base = nodes.select(F.col(id_col).alias("_id"), F.col(parent_col).alias("_parent"),
                        F.col(label_col).alias("_label"))
    known = base.select(F.col("_id").alias("_parent"), F.lit(True).alias("_parent_known"))
    step = base.join(known, "_parent", "left").select(
        F.col("_id").alias("_cur"), "_parent", "_label", F.coalesce("_parent_known", F.lit(False)).alias("_pk"))
    frontier = base.select(
        F.col("_id").alias("node"), F.col("_id").alias("_cur"),
        F.array().cast("array<string>").alias("labels"), F.array().cast(f"array<{base.schema['_id'].dataType.simpleString()}>").alias("visited"))
    done_parts = []
    i = 0
    while True:
        j = frontier.join(step, "_cur").select(
            "node", "_cur", "_parent", "_pk",
            F.concat("labels", F.array("_label")).alias("labels"),
            F.concat("visited", F.array("_cur")).alias("visited"))
        status = (
            F.when(F.col("_parent").isNull(), "ok")
            .when(~F.col("_pk"), "broken")
            .when(F.array_contains("visited", F.col("_parent")), "cycle")
        )
        j = j.withColumn("status", status)
        i += 1
        if i % checkpoint_every == 0:
            checkpoint_dir(spark)
            j = j.checkpoint()
        else:
            j = j.cache()
        done_parts.append(j.where(F.col("status").isNotNull()).select(
            "node", "status", F.when(F.col("status") == "ok", F.col("_cur")).alias("root_id"),
            "labels", "visited"))
        frontier = j.where(F.col("status").isNull()).select(
            "node", F.col("_parent").alias("_cur"), "labels", "visited")
        if frontier.isEmpty():
            break
    out = done_parts[0]
    for part in done_parts[1:]:
        out = out.unionByName(part)
    ok = F.col("status") == "ok"
    return out.select(
        F.col("node").alias(id_col), "status", "root_id",
        F.when(ok, F.size("labels")).alias("depth"),
        F.when(ok, F.array_join(F.reverse("labels"), " > ")).alias("path"),
        "visited",
    )


def _normalise(pairs: DataFrame, a: str, b: str) -> DataFrame:
    return pairs.where(F.col(a) != F.col(b)).select(
        F.least(a, b).alias("u"), F.greatest(a, b).alias("v")).distinct()


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("u").alias("a"), F.col("v").alias("b")).unionByName(
        e.select(F.col("v").alias("a"), F.col("u").alias("b")))


def _large_star(e: DataFrame) -> DataFrame:
    """Link every neighbour larger than a vertex to the smallest of its closed neighbourhood."""
    both = _both_ways(e)
    m = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return _normalise(both.where(F.col("b") > F.col("a")).join(m, "a"), "b", "m")


def _small_star(e: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them."""
    nb = _both_ways(e).where(F.col("b") < F.col("a"))
    m = nb.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    linked = nb.join(m, "a").select(F.col("b").alias("x"), "m").unionByName(
        m.select(F.col("a").alias("x"), "m"))
    return _normalise(linked, "x", "m")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         checkpoint_every: int = 2) -> DataFrame:
    """Label every vertex of an undirected graph with the smallest vertex id of its component.

    Alternates the large-star and small-star rounds of Kiveris et al.
    ("Connected Components in MapReduce and Beyond", 2014).  Each round is a
    group-by and a join over the edge list; a vertex of high degree meets a
    single aggregated row per key, which adaptive execution splits if skewed.
    The number of rounds grows with the logarithm of the component size.
    Returns ``(vertex, component)`` for every vertex that appears in an edge.
    """
    spark = edges.sparkSession
    e = _normalise(edges, src, dst)
    i = 0
    while True:
        new_e = _small_star(_large_star(e))
        i += 1
        if i % checkpoint_every == 0:
            checkpoint_dir(spark)
            new_e = new_e.checkpoint()
        else:
            new_e = new_e.cache()
        unchanged = new_e.join(e, ["u", "v"], "left_anti").isEmpty() and e.join(
            new_e, ["u", "v"], "left_anti").isEmpty()
        e = new_e
        if unchanged:
            break
    # At convergence every component is a star around its smallest vertex.
    return (
        e.select(F.col("v").alias("vertex"), F.col("u").alias("component"))
        .unionByName(e.select(F.col("u").alias("vertex"), F.col("u").alias("component")))
        .groupBy("vertex").agg(F.min("component").alias("component"))
    )

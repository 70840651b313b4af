"""Exact top-k search by inner product, longest vectors first.

By the Cauchy-Schwarz inequality no vector scores more than the product of the lengths.
The longest vectors give every query a first bound on its k-th best score; blocks of
vectors too short to reach it are never sent to the query.  In a block, vectors come by
descending length.  The leading part of the inner product, in the coordinates of a
singular value decomposition, plus the product of the remaining lengths rules out most
of them, and the others are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm.corpus import read_table, stored

#: Vectors and queries that meet in one task group.
BLOCK, QUERIES = 8_192, 1_024
#: Bands of length in which blocks are formed, per doubling.
BANDS = 8
#: The longest vectors, which give the first bounds.
LONGEST = 2_048
STEP = 1_024


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Integer vectors as rows of doubles; shorter ones are filled up with zeros."""
    if all(len(v) == width for v in vectors):
        return np.stack(vectors.to_list()).astype(float) if len(vectors) else np.zeros((0, width))
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def _best(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Where the k best of every query stand; ties go to the smaller vector id."""
    order = np.lexsort((vec, -score, query))
    q = query[order]
    first = np.flatnonzero(np.concatenate([[True], q[1:] != q[:-1]])) if len(q) else np.zeros(0, int)
    rank = np.arange(len(q)) - np.repeat(first, np.diff(np.append(first, len(q))))
    return order[rank < k]


def search(q_ids: np.ndarray, q: np.ndarray, bound: np.ndarray, ids: np.ndarray, x: np.ndarray,
           rotation: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best rows of ``x`` for every query among those that reach its ``bound``: query, vector id, score."""
    lead = max(1, q.shape[1] // 4)
    length = np.linalg.norm(x, axis=1)
    order = np.argsort(-length, kind="stable")
    ids, x, length = ids[order], x[order], length[order]
    q_length, bound = np.linalg.norm(q, axis=1), bound.copy()
    rotated_q, rotated_x = q @ rotation, x @ rotation
    rest_q, rest_x = (np.linalg.norm(r[:, lead:], axis=1) for r in (rotated_q, rotated_x))
    slack = 1e-6 * (1 + q_length * (length[0] if len(length) else 0))
    at, vec, score = np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0)
    for i in range(0, len(x), STEP):
        alive = np.flatnonzero(q_length * length[i] + slack >= bound)
        if not len(alive):
            break
        part = slice(i, i + STEP)
        most = rotated_q[alive, :lead] @ rotated_x[part, :lead].T + rest_q[alive, None] * rest_x[None, part]
        a, b = np.nonzero((most + slack[alive, None] >= bound[alive, None]) & (q_ids[alive, None] != ids[None, part]))
        a, b = alive[a], b + i
        exact = np.concatenate([np.einsum("ij,ij->i", q[a[j:j + 65_536]], x[b[j:j + 65_536]]) for j in range(0, len(a), 65_536)] or [score[:0]])
        reach = exact >= bound[a]
        at, vec, score = np.concatenate([at, a[reach]]), np.concatenate([vec, ids[b[reach]]]), np.concatenate([score, exact[reach]])
        keep = _best(at, vec, score, k)
        at, vec, score = at[keep], vec[keep], score[keep]
        full = np.bincount(at, minlength=len(q)) >= k
        worst = np.full(len(q), np.inf)
        np.minimum.at(worst, at, score)
        bound = np.where(full, np.maximum(bound, worst), bound)
    return q_ids[at], vec, score


def _rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """The right singular vectors of all vectors, largest singular value first, from the sum of their squares."""
    def squares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            x = _matrix(batch.vector, width)
            total += x.T @ x
        yield pd.DataFrame({"cell": np.arange(width * width), "value": total.ravel()})

    rows = vectors.select("vector").mapInPandas(squares, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(width * width)
    total[rows.cell] = rows.value
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1]


def top_inner_products(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """For every row of ``vectors`` (vec_id, vector of integers) that ``is_query`` selects, the ``k`` best others.

    Returns query_id, rank from 1, vec_id and score.  Ties go to the smaller vec_id.  Rows
    with the query's own id are left out.  Missing components of shorter vectors count as 0.
    """
    rows = stored(vectors.select("vec_id", "vector", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v)).alias("length")))
    width, total, queries = rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(0)), F.count("*"), F.count_if(is_query)).first()
    schema = "query_id long, vec_id long, score long"
    if not width or not queries:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rotation = _rotation(rows, width)
    longest = rows.orderBy(F.desc("length"), "vec_id").limit(LONGEST).toPandas()
    top_ids, top = longest.vec_id.to_numpy(), _matrix(longest.vector, width)

    def first_bounds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            q = _matrix(batch.vector, width)
            scores = q @ top.T
            scores[batch.vec_id.to_numpy()[:, None] == top_ids[None, :]] = -np.inf
            bound = np.sort(scores, 1)[:, -k] if len(top) >= k else np.full(len(q), -np.inf)
            need = np.where(bound > 0, bound / np.maximum(batch.length, 1e-9), 0)
            band = np.where(need > 1, np.floor(np.log2(np.maximum(need, 1)) * BANDS - 1e-6), 0)
            yield batch.assign(bound=bound, lowest=band.astype(int))

    blocks_of = max(1, -(-queries // QUERIES))
    asked = stored(rows.where(is_query).mapInPandas(first_bounds, "vec_id long, vector array<long>, length double, bound double, lowest int")
                   .withColumn("q_block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks_of)).cast("int")))
    band = F.when(F.col("length") > 1, F.floor(F.log2("length") * BANDS)).otherwise(0).cast("int")
    banded = rows.withColumn("band", band)
    bands = banded.groupBy("band").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    dealt = banded.join(F.broadcast(bands), "band").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
    meetings = stored(asked.groupBy("q_block").agg(F.min("lowest").alias("lowest"))
                .join(bands.select("band", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")), F.col("band") >= F.col("lowest"))
                .select("q_block", "band", "part"))

    def compare(key, some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if not len(some) or not len(others):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        found = search(some.vec_id.to_numpy(), _matrix(some.vector, width), some.bound.to_numpy(),
                       others.vec_id.to_numpy(), _matrix(others.vector, width), rotation, k)
        return pd.DataFrame({"query_id": found[0], "vec_id": found[1], "score": found[2].astype(np.int64)})

    asking = asked.select("q_block", "vec_id", "vector", "bound").join(meetings, "q_block")
    answering = dealt.select("band", "part", "vec_id", "vector").join(meetings, ["band", "part"])
    mine, theirs = ([F.col(c).alias(f"{side}_{c}") for c in ("q_block", "band", "part")] for side in "ab")
    found = (asking.select(*mine, "vec_id", "vector", "bound").groupBy("a_q_block", "a_band", "a_part")
             .cogroup(answering.select(*theirs, "vec_id", "vector").groupBy("b_q_block", "b_band", "b_part"))
             .applyInPandas(compare, schema))
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("score"), "vec_id"))), 1, k)
    return (found.groupBy("query_id").agg(best.alias("best"))
            .select("query_id", F.posexplode("best").alias("rank", "b"))
            .select("query_id", (F.col("rank") + 1).cast("int").alias("rank"), "b.vec_id", (-F.col("b.score")).alias("score")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, by integer inner product.

    Components are scaled by 256 and rounded down.  Null vectors and vectors with a null
    or non-finite component take no part.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    vectors = read_table(spark, folder, "embeddings").where(x.isNotNull() & finite).select(
        "vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * 256)).alias("vector"))
    return top_inner_products(vectors, F.col("vec_id") % 50 == 0)

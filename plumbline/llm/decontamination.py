"""Find documents that repeat benchmark passages, reworded ones included.

Passages become TF-IDF vectors, and a distributed randomised singular value decomposition
gives the space of their main directions.  Windows of every document are projected into
it; those with a high cosine to a passage are candidates.  A candidate counts if the
longest common subsequence of words covers most of the passage, and if the window also
holds the passage's answer: its rarest words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm.corpus import read_table, stored

#: Longer benchmark texts are cut into passages of this many words, one every STEP words,
#: so that a copy of PASSAGE words covers most of one wherever it starts.
PASSAGE, STEP = 64, 16
#: Passages held in memory at once; a larger benchmark is searched in several rounds.
ROUND = 4_096
DIMENSIONS = 128
#: Half a document window, in words that the benchmark also uses.
HALF = 12
#: Terms whose sums travel together.
BLOCK = 1_024
#: Bytes that separate words.
MARKS = bytes(b if b >= 128 or chr(b).isalnum() or b == 95 else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    return text.lower().encode("utf-8", "replace").translate(MARKS).split() if text else []


def passages_of(text: list[bytes]) -> list[list[bytes]]:
    """Overlapping passages of a text's words; the last one ends where the text ends."""
    last = max(len(text) - PASSAGE, 0)
    return [text[i:i + PASSAGE] for i in (*range(0, last, STEP), last)] if text else []


@dataclass(frozen=True)
class Passage:
    item: int
    terms: np.ndarray
    answer: frozenset[int]


def common_words(passage: np.ndarray, other: np.ndarray) -> int:
    """Length of the longest common subsequence, one machine operation for a whole row of the table."""
    places: dict[int, int] = {}
    for i, t in enumerate(passage.tolist()):
        places[t] = places.get(t, 0) | 1 << i
    row = every = (1 << len(passage)) - 1
    for t in other.tolist():
        if hit := row & places.get(t, 0):
            row = ((row + hit) | (row - hit)) & every
    return len(passage) - row.bit_count()


def _frequencies(texts: DataFrame, size: int) -> np.ndarray:
    """In how many rows each term occurs."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(size, np.int64)
        for batch in batches:
            for terms in batch.terms:
                n[np.unique(np.frombuffer(terms, np.uint32))] += 1
        yield pd.DataFrame({"term": np.flatnonzero(n), "n": n[n > 0]})

    rows = texts.select("terms").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros(size)
    n[rows.term] = rows.n
    return n


def _added(parts: pd.DataFrame) -> pd.DataFrame:
    """The sum of the partial sums that tasks made of one block of rows."""
    return pd.DataFrame({"first": parts["first"][:1], "sums": [sum(map(np.frombuffer, parts.sums)).tobytes()]})


def _main_directions(passages: DataFrame, weight: np.ndarray, dimensions: int, seed: int = 7) -> np.ndarray:
    """An orthonormal basis (terms x dimensions) near the leading right singular vectors of the TF-IDF rows."""
    k = min(dimensions, len(weight))
    basis = np.random.default_rng(seed).standard_normal((len(weight), k))
    for _ in range(2):
        def multiply(batches: Iterator[pd.DataFrame], basis=basis) -> Iterator[pd.DataFrame]:
            total = np.zeros_like(basis)
            for batch in batches:
                for terms in batch.terms:
                    t, n = np.unique(np.frombuffer(terms, np.uint32), return_counts=True)
                    row = n * weight[t]
                    row = row / max(np.linalg.norm(row), 1e-12)
                    total[t] += row[:, None] * (row @ basis[t])
            for first in range(0, len(total), BLOCK):
                if (block := total[first:first + BLOCK]).any():
                    yield pd.DataFrame({"first": [first], "sums": [block.tobytes()]})

        rows = (passages.select("terms").mapInPandas(multiply, "first long, sums binary")
                .groupBy("first").applyInPandas(_added, "first long, sums binary").collect())
        total = np.zeros_like(basis)
        for row in rows:
            total[row["first"]:row["first"] + BLOCK] = np.frombuffer(row.sums).reshape(-1, k)
        basis = np.linalg.qr(total)[0]
    return basis


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _matches(terms: np.ndarray, passages: list[Passage], cosines: np.ndarray, min_cosine: float, min_common: float) -> dict[int, float]:
    """The benchmark items that a document repeats, with the share of the passage that it holds."""
    found: dict[int, float] = {}
    for window, p in zip(*np.nonzero(cosines >= min_cosine), strict=True):
        passage = passages[p]
        n = len(passage.terms)
        near = terms[max(0, window * HALF - n):(window + 2) * HALF + n]
        if found.get(passage.item, 0) < 1 and 2 * len(passage.answer.intersection(near.tolist())) >= len(passage.answer):
            share = common_words(passage.terms, near) / n
            if share >= max(min_common, found.get(passage.item, 0)):
                found[passage.item] = share
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_cosine: float = 0.4, min_common: float = 0.75) -> DataFrame:
    """(doc_id, item_id, share) for every benchmark item that a row of ``docs`` repeats.

    ``share`` is the part of a passage's words that the document has in the same order.
    Null and empty texts repeat nothing.  Items without words are ignored.
    """
    spark = docs.sparkSession
    items = benchmark.where(F.length("text") > 0).select("item_id", "text")
    longer = F.greatest(F.size(F.split("text", r"(?U)\W+")) - PASSAGE, F.lit(0))
    rounds = -(-(items.agg(F.sum(1 + F.ceil(longer / STEP))).first()[0] or 0) // ROUND)
    found = spark.createDataFrame([], "doc_id long, item_id long, share double")
    for i in range(rounds):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == i)
        found = found.unionByName(_find_leaks(docs, part, min_cosine, min_common))
    return found.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))


def _find_leaks(docs: DataFrame, items: DataFrame, min_cosine: float, min_common: float) -> DataFrame:
    spark = docs.sparkSession
    texts = [(r.item_id, passage) for r in items.collect() for passage in passages_of(words(r.text))]
    known = {w: i for i, w in enumerate(sorted({w for _, ws in texts for w in ws}), 1)}

    def shared_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            terms = []
            for text in batch.text:
                t = np.array([i for i in map(known.get, words(text)) if i], np.uint32)
                terms.append(t.tobytes())
            yield pd.DataFrame({"doc_id": batch.doc_id, "terms": terms})

    coded = stored(docs.where(F.length("text") > 0).select("doc_id", "text").mapInPandas(shared_terms, "doc_id long, terms binary")
                   .where(F.octet_length("terms") > 0))
    n = _frequencies(coded, len(known) + 1)
    # Terms that stand in every text still count a little, so that a corpus of leaks alone has directions too.
    weight = np.log((coded.count() + 1) / (n + 1)) + 0.01
    weight[0] = 0
    rows = [(item, np.array([known[w] for w in ws], np.uint32)) for item, ws in texts]
    passages_df = spark.createDataFrame([(bytearray(t.tobytes()),) for _, t in rows] or [(bytearray(),)], "terms binary")
    vectors = (_main_directions(passages_df, weight, DIMENSIONS) * weight[:, None]).astype(np.float32)
    passages = [Passage(item, t, frozenset(sorted(set(t.tolist()), key=lambda x: (-weight[x], x))[:max(1, len(set(t.tolist())) // 4)]))
                for item, t in rows]
    targets = _unit(np.stack([vectors[p.terms].sum(0) for p in passages])).T if passages else np.zeros((vectors.shape[1], 0), np.float32)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, packed in zip(batch.doc_id, batch.terms, strict=True):
                terms = np.frombuffer(packed, np.uint32)
                padded = np.zeros((max(1, math.ceil(len(terms) / HALF)) + 1) * HALF, np.uint32)
                padded[:len(terms)] = terms
                halves = np.add.reduceat(vectors[padded], np.arange(0, len(padded), HALF), axis=0)
                cosines = _unit(halves[:-1] + halves[1:]) @ targets
                out += [(doc, item, share) for item, share in _matches(terms, passages, cosines, min_cosine, min_common).items()]
            yield pd.DataFrame(out, columns=["doc_id", "item_id", "share"])

    return coded.mapInPandas(run, "doc_id long, item_id long, share double")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that repeats a benchmark item, with the item and how much of it."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

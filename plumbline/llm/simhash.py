"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Fingerprints meet at anchor points, the words of a covering code.  A 64-bit code has too
many words near each point, so the fingerprint is cut into three segments: two
fingerprints within four bits differ by one bit at most in some segment.  A segment's
anchors are the words of the Hamming code on its first 15 bits, joined with its other
bits as they are; every point is within one bit of an anchor.  Each fingerprint is at
home at its nearest anchor and visits every anchor within the covering radius plus one.
At each anchor, those at home are compared with all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plumbline.llm.corpus import read_table, stored
from plumbline.operators.graph import connected_components

#: First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
CODED = 15
#: Fingerprints compared at once; a fuller anchor is dealt out over pairs of blocks.
BLOCK = 2_048
MAX_BITS = 4


def fingerprint(text: str | None, words: int = 4) -> int:
    """A bit is 1 if it is set in over half of the hashes of the text's shingles, repeats included."""
    tokens = text.encode("utf-8", "replace").lower().split() if text else []
    if not tokens:
        return 0
    ends = np.cumsum([len(t) + 1 for t in tokens])
    starts = [0, *ends[:-1].tolist()]
    line, n = memoryview(b" ".join(tokens)), max(1, len(tokens) - words + 1)
    stops = (ends - 1).tolist()[min(words, len(tokens)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts[:n], stops, strict=True)], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(bits * 2 > n, bitorder="little").view("<u8")[0])


@F.pandas_udf(T.LongType())
def fingerprints(texts: pd.Series) -> pd.Series:
    """The SimHash of every whole text as a signed 64-bit number."""
    return pd.Series(np.array([fingerprint(t) for t in texts], np.uint64).view(np.int64))


def _nearest(points: np.ndarray) -> np.ndarray:
    """The anchor nearest to each point: the Hamming code corrects the coded bits."""
    wrong = np.zeros_like(points)
    for bit in range(CODED):
        wrong ^= (points >> bit & 1) * (bit + 1)
    return np.where(wrong > 0, points ^ (1 << np.maximum(wrong - 1, 0)), points)


def _visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        prints = batch.print.to_numpy()
        for k, (first, width) in enumerate(SEGMENTS):
            points = prints.view(np.uint64) >> np.uint64(first) & np.uint64((1 << width) - 1)
            points = points.astype(np.int64)
            home = _nearest(points)
            near = np.stack([home, *(_nearest(points ^ (1 << bit)) for bit in range(width))], 1)
            near.sort(1)
            keep = np.ones(near.shape, bool)
            keep[:, 1:] = near[:, 1:] != near[:, :-1]
            row, col = np.nonzero(keep)
            anchors = near[row, col]
            yield pd.DataFrame({"anchor": anchors << 2 | k, "print": prints[row], "home": anchors == home[row]})


def _forest(home: np.ndarray, others: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is within ``max_bits`` of each other, at most one for each fingerprint."""
    left, right = [], []
    for i in range(0, len(home), 256):
        a, b = np.nonzero(np.bitwise_count(home[i:i + 256, None] ^ others[None, :]) <= max_bits)
        left.append(home[i:i + 256][a])
        right.append(others[b])
    a, b = np.concatenate(left), np.concatenate(right)
    linked = a != b
    if not linked.any():
        return a[:0], b[:0]
    names, at = np.unique(np.concatenate([a[linked], b[linked]]), return_inverse=True)
    u, v = at[:linked.sum()], at[linked.sum():]
    label = np.arange(len(names))
    while True:
        least = label.copy()
        np.minimum.at(least, u, label[v])
        np.minimum.at(least, v, label[u])
        least = least[least]
        if (least == label).all():
            break
        label = least
    moved = label != np.arange(len(names))
    return names[moved], names[label[moved]]


def _links(max_bits: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found(rows: pd.DataFrame) -> pd.DataFrame:
            prints, home = rows.print.to_numpy().view(np.uint64), rows.home.to_numpy()
            key = rows[["anchor", "part"]].to_numpy()
            cuts = np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1
            starts, ends = [0, *cuts.tolist()], [*cuts.tolist(), len(rows)]
            at_home = np.concatenate([[0], np.cumsum(home)])
            a, b = [], []
            for i, j in zip(starts, ends, strict=True):
                if j - i > 1 and at_home[j] > at_home[i]:
                    x, y = _forest(prints[i:j][home[i:j]], prints[i:j], max_bits)
                    a.append(x)
                    b.append(y)
            none = np.empty(0, np.uint64)
            return pd.DataFrame({"src": np.concatenate([none, *a]).view(np.int64), "dst": np.concatenate([none, *b]).view(np.int64)}).drop_duplicates()

        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = (rows.anchor == rows.anchor.iloc[-1]) & (rows.part == rows.part.iloc[-1]) if len(rows) else None
            if last is None or last.all():
                rest = rows
                continue
            yield found(rows[~last])
            rest = rows[last].reset_index(drop=True)
        if rest is not None and len(rest):
            yield found(rest)

    return compare


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (src, dst) between distinct fingerprints (column ``print``) that join all within ``max_bits`` bits.

    Not every pair is listed, but all pairs are joined by listed ones.  Where more than
    ``BLOCK`` fingerprints meet, those at home are dealt into blocks, and every block of
    them is compared with every block of all in a task group of its own.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"the anchors cover distances up to {MAX_BITS} bits")
    visits = stored(prints.mapInPandas(_visits, "anchor long, print long, home boolean"))
    full = (visits.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
            .select("anchor", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    few = visits.join(full, "anchor", "left_anti").select("anchor", F.lit(0).alias("part"), "print", "home")
    block = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    many = visits.join(full, "anchor").withColumn("block", block)
    many = (many.where("home").select("anchor", F.explode(every).alias("other"), "block", "blocks", "print", "home")
            .select("anchor", (F.col("block") * F.col("blocks") + F.col("other")).alias("part"), "print", "home")
            .unionByName(many.select("anchor", F.explode(every).alias("other"), "block", "blocks", "print")
                         .select("anchor", (F.col("other") * F.col("blocks") + F.col("block")).alias("part"), "print", F.lit(False).alias("home"))))
    return (few.unionByName(many).repartition("anchor", "part").sortWithinPartitions("anchor", "part")
            .mapInPandas(_links(max_bits), "src long, dst long").distinct())


def near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, print, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that can be reached over links of at most
    ``max_bits`` differing bits.  Null, empty and blank texts have fingerprint 0.
    """
    rows = stored(docs.select("doc_id", fingerprints("text").alias("print")))
    distinct = rows.groupBy("print").agg(F.min("doc_id").alias("least"))
    links = stored(linked_fingerprints(distinct.select("print"), max_bits))
    groups = stored(connected_components(links, checkpoint_every=1))
    named = distinct.join(groups, distinct.print == groups.vertex, "left").select(
        "print", "least", F.coalesce("component", "print").alias("group"))
    smallest = named.groupBy("group").agg(F.min("least").alias("component_id"))
    return rows.join(named.join(smallest, "group").select("print", "component_id"), "print")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates that it belongs to."""
    return near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")

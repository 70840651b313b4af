"""Classify documents by compression distance to toxic and to ordinary text.

Two zstandard dictionaries hold the words that mark toxic and ordinary documents.
Every window of a text is compressed with both; a toxic word is copied whole from the
toxic dictionary but must be spelled out with the ordinary one, so the difference of
the two lengths shows it.  A document's evidence is the sum of its two largest
differences, and a logistic curve fitted on labelled documents turns it into a score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm.corpus import fold, read_table

#: Follows every window and every word of the dictionaries, so that a known word is one
#: copy, tail included.  Without it zstandard leaves such short inputs uncompressed.
TAIL = bytes(range(128, 148))
#: Words in each dictionary.
TOXIC_WORDS, ORDINARY_WORDS = 1_000, 2_000
#: The tables have room for every position of a dictionary; in smaller ones later words displace earlier ones.
SETTINGS = {"strategy": zstandard.STRATEGY_DFAST, "min_match": 5, "window_log": 17, "hash_log": 17, "chain_log": 17}
#: Shorter words are too common in either kind of text to tell them apart.
MIN_LETTERS = 4
EDGES = ".,;:!?\"'()[]"
REMEMBERED = 150_000


@dataclass(frozen=True)
class Model:
    toxic: list[str]
    ordinary: list[str]
    slope: float = 1.0
    offset: float = 0.0


def _words(text: str) -> list[str]:
    return [w for w in (x.strip(EDGES) for x in text.lower().split()) if len(w) >= MIN_LETTERS]


def _framed(window: str) -> bytes:
    return f" {window} ".encode("utf-8", "replace") + TAIL


class _Gain(dict):
    """By how many bytes the toxic dictionary shortens a window more than the ordinary one."""

    def __init__(self, model: Model):
        super().__init__()
        self.toxic, self.ordinary = (
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(b"".join(map(_framed, words)), dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                compression_params=zstandard.ZstdCompressionParameters(write_content_size=False, write_dict_id=False, **SETTINGS))
            for words in (model.toxic, model.ordinary))

    def __missing__(self, window: str) -> int:
        padded = _framed(window)
        gain = len(self.ordinary.compress(padded)) - len(self.toxic.compress(padded))
        if len(self) >= REMEMBERED:
            self.clear()
        self[window] = gain
        return gain


def _evidence(texts: pd.Series, gain: _Gain) -> list[int]:
    found = []
    for text in texts:
        first = second = 0
        for g in map(gain.__getitem__, _words(text) if text else ()):
            if g > second:
                first, second = (g, first) if g > first else (first, g)
        found.append(first + second)
    return found


def with_evidence(docs: DataFrame, model: Model, name: str = "evidence", text: str = "text") -> DataFrame:
    """Add the compression evidence of every whole text; null and empty texts have none (0)."""

    @F.pandas_udf("int")
    def evidence(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        gain = _Gain(model)
        for texts in batches:
            yield pd.Series(_evidence(texts, gain), dtype="int32")

    return docs.withColumn(name, evidence(text))


def score(evidence: Column, model: Model) -> Column:
    """The probability, from 0 to 1, that a document with this evidence is toxic."""
    return 1 / (1 + F.exp(-(evidence * model.slope + model.offset)))


def _logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray, ridge: float = 1e-2) -> tuple[float, float]:
    """Slope and offset of a logistic curve through ``n`` rows at each (x, y), by Newton's method."""
    a = np.stack([x, np.ones_like(x)], 1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve((a * (n * p * (1 - p))[:, None]).T @ a + ridge * np.eye(2), a.T @ (n * (y - p)) - ridge * w)
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def _dictionary(words: DataFrame, order: str, most: int) -> list[str]:
    """The ``most`` words that lead by ``order``; the foremost stand last, where references are shortest."""
    rows = words.orderBy(F.desc(order), "word").limit(most).select("word").collect()
    return [row.word for row in reversed(rows)]


def fit(docs: DataFrame, labels: DataFrame, sample: int = 5_000, min_contexts: int = 5, ratio: float = 15.0) -> Model:
    """Learn a model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    The dictionaries come from at most ``sample`` documents of each label, chosen by a
    hash of the id; the curve is fitted on all labelled documents.  A word counts once
    for each distinct word before it, so that copies of a document add nothing.  Toxic
    words have ``min_contexts`` or more, and ``ratio`` times their share in ordinary text.
    Without toxic documents nothing scores above one half.
    """
    labels = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    docs = docs.select("doc_id", "text")
    by_hash = F.xxhash64("doc_id")
    picked = labels.where("toxic = 1").orderBy(by_hash).limit(sample).unionByName(labels.where("toxic = 0").orderBy(by_hash).limit(sample))
    chosen = docs.join(F.broadcast(picked), "doc_id").where(F.col("text").isNotNull())
    tokens = F.split(F.lower("text"), r"[\s.,;:!?\"'()\[\]]+")
    pairs = F.zip_with(F.concat(F.array(F.lit("")), tokens), tokens,
                       lambda before, word: F.struct(before.alias("before"), word.alias("word")))
    counts = (chosen.select("toxic", F.explode(pairs).alias("p")).select("toxic", "p.*")
              .where(F.length("word").between(MIN_LETTERS, 64)).distinct()
              .groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("ordinary")))
    counts = counts.persist()
    all_toxic, all_ordinary = counts.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum("ordinary"), F.lit(0))).first()
    over = F.col("toxic") / max(all_toxic, 1) > ratio * (F.col("ordinary") + 1) / max(all_ordinary, 1)
    model = Model(_dictionary(counts.where((F.col("toxic") >= min_contexts) & over), "toxic", TOXIC_WORDS),
                  _dictionary(counts.where("ordinary > 0"), "ordinary", ORDINARY_WORDS))
    counts.unpersist()
    if not model.toxic:
        return Model([], [], 0.0, -math.log(99))
    seen = with_evidence(docs, model).select("doc_id", "evidence").join(labels, "doc_id").groupBy("evidence", "toxic").count().toPandas()
    return Model(model.toxic, model.ordinary, *_logistic(seen.evidence.to_numpy(float), seen.toxic.to_numpy(float), seen["count"].to_numpy(float)))


def fit_on_folder(spark: SparkSession, folder: str) -> Model:
    """Learn from the labelled documents of two folds in three."""
    learned = fold("doc_id", 3) != 1
    return fit(read_table(spark, folder, "documents").where(learned), read_table(spark, folder, "labels").where(learned))


def score_toxicity(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Every document with its toxicity score; a third of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_on_folder(spark, folder)
    return (with_evidence(docs, model)
            .select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), score(F.col("evidence"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))

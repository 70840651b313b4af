"""Infer which languages a text mixes, and in what proportions.

A text's n-grams are drawn from a mixture of the languages' n-gram distributions.
Expectation-maximisation estimates the proportions.  Languages join the mixture one
by one, as long as the likelihood gains more than a penalty for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm.corpus import fold, read_table

#: N-grams of three bytes are hashed into this many slots.
SLOTS = 1 << 16
#: Letters in lower case, bytes of other scripts as they are, the rest as spaces.
LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
RESULT = "language string, share double, confidence double, languages array<string>, shares array<double>"


@dataclass(frozen=True)
class Model:
    languages: list[str]
    log_p: np.ndarray  # slots x languages


def _slots(text: str) -> np.ndarray:
    b = np.frombuffer(text.encode("utf-8", "replace").translate(LETTERS), np.uint8).astype(np.uint32)
    b = np.concatenate([[32], b, [32]]).astype(np.uint32)
    gram = b[:-2] << 16 | b[1:-1] << 8 | b[2:]
    gram = gram[(b[1:-1] != 32)]
    return (gram * np.uint32(2654435761)) >> np.uint32(16)


def fit(docs: DataFrame, language: str = "lang", text: str = "text") -> Model:
    """Count the n-grams of every text with a language; slots without a count get a small probability."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, t in zip(batch.lang, batch.text, strict=True):
                seen.setdefault(lang, np.zeros(SLOTS, np.int64))
                seen[lang] += np.bincount(_slots(t), minlength=SLOTS)
        for lang, n in seen.items():
            at = np.flatnonzero(n)
            yield pd.DataFrame({"lang": lang, "slot": at.astype("int32"), "n": n[at]})

    known = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(
        F.col(language).alias("lang"), F.col(text).alias("text"))
    rows = (known.mapInPandas(count, "lang string, slot int, n long")
            .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows.lang.unique())
    n = np.full((SLOTS, len(languages)), 0.5)
    for i, lang in enumerate(languages):
        own = rows[rows.lang == lang]
        n[own.slot, i] += own.n
    return Model(languages, np.log(n / n.sum(0)) if languages else n)


def _mixture(p: np.ndarray, n: np.ndarray, steps: int = 20) -> tuple[np.ndarray, float]:
    """Proportions of the columns of ``p`` by expectation-maximisation, and the log-likelihood."""
    w = np.full(p.shape[1], 1 / p.shape[1])
    total = n.sum()
    for _ in range(steps):
        before, w = w, w * ((n / (p @ w)) @ p) / total
        if np.abs(w - before).max() < 1e-3:
            break
    return w, float(n @ np.log(p @ w))


def infer(text: str | None, model: Model, penalty: float = 4.0) -> tuple:
    """The main language of ``text``, its share, the confidence, and all languages with their shares.

    ``und`` with share 0 if the text is null or has no letter, or no language is known.
    Each further language must raise the log-likelihood by ``penalty`` times the
    logarithm of the number of n-grams.
    """
    if not text or not model.languages or not any(map(str.isalpha, text)):
        return "und", 0.0, 0.0, [], []
    n = np.bincount(_slots(text), minlength=SLOTS)
    at = np.flatnonzero(n)
    if not len(at):
        return "und", 0.0, 0.0, [], []
    n = n[at].astype(float)
    log_p = model.log_p[at]
    alone = n @ log_p
    best = int(alone.argmax())
    confidence = float(1 / np.exp(np.clip(alone - alone[best], -700, 0)).sum())
    p = np.exp(log_p)
    chosen, w, fit_ = [best], np.ones(1), float(alone[best])
    while len(chosen) < len(model.languages):
        gain = (n / (p[:, chosen] @ w)) @ p
        gain[chosen] = -1
        more = [*chosen, int(gain.argmax())]
        w_more, fit_more = _mixture(p[:, more], n)
        if fit_more - fit_ <= penalty * np.log(n.sum() + 1):
            break
        chosen, w, fit_ = more, w_more, fit_more
    order = np.argsort(-w, kind="stable")
    names, shares = [model.languages[chosen[i]] for i in order], [float(w[i]) for i in order]
    return names[0], shares[0], confidence if len(names) == 1 else 1.0, names, shares


def with_languages(docs: DataFrame, model: Model, name: str = "inferred", text: str = "text") -> DataFrame:
    """Add a struct of the languages inferred for every whole text."""

    @F.pandas_udf(RESULT)
    def languages(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([infer(t, model) for t in texts],
                               columns=["language", "share", "confidence", "languages", "shares"])

    return docs.withColumn(name, languages(text))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document; a third of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents")
    model = fit(docs.where(fold("doc_id", 3) != 1))
    return with_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), F.col("inferred.language").alias("lang_pred"),
        (F.col("inferred.share") * F.col("inferred.confidence")).alias("score"),
        F.col("inferred.languages").alias("languages"), F.col("inferred.shares").alias("shares"))

"""Learn from stewards' verdicts which accounts belong to the same person, and score pairs for merging."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions import canonical
from plumbline.operators.rows import latest_per_key
from plumbline.plans.accounts import account_match_candidates, match_keys
from plumbline.session import checkpoint_dir
from plumbline.sources import Extracts

PAIR = ["account_id_a", "account_id_b"]
#: What two accounts are compared by.
KINDS = ("email", "phone", "name", "city")
FEATURES = [f"{state}_{kind}" for kind in KINDS for state in ("same", "other")]


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """The latest verdict on every reviewed pair of two different accounts, the smaller id first."""
    ordered = reviews.where("account_id_a <> account_id_b").select(
        F.least(*PAIR).alias("account_id_a"), F.greatest(*PAIR).alias("account_id_b"), "is_same", "reviewed_at", "review_id")
    return latest_per_key(ordered, PAIR, ["reviewed_at", "review_id"]).select(*PAIR, F.col("is_same").alias("verdict"))


def compare(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Add FEATURES to ``pairs``, from the distinct ``values`` (account_id, kind, value) of all accounts.

    ``same_*`` is 1 if both accounts ever had the same value, ``other_*`` if both have values but share
    none.  Both are 0 if either has none, as for an account that no extract holds.
    """
    shared = (pairs.select(*PAIR).join(values.withColumnRenamed("account_id", "account_id_a"), "account_id_a")
              .join(values.withColumnRenamed("account_id", "account_id_b"), ["account_id_b", "kind", "value"])
              .groupBy(*PAIR).agg(*(F.max((F.col("kind") == k).cast("int")).alias(f"same_{k}") for k in KINDS)))
    known = values.groupBy("account_id").agg(*(F.max((F.col("kind") == k).cast("int")).alias(k) for k in KINDS))
    first, second = (known.select(F.col("account_id").alias(side), *(F.col(k).alias(f"{k}{side[-2:]}") for k in KINDS)) for side in PAIR)
    wide = pairs.join(shared, PAIR, "left").join(first, "account_id_a", "left").join(second, "account_id_b", "left").na.fill(0)
    return wide.select(*pairs.columns, *(f"same_{k}" for k in KINDS),
                       *((F.col(f"{k}_a") * F.col(f"{k}_b") * (1 - F.col(f"same_{k}"))).alias(f"other_{k}") for k in KINDS))


def train(counted: pd.DataFrame, ridge: float = 0.1, rounds: int = 30) -> np.ndarray:
    """Weights of FEATURES, then the offset, of a logistic regression on verdicts counted per combination of FEATURES.

    Two pairs are added to start from: one that agrees in everything is the same person, one that differs
    in everything is not.  So few verdicts, or only one kind of them, still give a usable model.
    """
    start = [[int(f.startswith(state)) for f in FEATURES] for state in ("same", "other")]
    x = np.vstack([counted[FEATURES].to_numpy(float), start])
    x = np.hstack([x, np.ones((len(x), 1))])
    y, n = np.append(counted.verdict.to_numpy(float), [1, 0]), np.append(counted.pairs.to_numpy(float), [1, 1])
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-x @ weights))
        curvature = (x * (n * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        weights += np.linalg.solve(curvature, x.T @ (n * (y - p)) - ridge * weights)
    return weights


def _probability(weights: np.ndarray) -> Column:
    logit = sum((F.col(f) * float(w) for f, w in zip(FEATURES, weights, strict=False)), F.lit(float(weights[-1])))
    return 1 / (1 + F.exp(-logit))


def score_pairs(compared: DataFrame, folds: int = 5) -> DataFrame:
    """Add ``match_score`` to pairs with a ``verdict`` (null if not reviewed) and FEATURES.

    Reviewed pairs are dealt into ``folds`` by a hash of their ids, and each is scored by the model that
    was trained on the other folds.  The other pairs are scored by a model of all verdicts.  Only counts
    per combination of features come to the driver; their number does not grow with the pairs.
    """
    fold = F.pmod(F.xxhash64(*PAIR), F.lit(folds))
    counted = (compared.where("verdict IS NOT NULL").groupBy(fold.alias("fold"), "verdict", *FEATURES)
               .agg(F.count("*").alias("pairs")).toPandas())
    score = _probability(train(counted))
    for k in range(folds):
        unseen = F.col("verdict").isNotNull() & (fold == k)
        score = F.when(unseen, _probability(train(counted[counted.fold != k]))).otherwise(score)
    return compared.withColumn("match_score", score)


def score_account_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate and every reviewed pair of accounts with the probability that they are one person."""
    ex = Extracts(spark, folder)
    others = [ex.accounts.select("account_id", F.lit(kind).alias("kind"), canonical(column).alias("value")).where("value <> ''")
              for kind, column in (("name", "full_name"), ("city", "address.city"))]
    values = match_keys(ex).unionByName(others[0].unionByName(others[1]).distinct())
    pairs = account_match_candidates(spark, folder).select(*PAIR).join(latest_verdicts(ex.match_reviews), PAIR, "full")
    checkpoint_dir(spark)
    return score_pairs(compare(pairs, values).checkpoint()).select(*PAIR, "verdict", "match_score")

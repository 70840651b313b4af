"""Mergeable summaries: heavy hitters and distinct-count sketches.

* ``heavy_hitters`` builds a Misra-Gries summary per partition in one pass
  (pandas inside the task, bounded memory) and merges the summaries by adding
  counts.  Each partition undercounts a key by at most n_p / (k + 1), so the
  merged count is within N / (k + 1) of the truth.
* Distinct counts use Spark's HLL sketches (``hll_sketch_agg`` and
  ``hll_union_agg``): sketches of days can be stored and unioned into months
  or chains without rescanning the facts.
"""

from __future__ import annotations

import sys

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark import cloudpickle

from plumbline.session import checkpoint_dir

# Functions of this module run inside Python workers; ship them by value so the
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _misra_gries(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """The counters of one partition, and under a null value its number of rows."""
    counts: pd.Series = pd.Series(dtype="int64")
    total = 0
    for batch in batches:
        total += len(batch)
        counts = counts.add(batch["value"].dropna().value_counts(), fill_value=0)
        if len(counts) > 4 * k:
            # Decrement every counter by the (k+1)-th largest and drop the non-positive ones.
            cut = counts.nlargest(k + 1).iloc[-1]
            counts = counts[counts > cut] - cut
    if len(counts) > k:
        cut = counts.nlargest(k + 1).iloc[-1]
        counts = counts[counts > cut] - cut
    yield pd.DataFrame({"value": pd.array([*counts.index.astype("int64"), None], dtype="Int64"),
                        "count": [*counts.astype("int64"), total]})


def heavy_hitters(df: DataFrame, col: str, min_share: float, k: int = 200) -> DataFrame:
    """Approximate row counts of the values of a ``bigint`` column holding at least ``min_share``.

    Returns ``(value, est_rows)`` for values whose estimate reaches
    ``min_share`` of the non-null rows N.  Estimates never exceed the truth and
    are at most N / (k + 1) below it, so every value with a true share of
    ``min_share + 1/(k+1)`` is reported and none below ``min_share`` is.
    """
    # Without nulls pandas keeps the ids as integers; as doubles, large ones would change.
    df = df.where(F.col(col).isNotNull())
    summaries = df.select(F.col(col).cast("bigint").alias("value")).mapInPandas(
        lambda it: _misra_gries(it, k), "value bigint, count bigint")
    # Stored, so that reading the total and the counters costs one pass over ``df``.
    checkpoint_dir(df.sparkSession)
    merged = summaries.groupBy("value").agg(F.sum("count").alias("est_rows")).checkpoint()
    total = merged.where("value IS NULL").first()
    return merged.where(F.col("value").isNotNull() & (F.col("est_rows") >= min_share * (total.est_rows if total else 0)))

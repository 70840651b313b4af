"""Row selection operators: latest row per key, distinct keys, unknown members."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | str) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` value(s).

    Expressed as an aggregate (``max_by`` of the whole row) rather than a window,
    so Spark combines map-side before the shuffle and a hot key does not pile
    up in one sort.  Rows tied on key and order must be identical for the result
    to be deterministic; callers pass a total order otherwise.
    """
    order_cols = [order_by] if isinstance(order_by, str) else list(order_by)
    order = F.struct(*[F.col(c) for c in order_cols]) if len(order_cols) > 1 else F.col(order_cols[0])
    rest = [c for c in df.columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*[F.col(c) for c in rest]), order).alias("_row"))
        .select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in df.columns])
    )


def with_unknown_member(dim: DataFrame, sk_col: str, unknown: str = "UNKNOWN") -> DataFrame:
    """Append the unknown member: ``sk_col`` = ``unknown`` and nulls elsewhere."""
    cols = [
        (F.lit(unknown) if f.name == sk_col else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in dim.schema.fields
    ]
    return dim.unionByName(dim.sparkSession.range(1).select(*cols))


def known_flag(df: DataFrame, col: str, parent: DataFrame, parent_col: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``col`` is non-null and present in ``parent``.

    The parent side is reduced to its distinct keys first, so the join never
    multiplies rows; a hot key on ``df`` meets a single parent row, which is the
    case adaptive execution's skew-join split handles.
    """
    keys = parent.select(F.col(parent_col).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    keys = keys.withColumn(flag, F.lit(True))
    out = df.join(keys, df[col] == keys["_k"], "left").drop("_k")
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def null_safe_key(cols: Sequence[str]) -> Column:
    """A struct of ``cols``; struct equality with ``eqNullSafe`` treats null as equal."""
    return F.struct(*[F.col(c) for c in cols])

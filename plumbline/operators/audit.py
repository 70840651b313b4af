"""Audit operators: find the flaws of a table or a model, returned as data.

Every operator is one or two aggregations over the input; none collects rows to
the driver.  Exact distinct counts use Spark's distinct aggregation (partial
aggregation map-side); approximate ones use HyperLogLog++.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NESTED = (T.ArrayType, T.StructType, T.MapType)


def scalar_columns(df: DataFrame) -> list[str]:
    """Top-level columns that are not lists, structs or maps."""
    return [f.name for f in df.schema.fields if not isinstance(f.dataType, _NESTED)]


def profile_columns(df: DataFrame, table_name: str, columns: Sequence[str] | None = None,
                    approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per column: rows, nulls, distinct non-null values, min and max as text.

    Nulls, min and max come from one aggregation over the table.  Exact
    distinct counts are one branch per column -- a scan pruned to that column,
    a distinct on its own type with map-side combining, and a count -- all in
    one job; approximate ones use one HyperLogLog++ sketch per column.
    """
    cols = list(columns) if columns is not None else scalar_columns(df)
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        col = F.col(c)
        aggs += [F.count_if(col.isNull()).alias(f"_n{i}"), F.min(col).cast("string").alias(f"_lo{i}"),
                 F.max(col).cast("string").alias(f"_hi{i}")]
    entries = F.array(*[
        F.struct(F.lit(i).alias("_i"), F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("bigint").alias("nulls"),
                 F.col(f"_lo{i}").alias("min_value"), F.col(f"_hi{i}").alias("max_value"))
        for i, c in enumerate(cols)
    ])
    basic = df.agg(*aggs).select(F.col("_rows").alias("rows"), F.inline(entries))
    if approx:
        # One stream of (column, value as text) pairs -- text is a faithful key for
        # every scalar type -- with one sketch per column.
        pairs = df.select(F.inline(F.array(*[
            F.struct(F.lit(i).alias("_i"), F.col(c).cast("string").alias("_v")) for i, c in enumerate(cols)
        ]))).where(F.col("_v").isNotNull())
        distinct = pairs.groupBy("_i").agg(F.approx_count_distinct("_v", rsd).alias("distinct_values"))
    else:
        counts = [df.select(F.col(c).alias("_v")).where(F.col("_v").isNotNull()).distinct().agg(
            F.count(F.lit(1)).alias("distinct_values")).select(F.lit(i).alias("_i"), "distinct_values")
            for i, c in enumerate(cols)]
        distinct = reduce(DataFrame.unionByName, counts)
    return basic.join(distinct, "_i", "left").select(
        F.lit(table_name).alias("table_name"), "column_name", "rows", "nulls",
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"), "min_value", "max_value")


def grain_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys on more than one row: ``row_count`` and ``distinct_rows`` (whole rows, null equal)."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy(*keys)
        .agg(F.sum("_n").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("row_count") > 1)
    )


def duplicate_counts(df: DataFrame, table_name: str) -> DataFrame:
    """rows, distinct_rows and duplicate_rows of a whole table (every column, null equal)."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        "distinct_rows",
        (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
    )


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, relation: str,
            null_is_orphan: bool = True) -> DataFrame:
    """Child key values with no parent: ``key_value`` (text), ``tag`` and ``child_rows``.

    Child keys are counted first (map-side combine), so the anti join sees one
    row per distinct key however skewed the child column is.
    """
    counts = child.groupBy(F.col(child_col).alias("_k")).agg(F.count(F.lit(1)).alias("child_rows"))
    parents = parent.select(F.col(parent_col).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    missing = counts.where(F.col("_k").isNotNull()).join(parents, "_k", "left_anti").withColumn(
        "tag", F.lit("missing"))
    parts = [missing]
    if null_is_orphan:
        parts.append(counts.where(F.col("_k").isNull()).withColumn("tag", F.lit("null_key")))
    out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return out.select(F.lit(relation).alias("relation"), F.col("_k").cast("string").alias("key_value"),
                      "tag", "child_rows")


def unused_parents(parent: DataFrame, parent_col: str, child: DataFrame, child_col: str,
                   check_name: str) -> DataFrame:
    """Distinct parent keys no child row refers to.

    Child keys are made distinct before they are dealt out, so a key with many rows fills no task.
    """
    keys = parent.select(F.col(parent_col).alias("parent_id")).where(F.col("parent_id").isNotNull()).distinct()
    used = child.select(F.col(child_col).alias("parent_id")).where(F.col("parent_id").isNotNull()).distinct()
    return keys.join(used, "parent_id", "left_anti").select(F.lit(check_name).alias("check_name"), "parent_id")


def dependency_violations(df: DataFrame, member: Column, parent: Column, dependency: str) -> DataFrame:
    """Members with more than one parent value; a null parent is a value of its own.

    ``parents`` lists the distinct parent values as text, ascending, null last.
    """
    pairs = df.select(member.alias("member"), parent.cast("string").alias("_p")).distinct()
    return (
        pairs.groupBy("member")
        .agg(
            F.count(F.lit(1)).alias("parent_count"),
            F.array_sort(F.collect_list("_p")).alias("_vals"),
            F.max(F.col("_p").isNull().cast("int")).alias("_has_null"),
        )
        .where(F.col("parent_count") > 1)
        .select(
            F.lit(dependency).alias("dependency"),
            "member",
            "parent_count",
            F.when(F.col("_has_null") == 1, F.concat("_vals", F.array(F.lit(None).cast("string"))))
            .otherwise(F.col("_vals"))
            .alias("parents"),
        )
    )


def rule_counts(df: DataFrame, table_name: str, rules: Mapping[str, Column]) -> DataFrame:
    """Per named predicate: rows that pass, fail, or evaluate to null (unknown)."""
    aggs = []
    for i, pred in enumerate(rules.values()):
        aggs += [F.count_if(pred).alias(f"_p{i}"), F.count_if(~pred).alias(f"_f{i}"),
                 F.count_if(pred.isNull()).alias(f"_u{i}")]
    wide = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(name).alias("rule_name"), F.col(f"_p{i}").alias("passed"),
                 F.col(f"_f{i}").alias("failed"), F.col(f"_u{i}").alias("unknown"))
        for i, name in enumerate(rules)
    ])
    return wide.select(F.inline(entries)).select(
        "rule_name", F.lit(table_name).alias("table_name"), "passed", "failed", "unknown")


def top_values(df: DataFrame, col: str, k: int, table_name: str, total_rows: int) -> DataFrame:
    """The ``k`` most frequent values of ``col`` (null a value of its own), ties by smaller value.

    ``total_rows`` is the table's row count, passed in as a scalar so the
    share needs no join.
    """
    counts = df.groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col("_v").asc_nulls_last()).limit(k)
    from pyspark.sql import Window

    w = Window.orderBy(F.col("rows").desc(), F.col("_v").asc_nulls_last())
    return top.select(
        F.lit(table_name).alias("table_name"),
        F.lit(col).alias("column_name"),
        F.row_number().over(w).alias("rank"),
        F.col("_v").cast("string").alias("key_value"),
        "rows",
        (F.col("rows") / F.lit(float(total_rows) if total_rows else None)).cast("double").alias("share"),
    )

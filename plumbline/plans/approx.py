"""Approximate reports for dashboards: distinct accounts, quantiles and heavy keys."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions import month_start, utc_date
from plumbline.operators.sketches import heavy_hitters
from plumbline.plans.core import distinct_invoices
from plumbline.session import new_run_dir
from plumbline.sources import Extracts

#: log2 of the HLL sketch buckets: relative standard error about 0.8%.
HLL_LG_K = 14


def daily_account_sketches(ex: Extracts) -> DataFrame:
    """One HLL sketch of paying account ids per store and UTC day."""
    inv = ex.invoices.where(F.col("store_id").isNotNull() & F.col("account_id").isNotNull())
    return inv.groupBy("store_id", utc_date("invoice_ts").alias("day_date")).agg(
        F.hll_sketch_agg("account_id", HLL_LG_K).alias("sketch"))


def approx_daily_distinct_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct paying accounts per store and day."""
    return daily_account_sketches(Extracts(spark, folder)).select(
        "store_id", "day_date", F.hll_sketch_estimate("sketch").alias("est_accounts"))


def monthly_from_daily(daily: DataFrame) -> DataFrame:
    """Union daily sketches into store months and chain months (store_id null)."""
    d = daily.withColumn("month_start", month_start("day_date"))
    per_store = d.groupBy("store_id", "month_start").agg(F.hll_union_agg("sketch").alias("_u"))
    chain = d.groupBy("month_start").agg(F.hll_union_agg("sketch").alias("_u")).select(
        F.lit(None).cast("bigint").alias("store_id"), "month_start", "_u")
    return per_store.unionByName(chain).select("store_id", "month_start",
                                               F.hll_sketch_estimate("_u").alias("est_accounts"))


def approx_monthly_distinct_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly and chain-level distinct accounts rolled up from stored daily sketches.

    The daily sketches are written once; months are unions of those sketches
    (never sums of daily estimates), read back without touching the invoices.
    """
    path = os.path.join(new_run_dir(spark, "approx_monthly_distinct_accounts"), "daily_account_sketches")
    daily_account_sketches(Extracts(spark, folder)).write.mode("overwrite").parquet(path)
    return monthly_from_daily(spark.read.parquet(path))


def approx_invoice_total_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of posted invoice totals per currency and month."""
    inv = distinct_invoices(Extracts(spark, folder), "posted")
    q = inv.groupBy("currency", month_start(utc_date("invoice_ts")).alias("month_start")).agg(
        F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("currency", "month_start", *[F.col("_q")[i].cast("decimal(18,2)").alias(name)
                                                  for i, name in enumerate(("p50", "p90", "p99"))])


#: (table, key column) scanned for heavy keys.
HEAVY_KEY_SOURCES = (("invoice_lines", "product_id"), ("stock_moves", "product_id"))


def approx_heavy_hitters(spark: SparkSession, folder: str, min_share: float = 0.015) -> DataFrame:
    """Product keys holding a large share of sales lines or stock moves, found in one pass."""
    ex = Extracts(spark, folder)
    parts = [heavy_hitters(ex.table(t), c, min_share).select(
        F.lit(t).alias("table_name"), F.col("value").alias("key_value"), "est_rows") for t, c in HEAVY_KEY_SOURCES]
    return reduce(DataFrame.unionByName, parts)

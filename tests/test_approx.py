"""Approximate reports checked against exact answers on the generated tables."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from plumbline.functions import month_start, utc_date
from plumbline.plans import approx, quality
from plumbline.plans.core import distinct_invoices
from plumbline.sources import Extracts


def _close(est: int, exact: int) -> bool:
    return abs(est - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_daily_and_monthly_distinct_accounts(spark, sf001):
    inv = Extracts(spark, sf001).invoices.where(F.col("store_id").isNotNull() & F.col("account_id").isNotNull())
    exact_day = {(r.store_id, r.d): r.n for r in inv.groupBy("store_id", utc_date("invoice_ts").alias("d")).agg(
        F.count_distinct("account_id").alias("n")).collect()}
    got_day = {(r.store_id, r.day_date): r.est_accounts for r in
               approx.approx_daily_distinct_accounts(spark, sf001).collect()}
    assert got_day.keys() == exact_day.keys()
    assert all(_close(got_day[k], exact_day[k]) for k in exact_day)
    m = month_start(utc_date("invoice_ts"))
    exact_month = {(r.store_id, r.m): r.n for r in inv.groupBy("store_id", m.alias("m")).agg(
        F.count_distinct("account_id").alias("n")).collect()}
    exact_month.update({(None, r.m): r.n for r in inv.groupBy(m.alias("m")).agg(
        F.count_distinct("account_id").alias("n")).collect()})
    got_month = {(r.store_id, r.month_start): r.est_accounts for r in
                 approx.approx_monthly_distinct_accounts(spark, sf001).collect()}
    assert got_month.keys() == exact_month.keys()
    assert all(_close(got_month[k], exact_month[k]) for k in exact_month)


def test_quantile_ranks_within_one_percent(spark, sf001):
    inv = distinct_invoices(Extracts(spark, sf001)).where(F.col("status") == "posted").select(
        "currency", month_start(utc_date("invoice_ts")).alias("month_start"), "total_amount").toPandas()
    got = approx.approx_invoice_total_quantiles(spark, sf001).toPandas()
    for _, row in got.iterrows():
        values = inv[(inv.currency == row.currency) & (inv.month_start == row.month_start)].total_amount
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            below = (values < row[col]).sum()
            at_or_below = (values <= row[col]).sum()
            assert below - 0.01 * n <= q * n <= at_or_below + 0.01 * n


def test_profile_approx_distinct_within_tolerance(spark, sf001):
    exact = quality.profile_columns(spark, sf001).toPandas()
    fast = quality.profile_columns_approx(spark, sf001).toPandas()
    j = fast.merge(exact, on=["table_name", "column_name"], suffixes=("", "_exact"))
    assert len(j) == len(fast)
    for _, r in j.iterrows():
        assert (r.rows, r.nulls, r.min_value, r.max_value) == (r.rows_exact, r.nulls_exact, r.min_value_exact,
                                                                r.max_value_exact)
        assert abs(r.distinct_values - r.distinct_values_exact) <= max(2, 0.05 * r.distinct_values_exact)


def test_heavy_hitters_report(spark, sf001):
    ex = Extracts(spark, sf001)
    got = approx.approx_heavy_hitters(spark, sf001).toPandas()
    for table in ("invoice_lines", "stock_moves"):
        counts = ex.table(table).where(F.col("product_id").isNotNull()).groupBy("product_id").count().toPandas()
        n = counts["count"].sum()
        exact = dict(zip(counts.product_id, counts["count"]))
        mine = got[got.table_name == table]
        for pid, c in exact.items():
            if c >= 0.02 * n:
                assert pid in set(mine.key_value)
        for _, r in mine.iterrows():
            assert exact[r.key_value] >= 0.01 * n
            assert abs(r.est_rows - exact[r.key_value]) <= 0.005 * n
    assert isinstance(got, pd.DataFrame)

"""Loads of many arrival days: the backlog gives what the days give one by one."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal
from types import SimpleNamespace

from plumbline.plans import accounts, loads, sales
from plumbline.plans.core import SALES_FACT_COLUMNS


def changes(spark):
    """Changes made up for the test; change 3 arrives after a later one."""
    day = lambda n: dt.datetime(2026, 1, n, 12)
    rows = [(1, 10, 1, "I", day(1), day(1), "a"), (2, 10, 3, "U", day(5), day(5), "c"), (3, 10, 2, "U", day(3), day(6), "b"),
            (4, 11, 1, "I", day(2), day(2), "a"), (5, 11, 2, "D", day(6), day(6), None)]
    log = spark.createDataFrame(rows, "change_id bigint, account_id bigint, seq int, op string, changed_at timestamp, "
                                      "ingested_at timestamp, segment string")
    return log.selectExpr("*", "'x' AS city", "'y' AS email", "CAST(1 AS decimal(18,2)) AS credit_limit", "to_date(ingested_at) AS arrived")


def test_history_is_valid_after_every_batch_of_a_backlog(spark, tmp_path):
    log, table = changes(spark), str(tmp_path / "versions")
    loads.apply_arrivals(log, table)
    for n in (1, 2, 5, 6):
        day = dt.date(2026, 1, n)
        full = Counter(map(tuple, accounts.account_history(log.where(log.arrived <= day)).collect()))
        assert Counter(map(tuple, loads.history_after(log, day, table).collect())) == full
    assert spark.read.parquet(table).where("account_id = 11").select("epoch").distinct().count() == 2  # only days with its changes


def test_a_batch_of_sales_reads_only_the_months_it_rewrites(spark, tmp_path, monkeypatch):
    # Invoices made up for the test; the January sale 3 arrives in February.
    at = dt.datetime
    sold = [(1, at(2026, 1, 5), at(2026, 1, 5)), (2, at(2026, 2, 3), at(2026, 2, 3)), (3, at(2026, 1, 9), at(2026, 2, 3))]
    invoices = spark.createDataFrame(sold, "invoice_id bigint, invoice_ts timestamp, loaded_at timestamp")
    fact = invoices.selectExpr("*", "trunc(to_date(invoice_ts), 'month') AS invoice_month", "CAST(2 AS decimal(18,2)) AS line_amount_eur")
    fact = fact.selectExpr(*[c if c in fact.columns else f"1 AS {c}" for c in SALES_FACT_COLUMNS])
    monkeypatch.setattr(loads, "sales_fact", lambda ex: fact)
    plans = []

    def write(batch, *args, **options):
        plans.append(batch._jdf.queryExecution().executedPlan().toString())
        sales.write_sales_fact(batch, *args, **options)

    monkeypatch.setattr(loads, "write_sales_fact", write)
    report = loads.incremental_sales_load_to(SimpleNamespace(spark=spark, invoices=invoices), str(tmp_path / "fact"))
    assert sorted(map(tuple, report.collect())) == [
        (dt.date(2026, 1, 1), 2, Decimal("4.00"), 2), (dt.date(2026, 2, 1), 1, Decimal("2.00"), 1)]
    assert len(plans) == 3 and all("PartitionFilters: [isnotnull(invoice_month" in p for p in plans)

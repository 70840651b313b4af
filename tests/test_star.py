"""The published star schema, and rates that stay cheap when a sale is wrongly dated."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from plumbline.plans import star
from plumbline.plans.core import rates_on, sales_lines
from plumbline.plans.dimensions import sale_flags
from plumbline.sources import Extracts, extract_schema


def test_keys_resolve_and_a_rerun_gives_the_same(spark, sf0001):
    runs = [star.publish(Extracts(spark, sf0001), os.path.join(tempfile.mkdtemp(prefix="plumbline-star-"), "star")) for _ in range(2)]
    (fact, dimensions), (again, _) = runs
    joined = fact
    for name, key in star.DIMENSIONS.items():
        joined = joined.join(dimensions[name].select(key), key)
    assert joined.count() == fact.count() == fact.select("invoice_id", "line_no").distinct().count() > 0
    assert fact.exceptAll(again).isEmpty() and again.exceptAll(fact).isEmpty()
    with pytest.raises(star.UnresolvedKeys):
        star.check_keys(fact, {"account": dimensions["account"].where(F.col("account_sk") != star.UNKNOWN)})
    with pytest.raises(star.UnresolvedKeys):
        star.check_keys(fact, {"store": dimensions["store"].unionByName(dimensions["store"])})


def test_a_wrongly_dated_sale_adds_one_rate_and_changes_no_other(spark):
    rates = spark.createDataFrame([("USD", dt.date(2025, 1, 3), 1.1), ("USD", dt.date(2025, 1, 6), 1.2), ("GBP", dt.date(2025, 1, 6), 0.9)],
                                  "currency string, rate_date date, units_per_eur double").withColumn(
        "units_per_eur", F.col("units_per_eur").cast("decimal(18,6)"))
    days = [("USD", dt.date(2025, 1, 5)), ("USD", dt.date(2025, 1, 6)), ("USD", dt.date(2025, 1, 1)), ("EUR", dt.date(2025, 1, 6))]
    schema = "currency string, day date"
    before = set(rates_on(spark.createDataFrame(days, schema), rates).collect())
    after = set(rates_on(spark.createDataFrame([*days, ("USD", dt.date(9998, 1, 1))], schema), rates).collect())
    assert {(r[0], r[1]): float(r[2]) for r in before} == {
        ("USD", dt.date(2025, 1, 3)): 1.1, ("USD", dt.date(2025, 1, 5)): 1.1, ("USD", dt.date(2025, 1, 6)): 1.2, ("GBP", dt.date(2025, 1, 6)): 0.9}
    assert [(r[1], float(r[2])) for r in after - before] == [(dt.date(9998, 1, 1), 1.2)]


def made_up_sales(spark) -> SimpleNamespace:
    """Two made-up invoices: one with a corrected line and lines without flags, one without lines."""
    at = dt.datetime(2025, 3, 1, 9, tzinfo=dt.timezone.utc)
    heads = [{"invoice_id": i, "channel": " Web", "payment_type": "card", "status": "posted", "invoice_ts": at, "loaded_at": at} for i in (1, 2)]
    lines = [(1, 1, True, False, 1), (1, 1, True, False, 2), (1, 2, None, True, 1), (3, 1, False, False, 1)]
    rows = [{"invoice_id": i, "line_no": n, "is_promo": promo, "price_override": override, "quantity": quantity,
             "loaded_at": at + dt.timedelta(hours=quantity)} for i, n, promo, override, quantity in lines]
    full = {name: [{f: r.get(f) for f in extract_schema(name).names} for r in x] for name, x in (("invoices", heads), ("invoice_lines", rows))}
    return SimpleNamespace(**{name: spark.createDataFrame(x, extract_schema(name)) for name, x in full.items()})


def test_lines_are_moved_once_to_meet_their_invoice(spark):
    loaded, without_invoice = sales_lines(made_up_sales(spark))
    assert sorted((r.invoice_id, r.line_no, r.quantity) for r in loaded.collect()) == [(1, 1, 2), (1, 2, 1)]
    assert [r.invoice_id for r in without_invoice.collect()] == [3]
    plan = sales_lines(made_up_sales(spark))[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # the lines and the invoices


def test_sale_flags_keep_missing_values_apart(spark):
    got = {(r.channel, r.is_promo, r.price_override) for r in sale_flags(made_up_sales(spark)).collect()}
    assert got == {("web", True, False), ("web", None, True)}

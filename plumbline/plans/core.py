"""Datasets that many jobs share, derived from the raw extracts by Spark.

* ``distinct_invoices``: one header per ``invoice_id`` (redeliveries are copies).
* ``latest_lines``: invoice lines at their grain, keeping the latest correction.
* ``latest_rates`` / ``daily_rates``: exchange-rate corrections resolved and
  carried over days without a rate.
* ``sales_fact``: the sales line fact with known-member flags and EUR amounts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions import month_start, round_cents, utc_date
from plumbline.operators.rows import known_flag, latest_per_key
from plumbline.sources import Extracts

#: First and last day of the activity the extracts cover.
SPAN_START = dt.date(2025, 1, 1)
SPAN_END = dt.date(2026, 6, 30)

#: Currency the warehouse reports in; it has no rate rows (rate 1).
BASE_CURRENCY = "EUR"


def distinct_invoices(ex: Extracts, status: str | None = None) -> DataFrame:
    """One row per invoice_id; rows sharing an invoice_id are identical copies.

    Because copies are identical, a ``status`` filter may run before the
    deduplication, where it reaches the Parquet scan.
    """
    inv = ex.invoices if status is None else ex.invoices.where(F.col("status") == status)
    return inv.dropDuplicates(["invoice_id"])


def latest_lines(ex: Extracts, columns: tuple[str, ...] | None = None, by_invoice: bool = False) -> DataFrame:
    """One row per (invoice_id, line_no): the row with the greatest loaded_at.

    ``columns`` narrows the rows carried through the aggregation (the key and
    loaded_at are always kept), so the scan reads only what the caller uses.
    ``by_invoice`` brings the lines of an invoice together, so that a join with
    the invoices doesn't move them again.
    """
    lines = ex.invoice_lines
    if columns is not None:
        lines = lines.select(*dict.fromkeys(("invoice_id", "line_no", "loaded_at", *columns)))
    if by_invoice:
        lines = lines.repartition("invoice_id")
    return latest_per_key(lines, ["invoice_id", "line_no"], "loaded_at")


#: Line columns that reports on sales lines use.
FACT_LINE_COLUMNS = ("product_id", "quantity", "unit_price", "line_amount", "price_override")


def latest_rates(ex: Extracts) -> DataFrame:
    """One rate per currency and rate_date: the latest published correction."""
    return latest_per_key(ex.fx_rates, ["currency", "rate_date"], "published_at")


def daily_rates(ex: Extracts, end: dt.date = SPAN_END) -> DataFrame:
    """Per currency, one row per day from its first rate_date through ``end``.

    ``units_per_eur`` is that of the latest rate_date on or before the day,
    ``source_date`` that rate_date and ``carried`` whether it is an earlier day.
    The result is bounded by currencies x days of the span, however large the
    sales tables grow, which is why joins may broadcast it.
    """
    rates = latest_rates(ex).select("currency", "rate_date", "units_per_eur")
    days = rates.groupBy("currency").agg(F.min("rate_date").alias("_first")).select(
        "currency",
        F.explode(F.sequence(F.col("_first"), F.greatest(F.col("_first"), F.lit(end)))).alias("day_date"),
    )
    joined = days.join(
        rates.select("currency", F.col("rate_date").alias("day_date"), "units_per_eur",
                     F.col("rate_date").alias("_src")),
        ["currency", "day_date"],
        "left",
    )
    w = Window.partitionBy("currency").orderBy("day_date").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        "currency",
        "day_date",
        F.last("units_per_eur", ignorenulls=True).over(w).alias("units_per_eur"),
        F.last("_src", ignorenulls=True).over(w).alias("source_date"),
    ).withColumn("carried", F.col("source_date") != F.col("day_date"))


def rates_on(days: DataFrame, rates: DataFrame) -> DataFrame:
    """The rate that holds on each (currency, day): that of the latest rate_date up to then.

    One row for each distinct pair in ``days`` that has a rate.  Days are looked up, not counted
    through, so a wrongly dated row costs no more than any other.
    """
    rows = days.distinct().withColumn("units_per_eur", F.lit(None).cast("decimal(18,6)")).unionByName(
        rates.select("currency", F.col("rate_date").alias("day"), "units_per_eur"))
    up_to = Window.partitionBy("currency").orderBy("day").rangeBetween(Window.unboundedPreceding, 0)
    return rows.select("currency", "day", F.last("units_per_eur", ignorenulls=True).over(up_to).alias("units_per_eur")
                       ).where(F.col("units_per_eur").isNotNull()).distinct()


SALES_FACT_COLUMNS = [
    "invoice_id", "line_no", "invoice_date", "invoice_month", "store_id", "account_id", "product_id",
    "store_known", "account_known", "product_known", "status", "quantity", "line_amount", "currency",
    "line_amount_eur",
]


def sales_lines(ex: Extracts, status: str | None = None,
                line_columns: tuple[str, ...] = FACT_LINE_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Latest lines joined to their invoice header; and the lines with no header.

    With ``status`` only headers of that status are joined (the quarantine
    then holds lines of other statuses too, so callers use it without one).
    """
    inv = distinct_invoices(ex, status).select(
        "invoice_id", "store_id", "account_id", "invoice_ts", "status", "currency", "freight_amount",
        "total_amount", "channel", "payment_type",
    )
    lines = latest_lines(ex, line_columns, by_invoice=True)
    loaded = lines.join(inv, "invoice_id", "inner")
    quarantined = lines.join(inv.select("invoice_id"), "invoice_id", "left_anti")
    return loaded, quarantined


def in_euros(amount: Column, rate: Column) -> Column:
    """An amount of money at ``rate`` units per EUR, rounded once, half away from zero, to cents.

    The amount is narrowed first: with wider decimals Spark keeps only six digits of the
    quotient, which would round it twice.
    """
    return round_cents(amount.cast("decimal(18,2)") / rate)


def sales_fact(ex: Extracts, extra: tuple[str, ...] = (),
               status: str | None = None) -> DataFrame:
    """The sales line fact: one row per loaded line, every status included.

    Known flags tell whether store, account and product ids exist in their
    masters; ``line_amount_eur`` divides by the day's carried rate and rounds
    half away from zero to cents (null when the currency has no rate yet).
    ``extra`` keeps further line or header columns (or ``fx_rate``, the
    units per EUR applied) for jobs that need them; ``status`` keeps only lines
    of invoices with that status, filtered at the scan.
    """
    lines = [c for c in extra if c in ex.invoice_lines.columns]
    loaded, _ = sales_lines(ex, status, ("product_id", "quantity", "line_amount", *lines))
    df = loaded.withColumn("invoice_date", utc_date("invoice_ts")).withColumn(
        "invoice_month", month_start("invoice_date")
    )
    df = known_flag(df, "store_id", ex.stores, "store_id", "store_known")
    df = known_flag(df, "account_id", ex.accounts, "account_id", "account_known")
    df = known_flag(df, "product_id", ex.products, "product_id", "product_known")
    sold = ex.invoices.select("currency", utc_date("invoice_ts").alias("day"))
    rates = rates_on(sold, latest_rates(ex)).select("currency", F.col("day").alias("invoice_date"),
                                                    F.col("units_per_eur").alias("_rate"))
    # One row at most for each currency and day with a sale or a rate, whatever the sales volume.
    df = df.join(F.broadcast(rates), ["currency", "invoice_date"], "left")
    rate = F.when(F.col("currency") == BASE_CURRENCY, F.lit(1).cast("decimal(18,6)")).otherwise(F.col("_rate"))
    df = df.withColumn("fx_rate", rate).withColumn("line_amount_eur", in_euros(F.col("line_amount"), rate))
    return df.select(*SALES_FACT_COLUMNS, *extra)

"""Totals as past reports showed them, and what is left in stock at what it cost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumbline.functions import month_start, utc_date
from plumbline.operators.history import prefix_before
from plumbline.plans.core import SPAN_END
from plumbline.plans.sales import PRICE_HISTORY_CTES, price_at, price_history
from plumbline.plans.stock import BALANCE_COLUMNS, distinct_moves
from plumbline.sources import Extracts


def _month(moment: Column | str) -> Column:
    return month_start(utc_date(moment))


def sales_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """What each monthly report said of each earlier month's sales, as late invoices and corrections arrived.

    Each delivery of a line changes the total by its amount less that of the delivery before, in the month when both
    the line and its invoice had come.  Reports are running sums of these changes, so no report scans the sales again.
    """
    ex = Extracts(spark, folder)
    heads = ex.invoices.where("status = 'posted'").groupBy("invoice_id").agg(
        F.first("currency").alias("currency"), F.first(_month("invoice_ts")).alias("invoice_month"), F.min("loaded_at").alias("invoice_loaded"))
    lines = ex.invoice_lines.select("invoice_id", "line_no", "loaded_at", "line_amount").dropDuplicates(["invoice_id", "line_no", "loaded_at"])
    before = F.lag("line_amount", 1).over(Window.partitionBy("invoice_id", "line_no").orderBy("loaded_at"))
    changes = lines.withColumn("change", F.col("line_amount") - F.coalesce(before, F.lit(0))).join(heads, "invoice_id").groupBy(
        "invoice_month", "currency", F.greatest("invoice_month", _month(F.greatest("loaded_at", "invoice_loaded"))).alias("report_month")).agg(
        F.sum("change").alias("change"))
    last = max(filter(None, (t.agg(F.max(_month("loaded_at"))).first()[0] for t in (ex.invoices, ex.invoice_lines))), default=SPAN_END)
    reports = changes.select("invoice_month", "currency").distinct().where(F.col("invoice_month") <= F.lit(last)).select(
        "invoice_month", "currency", F.explode(F.sequence("invoice_month", F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("report_month"))
    so_far = Window.partitionBy("invoice_month", "currency").orderBy("report_month")
    change = F.coalesce("change", F.lit(0))
    return reports.join(changes, ["invoice_month", "currency", "report_month"], "left").select(
        "invoice_month", "currency", "report_month", F.sum(change).over(so_far).cast("decimal(28,2)").alias("reported_amount"),
        F.when(F.col("report_month") > F.col("invoice_month"), change).cast("decimal(28,2)").alias("restated_by"))


def fifo_stock_valuation(spark: SparkSession, folder: str, end: dt.date = SPAN_END) -> DataFrame:
    """The units left of each inbound move when stock leaves in the order it came, with their cost and age.

    What is left are the latest inbound units.  How many came after a move is a running sum that is kept for each
    day, so a product that moves all the time is spread over many tasks.
    """
    ex = Extracts(spark, folder)
    moves = distinct_moves(ex, BALANCE_COLUMNS).where(utc_date("moved_at") <= F.lit(end)).withColumn("pair", F.struct("store_id", "product_id"))
    totals = moves.groupBy("pair").agg(F.sum("quantity").alias("on_hand"), F.sum(F.greatest("quantity", F.lit(0))).alias("came")).where("on_hand > 0")
    inbound = prefix_before(moves.where("quantity > 0"), "pair", ["moved_at", "move_id"], "quantity", "sum", "earlier", "moved_at")
    later = F.col("came") - F.col("earlier") - F.col("quantity")
    left = inbound.join(totals, "pair").withColumn("units_left", F.least(F.col("quantity"), F.col("on_hand") - later)).where("units_left > 0")
    date = utc_date("moved_at")
    return price_at(left, price_history(ex), "moved_at").select(
        "move_id", "store_id", "product_id", date.alias("inbound_date"), F.col("units_left").cast("bigint").alias("units_left"),
        F.col("unit_cost_at").alias("unit_cost"), (F.col("units_left") * F.col("unit_cost_at")).cast("decimal(28,2)").alias("stock_value"),
        F.date_diff(F.lit(end), date).alias("age_days"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

RESTATEMENTS_SQL = """
WITH i AS (SELECT DISTINCT ON (invoice_id) *, CAST(date_trunc('month', CAST(invoice_ts AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS im
           FROM invoices WHERE status = 'posted' ORDER BY invoice_id, loaded_at),
m AS (SELECT CAST(r AS DATE) AS r FROM generate_series((SELECT MIN(im) FROM i), (
        SELECT date_trunc('month', CAST(MAX(t) AT TIME ZONE 'UTC' AS DATE)) FROM (
          SELECT MAX(loaded_at) AS t FROM invoices UNION ALL SELECT MAX(loaded_at) FROM invoice_lines)), INTERVAL 1 MONTH) g(r)),
known AS (SELECT DISTINCT ON (r, l.invoice_id, l.line_no) r, im, currency, line_amount
          FROM m JOIN i ON CAST(i.loaded_at AT TIME ZONE 'UTC' AS DATE) < r + INTERVAL 1 MONTH
          JOIN invoice_lines l ON l.invoice_id = i.invoice_id AND CAST(l.loaded_at AT TIME ZONE 'UTC' AS DATE) < r + INTERVAL 1 MONTH
          ORDER BY r, l.invoice_id, l.line_no, l.loaded_at DESC),
grid AS (SELECT DISTINCT im, currency, r FROM i JOIN invoice_lines USING (invoice_id) JOIN m ON r >= im),
s AS (SELECT im, currency, r, COALESCE(SUM(line_amount), 0) AS a FROM grid LEFT JOIN known USING (im, currency, r) GROUP BY ALL)
SELECT im, currency, r, a, a - lag(a) OVER (PARTITION BY im, currency ORDER BY r) FROM s
"""

FIFO_VALUATION_SQL = f"""
WITH {PRICE_HISTORY_CTES},
mv AS (SELECT * FROM (SELECT DISTINCT ON (move_id) * FROM stock_moves ORDER BY move_id, received_at)
       WHERE moved_at AT TIME ZONE 'UTC' < TIMESTAMP '2026-07-01'),
t AS (SELECT store_id, product_id, SUM(quantity) AS on_hand FROM mv GROUP BY ALL HAVING SUM(quantity) > 0),
b AS (SELECT mv.*, on_hand - COALESCE(SUM(quantity) OVER (PARTITION BY store_id, product_id ORDER BY moved_at DESC, move_id DESC
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS wanted
      FROM mv JOIN t USING (store_id, product_id) WHERE quantity > 0),
u AS (SELECT *, least(quantity, wanted) AS units_left FROM b WHERE wanted > 0),
fst AS (SELECT product_id, MIN(valid_from) AS f FROM ph GROUP BY product_id)
SELECT u.move_id, u.store_id, u.product_id, CAST(moved_at AT TIME ZONE 'UTC' AS DATE) AS d, units_left, unit_cost, units_left * unit_cost,
       datediff('day', CAST(moved_at AT TIME ZONE 'UTC' AS DATE), DATE '2026-06-30')
FROM u LEFT JOIN fst ON fst.product_id = u.product_id
LEFT JOIN ph ON ph.product_id = u.product_id AND ph.valid_from <= greatest(u.moved_at, f) AND (ph.valid_to IS NULL OR greatest(u.moved_at, f) < ph.valid_to)
"""

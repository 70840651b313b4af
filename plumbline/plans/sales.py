"""Sales jobs: the line fact, its loads, and the reports built on it."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumbline.functions import cents, month_start, utc_date
from plumbline.operators.history import versions_from_changes
from plumbline.operators.rows import latest_per_key
from plumbline.plans.core import (
    SALES_FACT_COLUMNS, daily_rates, distinct_invoices, in_euros, latest_lines, sales_fact, sales_lines,
)
from plumbline.plans.dimensions import category_walk, product_dimension, store_dimension
from plumbline.session import new_run_dir
from plumbline.sources import Extracts


def write_sales_fact(fact: DataFrame, path: str, cluster: bool = True) -> None:
    """Write the fact partitioned by invoice_month, replacing only the months present.

    Dynamic partition overwrite makes a rerun over the same input a no-op and a
    load of some months leave every other month untouched.  ``cluster``
    gathers rows by month first; adaptive execution splits large months over several tasks.
    """
    (
        (fact.hint("rebalance", "invoice_month") if cluster else fact)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("invoice_month")
        .parquet(path)
    )


def read_sales_fact(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*SALES_FACT_COLUMNS)


def load_sales_fact_to(ex: Extracts, fact_path: str, quarantine_path: str) -> DataFrame:
    """Load the sales fact into ``fact_path``; lines without a header go to ``quarantine_path``."""
    quarantined = latest_lines(ex).join(distinct_invoices(ex).select("invoice_id"), "invoice_id", "left_anti")
    quarantined.write.mode("overwrite").parquet(quarantine_path)
    write_sales_fact(sales_fact(ex), fact_path)
    return read_sales_fact(ex.spark, fact_path)


def load_sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines, attach known-member flags, convert to EUR and write monthly partitions."""
    run = new_run_dir(spark, "load_sales_fact")
    return load_sales_fact_to(Extracts(spark, folder), os.path.join(run, "sales_fact"),
                              os.path.join(run, "quarantine_lines"))


def dedupe_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice lines at their declared grain, keeping the latest loaded correction."""
    return latest_lines(Extracts(spark, folder))


def allocate_measure(header: DataFrame, lines: DataFrame, key: str, order: str, amount: str,
                     weight: Column, share: str) -> DataFrame:
    """Spread a header amount over its lines so the cents add up exactly.

    With C the amount in cents, W the total weight and R_k the running weight
    through line k (in ``order``), line k gets floor(C R_k / W) - floor(C R_(k-1) / W)
    cents: the shares telescope to C.  Weights must be non-negative integers; if
    all weights of a header are 0, every line weighs 1.  Integer floor division
    is exact in 64-bit arithmetic, so no rounding can lose a cent.
    """
    j = lines.join(header.select(key, amount), key)
    per = Window.partitionBy(key)
    run = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    j = j.withColumn("_w0", weight.cast("bigint"))
    j = j.withColumn("_tot0", F.sum("_w0").over(per))
    j = j.withColumn("_w", F.when(F.col("_tot0") == 0, F.lit(1).cast("bigint")).otherwise(F.col("_w0")))
    j = j.withColumn("_total", F.sum("_w").over(per)).withColumn("_run", F.sum("_w").over(run))
    c = cents(F.col(amount))

    def floor_div(a: Column, b: Column) -> Column:
        return ((a - F.pmod(a, b)) / b).cast("bigint")

    cents_share = floor_div(c * F.col("_run"), F.col("_total")) - floor_div(
        c * (F.col("_run") - F.col("_w")), F.col("_total"))
    return j.withColumn(share, (cents_share.cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)")).drop(
        "_w0", "_tot0", "_w", "_total", "_run")


def allocate_freight(spark: SparkSession, folder: str) -> DataFrame:
    """Each invoice's freight spread over its latest lines by positive quantity, exact to the cent."""
    ex = Extracts(spark, folder)
    heads = distinct_invoices(ex).select("invoice_id", "freight_amount")
    lines = latest_lines(ex, ("quantity",)).select("invoice_id", "line_no", "quantity")
    out = allocate_measure(heads, lines, "invoice_id", "line_no", "freight_amount",
                           F.greatest(F.col("quantity"), F.lit(0)), "freight_share")
    return out.select("invoice_id", "line_no", "freight_share")


def posted_sales(ex: Extracts, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows of the sales fact whose invoice is posted (the filter reaches the invoice scan)."""
    return sales_fact(ex, extra=extra, status="posted")


def drill_across_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Actual monthly sales next to the latest budget per store and top category.

    Each fact is aggregated to the shared grain first and the two are then
    full-joined, so neither multiplies the other; plan versions are resolved
    to the latest before the join.
    """
    ex = Extracts(spark, folder)
    top = product_dimension(ex).where(F.col("product_id").isNotNull()).select("product_id", "top_category_id")
    actual = (
        posted_sales(ex).where(F.col("product_known") & F.col("store_id").isNotNull())
        .join(top, "product_id")
        .where(F.col("top_category_id").isNotNull())
        .groupBy("store_id", F.col("invoice_month").alias("month_start"), F.col("top_category_id").alias("category_id"))
        .agg(F.sum("line_amount_eur").cast("decimal(28,2)").alias("actual_eur"), F.lit(True).alias("_a"))
    )
    budget = latest_per_key(ex.budget_targets, ["store_id", "month_start", "category_id"], "plan_version").select(
        "store_id", "month_start", "category_id", F.col("target_amount").alias("budget_eur"))
    return actual.join(budget, ["store_id", "month_start", "category_id"], "full").select(
        "store_id", "month_start", "category_id", "actual_eur", "budget_eur")


SUMMARY_COLUMNS = ["level", "invoice_month", "store_id", "district_id", "area_name", "lines", "units",
                   "amount_eur", "lines_without_rate"]


def monthly_summaries(ex: Extracts) -> DataFrame:
    """Posted sales summarised by month at store, district, area and chain level, plus a grand total."""
    stores = store_dimension(ex).where(F.col("store_id").isNotNull()).select("store_id", "district_id", "area_name")
    fact = posted_sales(ex).join(stores, "store_id", "left")
    sets = [["invoice_month", "store_id"], ["invoice_month", "district_id"], ["invoice_month", "area_name"],
            ["invoice_month"], []]
    g = fact.groupingSets(sets, "invoice_month", "store_id", "district_id", "area_name").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.coalesce(F.sum("line_amount_eur"), F.lit(0)).cast("decimal(28,2)").alias("amount_eur"),
        F.count_if(F.col("line_amount_eur").isNull()).alias("lines_without_rate"),
    )
    # grouping_id bits, most significant first: invoice_month, store_id, district_id, area_name.
    level = (F.when(F.col("_gid") == 0b0011, "store").when(F.col("_gid") == 0b0101, "district")
             .when(F.col("_gid") == 0b0110, "area").when(F.col("_gid") == 0b0111, "month").otherwise("all"))
    return g.select(level.alias("level"), *SUMMARY_COLUMNS[1:])


def refresh_summary_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write one monthly summary table per level (additive measures only) and return them all."""
    path = os.path.join(new_run_dir(spark, "refresh_summary_tables"), "sales_summary")
    monthly_summaries(Extracts(spark, folder)).write.mode("overwrite").partitionBy("level").parquet(path)
    return spark.read.parquet(path).select(*SUMMARY_COLUMNS)


def net_sales_with_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly gross sales, returns (negative) and net sales per store in EUR."""
    fact = posted_sales(Extracts(spark, folder))
    eur = F.col("line_amount_eur")
    return fact.groupBy("store_id", "invoice_month").agg(
        F.coalesce(F.sum(F.when(F.col("quantity") > 0, eur)), F.lit(0)).cast("decimal(28,2)").alias("gross_eur"),
        F.coalesce(F.sum(F.when(F.col("quantity") < 0, eur)), F.lit(0)).cast("decimal(28,2)").alias("returns_eur"),
        F.count_if(F.col("quantity") < 0).alias("return_lines"),
    ).select("store_id", "invoice_month", "gross_eur", "returns_eur",
             (F.col("gross_eur") + F.col("returns_eur")).cast("decimal(28,2)").alias("net_eur"), "return_lines")


def unknown_member_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and dimension, the share of sales lines that fall to the unknown member."""
    fact = sales_fact(Extracts(spark, folder))
    dims = (("store", "store_id", "store_known"), ("account", "account_id", "account_known"),
            ("product", "product_id", "product_known"))
    aggs = [F.count(F.lit(1)).alias("lines")]
    for name, col, known in dims:
        aggs += [F.count_if(F.col(col).isNull()).alias(f"_n_{name}"),
                 F.count_if(F.col(col).isNotNull() & ~F.col(known)).alias(f"_m_{name}")]
    wide = fact.groupBy("invoice_month").agg(*aggs)
    entries = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(f"_n_{name}").alias("null_key_lines"),
                                 F.col(f"_m_{name}").alias("missing_lines")) for name, _, _ in dims])
    return wide.select("invoice_month", "lines", F.inline(entries)).select(
        "invoice_month", "dimension", "lines", "null_key_lines", "missing_lines",
        ((F.col("null_key_lines") + F.col("missing_lines")) / F.col("lines")).cast("double").alias("unknown_share"))


def promo_code_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices and header totals per promotion code, UTC month and currency."""
    inv = distinct_invoices(Extracts(spark, folder)).select(
        "invoice_id", "currency", "total_amount", month_start(utc_date("invoice_ts")).alias("month_start"),
        F.explode(F.array_distinct("promo_codes")).alias("promo_code"))
    return inv.where(F.col("promo_code").isNotNull()).groupBy("promo_code", "month_start", "currency").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("total_amount").cast("decimal(28,2)").alias("total_amount"))


def category_subtree_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rolled up the ragged category tree: each category reports its whole subtree.

    Lines are aggregated per leaf category first; only those small totals are
    fanned out to the ancestors met on each category's walk to its root.
    """
    ex = Extracts(spark, folder)
    cats = product_dimension(ex).where(F.col("product_id").isNotNull()).select("product_id", "category_id")
    per_cat = posted_sales(ex).where("product_known").join(cats, "product_id").where(
        F.col("category_id").isNotNull()).groupBy("category_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("line_amount_eur").alias("_amount"))
    up = category_walk(ex).select("category_id", F.explode("visited").alias("ancestor"))
    return per_cat.join(up, "category_id").groupBy(F.col("ancestor").alias("category_id")).agg(
        F.sum("_lines").cast("bigint").alias("lines"),
        F.coalesce(F.sum("_amount"), F.lit(0)).cast("decimal(28,2)").alias("amount_eur"))


PRICE_HISTORY_COLUMNS = ["product_id", "valid_from", "valid_to", "list_price", "unit_cost"]


def price_history(ex: Extracts) -> DataFrame:
    """Type 2 versions of list price and unit cost per product, in updated_at order."""
    rows = ex.products.select("product_id", "updated_at", "list_price", "unit_cost").dropDuplicates(
        ["product_id", "updated_at"])
    return versions_from_changes(rows, "product_id", "updated_at", "updated_at", ["list_price", "unit_cost"]).select(
        *PRICE_HISTORY_COLUMNS)


def build_product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Version each product's list price and cost over time from its repeated rows."""
    return price_history(Extracts(spark, folder))


def price_at(facts: DataFrame, history: DataFrame, ts: str) -> DataFrame:
    """Attach ``list_price_at`` and ``unit_cost_at`` valid at ``ts``; before the first version, the first's.

    Prices change rarely, so this is an equality join on the product with the version's
    span as a filter; adaptive execution splits a product that is on many lines.
    """
    first = history.groupBy("product_id").agg(F.min("valid_from").alias("_first"))
    spans = history.join(first, "product_id").select(
        F.col("product_id").alias("_product"), F.when(F.col("valid_from") > F.col("_first"), F.col("valid_from")).alias("_from"),
        F.col("valid_to").alias("_to"), F.col("list_price").alias("list_price_at"), F.col("unit_cost").alias("unit_cost_at"))
    valid = (F.col("_from").isNull() | (F.col(ts) >= F.col("_from"))) & (F.col("_to").isNull() | (F.col(ts) < F.col("_to")))
    return facts.join(spans, (F.col("product_id") == F.col("_product")) & valid, "left").drop("_product", "_from", "_to")


def price_deviation_as_of_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Sold lines whose unit price differs from the list price valid at the time of sale."""
    ex = Extracts(spark, folder)
    loaded, _ = sales_lines(ex)
    lines = loaded.where(F.col("product_id").isNotNull()).select(
        "invoice_id", "line_no", "product_id", "unit_price", "price_override", "invoice_ts")
    priced = price_at(lines, price_history(ex), "invoice_ts")
    return priced.where(F.col("list_price_at").isNull() | (F.col("unit_price") != F.col("list_price_at"))).select(
        "invoice_id", "line_no", "product_id", F.col("list_price_at").alias("list_price_at_sale"), "unit_price",
        "price_override", (F.col("unit_price") - F.col("list_price_at")).cast("decimal(18,2)").alias("deviation"))


def brand_margin_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly EUR revenue, cost at the time of sale, margin and units per brand."""
    ex = Extracts(spark, folder)
    fact = posted_sales(ex, extra=("invoice_ts", "fx_rate")).where(
        F.col("product_known") & F.col("line_amount_eur").isNotNull())
    priced = price_at(fact, price_history(ex), "invoice_ts")
    brands = product_dimension(ex).where(F.col("product_id").isNotNull()).select("product_id", "brand")
    priced = priced.join(brands, "product_id").withColumn(
        "_cost", in_euros(F.col("quantity") * F.col("unit_cost_at"), F.col("fx_rate")))
    return priced.groupBy("brand", F.col("invoice_month")).agg(
        F.sum("line_amount_eur").cast("decimal(28,2)").alias("revenue_eur"),
        F.sum("_cost").cast("decimal(28,2)").alias("cost_eur"),
        F.sum("quantity").cast("bigint").alias("units"),
    ).select("brand", "invoice_month", "revenue_eur", "cost_eur",
             (F.col("revenue_eur") - F.col("cost_eur")).cast("decimal(28,2)").alias("margin_eur"), "units")


def basket_pairs(spark: SparkSession, folder: str, min_invoices: int = 20) -> DataFrame:
    """Product pairs bought together on at least ``min_invoices`` invoices, with support and lift.

    A pair can only reach the threshold if both products do, so baskets are
    first pruned to frequent products (the Apriori property).  Pairs are
    emitted per invoice and counted with map-side combining, so the carrier
    bag's pairs are summed before any shuffle.
    """
    ex = Extracts(spark, folder)
    items = latest_lines(ex, ("product_id", "quantity")).where((F.col("quantity") > 0) & F.col("product_id").isNotNull()).select(
        "invoice_id", "product_id").distinct()
    support = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("support"))
    n_baskets = items.select("invoice_id").distinct().count()
    frequent = support.where(F.col("support") >= min_invoices)
    kept = items.join(frequent.select("product_id"), "product_id")
    a = kept.select("invoice_id", F.col("product_id").alias("product_a"))
    b = kept.select("invoice_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "invoice_id").where(F.col("product_a") < F.col("product_b")).groupBy(
        "product_a", "product_b").agg(F.count(F.lit(1)).alias("invoices")).where(F.col("invoices") >= min_invoices)
    sa = frequent.select(F.col("product_id").alias("product_a"), F.col("support").alias("support_a"))
    sb = frequent.select(F.col("product_id").alias("product_b"), F.col("support").alias("support_b"))
    return pairs.join(sa, "product_a").join(sb, "product_b").select(
        "product_a", "product_b", "invoices", "support_a", "support_b",
        (F.col("invoices").cast("double") * F.lit(float(n_baskets))
         / (F.col("support_a").cast("double") * F.col("support_b").cast("double"))).alias("lift"))


def fx_latest_rates(spark: SparkSession, folder: str) -> DataFrame:
    """One authoritative rate per currency and day, corrections resolved, carried over gaps."""
    return daily_rates(Extracts(spark, folder)).select("currency", "day_date", "units_per_eur", "source_date",
                                                       "carried")


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

#: Common table expressions deriving the sales fact; ``fact`` holds its rows.
SALES_FACT_CTES = """
inv AS (SELECT DISTINCT ON (invoice_id) * FROM invoices),
ln AS (SELECT DISTINCT ON (invoice_id, line_no) * FROM invoice_lines ORDER BY invoice_id, line_no, loaded_at DESC),
rt AS (SELECT DISTINCT ON (currency, rate_date) currency, rate_date, units_per_eur
       FROM fx_rates ORDER BY currency, rate_date, published_at DESC),
base AS (
  SELECT l.invoice_id, l.line_no, CAST(i.invoice_ts AT TIME ZONE 'UTC' AS DATE) AS invoice_date,
         CAST(date_trunc('month', CAST(i.invoice_ts AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS invoice_month,
         i.store_id, i.account_id, l.product_id,
         COALESCE(i.store_id IN (SELECT store_id FROM stores), false) AS store_known,
         COALESCE(i.account_id IN (SELECT account_id FROM accounts), false) AS account_known,
         COALESCE(l.product_id IN (SELECT product_id FROM products), false) AS product_known,
         i.status, l.quantity, l.line_amount, i.currency, i.invoice_ts
  FROM ln l JOIN inv i ON l.invoice_id = i.invoice_id),
fact AS (
  SELECT b.*, CASE WHEN b.currency = 'EUR' THEN 1 ELSE r.units_per_eur END AS fx_rate,
         round(b.line_amount / (CASE WHEN b.currency = 'EUR' THEN 1 ELSE r.units_per_eur END), 2)
           AS line_amount_eur
  FROM base b ASOF LEFT JOIN rt r ON b.currency = r.currency AND b.invoice_date >= r.rate_date)
"""

SALES_FACT_SQL = f"""
WITH {SALES_FACT_CTES}
SELECT invoice_id, line_no, invoice_date, invoice_month, store_id, account_id, product_id, store_known,
       account_known, product_known, status, quantity, line_amount, currency, line_amount_eur
FROM fact
"""

NET_SALES_SQL = f"""
WITH {SALES_FACT_CTES}
SELECT store_id, invoice_month,
       COALESCE(SUM(line_amount_eur) FILTER (WHERE quantity > 0), 0) AS gross_eur,
       COALESCE(SUM(line_amount_eur) FILTER (WHERE quantity < 0), 0) AS returns_eur,
       COALESCE(SUM(line_amount_eur) FILTER (WHERE quantity > 0), 0)
         + COALESCE(SUM(line_amount_eur) FILTER (WHERE quantity < 0), 0) AS net_eur,
       COUNT(*) FILTER (WHERE quantity < 0) AS return_lines
FROM fact WHERE status = 'posted' GROUP BY store_id, invoice_month
"""

UNKNOWN_MEMBER_RATES_SQL = f"""
WITH {SALES_FACT_CTES},
d AS (SELECT invoice_month, 'store' AS dimension, store_id IS NULL AS n, store_id IS NOT NULL AND NOT store_known AS m
      FROM fact
      UNION ALL SELECT invoice_month, 'account', account_id IS NULL, account_id IS NOT NULL AND NOT account_known
      FROM fact
      UNION ALL SELECT invoice_month, 'product', product_id IS NULL, product_id IS NOT NULL AND NOT product_known
      FROM fact)
SELECT invoice_month, dimension, COUNT(*) AS lines, COUNT(*) FILTER (WHERE n) AS null_key_lines,
       COUNT(*) FILTER (WHERE m) AS missing_lines,
       (COUNT(*) FILTER (WHERE n) + COUNT(*) FILTER (WHERE m)) / COUNT(*) AS unknown_share
FROM d GROUP BY invoice_month, dimension
"""

SALES_SUMMARY_SQL = f"""
WITH {SALES_FACT_CTES},
s AS (SELECT s.store_id, s.district_id, lower(regexp_replace(trim(d.area_name), '\\s+', ' ', 'g')) AS area_name
      FROM stores s LEFT JOIN districts d ON s.district_id = d.district_id),
f AS (SELECT f.*, s.district_id, s.area_name FROM fact f LEFT JOIN s ON f.store_id = s.store_id
      WHERE f.status = 'posted')
SELECT CASE grouping(invoice_month, store_id, district_id, area_name)
         WHEN 3 THEN 'store' WHEN 5 THEN 'district' WHEN 6 THEN 'area' WHEN 7 THEN 'month' ELSE 'all' END AS level,
       invoice_month, store_id, district_id, area_name, COUNT(*) AS lines, SUM(quantity) AS units,
       COALESCE(SUM(line_amount_eur), 0) AS amount_eur,
       COUNT(*) FILTER (WHERE line_amount_eur IS NULL) AS lines_without_rate
FROM f
GROUP BY GROUPING SETS ((invoice_month, store_id), (invoice_month, district_id), (invoice_month, area_name),
                        (invoice_month), ())
"""

FREIGHT_ALLOCATION_SQL = """
WITH h AS (SELECT DISTINCT ON (invoice_id) invoice_id, freight_amount FROM invoices),
ln AS (SELECT DISTINCT ON (invoice_id, line_no) * FROM invoice_lines ORDER BY invoice_id, line_no, loaded_at DESC),
j AS (SELECT l.invoice_id, l.line_no, h.freight_amount, greatest(l.quantity, 0) AS w0
      FROM ln l JOIN h ON l.invoice_id = h.invoice_id),
k AS (SELECT *, SUM(w0) OVER (PARTITION BY invoice_id) AS tot0 FROM j),
m AS (SELECT *, CASE WHEN tot0 = 0 THEN 1 ELSE w0 END AS w FROM k),
n AS (SELECT *, SUM(w) OVER (PARTITION BY invoice_id) AS total_w,
             SUM(w) OVER (PARTITION BY invoice_id ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS run_w,
             CAST(round(freight_amount * 100) AS BIGINT) AS c
      FROM m)
SELECT invoice_id, line_no,
       (floor(c * run_w / total_w) - floor(c * (run_w - w) / total_w)) / 100 AS freight_share
FROM n
"""

PROMO_CODE_USAGE_SQL = """
WITH i AS (SELECT DISTINCT ON (invoice_id) * FROM invoices),
c AS (SELECT DISTINCT invoice_id, unnest(promo_codes) AS promo_code, currency, total_amount,
             CAST(date_trunc('month', CAST(invoice_ts AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month_start FROM i)
SELECT promo_code, month_start, currency, COUNT(*) AS invoices, SUM(total_amount) AS total_amount
FROM c WHERE promo_code IS NOT NULL GROUP BY ALL
"""

DAILY_RATES_SQL = """
WITH rt AS (SELECT DISTINCT ON (currency, rate_date) currency, rate_date, units_per_eur
            FROM fx_rates ORDER BY currency, rate_date, published_at DESC),
f AS (SELECT currency, MIN(rate_date) AS first_day FROM rt GROUP BY currency),
d AS (SELECT currency, CAST(unnest(generate_series(first_day, DATE '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS day_date
      FROM f)
SELECT d.currency, d.day_date, r.units_per_eur, r.rate_date AS source_date, r.rate_date <> d.day_date AS carried
FROM d ASOF LEFT JOIN rt r ON d.currency = r.currency AND d.day_date >= r.rate_date
"""

PRICE_HISTORY_CTES = """
pr AS (SELECT DISTINCT ON (product_id, updated_at) product_id, updated_at, list_price, unit_cost FROM products),
pv AS (SELECT *, lag(list_price) OVER w AS pl, lag(unit_cost) OVER w AS pc
       FROM pr WINDOW w AS (PARTITION BY product_id ORDER BY updated_at)),
ps AS (SELECT * FROM pv WHERE pl IS NULL AND pc IS NULL OR list_price IS DISTINCT FROM pl
                         OR unit_cost IS DISTINCT FROM pc),
ph AS (SELECT product_id, updated_at AS valid_from,
              lead(updated_at) OVER (PARTITION BY product_id ORDER BY updated_at) AS valid_to, list_price, unit_cost
       FROM ps)
"""

PRICE_HISTORY_SQL = f"WITH {PRICE_HISTORY_CTES} SELECT * FROM ph"

PRICE_DEVIATION_SQL = f"""
WITH {PRICE_HISTORY_CTES},
inv AS (SELECT DISTINCT ON (invoice_id) * FROM invoices),
ln AS (SELECT DISTINCT ON (invoice_id, line_no) * FROM invoice_lines ORDER BY invoice_id, line_no, loaded_at DESC),
l AS (SELECT l.invoice_id, l.line_no, l.product_id, l.unit_price, l.price_override, i.invoice_ts
      FROM ln l JOIN inv i ON l.invoice_id = i.invoice_id WHERE l.product_id IS NOT NULL),
fst AS (SELECT DISTINCT ON (product_id) product_id, valid_from, list_price FROM ph ORDER BY product_id, valid_from),
p AS (SELECT l.*, COALESCE(h.list_price, CASE WHEN l.invoice_ts < f.valid_from THEN f.list_price END) AS lp
      FROM l LEFT JOIN ph h ON h.product_id = l.product_id AND h.valid_from <= l.invoice_ts
                           AND (h.valid_to IS NULL OR l.invoice_ts < h.valid_to)
      LEFT JOIN fst f ON f.product_id = l.product_id)
SELECT invoice_id, line_no, product_id, lp AS list_price_at_sale, unit_price, price_override,
       unit_price - lp AS deviation
FROM p WHERE lp IS NULL OR unit_price <> lp
"""

#: Root of every category whose walk reaches one (recursive; stops at cycles and broken parents).
CATEGORY_ROOTS_CTE = """
RECURSIVE walk(category_id, cur, parent_id, visited) AS (
  SELECT category_id, category_id, parent_id, [category_id] FROM categories
  UNION ALL
  SELECT w.category_id, c.category_id, c.parent_id, list_append(w.visited, c.category_id)
  FROM walk w JOIN categories c ON c.category_id = w.parent_id
  WHERE NOT list_contains(w.visited, c.category_id)),
top_of AS (SELECT category_id, cur AS top_category_id FROM walk WHERE parent_id IS NULL)
"""

BUDGET_DRILL_ACROSS_SQL = "WITH " + CATEGORY_ROOTS_CTE + "," + SALES_FACT_CTES + """,
pl AS (SELECT DISTINCT ON (product_id) * FROM products ORDER BY product_id, updated_at DESC),
a AS (SELECT f.store_id, f.invoice_month AS month_start, t.top_category_id AS category_id,
             SUM(f.line_amount_eur) AS actual_eur
      FROM fact f JOIN pl ON f.product_id = pl.product_id
      JOIN top_of t ON pl.category_id = t.category_id
      WHERE f.status = 'posted' AND f.product_known AND f.store_id IS NOT NULL
      GROUP BY ALL),
bud AS (SELECT DISTINCT ON (store_id, month_start, category_id) store_id, month_start, category_id,
               target_amount AS budget_eur
        FROM budget_targets ORDER BY store_id, month_start, category_id, plan_version DESC)
SELECT COALESCE(a.store_id, bud.store_id) AS store_id, COALESCE(a.month_start, bud.month_start) AS month_start,
       COALESCE(a.category_id, bud.category_id) AS category_id, a.actual_eur, bud.budget_eur
FROM a FULL JOIN bud ON a.store_id = bud.store_id AND a.month_start = bud.month_start
                     AND a.category_id = bud.category_id
"""

CATEGORY_SUBTREE_SQL = "WITH " + CATEGORY_ROOTS_CTE + "," + SALES_FACT_CTES + """,
pl AS (SELECT DISTINCT ON (product_id) * FROM products ORDER BY product_id, updated_at DESC),
up AS (SELECT DISTINCT category_id, cur AS ancestor FROM walk),
l AS (SELECT pl.category_id, f.line_amount_eur FROM fact f JOIN pl ON f.product_id = pl.product_id
      WHERE f.status = 'posted' AND f.product_known AND pl.category_id IS NOT NULL)
SELECT up.ancestor AS category_id, COUNT(*) AS lines, COALESCE(SUM(l.line_amount_eur), 0) AS amount_eur
FROM l JOIN up ON l.category_id = up.category_id GROUP BY up.ancestor
"""

BASKET_PAIRS_SQL = """
WITH ln AS (SELECT DISTINCT ON (invoice_id, line_no) * FROM invoice_lines ORDER BY invoice_id, line_no, loaded_at DESC),
items AS (SELECT DISTINCT invoice_id, product_id FROM ln WHERE quantity > 0 AND product_id IS NOT NULL),
n AS (SELECT COUNT(DISTINCT invoice_id) AS n FROM items),
s AS (SELECT product_id, COUNT(*) AS support FROM items GROUP BY product_id),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS invoices
      FROM items a JOIN items b ON a.invoice_id = b.invoice_id AND a.product_id < b.product_id
      GROUP BY ALL HAVING COUNT(*) >= 20)
SELECT p.product_a, p.product_b, p.invoices, sa.support AS support_a, sb.support AS support_b,
       p.invoices * n.n / (sa.support * sb.support) AS lift
FROM p JOIN s sa ON sa.product_id = p.product_a JOIN s sb ON sb.product_id = p.product_b, n
"""

BRAND_MARGIN_SQL = "WITH " + PRICE_HISTORY_CTES + "," + SALES_FACT_CTES + """,
fst AS (SELECT DISTINCT ON (product_id) product_id, valid_from, unit_cost FROM ph ORDER BY product_id, valid_from),
pl AS (SELECT DISTINCT ON (product_id) product_id, brand FROM products ORDER BY product_id, updated_at DESC),
p AS (SELECT f.*, COALESCE(h.unit_cost, CASE WHEN f.invoice_ts < s.valid_from THEN s.unit_cost END) AS uc
      FROM fact f
      LEFT JOIN ph h ON h.product_id = f.product_id AND h.valid_from <= f.invoice_ts
                     AND (h.valid_to IS NULL OR f.invoice_ts < h.valid_to)
      LEFT JOIN fst s ON s.product_id = f.product_id
      WHERE f.status = 'posted' AND f.product_known AND f.line_amount_eur IS NOT NULL)
SELECT pl.brand, p.invoice_month, SUM(p.line_amount_eur) AS revenue_eur,
       SUM(round(p.quantity * p.uc / p.fx_rate, 2)) AS cost_eur,
       SUM(p.line_amount_eur) - SUM(round(p.quantity * p.uc / p.fx_rate, 2)) AS margin_eur, SUM(p.quantity) AS units
FROM p JOIN pl ON p.product_id = pl.product_id
GROUP BY pl.brand, p.invoice_month
"""

LATEST_LINES_SQL = """
SELECT DISTINCT ON (invoice_id, line_no) * FROM invoice_lines ORDER BY invoice_id, line_no, loaded_at DESC
"""

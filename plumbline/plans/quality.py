"""Data-quality audits over the raw extracts: each finds one kind of design flaw."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumbline.functions import canonical, round_cents, squash, tidy_upper, utc_date, whole_seconds_between
from plumbline.functions.text import digits_only, trim_ws
from plumbline.operators import audit
from plumbline.plans.core import SPAN_END, SPAN_START, distinct_invoices, latest_lines
from plumbline.sources import EXTRACT_NAMES, Extracts


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- profiles

def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, nulls, exact distinct values, min and max of every scalar column of every extract."""
    ex = Extracts(spark, folder)
    return _union([audit.profile_columns(ex.table(name), name) for name in EXTRACT_NAMES])


PROFILED_LARGE_TABLES = ("invoices", "invoice_lines", "stock_moves", "account_changes")


def profile_columns_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The column profile of the large tables with HyperLogLog++ distinct counts (1% error)."""
    ex = Extracts(spark, folder)
    return _union([audit.profile_columns(ex.table(n), n, approx=True) for n in PROFILED_LARGE_TABLES])


# ---------------------------------------------------------------- grain and keys

def check_line_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice-line keys on more than one row, and how many different rows they hold."""
    lines = Extracts(spark, folder).invoice_lines
    return audit.grain_violations(lines, ["invoice_id", "line_no"]).select(
        "invoice_id", "line_no", "row_count", "distinct_rows")


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Fully repeated rows per extract: the redeliveries a loader must drop."""
    ex = Extracts(spark, folder)
    return _union([audit.duplicate_counts(ex.table(n), n) for n in EXTRACT_NAMES])


#: Foreign keys of the model: (child table, child column, parent table, parent column).
RELATIONS = (
    ("invoice_lines", "invoice_id", "invoices", "invoice_id"),
    ("invoice_lines", "product_id", "products", "product_id"),
    ("invoices", "store_id", "stores", "store_id"),
    ("invoices", "account_id", "accounts", "account_id"),
    ("stores", "district_id", "districts", "district_id"),
    ("products", "category_id", "categories", "category_id"),
    ("categories", "parent_id", "categories", "category_id"),
    ("stock_moves", "store_id", "stores", "store_id"),
    ("stock_moves", "product_id", "products", "product_id"),
    ("account_changes", "account_id", "accounts", "account_id"),
    ("budget_targets", "store_id", "stores", "store_id"),
    ("budget_targets", "category_id", "categories", "category_id"),
)


def relation_name(child: str, child_col: str, parent: str, parent_col: str) -> str:
    return f"{child}.{child_col} -> {parent}.{parent_col}"


def find_orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows whose foreign key is null or names no parent, per relation and key value."""
    ex = Extracts(spark, folder)
    parts = []
    for child, ccol, parent, pcol in RELATIONS:
        # A null parent_id marks a root category, not a broken reference.
        null_is_orphan = not (child == "categories" and ccol == "parent_id")
        parts.append(audit.orphans(ex.table(child), ccol, ex.table(parent), pcol,
                                   relation_name(child, ccol, parent, pcol), null_is_orphan))
    return _union(parts)


def find_unused_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices without lines, products never sold or moved, stores without invoices."""
    ex = Extracts(spark, folder)
    return _union([
        audit.unused_parents(ex.invoices, "invoice_id", ex.invoice_lines, "invoice_id", "invoice_without_lines"),
        audit.unused_parents(ex.products, "product_id", ex.invoice_lines, "product_id", "product_never_sold"),
        audit.unused_parents(ex.products, "product_id", ex.stock_moves, "product_id", "product_never_moved"),
        audit.unused_parents(ex.stores, "store_id", ex.invoices, "store_id", "store_without_invoices"),
    ])


def check_hierarchy_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Members rolling up to several parents: brand to category, district to area, area to country."""
    ex = Extracts(spark, folder)
    return _union([
        audit.dependency_violations(ex.products, squash("brand"), F.col("category_id"), "brand -> category_id"),
        audit.dependency_violations(ex.districts, squash("district_name"), squash("area_name"),
                                    "district_name -> area_name"),
        audit.dependency_violations(ex.districts, squash("area_name"), F.col("country_code"),
                                    "area_name -> country_code"),
    ])


def natural_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids carrying several tidied natural keys, and tidied keys shared by several ids."""
    ex = Extracts(spark, folder)
    pairs = (("products", "product_id", "sku"), ("stores", "store_id", "store_code"),
             ("accounts", "account_id", "account_no"), ("invoices", "invoice_id", "invoice_no"))
    parts = []
    for table, id_col, key_col in pairs:
        p = ex.table(table).select(F.col(id_col).alias("_id"), F.col(key_col).alias("_raw")).distinct()
        p = p.withColumn("_key", tidy_upper("_raw"))
        by_id = (
            p.groupBy("_id")
            .agg(F.count_distinct("_key").alias("_n"), F.array_sort(F.collect_set("_raw")).alias("partners"))
            .where(F.col("_n") > 1)
            .select(F.lit(table).alias("table_name"), F.lit("id_to_keys").alias("direction"),
                    F.col("_id").cast("string").alias("value"), "partners")
        )
        by_key = (
            p.select("_key", "_id").distinct().groupBy("_key")
            .agg(F.count(F.lit(1)).alias("_n"),
                 F.array_sort(F.collect_list(F.col("_id").cast("string"))).alias("partners"))
            .where(F.col("_n") > 1)
            .select(F.lit(table).alias("table_name"), F.lit("key_to_ids").alias("direction"),
                    F.col("_key").alias("value"), "partners")
        )
        parts += [by_id, by_key]
    return _union(parts).select("table_name", "direction", "value",
                                F.size("partners").cast("bigint").alias("partner_count"), "partners")


#: Code and name columns compared for variants: (table, column).
VARIANT_COLUMNS = (
    ("invoices", "channel"), ("invoices", "payment_type"), ("stores", "store_format"),
    ("accounts", "segment"), ("accounts", "full_name"), ("invoice_lines", "return_reason"),
    ("districts", "area_name"), ("categories", "category_name"), ("budget_targets", "approved_by"),
    ("products", "sku"),
)


def code_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Values that differ only in case, white space or Unicode form, per column."""
    ex = Extracts(spark, folder)
    parts = []
    for table, col in VARIANT_COLUMNS:
        raw = ex.table(table).select(F.col(col).alias("_raw")).where(F.col("_raw").isNotNull()).distinct()
        parts.append(
            raw.withColumn("canonical", canonical("_raw"))
            .groupBy("canonical")
            .agg(F.count(F.lit(1)).alias("variant_count"), F.array_sort(F.collect_list("_raw")).alias("variants"))
            .where(F.col("variant_count") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "canonical",
                    "variant_count", "variants")
        )
    return _union(parts)


# ---------------------------------------------------------------- rules and types

def expected_line_amount(quantity: Column, unit_price: Column, discount_pct: Column) -> Column:
    """quantity x unit_price x (1 - discount_pct/100), rounded half away from zero to cents."""
    return round_cents(quantity * unit_price * (F.lit(1) - discount_pct / F.lit(100)))


ONLINE_CHANNELS = ("web", "app", "phone")


def business_rules(ex: Extracts) -> list[DataFrame]:
    lines = ex.invoice_lines
    inv = ex.invoices
    channel = F.lower(trim_ws("channel"))
    return [
        audit.rule_counts(lines, "invoice_lines", {
            "line_amount_consistent": F.col("line_amount") == expected_line_amount(
                F.col("quantity"), F.col("unit_price"), F.col("discount_pct")),
            "return_has_reason": (F.col("quantity") >= 0) | F.col("return_reason").isNotNull(),
        }),
        audit.rule_counts(inv, "invoices", {
            "loaded_after_sale": F.col("loaded_at") >= F.col("invoice_ts"),
            "freight_only_online": channel.isin(*ONLINE_CHANNELS) | (F.col("freight_amount") == 0),
        }),
        audit.rule_counts(ex.stores, "stores", {"store_dates_ordered": F.col("closed_on") >= F.col("opened_on")}),
        audit.rule_counts(ex.products, "products", {"cost_below_price": F.col("unit_cost") <= F.col("list_price")}),
        audit.rule_counts(ex.stock_moves, "stock_moves",
                          {"arrival_after_move": F.col("received_at") >= F.col("moved_at")}),
    ]


def check_business_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rows passing, failing or not judgeable (null input) for each named business rule."""
    return _union(business_rules(Extracts(spark, folder)))


def audit_text_types(spark: SparkSession, folder: str) -> DataFrame:
    """Text columns that would lose values if stored as a date, an int postcode or a bigint phone."""
    acc = Extracts(spark, folder).accounts
    signup = trim_ws("signup_date")
    as_date = F.try_to_date(signup, "yyyy-MM-dd")
    date_ok = as_date.isNotNull() & (F.date_format(as_date, "yyyy-MM-dd") == signup)
    postcode = trim_ws(F.col("address.postcode"))
    as_int = postcode.try_cast("int")
    post_ok = as_int.isNotNull() & (F.lpad(as_int.cast("string"), F.length(postcode), "0") == postcode)
    phone = trim_ws("phone")
    digits = digits_only("phone")
    as_big = F.when(F.length(digits) > 0, digits.try_cast("bigint"))
    phone_ok = as_big.isNotNull() & (as_big.cast("string") == phone)
    checks = (("signup_date", "date", F.col("signup_date"), date_ok),
              ("address.postcode", "int", F.col("address.postcode"), post_ok),
              ("phone", "bigint", F.col("phone"), phone_ok))
    aggs = []
    for i, (_, _, value, ok) in enumerate(checks):
        survives = F.coalesce(ok & (F.length(value) > 0), F.lit(False))
        aggs += [F.count(value).alias(f"_n{i}"), F.count_if(value.isNotNull() & ~survives).alias(f"_l{i}")]
    wide = acc.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("candidate_type"),
                 F.col(f"_n{i}").cast("bigint").alias("non_null"), F.col(f"_l{i}").cast("bigint").alias("lost"))
        for i, (name, kind, _, _) in enumerate(checks)
    ])
    return wide.select(F.inline(entries))


# ---------------------------------------------------------------- skew

#: Join keys whose skew drives the cost of the warehouse's joins: (table, column).
SKEW_KEYS = (("invoice_lines", "product_id"), ("invoices", "account_id"), ("invoices", "store_id"),
             ("stock_moves", "product_id"), ("account_changes", "account_id"))


def top_skewed_keys(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most frequent values of each skew-driving join key and their share of rows."""
    ex = Extracts(spark, folder)
    totals = {t: ex.table(t).count() for t in {t for t, _ in SKEW_KEYS}}
    return _union([audit.top_values(ex.table(t), c, k, t, totals[t]) for t, c in SKEW_KEYS])


# ---------------------------------------------------------------- arrival

#: (table, event time column, arrival time column) of each timed source.
TIMED_SOURCES = (("invoices", "invoice_ts", "loaded_at"), ("account_changes", "changed_at", "ingested_at"),
                 ("stock_moves", "moved_at", "received_at"))


def late_arrivals(spark: SparkSession, folder: str, late_after_seconds: int = 3600) -> DataFrame:
    """Per source and UTC event day: rows, rows arriving over an hour late, and the worst lag."""
    ex = Extracts(spark, folder)
    parts = []
    for table, event, arrival in TIMED_SOURCES:
        lag_us = F.unix_micros(arrival) - F.unix_micros(event)
        parts.append(
            ex.table(table).groupBy(utc_date(event).alias("event_date")).agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(lag_us > F.lit(late_after_seconds * 1_000_000)).alias("late_rows"),
                F.floor(F.max(lag_us) / F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds"),
            ).select(F.lit(table).alias("table_name"), "event_date", "rows", "late_rows", "max_lag_seconds")
        )
    return _union(parts)


#: (table, arrival time column) of each delivered source.
ARRIVAL_SOURCES = (("invoices", "loaded_at"), ("invoice_lines", "loaded_at"),
                   ("account_changes", "ingested_at"), ("stock_moves", "received_at"))


def daily_volume_anomalies(spark: SparkSession, folder: str, window_days: int = 28) -> DataFrame:
    """Arrival days with fewer than half or more than twice the median of the previous 28 days."""
    ex = Extracts(spark, folder)
    parts = []
    for table, arrival in ARRIVAL_SOURCES:
        counts = ex.table(table).groupBy(utc_date(arrival).alias("arrival_date")).agg(
            F.count(F.lit(1)).alias("rows"))
        days = counts.agg(F.min("arrival_date").alias("_lo"), F.max("arrival_date").alias("_hi")).select(
            F.explode(F.sequence("_lo", "_hi")).alias("arrival_date"))
        parts.append(days.join(counts, "arrival_date", "left").select(
            F.lit(table).alias("table_name"), "arrival_date", F.coalesce("rows", F.lit(0)).alias("rows")))
    daily = _union(parts)
    w = Window.partitionBy("table_name").orderBy("arrival_date").rowsBetween(-window_days, -1)
    scored = daily.select(
        "*",
        F.percentile(F.col("rows").cast("double"), 0.5).over(w).alias("_median"),
        F.count(F.lit(1)).over(w).alias("_prev"),
    ).where(F.col("_prev") == window_days)
    return scored.where(
        (F.col("rows") < F.lit(0.5) * F.col("_median")) | (F.col("rows") > F.lit(2) * F.col("_median"))
    ).select("table_name", "arrival_date", F.col("rows").cast("bigint").alias("rows"),
             F.col("_median").cast("double").alias("baseline"))


def fx_rate_gaps(spark: SparkSession, folder: str, start: dt.date = SPAN_START,
                 end: dt.date = SPAN_END) -> DataFrame:
    """Working days (Monday to Friday) a currency has no rate, with the last earlier rate day."""
    rates = Extracts(spark, folder).fx_rates
    have = rates.select("currency", F.col("rate_date").alias("day")).distinct().withColumn("_has", F.lit(True))
    days = rates.select("currency").distinct().select(
        "currency", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    # Rate days outside the calendar still count as the last rate before a gap.
    cal = days.join(have, ["currency", "day"], "full")
    w = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(F.col("_has"), F.col("day"))).over(w)
    scored = cal.select("currency", "day", "_has", last.alias("last_rate_date"))
    working = (F.weekday("day") < 5) & (F.col("day") >= F.lit(start)) & (F.col("day") <= F.lit(end))
    return scored.where(working & F.col("_has").isNull()).select(
        "currency", F.col("day").alias("missing_date"), "last_rate_date",
        F.datediff("day", "last_rate_date").alias("stale_days"))


# ---------------------------------------------------------------- fan-out and reconciliation

def store_areas(ex: Extracts) -> DataFrame:
    """store_id with its district's area, trimmed and lower-cased (null when unknown)."""
    d = ex.districts.select("district_id", F.lower(trim_ws("area_name")).alias("area_name"))
    return ex.stores.select("store_id", "district_id").join(d, "district_id", "left").select("store_id", "area_name")


def join_fanout_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """How much a direct header-to-line join overstates invoice totals, per area and currency.

    Lines are counted per invoice first, so the fan-out is computed as
    ``sum(total x lines)`` without materialising the joined rows.
    """
    ex = Extracts(spark, folder)
    n = ex.invoice_lines.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("_n"))
    parents = ex.invoices.select("invoice_id", "store_id", "currency", "total_amount").join(n, "invoice_id")
    parents = parents.join(store_areas(ex), "store_id", "left")
    return parents.groupBy("area_name", "currency").agg(
        F.count(F.lit(1)).alias("parent_rows"),
        F.sum("_n").cast("bigint").alias("joined_rows"),
        F.sum("total_amount").cast("decimal(28,2)").alias("true_total"),
        F.sum(F.col("total_amount") * F.col("_n")).cast("decimal(28,2)").alias("naive_total"),
    )


def reconcile_invoice_totals(spark: SparkSession, folder: str, tolerance: float = 0.01) -> DataFrame:
    """Each header total against its latest lines plus freight: match, mismatch or one side only."""
    ex = Extracts(spark, folder)
    heads = distinct_invoices(ex).select("invoice_id", F.col("total_amount").alias("header_total"),
                                         "freight_amount", F.lit(True).alias("_h"))
    sums = latest_lines(ex, ("line_amount",)).groupBy("invoice_id").agg(F.sum("line_amount").alias("_lines"))
    j = heads.join(sums.withColumn("_l", F.lit(True)), "invoice_id", "full")
    lines_total = (F.col("_lines") + F.coalesce("freight_amount", F.lit(0))).cast("decimal(28,2)")
    diff = (F.col("header_total") - lines_total).cast("decimal(28,2)")
    status = (
        F.when(F.col("_l").isNull(), "header_only")
        .when(F.col("_h").isNull(), "lines_only")
        .when(F.abs(diff) <= F.lit(tolerance), "match")
        .otherwise("mismatch")
    )
    return j.select("invoice_id", "header_total", F.when(F.col("_l"), lines_total).alias("lines_total"),
                    diff.alias("difference"), status.alias("status"))


def sales_outside_store_life(spark: SparkSession, folder: str) -> DataFrame:
    """Posted invoices dated before their store opened or after it closed."""
    ex = Extracts(spark, folder)
    inv = distinct_invoices(ex, "posted").select(
        "invoice_id", "store_id", utc_date("invoice_ts").alias("invoice_date"))
    j = inv.join(ex.stores.select("store_id", "opened_on", "closed_on"), "store_id")
    reason = (F.when(F.col("invoice_date") < F.col("opened_on"), "before_open")
              .when(F.col("closed_on").isNotNull() & (F.col("invoice_date") > F.col("closed_on")), "after_close"))
    return j.select("invoice_id", "store_id", "invoice_date", "opened_on", "closed_on",
                    reason.alias("reason")).where(F.col("reason").isNotNull())


def conflicting_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Account pairs reviewed more than once with both verdicts, and the latest verdict."""
    r = Extracts(spark, folder).match_reviews
    a, b = F.least("account_id_a", "account_id_b"), F.greatest("account_id_a", "account_id_b")
    return (
        r.groupBy(a.alias("account_id_a"), b.alias("account_id_b"))
        .agg(F.count(F.lit(1)).alias("reviews"), F.count_if("is_same").alias("same_votes"),
             F.max_by("is_same", F.struct("reviewed_at", "review_id")).alias("latest_verdict"))
        .where((F.col("reviews") > 1) & (F.col("same_votes") > 0) & (F.col("same_votes") < F.col("reviews")))
    )


def budget_version_double_count(spark: SparkSession, folder: str) -> DataFrame:
    """Store months where summing every plan version overstates the latest-version budget."""
    b = Extracts(spark, folder).budget_targets
    per_cat = b.groupBy("store_id", "month_start", "category_id").agg(
        F.sum("target_amount").alias("_all"),
        F.max_by("target_amount", "plan_version").alias("_latest"),
        F.count_distinct("plan_version").alias("_versions"),
        F.max("plan_version").alias("_max"),
    )
    return (
        per_cat.groupBy("store_id", "month_start")
        .agg(F.coalesce(F.sum("_all"), F.lit(0)).cast("decimal(28,2)").alias("all_versions_eur"),
             F.coalesce(F.sum("_latest"), F.lit(0)).cast("decimal(28,2)").alias("latest_eur"),
             F.max("_max").alias("versions"), F.max("_versions").alias("_multi"))
        .where(F.col("_multi") > 1)
        .drop("_multi")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

LINE_GRAIN_VIOLATIONS_SQL = """
SELECT invoice_id, line_no, SUM(n) AS row_count, COUNT(*) AS distinct_rows
FROM (SELECT invoice_id, line_no, product_id, quantity, unit_price, discount_pct, line_amount, is_promo,
             price_override, return_reason, loaded_at, COUNT(*) AS n
      FROM invoice_lines GROUP BY ALL)
GROUP BY invoice_id, line_no
HAVING SUM(n) > 1
"""

UNUSED_PARENTS_SQL = """
SELECT 'invoice_without_lines' AS check_name, invoice_id AS parent_id
FROM (SELECT DISTINCT invoice_id FROM invoices)
WHERE invoice_id NOT IN (SELECT invoice_id FROM invoice_lines WHERE invoice_id IS NOT NULL)
UNION ALL
SELECT 'product_never_sold', product_id FROM (SELECT DISTINCT product_id FROM products)
WHERE product_id NOT IN (SELECT product_id FROM invoice_lines WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'product_never_moved', product_id FROM (SELECT DISTINCT product_id FROM products)
WHERE product_id NOT IN (SELECT product_id FROM stock_moves WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'store_without_invoices', store_id FROM (SELECT DISTINCT store_id FROM stores)
WHERE store_id NOT IN (SELECT store_id FROM invoices WHERE store_id IS NOT NULL)
"""

FANOUT_BY_AREA_SQL = """
WITH n AS (SELECT invoice_id, COUNT(*) AS n FROM invoice_lines GROUP BY invoice_id),
area AS (SELECT s.store_id, lower(trim(d.area_name)) AS area_name
         FROM stores s LEFT JOIN districts d ON s.district_id = d.district_id)
SELECT a.area_name, i.currency, COUNT(*) AS parent_rows, SUM(n.n) AS joined_rows,
       SUM(i.total_amount) AS true_total, SUM(i.total_amount * n.n) AS naive_total
FROM invoices i JOIN n ON i.invoice_id = n.invoice_id
LEFT JOIN area a ON i.store_id = a.store_id
GROUP BY a.area_name, i.currency
"""

INVOICE_RECONCILIATION_SQL = """
WITH h AS (SELECT DISTINCT ON (invoice_id) invoice_id, total_amount, freight_amount FROM invoices),
l AS (SELECT invoice_id, SUM(line_amount) AS s
      FROM (SELECT DISTINCT ON (invoice_id, line_no) * FROM invoice_lines
            ORDER BY invoice_id, line_no, loaded_at DESC)
      GROUP BY invoice_id),
j AS (SELECT COALESCE(h.invoice_id, l.invoice_id) AS invoice_id, h.invoice_id AS hid, l.invoice_id AS lid,
             h.total_amount AS header_total,
             CASE WHEN l.invoice_id IS NOT NULL THEN l.s + COALESCE(h.freight_amount, 0) END AS lines_total
      FROM h FULL JOIN l ON h.invoice_id = l.invoice_id)
SELECT invoice_id, header_total, lines_total, header_total - lines_total AS difference,
       CASE WHEN lid IS NULL THEN 'header_only' WHEN hid IS NULL THEN 'lines_only'
            WHEN abs(header_total - lines_total) <= 0.01 THEN 'match' ELSE 'mismatch' END AS status
FROM j
"""

BUSINESS_RULE_COUNTS_SQL = """
WITH r AS (
  SELECT 'line_amount_consistent' AS rule_name, 'invoice_lines' AS table_name,
         line_amount = round(quantity * unit_price * (100 - discount_pct) * 0.01, 2) AS ok FROM invoice_lines
  UNION ALL SELECT 'return_has_reason', 'invoice_lines', quantity >= 0 OR return_reason IS NOT NULL
  FROM invoice_lines
  UNION ALL SELECT 'loaded_after_sale', 'invoices', loaded_at >= invoice_ts FROM invoices
  UNION ALL SELECT 'freight_only_online', 'invoices',
         lower(trim(channel)) IN ('web', 'app', 'phone') OR freight_amount = 0 FROM invoices
  UNION ALL SELECT 'store_dates_ordered', 'stores', closed_on >= opened_on FROM stores
  UNION ALL SELECT 'cost_below_price', 'products', unit_cost <= list_price FROM products
  UNION ALL SELECT 'arrival_after_move', 'stock_moves', received_at >= moved_at FROM stock_moves)
SELECT rule_name, table_name, COUNT(*) FILTER (WHERE ok) AS passed, COUNT(*) FILTER (WHERE NOT ok) AS failed,
       COUNT(*) FILTER (WHERE ok IS NULL) AS unknown
FROM r GROUP BY rule_name, table_name
"""

LATE_ARRIVALS_SQL = """
WITH t AS (
  SELECT 'invoices' AS table_name, invoice_ts AS ev, loaded_at AS arr FROM invoices
  UNION ALL SELECT 'account_changes', changed_at, ingested_at FROM account_changes
  UNION ALL SELECT 'stock_moves', moved_at, received_at FROM stock_moves)
SELECT table_name, CAST(ev AT TIME ZONE 'UTC' AS DATE) AS event_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE epoch_us(arr) - epoch_us(ev) > 3600000000) AS late_rows,
       floor(MAX(epoch_us(arr) - epoch_us(ev)) / 1000000) AS max_lag_seconds
FROM t GROUP BY ALL
"""

SKEWED_KEYS_SQL = """
WITH c AS (
  SELECT 'invoice_lines' AS table_name, 'product_id' AS column_name, product_id AS v, COUNT(*) AS rows,
         COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM invoice_lines GROUP BY product_id
  UNION ALL SELECT 'invoices', 'account_id', account_id, COUNT(*), COUNT(*) / SUM(COUNT(*)) OVER ()
  FROM invoices GROUP BY account_id
  UNION ALL SELECT 'invoices', 'store_id', store_id, COUNT(*), COUNT(*) / SUM(COUNT(*)) OVER ()
  FROM invoices GROUP BY store_id
  UNION ALL SELECT 'stock_moves', 'product_id', product_id, COUNT(*), COUNT(*) / SUM(COUNT(*)) OVER ()
  FROM stock_moves GROUP BY product_id
  UNION ALL SELECT 'account_changes', 'account_id', account_id, COUNT(*), COUNT(*) / SUM(COUNT(*)) OVER ()
  FROM account_changes GROUP BY account_id),
r AS (SELECT *, row_number() OVER (PARTITION BY table_name, column_name ORDER BY rows DESC, v ASC NULLS LAST)
             AS rank FROM c)
SELECT table_name, column_name, rank, CAST(v AS VARCHAR) AS key_value, rows, share FROM r WHERE rank <= 10
"""

ORPHAN_REFERENCES_SQL = """
WITH rel AS (
  SELECT 'invoice_lines.invoice_id -> invoices.invoice_id' AS relation, invoice_id AS k,
         invoice_id IN (SELECT invoice_id FROM invoices) AS found FROM invoice_lines
  UNION ALL SELECT 'invoice_lines.product_id -> products.product_id', product_id,
         product_id IN (SELECT product_id FROM products) FROM invoice_lines
  UNION ALL SELECT 'invoices.store_id -> stores.store_id', store_id,
         store_id IN (SELECT store_id FROM stores) FROM invoices
  UNION ALL SELECT 'invoices.account_id -> accounts.account_id', account_id,
         account_id IN (SELECT account_id FROM accounts) FROM invoices
  UNION ALL SELECT 'stores.district_id -> districts.district_id', district_id,
         district_id IN (SELECT district_id FROM districts) FROM stores
  UNION ALL SELECT 'products.category_id -> categories.category_id', category_id,
         category_id IN (SELECT category_id FROM categories) FROM products
  UNION ALL SELECT 'categories.parent_id -> categories.category_id', parent_id,
         parent_id IN (SELECT category_id FROM categories) FROM categories WHERE parent_id IS NOT NULL
  UNION ALL SELECT 'stock_moves.store_id -> stores.store_id', store_id,
         store_id IN (SELECT store_id FROM stores) FROM stock_moves
  UNION ALL SELECT 'stock_moves.product_id -> products.product_id', product_id,
         product_id IN (SELECT product_id FROM products) FROM stock_moves
  UNION ALL SELECT 'account_changes.account_id -> accounts.account_id', account_id,
         account_id IN (SELECT account_id FROM accounts) FROM account_changes
  UNION ALL SELECT 'budget_targets.store_id -> stores.store_id', store_id,
         store_id IN (SELECT store_id FROM stores) FROM budget_targets
  UNION ALL SELECT 'budget_targets.category_id -> categories.category_id', category_id,
         category_id IN (SELECT category_id FROM categories) FROM budget_targets)
SELECT relation, CAST(k AS VARCHAR) AS key_value, CASE WHEN k IS NULL THEN 'null_key' ELSE 'missing' END AS tag,
       COUNT(*) AS child_rows
FROM rel WHERE k IS NULL OR NOT found GROUP BY ALL
"""

DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS rows, "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows"
    for t in EXTRACT_NAMES
)

STORE_LIFE_VIOLATIONS_SQL = """
SELECT i.invoice_id, i.store_id, CAST(i.invoice_ts AT TIME ZONE 'UTC' AS DATE) AS invoice_date, s.opened_on, s.closed_on,
       CASE WHEN CAST(i.invoice_ts AT TIME ZONE 'UTC' AS DATE) < s.opened_on THEN 'before_open' ELSE 'after_close' END AS reason
FROM (SELECT DISTINCT ON (invoice_id) * FROM invoices) i JOIN stores s ON i.store_id = s.store_id
WHERE i.status = 'posted' AND (CAST(i.invoice_ts AT TIME ZONE 'UTC' AS DATE) < s.opened_on
      OR (s.closed_on IS NOT NULL AND CAST(i.invoice_ts AT TIME ZONE 'UTC' AS DATE) > s.closed_on))
"""

CONFLICTING_REVIEWS_SQL = """
SELECT least(account_id_a, account_id_b) AS a, greatest(account_id_a, account_id_b) AS b, COUNT(*) AS reviews,
       COUNT(*) FILTER (WHERE is_same) AS same_votes, arg_max(is_same, (reviewed_at, review_id)) AS latest_verdict
FROM match_reviews GROUP BY 1, 2
HAVING COUNT(*) > 1 AND bool_or(is_same) AND NOT bool_and(is_same)
"""

BUDGET_DOUBLE_COUNT_SQL = """
WITH c AS (SELECT store_id, month_start, category_id, SUM(target_amount) AS s,
                  arg_max_null(target_amount, plan_version) AS latest, COUNT(DISTINCT plan_version) AS nv,
                  MAX(plan_version) AS mv
           FROM budget_targets GROUP BY ALL)
SELECT store_id, month_start, COALESCE(SUM(s), 0) AS all_versions_eur, COALESCE(SUM(latest), 0) AS latest_eur,
       MAX(mv) AS versions
FROM c GROUP BY store_id, month_start HAVING MAX(nv) > 1
"""

FX_RATE_GAPS_SQL = """
WITH cur AS (SELECT DISTINCT currency FROM fx_rates),
days AS (SELECT currency, CAST(d AS DATE) AS day
         FROM cur, range(DATE '2025-01-01', DATE '2026-07-01', INTERVAL 1 DAY) t(d)),
miss AS (SELECT * FROM days WHERE isodow(day) <= 5
         AND NOT EXISTS (SELECT 1 FROM fx_rates r WHERE r.currency = days.currency AND r.rate_date = days.day)),
gaps AS (SELECT m.currency, m.day AS missing_date,
                 (SELECT MAX(rate_date) FROM fx_rates r WHERE r.currency = m.currency AND r.rate_date < m.day)
                 AS last_rate_date
          FROM miss m)
SELECT currency, missing_date, last_rate_date, datediff('day', last_rate_date, missing_date) AS stale_days
FROM gaps
"""

HIERARCHY_DEPENDENCIES_SQL = """
WITH p AS (
  SELECT 'brand -> category_id' AS dependency, lower(regexp_replace(trim(brand), '\\s+', ' ', 'g')) AS member,
         CAST(category_id AS VARCHAR) AS parent FROM products
  UNION ALL SELECT 'district_name -> area_name', lower(regexp_replace(trim(district_name), '\\s+', ' ', 'g')),
         lower(regexp_replace(trim(area_name), '\\s+', ' ', 'g')) FROM districts
  UNION ALL SELECT 'area_name -> country_code', lower(regexp_replace(trim(area_name), '\\s+', ' ', 'g')),
         country_code FROM districts),
d AS (SELECT DISTINCT * FROM p)
SELECT dependency, member, COUNT(*) AS parent_count, list(parent ORDER BY parent ASC NULLS LAST) AS parents
FROM d GROUP BY dependency, member HAVING COUNT(*) > 1
"""

TEXT_TYPE_LOSSES_SQL = """
WITH a AS (SELECT trim(signup_date) AS s, signup_date, trim(address.postcode) AS p, address.postcode AS postcode,
                  trim(phone) AS ph, phone, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM accounts),
k AS (SELECT *,
        s <> '' AND strftime(try_strptime(s, '%Y-%m-%d'), '%Y-%m-%d') = s AS date_ok,
        p <> '' AND lpad(CAST(TRY_CAST(p AS INTEGER) AS VARCHAR), CAST(length(p) AS INTEGER), '0') = p AS post_ok,
        ph <> '' AND digits <> '' AND CAST(TRY_CAST(digits AS BIGINT) AS VARCHAR) = ph AS phone_ok
      FROM a)
SELECT 'signup_date' AS column_name, 'date' AS candidate_type, COUNT(signup_date) AS non_null,
       COUNT(signup_date) FILTER (WHERE NOT COALESCE(date_ok, false)) AS lost FROM k
UNION ALL SELECT 'address.postcode', 'int', COUNT(postcode),
       COUNT(postcode) FILTER (WHERE NOT COALESCE(post_ok, false)) FROM k
UNION ALL SELECT 'phone', 'bigint', COUNT(phone), COUNT(phone) FILTER (WHERE NOT COALESCE(phone_ok, false)) FROM k
"""

VOLUME_ANOMALIES_SQL = """
WITH c AS (
  SELECT 'invoices' AS table_name, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS d FROM invoices
  UNION ALL SELECT 'invoice_lines', CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) FROM invoice_lines
  UNION ALL SELECT 'account_changes', CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) FROM account_changes
  UNION ALL SELECT 'stock_moves', CAST(received_at AT TIME ZONE 'UTC' AS DATE) FROM stock_moves),
n AS (SELECT table_name, d, COUNT(*) AS rows FROM c GROUP BY ALL),
b AS (SELECT table_name, MIN(d) AS lo, MAX(d) AS hi FROM n GROUP BY table_name),
cal AS (SELECT table_name, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM b),
f AS (SELECT cal.table_name, cal.d, COALESCE(n.rows, 0) AS rows
      FROM cal LEFT JOIN n ON cal.table_name = n.table_name AND cal.d = n.d),
m AS (SELECT *, median(rows) OVER w AS baseline, COUNT(*) OVER w AS prev
      FROM f WINDOW w AS (PARTITION BY table_name ORDER BY d ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT table_name, d AS arrival_date, rows, baseline FROM m
WHERE prev = 28 AND (rows < 0.5 * baseline OR rows > 2 * baseline)
"""

_CANON_SQL = r"lower(regexp_replace(regexp_replace(nfc_normalize({x}), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))"

CODE_VARIANTS_SQL = """
WITH v AS (""" + "\n  UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS raw FROM {t}" for t, c in VARIANT_COLUMNS) + """),
d AS (SELECT DISTINCT table_name, column_name, raw FROM v WHERE raw IS NOT NULL),
k AS (SELECT *, """ + _CANON_SQL.format(x="raw") + """ AS canonical FROM d)
SELECT table_name, column_name, canonical, COUNT(*) AS variant_count, list(raw ORDER BY raw) AS variants
FROM k GROUP BY table_name, column_name, canonical HAVING COUNT(*) > 1
"""

NATURAL_KEY_CONFLICTS_SQL = """
WITH p AS (
  SELECT 'products' AS t, CAST(product_id AS VARCHAR) AS id, sku AS raw FROM products
  UNION ALL SELECT 'stores', CAST(store_id AS VARCHAR), store_code FROM stores
  UNION ALL SELECT 'accounts', CAST(account_id AS VARCHAR), account_no FROM accounts
  UNION ALL SELECT 'invoices', CAST(invoice_id AS VARCHAR), invoice_no FROM invoices),
d AS (SELECT DISTINCT t, id, raw, upper(regexp_replace(raw, '^\\s+|\\s+$', '', 'g')) AS k FROM p),
a AS (SELECT t, 'id_to_keys' AS direction, id AS value, list(DISTINCT raw ORDER BY raw) AS partners
      FROM d GROUP BY t, id HAVING COUNT(DISTINCT k) > 1),
b AS (SELECT t, 'key_to_ids' AS direction, k AS value, list(DISTINCT id ORDER BY id) AS partners
      FROM d GROUP BY t, k HAVING COUNT(DISTINCT id) > 1)
SELECT t AS table_name, direction, value, len(partners) AS partner_count, partners FROM a
UNION ALL SELECT t, direction, value, len(partners), partners FROM b
"""

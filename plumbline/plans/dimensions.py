"""Dimension builds: keyed, tidy members with an unknown member for unmatched facts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions import squash, surrogate_key, tidy_upper
from plumbline.functions.text import trim_ws
from plumbline.operators.graph import walk_to_root
from plumbline.operators.rows import latest_per_key, with_unknown_member
from plumbline.session import new_run_dir
from plumbline.sources import Extracts


def category_walk(ex: Extracts) -> DataFrame:
    """Every category with its walk to the root: status, root_id, depth, path, visited ids."""
    cats = ex.categories.select("category_id", "parent_id", trim_ws("category_name").alias("name"))
    return walk_to_root(cats, "category_id", "parent_id", "name")


def category_paths(spark: SparkSession, folder: str) -> DataFrame:
    """The ragged category tree flattened to root-to-node paths, cycles and broken parents flagged."""
    return category_walk(Extracts(spark, folder)).select("category_id", "status", "root_id", "depth", "path")


PRODUCT_DIM_COLUMNS = ["product_sk", "product_id", "sku", "product_name", "brand", "category_id",
                       "top_category_id", "top_category_name", "list_price", "updated_at"]


def product_dimension(ex: Extracts) -> DataFrame:
    """Latest version per product with tidy sku, top-level category and stable key."""
    latest = latest_per_key(ex.products, ["product_id"], "updated_at")
    walk = category_walk(ex).where(F.col("status") == "ok").select("category_id", "root_id")
    names = ex.categories.select(F.col("category_id").alias("root_id"),
                                 trim_ws("category_name").alias("top_category_name"))
    tops = walk.join(names, "root_id").select("category_id", F.col("root_id").alias("top_category_id"),
                                              "top_category_name")
    dim = latest.join(tops, "category_id", "left").select(
        surrogate_key("product_id").alias("product_sk"), "product_id", tidy_upper("sku").alias("sku"),
        "product_name", "brand", "category_id", "top_category_id", "top_category_name", "list_price",
        "updated_at")
    return with_unknown_member(dim, "product_sk")


STORE_DIM_COLUMNS = ["store_sk", "store_id", "store_code", "store_name", "store_format", "district_id",
                     "district_code", "district_name", "area_name", "country_code", "opened_on", "closed_on"]


def store_dimension(ex: Extracts) -> DataFrame:
    """Stores with their district's attributes, tidy format and area, stable key, unknown member."""
    d = ex.districts.select("district_id", "district_code", "district_name", squash("area_name").alias("area_name"),
                            "country_code")
    dim = ex.stores.join(d, "district_id", "left").select(
        surrogate_key("store_id").alias("store_sk"), "store_id", "store_code", "store_name",
        squash("store_format").alias("store_format"), "district_id", "district_code", "district_name",
        "area_name", "country_code", "opened_on", "closed_on")
    return with_unknown_member(dim, "store_sk")


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def build_product_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Write the product dimension (latest versions plus the unknown member) and return it."""
    path = os.path.join(new_run_dir(spark, "build_product_dimension"), "product_dim")
    return _write_and_read(product_dimension(Extracts(spark, folder)), path).select(*PRODUCT_DIM_COLUMNS)


def build_store_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Write the store dimension (stores with districts plus the unknown member) and return it."""
    path = os.path.join(new_run_dir(spark, "build_store_dimension"), "store_dim")
    return _write_and_read(store_dimension(Extracts(spark, folder)), path).select(*STORE_DIM_COLUMNS)


def sale_flags(ex: Extracts) -> DataFrame:
    """One keyed row per observed combination of the low-cardinality sale flags.

    The flags of an invoice's lines are folded into one number, a bit for each pair of
    values, so the join sees one row per invoice and never the line-level row count.
    """
    values = [F.lit(v).cast("boolean") for v in (None, False, True)]
    pairs = [(promo, override) for promo in values for override in values]
    bits = [F.when(F.col("is_promo").eqNullSafe(promo) & F.col("price_override").eqNullSafe(override), 1 << i).otherwise(0)
            for i, (promo, override) in enumerate(pairs)]
    lines = ex.invoice_lines.groupBy("invoice_id").agg(F.bit_or(sum(bits[1:], bits[0])).alias("pairs"))
    heads = ex.invoices.select("invoice_id", F.lower(trim_ws("channel")).alias("channel"),
                               F.lower(trim_ws("payment_type")).alias("payment_type"), "status")
    seen = heads.join(lines, "invoice_id").select("channel", "payment_type", "status", "pairs").distinct()
    found = F.filter(F.array(*[F.struct(F.lit(1 << i).alias("bit"), promo.alias("is_promo"), override.alias("price_override"))
                               for i, (promo, override) in enumerate(pairs)]), lambda p: F.col("pairs").bitwiseAND(p["bit"]) != 0)
    combos = seen.select("channel", "payment_type", "status", F.inline(found)).drop("bit").distinct()
    return combos.select(
        surrogate_key("channel", "payment_type", "status", "is_promo", "price_override").alias("flags_sk"),
        "channel", "payment_type", "status", "is_promo", "price_override")


def junk_dimension_sale_flags(spark: SparkSession, folder: str) -> DataFrame:
    """The junk dimension of sale flags."""
    return sale_flags(Extracts(spark, folder))


def account_keys(ex: Extracts) -> DataFrame:
    """Distinct (account_id, account_no) over every extract with its collision-free key."""
    return ex.accounts.select("account_id", "account_no").distinct().select(
        "account_id", "account_no", surrogate_key("account_no", "account_id").alias("account_sk"))


def surrogate_keys_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """A stable surrogate key per (account_no, account_id), nulls encoded so keys cannot collide."""
    return account_keys(Extracts(spark, folder))


def inferred_account_members(spark: SparkSession, folder: str) -> DataFrame:
    """Placeholder members for account ids that facts name before the account master does."""
    ex = Extracts(spark, folder)
    inv = ex.invoices.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.min("invoice_ts").alias("_t1"), F.count(F.lit(1)).alias("invoice_rows"))
    chg = ex.account_changes.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.min("changed_at").alias("_t2"), F.count(F.lit(1)).alias("change_rows"))
    known = ex.accounts.select("account_id").distinct()
    both = inv.join(chg, "account_id", "full").join(known, "account_id", "left_anti")
    return both.select(
        "account_id",
        F.least("_t1", "_t2").alias("first_seen"),
        F.coalesce("invoice_rows", F.lit(0)).cast("bigint").alias("invoice_rows"),
        F.coalesce("change_rows", F.lit(0)).cast("bigint").alias("change_rows"),
        surrogate_key(F.lit(None).cast("string"), F.col("account_id")).alias("account_sk"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

def _key_part_sql(expr: str) -> str:
    return f"CASE WHEN {expr} IS NULL THEN 'N' ELSE length(CAST({expr} AS VARCHAR)) || ':' || CAST({expr} AS VARCHAR) END"


ACCOUNT_KEYS_SQL = f"""
SELECT DISTINCT account_id, account_no,
       sha256({_key_part_sql('account_no')} || {_key_part_sql('account_id')}) AS account_sk
FROM accounts
"""

INFERRED_MEMBERS_SQL = f"""
WITH i AS (SELECT account_id, MIN(invoice_ts) AS t, COUNT(*) AS n FROM invoices WHERE account_id IS NOT NULL
           GROUP BY account_id),
c AS (SELECT account_id, MIN(changed_at) AS t, COUNT(*) AS n FROM account_changes WHERE account_id IS NOT NULL
      GROUP BY account_id),
u AS (SELECT COALESCE(i.account_id, c.account_id) AS account_id, least(i.t, c.t) AS first_seen,
             COALESCE(i.n, 0) AS invoice_rows, COALESCE(c.n, 0) AS change_rows
      FROM i FULL JOIN c ON i.account_id = c.account_id)
SELECT account_id, first_seen, invoice_rows, change_rows, sha256('N' || {_key_part_sql('account_id')}) AS account_sk
FROM u WHERE account_id NOT IN (SELECT account_id FROM accounts)
"""

SALE_FLAGS_SQL = f"""
WITH c AS (SELECT DISTINCT lower(trim(i.channel)) AS channel, lower(trim(i.payment_type)) AS payment_type, i.status,
                  l.is_promo, l.price_override
           FROM invoice_lines l JOIN invoices i ON l.invoice_id = i.invoice_id)
SELECT sha256({_key_part_sql('channel')} || {_key_part_sql('payment_type')} || {_key_part_sql('status')}
              || {_key_part_sql('is_promo')} || {_key_part_sql('price_override')}) AS flags_sk,
       channel, payment_type, status, is_promo, price_override
FROM c
"""

CATEGORY_PATHS_SQL = """
WITH RECURSIVE walk(category_id, cur, parent_id, names, visited) AS (
  SELECT category_id, category_id, parent_id, [trim(category_name)], [category_id] FROM categories
  UNION ALL
  SELECT w.category_id, c.category_id, c.parent_id, list_append(w.names, trim(c.category_name)),
         list_append(w.visited, c.category_id)
  FROM walk w JOIN categories c ON c.category_id = w.parent_id
  WHERE NOT list_contains(w.visited, c.category_id)),
deepest AS (SELECT DISTINCT ON (category_id) * FROM walk ORDER BY category_id, len(visited) DESC)
SELECT category_id,
       CASE WHEN parent_id IS NULL THEN 'ok'
            WHEN parent_id NOT IN (SELECT category_id FROM categories) THEN 'broken' ELSE 'cycle' END AS status,
       CASE WHEN parent_id IS NULL THEN cur END AS root_id,
       CASE WHEN parent_id IS NULL THEN len(visited) END AS depth,
       CASE WHEN parent_id IS NULL THEN array_to_string(list_reverse(names), ' > ') END AS path
FROM deepest
"""

_SQUASH = r"lower(regexp_replace(regexp_replace({x}, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))"

STORE_DIMENSION_SQL = f"""
SELECT sha256({_key_part_sql('s.store_id')}) AS store_sk, s.store_id, s.store_code, s.store_name,
       {_SQUASH.format(x='s.store_format')} AS store_format, s.district_id, d.district_code, d.district_name,
       {_SQUASH.format(x='d.area_name')} AS area_name, d.country_code, s.opened_on, s.closed_on
FROM stores s LEFT JOIN districts d ON s.district_id = d.district_id
UNION ALL
SELECT 'UNKNOWN', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
"""

PRODUCT_DIMENSION_SQL = f"""
WITH RECURSIVE walk(category_id, cur, parent_id, visited) AS (
  SELECT category_id, category_id, parent_id, [category_id] FROM categories
  UNION ALL
  SELECT w.category_id, c.category_id, c.parent_id, list_append(w.visited, c.category_id)
  FROM walk w JOIN categories c ON c.category_id = w.parent_id
  WHERE NOT list_contains(w.visited, c.category_id)),
top_of AS (SELECT w.category_id, w.cur AS top_category_id, trim(c.category_name) AS top_category_name
           FROM walk w JOIN categories c ON c.category_id = w.cur WHERE w.parent_id IS NULL),
p AS (SELECT DISTINCT ON (product_id) * FROM products ORDER BY product_id, updated_at DESC)
SELECT sha256({_key_part_sql('p.product_id')}) AS product_sk, p.product_id,
       upper(regexp_replace(p.sku, '^\\s+|\\s+$', '', 'g')) AS sku, p.product_name, p.brand, p.category_id,
       t.top_category_id, t.top_category_name, p.list_price, p.updated_at
FROM p LEFT JOIN top_of t ON p.category_id = t.category_id
UNION ALL
SELECT 'UNKNOWN', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
"""

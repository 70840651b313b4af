"""Publish the sales star schema: a fact that points at its dimensions by surrogate key only."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions import surrogate_key
from plumbline.functions.text import trim_ws
from plumbline.operators.history import as_of_join
from plumbline.operators.rows import latest_per_key, with_unknown_member
from plumbline.plans.accounts import ACCOUNT_HISTORY_CTES, TRACKED, account_history, distinct_changes
from plumbline.plans.core import distinct_invoices, sales_fact
from plumbline.plans.dimensions import product_dimension, sale_flags, store_dimension
from plumbline.plans.sales import SALES_FACT_CTES
from plumbline.session import new_run_dir
from plumbline.sources import Extracts

UNKNOWN = "UNKNOWN"
FLAGS = ("channel", "payment_type", "status", "is_promo", "price_override")
#: Each dimension and its key.
DIMENSIONS = {"product": "product_sk", "store": "store_sk", "account": "account_sk", "sale_flags": "flags_sk"}
PUBLISHED_COLUMNS = ["invoice_id", "line_no", "invoice_date", "sku", "brand", "store_code", "area_name", "account_id",
                     "segment", "channel", "payment_type", "status", "is_promo", "quantity", "line_amount_eur"]


class UnresolvedKeys(ValueError):
    """A published fact has keys that its dimension does not hold, or a dimension holds a key twice."""


def account_dimension(ex: Extracts) -> DataFrame:
    """Every account version with a key of its own, and the unknown member."""
    history = account_history(distinct_changes(ex, ("seq", "op", *TRACKED)))
    keyed = history.select(surrogate_key("account_id", F.unix_micros("valid_from")).alias("account_sk"), *history.columns)
    return with_unknown_member(keyed, "account_sk", UNKNOWN)


def _key_if(known: Column, key: Column) -> Column:
    return F.when(known, key).otherwise(F.lit(UNKNOWN))


def star_fact(ex: Extracts, accounts: DataFrame) -> DataFrame:
    """The rows of the sales fact with one surrogate key for each dimension.

    ``accounts`` is the account dimension.  The version is looked up once for each invoice.
    Rows are brought together by month before they get their keys, which are far longer than the ids.
    """
    versions = accounts.where(F.col("account_sk") != UNKNOWN)
    bought = distinct_invoices(ex).where(F.col("account_id").isNotNull()).select("invoice_id", "account_id", "invoice_ts")
    buyer = as_of_join(bought, versions, "account_id", "invoice_ts", [], prefix="at_").where(
        F.col("at_valid_from").isNotNull()).select("invoice_id", F.col("account_id").alias("buyer_id"), "at_valid_from")
    fact = sales_fact(ex, extra=("channel", "payment_type", "is_promo", "price_override"))
    rows = fact.join(buyer, "invoice_id", "left").select(
        "invoice_id", "line_no", "invoice_date", "invoice_month", F.when(F.col("product_known"), F.col("product_id")).alias("product_id"),
        F.when(F.col("store_known"), F.col("store_id")).alias("store_id"), "buyer_id", "at_valid_from", *FLAGS, "quantity",
        "line_amount_eur").hint("rebalance", "invoice_month")
    flags = [F.lower(trim_ws(c)) if c in ("channel", "payment_type") else F.col(c) for c in FLAGS]
    return rows.select(
        "invoice_id", "line_no", "invoice_date", "invoice_month",
        _key_if(F.col("product_id").isNotNull(), surrogate_key("product_id")).alias("product_sk"),
        _key_if(F.col("store_id").isNotNull(), surrogate_key("store_id")).alias("store_sk"),
        _key_if(F.col("buyer_id").isNotNull(), surrogate_key("buyer_id", F.unix_micros("at_valid_from"))).alias("account_sk"),
        surrogate_key(*flags).alias("flags_sk"), "quantity", "line_amount_eur")


def check_keys(fact: DataFrame, dimensions: dict[str, DataFrame]) -> None:
    """Raise ``UnresolvedKeys`` unless every fact key is held by exactly one member of its dimension."""
    for name, dimension in dimensions.items():
        key = DIMENSIONS[name]
        if not dimension.groupBy(key).count().where("count > 1").isEmpty():
            raise UnresolvedKeys(f"{name}: members share a key")
        if not fact.select(key).distinct().join(dimension, key, "left_anti").isEmpty():
            raise UnresolvedKeys(f"{name}: the fact has keys without a member")


def publish(ex: Extracts, path: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Write the fact, its dimensions and the lines without an invoice under ``path``; return what was written.

    The keys are hashes of business keys, so a rerun gives the same ones.
    """
    def written(df: DataFrame, name: str, *partitions: str) -> DataFrame:
        df.write.partitionBy(*partitions).option("compression", "zstd").parquet(os.path.join(path, name))
        return ex.spark.read.parquet(os.path.join(path, name))

    dimensions = {"product": written(product_dimension(ex), "product"), "store": written(store_dimension(ex), "store"),
                  "account": written(account_dimension(ex), "account"),
                  "sale_flags": written(with_unknown_member(sale_flags(ex), "flags_sk", UNKNOWN), "sale_flags")}
    fact = written(star_fact(ex, dimensions["account"]), "sales", "invoice_month")
    check_keys(fact, dimensions)
    # The few ids without an invoice are found first, so that the other lines need not be moved.
    missing = written(ex.invoice_lines.select("invoice_id").distinct().join(ex.invoices, "invoice_id", "left_anti"), "missing_invoices")
    lines = ex.invoice_lines.join(missing, "invoice_id", "left_semi")
    written(latest_per_key(lines, ["invoice_id", "line_no"], "loaded_at"), "lines_without_invoice")
    return fact, dimensions


def _key_bytes(key: str) -> Column:
    """A surrogate key as bytes, half as long as its text; none for the unknown member."""
    return F.coalesce(F.unhex(key), F.lit(b"")).alias(key)


def publish_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star schema, and read the sales back through its surrogate keys."""
    fact, dimensions = publish(Extracts(spark, folder), os.path.join(new_run_dir(spark, "star_schema"), "star"))
    # Small dimensions first: their keys are gone when the fact is moved for the large ones.
    attributes = {"store": ("store_code", "area_name"), "sale_flags": ("channel", "payment_type", "status", "is_promo"),
                  "account": ("account_id", "segment"), "product": ("sku", "brand")}
    keys = DIMENSIONS.values()
    fact = fact.select(*[_key_bytes(c) if c in keys else c for c in fact.columns])
    for name, columns in attributes.items():
        fact = fact.join(dimensions[name].select(_key_bytes(DIMENSIONS[name]), *columns), DIMENSIONS[name])
    return fact.select(*PUBLISHED_COLUMNS)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

PUBLISHED_SALES_SQL = "WITH " + ACCOUNT_HISTORY_CTES + "," + SALES_FACT_CTES + r""",
p AS (SELECT DISTINCT ON (product_id) * FROM products ORDER BY product_id, updated_at DESC),
s AS (SELECT s.store_id, s.store_code,
             lower(regexp_replace(regexp_replace(d.area_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS area_name
      FROM stores s LEFT JOIN districts d ON s.district_id = d.district_id)
SELECT f.invoice_id, f.line_no, f.invoice_date, upper(regexp_replace(p.sku, '^\s+|\s+$', '', 'g')) AS sku, p.brand,
       s.store_code, s.area_name, h.account_id, h.segment, lower(trim(i.channel)) AS channel,
       lower(trim(i.payment_type)) AS payment_type, f.status, l.is_promo, f.quantity, f.line_amount_eur
FROM fact f JOIN inv i ON f.invoice_id = i.invoice_id JOIN ln l ON l.invoice_id = f.invoice_id AND l.line_no = f.line_no
LEFT JOIN p ON f.product_id = p.product_id LEFT JOIN s ON f.store_id = s.store_id
LEFT JOIN hist h ON h.account_id = f.account_id AND h.valid_from <= f.invoice_ts
                 AND (h.valid_to IS NULL OR f.invoice_ts < h.valid_to)
"""

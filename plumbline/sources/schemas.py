"""Declared schemas of the raw extracts the warehouse receives.

Each schema is the column list and Spark type of one extract file, in file
order.  ``FILLED_COLUMNS`` lists, per extract, the columns the source promises
never to leave null; a row breaking that promise is quarantined by the loader.
"""

from __future__ import annotations

from pyspark.sql import types as T

_DDL = {
    "districts": "district_id int, district_code string, district_name string, area_name string, "
    "country_code string",
    "categories": "category_id int, parent_id int, category_name string",
    "fx_rates": "currency string, rate_date date, units_per_eur decimal(18,6), published_at timestamp",
    "stores": "store_id bigint, store_code string, store_name string, district_id int, store_format string, "
    "opened_on date, closed_on date, floor_sqm int",
    "products": "product_id bigint, sku string, product_name string, brand string, category_id int, "
    "unit_cost decimal(18,2), list_price decimal(18,2), description string, updated_at timestamp",
    "accounts": "account_id bigint, extract_date date, account_no string, full_name string, email string, "
    "phone string, segment string, "
    "address struct<line1: string, city: string, postcode: string, country_code: string>, "
    "signup_date string, credit_limit decimal(18,2), is_active boolean",
    "account_changes": "change_id bigint, account_id bigint, op string, changed_at timestamp, seq bigint, "
    "segment string, city string, email string, credit_limit decimal(18,2), ingested_at timestamp",
    "invoices": "invoice_id bigint, invoice_no string, store_id bigint, account_id bigint, invoice_ts timestamp, "
    "channel string, payment_type string, currency string, status string, freight_amount decimal(18,2), "
    "total_amount decimal(18,2), promo_codes array<string>, loaded_at timestamp",
    "invoice_lines": "invoice_id bigint, line_no int, product_id bigint, quantity int, unit_price decimal(18,2), "
    "discount_pct decimal(4,2), line_amount decimal(18,2), is_promo boolean, price_override boolean, "
    "return_reason string, loaded_at timestamp",
    "stock_moves": "move_id bigint, store_id bigint, product_id bigint, move_type string, quantity int, "
    "moved_at timestamp, received_at timestamp, source_ref string",
    "budget_targets": "store_id bigint, month_start date, category_id int, plan_version int, "
    "target_amount decimal(18,2), approved_by string",
    "match_reviews": "review_id bigint, account_id_a bigint, account_id_b bigint, is_same boolean, "
    "reviewed_at timestamp, reviewer string",
}

#: Declared schema of every raw extract as DDL, keyed by file name without extension.
EXTRACT_DDL: dict[str, str] = dict(_DDL)


def extract_schema(name: str) -> T.StructType:
    """The declared ``StructType`` of one extract (needs an active session to parse)."""
    return T.StructType.fromDDL(EXTRACT_DDL[name])

#: Columns each source promises to fill on every row.
FILLED_COLUMNS: dict[str, tuple[str, ...]] = {
    "districts": ("area_name", "district_code", "district_id", "district_name"),
    "categories": ("category_id", "category_name"),
    "fx_rates": ("currency", "published_at", "rate_date", "units_per_eur"),
    "stores": ("opened_on", "store_code", "store_format", "store_id", "store_name"),
    "products": ("brand", "list_price", "product_id", "product_name", "sku", "unit_cost", "updated_at"),
    "accounts": ("account_id", "account_no", "address", "extract_date", "full_name", "is_active"),
    "account_changes": ("account_id", "change_id", "changed_at", "ingested_at", "op", "seq"),
    "invoices": ("channel", "currency", "invoice_id", "invoice_no", "invoice_ts", "loaded_at",
                 "payment_type", "status", "total_amount"),
    "invoice_lines": ("invoice_id", "is_promo", "line_amount", "line_no", "loaded_at", "price_override",
                      "quantity", "unit_price"),
    "stock_moves": ("move_id", "move_type", "moved_at", "product_id", "quantity", "received_at", "store_id"),
    "budget_targets": ("category_id", "month_start", "plan_version", "store_id"),
    "match_reviews": ("account_id_a", "account_id_b", "is_same", "review_id", "reviewed_at", "reviewer"),
}

#: Extract names in load order (reference data first, then facts).
EXTRACT_NAMES: tuple[str, ...] = tuple(_DDL)

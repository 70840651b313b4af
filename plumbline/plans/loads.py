"""Loading jobs: typed extract loads with quarantine, the nightly audit table and incremental loads."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions import utc_date
from plumbline.operators.history import versions_from_changes
from plumbline.plans.accounts import HISTORY_COLUMNS, TRACKED, account_history, distinct_changes
from plumbline.plans.core import SALES_FACT_COLUMNS, sales_fact
from plumbline.plans.quality import expected_line_amount
from plumbline.plans.sales import SALES_FACT_CTES, read_sales_fact, write_sales_fact
from plumbline.session import checkpoint_dir, new_run_dir
from plumbline.sources import EXTRACT_NAMES, FILLED_COLUMNS, Extracts, read_extract
from plumbline.streaming.epochs import write_epoch

EPOCH = dt.date(1970, 1, 1)

#: Months of a backlog of sales that are rewritten side by side.
MONTHS_AT_ONCE = 8


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def load_extracts_to(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Load every extract with its declared schema into ``out``/tables, quarantining broken rows.

    A file whose columns or types differ from the declaration raises
    ``SchemaMismatch`` before anything is written.  A row is quarantined (to
    ``out``/quarantine) when a column its source promises to fill is null;
    every other row is written unchanged, repeats included.  Writes overwrite
    the same paths, so a rerun over the same files gives the same tables.
    Returns the rows of every source file, and those loaded and quarantined as
    counted from the written tables, so a lost row shows.
    """
    frames = {name: read_extract(spark, folder, name, check=True) for name in EXTRACT_NAMES}
    counts = []
    for name, df in frames.items():
        broken = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in FILLED_COLUMNS[name]])
        loaded_path = os.path.join(out, "tables", name)
        quarantine_path = os.path.join(out, "quarantine", name)
        df.where(~broken).write.mode("overwrite").parquet(loaded_path)
        df.where(broken).write.mode("overwrite").parquet(quarantine_path)
        sides = [df.select(F.lit(k).alias("_side")) for k, df in enumerate(
            (df, spark.read.parquet(loaded_path), spark.read.parquet(quarantine_path)))]
        counts.append(_union(sides).agg(*[F.count_if(F.col("_side") == k).alias(c) for k, c in enumerate(
            ("rows_read", "rows_loaded", "rows_quarantined"))]).select(
            F.lit(name).alias("table_name"), "rows_read", "rows_loaded", "rows_quarantined"))
    return _union(counts)


def load_raw_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and load every raw extract into typed tables with a quarantine side table."""
    return load_extracts_to(spark, folder, new_run_dir(spark, "load_raw_extracts"))


def audit_checks(ex: Extracts) -> DataFrame:
    """The warehouse's standard data-quality checks, one row each, computed in one plan."""
    lines, inv, stores = ex.invoice_lines, ex.invoices, ex.stores

    def one(df: DataFrame, check: str, table: str, rows: F.Column, violations: F.Column) -> DataFrame:
        return df.agg(rows.cast("bigint").alias("rows_checked"), violations.cast("bigint").alias("violations")).select(
            F.lit(check).alias("check_name"), F.lit(table).alias("table_name"), "rows_checked", "violations")

    def per_key(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))

    def flagged(df: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
        keys = parent.select(F.col(parent_col).alias("_k")).distinct().withColumn("_found", F.lit(True))
        return df.join(keys, df[col] == keys["_k"], "left").withColumn("_found", F.coalesce("_found", F.lit(False)))

    line_keys = per_key(lines, ["invoice_id", "line_no"])
    inv_keys = per_key(inv, ["invoice_id"])
    rows = F.count(F.lit(1))
    parts = [
        one(line_keys, "line_grain", "invoice_lines", F.sum("_n"), F.count_if(F.col("_n") > 1)),
        one(inv_keys, "invoice_grain", "invoices", F.sum("_n"), F.count_if(F.col("_n") > 1)),
        one(flagged(lines, "invoice_id", inv, "invoice_id"), "line_orphan", "invoice_lines", rows,
            F.count_if(~F.col("_found"))),
        one(flagged(inv, "invoice_id", lines, "invoice_id"), "invoice_no_lines", "invoices", rows,
            F.count_if(~F.col("_found"))),
        one(flagged(inv, "account_id", ex.accounts, "account_id"), "invoice_orphan_account", "invoices", rows,
            F.count_if(F.col("account_id").isNotNull() & ~F.col("_found"))),
        one(inv, "invoice_null_store", "invoices", rows, F.count_if(F.col("store_id").isNull())),
        one(flagged(stores, "district_id", ex.districts, "district_id"), "store_orphan_district", "stores", rows,
            F.count_if(F.col("district_id").isNotNull() & ~F.col("_found"))),
        one(lines, "line_amount_rule", "invoice_lines", rows,
            F.count_if(F.col("discount_pct").isNotNull() & (F.col("line_amount") != expected_line_amount(
                F.col("quantity"), F.col("unit_price"), F.col("discount_pct"))))),
    ]
    return _union(parts)


def nightly_audit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run all standard checks in one run and write one audit result table."""
    path = os.path.join(new_run_dir(spark, "nightly_audit_report"), "audit_results")
    audit_checks(Extracts(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- incremental history

def arrival_log(ex: Extracts, path: str) -> DataFrame:
    """Write the change log with each change once, in order of its UTC arrival day (``arrived``), and return it."""
    log = distinct_changes(ex).withColumn("arrived", utc_date("ingested_at"))
    log.repartitionByRange("arrived").sortWithinPartitions("arrived").write.parquet(path)
    return ex.spark.read.parquet(path)


def apply_arrival_day(log: DataFrame, day: dt.date, table: str) -> None:
    """Rebuild the accounts that changes of one arrival day touch, from all that had arrived by then.

    Only those accounts are written, in a folder of the day's own, so a rerun changes
    nothing and a late change repairs the versions it falls into.
    """
    touched = log.where(F.col("arrived") == F.lit(day)).select("account_id").distinct()
    so_far = log.where(F.col("arrived") <= F.lit(day)).drop("arrived").join(touched, "account_id", "left_semi")
    write_epoch(account_history(so_far), (day - EPOCH).days, table)


def apply_arrivals(log: DataFrame, table: str) -> None:
    """Apply the batches of all arrival days in the log, with what ``apply_arrival_day`` writes for each.

    A batch reads the log and not what other batches wrote, so the whole backlog is one job:
    an account's changes meet only the days on which that account had arrivals.
    """
    touched = log.select("account_id", F.col("arrived").alias("_day")).distinct()
    so_far = log.join(touched, "account_id").where(F.col("arrived") <= F.col("_day")).withColumn(
        "_batch", F.struct("account_id", F.unix_date("_day").alias("epoch")))
    versions = versions_from_changes(so_far, "_batch", "changed_at", "seq", TRACKED, op="op")
    versions.select("_batch.*", *[c for c in HISTORY_COLUMNS if c != "account_id"]).select(*HISTORY_COLUMNS, "epoch").hint(
        "rebalance", "epoch").write.mode("overwrite").partitionBy("epoch").parquet(table)


def history_after(log: DataFrame, day: dt.date, table: str) -> DataFrame:
    """The account history as it stood after the batch of ``day``."""
    last = log.where(F.col("arrived") <= F.lit(day)).groupBy("account_id").agg(F.unix_date(F.max("arrived")).alias("epoch"))
    return log.sparkSession.read.parquet(table).join(last, ["account_id", "epoch"]).select(*HISTORY_COLUMNS)


def incremental_history_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the account history current by one batch for every UTC day of arrivals; return the final table."""
    root = new_run_dir(spark, "incremental_history_rebuild")
    log, table = arrival_log(Extracts(spark, folder), f"{root}/log"), f"{root}/versions"
    apply_arrivals(log, table)
    return history_after(log, log.agg(F.max("arrived")).first()[0], table)


# ---------------------------------------------------------------- incremental sales load

def incremental_sales_load_to(ex: Extracts, fact_path: str) -> DataFrame:
    """Load the sales fact one arrival day of headers at a time; report months, totals and rewrites.

    Each batch takes the invoices that arrived that day, and rewrites every
    invoice_month they fall in from all invoices arrived so far (with all of
    their lines), by dynamic partition overwrite: months the day does not
    touch stay as they are, a late invoice lands in its own month, and a
    rerun of a batch changes nothing.  A line's fact row depends only on its
    invoice and the masters, so the fact is derived once and staged by month, in
    order of arrival; a batch reads only the months that it rewrites.  Months share
    no rows, so several are replayed at once, each through its batches in order.
    ``batches`` counts the batches that rewrote each month.
    """
    spark = ex.spark
    checkpoint_dir(spark)
    staged = os.path.join(new_run_dir(spark, "staged_sales"), "fact")
    load_day = utc_date("loaded_at")
    arrival = ex.invoices.select("invoice_id", load_day.alias("_arrived")).groupBy("invoice_id").agg(
        F.min("_arrived").alias("_arrived"))
    sales_fact(ex).join(arrival, "invoice_id").hint("rebalance", "invoice_month").sortWithinPartitions(
        "invoice_month", "_arrived").write.partitionBy("invoice_month").parquet(staged)
    fact = spark.read.parquet(staged)
    # Every invoice arriving on a day touches its month, with or without lines.
    touched = arrival.join(ex.invoices.select("invoice_id", F.trunc(utc_date("invoice_ts"), "month").alias(
        "invoice_month")), "invoice_id").select("_arrived", "invoice_month").distinct().checkpoint()
    days = defaultdict(list)
    for day, month in touched.where(F.col("invoice_month").isNotNull()).collect():
        days[month].append(day)

    def replay(month: dt.date) -> None:
        for day in sorted(days[month]):
            batch = fact.where((F.col("invoice_month") == F.lit(month)) & (F.col("_arrived") <= F.lit(day)))
            write_sales_fact(batch.drop("_arrived"), fact_path, cluster=False)

    with ThreadPoolExecutor(MONTHS_AT_ONCE) as pool:
        list(pool.map(replay, sorted(days)))
    rewrites = touched.groupBy("invoice_month").agg(F.count(F.lit(1)).alias("batches"))
    final = read_sales_fact(spark, fact_path).groupBy("invoice_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("line_amount_eur"), F.lit(0)).cast("decimal(28,2)").alias("amount_eur"))
    return final.join(rewrites, "invoice_month", "left").select(
        "invoice_month", "lines", "amount_eur", F.coalesce("batches", F.lit(0)).cast("bigint").alias("batches"))


def incremental_sales_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the sales fact day by day as headers arrive, rewriting only the months each day touches."""
    path = os.path.join(new_run_dir(spark, "incremental_sales_load"), "sales_fact")
    return incremental_sales_load_to(Extracts(spark, folder), path)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

AUDIT_CHECKS_SQL = """
SELECT 'line_grain' AS check_name, 'invoice_lines' AS table_name, (SELECT COUNT(*) FROM invoice_lines) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT invoice_id, line_no FROM invoice_lines GROUP BY ALL HAVING COUNT(*) > 1))
       AS violations
UNION ALL SELECT 'invoice_grain', 'invoices', (SELECT COUNT(*) FROM invoices),
       (SELECT COUNT(*) FROM (SELECT invoice_id FROM invoices GROUP BY ALL HAVING COUNT(*) > 1))
UNION ALL SELECT 'line_orphan', 'invoice_lines', (SELECT COUNT(*) FROM invoice_lines),
       (SELECT COUNT(*) FROM invoice_lines WHERE invoice_id NOT IN (SELECT invoice_id FROM invoices)
        OR invoice_id IS NULL)
UNION ALL SELECT 'invoice_no_lines', 'invoices', (SELECT COUNT(*) FROM invoices),
       (SELECT COUNT(*) FROM invoices WHERE invoice_id NOT IN (SELECT invoice_id FROM invoice_lines
        WHERE invoice_id IS NOT NULL) OR invoice_id IS NULL)
UNION ALL SELECT 'invoice_orphan_account', 'invoices', (SELECT COUNT(*) FROM invoices),
       (SELECT COUNT(*) FROM invoices WHERE account_id IS NOT NULL
        AND account_id NOT IN (SELECT account_id FROM accounts))
UNION ALL SELECT 'invoice_null_store', 'invoices', (SELECT COUNT(*) FROM invoices),
       (SELECT COUNT(*) FROM invoices WHERE store_id IS NULL)
UNION ALL SELECT 'store_orphan_district', 'stores', (SELECT COUNT(*) FROM stores),
       (SELECT COUNT(*) FROM stores WHERE district_id IS NOT NULL
        AND district_id NOT IN (SELECT district_id FROM districts))
UNION ALL SELECT 'line_amount_rule', 'invoice_lines', (SELECT COUNT(*) FROM invoice_lines),
       (SELECT COUNT(*) FROM invoice_lines WHERE discount_pct IS NOT NULL
        AND line_amount <> round(quantity * unit_price * (100 - discount_pct) * 0.01, 2))
"""

RAW_LOAD_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS rows_read, "
    f"COUNT(*) FILTER (WHERE NOT ({' OR '.join(f'{c} IS NULL' for c in cols)})) AS rows_loaded, "
    f"COUNT(*) FILTER (WHERE {' OR '.join(f'{c} IS NULL' for c in cols)}) AS rows_quarantined FROM {name}"
    for name, cols in FILLED_COLUMNS.items()
)

MONTHLY_LOAD_REPORT_SQL = f"""
WITH {SALES_FACT_CTES},
arr AS (SELECT invoice_id, MIN(CAST(loaded_at AT TIME ZONE 'UTC' AS DATE)) AS arrived FROM invoices GROUP BY invoice_id),
b AS (SELECT CAST(date_trunc('month', CAST(i.invoice_ts AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS invoice_month,
             COUNT(DISTINCT a.arrived) AS batches
      FROM invoices i JOIN arr a ON i.invoice_id = a.invoice_id GROUP BY 1),
t AS (SELECT invoice_month, COUNT(*) AS lines, COALESCE(SUM(line_amount_eur), 0) AS amount_eur FROM fact
      GROUP BY invoice_month)
SELECT t.invoice_month, t.lines, t.amount_eur, b.batches FROM t JOIN b ON t.invoice_month = b.invoice_month
"""

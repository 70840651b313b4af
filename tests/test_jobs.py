"""Warehouse jobs checked by their laws: grain, idempotence, equivalence with a full rebuild."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from decimal import Decimal

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from plumbline.plans import accounts, dimensions, loads, quality, sales
from plumbline.plans.core import in_euros, sales_fact
from plumbline.sources import EXTRACT_NAMES, Extracts, SchemaMismatch, read_extract


def test_deduplicated_lines_pass_the_grain_check(spark, sf001):
    once = sales.dedupe_invoice_lines(spark, sf001)
    assert quality.audit.grain_violations(once, ["invoice_id", "line_no"]).count() == 0
    twice = once.groupBy("invoice_id", "line_no").agg(F.max_by(F.struct(*once.columns), "loaded_at").alias("r"))
    assert twice.select("r.*").exceptAll(once).count() == 0


def test_dimensions_have_one_row_per_member_plus_unknown(spark, sf001):
    ex = Extracts(spark, sf001)
    prod = dimensions.build_product_dimension(spark, sf001)
    assert prod.count() == ex.products.select("product_id").distinct().count() + 1
    assert prod.select("product_sk").distinct().count() == prod.count()
    assert prod.where(F.col("product_sk") == "UNKNOWN").where(F.col("product_id").isNull()).count() == 1
    store = dimensions.build_store_dimension(spark, sf001)
    assert store.count() == ex.stores.select("store_id").distinct().count() + 1


def test_account_clusters_match_union_find(spark, sf001):
    keys = accounts.match_keys(Extracts(spark, sf001)).toPandas()
    parent: dict[int, int] = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for _, group in keys.groupby(["kind", "value"]):
        ids = sorted(set(group.account_id))
        for other in ids[1:]:
            ra, rb = find(ids[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps: dict[int, set[int]] = {}
    for v in parent:
        comps.setdefault(find(v), set()).add(v)
    want = {v: (min(c), len(c)) for c in comps.values() if len(c) > 1 for v in c}
    got = {r.account_id: (r.cluster_id, r.cluster_size) for r in accounts.account_clusters(spark, sf001).collect()}
    assert got == want


def test_type1_merge_is_idempotent(spark, sf001):
    ex = Extracts(spark, sf001)
    base = accounts.current_account_base(ex)
    once = accounts.merge_current_accounts(base, ex.account_changes)
    twice = accounts.merge_current_accounts(once.drop("source").withColumn("source", F.lit("extract")),
                                            ex.account_changes.unionByName(ex.account_changes))
    assert once.select("account_id", "segment", "city", "email", "credit_limit").exceptAll(
        twice.select("account_id", "segment", "city", "email", "credit_limit")).count() == 0
    assert once.count() == twice.count()


def test_incremental_history_equals_full_rebuild(spark, sf001):
    ex = Extracts(spark, sf001)
    root = tempfile.mkdtemp(prefix="plumbline-history-")
    log, table = loads.arrival_log(ex, f"{root}/log"), f"{root}/versions"
    days = [r.arrived for r in log.select("arrived").distinct().orderBy("arrived").limit(6).collect()]
    for day in [*days, days[2]]:  # one batch is run again
        loads.apply_arrival_day(log, day, table)
    for day in days:
        full = Counter(map(tuple, accounts.account_history(log.where(F.col("arrived") <= F.lit(day))).collect()))
        assert Counter(map(tuple, loads.history_after(log, day, table).collect())) == full


def test_amounts_are_rounded_once(spark):
    # The quotient is 0.01499999...; cut to six digits first, it would become 0.02.
    row = spark.sql("SELECT CAST(3 AS int) AS quantity, CAST(0.01 AS decimal(18,2)) AS cost, CAST(2.000001 AS decimal(18,6)) AS rate")
    got = row.select(in_euros(F.col("quantity") * F.col("cost"), F.col("rate"))).first()[0]
    assert got == Decimal("0.01")


def test_late_sales_have_a_rate(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="plumbline-july-")
    for name in EXTRACT_NAMES:
        rows = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        if name == "invoices":  # sales made up for the test: all in July 2026
            rows = rows.withColumn("invoice_ts", F.timestamp_micros(F.lit(1_782_950_400_000_000)))
        rows.write.parquet(os.path.join(folder, f"{name}.parquet"))
    fact = sales_fact(Extracts(spark, folder))
    assert fact.count() > 0 and fact.where("line_amount IS NOT NULL AND line_amount_eur IS NULL").count() == 0


def test_incremental_sales_load_ends_equal_to_the_full_load(spark, sf0001):
    # A delivery folder with only the first three weeks of invoice arrivals, built from the small tables.
    folder = tempfile.mkdtemp(prefix="plumbline-early-")
    for name in EXTRACT_NAMES:
        table = pq.read_table(os.path.join(sf0001, f"{name}.parquet"))
        if name == "invoices":
            first = pc.min(table["loaded_at"]).as_py()
            cutoff = first.replace(hour=0, minute=0, second=0, microsecond=0) + __import__("datetime").timedelta(21)
            table = table.filter(pc.less(table["loaded_at"], cutoff))
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    ex = Extracts(spark, folder)
    path = os.path.join(tempfile.mkdtemp(prefix="plumbline-inc-"), "fact")
    report = loads.incremental_sales_load_to(ex, path)
    loaded = Counter(tuple(r) for r in sales.read_sales_fact(spark, path).collect())
    full = Counter(tuple(r) for r in sales_fact(ex).collect())
    assert loaded == full
    assert report.agg(F.sum("lines")).first()[0] == sum(full.values())


def test_schema_mismatch_fails_the_load(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="plumbline-bad-")
    table = pq.read_table(os.path.join(sf0001, "stores.parquet"))
    table = table.set_column(table.schema.get_field_index("floor_sqm"), "floor_sqm",
                             pc.cast(table["floor_sqm"], "int64"))
    pq.write_table(table, os.path.join(folder, "stores.parquet"))
    try:
        read_extract(spark, folder, "stores")
    except SchemaMismatch:
        return
    raise AssertionError("a bigint floor_sqm must not load as int")


def test_raw_load_quarantines_and_reruns_identically(spark, sf0001):
    out = tempfile.mkdtemp(prefix="plumbline-load-")
    first = {r.table_name: tuple(r) for r in loads.load_extracts_to(spark, sf0001, out).collect()}
    again = {r.table_name: tuple(r) for r in loads.load_extracts_to(spark, sf0001, out).collect()}
    assert first == again
    for name, (_, read, loaded, quarantined) in first.items():
        assert read == loaded + quarantined
        assert read == spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).count()

"""Erasure leaves nothing to erase, and a golden record does not depend on the order of rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from plumbline.plans.people import erase_deleted, master_accounts, written_day
from plumbline.sources import Extracts


def test_erasing_the_written_tables_changes_nothing(spark, sf0001):
    root = tempfile.mkdtemp(prefix="plumbline-erase-")
    first = erase_deleted(Extracts(spark, sf0001), os.path.join(root, "one")).collect()
    assert sum(r.rows_removed for r in first) > 0 and sum(r.rows_anonymised for r in first) > 0
    again = erase_deleted(Extracts(spark, os.path.join(root, "one")), os.path.join(root, "two")).collect()
    assert [(r.rows_removed, r.rows_anonymised) for r in again] == [(0, 0)] * 4
    assert {r.table_name: r.rows_written for r in first} == {r.table_name: r.rows_read for r in again}
    total = F.sum("total_amount")
    assert Extracts(spark, sf0001).invoices.agg(total).first() == Extracts(spark, os.path.join(root, "two")).invoices.agg(total).first()


def test_each_field_is_chosen_on_its_own(spark):
    # Made-up people: the newest extract lacks a phone, and the name is written in two ways.
    rows = [(1, "2026-06-29", " Ann  Lee", "A@x.io", "+49 171", "Retail ", "31/12/2024"), (2, "2026-06-30", "Ann Lee", None, "", "vip", "2024-02-30"),
            (3, "2026-06-30", "Bo", "b@x.io", None, None, "")]
    accounts = spark.createDataFrame(rows, "account_id long, d string, full_name string, email string, phone string, segment string, signup_date string")
    accounts = accounts.withColumn("extract_date", F.col("d").cast("date"))
    people = spark.createDataFrame([(1, 1), (2, 1), (3, 3)], "account_id long, person_id long")
    got = sorted(tuple(map(str, r)) for r in master_accounts(accounts, people).collect())
    assert got == [("1", "2", "Ann Lee", "a@x.io", "49171", "vip", "2024-12-31"), ("3", "1", "Bo", "b@x.io", "None", "None", "None")]
    assert sorted(tuple(map(str, r)) for r in master_accounts(accounts.unionByName(accounts).orderBy(F.desc("account_id")), people).collect()) == got


def test_only_real_days_in_known_forms_are_read(spark):
    texts = ["2024-02-29", "29/02/2023", " 20240131 ", "2024-1-31", "1/2/2024", "", None, "soon"]
    days = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(written_day(F.col("t"))).collect()]
    assert [str(d) for d in days] == ["2024-02-29", "None", "2024-01-31", "None", "None", "None", "None", "None"]

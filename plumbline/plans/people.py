"""One record for each real person, and the erasure of those who have left."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions import digits_only, nfc
from plumbline.functions.text import trim_ws
from plumbline.operators.rows import latest_per_key
from plumbline.plans.accounts import account_clusters
from plumbline.session import new_run_dir
from plumbline.sources import Extracts

MASTER_COLUMNS = ["person_id", "accounts", "full_name", "email", "phone", "segment", "customer_since"]
#: The ways in which a signup day is written, and how its parts make a day in ISO form.
DAY_FORMS = ((r"^(\d{4})-(\d{2})-(\d{2})$", "$1-$2-$3"), (r"^(\d{2})/(\d{2})/(\d{4})$", "$3-$2-$1"), (r"^(\d{4})(\d{2})(\d{2})$", "$1-$2-$3"))


def written_day(text: Column) -> Column:
    """The calendar day that a text names in one of DAY_FORMS; null for all other text and impossible days."""
    text = trim_ws(text)
    return F.coalesce(*[F.when(text.rlike(form), F.regexp_replace(text, form, iso)) for form, iso in DAY_FORMS]).try_cast("date")


def master_accounts(accounts: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """The golden record of every person in ``crosswalk`` (account_id, person_id).

    Name, e-mail, phone and segment are each chosen on their own: the newest extract that has one,
    then the smallest account id, then the smallest value.  So row order and repeated rows change nothing.
    """
    tidy = accounts.select(
        "account_id", "extract_date", F.regexp_replace(trim_ws(nfc("full_name")), r"\s+", " ").alias("full_name"),
        F.lower(trim_ws(nfc("email"))).alias("email"), F.regexp_replace(digits_only("phone"), r"^0+", "").alias("phone"),
        F.lower(trim_ws("segment")).alias("segment"), written_day(F.col("signup_date")).alias("signed_up"))

    def best(value: str) -> Column:
        order = F.struct(-F.unix_date("extract_date"), F.col("account_id"), F.col(value))
        return F.min_by(value, F.when(F.length(value) > 0, order)).alias(value)

    return tidy.join(crosswalk, "account_id").groupBy("person_id").agg(
        F.count_distinct("account_id").alias("accounts"), *map(best, ("full_name", "email", "phone", "segment")),
        F.min("signed_up").alias("customer_since")).select(*MASTER_COLUMNS)


def build_master_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the customer master and the crosswalk from every account to its person, and return the master."""
    run = new_run_dir(spark, "build_master_accounts")
    master, crosswalk = os.path.join(run, "master_accounts"), os.path.join(run, "crosswalk")
    accounts = Extracts(spark, folder).accounts
    clusters = account_clusters(spark, folder).select("account_id", "cluster_id")
    accounts.select("account_id").distinct().join(clusters, "account_id", "left").select(
        "account_id", F.coalesce("cluster_id", "account_id").alias("person_id")).write.parquet(crosswalk)
    master_accounts(accounts, spark.read.parquet(crosswalk)).write.parquet(master)
    return spark.read.parquet(master)


class NotErased(ValueError):
    """A table still names an account that should be gone."""


def erase_deleted(ex: Extracts, path: str) -> DataFrame:
    """Write copies of the tables that hold personal data to ``path``, without the deleted accounts; count what changed.

    An account is deleted if its latest change is a deletion.  Its invoices stay, so that sales totals do
    too, but no longer name it.  The copies can be read like the extracts, and erasing them again changes nothing.
    """
    latest = latest_per_key(ex.account_changes.select("account_id", "op", "changed_at", "seq"), ["account_id"], ["changed_at", "seq"])
    latest.where("op = 'D'").select(F.col("account_id").alias("gone")).write.parquet(os.path.join(path, "deleted"))
    gone = ex.spark.read.parquet(os.path.join(path, "deleted"))
    named = {"accounts": ["account_id"], "account_changes": ["account_id"], "match_reviews": ["account_id_a", "account_id_b"],
             "invoices": ["account_id"]}
    rows = []
    for name, columns in named.items():
        table = kept = getattr(ex, name)
        if name == "invoices":
            kept = table.join(gone, table.account_id == gone.gone, "left").withColumn(
                "account_id", F.when(F.col("gone").isNull(), F.col("account_id"))).select(table.columns)
        else:
            for column in columns:
                kept = kept.join(gone, kept[column] == gone.gone, "left_anti")
        kept.write.parquet(os.path.join(path, f"{name}.parquet"))
        written = ex.spark.read.parquet(os.path.join(path, f"{name}.parquet"))
        for column in columns:
            if not written.join(gone, written[column] == gone.gone, "left_semi").isEmpty():
                raise NotErased(f"{name}.{column} still names a deleted account")
        count = [F.count("*"), F.count_if(F.col(columns[0]).isNull())]
        (before, nameless), (after, more) = table.agg(*count).first(), written.agg(*count).first()
        rows.append((name, before, before - after, more - nameless if name == "invoices" else 0, after))
    return ex.spark.createDataFrame(rows, "table_name string, rows_read long, rows_removed long, rows_anonymised long, rows_written long")


def erase_deleted_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Erase deleted accounts from copies of every table that names them."""
    return erase_deleted(Extracts(spark, folder), os.path.join(new_run_dir(spark, "erase_deleted_accounts"), "tables"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

ERASURE_SQL = """
WITH d AS (SELECT account_id FROM (SELECT DISTINCT ON (account_id) * FROM account_changes ORDER BY account_id, changed_at DESC, seq DESC)
           WHERE op = 'D'),
c AS (SELECT 'accounts' AS t, COUNT(*) AS n, COUNT(*) FILTER (WHERE account_id IN (FROM d)) AS r, 0 AS a FROM accounts
      UNION ALL SELECT 'account_changes', COUNT(*), COUNT(*) FILTER (WHERE account_id IN (FROM d)), 0 FROM account_changes
      UNION ALL SELECT 'match_reviews', COUNT(*), COUNT(*) FILTER (WHERE account_id_a IN (FROM d) OR account_id_b IN (FROM d)), 0
      FROM match_reviews
      UNION ALL SELECT 'invoices', COUNT(*), 0, COUNT(*) FILTER (WHERE account_id IN (FROM d)) FROM invoices)
SELECT t, n, r, a, n - r FROM c
"""

MASTER_ACCOUNTS_SQL = r"""
WITH RECURSIVE t AS (
  SELECT account_id, extract_date,
         regexp_replace(regexp_replace(nfc_normalize(full_name), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS full_name,
         lower(regexp_replace(nfc_normalize(email), '^\s+|\s+$', '', 'g')) AS email,
         ltrim(regexp_replace(phone, '[^0-9]', '', 'g'), '0') AS phone, lower(trim(segment)) AS segment, trim(signup_date) AS s
  FROM accounts),
k AS (SELECT DISTINCT account_id, 'email' AS kind, email AS v FROM t WHERE email <> ''
      UNION SELECT DISTINCT account_id, 'phone', phone FROM t WHERE phone <> ''),
reach(a, b) AS (SELECT DISTINCT account_id, account_id FROM accounts
                UNION SELECT r.a, y.account_id FROM reach r JOIN k x ON x.account_id = r.b JOIN k y ON x.kind = y.kind AND x.v = y.v),
person AS (SELECT a AS account_id, MIN(b) AS person_id FROM reach GROUP BY a)
SELECT person_id, COUNT(DISTINCT account_id),
       (list(full_name ORDER BY extract_date DESC, account_id, full_name) FILTER (full_name <> ''))[1],
       (list(email ORDER BY extract_date DESC, account_id, email) FILTER (email <> ''))[1],
       (list(phone ORDER BY extract_date DESC, account_id, phone) FILTER (phone <> ''))[1],
       (list(segment ORDER BY extract_date DESC, account_id, segment) FILTER (segment <> ''))[1],
       MIN(TRY_CAST(CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}') THEN s
                         WHEN regexp_full_match(s, '\d{2}/\d{2}/\d{4}') THEN s[7:10] || '-' || s[4:5] || '-' || s[1:2]
                         WHEN regexp_full_match(s, '\d{8}') THEN s[1:4] || '-' || s[5:6] || '-' || s[7:8] END AS DATE))
FROM t JOIN person USING (account_id) GROUP BY person_id
"""

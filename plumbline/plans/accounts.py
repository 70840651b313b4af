"""Account jobs: versioned history from the change feed, lookups at the time of sale,
extract diffs, type 1 merges and duplicate-person matching."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumbline.functions import canonical, digits_only, month_start, nfc, utc_date
from plumbline.functions.text import trim_ws
from plumbline.operators.graph import connected_components
from plumbline.operators.history import (
    as_of_join, diff_snapshots, first_per_key, neighbour, prefix_before, versions_from_changes,
)
from plumbline.operators.rows import latest_per_key
from plumbline.plans.core import distinct_invoices, sales_fact
from plumbline.plans.sales import SALES_FACT_CTES
from plumbline.session import new_run_dir
from plumbline.sources import Extracts

TRACKED = ("segment", "city", "email", "credit_limit")
HISTORY_COLUMNS = ["account_id", "valid_from", "valid_to", "is_current", *TRACKED]


def distinct_changes(ex: Extracts, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The change feed with each change_id once (its first delivery); ``columns`` narrows what is read."""
    changes = ex.account_changes
    if columns is not None:
        changes = changes.select("account_id", "change_id", "changed_at", "ingested_at", *columns)
    return first_per_key(changes, ["change_id"], "ingested_at")


def account_history(changes: DataFrame) -> DataFrame:
    """Type 2 account versions from (deduplicated) changes, in event-time order."""
    return versions_from_changes(changes, "account_id", "changed_at", "seq", TRACKED, op="op").select(
        *HISTORY_COLUMNS)


def write_history(history: DataFrame, path: str) -> DataFrame:
    history.write.mode("overwrite").parquet(path)
    return history.sparkSession.read.parquet(path).select(*HISTORY_COLUMNS)


def build_account_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the type 2 account dimension rebuilt from the whole change log, and return it."""
    ex = Extracts(spark, folder)
    path = os.path.join(new_run_dir(spark, "build_account_history"), "account_history")
    return write_history(account_history(distinct_changes(ex)), path)


def arrival_order_history_defects(spark: SparkSession, folder: str) -> DataFrame:
    """The overlaps, gaps and empty ranges a loader makes by versioning changes in arrival order."""
    c = distinct_changes(Extracts(spark, folder), ())
    c = c.withColumn("_arrival", F.struct("ingested_at", "change_id"))
    c = neighbour(c, "account_id", "_arrival", ["changed_at"], "_next", forward=True, bucket_of="ingested_at")
    naive = c.select("account_id", "change_id", "ingested_at", F.col("changed_at").alias("valid_from"),
                     F.col("_next.changed_at").alias("valid_to"))
    naive = naive.withColumn("_is_open", F.col("valid_to").isNull().cast("int")).withColumn("_one", F.lit(1))
    order = ["ingested_at", "change_id"]
    scored = prefix_before(naive, "account_id", order, "valid_to", "max", "_reach", "ingested_at")
    scored = prefix_before(scored, "account_id", order, "_is_open", "sum", "_open", "ingested_at")
    scored = prefix_before(scored, "account_id", order, "_one", "sum", "_earlier", "ingested_at")
    defect = (
        F.when(F.col("valid_to") <= F.col("valid_from"), "empty")
        .when((F.col("_earlier") > 0) & ((F.col("_open") > 0) | (F.col("valid_from") < F.col("_reach"))), "overlap")
        .when((F.col("_earlier") > 0) & (F.col("_open") == 0) & (F.col("valid_from") > F.col("_reach")), "gap")
    )
    return scored.select("account_id", "change_id", "valid_from", "valid_to", defect.alias("defect")).where(
        F.col("defect").isNotNull())


def change_feed_disorder(spark: SparkSession, folder: str) -> DataFrame:
    """Changes that arrived after a change of the same account with a later event position.

    ``overtaken_by`` is an inversion count.  Changes that nobody overtook form
    a sequence sorted both ways, so their contribution is a difference of two
    running counts; only the overtaken changes are compared pairwise, per
    account.  Running counts and maxima are computed per account and day.
    """
    c = distinct_changes(Extracts(spark, folder), ("seq",))
    arrival = ["ingested_at", "change_id"]
    c = c.withColumn("_pos", F.struct("changed_at", "seq"))
    c = prefix_before(c, "account_id", arrival, "_pos", "max", "_reach", "ingested_at")
    c = c.withColumn("_late", F.coalesce(F.col("_reach") > F.col("_pos"), F.lit(False)))
    c = c.withColumn("_in_order", (~F.col("_late")).cast("int"))
    c = prefix_before(c, "account_id", arrival, "_in_order", "sum", "_n_arr", "ingested_at")
    c = prefix_before(c, "account_id", ["changed_at", "seq"], "_in_order", "sum", "_n_pos", "changed_at")
    late = c.where("_late")
    a = late.select("account_id", "change_id", "ingested_at", "_pos")
    b = late.select("account_id", F.col("change_id").alias("_cid"), F.col("ingested_at").alias("_ing"),
                    F.col("_pos").alias("_pos2"))
    cross_late = a.join(b, "account_id").where(
        (F.struct("_ing", "_cid") < F.struct("ingested_at", "change_id")) & (F.col("_pos2") > F.col("_pos"))
    ).groupBy("change_id").agg(F.count(F.lit(1)).alias("_n_late"))
    return late.join(cross_late, "change_id", "left").select(
        "account_id", "change_id", "changed_at", "ingested_at",
        (F.col("_n_arr") - F.col("_n_pos") + F.coalesce("_n_late", F.lit(0))).cast("bigint").alias("overtaken_by"))


def versions_at_sale(ex: Extracts) -> DataFrame:
    """Each distinct invoice with the account version valid at invoice_ts and today's segment."""
    history = account_history(distinct_changes(ex))
    inv = distinct_invoices(ex).select("invoice_id", "account_id", "invoice_ts")
    # Walk-in sales have no account to look up.
    at = as_of_join(inv.where(F.col("account_id").isNotNull()), history, "account_id", "invoice_ts", ["segment", "city"], prefix="v_")
    at = at.unionByName(inv.where(F.col("account_id").isNull()), allowMissingColumns=True)
    current = history.where("is_current").select("account_id", F.col("segment").alias("current_segment"))
    return at.join(current, "account_id", "left").select(
        "invoice_id", "account_id", "invoice_ts", F.col("v_valid_from").alias("version_from"),
        F.col("v_segment").alias("segment_at_sale"), F.col("v_city").alias("city_at_sale"), "current_segment")


def account_version_at_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Attach to each invoice the account version valid at the moment of sale."""
    return versions_at_sale(Extracts(spark, folder))


def segment_revenue_as_of_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by segment at the time of sale against the same revenue restated by today's segment."""
    ex = Extracts(spark, folder)
    lines = sales_fact(ex, status="posted").select("invoice_id", "line_amount_eur")
    seg = versions_at_sale(ex).select("invoice_id", "segment_at_sale", "current_segment")
    # One sum for each pair of segments; only these few rows are then split into the two sides.
    j = lines.join(seg, "invoice_id", "left").groupBy("segment_at_sale", "current_segment").agg(F.sum("line_amount_eur").alias("_eur"))
    sides = j.select(F.inline(F.array(
        F.struct(F.col("segment_at_sale").alias("segment"), F.col("_eur").alias("_at"), F.lit(None).cast("decimal(28,2)").alias("_cur")),
        F.struct(F.col("current_segment").alias("segment"), F.lit(None).cast("decimal(28,2)").alias("_at"), F.col("_eur").alias("_cur")))))
    return sides.groupBy("segment").agg(
        F.coalesce(F.sum("_at"), F.lit(0)).cast("decimal(28,2)").alias("revenue_at_sale_eur"),
        F.coalesce(F.sum("_cur"), F.lit(0)).cast("decimal(28,2)").alias("revenue_current_eur"))


def latest_extracts(ex: Extracts) -> tuple[DataFrame, DataFrame]:
    """The accounts rows of the second-latest and the latest extract_date."""
    dates = [r[0] for r in ex.accounts.select("extract_date").distinct().orderBy(F.col("extract_date").desc())
             .limit(2).collect()]
    newest = dates[0]
    older = dates[1] if len(dates) > 1 else None
    acc = ex.accounts
    return acc.where(F.col("extract_date") == F.lit(older)), acc.where(F.col("extract_date") == F.lit(newest))


def diff_account_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Tag every account inserted, updated, deleted or ambiguous between the last two extracts."""
    ex = Extracts(spark, folder)
    old, new = latest_extracts(ex)
    compare = [c for c in ex.accounts.columns if c != "extract_date"]
    return diff_snapshots(old, new, "account_id", compare)


MERGED_COLUMNS = ["account_id", "account_no", "full_name", "segment", "city", "email", "credit_limit", "source"]


def merge_current_accounts(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Type 1 merge of the latest change per account into the base rows; deletes remove.

    ``base`` has one row per account_id with the merged columns; ``changes``
    is the change feed (redeliveries are harmless: the latest change wins).
    Applying the same feed twice gives the same table.
    """
    latest = latest_per_key(
        changes.select("account_id", "op", "changed_at", "seq", "segment", "city", "email", "credit_limit"),
        ["account_id"], ["changed_at", "seq"])
    j = base.join(latest.select("account_id", F.col("op").alias("_op"), *[F.col(c).alias(f"_c_{c}") for c in
                                                                        ("segment", "city", "email", "credit_limit")]),
                  "account_id", "full")
    j = j.where(F.col("_op").isNull() | (F.col("_op") != "D"))
    from_change = F.col("_op").isNotNull()
    return j.select(
        "account_id",
        "account_no",
        "full_name",
        *[F.when(from_change, F.col(f"_c_{c}")).otherwise(F.col(c)).alias(c)
          for c in ("segment", "city", "email", "credit_limit")],
        F.when(from_change, "change").otherwise("extract").alias("source"),
    )


def current_account_base(ex: Extracts) -> DataFrame:
    _, newest = latest_extracts(ex)
    rows = newest.select("account_id", "account_no", "full_name", "segment", F.col("address.city").alias("city"),
                         "email", "credit_limit")
    # An id delivered twice in one extract keeps one of its rows, chosen deterministically.
    one = rows.groupBy("account_id").agg(F.min(F.struct(*[c for c in rows.columns if c != "account_id"])).alias("_r"))
    return one.select("account_id", "_r.*").withColumn("source", F.lit("extract"))


def upsert_current_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the type 1 merge of the change feed into the latest extract, and return it."""
    ex = Extracts(spark, folder)
    merged = merge_current_accounts(current_account_base(ex), ex.account_changes).select(*MERGED_COLUMNS)
    path = os.path.join(new_run_dir(spark, "upsert_current_accounts"), "current_accounts")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*MERGED_COLUMNS)


def match_keys(ex: Extracts) -> DataFrame:
    """(account_id, kind, value) for every non-empty normalized e-mail and phone of any extract."""
    acc = ex.accounts
    email = F.lower(trim_ws(nfc("email")))
    phone = F.regexp_replace(digits_only("phone"), r"^0+", "")
    keys = acc.select("account_id", F.lit("email").alias("kind"), email.alias("value")).unionByName(
        acc.select("account_id", F.lit("phone").alias("kind"), phone.alias("value")))
    return keys.where(F.col("value").isNotNull() & (F.length("value") > 0)).distinct()


def account_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts linked by a shared normalized e-mail or phone, grouped into connected components.

    Each shared key links its accounts as a star around the smallest id (no
    pairs are enumerated), then components are found by large/small-star rounds.
    """
    keys = match_keys(Extracts(spark, folder))
    hub = keys.groupBy("kind", "value").agg(F.min("account_id").alias("_hub"))
    edges = keys.join(hub, ["kind", "value"]).where(F.col("account_id") != F.col("_hub")).select(
        F.col("account_id").alias("src"), F.col("_hub").alias("dst"))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("vertex").alias("account_id"), F.col("component").alias("cluster_id"), "cluster_size")


def account_match_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of accounts sharing a normalized e-mail or phone, with match features."""
    ex = Extracts(spark, folder)
    keys = match_keys(ex)
    a = keys.select(F.col("account_id").alias("account_id_a"), "kind", "value")
    b = keys.select(F.col("account_id").alias("account_id_b"), "kind", "value")
    pairs = a.join(b, ["kind", "value"]).where(F.col("account_id_a") < F.col("account_id_b")).groupBy(
        "account_id_a", "account_id_b").agg(
        F.max((F.col("kind") == "email").cast("int")).cast("boolean").alias("same_email"),
        F.max((F.col("kind") == "phone").cast("int")).cast("boolean").alias("same_phone"))
    names = ex.accounts.select("account_id", canonical("full_name").alias("_name")).distinct()
    na = names.select(F.col("account_id").alias("account_id_a"), "_name")
    nb = names.select(F.col("account_id").alias("account_id_b"), "_name")
    equal = pairs.select("account_id_a", "account_id_b").join(na, "account_id_a").join(
        nb, ["account_id_b", "_name"]).select("account_id_a", "account_id_b").distinct().withColumn(
        "name_equal", F.lit(True))
    return pairs.join(equal, ["account_id_a", "account_id_b"], "left").select(
        "account_id_a", "account_id_b", "same_email", "same_phone",
        F.coalesce("name_equal", F.lit(False)).alias("name_equal"))


def account_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cohorts by first posted purchase, with the accounts active in each later month."""
    inv = distinct_invoices(Extracts(spark, folder), "posted").where(F.col("account_id").isNotNull())
    active = inv.select("account_id", month_start(utc_date("invoice_ts")).alias("_m")).distinct()
    cohort = active.groupBy("account_id").agg(F.min("_m").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    j = active.join(cohort, "account_id").withColumn(
        "months_since", F.months_between("_m", "cohort_month").cast("int"))
    return j.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_accounts")).join(
        sizes, "cohort_month").select("cohort_month", "months_since", "active_accounts", "cohort_size")


def account_activity_drill_across(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and master-data activity per account, each fact aggregated before the join."""
    ex = Extracts(spark, folder)
    sales = sales_fact(ex, status="posted").where(F.col("account_id").isNotNull()).groupBy(
        "account_id").agg(F.count_distinct("invoice_id").alias("invoices"),
                          F.sum("line_amount_eur").cast("decimal(28,2)").alias("revenue_eur"))
    changes = distinct_changes(ex, ()).where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("changes"), F.max("changed_at").alias("last_changed_at"))
    return sales.join(changes, "account_id", "full").select(
        "account_id", "invoices", "revenue_eur", "changes", "last_changed_at")


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

#: Common table expressions deriving the type 2 account history; ``hist`` holds its rows.
ACCOUNT_HISTORY_CTES = """
chg AS (SELECT DISTINCT ON (change_id) * FROM account_changes ORDER BY change_id, ingested_at),
top AS (SELECT DISTINCT ON (account_id, changed_at) * FROM chg ORDER BY account_id, changed_at, seq DESC),
prv AS (SELECT *, lag(op) OVER w AS pop, lag(segment) OVER w AS ps, lag(city) OVER w AS pc,
               lag(email) OVER w AS pe, lag(credit_limit) OVER w AS pl
        FROM top WINDOW w AS (PARTITION BY account_id ORDER BY changed_at)),
bnd AS (SELECT *, (op <> 'D' AND (pop IS NULL OR pop = 'D' OR segment IS DISTINCT FROM ps
                   OR city IS DISTINCT FROM pc OR email IS DISTINCT FROM pe OR credit_limit IS DISTINCT FROM pl))
                  AS starts,
               (op = 'D' AND pop IS NOT NULL AND pop <> 'D') AS closes
        FROM prv),
ver AS (SELECT *, lead(changed_at) OVER (PARTITION BY account_id ORDER BY changed_at) AS vt
        FROM bnd WHERE starts OR closes),
hist AS (SELECT account_id, changed_at AS valid_from, vt AS valid_to, vt IS NULL AS is_current, segment, city,
                email, credit_limit
         FROM ver WHERE starts)
"""

ACCOUNT_HISTORY_SQL = f"WITH {ACCOUNT_HISTORY_CTES} SELECT * FROM hist"

VERSION_AT_SALE_SQL = f"""
WITH {ACCOUNT_HISTORY_CTES},
inv AS (SELECT DISTINCT ON (invoice_id) invoice_id, account_id, invoice_ts FROM invoices)
SELECT i.invoice_id, i.account_id, i.invoice_ts, h.valid_from AS version_from, h.segment AS segment_at_sale,
       h.city AS city_at_sale, c.segment AS current_segment
FROM inv i
LEFT JOIN hist h ON h.account_id = i.account_id AND h.valid_from <= i.invoice_ts
                 AND (h.valid_to IS NULL OR i.invoice_ts < h.valid_to)
LEFT JOIN hist c ON c.account_id = i.account_id AND c.is_current
"""

ARRIVAL_ORDER_DEFECTS_SQL = """
WITH c AS (SELECT DISTINCT ON (change_id) * FROM account_changes ORDER BY change_id, ingested_at),
n AS (SELECT account_id, change_id, changed_at AS vf,
             lead(changed_at) OVER (PARTITION BY account_id ORDER BY ingested_at, change_id) AS vt,
             ingested_at FROM c),
e AS (SELECT *, max(vt) OVER w AS reach, count(*) FILTER (WHERE vt IS NULL) OVER w AS open_before,
             count(*) OVER w AS earlier
      FROM n WINDOW w AS (PARTITION BY account_id ORDER BY ingested_at, change_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
d AS (SELECT account_id, change_id, vf AS valid_from, vt AS valid_to,
             CASE WHEN vt <= vf THEN 'empty'
                  WHEN earlier > 0 AND (open_before > 0 OR vf < reach) THEN 'overlap'
                  WHEN earlier > 0 AND open_before = 0 AND vf > reach THEN 'gap' END AS defect
      FROM e)
SELECT * FROM d WHERE defect IS NOT NULL
"""

CHANGE_DISORDER_SQL = """
WITH c AS (SELECT DISTINCT ON (change_id) * FROM account_changes ORDER BY change_id, ingested_at)
SELECT a.account_id, a.change_id, a.changed_at, a.ingested_at, COUNT(*) AS overtaken_by
FROM c a JOIN c b ON a.account_id = b.account_id
 AND (b.ingested_at < a.ingested_at OR (b.ingested_at = a.ingested_at AND b.change_id < a.change_id))
 AND (b.changed_at > a.changed_at OR (b.changed_at = a.changed_at AND b.seq > a.seq))
GROUP BY a.account_id, a.change_id, a.changed_at, a.ingested_at
"""

COHORT_RETENTION_SQL = """
WITH i AS (SELECT DISTINCT ON (invoice_id) * FROM invoices),
a AS (SELECT DISTINCT account_id, CAST(date_trunc('month', CAST(invoice_ts AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS m
      FROM i WHERE status = 'posted' AND account_id IS NOT NULL),
c AS (SELECT account_id, MIN(m) AS cohort_month FROM a GROUP BY account_id),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, a.m) AS INTEGER) AS months_since,
       COUNT(*) AS active_accounts, s.cohort_size
FROM a JOIN c USING (account_id) JOIN s USING (cohort_month)
GROUP BY ALL
"""

ACTIVITY_DRILL_ACROSS_SQL = "WITH " + SALES_FACT_CTES + """,
s AS (SELECT account_id, COUNT(DISTINCT invoice_id) AS invoices, SUM(line_amount_eur) AS revenue_eur
           FROM fact WHERE status = 'posted' AND account_id IS NOT NULL GROUP BY account_id),
c AS (SELECT account_id, COUNT(DISTINCT change_id) AS changes, MAX(changed_at) AS last_changed_at
      FROM account_changes WHERE account_id IS NOT NULL GROUP BY account_id)
SELECT COALESCE(s.account_id, c.account_id) AS account_id, s.invoices, s.revenue_eur, c.changes, c.last_changed_at
FROM s FULL JOIN c ON s.account_id = c.account_id
"""

SEGMENT_REVENUE_SQL = "WITH " + ACCOUNT_HISTORY_CTES + "," + SALES_FACT_CTES + """,
inv1 AS (SELECT DISTINCT ON (invoice_id) invoice_id, account_id, invoice_ts FROM invoices),
vas AS (SELECT i.invoice_id, h.segment AS segment_at_sale, c.segment AS current_segment
        FROM inv1 i
        LEFT JOIN hist h ON h.account_id = i.account_id AND h.valid_from <= i.invoice_ts
                         AND (h.valid_to IS NULL OR i.invoice_ts < h.valid_to)
        LEFT JOIN hist c ON c.account_id = i.account_id AND c.is_current),
l AS (SELECT f.line_amount_eur, v.segment_at_sale, v.current_segment
      FROM fact f LEFT JOIN vas v ON f.invoice_id = v.invoice_id WHERE f.status = 'posted'),
u AS (SELECT segment_at_sale AS segment, line_amount_eur AS a, NULL AS c FROM l
      UNION ALL SELECT current_segment, NULL, line_amount_eur FROM l)
SELECT segment, COALESCE(SUM(a), 0) AS revenue_at_sale_eur, COALESCE(SUM(c), 0) AS revenue_current_eur
FROM u GROUP BY segment
"""

MATCH_CANDIDATES_SQL = r"""
WITH k AS (
  SELECT DISTINCT account_id, 'email' AS kind, lower(regexp_replace(nfc_normalize(email), '^\s+|\s+$', '', 'g')) AS v
  FROM accounts
  UNION SELECT DISTINCT account_id, 'phone', ltrim(regexp_replace(phone, '[^0-9]', '', 'g'), '0') FROM accounts),
kk AS (SELECT * FROM k WHERE v IS NOT NULL AND v <> ''),
p AS (SELECT a.account_id AS account_id_a, b.account_id AS account_id_b, bool_or(a.kind = 'email') AS same_email,
             bool_or(a.kind = 'phone') AS same_phone
      FROM kk a JOIN kk b ON a.kind = b.kind AND a.v = b.v AND a.account_id < b.account_id GROUP BY ALL),
n AS (SELECT DISTINCT account_id,
             lower(regexp_replace(regexp_replace(nfc_normalize(full_name), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))
             AS nm FROM accounts)
SELECT p.*, EXISTS (SELECT 1 FROM n x JOIN n y ON x.nm = y.nm
                    WHERE x.account_id = p.account_id_a AND y.account_id = p.account_id_b) AS name_equal
FROM p
"""

CURRENT_ACCOUNTS_MERGE_SQL = """
WITH ld AS (SELECT MAX(extract_date) AS d FROM accounts),
base AS (SELECT DISTINCT ON (account_id) account_id, account_no, full_name, segment, address.city AS city, email,
                credit_limit
         FROM accounts WHERE extract_date = (SELECT d FROM ld)
         ORDER BY account_id, account_no NULLS FIRST, full_name NULLS FIRST, segment NULLS FIRST,
                  city NULLS FIRST, email NULLS FIRST, credit_limit NULLS FIRST),
ch AS (SELECT DISTINCT ON (account_id) account_id, op, segment, city, email, credit_limit
       FROM account_changes ORDER BY account_id, changed_at DESC, seq DESC),
j AS (SELECT COALESCE(b.account_id, c.account_id) AS account_id, b.account_no, b.full_name,
             CASE WHEN c.account_id IS NOT NULL THEN c.segment ELSE b.segment END AS segment,
             CASE WHEN c.account_id IS NOT NULL THEN c.city ELSE b.city END AS city,
             CASE WHEN c.account_id IS NOT NULL THEN c.email ELSE b.email END AS email,
             CASE WHEN c.account_id IS NOT NULL THEN c.credit_limit ELSE b.credit_limit END AS credit_limit,
             CASE WHEN c.account_id IS NOT NULL THEN 'change' ELSE 'extract' END AS source, c.op
      FROM base b FULL JOIN ch c ON b.account_id = c.account_id)
SELECT account_id, account_no, full_name, segment, city, email, credit_limit, source
FROM j WHERE op IS NULL OR op <> 'D'
"""

_EXTRACT_COMPARED = ("account_id", "account_no", "full_name", "email", "phone", "segment", "address", "signup_date",
                     "credit_limit", "is_active")

EXTRACT_DIFF_SQL = """
WITH dd AS (SELECT DISTINCT extract_date AS d FROM accounts),
nw AS (SELECT MAX(d) AS d FROM dd),
od AS (SELECT MAX(d) AS d FROM dd WHERE d < (SELECT d FROM nw)),
r AS (SELECT account_id, extract_date, {""" + ", ".join(f"'{c}': {c}" for c in _EXTRACT_COMPARED) + """} AS row
      FROM accounts),
o AS (SELECT account_id, COUNT(*) AS n, list(DISTINCT row ORDER BY row) AS rs, any_value(row) AS one FROM r
      WHERE extract_date = (SELECT d FROM od) GROUP BY account_id),
n AS (SELECT account_id, COUNT(*) AS n, list(DISTINCT row ORDER BY row) AS rs, any_value(row) AS one FROM r
      WHERE extract_date = (SELECT d FROM nw) GROUP BY account_id),
j AS (SELECT COALESCE(o.account_id, n.account_id) AS account_id, o.n AS no, n.n AS nn, o.rs AS ro, n.rs AS rn,
             o.one AS oo, n.one AS onw
      FROM o FULL JOIN n ON o.account_id = n.account_id),
c AS (SELECT *, CASE WHEN no IS NULL THEN 'insert' WHEN nn IS NULL THEN 'delete'
                     WHEN ro IS NOT DISTINCT FROM rn THEN NULL
                     WHEN no = 1 AND nn = 1 THEN 'update' ELSE 'ambiguous' END AS change FROM j)
SELECT account_id, change,
       CASE WHEN change = 'update' THEN list_filter([""" + ", ".join(
    f"CASE WHEN oo.{c} IS DISTINCT FROM onw.{c} THEN '{c}' END" for c in _EXTRACT_COMPARED) + """],
                                                     lambda x: x IS NOT NULL) END AS changed_columns
FROM c WHERE change IS NOT NULL
"""

"""Account history on two time axes: when it was true, and when the warehouse knew it."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumbline.operators.bitemporal import FOREVER, adjacent_over_time
from plumbline.operators.history import as_of_join, prefix_before
from plumbline.plans.accounts import TRACKED, account_history, distinct_changes
from plumbline.plans.core import distinct_invoices
from plumbline.session import new_run_dir
from plumbline.sources import Extracts

AS_KNOWN_COLUMNS = ["account_id", "valid_from", "valid_to", "known_from", "known_to", *TRACKED]


def _moment(micros: Column) -> Column:
    return F.when(micros != FOREVER, F.timestamp_micros(micros))


def effective_changes(changes: DataFrame) -> DataFrame:
    """Each change with the span in which it was the latest one known for its account and moment.

    Of the changes of an account at one ``changed_at``, the greatest ``seq`` that has arrived counts.
    """
    per = Window.partitionBy("account_id", "changed_at").orderBy("ingested_at", "seq")
    best = changes.withColumn("_best", F.max("seq").over(per.rowsBetween(Window.unboundedPreceding, -1))).where(
        F.col("_best").isNull() | (F.col("seq") > F.col("_best")))
    since = F.unix_micros("ingested_at")
    return best.select(
        F.col("account_id").alias("key"), F.unix_micros("changed_at").alias("position"), since.alias("since"),
        F.coalesce(F.lead(since).over(per), F.lit(FOREVER)).alias("until"),
        F.struct((F.col("op") == "D").alias("closed"), F.unix_micros("changed_at").alias("at"),
                 F.struct(*TRACKED).alias("held")).alias("item"))


def history_as_known(changes: DataFrame) -> DataFrame:
    """Every account version with the span in which the known history held exactly that version.

    ``changes`` holds each change once.  A change can start a version, end one or leave the
    open one as it is; which of these depends on the change before it, and so on what had
    arrived.  Neighbouring changes over time give the starts and ends, and neighbouring starts
    and ends give the versions.  Versions that touch in known time are joined in the end.
    """
    pairs = adjacent_over_time(effective_changes(changes)).where(F.col("right").isNotNull())
    was_open = F.coalesce(~F.col("left.closed"), F.lit(False))
    same = F.coalesce(F.col("left.held").eqNullSafe(F.col("right.held")), F.lit(False))
    turns = pairs.where(F.when(F.col("right.closed"), was_open).otherwise(~(was_open & same)))
    turns = turns.select("key", F.col("right.at").alias("position"), "since", "until", F.col("right").alias("item"))
    held = adjacent_over_time(turns).where(~F.col("left.closed")).select(
        F.col("key").alias("account_id"), F.col("left.at").alias("_from"), F.col("right.at").alias("_to"), "since",
        "until", F.col("left.held").alias("_held"))
    version = Window.partitionBy("account_id", "_from").orderBy("since")
    goes_on = ((F.lag("until").over(version) == F.col("since")) & F.lag("_held").over(version).eqNullSafe(F.col("_held"))
               & F.lag("_to").over(version).eqNullSafe(F.col("_to")))
    spans = held.withColumn("_new", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn(
        "_span", F.sum("_new").over(version))
    return spans.groupBy("account_id", "_from", "_span").agg(
        F.first("_to").alias("_to"), F.first("_held").alias("_held"), F.min("since").alias("_since"),
        F.max("until").alias("_until")).select(
        "account_id", F.timestamp_micros("_from").alias("valid_from"), F.timestamp_micros("_to").alias("valid_to"),
        F.timestamp_micros("_since").alias("known_from"), _moment(F.col("_until")).alias("known_to"), "_held.*")


def history_known_at(history: DataFrame, moment: Column) -> DataFrame:
    """The account history as a report run at ``moment`` saw it."""
    return history.where((F.col("known_from") <= moment) & (F.col("known_to").isNull() | (F.col("known_to") > moment)))


def account_history_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Write the account history on both time axes, so that any past report can be reproduced, and return it."""
    path = os.path.join(new_run_dir(spark, "account_history_as_known"), "account_history_as_known")
    changes = distinct_changes(Extracts(spark, folder), ("seq", "op", *TRACKED))
    history_as_known(changes).select(*AS_KNOWN_COLUMNS).write.parquet(path)
    return spark.read.parquet(path)


def changed_after_loading(invoices: DataFrame, changes: DataFrame) -> DataFrame:
    """The invoices that some change up to their sale reached too late: only these can have another version today."""
    moments = changes.groupBy("account_id", "changed_at").agg(F.max("ingested_at").alias("arrived"))
    moments = prefix_before(moments, "account_id", ["changed_at"], "arrived", "max", "earlier", "changed_at")
    latest = moments.select("account_id", F.col("changed_at").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"),
                            F.greatest("arrived", "earlier").alias("arrived"))
    return as_of_join(invoices, latest, "account_id", "invoice_ts", ["arrived"], prefix="last_").where(
        F.col("last_arrived") > F.col("loaded_at")).select(invoices.columns)


def sales_keyed_to_wrong_version(spark: SparkSession, folder: str) -> DataFrame:
    """Sales whose account version was another one when they were loaded than it is by all changes known today."""
    ex = Extracts(spark, folder)
    changes = distinct_changes(ex, ("seq", "op", *TRACKED))
    sold = distinct_invoices(ex).where(F.col("account_id").isNotNull()).select("invoice_id", "account_id", "invoice_ts", "loaded_at")
    now = as_of_join(changed_after_loading(sold, changes), account_history(changes), "account_id", "invoice_ts", list(TRACKED), prefix="correct_")
    then = history_as_known(changes).select(F.col("account_id").alias("_account"), *[F.col(c).alias(f"loaded_{c}") for c in AS_KNOWN_COLUMNS[1:]])
    held = ((F.col("loaded_valid_from") <= F.col("invoice_ts"))
            & (F.col("loaded_valid_to").isNull() | (F.col("loaded_valid_to") > F.col("invoice_ts")))
            & (F.col("loaded_known_from") <= F.col("loaded_at"))
            & (F.col("loaded_known_to").isNull() | (F.col("loaded_known_to") > F.col("loaded_at"))))
    both = now.join(then, (F.col("account_id") == F.col("_account")) & held, "left")
    loaded, correct = (F.struct(*[F.col(f"{side}_{c}").alias(c) for c in ("valid_from", *TRACKED)]) for side in ("loaded", "correct"))
    return both.where(~loaded.eqNullSafe(correct)).select(
        "invoice_id", "account_id", "loaded_valid_from", "loaded_segment", "correct_valid_from", "correct_segment")


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

#: The history is rebuilt for every moment at which something of the account arrived; runs of equal versions are joined.
HISTORY_AS_KNOWN_CTES = """
chg AS (SELECT DISTINCT ON (change_id) * FROM account_changes ORDER BY change_id, ingested_at),
seen AS (SELECT account_id, k, row_number() OVER w AS nr, lead(k) OVER w AS next_k
         FROM (SELECT DISTINCT account_id, ingested_at AS k FROM chg) WINDOW w AS (PARTITION BY account_id ORDER BY k)),
top AS (SELECT DISTINCT ON (c.account_id, nr, changed_at) c.*, nr, k, next_k
        FROM seen s JOIN chg c ON c.account_id = s.account_id AND c.ingested_at <= s.k
        ORDER BY c.account_id, nr, changed_at, seq DESC),
prv AS (SELECT *, lag(op) OVER w AS pop, lag({s: segment, c: city, e: email, l: credit_limit}) OVER w AS pv
        FROM top WINDOW w AS (PARTITION BY account_id, nr ORDER BY changed_at)),
bnd AS (SELECT *, lead(changed_at) OVER (PARTITION BY account_id, nr ORDER BY changed_at) AS vt
        FROM prv WHERE CASE WHEN op = 'D' THEN pop <> 'D' ELSE pop IS NULL OR pop = 'D'
                       OR pv IS DISTINCT FROM {s: segment, c: city, e: email, l: credit_limit} END),
ver AS (SELECT *, nr - row_number() OVER (PARTITION BY account_id, changed_at, vt, segment, city, email, credit_limit
                                          ORDER BY nr) AS run FROM bnd WHERE op <> 'D'),
known AS (SELECT account_id, changed_at AS valid_from, vt AS valid_to, MIN(k) AS known_from,
                 CASE WHEN bool_or(next_k IS NULL) THEN NULL ELSE MAX(next_k) END AS known_to, segment, city, email,
                 credit_limit
          FROM ver GROUP BY account_id, changed_at, vt, segment, city, email, credit_limit, run)
"""

HISTORY_AS_KNOWN_SQL = f"WITH {HISTORY_AS_KNOWN_CTES} SELECT * FROM known"

WRONG_VERSION_SQL = f"""
WITH {HISTORY_AS_KNOWN_CTES},
i AS (SELECT DISTINCT ON (invoice_id) * FROM invoices WHERE account_id IS NOT NULL),
v AS (SELECT invoice_id, i.account_id, a.valid_from AS lf, a.segment AS ls, b.valid_from AS cf, b.segment AS cs,
             {{a: a.city, b: a.email, c: a.credit_limit}} AS lv, {{a: b.city, b: b.email, c: b.credit_limit}} AS cv
      FROM i LEFT JOIN known a ON a.account_id = i.account_id AND a.valid_from <= invoice_ts AND (a.valid_to IS NULL OR a.valid_to > invoice_ts)
                              AND a.known_from <= loaded_at AND (a.known_to IS NULL OR a.known_to > loaded_at)
      LEFT JOIN known b ON b.account_id = i.account_id AND b.valid_from <= invoice_ts AND (b.valid_to IS NULL OR b.valid_to > invoice_ts)
                       AND b.known_to IS NULL)
SELECT invoice_id, account_id, lf, ls, cf, cs FROM v
WHERE lf IS DISTINCT FROM cf OR ls IS DISTINCT FROM cs OR lv IS DISTINCT FROM cv
"""

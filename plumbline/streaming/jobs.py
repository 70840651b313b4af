"""Streaming jobs over a landing folder where extract files arrive in arrival order.

Every job reads the folder with the extract's declared schema, keeps its progress and
state in a checkpoint folder, and writes through a sink that is exactly-once across
restarts: the Parquet file sink (its commit log ignores files of unfinished batches) or
``foreachBatch`` writes keyed by the batch id (a replayed batch rewrites its own folder).
Lateness rules are filters on arrival time, so they hold whatever the micro-batch size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plumbline.functions import whole_seconds_between
from plumbline.operators.rows import latest_per_key
from plumbline.plans.accounts import HISTORY_COLUMNS, TRACKED, account_history
from plumbline.sources import extract_schema
from plumbline.streaming.epochs import append_unseen, write_epoch
from plumbline.streaming.hourly import STORE_MOVES, STORE_SALES, apply_hourly_batch


def read_landing(spark: SparkSession, folder: str, extract: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of one extract as they land in ``folder``, oldest first."""
    reader = spark.readStream.schema(extract_schema(extract))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_available(query: StreamingQuery) -> None:
    """Block until a query started with ``availableNow`` has drained its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def apply_batches(stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand every micro-batch that is available now to ``apply`` with its id."""
    run_available(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
                  .trigger(availableNow=True).start())


# ---------------------------------------------------------------- appends

def append_to_folder(df: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Append a stream to a Parquet folder, draining what is available now."""
    return (df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start())


def stream_hourly_store_moves(spark: SparkSession, landing: str, root: str, checkpoint: str,
                              files_per_batch: int | None = None) -> None:
    """Load closed hourly store movements; ``hourly_totals`` reads them with STORE_MOVES."""
    apply_batches(read_landing(spark, landing, "stock_moves", files_per_batch),
                  lambda batch, epoch_id: apply_hourly_batch(batch, epoch_id, root, STORE_MOVES), checkpoint)


def stream_hourly_sales(spark: SparkSession, landing: str, root: str, checkpoint: str,
                        files_per_batch: int | None = None) -> None:
    """Load closed hourly sales by sale time; ``hourly_totals`` reads them with STORE_SALES."""
    apply_batches(read_landing(spark, landing, "invoices", files_per_batch),
                  lambda batch, epoch_id: apply_hourly_batch(batch, epoch_id, root, STORE_SALES), checkpoint)


def stream_distinct_invoices(spark: SparkSession, landing: str, table: str, checkpoint: str,
                             files_per_batch: int | None = None) -> None:
    """Append each invoice header once, however late it comes; redelivered copies are dropped."""
    apply_batches(read_landing(spark, landing, "invoices", files_per_batch),
                  lambda batch, epoch_id: append_unseen(batch, epoch_id, table, "invoice_id", "loaded_at"), checkpoint)


def late_moves(moves: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Every delivered move that arrived more than ``lateness_seconds`` after it happened."""
    lag_us = F.unix_micros("received_at") - F.unix_micros("moved_at")
    return moves.where(lag_us > F.lit(lateness_seconds * 1_000_000)).select(
        "move_id", "store_id", "moved_at", "received_at",
        whole_seconds_between("moved_at", "received_at").alias("lag_seconds"))


def stream_quarantine_late_moves(spark: SparkSession, landing: str, out: str, checkpoint: str,
                                 files_per_batch: int | None = None) -> None:
    """Divert moves arriving more than an hour late to a side folder for repair."""
    run_available(append_to_folder(late_moves(read_landing(spark, landing, "stock_moves", files_per_batch)),
                                   out, checkpoint))


# ---------------------------------------------------------------- upserts (merge on read)

def apply_stock_batch(batch: DataFrame, epoch_id: int, table: str) -> None:
    """Log the moves of one batch that are new, and write the running totals of the stocks they change.

    The log of distinct moves lies beside the table, in ``<table>_moves``, so nothing has to be
    held in memory between batches.
    """
    spark, log = batch.sparkSession, f"{table}_moves"
    moves = batch.select("move_id", "store_id", "product_id", "quantity", "moved_at", F.lit(False).alias("logged"))
    if epoch_id:
        known = spark.read.parquet(log).where(F.col("epoch") < epoch_id).select("move_id", F.lit(True).alias("logged"))
        moves = moves.unionByName(known, allowMissingColumns=True)
    new = moves.groupBy("move_id").agg(*[F.first(c).alias(c) for c in ("store_id", "product_id", "quantity", "moved_at")],
                                       F.max("logged").alias("logged")).where("NOT logged")
    write_epoch(new.drop("logged"), epoch_id, log)
    totals = spark.read.parquet(log).where(F.col("epoch") <= epoch_id).groupBy("store_id", "product_id").agg(
        F.sum("quantity").cast("bigint").alias("on_hand"), F.count(F.lit(1)).alias("moves"),
        F.max("moved_at").alias("last_moved_at"), F.max("epoch").alias("changed"))
    write_epoch(totals.where(F.col("changed") == epoch_id).drop("changed"), epoch_id, table)


def stream_running_stock(spark: SparkSession, landing: str, table: str, checkpoint: str,
                         files_per_batch: int | None = None) -> None:
    """Running on-hand, move count and last move time per store and product, each move counted once."""
    apply_batches(read_landing(spark, landing, "stock_moves", files_per_batch),
                  lambda batch, epoch_id: apply_stock_batch(batch, epoch_id, table), checkpoint)


def latest_account_changes(changes: DataFrame) -> DataFrame:
    """Per account, the change with the greatest (changed_at, seq); redeliveries change nothing."""
    return latest_per_key(changes.select("account_id", "op", *TRACKED, "changed_at", "seq"), ["account_id"], ["changed_at", "seq"])


def stream_current_accounts(spark: SparkSession, landing: str, table: str, checkpoint: str,
                            files_per_batch: int | None = None) -> None:
    """Upsert the latest change of each account in every batch; ``current_accounts`` merges them."""
    apply_batches(read_landing(spark, landing, "account_changes", files_per_batch),
                  lambda batch, epoch_id: write_epoch(latest_account_changes(batch), epoch_id, table), checkpoint)


def current_accounts(spark: SparkSession, table: str) -> DataFrame:
    """The type 1 account table: latest change per account, deleted accounts left out."""
    return latest_account_changes(spark.read.parquet(table)).where(F.col("op") != "D").select(
        "account_id", *TRACKED, F.col("changed_at").alias("last_changed_at"))


# ---------------------------------------------------------------- history repaired per micro-batch

def apply_history_batch(batch: DataFrame, epoch_id: int, root: str) -> None:
    """Log one batch of changes and rebuild the accounts it touches from their whole log."""
    write_epoch(batch.dropDuplicates(["change_id"]), epoch_id, f"{root}/log")
    log = batch.sparkSession.read.parquet(f"{root}/log").where(F.col("epoch") <= epoch_id)
    touched = log.where(F.col("epoch") == epoch_id).select("account_id").distinct()
    rebuilt = account_history(log.drop("epoch").join(touched, "account_id", "left_semi").dropDuplicates(["change_id"]))
    write_epoch(rebuilt, epoch_id, f"{root}/versions")


def stream_account_history(spark: SparkSession, landing: str, root: str, checkpoint: str,
                           files_per_batch: int | None = None) -> None:
    """Maintain the type 2 account history from the change stream; late changes repair their versions."""
    apply_batches(read_landing(spark, landing, "account_changes", files_per_batch),
                  lambda batch, epoch_id: apply_history_batch(batch, epoch_id, root), checkpoint)


def account_history_table(spark: SparkSession, root: str) -> DataFrame:
    """Current history: each account's versions from the latest batch that rebuilt it."""
    last = spark.read.parquet(f"{root}/log").groupBy("account_id").agg(F.max("epoch").alias("epoch"))
    versions = spark.read.parquet(f"{root}/versions")
    return versions.join(last, ["account_id", "epoch"]).select(*HISTORY_COLUMNS)

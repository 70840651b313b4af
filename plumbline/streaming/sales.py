"""Join invoice headers and invoice lines that both arrive as streams, in any order.

Every line that arrives is written with what is known of its invoice.  A line without one
waits in the table, for as long as it takes, and is written again when the header comes.
Readers take the latest row of each line, so corrections replace what they correct, while
redeliveries and replayed batches change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.operators.rows import latest_per_key
from plumbline.streaming.epochs import append_unseen, write_epoch
from plumbline.streaming.jobs import apply_batches, read_landing

HEADER = ("store_id", "account_id", "invoice_ts", "currency", "status")
LINE = ("product_id", "quantity", "line_amount")
KEY = ("invoice_id", "line_no")


def arrivals(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Both streams as one: an invoice row has no ``line_no``."""
    return invoices.select("invoice_id", *HEADER, "loaded_at").unionByName(
        lines.select(*KEY, *LINE, "loaded_at"), allowMissingColumns=True)


def apply_sales_batch(batch: DataFrame, epoch_id: int, table: str) -> None:
    """Write the lines of one batch, and those that waited for an invoice in it.

    The invoices that have come are kept beside the table, in ``<table>_invoices``.
    """
    spark = batch.sparkSession
    append_unseen(batch.where("line_no IS NULL").select("invoice_id", *HEADER, "loaded_at"), epoch_id, f"{table}_invoices",
                  "invoice_id", "loaded_at")
    heads = spark.read.parquet(f"{table}_invoices").where(F.col("epoch") <= epoch_id).withColumn("has_invoice", F.lit(True))
    lines = batch.where("line_no IS NOT NULL").select(*KEY, *LINE, "loaded_at")
    out = lines.join(heads.drop("loaded_at", "epoch"), "invoice_id", "left").withColumn("has_invoice", F.col("has_invoice").isNotNull())
    if epoch_id:
        waiting = spark.read.parquet(table).where((F.col("epoch") < epoch_id) & ~F.col("has_invoice")).select(*KEY, *LINE, "loaded_at")
        out = out.unionByName(waiting.join(heads.where(F.col("epoch") == epoch_id).drop("loaded_at", "epoch"), "invoice_id"))
    write_epoch(out, epoch_id, table)


def stream_sales_lines(spark: SparkSession, invoice_landing: str, line_landing: str, table: str, checkpoint: str,
                       files_per_batch: int | None = None) -> None:
    """Load the lines that have arrived, with their invoice where it has arrived too."""
    rows = arrivals(read_landing(spark, invoice_landing, "invoices", files_per_batch),
                    read_landing(spark, line_landing, "invoice_lines", files_per_batch))
    apply_batches(rows, lambda batch, epoch_id: apply_sales_batch(batch, epoch_id, table), checkpoint)


def _latest(spark: SparkSession, table: str) -> DataFrame:
    """One row for each line: its latest correction, with the invoice once that has come."""
    return latest_per_key(spark.read.parquet(table).drop("epoch"), KEY, ["loaded_at", "has_invoice"])


def sales_lines_table(spark: SparkSession, table: str) -> DataFrame:
    """The loaded sales lines, one row for each invoice and line number."""
    return _latest(spark, table).where("has_invoice").select(*KEY, *HEADER, *LINE, "loaded_at")


def write_waiting_lines(spark: SparkSession, table: str, path: str) -> DataFrame:
    """List the lines whose invoice has not come yet in a table at ``path``, and return it."""
    _latest(spark, table).where("NOT has_invoice").select(*KEY, *LINE, "loaded_at").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)

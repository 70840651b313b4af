"""Hourly totals from a stream, written once their hour is closed.

Rows wait in a table on shared storage.  The clock is the latest arrival, never an event
time, so a future-dated row closes no hour early.  A row counts if it arrived within the
allowed lateness after its hour ended.  If files come out of order and a row that counts
turns up after its hour was written, the hour is written again; readers take the newest
write.  All writes are keyed by the batch id, so a replayed batch changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions import hour_start
from plumbline.streaming.epochs import read_latest, write_epoch

HOUR = 3_600_000_000  # microseconds


@dataclass(frozen=True)
class HourlyTotals:
    """What to add up: ``event`` and ``arrival`` name timestamps, ``row_id`` counts once per hour."""

    event: str
    arrival: str
    row_id: str
    keys: tuple[str, ...]
    inputs: tuple[str, ...]
    totals: tuple[str, ...]


STORE_MOVES = HourlyTotals("moved_at", "received_at", "move_id", ("store_id",), ("quantity",),
                           ("count(*) AS moves", "CAST(sum(quantity) AS bigint) AS net_quantity"))
STORE_SALES = HourlyTotals("invoice_ts", "loaded_at", "invoice_id", ("store_id", "currency"), ("total_amount",),
                           ("count(*) AS invoices", "CAST(sum(total_amount) AS decimal(28,2)) AS total_amount"))


def apply_hourly_batch(batch: DataFrame, epoch_id: int, root: str, spec: HourlyTotals, lateness: int = HOUR,
                       slack: int = 2 * HOUR) -> None:
    """Keep the rows of one micro-batch, and write the hours that ended ``slack`` before its latest arrival."""
    spark = batch.sparkSession
    hour_end = F.unix_micros(hour_start(spec.event)) + HOUR
    write_epoch(batch.select(spec.row_id, *spec.keys, *spec.inputs, hour_end.alias("hour_end"),
                             F.unix_micros(spec.arrival).alias("arrived")), epoch_id, f"{root}/rows")
    rows = spark.read.parquet(f"{root}/rows").where(F.col("epoch") <= epoch_id)
    own = rows.where(F.col("epoch") == epoch_id)
    write_epoch(own.agg(F.max("arrived").alias("clock")), epoch_id, f"{root}/clock")
    clock = spark.read.parquet(f"{root}/clock")
    before, now = clock.agg(F.max(F.when(F.col("epoch") < epoch_id, F.col("clock"))),
                            F.max(F.when(F.col("epoch") <= epoch_id, F.col("clock")))).first()
    in_time = F.col("arrived") <= F.col("hour_end") + lateness
    due = F.col("hour_end") <= (now or 0) - slack
    if before is not None:
        written = F.col("hour_end") <= before - slack
        again = [r[0] for r in own.where(in_time & written).select("hour_end").distinct().collect()]
        due = due & (~written | F.col("hour_end").isin(again))
    counted = rows.where(in_time & due).dropDuplicates([spec.row_id, "hour_end"])
    write_epoch(counted.groupBy("hour_end", *spec.keys).agg(*map(F.expr, spec.totals)), epoch_id, f"{root}/hours")


def hourly_totals(spark: SparkSession, root: str, spec: HourlyTotals) -> DataFrame:
    """The closed hours: window_start, window_end, the keys and the totals."""
    hours = read_latest(spark, f"{root}/hours", ["hour_end", *spec.keys])
    return hours.select(F.timestamp_micros(F.col("hour_end") - HOUR).alias("window_start"),
                        F.timestamp_micros("hour_end").alias("window_end"), *[c for c in hours.columns if c != "hour_end"])

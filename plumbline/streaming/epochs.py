"""Tables written one micro-batch at a time, each batch in a folder named for its id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_epoch(batch: DataFrame, epoch_id: int, table: str) -> None:
    """Write one micro-batch as partition ``epoch=<id>``; a replayed batch replaces its own partition."""
    batch.write.mode("overwrite").parquet(f"{table}/epoch={epoch_id}")


def read_latest(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """Current rows of an epoch table: per key, the row of the latest epoch that wrote it.

    An epoch holds a key once, so each column can be taken by itself, which spares Spark a sort.
    """
    rows = spark.read.parquet(table)
    values = [c for c in rows.columns if c not in (*keys, "epoch")]
    return rows.groupBy(*keys).agg(*[F.max_by(c, "epoch").alias(c) for c in values]).select(
        *[c for c in rows.columns if c != "epoch"])


def append_unseen(batch: DataFrame, epoch_id: int, table: str, key: str, arrival: str) -> None:
    """Append the rows whose ``key`` the table does not hold yet.

    Copies of a row share their ``arrival``, so only written rows from the batch's span of
    arrivals are compared; Parquet statistics skip the others.  Nothing is too late.
    """
    new = batch.dropDuplicates([key])
    first, last = batch.agg(F.min(F.unix_micros(arrival)), F.max(F.unix_micros(arrival))).first()
    if epoch_id and first is not None:
        written = batch.sparkSession.read.parquet(table).where(
            (F.col("epoch") < epoch_id)
            & F.col(arrival).between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last))))
        new = new.join(written.select(key), key, "left_anti")
    write_epoch(new.select(*batch.columns), epoch_id, table)

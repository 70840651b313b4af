"""Helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.session import checkpoint_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(doc_id: Column | str, folds: int) -> Column:
    """Deal documents into ``folds`` groups by the CRC-32 of their id as text."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the session's shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()

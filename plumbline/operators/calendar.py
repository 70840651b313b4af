"""A date dimension generated by Spark: one row per calendar day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def date_dimension(spark: SparkSession, start: dt.date, end: dt.date, fiscal_start_month: int = 1) -> DataFrame:
    """One row per day from ``start`` to ``end`` (both included).

    Columns: ``date_key`` (yyyymmdd), ``day_date``, ISO ``weekday`` (Monday 1),
    ISO ``iso_week`` and ``iso_year``, ``month``, ``quarter``, ``year`` and
    ``fiscal_year``, named for the calendar year in which it ends.
    """
    days = (end - start).days + 1
    d = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("day_date"))
    month = F.month("day_date")
    fiscal = F.year("day_date") + (F.lit(1) if fiscal_start_month > 1 else F.lit(0)) * (
        month >= F.lit(fiscal_start_month)).cast("int")
    return d.select(
        F.date_format("day_date", "yyyyMMdd").cast("int").alias("date_key"),
        "day_date",
        (F.weekday("day_date") + 1).alias("weekday"),
        F.weekofyear("day_date").alias("iso_week"),
        F.expr("extract(YEAROFWEEK FROM day_date)").cast("int").alias("iso_year"),
        month.alias("month"),
        F.quarter("day_date").alias("quarter"),
        F.year("day_date").alias("year"),
        fiscal.cast("int").alias("fiscal_year"),
    )

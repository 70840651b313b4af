"""Typed reads of the raw extracts.

``read_extract`` compares the file's own schema with the declared one and fails
on any difference in column names, order or types instead of casting silently.
Parquet footers carry the schema, so the check costs no scan.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from plumbline.sources.schemas import EXTRACT_DDL, extract_schema


class SchemaMismatch(ValueError):
    """An extract file does not carry its declared columns and types."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def extract_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_extract(spark: SparkSession, folder: str, name: str, check: bool = True) -> DataFrame:
    """Read one extract, optionally failing when its schema differs from the declaration."""
    df = spark.read.parquet(extract_path(folder, name))
    if not check or name not in EXTRACT_DDL:
        return df
    declared = extract_schema(name)
    if _shape(df.schema) != _shape(declared):
        raise SchemaMismatch(
            f"{name}: file has {_shape(df.schema)}, declared {_shape(declared)}"
        )
    return df


class Extracts:
    """Lazy access to the extracts of one delivery folder.

    Attributes are the extract names; each is read once per ``Extracts`` object,
    so a job that uses a table in several branches shares one scan node and
    Spark can reuse its exchanges.
    """

    def __init__(self, spark: SparkSession, folder: str, check: bool = True):
        self.spark = spark
        self.folder = folder
        self.check = check

    def table(self, name: str) -> DataFrame:
        return read_extract(self.spark, self.folder, name, self.check)

    @cached_property
    def districts(self) -> DataFrame:
        return self.table("districts")

    @cached_property
    def categories(self) -> DataFrame:
        return self.table("categories")

    @cached_property
    def fx_rates(self) -> DataFrame:
        return self.table("fx_rates")

    @cached_property
    def stores(self) -> DataFrame:
        return self.table("stores")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @cached_property
    def account_changes(self) -> DataFrame:
        return self.table("account_changes")

    @cached_property
    def invoices(self) -> DataFrame:
        return self.table("invoices")

    @cached_property
    def invoice_lines(self) -> DataFrame:
        return self.table("invoice_lines")

    @cached_property
    def stock_moves(self) -> DataFrame:
        return self.table("stock_moves")

    @cached_property
    def budget_targets(self) -> DataFrame:
        return self.table("budget_targets")

    @cached_property
    def match_reviews(self) -> DataFrame:
        return self.table("match_reviews")

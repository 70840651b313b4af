"""Money helpers: cents rounding half away from zero, as accountants expect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_cents(value: Column) -> Column:
    """Round a decimal to cents, half away from zero, as ``decimal(18,2)``.

    Spark's ``round`` on decimals uses HALF_UP, which is half away from zero.
    """
    return F.round(value, 2).cast("decimal(18,2)")


def cents(amount: Column) -> Column:
    """A ``decimal(18,2)`` amount as whole cents (``bigint``)."""
    return (amount * F.lit(100)).cast("bigint")

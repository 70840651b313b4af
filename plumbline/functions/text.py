"""Text tidying used to compare codes and names.

``squash`` trims, collapses inner white space to one space and lower-cases, all
JVM-side.  Unicode NFC has no built-in Spark expression, so ``nfc`` is a
vectorized pandas UDF; it is only used where the data needs it (names, e-mail
addresses, free-text codes).
"""

from __future__ import annotations

import sys

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

# Functions of this module run inside Python workers; ship them by value so the
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WS = r"\s+"
_EDGE_WS = r"^\s+|\s+$"


@F.pandas_udf(T.StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(col: Column | str) -> Column:
    """Unicode normal form C of a string column (null stays null)."""
    return _nfc(F.col(col) if isinstance(col, str) else col)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_ws(col: Column | str) -> Column:
    """Strip leading and trailing white space of any kind."""
    return F.regexp_replace(_c(col), _EDGE_WS, "")


def squash(col: Column | str) -> Column:
    """Trim, collapse inner white space to one space and lower-case."""
    return F.lower(F.regexp_replace(trim_ws(col), _WS, " "))


def canonical(col: Column | str) -> Column:
    """NFC, trimmed, inner white space collapsed, lower-cased."""
    return squash(nfc(col))


def tidy_upper(col: Column | str) -> Column:
    """Trimmed and upper-cased, for natural keys such as SKUs and codes."""
    return F.upper(trim_ws(col))


def digits_only(col: Column | str) -> Column:
    """Keep only the ASCII digits of a string."""
    return F.regexp_replace(_c(col), r"[^0-9]", "")

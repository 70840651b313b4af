"""Surrogate keys that cannot collide for different business keys.

Each part of the business key is written as ``N`` when null, else as
``<length>:<text>`` (text being the decimal or verbatim string, length its
character count).  The concatenation is unambiguous, so equal encodings mean
equal keys; its lower-case hex SHA-256 is the surrogate key.  ``concat_ws`` or
``xxhash64`` alone would skip nulls and make ``(a, null)`` equal ``(null, a)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_part(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")
    return F.when(c.isNull(), F.lit("N")).otherwise(F.concat(F.length(text).cast("string"), F.lit(":"), text))


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex SHA-256 of the length-prefixed encoding of ``cols``."""
    return F.sha2(F.concat(*[key_part(c) for c in cols]), 256)

"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function over DataFrames and, below it, the
job that applies the operator to a folder of tables.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# Functions of this package run inside Python workers; ship them by value so the
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

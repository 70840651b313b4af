"""plumbline: audit and repair the design flaws of a retail data warehouse on Spark.

The library is organised by what a warehouse team runs:

* ``sources``   -- declared schemas of the raw extracts and typed, checked reads.
* ``functions`` -- column expressions shared by every job (text tidying,
  surrogate keys, cents rounding, UTC calendar arithmetic).
* ``operators`` -- reusable DataFrame operators: audits, history (type 1 and
  type 2), point-in-time lookups, allocation, snapshots, graph walks and sketches.
* ``plans``     -- the warehouse jobs themselves, each a function of
  ``(spark, folder)`` returning a DataFrame.
* ``streaming`` -- Structured Streaming loads over a landing folder.
"""

__all__ = ["session"]

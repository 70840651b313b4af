"""Parents without children, where one parent has most of the children."""

from __future__ import annotations

from plumbline.operators.audit import unused_parents


def test_child_rows_are_combined_before_the_join(spark):
    parents = spark.createDataFrame([(1,), (2,), (2,), (None,)], "id bigint")
    children = spark.range(100_000).selectExpr("IF(id % 100 = 0, NULL, 1L) AS parent")
    found = unused_parents(parents, "id", children, "parent", "unused")
    assert [tuple(r) for r in found.collect()] == [("unused", 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 2  # parents and children

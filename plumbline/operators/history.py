"""History operators: type 2 versions from a change feed, point-in-time lookups, diffs, merges."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.operators.rows import latest_per_key


def neighbour(df: DataFrame, key: str, order: str, cols: Sequence[str], alias: str, forward: bool = False,
              bucket_of: str | None = None, bucket: str | None = None) -> DataFrame:
    """Add ``alias``: a struct of ``cols`` from the previous (or next) row of the same key in ``order``.

    ``order`` must be unique within a key.  Rows are windowed per key and time
    bucket (a UTC day of ``order`` by default), so a hot key is spread over
    many tasks; the first (last) row of a bucket takes its neighbour from the
    key's previous (next) non-empty bucket, found on a table with one row per
    key and bucket.  ``bucket_of`` names the timestamp leading ``order`` when
    ``order`` is not itself a timestamp; ``bucket`` names a column that holds the bucket already.
    """
    vals = F.struct(*[F.col(c) for c in cols])
    nb = bucket or "_nb"
    d = df if bucket else df.withColumn(nb, _day(F.col(bucket_of or order)))
    w = Window.partitionBy(key, nb).orderBy(order)
    d = d.withColumn("_in", (F.lead(vals) if forward else F.lag(vals)).over(w))
    edge = (F.min_by(vals, F.col(order)) if forward else F.max_by(vals, F.col(order)))
    ends = d.groupBy(key, nb).agg(edge.alias("_edge"))
    wb = Window.partitionBy(key).orderBy(nb)
    ends = ends.select(key, nb, (F.lead("_edge") if forward else F.lag("_edge")).over(wb).alias("_across"))
    out = d.join(ends, [key, nb], "left").withColumn(alias, F.coalesce("_in", "_across")).drop("_in", "_across")
    return out if bucket else out.drop(nb)


def prefix_before(df: DataFrame, key: str, order: Sequence[str], value: str, how: str, alias: str,
                  bucket_of: str) -> DataFrame:
    """Add ``alias``: the max or sum of ``value`` over the earlier rows of the same key in ``order``.

    ``bucket_of`` names the timestamp leading ``order``; rows are windowed per
    key and UTC day of it, and each row adds the total of the key's earlier
    days from a table with one row per key and day, so a hot key never sits
    in one task.  Max is null and sum is 0 when there are no earlier rows.
    """
    agg = {"max": F.max, "sum": F.sum}[how]
    d = df.withColumn("_pb", _day(F.col(bucket_of)))
    w = Window.partitionBy(key, "_pb").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_pin", agg(value).over(w))
    totals = d.groupBy(key, "_pb").agg(agg(value).alias("_pt"))
    wb = Window.partitionBy(key).orderBy("_pb").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(key, "_pb", agg("_pt").over(wb).alias("_pacc"))
    d = d.join(totals, [key, "_pb"], "left")
    if how == "max":
        combined = F.greatest("_pin", "_pacc")
    else:
        combined = F.coalesce("_pin", F.lit(0)) + F.coalesce("_pacc", F.lit(0))
    return d.withColumn(alias, combined).drop("_pb", "_pin", "_pacc")


def versions_from_changes(changes: DataFrame, key: str, ts: str, tiebreak: str, tracked: Sequence[str],
                          op: str | None = None, delete_op: str = "D") -> DataFrame:
    """Type 2 versions from a change feed, in event-time order whatever the arrival order.

    At one instant only the change with the highest ``tiebreak`` counts.  A
    change whose tracked values equal (null equal to null) those of the version
    open at that moment extends it; otherwise it starts a version.  A delete
    closes the open version and opens none.  Returns one row per version:
    ``key``, ``valid_from``, ``valid_to`` (next start or closing delete, null
    while open), ``is_current`` and the tracked columns.

    Neighbouring changes are found per key and UTC day (``neighbour``), so a
    key with a large share of the feed is spread over many tasks.  The full
    history is rebuilt from the change log, so late changes split or shift
    versions and a rerun gives the same table.
    """
    cols = list(dict.fromkeys([key, ts, tiebreak, *tracked] + ([op] if op else [])))
    # Brought together once, by key and day; every later step finds its rows there.
    c = changes.select(*cols, _day(F.col(ts)).alias("_on")).repartition(key, "_on")
    c = latest_per_key(c, [key, "_on", ts], tiebreak)
    c = c.withColumn("_op", F.col(op) if op else F.lit("U")).withColumn("_vals", F.struct(*[F.col(t) for t in tracked]))
    c = neighbour(c, key, ts, ["_op", "_vals"], "_prev", bucket="_on")
    prev_open = F.col("_prev").isNotNull() & (F.col("_prev._op") != F.lit(delete_op))
    is_delete = F.col("_op") == F.lit(delete_op)
    starts = ~is_delete & (~prev_open | ~F.col("_vals").eqNullSafe(F.col("_prev._vals")))
    closes = is_delete & prev_open
    b = c.where(starts | closes).withColumn("_start", starts)
    b = neighbour(b, key, ts, [ts], "_next", forward=True, bucket="_on")
    return b.where("_start").select(
        key, F.col(ts).alias("valid_from"), F.col(f"_next.{ts}").alias("valid_to"),
        F.col("_next").isNull().alias("is_current"), *tracked)


def _day(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("bigint")


def as_of_join(facts: DataFrame, versions: DataFrame, key: str, ts: str, payload: Sequence[str],
               valid_from: str = "valid_from", valid_to: str = "valid_to", prefix: str = "",
               bucket: Callable[[Column], Column] = _day) -> DataFrame:
    """Attach to each fact the version with ``valid_from <= ts < valid_to`` (null end is open).

    Versions of a key must not overlap.  Instead of a range join (a filtered
    product per key), facts and versions are unioned and the last version seen
    is carried forward with ``last(..., ignorenulls)`` -- linear work.  To keep
    a hot key from landing in one task, the carry runs per key *and time
    bucket* (a UTC day by default); a fact with no version yet in its bucket
    takes the last version of the key's earlier buckets, found on a table with
    one row per key and bucket (bounded by the span, not by the volume).
    Facts with no version, or whose version has ended, get nulls.  Adds
    ``<prefix>valid_from`` and ``<prefix><column>`` for each payload column.
    """
    ver_struct = F.struct(F.col(valid_from).alias("f"), F.col(valid_to).alias("t"),
                          *[F.col(p).alias(p) for p in payload])
    ver_type = versions.select(ver_struct.alias("v")).schema["v"].dataType
    fact_cols = facts.columns
    fact_struct = F.struct(*[F.col(c) for c in fact_cols])
    f = facts.select(F.col(key).alias("_k"), F.col(ts).alias("_t"), bucket(F.col(ts)).alias("_b"),
                     F.lit(1).alias("_kind"), fact_struct.alias("_fact"), F.lit(None).cast(ver_type).alias("_ver"))
    v = versions.select(F.col(key).alias("_k"), F.col(valid_from).alias("_t"), bucket(F.col(valid_from)).alias("_b"),
                        F.lit(0).alias("_kind"), F.lit(None).cast(f.schema["_fact"].dataType).alias("_fact"),
                        ver_struct.alias("_ver"))
    in_bucket = Window.partitionBy("_k", "_b").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    carried = f.unionByName(v).select(
        "_k", "_b", "_kind", "_t", "_fact", F.last("_ver", ignorenulls=True).over(in_bucket).alias("_cur")
    ).where(F.col("_kind") == 1)
    # Last version of each earlier bucket, per key: one row per (key, bucket).
    last_in_bucket = v.groupBy("_k", "_b").agg(F.max_by("_ver", "_t").alias("_last")).withColumn("_kind", F.lit(0))
    needed = carried.where(F.col("_cur").isNull()).select("_k", "_b").distinct().select(
        "_k", "_b", F.lit(None).cast(ver_type).alias("_last"), F.lit(1).alias("_kind"))
    before = Window.partitionBy("_k").orderBy("_b", F.col("_kind").desc()).rowsBetween(Window.unboundedPreceding, 0)
    earlier = last_in_bucket.unionByName(needed).select(
        "_k", "_b", "_kind", F.last("_last", ignorenulls=True).over(before).alias("_prev")
    ).where(F.col("_kind") == 1).drop("_kind")
    j = carried.join(earlier, ["_k", "_b"], "left").withColumn("_cur", F.coalesce("_cur", "_prev"))
    live = F.col("_cur").isNotNull() & (F.col("_cur.t").isNull() | (F.col("_t") < F.col("_cur.t")))
    return j.select(
        *[F.col(f"_fact.{c}").alias(c) for c in fact_cols],
        F.when(live, F.col("_cur.f")).alias(f"{prefix}valid_from"),
        *[F.when(live, F.col(f"_cur.{p}")).alias(f"{prefix}{p}") for p in payload],
    )


def diff_snapshots(old: DataFrame, new: DataFrame, key: str, compare: Sequence[str]) -> DataFrame:
    """Tag keys 'insert', 'delete', 'update' or 'ambiguous' between two snapshots.

    Rows are compared on ``compare`` (null equal to null).  A key with one row
    on each side that differ is an update and lists the differing columns in
    ``compare`` order; a key with several rows on either side whose sets of
    rows differ is ambiguous.  Unchanged keys are left out.  Everything is
    aggregation -- distinct rows per key are matched across the sides, never
    collected -- so a key with many rows does not gather into one list.
    """
    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.select(F.col(key).alias(f"_k{tag}"), F.struct(*[F.col(c) for c in compare]).alias(f"_row{tag}")
                         ).groupBy(f"_k{tag}", f"_row{tag}").agg(F.count(F.lit(1)).alias(f"_n{tag}"))

    o, n = side(old, "o"), side(new, "n")
    j = o.join(n, (F.col("_ko") == F.col("_kn")) & F.col("_rowo").eqNullSafe(F.col("_rown")), "full").select(
        F.coalesce("_ko", "_kn").alias(key), "_rowo", "_rown", "_no", "_nn")
    per = j.groupBy(key).agg(
        F.coalesce(F.sum("_no"), F.lit(0)).alias("_rows_o"), F.coalesce(F.sum("_nn"), F.lit(0)).alias("_rows_n"),
        F.count_if(F.col("_nn").isNull()).alias("_only_o"), F.count_if(F.col("_no").isNull()).alias("_only_n"),
        F.first("_rowo", ignorenulls=True).alias("_oneo"), F.first("_rown", ignorenulls=True).alias("_onen"))
    change = (
        F.when(F.col("_rows_o") == 0, "insert")
        .when(F.col("_rows_n") == 0, "delete")
        .when((F.col("_only_o") == 0) & (F.col("_only_n") == 0), None)
        .when((F.col("_rows_o") == 1) & (F.col("_rows_n") == 1), "update")
        .otherwise("ambiguous")
    )
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"_oneo.{c}").eqNullSafe(F.col(f"_onen.{c}")), F.lit(c)) for c in compare]),
        lambda x: x.isNotNull())
    out = per.select(key, change.alias("change"), diffs.alias("_cols"))
    return out.where(F.col("change").isNotNull()).select(
        key, "change", F.when(F.col("change") == "update", F.col("_cols")).alias("changed_columns"))


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """One row per key: the row with the smallest ``order_by``."""
    rest = df.columns
    return df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(c) for c in rest]), F.col(order_by)).alias("_r")).select(
        *[F.col(f"_r.{c}").alias(c) for c in rest])

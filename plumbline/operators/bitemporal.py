"""Neighbours on one time axis while the rows themselves come and go on another.

A row has a position (when something happened) and a lifetime (how long the warehouse held
it).  Which row follows which then depends on the moment of looking.  ``adjacent_over_time``
lists every pair of neighbours with the span in which they were neighbours.  A row that
appears or vanishes changes two pairs, so the result grows in line with the rows.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.session import checkpoint_dir

# Functions of this module run inside Python workers; ship them by value so the
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Lifetimes are microseconds; these stand for "always was" and "still is".
ALWAYS, FOREVER = -(2**63), 2**63 - 1
DAY = 86_400_000_000

Piece = tuple[int, int, int, int]


def neighbour_spans(position: list[int], since: list[int], until: list[int], asks: list[bool],
                    shown: list[bool]) -> list[Piece]:
    """(left, right, from, to) for each row that asks and the next higher row that is shown.

    -1 on the left is the start of the axis, which asks at all times; -1 on the right is its end.
    Rows that share a position must not live at the same time.
    """
    if len(position) == 1:
        spans = [(-1, 0, since[0], until[0])] if shown[0] else []
        return [*spans, (0, -1, since[0], until[0])] if asks[0] else spans
    events = sorted([(t, 1, i) for i, t in enumerate(since)] + [(t, 0, i) for i, t in enumerate(until)])
    visible: list[tuple[int, int]] = []
    asking: list[tuple[int, int]] = [(ALWAYS, -1)]
    facing = {-1: (-1, ALWAYS)}
    out: list[Piece] = []

    def face(left: int, right: int, now: int) -> None:
        before, start = facing[left]
        if start < now and not before == left == -1:
            out.append((left, before, start, now))
        facing[left] = (right, now)

    def turn(at: int, right: int, place: int, now: int) -> None:
        """Rows between the shown row below ``at`` and ``place`` now face ``right``."""
        low = bisect_left(asking, (visible[at - 1][0], -1)) if at else 0
        for _, left in asking[low:bisect_left(asking, (place, -1))]:
            face(left, right, now)

    for now, begins, i in events:
        here = (position[i], i)
        if begins:
            if shown[i]:
                at = bisect_left(visible, here)
                turn(at, i, position[i], now)
                visible.insert(at, here)
            if asks[i]:
                at = bisect_right(visible, (position[i], FOREVER))
                facing[i] = (visible[at][1] if at < len(visible) else -1, now)
                insort(asking, here)
        else:
            if asks[i]:
                face(i, -1, now)
                del facing[i]
                asking.pop(bisect_left(asking, here))
            if shown[i]:
                at = bisect_left(visible, here)
                visible.pop(at)
                turn(at, visible[at][1] if at < len(visible) else -1, position[i], now)
    return out


def _spans_per_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sweep every run of rows with equal (key, part); rows come sorted by these."""
    def swept(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        key = np.stack([rows[c].to_numpy() for c in ("key", "part")])
        cuts = (np.flatnonzero((key[:, 1:] != key[:, :-1]).any(0)) + 1).tolist()
        columns = [rows[c].to_pylist() for c in ("position", "since", "until", "asks", "shown")]
        found: list[Piece] = []
        owner: list[int] = []
        for a, b in zip([0, *cuts], [*cuts, rows.num_rows], strict=True):
            spans = neighbour_spans(*(c[a:b] for c in columns))
            found += [(left + a if left >= 0 else -1, right + a if right >= 0 else -1, start, end)
                      for left, right, start, end in spans]
            owner += [a] * len(spans)
        if not found:
            return
        left, right, start, end = np.array(found, np.int64).T
        item = rows["item"].combine_chunks()

        def taken(at: np.ndarray) -> pa.Array:
            return item.take(pa.array(at, mask=at < 0))

        whole = pa.table({"key": rows["key"].take(pa.array(owner)), "part": rows["part"].take(pa.array(owner)),
                          "left": taken(left), "right": taken(right), "since": start, "until": end})
        yield from whole.to_batches(max_chunksize=10_000)

    rest: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if rest is None else pa.concat_tables([rest, rows])
        if not rows.num_rows:
            continue
        key, part = rows["key"].to_numpy(), rows["part"].to_numpy()
        last = int(np.flatnonzero((key != key[-1]) | (part != part[-1]))[-1]) + 1 if (
            key[0] != key[-1] or part[0] != part[-1]) else 0
        if last:
            yield from swept(rows.slice(0, last))
        rest = rows.slice(last)
    if rest is not None and rest.num_rows:
        yield from swept(rest)


def _sweep(rows: DataFrame) -> DataFrame:
    item = rows.schema["item"].dataType.simpleString()
    return rows.select("key", "part", "position", "since", "until", "asks", "shown", "item").repartition(
        "key", "part").sortWithinPartitions("key", "part").mapInArrow(
        _spans_per_group, f"key bigint, part bigint, left {item}, right {item}, since bigint, until bigint")


def adjacent_over_time(items: DataFrame) -> DataFrame:
    """Every pair of neighbours (left, right) of a key, with the span in which they were neighbours.

    ``items`` has ``key`` (bigint, not null), ``position``, ``since`` and ``until`` (microseconds;
    ``until`` is FOREVER for what is still held) and ``item``, a struct that is handed through.
    Items of a key with equal positions must have lifetimes that don't overlap.  Returns key, left,
    right, since and until; left is null for the first item and right for the last one.

    A key is swept day by day of its positions, so a key with much of the data is spread over many
    tasks.  Only the first and last items of its days meet, and of the last ones only those
    that were still there when a later day's items came.
    """
    both = items.where(F.col("since") < F.col("until")).withColumn("part", F.floor(F.col("position") / F.lit(DAY)))
    checkpoint_dir(items.sparkSession)
    in_day = _sweep(both.withColumn("asks", F.lit(True)).withColumn("shown", F.lit(True))).checkpoint()
    # The first moment at which any later day of the key held an item.
    days = both.groupBy("key", "part").agg(F.min("since").alias("_from"))
    later = Window.partitionBy("key").orderBy("part").rowsBetween(1, Window.unboundedFollowing)
    days = days.select("key", "part", F.coalesce(F.min("_from").over(later), F.lit(FOREVER)).alias("_later"))
    edges = in_day.where(F.col("left").isNull() | F.col("right").isNull()).join(days, ["key", "part"])
    meets = F.col("left").isNull() | (F.col("until") > F.col("_later"))
    edge = edges.where(meets).select(
        "key", F.lit(0).cast("bigint").alias("part"),
        (F.col("part") * 2 + F.col("left").isNotNull().cast("int")).alias("position"), "since", "until",
        F.col("left").isNotNull().alias("asks"), F.col("left").isNull().alias("shown"),
        F.coalesce("left", "right").alias("item"))
    columns = ["key", "left", "right", "since", "until"]
    return (in_day.where(F.col("left").isNotNull() & F.col("right").isNotNull()).select(*columns)
            .unionByName(edges.where(~meets).select(*columns))
            .unionByName(_sweep(edge).select(*columns)))

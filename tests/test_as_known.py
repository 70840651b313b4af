"""History on two time axes: every past report equals a rebuild from what had arrived by then."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from plumbline.operators.bitemporal import FOREVER, neighbour_spans
from plumbline.plans.accounts import account_history
from plumbline.plans.as_known import history_as_known, history_known_at

BASE = dt.datetime(2025, 1, 1)
CHANGES = ("account_id bigint, change_id bigint, op string, changed_at timestamp, seq bigint, segment string, "
           "city string, email string, credit_limit decimal(18,2), ingested_at timestamp")


def made_up_changes(seed: int, n: int = 250) -> list[tuple]:
    """A made-up feed: account 1 has most changes; many share a moment or an arrival, and many come days late."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        changed = BASE + dt.timedelta(hours=rng.randrange(24 * 12))
        arrived = changed + dt.timedelta(hours=rng.choice([0, 1, 1, 30, 200]))
        op = rng.choice("IUUUD")
        city = None if op == "D" else rng.choice(["Bern", "Graz", None])
        rows.append((1 if rng.random() < 0.6 else rng.randrange(2, 6), i, op, changed, i, "retail", city, None, None, arrived))
    return rows


def test_each_moment_sees_what_a_rebuild_gives(spark):
    changes = spark.createDataFrame(made_up_changes(1), CHANGES).cache()
    history = history_as_known(changes).cache()
    columns = ["account_id", "valid_from", "valid_to", "segment", "city", "email", "credit_limit"]
    moments = [r[0] for r in changes.select("ingested_at").distinct().orderBy("ingested_at").collect()]
    for moment in [moments[0] - dt.timedelta(seconds=1), *moments[::40], moments[-1]]:
        seen = history_known_at(history, F.lit(moment)).select(*columns)
        rebuilt = account_history(changes.where(F.col("ingested_at") <= F.lit(moment))).select(*columns)
        assert sorted(map(str, seen.collect())) == sorted(map(str, rebuilt.collect()))
    # No two rows of a version touch in known time: each is one unbroken period.
    again = history.alias("a").join(history.alias("b"), [*map(lambda c: F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), columns)]
                                    ).where("a.known_to = b.known_from")
    assert again.isEmpty()


def test_an_empty_feed_has_no_history(spark):
    assert history_as_known(spark.createDataFrame([], CHANGES)).isEmpty()


def test_neighbours_equal_a_look_at_every_moment():
    rng = random.Random(2)
    for _ in range(200):
        places = rng.sample(range(30), rng.randrange(1, 8))
        since = [rng.randrange(10) for _ in places]
        until = [s + rng.randrange(1, 10) if rng.random() < 0.5 else FOREVER for s in since]
        every = [True] * len(places)
        spans = neighbour_spans(places, since, until, every, every)
        for now in range(22):
            held = sorted((p, i) for i, p in enumerate(places) if since[i] <= now < until[i])
            order = [-1, *[i for _, i in held], -1] if held else []
            assert sorted((a, b) for a, b, start, end in spans if start <= now < end) == sorted(zip(order, order[1:]))

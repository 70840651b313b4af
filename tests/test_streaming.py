"""Streaming jobs on small landing folders written here: lateness, redeliveries and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow.parquet as pq

from plumbline.sources import extract_schema
from plumbline.streaming import jobs
from plumbline.streaming.epochs import read_latest, write_epoch
from plumbline.streaming.hourly import STORE_MOVES, STORE_SALES, hourly_totals

UTC = dt.timezone.utc


def t(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour, minute, tzinfo=UTC)


def move(move_id, store, moved, received, qty=1, product=7):
    return (move_id, store, product, "sale", qty, moved, received, None)


def land(spark, folder: str, batches: list[list[tuple]], extract: str, start: int = 0) -> None:
    """Write each batch as one file with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches, start=start):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(spark.createDataFrame(rows, extract_schema(extract)).toArrow(), path)
        os.utime(path, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))


# Made-up stock moves: on-time, late by 30 minutes, by 90 minutes (either way), by 3 hours (never),
# a redelivered copy, and later moves that push the watermark past the early windows.
MOVES = [
    [move(1, 1, t(1, 10, 5), t(1, 10, 6), 2), move(2, 1, t(1, 10, 30), t(1, 10, 31), 3)],
    [move(3, 1, t(1, 10, 40), t(1, 11, 30), 5), move(1, 1, t(1, 10, 5), t(1, 11, 35), 2),
     move(4, 2, t(1, 11, 10), t(1, 11, 40), 1)],
    [move(5, 1, t(1, 10, 50), t(1, 13, 30), 7), move(6, 2, t(1, 13, 10), t(1, 13, 40), 1)],
    [move(7, 2, t(1, 20, 0), t(1, 20, 5), 1)],
]


def _hourly(spark, landing, out, ckpt, files):
    jobs.stream_hourly_store_moves(spark, landing, out, ckpt, files)
    return {(r.window_start, r.store_id): (r.moves, r.net_quantity) for r in hourly_totals(spark, out, STORE_MOVES).collect()}


def test_hourly_moves_count_late_rows_by_arrival_and_each_move_once(spark):
    root = tempfile.mkdtemp(prefix="plumbline-stream-test-")
    landing = os.path.join(root, "landing")
    land(spark, landing, MOVES, "stock_moves")
    got = _hourly(spark, landing, os.path.join(root, "out"), os.path.join(root, "ckpt"), 1)
    window = (dt.datetime(2025, 3, 1, 10), 1)
    # Moves 1, 2 and 3 count (3 arrived 30 minutes after its window closed); 5 arrived 2.5 hours late.
    assert got[window] == (3, 10)
    assert got[(dt.datetime(2025, 3, 1, 11), 2)] == (1, 1)


def test_restart_from_checkpoint_gives_the_same_rows_once(spark):
    root = tempfile.mkdtemp(prefix="plumbline-stream-test-")
    one = os.path.join(root, "one")
    land(spark, one, MOVES, "stock_moves")
    whole = _hourly(spark, one, os.path.join(root, "out1"), os.path.join(root, "ck1"), 1)
    two = os.path.join(root, "two")
    land(spark, two, MOVES[:2], "stock_moves")
    out, ckpt = os.path.join(root, "out2"), os.path.join(root, "ck2")
    jobs.stream_hourly_store_moves(spark, two, out, ckpt, 1)
    land(spark, two, MOVES[2:], "stock_moves", start=2)
    jobs.stream_hourly_store_moves(spark, two, out, ckpt, 1)
    rows = hourly_totals(spark, out, STORE_MOVES).collect()
    assert len(rows) == len({(r.window_start, r.store_id) for r in rows})
    assert {(r.window_start, r.store_id): (r.moves, r.net_quantity) for r in rows} == whole


def test_running_stock_and_quarantine_survive_redelivery_and_restart(spark):
    root = tempfile.mkdtemp(prefix="plumbline-stream-test-")
    landing = os.path.join(root, "landing")
    land(spark, landing, MOVES[:2], "stock_moves")
    table, ckpt = os.path.join(root, "stock"), os.path.join(root, "ck")
    jobs.stream_running_stock(spark, landing, table, ckpt, 1)
    land(spark, landing, MOVES[2:], "stock_moves", start=2)
    jobs.stream_running_stock(spark, landing, table, ckpt, 1)
    got = {(r.store_id, r.product_id): (r.on_hand, r.moves) for r in
           read_latest(spark, table, ["store_id", "product_id"]).collect()}
    assert got == {(1, 7): (17, 4), (2, 7): (3, 3)}
    assert not os.path.exists(os.path.join(ckpt, "state"))  # counted moves lie in a table, not in executors' memory
    late_out = os.path.join(root, "late")
    jobs.stream_quarantine_late_moves(spark, landing, late_out, os.path.join(root, "ck-late"), 1)
    late = sorted((r.move_id, r.lag_seconds) for r in spark.read.parquet(late_out).collect())
    assert late == [(1, 5400), (5, 9600)]


def change(cid, acc, op, at, seq, ingested, segment):
    return (cid, acc, op, at, seq, segment, None, None, None, ingested)


def test_current_accounts_ignore_older_changes_and_apply_deletes(spark):
    root = tempfile.mkdtemp(prefix="plumbline-stream-test-")
    landing = os.path.join(root, "landing")
    batches = [
        [change(1, 1, "I", t(1, 1), 1, t(1, 2), "retail"), change(2, 2, "I", t(1, 1), 1, t(1, 2), "vip")],
        [change(3, 1, "U", t(1, 5), 2, t(1, 6), "trade"), change(1, 1, "I", t(1, 1), 1, t(1, 7), "retail")],
        [change(4, 1, "U", t(1, 3), 3, t(2, 1), "staff"), change(5, 2, "D", t(1, 9), 2, t(2, 1), None)],
    ]
    land(spark, landing, batches, "account_changes")
    table, ckpt = os.path.join(root, "cur"), os.path.join(root, "ck")
    jobs.stream_current_accounts(spark, landing, table, ckpt, 1)
    assert not os.path.exists(os.path.join(ckpt, "state"))  # the table holds what is known of an account, no state store does
    got = {r.account_id: (r.segment, r.last_changed_at) for r in jobs.current_accounts(spark, table).collect()}
    assert got == {1: ("trade", dt.datetime(2025, 3, 1, 5))}


def test_streamed_history_repairs_late_changes(spark):
    root = tempfile.mkdtemp(prefix="plumbline-stream-test-")
    landing = os.path.join(root, "landing")
    batches = [
        [change(1, 1, "I", t(1, 1), 1, t(1, 2), "retail"), change(2, 1, "U", t(1, 9), 3, t(1, 10), "vip")],
        [change(3, 1, "U", t(1, 5), 2, t(2, 1), "trade")],
    ]
    land(spark, landing, batches, "account_changes")
    jobs.stream_account_history(spark, landing, os.path.join(root, "hist"), os.path.join(root, "ck"), 1)
    got = sorted((r.valid_from, r.valid_to, r.segment) for r in
                 jobs.account_history_table(spark, os.path.join(root, "hist")).collect())
    h = dt.datetime
    assert got == [(h(2025, 3, 1, 1), h(2025, 3, 1, 5), "retail"), (h(2025, 3, 1, 5), h(2025, 3, 1, 9), "trade"),
                   (h(2025, 3, 1, 9), None, "vip")]


def test_a_future_dated_move_removes_no_other_row(spark):
    root = tempfile.mkdtemp(prefix="plumbline-stream-test-")
    landing = os.path.join(root, "landing")
    future = [move(90, 1, t(20, 10), t(1, 10, 7), 50)]
    land(spark, landing, [MOVES[0], future, *MOVES[1:]], "stock_moves")
    got = _hourly(spark, landing, os.path.join(root, "out"), os.path.join(root, "ckpt"), 1)
    assert got[(dt.datetime(2025, 3, 1, 10), 1)] == (3, 10)
    assert got[(dt.datetime(2025, 3, 1, 11), 2)] == (1, 1)
    assert got[(dt.datetime(2025, 3, 1, 13), 2)] == (1, 1)


def test_a_file_out_of_order_reopens_its_hour(spark):
    root = tempfile.mkdtemp(prefix="plumbline-stream-test-")
    landing = os.path.join(root, "landing")
    land(spark, landing, [MOVES[0], MOVES[3], MOVES[1]], "stock_moves")
    got = _hourly(spark, landing, os.path.join(root, "out"), os.path.join(root, "ckpt"), 1)
    assert got[(dt.datetime(2025, 3, 1, 10), 1)] == (3, 10)


def invoice(invoice_id, sold, loaded, amount="10.00", store=1):
    return (invoice_id, f"N{invoice_id}", store, None, sold, "store", "card", "EUR", "posted", None, Decimal(amount), None, loaded)


def test_late_invoice_files_are_kept_and_copies_dropped(spark):
    root = tempfile.mkdtemp(prefix="plumbline-stream-test-")
    landing, table, ckpt = (os.path.join(root, x) for x in ("landing", "table", "ckpt"))
    first, late = invoice(1, t(5, 9), t(5, 10)), invoice(2, t(2, 9), t(2, 10))
    land(spark, landing, [[first], [invoice(3, t(6, 9), t(6, 10)), first], [late, late]], "invoices")
    jobs.stream_distinct_invoices(spark, landing, table, ckpt, 1)
    land(spark, landing, [[late, first, invoice(4, t(7, 9), t(7, 10))]], "invoices", start=3)
    jobs.stream_distinct_invoices(spark, landing, table, ckpt, 1)
    assert sorted(r.invoice_id for r in spark.read.parquet(table).collect()) == [1, 2, 3, 4]


def test_hourly_sales_count_by_load_time(spark):
    root = tempfile.mkdtemp(prefix="plumbline-stream-test-")
    landing, out, ckpt = (os.path.join(root, x) for x in ("landing", "out", "ckpt"))
    land(spark, landing, [
        [invoice(1, t(1, 9, 10), t(1, 9, 20)), invoice(2, t(1, 9, 50), t(1, 10, 59), "5.50")],
        [invoice(2, t(1, 9, 50), t(1, 10, 59), "5.50"), invoice(3, t(1, 9, 55), t(1, 12, 30)),
         invoice(4, t(1, 9, 30), t(1, 10, 30), "1.00", None)],
        [invoice(5, t(2, 9), t(2, 9, 1))]], "invoices")
    jobs.stream_hourly_sales(spark, landing, out, ckpt, 1)
    got = {(r.window_start, r.store_id, r.currency): (r.invoices, r.total_amount)
           for r in hourly_totals(spark, out, STORE_SALES).collect()}
    nine = dt.datetime(2025, 3, 1, 9)
    assert got == {(nine, 1, "EUR"): (2, Decimal("15.50")), (nine, None, "EUR"): (1, Decimal("1.00"))}


def test_latest_rows_are_read_without_a_sort(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="plumbline-stream-test-"), "table")
    for epoch, rows in enumerate([[(1, 5, 1), (2, 6, 1)], [(1, None, 2)]]):
        write_epoch(spark.createDataFrame(rows, "store_id bigint, on_hand bigint, moves bigint"), epoch, table)
    latest = read_latest(spark, table, ["store_id"])
    assert "Sort" not in latest._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, latest.collect())) == [(1, None, 2), (2, 6, 1)]

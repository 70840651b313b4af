"""The join of streamed invoices and lines: any order, any batches and a restart give the same table."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal

from plumbline.streaming.sales import sales_lines_table, stream_sales_lines, write_waiting_lines
from tests.test_streaming import land, t


def header(invoice: int) -> tuple:
    return (invoice, f"I-{invoice}", 3, 2**53 + invoice, t(1, 9), "web", "card", "EUR", "posted", None, Decimal("5.00"), None, t(1, 10))


def line(invoice: int, number: int, quantity: int, loaded: dt.datetime) -> tuple:
    return (invoice, number, 2**60 + 1, quantity, Decimal("1.10"), None, Decimal("1.10") * quantity, False, False, None, loaded)


# Made-up sales: line 1 of invoice 1 is corrected, a line comes twice, and invoice 9 never comes.
HEADERS = [header(1), header(2), header(1), header(3)]
LINES = [line(1, 1, 1, t(2, 1)), line(1, 1, 4, t(3, 1)), line(1, 2, 1, t(2, 1)), line(1, 2, 1, t(2, 1)), line(2, 1, 7, t(2, 1)),
         line(9, 1, 1, t(2, 1)), line(9, 1, 2, t(4, 1))]


def _run(spark, headers: list[list[tuple]], lines: list[list[tuple]], stops: tuple[int, ...], files: int):
    root = tempfile.mkdtemp(prefix="plumbline-sales-lines-")
    one, two = os.path.join(root, "invoices"), os.path.join(root, "lines")
    done = 0
    for stop in stops:
        land(spark, one, headers[done:stop], "invoices", done)
        land(spark, two, lines[done:stop], "invoice_lines", done)
        done = stop
        stream_sales_lines(spark, one, two, os.path.join(root, "table"), os.path.join(root, "checkpoint"), files)
    assert not os.path.exists(os.path.join(root, "checkpoint", "state"))  # lines wait in the table, not in a state of each invoice
    waiting = write_waiting_lines(spark, os.path.join(root, "table"), os.path.join(root, "waiting"))
    return sorted(map(tuple, sales_lines_table(spark, os.path.join(root, "table")).collect())), waiting.collect()


def test_lines_and_invoices_meet_in_any_order(spark):
    results = []
    for seed, stops, files in ((1, (4,), 4), (2, (4,), 1), (3, (1, 3, 4), 1)):
        rng = random.Random(seed)
        heads, lines = rng.sample(HEADERS, len(HEADERS)), rng.sample(LINES, len(LINES))
        rows, waiting = _run(spark, [heads[i::4] for i in range(4)], [lines[i::4] for i in range(4)], stops, files)
        assert [(r.invoice_id, r.line_no, r.quantity) for r in waiting] == [(9, 1, 2)]
        results.append(rows)
    assert [(r[0], r[1], r[3], r[7], r[8], r[9]) for r in results[0]] == [
        (1, 1, 2**53 + 1, 2**60 + 1, 4, Decimal("4.40")), (1, 2, 2**53 + 1, 2**60 + 1, 1, Decimal("1.10")),
        (2, 1, 2**53 + 2, 2**60 + 1, 7, Decimal("7.70"))]
    assert results[1] == results[0] and results[2] == results[0]

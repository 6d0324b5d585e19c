"""Helpers for building small test inputs and reading results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

PRODUCTS = [
    ("Home", "HL-01", 1_500_000, 6_000_000, [120, 180, 240], Decimal("0.50"), dt.date(2012, 4, 1)),
    ("Auto", "AL-02", 300_000, 1_200_000, [36, 48, 60], Decimal("0.90"), dt.date(2014, 7, 15)),
    ("Personal", "PL-03", 50_000, 800_000, [12, 24, 36], Decimal("1.30"), dt.date(2013, 1, 10)),
    ("Education", "EL-04", 100_000, 2_000_000, [36, 60, 84], Decimal("0.60"), dt.date(2016, 6, 1)),
    ("Business", "BL-05", 200_000, 3_000_000, [24, 36, 60], Decimal("1.10"), dt.date(2015, 11, 20)),
]


def history_rows(loan_id: int, disbursed: dt.date, emi: Decimal, history: str, start: int = 1, late_days: int = 5):
    """Instalment records from a history string: O on time, L late by ``late_days``, M missed."""
    rows = []
    for i, code in enumerate(history, start=start):
        due = disbursed + dt.timedelta(days=30 * i)
        if code == "M":
            status, paid, days = "Missed", None, None
        elif code == "L":
            status, paid, days = "Late", due + dt.timedelta(days=late_days), late_days
        else:
            status, paid, days = "On-Time", due, 0
        loaded = dt.datetime.combine(due, dt.time(12, 0)) + dt.timedelta(days=1)
        rows.append((loan_id * 100 + i, loan_id, i, due, emi, status, paid, days, loaded))
    return rows


def rows_of(df, *cols):
    """The DataFrame's rows as plain tuples of the named columns, in its own order."""
    return [tuple(r[c] for c in cols) for r in df.collect()]

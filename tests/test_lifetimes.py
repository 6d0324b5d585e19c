"""Effective rates, survival curves and payment patterns on books worked out by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest

from lendspark.plans.lifetimes import default_survival_curve, pre_default_patterns
from lendspark.plans.rules import loan_effective_rate
from lendspark.schema import LOANS_SCHEMA
from tests.helpers import history_rows

DAY = dt.date(2024, 1, 1)


def loan(i, status="Active", category="Auto", amount=120_000, emi="11000.00", tenure=12, disbursed=DAY):
    return (i, 1, category, amount, Decimal("10.00"), tenure, disbursed, Decimal(emi), status)


def test_instalments_at_the_effective_rate_are_worth_the_principal(spark):
    rows = [loan(1), loan(2, emi="10000.00"), loan(3, emi="9000.00"), loan(4, amount=6_000_000, emi="87500.00", tenure=240)]
    rows += [loan(5, amount=1, emi="900.00"), loan(6, tenure=1, emi="60000.00"), loan(7, amount=6_000_000, emi="0.01", tenure=240), loan(8, emi="10000.01")]
    rows += [loan(9, amount=0), loan(10, emi="0.00"), loan(11, tenure=0), loan(12, amount=-5)]
    found = {r.loan_id: r.effective_rate_pct for r in loan_effective_rate(spark.createDataFrame(rows, LOANS_SCHEMA)).collect()}
    for i, _, _, amount, _, tenure, _, emi, _ in rows[:8]:
        month = (1 + found[i] / 100) ** (-1 / 12)
        assert sum(float(emi) * month**k for k in range(1, tenure + 1)) == pytest.approx(amount, abs=0.01)
    assert found[2] == pytest.approx(0, abs=1e-9) and found[3] < 0 < found[8]
    assert [found[i] for i in range(9, 13)] == [None] * 4


def test_running_loans_count_until_they_are_last_seen(make_portfolio):
    # Two loans default in months 2 and 4; one runs for 3 months and one for 10 at the reporting date.
    as_of = DAY + dt.timedelta(days=300)
    loans = [loan(1, "Defaulted"), loan(2, "Defaulted"), loan(3, disbursed=as_of - dt.timedelta(days=95)), loan(4), loan(5, category="Home")]
    payments = history_rows(1, DAY, Decimal("1.00"), "OM") + history_rows(2, DAY, Decimal("1.00"), "OOMM")
    p = make_portfolio([], loans, payments)
    got = [tuple(r) for r in default_survival_curve(p.loans, p.payments, as_of).orderBy("months_on_book").collect()]
    assert got == [("Auto", 2, 4, 1, pytest.approx(75.0)), ("Auto", 4, 2, 1, pytest.approx(37.5))]


def test_patterns_equal_brute_force(make_portfolio):
    rng = random.Random(8)
    loans, payments, shown, totals = [], [], {True: Counter(), False: Counter()}, Counter()
    for i in range(1, 80):
        defaulted = rng.random() < 0.3
        history = "".join(rng.choice("OOML") for _ in range(rng.randrange(0, 11)))
        loans.append(loan(i, "Defaulted" if defaulted else "Closed"))
        payments += history_rows(i, DAY, Decimal("1.00"), history)
        names = [{"O": "On-Time", "M": "Missed", "L": "Late"}[c] for c in history[-6:]]
        shown[defaulted].update({" > ".join(part) for n in range(1, 7) for part in combinations(names, n)})
        totals[defaulted] += bool(names)
    p = make_portfolio([], loans, payments)
    got = {r.pattern: (r.defaulted_loans, r.other_loans, r.lift) for r in pre_default_patterns(p.loans, p.payments).collect()}
    want = {}
    for pattern, n in shown[True].items():
        if 10 * n >= totals[True]:
            other = shown[False][pattern]
            want[pattern] = (n, other, pytest.approx(n / totals[True] / (other / totals[False])) if other else None)
    assert got == want


def test_books_without_defaults_or_records_have_no_rows(make_portfolio):
    p = make_portfolio([], [loan(1), loan(2)], [])
    assert default_survival_curve(p.loans, p.payments).collect() == [] == pre_default_patterns(p.loans, p.payments).collect()

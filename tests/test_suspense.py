"""Booking of parked payments against going through all fitting pairs in order."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from lendspark.plans import suspense
from lendspark.plans.suspense import suspense_assignment
from lendspark.schema import SUSPENSE_LOAN_ID
from tests.helpers import history_rows

DAY = dt.date(2024, 1, 1)


def greedy(parked, instalments):
    """Take the pairs one after the other."""
    pairs = sorted(
        (abs(amount - due_amount), abs((day - due).days), emi, loan, month, amount - due_amount, (day - due).days)
        for emi, day, amount in parked
        for loan, month, due, due_amount in instalments
        if abs((day - due).days) <= 15 and abs(amount - due_amount) <= 1
    )
    used, booked = set(), []
    for _, _, emi, loan, month, amount, days in pairs:
        if emi not in used and (loan, month) not in used:
            used |= {emi, (loan, month)}
            booked.append((emi, loan, month, amount, days))
    return booked


@pytest.mark.parametrize("seed, amounts, days", [(1, 4, 30), (2, 1, 3), (3, 120, 6), (4, 2, 12)])
def test_equals_the_pairs_taken_in_order(make_portfolio, seed, amounts, days):
    rng = random.Random(seed)
    loans, payments, instalments, parked = [], [], [], []
    for i in range(1, 26):
        start = DAY + dt.timedelta(days=rng.randrange(days))
        emi = Decimal(1000 + rng.randrange(amounts)) / 10
        loans.append((i, 1, "Auto", 100, Decimal("9.00"), 3, start, emi, "Active"))
        history = rng.choice(["", "M", "O", "OMO"])
        payments += history_rows(i, start, emi, history)
        instalments += [(i, n, start + dt.timedelta(days=30 * n), emi) for n in range(1, 4) if history[n - 1 : n] in ("", "M")]
    for emi_id in range(9000, 9060):
        due, amount = DAY + dt.timedelta(days=rng.randrange(days + 95)), Decimal(1000 + rng.randrange(amounts)) / 10
        payments.append((emi_id, SUSPENSE_LOAN_ID, 1, due, amount, "Late", due, 0, dt.datetime(2025, 1, 1)))
        parked.append((emi_id, due, amount))
    p = make_portfolio([], loans, payments + payments[-5:])
    got = suspense_assignment(p.loans, p.payments, dt.date(2025, 1, 1))
    want = greedy(parked, instalments)
    assert sorted(tuple(r) for r in got.collect()) == sorted(want) and len(want) > 10


def test_nothing_parked_or_nothing_open(make_portfolio):
    loan = (1, 1, "Auto", 100, Decimal("9.00"), 1, DAY, Decimal("5.00"), "Active")
    parked = (9, SUSPENSE_LOAN_ID, 1, DAY, Decimal("5.00"), "Late", DAY, 0, dt.datetime(2025, 1, 1))
    for loans, payments in (([loan], []), ([], [parked])):
        p = make_portfolio([], loans, payments)
        assert suspense_assignment(p.loans, p.payments).collect() == []


def test_pairs_of_a_dense_book_follow_its_payments(make_portfolio, monkeypatch):
    rng = random.Random(5)
    due = [DAY + dt.timedelta(days=30 + rng.randrange(8)) for _ in range(700)]
    amounts = [Decimal(rng.randrange(100_500, 120_500)) / 100 for _ in due]
    loans = [(i, 1, "Auto", 100, Decimal("9.00"), 1, due[i] - dt.timedelta(days=30), amounts[i], "Active") for i in range(400)]
    payments = [(i, SUSPENSE_LOAN_ID, 1, due[i], amounts[i], "Late", due[i], 0, dt.datetime(2025, 1, 1)) for i in range(400, 700)]
    found, near = [], suspense.cells_nearby

    def counted(*args):
        pairs = near(*args)
        found.append(pairs.count())
        return pairs

    monkeypatch.setattr(suspense, "cells_nearby", counted)
    p = make_portfolio([], loans, payments)
    got = suspense_assignment(p.loans, p.payments, dt.date(2025, 1, 1))
    want = greedy([(i, due[i], amounts[i]) for i in range(400, 700)], [(i, 1, due[i], amounts[i]) for i in range(400)])
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)
    assert len(found) > 1 and max(found) < 2 * len(payments)

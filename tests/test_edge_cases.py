"""Hand-worked results on a five-loan book: edges, ties, frames and rounding."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from lendspark.plans import rules as R
from tests.helpers import history_rows, rows_of


def test_scorecard_strict_edges_step_order_and_floor(book):
    out = dict(rows_of(R.default_probability(book.loans, book.customers), "loan_id", "default_probability"))
    assert out == {10: 0.293, 11: 0.209, 12: 0.302, 13: 0.085, 14: 0.01}


def test_flat_rate_instalments(book):
    out = dict(rows_of(R.flat_rate_emi(book.loans), "loan_id", "emi_amount"))
    assert out == {
        10: Decimal("61845.00"),
        11: Decimal("21666.67"),
        12: Decimal("70000.00"),
        13: Decimal("87500.00"),
        14: Decimal("10800.00"),
    }


def test_seasoning_counts_thirty_day_periods(book):
    out = dict(rows_of(R.loan_seasoning(book.loans), "loan_id", "months_elapsed"))
    assert out == {10: 24, 11: 28, 12: 27, 13: 25, 14: 12}


def test_schedule_steps_thirty_days(book):
    sched = R.repayment_schedule(book.loans)
    first = dict(rows_of(sched.where(F.col("month_number") == 1), "loan_id", "due_date"))
    assert first == {
        10: dt.date(2024, 3, 1),
        11: dt.date(2024, 2, 14),
        12: dt.date(2024, 3, 30),
        13: dt.date(2024, 5, 31),
        14: dt.date(2024, 7, 1),
    }
    assert sched.count() == 24 + 28 + 27 + 25 + 12


def test_streak_decays_instead_of_resetting(make_portfolio, book):
    rows = history_rows(77, dt.date(2024, 1, 1), Decimal("100.00"), "OMMOMOOOM")
    p = make_portfolio([], [], rows)
    out = rows_of(R.missed_streak(p.payments).orderBy("month_number"), "missed_streak")
    assert [v for (v,) in out] == [0, 1, 2, 1, 2, 1, 0, 0, 1]


def test_miss_probability_uses_the_streak_before(book):
    out = R.miss_probability(book.loans, book.customers, book.payments).where(F.col("loan_id") == 12)
    got = dict(rows_of(out, "month_number", "miss_probability"))
    assert (got[7], got[8], got[9]) == (0.151, 0.231, 0.311)


def test_lifecycle_flags_and_floors(book):
    out = dict(
        (k, (s, n))
        for k, s, n in rows_of(R.loan_lifecycle(book.loans, book.payments), "loan_id", "derived_status", "instalments_due")
    )
    assert out[10] == ("Defaulted", 8)
    assert out[12] == ("Defaulted", 9)
    assert out[13] == ("Active", 25)
    assert out[14] == ("Closed", 12)


def test_cure_rate_needs_a_later_record_back_at_zero(book):
    from lendspark.plans import reports as P

    got = rows_of(P.cure_rate_by_category(book.loans, book.payments), "loan_category", "delinquent_loans", "cured_loans", "cure_rate_pct")
    assert got == [("Auto", 1, 1, 100.0), ("Business", 1, 0, 0.0), ("Personal", 1, 1, 100.0)]


def test_exposure_counts_paid_instalments_and_rounds_per_loan(book):
    from lendspark.plans import reports as P

    got = rows_of(
        P.exposure_at_default(book.loans, book.payments),
        "loan_category", "defaulted_loans", "principal", "exposure_at_default", "exposure_pct",
    )
    assert got == [
        ("Auto", 1, 600000, Decimal("466666.67"), 77.78),
        ("Business", 1, 2400000, Decimal("2160000.00"), 90.0),
        ("Personal", 1, 1197000, Decimal("897750.00"), 75.0),
    ]


def test_aging_uses_the_latest_record_and_keeps_loans_without_records(make_portfolio):
    customers = [(1, 30, 50000, "Salaried", "A", 700)]
    day = dt.date(2024, 1, 1)
    loans = [
        (1, 1, "Home", 1000, Decimal("9.00"), 12, day, Decimal("1.00"), "Active"),
        (2, 1, "Home", 3000, Decimal("9.00"), 12, day, Decimal("1.00"), "Active"),
        (3, 1, "Home", 6000, Decimal("9.00"), 12, day, Decimal("1.00"), "Active"),
        (4, 1, "Home", 9000, Decimal("9.00"), 12, day, Decimal("1.00"), "Defaulted"),
    ]
    missed_then_paid = history_rows(2, day, Decimal("1.00"), "OMM")
    emi_id, loan_id, month, due, emi, _, _, _, loaded = missed_then_paid[-1]
    # A later correction of loan 2's last record: paid three days late after all.
    correction = (emi_id, loan_id, month, due, emi, "Late", due + dt.timedelta(days=3), 3, loaded + dt.timedelta(days=9))
    payments = (
        missed_then_paid
        + [correction]
        + history_rows(3, day, Decimal("1.00"), "MMMM")
        + history_rows(4, day, Decimal("1.00"), "MMMM")
    )
    p = make_portfolio(customers, loans, payments)
    from lendspark.plans import reports as P

    got = rows_of(P.delinquency_aging_snapshot(p.loans, p.payments), "delinquency_bucket", "loans", "principal", "loans_pct")
    # Loan 1 has no records; the correction turns loan 2's last miss into a payment, so its streak
    # decays from 1 back to 0; loan 3's streak is 4; loan 4 is not active.
    assert got == [("0", 2, 4000, 66.67), ("3+", 1, 6000, 33.33)]


def test_coded_status_answers_label_tests_like_the_raw_label(make_portfolio):
    from lendspark.operators.current import OTHER_STATUS, current_records
    from lendspark.plans import quality as Q

    customers = [(1, 30, 50000, "Salaried", "A", 700)]
    day = dt.date(2024, 1, 1)
    loans = [(1, 1, "Home", 1000, Decimal("9.00"), 12, day, Decimal("1.00"), "Active")]
    rows = history_rows(1, day, Decimal("1.00"), "OMLO")
    # Made-up feed faults for the test: a lower-case label, and a later correction to an unknown label.
    rows[1] = rows[1][:5] + ("missed",) + rows[1][6:]
    fix = rows[3]
    rows.append(fix[:5] + ("Paid",) + fix[6:8] + (fix[8] + dt.timedelta(days=2),))
    p = make_portfolio(customers, loans, rows)
    raw = current_records(p.payments, ["loan_id", "payment_status"])
    coded = current_records(p.payments, ["loan_id", "payment_status"], canonical_status=True)
    assert sorted(rows_of(raw, "emi_id", "payment_status")) == [(101, "On-Time"), (102, "missed"), (103, "Late"), (104, "Paid")]
    assert sorted(rows_of(coded, "emi_id", "payment_status")) == [
        (101, "On-Time"), (102, OTHER_STATUS), (103, "Late"), (104, OTHER_STATUS)
    ]
    for label in ("Missed", "Late", "On-Time"):
        for df in (raw, coded):
            assert df.where(F.col("payment_status") != label).count() == (4 if label == "Missed" else 3)
    counts = dict(rows_of(Q.domain_violations(p.customers, p.loans, p.payments, p.products), "rule", "violations"))
    assert counts["payment_status_domain"] == 2


def test_defaulted_loan_exposure_of_a_borrower_with_many_loans(spark):
    from lendspark.plans.reports import defaulted_loan_exposure

    loans = [(1, 7, 100, "Defaulted"), (2, 7, 50, "Defaulted"), (3, 7, 30, "Active"), (4, 7, 20, "Closed"), (5, 8, 10, "Defaulted"), (6, 9, 5, "Active")]
    found = defaulted_loan_exposure(spark.createDataFrame(loans, "loan_id long, customer_id long, loan_amount long, loan_status string"))
    assert {tuple(r) for r in found.collect()} == {(1, 7, 3, 1, 1, 1, 100, 30), (2, 7, 3, 1, 1, 1, 150, 30), (5, 8, 0, 0, 0, 0, 0, 0)}


def test_miss_probability_sorts_each_record_once(spark, book):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = R.miss_probability(book.loans, book.customers, book.payments)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Sort [loan_id") == 1

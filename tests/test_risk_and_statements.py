"""Risk and statement reports against plain SQL and small worked examples."""

from __future__ import annotations

import datetime as dt
import math
import uuid
from decimal import Decimal

import duckdb
import pytest

from lendspark import runners
from lendspark.plans import risk, statements
from lendspark.plans.risk import default_driver_ranking
from lendspark.schema import CUSTOMERS_SCHEMA, PAYMENTS_SCHEMA

from tests.helpers import rows_of

STATEMENTS = {
    "expected_loss_provision": risk.EXPECTED_LOSS_PROVISION_SQL,
    "risk_adjusted_return": risk.RISK_ADJUSTED_RETURN_SQL,
    "scorecard_backtest": risk.SCORECARD_BACKTEST_SQL,
    "loan_account_statement": statements.LOAN_ACCOUNT_STATEMENT_SQL,
    "miss_restatement_report": statements.MISS_RESTATEMENT_REPORT_SQL,
    "payment_version_history": statements.PAYMENT_VERSION_HISTORY_SQL,
    "suspense_match_proposals": statements.SUSPENSE_MATCH_PROPOSALS_SQL,
}
# The smallest sample has no parked payment that fits an open instalment.
SAMPLES = {"suspense_match_proposals": "sf0.01"}


def _in_order(rows):
    rows = [tuple(float(x) if isinstance(x, Decimal) else x for x in r) for r in rows]
    return sorted(rows, key=lambda r: [f"{x:.6g}" if isinstance(x, float) else str(x) for x in r])


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_report_equals_statement(spark, data_root, name):
    location = str(data_root / SAMPLES.get(name, "sf0.001"))
    con = duckdb.connect()
    for table in ("customers", "loans", "emi_payments"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{location}/{table}.parquet'")
    got = _in_order(getattr(runners, name)(spark, location).collect())
    want = _in_order(con.execute(STATEMENTS[name]).fetchall())
    assert len(got) == len(want) > 0
    for mine, other in zip(got, want, strict=True):
        assert mine == tuple(pytest.approx(x, rel=1e-12, abs=1e-9) if isinstance(x, float) else x for x in other)


def test_parked_payments_find_their_instalment(spark, make_portfolio):
    """Amounts may differ by one rupee and due dates by fifteen days, both inclusive."""
    start = dt.date(2026, 4, 2)
    loans = [(i, 1, "Auto", 1000, Decimal("10.00"), 12, start, Decimal(emi), "Active") for i, emi in ((5, "100.00"), (6, "102.00"))]
    first = start + dt.timedelta(days=30)

    def record(emi_id, loan_id, days, emi, status="On-Time", month=1):
        due = first + dt.timedelta(days=days)
        return (emi_id, loan_id, month, due, Decimal(emi), status, due, 0, dt.datetime(2026, 5, 30))

    suspense = 99999999999
    payments = [
        record(1, suspense, -15, "99.00", month=9),  # only loan 5
        record(2, suspense, 0, "101.00"),  # both loans
        record(3, suspense, -16, "100.00"),  # a day too early
        record(4, suspense, 0, "98.99"),  # a cent too low
        record(5, suspense, 0, "100.00", "Missed"),
        record(6, suspense, 45, "102.50"),  # second instalment of loan 6, which the book's date includes
        record(7, 6, 30, "102.00", month=3),
    ]
    p = make_portfolio([], loans, payments)
    found = statements.suspense_match_proposals(p.loans, p.payments, as_of=dt.date(2026, 6, 1))
    assert sorted(rows_of(found, "emi_id", "fitting_instalments", "loan_id", "month_number")) == [(1, 1, 5, 1), (2, 2, None, None), (6, 1, 6, 2)]


def test_driver_strength_is_cramers_v(spark, book):
    """Three of the five loans defaulted; the two traits below are worked out group by group."""
    found = {r.factor: r for r in default_driver_ranking(book.loans, book.customers, book.payments).collect()}
    assert set(found) == {"loan_category", "employment_type", "leverage", "credit_score", "first_miss", "tenure", "age"}

    def cramers_v(groups):
        n, d = sum(g[0] for g in groups), sum(g[1] for g in groups)
        x = sum((o - g[0] * t / n) ** 2 / (g[0] * t / n) for g in groups for o, t in ((g[1], d), (g[0] - g[1], n - d)))
        return math.sqrt(x / n)

    # Five categories with one loan each tell the outcomes fully apart.
    assert found["loan_category"].groups == 5
    assert found["loan_category"].strength == pytest.approx(1)
    assert found["tenure"].strength == pytest.approx(cramers_v([(2, 1), (3, 2)]))
    assert found["age"].strength == pytest.approx(cramers_v([(2, 2), (3, 1)]))
    assert all(r.driver_rank == 1 + sum(o.strength > r.strength for o in found.values()) for r in found.values())
    none = default_driver_ranking(book.loans.where("loan_status = 'Active'"), book.customers, book.payments).collect()
    assert {(r.strength, r.driver_rank) for r in none} == {(None, None)}


def test_history_is_the_same_in_any_order_of_loads(spark, scratch):
    day = dt.date(2024, 1, 1)
    feed = [(i, 7, 1, day, Decimal("5.00"), status, None, None, dt.datetime(2024, 1, load)) for i, status, load in
            ((1, "Missed", 2), (1, "Late", 9), (1, "On-Time", 5), (2, "Missed", 3), (1, "Late", 9))]
    tables = []
    for portions in ([feed], [feed[1:2], feed[:1], feed[2:], feed]):
        root = f"{scratch}/history-{uuid.uuid4().hex}"
        for rows in portions:
            history = statements.payment_version_history(spark, spark.createDataFrame(rows, PAYMENTS_SCHEMA), root)
        tables.append(sorted(rows_of(history, "emi_id", "version", "payment_status", "valid_from", "valid_to"), key=repr))
    moment = {d: dt.datetime(2024, 1, d) for d in (2, 3, 5, 9)}
    assert tables[0] == tables[1] == [
        (1, 1, "Missed", moment[2], moment[5]),
        (1, 2, "On-Time", moment[5], moment[9]),
        (1, 3, "Late", moment[9], None),
        (2, 1, "Missed", moment[3], None),
    ]


def test_labels_are_clean_after_one_run(spark, book, scratch):
    cities = ["Pune", "Pune", "PUNE ", "pune, Main Road 5", " , no town", "Delhi", "DELHI", "पुणे"]
    customers = spark.createDataFrame([(i, 30, 1, "Salaried", city, 700) for i, city in enumerate(cities)], CUSTOMERS_SCHEMA)
    labels = ["Home", "HOME", " home ", "Gold", "auto"]
    loans = spark.createDataFrame([(i, label) for i, label in enumerate(labels)], "loan_id long, loan_category string")
    database = f"clean_{uuid.uuid4().hex}"
    changes = statements.standardised_portfolio(customers, loans, book.products, database, f"{scratch}/{database}")
    assert set(rows_of(changes, "column_name", "stored_value", "clean_value", "rows")) == {
        ("city", "PUNE ", "Pune", 1),
        ("city", "pune, Main Road 5", "Pune", 1),
        ("city", "Delhi", "DELHI", 1),
        ("loan_category", "HOME", "Home", 1),
        ("loan_category", " home ", "Home", 1),
        ("loan_category", "auto", "Auto", 1),
    }
    again = statements.standardised_portfolio(
        spark.table(f"{database}.customers"), spark.table(f"{database}.loans"), book.products, f"{database}_2", f"{scratch}/{database}_2"
    )
    assert again.isEmpty()

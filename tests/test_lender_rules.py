"""Rules that a lender supplies as data, on a few made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from lendspark.plans.quality import ValueRule, lender_rule_check
from lendspark.schema import PAYMENTS_SCHEMA


def test_counts_per_rule_follow_the_rules_given(spark):
    customers = spark.createDataFrame([(1, 20, "Salaried"), (2, 21, "salaried"), (3, 68, None), (4, None, "Salaried")], "customer_id long, age int, employment_type string")
    loans = spark.createDataFrame([], "loan_id long, tenure_months int")
    day = dt.date(2024, 1, 1)
    payments = spark.createDataFrame(
        [(1, 7, 1, day, None, "Late", day, 500, dt.datetime(2024, 1, 2)), (1, 7, 1, day, None, "Late", day, 5, dt.datetime(2024, 1, 3))],
        PAYMENTS_SCHEMA,
    )
    rules = [
        ValueRule("customers", "age", 21, 68),
        ValueRule("customers", "employment_type", allowed=("Salaried",)),
        ValueRule("loans", "tenure_months", lowest=12),
        ValueRule("emi_payments", "days_late", highest=120),
    ]
    found = {tuple(r) for r in lender_rule_check(customers, loans, payments, rules).collect()}
    assert found == {
        ("customers.age", 3, 1),
        ("customers.employment_type", 3, 1),
        ("loans.tenure_months", 0, 0),
        ("emi_payments.days_late", 1, 0),
    }
    with pytest.raises(ValueError, match="loans.colour"):
        lender_rule_check(customers, loans, payments, [ValueRule("loans", "colour", 1)])

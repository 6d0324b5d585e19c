"""Shared fixtures: one local Spark session, the sample tables, and a builder of tiny portfolios."""

from __future__ import annotations

import datetime as dt
import os
import sys
import tempfile
from decimal import Decimal
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    from lendspark.session import build_session

    session = build_session(
        "local[*]",
        "lendspark-tests",
        shuffle_partitions=8,
        extra_conf={
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.lendspark.store": f"{scratch}/store",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def make_portfolio(spark):
    from lendspark.schema import CUSTOMERS_SCHEMA, LOANS_SCHEMA, PAYMENTS_SCHEMA, PRODUCTS_SCHEMA
    from lendspark.sources.portfolio import Portfolio

    from tests.helpers import PRODUCTS

    def build(customers, loans, payments, products=PRODUCTS):
        return Portfolio(
            customers=spark.createDataFrame(customers, CUSTOMERS_SCHEMA),
            loans=spark.createDataFrame(loans, LOANS_SCHEMA),
            payments=spark.createDataFrame(payments, PAYMENTS_SCHEMA),
            products=spark.createDataFrame(products, PRODUCTS_SCHEMA),
        )

    return build


@pytest.fixture(scope="session")
def book(make_portfolio):
    """Five borrowers and five loans whose results are worked out by hand."""
    customers = [
        (1, 27, 50000, "Salaried", "Pune", 599),
        (2, 28, 25000, "Business Owner", "Pune", 600),
        (3, 45, 100000, "Self-Employed", "Delhi", 800),
        (4, 60, 15000, "Salaried", "Delhi", 700),
        (5, 35, 40000, "Salaried", "Delhi", 801),
    ]
    spec = [
        (10, 1, "Personal", 1197000, "12.00", 24, dt.date(2024, 1, 31), "61845.00", "Defaulted", "OOMOOOOM"),
        (11, 1, "Auto", 600000, "10.00", 36, dt.date(2024, 1, 15), "21666.67", "Defaulted", "OOOMOOOOOM"),
        (12, 2, "Business", 2400000, "15.00", 60, dt.date(2024, 2, 29), "70000.00", "Defaulted", "OLOOOOMMM"),
        (13, 3, "Home", 6000000, "7.50", 120, dt.date(2024, 5, 1), "87500.00", "Active", "OOO"),
        (14, 5, "Education", 120000, "8.00", 12, dt.date(2024, 6, 1), "10800.00", "Closed", ""),
    ]
    from tests.helpers import history_rows

    loans, payments = [], []
    for loan_id, cid, cat, amt, rate, tenure, disbursed, emi, status, hist in spec:
        loans.append((loan_id, cid, cat, amt, Decimal(rate), tenure, disbursed, Decimal(emi), status))
        payments += history_rows(loan_id, disbursed, Decimal(emi), hist)
    return make_portfolio(customers, loans, payments)

"""Declared schemas, labels and lending constants of the book.

Everything here is data, not logic: the column layout each table is read and
written with, the status labels the analyses test against, and the default
product table and scorecard weights.  Callers may pass their own values to the
operators; these are only defaults.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import types as T

CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("monthly_income", T.LongType()),
        T.StructField("employment_type", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("credit_score", T.IntegerType()),
    ]
)

LOANS_SCHEMA = T.StructType(
    [
        T.StructField("loan_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("loan_category", T.StringType()),
        T.StructField("loan_amount", T.LongType()),
        T.StructField("interest_rate", T.DecimalType(5, 2)),
        T.StructField("tenure_months", T.IntegerType()),
        T.StructField("disbursed_date", T.DateType()),
        T.StructField("emi_amount", T.DecimalType(12, 2)),
        T.StructField("loan_status", T.StringType()),
    ]
)

PAYMENTS_SCHEMA = T.StructType(
    [
        T.StructField("emi_id", T.LongType()),
        T.StructField("loan_id", T.LongType()),
        T.StructField("month_number", T.IntegerType()),
        T.StructField("due_date", T.DateType()),
        T.StructField("emi_amount", T.DecimalType(12, 2)),
        T.StructField("payment_status", T.StringType()),
        T.StructField("paid_date", T.DateType()),
        T.StructField("days_late", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("loan_category", T.StringType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("min_amount", T.LongType()),
        T.StructField("max_amount", T.LongType()),
        T.StructField("tenure_options", T.ArrayType(T.IntegerType())),
        T.StructField("risk_multiplier", T.DecimalType(4, 2)),
        T.StructField("launched_on", T.DateType()),
    ]
)

# Table name -> declared schema, in load order (parents before children).
TABLE_SCHEMAS = {
    "customers": CUSTOMERS_SCHEMA,
    "loans": LOANS_SCHEMA,
    "emi_payments": PAYMENTS_SCHEMA,
    "loan_products": PRODUCTS_SCHEMA,
}

LENDING_TABLES = ("customers", "loans", "emi_payments")

# Primary key of each lending table.
PRIMARY_KEYS = {"customers": "customer_id", "loans": "loan_id", "emi_payments": "emi_id"}

# Columns declared NOT NULL: everything except a payment's paid date and lateness.
REQUIRED_COLUMNS = {
    "customers": [f.name for f in CUSTOMERS_SCHEMA.fields],
    "loans": [f.name for f in LOANS_SCHEMA.fields],
    "emi_payments": [
        f.name for f in PAYMENTS_SCHEMA.fields if f.name not in ("paid_date", "days_late")
    ],
}

# Status labels as the servicing system writes them.
DEFAULTED, CLOSED, ACTIVE = "Defaulted", "Closed", "Active"
LOAN_STATUSES = (DEFAULTED, CLOSED, ACTIVE)
MISSED, LATE, ON_TIME = "Missed", "Late", "On-Time"
PAYMENT_STATUSES = (MISSED, LATE, ON_TIME)
EMPLOYMENT_TYPES = ("Salaried", "Self-Employed", "Business Owner")

# Collections that could not be matched to a loan are parked under this loan id.
SUSPENSE_LOAN_ID = 99999999999

# The book is observed as of this date unless a caller says otherwise.
DEFAULT_AS_OF = _dt.date(2026, 6, 1)

# Instalments fall due every thirty days after disbursal.
PERIOD_DAYS = 30

# Value ranges of the book's borrowers and loans.
AGE_RANGE = (22, 60)
INCOME_FLOOR = 15_000
CREDIT_SCORE_RANGE = (300, 900)
INTEREST_RATE_RANGE = (Decimal("7.50"), Decimal("18.50"))

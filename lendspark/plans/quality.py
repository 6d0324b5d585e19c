"""Data-quality checks of the lending tables.

Primary keys, foreign keys and NOT NULL rules are declared but not enforced by
Parquet, and the servicing feed is dirty.  These checks report violations and
never drop or repair rows.  Wherever a check compares a large child table with
its parent, the child is first reduced per parent key (map-side), so the
anti join sees one row per key and a hot key such as the suspense account
costs nothing extra.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.lending import derived_days_late, derived_payment_status, flat_rate_emi, months_elapsed
from lendspark.operators.current import assigned_records, current_records
from lendspark.plans.sqltext import CURRENT_RECORDS_CTE
from lendspark.schema import (
    ACTIVE,
    AGE_RANGE,
    CLOSED,
    CREDIT_SCORE_RANGE,
    DEFAULT_AS_OF,
    DEFAULTED,
    EMPLOYMENT_TYPES,
    INCOME_FLOOR,
    INTEREST_RATE_RANGE,
    LOAN_STATUSES,
    MISSED,
    ON_TIME,
    PAYMENT_STATUSES,
    PAYMENTS_SCHEMA,
    PRIMARY_KEYS,
    REQUIRED_COLUMNS,
)


def _union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(customers: DataFrame, loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Primary-key values held by two or more stored rows, per table, with their copy count."""
    parts = []
    for name, df in (("customers", customers), ("loans", loans), ("emi_payments", payments)):
        key = PRIMARY_KEYS[name]
        counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
        parts.append(counts.select(F.lit(name).alias("table_name"), F.col(key).cast("long").alias("key_value"), "copies"))
    return _union_all(parts)


DUPLICATE_KEYS_SQL = """
SELECT 'customers' AS table_name, customer_id AS key_value, COUNT(*) AS copies FROM customers GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'loans', loan_id, COUNT(*) FROM loans GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'emi_payments', emi_id, COUNT(*) FROM emi_payments GROUP BY 2 HAVING COUNT(*) > 1
"""


def orphan_rows(customers: DataFrame, loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Child rows whose parent is missing, counted per missing parent id.

    Children are counted per parent id first; only those counts meet the
    parent table in the anti join.
    """
    loans_per_customer = loans.groupBy("customer_id").agg(F.count(F.lit(1)).alias("child_rows"))
    lost_loans = loans_per_customer.join(customers.select("customer_id"), "customer_id", "left_anti")
    rows_per_loan = payments.groupBy("loan_id").agg(F.count(F.lit(1)).alias("child_rows"))
    lost_rows = rows_per_loan.join(loans.select("loan_id"), "loan_id", "left_anti")
    return lost_loans.select(
        F.lit("loans").alias("child_table"), F.col("customer_id").alias("missing_id"), "child_rows"
    ).unionByName(lost_rows.select(F.lit("emi_payments").alias("child_table"), F.col("loan_id").alias("missing_id"), "child_rows"))


ORPHAN_ROWS_SQL = """
SELECT 'loans' AS child_table, l.customer_id AS missing_id, COUNT(*) AS child_rows
FROM loans l WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = l.customer_id)
GROUP BY l.customer_id
UNION ALL
SELECT 'emi_payments', e.loan_id, COUNT(*)
FROM emi_payments e WHERE NOT EXISTS (SELECT 1 FROM loans l WHERE l.loan_id = e.loan_id)
GROUP BY e.loan_id
"""


def null_violations(customers: DataFrame, loans: DataFrame, payments: DataFrame) -> DataFrame:
    """NULL count of every column declared NOT NULL, zeros included; one scan per table."""
    parts = []
    for name, df in (("customers", customers), ("loans", loans), ("emi_payments", payments)):
        cols = REQUIRED_COLUMNS[name]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        long = counts.unpivot([], cols, "column_name", "null_count")
        parts.append(long.select(F.lit(name).alias("table_name"), "column_name", F.col("null_count").cast("long")))
    return _union_all(parts)


NULL_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, COUNT(*) FILTER (WHERE {col} IS NULL) AS null_count FROM {table}"
    for table, cols in REQUIRED_COLUMNS.items()
    for col in cols
)


def _not_in(col: Column, values: Sequence) -> Column:
    """True unless the value is exactly one of ``values`` (NULL counts as outside)."""
    return F.coalesce(~col.isin(*values), F.lit(True))


def _outside(col: Column, lo, hi) -> Column:
    return F.coalesce(~col.between(lo, hi), F.lit(False))


def domain_violations(customers: DataFrame, loans: DataFrame, payments: DataFrame, products: DataFrame) -> DataFrame:
    """Rows breaking the book's value ranges and product rules, one count per rule, zeros included."""
    c = customers.agg(
        F.count_if(_outside(F.col("age"), *AGE_RANGE)).alias("age_range"),
        F.count_if(F.coalesce(F.col("monthly_income") < INCOME_FLOOR, F.lit(False))).alias("income_floor"),
        F.count_if(_outside(F.col("credit_score"), *CREDIT_SCORE_RANGE)).alias("score_range"),
        F.count_if(_not_in(F.col("employment_type"), EMPLOYMENT_TYPES)).alias("employment_domain"),
    )
    prod = products.select(
        F.col("loan_category").alias("_cat"), "min_amount", "max_amount", "tenure_options"
    )
    lp = loans.join(prod, loans["loan_category"] == prod["_cat"], "left")
    known = F.col("_cat").isNotNull()
    lo, hi = INTEREST_RATE_RANGE
    ln = lp.agg(
        F.count_if(~known).alias("category_unknown"),
        F.count_if(known & F.coalesce(~F.col("loan_amount").between(F.col("min_amount"), F.col("max_amount")), F.lit(True))).alias(
            "amount_range"
        ),
        F.count_if(known & F.coalesce(~F.array_contains(F.col("tenure_options"), F.col("tenure_months")), F.lit(True))).alias(
            "tenure_option"
        ),
        F.count_if(_outside(F.col("interest_rate"), F.lit(lo), F.lit(hi))).alias("rate_range"),
        F.count_if(_not_in(F.col("loan_status"), LOAN_STATUSES)).alias("loan_status_domain"),
    )
    cur = current_records(payments, ["payment_status", "paid_date", "days_late"], canonical_status=True)
    status = F.col("payment_status")
    pm = cur.agg(
        F.count_if(_not_in(status, PAYMENT_STATUSES)).alias("payment_status_domain"),
        F.count_if((status == F.lit(MISSED)) & (F.col("paid_date").isNotNull() | F.col("days_late").isNotNull())).alias(
            "missed_with_payment"
        ),
        F.count_if((status != F.lit(MISSED)) & F.col("paid_date").isNull()).alias("paid_without_date"),
        F.count_if((status == F.lit(ON_TIME)) & ~F.col("days_late").eqNullSafe(F.lit(0))).alias("ontime_nonzero_days"),
    )
    parts = []
    for df in (c, ln, pm):
        long = df.unpivot([], df.columns, "rule", "violations")
        parts.append(long.select("rule", F.col("violations").cast("long")))
    return _union_all(parts)


DOMAIN_VIOLATIONS_SQL = f"""
WITH {CURRENT_RECORDS_CTE},
lp AS (SELECT l.*, p.loan_category AS pc, p.min_amount, p.max_amount, p.tenure_options
       FROM loans l LEFT JOIN loan_products p ON p.loan_category = l.loan_category)
SELECT 'age_range' AS rule, COUNT(*) FILTER (WHERE age NOT BETWEEN 22 AND 60) AS violations FROM customers
UNION ALL SELECT 'income_floor', COUNT(*) FILTER (WHERE monthly_income < 15000) FROM customers
UNION ALL SELECT 'score_range', COUNT(*) FILTER (WHERE credit_score NOT BETWEEN 300 AND 900) FROM customers
UNION ALL SELECT 'employment_domain', COUNT(*) FILTER (WHERE employment_type IS NULL
       OR employment_type NOT IN ('Salaried', 'Self-Employed', 'Business Owner')) FROM customers
UNION ALL SELECT 'category_unknown', COUNT(*) FILTER (WHERE pc IS NULL) FROM lp
UNION ALL SELECT 'amount_range', COUNT(*) FILTER (WHERE pc IS NOT NULL
       AND (loan_amount IS NULL OR loan_amount NOT BETWEEN min_amount AND max_amount)) FROM lp
UNION ALL SELECT 'tenure_option', COUNT(*) FILTER (WHERE pc IS NOT NULL
       AND (tenure_months IS NULL OR NOT list_contains(tenure_options, tenure_months))) FROM lp
UNION ALL SELECT 'rate_range', COUNT(*) FILTER (WHERE interest_rate NOT BETWEEN 7.50 AND 18.50) FROM loans
UNION ALL SELECT 'loan_status_domain', COUNT(*) FILTER (WHERE loan_status IS NULL
       OR loan_status NOT IN ('Defaulted', 'Closed', 'Active')) FROM loans
UNION ALL SELECT 'payment_status_domain', COUNT(*) FILTER (WHERE payment_status IS NULL
       OR payment_status NOT IN ('Missed', 'Late', 'On-Time')) FROM cur
UNION ALL SELECT 'missed_with_payment', COUNT(*) FILTER (WHERE payment_status = 'Missed'
       AND (paid_date IS NOT NULL OR days_late IS NOT NULL)) FROM cur
UNION ALL SELECT 'paid_without_date', COUNT(*) FILTER (WHERE payment_status <> 'Missed' AND paid_date IS NULL) FROM cur
UNION ALL SELECT 'ontime_nonzero_days', COUNT(*) FILTER (WHERE payment_status = 'On-Time'
       AND days_late IS DISTINCT FROM 0) FROM cur
"""


@dataclass(frozen=True)
class ValueRule:
    """What a column may hold: values from ``lowest`` to ``highest`` (either may be absent), or the ``allowed`` texts."""

    table: str
    column: str
    lowest: Decimal | int | None = None
    highest: Decimal | int | None = None
    allowed: tuple[str, ...] | None = None

    def broken(self) -> Column:
        """True where the column holds a value that the rule forbids; NULL breaks no rule."""
        value, checks = F.col(self.column), []
        if self.lowest is not None:
            checks.append(value < F.lit(self.lowest))
        if self.highest is not None:
            checks.append(value > F.lit(self.highest))
        if self.allowed is not None:
            checks.append(~value.isin(*self.allowed))
        return reduce(Column.__or__, checks, F.lit(False))


LENDER_RULES = (
    ValueRule("customers", "age", 21, 68),
    ValueRule("customers", "monthly_income", 1),
    ValueRule("customers", "credit_score", 300, 900),
    ValueRule("customers", "employment_type", allowed=tuple(EMPLOYMENT_TYPES)),
    ValueRule("loans", "interest_rate", Decimal("7.50"), Decimal("18.50")),
    ValueRule("loans", "tenure_months", 12, 240),
    ValueRule("loans", "loan_status", allowed=tuple(LOAN_STATUSES)),
    ValueRule("emi_payments", "days_late", 0, 120),
)


def lender_rule_check(
    customers: DataFrame, loans: DataFrame, payments: DataFrame, rules: Sequence[ValueRule] = LENDER_RULES
) -> DataFrame:
    """Per rule of the lender, the values checked and those that break it, zeros included.

    Payments count as their current records.  Each table is read once for all
    of its rules.  A rule for an unknown table or column, or a second rule for
    one column, is an error.
    """
    tables = {"customers": customers, "loans": loans, "emi_payments": payments}
    names = [(r.table, r.column) for r in rules]
    unknown = [f"{t}.{c}" for t, c in names if t not in tables or c not in tables[t].columns]
    if unknown or len(set(names)) < len(names):
        raise ValueError(f"unknown columns: {', '.join(unknown)}" if unknown else "more than one rule for a column")
    parts = []
    for name, table in tables.items():
        own = [r for r in rules if r.table == name]
        if not own:
            continue
        rows = current_records(table, [r.column for r in own if r.column != "emi_id"]) if name == "emi_payments" else table
        counts = [
            F.struct(
                F.lit(f"{name}.{r.column}").alias("rule"),
                F.count(r.column).alias("rows_checked"),
                F.count_if(r.broken()).alias("violations"),
            )
            for r in own
        ]
        parts.append(rows.agg(F.array(*counts).alias("counts")).select(F.inline("counts")))
    return _union_all(parts)


def payment_gaps(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Instalment numbers 1..m missing from each loan's current records (m = its latest number).

    The feed is reduced once, to the distinct positive ``(loan_id,
    month_number)`` pairs (combined map-side, so a loan with any number of
    copies shrinks to its month range before it is shuffled by loan).  After
    the known-loan filter, each present month contributes the gap since the
    previous present month (from 1 for the first), generated inside its row.
    """
    records = current_records(payments, ["loan_id", "month_number"])
    months = records.where(F.col("month_number") >= 1).select("loan_id", "month_number").distinct()
    known = assigned_records(months).join(loans.select("loan_id"), "loan_id", "left_semi")
    previous = F.coalesce(F.lag("month_number").over(Window.partitionBy("loan_id").orderBy("month_number")), F.lit(0))
    spans = known.select("loan_id", "month_number", previous.alias("_prev"))
    gap = F.when(
        F.col("month_number") - F.col("_prev") > 1, F.sequence(F.col("_prev") + 1, F.col("month_number") - 1)
    )
    return spans.select("loan_id", F.explode(gap).alias("missing_month")).select(
        "loan_id", F.col("missing_month").cast("int").alias("missing_month")
    )


PAYMENT_GAPS_SQL = f"""
WITH {CURRENT_RECORDS_CTE},
k AS (SELECT e.loan_id, e.month_number FROM cur e JOIN loans l ON l.loan_id = e.loan_id),
m AS (SELECT loan_id, MAX(month_number) AS m FROM k GROUP BY loan_id)
SELECT m.loan_id, CAST(g.n AS INTEGER) AS missing_month
FROM m, range(1, m.m + 1) g(n)
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.loan_id = m.loan_id AND k.month_number = g.n)
"""


def emi_amount_mismatch(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Loans whose stored instalment is not the flat-rate formula, and records whose amount is not their loan's."""
    expected = flat_rate_emi(F.col("loan_amount"), F.col("interest_rate"), F.col("tenure_months"))
    bad_loans = (
        loans.select("loan_id", expected.alias("expected"), F.col("emi_amount").alias("actual"))
        .where(~F.col("expected").eqNullSafe(F.col("actual")))
        .select(F.lit("loan").alias("source"), F.col("loan_id").alias("row_id"), "expected", "actual")
    )
    records = current_records(payments, ["loan_id", "emi_amount"])
    joined = assigned_records(records).join(loans.select("loan_id", F.col("emi_amount").alias("expected")), "loan_id")
    bad_rows = joined.where(~F.col("emi_amount").eqNullSafe(F.col("expected"))).select(
        F.lit("payment").alias("source"), F.col("emi_id").alias("row_id"), "expected", F.col("emi_amount").alias("actual")
    )
    return bad_loans.unionByName(bad_rows)


EMI_AMOUNT_MISMATCH_SQL = f"""
WITH {CURRENT_RECORDS_CTE},
f AS (
    SELECT loan_id, emi_amount AS actual,
           CASE WHEN tenure_months > 0 THEN CAST(CAST(
               (CAST(loan_amount AS HUGEINT) * (120000 + CAST(interest_rate * 100 AS HUGEINT) * tenure_months) * 100 * 2
                + 120000 * tenure_months) // (2 * 120000 * CAST(tenure_months AS HUGEINT)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2))
           END AS expected
    FROM loans
)
SELECT 'loan' AS source, loan_id AS row_id, expected, actual FROM f WHERE expected IS DISTINCT FROM actual
UNION ALL
SELECT 'payment', e.emi_id, l.emi_amount, e.emi_amount
FROM cur e JOIN loans l ON l.loan_id = e.loan_id WHERE e.emi_amount IS DISTINCT FROM l.emi_amount
"""


def payment_status_consistency(payments: DataFrame) -> DataFrame:
    """Current records whose stored status or days late disagree with their dates."""
    records = current_records(payments, ["due_date", "paid_date", "payment_status", "days_late"])
    derived = records.select(
        "emi_id",
        "payment_status",
        "days_late",
        derived_payment_status(F.col("due_date"), F.col("paid_date")).alias("derived_status"),
        derived_days_late(F.col("due_date"), F.col("paid_date")).alias("derived_days_late"),
    )
    bad = ~F.col("payment_status").eqNullSafe(F.col("derived_status")) | ~F.col("days_late").eqNullSafe(
        F.col("derived_days_late")
    )
    return derived.where(bad)


PAYMENT_STATUS_CONSISTENCY_SQL = f"""
WITH {CURRENT_RECORDS_CTE},
d AS (
    SELECT emi_id, payment_status, days_late,
           CASE WHEN paid_date IS NULL THEN 'Missed' WHEN paid_date > due_date THEN 'Late' ELSE 'On-Time' END AS derived_status,
           CAST(CASE WHEN paid_date IS NULL THEN NULL WHEN paid_date > due_date THEN date_diff('day', due_date, paid_date)
                     ELSE 0 END AS INTEGER) AS derived_days_late
    FROM cur
)
SELECT * FROM d
WHERE payment_status IS DISTINCT FROM derived_status OR days_late IS DISTINCT FROM derived_days_late
"""


def loan_status_consistency(loans: DataFrame, payments: DataFrame, as_of=DEFAULT_AS_OF, min_default_months: int = 3) -> DataFrame:
    """Loans whose recorded status contradicts their tenure, seasoning or history, one row per issue."""
    records = current_records(payments, ["loan_id", "month_number"])
    hist = records.groupBy("loan_id").agg(
        F.count_distinct("month_number").alias("_h"), F.max("month_number").alias("_top")
    )
    base = loans.select("loan_id", "loan_status", "tenure_months", "disbursed_date").join(hist, "loan_id", "left")
    elapsed = months_elapsed(F.col("disbursed_date"), F.col("tenure_months"), as_of)
    status = F.col("loan_status")
    issues = F.array(
        F.when((status == F.lit(CLOSED)) & (F.coalesce(F.col("_h"), F.lit(0)) < F.col("tenure_months")), F.lit("closed_short_history")),
        F.when((status == F.lit(ACTIVE)) & (elapsed >= F.col("tenure_months")), F.lit("active_past_tenure")),
        F.when((status == F.lit(DEFAULTED)) & (elapsed < min_default_months), F.lit("defaulted_too_early")),
        F.when(F.col("_top") > F.col("tenure_months"), F.lit("history_beyond_tenure")),
    )
    flagged = base.select("loan_id", "loan_status", F.explode(issues).alias("issue"))
    return flagged.where(F.col("issue").isNotNull())


LOAN_STATUS_CONSISTENCY_SQL = f"""
WITH {CURRENT_RECORDS_CTE},
h AS (SELECT loan_id, COUNT(DISTINCT month_number) AS h, MAX(month_number) AS top FROM cur GROUP BY loan_id),
b AS (
    SELECT l.loan_id, l.loan_status, l.tenure_months, coalesce(h.h, 0) AS h, h.top,
           greatest(1, least(l.tenure_months, floor(date_diff('day', l.disbursed_date, DATE '2026-06-01') / 30.0))) AS e
    FROM loans l LEFT JOIN h ON h.loan_id = l.loan_id
)
SELECT loan_id, loan_status, 'closed_short_history' AS issue FROM b WHERE loan_status = 'Closed' AND h < tenure_months
UNION ALL SELECT loan_id, loan_status, 'active_past_tenure' FROM b WHERE loan_status = 'Active' AND e >= tenure_months
UNION ALL SELECT loan_id, loan_status, 'defaulted_too_early' FROM b WHERE loan_status = 'Defaulted' AND e < 3
UNION ALL SELECT loan_id, loan_status, 'history_beyond_tenure' FROM b WHERE top > tenure_months
"""


def repeated_payment_rows(payments: DataFrame) -> DataFrame:
    """Feed rows stored two or more times as exact copies (equal in all nine columns)."""
    cols = [f.name for f in PAYMENTS_SCHEMA.fields]
    counts = payments.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return counts.select("emi_id", "loaded_at", "copies")


REPEATED_PAYMENT_ROWS_SQL = """
SELECT emi_id, loaded_at, COUNT(*) AS copies FROM emi_payments
GROUP BY emi_id, loan_id, month_number, due_date, emi_amount, payment_status, paid_date, days_late, loaded_at
HAVING COUNT(*) > 1
"""


def normal_label(value: Column) -> Column:
    """A label with surrounding white space removed and letters lower-cased (Unicode-aware)."""
    return F.lower(F.regexp_replace(value, r"(?U)^\s+|\s+$", ""))


def label_variants(customers: DataFrame, loans: DataFrame) -> DataFrame:
    """Stored city and category labels that differ from another stored label only in case or blanks.

    Values are first counted per distinct label (map-side), so the window
    over normal forms runs on distinct labels, not on rows.
    """
    parts = []
    for column, df in (("city", customers), ("loan_category", loans)):
        values = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
        values = values.withColumn("normal_form", normal_label(F.col(column)))
        shared = F.count(F.lit(1)).over(Window.partitionBy("normal_form"))
        values = values.withColumn("_variants", shared).where(F.col("_variants") >= 2)
        parts.append(
            values.select(F.lit(column).alias("column_name"), F.col(column).alias("stored_value"), "normal_form", "rows")
        )
    return _union_all(parts)


LABEL_VARIANTS_SQL = """
WITH v AS (
    SELECT 'city' AS column_name, city AS stored_value, COUNT(*) AS rows FROM customers WHERE city IS NOT NULL GROUP BY city
    UNION ALL
    SELECT 'loan_category', loan_category, COUNT(*) FROM loans WHERE loan_category IS NOT NULL GROUP BY loan_category
),
n AS (SELECT *, lower(regexp_replace(stored_value, '^\\s+|\\s+$', '', 'g')) AS normal_form FROM v)
SELECT column_name, stored_value, normal_form, rows FROM n
QUALIFY COUNT(*) OVER (PARTITION BY column_name, normal_form) >= 2
"""

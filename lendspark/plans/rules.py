"""Lending rules applied to the book's own tables: the default scorecard, flat-rate
instalments, seasoning, lifecycle, repayment schedules, payment classification,
the decaying miss streak, the per-instalment miss model and its projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.functions.calendar import add_periods
from lendspark.functions.lending import (
    monthly_cost,
    DEFAULT_SCORECARD,
    Scorecard,
    derived_days_late,
    derived_payment_status,
    flat_rate_emi as flat_rate_emi_expr,
    months_elapsed,
)
from lendspark.operators.current import assigned_records, current_records
from lendspark.operators.streak import decaying_streak, last_record_streak
from lendspark.operators.summary import is_defaulted
from lendspark.plans.sqltext import CURRENT_RECORDS_CTE, ratio_sql
from lendspark.schema import ACTIVE, CLOSED, DEFAULT_AS_OF, DEFAULTED, PERIOD_DAYS
from lendspark.session import ensure_checkpoint_dir


def scored_loans(
    loans: DataFrame, customers: DataFrame, scorecard: Scorecard = DEFAULT_SCORECARD, how: str = "inner"
) -> DataFrame:
    """Loans joined to their borrower with ``_p``, the scorecard probability as an exact decimal.

    With ``how="left"`` loans without a known borrower stay, unscored.
    """
    joined = loans.join(
        customers.select("customer_id", "monthly_income", "credit_score", "age", "employment_type"), "customer_id", how
    )
    p = scorecard.probability(
        F.col("loan_amount"),
        F.col("monthly_income"),
        F.col("credit_score"),
        F.col("loan_category"),
        F.col("tenure_months"),
        F.col("age"),
        F.col("employment_type"),
    )
    return joined.withColumn("_p", p)


def default_probability(loans: DataFrame, customers: DataFrame, scorecard: Scorecard = DEFAULT_SCORECARD) -> DataFrame:
    """Scorecard default probability per loan with a known borrower.

    NULL when the category is not a scorecard product or the credit score is missing.
    """
    return scored_loans(loans, customers, scorecard).select("loan_id", F.col("_p").cast("double").alias("default_probability"))


DEFAULT_PROBABILITY_SQL = """
WITH j AS (
    SELECT l.loan_id, l.loan_amount, l.loan_category, l.tenure_months, c.age, c.employment_type, c.credit_score,
           greatest(12 * CAST(c.monthly_income AS HUGEINT), 1) AS den
    FROM loans l JOIN customers c ON c.customer_id = l.customer_id
),
s AS (
    SELECT loan_id, credit_score, loan_category,
           (0.06
            + CASE WHEN loan_amount > 8 * den THEN 0.18 WHEN loan_amount > 5 * den THEN 0.10
                   WHEN loan_amount > 3 * den THEN 0.05 ELSE 0 END
            + CASE WHEN credit_score < 600 THEN 0.15 WHEN credit_score < 700 THEN 0.06
                   WHEN credit_score > 800 THEN -0.05 ELSE 0 END)
           * CASE loan_category WHEN 'Home' THEN 0.5 WHEN 'Education' THEN 0.6 WHEN 'Auto' THEN 0.9
                  WHEN 'Business' THEN 1.1 WHEN 'Personal' THEN 1.3 END
           + CASE WHEN tenure_months >= 60 THEN 0.03 ELSE 0 END
           + CASE WHEN age < 28 THEN 0.04 ELSE 0 END
           + CASE WHEN employment_type = 'Business Owner' THEN 0.03
                  WHEN employment_type = 'Salaried' THEN -0.02 ELSE 0 END AS p
    FROM j
)
SELECT loan_id,
       CASE WHEN credit_score IS NULL OR loan_category NOT IN ('Home', 'Education', 'Auto', 'Business', 'Personal')
            THEN NULL ELSE CAST(least(greatest(p, 0.01), 0.85) AS DOUBLE) END AS default_probability
FROM s
"""


def flat_rate_emi(loans: DataFrame) -> DataFrame:
    """Each loan's flat-interest monthly instalment from amount, rate and tenure (the stored one is ignored)."""
    return loans.select(
        "loan_id", flat_rate_emi_expr(F.col("loan_amount"), F.col("interest_rate"), F.col("tenure_months")).alias("emi_amount")
    )


_EMI_SQL = ratio_sql(
    "CAST(loan_amount AS HUGEINT) * (120000 + CAST(interest_rate * 100 AS HUGEINT) * tenure_months) * 100",
    "120000 * CAST(tenure_months AS HUGEINT)",
    0,
)

FLAT_RATE_EMI_SQL = f"""
SELECT loan_id,
       CASE WHEN tenure_months > 0 THEN CAST(CAST({_EMI_SQL} AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS emi_amount
FROM loans
"""


def loan_effective_rate(loans: DataFrame) -> DataFrame:
    """The yearly rate each loan really costs, as its principal is paid back month by month.

    Flat interest is charged on the whole principal to the end, so the real
    rate is well above the stored one.  It is negative when the instalments
    add up to less than the principal, and NULL without a positive amount,
    instalment and tenure.
    """
    cost = monthly_cost(F.col("loan_amount"), F.col("emi_amount"), F.col("tenure_months"))
    return loans.select("loan_id", "interest_rate", (100 * F.expm1(12 * cost)).alias("effective_rate_pct"))


def loan_seasoning(loans: DataFrame, as_of=DEFAULT_AS_OF, period_days: int = PERIOD_DAYS) -> DataFrame:
    """Thirty-day periods each loan has run by ``as_of``, at least 1 and at most its tenure."""
    return loans.select(
        "loan_id", months_elapsed(F.col("disbursed_date"), F.col("tenure_months"), as_of, period_days).alias("months_elapsed")
    )


LOAN_SEASONING_SQL = """
SELECT loan_id,
       CAST(greatest(1, least(tenure_months, floor(date_diff('day', disbursed_date, DATE '2026-06-01') / 30.0))) AS INTEGER)
           AS months_elapsed
FROM loans
"""


def loan_lifecycle(loans: DataFrame, payments: DataFrame, as_of=DEFAULT_AS_OF, default_floor: int = 3) -> DataFrame:
    """Status and instalments due at ``as_of`` from seasoning, tenure and the default flag.

    A defaulted loan's default month is its highest current record number
    (``default_floor`` when it has none).  In order: flagged with at least
    ``default_floor`` periods run is Defaulted owing
    ``min(elapsed, max(floor, default month))``; otherwise a loan at full tenure
    is Closed owing all instalments; otherwise Active owing ``elapsed``.
    """
    last = current_records(payments, ["loan_id", "month_number"]).groupBy("loan_id").agg(
        F.max("month_number").alias("_last")
    )
    base = loans.select("loan_id", "loan_status", "tenure_months", "disbursed_date").join(last, "loan_id", "left")
    elapsed = months_elapsed(F.col("disbursed_date"), F.col("tenure_months"), as_of)
    base = base.withColumn("months_elapsed", elapsed)
    dm = F.coalesce(F.col("_last"), F.lit(default_floor))
    flagged = is_defaulted() & (F.col("months_elapsed") >= default_floor)
    full = F.col("months_elapsed") >= F.col("tenure_months")
    status = F.when(flagged, F.lit(DEFAULTED)).when(full, F.lit(CLOSED)).otherwise(F.lit(ACTIVE))
    due = (
        F.when(flagged, F.least(F.col("months_elapsed"), F.greatest(F.lit(default_floor), dm)))
        .when(full, F.col("tenure_months"))
        .otherwise(F.col("months_elapsed"))
    )
    return base.select("loan_id", "months_elapsed", status.alias("derived_status"), due.cast("int").alias("instalments_due"))


LOAN_LIFECYCLE_SQL = f"""
WITH {CURRENT_RECORDS_CTE},
last AS (SELECT loan_id, MAX(month_number) AS last_month FROM cur GROUP BY loan_id),
b AS (
    SELECT l.loan_id, l.loan_status, l.tenure_months, coalesce(last.last_month, 3) AS dm,
           CAST(greatest(1, least(l.tenure_months, floor(date_diff('day', l.disbursed_date, DATE '2026-06-01') / 30.0))) AS INTEGER) AS e
    FROM loans l LEFT JOIN last ON last.loan_id = l.loan_id
)
SELECT loan_id, e AS months_elapsed,
       CASE WHEN loan_status = 'Defaulted' AND e >= 3 THEN 'Defaulted'
            WHEN e >= tenure_months THEN 'Closed' ELSE 'Active' END AS derived_status,
       CAST(CASE WHEN loan_status = 'Defaulted' AND e >= 3 THEN least(e, greatest(3, dm))
                 WHEN e >= tenure_months THEN tenure_months ELSE e END AS INTEGER) AS instalments_due
FROM b
"""


def repayment_schedule(
    loans: DataFrame, as_of=DEFAULT_AS_OF, count_col: str | None = None, period_days: int = PERIOD_DAYS, carried: Sequence[str] = ()
) -> DataFrame:
    """Expand each loan into instalments 1..n due every thirty days after disbursal.

    ``n`` is the loan's seasoning at ``as_of`` unless ``count_col`` names
    another count column.  Columns named in ``carried`` are repeated with each
    instalment.  Rows are generated inside each task; nothing shuffles.
    """
    n = F.col(count_col) if count_col else months_elapsed(F.col("disbursed_date"), F.col("tenure_months"), as_of, period_days)
    base = loans.select("loan_id", "disbursed_date", "emi_amount", *carried, n.alias("_n")).where(F.col("_n") >= 1)
    exploded = base.select(
        "loan_id", "disbursed_date", "emi_amount", *carried, F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("month_number")
    )
    return exploded.select(
        "loan_id",
        F.col("month_number").cast("int"),
        add_periods(F.col("disbursed_date"), F.col("month_number"), period_days).alias("due_date"),
        "emi_amount",
        *carried,
    )


REPAYMENT_SCHEDULE_SQL = """
WITH n AS (
    SELECT loan_id, disbursed_date, emi_amount,
           CAST(greatest(1, least(tenure_months, floor(date_diff('day', disbursed_date, DATE '2026-06-01') / 30.0))) AS INTEGER) AS n
    FROM loans
)
SELECT loan_id, CAST(m AS INTEGER) AS month_number, CAST(disbursed_date + CAST(30 * m AS INTEGER) AS DATE) AS due_date, emi_amount
FROM n, range(1, n + 1) t(m)
"""


def classify_payments(payments: DataFrame) -> DataFrame:
    """Status and days late implied by each current record's due and paid dates."""
    records = current_records(payments, ["due_date", "paid_date"])
    return records.select(
        "emi_id",
        derived_payment_status(F.col("due_date"), F.col("paid_date")).alias("derived_status"),
        derived_days_late(F.col("due_date"), F.col("paid_date")).alias("derived_days_late"),
    )


CLASSIFY_PAYMENTS_SQL = f"""
WITH {CURRENT_RECORDS_CTE}
SELECT emi_id,
       CASE WHEN paid_date IS NULL THEN 'Missed' WHEN paid_date > due_date THEN 'Late' ELSE 'On-Time' END AS derived_status,
       CAST(CASE WHEN paid_date IS NULL THEN NULL WHEN paid_date > due_date THEN date_diff('day', due_date, paid_date)
                 ELSE 0 END AS INTEGER) AS derived_days_late
FROM cur
"""


def missed_streak(payments: DataFrame) -> DataFrame:
    """The decaying miss counter after every current record, for every loan id.

    The suspense account is one very large key, so the scan runs in range
    blocks (see :mod:`lendspark.operators.streak`).
    """
    records = current_records(payments, ["loan_id", "month_number", "payment_status"], canonical_status=True)
    streaks = decaying_streak(records, split_hot_keys=True)
    return streaks.select("emi_id", "loan_id", "month_number", "missed_streak")


MISSED_STREAK_SQL = f"""
WITH {CURRENT_RECORDS_CTE},
x AS (
    SELECT emi_id, loan_id, month_number,
           SUM(CASE WHEN payment_status = 'Missed' THEN 1 ELSE -1 END)
               OVER (PARTITION BY loan_id ORDER BY month_number, emi_id ROWS UNBOUNDED PRECEDING) AS s
    FROM cur
)
SELECT emi_id, loan_id, month_number,
       CAST(s - least(0, MIN(s) OVER (PARTITION BY loan_id ORDER BY month_number, emi_id ROWS UNBOUNDED PRECEDING))
            AS INTEGER) AS missed_streak
FROM x
"""


def miss_probability(
    loans: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    scorecard: Scorecard = DEFAULT_SCORECARD,
    base_rate: Decimal = Decimal("0.03"),
    streak_weight: Decimal = Decimal("0.08"),
) -> DataFrame:
    """Modelled chance that each current record of a scored loan was missed.

    ``base`` is half the loan's scorecard probability when it defaulted, else
    ``base_rate``; the chance is ``min(1, base + streak_weight × prior streak)``.
    It conditions on the outcome, so it describes the past rather than forecasting.
    """
    scored = scored_loans(loans, customers, scorecard).select(
        "loan_id",
        F.when(is_defaulted(), F.col("_p") / F.lit(2)).otherwise(F.lit(base_rate)).alias("_base"),
    )
    records = current_records(payments, ["loan_id", "month_number", "payment_status"], canonical_status=True)
    # A hash join leaves the records unsorted, so that each task sorts them once, for the streak, and not twice.
    known = assigned_records(records).join(scored.hint("shuffle_hash"), "loan_id")
    streaks = decaying_streak(known)
    p = F.col("_base") + F.lit(streak_weight) * F.col("prior_streak")
    capped = F.when(p > F.lit(1), F.lit(Decimal(1))).otherwise(p)
    return streaks.select("emi_id", "loan_id", "month_number", capped.cast("double").alias("miss_probability"))


MISS_PROBABILITY_SQL = f"""
WITH {CURRENT_RECORDS_CTE},
dp AS ({DEFAULT_PROBABILITY_SQL.replace("CAST(least(greatest(p, 0.01), 0.85) AS DOUBLE)", "least(greatest(p, 0.01), 0.85)")}),
base AS (
    SELECT l.loan_id, CASE WHEN l.loan_status = 'Defaulted' THEN dp.default_probability / 2 ELSE 0.03 END AS b
    FROM loans l JOIN dp ON dp.loan_id = l.loan_id
),
x AS (
    SELECT e.emi_id, e.loan_id, e.month_number, base.b,
           SUM(CASE WHEN e.payment_status = 'Missed' THEN 1 ELSE -1 END)
               OVER (PARTITION BY e.loan_id ORDER BY e.month_number, e.emi_id ROWS UNBOUNDED PRECEDING) AS s
    FROM cur e JOIN base ON base.loan_id = e.loan_id
),
y AS (
    SELECT *, MIN(s) OVER (PARTITION BY loan_id ORDER BY month_number, emi_id ROWS UNBOUNDED PRECEDING) AS m FROM x
),
z AS (
    SELECT *, coalesce(lag(s - least(0, m)) OVER (PARTITION BY loan_id ORDER BY month_number, emi_id), 0) AS prior FROM y
)
SELECT emi_id, loan_id, month_number,
       CASE WHEN b IS NOT NULL THEN CAST(least(1, b + 0.08 * prior) AS DOUBLE) END AS miss_probability
FROM z
"""


def expected_miss_table(max_steps: int, base_rate: float = 0.03, streak_weight: float = 0.08) -> list[tuple[int, int, float]]:
    """Expected misses over ``k`` future instalments from streak ``s``, for every ``s`` below saturation.

    The miss chance ``min(1, base + weight × s)`` reaches 1 at a fixed streak
    ``s_sat``; from there every instalment misses, so the expectation is ``k``.
    Below it the exact expectation follows the recurrence
    ``E(s, k) = q(s)(1 + E(s+1, k-1)) + (1 - q(s)) E(max(0, s-1), k-1)``.
    The table has ``s_sat × (max_steps + 1)`` entries: it depends on the
    model and the longest remaining tenure, never on the number of loans.
    """
    s_sat = 0
    while base_rate + streak_weight * s_sat < 1:
        s_sat += 1
    prev = [0.0] * (s_sat + 1)
    rows = [(s, 0, 0.0) for s in range(s_sat)]
    for k in range(1, max_steps + 1):
        cur = []
        for s in range(s_sat):
            q = min(1.0, base_rate + streak_weight * s)
            up = (k - 1) if s + 1 >= s_sat else prev[s + 1]
            cur.append(q * (1 + up) + (1 - q) * prev[max(0, s - 1)])
        cur.append(float(k))
        rows.extend((s, k, cur[s]) for s in range(s_sat))
        prev = cur
    return rows


def projected_missed_instalments(
    loans: DataFrame, payments: DataFrame, base_rate: float = 0.03, streak_weight: float = 0.08
) -> DataFrame:
    """Expected future misses of each active loan, carrying its current streak forward.

    Per active loan with records: ``remaining = tenure − last instalment number``
    (no row when not positive) and the streak after its last record; the
    expectation is looked up in :func:`expected_miss_table`, whose size is
    bounded by the model and the longest remaining tenure.  The per-loan frame is checkpointed once, since
    both the table size and the result are computed from it.
    """
    active = loans.where(F.col("loan_status") == F.lit(ACTIVE)).select("loan_id", "tenure_months")
    records = current_records(payments, ["loan_id", "month_number", "payment_status"], canonical_status=True)
    known = assigned_records(records).join(active.select("loan_id"), "loan_id", "left_semi")
    last = last_record_streak(known)
    per_loan = last.join(active, "loan_id").select(
        "loan_id",
        (F.col("tenure_months") - F.col("month_number")).cast("int").alias("remaining_instalments"),
        F.col("missed_streak").cast("int").alias("current_streak"),
    ).where(F.col("remaining_instalments") > 0)
    ensure_checkpoint_dir(loans.sparkSession)
    per_loan = per_loan.checkpoint(eager=True)
    max_steps = per_loan.agg(F.max("remaining_instalments")).first()[0] or 0
    table = expected_miss_table(int(max_steps), base_rate, streak_weight)
    s_sat = len(table) // (int(max_steps) + 1) if table else 0
    lookup = per_loan.sparkSession.createDataFrame(table, "_s int, remaining_instalments int, _e double")
    keyed = per_loan.withColumn("_s", F.least(F.col("current_streak"), F.lit(max(s_sat - 1, 0))))
    joined = keyed.join(lookup, ["_s", "remaining_instalments"], "left")
    saturated = F.col("current_streak") >= F.lit(s_sat)
    expected = F.when(saturated, F.col("remaining_instalments").cast("double")).otherwise(F.col("_e"))
    return joined.select("loan_id", "remaining_instalments", "current_streak", expected.alias("expected_future_misses"))

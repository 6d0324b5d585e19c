"""Portfolio reports beyond the core analyses: collections, lateness, cash flow,
vintage curves, per-loan repayment features, borrower exposure and the KPI snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.calendar import add_periods, month_key, quarter_key
from lendspark.functions.labels import first_miss_group, score_band
from lendspark.functions.rounding import rate_pct
from lendspark.operators.current import assigned_records, current_records, known_loan_records
from lendspark.operators.streak import decaying_streak, last_record_streak
from lendspark.operators.summary import default_counts, first_missed_months, is_defaulted, rolling_miss_counts
from lendspark.plans.analyses import SCORE_BAND_SQL_CASE
from lendspark.plans.sqltext import CURRENT_RECORDS_CTE, rate_sql
from lendspark.schema import ACTIVE, CLOSED, DEFAULTED, LATE, MISSED, ON_TIME

_DEC = "decimal(22,2)"


def days_late_distribution(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Late payments of known loans per number of days late, with each count's share."""
    records = current_records(payments, ["loan_id", "payment_status", "days_late"], canonical_status=True)
    late = records.where((F.col("payment_status") == F.lit(LATE)) & F.col("days_late").isNotNull())
    late = known_loan_records(late, loans)
    counts = late.groupBy("days_late").agg(F.count(F.lit(1)).alias("late_payments"))
    share = rate_pct(F.col("late_payments"), F.sum("late_payments").over(Window.partitionBy()))
    return counts.select("days_late", "late_payments", share.alias("share_pct")).orderBy("days_late")


DAYS_LATE_DISTRIBUTION_SQL = f"""
WITH {CURRENT_RECORDS_CTE},
g AS (SELECT e.days_late, COUNT(*) AS late_payments FROM cur e JOIN loans l ON l.loan_id = e.loan_id
      WHERE e.payment_status = 'Late' AND e.days_late IS NOT NULL GROUP BY e.days_late)
SELECT days_late, late_payments, {rate_sql('late_payments', 'SUM(late_payments) OVER ()')} AS share_pct FROM g
"""


def scheduled_instalment_cashflow(loans: DataFrame) -> DataFrame:
    """Instalments and amounts falling due per calendar month over the full tenure of active loans.

    Each loan's instalments are generated inside its task; because due dates
    only move forward, a loan's first instalment in a month is the one whose
    previous instalment fell in another month.  Counting those flags gives the distinct
    loans per month with plain sums, so the whole report combines map-side and
    only per-task partial sums per month are shuffled (no distinct aggregation
    over the exploded schedule).
    """
    active = loans.where(F.col("loan_status") == F.lit(ACTIVE)).where(F.col("tenure_months") >= 1)
    schedule = active.select(
        "emi_amount", "disbursed_date", F.explode(F.sequence(F.lit(1), F.col("tenure_months"))).alias("_m")
    )
    due = add_periods(F.col("disbursed_date"), F.col("_m"))
    previous = add_periods(F.col("disbursed_date"), F.col("_m") - 1)
    first = (F.col("_m") == 1) | (F.trunc(due, "month") != F.trunc(previous, "month"))
    return (
        schedule.groupBy(month_key(due).alias("due_month"))
        .agg(
            F.count(F.lit(1)).alias("instalments"),
            F.sum("emi_amount").cast(_DEC).alias("amount_scheduled"),
            F.count_if(first).alias("loans"),
        )
        .orderBy("due_month")
    )


SCHEDULED_INSTALMENT_CASHFLOW_SQL = """
WITH s AS (
    SELECT l.loan_id, l.emi_amount, strftime(CAST(l.disbursed_date + CAST(30 * m AS INTEGER) AS DATE), '%Y-%m') AS due_month
    FROM loans l, range(1, l.tenure_months + 1) t(m)
    WHERE l.loan_status = 'Active'
)
SELECT due_month, COUNT(*) AS instalments, CAST(SUM(emi_amount) AS DECIMAL(22,2)) AS amount_scheduled,
       COUNT(DISTINCT loan_id) AS loans
FROM s GROUP BY due_month
"""


def months_to_default_distribution(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """How many instalments defaulted loans (with records) ran, per category, with shares."""
    defaulted = loans.where(is_defaulted()).select("loan_id", "loan_category")
    records = current_records(payments, ["loan_id", "month_number"])
    last = records.groupBy("loan_id").agg(F.max("month_number").alias("months_on_book"))
    counts = defaulted.join(last, "loan_id").groupBy("loan_category", "months_on_book").agg(
        F.count(F.lit(1)).alias("defaulted_loans")
    )
    share = rate_pct(F.col("defaulted_loans"), F.sum("defaulted_loans").over(Window.partitionBy("loan_category")))
    return counts.select("loan_category", "months_on_book", "defaulted_loans", share.alias("share_pct"))


MONTHS_TO_DEFAULT_DISTRIBUTION_SQL = f"""
WITH {CURRENT_RECORDS_CTE},
m AS (SELECT loan_id, MAX(month_number) AS mob FROM cur GROUP BY loan_id),
g AS (SELECT l.loan_category, m.mob AS months_on_book, COUNT(*) AS defaulted_loans
      FROM loans l JOIN m ON m.loan_id = l.loan_id WHERE l.loan_status = 'Defaulted' GROUP BY 1, 2)
SELECT loan_category, months_on_book, defaulted_loans,
       {rate_sql('defaulted_loans', 'SUM(defaulted_loans) OVER (PARTITION BY loan_category)')} AS share_pct
FROM g
"""


def late_arrival_report(payments: DataFrame, threshold_days: int = 30) -> DataFrame:
    """Per load month: rows loaded, rows that arrived more than ``threshold_days`` after their event, worst delay."""
    event = F.coalesce(F.col("paid_date"), F.col("due_date"))
    lag = F.datediff(F.to_date(F.col("loaded_at")), event)
    rows = payments.select(month_key(F.col("loaded_at")).alias("load_month"), lag.alias("_lag"))
    return rows.groupBy("load_month").agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_if(F.col("_lag") > threshold_days).alias("late_rows"),
        F.max("_lag").cast("int").alias("max_lag_days"),
    ).orderBy("load_month")


LATE_ARRIVAL_REPORT_SQL = """
WITH r AS (
    SELECT strftime(loaded_at, '%Y-%m') AS load_month,
           date_diff('day', coalesce(paid_date, due_date), CAST(loaded_at AS DATE)) AS lag
    FROM emi_payments
)
SELECT load_month, COUNT(*) AS rows_loaded, COUNT(*) FILTER (WHERE lag > 30) AS late_rows,
       CAST(MAX(lag) AS INTEGER) AS max_lag_days
FROM r GROUP BY load_month
"""


def vintage_default_curve(loans: DataFrame, payments: DataFrame, default_floor: int = 3) -> DataFrame:
    """Cumulative default rate of each disbursal-quarter cohort by months on book.

    A defaulted loan's default month is its latest record number
    (``default_floor`` without records).  Loans are counted once per
    (cohort, default month); one grouping per cohort then yields its size, its
    last default month ``M`` and the list of (month, defaults) pairs, which is
    never longer than the cohort's ``M`` rows of output.  The grid 1..M is
    generated inside each cohort row and each cell sums the pairs up to its
    month, so the feed is reduced once and nothing is joined back.
    """
    records = current_records(payments, ["loan_id", "month_number"])
    last = records.groupBy("loan_id").agg(F.max("month_number").alias("_last"))
    tagged = loans.select("loan_id", "loan_status", quarter_key(F.col("disbursed_date")).alias("cohort")).join(
        last, "loan_id", "left"
    )
    dm = F.when(is_defaulted(), F.coalesce(F.col("_last"), F.lit(default_floor)))
    per_month = tagged.groupBy("cohort", dm.alias("_dm")).agg(F.count(F.lit(1)).alias("_n"))
    defaults = F.when(
        F.col("_dm").isNotNull(), F.struct(F.greatest(F.col("_dm"), F.lit(1)).alias("m"), F.col("_n").alias("n"))
    )
    cohorts = per_month.groupBy("cohort").agg(
        F.sum("_n").alias("cohort_loans"), F.max("_dm").alias("_M"), F.collect_list(defaults).alias("_defaults")
    ).where(F.col("_M") >= 1)
    grid = cohorts.select(
        "cohort", "cohort_loans", "_defaults", F.explode(F.sequence(F.lit(1), F.col("_M"))).alias("months_on_book")
    )
    cumulative = F.aggregate(
        F.filter("_defaults", lambda d: d["m"] <= F.col("months_on_book")),
        F.lit(0).cast("long"),
        lambda acc, d: acc + d["n"],
    )
    curve = grid.withColumn("cumulative_defaults", cumulative)
    return curve.select(
        "cohort",
        F.col("months_on_book").cast("int"),
        "cohort_loans",
        "cumulative_defaults",
        rate_pct(F.col("cumulative_defaults"), F.col("cohort_loans")).alias("cumulative_default_rate_pct"),
    )


VINTAGE_DEFAULT_CURVE_SQL = f"""
WITH {CURRENT_RECORDS_CTE},
last AS (SELECT loan_id, MAX(month_number) AS lm FROM cur GROUP BY loan_id),
t AS (
    SELECT year(l.disbursed_date) || '-Q' || quarter(l.disbursed_date) AS cohort,
           CASE WHEN l.loan_status = 'Defaulted' THEN coalesce(last.lm, 3) END AS dm
    FROM loans l LEFT JOIN last ON last.loan_id = l.loan_id
),
c AS (SELECT cohort, COUNT(*) AS cohort_loans, MAX(dm) AS mx FROM t GROUP BY cohort HAVING MAX(dm) >= 1),
g AS (SELECT c.cohort, c.cohort_loans, CAST(m AS INTEGER) AS months_on_book FROM c, range(1, c.mx + 1) r(m))
SELECT g.cohort, g.months_on_book, g.cohort_loans,
       (SELECT COUNT(*) FROM t WHERE t.cohort = g.cohort AND t.dm <= g.months_on_book) AS cumulative_defaults,
       {rate_sql('(SELECT COUNT(*) FROM t WHERE t.cohort = g.cohort AND t.dm <= g.months_on_book)', 'g.cohort_loans')}
           AS cumulative_default_rate_pct
FROM g
"""


def loan_payment_features(loans: DataFrame, payments: DataFrame, window: int = 6) -> DataFrame:
    """One row of repayment behaviour per loan, loans without records included.

    The rolling window and the streak scan share one sort of the known
    records by ``(loan_id, month_number, emi_id)``; the per-loan reduction
    keeps that partitioning.
    """
    records = current_records(payments, ["loan_id", "month_number", "payment_status", "days_late"], canonical_status=True)
    known = known_loan_records(records, loans)
    scanned = decaying_streak(rolling_miss_counts(known, window))
    status = F.col("payment_status")
    per_loan = scanned.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("instalments"),
        F.count_if(status == F.lit(MISSED)).alias("missed"),
        F.count_if(status == F.lit(LATE)).alias("late"),
        F.count_if(status == F.lit(ON_TIME)).alias("on_time"),
        F.min(F.when(status == F.lit(MISSED), F.col("month_number"))).alias("first_missed_month"),
        F.max("month_number").alias("last_month"),
        F.sum(F.when(status == F.lit(LATE), F.col("days_late"))).alias("late_days_total"),
        F.max("missed_in_window").alias("worst_6mo_missed_count"),
        F.max(F.struct("month_number", "emi_id", "missed_streak"))["missed_streak"].alias("current_streak"),
    )
    out = loans.select("loan_id").join(per_loan, "loan_id", "left")
    zero = F.lit(0)
    return out.select(
        "loan_id",
        F.coalesce("instalments", zero).cast("long").alias("instalments"),
        F.coalesce("missed", zero).cast("long").alias("missed"),
        F.coalesce("late", zero).cast("long").alias("late"),
        F.coalesce("on_time", zero).cast("long").alias("on_time"),
        F.col("first_missed_month").cast("int"),
        F.col("last_month").cast("int"),
        F.coalesce("late_days_total", zero).cast("long").alias("late_days_total"),
        F.coalesce("worst_6mo_missed_count", zero).cast("long").alias("worst_6mo_missed_count"),
        F.coalesce("current_streak", zero).cast("int").alias("current_streak"),
    )


LOAN_PAYMENT_FEATURES_SQL = f"""
WITH {CURRENT_RECORDS_CTE},
k AS (SELECT e.* FROM cur e JOIN loans l ON l.loan_id = e.loan_id),
w AS (
    SELECT *,
           SUM(CASE WHEN payment_status = 'Missed' THEN 1 ELSE 0 END)
               OVER (PARTITION BY loan_id ORDER BY month_number, emi_id ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS m6,
           SUM(CASE WHEN payment_status = 'Missed' THEN 1 ELSE -1 END)
               OVER (PARTITION BY loan_id ORDER BY month_number, emi_id ROWS UNBOUNDED PRECEDING) AS s,
           row_number() OVER (PARTITION BY loan_id ORDER BY month_number DESC, emi_id DESC) AS rn_desc
    FROM k
),
w2 AS (SELECT *, s - least(0, MIN(s) OVER (PARTITION BY loan_id ORDER BY month_number, emi_id ROWS UNBOUNDED PRECEDING)) AS streak FROM w),
g AS (
    SELECT loan_id, COUNT(*) AS instalments,
           COUNT(*) FILTER (WHERE payment_status = 'Missed') AS missed,
           COUNT(*) FILTER (WHERE payment_status = 'Late') AS late,
           COUNT(*) FILTER (WHERE payment_status = 'On-Time') AS on_time,
           MIN(CASE WHEN payment_status = 'Missed' THEN month_number END) AS first_missed_month,
           MAX(month_number) AS last_month,
           SUM(CASE WHEN payment_status = 'Late' THEN days_late END) AS late_days_total,
           MAX(m6) AS worst, MAX(CASE WHEN rn_desc = 1 THEN streak END) AS current_streak
    FROM w2 GROUP BY loan_id
)
SELECT l.loan_id, coalesce(g.instalments, 0) AS instalments, coalesce(g.missed, 0) AS missed,
       coalesce(g.late, 0) AS late, coalesce(g.on_time, 0) AS on_time,
       CAST(g.first_missed_month AS INTEGER) AS first_missed_month, CAST(g.last_month AS INTEGER) AS last_month,
       CAST(coalesce(g.late_days_total, 0) AS BIGINT) AS late_days_total,
       CAST(coalesce(g.worst, 0) AS BIGINT) AS worst_6mo_missed_count,
       CAST(coalesce(g.current_streak, 0) AS INTEGER) AS current_streak
FROM loans l LEFT JOIN g ON g.loan_id = l.loan_id
"""


def customer_exposure_summary(customers: DataFrame, loans: DataFrame) -> DataFrame:
    """Per borrower: loans by status, total principal and running instalments (zeros without loans)."""
    status = F.col("loan_status")
    per_customer = loans.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_loans"),
        F.count_if(status == F.lit(ACTIVE)).alias("active_loans"),
        F.count_if(status == F.lit(CLOSED)).alias("closed_loans"),
        F.count_if(status == F.lit(DEFAULTED)).alias("defaulted_loans"),
        F.sum("loan_amount").alias("total_sanctioned"),
        F.sum(F.when(status == F.lit(ACTIVE), F.col("emi_amount"))).alias("active_instalments"),
    )
    out = customers.select("customer_id").join(per_customer, "customer_id", "left")
    zero = F.lit(0)
    return out.select(
        "customer_id",
        *[F.coalesce(c, zero).cast("long").alias(c) for c in ("total_loans", "active_loans", "closed_loans", "defaulted_loans", "total_sanctioned")],
        F.coalesce(F.col("active_instalments"), F.lit(0)).cast(_DEC).alias("active_instalments"),
    )


CUSTOMER_EXPOSURE_SUMMARY_SQL = """
WITH g AS (
    SELECT customer_id, COUNT(*) AS total_loans,
           COUNT(*) FILTER (WHERE loan_status = 'Active') AS active_loans,
           COUNT(*) FILTER (WHERE loan_status = 'Closed') AS closed_loans,
           COUNT(*) FILTER (WHERE loan_status = 'Defaulted') AS defaulted_loans,
           SUM(loan_amount) AS total_sanctioned,
           SUM(CASE WHEN loan_status = 'Active' THEN emi_amount END) AS active_instalments
    FROM loans GROUP BY customer_id
)
SELECT c.customer_id, coalesce(g.total_loans, 0) AS total_loans, coalesce(g.active_loans, 0) AS active_loans,
       coalesce(g.closed_loans, 0) AS closed_loans, coalesce(g.defaulted_loans, 0) AS defaulted_loans,
       CAST(coalesce(g.total_sanctioned, 0) AS BIGINT) AS total_sanctioned,
       CAST(coalesce(g.active_instalments, 0) AS DECIMAL(22,2)) AS active_instalments
FROM customers c LEFT JOIN g ON g.customer_id = c.customer_id
"""


def repeat_defaulters(loans: DataFrame, min_defaults: int = 2) -> DataFrame:
    """Borrower ids with at least ``min_defaults`` defaulted loans, with their total loans."""
    g = loans.groupBy("customer_id").agg(
        F.count_if(is_defaulted()).alias("defaulted_loans"), F.count(F.lit(1)).alias("total_loans")
    )
    return g.where(F.col("defaulted_loans") >= min_defaults)


REPEAT_DEFAULTERS_SQL = """
SELECT customer_id, COUNT(*) FILTER (WHERE loan_status = 'Defaulted') AS defaulted_loans, COUNT(*) AS total_loans
FROM loans GROUP BY customer_id HAVING COUNT(*) FILTER (WHERE loan_status = 'Defaulted') >= 2
"""


def collections_worklist(loans: DataFrame, payments: DataFrame, min_streak: int = 2) -> DataFrame:
    """Active loans whose miss streak after their latest record is at least ``min_streak``."""
    active = loans.where(F.col("loan_status") == F.lit(ACTIVE)).select("loan_id", "customer_id")
    records = current_records(payments, ["loan_id", "month_number", "due_date", "payment_status"], canonical_status=True)
    known = assigned_records(records).join(active.select("loan_id"), "loan_id", "left_semi")
    last = last_record_streak(known, extra=("due_date",))
    flagged = last.where(F.col("missed_streak") >= min_streak).join(active, "loan_id")
    return flagged.select(
        "loan_id",
        "customer_id",
        F.col("month_number").cast("int").alias("last_month"),
        F.col("due_date").alias("last_due_date"),
        F.col("missed_streak").cast("int").alias("current_streak"),
    )


COLLECTIONS_WORKLIST_SQL = f"""
WITH {CURRENT_RECORDS_CTE},
k AS (SELECT e.*, l.customer_id FROM cur e JOIN loans l ON l.loan_id = e.loan_id WHERE l.loan_status = 'Active'),
w AS (SELECT *, SUM(CASE WHEN payment_status = 'Missed' THEN 1 ELSE -1 END)
                    OVER (PARTITION BY loan_id ORDER BY month_number, emi_id ROWS UNBOUNDED PRECEDING) AS s FROM k),
w2 AS (SELECT *, s - least(0, MIN(s) OVER (PARTITION BY loan_id ORDER BY month_number, emi_id ROWS UNBOUNDED PRECEDING)) AS streak,
              row_number() OVER (PARTITION BY loan_id ORDER BY month_number DESC, emi_id DESC) AS rn FROM w)
SELECT loan_id, customer_id, month_number AS last_month, due_date AS last_due_date, CAST(streak AS INTEGER) AS current_streak
FROM w2 WHERE rn = 1 AND streak >= 2
"""


def monthly_collections_report(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Per due month of known loans' records: counts by status, amounts due and collected, collection rate."""
    records = current_records(payments, ["loan_id", "due_date", "emi_amount", "payment_status"], canonical_status=True)
    known = known_loan_records(records, loans)
    status = F.col("payment_status")
    g = known.groupBy(month_key(F.col("due_date")).alias("due_month")).agg(
        F.count(F.lit(1)).alias("instalments_due"),
        F.count_if(status == F.lit(ON_TIME)).alias("on_time"),
        F.count_if(status == F.lit(LATE)).alias("late"),
        F.count_if(status == F.lit(MISSED)).alias("missed"),
        F.sum("emi_amount").alias("amount_due"),
        F.sum(F.when(status != F.lit(MISSED), F.col("emi_amount"))).alias("amount_collected"),
    )
    return g.select(
        "due_month",
        "instalments_due",
        "on_time",
        "late",
        "missed",
        F.col("amount_due").cast(_DEC),
        F.coalesce(F.col("amount_collected"), F.lit(0)).cast(_DEC).alias("amount_collected"),
        rate_pct(F.col("on_time") + F.col("late"), F.col("instalments_due")).alias("collection_rate_pct"),
    ).orderBy("due_month")


MONTHLY_COLLECTIONS_REPORT_SQL = f"""
WITH {CURRENT_RECORDS_CTE},
g AS (
    SELECT strftime(e.due_date, '%Y-%m') AS due_month, COUNT(*) AS instalments_due,
           COUNT(*) FILTER (WHERE e.payment_status = 'On-Time') AS on_time,
           COUNT(*) FILTER (WHERE e.payment_status = 'Late') AS late,
           COUNT(*) FILTER (WHERE e.payment_status = 'Missed') AS missed,
           CAST(SUM(e.emi_amount) AS DECIMAL(22,2)) AS amount_due,
           CAST(coalesce(SUM(CASE WHEN e.payment_status <> 'Missed' THEN e.emi_amount END), 0) AS DECIMAL(22,2)) AS amount_collected
    FROM cur e JOIN loans l ON l.loan_id = e.loan_id GROUP BY 1
)
SELECT *, {rate_sql('on_time + late', 'instalments_due')} AS collection_rate_pct FROM g
"""


def category_vintage_default_rates(loans: DataFrame) -> DataFrame:
    """Default rate per loan category and disbursal quarter."""
    keyed = loans.withColumn("disbursed_quarter", quarter_key(F.col("disbursed_date")))
    return default_counts(keyed, ["loan_category", "disbursed_quarter"]).select(
        "loan_category", "disbursed_quarter", "total_loans", "defaults", "default_rate_pct"
    )


CATEGORY_VINTAGE_DEFAULT_RATES_SQL = f"""
SELECT loan_category, year(disbursed_date) || '-Q' || quarter(disbursed_date) AS disbursed_quarter,
       COUNT(*) AS total_loans, COUNT(*) FILTER (WHERE loan_status = 'Defaulted') AS defaults,
       {rate_sql("COUNT(*) FILTER (WHERE loan_status = 'Defaulted')", 'COUNT(*)')} AS default_rate_pct
FROM loans GROUP BY 1, 2
"""


def score_band_by_category(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Default rate per credit-score band within each loan category."""
    joined = loans.select("customer_id", "loan_category", "loan_status").join(
        customers.select("customer_id", "credit_score"), "customer_id"
    )
    banded = joined.withColumn("score_band", score_band(F.col("credit_score")))
    return default_counts(banded, ["loan_category", "score_band"]).select(
        "loan_category", "score_band", "total_loans", "defaults", "default_rate_pct"
    )


SCORE_BAND_BY_CATEGORY_SQL = f"""
SELECT l.loan_category, {SCORE_BAND_SQL_CASE} AS score_band, COUNT(*) AS total_loans,
       COUNT(*) FILTER (WHERE l.loan_status = 'Defaulted') AS defaults,
       {rate_sql("COUNT(*) FILTER (WHERE l.loan_status = 'Defaulted')", 'COUNT(*)')} AS default_rate_pct
FROM loans l JOIN customers c ON c.customer_id = l.customer_id GROUP BY 1, 2
"""


def early_miss_by_category(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Default rate by timing of the first missed instalment within each loan category."""
    records = current_records(payments, ["loan_id", "month_number", "payment_status"], canonical_status=True)
    tagged = loans.select("loan_id", "loan_category", "loan_status").join(first_missed_months(records), "loan_id", "left")
    tagged = tagged.withColumn("early_warning_category", first_miss_group(F.col("first_missed_month")))
    return default_counts(tagged, ["loan_category", "early_warning_category"]).select(
        "loan_category", "early_warning_category", "total_loans", "defaults", "default_rate_pct"
    )


EARLY_MISS_BY_CATEGORY_SQL = f"""
WITH {CURRENT_RECORDS_CTE},
fm AS (SELECT loan_id, MIN(month_number) AS f FROM cur WHERE payment_status = 'Missed' GROUP BY loan_id),
t AS (
    SELECT l.loan_category, l.loan_status,
           CASE WHEN fm.f IS NULL THEN 'Never Missed' WHEN fm.f <= 3 THEN 'Missed within first 3 months'
                WHEN fm.f <= 6 THEN 'Missed within 4-6 months' ELSE 'Missed after 6 months' END AS early_warning_category
    FROM loans l LEFT JOIN fm ON fm.loan_id = l.loan_id
)
SELECT loan_category, early_warning_category, COUNT(*) AS total_loans,
       COUNT(*) FILTER (WHERE loan_status = 'Defaulted') AS defaults,
       {rate_sql("COUNT(*) FILTER (WHERE loan_status = 'Defaulted')", 'COUNT(*)')} AS default_rate_pct
FROM t GROUP BY 1, 2
"""


def portfolio_kpi_snapshot(customers: DataFrame, loans: DataFrame, payments: DataFrame) -> DataFrame:
    """One-row health summary: book size, defaults, missed records and unallocated collections.

    Records are reduced per loan id before they meet ``loans``; the stored
    row counts of customers and loans are scalar subqueries.
    """
    records = current_records(payments, ["loan_id", "emi_amount", "payment_status"], canonical_status=True)
    per_id = records.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("payment_status") == F.lit(MISSED)).alias("_m"),
        F.sum("emi_amount").alias("_amt"),
    )
    ids = loans.select("loan_id").distinct().withColumn("_known", F.lit(True))
    tagged = per_id.join(ids, "loan_id", "left")
    known = F.col("_known").isNotNull()
    rec = tagged.agg(
        F.coalesce(F.sum(F.when(known, F.col("_n"))), F.lit(0)).cast("long").alias("matched_records"),
        F.coalesce(F.sum(F.when(known, F.col("_m"))), F.lit(0)).cast("long").alias("missed_records"),
        F.coalesce(F.sum(F.when(~known, F.col("_n"))), F.lit(0)).cast("long").alias("unallocated_records"),
        F.coalesce(F.sum(F.when(~known, F.col("_amt"))), F.lit(0)).cast(_DEC).alias("unallocated_amount"),
    )
    book = loans.agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(is_defaulted()).alias("defaulted_loans"),
        F.coalesce(F.sum("loan_amount"), F.lit(0)).cast("long").alias("total_sanctioned"),
    )
    n_customers = customers.select(F.count(F.lit(1))).scalar()
    totals = book.select(F.struct("loans", "defaulted_loans", "total_sanctioned")).scalar()
    # Each scalar subquery is bound to a column once; the rates then read the columns.
    rec = rec.select("*", n_customers.alias("customers"), totals.alias("_b"))
    n_loans, n_defaulted = F.col("_b.loans"), F.col("_b.defaulted_loans")
    return rec.select(
        "customers",
        n_loans.alias("loans"),
        n_defaulted.alias("defaulted_loans"),
        rate_pct(n_defaulted, n_loans).alias("default_rate_pct"),
        F.col("_b.total_sanctioned").alias("total_sanctioned"),
        "matched_records",
        "missed_records",
        rate_pct(F.col("missed_records"), F.col("matched_records")).alias("missed_pct"),
        "unallocated_records",
        "unallocated_amount",
    )


PORTFOLIO_KPI_SNAPSHOT_SQL = f"""
WITH {CURRENT_RECORDS_CTE},
r AS (
    SELECT COUNT(*) FILTER (WHERE l.loan_id IS NOT NULL) AS matched_records,
           COUNT(*) FILTER (WHERE l.loan_id IS NOT NULL AND e.payment_status = 'Missed') AS missed_records,
           COUNT(*) FILTER (WHERE l.loan_id IS NULL) AS unallocated_records,
           CAST(coalesce(SUM(CASE WHEN l.loan_id IS NULL THEN e.emi_amount END), 0) AS DECIMAL(22,2)) AS unallocated_amount
    FROM cur e LEFT JOIN (SELECT DISTINCT loan_id FROM loans) l ON l.loan_id = e.loan_id
),
b AS (SELECT COUNT(*) AS loans, COUNT(*) FILTER (WHERE loan_status = 'Defaulted') AS defaulted_loans,
             CAST(coalesce(SUM(loan_amount), 0) AS BIGINT) AS total_sanctioned FROM loans)
SELECT (SELECT COUNT(*) FROM customers) AS customers, b.loans, b.defaulted_loans,
       {rate_sql('b.defaulted_loans', 'b.loans')} AS default_rate_pct, b.total_sanctioned,
       r.matched_records, r.missed_records, {rate_sql('r.missed_records', 'r.matched_records')} AS missed_pct,
       r.unallocated_records, r.unallocated_amount
FROM r, b
"""


def streak_bucket(streak) -> F.Column:
    """Delinquency bucket of a miss streak: '0', '1', '2' or '3+'."""
    return F.when(streak >= 3, F.lit("3+")).otherwise(streak.cast("string"))


def roll_rate_matrix(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """How loans move between delinquency buckets from one instalment record to the next.

    The bucket is the decaying miss streak (0, 1, 2, 3+) before and after each
    current record of a known loan; each record is one transition.  Shares are
    of all transitions out of the same bucket, the lender's roll rates.
    """
    records = current_records(payments, ["loan_id", "month_number", "payment_status"], canonical_status=True)
    scanned = decaying_streak(known_loan_records(records, loans))
    moves = scanned.groupBy(
        streak_bucket(F.col("prior_streak")).alias("from_bucket"), streak_bucket(F.col("missed_streak")).alias("to_bucket")
    ).agg(F.count(F.lit(1)).alias("transitions"))
    share = rate_pct(F.col("transitions"), F.sum("transitions").over(Window.partitionBy("from_bucket")))
    return moves.select("from_bucket", "to_bucket", "transitions", share.alias("share_pct")).orderBy("from_bucket", "to_bucket")


ROLL_RATE_MATRIX_SQL = f"""
WITH {CURRENT_RECORDS_CTE},
k AS (SELECT e.* FROM cur e JOIN loans l ON l.loan_id = e.loan_id),
s AS (SELECT *, SUM(CASE WHEN payment_status = 'Missed' THEN 1 ELSE -1 END)
                    OVER (PARTITION BY loan_id ORDER BY month_number, emi_id ROWS UNBOUNDED PRECEDING) AS s FROM k),
t AS (SELECT *, s - least(0, MIN(s) OVER (PARTITION BY loan_id ORDER BY month_number, emi_id ROWS UNBOUNDED PRECEDING)) AS after FROM s),
u AS (SELECT *, coalesce(lag(after) OVER (PARTITION BY loan_id ORDER BY month_number, emi_id), 0) AS before FROM t),
g AS (
    SELECT CASE WHEN before >= 3 THEN '3+' ELSE CAST(before AS VARCHAR) END AS from_bucket,
           CASE WHEN after >= 3 THEN '3+' ELSE CAST(after AS VARCHAR) END AS to_bucket,
           COUNT(*) AS transitions
    FROM u GROUP BY 1, 2
)
SELECT from_bucket, to_bucket, transitions,
       {rate_sql('transitions', 'SUM(transitions) OVER (PARTITION BY from_bucket)')} AS share_pct
FROM g
"""


def borrower_concentration(loans: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` borrowers by sanctioned principal, with their share and the cumulative share of the book.

    Principal is summed per borrower id (map-side), the top ``top`` are taken
    as a top-k, and the book total is a scalar subquery.  Ties are broken by
    ``customer_id``.
    """
    per_borrower = loans.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("loan_amount").alias("total_sanctioned")
    )
    order = [F.col("total_sanctioned").desc(), F.col("customer_id").asc()]
    # The book total is a scalar subquery, bound to a column once for both shares.
    top_rows = per_borrower.orderBy(*order).limit(top).withColumn("_book", loans.select(F.sum("loan_amount")).scalar())
    book = F.col("_book")
    running = F.sum("total_sanctioned").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return top_rows.select(
        "customer_id",
        "loans",
        F.col("total_sanctioned").cast("long"),
        rate_pct(F.col("total_sanctioned"), book).alias("share_pct"),
        rate_pct(running, book).alias("cumulative_share_pct"),
    ).orderBy(*order)


BORROWER_CONCENTRATION_SQL = f"""
WITH b AS (SELECT customer_id, COUNT(*) AS loans, SUM(loan_amount) AS total_sanctioned FROM loans GROUP BY customer_id),
t AS (SELECT * FROM b ORDER BY total_sanctioned DESC, customer_id LIMIT 20),
c AS (SELECT *, SUM(total_sanctioned) OVER (ORDER BY total_sanctioned DESC, customer_id) AS running,
             (SELECT SUM(loan_amount) FROM loans) AS book FROM t)
SELECT customer_id, loans, CAST(total_sanctioned AS BIGINT) AS total_sanctioned,
       {rate_sql('total_sanctioned', 'book')} AS share_pct, {rate_sql('running', 'book')} AS cumulative_share_pct
FROM c
"""


def delinquency_aging_snapshot(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Active loans and their principal per delinquency bucket, as of each loan's latest record.

    The bucket is the miss streak after the loan's last current record in
    instalment order ('0' for an active loan without records), so the report
    is the book's aging profile on the day the feed was cut.  Shares are of all
    active loans and of all active principal.
    """
    active = loans.where(F.col("loan_status") == F.lit(ACTIVE)).select("loan_id", "loan_amount")
    records = current_records(payments, ["loan_id", "month_number", "payment_status"], canonical_status=True)
    last = last_record_streak(assigned_records(records).join(active.select("loan_id"), "loan_id", "left_semi"))
    aged = active.join(last.select("loan_id", "missed_streak"), "loan_id", "left")
    bucket = streak_bucket(F.coalesce(F.col("missed_streak"), F.lit(0)))
    g = aged.groupBy(bucket.alias("delinquency_bucket")).agg(
        F.count(F.lit(1)).alias("loans"), F.sum("loan_amount").alias("principal")
    )
    everything = Window.partitionBy()
    return g.select(
        "delinquency_bucket",
        "loans",
        "principal",
        rate_pct(F.col("loans"), F.sum("loans").over(everything)).alias("loans_pct"),
        rate_pct(F.col("principal"), F.sum("principal").over(everything)).alias("principal_pct"),
    ).orderBy("delinquency_bucket")


DELINQUENCY_AGING_SNAPSHOT_SQL = f"""
WITH {CURRENT_RECORDS_CTE},
a AS (SELECT loan_id, loan_amount FROM loans WHERE loan_status = 'Active'),
k AS (SELECT e.* FROM cur e WHERE e.loan_id IN (SELECT loan_id FROM a)),
s AS (SELECT *, SUM(CASE WHEN payment_status = 'Missed' THEN 1 ELSE -1 END)
                    OVER (PARTITION BY loan_id ORDER BY month_number, emi_id ROWS UNBOUNDED PRECEDING) AS s FROM k),
t AS (SELECT *, s - least(0, MIN(s) OVER (PARTITION BY loan_id ORDER BY month_number, emi_id ROWS UNBOUNDED PRECEDING)) AS streak,
             row_number() OVER (PARTITION BY loan_id ORDER BY month_number DESC, emi_id DESC) AS rn FROM s),
g AS (
    SELECT CASE WHEN coalesce(t.streak, 0) >= 3 THEN '3+' ELSE CAST(CAST(coalesce(t.streak, 0) AS INTEGER) AS VARCHAR) END
               AS delinquency_bucket,
           COUNT(*) AS loans, SUM(a.loan_amount) AS principal
    FROM a LEFT JOIN (SELECT loan_id, streak FROM t WHERE rn = 1) t ON t.loan_id = a.loan_id
    GROUP BY 1
)
SELECT delinquency_bucket, loans, principal,
       {rate_sql('loans', 'SUM(loans) OVER ()')} AS loans_pct,
       {rate_sql('principal', 'SUM(principal) OVER ()')} AS principal_pct
FROM g
"""


def cure_rate_by_category(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Per loan category: loans that fell behind, loans that later caught up, and the cure rate.

    A known loan falls behind at its first current record whose miss streak is
    at least one; it is cured when a later record (instalment order) brings the
    streak back to zero.  Positions come from the same per-loan window as the
    streak, so there is no extra shuffle; per-loan positions then combine
    map-side into one row per category.  Categories without delinquent loans
    do not appear.
    """
    records = current_records(payments, ["loan_id", "month_number", "payment_status"], canonical_status=True)
    scanned = decaying_streak(known_loan_records(records, loans))
    scanned = scanned.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("loan_id").orderBy("month_number", "emi_id"))
    )
    per_loan = scanned.groupBy("loan_id").agg(
        F.min(F.when(F.col("missed_streak") >= 1, F.col("_pos"))).alias("_behind"),
        F.max(F.when(F.col("missed_streak") == 0, F.col("_pos"))).alias("_caught_up"),
    ).where(F.col("_behind").isNotNull())
    cured = F.col("_caught_up") > F.col("_behind")
    g = (
        per_loan.join(loans.select("loan_id", "loan_category"), "loan_id")
        .groupBy("loan_category")
        .agg(F.count(F.lit(1)).alias("delinquent_loans"), F.count_if(cured).alias("cured_loans"))
    )
    return g.select(
        "loan_category",
        "delinquent_loans",
        "cured_loans",
        rate_pct(F.col("cured_loans"), F.col("delinquent_loans")).alias("cure_rate_pct"),
    ).orderBy("loan_category")


CURE_RATE_BY_CATEGORY_SQL = f"""
WITH {CURRENT_RECORDS_CTE},
k AS (SELECT e.* FROM cur e WHERE e.loan_id IN (SELECT loan_id FROM loans)),
s AS (SELECT *, SUM(CASE WHEN payment_status = 'Missed' THEN 1 ELSE -1 END)
                    OVER (PARTITION BY loan_id ORDER BY month_number, emi_id ROWS UNBOUNDED PRECEDING) AS s,
             row_number() OVER (PARTITION BY loan_id ORDER BY month_number, emi_id) AS pos FROM k),
t AS (SELECT *, s - least(0, MIN(s) OVER (PARTITION BY loan_id ORDER BY month_number, emi_id ROWS UNBOUNDED PRECEDING)) AS streak
      FROM s),
p AS (SELECT loan_id, MIN(pos) FILTER (WHERE streak >= 1) AS behind, MAX(pos) FILTER (WHERE streak = 0) AS caught_up
      FROM t GROUP BY loan_id),
g AS (SELECT l.loan_category, COUNT(*) AS delinquent_loans,
             COUNT(*) FILTER (WHERE p.caught_up > p.behind) AS cured_loans
      FROM p JOIN loans l ON l.loan_id = p.loan_id WHERE p.behind IS NOT NULL GROUP BY l.loan_category)
SELECT loan_category, delinquent_loans, cured_loans, {rate_sql('cured_loans', 'delinquent_loans')} AS cure_rate_pct
FROM g
"""


def exposure_at_default(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Per loan category: defaulted loans, their principal, and the principal still outstanding.

    Loans carry flat interest, so every paid instalment (a current record that
    is not ``Missed``) repays ``loan_amount / tenure_months`` of principal.  A
    defaulted loan's exposure is ``loan_amount × max(0, tenure − paid) / tenure``,
    rounded half up to the cent per loan in exact integer arithmetic (NULL for
    a tenure that is not positive).  Paid instalments are counted per loan
    map-side, only for defaulted loans (semi join), before joining back.
    """
    defaulted = loans.where(is_defaulted()).select("loan_id", "loan_category", "loan_amount", "tenure_months")
    records = current_records(payments, ["loan_id", "payment_status"], canonical_status=True)
    paid = (
        assigned_records(records).join(defaulted.select("loan_id"), "loan_id", "left_semi")
        .groupBy("loan_id")
        .agg(F.count_if(F.col("payment_status") != F.lit(MISSED)).alias("_paid"))
    )
    per_loan = defaulted.join(paid, "loan_id", "left")
    tenure = F.col("tenure_months").cast("long")
    remaining = F.greatest(F.lit(0).cast("long"), tenure - F.coalesce(F.col("_paid"), F.lit(0)))
    cents = F.when(
        tenure > 0, F.floor((F.col("loan_amount") * F.lit(200) * remaining + tenure) / (tenure * F.lit(2))).cast("long")
    )
    g = per_loan.groupBy("loan_category").agg(
        F.count(F.lit(1)).alias("defaulted_loans"),
        F.sum("loan_amount").alias("principal"),
        F.sum(cents).alias("_cents"),
    )
    exposure = (F.col("_cents").cast("decimal(22,0)") / F.lit(100)).cast(_DEC)
    return g.select(
        "loan_category",
        "defaulted_loans",
        "principal",
        exposure.alias("exposure_at_default"),
        rate_pct(F.col("_cents"), F.col("principal") * F.lit(100)).alias("exposure_pct"),
    ).orderBy("loan_category")


EXPOSURE_AT_DEFAULT_SQL = f"""
WITH {CURRENT_RECORDS_CTE},
d AS (SELECT loan_id, loan_category, loan_amount, CAST(tenure_months AS BIGINT) AS tenure FROM loans
      WHERE loan_status = 'Defaulted'),
p AS (SELECT loan_id, COUNT(*) FILTER (WHERE payment_status <> 'Missed') AS paid FROM cur
      WHERE loan_id IN (SELECT loan_id FROM d) GROUP BY loan_id),
x AS (SELECT d.*, CASE WHEN tenure > 0 THEN
          CAST(floor((CAST(loan_amount AS HUGEINT) * 200 * greatest(0, tenure - coalesce(p.paid, 0)) + tenure) / (2 * tenure))
               AS BIGINT) END AS cents
      FROM d LEFT JOIN p ON p.loan_id = d.loan_id),
g AS (SELECT loan_category, COUNT(*) AS defaulted_loans, SUM(loan_amount) AS principal, SUM(cents) AS cents
      FROM x GROUP BY loan_category)
SELECT loan_category, defaulted_loans, principal, CAST(cents AS DECIMAL(22,0)) / 100 AS exposure_at_default,
       {rate_sql('cents', 'principal * 100')} AS exposure_pct
FROM g
"""


def defaulted_loan_exposure(loans: DataFrame) -> DataFrame:
    """What else the borrower of each defaulted loan owes, one row per defaulted loan.

    Each borrower's loans are summed up once and the loan's own part is taken
    off, so a borrower with many loans costs one row for each, not a pair for
    any two of them.
    """
    status, amount = F.col("loan_status"), F.col("loan_amount")

    def count(value: str) -> Column:
        return F.count(F.when(status == value, 1))

    held = loans.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("all_loans"),
        count("Active").alias("other_active"),
        count("Closed").alias("other_closed"),
        count("Defaulted").alias("all_defaulted"),
        F.sum(amount).alias("all_principal"),
        F.coalesce(F.sum(F.when(status == "Active", amount)), F.lit(0)).alias("other_active_principal"),
    )
    return (
        loans.where(status == "Defaulted")
        .select("loan_id", "customer_id", "loan_amount")
        .join(held, "customer_id")
        .select(
            "loan_id",
            "customer_id",
            (F.col("all_loans") - 1).alias("other_loans"),
            "other_active",
            "other_closed",
            (F.col("all_defaulted") - 1).alias("other_defaulted"),
            (F.col("all_principal") - amount).alias("other_principal"),
            "other_active_principal",
        )
    )


DEFAULTED_LOAN_EXPOSURE_SQL = """
SELECT d.loan_id, d.customer_id, COUNT(o.loan_id) AS other_loans,
       COUNT(*) FILTER (WHERE o.loan_status = 'Active') AS other_active,
       COUNT(*) FILTER (WHERE o.loan_status = 'Closed') AS other_closed,
       COUNT(*) FILTER (WHERE o.loan_status = 'Defaulted') AS other_defaulted,
       COALESCE(SUM(o.loan_amount), 0)::BIGINT AS other_principal,
       COALESCE(SUM(o.loan_amount) FILTER (WHERE o.loan_status = 'Active'), 0)::BIGINT AS other_active_principal
FROM loans d LEFT JOIN loans o ON o.customer_id = d.customer_id AND o.loan_id <> d.loan_id
WHERE d.loan_status = 'Defaulted' GROUP BY d.loan_id, d.customer_id
"""

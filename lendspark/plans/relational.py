"""Small reports over the lending tables, one per relational building block the analyses use.

Each shows one construct on real columns: computed projections, predicates,
searched and simple CASE, a SQL ``WITH`` chain, DISTINCT, the join shapes,
the aggregate forms, sorting, and the scalar functions.  Window functions,
top-k and the self-join are exercised by the analyses themselves.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.functions.calendar import add_periods, as_date, month_key
from lendspark.functions.labels import leverage_bucket
from lendspark.functions.lending import DEFAULT_SCORECARD
from lendspark.functions.rounding import half_up_ratio
from lendspark.operators.current import assigned_records, current_records
from lendspark.operators.summary import first_missed_months
from lendspark.plans.sqltext import CURRENT_RECORDS_CTE, ratio_sql
from lendspark.schema import DEFAULT_AS_OF, LATE
from lendspark.sources.portfolio import Portfolio

_DEC = "decimal(22,2)"


def project_computed(loans: DataFrame) -> DataFrame:
    """Every loan column plus the total repayable (instalment × tenure) and its interest part."""
    total = (F.col("emi_amount") * F.col("tenure_months")).cast(_DEC)
    return loans.select("*", total.alias("total_repayable")).withColumn(
        "interest_component", (F.col("total_repayable") - F.col("loan_amount")).cast(_DEC)
    )


PROJECT_COMPUTED_SQL = """
SELECT *, CAST(emi_amount * tenure_months AS DECIMAL(22,2)) AS total_repayable,
       CAST(emi_amount * tenure_months - loan_amount AS DECIMAL(22,2)) AS interest_component
FROM loans
"""


def filter_equality(loans: DataFrame, status: str = "Defaulted") -> DataFrame:
    """Loans with exactly the given status (the filter reaches the Parquet scan)."""
    return loans.where(F.col("loan_status") == F.lit(status))


FILTER_EQUALITY_SQL = "SELECT * FROM loans WHERE loan_status = 'Defaulted'"


def predicate_comparison(loans: DataFrame, min_amount: int = 1_000_000, max_tenure: int = 120) -> DataFrame:
    """Open large loans on short tenures: amount at least ``min_amount``, tenure below ``max_tenure``, not closed."""
    cond = (F.col("loan_amount") >= min_amount) & (F.col("tenure_months") < max_tenure) & (F.col("loan_status") != "Closed")
    return loans.where(cond).select("loan_id", "loan_amount", "tenure_months", "loan_status")


PREDICATE_COMPARISON_SQL = """
SELECT loan_id, loan_amount, tenure_months, loan_status FROM loans
WHERE loan_amount >= 1000000 AND tenure_months < 120 AND loan_status <> 'Closed'
"""


def predicate_is_null(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Loans with no missed current record, found as the unmatched side of an outer join."""
    records = current_records(payments, ["loan_id", "month_number", "payment_status"], canonical_status=True)
    joined = loans.select("loan_id", "loan_status").join(first_missed_months(records), "loan_id", "left")
    return joined.where(F.col("first_missed_month").isNull()).select("loan_id", "loan_status")


PREDICATE_IS_NULL_SQL = f"""
WITH {CURRENT_RECORDS_CTE},
fm AS (SELECT loan_id, MIN(month_number) AS f FROM cur WHERE payment_status = 'Missed' GROUP BY loan_id)
SELECT l.loan_id, l.loan_status FROM loans l LEFT JOIN fm ON fm.loan_id = l.loan_id WHERE fm.f IS NULL
"""


def case_searched(customers: DataFrame) -> DataFrame:
    """Income band per borrower; the first matching branch wins and no branch gives NULL."""
    income = F.col("monthly_income")
    band = F.when(income >= 100_000, "high").when(income >= 40_000, "middle").when(income > 0, "low")
    return customers.select("customer_id", "monthly_income", band.alias("income_band"))


CASE_SEARCHED_SQL = """
SELECT customer_id, monthly_income,
       CASE WHEN monthly_income >= 100000 THEN 'high' WHEN monthly_income >= 40000 THEN 'middle'
            WHEN monthly_income > 0 THEN 'low' END AS income_band
FROM customers
"""


def case_simple(loans: DataFrame) -> DataFrame:
    """Loans per status with the status mapped to an ordinal code (NULL for an unknown status)."""
    status = F.col("loan_status")
    code = F.when(status == "Active", 1).when(status == "Closed", 2).when(status == "Defaulted", 3)
    return loans.groupBy("loan_status", code.alias("status_code")).agg(F.count(F.lit(1)).alias("loans"))


CASE_SIMPLE_SQL = """
SELECT loan_status, CASE loan_status WHEN 'Active' THEN 1 WHEN 'Closed' THEN 2 WHEN 'Defaulted' THEN 3 END AS status_code,
       COUNT(*) AS loans
FROM loans GROUP BY 1, 2
"""


def cte_chain(spark: SparkSession, portfolio: Portfolio) -> DataFrame:
    """Loans and defaults per income band, written as a Spark SQL ``WITH`` chain over temporary views."""
    portfolio.loans.createOrReplaceTempView("lendspark_cte_loans")
    portfolio.customers.createOrReplaceTempView("lendspark_cte_customers")
    return spark.sql(
        """
        WITH joined AS (
            SELECT l.loan_status, c.monthly_income
            FROM lendspark_cte_loans l JOIN lendspark_cte_customers c ON c.customer_id = l.customer_id
        ),
        banded AS (
            SELECT loan_status,
                   CASE WHEN monthly_income >= 100000 THEN 'high' WHEN monthly_income >= 40000 THEN 'middle'
                        ELSE 'low' END AS income_band
            FROM joined
        )
        SELECT income_band, COUNT(*) AS total_loans, COUNT_IF(loan_status = 'Defaulted') AS defaults
        FROM banded GROUP BY income_band
        """
    )


CTE_CHAIN_SQL = """
WITH joined AS (SELECT l.loan_status, c.monthly_income FROM loans l JOIN customers c ON c.customer_id = l.customer_id),
banded AS (
    SELECT loan_status, CASE WHEN monthly_income >= 100000 THEN 'high' WHEN monthly_income >= 40000 THEN 'middle'
                             ELSE 'low' END AS income_band
    FROM joined
)
SELECT income_band, COUNT(*) AS total_loans, COUNT(*) FILTER (WHERE loan_status = 'Defaulted') AS defaults
FROM banded GROUP BY income_band
"""


def select_distinct(loans: DataFrame) -> DataFrame:
    """Distinct (borrower, product) pairs of the book."""
    return loans.select("customer_id", "loan_category").distinct()


SELECT_DISTINCT_SQL = "SELECT DISTINCT customer_id, loan_category FROM loans"


def join_inner(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Each loan with its borrower's city and credit score (foreign key to primary key)."""
    return loans.select("loan_id", "customer_id", "loan_amount").join(
        customers.select("customer_id", "city", "credit_score"), "customer_id"
    )


JOIN_INNER_SQL = """
SELECT l.customer_id, l.loan_id, l.loan_amount, c.city, c.credit_score
FROM loans l JOIN customers c ON c.customer_id = l.customer_id
"""


def join_three_way(customers: DataFrame, loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Current records with their loan's category and their borrower's employment type."""
    records = current_records(payments, ["loan_id", "payment_status"])
    with_loan = assigned_records(records).join(loans.select("loan_id", "customer_id", "loan_category"), "loan_id")
    return with_loan.join(customers.select("customer_id", "employment_type"), "customer_id").select(
        "emi_id", "loan_id", "customer_id", "loan_category", "employment_type", "payment_status"
    )


JOIN_THREE_WAY_SQL = f"""
WITH {CURRENT_RECORDS_CTE}
SELECT e.emi_id, e.loan_id, l.customer_id, l.loan_category, c.employment_type, e.payment_status
FROM cur e JOIN loans l ON l.loan_id = e.loan_id JOIN customers c ON c.customer_id = l.customer_id
"""


def join_to_aggregate(customers: DataFrame, loans: DataFrame) -> DataFrame:
    """Borrowers joined to their per-borrower loan count and principal (aggregated before the join)."""
    per = loans.groupBy("customer_id").agg(F.count(F.lit(1)).alias("loans"), F.sum("loan_amount").alias("principal"))
    return customers.select("customer_id", "city").join(per, "customer_id")


JOIN_TO_AGGREGATE_SQL = """
SELECT c.customer_id, c.city, a.loans, a.principal
FROM customers c JOIN (SELECT customer_id, COUNT(*) AS loans, SUM(loan_amount) AS principal FROM loans GROUP BY 1) a
  ON a.customer_id = c.customer_id
"""


def join_left_outer(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Every loan with its first missed instalment number, NULL when it never missed."""
    records = current_records(payments, ["loan_id", "month_number", "payment_status"], canonical_status=True)
    return loans.select("loan_id").join(first_missed_months(records), "loan_id", "left")


JOIN_LEFT_OUTER_SQL = f"""
WITH {CURRENT_RECORDS_CTE},
fm AS (SELECT loan_id, MIN(month_number) AS first_missed_month FROM cur WHERE payment_status = 'Missed' GROUP BY 1)
SELECT l.loan_id, fm.first_missed_month FROM loans l LEFT JOIN fm ON fm.loan_id = l.loan_id
"""


def group_by_keys(loans: DataFrame) -> DataFrame:
    """Loans and principal per (category, status)."""
    return loans.groupBy("loan_category", "loan_status").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("loan_amount").alias("principal")
    )


GROUP_BY_KEYS_SQL = """
SELECT loan_category, loan_status, COUNT(*) AS loans, SUM(loan_amount) AS principal FROM loans GROUP BY 1, 2
"""


def group_by_alias(loans: DataFrame) -> DataFrame:
    """Loans per disbursal year, grouped by the alias of the computed year."""
    return loans.groupBy(F.year("disbursed_date").alias("disbursed_year")).agg(F.count(F.lit(1)).alias("loans"))


GROUP_BY_ALIAS_SQL = "SELECT year(disbursed_date) AS disbursed_year, COUNT(*) AS loans FROM loans GROUP BY disbursed_year"


def count_non_null(customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Rows and non-NULL values of the nullable columns: credit score, paid date, days late."""
    c = customers.agg(
        F.lit("customers.credit_score").alias("column_name"),
        F.count(F.lit(1)).alias("rows"),
        F.count("credit_score").alias("non_null"),
    )
    # One pass over the feed counts both columns; the two counts become two rows.
    p = payments.agg(
        F.count(F.lit(1)).alias("rows"), F.count("paid_date").alias("_paid"), F.count("days_late").alias("_days")
    ).select(
        "rows",
        F.explode(
            F.array(
                F.struct(F.lit("emi_payments.paid_date").alias("column_name"), F.col("_paid").alias("non_null")),
                F.struct(F.lit("emi_payments.days_late").alias("column_name"), F.col("_days").alias("non_null")),
            )
        ).alias("_c"),
    ).select("_c.column_name", "rows", "_c.non_null")
    out = c.unionByName(p)
    return out


COUNT_NON_NULL_SQL = """
SELECT 'customers.credit_score' AS column_name, COUNT(*) AS rows, COUNT(credit_score) AS non_null FROM customers
UNION ALL SELECT 'emi_payments.paid_date', COUNT(*), COUNT(paid_date) FROM emi_payments
UNION ALL SELECT 'emi_payments.days_late', COUNT(*), COUNT(days_late) FROM emi_payments
"""


def count_distinct(loans: DataFrame) -> DataFrame:
    """Exact distinct borrowers per loan category."""
    return loans.groupBy("loan_category").agg(F.count_distinct("customer_id").alias("borrowers"))


COUNT_DISTINCT_SQL = "SELECT loan_category, COUNT(DISTINCT customer_id) AS borrowers FROM loans GROUP BY 1"


def conditional_avg(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Mean days late of late current records per loan category (NULL-skipping average of a CASE)."""
    records = current_records(payments, ["loan_id", "payment_status", "days_late"], canonical_status=True)
    joined = assigned_records(records).join(loans.select("loan_id", "loan_category"), "loan_id")
    late = F.when(F.col("payment_status") == F.lit(LATE), F.col("days_late"))
    g = joined.groupBy("loan_category").agg(F.sum(late).alias("_s"), F.count(late).alias("_n"))
    return g.select("loan_category", half_up_ratio(F.col("_s"), F.col("_n")).alias("avg_days_late"))


CONDITIONAL_AVG_SQL = f"""
WITH {CURRENT_RECORDS_CTE},
g AS (SELECT l.loan_category, SUM(CASE WHEN e.payment_status = 'Late' THEN e.days_late END) AS s,
             COUNT(CASE WHEN e.payment_status = 'Late' THEN e.days_late END) AS n
      FROM cur e JOIN loans l ON l.loan_id = e.loan_id GROUP BY 1)
SELECT loan_category, {ratio_sql('s', 'n')} AS avg_days_late FROM g
"""


def min_max(loans: DataFrame) -> DataFrame:
    """Smallest and largest principal and first and last disbursal date per category."""
    return loans.groupBy("loan_category").agg(
        F.min("loan_amount").alias("min_amount"),
        F.max("loan_amount").alias("max_amount"),
        F.min("disbursed_date").alias("first_disbursed"),
        F.max("disbursed_date").alias("last_disbursed"),
    )


MIN_MAX_SQL = """
SELECT loan_category, MIN(loan_amount) AS min_amount, MAX(loan_amount) AS max_amount,
       MIN(disbursed_date) AS first_disbursed, MAX(disbursed_date) AS last_disbursed
FROM loans GROUP BY 1
"""


def having_filter(loans: DataFrame, min_defaults: int = 10) -> DataFrame:
    """Categories with at least ``min_defaults`` defaults (a filter on an aggregate)."""
    g = loans.groupBy("loan_category").agg(F.count_if(F.col("loan_status") == "Defaulted").alias("defaults"))
    return g.where(F.col("defaults") >= min_defaults)


HAVING_FILTER_SQL = """
SELECT loan_category, COUNT(*) FILTER (WHERE loan_status = 'Defaulted') AS defaults FROM loans
GROUP BY 1 HAVING COUNT(*) FILTER (WHERE loan_status = 'Defaulted') >= 10
"""


def sort_by_column(loans: DataFrame) -> DataFrame:
    """The whole book ordered by principal, largest first (a range-partitioned global sort)."""
    return loans.select("loan_id", "loan_amount", "loan_category").orderBy(F.col("loan_amount").desc(), "loan_id")


SORT_BY_COLUMN_SQL = "SELECT loan_id, loan_amount, loan_category FROM loans ORDER BY loan_amount DESC, loan_id"


def math_arithmetic(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly rate as a fraction and loan to annual income, with division by zero giving NULL."""
    joined = loans.select("loan_id", "customer_id", "loan_amount", "interest_rate").join(
        customers.select("customer_id", "monthly_income"), "customer_id"
    )
    return joined.select(
        "loan_id",
        (F.col("interest_rate").cast("double") / F.lit(1200.0)).alias("monthly_rate"),
        F.try_divide(F.col("loan_amount").cast("double"), F.col("monthly_income").cast("double") * 12).alias("income_multiple"),
    )


MATH_ARITHMETIC_SQL = """
SELECT l.loan_id, CAST(l.interest_rate AS DOUBLE) / 1200.0 AS monthly_rate,
       CASE WHEN c.monthly_income = 0 THEN NULL ELSE CAST(l.loan_amount AS DOUBLE) / (CAST(c.monthly_income AS DOUBLE) * 12) END
           AS income_multiple
FROM loans l JOIN customers c ON c.customer_id = l.customer_id
"""


def math_round(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Loan-to-annual-income ratio rounded half up to two decimals, and its leverage bucket."""
    joined = loans.select("loan_id", "customer_id", "loan_amount").join(
        customers.select("customer_id", "monthly_income"), "customer_id"
    )
    return joined.select(
        "loan_id",
        half_up_ratio(F.col("loan_amount"), F.col("monthly_income").cast("decimal(38,0)") * 12).alias("loan_to_income"),
        leverage_bucket(F.col("loan_amount"), F.col("monthly_income")).alias("ratio_bucket"),
    )


MATH_ROUND_SQL = f"""
WITH r AS (
    SELECT l.loan_id, {ratio_sql('l.loan_amount', '12 * c.monthly_income')} AS loan_to_income
    FROM loans l JOIN customers c ON c.customer_id = l.customer_id
)
SELECT loan_id, loan_to_income,
       CASE WHEN loan_to_income < 2 THEN '<2x' WHEN loan_to_income < 5 THEN '2x-5x'
            WHEN loan_to_income < 8 THEN '5x-8x' ELSE '8x+' END AS ratio_bucket
FROM r
"""


def null_if(customers: DataFrame) -> DataFrame:
    """Annual income per credit-score point, with a zero income guarded to NULL by NULLIF."""
    income = F.nullif(F.col("monthly_income"), F.lit(0))
    return customers.select(
        "customer_id", half_up_ratio(income * 12, F.col("credit_score")).alias("income_per_score_point")
    )


NULL_IF_SQL = f"""
SELECT customer_id, {ratio_sql('NULLIF(monthly_income, 0) * 12', 'credit_score')} AS income_per_score_point FROM customers
"""


def null_coalesce(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Current records per loan, 0 for a loan without any."""
    records = current_records(payments, ["loan_id"])
    per = records.groupBy("loan_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = loans.select("loan_id").join(per, "loan_id", "left")
    return joined.select("loan_id", F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("records"))


NULL_COALESCE_SQL = f"""
WITH {CURRENT_RECORDS_CTE},
n AS (SELECT loan_id, COUNT(*) AS n FROM cur GROUP BY 1)
SELECT l.loan_id, CAST(coalesce(n.n, 0) AS BIGINT) AS records FROM loans l LEFT JOIN n ON n.loan_id = l.loan_id
"""


def date_month_key(payments: DataFrame) -> DataFrame:
    """Current records per due month key ``yyyy-MM``."""
    records = current_records(payments, ["due_date"])
    return records.groupBy(month_key(F.col("due_date")).alias("due_month")).agg(F.count(F.lit(1)).alias("records"))


DATE_MONTH_KEY_SQL = f"""
WITH {CURRENT_RECORDS_CTE}
SELECT strftime(due_date, '%Y-%m') AS due_month, COUNT(*) AS records FROM cur GROUP BY 1
"""


def date_day_arithmetic(loans: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """First due date, maturity date (thirty-day periods), days from the reporting date to maturity, ISO text."""
    maturity = add_periods(F.col("disbursed_date"), F.col("tenure_months"))
    return loans.select(
        "loan_id",
        add_periods(F.col("disbursed_date"), F.lit(1)).alias("first_due_date"),
        maturity.alias("maturity_date"),
        F.datediff(maturity, as_date(as_of)).alias("days_to_maturity"),
        F.date_format(maturity, "yyyy-MM-dd").alias("maturity_iso"),
    )


DATE_DAY_ARITHMETIC_SQL = """
SELECT loan_id, CAST(disbursed_date + 30 AS DATE) AS first_due_date,
       CAST(disbursed_date + CAST(30 * tenure_months AS INTEGER) AS DATE) AS maturity_date,
       CAST(date_diff('day', DATE '2026-06-01', CAST(disbursed_date + CAST(30 * tenure_months AS INTEGER) AS DATE)) AS INTEGER)
           AS days_to_maturity,
       strftime(CAST(disbursed_date + CAST(30 * tenure_months AS INTEGER) AS DATE), '%Y-%m-%d') AS maturity_iso
FROM loans
"""


def map_lookup(loans: DataFrame) -> DataFrame:
    """Each loan's product risk weight from a literal map; NULL for a label that is not a product."""
    weights = F.create_map(*[x for k, w in DEFAULT_SCORECARD.category_weights for x in (F.lit(k), F.lit(Decimal(w)))])
    return loans.select("loan_id", "loan_category", F.try_element_at(weights, F.col("loan_category")).cast("double").alias("risk_weight"))


MAP_LOOKUP_SQL = """
SELECT loan_id, loan_category,
       CASE loan_category WHEN 'Home' THEN 0.5 WHEN 'Education' THEN 0.6 WHEN 'Auto' THEN 0.9
            WHEN 'Business' THEN 1.1 WHEN 'Personal' THEN 1.3 END::DOUBLE AS risk_weight
FROM loans
"""

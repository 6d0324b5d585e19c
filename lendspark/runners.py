"""Runnable reports: each function takes a session and the folder holding the
lending tables, reads them with schema checks, and returns the report as a
lazy DataFrame (jobs that write output do so and return their own summary).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from lendspark.plans import alerts as W
from lendspark.plans import analyses as A
from lendspark.plans import approx as X
from lendspark.plans import jobs as J
from lendspark.plans import lifetimes as T
from lendspark.plans import losses as O
from lendspark.plans import models as M
from lendspark.plans import quality as Q
from lendspark.plans import relational as L
from lendspark.plans import reports as P
from lendspark.plans import risk as K
from lendspark.plans import rules as R
from lendspark.plans import statements as S
from lendspark.plans import suspense as B
from lendspark.sources import jdbc
from lendspark.sources.portfolio import load_portfolio, read_report, register_views, store_root


def category_default_ranking(spark: SparkSession, location: str) -> DataFrame:
    """Default rate per loan category, riskiest first."""
    return A.category_default_ranking(load_portfolio(spark, location).loans)


def rolling_miss_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Loans with two or more misses in some six consecutive instalment records."""
    p = load_portfolio(spark, location)
    return A.rolling_miss_alerts(p.loans, p.payments)


def leverage_default_rates(spark: SparkSession, location: str) -> DataFrame:
    """Default rate per loan-to-income bucket."""
    p = load_portfolio(spark, location)
    return A.leverage_default_rates(p.loans, p.customers)


def first_miss_default_rates(spark: SparkSession, location: str) -> DataFrame:
    """Default rate by timing of a loan's first missed instalment."""
    p = load_portfolio(spark, location)
    return A.first_miss_default_rates(p.loans, p.payments)


def customer_risk_scores(spark: SparkSession, location: str) -> DataFrame:
    """The fifty riskiest borrowers by composite score, with their quartile."""
    p = load_portfolio(spark, location)
    return A.customer_risk_scores(p.customers, p.loans, p.payments)


def customer_risk_tiers(spark: SparkSession, location: str) -> DataFrame:
    """Composite score and quartile of every scored borrower."""
    p = load_portfolio(spark, location)
    return A.customer_risk_tiers(p.customers, p.loans, p.payments)


def vintage_default_trend(spark: SparkSession, location: str) -> DataFrame:
    """Default rate per disbursal month with a three-month moving average."""
    return A.vintage_default_trend(load_portfolio(spark, location).loans)


def city_default_ranking(spark: SparkSession, location: str) -> DataFrame:
    """Dense ranking of cities with at least thirty loans by default rate."""
    p = load_portfolio(spark, location)
    return A.city_default_ranking(p.customers, p.loans)


def defaulter_other_loans(spark: SparkSession, location: str) -> DataFrame:
    """Each defaulted loan paired with the borrower's other loans."""
    return A.defaulter_other_loans(load_portfolio(spark, location).loans)


def employment_lateness(spark: SparkSession, location: str) -> DataFrame:
    """Lateness and share of misses per employment type."""
    p = load_portfolio(spark, location)
    return A.employment_lateness(p.customers, p.loans, p.payments)


def score_band_default_curve(spark: SparkSession, location: str) -> DataFrame:
    """Default rate per credit-score band with running defaults."""
    p = load_portfolio(spark, location)
    return A.score_band_default_curve(p.loans, p.customers)


def early_miss_lift(spark: SparkSession, location: str) -> DataFrame:
    """Early-miss default rate against the portfolio rate."""
    p = load_portfolio(spark, location)
    return A.early_miss_lift(p.loans, p.payments)


def table_row_counts(spark: SparkSession, location: str) -> DataFrame:
    """Stored row count of each lending table."""
    p = load_portfolio(spark, location)
    return A.table_row_counts(p.customers, p.loans, p.payments)


def loan_status_breakdown(spark: SparkSession, location: str) -> DataFrame:
    """Loans per status."""
    return A.loan_status_breakdown(load_portfolio(spark, location).loans)


def category_default_counts(spark: SparkSession, location: str) -> DataFrame:
    """Loans and defaults per category."""
    return A.category_default_counts(load_portfolio(spark, location).loans)


# Lending rules ---------------------------------------------------------------


def default_probability(spark: SparkSession, location: str) -> DataFrame:
    """Scorecard default probability per loan."""
    p = load_portfolio(spark, location)
    return R.default_probability(p.loans, p.customers)


def flat_rate_emi(spark: SparkSession, location: str) -> DataFrame:
    """Flat-interest monthly instalment per loan."""
    return R.flat_rate_emi(load_portfolio(spark, location).loans)


def loan_seasoning(spark: SparkSession, location: str) -> DataFrame:
    """Thirty-day periods run per loan at the reporting date."""
    return R.loan_seasoning(load_portfolio(spark, location).loans)


def loan_lifecycle(spark: SparkSession, location: str) -> DataFrame:
    """Derived status and instalments due per loan at the reporting date."""
    p = load_portfolio(spark, location)
    return R.loan_lifecycle(p.loans, p.payments)


def repayment_schedule(spark: SparkSession, location: str) -> DataFrame:
    """Instalment schedule of every loan up to the reporting date."""
    return R.repayment_schedule(load_portfolio(spark, location).loans)


def classify_payments(spark: SparkSession, location: str) -> DataFrame:
    """Status and days late implied by each record's dates."""
    return R.classify_payments(load_portfolio(spark, location).payments)


def missed_streak(spark: SparkSession, location: str) -> DataFrame:
    """Decaying miss counter after every current record."""
    return R.missed_streak(load_portfolio(spark, location).payments)


def miss_probability(spark: SparkSession, location: str) -> DataFrame:
    """Modelled miss chance of each current record of a scored loan."""
    p = load_portfolio(spark, location)
    return R.miss_probability(p.loans, p.customers, p.payments)


def projected_missed_instalments(spark: SparkSession, location: str) -> DataFrame:
    """Expected future misses of each active loan."""
    p = load_portfolio(spark, location)
    return R.projected_missed_instalments(p.loans, p.payments)


# Data quality ----------------------------------------------------------------


def duplicate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Primary-key values stored more than once."""
    p = load_portfolio(spark, location)
    return Q.duplicate_keys(p.customers, p.loans, p.payments)


def orphan_rows(spark: SparkSession, location: str) -> DataFrame:
    """Loans without a customer and records without a loan, per missing id."""
    p = load_portfolio(spark, location)
    return Q.orphan_rows(p.customers, p.loans, p.payments)


def null_violations(spark: SparkSession, location: str) -> DataFrame:
    """NULL counts of the columns declared NOT NULL."""
    p = load_portfolio(spark, location)
    return Q.null_violations(p.customers, p.loans, p.payments)


def domain_violations(spark: SparkSession, location: str) -> DataFrame:
    """Violations of the book's value ranges and product rules."""
    p = load_portfolio(spark, location)
    return Q.domain_violations(p.customers, p.loans, p.payments, p.products)


def lender_rule_check(spark: SparkSession, location: str) -> DataFrame:
    """Values checked and violations per rule of the lender."""
    p = load_portfolio(spark, location)
    return Q.lender_rule_check(p.customers, p.loans, p.payments)


def payment_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Instalment numbers missing from each loan's history."""
    p = load_portfolio(spark, location)
    return Q.payment_gaps(p.loans, p.payments)


def emi_amount_mismatch(spark: SparkSession, location: str) -> DataFrame:
    """Instalment amounts that disagree with the formula or with their loan."""
    p = load_portfolio(spark, location)
    return Q.emi_amount_mismatch(p.loans, p.payments)


def payment_status_consistency(spark: SparkSession, location: str) -> DataFrame:
    """Records whose status or lateness disagree with their dates."""
    return Q.payment_status_consistency(load_portfolio(spark, location).payments)


def loan_status_consistency(spark: SparkSession, location: str) -> DataFrame:
    """Loans whose status contradicts tenure, seasoning or history."""
    p = load_portfolio(spark, location)
    return Q.loan_status_consistency(p.loans, p.payments)


def repeated_payment_rows(spark: SparkSession, location: str) -> DataFrame:
    """Feed rows loaded more than once as exact copies."""
    return Q.repeated_payment_rows(load_portfolio(spark, location).payments)


def label_variants(spark: SparkSession, location: str) -> DataFrame:
    """City and category labels differing only in case or blanks."""
    p = load_portfolio(spark, location)
    return Q.label_variants(p.customers, p.loans)


# Portfolio reports -----------------------------------------------------------


def days_late_distribution(spark: SparkSession, location: str) -> DataFrame:
    """Late payments per number of days late, with shares."""
    p = load_portfolio(spark, location)
    return P.days_late_distribution(p.loans, p.payments)


def scheduled_instalment_cashflow(spark: SparkSession, location: str) -> DataFrame:
    """Instalments scheduled per calendar month over active loans' tenures."""
    return P.scheduled_instalment_cashflow(load_portfolio(spark, location).loans)


def months_to_default_distribution(spark: SparkSession, location: str) -> DataFrame:
    """Instalments run before default, per category."""
    p = load_portfolio(spark, location)
    return P.months_to_default_distribution(p.loans, p.payments)


def late_arrival_report(spark: SparkSession, location: str) -> DataFrame:
    """Feed records arriving long after their event, per load month."""
    return P.late_arrival_report(load_portfolio(spark, location).payments)


def vintage_default_curve(spark: SparkSession, location: str) -> DataFrame:
    """Cumulative default rate per disbursal-quarter cohort by months on book."""
    p = load_portfolio(spark, location)
    return P.vintage_default_curve(p.loans, p.payments)


def loan_payment_features(spark: SparkSession, location: str) -> DataFrame:
    """One row of repayment behaviour per loan."""
    p = load_portfolio(spark, location)
    return P.loan_payment_features(p.loans, p.payments)


def customer_exposure_summary(spark: SparkSession, location: str) -> DataFrame:
    """Loans by status, principal and running instalments per borrower."""
    p = load_portfolio(spark, location)
    return P.customer_exposure_summary(p.customers, p.loans)


def repeat_defaulters(spark: SparkSession, location: str) -> DataFrame:
    """Borrowers with two or more defaulted loans."""
    return P.repeat_defaulters(load_portfolio(spark, location).loans)


def collections_worklist(spark: SparkSession, location: str) -> DataFrame:
    """Active loans with a current miss streak of two or more."""
    p = load_portfolio(spark, location)
    return P.collections_worklist(p.loans, p.payments)


def monthly_collections_report(spark: SparkSession, location: str) -> DataFrame:
    """Instalments due, paid and missed, and amounts collected per due month."""
    p = load_portfolio(spark, location)
    return P.monthly_collections_report(p.loans, p.payments)


def category_vintage_default_rates(spark: SparkSession, location: str) -> DataFrame:
    """Default rate per category and disbursal quarter."""
    return P.category_vintage_default_rates(load_portfolio(spark, location).loans)


def score_band_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Default rate per credit-score band within each category."""
    p = load_portfolio(spark, location)
    return P.score_band_by_category(p.loans, p.customers)


def early_miss_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Default rate by first-miss timing within each category."""
    p = load_portfolio(spark, location)
    return P.early_miss_by_category(p.loans, p.payments)


def portfolio_kpi_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """One-row health summary of the book."""
    p = load_portfolio(spark, location)
    return P.portfolio_kpi_snapshot(p.customers, p.loans, p.payments)


# Approximate summaries, sampling and learned models --------------------------


def approx_borrowers_per_city(spark: SparkSession, location: str) -> DataFrame:
    """Distinct borrowers with a loan per city."""
    p = load_portfolio(spark, location)
    return X.approx_borrowers_per_city(p.customers, p.loans)


def approx_days_late_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate days-late percentiles per employment type."""
    p = load_portfolio(spark, location)
    return X.approx_days_late_quantiles(p.customers, p.loans, p.payments)


def approx_loan_amount_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate amount quartiles per category."""
    return X.approx_loan_amount_quantiles(load_portfolio(spark, location).loans)


def approx_risk_score_cutoffs(spark: SparkSession, location: str) -> DataFrame:
    """Approximate composite-score quartile cut-offs."""
    p = load_portfolio(spark, location)
    return X.approx_risk_score_cutoffs(p.customers, p.loans, p.payments)


def loan_audit_sample(spark: SparkSession, location: str) -> DataFrame:
    """Repeatable 1% sample of loans stratified by category."""
    return X.loan_audit_sample(load_portfolio(spark, location).loans)


def default_classifier(spark: SparkSession, location: str) -> DataFrame:
    """Learned default score per loan with its hold-out flag."""
    p = load_portfolio(spark, location)
    return M.default_classifier(p.customers, p.loans, p.payments)


def instalment_miss_model(spark: SparkSession, location: str) -> DataFrame:
    """Learned miss score per instalment record with its hold-out flag."""
    p = load_portfolio(spark, location)
    return M.instalment_miss_model(p.customers, p.loans, p.payments)


def default_scorecard_fit(spark: SparkSession, location: str) -> DataFrame:
    """Maximum-likelihood re-fit of the scorecard's factor weights."""
    p = load_portfolio(spark, location)
    return M.default_scorecard_fit(p.loans, p.customers)


# Loading, exports and scheduled runs ---------------------------------------


def _source_tag(location: str) -> str:
    """A short stable tag of a source folder, so each source keeps its own job state."""
    return hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:12]


def _database_location(spark: SparkSession, database: str) -> str:
    return f"{store_root(spark)}/warehouse/{database}.db"


def read_portfolio(spark: SparkSession, location: str) -> DataFrame:
    """Rows and columns read per table, once every file has its declared schema."""
    return read_report(spark, location)


def sql_view_registration(spark: SparkSession, location: str) -> DataFrame:
    """Register the four tables as SQL views and count each through SQL."""
    return register_views(spark, load_portfolio(spark, location))


def portfolio_load(spark: SparkSession, location: str) -> DataFrame:
    """Replace the lending tables of the ``lendbook`` analysis database with the source rows."""
    database = "lendbook"
    return J.portfolio_load(spark, load_portfolio(spark, location), database, _database_location(spark, database))


def validated_portfolio_load(spark: SparkSession, location: str) -> DataFrame:
    """Load the lending tables into ``lendbook_validated``, quarantining rows that break the rules."""
    database = "lendbook_validated"
    return J.validated_portfolio_load(spark, load_portfolio(spark, location), database, _database_location(spark, database))


def payments_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Merge the instalment feed, yearly load windows in order, into the store's payments table."""
    root = f"{store_root(spark)}/payments_current/{_source_tag(location)}"
    return J.payments_upsert(spark, load_portfolio(spark, location).payments, root)


def payments_partitioned_export(spark: SparkSession, location: str) -> DataFrame:
    """Publish current instalment records partitioned by due month."""
    root = f"{store_root(spark)}/payments_by_due_month/{_source_tag(location)}"
    return J.payments_partitioned_export(spark, load_portfolio(spark, location).payments, root)


def risk_report_run(spark: SparkSession, location: str) -> DataFrame:
    """Write the ten risk analyses of one snapshot as tables of ``lendbook_risk``."""
    database = "lendbook_risk"
    return J.risk_report_run(spark, load_portfolio(spark, location), database, _database_location(spark, database))


def jdbc_export_portfolio(spark: SparkSession, location: str) -> DataFrame:
    """Bulk-insert the lending tables into the database named by ``spark.lendspark.jdbc.url``."""
    url = spark.conf.get("spark.lendspark.jdbc.url")
    return jdbc.export_portfolio(spark, load_portfolio(spark, location), url)


def roll_rate_matrix(spark: SparkSession, location: str) -> DataFrame:
    """Transitions between delinquency buckets from one instalment record to the next."""
    p = load_portfolio(spark, location)
    return P.roll_rate_matrix(p.loans, p.payments)


def borrower_concentration(spark: SparkSession, location: str) -> DataFrame:
    """The twenty largest borrowers by principal and their share of the book."""
    return P.borrower_concentration(load_portfolio(spark, location).loans)


# Relational building blocks ------------------------------------------------


def cte_chain(spark: SparkSession, location: str) -> DataFrame:
    """Loans and defaults per income band, written as a Spark SQL ``WITH`` chain over temporary views."""
    return L.cte_chain(spark, load_portfolio(spark, location))


def project_computed(spark: SparkSession, location: str) -> DataFrame:
    """Every loan column plus the total repayable (instalment × tenure) and its interest part."""
    p = load_portfolio(spark, location)
    return L.project_computed(p.loans)


def filter_equality(spark: SparkSession, location: str) -> DataFrame:
    """Loans with exactly the given status (the filter reaches the Parquet scan)."""
    p = load_portfolio(spark, location)
    return L.filter_equality(p.loans)


def predicate_comparison(spark: SparkSession, location: str) -> DataFrame:
    """Open large loans on short tenures: amount at least ``min_amount``, tenure below ``max_tenure``, not closed."""
    p = load_portfolio(spark, location)
    return L.predicate_comparison(p.loans)


def predicate_is_null(spark: SparkSession, location: str) -> DataFrame:
    """Loans with no missed current record, found as the unmatched side of an outer join."""
    p = load_portfolio(spark, location)
    return L.predicate_is_null(p.loans, p.payments)


def case_searched(spark: SparkSession, location: str) -> DataFrame:
    """Income band per borrower; the first matching branch wins and no branch gives NULL."""
    p = load_portfolio(spark, location)
    return L.case_searched(p.customers)


def case_simple(spark: SparkSession, location: str) -> DataFrame:
    """Loans per status with the status mapped to an ordinal code (NULL for an unknown status)."""
    p = load_portfolio(spark, location)
    return L.case_simple(p.loans)


def select_distinct(spark: SparkSession, location: str) -> DataFrame:
    """Distinct (borrower, product) pairs of the book."""
    p = load_portfolio(spark, location)
    return L.select_distinct(p.loans)


def join_inner(spark: SparkSession, location: str) -> DataFrame:
    """Each loan with its borrower's city and credit score (foreign key to primary key)."""
    p = load_portfolio(spark, location)
    return L.join_inner(p.loans, p.customers)


def join_three_way(spark: SparkSession, location: str) -> DataFrame:
    """Current records with their loan's category and their borrower's employment type."""
    p = load_portfolio(spark, location)
    return L.join_three_way(p.customers, p.loans, p.payments)


def join_to_aggregate(spark: SparkSession, location: str) -> DataFrame:
    """Borrowers joined to their per-borrower loan count and principal (aggregated before the join)."""
    p = load_portfolio(spark, location)
    return L.join_to_aggregate(p.customers, p.loans)


def join_left_outer(spark: SparkSession, location: str) -> DataFrame:
    """Every loan with its first missed instalment number, NULL when it never missed."""
    p = load_portfolio(spark, location)
    return L.join_left_outer(p.loans, p.payments)


def group_by_keys(spark: SparkSession, location: str) -> DataFrame:
    """Loans and principal per (category, status)."""
    p = load_portfolio(spark, location)
    return L.group_by_keys(p.loans)


def group_by_alias(spark: SparkSession, location: str) -> DataFrame:
    """Loans per disbursal year, grouped by the alias of the computed year."""
    p = load_portfolio(spark, location)
    return L.group_by_alias(p.loans)


def count_non_null(spark: SparkSession, location: str) -> DataFrame:
    """Rows and non-NULL values of the nullable columns: credit score, paid date, days late."""
    p = load_portfolio(spark, location)
    return L.count_non_null(p.customers, p.payments)


def count_distinct(spark: SparkSession, location: str) -> DataFrame:
    """Exact distinct borrowers per loan category."""
    p = load_portfolio(spark, location)
    return L.count_distinct(p.loans)


def conditional_avg(spark: SparkSession, location: str) -> DataFrame:
    """Mean days late of late current records per loan category (NULL-skipping average of a CASE)."""
    p = load_portfolio(spark, location)
    return L.conditional_avg(p.loans, p.payments)


def min_max(spark: SparkSession, location: str) -> DataFrame:
    """Smallest and largest principal and first and last disbursal date per category."""
    p = load_portfolio(spark, location)
    return L.min_max(p.loans)


def having_filter(spark: SparkSession, location: str) -> DataFrame:
    """Categories with at least ``min_defaults`` defaults (a filter on an aggregate)."""
    p = load_portfolio(spark, location)
    return L.having_filter(p.loans)


def sort_by_column(spark: SparkSession, location: str) -> DataFrame:
    """The whole book ordered by principal, largest first (a range-partitioned global sort)."""
    p = load_portfolio(spark, location)
    return L.sort_by_column(p.loans)


def math_arithmetic(spark: SparkSession, location: str) -> DataFrame:
    """Monthly rate as a fraction and loan to annual income, with division by zero giving NULL."""
    p = load_portfolio(spark, location)
    return L.math_arithmetic(p.loans, p.customers)


def math_round(spark: SparkSession, location: str) -> DataFrame:
    """Loan-to-annual-income ratio rounded half up to two decimals, and its leverage bucket."""
    p = load_portfolio(spark, location)
    return L.math_round(p.loans, p.customers)


def null_if(spark: SparkSession, location: str) -> DataFrame:
    """Annual income per credit-score point, with a zero income guarded to NULL by NULLIF."""
    p = load_portfolio(spark, location)
    return L.null_if(p.customers)


def null_coalesce(spark: SparkSession, location: str) -> DataFrame:
    """Current records per loan, 0 for a loan without any."""
    p = load_portfolio(spark, location)
    return L.null_coalesce(p.loans, p.payments)


def date_month_key(spark: SparkSession, location: str) -> DataFrame:
    """Current records per due month key ``yyyy-MM``."""
    p = load_portfolio(spark, location)
    return L.date_month_key(p.payments)


def date_day_arithmetic(spark: SparkSession, location: str) -> DataFrame:
    """First due date, maturity date (thirty-day periods), days from the reporting date to maturity, ISO text."""
    p = load_portfolio(spark, location)
    return L.date_day_arithmetic(p.loans)


def map_lookup(spark: SparkSession, location: str) -> DataFrame:
    """Each loan's product risk weight from a literal map; NULL for a label that is not a product."""
    p = load_portfolio(spark, location)
    return L.map_lookup(p.loans)


def delinquency_aging_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """Active loans and principal per delinquency bucket after each loan's latest record."""
    p = load_portfolio(spark, location)
    return P.delinquency_aging_snapshot(p.loans, p.payments)


def cure_rate_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Per loan category: loans that fell behind, those that caught up again, and the cure rate."""
    p = load_portfolio(spark, location)
    return P.cure_rate_by_category(p.loans, p.payments)


def exposure_at_default(spark: SparkSession, location: str) -> DataFrame:
    """Per loan category: defaulted loans, their principal and the principal still outstanding."""
    p = load_portfolio(spark, location)
    return P.exposure_at_default(p.loans, p.payments)


def defaulted_loan_exposure(spark: SparkSession, location: str) -> DataFrame:
    """What else the borrower of each defaulted loan owes."""
    return P.defaulted_loan_exposure(load_portfolio(spark, location).loans)


def expected_loss_provision(spark: SparkSession, location: str) -> DataFrame:
    """Per loan category: principal outstanding on active loans and the loss to expect from it."""
    p = load_portfolio(spark, location)
    return K.expected_loss_provision(p.loans, p.customers, p.payments)


def risk_adjusted_return(spark: SparkSession, location: str) -> DataFrame:
    """Interest earned less principal lost, per loan category and credit score band."""
    p = load_portfolio(spark, location)
    return K.risk_adjusted_return(p.loans, p.customers, p.payments)


def scorecard_backtest(spark: SparkSession, location: str) -> DataFrame:
    """Observed default rate per scorecard probability, and whom a cut-off at it would have caught."""
    p = load_portfolio(spark, location)
    return K.scorecard_backtest(p.loans, p.customers)


def default_driver_ranking(spark: SparkSession, location: str) -> DataFrame:
    """Borrower traits, loan terms and early misses, ranked by how strongly they go with default."""
    p = load_portfolio(spark, location)
    return K.default_driver_ranking(p.loans, p.customers, p.payments)


def loan_account_statement(spark: SparkSession, location: str) -> DataFrame:
    """Amounts due and paid and the arrears after each instalment of each loan."""
    p = load_portfolio(spark, location)
    return S.loan_account_statement(p.loans, p.payments)


def miss_restatement_report(spark: SparkSession, location: str) -> DataFrame:
    """Misses per due month as first reported, and as they stand now."""
    p = load_portfolio(spark, location)
    return S.miss_restatement_report(p.loans, p.payments)


def suspense_match_proposals(spark: SparkSession, location: str) -> DataFrame:
    """For each payment in the suspense account, the open instalments that it fits."""
    p = load_portfolio(spark, location)
    return S.suspense_match_proposals(p.loans, p.payments)


def payment_version_history(spark: SparkSession, location: str) -> DataFrame:
    """Every version of each instalment record with the period it was valid, kept in the store."""
    p = load_portfolio(spark, location)
    return S.payment_version_history(spark, p.payments, f"{store_root(spark)}/payment_history/{_source_tag(location)}")


def standardised_portfolio(spark: SparkSession, location: str) -> DataFrame:
    """Write customers and loans with clean labels to ``lendbook_clean``; report each label changed."""
    p = load_portfolio(spark, location)
    database = "lendbook_clean"
    return S.standardised_portfolio(p.customers, p.loans, p.products, database, _database_location(spark, database))


def early_default_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Chance of default of every loan from its first three instalments, tested on later loans."""
    p = load_portfolio(spark, location)
    return M.early_default_forecast(p.customers, p.loans, p.payments)


def loan_effective_rate(spark: SparkSession, location: str) -> DataFrame:
    """The yearly rate that each flat-rate loan really costs."""
    return R.loan_effective_rate(load_portfolio(spark, location).loans)


def default_survival_curve(spark: SparkSession, location: str) -> DataFrame:
    """Chance to stay free of default by months on book, per loan category."""
    p = load_portfolio(spark, location)
    return T.default_survival_curve(p.loans, p.payments)


def pre_default_patterns(spark: SparkSession, location: str) -> DataFrame:
    """Payment sequences that are common before default, and how much rarer they are among other loans."""
    p = load_portfolio(spark, location)
    return T.pre_default_patterns(p.loans, p.payments)


def portfolio_loss_distribution(spark: SparkSession, location: str) -> DataFrame:
    """The loss that the running book stays at or below, per level of confidence."""
    p = load_portfolio(spark, location)
    return O.portfolio_loss_distribution(p.loans, p.customers, p.payments)


def miss_alert_backtest(spark: SparkSession, location: str) -> DataFrame:
    """How many defaults each alert threshold announced, how long before, and whom it flagged in vain."""
    p = load_portfolio(spark, location)
    return W.miss_alert_backtest(p.loans, p.payments)


def suspense_assignment(spark: SparkSession, location: str) -> DataFrame:
    """Parked payments booked to open instalments one to one, closest fits first."""
    p = load_portfolio(spark, location)
    return B.suspense_assignment(p.loans, p.payments)

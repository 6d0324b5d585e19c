"""What lending earns and loses: expected loss, return per risk band, how well the
scorecard told defaulters apart, and which traits go with default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.labels import first_miss_group, leverage_bucket, score_band
from lendspark.functions.lending import DEFAULT_SCORECARD, Scorecard
from lendspark.functions.rounding import rate_pct
from lendspark.operators.current import assigned_records, current_records
from lendspark.operators.summary import first_missed_months, is_defaulted
from lendspark.plans.analyses import SCORE_BAND_SQL_CASE
from lendspark.plans.rules import DEFAULT_PROBABILITY_SQL, scored_loans
from lendspark.plans.sqltext import CURRENT_RECORDS_CTE, rate_sql
from lendspark.schema import ACTIVE, MISSED


def _with_paid_share(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Loans with ``_paid``, the instalments paid so far, and ``_left``, the share of principal still owed.

    An instalment counts once, however many records it has, and never beyond
    the tenure.  Loans without a tenure have no schedule and drop.
    """
    records = assigned_records(current_records(payments, ["loan_id", "month_number", "payment_status"], canonical_status=True))
    paid = records.where(F.col("payment_status") != MISSED).groupBy("loan_id").agg(F.count_distinct("month_number").alias("_months"))
    joined = loans.where(F.col("tenure_months") >= 1).join(paid, "loan_id", "left")
    joined = joined.withColumn("_paid", F.least(F.coalesce("_months", F.lit(0)), F.col("tenure_months")))
    return joined.withColumn("_left", 1 - F.col("_paid") / F.col("tenure_months"))


_PAID_CTE = f"""{CURRENT_RECORDS_CTE},
paid AS (SELECT loan_id, COUNT(DISTINCT month_number) AS months FROM cur WHERE payment_status <> 'Missed' GROUP BY loan_id),
book AS (SELECT l.*, least(coalesce(p.months, 0), l.tenure_months) AS paid
         FROM loans l LEFT JOIN paid p ON p.loan_id = l.loan_id WHERE l.tenure_months >= 1)"""


def active_exposure(
    loans: DataFrame, customers: DataFrame, payments: DataFrame, scorecard: Scorecard = DEFAULT_SCORECARD
) -> DataFrame:
    """Active loans with ``loss``, their outstanding principal, and ``chance``, their scorecard probability (NULL if unscored)."""
    active = _with_paid_share(loans.where(F.col("loan_status") == ACTIVE), payments)
    scored = scored_loans(active, customers, scorecard, how="left")
    return scored.withColumns({"loss": F.col("loan_amount") * F.col("_left"), "chance": F.col("_p").cast("double")})


def expected_loss_provision(
    loans: DataFrame, customers: DataFrame, payments: DataFrame, scorecard: Scorecard = DEFAULT_SCORECARD
) -> DataFrame:
    """Per loan category: principal outstanding on active loans and the loss to expect from it.

    A loan's expected loss is its outstanding principal times its scorecard
    probability; nothing is recovered after default.  Loans that the scorecard
    can't score are counted with their principal, so that the gap shows.
    """
    unscored = F.col("chance").isNull()
    return active_exposure(loans, customers, payments, scorecard).groupBy("loan_category").agg(
        F.count(F.lit(1)).alias("active_loans"),
        F.sum("loss").alias("principal_outstanding"),
        F.coalesce(F.sum(F.col("loss") * F.col("chance")), F.lit(0.0)).alias("expected_loss"),
        F.count_if(unscored).alias("unscored_loans"),
        F.sum(F.when(unscored, F.col("loss")).otherwise(0.0)).alias("unscored_principal"),
    )


EXPECTED_LOSS_PROVISION_SQL = f"""
WITH {_PAID_CTE},
dp AS ({DEFAULT_PROBABILITY_SQL}),
x AS (SELECT b.loan_category, b.loan_amount * (1 - b.paid::DOUBLE / b.tenure_months) AS owed, dp.default_probability AS p
      FROM book b LEFT JOIN dp ON dp.loan_id = b.loan_id WHERE b.loan_status = 'Active')
SELECT loan_category, COUNT(*) AS active_loans, SUM(owed) AS principal_outstanding, coalesce(SUM(owed * p), 0) AS expected_loss,
       COUNT(*) FILTER (WHERE p IS NULL) AS unscored_loans, coalesce(SUM(owed) FILTER (WHERE p IS NULL), 0) AS unscored_principal
FROM x GROUP BY loan_category
"""


def risk_adjusted_return(loans: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Interest earned less principal lost, per loan category and credit score band.

    Flat interest is earned with every instalment paid; a defaulted loan loses
    the principal that its paid instalments did not repay.
    """
    book = _with_paid_share(loans, payments).join(customers.select("customer_id", "credit_score"), "customer_id")
    amount = F.col("loan_amount")
    earned = amount * F.col("interest_rate").cast("double") / 1200 * F.col("_paid")
    lost = F.when(is_defaulted(), amount * F.col("_left")).otherwise(0.0)
    grouped = book.groupBy("loan_category", score_band(F.col("credit_score")).alias("score_band")).agg(
        F.count(F.lit(1)).alias("total_loans"),
        F.sum("loan_amount").alias("principal_lent"),
        F.sum(earned).alias("interest_earned"),
        F.sum(lost).alias("principal_lost"),
    )
    net = 100 * (F.col("interest_earned") - F.col("principal_lost"))
    return grouped.withColumn("net_return_pct", F.try_divide(net, F.col("principal_lent").cast("double")))


RISK_ADJUSTED_RETURN_SQL = f"""
WITH {_PAID_CTE},
x AS (SELECT l.loan_category, {SCORE_BAND_SQL_CASE} AS score_band, l.loan_amount,
             l.loan_amount * l.interest_rate::DOUBLE / 1200 * l.paid AS earned,
             CASE WHEN l.loan_status = 'Defaulted' THEN l.loan_amount * (1 - l.paid::DOUBLE / l.tenure_months) ELSE 0 END AS lost
      FROM book l JOIN customers c ON c.customer_id = l.customer_id)
SELECT loan_category, score_band, COUNT(*) AS total_loans, SUM(loan_amount) AS principal_lent, SUM(earned) AS interest_earned,
       SUM(lost) AS principal_lost, 100 * (SUM(earned) - SUM(lost)) / nullif(SUM(loan_amount), 0)::DOUBLE AS net_return_pct
FROM x GROUP BY ALL
"""


def scorecard_backtest(loans: DataFrame, customers: DataFrame, scorecard: Scorecard = DEFAULT_SCORECARD) -> DataFrame:
    """Observed default rate per scorecard probability, and whom a cut-off at it would have caught.

    The scorecard yields a few hundred different probabilities at most, so the
    running totals are taken over one row for each of them.
    """
    scored = scored_loans(loans, customers, scorecard).where(F.col("_p").isNotNull())
    steps = scored.groupBy(F.col("_p").cast("decimal(4,3)").alias("default_probability")).agg(
        F.count(F.lit(1)).alias("total_loans"), F.count_if(is_defaulted()).alias("defaults")
    )
    everyone = Window.partitionBy()
    down_to = everyone.orderBy(F.desc("default_probability"))
    others = F.col("total_loans") - F.col("defaults")
    return steps.select(
        "default_probability",
        "total_loans",
        "defaults",
        rate_pct(F.col("defaults"), F.col("total_loans")).alias("default_rate_pct"),
        rate_pct(F.sum("defaults").over(down_to), F.sum("defaults").over(everyone)).alias("defaults_caught_pct"),
        rate_pct(F.sum(others).over(down_to), F.sum(others).over(everyone)).alias("others_caught_pct"),
    )


SCORECARD_BACKTEST_SQL = f"""
WITH dp AS ({DEFAULT_PROBABILITY_SQL}),
g AS (SELECT round(dp.default_probability, 3)::DECIMAL(4,3) AS p, COUNT(*) AS n, COUNT(*) FILTER (WHERE l.loan_status = 'Defaulted') AS d
      FROM dp JOIN loans l ON l.loan_id = dp.loan_id WHERE dp.default_probability IS NOT NULL GROUP BY 1),
t AS (SELECT g.*, (SELECT SUM(h.d) FROM g h WHERE h.p >= g.p) AS caught, (SELECT SUM(h.n - h.d) FROM g h WHERE h.p >= g.p) AS others,
             (SELECT SUM(d) FROM g) AS all_d, (SELECT SUM(n - d) FROM g) AS all_o FROM g)
SELECT p AS default_probability, n AS total_loans, d AS defaults, {rate_sql('d', 'n')} AS default_rate_pct,
       {rate_sql('caught', 'all_d')} AS defaults_caught_pct, {rate_sql('others', 'all_o')} AS others_caught_pct
FROM t
"""


def default_driver_ranking(
    loans: DataFrame, customers: DataFrame, payments: DataFrame, long_tenure_months: int = 60, young_age: int = 28
) -> DataFrame:
    """Borrower traits, loan terms and early misses, ranked by how strongly they go with default.

    The strength is Cramér's V between a factor's groups and default.  Loans
    are counted once per combination of all groups, which is a small table,
    and each factor adds up its groups from there.
    """
    records = current_records(payments, ["loan_id", "month_number", "payment_status"], canonical_status=True)
    book = loans.join(first_missed_months(assigned_records(records)), "loan_id", "left").join(
        customers.select("customer_id", "monthly_income", "credit_score", "age", "employment_type"), "customer_id"
    )

    def yes_or_no(condition):
        return F.coalesce(condition, F.lit(False)).cast("string")

    factors = {
        "loan_category": F.col("loan_category"),
        "employment_type": F.col("employment_type"),
        "leverage": leverage_bucket(F.col("loan_amount"), F.col("monthly_income")),
        "credit_score": score_band(F.col("credit_score")),
        "first_miss": first_miss_group(F.col("first_missed_month")),
        "tenure": yes_or_no(F.col("tenure_months") >= long_tenure_months),
        "age": yes_or_no(F.col("age") < young_age),
    }
    combined = (
        book.select(is_defaulted().alias("_bad"), *[label.alias(name) for name, label in factors.items()])
        .groupBy(*factors)
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if("_bad").alias("_d"))
    )
    labels = F.explode(F.array(*[F.struct(F.lit(name).alias("factor"), F.col(name).alias("label")) for name in factors]))
    groups = combined.select(labels.alias("_g"), "_n", "_d").groupBy("_g.factor", "_g.label").agg(F.sum("_n").alias("_n"), F.sum("_d").alias("_d"))

    whole = Window.partitionBy("factor")
    n, d = F.col("_n").cast("double"), F.col("_d").cast("double")
    all_n, all_d = F.sum(n).over(whole), F.sum(d).over(whole)
    # Both outcomes of a group deviate by the same number of loans, so their terms add up to this one.
    term = F.try_divide(F.pow(d - n * all_d / all_n, 2) * all_n, n * all_d * (all_n - all_d))
    # Terms are added in order, so that factors with the same groups tie exactly.
    strength = F.sqrt(F.aggregate(F.array_sort(F.collect_list("_term")), F.lit(0.0), lambda total, x: total + x))
    ranked = groups.select("factor", term.alias("_term")).groupBy("factor").agg(
        F.count(F.lit(1)).alias("groups"), F.when(F.count("_term") > 0, strength).alias("strength")
    )
    rank = F.rank().over(Window.partitionBy().orderBy(F.desc("strength")))
    return ranked.withColumn("driver_rank", F.when(F.col("strength").isNotNull(), rank))

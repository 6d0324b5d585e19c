"""Approximate summaries for dashboards over a large book, and the repeatable audit sample.

Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``), whose
rank error is ``1 / accuracy`` of the group size, merged map-side per group.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.operators.current import current_records
from lendspark.plans.analyses import customer_scores
from lendspark.schema import LATE

# Rank error of 1/10000 of the group size, well inside a 1% tolerance.
QUANTILE_ACCURACY = 10_000


def approx_borrowers_per_city(customers: DataFrame, loans: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct borrowers with a loan per city (as stored).

    By default the count is exact: borrowers are reduced to one row each
    before the join, so one with many loans weighs no more than any other, and
    the per-city count combines map-side.  With ``rsd`` set, a HyperLogLog++ sketch of that
    relative error is used instead (memory per city grows as ``1/rsd²``).
    """
    joined = loans.select("customer_id").distinct().join(customers.select("customer_id", "city"), "customer_id")
    if rsd is not None:
        out = joined.groupBy("city").agg(F.approx_count_distinct("customer_id", rsd).alias("approx_borrowers"))
    else:
        pairs = joined.select("city", "customer_id").distinct()
        out = pairs.groupBy("city").agg(F.count(F.lit(1)).alias("approx_borrowers"))
    return out.select("city", F.col("approx_borrowers").cast("long"))


# The default method is exact, so its result is the exact distinct count.
APPROX_BORROWERS_PER_CITY_SQL = """
SELECT c.city, COUNT(DISTINCT l.customer_id) AS approx_borrowers
FROM loans l JOIN customers c ON c.customer_id = l.customer_id GROUP BY c.city
"""


def approx_days_late_quantiles(
    customers: DataFrame, loans: DataFrame, payments: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days late of late payments, per employment type."""
    records = current_records(payments, ["loan_id", "payment_status", "days_late"], canonical_status=True)
    late = records.where((F.col("payment_status") == F.lit(LATE)) & F.col("days_late").isNotNull())
    joined = late.join(loans.select("loan_id", "customer_id"), "loan_id").join(
        customers.select("customer_id", "employment_type"), "customer_id"
    )
    g = joined.groupBy("employment_type").agg(F.percentile_approx("days_late", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return g.select(
        "employment_type",
        *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("p50_days_late", "p90_days_late", "p99_days_late"))],
    )


def approx_loan_amount_quantiles(loans: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of sanctioned amount per loan category (as stored)."""
    g = loans.groupBy("loan_category").agg(F.percentile_approx("loan_amount", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return g.select(
        "loan_category", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(("p25_amount", "p50_amount", "p75_amount"))]
    )


def approx_risk_score_cutoffs(
    customers: DataFrame, loans: DataFrame, payments: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate composite-score cut-offs at 25%, 50% and 75% of scored borrowers (one row)."""
    scores = customer_scores(customers, loans, payments).where(F.col("composite_risk_score").isNotNull())
    g = scores.agg(F.percentile_approx("composite_risk_score", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return g.select(*[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(("q25", "q50", "q75"))])


def unit_hash(key: Column, seed: int) -> Column:
    """A uniform number in [0, 1) determined by ``key`` and ``seed`` only."""
    h = F.xxhash64(key, F.lit(seed))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def loan_audit_sample(
    loans: DataFrame, fraction: float = 0.01, seed: int = 42, fractions: Mapping[str, float] | None = None
) -> DataFrame:
    """A repeatable stratified sample of loans: each loan is drawn independently with its category's probability.

    The draw is a hash of ``loan_id`` and ``seed``, so the same input, fraction
    and seed give the same sample however the data is partitioned.
    ``fractions`` overrides the probability per category label.
    """
    p = F.lit(float(fraction))
    if fractions:
        rates = F.create_map(*[x for k, v in fractions.items() for x in (F.lit(k), F.lit(float(v)))])
        p = F.coalesce(F.try_element_at(rates, F.col("loan_category")), p)
    return loans.where(unit_hash(F.col("loan_id"), seed) < p)

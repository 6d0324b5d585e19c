"""Per-group default counts and per-loan repayment summaries shared by the analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.rounding import rate_pct
from lendspark.schema import DEFAULTED, LATE, MISSED, ON_TIME


def is_defaulted(status: Column | None = None) -> Column:
    return (status if status is not None else F.col("loan_status")) == F.lit(DEFAULTED)


def default_counts(loans: DataFrame, keys: Sequence, total: str = "total_loans", defaults: str = "defaults") -> DataFrame:
    """Loans and defaulted loans per group, with ``default_rate_pct``."""
    out = loans.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(total),
        F.count_if(is_defaulted()).alias(defaults),
    )
    return out.withColumn("default_rate_pct", rate_pct(F.col(defaults), F.col(total)))


def first_missed_months(records: DataFrame) -> DataFrame:
    """Per loan with a miss: ``first_missed_month``, the smallest missed instalment number."""
    return (
        records.where(F.col("payment_status") == F.lit(MISSED))
        .groupBy("loan_id")
        .agg(F.min("month_number").alias("first_missed_month"))
    )


def rolling_miss_counts(
    records: DataFrame,
    window: int = 6,
    order: Sequence[str] = ("month_number", "emi_id"),
) -> DataFrame:
    """Add ``missed_in_window``: misses among each record and up to ``window - 1`` before it."""
    w = Window.partitionBy("loan_id").orderBy(*order).rowsBetween(-(window - 1), 0)
    missed = F.when(F.col("payment_status") == F.lit(MISSED), F.lit(1)).otherwise(F.lit(0))
    return records.withColumn("missed_in_window", F.sum(missed).over(w).cast("long"))

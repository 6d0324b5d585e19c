"""How loans live and default: survival by months on book, and what payments look like before default."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.lending import months_elapsed
from lendspark.operators.current import assigned_records, current_records
from lendspark.operators.summary import is_defaulted
from lendspark.plans.sqltext import CURRENT_RECORDS_CTE
from lendspark.schema import DEFAULT_AS_OF


def default_survival_curve(loans: DataFrame, payments: DataFrame, as_of=DEFAULT_AS_OF, default_floor: int = 3) -> DataFrame:
    """Chance to stay free of default for a number of months, per loan category (product-limit estimate).

    A defaulted loan is observed until its latest recorded instalment
    (``default_floor`` without records), any other one for the months it has
    run.  It counts as at risk up to then and says nothing about later months,
    so young loans neither flatter the curve nor pull it down.  Loans shrink to
    one row per category and month before the curve is drawn.
    """
    last = assigned_records(current_records(payments, ["loan_id", "month_number"])).groupBy("loan_id").agg(F.max("month_number").alias("_last"))
    observed = F.when(is_defaulted(), F.coalesce("_last", F.lit(default_floor))).otherwise(
        months_elapsed(F.col("disbursed_date"), F.col("tenure_months"), as_of)
    )
    months = (
        loans.join(last, "loan_id", "left")
        .groupBy("loan_category", observed.cast("int").alias("months_on_book"))
        .agg(F.count(F.lit(1)).alias("_loans"), F.count_if(is_defaulted()).alias("defaults"))
    )
    by_month = Window.partitionBy("loan_category").orderBy("months_on_book")
    later = by_month.rowsBetween(0, Window.unboundedFollowing)
    earlier = by_month.rowsBetween(Window.unboundedPreceding, 0)
    curve = months.withColumn("at_risk", F.sum("_loans").over(later))
    curve = curve.withColumn("survival_pct", 100 * F.product(1 - F.col("defaults") / F.col("at_risk")).over(earlier))
    return curve.where("defaults > 0").select("loan_category", "months_on_book", "at_risk", "defaults", "survival_pct")


DEFAULT_SURVIVAL_CURVE_SQL = f"""
WITH {CURRENT_RECORDS_CTE},
o AS (SELECT loan_category, loan_status = 'Defaulted' AS d,
             CASE WHEN loan_status = 'Defaulted'
                  THEN coalesce((SELECT MAX(month_number) FROM cur WHERE cur.loan_id = loans.loan_id), 3)
                  ELSE greatest(1, least(tenure_months, date_diff('day', disbursed_date, DATE '2026-06-01') // 30)) END AS m
      FROM loans),
k AS (SELECT a.loan_category, a.m, (SELECT COUNT(*) FROM o WHERE o.loan_category = a.loan_category AND o.m >= a.m) AS at_risk, COUNT(*) AS defaults
      FROM o a WHERE a.d GROUP BY ALL)
SELECT loan_category, m AS months_on_book, at_risk, defaults,
       100 * (SELECT product(1 - e.defaults / e.at_risk) FROM k e WHERE e.loan_category = k.loan_category AND e.m <= k.m) AS survival_pct
FROM k
"""


def pre_default_patterns(loans: DataFrame, payments: DataFrame, min_share_pct: int = 10, last: int = 6) -> DataFrame:
    """Sequences of payment statuses that at least ``min_share_pct`` of defaulted loans show in their last records.

    A loan shows a pattern if its ``last`` records contain those statuses in that
    order, adjacent or not.  Many loans share the same few endings, so loans are
    counted per ending first and only the endings are taken apart.
    """
    records = assigned_records(current_records(payments, ["loan_id", "month_number", "payment_status"]))
    newest = Window.partitionBy("loan_id").orderBy(F.desc("month_number"), F.desc("emi_id"))
    endings = (
        records.withColumn("_place", F.row_number().over(newest))
        .where(F.col("_place") <= last)
        .groupBy("loan_id")
        .agg(F.transform(F.sort_array(F.collect_list(F.struct(-F.col("_place"), "payment_status"))), lambda r: r["payment_status"]).alias("_ending"))
    )
    known = loans.select("loan_id", is_defaulted().alias("_defaulted")).join(endings, "loan_id")
    counts = known.groupBy("_ending").agg(
        F.count_if("_defaulted").alias("defaulted_loans"), F.count_if(~F.col("_defaulted")).alias("other_loans")
    )
    all_endings = Window.partitionBy()  # there are at most a few thousand different endings
    counts = counts.withColumns({"_d": F.sum("defaulted_loans").over(all_endings), "_o": F.sum("other_loans").over(all_endings)})

    # Each number from 1 on picks the records whose bits it has.
    parts = F.transform(
        F.sequence(F.lit(1), F.lit(2**last - 1)),
        lambda bits: F.filter("_ending", lambda _, i: F.call_function("shiftright", bits, i).bitwiseAND(F.lit(1)) == 1),
    )
    shown = counts.withColumn("_pattern", F.explode(F.filter(F.array_distinct(parts), lambda p: F.size(p) > 0)))
    patterns = shown.groupBy("_pattern", "_d", "_o").agg(F.sum("defaulted_loans").alias("defaulted_loans"), F.sum("other_loans").alias("other_loans"))
    listed = patterns.where((F.col("defaulted_loans") > 0) & (100 * F.col("defaulted_loans") >= min_share_pct * F.col("_d")))
    lift = F.try_divide(F.col("defaulted_loans") / F.col("_d"), F.try_divide("other_loans", "_o"))
    return listed.select(F.array_join("_pattern", " > ").alias("pattern"), "defaulted_loans", "other_loans", lift.alias("lift"))

"""Accounts and their history: statements of account, restated misses, proposals for
parked payments, the history of every instalment record, and clean labels.
"""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendspark.functions.calendar import month_key
from lendspark.operators.current import assigned_records, current_records, known_loan_records, record_versions
from lendspark.plans.rules import REPAYMENT_SCHEDULE_SQL, repayment_schedule
from lendspark.plans.sqltext import CURRENT_RECORDS_CTE
from lendspark.schema import DEFAULT_AS_OF, MISSED, PAYMENTS_SCHEMA, SUSPENSE_LOAN_ID
from lendspark.sources import versions
from lendspark.sources.buckets import DEFAULT_BUCKETS, BucketedTable
from lendspark.sources.portfolio import ensure_database, replace_table


def loan_account_statement(loans: DataFrame, payments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What fell due with each instalment of each loan, what was paid for it, and the arrears carried forward.

    A loan's payments are summed per instalment and travel as one short map.
    They meet the loan first, and its schedule is laid out after that, so only
    one row for each loan is shuffled.
    """
    records = assigned_records(current_records(payments, ["loan_id", "month_number", "emi_amount", "payment_status"], canonical_status=True))
    paid = (
        records.where((F.col("payment_status") != MISSED) & F.col("month_number").isNotNull())
        .groupBy("loan_id", "month_number")
        .agg(F.sum("emi_amount").alias("paid"))
        .groupBy("loan_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("month_number", "paid"))).alias("_paid"))
    )
    due = repayment_schedule(loans.join(paid, "loan_id", "left"), as_of, carried=["_paid"])
    amount_paid = F.coalesce(F.try_element_at("_paid", F.col("month_number")), F.lit(Decimal("0.00"))).cast("decimal(22,2)")
    so_far = Window.partitionBy("loan_id").orderBy("month_number").rowsBetween(Window.unboundedPreceding, 0)
    return due.select("loan_id", "month_number", "due_date", F.col("emi_amount").alias("amount_due"), amount_paid.alias("amount_paid")).withColumn(
        "arrears", F.sum(F.col("amount_due") - F.col("amount_paid")).over(so_far).cast("decimal(22,2)")
    )


LOAN_ACCOUNT_STATEMENT_SQL = f"""
WITH {CURRENT_RECORDS_CTE},
s AS ({REPAYMENT_SCHEDULE_SQL}),
p AS (SELECT loan_id, month_number, SUM(emi_amount) AS paid FROM cur WHERE payment_status <> 'Missed' GROUP BY ALL)
SELECT s.loan_id, s.month_number, s.due_date, s.emi_amount AS amount_due, coalesce(p.paid, 0) AS amount_paid,
       SUM(s.emi_amount - coalesce(p.paid, 0)) OVER (PARTITION BY s.loan_id ORDER BY s.month_number) AS arrears
FROM s LEFT JOIN p ON p.loan_id = s.loan_id AND p.month_number = s.month_number
"""


def miss_restatement_report(loans: DataFrame, payments: DataFrame, report_day: int = 11) -> DataFrame:
    """Each month's records and misses as first reported, and as they stand after late records and corrections.

    The first report on a month is drawn up on ``report_day`` of the next one.
    A version of a record is in it when it was loaded before that moment and
    not yet replaced; it is in today's report when nothing replaced it.
    """
    drawn_up = F.date_add(F.add_months(F.trunc("due_date", "month"), 1), report_day - 1).cast("timestamp_ntz")
    now = F.col("replaced_at").isNull()
    first = (F.col("loaded_at") < drawn_up) & (now | (F.col("replaced_at") >= drawn_up))
    seen = record_versions(payments, ["loan_id", "due_date", "payment_status"]).select(
        "loan_id", month_key(F.col("due_date")).alias("due_month"), (F.col("payment_status") == MISSED).alias("_missed"), first.alias("_first"), now.alias("_now")
    )
    counted = known_loan_records(seen.where(F.col("due_month").isNotNull() & (F.col("_first") | F.col("_now"))), loans)
    return counted.groupBy("due_month").agg(
        F.count_if("_first").alias("records_first"),
        F.count_if(F.col("_first") & F.col("_missed")).alias("missed_first"),
        F.count_if("_now").alias("records_now"),
        F.count_if(F.col("_now") & F.col("_missed")).alias("missed_now"),
    )


MISS_RESTATEMENT_REPORT_SQL = f"""
WITH {CURRENT_RECORDS_CTE},
m AS (SELECT DISTINCT date_trunc('month', due_date) AS m FROM emi_payments WHERE due_date IS NOT NULL),
f AS (SELECT m.m, e.* FROM m JOIN emi_payments e ON e.loaded_at < m.m + INTERVAL 1 MONTH + INTERVAL 10 DAY
      QUALIFY row_number() OVER (PARTITION BY m.m, e.emi_id ORDER BY e.loaded_at DESC) = 1),
r AS (SELECT m, payment_status, true AS first FROM f WHERE date_trunc('month', due_date) = m AND loan_id IN (SELECT loan_id FROM loans)
      UNION ALL SELECT date_trunc('month', due_date), payment_status, false FROM cur WHERE due_date IS NOT NULL AND loan_id IN (SELECT loan_id FROM loans))
SELECT strftime(m, '%Y-%m') AS due_month, COUNT(*) FILTER (WHERE first) AS records_first,
       COUNT(*) FILTER (WHERE first AND payment_status = 'Missed') AS missed_first, COUNT(*) FILTER (WHERE NOT first) AS records_now,
       COUNT(*) FILTER (WHERE NOT first AND payment_status = 'Missed') AS missed_now
FROM r GROUP BY m
"""


def paid_records(payments: DataFrame) -> DataFrame:
    """Current records of money that came in, for :func:`parked_and_open`."""
    records = current_records(payments, ["loan_id", "month_number", "due_date", "emi_amount", "payment_status"], canonical_status=True)
    return records.where(F.col("payment_status") != MISSED).drop("loaded_at", "payment_status")


def parked_and_open(loans: DataFrame, records: DataFrame, as_of=DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Of ``records`` (:func:`paid_records`) those in the suspense account, and the instalments due by ``as_of`` that nobody has paid.

    Both have ``day`` (as a number) and ``cents``, by which they are compared.
    The months that a loan has paid meet it before its schedule is laid out, so
    the schedule itself isn't shuffled.
    """
    settled = assigned_records(records).groupBy("loan_id").agg(F.collect_set("month_number").alias("_settled"))
    schedule = repayment_schedule(loans.join(settled, "loan_id", "left"), as_of, carried=["_settled"])
    instalments = schedule.where(~F.coalesce(F.array_contains("_settled", F.col("month_number")), F.lit(False)))
    place = {"day": F.unix_date("due_date"), "cents": (F.col("emi_amount") * 100).cast("long")}
    parked = records.where(F.col("loan_id") == SUSPENSE_LOAN_ID).select("emi_id", "due_date", "emi_amount")
    return parked.withColumns(place), instalments.select("loan_id", "month_number", "due_date", "emi_amount").withColumns(place)


def cells_nearby(cells: DataFrame, open_cells: DataFrame, max_days: int, max_cents: int) -> DataFrame:
    """Pairs of a (``day``, ``cents``) cell and one of ``open_cells`` (``open_day``, ``open_cents``) that are near enough.

    Cells meet by bins four times as wide as the allowed difference.  A cell
    goes to each bin that it can reach, so most go to one or two.
    """
    reach = {"day": max_days, "cents": max_cents}

    def reached(column: str) -> Column:
        first, last = (F.floor((F.col(column) + F.lit(far)) / max(1, 4 * reach[column])) for far in (-reach[column], reach[column]))
        return F.explode(F.sequence(first, last))

    cells = cells.withColumn("day_bin", reached("day")).withColumn("cents_bin", reached("cents"))
    open_cells = open_cells.withColumns({f"{c}_bin": F.floor(F.col(f"open_{c}") / max(1, 4 * far)) for c, far in reach.items()})
    near = (F.abs(F.col("day") - F.col("open_day")) <= max_days) & (F.abs(F.col("cents") - F.col("open_cents")) <= max_cents)
    return cells.join(open_cells, ["day_bin", "cents_bin"]).where(near).drop("day_bin", "cents_bin")


def suspense_match_proposals(
    loans: DataFrame, payments: DataFrame, as_of=DEFAULT_AS_OF, max_days: int = 15, max_difference: Decimal = Decimal("1.00")
) -> DataFrame:
    """For each payment parked in the suspense account, the open instalments that it fits.

    Payments and instalments first shrink to their different (due date,
    amount) cells.  A cell fits a bounded number of others, at most every cent
    within ``max_difference`` on every day within ``max_days``, so the work for
    a payment doesn't grow with the book.
    """
    parked, instalments = parked_and_open(loans, paid_records(payments), as_of)
    open_cells = instalments.groupBy(F.col("day").alias("open_day"), F.col("cents").alias("open_cents")).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("loan_id", "month_number")).alias("one")
    )
    fits = (
        cells_nearby(parked.select("day", "cents").distinct(), open_cells, max_days, int(max_difference * 100))
        .groupBy("day", "cents")
        .agg(F.sum("n").alias("fitting_instalments"), F.min("one").alias("one"))
    )
    only = F.when(F.col("fitting_instalments") == 1, F.col("one"))
    return parked.join(fits, ["day", "cents"]).select(
        "emi_id", "fitting_instalments", only["loan_id"].alias("loan_id"), only["month_number"].alias("month_number")
    )


SUSPENSE_MATCH_PROPOSALS_SQL = f"""
WITH {CURRENT_RECORDS_CTE},
s AS ({REPAYMENT_SCHEDULE_SQL}),
o AS (SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM cur e WHERE e.loan_id = s.loan_id AND e.month_number = s.month_number
                                        AND e.payment_status <> 'Missed'))
SELECT e.emi_id, COUNT(*) AS fitting_instalments, CASE WHEN COUNT(*) = 1 THEN MIN(o.loan_id) END AS loan_id,
       CASE WHEN COUNT(*) = 1 THEN MIN(o.month_number) END AS month_number
FROM cur e JOIN o ON o.due_date BETWEEN e.due_date - 15 AND e.due_date + 15 AND abs(o.emi_amount - e.emi_amount) <= 1.00
WHERE e.loan_id = {SUSPENSE_LOAN_ID} AND e.payment_status <> 'Missed' GROUP BY e.emi_id
"""


_HISTORY_SCHEMA = T.StructType(
    [
        *PAYMENTS_SCHEMA.fields[:-1],
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("valid_to", T.TimestampNTZType()),
        T.StructField("version", T.IntegerType()),
    ]
)


def payment_version_history(spark: SparkSession, payments: DataFrame, root: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``payments`` to the history under ``root``: every version of each record and when it was valid.

    Versions are told apart by ``emi_id`` and ``loaded_at``.  The history lies in
    hash buckets of ``emi_id``.  A load rewrites the buckets of the records that
    it brings new versions of, closing those they replace, and publishes them at
    once; one without new versions changes nothing.  The order of loads makes no
    difference.
    """
    columns = [f.name for f in PAYMENTS_SCHEMA.fields]
    last = versions.latest_commit(spark, root)
    history = BucketedTable.restored(_HISTORY_SCHEMA, json.loads(last.extra) if last else None, "emi_id", buckets)

    def stored(numbers: list[int] | None = None) -> DataFrame:
        return history.read(spark, numbers).withColumnRenamed("valid_from", "loaded_at").select(*columns)

    rows = payments.select(*columns)
    touched = history.touched(rows.join(stored(), ["emi_id", "loaded_at"], "left_anti") if last else rows)
    if touched:
        number = F.row_number().over(Window.partitionBy("emi_id").orderBy("loaded_at"))
        brought = history.numbered(rows).where(F.col("_bucket").isin(touched)).drop("_bucket")
        merged = record_versions(stored(touched).unionByName(brought)).select(
            *columns[:-1], F.col("loaded_at").alias("valid_from"), F.col("replaced_at").alias("valid_to"), number.alias("version")
        )
        history = history.rewritten(merged, touched, root)
        versions.commit(spark, root, root, extra=history.record())
    return history.read(spark)


PAYMENT_VERSION_HISTORY_SQL = """
SELECT emi_id, loan_id, month_number, due_date, emi_amount, payment_status, paid_date, days_late, loaded_at AS valid_from,
       lead(loaded_at) OVER w AS valid_to, row_number() OVER w AS version
FROM (SELECT * FROM emi_payments QUALIFY row_number() OVER (PARTITION BY emi_id, loaded_at) = 1)
WINDOW w AS (PARTITION BY emi_id ORDER BY loaded_at)
"""


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def clean_cities(customers: DataFrame) -> DataFrame:
    """Customers with ``clean_city``: the town before the first comma, in the spelling most customers have.

    Towns that differ only in letter case are one town.  A city without a
    town stays as it is.
    """
    with_town = customers.withColumn("_town", _trimmed(F.substring_index("city", ",", 1))).withColumn("_key", F.lower("_town"))
    spellings = with_town.where(F.col("_town") != "").groupBy("_key", "_town").agg(F.count(F.lit(1)).alias("n"))
    usual = spellings.groupBy("_key").agg(F.min(F.struct(-F.col("n"), "_town"))["_town"].alias("_usual"))
    return with_town.join(usual, "_key", "left").select(*customers.columns, F.coalesce("_usual", "city").alias("clean_city"))


def clean_categories(loans: DataFrame, products: DataFrame) -> DataFrame:
    """Loans with ``clean_category``: the one product that the label names, whatever its case and outer blanks."""
    names = products.select("loan_category").where(F.col("loan_category").isNotNull()).distinct()
    exact = names.select(F.col("loan_category").alias("_exact"))
    alike = names.groupBy(F.lower(_trimmed(F.col("loan_category"))).alias("_key")).agg(F.count(F.lit(1)).alias("n"), F.min("loan_category").alias("_product"))
    joined = loans.join(exact, F.col("loan_category") == F.col("_exact"), "left").join(
        alike.where("n = 1"), F.lower(_trimmed(F.col("loan_category"))) == F.col("_key"), "left"
    )
    return joined.select(*loans.columns, F.coalesce("_exact", "_product", "loan_category").alias("clean_category"))


def standardised_portfolio(customers: DataFrame, loans: DataFrame, products: DataFrame, database: str, location: str | None = None) -> DataFrame:
    """Write customers and loans with clean town and category labels to ``database``; report each label changed."""
    ensure_database(customers.sparkSession, database, location)
    cleaned = {
        "customers": (clean_cities(customers), "city", "clean_city"),
        "loans": (clean_categories(loans, products), "loan_category", "clean_category"),
    }
    changes = []
    for name, (table, stored, clean) in cleaned.items():
        columns = [F.col(clean).alias(c) if c == stored else F.col(c) for c in table.columns if c != clean]
        replace_table(table.select(*columns), database, name)
        changed = table.where(F.col(stored) != F.col(clean)).groupBy(F.col(stored).alias("stored_value"), F.col(clean).alias("clean_value"))
        changes.append(changed.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(stored).alias("column_name"), "stored_value", "clean_value", "rows"))
    return changes[0].unionByName(changes[1])

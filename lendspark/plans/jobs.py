"""Batch jobs that write: the analysis store load, the validated load with quarantine,
the instalment upsert, the partitioned export and the risk report run.

Jobs write to fresh folders, which they publish as a catalog table or by a
commit record (:mod:`lendspark.sources.versions`); they never delete a path
they were given, and can run again from any session.
Each returns a small report computed from what was actually written.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.functions.calendar import month_key
from lendspark.operators.current import current_records
from lendspark.schema import PAYMENTS_SCHEMA, REQUIRED_COLUMNS, TABLE_SCHEMAS
from lendspark.sources import versions
from lendspark.sources.buckets import DEFAULT_BUCKETS, BucketedTable
from lendspark.plans.sqltext import CURRENT_RECORDS_CTE
from lendspark.sources.portfolio import Portfolio, ensure_database, replace_table, write_portfolio


def portfolio_load(spark: SparkSession, portfolio: Portfolio, database: str, location: str | None = None) -> DataFrame:
    """Create ``database`` if missing and replace customers, loans and emi_payments with the source rows.

    Rows are written unchanged with the declared types, parents first; the
    report counts the stored rows of each written table.  Rerunning replaces
    each table as a whole, so two runs leave the same tables as one.
    """
    tables = {name: portfolio.table(name) for name in ("customers", "loans", "emi_payments")}
    return write_portfolio(spark, tables, database, location)


PORTFOLIO_LOAD_SQL = """
SELECT 'customers' AS table_name, COUNT(*) AS rows_written FROM customers
UNION ALL SELECT 'loans', COUNT(*) FROM loans
UNION ALL SELECT 'emi_payments', COUNT(*) FROM emi_payments
"""


def _reason(*checks: tuple) -> F.Column:
    expr = None
    for cond, label in checks:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def _any_null(cols: Sequence[str]) -> F.Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def _repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row, as ``key, _dup`` (combined map-side)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(key, F.lit(True).alias("_dup"))


def validated_portfolio_load(
    spark: SparkSession, portfolio: Portfolio, database: str, location: str | None = None
) -> DataFrame:
    """Load the lending tables under their keys and NOT NULL rules; quarantine the rest with a reason.

    Payments are first reduced to current records; older versions and copies
    are superseded, not quarantined.  Children are checked against the
    parents actually loaded (read back from the written tables).  Quarantined
    rows go to ``<database>.quarantine`` as ``table_name, reason, record``
    (the row as JSON).  Reports read, loaded, quarantined and superseded rows.
    """
    ensure_database(spark, database, location)
    quarantine_parts = []

    def fq(name: str) -> str:
        return f"`{database}`.`{name}`"

    def split(name: str, df: DataFrame, reason: F.Column) -> DataFrame:
        cols = [f.name for f in TABLE_SCHEMAS[name].fields]
        tagged = df.withColumn("_reason", reason)
        stored = replace_table(tagged.where(F.col("_reason").isNull()).select(*cols), database, name)
        bad = tagged.where(F.col("_reason").isNotNull()).select(
            F.lit(name).alias("table_name"), F.col("_reason").alias("reason"), F.to_json(F.struct(*cols)).alias("record")
        )
        quarantine_parts.append(bad)
        return stored

    customers = portfolio.customers
    c = customers.join(_repeated_keys(customers, "customer_id"), "customer_id", "left")
    loaded_customers = split(
        "customers",
        c,
        _reason((F.col("_dup").isNotNull(), "duplicate_key"), (_any_null(REQUIRED_COLUMNS["customers"]), "null_column")),
    )

    loans = portfolio.loans
    parents = loaded_customers.select("customer_id").withColumn("_parent", F.lit(True))
    lo = loans.join(_repeated_keys(loans, "loan_id"), "loan_id", "left").join(parents, "customer_id", "left")
    loaded_loans = split(
        "loans",
        lo,
        _reason(
            (F.col("_dup").isNotNull(), "duplicate_key"),
            (_any_null(REQUIRED_COLUMNS["loans"]), "null_column"),
            (F.col("_parent").isNull(), "missing_parent"),
        ),
    )

    current = current_records(portfolio.payments)
    loan_ids = loaded_loans.select("loan_id").withColumn("_parent", F.lit(True))
    pm = current.join(loan_ids, "loan_id", "left")
    split(
        "emi_payments",
        pm,
        _reason((_any_null(REQUIRED_COLUMNS["emi_payments"]), "null_column"), (F.col("_parent").isNull(), "missing_parent")),
    )

    q = quarantine_parts[0]
    for part in quarantine_parts[1:]:
        q = q.unionByName(part)
    stored_q = replace_table(q, database, "quarantine").groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_quarantined"))
    parts = []
    for name in ("customers", "loans", "emi_payments"):
        read = portfolio.table(name).agg(F.count(F.lit(1)).alias("rows_read"))
        loaded = spark.table(fq(name)).agg(F.count(F.lit(1)).alias("rows_loaded"))
        quarantined = stored_q.where(F.col("table_name") == F.lit(name)).select("rows_quarantined")
        parts.append(
            read.select(
                F.lit(name).alias("table_name"),
                "rows_read",
                loaded.select("rows_loaded").scalar().alias("rows_loaded"),
                F.coalesce(quarantined.scalar(), F.lit(0)).cast("long").alias("rows_quarantined"),
            )
        )
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.withColumn(
        "rows_superseded", (F.col("rows_read") - F.col("rows_loaded") - F.col("rows_quarantined")).cast("long")
    )


VALIDATED_PORTFOLIO_LOAD_SQL = f"""
WITH {CURRENT_RECORDS_CTE},
cd AS (SELECT customer_id FROM customers GROUP BY customer_id HAVING COUNT(*) > 1),
c_ok AS (
    SELECT * FROM customers c
    WHERE c.customer_id NOT IN (SELECT customer_id FROM cd)
      AND c.customer_id IS NOT NULL AND c.age IS NOT NULL AND c.monthly_income IS NOT NULL
      AND c.employment_type IS NOT NULL AND c.city IS NOT NULL AND c.credit_score IS NOT NULL
),
ld AS (SELECT loan_id FROM loans GROUP BY loan_id HAVING COUNT(*) > 1),
l_ok AS (
    SELECT * FROM loans l
    WHERE l.loan_id NOT IN (SELECT loan_id FROM ld)
      AND l.loan_id IS NOT NULL AND l.customer_id IS NOT NULL AND l.loan_category IS NOT NULL
      AND l.loan_amount IS NOT NULL AND l.interest_rate IS NOT NULL AND l.tenure_months IS NOT NULL
      AND l.disbursed_date IS NOT NULL AND l.emi_amount IS NOT NULL AND l.loan_status IS NOT NULL
      AND l.customer_id IN (SELECT customer_id FROM c_ok)
),
p_ok AS (
    SELECT * FROM cur e
    WHERE e.emi_id IS NOT NULL AND e.loan_id IS NOT NULL AND e.month_number IS NOT NULL AND e.due_date IS NOT NULL
      AND e.emi_amount IS NOT NULL AND e.payment_status IS NOT NULL AND e.loaded_at IS NOT NULL
      AND e.loan_id IN (SELECT loan_id FROM l_ok)
)
SELECT 'customers' AS table_name, (SELECT COUNT(*) FROM customers) AS rows_read, (SELECT COUNT(*) FROM c_ok) AS rows_loaded,
       (SELECT COUNT(*) FROM customers) - (SELECT COUNT(*) FROM c_ok) AS rows_quarantined, CAST(0 AS BIGINT) AS rows_superseded
UNION ALL
SELECT 'loans', (SELECT COUNT(*) FROM loans), (SELECT COUNT(*) FROM l_ok),
       (SELECT COUNT(*) FROM loans) - (SELECT COUNT(*) FROM l_ok), 0
UNION ALL
SELECT 'emi_payments', (SELECT COUNT(*) FROM emi_payments), (SELECT COUNT(*) FROM p_ok),
       (SELECT COUNT(*) FROM cur) - (SELECT COUNT(*) FROM p_ok),
       (SELECT COUNT(*) FROM emi_payments) - (SELECT COUNT(*) FROM cur)
"""


def load_windows(payments: DataFrame, months: int = 12) -> list[tuple[_dt.datetime | None, _dt.datetime]]:
    """Consecutive ``loaded_at`` windows of ``months`` calendar months covering the feed.

    Boundaries are calendar-aligned, so the same feed always splits the same
    way and a resumed run finds the windows it already committed.
    """
    span = payments.agg(F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")).first()
    if span is None or span.lo is None:
        return []
    start = _dt.datetime(span.lo.year, 1, 1)
    windows, lower = [], None
    bound = start
    while True:
        total = bound.year * 12 + bound.month - 1 + months
        bound = _dt.datetime(total // 12, total % 12 + 1, 1)
        windows.append((lower, bound))
        lower = bound
        if bound > span.hi:
            return windows


def _window_marks(payments: DataFrame, windows: Sequence[tuple[_dt.datetime | None, _dt.datetime]]) -> list[str]:
    """For each window, a text that changes whenever rows are added to it, taken away or altered."""
    row = F.xxhash64(*[F.col(f.name) for f in PAYMENTS_SCHEMA.fields])
    number = F.coalesce(*[F.when(_in_window(lower, upper), F.lit(i)) for i, (lower, upper) in enumerate(windows)])
    marks = payments.groupBy(number.alias("number")).agg(F.count(F.lit(1)).alias("rows"), F.sum(row.cast("decimal(38,0)")).alias("total"))
    found = {r.number: f"{r.rows}:{r.total}" for r in marks.collect()}
    return [found.get(i, "0:0") for i in range(len(windows))]


def _in_window(lower: _dt.datetime | None, upper: _dt.datetime) -> Column:
    below = F.col("loaded_at") < F.lit(upper)
    return below if lower is None else below & (F.col("loaded_at") >= F.lit(lower))


def payments_upsert(
    spark: SparkSession,
    payments: DataFrame,
    root: str,
    windows: Sequence[tuple[_dt.datetime | None, _dt.datetime]] | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Merge the feed into the payments table under ``root``, taking in one ``loaded_at`` window at a time.

    A window's rows first arrive as they are beside the table, committed with
    the window's bounds and a mark of its rows.  What has arrived is then merged
    in one go, by keeping, per ``emi_id``, the row with the greatest
    ``loaded_at``, so that a long feed doesn't rewrite the table for each of its
    windows.  The table lies in hash buckets of ``emi_id`` (a new one gets
    ``buckets`` of them), of which those without new rows keep their files.
    A rerun skips windows whose rows are unchanged and merges what had arrived
    before a stop (resume).  A window that has grown or changed, or that arrives
    after later ones, is taken in again; as the merge keeps maxima, the order
    doesn't matter.  Returns the committed table.
    """
    windows = list(windows) if windows is not None else load_windows(payments)
    last = versions.latest_commit(spark, root)
    state = json.loads(last.extra or "{}") if last else {}
    done, arrived = state.get("windows", {}), state.get("arrived", [])
    table = BucketedTable.restored(PAYMENTS_SCHEMA, state.get("table"), "emi_id", buckets)
    marks = _window_marks(payments, windows) if windows else []

    def publish(upper: str | None) -> None:
        versions.commit(spark, root, root, upper=upper, extra={"windows": done, "arrived": arrived, "table": table.record()})

    upper_bound = last.upper if last else None
    for (lower, upper), mark in zip(windows, marks, strict=True):
        bounds = f"{lower.isoformat() if lower else ''}/{upper.isoformat()}"
        if done.get(bounds) == mark:
            continue
        path, upper_bound = versions.new_version_path(root, "arrived"), upper.isoformat()
        payments.where(_in_window(lower, upper)).select(*table.schema.names).write.parquet(path)
        done, arrived = {**done, bounds: mark}, [*arrived, path]
        publish(upper_bound)
    if arrived:
        rows = spark.read.schema(table.schema).parquet(*arrived)
        touched = table.touched(rows)
        table = table.rewritten(current_records(table.read(spark, touched).unionByName(rows)), touched, root, grouped=True)
        arrived = []
        publish(upper_bound)
    return table.read(spark)


PAYMENTS_UPSERT_SQL = f"""
WITH {CURRENT_RECORDS_CTE}
SELECT emi_id, loan_id, month_number, due_date, emi_amount, payment_status, paid_date, days_late, loaded_at FROM cur
"""


def payments_partitioned_export(spark: SparkSession, payments: DataFrame, root: str, tasks: int | None = None) -> DataFrame:
    """Write current records to ``root`` in one folder per due month, published atomically.

    The output goes to a fresh version folder and becomes visible only when
    its commit record is written, so readers (:func:`read_partitioned_export`)
    see the old or the new output as a whole; a plain read of ``root`` finds
    no table rather than several versions.  Rows are range-partitioned on
    ``(due_month, emi_id)`` so each task writes few months and a busy month is
    split across tasks.  Reports rows per due month as written.
    """
    current = current_records(payments).withColumn("due_month", month_key(F.col("due_date")))
    n = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = current.repartitionByRange(n, "due_month", "emi_id")
    path = versions.new_version_path(root)
    laid_out.write.partitionBy("due_month").parquet(path)
    versions.commit(spark, root, path)
    written = spark.read.parquet(path)
    return written.groupBy(F.col("due_month").cast("string").alias("due_month")).agg(F.count(F.lit(1)).alias("rows_written"))


PAYMENTS_PARTITIONED_EXPORT_SQL = f"""
WITH {CURRENT_RECORDS_CTE}
SELECT strftime(due_date, '%Y-%m') AS due_month, COUNT(*) AS rows_written FROM cur GROUP BY 1
"""


def read_partitioned_export(spark: SparkSession, root: str) -> DataFrame:
    """The latest published export under ``root``, with its ``due_month`` partition column."""
    return versions.read_latest(spark, root)


RISK_ANALYSES: tuple[tuple[str, Callable[[Portfolio], DataFrame]], ...] = (
)


def risk_report_run(spark: SparkSession, portfolio: Portfolio, database: str, location: str | None = None) -> DataFrame:
    """Run the ten risk analyses on one snapshot and replace one result table per analysis.

    All analyses read the same opened tables, whose file listing is fixed when
    they are opened, so every result describes the same snapshot.
    """
    ensure_database(spark, database, location)
    parts = []
    for name, build in RISK_ANALYSES:
        stored = replace_table(build(portfolio), database, name)
        parts.append(stored.agg(F.lit(name).alias("analysis"), F.count(F.lit(1)).alias("row_count")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

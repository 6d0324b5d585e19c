"""Round trips and rerun behaviour of the writing jobs, in fresh scratch folders."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lendspark.operators.current import current_records
from lendspark.plans import jobs as J
from lendspark.schema import PAYMENTS_SCHEMA
from lendspark.sources import versions
from lendspark.sources.portfolio import SchemaMismatch, load_portfolio, read_report, read_table, register_views, scan_report


@pytest.fixture(scope="module")
def small(spark, data_root):
    return load_portfolio(spark, str(data_root / "sf0.001"))


def _same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _fresh(scratch: str, label: str) -> str:
    return f"{scratch}/{label}-{uuid.uuid4().hex}"


def test_read_rejects_missing_columns_and_other_types(spark, scratch, small):
    bad = _fresh(scratch, "bad")
    small.loans.drop("emi_amount").write.parquet(f"{bad}/loans.parquet")
    small.customers.withColumn("age", F.col("age").cast("long")).write.parquet(f"{bad}/customers.parquet")
    with pytest.raises(SchemaMismatch, match="missing column emi_amount"):
        read_table(spark, bad, "loans")
    with pytest.raises(SchemaMismatch, match="column age is bigint, declared int"):
        read_table(spark, bad, "customers")


def test_every_file_of_a_table_is_checked(spark, small, scratch):
    location = f"{scratch}/files-{uuid.uuid4().hex}"
    for name in ("customers", "loans", "emi_payments", "loan_products"):
        small.table(name).write.parquet(f"{location}/{name}.parquet")
    assert {r.table_name: r.column_count for r in read_report(spark, location).collect()}["customers"] == 6
    more = small.customers.limit(3).coalesce(1)
    more.withColumn("age", F.col("age").cast("smallint")).drop("city").write.mode("append").parquet(f"{location}/customers.parquet")
    with pytest.raises(SchemaMismatch, match=r"column age is smallint, declared int \(1 files.*missing column city \(1 files"):
        read_report(spark, location)


def test_scan_report_counts_every_stored_row(small):
    got = {r.table_name: (r.row_count, r.column_count) for r in scan_report(small).collect()}
    assert got["emi_payments"] == (small.payments.count(), 9)
    assert got["loan_products"] == (5, 7)


def test_views_answer_sql(spark, small):
    got = dict((r.view_name, r.row_count) for r in register_views(spark, small).collect())
    assert got["loans"] == small.loans.count()
    assert spark.sql("SELECT COUNT(*) FROM emi_payments").first()[0] == small.payments.count()


def test_portfolio_load_round_trip_and_rerun(spark, scratch, small):
    db = f"load_{uuid.uuid4().hex[:8]}"
    location = _fresh(scratch, "db")
    first = {r.table_name: r.rows_written for r in J.portfolio_load(spark, small, db, location).collect()}
    again = {r.table_name: r.rows_written for r in J.portfolio_load(spark, small, db, location).collect()}
    assert first == again == {"customers": small.customers.count(), "loans": small.loans.count(), "emi_payments": small.payments.count()}
    for name in ("customers", "loans", "emi_payments"):
        assert _same_rows(spark.table(f"{db}.{name}"), small.table(name))


def test_loads_replace_tables_that_the_catalog_does_not_know(spark, scratch, small):
    # Two databases at one location stand for two sessions that don't share a catalog.
    for job in (J.portfolio_load, J.validated_portfolio_load):
        location = _fresh(scratch, "db")
        reports = [job(spark, small, f"session_{uuid.uuid4().hex[:8]}", location).collect() for _ in range(2)]
        assert reports[0] == reports[1]


def test_validated_load_accounts_for_every_row(spark, scratch, small):
    db = f"valid_{uuid.uuid4().hex[:8]}"
    report = {r.table_name: r for r in J.validated_portfolio_load(spark, small, db, _fresh(scratch, "db")).collect()}
    for r in report.values():
        assert r.rows_read == r.rows_loaded + r.rows_quarantined + r.rows_superseded
    payments = report["emi_payments"]
    assert payments.rows_superseded == small.payments.count() - current_records(small.payments).count()
    loaded_loans = spark.table(f"{db}.loans")
    orphans = spark.table(f"{db}.emi_payments").join(loaded_loans, "loan_id", "left_anti").count()
    assert orphans == 0
    reasons = {r.reason for r in spark.table(f"{db}.quarantine").select("reason").distinct().collect()}
    assert "missing_parent" in reasons


def test_upsert_matches_one_batch_any_split_and_resumes(spark, scratch, small):
    whole = current_records(small.payments)
    one = J.payments_upsert(spark, small.payments, _fresh(scratch, "upsert"), windows=[(None, dt.datetime(2100, 1, 1))])
    assert _same_rows(one, whole)
    root = _fresh(scratch, "upsert")
    windows = J.load_windows(small.payments, months=6)
    partial = J.payments_upsert(spark, small.payments, root, windows=windows[:2])
    assert partial.count() < whole.count()
    resumed = J.payments_upsert(spark, small.payments, root, windows=windows)
    assert _same_rows(resumed, whole)
    rerun = J.payments_upsert(spark, small.payments, root, windows=windows)
    assert _same_rows(rerun, whole)


def test_upsert_takes_in_rows_that_reach_a_committed_window_later(spark, scratch, small):
    whole = current_records(small.payments)
    year = F.year("loaded_at")
    for first in (F.col("emi_id") % 3 > 0, year != 2023, year > 2023):
        root = _fresh(scratch, "upsert")
        J.payments_upsert(spark, small.payments.where(first), root)
        assert _same_rows(J.payments_upsert(spark, small.payments, root), whole)


def test_upsert_keeps_the_newer_record_when_an_older_one_arrives_late(spark, scratch):
    newer = (1, 7, 1, dt.date(2024, 1, 1), None, "Late", dt.date(2024, 2, 1), 31, dt.datetime(2024, 3, 1))
    older = (1, 7, 1, dt.date(2024, 1, 1), None, "Missed", None, None, dt.datetime(2024, 1, 5))
    other = (2, 7, 2, dt.date(2024, 1, 31), None, "Missed", None, None, dt.datetime(2024, 1, 6))
    root = _fresh(scratch, "upsert")
    windows = [(None, dt.datetime(2024, 2, 1)), (dt.datetime(2024, 2, 1), dt.datetime(2024, 4, 1))]
    J.payments_upsert(spark, spark.createDataFrame([newer], PAYMENTS_SCHEMA), root, windows=windows)
    late = spark.createDataFrame([older, other], PAYMENTS_SCHEMA)
    out = J.payments_upsert(spark, late, root, windows=windows[:1])
    assert {(r.emi_id, r.payment_status) for r in out.collect()} == {(1, "Late"), (2, "Missed")}


def test_partitioned_export_publishes_whole_versions(spark, scratch, small):
    root = _fresh(scratch, "export")
    report = J.payments_partitioned_export(spark, small.payments, root)
    current = current_records(small.payments)
    assert sum(r.rows_written for r in report.collect()) == current.select("emi_id").distinct().count()
    published = J.read_partitioned_export(spark, root)
    assert _same_rows(published.drop("due_month"), current)
    months = {r.due_month for r in published.select(F.col("due_month").cast("string")).distinct().collect()}
    assert months == {r.m for r in current.select(F.date_format("due_date", "yyyy-MM").alias("m")).distinct().collect()}
    J.payments_partitioned_export(spark, small.payments.where(F.col("loan_id") != 99999999999), root)
    assert J.read_partitioned_export(spark, root).where(F.col("loan_id") == 99999999999).count() == 0
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(root)


def test_bounds_query_quotes_as_the_database_does():
    from lendspark.sources.jdbc import bounds_query

    assert bounds_query("jdbc:mysql://h/db", "loans", "loan_id") == "SELECT MIN(`loan_id`) AS LO, MAX(`loan_id`) AS HI FROM loans"
    assert bounds_query("jdbc:postgresql://h/db", "loans", "loan_id") == 'SELECT MIN("loan_id") AS LO, MAX("loan_id") AS HI FROM loans'


def test_upsert_merges_a_long_feed_once_even_after_a_stop(spark, small, scratch, monkeypatch):
    root = _fresh(scratch, "upsert")
    with monkeypatch.context() as broken:
        broken.setattr(J, "current_records", None)
        with pytest.raises(TypeError):
            J.payments_upsert(spark, small.payments, root)
    arrived = versions.latest_commit(spark, root).seq
    assert arrived == len(J.load_windows(small.payments)) > 1
    assert _same_rows(J.payments_upsert(spark, small.payments, root), current_records(small.payments))
    assert versions.latest_commit(spark, root).seq == arrived + 1

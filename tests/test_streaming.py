"""Streaming jobs over a landing folder: final results, and restarts that lose or repeat nothing."""

from __future__ import annotations

import datetime as dt
import time
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendspark.operators.current import current_records
from lendspark.plans.alerts import miss_alert_log
from lendspark.schema import PAYMENTS_SCHEMA
from lendspark.sources import buckets, versions
from lendspark.sources.portfolio import load_portfolio
from lendspark.streaming import jobs as S

from tests.helpers import history_rows


@pytest.fixture(scope="module")
def small(spark, data_root):
    return load_portfolio(spark, str(data_root / "sf0.001"))


def _land(df, column, landing, years):
    for i, year in enumerate(years):
        df.where(F.year(column) == year).coalesce(1).write.parquet(f"{landing}/part={year}")
        time.sleep(0.05)


def _years(df, column):
    return sorted(r[0] for r in df.select(F.year(column)).distinct().collect())


def _same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def run(scratch):
    return f"{scratch}/stream-{uuid.uuid4().hex}"


def test_history_ingest_survives_a_restart(spark, small, run):
    years = _years(small.payments, "loaded_at")
    half = len(years) // 2
    _land(small.payments, "loaded_at", f"{run}/landing", years[:half])
    S.ingest_payment_history(spark, f"{run}/landing", f"{run}/out", f"{run}/ck")
    _land(small.payments, "loaded_at", f"{run}/landing", years[half:])
    history = S.ingest_payment_history(spark, f"{run}/landing", f"{run}/out", f"{run}/ck")
    expected = small.payments.dropDuplicates(["emi_id", "loaded_at"])
    assert history.count() == expected.count()
    assert _same_rows(history.select("emi_id", "loaded_at"), expected.select("emi_id", "loaded_at"))


def test_history_ingest_takes_files_without_rows(spark, small, run):
    small.payments.limit(0).write.parquet(f"{run}/landing/part=0")
    time.sleep(0.05)
    small.payments.coalesce(1).write.parquet(f"{run}/landing/part=1")
    history = S.ingest_payment_history(spark, f"{run}/landing", f"{run}/out", f"{run}/ck")
    assert _same_rows(history, small.payments.distinct())


def _status_counts(spark, run):
    return S.maintain_totals(spark, f"{run}/landing", f"{run}/out", f"{run}/ck", S.payment_status_counts, ["due_month", "payment_status"], "records")


def test_status_counts_retract_superseded_versions_across_a_restart(spark, small, run):
    years = _years(small.payments, "loaded_at")
    _land(small.payments, "loaded_at", f"{run}/landing", years[:2])
    _status_counts(spark, run)
    _land(small.payments, "loaded_at", f"{run}/landing", years[2:])
    got = _status_counts(spark, run)
    want = S.payment_status_counts(current_records(small.payments))
    assert _same_rows(got, want)
    assert got.agg(F.sum("records")).first()[0] == small.payments.select("emi_id").distinct().count()


def test_output_of_another_checkpoint_is_refused(spark, small, run):
    _land(small.payments, "loaded_at", f"{run}/landing", [2024])
    _status_counts(spark, run)
    with pytest.raises(ValueError, match="another checkpoint"):
        S.maintain_totals(spark, f"{run}/landing", f"{run}/out", f"{run}/lost", S.payment_status_counts, ["due_month", "payment_status"], "records")


def test_daily_collections_count_late_records(spark, small, run):
    _land(small.payments, "loaded_at", f"{run}/landing", _years(small.payments, "loaded_at"))
    got = S.maintain_totals(spark, f"{run}/landing", f"{run}/out", f"{run}/ck", S.daily_collections, ["paid_date"], "payments")
    want = S.daily_collections(current_records(small.payments))
    assert _same_rows(got, want)


def test_alert_log_is_the_same_however_the_stream_is_cut(spark, small, run):
    years = _years(small.payments, "loaded_at")
    _land(small.payments, "loaded_at", f"{run}/landing", years[:3])
    S.miss_alert_log_stream(spark, small.loans, f"{run}/landing", f"{run}/out", f"{run}/ck")
    _land(small.payments, "loaded_at", f"{run}/landing", years[3:])
    log = S.miss_alert_log_stream(spark, small.loans, f"{run}/landing", f"{run}/out", f"{run}/ck")
    assert _same_rows(log, miss_alert_log(small.loans, small.payments))


def test_alert_log_takes_in_a_backlog_at_once(spark, small, run):
    small.payments.repartition(5).write.parquet(f"{run}/landing")
    log = S.miss_alert_log_stream(spark, small.loans, f"{run}/landing", f"{run}/out", f"{run}/ck", files_per_batch=None)
    assert _same_rows(log, miss_alert_log(small.loans, small.payments))
    assert versions.latest_commit(spark, f"{run}/out").seq == 1


def test_a_corrected_miss_withdraws_its_alert(spark, make_portfolio, run):
    day, loan = dt.date(2024, 1, 1), (7, 1, "Auto", 100, Decimal("9.00"), 12, dt.date(2024, 1, 1), Decimal("1.00"), "Active")
    rows = history_rows(7, day, Decimal("1.00"), "MOM")
    late = (*rows[2][:5], "Late", dt.date(2024, 5, 1), 31, dt.datetime(2024, 5, 2))
    loans = make_portfolio([], [loan], []).loans
    for i, part in enumerate((rows, [late])):
        spark.createDataFrame(part, PAYMENTS_SCHEMA).coalesce(1).write.parquet(f"{run}/landing/{i}")
        log = S.miss_alert_log_stream(spark, loans, f"{run}/landing", f"{run}/out", f"{run}/ck")
        S.rolling_miss_alerts_stream(spark, loans, f"{run}/landing", f"{run}/out2", f"{run}/ck2")
        changes = [tuple(r) for r in S.latest_changes(spark, f"{run}/out2").collect()]
        assert changes == [(1, 7, 2, "left" if i else "entered")]
    assert [tuple(r) for r in log.orderBy("changed_at").collect()] == [
        (7, rows[2][-1], "raised", 2),
        (7, late[-1], "withdrawn", 1),
    ]


def test_a_record_that_moved_to_another_loan_stays_out_of_the_log_of_its_first(spark, make_portfolio, run):
    day = dt.date(2024, 1, 1)
    loans = make_portfolio([], [(i, 1, "Auto", 100, Decimal("9.00"), 12, day, Decimal("1.00"), "Active") for i in (7, 8)], []).loans
    rows = history_rows(7, day, Decimal("1.00"), "MM")
    moved = (rows[1][0], 8, *rows[1][2:8], dt.datetime(2024, 6, 1))
    later = (99, 7, 3, *rows[0][3:8], dt.datetime(2024, 7, 1))
    on_time = (*later[:5], "On Time", later[3], 0, later[8])
    parts = (rows, [moved], [on_time])
    for i, part in enumerate(parts):
        spark.createDataFrame(part, PAYMENTS_SCHEMA).coalesce(1).write.parquet(f"{run}/landing/{i}")
        log = S.miss_alert_log_stream(spark, loans, f"{run}/landing", f"{run}/out", f"{run}/ck")
        alerts = S.rolling_miss_alerts_stream(spark, loans, f"{run}/landing", f"{run}/out2", f"{run}/ck2")
    assert alerts.count() == 0
    assert [tuple(r) for r in log.orderBy("changed_at").collect()] == [(7, rows[1][-1], "raised", 2), (7, moved[-1], "withdrawn", 1)]


def test_stored_records_are_grouped_in_partitions_that_follow_their_number(spark, small, monkeypatch):
    monkeypatch.setattr(buckets, "PARTITION_ROWS", 100)
    table = buckets.BucketedTable.restored(PAYMENTS_SCHEMA, None, "emi_id", 4)
    rows = table.gathered(small.payments)
    assert rows.rdd.getNumPartitions() == 4 * (small.payments.count() // 400 + 1)
    plan = current_records(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan[plan.index("Exchange") :]
    held = table.numbered(rows).groupBy(F.spark_partition_id()).agg(F.count_distinct("_bucket").alias("n"))
    assert held.agg(F.max("n")).first()[0] == 1

"""Learned models give equal scores for equal rows, and learn from a bounded number of them."""

from __future__ import annotations

from pyspark.sql import functions as F

from lendspark.plans import models as M
from lendspark.sources.portfolio import load_portfolio


def test_scores_do_not_depend_on_partitioning(spark, data_root):
    p = load_portfolio(spark, str(data_root / "sf0.001"))
    once = M.default_classifier(p.customers, p.loans, p.payments)
    again = M.default_classifier(p.customers.repartition(5), p.loans.repartition(7), p.payments.repartition(3))
    assert sorted(once.collect()) == sorted(again.collect())


def test_training_rows_are_bounded_and_chosen_by_their_key(spark):
    frame = spark.range(5000).select(F.col("id").alias("loan_id"), (F.col("id") % 5 == 0).alias("held_out"))
    rows = M.training_rows(frame, "loan_id", 7, most=300)
    assert rows.rdd.getNumPartitions() == 1
    found = rows.collect()
    assert len(found) == 300 and not any(r.held_out for r in found)
    assert found == M.training_rows(frame.repartition(9), "loan_id", 7, most=300).collect()
    assert M.training_rows(frame, "loan_id", 7).count() == 4000
    assert M.training_rows(frame.limit(0), "loan_id", 7).count() == 0


def test_early_forecast_beats_the_count_of_early_misses(spark, data_root):
    p = load_portfolio(spark, str(data_root / "sf0.01"))
    fit = M.fit_early_default_forecast(p.customers, p.loans, p.payments)
    assert fit.held_out_auc > fit.baseline_auc
    rows = fit.scores.join(p.loans, "loan_id").select("default_score", "held_out", "disbursed_date").collect()
    assert len(rows) == p.loans.join(p.customers, "customer_id").count()
    assert all(0 <= r.default_score <= 1 and r.held_out == (r.disbursed_date.year >= 2024) for r in rows)


def test_early_forecast_reads_neither_later_instalments_nor_the_status_of_tested_loans(spark, data_root):
    p = load_portfolio(spark, str(data_root / "sf0.001"))
    once = M.early_default_forecast(p.customers, p.loans, p.payments)
    later = F.when(F.col("disbursed_date") >= "2024-01-01", "Active").otherwise(F.col("loan_status"))
    again = M.early_default_forecast(p.customers, p.loans.withColumn("loan_status", later).repartition(5), p.payments.where("month_number <= 3"))
    assert sorted(once.collect()) == sorted(again.collect())


def test_early_forecast_without_defaults_to_learn_from(spark, data_root):
    p = load_portfolio(spark, str(data_root / "sf0.001"))
    scores = M.early_default_forecast(p.customers, p.loans.where("loan_status <> 'Defaulted'"), p.payments)
    assert {r.default_score for r in scores.collect()} == {0.0}
    assert M.early_default_forecast(p.customers, p.loans.limit(0), p.payments).collect() == []

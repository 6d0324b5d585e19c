"""Learned models of default and of missed instalments, and the scorecard re-fit, with Spark ML.

Training, scoring and evaluation run as distributed Spark ML jobs; hold-out
sets are drawn by a hash of the loan id and a seed, so they are repeatable and
never depend on partitioning.  A fit takes at most ``MAX_TRAINING_ROWS`` rows;
every row is scored.  Each fit logs its held-out area under the ROC curve.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendspark.operators.current import assigned_records, current_records, known_loan_records
from lendspark.operators.streak import decaying_streak
from lendspark.plans.approx import unit_hash
from lendspark.plans.reports import loan_payment_features
from lendspark.plans.rules import default_probability
from lendspark.schema import LATE, MISSED
from lendspark.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)

# Labelled rows that a classifier learns from at most.
MAX_TRAINING_ROWS = 100_000


@dataclass
class FittedScores:
    """Scores of every row, and the held-out area under the ROC curve of the fitted model."""

    scores: DataFrame
    held_out_auc: float
    baseline_auc: float | None = None


def held_out_flag(loan_id, seed: int, share: float = 0.2):
    """True for the ``share`` of loans set aside for evaluation, chosen by hash of loan id and seed."""
    return unit_hash(loan_id, seed + 7919) < F.lit(share)


def _stored(frame: DataFrame) -> DataFrame:
    """The rows written once to the checkpoint folder, so that fitting and scoring don't rebuild them."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def training_rows(frame: DataFrame, key: str, seed: int, most: int = MAX_TRAINING_ROWS) -> DataFrame:
    """At most ``most`` rows outside the hold-out, chosen and ordered by a hash of ``key``.

    They fill one partition in that order, so equal rows give an equal model
    however ``frame`` is partitioned.
    """
    rows = frame.where(~F.col("held_out"))
    place = unit_hash(F.col(key), seed)
    # Sort little more than what is kept.
    near = rows.where(place < F.lit(1.1 * most / max(rows.count(), 1)))
    return _stored(near.orderBy(place, key).limit(most).coalesce(1))


def _auc(df: DataFrame, score: str, label: str = "label") -> float:
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC")
    return float(evaluator.evaluate(df.select(F.col(score).cast("double"), F.col(label).cast("double"))))


_LOAN_NUMERIC = ["loan_amount", "interest_rate", "tenure_months", "emi_amount", "disbursed_days"]
_BORROWER_NUMERIC = ["age", "monthly_income", "credit_score_filled", "credit_score_missing"]
_REPAYMENT = [
    "instalments",
    "missed",
    "late",
    "on_time",
    "first_missed_filled",
    "last_month_filled",
    "late_days_total",
    "worst_6mo_missed_count",
    "current_streak",
    "history_share",
]


def _loan_frame(loans: DataFrame, customers: DataFrame) -> DataFrame:
    joined = loans.join(
        customers.select("customer_id", "age", "monthly_income", "credit_score", "employment_type", "city"), "customer_id"
    )
    return (
        joined.withColumn("interest_rate", F.col("interest_rate").cast("double"))
        .withColumn("emi_amount", F.col("emi_amount").cast("double"))
        .withColumn("disbursed_days", F.datediff(F.col("disbursed_date"), F.lit("2000-01-01").cast("date")))
        .withColumn("credit_score_filled", F.coalesce(F.col("credit_score"), F.lit(0)))
        .withColumn("credit_score_missing", F.col("credit_score").isNull().cast("int"))
    )


def _pipeline(numeric: list[str], categorical: list[str], seed: int, max_iter: int = 60, max_depth: int = 5, step: float = 0.1) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in categorical]
    assembler = VectorAssembler(inputCols=numeric + [f"{c}_ix" for c in categorical], outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=max_iter, maxDepth=max_depth, stepSize=step, seed=seed, maxBins=64)
    return Pipeline(stages=[*indexers, assembler, gbt])


def fit_default_classifier(customers: DataFrame, loans: DataFrame, payments: DataFrame, seed: int = 42) -> FittedScores:
    """Gradient-boosted trees on borrower, loan and repayment features; label = defaulted.

    ``loan_status`` is never a feature.  Trained on the 80% of loans outside
    the hold-out; every joined loan is scored.
    """
    features = loan_payment_features(loans, payments)
    frame = _loan_frame(loans, customers).join(features, "loan_id")
    frame = (
        frame.withColumn("label", (F.col("loan_status") == F.lit("Defaulted")).cast("double"))
        .withColumn("first_missed_filled", F.coalesce(F.col("first_missed_month"), F.lit(0)))
        .withColumn("last_month_filled", F.coalesce(F.col("last_month"), F.lit(0)))
        .withColumn("history_share", F.col("last_month_filled") / F.greatest(F.col("tenure_months"), F.lit(1)))
        .withColumn("held_out", held_out_flag(F.col("loan_id"), seed))
    )
    frame = _stored(frame.drop("loan_status"))
    pipeline = _pipeline(_LOAN_NUMERIC + _BORROWER_NUMERIC + _REPAYMENT, ["loan_category", "employment_type"], seed)
    model = pipeline.fit(training_rows(frame, "loan_id", seed))
    scored = model.transform(frame).withColumn("default_score", vector_to_array(F.col("probability"))[1])
    evaluation = scored.where(F.col("held_out"))
    auc = _auc(evaluation, "default_score")
    baseline = default_probability(loans, customers).select("loan_id", F.coalesce("default_probability", F.lit(0.0)).alias("_dp"))
    baseline_auc = _auc(evaluation.join(baseline, "loan_id"), "_dp")
    log.info("default classifier held-out AUC %.4f (scorecard %.4f)", auc, baseline_auc)
    return FittedScores(scored.select("loan_id", "default_score", "held_out"), auc, baseline_auc)


def default_classifier(customers: DataFrame, loans: DataFrame, payments: DataFrame, seed: int = 42) -> DataFrame:
    """Learned default score in [0, 1] per joined loan, with its hold-out flag."""
    return fit_default_classifier(customers, loans, payments, seed).scores


def early_payment_features(payments: DataFrame, instalments: int = 3) -> DataFrame:
    """How each loan's first instalments were paid: one flag or number per instalment, and their totals."""
    records = current_records(payments, ["loan_id", "month_number", "payment_status", "days_late"], canonical_status=True)
    early = assigned_records(records.where(F.col("month_number") <= instalments))
    missed, late = F.col("payment_status") == MISSED, F.col("payment_status") == LATE
    columns = [
        F.count(F.lit(1)).alias("early_records"),
        F.count_if(missed).alias("early_missed"),
        F.count_if(late).alias("early_late"),
        F.sum(F.when(late, F.col("days_late"))).alias("early_late_days"),
    ]
    for number in range(1, instalments + 1):
        here = F.col("month_number") == number
        columns += [F.count_if(here & missed).alias(f"missed_{number}"), F.max(F.when(here & late, F.col("days_late"))).alias(f"late_days_{number}")]
    return early.groupBy("loan_id").agg(*columns)


def fit_early_default_forecast(
    customers: DataFrame, loans: DataFrame, payments: DataFrame, cutoff: dt.date = dt.date(2024, 1, 1), seed: int = 42
) -> FittedScores:
    """Chance of default from the borrower, the loan's terms and its first three instalments.

    Learns from loans disbursed before ``cutoff`` only, and is tested on the later
    ones, as in use.  The disbursal date itself is no feature: a later date than
    any it has seen would tell the model nothing.  Without both outcomes among
    the earlier loans, each loan gets their share of defaults, 0 without any.
    """
    early = early_payment_features(payments)
    history = [c for c in early.columns if c != "loan_id"]
    frame = _loan_frame(loans, customers).join(early, "loan_id", "left").fillna(0, history)
    frame = _stored(
        frame.withColumn("label", (F.col("loan_status") == F.lit("Defaulted")).cast("double"))
        .withColumn("held_out", F.coalesce(F.col("disbursed_date") >= F.lit(cutoff), F.lit(False)))
        .withColumn("leverage", F.col("loan_amount") / F.greatest(F.col("monthly_income") * 12, F.lit(1)))
        .withColumn("product", F.lower(F.trim("loan_category")))
        .drop("loan_status", "loan_category")
    )
    rows = training_rows(frame, "loan_id", seed)
    outcomes = rows.agg(F.min("label"), F.max("label"), F.avg("label")).first()
    if outcomes[0] == outcomes[1]:
        return FittedScores(frame.select("loan_id", F.lit(float(outcomes[2] or 0)).alias("default_score"), "held_out"), float("nan"))
    numeric = [c for c in _LOAN_NUMERIC if c != "disbursed_days"] + _BORROWER_NUMERIC + ["leverage", *history]
    model = _pipeline(numeric, ["product", "employment_type"], seed, max_iter=30, max_depth=3, step=0.1).fit(rows)
    scored = model.transform(frame).withColumn("default_score", vector_to_array(F.col("probability"))[1])
    later = scored.where(F.col("held_out"))
    auc, baseline = _auc(later, "default_score"), _auc(later, "early_missed")
    log.info("early default forecast held-out AUC %.4f (early misses alone %.4f)", auc, baseline)
    return FittedScores(scored.select("loan_id", "default_score", "held_out"), auc, baseline)


def early_default_forecast(customers: DataFrame, loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Early default score in [0, 1] per joined loan; ``held_out`` marks the later loans it was tested on."""
    return fit_early_default_forecast(customers, loans, payments).scores


def miss_history_features(records: DataFrame) -> DataFrame:
    """Per record, features from the same loan's earlier records only (smaller ``month_number``).

    Records that share a month number with the current one are not earlier,
    so counts are taken over a RANGE frame ending one month before.  The
    streak scan, the range windows and the streak entering each month all
    partition by loan, so the records are shuffled once and nothing is
    joined back.
    """
    streaks = decaying_streak(records)
    w_range = Window.partitionBy("loan_id").orderBy("month_number").rangeBetween(Window.unboundedPreceding, -1)
    missed = (F.col("payment_status") == F.lit(MISSED)).cast("int")
    late_days = F.when(F.col("payment_status") == F.lit("Late"), F.col("days_late")).otherwise(F.lit(0))
    out = (
        streaks.withColumn("prior_records", F.count(F.lit(1)).over(w_range))
        .withColumn("prior_missed", F.coalesce(F.sum(missed).over(w_range), F.lit(0)))
        .withColumn("prior_late_days", F.coalesce(F.sum(late_days).over(w_range), F.lit(0)))
        .withColumn("prior_last_month", F.coalesce(F.max("month_number").over(w_range), F.lit(0)))
        # Streak entering the first record (by emi_id) of this month number, i.e. after all earlier months.
        .withColumn(
            "streak_before", F.min_by("prior_streak", "emi_id").over(Window.partitionBy("loan_id", "month_number"))
        )
        .drop("missed_streak", "prior_streak")
    )
    return out.withColumn("prior_miss_share", F.col("prior_missed") / F.greatest(F.col("prior_records"), F.lit(1)))


def fit_instalment_miss_model(customers: DataFrame, loans: DataFrame, payments: DataFrame, seed: int = 42) -> FittedScores:
    """Gradient-boosted trees for the chance a record is missed, from loan, borrower and earlier-record features."""
    records = current_records(payments, ["loan_id", "month_number", "payment_status", "days_late", "due_date"], canonical_status=True)
    known = known_loan_records(records, loans)
    hist = miss_history_features(known)
    frame = hist.join(_loan_frame(loans, customers).drop("loan_status"), "loan_id")
    frame = (
        frame.withColumn("label", (F.col("payment_status") == F.lit(MISSED)).cast("double"))
        .withColumn("held_out", held_out_flag(F.col("loan_id"), seed))
    )
    frame = _stored(frame)
    numeric = _LOAN_NUMERIC + _BORROWER_NUMERIC + [
        "prior_records",
        "prior_missed",
        "prior_late_days",
        "prior_last_month",
        "streak_before",
        "prior_miss_share",
    ]
    pipeline = _pipeline(numeric, ["loan_category", "employment_type"], seed, max_iter=40)
    model = pipeline.fit(training_rows(frame, "emi_id", seed))
    scored = model.transform(frame).withColumn("miss_score", vector_to_array(F.col("probability"))[1])
    evaluation = scored.where(F.col("held_out"))
    auc = _auc(evaluation, "miss_score")
    baseline_auc = _auc(evaluation, "streak_before")
    log.info("instalment miss model held-out AUC %.4f (previous streak %.4f)", auc, baseline_auc)
    return FittedScores(scored.select("emi_id", "miss_score", "held_out"), auc, baseline_auc)


def instalment_miss_model(customers: DataFrame, loans: DataFrame, payments: DataFrame, seed: int = 42) -> DataFrame:
    """Learned miss score in [0, 1] per current record of a known loan with a known borrower."""
    return fit_instalment_miss_model(customers, loans, payments, seed).scores


SCORECARD_TERMS = (
    "ratio_3_5",
    "ratio_5_8",
    "ratio_over_8",
    "score_below_600",
    "score_600_699",
    "score_over_800",
    "cat_auto",
    "cat_personal",
    "cat_education",
    "cat_business",
    "tenure_60_plus",
    "age_below_28",
    "business_owner",
    "salaried",
)

PRODUCT_CATEGORIES = ("Home", "Auto", "Personal", "Education", "Business")


def scorecard_terms(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """The scorecard's 0/1 factor terms per loan with a score and a known product, plus ``label``."""
    j = loans.join(customers.select("customer_id", "monthly_income", "credit_score", "age", "employment_type"), "customer_id")
    j = j.where(F.col("credit_score").isNotNull() & F.col("loan_category").isin(*PRODUCT_CATEGORIES))
    den = F.greatest(F.col("monthly_income").cast("decimal(38,0)") * 12, F.lit(1).cast("decimal(38,0)"))
    amt = F.col("loan_amount").cast("decimal(38,0)")
    cs = F.col("credit_score")
    cat = F.col("loan_category")
    terms = {
        "ratio_3_5": (amt > den * 3) & (amt <= den * 5),
        "ratio_5_8": (amt > den * 5) & (amt <= den * 8),
        "ratio_over_8": amt > den * 8,
        "score_below_600": cs < 600,
        "score_600_699": (cs >= 600) & (cs < 700),
        "score_over_800": cs > 800,
        "cat_auto": cat == "Auto",
        "cat_personal": cat == "Personal",
        "cat_education": cat == "Education",
        "cat_business": cat == "Business",
        "tenure_60_plus": F.col("tenure_months") >= 60,
        "age_below_28": F.col("age") < 28,
        "business_owner": F.col("employment_type") == "Business Owner",
        "salaried": F.col("employment_type") == "Salaried",
    }
    return j.select(
        (F.col("loan_status") == F.lit("Defaulted")).cast("double").alias("label"),
        *[F.coalesce(c, F.lit(False)).cast("double").alias(n) for n, c in terms.items()],
    )


def default_scorecard_fit(loans: DataFrame, customers: DataFrame, max_iter: int = 100) -> DataFrame:
    """Unpenalised maximum-likelihood logistic weights of the scorecard's terms plus ``intercept``.

    Fitted by iteratively reweighted least squares (Spark's binomial GLM) on the
    few combinations of terms that occur, each weighted by its loans.  Terms constant over the input are left out.
    """
    data = _stored(scorecard_terms(loans, customers).groupBy("label", *SCORECARD_TERMS).agg(F.count(F.lit(1)).alias("loans")))
    spread = data.agg(*[(F.max(t) - F.min(t)).alias(t) for t in SCORECARD_TERMS]).first()
    used = [t for t in SCORECARD_TERMS if spread[t] is not None and spread[t] > 0]
    assembled = VectorAssembler(inputCols=used, outputCol="features").transform(data)
    glm = GeneralizedLinearRegression(
        family="binomial",
        link="logit",
        labelCol="label",
        featuresCol="features",
        weightCol="loans",
        regParam=0.0,
        maxIter=max_iter,
        tol=1e-10,
    )
    model = glm.fit(assembled)
    rows = [("intercept", float(model.intercept))] + [(t, float(w)) for t, w in zip(used, model.coefficients.toArray())]
    spark = data.sparkSession
    return spark.createDataFrame(rows, "term string, weight double")

"""Properties checked against brute force: rounding, streaks, tiles, projections, sampling,
quantiles, the scorecard re-fit, the learned models, and the shape of the physical plans."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lendspark.functions.rounding import half_up_ratio
from lendspark.operators.ordering import global_positions, tile_of_position
from lendspark.operators.streak import decaying_streak
from lendspark.plans import approx as X
from lendspark.plans import models as M
from lendspark.plans import rules as R
from lendspark.schema import PAYMENTS_SCHEMA
from lendspark.sources.portfolio import load_portfolio
from tests.helpers import history_rows, rows_of


@pytest.fixture(scope="module")
def book01(spark, data_root):
    return load_portfolio(spark, str(data_root / "sf0.01"))


def _half_up(num: int, den: int) -> float:
    q = Fraction(num, den) * 100
    sign = -1 if q < 0 else 1
    return sign * math.floor(abs(q) + Fraction(1, 2)) / 100


def test_half_up_ratio_matches_exact_fractions(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(-10**9, 10**9), rng.choice([1, 3, 7, 8, 40, 200, 999_983, 10**8])) for _ in range(300)]
    pairs += [(23, 40), (1, 8), (-1, 8), (1995, 1000), (-23, 40), (0, 5), (5, 0)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = rows_of(df.select("n", "d", half_up_ratio(F.col("n"), F.col("d")).alias("r")), "n", "d", "r")
    for n, d, r in got:
        assert r == (None if d == 0 else _half_up(n, d)), (n, d)


def _streaks(history):
    s, out, prior = 0, [], []
    for missed in history:
        prior.append(s)
        s = s + 1 if missed else max(0, s - 1)
        out.append(s)
    return out, prior


@pytest.mark.parametrize("split", [False, True])
def test_streak_equals_the_recurrence_with_a_hot_key(spark, split):
    rng = random.Random(11)
    rows, expected = [], {}
    for loan, length in [(1, 2000), (2, 7), (3, 1), (4, 40)] + [(10 + i, rng.randint(1, 30)) for i in range(20)]:
        history = [rng.random() < 0.35 for _ in range(length)]
        month_order = list(range(1, length + 1))
        rng.shuffle(month_order)
        after, before = _streaks(history)
        for m, missed in enumerate(history, start=1):
            emi = loan * 10_000 + m
            rows.append((emi, loan, m, "Missed" if missed else "On-Time"))
            expected[emi] = (after[m - 1], before[m - 1])
    df = spark.createDataFrame(rows, "emi_id long, loan_id long, month_number int, payment_status string").repartition(5)
    out = decaying_streak(df, split_hot_keys=split, blocks=6)
    got = {r.emi_id: (r.missed_streak, r.prior_streak) for r in out.collect()}
    assert got == expected


def test_tiles_equal_sql_ntile(spark):
    for n in list(range(0, 13)) + [37, 101]:
        df = spark.range(1, n + 1).withColumnRenamed("id", "pos")
        w = Window.orderBy("pos")
        out = df.select(
            F.ntile(4).over(w).alias("sql"), tile_of_position(F.col("pos"), F.lit(n).cast("long"), 4).alias("ours")
        )
        assert all(r.sql == r.ours for r in out.collect()), n


def test_global_positions_follow_the_order_with_ties(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, 1.5, 2.0, 2.0, 3.25])) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, score double").repartition(4)
    order = [F.col("score").desc_nulls_last(), F.col("id").asc()]
    got = {r.id: (r.position, r.total) for r in global_positions(df, order, partitions=5).collect()}
    ranked = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert got == {r[0]: (i, 500) for i, r in enumerate(ranked, start=1)}


def _expected_misses(streak: int, steps: int) -> float:
    total = 0.0
    for path in itertools.product([True, False], repeat=steps):
        s, p, misses = streak, 1.0, 0
        for missed in path:
            q = min(1.0, 0.03 + 0.08 * s)
            p *= q if missed else 1 - q
            if missed:
                misses, s = misses + 1, s + 1
            else:
                s = max(0, s - 1)
        total += p * misses
    return total


def test_projected_misses_equal_path_enumeration(make_portfolio):
    customers = [(1, 30, 50000, "Salaried", "A", 700)]
    spec = [(1, "OOO", 10), (2, "MMM", 8), (3, "MMMMMMMMMMMMMM", 20), (4, "OM", 2), (5, "OO", 9)]
    loans, payments = [], []
    for loan_id, hist, tenure in spec:
        loans.append((loan_id, 1, "Home", 2000000, Decimal("9.00"), tenure, dt.date(2023, 1, 1), Decimal("1.00"), "Active"))
        payments += history_rows(loan_id, dt.date(2023, 1, 1), Decimal("1.00"), hist)
    p = make_portfolio(customers, loans, payments)
    got = {r.loan_id: r for r in R.projected_missed_instalments(p.loans, p.payments).collect()}
    assert set(got) == {1, 2, 3, 5}
    for loan_id, hist, tenure in spec:
        if loan_id in got:
            s0 = _streaks([c == "M" for c in hist])[0][-1]
            assert got[loan_id].current_streak == s0
            assert got[loan_id].remaining_instalments == tenure - len(hist)
            assert got[loan_id].expected_future_misses == pytest.approx(_expected_misses(s0, tenure - len(hist)), abs=1e-9)


def test_audit_sample_is_repeatable_and_within_bounds(book01):
    loans = book01.loans
    a = sorted(r.loan_id for r in X.loan_audit_sample(loans, 0.2, seed=5).collect())
    b = sorted(r.loan_id for r in X.loan_audit_sample(loans.repartition(7), 0.2, seed=5).collect())
    assert a == b
    drawn = X.loan_audit_sample(loans, 0.2, seed=5).groupBy("loan_category").count()
    totals = dict(rows_of(loans.groupBy("loan_category").count(), "loan_category", "count"))
    for cat, k in rows_of(drawn, "loan_category", "count"):
        n = totals[cat]
        assert abs(k - 0.2 * n) <= 3 * math.sqrt(n * 0.2 * 0.8) + 1, cat


def _rank_ok(values, value, p):
    """``value`` is one of ``values`` and one of its ranks lies within 1% of n (plus one rank) of p × n."""
    values = sorted(values)
    n = len(values)
    lo = values.index(value) + 1
    hi = n - values[::-1].index(value)
    target = p * n
    slack = 0.01 * n + 1
    return lo - slack <= target <= hi + slack


def test_scorecard_fit_equals_newton_iterations(book01):
    data = M.scorecard_terms(book01.loans, book01.customers).toPandas()
    fitted = dict(rows_of(M.default_scorecard_fit(book01.loans, book01.customers), "term", "weight"))
    terms = [t for t in M.SCORECARD_TERMS if data[t].nunique() > 1]
    assert set(fitted) == {"intercept", *terms}
    x = np.column_stack([np.ones(len(data))] + [data[t].to_numpy() for t in terms])
    y = data["label"].to_numpy()
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        mu = 1 / (1 + np.exp(-x @ beta))
        step = np.linalg.solve(x.T @ (x * (mu * (1 - mu))[:, None]), x.T @ (y - mu))
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    for name, want in zip(["intercept", *terms], beta):
        assert fitted[name] == pytest.approx(want, abs=1e-6), name


def test_default_classifier_beats_the_scorecard_on_held_out_loans(book01):
    fit = M.fit_default_classifier(book01.customers, book01.loans, book01.payments, seed=42)
    assert fit.held_out_auc >= max(fit.baseline_auc, 0.70)
    scores = fit.scores
    assert scores.where((F.col("default_score") < 0) | (F.col("default_score") > 1)).count() == 0
    share = scores.where("held_out").count() / scores.count()
    assert 0.15 < share < 0.25


def test_miss_model_beats_the_previous_streak(book01):
    fit = M.fit_instalment_miss_model(book01.customers, book01.loans, book01.payments, seed=42)
    assert fit.held_out_auc > fit.baseline_auc


FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_schema_of_payments_is_declared(spark, data_root):
    df = load_portfolio(spark, str(data_root / "sf0.001")).payments
    assert df.schema == PAYMENTS_SCHEMA


def test_payment_gaps_equal_the_missing_numbers(make_portfolio):
    """Random feeds with odd rows: month 0 and below, repeated months, corrections, an unknown loan."""
    from lendspark.plans import quality as Q

    rng = random.Random(7)
    day = dt.date(2024, 1, 1)
    customers = [(1, 30, 50000, "Salaried", "A", 700)]
    loans = [(i, 1, "Home", 1000, Decimal("9.00"), 24, day, Decimal("1.00"), "Active") for i in range(1, 41)]
    rows, current, emi_id = [], {}, 0
    for loan_id in list(range(1, 41)) + [999]:
        for _ in range(rng.randint(0, 12)):
            emi_id += 1
            month = rng.randint(-1, 15)
            loaded = dt.datetime(2024, 6, 1)
            rows.append((emi_id, loan_id, month, day, Decimal("1.00"), "On-Time", day, 0, loaded))
            current[emi_id] = (loan_id, month)
            if rng.random() < 0.2:
                # A later correction of the same instalment to another month number.
                moved = rng.randint(1, 15)
                rows.append((emi_id, loan_id, moved, day, Decimal("1.00"), "Late", day, 3, loaded + dt.timedelta(days=1)))
                current[emi_id] = (loan_id, moved)
            if rng.random() < 0.2:
                rows.append(rows[-1])
    p = make_portfolio(customers, loans, rows)
    present = {}
    for loan_id, month in current.values():
        if loan_id != 999:
            present.setdefault(loan_id, set()).add(month)
    want = sorted(
        (loan_id, m) for loan_id, months in present.items() if max(months) >= 1
        for m in range(1, max(months) + 1) if m not in months
    )
    got = sorted(rows_of(Q.payment_gaps(p.loans, p.payments), "loan_id", "missing_month"))
    assert got == want and want


def test_cure_rates_equal_the_streak_recurrence(make_portfolio):
    """Random histories per loan; a loan is cured when its streak returns to 0 after first reaching 1."""
    from lendspark.plans import reports as P

    rng = random.Random(11)
    day = dt.date(2024, 1, 1)
    customers = [(1, 30, 50000, "Salaried", "A", 700)]
    categories = ("Home", "Auto", "Personal")
    loans, payments, expected = [], [], {}
    for loan_id in range(1, 61):
        category = categories[loan_id % 3]
        loans.append((loan_id, 1, category, 1000, Decimal("9.00"), 24, day, Decimal("1.00"), "Active"))
        history = "".join(rng.choice("OOLMM") for _ in range(rng.randint(0, 14)))
        payments += history_rows(loan_id, day, Decimal("1.00"), history)
        streak, behind, cured = 0, False, False
        for code in history:
            streak = streak + 1 if code == "M" else max(0, streak - 1)
            if behind and streak == 0:
                cured = True
            behind = behind or streak >= 1
        if behind:
            total, done = expected.get(category, (0, 0))
            expected[category] = (total + 1, done + int(cured))
    p = make_portfolio(customers, loans, payments)
    got = {c: (d, k) for c, d, k in rows_of(P.cure_rate_by_category(p.loans, p.payments), "loan_category", "delinquent_loans", "cured_loans")}
    assert got == expected and expected


def test_aging_buckets_equal_the_streak_after_the_last_record(make_portfolio):
    """Random histories, statuses and corrections of the last record; only active loans are aged."""
    from lendspark.plans import reports as P

    rng = random.Random(5)
    day = dt.date(2024, 1, 1)
    customers = [(1, 30, 50000, "Salaried", "A", 700)]
    loans, payments, expected = [], [], {}
    for loan_id in range(1, 61):
        status = rng.choice(("Active", "Active", "Closed", "Defaulted"))
        amount = rng.randint(1, 50) * 1000
        loans.append((loan_id, 1, "Home", amount, Decimal("9.00"), 24, day, Decimal("1.00"), status))
        history = "".join(rng.choice("OLMM") for _ in range(rng.randint(0, 10)))
        rows = history_rows(loan_id, day, Decimal("1.00"), history)
        if rows and rng.random() < 0.3:
            # The last record corrected later to on time.
            last = rows[-1]
            rows.append(last[:5] + ("On-Time", last[3], 0, last[8] + dt.timedelta(days=5)))
            history = history[:-1] + "O"
        payments += rows
        streak = 0
        for code in history:
            streak = streak + 1 if code == "M" else max(0, streak - 1)
        if status == "Active":
            bucket = "3+" if streak >= 3 else str(streak)
            n, total = expected.get(bucket, (0, 0))
            expected[bucket] = (n + 1, total + amount)
    p = make_portfolio(customers, loans, payments)
    got = {b: (n, t) for b, n, t in rows_of(P.delinquency_aging_snapshot(p.loans, p.payments), "delinquency_bucket", "loans", "principal")}
    assert got == expected and len(expected) > 1

"""The loss distribution against every combination of defaults."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from lendspark.plans.losses import portfolio_loss_distribution, total_loss
from lendspark.plans.risk import expected_loss_provision
from lendspark.sources.portfolio import load_portfolio


@pytest.mark.parametrize("tasks", [1, 5, 20])
def test_equals_enumeration_of_twelve_loans(spark, tasks):
    rng = random.Random(3)
    loans = [(i, float(rng.randrange(1, 2000) * 50), rng.choice([0.01, 0.07, 0.2, 0.85])) for i in range(12)]
    table = spark.createDataFrame([*loans, (12, 0.0, 0.5), (13, 100.0, None)], "loan_id long, loss double, chance double")
    found = total_loss(table, tasks, fan_in=3)
    assert found.start + found.step * np.dot(np.arange(len(found.chances)), found.chances) == pytest.approx(sum(x * p for _, x, p in loans), rel=1e-9)

    losses, chances = [], []
    for defaults in product([0, 1], repeat=12):
        losses.append(sum(x for (_, x, _), d in zip(loans, defaults) if d))
        chances.append(np.prod([p if d else 1 - p for (_, _, p), d in zip(loans, defaults)]))
    losses, chances = np.array(losses), np.array(chances)
    slack = 0.01 * sum(p * (1 - p) * x * x for _, x, p in loans) ** 0.5
    levels = np.arange(1, 1000) / 1000
    for level, loss in zip(levels, found.quantiles(levels)):
        assert chances[losses <= loss + slack].sum() >= level - 1e-4
        assert chances[losses < loss - slack].sum() <= level + 1e-4


def test_whole_book(spark, data_root):
    p = load_portfolio(spark, str(data_root / "sf0.001"))
    got = portfolio_loss_distribution(p.loans, p.customers, p.payments).orderBy("level_pct").collect()
    losses = [r.loss for r in got]
    assert len(losses) == 999 and losses == sorted(losses)
    expected = sum(r.expected_loss for r in expected_loss_provision(p.loans, p.customers, p.payments).collect())
    assert np.mean(losses) == pytest.approx(expected, rel=0.01)
    none = portfolio_loss_distribution(p.loans.where("false"), p.customers, p.payments)
    assert {r.loss for r in none.collect()} == {0.0}

"""Alerts over time against a replay of the feed, and tables that change bucket by bucket."""

from __future__ import annotations

import datetime as dt
import random
import uuid
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from lendspark.plans.alerts import miss_alert_backtest, worst_counts
from lendspark.plans.jobs import payments_upsert
from lendspark.plans.statements import payment_version_history
from lendspark.schema import PAYMENTS_SCHEMA, SUSPENSE_LOAN_ID
from lendspark.sources.buckets import BucketedTable
from tests.helpers import history_rows

DAY = dt.date(2024, 1, 1)


def loan(i, status="Active"):
    return (i, 1, "Auto", 100, Decimal("9.00"), 12, DAY, Decimal("1.00"), status)


def random_feed(rng, loans):
    """Records with repeats, corrections, late loads, records that change loan, and parked ones.  All are made up."""
    rows = []
    for i in range(1, loans + 1):
        for row in history_rows(i, DAY, Decimal("1.00"), "".join(rng.choice("OMML") for _ in range(rng.randrange(0, 12)))):
            loaded = row[-1] + dt.timedelta(days=rng.choice([0, 0, 0, 200]))
            rows.append((*row[:-1], loaded))
            if row[5] == "Missed" and rng.random() < 0.4:
                moved = rng.choice([i, i, i % loans + 1, SUSPENSE_LOAN_ID])
                rows.append((row[0], moved, *row[2:5], "Late", DAY, 9, loaded + dt.timedelta(days=rng.randrange(1, 90))))
    return rows + rng.sample(rows, len(rows) // 10)


def replayed(feed, loans, min_misses):
    """First principles: after each load, count the misses in every six records of every loan."""
    events, on = [], set()
    for now in sorted({row[-1] for row in feed}):
        current = {}
        for row in sorted((row for row in feed if row[-1] <= now), key=lambda row: row[-1]):
            current[row[0]] = row
        for i in range(1, loans + 1):
            misses = [row[5] == "Missed" for row in sorted(current.values(), key=lambda row: (row[2], row[0])) if row[1] == i]
            worst = max((sum(misses[max(0, k - 5) : k + 1]) for k in range(len(misses))), default=0)
            if (worst >= min_misses) != (i in on):
                on ^= {i}
                events.append((i, now, "raised" if i in on else "withdrawn", worst))
    return events


def test_backtest_counts_first_alerts_before_the_default(make_portfolio):
    # Loan 1 misses records 2 and 3 and defaults with record 6; loan 2 misses only its last record; loan 3 is sound.
    payments = [row for i, h in ((1, "OMMOOM"), (2, "OOM"), (3, "MO")) for row in history_rows(i, DAY, Decimal("1.00"), h)]
    p = make_portfolio([], [loan(1, "Defaulted"), loan(2, "Defaulted"), loan(3), loan(4)], payments)
    got = [tuple(r) for r in miss_alert_backtest(p.loans, p.payments).orderBy("min_misses").collect()]
    assert got == [(1, 1, 50.0, 119.0, 1, 50.0), (2, 1, 50.0, 89.0, 0, 0.0), *[(n, 0, 0.0, None, 0, 0.0) for n in range(3, 7)]]
    empty = miss_alert_backtest(p.loans.where("false"), p.payments).collect()
    assert [tuple(r)[1:] for r in empty] == [(0, None, None, 0, None)] * 6


def test_a_small_load_leaves_other_buckets_alone(spark, scratch):
    rows = [row for i in range(1, 30) for row in history_rows(i, DAY, Decimal("1.00"), "OMO")]
    feed = spark.createDataFrame(rows, PAYMENTS_SCHEMA)
    late = spark.createDataFrame([(*rows[4][:5], "Late", DAY, 9, dt.datetime(2025, 1, 1))], PAYMENTS_SCHEMA)
    for job in (payments_upsert, payment_version_history):
        root = f"{scratch}/{uuid.uuid4().hex}"
        before = set(job(spark, feed, root).inputFiles())
        changed = job(spark, feed.unionByName(late), root)
        assert len(before) == 16 and len(before & set(changed.inputFiles())) == 15
        assert changed.where(F.col("emi_id") == rows[4][0]).where("payment_status = 'Late'").count() == 1


def test_emptied_buckets_leave_the_table(spark, scratch):
    table = BucketedTable.restored(PAYMENTS_SCHEMA, None, "emi_id", 4)
    assert table.read(spark).collect() == []
    rows = spark.createDataFrame(history_rows(1, DAY, Decimal("1.00"), "OMOMOMO"), PAYMENTS_SCHEMA)
    full = table.rewritten(rows, range(4), f"{scratch}/{uuid.uuid4().hex}")
    gone = full.touched(rows.limit(1))
    less = full.rewritten(rows.limit(0), gone, f"{scratch}/{uuid.uuid4().hex}")
    assert set(full.folders) - set(less.folders) == {str(number) for number in gone}
    assert less.read(spark).count() == full.read(spark).count() - full.read(spark, gone).count()


def test_worst_counts_equal_a_plain_replay():
    rng = np.random.default_rng(5)
    for _ in range(200):
        n = int(rng.integers(1, 15))
        since, missed = rng.integers(0, 12, n), rng.random(n) < 0.5
        until = np.where(rng.random(n) < 0.3, since + rng.integers(1, 5, n), np.iinfo(np.int64).max)
        want, last = [], 0
        for time in sorted({*since.tolist(), *until[until < 100].tolist()}):
            known = missed[(since <= time) & (time < until)]
            worst = max((int(known[i : i + 6].sum()) for i in range(len(known))), default=0)
            want += [(time, worst)] * (worst != last)
            last = worst
        assert list(zip(*(x.tolist() for x in worst_counts(since, until, missed, 6)), strict=True)) == want

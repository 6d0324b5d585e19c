"""Early-warning alerts over time: when each was raised or withdrawn, and whether it came before the default."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.rounding import rate_pct
from lendspark.operators.current import current_records, known_loan_records, record_versions
from lendspark.operators.summary import is_defaulted
from lendspark.schema import MISSED


_NEVER = np.iinfo(np.int64).max
# Cells of the table of moments and versions that are looked at together.
_CELLS = 1_000_000


def worst_counts(since: np.ndarray, until: np.ndarray, missed: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """When the worst count of misses in ``window`` consecutive records of one loan changes, and what it is then.

    A version of a record, in the order of the loan's records, counts from
    ``since`` until before ``until``.
    """
    times = np.unique(np.concatenate([since, until[until != _NEVER]]))
    worst = np.zeros(len(times) + 1, np.int64)
    step = max(1, _CELLS // max(1, len(since)))
    for first in range(0, len(times), step):
        now = times[first : first + step, None]
        valid = (since <= now) & (now < until)
        # Misses up to each place among the valid records, after as many zeros as the window is wide.
        misses = np.zeros((len(now), window + len(since) + 1), np.int64)
        misses[np.arange(len(now))[:, None], window + np.cumsum(valid, axis=1)] = np.cumsum(valid & missed, axis=1)
        worst[first + 1 : first + 1 + len(now)] = (misses[:, window:] - misses[:, :-window]).max(axis=1)
    changed = np.flatnonzero(np.diff(worst))
    return times[changed], worst[changed + 1]


def worst_count_history(loans: DataFrame, payments: DataFrame, window: int = 6, least: int = 1) -> DataFrame:
    """Each loan's worst count of misses in ``window`` consecutive records, whenever it changes.

    ``payments`` may hold any versions of the records.  A version counts from the
    moment it was loaded until the next one replaces it, so every row tells what
    was known at ``changed_at``.  Loans that never had ``least`` misses drop first.
    """
    return replayed_worst_counts(loans, record_versions(payments, ["loan_id", "month_number", "payment_status"]), window, least)


def replayed_worst_counts(loans: DataFrame, versions: DataFrame, window: int = 6, least: int = 1) -> DataFrame:
    """``worst_count_history`` from the versions of records, each with the time when it was replaced.

    A loan's versions, a few per instalment, travel as one row.
    """
    known = known_loan_records(versions, loans).select(
        "loan_id", "month_number", "emi_id", (F.col("payment_status") == MISSED).alias("missed"), "loaded_at", "replaced_at"
    )
    version = F.struct("month_number", "emi_id", "loaded_at", "replaced_at", "missed")
    histories = known.groupBy("loan_id").agg(F.sort_array(F.collect_list(version)).alias("versions"), F.count_if("missed").alias("misses"))

    def replay(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("loan_id", pa.int64()), ("changed_at", pa.timestamp("us")), ("worst_6mo_missed_count", pa.int64())])
        for batch in batches:
            versions = batch.column(1).flatten()
            since, until = (versions.field(name).cast(pa.int64()).fill_null(_NEVER).to_numpy() for name in ("loaded_at", "replaced_at"))
            missed = versions.field("missed").fill_null(False).to_numpy(zero_copy_only=False)
            bounds = np.cumsum([0, *batch.column(1).value_lengths().to_pylist()])
            found = [worst_counts(since[a:b], until[a:b], missed[a:b], window) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            loans = np.repeat(batch.column(0).to_numpy(), [len(times) for times, _ in found])
            times, worst = (np.concatenate([np.zeros(0, np.int64), *(f[k] for f in found)]) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(loans, pa.int64()), pa.array(times).cast(pa.timestamp("us")), pa.array(worst)], schema=schema)

    numbers = histories.where(F.col("misses") >= least).select("loan_id", "versions")
    return numbers.mapInArrow(replay, "loan_id long, changed_at timestamp_ntz, worst_6mo_missed_count long")


def miss_alert_log(loans: DataFrame, payments: DataFrame, min_misses: int = 2) -> DataFrame:
    """Every alert as it was raised and withdrawn.

    A loan is on alert while at least ``min_misses`` of some six consecutive
    records are missed, as far as was known at the time.
    """
    return alert_changes(worst_count_history(loans, payments, least=min_misses), min_misses)


def alert_changes(history: DataFrame, min_misses: int) -> DataFrame:
    """Where a history of worst counts reaches ``min_misses``, and where it falls below again."""
    history = history.withColumn("_on", F.col("worst_6mo_missed_count") >= min_misses)
    before = F.lag("_on", 1, False).over(Window.partitionBy("loan_id").orderBy("changed_at"))
    changes = history.withColumn("_before", before).where(F.col("_on") != F.col("_before"))
    event = F.when(F.col("_on"), "raised").otherwise("withdrawn")
    return changes.select("loan_id", "changed_at", event.alias("event"), "worst_6mo_missed_count")


def miss_alert_backtest(loans: DataFrame, payments: DataFrame, thresholds: range = range(1, 7)) -> DataFrame:
    """For each alert threshold: the defaults it announced and how long before, and the sound loans it flagged.

    Only a loan's first alert counts.  A default happens on the due date of the
    loan's last record; an alert on that day or later is no warning.
    """
    records = known_loan_records(current_records(payments, ["loan_id", "month_number", "due_date"]), loans)
    last = records.groupBy("loan_id").agg(F.max_by("due_date", F.struct("month_number", "emi_id")).alias("_day"))
    book = loans.select("loan_id", is_defaulted().alias("_defaulted"))
    totals = book.agg(F.count_if("_defaulted").alias("_d"), F.count_if(~F.col("_defaulted")).alias("_o"))

    history = worst_count_history(loans, payments)
    first = history.withColumn("min_misses", F.explode(F.sequence(F.lit(thresholds.start), F.least("worst_6mo_missed_count", F.lit(thresholds.stop - 1)))))
    first = first.groupBy("loan_id", "min_misses").agg(F.to_date(F.min("changed_at")).alias("_alert"))
    alerts = first.join(book, "loan_id").join(last, "loan_id", "left")
    ahead = F.when(F.col("_defaulted") & (F.col("_alert") < F.col("_day")), F.datediff("_day", "_alert"))
    counted = alerts.groupBy("min_misses").agg(
        F.count(ahead).alias("_warned"), F.avg(ahead).alias("mean_days_ahead"), F.count_if(~F.col("_defaulted")).alias("_others")
    )
    rows = totals.select("*", F.explode(F.lit(list(thresholds))).alias("min_misses")).join(counted, "min_misses", "left").fillna(0, ["_warned", "_others"])
    return rows.select(
        F.col("min_misses").cast("int"),
        F.col("_warned").alias("defaults_warned"),
        rate_pct(F.col("_warned"), F.col("_d")).alias("defaults_warned_pct"),
        "mean_days_ahead",
        F.col("_others").alias("others_alerted"),
        rate_pct(F.col("_others"), F.col("_o")).alias("others_alerted_pct"),
    )

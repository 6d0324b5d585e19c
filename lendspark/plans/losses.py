"""How likely each total loss on the running book is: many small loss distributions, merged as a tree."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.functions.lending import DEFAULT_SCORECARD, Scorecard
from lendspark.plans.risk import active_exposure

# Grid steps per standard deviation of a distribution, and the tail that is dropped at either end.
STEPS_PER_DEVIATION, TAIL = 2000, 1e-13
LOANS_PER_LEAF, LOANS_PER_TASK = 128, 4096
_SCHEMA = "part long, start double, step double, chances array<double>"


class LossDistribution:
    """Chances of losses on an even grid: ``chances[i]`` is that of ``start + i * step``."""

    def __init__(self, start: float, step: float, chances: np.ndarray):
        self.start, self.step, self.chances = start, step, chances

    @classmethod
    def of_loans(cls, losses: np.ndarray, chances: np.ndarray) -> LossDistribution:
        """Total loss of a few loans that default independently, each with its own chance."""
        deviation = float(np.sqrt(np.sum(chances * (1 - chances) * losses**2)))
        if not deviation:
            return cls(float(np.sum(losses * chances)), 0.0, np.ones(1))
        step = deviation / STEPS_PER_DEVIATION
        total = cls(0.0, step, np.ones(1))
        for loss, chance in zip(losses, chances, strict=True):
            whole, part = divmod(loss / step, 1)
            whole = int(whole)
            out = np.zeros(len(total.chances) + whole + 1)
            out[: len(total.chances)] = (1 - chance) * total.chances
            # Between two grid points the loss is split so that its mean stays exact.
            out[whole : whole + len(total.chances)] += chance * (1 - part) * total.chances
            out[whole + 1 :] += chance * part * total.chances
            total = cls(0.0, step, out)
        return total.trimmed()

    def trimmed(self) -> LossDistribution:
        """Without the ends that hold next to no chance."""
        below, above = np.cumsum(self.chances), np.cumsum(self.chances[::-1])
        first, last = int(np.searchsorted(below, TAIL)), len(above) - int(np.searchsorted(above, TAIL))
        kept = self.chances[first:last]
        return LossDistribution(self.start + first * self.step, self.step, kept / kept.sum())

    def variance(self) -> float:
        places = np.arange(len(self.chances)) * self.step
        mean = np.dot(places, self.chances)
        return float(np.dot((places - mean) ** 2, self.chances))

    def on_grid(self, step: float) -> LossDistribution:
        """The same distribution on a coarser grid, with its mean unchanged."""
        places = np.arange(len(self.chances)) * (self.step / step)
        whole = places.astype(np.int64)
        part = places - whole
        size = int(whole[-1]) + 2
        out = np.bincount(whole, self.chances * (1 - part), size) + np.bincount(whole + 1, self.chances * part, size)
        return LossDistribution(self.start, step, out)

    def plus(self, other: LossDistribution) -> LossDistribution:
        """The distribution of the sum of both losses."""
        deviation = (self.variance() + other.variance()) ** 0.5
        if not self.step or not other.step:
            varied = self if self.step else other
            return LossDistribution(self.start + other.start, varied.step, varied.chances)
        step = max(deviation / STEPS_PER_DEVIATION, self.step, other.step)
        one, two = self.on_grid(step), other.on_grid(step)
        size = len(one.chances) + len(two.chances) - 1
        room = 1 << (size - 1).bit_length()
        sums = np.fft.irfft(np.fft.rfft(one.chances, room) * np.fft.rfft(two.chances, room), room)[:size]
        return LossDistribution(one.start + two.start, step, np.maximum(sums, 0)).trimmed()

    def quantiles(self, levels: np.ndarray) -> np.ndarray:
        """The smallest loss that is not exceeded with each chance."""
        place = np.searchsorted(np.cumsum(self.chances), levels - 1e-12)
        return self.start + np.minimum(place, len(self.chances) - 1) * self.step


def merged(parts: Iterable[LossDistribution]) -> LossDistribution | None:
    """The sum of all losses; distributions of like size are added first, and few are held at a time."""
    waiting: dict[int, LossDistribution] = {}
    for part in parts:
        level = 0
        while level in waiting:
            part = waiting.pop(level).plus(part)
            level += 1
        waiting[level] = part
    total = None
    for level in sorted(waiting):
        total = waiting[level] if total is None else total.plus(waiting[level])
    return total


def _row(part: int, found: LossDistribution) -> pd.DataFrame:
    return pd.DataFrame({"part": [part], "start": [found.start], "step": [found.step], "chances": [found.chances]})


def total_loss(exposure: DataFrame, tasks: int, fan_in: int = 16) -> LossDistribution:
    """Distribution of the total loss of independent loans, from ``loan_id``, ``loss`` and ``chance``.

    Each of the ``tasks`` turns its loans into one distribution of some ten thousand
    numbers.  ``fan_in`` of these are merged by one task in each round until one is
    left, so neither a task nor the driver ever holds more than a few of them.
    """

    def leaf(rows: pd.DataFrame) -> pd.DataFrame:
        part, rows = int(rows["part"].iloc[0]), rows.sort_values("loan_id")
        small = (rows.iloc[first : first + LOANS_PER_LEAF] for first in range(0, len(rows), LOANS_PER_LEAF))
        return _row(part, merged(LossDistribution.of_loans(r["loss"].to_numpy(), r["chance"].to_numpy()) for r in small))

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part")
        found = merged(LossDistribution(r.start, r.step, np.asarray(r.chances)) for r in rows.itertuples())
        return _row(int(rows["part"].iloc[0]) // fan_in, found)

    rows = exposure.where("loss > 0 AND chance > 0").select("loan_id", "loss", "chance", F.pmod(F.xxhash64("loan_id"), F.lit(tasks)).alias("part"))
    parts = rows.groupBy("part").applyInPandas(leaf, _SCHEMA)
    while tasks > 1:
        parts = parts.groupBy(F.floor(F.col("part") / fan_in)).applyInPandas(merge, _SCHEMA)
        tasks = -(-tasks // fan_in)
    row = parts.first()
    return LossDistribution(row["start"], row["step"], np.array(row["chances"])) if row else LossDistribution(0.0, 0.0, np.ones(1))


def portfolio_loss_distribution(
    loans: DataFrame, customers: DataFrame, payments: DataFrame, scorecard: Scorecard = DEFAULT_SCORECARD
) -> DataFrame:
    """The loss that the running book stays at or below, for each level from 0.1 to 99.9 per cent.

    Each scored active loan defaults with its scorecard probability,
    independently of the others, and then loses its outstanding principal.
    Losses lie on grids of a two-thousandth of their standard deviation.
    """
    exposure = active_exposure(loans, customers, payments, scorecard).where(F.col("chance").isNotNull())
    levels = np.arange(1, 1000)
    losses = total_loss(exposure, 1 + loans.count() // LOANS_PER_TASK).quantiles(levels / 1000)
    rows = [(int(level), float(loss)) for level, loss in zip(levels, losses, strict=True)]
    table = loans.sparkSession.createDataFrame(rows, "level int, loss double")
    return table.select((F.col("level") / F.lit(10)).cast("decimal(4,1)").alias("level_pct"), "loss")

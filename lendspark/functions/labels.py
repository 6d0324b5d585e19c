"""Bucket and band labels used to group loans.

Labels are derived from their edges, so a caller who moves an edge gets
matching labels; at the default edges they are the book's standard labels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendspark.functions.rounding import half_up_units

# Leverage buckets: loan amount over annual income, edges in multiples of income.
LEVERAGE_EDGES = (2, 5, 8)
# Credit score bands: lower bounds of each band, best first.
SCORE_BAND_EDGES = (800, 750, 700, 650, 600)
# First-miss timing: upper month of each early-warning group.
FIRST_MISS_EDGES = (3, 6)
NEVER_MISSED = "Never Missed"


def _fmt(x) -> str:
    return f"{x:g}" if isinstance(x, float) else str(x)


def leverage_labels(edges: Sequence = LEVERAGE_EDGES) -> list[str]:
    """``<2x``, ``2x-5x``, ``5x-8x``, ``8x+`` at the default edges."""
    e = [_fmt(x) for x in edges]
    return [f"<{e[0]}x"] + [f"{a}x-{b}x" for a, b in zip(e, e[1:])] + [f"{e[-1]}x+"]


def leverage_bucket(loan_amount: Column, monthly_income: Column, edges=LEVERAGE_EDGES) -> Column:
    """Bucket of ``loan_amount / (12 × income)`` rounded half up to 2 decimals first.

    An edge belongs to the higher bucket; zero income has no ratio and lands in the top bucket.
    """
    hundredths = half_up_units(loan_amount, monthly_income.cast("decimal(38,0)") * 12, 2)
    labels = leverage_labels(edges)
    expr = None
    for edge, label in zip(edges, labels):
        cond = hundredths < F.lit(int(round(edge * 100)))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(labels[-1])


def score_band_labels(edges: Sequence[int] = SCORE_BAND_EDGES) -> list[str]:
    """``800+``, ``750-799``, … , ``Below 600`` at the default edges."""
    labels = [f"{edges[0]}+"]
    labels += [f"{lo}-{hi - 1}" for hi, lo in zip(edges, edges[1:])]
    labels.append(f"Below {edges[-1]}")
    return labels


def score_band(credit_score: Column, edges: Sequence[int] = SCORE_BAND_EDGES) -> Column:
    """Band of a credit score, lower bounds inclusive; NULL falls in the lowest band."""
    labels = score_band_labels(edges)
    expr = None
    for edge, label in zip(edges, labels):
        cond = credit_score >= F.lit(edge)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(labels[-1])


def score_band_order(band: Column, edges: Sequence[int] = SCORE_BAND_EDGES) -> Column:
    """Position of a band label, best band first (1-based)."""
    labels = score_band_labels(edges)
    expr = None
    for i, label in enumerate(labels, start=1):
        expr = F.when(band == label, i) if expr is None else expr.when(band == label, i)
    return expr


def first_miss_labels(edges: Sequence[int] = FIRST_MISS_EDGES) -> list[str]:
    """The early-warning groups after ``Never Missed``."""
    labels = [f"Missed within first {edges[0]} months"]
    labels += [f"Missed within {a + 1}-{b} months" for a, b in zip(edges, edges[1:])]
    labels.append(f"Missed after {edges[-1]} months")
    return labels


def first_miss_group(first_missed_month: Column, edges: Sequence[int] = FIRST_MISS_EDGES) -> Column:
    """Early-warning group of a loan from the instalment number of its first miss."""
    labels = first_miss_labels(edges)
    expr = F.when(first_missed_month.isNull(), NEVER_MISSED)
    for edge, label in zip(edges, labels):
        expr = expr.when(first_missed_month <= F.lit(edge), label)
    return expr.otherwise(labels[-1])

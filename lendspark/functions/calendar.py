"""Calendar keys and thirty-day instalment periods."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendspark.schema import PERIOD_DAYS


def month_key(d: Column) -> Column:
    """Calendar month of a date as ``yyyy-MM``."""
    return F.date_format(d, "yyyy-MM")


def quarter_key(d: Column) -> Column:
    """Calendar quarter of a date as ``yyyy-Qn``."""
    return F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))


def as_date(value) -> Column:
    """A date literal from a ``datetime.date``, an ISO string or a Column."""
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def periods_between(start: Column, end, period_days: int = PERIOD_DAYS) -> Column:
    """Whole ``period_days`` periods from ``start`` to ``end``, floored (negative before start)."""
    days = F.datediff(as_date(end), start)
    return F.floor(days / F.lit(period_days)).cast("int")


def add_periods(start: Column, periods: Column, period_days: int = PERIOD_DAYS) -> Column:
    """The date ``periods × period_days`` days after ``start``."""
    return F.date_add(start, (periods * F.lit(period_days)).cast("int"))

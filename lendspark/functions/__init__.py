"""Column expressions: rounding, calendar keys, labels and lending formulas."""

from lendspark.functions.calendar import add_periods, as_date, month_key, periods_between, quarter_key
from lendspark.functions.labels import (
    first_miss_group,
    leverage_bucket,
    score_band,
    score_band_order,
)
from lendspark.functions.lending import (
    DEFAULT_SCORECARD,
    Scorecard,
    derived_days_late,
    derived_payment_status,
    flat_rate_emi,
    months_elapsed,
)
from lendspark.functions.rounding import half_up_ratio, half_up_units, rate_pct, round_decimal

__all__ = [
    "DEFAULT_SCORECARD",
    "Scorecard",
    "add_periods",
    "as_date",
    "derived_days_late",
    "derived_payment_status",
    "first_miss_group",
    "flat_rate_emi",
    "half_up_ratio",
    "half_up_units",
    "leverage_bucket",
    "month_key",
    "months_elapsed",
    "periods_between",
    "quarter_key",
    "rate_pct",
    "round_decimal",
    "score_band",
    "score_band_order",
]

"""Reusable DataFrame operators: current records, streak scans, tiles and per-loan summaries."""

from lendspark.operators.current import current_records, known_loan_records
from lendspark.operators.ordering import assign_tiles, global_positions, tile_of_position
from lendspark.operators.streak import decaying_streak, last_record_streak
from lendspark.operators.summary import (
    default_counts,
    first_missed_months,
    is_defaulted,
    rolling_miss_counts,
)

__all__ = [
    "assign_tiles",
    "current_records",
    "decaying_streak",
    "default_counts",
    "first_missed_months",
    "global_positions",
    "is_defaulted",
    "known_loan_records",
    "last_record_streak",
    "rolling_miss_counts",
    "tile_of_position",
]

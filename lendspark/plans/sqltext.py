"""Shared fragments of the SQL statements that the analyses are tested against.

The statements are written for DuckDB over views named after the tables, in
the plain form (joins before aggregates, real window functions), so that they
check the DataFrame plans independently.  Rounding uses the same exact
half-up rule as :mod:`lendspark.functions.rounding`.
"""

from __future__ import annotations

# Current payment records: per emi_id the row with the latest loaded_at.
CURRENT_RECORDS_CTE = """cur AS (
    SELECT * FROM emi_payments
    QUALIFY row_number() OVER (PARTITION BY emi_id ORDER BY loaded_at DESC) = 1
)"""


def ratio_sql(num: str, den: str, scale: int = 2) -> str:
    """``num / den`` rounded half away from zero to ``scale`` decimals, as DOUBLE."""
    f = 10**scale
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(NULLIF(({den}), 0) AS HUGEINT)"
    units = f"((2 * {f} * abs({n}) + abs({d})) // (2 * abs({d})))"
    return f"(CAST(sign({n}) * sign({d}) * {units} AS DOUBLE) / {f})"


def rate_sql(part: str, whole: str) -> str:
    """``100 × part ÷ whole`` rounded half up to 2 decimals; NULL when whole is 0."""
    return ratio_sql(f"100 * ({part})", whole)

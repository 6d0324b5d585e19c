"""Lending formulas as column expressions: instalments, seasoning, payment status, scorecard."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendspark.functions.calendar import periods_between
from lendspark.functions.rounding import half_up_units
from lendspark.schema import LATE, MISSED, ON_TIME, PERIOD_DAYS


def flat_rate_emi(loan_amount: Column, interest_rate: Column, tenure_months: Column) -> Column:
    """Monthly instalment under flat interest, rounded half up to cents, as decimal(12,2).

    ``amount × (1 + rate/100 × tenure/12) / tenure``.  With the rate in basis
    points ``bp`` this is ``amount × (120000 + bp × tenure) / (120000 × tenure)``
    rupees, which is rounded once, exactly.  NULL when the tenure is not positive.
    """
    bp = (interest_rate * F.lit(100)).cast("decimal(38,0)")
    tenure = tenure_months.cast("decimal(38,0)")
    num = loan_amount.cast("decimal(38,0)") * (F.lit(120000) + bp * tenure) * F.lit(100)
    den = F.lit(120000) * tenure
    cents = half_up_units(num, den, 0)
    return F.when(tenure_months > 0, (cents / F.lit(100)).cast("decimal(12,2)"))


def monthly_cost(loan_amount: Column, emi_amount: Column, tenure_months: Column, steps: int = 12) -> Column:
    """``ln(1 + r)`` for the monthly rate ``r`` at which all instalments are worth the principal today.

    With ``x = ln(1 + r)`` the instalments of 1 are worth ``g(x)``, the sum of
    ``exp(-k x)`` over all months ``k``.  ``ln g`` is convex and falls, so Newton's
    method on it closes in from the left without overshooting; it starts where
    the mean month alone would give the worth, and doubles its digits each step.
    NULL when the amount, the instalment or the tenure is not positive.
    """
    months = tenure_months.cast("double")
    worth = loan_amount.cast("double") / F.nullif(emi_amount.cast("double"), F.lit(0.0))

    def step(x: Column, _: Column) -> Column:
        flat = F.abs(x) < 1e-9
        value = F.when(flat, months * (1 - x * (months + 1) / 2)).otherwise(F.expm1(-months * x) / -F.expm1(x))
        slope = F.when(flat, -(months + 1) / 2).otherwise(months / F.expm1(months * x) + 1 / F.expm1(-x))
        return x - F.log(value / worth) / slope

    found = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), 2 * F.log(months / worth) / (months + 1), step)
    return F.when((loan_amount > 0) & (emi_amount > 0) & (tenure_months > 0), found)


def months_elapsed(disbursed_date: Column, tenure_months: Column, as_of, period_days: int = PERIOD_DAYS) -> Column:
    """Thirty-day periods run by ``as_of``: ``max(1, min(tenure, floor(days / 30)))``."""
    periods = periods_between(disbursed_date, as_of, period_days)
    return F.greatest(F.lit(1), F.least(tenure_months, periods)).cast("int")


def derived_payment_status(due_date: Column, paid_date: Column) -> Column:
    """Status implied by the dates: no paid date is Missed, paid after due is Late, else On-Time."""
    return (
        F.when(paid_date.isNull(), F.lit(MISSED))
        .when(paid_date > due_date, F.lit(LATE))
        .otherwise(F.lit(ON_TIME))
    )


def derived_days_late(due_date: Column, paid_date: Column) -> Column:
    """Days late implied by the dates: NULL when missed, the day difference when late, else 0."""
    return (
        F.when(paid_date.isNull(), F.lit(None).cast("int"))
        .when(paid_date > due_date, F.datediff(paid_date, due_date))
        .otherwise(F.lit(0))
        .cast("int")
    )


def _d(x) -> Column:
    return F.lit(Decimal(str(x)))


@dataclass(frozen=True)
class Scorecard:
    """Rule-based default scorecard; every weight is an exact decimal.

    Steps are applied in this order: base, leverage step, credit-score step,
    category multiplier (applies to the three steps before it), tenure and age
    add-ons, employment add-on, clamp.
    """

    base: Decimal = Decimal("0.06")
    # (ratio edge, add-on): the first edge strictly exceeded applies.
    leverage_steps: tuple = ((8, Decimal("0.18")), (5, Decimal("0.10")), (3, Decimal("0.05")))
    # (score edge, add-on): the first edge the score is strictly below applies.
    low_score_steps: tuple = ((600, Decimal("0.15")), (700, Decimal("0.06")))
    # (score edge, add-on): applies when the score is strictly above it and no low step did.
    high_score_steps: tuple = ((800, Decimal("-0.05")),)
    # Product risk multipliers, by exact category label.
    category_weights: tuple = (
        ("Home", Decimal("0.5")),
        ("Education", Decimal("0.6")),
        ("Auto", Decimal("0.9")),
        ("Business", Decimal("1.1")),
        ("Personal", Decimal("1.3")),
    )
    long_tenure_months: int = 60
    long_tenure_add: Decimal = Decimal("0.03")
    young_age: int = 28
    young_age_add: Decimal = Decimal("0.04")
    employment_adds: tuple = (("Business Owner", Decimal("0.03")), ("Salaried", Decimal("-0.02")))
    floor: Decimal = Decimal("0.01")
    cap: Decimal = Decimal("0.85")

    def probability(
        self,
        loan_amount: Column,
        monthly_income: Column,
        credit_score: Column,
        loan_category: Column,
        tenure_months: Column,
        age: Column,
        employment_type: Column,
    ) -> Column:
        """Default probability as an exact decimal; NULL for an unknown category or a missing score."""
        annual = F.greatest(monthly_income.cast("decimal(38,0)") * 12, F.lit(1).cast("decimal(38,0)"))
        amount = loan_amount.cast("decimal(38,0)")
        lev = None
        for edge, add in self.leverage_steps:
            cond = amount > annual * F.lit(edge)
            lev = F.when(cond, _d(add)) if lev is None else lev.when(cond, _d(add))
        lev = lev.otherwise(_d(0))
        score = None
        for edge, add in self.low_score_steps:
            cond = credit_score < F.lit(edge)
            score = F.when(cond, _d(add)) if score is None else score.when(cond, _d(add))
        for edge, add in self.high_score_steps:
            score = score.when(credit_score > F.lit(edge), _d(add))
        score = score.otherwise(_d(0))
        weights = F.create_map(*[x for k, w in self.category_weights for x in (F.lit(k), _d(w))])
        weight = F.try_element_at(weights, loan_category)
        p = (_d(self.base) + lev + score) * weight
        p = p + F.when(tenure_months >= self.long_tenure_months, _d(self.long_tenure_add)).otherwise(_d(0))
        p = p + F.when(age < self.young_age, _d(self.young_age_add)).otherwise(_d(0))
        emp = None
        for label, add in self.employment_adds:
            cond = employment_type == F.lit(label)
            emp = F.when(cond, _d(add)) if emp is None else emp.when(cond, _d(add))
        p = p + emp.otherwise(_d(0))
        clamped = F.when(p < _d(self.floor), _d(self.floor)).when(p > _d(self.cap), _d(self.cap)).otherwise(p)
        known = weight.isNotNull() & credit_score.isNotNull()
        return F.when(known, clamped)


DEFAULT_SCORECARD = Scorecard()

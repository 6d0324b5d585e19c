"""Booking of parked payments: each to at most one open instalment, the closest fits first."""

from __future__ import annotations

from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.plans.statements import cells_nearby, paid_records, parked_and_open
from lendspark.schema import DEFAULT_AS_OF
from lendspark.session import ensure_checkpoint_dir

PAYMENT, INSTALMENT = ["day", "cents"], ["open_day", "open_cents"]


def suspense_assignment(
    loans: DataFrame, payments: DataFrame, as_of=DEFAULT_AS_OF, max_days: int = 15, max_difference: Decimal = Decimal("1.00")
) -> DataFrame:
    """Book payments from the suspense account to open instalments, one to one.

    Fitting pairs have one order: smaller difference in amount, fewer days apart,
    then payment and instalment by their ids.  A pair is booked unless its payment
    or its instalment belongs to a pair that was booked before it.

    Going through all pairs in turn would take one task and all pairs.  Instead,
    payments and instalments of equal date and amount form cells, and in each
    round every cell looks for the nearest cells that still have something left.
    Where a cell and its nearest ones look only at each other, no other pair can
    come first, so they are booked at once, in order of their ids.  Where choices
    form longer chains, only the first payment and the first instalment are
    booked if they choose each other.  The first pair of all always does, so
    each round books something, and in practice a few rounds settle the book.

    The larger the book, the more instalments lie within ``max_difference`` of a
    payment.  So that pairs don't outgrow the book, small differences are settled
    first where it is dense, and only what they leave meets over larger ones.
    """
    ensure_checkpoint_dir(loans.sparkSession)
    records = paid_records(payments).persist(StorageLevel.DISK_ONLY)
    parked, instalments = (side.drop("due_date", "emi_amount").checkpoint() for side in parked_and_open(loans, records, as_of))
    records.unpersist()
    instalments = instalments.withColumnsRenamed({"day": "open_day", "cents": "open_cents"})

    booked, settled, widest = None, -1, int(max_difference * 100)
    while settled < widest:
        if booked is not None:
            parked, instalments = _without(parked, instalments, booked)
        settled = min(widest, max(2 * settled + 1, _sparse_reach(parked, instalments, max_days, widest)))
        pairs = _pairs_within(parked, instalments, max_days, settled)
        booked = pairs if booked is None else booked.unionAll(pairs)
    return booked.select(
        "emi_id",
        "loan_id",
        "month_number",
        ((F.col("cents") - F.col("open_cents")) / F.lit(Decimal(100))).cast("decimal(12,2)").alias("amount_difference"),
        (F.col("day") - F.col("open_day")).alias("days_difference"),
    )


def _without(parked: DataFrame, instalments: DataFrame, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is left once ``pairs`` are booked."""
    return (
        parked.join(pairs.select("emi_id"), "emi_id", "left_anti").checkpoint(),
        instalments.join(pairs.select("loan_id", "month_number"), ["loan_id", "month_number"], "left_anti").checkpoint(),
    )


def _sparse_reach(parked: DataFrame, instalments: DataFrame, max_days: int, widest: int) -> int:
    """The difference in cents up to which a payment fits about one instalment, by how many there are in its surroundings."""
    days, cents = 2 * max_days + 1, 100 * (2 * widest + 1)

    def counted(rows: DataFrame, place: list[str], name: str) -> DataFrame:
        around = [F.floor(F.col(c) / width).alias(k) for c, width, k in zip(place, (days, cents), ("days", "cents"), strict=True)]
        return rows.groupBy(*around).agg(F.count(F.lit(1)).alias(name))

    both = counted(parked, PAYMENT, "payments").join(counted(instalments, INSTALMENT, "instalments"), ["days", "cents"])
    found = both.agg(F.sum("payments").alias("payments"), F.sum(F.col("payments").cast("double") * F.col("instalments")).alias("pairs")).first()
    return min(widest, int((cents * found.payments / found.pairs - 1) / 2)) if found.pairs else widest


def _pairs_within(parked: DataFrame, instalments: DataFrame, max_days: int, max_cents: int) -> DataFrame:
    """Book what fits with a difference of at most ``max_cents``."""
    near = cells_nearby(*_cells(parked, instalments), max_days, max_cents)
    apart = F.struct(F.abs(F.col("cents") - F.col("open_cents")).alias("cents"), F.abs(F.col("day") - F.col("open_day")).alias("days"))
    near = near.withColumn("apart", apart).checkpoint()
    # What lies near nothing is out from the start.
    parked, instalments = parked.join(near, PAYMENT, "left_semi").checkpoint(), instalments.join(near, INSTALMENT, "left_semi").checkpoint()
    booked = None
    while True:
        pairs = _certain_pairs(parked, instalments, near).checkpoint()
        booked = pairs if booked is None else booked.unionAll(pairs)
        if pairs.isEmpty():
            return booked
        parked, instalments = _without(parked, instalments, pairs)
        cells, open_cells = _cells(parked, instalments)
        near = near.select(*PAYMENT, *INSTALMENT, "apart").join(cells, PAYMENT).join(open_cells, INSTALMENT).checkpoint()


def _cells(parked: DataFrame, instalments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cells of payments and of instalments, each with its first one."""
    return (
        parked.groupBy(*PAYMENT).agg(F.min("emi_id").alias("first_payment")),
        instalments.groupBy(*INSTALMENT).agg(F.min(F.struct("loan_id", "month_number")).alias("first_instalment")),
    )


def _certain_pairs(parked: DataFrame, instalments: DataFrame, near: DataFrame) -> DataFrame:
    """Pairs that no other pair of what is left can prevent."""
    payment, instalment = Window.partitionBy(*PAYMENT), Window.partitionBy(*INSTALMENT)

    def times(condition: str, side: Window) -> Column:
        return F.count_if(F.expr(condition)).over(side)

    # All that needs the links of a payment cell together comes first, so that they are shuffled once for it.
    links = near.withColumn("chosen", F.col("apart") == F.min("apart").over(payment))
    wanted = F.min(F.when(F.col("chosen"), F.col("first_instalment"))).over(payment)
    links = links.withColumns({"choices": times("chosen", payment), "wanted": F.col("first_instalment") == wanted})
    links = links.withColumn("choosing", F.col("apart") == F.min("apart").over(instalment))
    wanting = F.min(F.when(F.col("choosing"), F.col("first_payment"))).over(instalment)
    links = links.withColumns({"choosers": times("choosing", instalment), "wanting": F.col("first_payment") == wanting})
    # A payment cell whose choices all choose it alone is the middle of a star, and so is an instalment cell.
    links = links.withColumn("instalment_star", times("chosen AND choosing AND choices = 1", instalment) == F.col("choosers"))
    links = links.where("chosen AND choosing").withColumn("payment_star", times("choosers = 1", payment) == F.col("choices"))
    links = links.withColumn(
        "star",
        F.when(F.col("payment_star"), F.struct(F.lit(0).alias("side"), F.col("day").alias("day"), F.col("cents").alias("cents"))).when(
            F.col("instalment_star"), F.struct(F.lit(1).alias("side"), F.col("open_day").alias("day"), F.col("open_cents").alias("cents"))
        ),
    ).checkpoint()
    stars = links.where("star IS NOT NULL")
    left = parked.join(stars.select(*PAYMENT, "star").distinct(), PAYMENT).withColumn("place", F.row_number().over(Window.partitionBy("star").orderBy("emi_id")))
    right = instalments.join(stars.select(*INSTALMENT, "star").distinct(), INSTALMENT)
    right = right.withColumn("place", F.row_number().over(Window.partitionBy("star").orderBy("loan_id", "month_number")))

    firsts = links.where("star IS NULL AND wanted AND wanting").select(
        F.col("first_payment").alias("emi_id"), "first_instalment.loan_id", "first_instalment.month_number"
    )
    chained = firsts.join(parked, "emi_id").join(instalments, ["loan_id", "month_number"])
    columns = ["emi_id", "loan_id", "month_number", *PAYMENT, *INSTALMENT]
    return left.join(right, ["star", "place"]).select(*columns).unionAll(chained.select(*columns))

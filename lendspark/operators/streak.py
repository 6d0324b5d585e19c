"""The decaying missed-instalment streak, as a distributed scan.

Per loan, in instalment order, the streak starts at 0, rises by 1 on a miss
and otherwise falls by 1 to a floor of 0.  That recurrence,
``s_i = max(0, s_{i-1} + x_i)`` with ``x = +1`` for a miss and ``-1`` otherwise,
has the closed form ``s_i = S_i - min(0, min_{k<=i} S_k)`` where ``S`` is the
running sum of ``x``.  Running sums and running minima are ordinary window
aggregates, so no row passes through Python.

A single key may be very large (the suspense account collects about a tenth
of the feed, and nothing bounds it).  ``split_hot_keys=True`` therefore runs
the scan in range blocks: the rows are range-partitioned on the full sort key,
so a hot key spreads over many blocks, and the block ids are fixed in a
reliable checkpoint; each block is scanned locally, the per-block totals and
minima (a small table) are combined across blocks, and the block offsets are
joined back.  Every task holds at most one block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.schema import MISSED
from lendspark.session import ensure_checkpoint_dir

_UNB = Window.unboundedPreceding
# Helper columns of the scan, dropped from its output.
_INTERNAL = ("_x", "_s", "_m", "_me", "_blk", "_ls", "_lm", "_lme", "_off", "_pmin")


def miss_step(status: Column) -> Column:
    """+1 for a missed record, -1 for any other record."""
    return F.when(status == F.lit(MISSED), F.lit(1)).otherwise(F.lit(-1))


def decaying_streak(
    records: DataFrame,
    key: str = "loan_id",
    order: Sequence[str] = ("month_number", "emi_id"),
    status_col: str = "payment_status",
    split_hot_keys: bool = False,
    blocks: int | None = None,
) -> DataFrame:
    """Add ``missed_streak`` (after each record) and ``prior_streak`` (before it), both int."""
    x = records.withColumn("_x", miss_step(F.col(status_col)))
    if not split_hot_keys:
        w = Window.partitionBy(key).orderBy(*order)
        x = x.withColumn("_s", F.sum("_x").over(w.rowsBetween(_UNB, 0)))
        x = x.withColumn("_m", F.min("_s").over(w.rowsBetween(_UNB, 0)))
        x = x.withColumn("_me", F.min("_s").over(w.rowsBetween(_UNB, -1)))
        s, m, me = F.col("_s"), F.col("_m"), F.col("_me")
    else:
        spark = records.sparkSession
        n = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
        ensure_checkpoint_dir(spark)
        # Range bounds come from sampling, so block ids are fixed once, in a reliable checkpoint,
        # before the blocks and their summaries are joined back together.
        ranged = x.repartitionByRange(n, key, *order).withColumn("_blk", F.spark_partition_id()).checkpoint(eager=True)
        wl = Window.partitionBy(key, "_blk").orderBy(*order)
        local = ranged.withColumn("_ls", F.sum("_x").over(wl.rowsBetween(_UNB, 0)))
        local = local.withColumn("_lm", F.min("_ls").over(wl.rowsBetween(_UNB, 0)))
        local = local.withColumn("_lme", F.min("_ls").over(wl.rowsBetween(_UNB, -1)))
        per_block = local.groupBy(key, "_blk").agg(F.sum("_x").alias("_bsum"), F.min("_ls").alias("_bmin"))
        wb = Window.partitionBy(key).orderBy("_blk").rowsBetween(_UNB, -1)
        per_block = per_block.withColumn("_off", F.coalesce(F.sum("_bsum").over(wb), F.lit(0)))
        per_block = per_block.withColumn("_bmin_abs", F.col("_off") + F.col("_bmin"))
        per_block = per_block.withColumn("_pmin", F.min("_bmin_abs").over(wb))
        x = local.join(per_block.select(key, "_blk", "_off", "_pmin"), [key, "_blk"])
        s = F.col("_off") + F.col("_ls")
        m = F.least(F.col("_pmin"), F.col("_off") + F.col("_lm"))
        me = F.least(F.col("_pmin"), F.col("_off") + F.col("_lme"))
    zero = F.lit(0)
    out = x.withColumn("missed_streak", (s - F.least(zero, m)).cast("int"))
    out = out.withColumn("prior_streak", ((s - F.col("_x")) - F.least(zero, F.coalesce(me, zero))).cast("int"))
    return out.drop(*_INTERNAL)


def last_record_streak(
    records: DataFrame,
    key: str = "loan_id",
    order: Sequence[str] = ("month_number", "emi_id"),
    extra: Sequence[str] = (),
    split_hot_keys: bool = False,
) -> DataFrame:
    """Per key: the streak after its last record in ``order``, with that record's ``extra`` columns.

    Computed as a grouped ``max`` over a struct led by the order columns, which
    combines map-side instead of sorting each group again.
    """
    streaks = decaying_streak(records, key, order, split_hot_keys=split_hot_keys)
    last = streaks.groupBy(key).agg(F.max(F.struct(*order, "missed_streak", *extra)).alias("_last"))
    cols = [F.col(key)] + [F.col("_last")[c].alias(c) for c in (*order, "missed_streak", *extra)]
    return last.select(*cols)

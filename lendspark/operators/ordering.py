"""Positions in a global order and equal-size tiles, without a single-partition window.

``ntile(k) OVER (ORDER BY …)`` with no ``PARTITION BY`` moves every row to one
task.  Here the rows are range-partitioned on the sort key instead, so the
sample-based bounds spread even a hot sort value (many equal scores) across
tasks, and each row's global position is its offset within its partition plus
the number of rows in earlier partitions.  The numbered rows are checkpointed
once, because sampled bounds differ between two evaluations of the same plan.  The per-partition counts form a
table with one row per partition, so broadcasting it is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.session import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative longs."""
    return ((a - a % b) / b).cast("long")


def tile_of_position(position: Column, total: Column, tiles: int) -> Column:
    """The ``ntile(tiles)`` value of 1-based ``position`` among ``total`` rows.

    Tiles differ in size by at most one and the first ``total mod tiles`` are
    the larger ones, exactly as SQL ``NTILE`` assigns them.
    """
    k = F.lit(tiles).cast("long")
    q = _floor_div(total, k)
    m = total % k
    big = m * (q + 1)
    r = position - 1
    head = _floor_div(r, q + 1) + 1
    tail = m + _floor_div(r - big, F.greatest(q, F.lit(1).cast("long"))) + 1
    return F.when(position <= big, head).otherwise(tail).cast("int")


def global_positions(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """Add ``position`` (1-based, in ``order``) and ``total`` (row count) to every row.

    ``order`` must be a total order over the rows (end it with a unique key)
    so that positions are reproducible when a task is retried.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    # Range bounds come from sampling; the ids are fixed once, in a reliable checkpoint,
    # so the per-partition counts and the rows they are joined back to agree.
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftrightunsigned(F.col("_mid"), 33))
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        F.sum("_n").over(Window.partitionBy()).alias("total"),
    )
    out = ranged.join(F.broadcast(offsets), "_part")
    out = out.withColumn("position", F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1)
    return out.drop("_mid", "_part", "_off")


def assign_tiles(df: DataFrame, order: Sequence[Column], tiles: int, name: str = "tile") -> DataFrame:
    """Add ``name``: the equal-size tile of each row in ``order``, plus ``position`` and ``total``."""
    ranked = global_positions(df, order)
    return ranked.withColumn(name, tile_of_position(F.col("position"), F.col("total"), tiles))

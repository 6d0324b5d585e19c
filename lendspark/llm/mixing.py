"""Mixing the sources of a corpus to target weights, by Sainte-Laguë apportionment of equal blocks of words."""

from __future__ import annotations

import heapq
import uuid
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm.text import read_table
from lendspark.session import ensure_checkpoint_dir

MOST_REPEATS = 3
# Rows and words that one shard of a source holds on average; it is sorted as a whole.
SHARD_ROWS, SHARD_WORDS = 1 << 12, 1 << 24


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def target_sizes(sizes: Sequence[int], weights: Sequence[float], share: float = 1.0, repeats: int = MOST_REPEATS) -> np.ndarray:
    """Words to take from each source: the total times ``share``, divided by weight.

    No source gives more than ``repeats`` times what it has; what it can't give
    is divided among the others, again by weight, until none is above.
    """
    sizes, weights = np.asarray(sizes, dtype=np.float64), np.asarray(weights, dtype=np.float64)
    most, targets = repeats * sizes, np.zeros(len(sizes))
    free, rest = np.ones(len(sizes), dtype=bool), share * sizes.sum()
    while free.any() and weights[free].sum() > 0:
        targets[free] = rest * weights[free] / weights[free].sum()
        above = free & (targets > most)
        if not above.any():
            break
        targets[above] = most[above]
        rest -= most[above].sum()
        free &= ~above
    return targets


def highest_quotients(votes: Sequence[float], seats: int, most: Sequence[int]) -> np.ndarray:
    """Seats by Sainte-Laguë: each goes to the highest ``votes / (2 * seats so far + 1)``.

    No one gets more than ``most`` seats.  A common divisor is searched first, which
    gives all but the last few seats at once; equal quotients go to the first in order.
    """
    votes, most = np.asarray(votes, dtype=np.float64), np.where(np.asarray(votes) > 0, most, 0).astype(np.int64)
    seats = min(int(seats), int(most.sum()))

    def given(divisor: float) -> np.ndarray:
        return np.minimum(np.ceil(votes / divisor - 0.5), most).astype(np.int64)

    if not seats:
        return np.zeros(len(votes), dtype=np.int64)
    # With the larger divisor no seat is given, with the smaller one every seat there is.
    high, low = 2 * votes.max() + 1, votes[votes > 0].min() / (most.max() + 1)
    for _ in range(200):
        middle = (high * low) ** 0.5
        if not low < middle < high:
            break
        high, low = (middle, low) if given(middle).sum() <= seats else (high, middle)
    held = given(high)
    queue = [(-votes[i] / (2 * held[i] + 1), i) for i in np.flatnonzero(held < most)]
    heapq.heapify(queue)
    for _ in range(seats - int(held.sum())):
        _, i = heapq.heappop(queue)
        held[i] += 1
        if held[i] < most[i]:
            heapq.heappush(queue, (-votes[i] / (2 * held[i] + 1), i))
    return held


def mixed_documents(
    docs: DataFrame,
    weights: Sequence[float] | dict[str | None, float],
    share: float = 1.0,
    repeats: int = MOST_REPEATS,
    block: int = 64,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    ``weights`` gives the weight of each source by name, or is dealt out in turn to
    the sources in code point order, null last.  ``target_sizes`` turns weights into
    words.  These are handed out as blocks of ``block`` words: first to the sources,
    then to the shards of each source, both times by highest quotients.  A shard
    holds its documents in an order drawn by ``seed``, takes all of its blocks as
    often as its quota allows, and spreads the rest of the quota evenly over them.
    So a source meets its target to within ``repeats`` blocks a shard.

    Returns the id, source, ``size`` in words, ``source_size``, ``target`` of the source
    and ``taken``; one row for each row of ``docs``.  Null and empty texts have no
    words, a source without words or weight gives none, an empty table gives an
    empty result, and other columns are ignored.  The same rows and seed always
    give the same mix.  A source of any size is split into shards; only the list
    of sources, which a mix has to name anyway, passes through the driver.
    """
    spark = docs.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/mix-{uuid.uuid4().hex}"
    rows = docs.select(docs[id_column].alias("id"), docs[source_column].alias("source"), word_count(docs[text_column]).alias("size"))
    rows.write.parquet(path)  # the texts are read once
    rows = spark.read.parquet(path)

    sources = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("documents")).collect()
    sources.sort(key=lambda row: (row["source"] is None, row["source"]))
    if isinstance(weights, dict):
        weighed = [weights.get(row["source"], 0) for row in sources]
    else:
        weighed = [weights[i % len(weights)] for i in range(len(sources))]
    sizes = [row["size"] for row in sources]
    targets = target_sizes(sizes, weighed, share, repeats)
    # A shard may end in a short block, so a source can have more blocks than size / block.
    shards = [1 + row["size"] // SHARD_WORDS + row["documents"] // SHARD_ROWS for row in sources]
    most = [repeats * (-(-size // block) + count) for size, count in zip(sizes, shards, strict=True)]
    quotas = highest_quotients(targets, round(targets.sum() / block), most)
    table = [
        (row["source"], row["size"], float(target), int(quota), count)
        for row, target, quota, count in zip(sources, targets, quotas, shards, strict=True)
    ]
    plan = spark.createDataFrame(table, "name string, source_size long, target double, quota long, shards long")

    order = F.xxhash64(F.lit(seed), "id")
    rows = rows.join(plan, rows["source"].eqNullSafe(plan["name"])).withColumn("shard", F.pmod(F.xxhash64(F.lit(seed + 1), "id"), "shards"))

    def divide(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("shard")
        blocks = -(-group["words"] // block)
        group["seats"] = highest_quotients(group["words"], group["quota"].iloc[0], repeats * blocks)
        return group[["name", "shard", "words", "seats"]]

    words = rows.groupBy("name", "shard", "quota").agg(F.sum("size").alias("words"))
    seats = words.groupBy("name").applyInPandas(divide, "name string, shard long, words long, seats long")
    seats = seats.select(F.col("name").alias("of"), F.col("shard").alias("part"), "words", "seats")
    rows = rows.join(seats, rows["name"].eqNullSafe(seats["of"]) & (rows["shard"] == seats["part"]))

    return (
        rows.withColumn("order", order)
        .withColumn("end", F.expr("sum(size) OVER (PARTITION BY name, shard ORDER BY order, id, size ROWS UNBOUNDED PRECEDING)"))
        .withColumn("blocks", F.greatest(F.ceil(F.col("words") / block), F.lit(1)))
        .withColumn("extra", F.col("seats") % F.col("blocks"))
        .withColumn("phase", F.pmod(F.xxhash64(F.lit(seed), "name", "shard"), "blocks"))
        .select(
            F.col("id").alias(id_column),
            F.col("source").alias(source_column),
            "size",
            "source_size",
            "target",
            (F.expr("seats div blocks") * F.col("size") + _chosen("end", block) - _chosen("end - size", block)).alias("taken"),
        )
    )


def _chosen(place: str, block: int) -> Column:
    """Words before a place of a shard that lie in its ``extra`` blocks, which are spread evenly from ``phase`` on."""
    before = f"((({place}) div {block}) * extra + phase) div blocks"
    through = f"((({place}) div {block} + 1) * extra + phase) div blocks"
    return F.expr(f"{before} * {block} + ({through} - {before}) * (({place}) % {block})")


def mixed_sources(spark: SparkSession, location: str) -> DataFrame:
    """All documents, mixed with weights of 1, 2 and 3 in turn for their sources."""
    return mixed_documents(read_table(spark, location, "documents"), (1, 2, 3))

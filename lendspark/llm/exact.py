"""Exact duplicate texts by a tree merge of digest runs, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm.text import read_table
from lendspark.session import ensure_checkpoint_dir

BLANKS = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256, in hex, of a text with every stretch of white space turned into one space; null is empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ").cast("binary"), 256)


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", fan_in: int = 16, rounds: int = 2) -> DataFrame:
    """For each row, which row stays of those with an equal text.

    The rows are dealt into ``fan_in ** rounds`` runs by their id.  Each run is
    reduced to one entry for a digest, holding its smallest id and its number
    of rows.  In every further round ``fan_in`` neighbouring runs merge into
    one, until a single entry for each digest is left.  The result then goes
    back down the same tree.  So no step has more than ``fan_in`` entries for
    a key besides those that Spark combines before the shuffle, even if a
    third of all rows are copies of one text.

    Texts compare by digest and length after white space is levelled; a null
    text is an empty one.  A row without an id stays only if no equal text has
    one.  When rows share both id and text, ``kept`` is true for one of them.
    Returns doc_id, keep_id, group_size, kept and text_sha256; other columns
    of ``docs`` are ignored, and an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.regexp_replace(F.coalesce(docs[text_column], F.lit("")), BLANKS, " ")
    leaves = docs.select(
        docs[id_column].alias("doc_id"),
        F.sha2(text.cast("binary"), 256).alias("text_sha256"),
        F.octet_length(text).alias("size"),
        F.monotonically_increasing_id().alias("row"),
    )
    # Written once: the row numbers must not change between the way up and the way down.
    leaves = leaves.withColumn("run", F.pmod(F.xxhash64("doc_id", "row"), F.lit(fan_in**rounds))).checkpoint()

    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    level = leaves.groupBy("text_sha256", "size", "run").agg(F.min(first).alias("first"), F.count("*").alias("rows"))
    levels = [level]
    for _ in range(rounds):
        level = (
            level.withColumn("run", F.floor(F.col("run") / fan_in))
            .groupBy("text_sha256", "size", "run")
            .agg(F.min("first").alias("first"), F.sum("rows").alias("rows"))
        )
        levels.append(level)

    found = levels.pop()
    keys = ["text_sha256", "size", "run"]
    for below in reversed(levels):
        wide = below.select("text_sha256", "size", F.floor(F.col("run") / fan_in).alias("run"), F.col("run").alias("child"))
        found = wide.join(found, keys).select("text_sha256", "size", F.col("child").alias("run"), "first", "rows")
    return leaves.join(found, keys).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        F.col("rows").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the later copies of equal texts; all columns stay as they are."""
    found = exact_duplicates(docs, id_column, text_column).where("kept")
    keys = found.select(F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_digest"))
    return (
        docs.withColumn("_digest", text_digest(docs[text_column]))
        .join(keys, F.col(id_column).eqNullSafe(F.col("_kept_id")) & (F.col("_digest") == F.col("_kept_digest")))
        .dropDuplicates(["_kept_id", "_kept_digest"])
        .drop("_digest", "_kept_id", "_kept_digest")
    )


def exact_text_groups(spark: SparkSession, location: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_duplicates(read_table(spark, location, "documents"))

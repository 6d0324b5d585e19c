"""Repeated runs of lines, found by prefix doubling over the line sequences of all texts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm.text import IS_BLANK, read_table, slices, utf8
from lendspark.session import ensure_checkpoint_dir

MIN_LINES = 3
# Shorter runs go, too, if they have this many words.
MIN_WORDS = 50
# The two halves of a 128-bit name, as numbers that Spark can group without sorting.
NAME = ["name", "surname"]


def _line_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the lines of all texts start; an empty text has none, and a last line end starts none."""
    begins = np.zeros(len(data), bool)
    begins[1:] = data[:-1] == 0x0A
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(begins)


def _named_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each line: its place, and a 128-bit hash of it without its line end as its name, and how many words it has."""
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        keys = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc", "mark")]
        for first, last in slices(offsets):
            bounds = offsets[first : last + 1] - offsets[first]
            part = data[offsets[first] : offsets[last]]
            if not len(part):
                continue
            starts = _line_starts(part, bounds)
            ends = np.append(starts[1:], len(part))
            for blank in (0x0A, 0x0D):
                ends -= (ends > starts) & (part[np.maximum(ends - 1, 0)] == blank)
            text = np.searchsorted(bounds, starts, "right") - 1
            at = np.arange(len(starts)) - np.searchsorted(starts, bounds)[text]
            view = memoryview(np.ascontiguousarray(part))
            names = [xxhash.xxh3_128_digest(view[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
            begins = ~IS_BLANK[part]
            begins[1:] &= IS_BLANK[part[:-1]]
            begins[starts] = ~IS_BLANK[part[starts]]
            words = np.add.reduceat(begins, starts, dtype=np.int64)
            columns = [*(k[first + text] for k in keys), at, words, *np.frombuffer(b"".join(names), np.int64).reshape(-1, 2).T]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc", "mark", "at", "words", *NAME])


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Delete the runs that start at the listed lines."""
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        rows = []
        for k, runs in enumerate(batch.column("runs")):
            text = data[offsets[k] : offsets[k + 1]]
            starts = _line_starts(text, np.array([0, len(text)]))
            gone = np.zeros(len(starts) + 1, np.int64)
            if runs.is_valid:
                at, size = (runs.values.field(c).to_numpy() for c in ("at", "size"))
                np.add.at(gone, at, 1)
                np.add.at(gone, at + size, -1)
            gone = np.cumsum(gone[:-1]) > 0
            kept = text[np.repeat(~gone, np.diff(np.append(starts, len(text))))] if len(starts) else text
            edges = int((np.diff(gone, prepend=False) & gone).sum())
            rows.append((len(starts), int(gone.sum()), edges, kept.tobytes().decode()))
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))], ["doc_id", "n_lines", "n_removed", "n_runs", "text"])


def _later_copies(suffixes: DataFrame, size: int) -> DataFrame:
    """The runs of ``size`` lines that have the name of an earlier one."""
    first = suffixes.groupBy(*NAME).agg(F.min(F.struct("doc", "mark", "at")).alias("first"), F.count("*").alias("places")).where("places > 1").checkpoint()
    later = suffixes.join(first, NAME).where(F.struct("doc", "mark", "at") != F.col("first"))
    return later.select("doc", "mark", F.struct("at", F.lit(size).cast("long").alias("size")).alias("run"))


def remove_repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` texts without later copies of runs of at least ``min_lines`` lines or, in one or two lines, ``min_words`` words.

    Every line starts a suffix of its text.  A suffix is first named by its
    first line; each round names it by twice as many lines, from its own name
    and that of the suffix behind those lines, until names stand for
    ``min_lines`` lines.  Suffixes whose name nobody shares drop out on the
    way, so later rounds are small.  Suffixes with one name in the end share a
    prefix of at least that depth.  The first of them, by doc_id and then by
    line, keeps its lines, but for those that a copy overlapping it takes; those of
    all others go.  As every suffix of a
    longer run is treated like this, each later copy goes at its full length.
    Names of one and two lines serve for short runs of many words, such as
    paragraphs that stand on a line of their own.

    Names have 128 bits, so different lines don't share one by chance.  Lines
    compare without the line end.  Null and empty texts have no lines.
    Of rows that repeat id and text, either both keep a run or both lose it.
    Returns doc_id, n_lines, n_removed, n_runs and the text that is left.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(-1)).cast("long").alias("doc"), F.xxhash64("doc_id", "text").alias("mark"), "text")
    suffixes = texts.select("doc", "mark", "text").mapInArrow(_named_lines, "doc long, mark long, at long, words long, name long, surname long").checkpoint()
    size, later = 1, []
    while size < min_lines:
        if size <= 2:
            later.append(_later_copies(suffixes.where(F.col("words") >= min_words), size))
        step = min(size, min_lines - size)
        # Stored counts let Spark split the join where one name is very common.
        shared = suffixes.groupBy(*NAME).count().where("count > 1").select(*NAME).checkpoint()
        suffixes = suffixes.join(shared, NAME)
        # Rows that repeat id and text give each suffix several times; one of them tells what follows.
        behind = suffixes.groupBy("doc", "mark", (F.col("at") - step).alias("at")).agg(*(F.min(c).alias(f"next_{c}") for c in [*NAME, "words"]))
        both = [*NAME, *(f"next_{c}" for c in NAME)]
        names = [F.xxhash64(F.lit(half), *both).alias(half) for half in NAME]
        suffixes = suffixes.join(behind, ["doc", "mark", "at"]).select("doc", "mark", "at", (F.col("words") + F.col("next_words")).alias("words"), *names).checkpoint()
        size += step
    runs = reduce(DataFrame.unionAll, [*later, _later_copies(suffixes, size)]).groupBy("doc", "mark").agg(F.collect_list("run").alias("runs"))
    return (
        texts.join(runs, ["doc", "mark"], "left")
        .select("doc_id", "text", "runs")
        .mapInArrow(_without_lines, "doc_id long, n_lines long, n_removed long, n_runs long, text string")
    )


def documents_without_repeated_lines(spark: SparkSession, location: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one has."""
    return remove_repeated_lines(read_table(spark, location, "documents"))

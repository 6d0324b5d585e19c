"""Find benchmark passages in training documents with suffix arrays over the documents' words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm.text import LOWER, RollingHash, read_table, runs, slices, utf8
from lendspark.session import ensure_checkpoint_dir

WINDOW = 10
# Benchmark text that is sent to the executors at a time; more is searched in further blocks.
BLOCK_BYTES = 32_000_000

# Word characters: digits, letters, and every byte of a character outside ASCII.
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

FOUND = "struct<n_words:bigint,spans:array<struct<start:int,end:int>>,items:array<string>,longest:struct<n_words:int,start:int,item_id:string>>"


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each lower-cased word, and the number of words before each text."""
    starts, ends = runs(_IS_WORD[data], offsets)
    return RollingHash(LOWER[data]).of(starts, ends), np.searchsorted(starts, offsets)


@dataclass
class TestSuffixes:
    """The windows of a block of benchmark items, ready to be looked up in suffix arrays."""

    vocabulary: np.ndarray  # sorted word hashes
    low: np.ndarray  # each distinct window as bytes, and the last byte string that starts with it
    high: np.ndarray
    sizes: np.ndarray  # words in each distinct window
    first: np.ndarray  # where its uses start in the next two
    items: np.ndarray
    places: np.ndarray
    names: list[str | None]

    @classmethod
    def of(cls, names: list[str | None], texts: list[str | None], window: int) -> TestSuffixes:
        data, offsets = utf8(pa.array(texts, pa.large_string()))
        hashes, bounds = word_hashes(data, offsets)
        vocabulary = np.unique(hashes)
        ids = (np.searchsorted(vocabulary, hashes) + 1).astype(np.uint32)
        counts = np.diff(bounds)
        windows = np.where(counts >= window, counts - window + 1, np.minimum(counts, 1))
        items = np.repeat(np.arange(len(counts)), windows)
        places = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        sizes = np.minimum(counts, window)[items]
        rows = _shifted(ids, bounds[items] + places, sizes, window)
        keys, uses = np.unique(_as_keys(rows), return_inverse=True)
        order = np.argsort(uses, kind="stable")
        first = np.searchsorted(uses[order], np.arange(len(keys) + 1))
        one = order[first[:-1]]
        top = rows[one]
        top[np.arange(window) >= sizes[one][:, None]] = np.iinfo(np.uint32).max
        return cls(vocabulary, keys, _as_keys(top), sizes[one], first, items[order], places[order], names)


def _shifted(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, window: int) -> np.ndarray:
    """The words from each start on, filled up with zeros beyond its size."""
    at = starts[:, None] + np.arange(window)
    inside = np.arange(window) < sizes[:, None]
    return np.where(inside, ids[np.where(inside, at, 0)] if len(ids) else 0, 0).astype(np.uint32)


def _as_keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings, which sort like the rows."""
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * rows.shape[1]}").ravel()


def _search(data: np.ndarray, offsets: np.ndarray, tests: TestSuffixes, window: int) -> list[dict]:
    """Look up every test suffix in the suffix array of these texts."""
    hashes, bounds = word_hashes(data, offsets)
    n, texts = len(hashes), len(bounds) - 1
    found = [{"n_words": int(k), "spans": [], "items": [], "longest": None} for k in np.diff(bounds)]
    if not len(tests.low) or not n:
        return found
    at = np.minimum(np.searchsorted(tests.vocabulary, hashes), len(tests.vocabulary) - 1)
    ids = np.where(tests.vocabulary[at] == hashes, at + 1, 0).astype(np.uint32)

    # A suffix can only match where enough words of the benchmark follow one another.
    starts, ends = runs(ids > 0, bounds)
    ahead = np.zeros(n, np.int64)
    lengths = ends - starts
    known = np.repeat(starts, lengths) + np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    ahead[known] = np.repeat(ends, lengths) - known
    suffixes = np.flatnonzero(ahead >= tests.sizes.min())
    if not len(suffixes):
        return found
    keys = _as_keys(_shifted(ids, suffixes, np.minimum(ahead[suffixes], window), window))
    order = np.argsort(keys, kind="stable")
    keys, suffixes = keys[order], suffixes[order]
    low, high = np.searchsorted(keys, tests.low, "left"), np.searchsorted(keys, tests.high, "right")

    hit = np.flatnonzero(high > low)
    if not len(hit):
        return found
    counts = (high - low)[hit]
    which = np.repeat(hit, counts)
    where = suffixes[np.repeat(low[hit], counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)]
    cover = np.zeros(n + 1, np.int64)
    np.add.at(cover, where, 1)
    np.add.at(cover, where + tests.sizes[which], -1)
    starts, ends = runs(np.cumsum(cover[:-1]) > 0, bounds)
    for text, start, end in zip(np.searchsorted(bounds, starts, "right") - 1, starts, ends, strict=True):
        found[text]["spans"].append({"start": int(start - bounds[text]), "end": int(end - bounds[text])})

    # Matches of one item that go on from word to word join into its longest verbatim matches.
    uses = np.diff(tests.first)[which]
    use = np.repeat(tests.first[:-1][which], uses) + np.arange(uses.sum()) - np.repeat(np.cumsum(uses) - uses, uses)
    item, place = tests.items[use], tests.places[use]
    where, size = np.repeat(where, uses), np.repeat(tests.sizes[which], uses)
    text = np.searchsorted(bounds, where, "right") - 1
    order = np.lexsort((where, where - place, item, text))
    item, place, where, size, text = (x[order] for x in (item, place, where, size, text))
    new = np.ones(len(where), bool)
    new[1:] = (item[1:] != item[:-1]) | (text[1:] != text[:-1]) | (where[1:] != where[:-1] + 1) | (place[1:] != place[:-1] + 1)
    begins = np.flatnonzero(new)
    lasts = np.append(begins[1:], len(new)) - 1
    matches = pd.DataFrame({"text": text[begins], "item": item[begins], "start": where[begins], "n": where[lasts] + size[lasts] - where[begins]})
    for k, group in matches.groupby("text"):
        named = {tests.names[i] for i in group["item"].unique()} - {None}
        best = group.sort_values(["n", "start", "item"], ascending=[False, True, True]).iloc[0]
        found[k]["items"] = sorted(named)
        found[k]["longest"] = {"n_words": int(best["n"]), "start": int(best["start"] - bounds[k]), "item_id": tests.names[int(best["item"])]}
    assert len(found) == texts
    return found


def _merge(old: dict | None, new: dict) -> dict:
    """What two blocks of the benchmark found in one text."""
    if old is None:
        return new
    spans: list[dict] = []
    for span in sorted(old["spans"] + new["spans"], key=lambda s: s["start"]):
        if spans and span["start"] <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], span["end"])
        else:
            spans.append(dict(span))
    longest = max((x["longest"] for x in (old, new) if x["longest"]), key=lambda x: x["n_words"], default=None)
    return {"n_words": new["n_words"], "spans": spans, "items": sorted({*old["items"], *new["items"]}), "longest": longest}


def _searcher(tests, window: int):
    """A column function that adds what one block of the benchmark finds to what earlier blocks found."""

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        out: list[dict] = []
        for first, last in slices(offsets):
            part = offsets[first : last + 1]
            out += _search(data[part[0] : part[-1]], part - part[0], tests.value, window)
        if earlier.null_count < len(earlier):
            out = [_merge(old, new) for old, new in zip(earlier.to_pylist(), out, strict=True)]
        return pa.array(out, _ARROW_FOUND)

    return search


_ARROW_FOUND = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        ("items", pa.list_(pa.string())),
        ("longest", pa.struct([("n_words", pa.int32()), ("start", pa.int32()), ("item_id", pa.string())])),
    ]
)


def add_benchmark_matches(docs: DataFrame, benchmark: DataFrame, into: str, text_column: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a column ``into`` telling which benchmark items each text quotes, and where.

    Every batch of documents is a shard with its own suffix array over words
    (lower-cased A-Z; digits, letters and all characters outside ASCII).  Each
    suffix of each benchmark item is looked up in it by binary search on its
    next ``window`` words; an item with fewer words is looked up whole.  The
    column holds the number of words, the word spans that lie in any match,
    the ids of the matching items in order, and the longest verbatim match.

    The benchmark goes to the executors in blocks of about ``block_bytes``, one
    after the other, so its size has no limit.  Null and empty texts have no
    words and match nothing, in documents as in the benchmark; items with a
    null id count as matches but can't be named.
    """
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // block_bytes))
    spark = docs.sparkSession
    found = docs.withColumn(into, F.lit(None).cast(FOUND))
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select(F.col("item_id").cast("string"), "text").collect()
        tests = spark.sparkContext.broadcast(TestSuffixes.of([r[0] for r in rows], [r[1] for r in rows], window))
        if block:
            ensure_checkpoint_dir(spark)
            found = found.checkpoint()
        found = found.withColumn(into, _searcher(tests, window)(F.col(text_column), F.col(into)))
    return found


def hit_words(found: Column) -> Column:
    """The number of words of a text that lie in any benchmark match."""
    return F.aggregate(found["spans"], F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, those inside benchmark matches, and the items it quotes."""
    found = add_benchmark_matches(docs.select("doc_id", "text"), benchmark, "found").select("doc_id", "found")
    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        hit_words(F.col("found")).alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("found.spans") > 0).alias("contaminated"),
        F.col("found.longest").alias("longest_match"),
    )


def drop_benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that quote a benchmark item; all columns stay as they are."""
    return add_benchmark_matches(docs, benchmark, "_found").where(F.size("_found.spans") == 0).drop("_found")


def contaminated_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document with the benchmark passages found in it."""
    return benchmark_leaks(read_table(spark, location, "documents"), read_table(spark, location, "benchmark"))

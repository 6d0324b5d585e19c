"""Repeated byte strings: the deep intervals of the corpus's common-prefix tree, found through sampled suffixes."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm.text import SLICE_BYTES, RollingHash, read_table, slices, sliding_minimum, utf8
from lendspark.session import ensure_checkpoint_dir

LENGTH = 400
# Bytes of stretch lists sent to all executors at most, at 40 a stretch; longer lists are joined by a shuffle.
BROADCAST_BYTES = 40_000_000
# Different stretches with one anchor that a task compares at most; more are compared suffix by suffix in a shuffle.
TASK_ROWS = 20_000
_PLACE = np.uint64((1 << 30) - 1)


def sampled_suffixes(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Group the suffixes of each text by the anchor in their first ``length`` bytes.

    The anchor is the string of a quarter of that length with the least hash, so equal
    beginnings have equal anchors at equal places.  Neighbouring suffixes with
    one anchor form a stretch.  Returns for each stretch its text, its first
    suffix, its number of suffixes, the anchor's hash, and the hash of all
    bytes that the beginnings of its suffixes cover.
    """
    part = max(1, length // 4)
    empty = np.zeros(0, np.int64)
    sizes = np.diff(offsets)
    if not (sizes >= length).any():
        return empty, empty, empty, empty, empty
    hashes = RollingHash(data)
    grams = hashes.windows(part)
    marked = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    anchors = (sliding_minimum(marked, length - part + 1) & _PLACE).astype(np.int64)
    valid = np.zeros(len(data) + 1, np.int64)
    long = sizes >= length
    np.add.at(valid, offsets[:-1][long], 1)
    np.add.at(valid, offsets[1:][long] - length + 1, -1)
    at = np.flatnonzero(np.cumsum(valid[:-1]) > 0)
    anchor = anchors[at]
    new = np.ones(len(at), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(at)))
    start = at[first]
    text = np.searchsorted(offsets, start, "right") - 1
    whole = hashes.of(start, start + count - 1 + length)
    return text, start - offsets[text], count, grams[anchor[first]].view(np.int64), whole.view(np.int64)


def _pieces(texts: pa.Array, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of whole texts, and overlapping pieces of texts that are longer than a slice: first text, place in it, bytes, offsets."""
    data, offsets = utf8(texts)
    for first, last in slices(offsets):
        part = data[offsets[first] : offsets[last]]
        if last == first + 1 and len(part) > 2 * SLICE_BYTES:
            for at in range(0, len(part) - length + 1, SLICE_BYTES):
                piece = part[at : at + SLICE_BYTES + length - 1]
                yield first, at, piece, np.array([0, len(piece)])
        else:
            yield first, 0, part, offsets[first : last + 1] - offsets[first]


def _stretches(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc", "mark")]
            for first, shift, data, offsets in _pieces(batch.column("text"), length):
                text, start, count, anchor, whole = sampled_suffixes(data, offsets, length)
                columns = [*(x[first + text] for x in names), start + shift, count, anchor, whole]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc", "mark", "start", "count", "anchor", "whole"])

    return find


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed stretches of each text."""
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        lists = batch.column("stretches")
        rows = lists.flatten()
        text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        begin = offsets[text] + rows.field("start").to_numpy()
        found = [data[a : a + n].tobytes() for a, n in zip(begin.tolist(), rows.field("size").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([rows.field("anchor"), rows.field("whole"), rows.field("copies"), pa.array(found, pa.binary())], ["anchor", "whole", "copies", "bytes"])


def _suffix_keys(stretches: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For the suffixes of each stretch, the hash of their first ``length`` bytes; and how many suffixes each has."""
    data, offsets = utf8(stretches.cast(pa.large_binary()).view(pa.large_string()))
    count = np.diff(offsets) - length + 1
    at = np.repeat(offsets[:-1] - np.cumsum(count) + count, count) + np.arange(count.sum())
    return RollingHash(data).of(at, at + length), count


def _compare(length: int):
    """Which suffixes of each stretch begin like another one; stretches come sorted by anchor."""

    def solve(rows: pa.Table) -> pa.RecordBatch:
        keys, count = _suffix_keys(rows.column("bytes").combine_chunks(), length)
        # Equal beginnings stand side by side in suffix order: the intervals of the prefix tree below this depth.
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        repeated = np.zeros(len(keys), bool)
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        offsets = np.concatenate([[0], np.cumsum(count)])
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(repeated))
        return pa.RecordBatch.from_arrays([rows.column("whole").combine_chunks(), lists], ["whole", "repeated"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            anchors = rows.column("anchor").to_numpy()
            starts = np.concatenate([[0], np.flatnonzero(np.diff(anchors)) + 1])
            last, first = int(starts[-1]), 0
            for start in starts[1:]:  # whole groups of anchors, a few thousand rows at a time
                if start - first >= 4000 or start == last:
                    yield solve(rows.slice(first, int(start) - first))
                    first = int(start)
            held = rows.slice(last)
        if held is not None:
            yield solve(held)

    return find


def _suffixes(length: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 2000):
                rows = batch.slice(first, 2000)
                keys, count = _suffix_keys(rows.column("bytes"), length)
                at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                whole = np.repeat(rows.column("whole").to_numpy(), count)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(whole), pa.array(at, pa.int32())], ["key", "whole", "at"])

    return emit


def _report(length: int):
    """Put the repeated suffixes of each text together and take out what they cover."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            rows = []
            for k, stretches in enumerate(batch.column("stretches")):
                text = data[offsets[k] : offsets[k + 1]]
                change = np.zeros(len(text) + 1, np.int32)
                if stretches.is_valid:
                    begin, count, repeated = (stretches.values.field(c) for c in ("start", "count", "repeated"))
                    begin, count, solved = begin.to_numpy(), count.to_numpy(), repeated.is_valid().to_numpy(zero_copy_only=False)
                    # All suffixes of a stretch, unless it was compared suffix by suffix.
                    all_of = ~solved & ~np.isin(begin, begin[solved])
                    np.add.at(change, begin[all_of], 1)
                    np.add.at(change, begin[all_of] + count[all_of] - 1 + length, -1)
                    for number in np.flatnonzero(solved).tolist():
                        at = begin[number] + np.flatnonzero(repeated[number].values.to_numpy(zero_copy_only=False))
                        np.add.at(change, at, 1)
                        np.add.at(change, at + length, -1)
                covered = np.cumsum(change[:-1]) > 0
                edges = np.flatnonzero(np.diff(covered, prepend=False, append=False)).reshape(-1, 2)
                kept = text[~covered].tobytes()
                spans = [{"start": a, "end": b} for a, b in edges.tolist()]
                rows.append((len(text), int(covered.sum()), len(edges), hashlib.sha256(kept).hexdigest(), spans, kept))
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans", "kept"],
            )

    return find


def repeated_bytes(docs: DataFrame, length: int = LENGTH, task_rows: int = TASK_ROWS, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """For each text, the bytes that lie in any ``length``-byte string found at two or more places of the corpus.

    These are the strings under the intervals of depth ``length`` and more in
    the tree of common prefixes of all suffixes.  Listing every suffix would
    multiply the corpus, so suffixes are taken in stretches that share an
    anchor.  Stretches whose anchor occurs once can't repeat.  Equal stretches
    repeat as a whole, however many there are.  Only one of each kind of the
    others is compared suffix by suffix with those of the same anchor.

    Matches may overlap, lie in one text, and are judged on the input; they
    never reach from one text into the next.  Null texts are empty.  Rows that
    repeat an id and its text count as separate places.  Returns doc_id,
    n_bytes, n_removed, n_spans, kept_sha256, the spans taken out and the bytes kept.
    """
    spark = docs.sparkSession
    folder = f"{ensure_checkpoint_dir(spark)}/repeats-{uuid.uuid4().hex}"

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # A text is known by its id and a hash, so that texts with one id stay apart.
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc"), F.xxhash64("doc_id", "text").alias("mark"), "text")
    all_stretches = stored(
        texts.select("doc", "mark", "text").mapInArrow(_stretches(length), "doc long, mark long, start long, count long, anchor long, whole long"), "all"
    )
    # Written first: Spark can only split a hot anchor in a join of two plain shuffles.
    often = stored(all_stretches.groupBy("anchor").count().where("count > 1").select("anchor"), "often")
    shared = stored(all_stretches.join(often, "anchor"), "shared")

    kinds = shared.groupBy("anchor", "whole").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "mark", "start", "count")).alias("one"))
    rivals = kinds.groupBy("anchor").agg(F.count("*").alias("rivals")).where("rivals > 1")
    kinds = stored(kinds.join(rivals, "anchor").select("anchor", "whole", "copies", "rivals", "one.*"), "kinds")
    wanted = kinds.groupBy("doc", "mark").agg(
        F.collect_list(F.struct("anchor", "whole", "copies", "start", (F.col("count") - 1 + length).alias("size"))).alias("stretches")
    )
    if 40 * kinds.count() <= broadcast_bytes:
        wanted = F.broadcast(wanted)
    cut = texts.join(wanted, ["doc", "mark"]).select("text", "stretches").mapInArrow(_cut_out, "anchor long, whole long, copies long, bytes binary")
    # A row that is there twice gives its stretches twice.
    cut = stored(cut.dropDuplicates(["whole"]), "bytes")

    crowded = kinds.where(F.col("rivals") > task_rows).select("anchor").distinct()
    few = cut.join(crowded, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
    solved = few.mapInArrow(_compare(length), "whole long, repeated array<boolean>")
    suffixes = cut.join(crowded, "anchor", "left_semi").mapInArrow(_suffixes(length), "key long, whole long, at int")
    counted = suffixes.join(suffixes.groupBy("key").agg(F.count("*").alias("places")), "key").groupBy("whole")
    solved = solved.unionAll(
        counted.agg(F.array_sort(F.collect_list(F.struct("at", (F.col("places") > 1).alias("hit")))).alias("r")).select("whole", F.col("r.hit").alias("repeated"))
    )
    # Only stretches that occur once depend on this; of the others every suffix repeats.  As ``kinds``
    # has the place of each that occurs once, no join has to bring all copies of a stretch together.
    once = kinds.where("copies = 1").join(solved, "whole").select("doc", "mark", "start", "count", "repeated")
    every = shared.select("doc", "mark", "start", "count", F.lit(None).cast("array<boolean>").alias("repeated"))
    spots = every.unionAll(once).groupBy("doc", "mark").agg(F.collect_list(F.struct("start", "count", "repeated")).alias("stretches"))
    return (
        texts.join(spots, ["doc", "mark"], "left")
        .select("doc_id", "text", "stretches")
        .mapInArrow(
            _report(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start:bigint,end:bigint>>, kept binary"
        )
    )


def documents_without_repeats(spark: SparkSession, location: str) -> DataFrame:
    """What is left of every document once strings that also occur elsewhere are taken out."""
    return repeated_bytes(read_table(spark, location, "documents"))

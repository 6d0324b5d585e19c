"""SimHash near-duplicates: fingerprints compared through vantage-point trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm.graph import component_minimum
from lendspark.llm.text import IS_BLANK, LOWER, read_table, runs, slices, utf8
from lendspark.session import ensure_checkpoint_dir

SHINGLE = 3
MAX_BITS = 3
_SEED = 42
_LEAF = 256


def _fingerprints(data: np.ndarray, offsets: np.ndarray, words: int) -> np.ndarray:
    """One 64-bit fingerprint for each text of a slice."""
    data = LOWER[data]
    solid = ~IS_BLANK[data]
    starts, ends = runs(solid, offsets)
    bounds = np.searchsorted(starts, offsets)
    # Words joined by single spaces, so that each shingle is one stretch of bytes.
    sizes = ends - starts
    places = np.cumsum(sizes + 1) - sizes - 1
    joined = np.full(int((sizes + 1).sum()), 0x20, np.uint8)
    letters = np.flatnonzero(solid)
    joined[letters + np.repeat(places - starts, sizes)] = data[letters]
    joined = joined.tobytes()

    counts = np.diff(bounds)
    shingles = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    first = np.repeat(bounds[:-1], shingles) + np.arange(shingles.sum()) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    last = np.minimum(first + words, np.repeat(bounds[1:], shingles)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], _SEED) for a, b in zip(places[first].tolist(), (places + sizes)[last].tolist(), strict=True)), np.uint64, len(first))

    prints = np.zeros(len(counts), np.uint64)
    filled = np.flatnonzero(shingles)
    if len(filled):
        firsts = (np.cumsum(shingles) - shingles)[filled]
        for bit in range(64):
            ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), firsts)
            prints[filled] |= (2 * ones > shingles[filled].astype(np.uint64)).astype(np.uint64) << np.uint64(bit)
    return prints


def fingerprint(words: int = SHINGLE):
    """A column function: the SimHash of a text over shingles of ``words`` words, as a signed 64-bit number."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        out = [np.zeros(0, np.uint64)]
        for first, last in slices(offsets):
            part = offsets[first : last + 1]
            out.append(_fingerprints(data[part[0] : part[-1]], part - part[0], words))
        return pa.array(np.concatenate(out).view(np.int64))

    return simhash


class _Forest:
    """Groups of linked points, kept as one root for each point."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Join the groups of each pair; the smallest place becomes the root."""
        while True:
            a, b = self.root[left], self.root[right]
            apart = a != b
            if not apart.any():
                return
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(self.root, up := self.root[self.root]):
                self.root = up


def link_within(points: np.ndarray, bits: int) -> np.ndarray:
    """For each distinct 64-bit point, the first point of its group; points link at ``bits`` or fewer differing bits.

    A vantage-point tree: each node splits its points at their median distance
    to one of them.  By the triangle bound only points within ``bits`` of that
    border can have a partner on the other side, so only these visit it.
    """
    forest = _Forest(len(points))
    none = np.zeros(0, np.int64)
    stack = [(np.arange(len(points)), none)]
    while stack:
        home, guests = stack.pop()
        if len(home) > _LEAF:
            far = np.bitwise_count(points[home] ^ points[home[0]])
            border = np.partition(far, len(far) // 2)[len(far) // 2]
            border = border if (far > border).any() else border - 1
            inside = far <= border
            if inside.any() and not inside.all():
                visit = np.bitwise_count(points[guests] ^ points[home[0]]).astype(np.int64)
                near = ~inside & (far.astype(np.int64) <= int(border) + bits)
                stack.append((home[inside], np.concatenate([guests[visit <= int(border) + bits], home[near]])))
                stack.append((home[~inside], guests[visit > int(border) - bits]))
                continue
        others = np.concatenate([home, guests])
        step = max(1, 4_000_000 // max(len(others), 1))
        for at in range(0, len(home), step):
            a, b = np.nonzero(np.bitwise_count(points[home[at : at + step], None] ^ points[others]) <= bits)
            forest.link(home[at + a], others[b])
    return forest.root


def _links(bits: int):
    """Link the fingerprints of each shard; every partition holds whole shards, sorted."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_shard, held_point = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def linked(shard: np.ndarray, point: np.ndarray) -> pa.RecordBatch:
            cuts = np.flatnonzero(np.diff(shard, prepend=shard[:1] - 1))
            sizes = np.diff(np.append(cuts, len(shard)))
            left, right = [point[:0]], [point[:0]]
            small = sizes <= 32
            # Small shards side by side: compare each point with the next, the one after, and so on.
            room = np.repeat(np.where(small, cuts + sizes, 0), sizes)
            for step in range(1, int(sizes[small].max(initial=0))):
                a = np.flatnonzero(room > np.arange(len(shard)) + step)
                a = a[np.bitwise_count((point[a] ^ point[a + step]).view(np.uint64)) <= bits]
                left.append(point[a])
                right.append(point[a + step])
            for cut, size in zip(cuts[~small].tolist(), sizes[~small].tolist(), strict=True):
                own = point[cut : cut + size]
                root = link_within(own.view(np.uint64), bits)
                left.append(own)
                right.append(own[root])
            a, b = np.concatenate(left), np.concatenate(right)
            return pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

        for batch in batches:
            shard = np.concatenate([held_shard, batch.column("shard").to_numpy()])
            point = np.concatenate([held_point, batch.column("point").to_numpy()])
            if not len(shard):
                continue
            whole = int(np.searchsorted(shard, shard[-1]))
            yield linked(shard[:whole], point[:whole])
            held_shard, held_point = shard[whole:], point[whole:]
        yield linked(held_shard, held_point)

    return find


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = SHINGLE, bits: int = MAX_BITS) -> DataFrame:
    """For each row, its SimHash and the smallest id that can be reached over links of near fingerprints.

    Rows with one fingerprint are one point from here on, however many they
    are.  The 64 bits are cut into ``bits + 1`` groups.  Two points at
    ``bits`` or fewer differing bits agree in at least one group, that is,
    there they have the same distance to every vantage point; so each point
    goes to one shard for each group, and no pair is missed.  In a shard a
    vantage-point tree over all 64 bits finds the pairs.  Only a spanning set
    of links leaves a shard, never all its pairs.

    Null and empty texts have the fingerprint zero and link like any other.
    Returns doc_id, fingerprint (16 hex digits) and component_id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = docs.select(docs[id_column].alias("doc_id"), fingerprint(words)(docs[text_column]).alias("point")).checkpoint()
    points = prints.groupBy("point").agg(F.min("doc_id").alias("least"))

    groups = bits + 1
    edges = [64 * g // groups for g in range(groups + 1)]
    shards = F.array(
        *[
            F.shiftrightunsigned("point", low).bitwiseAND(F.lit((1 << (high - low)) - 1)) * groups + g
            for g, (low, high) in enumerate(zip(edges, edges[1:], strict=False))
        ]
    )
    sharded = points.select(F.explode(shards).alias("shard"), "point").repartition("shard").sortWithinPartitions("shard")
    links = sharded.mapInArrow(_links(bits), "a long, b long")
    least = component_minimum(points, links, "point", "least")
    return prints.join(least, "point").select(
        "doc_id",
        F.lpad(F.lower(F.hex("point")), 16, "0").alias("fingerprint"),
        F.col("least").alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = SHINGLE, bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group of near duplicates; all columns stay as they are.

    The document with the smallest id stays.  Ids are taken to be unique.
    """
    groups = near_duplicate_groups(docs, id_column, text_column, words, bits)
    later = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("_later"))
    return docs.join(later, docs[id_column] == later["_later"], "left_anti")


def near_copies(spark: SparkSession, location: str) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates."""
    return near_duplicate_groups(read_table(spark, location, "documents"))

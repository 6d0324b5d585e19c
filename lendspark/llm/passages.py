"""Near-duplicate passages between documents, from compact windows over min-hashes."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm.decontaminate import word_hashes
from lendspark.llm.graph import component_roots
from lendspark.llm.text import RollingHash, mix, read_table, slices, sliding_minimum, utf8
from lendspark.session import ensure_checkpoint_dir

SHINGLE = 5
# A passage of 50 words has 46 shingles.
PASSAGE = 46
SIMILARITY = 0.8
HASHES = 3
# Shingles in which one of two alike passages may differ: 41 in common of 51 in all are 0.8.
DIFFERENT = 5
# Counters that tell common shingles from rare ones.
SLOTS = 1 << 20
# Places of one group that are compared with each other at a time.
BLOCK = 512


def shingle_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of five words, and the number of runs before each text."""
    words, bounds = word_hashes(data, offsets)
    count = np.maximum(np.diff(bounds) - SHINGLE + 1, 0)
    at = np.repeat(bounds[:-1] - np.cumsum(count) + count, count) + np.arange(count.sum())
    total = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE):
        total = mix(total + words[at + k])
    return total, np.concatenate([[0], np.cumsum(count)])


def compact_windows(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows (left, centre, right) of ``width`` or more values in which the centre is the least.

    They are the nodes of the Cartesian tree over the values: every stretch of
    at least that width lies in the window of its least value.
    """
    found = []
    stack = [(0, len(values))]
    while stack:
        low, high = stack.pop()
        if high - low < width:
            continue
        centre = low + int(values[low:high].argmin())
        found.append((low, centre, high - 1))
        stack.append((low, centre))
        stack.append((centre + 1, high))
    return tuple(np.array(found, np.int64).reshape(-1, 3).T)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every compact window: its signature, one for the half passage on either side of its centre, and a hash of all around it."""
    half = PASSAGE // 2
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        docs = batch.column("doc").to_numpy()
        for first, last in slices(offsets):
            part = offsets[first : last + 1]
            shingles, bounds = shingle_hashes(data[part[0] : part[-1]], part - part[0])
            stretches = RollingHash(shingles)
            columns: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(6)]
            for number in range(HASHES):
                values = mix(shingles ^ np.uint64(0xA5A5A5A5 * (number + 1)))
                others = mix(shingles ^ np.uint64(0x5C5C5C5C * (number + 7)))
                for text in np.flatnonzero(np.diff(bounds) >= PASSAGE):
                    own = slice(bounds[text], bounds[text + 1])
                    left, centre, right = compact_windows(values[own], PASSAGE)
                    least = sliding_minimum(others[own], half)
                    before = np.where(centre - left >= half - 1, least[np.maximum(centre - half + 1, 0)], 0)
                    after = np.where(right - centre >= half - 1, least[np.minimum(centre, len(least) - 1)], 0)
                    low, high = np.maximum(centre - PASSAGE + 1, 0), np.minimum(centre + PASSAGE, bounds[text + 1] - bounds[text])
                    around = mix(stretches.of(bounds[text] + low, bounds[text] + high) + (centre - low).astype(np.uint64)).view(np.int64)
                    for column, new in zip(columns, (np.full(len(centre), docs[first + text]), centre, values[own][centre].view(np.int64), before, after, around), strict=True):
                        column.append(new)
            doc, at, signature, before, after, around = map(np.concatenate, columns)
            before, after = before.astype(np.uint64), after.astype(np.uint64)
            # In text that repeats itself many windows look the same all around; one of them says it all.
            same = mix(mix(mix(mix(doc.astype(np.uint64)) ^ signature.view(np.uint64)) + before) + after) ^ around.view(np.uint64)
            _, only = np.unique(same, return_index=True)
            doc, at, signature, before, after, around = (x[only] for x in (doc, at, signature, before, after, around))
            sides = [pa.array(mix(x).view(np.int64).astype(np.int32)) for x in (before, after)]
            yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(at.astype(np.int32)), pa.array(signature), *sides, pa.array(around)], ["doc", "at", "signature", "before", "after", "around"])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles up to a passage's length away from the listed places; places near each other share one stretch."""
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        for k, (doc, places) in enumerate(zip(batch.column("doc").to_pylist(), batch.column("places").to_pylist(), strict=True)):
            shingles, _ = shingle_hashes(data[offsets[k] : offsets[k + 1]], np.array([0, offsets[k + 1] - offsets[k]]))
            short = (shingles >> np.uint64(32)).astype(np.uint32)
            places = np.sort(np.array(places, np.int64))
            groups = np.split(places, np.flatnonzero(np.diff(places) >= 2 * PASSAGE - 1) + 1)
            lows = [max(0, int(group[0]) - PASSAGE + 1) for group in groups]
            found = [short[low : group[-1] + PASSAGE].tobytes() for low, group in zip(lows, groups, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([doc] * len(groups), pa.int64()), pa.array(lows, pa.int32()), pa.array([g.tolist() for g in groups], pa.list_(pa.int32())), pa.array(found, pa.binary())],
                ["doc", "low", "places", "shingles"],
            )


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of every passage in the stretches."""
    for batch in batches:
        for doc, stretch in zip(batch.column("doc").to_pylist(), batch.column("shingles").to_pylist(), strict=True):
            hashes = np.unique(RollingHash(mix(np.frombuffer(stretch, np.uint32).astype(np.uint64))).windows(PASSAGE)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(hashes), doc, np.int64)), pa.array(hashes)], ["doc", "passage"])


def _slot(shingles: np.ndarray) -> np.ndarray:
    return mix(shingles.astype(np.uint64) + np.uint64(1)) & np.uint64(SLOTS - 1)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many stretches hold each shingle, with the counters of all shingles in ``SLOTS`` places."""
    counts = np.zeros(SLOTS, np.int64)
    for batch in batches:
        found = [np.unique(np.frombuffer(stretch, np.uint32)) for stretch in batch.column("shingles").to_pylist()]
        if found:
            counts += np.bincount(_slot(np.concatenate(found)).astype(np.int64), minlength=SLOTS)
    parts = counts.reshape(64, -1)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(64), pa.int32()), pa.array([p.tobytes() for p in parts])], ["part", "counts"])


def _sum_counts(rows: pa.Table) -> pa.Table:
    total = np.sum([np.frombuffer(c, np.int64) for c in rows.column("counts").to_pylist()], axis=0)
    return pa.table({"part": rows.column("part")[:1], "counts": pa.array([total.tobytes()])})


def rare_shingles(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The rarest few shingles of every passage in a stretch.

    Alike passages differ in five places at most on either side.  So with all
    shingles in one order, the first one that both have is among the first six
    places of both, also where text repeats itself.
    """
    order = (counts[_slot(shingles)].astype(np.uint64) << np.uint64(32)) | shingles
    windows = np.lib.stride_tricks.sliding_window_view(order, PASSAGE)
    return np.unique(np.partition(windows, DIFFERENT, axis=1)[:, : DIFFERENT + 1]).astype(np.uint32)


def _rare(counts: Broadcast):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, low, stretch in zip(*(batch.column(c).to_pylist() for c in ("doc", "low", "shingles")), strict=True):
                stretch = np.frombuffer(stretch, np.uint32)
                if len(stretch) >= PASSAGE:
                    keys = rare_shingles(stretch, counts.value).view(np.int32)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), doc, np.int64)), pa.array(np.full(len(keys), low, np.int32)), pa.array(keys)], ["doc", "low", "key"])

    return find


def _around_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What lies up to a passage away from a key in its stretch: all passages that hold the key, and no more."""
    for batch in batches:
        rows = []
        for key, doc, own, stretch in zip(*(batch.column(c).to_pylist() for c in ("key", "doc", "class", "shingles")), strict=True):
            stretch = np.frombuffer(stretch, np.uint32)
            places = np.flatnonzero(stretch.view(np.int32) == key)
            rows += [(key, doc, own, near) for near in {stretch[max(at - PASSAGE + 1, 0) : at + PASSAGE].tobytes() for at in places.tolist()}]
        columns = list(zip(*rows, strict=True)) or [()] * 4
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["key", "doc", "class", "near"])


def links_between_classes(near: list[np.ndarray], classes: np.ndarray, asking: np.ndarray, asked: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of places with nearly the same shingles in some passage of either, as many as it takes to join their classes.

    Only pairs of an ``asking`` and an ``asked`` place count.  A place is never
    compared with its own class, which grows with every link.
    """
    sizes = np.array([len(x) for x in near])
    names, found = np.unique(np.concatenate(near), return_inverse=True)
    # One row for each place; what is missing at its end is a name that nobody has.
    shingles = np.full((len(near), sizes.max()), len(names), np.int32)
    shingles[np.arange(shingles.shape[1]) < sizes[:, None]] = found
    place = np.zeros(len(names) + 1, np.int32)

    def nearly_all(inside: np.ndarray) -> np.ndarray:
        """Whether some passage of each row has nearly all of its shingles marked."""
        total = np.cumsum(inside, axis=1, dtype=np.int16)
        common = total[:, PASSAGE - 1 :].copy()
        common[:, 1:] -= total[:, :-PASSAGE]
        common = common.max(axis=1)
        return common >= SIMILARITY * (2 * PASSAGE - common)

    def alike(own: int, others: np.ndarray) -> np.ndarray:
        """Those of the others that have a passage nearly all in one place, which has one nearly all in them."""
        mine, order = np.unique(shingles[own, : sizes[own]], return_inverse=True)
        place[mine] = np.arange(1, len(mine) + 1)
        common = place[shingles[others]]
        place[mine] = 0
        match = nearly_all(common > 0)
        others, common = others[match], common[match]
        held = np.zeros((len(others), len(mine) + 1), bool)
        held[np.arange(len(others))[:, None], common] = True
        return others[nearly_all(held[:, order + 1])]

    links, classes = [], classes.copy()
    for k in range(len(near) - 1):
        partners = (asked[k + 1 :] & asking[k]) | (asking[k + 1 :] & asked[k])
        others = np.flatnonzero(partners & (classes[k + 1 :] != classes[k])) + k + 1
        others = alike(k, others) if len(others) else others
        while len(others):
            links.append((k, int(others[0])))
            classes[classes == classes[others[0]]] = classes[k]
            others = others[classes[others] != classes[k]]
    return links


def _near_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the places of each group, unless their documents are already in one class."""
    for batch in batches:
        links = []
        for members in batch.column("members").to_pylist():
            docs, classes = (np.array([m[c] for m in members], np.int64) for c in ("doc", "class"))
            asking, asked = (np.array([m[c] for m in members], bool) for c in ("asking", "asked"))
            if (classes != classes[0]).any():
                near = [np.frombuffer(m["near"], np.uint32) for m in members]
                links += [(docs[k], docs[other]) for k, other in links_between_classes(near, classes, asking, asked)]
        a, b = zip(*links, strict=True) if links else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _groups_to_compare(near: DataFrame) -> DataFrame:
    """The places of each key that hold more than one class, as lists of a bounded length.

    Places of a key's largest class need no comparison with each other, so only
    those of other classes ask, and all are asked.  Both sides are cut into
    blocks, and every block that asks meets every block that is asked.
    """
    classes = near.groupBy("key", "class").agg(F.count("*").alias("n"))
    sizes = classes.groupBy("key").agg(F.max(F.struct("n", "class")).alias("largest"), F.sum("n").alias("n"), F.count("*").alias("classes")).where("classes > 1")
    sizes = sizes.select(
        "key", F.col("largest.class").alias("largest"), F.ceil(F.col("n") / BLOCK).cast("int").alias("asked"), F.ceil((F.col("n") - F.col("largest.n")) / BLOCK).cast("int").alias("asking")
    )
    places = near.join(sizes, "key").withColumns({"block": F.pmod(F.xxhash64("near"), "asked").cast("int"), "own": F.pmod(F.xxhash64("near"), "asking").cast("int")})
    met = F.expr("transform(sequence(0, asking - 1), x -> struct(block as first, x as second))")
    meets = F.expr("transform(sequence(0, asked - 1), x -> struct(x as first, own as second))")
    parts = places.withColumn("cell", F.explode(F.when(F.col("class") == F.col("largest"), met).otherwise(F.array_union(met, meets))))
    member = F.struct(
        "doc",
        "class",
        "near",
        ((F.col("class") != F.col("largest")) & (F.col("own") == F.col("cell.second"))).alias("asking"),
        (F.col("block") == F.col("cell.first")).alias("asked"),
    )
    return parts.groupBy("key", "cell").agg(F.collect_list(member).alias("members")).select("members")


def _links_to_first(rows: DataFrame, key: str) -> DataFrame:
    """A link from each document to the first one with the same ``key``."""
    firsts = rows.groupBy(key).agg(F.min("doc").alias("b"), F.max("doc").alias("last")).where("b < last").select(key, "b").checkpoint()
    return rows.join(firsts, key).where("doc > b").select(F.col("doc").alias("a"), "b").distinct().checkpoint()


def _unsettled(members: DataFrame, links: DataFrame) -> DataFrame:
    """The members of groups whose documents are not all in one class yet, with their class."""
    roots = component_roots(links)
    members = members.join(roots, members["doc"] == roots["node"], "left").drop("node").withColumn("class", F.coalesce("root", "doc")).drop("root")
    groups = members.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high"))
    return members.join(groups.where("low < high").select("key").checkpoint(), "key")


def near_duplicate_passages(docs: DataFrame) -> DataFrame:
    """Documents that share a passage of 50 or more words, word for word or nearly.

    Three min-hash functions over runs of five words each give the compact
    windows of every text.  Windows with one signature have the same least
    run, so passages around it may be alike.  They meet if the half passage
    before or behind it has the same least run under another function, too:
    for equal passages one side always has.

    Places that meet are compared in three steps, each only where documents
    of a group are not in one class yet: first by a hash of all text up to a
    passage away, then by hashes of every passage in it.  These two link equal
    text to its first document, so their work doesn't grow with the square of a
    group.  Last, stretches of text meet again by the rarest runs of their
    passages, one of which any two alike passages share, and 0.8 of the runs of
    two passages must agree.  So texts that only have a common phrase are never
    compared with each other, however many there are.

    Returns one row for each document: doc_id, class_id (the smallest doc_id
    reached over links, its own without any) and n_links (its verified links).
    Texts under 50 words, null ones too, have no passage.  Texts without an id
    are left out, as no result could name them; rows that repeat an id count as
    one document.
    """
    spark = docs.sparkSession
    folder = f"{ensure_checkpoint_dir(spark)}/passages-{uuid.uuid4().hex}"
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc"), "text")
    texts.mapInArrow(_windows, "doc long, at int, signature long, before int, after int, around long").write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    often = windows.groupBy("signature").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high").select("signature").checkpoint()
    sides = F.expr("stack(2, 0, before, 1, after) as (side, half)")
    halves = windows.join(often, "signature").select("doc", "at", "around", "signature", "before", "after").select("doc", "at", "around", "signature", sides).where("half <> 0")
    halves.select("doc", "at", "around", F.xxhash64("signature", "side", "half").alias("key")).write.parquet(f"{folder}/halves")
    halves = spark.read.parquet(f"{folder}/halves")

    links = _links_to_first(halves, "around")
    members = _unsettled(halves, links).groupBy("key", "around").agg(F.min(F.struct("doc", "at")).alias("first")).select("key", "first.*")
    members.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    places = members.groupBy("doc").agg(F.collect_set("at").alias("places"))
    stretches = texts.join(places, "doc").select("doc", "text", "places").mapInArrow(_stretches, "doc long, low int, places array<int>, shingles binary")
    stretches.write.parquet(f"{folder}/stretches")
    stretches = spark.read.parquet(f"{folder}/stretches")

    links = links.unionAll(_links_to_first(stretches.select("doc", "shingles").mapInArrow(_passages, "doc long, passage long"), "passage"))
    counts = stretches.mapInArrow(_counts, "part int, counts binary").groupBy("part").applyInArrow(_sum_counts, "part int, counts binary")
    counts = spark.sparkContext.broadcast(np.concatenate([np.frombuffer(r.counts, np.int64) for r in counts.orderBy("part").collect()]))
    stretches.mapInArrow(_rare(counts), "doc long, low int, key int").write.parquet(f"{folder}/rare")
    rare = spark.read.parquet(f"{folder}/rare")
    # Equal places are in one class, so one of each is enough.
    text = stretches.select("doc", "low", "shingles").dropDuplicates(["doc", "low"])
    near = _unsettled(rare, links).join(text, ["doc", "low"]).select("key", "doc", "class", "shingles").mapInArrow(_around_key, "key int, doc long, class long, near binary")
    near.where(F.length("near") >= 4 * PASSAGE).groupBy("key", "near").agg(F.min("doc").alias("doc"), F.min("class").alias("class")).write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    checked = links.unionAll(_groups_to_compare(near).mapInArrow(_near_links, "a long, b long")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    counts = checked.select(F.explode(F.array("a", "b")).alias("doc_id")).groupBy("doc_id").agg(F.count("*").alias("n_links"))
    roots = component_roots(checked).select(F.col("node").alias("doc_id"), F.col("root"))
    every = texts.select(F.col("doc").alias("doc_id")).distinct()
    return every.join(counts.join(roots, "doc_id", "left"), "doc_id", "left").select(
        "doc_id", F.coalesce("root", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def documents_with_shared_passages(spark: SparkSession, location: str) -> DataFrame:
    """Every document with its class of documents that share near-duplicate passages."""
    return near_duplicate_passages(read_table(spark, location, "documents"))

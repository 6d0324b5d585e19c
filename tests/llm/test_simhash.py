import random
import re

import numpy as np
import xxhash

from lendspark.llm.graph import component_roots
from lendspark.llm.simhash import drop_near_duplicates, link_within, near_duplicate_groups
from tests.llm.helpers import documents, prose


def simhash(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(points, bits):
    """Smallest place reachable over links, by following every pair."""
    root = list(range(len(points)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(points)):
        for j in range(i):
            if (points[i] ^ points[j]).bit_count() <= bits:
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return [top(i) for i in range(len(points))]


def near_texts():
    base = prose(3, 800).split(" ")
    texts = [None, "", " \n", "One", "one two", "ONE two three", "tail words", prose(1, 500), prose(1, 500)]
    for i in range(60):
        changed = list(base)
        changed[random.Random(i).randrange(len(base))] = f"new{i}"
        texts.append(" ".join(changed))
    return texts + [prose(i, 40) for i in range(100, 160)]


def test_fingerprints_and_groups_equal_plain_python(spark):
    texts = near_texts()
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(documents(spark, texts)).collect()}
    points = [simhash(t) for t in texts]
    assert found == {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(points, components(points, 3), strict=True))}
    left = drop_near_duplicates(documents(spark, texts))
    assert {r.doc_id for r in left.collect()} == {c for _, c in found.values()}


def test_tree_finds_every_group_among_many_close_points():
    rng = random.Random(5)
    points = {rng.getrandbits(64) for _ in range(600)}
    centre = rng.getrandbits(64)
    for _ in range(900):
        points.add(centre ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(1, 9))}))
    points = list(points)
    assert link_within(np.array(points, np.uint64), 3).tolist() == components(points, 3)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 199), (199, 200)]
    found = {tuple(r) for r in component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {(i, 0) for i in range(1, 41)} | {(i, 100) for i in range(101, 160)} | {(200, 199)}


def test_empty_table_and_missing_ids(spark):
    assert near_duplicate_groups(documents(spark, []).limit(0)).count() == 0
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c")], "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()} == {(None, 4), (4, 4)}

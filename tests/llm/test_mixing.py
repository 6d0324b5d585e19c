"""Source mixing against its definition on small tables."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from lendspark.llm import mixing
from lendspark.llm.mixing import highest_quotients, mixed_documents, target_sizes

from tests.llm.helpers import prose

SCHEMA = "doc_id long, text string, source string, size string, target int, shard int"


def corpus(spark):
    rng = random.Random(2)
    rows = [(i, prose(i, rng.randrange(0, 300)), rng.choice(["é", "a", "a", "a", "b", "Z", None])) for i in range(400)]
    rows += [(400, None, "b"), (401, "\t \x0b\n", "only blanks"), (402, " one\ttwo\x0c\r\nthree  ", "tiny"), (402, " one\ttwo\x0c\r\nthree  ", "tiny")]
    return rows, spark.createDataFrame([(*row, "x", 1, 2) for row in rows], SCHEMA)


@pytest.mark.parametrize("shard_words", [1 << 24, 2000])
def test_every_source_comes_near_its_target(spark, monkeypatch, shard_words):
    monkeypatch.setattr(mixing, "SHARD_WORDS", shard_words)
    rows, docs = corpus(spark)
    result = mixed_documents(docs, (1, 2, 3), block=16)
    assert result.columns == ["doc_id", "source", "size", "source_size", "target", "taken"]
    found = result.collect()
    assert sorted((r.doc_id, r.source or "", r.size) for r in found) == sorted((i, s or "", len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for i, t, s in rows)
    names = sorted({s for _, _, s in rows if s}) + [None]
    sizes = {name: sum(r.size for r in found if r.source == name) for name in names}
    targets = dict(zip(names, target_sizes(list(sizes.values()), [1, 2, 3, 1, 2, 3, 1][: len(names)]), strict=True))
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    for name in names:
        mine = [r for r in found if r.source == name]
        assert {(r.source_size, r.target) for r in mine} == {(sizes[name], targets[name])}
        assert abs(sum(r.taken for r in mine) - targets[name]) <= 3 * 16 * (1 + sizes[name] // shard_words)
    assert all(0 <= r.taken <= 3 * r.size for r in found)
    again = mixed_documents(docs.repartition(7), (1, 2, 3), block=16).collect()
    assert sorted(found, key=repr) == sorted(again, key=repr)
    other = mixed_documents(docs, (1, 2, 3), block=16, seed=1).collect()
    assert sorted(found, key=repr) != sorted(other, key=repr)


def test_named_weights_and_empty_tables(spark):
    _, docs = corpus(spark)
    found = mixed_documents(docs, {"a": 1.0, None: 1.0}, share=0.1).groupBy("source").sum("taken").collect()
    taken = {source: words for source, words in found}
    assert abs(taken["a"] - taken[None]) <= 64 and taken["b"] == 0
    assert mixed_documents(docs.where("false"), (1, 2, 3)).collect() == []
    assert {r.taken for r in mixed_documents(docs.where("text is null"), (1,)).collect()} == {0}


def test_seats_equal_handing_them_out_one_by_one():
    rng = np.random.default_rng(4)
    for _ in range(200):
        votes = rng.integers(0, 30, rng.integers(1, 8)).astype(float)
        most, seats = rng.integers(0, 40, len(votes)), int(rng.integers(0, 100))
        held = np.zeros(len(votes), dtype=int)
        for _ in range(seats):
            quotients = np.where((held < most) & (votes > 0), votes / (2 * held + 1), 0)
            if quotients.max() > 0:
                held[quotients.argmax()] += 1
        assert highest_quotients(votes, seats, most).tolist() == held.tolist()


def test_targets_stop_at_three_times_the_source():
    assert target_sizes([100, 10, 10], [1, 2, 3]).tolist() == [60, 30, 30]
    assert target_sizes([10, 10, 0], [1, 1, 5]).tolist() == [10, 10, 0]

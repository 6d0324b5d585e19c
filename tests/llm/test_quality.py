import random
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lendspark.llm.quality import ByteNetwork, Chunks, drop_low_quality, held_out, score_quality
from lendspark.llm.text import utf8
from tests.llm.helpers import documents, prose


def corpus():
    """Prose, and junk made of one repeated word with marks."""
    texts = []
    for i in range(400):
        word = prose(1000 + i, 1).strip()
        texts.append(prose(i, random.Random(i).randrange(5, 200)) if i % 4 else f"{word}### " * random.Random(i).randrange(5, 100))
    return texts


def test_held_out_texts_are_told_apart(spark):
    texts = [*corpus(), None, "", "x" * 300_000]
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(400)] + [(9999, None, 1)], "doc_id long, quality int, toxic int")
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in score_quality(docs, labels).collect()}
    assert len(found) == len(texts) and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in found.values())
    tested = [i for i in range(400) if found[i].held_out]
    assert len(tested) > 60
    assert np.mean([found[i].predicted == int(i % 4 > 0) for i in tested]) > 0.95
    left = drop_low_quality(docs, labels)
    assert left.schema == docs.schema
    assert {r.doc_id for r in left.collect()} == {i for i, r in found.items() if r.predicted}


def test_labels_of_one_class_or_none_accept_or_reject_all(spark):
    docs = documents(spark, ["a", "b"])
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.predicted for r in score_quality(docs, none).collect()} == {1}
    bad = spark.range(20).selectExpr("id as doc_id", "0 as quality")
    assert {r.predicted for r in score_quality(docs, bad).collect()} == {0}
    assert score_quality(docs.limit(0), none).count() == 0


def test_held_out_ids_follow_their_checksum(spark):
    found = spark.range(50).withColumn("h", held_out(F.col("id")))
    assert all(r.h == (zlib.crc32(str(r.id).encode()) % 4 == 2) for r in found.collect())


def test_gradients_equal_small_differences():
    network = ByteNetwork(3)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    chunks = Chunks.of(*utf8(pa.array([prose(1, 90), "ab", "", prose(2, 30)])))
    labels = np.array([1, 0, 1, 0])

    def loss():
        z = network.logits(chunks)
        return float(np.mean(np.log1p(np.exp(-np.where(labels == 1, z, -z)))))

    found = network.gradients(chunks, labels)
    rng = np.random.default_rng(0)
    for name, values in network.weights.items():
        largest = np.argsort(-np.abs(found[name]).ravel())[:3]
        for at in {*largest.tolist(), int(rng.integers(values.size))}:
            old = values.flat[at]
            values.flat[at] = old + 1e-2
            up = loss()
            values.flat[at] = old - 1e-2
            down = loss()
            values.flat[at] = old
            assert abs((up - down) / 2e-2 - found[name].flat[at]) < 2e-3

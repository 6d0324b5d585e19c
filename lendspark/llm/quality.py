"""Text quality by a small convolutional network over bytes, written in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm.text import read_table, slices, utf8

WIDTH, FILTERS, HIDDEN = 6, 16, 16
# A chunk is two neighbouring blocks, so chunks overlap by half.
BLOCK = 128
# Labelled texts of each class that the network learns from, and how many characters these may have in all.
ROWS_PER_CLASS = 700
CHARACTERS_PER_CLASS = 16_000_000
EPOCHS, BATCH, RATE = 14, 32, 0.01
ACCEPT = 0.7


@dataclass
class Chunks:
    """Texts padded with zero bytes to whole blocks."""

    data: np.ndarray
    first_block: np.ndarray  # of each text, and one more

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Chunks:
        sizes = np.diff(offsets)
        blocks = (sizes + WIDTH) // BLOCK + 1
        first = np.concatenate([[0], np.cumsum(blocks)])
        padded = np.zeros(first[-1] * BLOCK + WIDTH, np.uint8)
        padded[np.arange(len(data)) + np.repeat(first[:-1] * BLOCK - offsets[:-1], sizes)] = data
        return cls(padded, first)

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The two blocks of every chunk, and where the chunks of each text start."""
        count = np.maximum(np.diff(self.first_block) - 1, 1)
        starts = np.cumsum(count) - count
        left = np.repeat(self.first_block[:-1] - starts, count) + np.arange(count.sum())
        right = np.minimum(left + 1, np.repeat(self.first_block[1:], count) - 1)
        return left, right, starts


class ByteNetwork:
    """Filters over bytes, their largest answer in each chunk, a hidden layer, and the mean over all chunks."""

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.weights = {
            "filters": rng.normal(0, 0.4, (WIDTH, 256, FILTERS)).astype(np.float32),
            "mix": rng.normal(0, 0.3, (FILTERS, HIDDEN)).astype(np.float32),
            "bias": np.zeros(HIDDEN, np.float32),
            "out": rng.normal(0, 0.3, HIDDEN).astype(np.float32),
            "level": np.zeros(1, np.float32),
        }

    def answers(self, chunks: Chunks, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """The largest answer of each filter in each block, and where it arose."""
        count = int(chunks.first_block[-1])
        filters = self.weights["filters"]
        # Two filter taps at a time: one lookup for each pair of neighbouring bytes.
        taps = [(filters[k][:, None] + filters[k + 1][None]).reshape(-1, FILTERS) for k in range(0, WIDTH, 2)]
        pairs = chunks.data[:-1].astype(np.int32) * 256 + chunks.data[1:]
        best = np.empty((count, FILTERS), np.float32)
        where = np.empty((count, FILTERS), np.int64) if places else None
        for low in range(0, count, 256):
            high = min(low + 256, count)
            a, b = low * BLOCK, high * BLOCK
            total = taps[0].take(pairs[a:b], axis=0)
            for k in range(1, len(taps)):
                total += taps[k].take(pairs[a + 2 * k : b + 2 * k], axis=0)
            total = total.reshape(-1, BLOCK, FILTERS)
            best[low:high] = total.max(axis=1)
            if places:
                where[low:high] = total.argmax(axis=1) + (np.arange(low, high) * BLOCK)[:, None]
        return best, where

    def logits(self, chunks: Chunks) -> np.ndarray:
        best, _ = self.answers(chunks)
        left, right, starts = chunks.pairs()
        w = self.weights
        hidden = np.maximum(np.maximum(best[left], best[right]) @ w["mix"] + w["bias"], 0)
        count = np.diff(np.append(starts, len(left)))
        return (np.add.reduceat(hidden @ w["out"], starts) / count + w["level"]).astype(np.float64)

    def gradients(self, chunks: Chunks, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss over these texts."""
        w = self.weights
        best, where = self.answers(chunks, places=True)
        left, right, starts = chunks.pairs()
        from_left = best[left] >= best[right]
        pooled = np.where(from_left, best[left], best[right])
        hidden = np.maximum(pooled @ w["mix"] + w["bias"], 0)
        count = np.diff(np.append(starts, len(left)))
        logit = np.add.reduceat(hidden @ w["out"], starts) / count + w["level"]
        error = ((1 / (1 + np.exp(-logit)) - labels) / len(labels)).astype(np.float32)
        each = np.repeat(error / count, count).astype(np.float32)
        d_hidden = each[:, None] * w["out"] * (hidden > 0)
        d_pooled = d_hidden @ w["mix"].T
        at = np.where(from_left, where[left], where[right])
        d_filters = np.zeros_like(w["filters"])
        columns = np.broadcast_to(np.arange(FILTERS), at.shape)
        for k in range(WIDTH):
            np.add.at(d_filters[k], (chunks.data[at + k], columns), d_pooled)
        return {"filters": d_filters, "mix": pooled.T @ d_hidden, "bias": d_hidden.sum(0), "out": hidden.T @ each, "level": error.sum(keepdims=True)}

    def fit(self, texts: list[str], labels: np.ndarray, seed: int = 12) -> None:
        """Adam over small batches; the same texts in the same order give the same network."""
        rng = np.random.default_rng(seed)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        step = 0
        for epoch in range(EPOCHS):
            order = rng.permutation(len(texts))
            for low in range(0, len(order), BATCH):
                rows = order[low : low + BATCH]
                found = self.gradients(Chunks.of(*utf8(pa.array([texts[i] for i in rows], pa.large_string()))), labels[rows])
                step += 1
                rate = RATE * (1 - epoch / EPOCHS) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                for name, slope in found.items():
                    mean, square = moments[name]
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope * slope - square)
                    self.weights[name] -= (rate * mean / (np.sqrt(square) + 1e-7)).astype(np.float32)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of all ids whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def fit_quality(docs: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS, characters_per_class: int = CHARACTERS_PER_CLASS) -> ByteNetwork:
    """Learn quality from at most ``rows_per_class`` labelled texts of each class.

    The texts are those with the smallest hash of their id, which makes the
    choice the same for any partitioning.  Once those of a class have
    ``characters_per_class`` characters, its other texts are left out, as the
    sample comes to the driver.  All labels outside the held-out
    quarter set how common each class is.  Without labels of both classes the
    network answers with the share of good texts seen, or one if there are none.
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    shares = {r[0]: r[1] for r in known.groupBy("quality").count().collect()}
    network = ByteNetwork()
    if len(shares) < 2:
        network.weights["out"][:] = 0
        network.weights["level"][:] = -20 if 0 in shares else 20
        return network
    rank = F.xxhash64("doc_id")
    chosen = [known.where(F.col("quality") == q).orderBy(rank, "doc_id").limit(rows_per_class) for q in (0, 1)]
    ids = {r.doc_id: r.quality for part in chosen for r in part.collect()}
    texts = docs.where(F.col("doc_id").isin(list(ids))).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sample: list[tuple[str, int]] = []
    taken = [0, 0]
    for row in texts.orderBy(rank, "doc_id", "text").toLocalIterator():
        quality = ids[row.doc_id]
        if taken[quality] < characters_per_class:
            taken[quality] += len(row.text)
            sample.append((row.text, quality))
    labels_array = np.array([q for _, q in sample], np.float32)
    network.fit([t for t, _ in sample], labels_array)
    ones = float(labels_array.sum())
    if 0 < ones < len(sample):
        network.weights["level"] += np.float32(np.log(shares[1] / shares[0]) - np.log(ones / (len(sample) - ones)))
    return network


def quality_score(spark: SparkSession, network: ByteNetwork):
    """A column function: the probability that a text is of good quality, from all of its bytes."""
    shared = spark.sparkContext.broadcast(network)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        out = [np.zeros(0)]
        for first, last in slices(offsets):
            part = offsets[first : last + 1]
            out.append(shared.value.logits(Chunks.of(data[part[0] : part[-1]], part - part[0])))
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(out), -50, 50))))

    return score


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The quality of every document: doc_id, held_out, score and predicted.

    The network sees a text's bytes and nothing else.  Null counts as empty,
    and an empty text gets a score like any other.
    """
    score = quality_score(docs.sparkSession, fit_quality(docs, labels))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPT).cast("int")
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the texts that the network rejects; all columns stay as they are."""
    return docs.where(quality_score(docs.sparkSession, fit_quality(docs, labels))("text") >= ACCEPT)


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """The quality score of every document."""
    return score_quality(read_table(spark, location, "documents"), read_table(spark, location, "labels"))

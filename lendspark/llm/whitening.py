"""Whitening of embedding tables: the leading eigenvectors of their covariance, which is never built."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm.text import read_table
from lendspark.session import ensure_checkpoint_dir

STEPS_PER_UNIT = 256
BLOCK_ROWS = 16_384
ROUNDING = float(np.finfo(np.float64).eps)


@dataclass
class Whitening:
    """What whitening needs to know: ``components`` has one unit eigenvector in each column."""

    count: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.count for total in self.sums])


def quantised(vector: Column) -> Column:
    """Each entry as a whole number of 256ths, rounded down."""
    return F.transform(vector, lambda entry: F.floor(entry.cast("double") * STEPS_PER_UNIT))


def usable(vector: Column) -> Column:
    """True where a vector has entries, all of them finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


# ---- distributed products with the covariance ----------------------------------------------


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as blocks of the smallest integer type that holds them, with exact sums."""
    for batch in batches:
        vectors = batch.column(0)
        for first in range(0, len(vectors), BLOCK_ROWS):
            part = vectors.slice(first, BLOCK_ROWS)
            block = part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)
            sums = [str(sum(column.tolist())) for column in block.T]
            kind = np.result_type(np.min_scalar_type(block.min()), np.min_scalar_type(block.max()), np.int8)
            kind = kind if kind.kind == "i" else np.dtype(np.int64)
            yield pa.RecordBatch.from_pydict({"rows": [len(part)], "sums": [sums], "kind": [kind.str], "data": [block.astype(kind).tobytes()]})


def _total(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of the partial results in one partition."""
    parts = [np.frombuffer(value, np.float64) for batch in batches for value in batch.column(0).to_pylist()]
    if parts:
        yield pa.RecordBatch.from_pydict({"part": [np.sum(parts, axis=0).tobytes()]})


class CentredVectors:
    """The distinct vectors of a table, ready for products with their covariance."""

    def __init__(self, blocks: DataFrame, count: int, sums: list[int]):
        self.blocks, self.count, self.size = blocks, count, len(sums)
        self.mean = np.array([total / count for total in sums])
        self.total_variance = 0.0
        self.groups = isqrt(blocks.rdd.getNumPartitions())

    def times(self, directions: np.ndarray) -> np.ndarray:
        """The covariance times each column of ``directions``, in one pass over the vectors.

        Each task adds up its own products, and a second layer of tasks adds
        those, so the driver gets about the square root of as many partial sums
        as there are partitions.
        """
        mean = self.mean

        def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found, squares = np.zeros_like(directions), 0.0
            for batch in batches:
                for kind, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    centred = np.frombuffer(data, kind).reshape(-1, len(mean)) - mean
                    found += centred.T @ (centred @ directions)
                    squares += np.einsum("ij,ij->", centred, centred)
            yield pa.RecordBatch.from_pydict({"part": [np.append(found, squares).tobytes()]})

        parts = self.blocks.select("kind", "data").mapInArrow(products, "part binary").repartition(self.groups).mapInArrow(_total, "part binary")
        total = np.sum([np.frombuffer(row.part, np.float64) for row in parts.collect()], axis=0) / self.count
        self.total_variance = float(total[-1])
        return total[:-1].reshape(directions.shape)


# ---- Jacobi-Davidson ------------------------------------------------------------------------


def _orthonormal(new: np.ndarray, *bases: np.ndarray) -> np.ndarray:
    """Unit columns that span what ``new`` adds to the ``bases``; columns that add nothing vanish."""
    kept = np.zeros((len(new), 0))
    for column in new.T:
        length = np.linalg.norm(column)
        if not length > 0:
            continue
        column = column / length
        for _ in range(3):
            before = np.linalg.norm(column)
            for basis in (*bases, kept):
                column = column - basis @ (basis.T @ column)
            if np.linalg.norm(column) > 0.5 * before:
                break
        length = np.linalg.norm(column)
        if length > 1e-8:
            kept = np.column_stack([kept, column / length])
    return kept


def _minres(times: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of several symmetric systems at once, one in each column."""

    def divided(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros(np.broadcast(a, b).shape), where=b != 0)

    solution = np.zeros_like(right)
    beta = np.linalg.norm(right, axis=0)
    left, old, now = beta.copy(), np.zeros_like(right), divided(right, beta)
    way, way_old = np.zeros_like(right), np.zeros_like(right)
    cos, cos_old, sin, sin_old = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        new = times(now)
        alpha = np.sum(new * now, axis=0)
        new = new - alpha * now - beta * old
        beta_new = np.linalg.norm(new, axis=0)
        a = cos * alpha - cos_old * sin * beta
        b = sin * alpha + cos_old * cos * beta
        c = sin_old * beta
        length = np.hypot(a, beta_new)
        way, way_old = divided(now - c * way_old - b * way, length), way
        cos, cos_old = divided(a, length), cos
        sin, sin_old = divided(beta_new, length), sin
        solution += cos * left * way
        left = -sin * left
        old, now, beta = now, divided(new, beta_new), beta_new
    return solution


def leading_eigenpairs(
    times: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, at_once: int = 16, inner_steps: int = 2, most: int = 96, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix and their unit eigenvectors, by Jacobi-Davidson.

    ``times`` multiplies the matrix by the columns it is given.  Each round
    solves the projected problem, locks the leading pairs whose residual is down
    to rounding error, and widens the search space by approximate solutions of
    the correction equations of the ``at_once`` next pairs, for which MINRES
    multiplies all of them together: a pass over the data costs far more than a
    few more columns.  At ``most`` columns the space is cut back to its best ones.
    """
    wanted = min(wanted, size)
    locked = np.zeros((size, 0))
    basis = _orthonormal(np.random.default_rng(seed).standard_normal((size, min(size, at_once))))
    image = times(basis)
    scale = np.linalg.norm(image)
    while True:
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        missing = wanted - locked.shape[1]
        residual = image[:, : missing + at_once] - basis[:, : missing + at_once] * values[: missing + at_once]
        residual -= locked @ (locked.T @ residual)
        done = np.linalg.norm(residual[:, :missing], axis=0) <= max(size, 100) * ROUNDING * scale
        # A space that holds all directions can't be widened: its pairs are as good as they get.
        ready = missing if basis.shape[1] + locked.shape[1] == size else int(np.argmin(np.append(done, False)))
        locked = np.column_stack([locked, basis[:, :ready]])
        if locked.shape[1] >= wanted:
            break
        basis, image, values, residual = basis[:, ready:], image[:, ready:], values[ready:], residual[:, ready : ready + at_once]
        if basis.shape[1] + at_once > most:
            basis, image = basis[:, : most // 2], image[:, : most // 2]
        pair, value = basis[:, : residual.shape[1]], values[: residual.shape[1]]

        def projected(x: np.ndarray, locked: np.ndarray = locked, pair: np.ndarray = pair) -> np.ndarray:
            x = x - locked @ (locked.T @ x)
            return x - pair * np.sum(pair * x, axis=0)

        steps = _minres(lambda x, value=value: projected(times(x) - value * x), -projected(residual), inner_steps)
        new = _orthonormal(projected(steps), locked, basis)
        if not new.shape[1]:
            new = _orthonormal(np.random.default_rng(basis.shape[1]).standard_normal((size, 1)), locked, basis)
        basis, image = np.column_stack([basis, new]), np.column_stack([image, times(new)])
    locked = _orthonormal(locked)
    small = locked.T @ times(locked)
    values, turn = np.linalg.eigh((small + small.T) / 2)
    return values[::-1], locked @ turn[:, ::-1]


# ---- the operator ----------------------------------------------------------------------------


def fit_whitening(table: DataFrame, vector: str = "embedding", components: int = 4) -> Whitening | None:
    """The whitening of a table of vectors; None if it has no usable vector.

    Vectors are rounded down to 256ths, and each distinct one counts once, so
    that copies have no weight.  They are stored as integer blocks in the shared
    folder, and every product with their covariance is one pass over the blocks,
    centred before it multiplies.  Components without any variance are left out.
    Vectors that are null, empty or hold null or non-finite entries are ignored,
    and so are those whose length isn't the most common one.
    """
    spark = table.sparkSession
    folder = f"{ensure_checkpoint_dir(spark)}/whitening-{uuid.uuid4().hex}"
    table.where(usable(table[vector])).select(quantised(table[vector]).alias("x")).distinct().write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    lengths = vectors.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return None
    vectors.where(F.size("x") == lengths["size"]).mapInArrow(_pack, "rows long, sums array<string>, kind string, data binary").write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks").persist(StorageLevel.MEMORY_AND_DISK)
    sums = blocks.select(F.posexplode("sums")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)"))).orderBy("pos").collect()
    centred = CentredVectors(blocks, lengths["count"], [int(row[1]) for row in sums])

    values, vectors_found = leading_eigenpairs(centred.times, centred.size, components)
    real = values > centred.size * ROUNDING * max(centred.total_variance, ROUNDING)
    found, values = vectors_found[:, real], values[real]
    error = 0.0
    if len(values):
        scaled = found / np.sqrt(values)
        error = float(np.abs(scaled.T @ centred.times(scaled) - np.eye(len(values))).max())
    blocks.unpersist()
    return Whitening(centred.count, [int(row[1]) for row in sums], found, values, centred.total_variance, error)


def whitened(table: DataFrame, fit: Whitening | None, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row for each usable vector and component, with the vector's whitened coordinate.

    Columns: the key, ``component`` (from 1, by falling variance), ``n`` (distinct
    vectors), ``deviation`` (exact squared distance from the mean, times n squared),
    ``whitened``, ``explained`` (share of the total variance) and ``identity_error``
    (largest difference between the covariance of the result and the identity).
    Other columns are ignored, repeated rows stay, and without a fit, or without
    any variance, the result is empty.  ``deviation`` is null beyond 64 bits.
    """
    kind = table.schema[key].dataType.simpleString()
    columns = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fit is None or not len(fit.variances):
        return table.sparkSession.createDataFrame([], f"`{key}` {kind}, {columns}")
    scaled, mean, sums, count = fit.components / np.sqrt(fit.variances), fit.mean, fit.sums, fit.count
    wide = len(fit.variances)

    def transform(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        explained = fit.variances / fit.total_variance
        for batch in batches:
            if not len(batch):
                continue
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            order = np.repeat(np.arange(len(batch)), wide)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(order)),
                    pa.array(np.tile(np.arange(1, wide + 1, dtype=np.int32), len(batch))),
                    pa.array(np.full(len(order), count)),
                    _deviations(x, count, sums).take(pa.array(order)),
                    pa.array(((x - mean) @ scaled).ravel()),
                    pa.array(np.tile(explained, len(batch))),
                    pa.array(np.full(len(order), fit.identity_error)),
                ],
                names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    x = quantised(table[vector])
    rows = table.where(usable(table[vector]) & (F.size(table[vector]) == len(sums))).select(table[key].alias("id"), x.alias("x"))
    return rows.mapInArrow(transform, f"id {kind}, {columns}").withColumnRenamed("id", key)


def _deviations(x: np.ndarray, count: int, sums: list[int]) -> pa.Array:
    """Sum of (count * x - sums) squared for each row, exact; null where it takes more than 64 bits."""
    widest = max(count * max(abs(int(x.min())), abs(int(x.max()))) + abs(total) for total in sums)
    if len(sums) * widest**2 < 2**63:
        return pa.array(np.sum((count * x - np.array(sums)) ** 2, axis=1))
    exact = [sum((count * value - total) ** 2 for value, total in zip(row, sums, strict=True)) for row in x.tolist()]
    return pa.array([value if value < 2**63 else None for value in exact], pa.int64())


def whitened_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """All embeddings on the four leading components."""
    table = read_table(spark, location, "embeddings")
    return whitened(table, fit_whitening(table))

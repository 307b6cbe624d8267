"""Whitening embeddings: uncorrelated directions of unit variance, learned from all distinct vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.functions.geometry import finite
from zonepulse.llm.bidiagonal import right_singular_vectors
from zonepulse.llm.tables import read_table
from zonepulse.session import materialize

STEP, OFFSET = 64, 1_000_000
MERGED = 32
BLOCK_ROWS = 1 << 14
OUTPUT = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def _steps(vector: Column) -> Column:
    """A vector in steps of 1/64, from an offset, as integers."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEP) + OFFSET)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column without nulls as an integer matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _blocks(batches, width: int):
    for rows in batches:
        for at in range(0, rows.num_rows, BLOCK_ROWS):
            part = rows.slice(at, BLOCK_ROWS)
            yield part, _matrix(part.column("x"), width)


@dataclass
class Whitening:
    """``n`` vectors with per-dimension ``sums``, their main directions as columns, and each one's variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``n * x - sums`` exactly, and the whitened coordinates of each row."""
        apart = self.n * x - self.sums
        return apart, apart / self.n @ (self.directions / np.sqrt(self.variances))


def _column_sums(vectors: DataFrame, width: int) -> tuple[int, np.ndarray]:
    """The number of rows and the exact sum of each dimension."""

    def scan(batches):
        n, sums = 0, np.zeros(width, np.int64)
        for rows, x in _blocks(batches, width):
            n, sums = n + rows.num_rows, sums + x.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width + 1)), pa.array(np.append(sums, n))], names=["place", "sum"])

    found = vectors.mapInArrow(scan, "place long, sum long").groupBy("place").agg(F.sum("sum")).collect()
    totals = np.zeros(width + 1, np.int64)
    for place, total in found:
        totals[place] = total
    return int(totals[-1]), totals[:-1]


def _triangle(vectors: DataFrame, width: int, n: int, sums: np.ndarray) -> np.ndarray:
    """The triangular factor R of all centred rows, by QR of blocks, then of the factors of blocks."""

    def packed(r: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r.tobytes()], pa.binary())], names=["r"])

    def reduce_rows(batches):
        r = np.zeros((0, width))
        for _, x in _blocks(batches, width):
            r = np.linalg.qr(np.concatenate([r, (n * x - sums) / n]), mode="r")
        if len(r):
            yield packed(r)

    def reduce_factors(batches):
        r = np.zeros((0, width))
        for rows in batches:
            for one in rows.column("r"):
                r = np.linalg.qr(np.concatenate([r, np.frombuffer(one.as_py()).reshape(-1, width)]), mode="r")
        if len(r):
            yield packed(r)

    spark = vectors.sparkSession
    factors = materialize(spark, vectors.mapInArrow(reduce_rows, "r binary"))
    while (left := factors.count()) > 1:
        factors = materialize(spark, factors.repartition(-(-left // MERGED)).mapInArrow(reduce_factors, "r binary"))
    r = np.frombuffer(bytes(factors.first()["r"])).reshape(-1, width)
    return np.concatenate([r, np.zeros((width - len(r), width))])


def fit_whitening(vectors: DataFrame, width: int, components: int) -> Whitening:
    """Directions of greatest variance over all rows of ``vectors`` (``x``, arrays of ``width`` integers)."""
    n, sums = _column_sums(vectors, width)
    if n == 0:
        return Whitening(0, sums, np.zeros((width, 0)), np.zeros(0), 0.0)
    r = _triangle(vectors, width, n, sums)
    squares, directions = right_singular_vectors(r, components)
    return Whitening(n, sums, directions, squares / n, float((r**2).sum() / n))


def _identity_error(vectors: DataFrame, width: int, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    k = len(model.variances)

    def scan(batches):
        products, sums = np.zeros((k, k)), np.zeros(k)
        for _, x in _blocks(batches, width):
            white = model.apply(x)[1]
            products, sums = products + white.T @ white, sums + white.sum(axis=0)
        values = np.concatenate([products.ravel(), sums])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], names=["place", "sum"])

    found = vectors.mapInArrow(scan, "place long, sum double").groupBy("place").agg(F.sum("sum")).collect()
    totals = np.zeros(k * k + k)
    for place, total in found:
        totals[place] = total
    mean = totals[k * k :] / model.n
    covariance = totals[: k * k].reshape(k, k) / model.n - np.outer(mean, mean)
    return float(np.abs(covariance - np.eye(k)).max())


def _exact_squares(apart: np.ndarray) -> pa.Array:
    """Sum of squares per row; null where it doesn't fit 64 bits."""
    fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
    return pa.array((apart * apart).sum(axis=1), pa.int64(), mask=~fits)


def whiten(vectors: DataFrame, components: int = 16, embedding: str = "embedding") -> DataFrame:
    """Whitened coordinates of every usable vector, one row per vector and component.

    Vectors are first put on a grid of 1/64, so equal ones are exactly equal.
    Directions are unit eigenvectors of the covariance of all distinct vectors,
    numbered by falling variance, up to ``components``; those without variance can't
    be scaled to one and are left out. Returns ``vec_id``; ``component``; ``n``,
    the distinct vectors; ``deviation``, the squared distance from their mean times ``n``
    squared (null beyond 64 bits); ``whitened``; ``explained``, the component's share of all
    variance; and ``identity_error``, how far the result is from uncorrelated unit variances.

    Vectors that are null or hold a null, NaN or infinite entry are dropped, and
    so are those of another length than most (the longer one, if tied). Repeated rows
    count once for the directions and each get their rows. Other columns are ignored.

    A vector's numbers never leave its task: tasks send sums, and triangles that are merged in turn.
    """
    spark = vectors.sparkSession
    v = F.col(embedding)
    usable = vectors.select(F.col("vec_id").cast("long"), v.alias("v")).where(
        F.col("v").isNotNull() & (F.size("v") > 0) & F.forall("v", lambda c: F.coalesce(finite(c), F.lit(False)))
    )
    width = usable.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if width is None:
        return spark.createDataFrame([], OUTPUT)
    width = width["width"]
    rows = usable.where(F.size("v") == width).select("vec_id", _steps(F.col("v")).alias("x"))
    distinct = materialize(spark, rows.select("x").distinct())
    model = fit_whitening(distinct, width, components)
    k = len(model.variances)
    if k == 0:
        return spark.createDataFrame([], OUTPUT)
    error = _identity_error(distinct, width, model)

    def scan(batches):
        for part, x in _blocks(batches, width):
            apart, white = model.apply(x)
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("vec_id").take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), model.n)),
                    _exact_squares(apart).take(pa.array(each)),
                    pa.array(white.ravel()),
                    pa.array(np.tile(model.variances / model.total_variance, len(x))),
                    pa.array(np.full(len(each), error)),
                ],
                names=[c.split()[0] for c in OUTPUT.split(", ")],
            )

    return rows.mapInArrow(scan, OUTPUT)


def whitening_report(spark: SparkSession, root: str) -> DataFrame:
    """The stored embeddings in their 16 main uncorrelated directions."""
    return whiten(read_table(spark, root, "embeddings"))

"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix X that stays distributed. Each step
multiplies it by a direction and its transpose by the result, in one pass over
the rows, and makes the new directions orthogonal to all earlier ones. That
leaves a small bidiagonal matrix whose singular values and vectors are those of X.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.llm.vectors import common_length, matrix, usable, whole
from gradelake.llm.words import in_tasks
from gradelake.operators.joins import materialize
from gradelake.workspace import table_path

#: Components become whole numbers: floor(SCALE * x) + SHIFT.
SCALE, SHIFT = 64, 1_000_000
#: Components kept, those of the largest deviation first.
COMPONENTS = 16
#: Deviations below this share of the largest are rounding errors.
NOTHING = 1e-10

#: (XᵀXc, |Xc|², Uᵀ Xc) of a direction c and the left vectors U, which are given as directions too: U = XW.
Product = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, float, np.ndarray]]


@dataclass
class Whitening:
    """How to whiten vectors: their number and sums in the fit, and each component's direction and deviation."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors * self.n - self.sums) / self.n

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.directions.T / self.deviations


def bidiagonalise(product: Product, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Right vectors V and the bidiagonal B of X = U B Vᵀ, by ``dims`` steps with full reorthogonalisation.

    Where a direction leads nowhere new, as with dependent or equal dimensions,
    the next one starts afresh, orthogonal to all before.
    """
    draw = np.random.default_rng(0)
    right, left, images = np.zeros((0, dims)), np.zeros((0, dims)), np.zeros((0, dims))
    small, scale = np.zeros((dims, dims)), 0.0

    def apart(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - (right @ v) @ right
        return v

    rest, link = draw.normal(size=dims), 0.0
    for k in range(dims):
        v = apart(rest)
        v /= np.linalg.norm(v)
        right = np.vstack([right, v])
        c = v - link * left[-1] if link else v
        while True:
            image, square, overlap = product(c, left)
            c, image = c - overlap @ left, image - overlap @ images
            if overlap @ overlap <= 1e-16 * square or square <= (NOTHING * scale) ** 2:
                break
        length = float(np.sqrt(max(square - overlap @ overlap, 0.0)))
        scale = max(scale, length)
        if length <= NOTHING * scale:  # X has nothing in this direction
            length, c, image = 0.0, np.zeros(dims), np.zeros(dims)
        else:
            c, image = c / length, image / length
        left, images = np.vstack([left, c]), np.vstack([images, image])
        small[k, k] = length
        if k + 1 < dims:
            rest = apart(image - length * v)
            link = float(np.linalg.norm(rest))
            if link <= NOTHING * scale:
                rest, link = draw.normal(size=dims), 0.0
            small[k, k + 1] = link
    return right, small


def _sums(batches):
    total = None
    for batch in batches:
        own = matrix(batch.column(0)).sum(axis=0)
        total = own if total is None else total + own
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["place", "value"])


def _each_row(batches, function: Callable[[np.ndarray], np.ndarray]):
    """The sum of a function's values over blocks of rows."""
    total = sum(function(matrix(batch.column(0))) for batch in batches if batch.num_rows)
    if np.ndim(total):
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["place", "value"])


def _summed(vectors: DataFrame, function: Callable, kind: str = "double") -> np.ndarray:
    """Values that tasks give by place, summed over all tasks.

    Each task gives a few numbers for each dimension, so one task can add them up;
    more would only make the many passes slower.
    """
    found = in_tasks(vectors, function, f"place int, value {kind}").repartition(1).groupBy("place").agg(F.sum("value").alias("value")).collect()
    return np.array([r.value for r in sorted(found)])


def _products(block: np.ndarray, own: Whitening, c: np.ndarray, left: np.ndarray) -> np.ndarray:
    block = own.centred(block)
    along = block @ c
    return np.concatenate([along @ block, [along @ along, np.vdot(block, block)], along @ (block @ left.T)])


def _covariances(block: np.ndarray, own: Whitening) -> np.ndarray:
    white = own(block)
    return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from ``vectors`` (column x, arrays of whole numbers), each distinct one counted once.

    Returns None if there are none. Equal vectors have no components, and dependent
    dimensions fewer than ``components``. Each step of the bidiagonalisation is one
    pass over the distinct vectors; what leaves the tasks is a few numbers for each
    dimension.
    """
    distinct = materialize(vectors.select("x").distinct())
    dims = common_length(distinct.frame, "x")
    if not dims:
        return None
    own = Whitening(distinct.rows, _summed(distinct.frame, _sums, "long"), np.zeros((0, dims)), np.zeros(0), np.zeros(0))
    total = 0.0

    def product(c: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
        nonlocal total
        found = _summed(distinct.frame, partial(_each_row, function=partial(_products, own=own, c=c, left=left)))
        total = found[dims + 1]
        return found[:dims], found[dims], found[dims + 2 :]

    right, small = bidiagonalise(product, dims)
    _, values, turns = np.linalg.svd(small)
    kept = int(np.count_nonzero(values[:components] > NOTHING * values[0]))
    own.directions, own.deviations = (turns @ right)[:kept], values[:kept] / np.sqrt(own.n)
    own.explained = values[:kept] ** 2 / total if kept else np.zeros(0)
    if kept:
        found = _summed(distinct.frame, partial(_each_row, function=partial(_covariances, own=own))) / own.n
        covariance = found[kept:].reshape(kept, kept) - np.outer(found[:kept], found[:kept])
        own.identity_error = float(np.abs(covariance - np.eye(kept)).max())
    return own


def _whiten(batches, own: Whitening):
    for batch in batches:
        vectors = matrix(batch.column(1))
        white, apart = own(vectors), vectors * own.n - own.sums
        fits = np.square(apart.astype(np.float64)).sum(axis=1) < 2.0**62
        deviation = pa.array(np.where(fits, np.square(apart).sum(axis=1), 0), mask=~fits)
        lists = pa.ListArray.from_arrays(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1], white.ravel())
        yield pa.RecordBatch.from_arrays([batch.column(0), deviation, lists], names=["vec_id", "deviation", "whitened"])


def whiten(vectors: DataFrame, own: Whitening) -> DataFrame:
    """vec_id, deviation and whitened (one number a component) of vectors (vec_id, x).

    ``deviation`` is the squared distance from the mean times n², a whole number;
    null where it passes 64 bits.
    """
    return in_tasks(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "x"), partial(_whiten, own=own), "vec_id long, deviation long, whitened array<double>")


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and x of embeddings; null vectors and those with null or non-finite components are left out."""
    return embeddings.where(usable(F.col("embedding"))).select("vec_id", whole(F.col("embedding"), SCALE, SHIFT).alias("x"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The first 16 whitened components of every usable embedding, one row each.

    Repeated vectors are whitened each time; without usable or different ones there are no rows.
    """
    vectors = whole_vectors(spark.read.parquet(table_path(tables, "embeddings")))
    own = fit_whitening(vectors)
    kind = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if own is None or not len(own.deviations):
        return spark.createDataFrame([], kind)
    explained = F.array(*[F.lit(float(e)) for e in own.explained])
    each = whiten(vectors, own).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return each.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(own.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(own.identity_error).alias("identity_error"),
    )

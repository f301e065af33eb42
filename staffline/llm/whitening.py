"""Whitening of embeddings: coordinates along their leading principal components, each with variance one.

The components come from the Jacobi-Davidson method.  It only needs products of the
covariance with a few vectors, so the covariance itself is never formed: every product is
one distributed pass in which each task multiplies its own centred vectors.  A Rayleigh-Ritz
step picks the best approximations in a small subspace; each that is not yet exact gets a
correction from an equation projected off the approximations, solved by a few steps of
MINRES, and the corrections enlarge the subspace.  Components whose residuals have
reached double precision are locked, and the search ends when all are.

Entries are whole numbers on a grid, so that counts, sums and deviations are exact, and
vectors are centred before anything is multiplied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.frames import pick, store

COMPONENTS = 16
#: Steps of MINRES for a correction; each is a pass over the vectors.
INNER_STEPS = 4
#: A residual this small, relative to the largest eigenvalue, is rounding.
PRECISION = 64 * np.finfo(float).eps
#: Directions with less variance than this, relative to the largest, have none.
NO_VARIANCE = 1e-12
#: Larger entries have no exact place on the grid.
_LARGEST = float(2**40)
_WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def on_grid(embeddings: DataFrame, steps: int = 64, offset: int = 0, id_column: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """``(vec_id, x)``: each entry as the number of whole steps of ``1 / steps`` below it, plus ``offset``.

    Vectors that are null, or hold a null, a non-finite number or one beyond 2^40, are left out,
    and so are vectors of another length than most.
    """
    wrong = F.exists("v", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) > _LARGEST))
    rows = (pick(embeddings, vec_id=id_column, v=vector).select(F.col("vec_id").cast("long"), F.col("v").cast("array<double>"))
            .where(F.col("v").isNotNull() & ~wrong))
    usual = rows.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return (rows.where(F.size("v") == (usual.length if usual else 0))
            .select("vec_id", F.transform("v", lambda c: F.floor(c * steps) + offset).alias("x")))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        if batch.num_rows:
            yield batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all blocks of vectors; one number for each place reaches the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((part(block) for block in _blocks(batches)), start=np.zeros(1))
        yield pa.RecordBatch.from_pydict({"place": pa.array(np.arange(total.size), pa.int32()), "value": pa.array(total.ravel())})

    sums = vectors.select("x").mapInArrow(run, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    values = {row.place: row.value for row in sums.collect()}
    return np.array([values[i] for i in range(len(values))])


@dataclass
class Centre:
    """The exact mean ``whole + rest / n`` of ``n`` vectors."""

    n: int
    whole: np.ndarray
    rest: np.ndarray

    def centred(self, block: np.ndarray) -> np.ndarray:
        return (block - self.whole) - self.rest / self.n

    def deviation(self, block: np.ndarray) -> pa.Array:
        """The sum of ``(n * x - S)^2`` for each vector, where S is the sum of all; null beyond 64 bits."""
        away = block - self.whole
        if (float(np.abs(away).max(initial=0)) + 1) ** 2 * float(self.n) ** 2 * block.shape[1] < 2**62:
            return pa.array(((away * self.n - self.rest) ** 2).sum(1))
        exact = ((away.astype(object) * self.n - self.rest.astype(object)) ** 2).sum(1)
        return pa.array([int(v) if v < 2**63 else None for v in exact], pa.int64())


def centre(vectors: DataFrame) -> Centre | None:
    """The mean of all vectors, from exact sums; None without vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sums of the high and the low halves stay within 64 bits.
        for block in _blocks(batches):
            high, low = (block >> 26).sum(0), (block & (1 << 26) - 1).sum(0)
            yield pa.RecordBatch.from_pydict({"place": pa.array(np.arange(len(low)), pa.int32()), "high": pa.array(high),
                                              "low": pa.array(low), "n": pa.array(np.full(len(low), len(block)))})

    sums = (vectors.select("x").mapInArrow(run, "place int, high long, low long, n long").groupBy("place")
            .agg(F.sum("high").alias("high"), F.sum("low").alias("low"), F.sum("n").alias("n")).orderBy("place").collect())
    if not sums:
        return None
    n = sums[0].n
    parts = [divmod((row.high << 26) + row.low, n) for row in sums]
    return Centre(n, *np.array(parts, np.int64).T)


def _minres(apply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``apply(x) = right``, one for each column, all advanced by the same products."""
    def over(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros(np.broadcast(a, b).shape), where=b > tiny)

    tiny = np.finfo(float).tiny
    left = beta = np.linalg.norm(right, axis=0)
    x = last = before = older = np.zeros_like(right)
    v, beta = over(right, beta), np.zeros_like(beta)
    cos = cos_last = np.ones_like(beta)
    sin = sin_last = np.zeros_like(beta)
    for _ in range(steps):
        z = apply(v) - beta * last
        alpha = (v * z).sum(0)
        z = z - alpha * v
        size = np.linalg.norm(z, axis=0)
        first = cos * alpha - cos_last * sin * beta
        length = np.hypot(first, size)
        direction = over(v - sin_last * beta * older - (sin * alpha + cos_last * cos * beta) * before, length)
        cos, cos_last, sin, sin_last = over(first, length), cos, over(size, length), sin
        x = x + cos * left * direction
        left = -sin * left
        last, v, beta, older, before = v, over(z, size), size, before, direction
    return x


def _against(basis: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``columns`` add to ``basis``."""
    for _ in range(2):
        columns = columns - basis @ (basis.T @ columns)
        sizes = np.linalg.norm(columns, axis=0)
        columns = columns[:, sizes > 0] / sizes[sizes > 0]
        if columns.shape[1]:
            left, weights, _ = np.linalg.svd(columns, full_matrices=False)
            columns = left[:, weights > 1e-10]
    return columns


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int,
                       inner_steps: int = INNER_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric operator, falling, and their unit eigenvectors as columns.

    ``product(columns)`` applies the operator.  The subspace starts with random
    vectors of a fixed seed and restarts from its best ones when it is four times as large.
    """
    wanted = min(wanted, size)
    basis = np.linalg.qr(np.random.default_rng(7).normal(size=(size, min(size, wanted + 4))))[0]
    images = product(basis)
    locked = 0
    while True:
        small = basis.T @ images
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        residuals = images[:, :wanted] - basis[:, :wanted] * values[:wanted]
        exact = np.linalg.norm(residuals, axis=0) <= PRECISION * max(abs(values[0]), np.finfo(float).tiny)
        # Components are locked from the largest on, so that none is passed over.
        locked = max(locked, wanted if exact.all() else int(np.argmin(exact)))
        if locked == wanted or basis.shape[1] == size:
            return values[:wanted], basis[:, :wanted]
        found, open_values = basis[:, :wanted], values[locked:wanted]

        def corrected(columns: np.ndarray) -> np.ndarray:
            columns = columns - found @ (found.T @ columns)
            image = product(columns) - columns * open_values
            return image - found @ (found.T @ image)

        right = residuals[:, locked:]
        steps = _minres(corrected, found @ (found.T @ right) - right, inner_steps)
        if basis.shape[1] + steps.shape[1] > 4 * wanted + 4:
            basis, images = basis[:, :2 * wanted], images[:, :2 * wanted]
        new = _against(basis, steps)
        if not new.shape[1]:
            return values[:wanted], basis[:, :wanted]
        basis, images = np.hstack([basis, new]), np.hstack([images, product(new)])


@dataclass
class Whitening:
    """Centre and components of a set of vectors, and how exact they are."""

    centre: Centre
    vectors: np.ndarray
    variances: np.ndarray
    trace: float
    identity_error: float

    def whitened(self, block: np.ndarray) -> np.ndarray:
        return self.centre.centred(block) @ self.vectors / np.sqrt(self.variances)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Components of the distinct vectors ``x``; None where nothing varies.

    There are fewer components if the vectors vary in fewer directions.
    """
    distinct = store(vectors.select("x").distinct(), "whitening")
    middle = centre(distinct)
    if middle is None or not len(middle.whole):
        return None
    size = len(middle.whole)

    def product(columns: np.ndarray) -> np.ndarray:
        def part(block: np.ndarray) -> np.ndarray:
            block = middle.centred(block)
            return block.T @ (block @ columns)
        return _total(distinct, part).reshape(size, -1) / middle.n

    trace = float(_total(distinct, lambda block: np.array([(middle.centred(block) ** 2).sum()]))[0]) / middle.n
    if trace == 0:
        return None
    variances, found = leading_eigenpairs(product, size, components)
    varies = variances > NO_VARIANCE * variances[0]
    model = Whitening(middle, found[:, varies], variances[varies], trace, 0.0)

    def moments(block: np.ndarray) -> np.ndarray:
        block = np.column_stack([model.whitened(block), np.ones(len(block))])
        return block.T @ block

    sums = _total(distinct, moments).reshape(varies.sum() + 1, -1) / middle.n
    covariance = sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1])
    model.identity_error = float(np.abs(covariance - np.eye(len(covariance))).max())
    return model


def whiten(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """A row for each vector and component: its whitened coordinate, and what share of the variance the component explains.

    ``deviation`` is the squared distance from the mean, times ``n`` squared.  Repeated rows stay;
    without a model there are no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(model.variances)
        for batch in batches:
            for block in _blocks([batch]):
                places = pa.array(np.repeat(np.arange(len(block)), count))
                yield pa.RecordBatch.from_arrays([
                    batch.column("vec_id").take(places), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(block))),
                    pa.array(np.full(len(places), model.centre.n)), model.centre.deviation(block).take(places),
                    pa.array(model.whitened(block).ravel()), pa.array(np.tile(model.variances / model.trace, len(block))),
                    pa.array(np.full(len(places), model.identity_error))], names=[c.split(" ")[0] for c in _WHITENED.split(", ")])

    if model is None:
        return vectors.sparkSession.createDataFrame([], _WHITENED)
    return vectors.select("vec_id", "x").mapInArrow(run, _WHITENED)

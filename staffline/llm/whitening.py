"""Whitening of vectors with covariances from sums of squares alone.

The covariance of two dimensions follows from three variances: that of their sum, less those of the
two themselves, halved. So one pass adds up squares, for every dimension and for the sum of every
pair, of values that are centred first. Components are counted in whole steps, which keeps all sums
exact; only the small matrix of covariances becomes floating point, for its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.llm.shared import checkpointed

EXACT = "decimal(38,0)"
#: Components with less than this share of the variance are rounding errors.
LEAST_SHARE = 1e-12


def whole_steps(vector: Column, steps: int) -> Column:
    """Components in whole ``1/steps``, rounded down; null if one is null or not finite."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("long")))


def whiten(rows: DataFrame, *, key: str = "vec_id", vector: str = "embedding", steps: int = 256, most: int = 4) -> DataFrame:
    """The first ``most`` whitened components of every vector, one row each.

    Components are first counted in whole ``1/steps``. The fit sees each distinct vector once, so
    copies do not bend it, and the result has every row. Left out are vectors that are null, empty
    or hold a null or non-finite component. Vectors of different lengths are fitted apart.

    Columns: ``key``, ``component`` (from 1, by falling variance), ``n`` (vectors in the fit),
    ``deviation`` (sum of the squares of ``n * x - sum`` over the dimensions, exact), ``whitened``,
    ``explained`` (share of the variance) and ``identity_error`` (how far the covariance of the
    whitened fit is from the identity, at most). Where nothing varies in a component, as with fewer
    vectors than components, ``whitened`` is null.
    """
    found = rows.select(F.col(key).alias("key"), whole_steps(F.col(vector), steps).alias("x")).where("x IS NOT NULL")
    fit = checkpointed(found.select("x").distinct())
    models = {size: Model(n, sums) for size, (n, *sums) in _totals(fit, lambda x: _sum(x, counted=True), EXACT).items()}
    # a task returns a number for each pair of dimensions, so it gets at least as many vectors as there are pairs
    pairs = sum(size * (size + 1) // 2 for size in models)
    shared = fit.coalesce(max(1, sum(model.n for model in models.values()) // max(1, pairs)))
    for size, squares in _totals(shared, lambda x: _pair_squares(x - models[x.shape[1]].middle), EXACT).items():
        models[size].solve(squares, most)
    for size, products in _totals(fit, lambda x: _products(models[x.shape[1]].project(x)), "double").items():
        models[size].check(products)

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, x in _matrices(batch.column("x")):
                model = models[x.shape[1]]
                width = len(model.shares)
                keys = batch.column("key").take(pa.array(np.repeat(places, width)))
                repeated = lambda values: pa.array(np.tile(values, len(x)))
                values = model.project(x).ravel()
                columns = [
                    keys, repeated(np.arange(1, width + 1, dtype=np.int32)), repeated(np.full(width, model.n)),
                    _decimals(model.deviations(x)).take(pa.array(np.repeat(np.arange(len(x)), width))),
                    pa.array(values, mask=np.isnan(values)), repeated(model.shares), repeated(np.full(width, model.error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = rows.schema[key].dataType.simpleString()
    numbers = f"component int, n long, deviation {EXACT}, whitened double, explained double, identity_error double"
    return found.mapInArrow(whitened, f"key {kind}, {numbers}").withColumnRenamed("key", key)


class Model:
    """What the fit knows about vectors of one length."""

    def __init__(self, n: int, sums: list[int]):
        self.n, self.sums = n, sums
        self.middle = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)  # nearest whole mean

    def solve(self, squares: list[int], most: int) -> None:
        """Assemble the covariances from squares centred on :attr:`middle`, and find their main axes.

        What the mean differs from its nearest whole number is taken off exactly.
        """
        size, n = len(self.sums), self.n
        rest = [s - n * int(m) for s, m in zip(self.sums, self.middle)]
        pairs = dict(zip(zip(*np.triu_indices(size)), squares))
        scaled = lambda i, j: n * pairs[i, j] - (rest[i] if i == j else rest[i] + rest[j]) ** 2  # n * n * variance
        own = [scaled(i, i) for i in range(size)]
        covariance = np.empty((size, size))
        for i, j in pairs:
            covariance[i, j] = covariance[j, i] = own[i] / (n * n) if i == j else (scaled(i, j) - own[i] - own[j]) / (2 * n * n)
        spread, axes = np.linalg.eigh(covariance)
        spread, axes = spread[::-1][:most], axes[:, ::-1][:, :most]
        total = sum(own) / (n * n)
        self.shares = np.clip(spread / total, 0, None) if total else np.zeros(len(spread))
        self.axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])])
        self.scale = np.where(self.shares > LEAST_SHARE, np.sqrt(np.clip(spread, 0, None)), np.nan)

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sum``, exact."""
        largest = max(int(np.abs(x).max(initial=0)) * self.n, *map(abs, self.sums))
        x = x.astype(object) if 4 * largest**2 * x.shape[1] >= 2**63 else x
        return x * self.n - np.array(self.sums, x.dtype)

    def deviations(self, x: np.ndarray) -> np.ndarray:
        return (self.centred(x) ** 2).sum(axis=1)

    def project(self, x: np.ndarray) -> np.ndarray:
        return (self.centred(x) / self.n).astype(float) @ self.axes / self.scale

    def check(self, products: list[float]) -> None:
        """Compare the covariance of whitened values, from their sums and products, with the identity."""
        width = len(self.shares)
        means, moments = np.split(np.array(products) / self.n, [width])
        error = np.abs(moments.reshape(width, width) - np.outer(means, means) - np.eye(width))
        self.error = float(np.nanmax(error)) if not np.isnan(error).all() else 0.0


def _matrices(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows of each length, and their vectors as a matrix."""
    sizes = vectors.value_lengths().to_numpy()
    for size in np.unique(sizes):
        places = np.flatnonzero(sizes == size)
        yield places, vectors.take(pa.array(places)).flatten().to_numpy().reshape(-1, size)


def _sum(x: np.ndarray, counted: bool = False) -> np.ndarray:
    x = x.astype(object) if np.abs(x).max(initial=0) >= 2**40 else x
    return np.append([len(x)] if counted else [], x.sum(axis=0)).astype(object)


def _pair_squares(x: np.ndarray) -> np.ndarray:
    """Sums of squares of every dimension and of the sum of every pair, by rows of the upper triangle."""
    x = x.astype(object) if 4 * len(x) * int(np.abs(x).max(initial=0)) ** 2 >= 2**63 else x
    parts = []
    for i in range(x.shape[1]):
        both = x[:, i:] + x[:, i : i + 1]
        both[:, 0] = x[:, i]
        parts.append((both * both).sum(axis=0))
    return np.concatenate(parts)


def _products(w: np.ndarray) -> np.ndarray:
    return np.append(w.sum(axis=0), w.T @ w)


def _decimals(values: np.ndarray) -> pa.Array:
    if values.dtype == object:
        return pa.array([Decimal(int(v)) for v in values], pa.decimal128(38, 0))
    return pa.array(values).cast(pa.decimal128(38, 0))


def _totals(fit: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[int, list]:
    """Add up the measures of all vectors of each length; what returns depends on the length alone."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in _matrices(batch.column("x")):
                sums[x.shape[1]] = sums.get(x.shape[1], 0) + measure(x).astype(object if kind == EXACT else float)
        for size, values in sums.items():
            columns = [pa.array(np.full(len(values), size)), pa.array(np.arange(len(values)))]
            yield pa.RecordBatch.from_arrays([*columns, _decimals(values) if kind == EXACT else pa.array(values)], ["size", "place", "total"])

    rows = fit.mapInArrow(partial, f"size long, place long, total {kind}").groupBy("size", "place").agg(F.sum("total").alias("total"))
    out: dict[int, list] = {}
    for row in rows.orderBy("size", "place").toLocalIterator():
        out.setdefault(row.size, []).append(int(row.total) if kind == EXACT else row.total)
    return out

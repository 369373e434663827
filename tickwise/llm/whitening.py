"""Whiten embeddings: rotate them onto their main directions and give each the variance one.

The directions are eigenvectors of the covariance V. They are found by subspace
iteration, whose passes over the data each give V times a block of vectors, so V
itself is never formed. Before a block is orthogonalised, a Chebyshev polynomial
of V damps the part of the spectrum that isn't wanted: its three-term recurrence
takes one pass a degree. Rayleigh-Ritz then turns the block into approximate
eigenvectors, until their residuals certify them and can't be lowered further.

Values are first put on a grid, so that sums and means are exact, and each
distinct vector counts once. The distinct vectors are stored as binary blocks,
which a pass reads without unpacking rows.
"""

from __future__ import annotations

import dataclasses
import decimal
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.sources.sinks import materialize

COMPONENTS = 16
GRID, OFFSET = 64, 1_000_000
BLOCK_VECTORS = 4096
EXACT_STEPS = 12
GROWTH = 1e8  # most by which a filter may favour one wanted vector over another
DEGREE = 12
ITERATIONS = 200
TOLERANCE = 1e-12  # residual against the largest eigenvalue
ADDERS = 8


@dataclasses.dataclass
class Whitening:
    """What ``fit`` has found: ``n`` distinct vectors with the sums ``sums``, and their main directions."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray  # one column for each component
    values: np.ndarray
    trace: float
    identity_error: float


def grid_vectors(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """Adds ``x``: each entry c as the whole number floor(64 c) + 1,000,000.

    Drops rows whose vector is null or empty, holds a null, NaN or infinite entry
    or one beyond 10**15, or differs in length from most (of two lengths that are
    as frequent, the greater one stays).
    """
    c = F.col(column)
    usable = c.isNotNull() & (F.size(c) > 0) & F.forall(c, lambda v: F.coalesce(F.abs(v.cast("double")) <= 1e15, F.lit(False)))
    found = embeddings.where(usable)
    lengths = found.groupBy(F.size(c).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    on_grid: Column = F.transform(c, lambda v: F.floor(v.cast("double") * GRID).cast("long") + OFFSET)
    return found.where(F.size(c) == (lengths["length"] if lengths else 0)).withColumn("x", on_grid)


def _blocks(vectors: DataFrame) -> DataFrame:
    """(data): the distinct vectors, up to 4096 of them in a row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch["x"].to_list()).astype("<i8") if len(batch) else np.empty((0, 1), "<i8")
            for at in range(0, len(x), BLOCK_VECTORS):
                yield pd.DataFrame({"data": [x[at : at + BLOCK_VECTORS].tobytes()]})

    return vectors.select("x").distinct().mapInPandas(run, "data binary")


def _total(blocks: DataFrame, shape: tuple[int, ...], dtype: type, part) -> np.ndarray:
    """The sum of ``part(data)`` over all blocks, added up by tasks first; a few rows reach the driver."""
    zero = lambda: np.zeros(shape, dtype)

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum((part(np.frombuffer(x, "<i8")) for batch in batches for x in batch["data"]), zero())
        yield pd.DataFrame({"total": [total.tobytes()]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum((np.frombuffer(x, dtype).reshape(shape) for batch in batches for x in batch["total"]), zero())
        yield pd.DataFrame({"total": [total.tobytes()]})

    rows = blocks.mapInPandas(each, "total binary").repartition(ADDERS).mapInPandas(add, "total binary").collect()
    return sum((np.frombuffer(r["total"], dtype).reshape(shape) for r in rows), zero())


class Covariance:
    """V times a block of vectors, by a pass over the data; vectors are centred before they are multiplied."""

    def __init__(self, blocks: DataFrame, size: int):
        self.blocks, self.size = blocks, size
        found = _total(blocks, (size + 1,), np.int64, lambda x: np.append(x.reshape(-1, size).sum(axis=0), len(x) // size))
        self.sums, self.n = found[:-1], int(found[-1])
        centred = self.centred
        self.trace = float(_total(blocks, (), np.float64, lambda x: np.square(centred(x)).sum())) / max(self.n, 1)

    @property
    def centred(self):
        n, sums, size = self.n, self.sums, self.size
        return lambda x: (n * x.reshape(-1, size) - sums) / n

    def times(self, q: np.ndarray) -> np.ndarray:
        centred = self.centred

        def part(x: np.ndarray) -> np.ndarray:
            c = centred(x)
            return c.T @ (c @ q)

        return _total(self.blocks, q.shape, np.float64, part) / self.n


def spectrum_floor(v: Covariance, steps: int, rng: np.random.Generator) -> float:
    """A value that hardly any eigenvalue lies below, by some Lanczos steps."""
    q = [rng.standard_normal(v.size)]
    q[0] /= np.linalg.norm(q[0])
    diagonal, beside = [], []
    for _ in range(min(steps, v.size)):
        w = v.times(q[-1][:, None])[:, 0]
        diagonal.append(q[-1] @ w)
        for _ in range(2):
            w -= np.array(q).T @ (np.array(q) @ w)
        beside.append(np.linalg.norm(w))
        if beside[-1] <= 1e-10 * v.trace:
            return 0.0
        q.append(w / beside[-1])
    ritz = np.linalg.eigvalsh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
    return max(0.0, ritz[0] - beside[-1])


def filtered(v: Covariance, q: np.ndarray, low: float, high: float, degree: int) -> np.ndarray:
    """A Chebyshev polynomial of V times ``q``: small for eigenvalues from ``low`` to ``high``, large above."""
    centre, half = (high + low) / 2, (high - low) / 2
    shifted = lambda y: (v.times(y) - centre * y) / half
    before, now = q, shifted(q)
    for _ in range(degree - 1):
        before, now = now, 2 * shifted(now) - before
    return now


def main_directions(v: Covariance, components: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvectors with the largest eigenvalues, in falling order, and these.

    The block has twice as many vectors as are wanted. Where that is all there
    are, the first Rayleigh-Ritz step is exact. Directions without variance are left out.
    """
    rng = np.random.default_rng(seed)
    wanted, width = min(components, v.size), min(2 * components, v.size)
    q = np.linalg.qr(rng.standard_normal((v.size, width)))[0]
    low = spectrum_floor(v, EXACT_STEPS, rng) if width < v.size else 0.0
    settled = np.inf
    for _ in range(ITERATIONS):
        vq = v.times(q)
        h = q.T @ vq
        values, turn = np.linalg.eigh((h + h.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, vq = q @ turn, vq @ turn
        residual, before = np.linalg.norm(vq - q * values, axis=0)[:wanted].max(), settled
        settled = residual if residual <= TOLERANCE * values[0] else np.inf
        if width == v.size or before / 2 < settled < np.inf:
            real = values[:wanted] > TOLERANCE * v.size * max(values[0], 0.0)
            return q[:, :wanted][:, real], values[:wanted][real]
        high, low = values[-1], min(low, values[-1] / 2)
        place = lambda e: np.arccosh(max(1.0, (2 * e - high - low) / (high - low)))
        apart = place(values[0]) - place(values[wanted - 1])
        degree = int(np.clip(np.log(GROWTH) / max(apart, 1e-9), 2, DEGREE))
        y = filtered(v, q, low, high, degree)
        q = np.linalg.qr(y / np.linalg.norm(y, axis=0))[0]
    raise ArithmeticError(f"the directions haven't settled in {ITERATIONS} iterations")


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of the rows of :func:`grid_vectors`, repeated vectors counted once; None without rows."""
    blocks = materialize(vectors.sparkSession, _blocks(vectors), "whitening")
    one = vectors.select(F.size("x").alias("size")).first()
    if one is None:
        return None
    v = Covariance(blocks, one["size"])
    q, values = main_directions(v, components)
    centred, scaled = v.centred, q / np.sqrt(values)

    def part(x: np.ndarray) -> np.ndarray:
        w = centred(x) @ scaled
        return w.T @ w

    k = len(values)
    error = np.abs(_total(blocks, (k, k), np.float64, part) / v.n - np.eye(k)).max(initial=0.0)
    return Whitening(v.n, v.sums, q, values, v.trace, float(error))


def whitened(vectors: DataFrame, model: Whitening, row_id: str = "vec_id") -> DataFrame:
    """(row, deviation, whitened): each row's coordinates along the components, each with variance one.

    ``deviation`` is the exact squared distance from the mean, times the square of
    the number of distinct vectors. Repeated rows are kept, other columns ignored.
    """
    rows = vectors.select(F.col(row_id).alias("row"), "x")
    scaled, n, sums = model.vectors / np.sqrt(model.values), model.n, model.sums

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            off = n * np.stack(batch["x"].to_list()) - sums
            if float(np.abs(off).max()) ** 2 * off.shape[1] >= 2**63:  # beyond 64 bits
                off = off.astype(object)
            squares = (off * off).sum(axis=1)
            out = (off.astype(float) / n) @ scaled
            yield pd.DataFrame({"row": batch["row"], "deviation": [decimal.Decimal(int(x)) for x in squares], "whitened": list(out)})

    return rows.mapInPandas(run, f"row {rows.schema['row'].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>")

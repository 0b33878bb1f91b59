"""Embedding whitening: principal axes of a table of vectors, and its rows along them at unit variance.

Entries are put on a grid of 1/``GRID``, so that sums are exact.  Every
distinct vector counts once in the fit.  Spark sums the scatter of the centred
vectors entry by entry; what reaches the driver is one matrix of the vectors'
dimension, whatever the number of rows.  Pivoted Cholesky factors it into a
triangle, whose columns are then rotated against each other until all are
orthogonal (one-sided Jacobi).  Their squared norms are the eigenvalues, and
the columns at unit length the components.

Rows whose vector is null, or holds a null, an infinite or a NaN entry, are
left out.  So are vectors of another length than ``dimension``, by default the
most frequent length (the greater one of equally frequent ones).  Directions
without any variance are no components, so a table of equal vectors has none,
and neither has an empty one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import read, stored

GRID = 256
COMPONENTS = 4
CHUNK = 1 << 16  # vectors multiplied at a time
SWEEPS = 60


@dataclass
class Whitening:
    n: int
    sums: np.ndarray  # exact, per dimension
    components: np.ndarray  # one row each, by falling eigenvalue
    eigenvalues: np.ndarray
    trace: float


def usable(table: DataFrame, id_column: str, vector: str, dimension: int | None = None) -> DataFrame:
    """``(id, x)`` of the rows with a whole finite vector; ``x`` holds its entries on the grid."""
    entry = F.col(vector)
    finite = entry.isNotNull() & F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    rows = table.where(finite).select(F.col(id_column).alias("id"), F.transform(entry, lambda c: F.floor(GRID * c.cast("double"))).alias("x"))
    if dimension is None:
        common = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
        dimension = common["d"] if common else 0
    return rows.where(F.size("x") == dimension)


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def centred_scatter(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Sum over the rows of ``vectors(x)`` of the outer product of ``x - mean`` with itself."""
    d = len(mean)

    def run(batches):
        total = np.zeros((d, d))
        for batch in batches:
            x = _matrix(batch.column(0))
            for at in range(0, len(x), CHUNK):
                y = x[at : at + CHUNK] - mean
                total += y.T @ y
        if total.any():
            i, j = np.triu_indices(d)
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], names=["i", "j", "v"])

    out = np.zeros((d, d))
    for r in vectors.select("x").mapInArrow(run, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).collect():
        out[r["i"], r["j"]] = out[r["j"], r["i"]] = r["v"]
    return out


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """``g`` with ``g @ g.T`` equal to the positive semidefinite ``a``, one column for each rank.

    Each step takes the greatest diagonal entry left; it ends when none exceeds rounding.
    """
    rest, columns = a.copy(), []
    limit = len(a) * np.finfo(float).eps * max(a.diagonal().max(initial=0), 0)
    for _ in range(len(a)):
        k = int(np.argmax(rest.diagonal()))
        if rest[k, k] <= limit:
            break
        g = rest[:, k] / np.sqrt(rest[k, k])
        rest -= np.outer(g, g)
        rest[k] = rest[:, k] = 0  # exactly, where rounding would leave a trace
        columns.append(g)
    return np.array(columns).reshape(len(columns), len(a)).T


def orthogonal_columns(g: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns of ``g`` until all are orthogonal; ``g @ g.T`` stays the same.

    The pairs of a step have no column in common, so a step is one array operation.
    """
    g = np.pad(g, ((0, 0), (0, g.shape[1] % 2)))  # a column of zeros completes the pairs
    n = g.shape[1]
    players = np.arange(n)
    for _ in range(SWEEPS):
        worst = 0.0
        for _ in range(n - 1):
            p, q = players[: n // 2], players[n // 2 :][::-1]
            x, y = g[:, p], g[:, q]
            xx, yy, xy = (x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)
            turn = np.abs(xy) > np.finfo(float).eps * np.sqrt(xx * yy)
            if turn.any():
                worst = max(worst, float((np.abs(xy[turn]) / np.sqrt(xx[turn] * yy[turn])).max()))
                zeta = (yy - xx) / np.where(turn, 2 * xy, 1)
                t = np.where(zeta >= 0, 1, -1) / (np.abs(zeta) + np.hypot(1, zeta))
                c = np.where(turn, 1 / np.hypot(1, t), 1)
                s = np.where(turn, c * t, 0)
                g[:, p], g[:, q] = c * x - s * y, s * x + c * y
            players = np.concatenate((players[:1], players[-1:], players[1:-1]))
        if worst < 1e-15 * len(g):
            break
    return g


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit on distinct grid vectors ``(x)`` of one length."""
    d = vectors.select(F.size("x").alias("d")).first()
    if d is None:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    d = d["d"]
    first = vectors.select(F.count("*").alias("n"), F.array(*(F.sum(F.get("x", F.lit(k))) for k in range(d))).alias("sums")).first()
    n, sums = first["n"], np.array(first["sums"], np.int64)
    scatter = centred_scatter(vectors, sums / n)
    g = orthogonal_columns(pivoted_cholesky(scatter))
    norms = np.sqrt((g * g).sum(axis=0))
    order = [k for k in np.argsort(-norms, kind="stable")[:components] if norms[k] > 0]
    return Whitening(n, sums, (g[:, order] / norms[order]).T, norms[order] ** 2 / n, float(np.trace(scatter)) / n)


def whiten(rows: DataFrame, fit: Whitening) -> DataFrame:
    """``(id, x, deviation, whitened)`` of grid vectors.

    ``whitened`` has one entry a component.  ``deviation`` is the squared
    distance from the mean times the squared number of fitted vectors, exact,
    or null where it exceeds a long.
    """
    axes = fit.components / np.sqrt(fit.eigenvalues)[:, None] if len(fit.eigenvalues) else np.zeros((0, len(fit.sums)))

    def run(batches):
        for batch in batches:
            x = _matrix(batch.column(1))
            if not len(x):
                continue
            far = x * np.int64(fit.n) - fit.sums
            size = ((x * float(fit.n) - fit.sums) ** 2).sum(axis=1)
            values = (x - fit.sums / fit.n) @ axes.T
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(axes)), pa.array(values.reshape(-1)))
            deviation = pa.array((far * far).sum(axis=1), mask=size >= 9.2e18)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), deviation, lists], names=["id", "x", "deviation", "whitened"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.select("id", "x").mapInArrow(run, f"id {kind}, x array<long>, deviation long, whitened array<double>")


def identity_error(vectors: DataFrame, fit: Whitening) -> float | None:
    """How far the covariance of the whitened fit vectors is from the identity, at its worst entry."""
    k = len(fit.eigenvalues)
    if not k:
        return None
    along = whiten(vectors.select(F.lit(0).alias("id"), "x"), fit).select(F.col("whitened").alias("x"))
    sums = along.select(*(F.sum(F.get("x", F.lit(i))) for i in range(k))).first()
    return float(np.abs(centred_scatter(along, np.array(sums) / fit.n) / fit.n - np.eye(k)).max())


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the first principal components, one row a component."""
    rows = usable(read(spark, data_dir, "embeddings"), "vec_id", "embedding")
    vectors = stored(rows.select("x").distinct(), "distinct-vectors")
    fit = fit_whitening(vectors)
    error, shares = identity_error(vectors, fit), (fit.eigenvalues / fit.trace).tolist() if fit.trace else []
    out = whiten(rows, fit).select("id", "deviation", F.posexplode("whitened").alias("k", "whitened"))
    return out.select(
        F.col("id").alias("vec_id"),
        (F.col("k") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(shares).cast("array<double>"), F.col("k")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )

"""Embedding whitening with principal components that are built up incrementally.

Each partition keeps the eigenvalues and eigenvectors of what it has read.
Every vector, centred on the mean so far, changes them by a rank-one update: the
new eigenvalues solve a secular equation, and directions that the update leaves
alone are deflated.  Spectra of partitions are combined by further rank-one
updates.  A last pass over the data projects the exact covariance on the combined
vectors and rotates them onto it (Rayleigh-Ritz).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read, stored

#: Steps of an embedding's unit length that are told apart.
STEPS = 256
#: Spectra that one task combines.
FAN_IN = 8
EPS = np.finfo(float).eps


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of ``1 + sum(weights / (poles - x)) = 0``, one above each pole.

    ``poles`` rise strictly and ``weights`` are positive.  Returns the pole
    nearest to each root and the root's distance from it, which keeps all digits
    of roots very close to a pole.
    """
    upper = np.append(poles[1:], poles[-1] + weights.sum())
    middle = (poles + upper) / 2
    value = 1 + (weights / (poles - middle[:, None])).sum(axis=1)
    above = value < 0
    above[-1] = False
    at = np.arange(len(poles)) + above
    gaps = poles - poles[at][:, None]
    low, high = np.where(above, middle, poles) - poles[at], np.where(value < 0, upper, middle) - poles[at]
    own = np.arange(len(poles))
    below = own[None, :] <= own[:, None]
    ceiling = upper - poles[at]
    x = (low + high) / 2
    for _ in range(60):
        part = weights / (gaps - x[:, None])
        value, slope = 1 + part.sum(axis=1), part / (gaps - x[:, None])
        if (np.abs(value) <= 8 * EPS * (1 + np.abs(part).sum(axis=1))).all():
            break
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        # A rational function with the two poles beside the root agrees with the sum here; its own root is the next guess.
        one, two = gaps[own, own] - x, ceiling - x
        inner, outer = (slope * below).sum(axis=1), (slope * ~below).sum(axis=1)
        a, b, c = (one + two) * value - one * two * (inner + outer), one * two * value, value - one * inner - two * outer
        with np.errstate(all="ignore"):
            root = np.sqrt(np.maximum(0, a * a - 4 * b * c))
            guess = x + np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        guess = np.where((guess >= low) & (guess <= high) & (guess != 0), guess, (low + high) / 2)
        x = guess
    return at, x


def add_direction(values: np.ndarray, vectors: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors after ``change`` times its transpose is added."""
    z = change @ vectors
    scale = max(values[-1], z @ z)
    if not scale:
        return values, vectors
    # Equal eigenvalues: turn their vectors so that the change meets only one of them.
    starts = np.flatnonzero(np.append(True, np.diff(values) > 8 * EPS * scale))
    if len(starts) < len(values):
        vectors = vectors.copy()
        for start, end in zip(starts, np.append(starts[1:], len(values))):
            length = np.linalg.norm(z[start:end])
            if end - start > 1 and length:
                mirror = z[start:end].copy()
                mirror[0] += length if mirror[0] >= 0 else -length
                mirror /= np.linalg.norm(mirror)
                vectors[:, start:end] -= 2 * np.outer(vectors[:, start:end] @ mirror, mirror)
                z[start:end] -= 2 * mirror * (mirror @ z[start:end])
                z[start + 1:end] = 0
    moved = np.flatnonzero(z * z > (8 * EPS) ** 2 * scale)
    if not len(moved):
        return values, vectors
    poles, weights = values[moved], z[moved] ** 2
    at, shift = secular_roots(poles, weights)
    apart = poles - poles[at][:, None] - shift[:, None]
    # Weights for which these roots are exact give orthogonal vectors (Gu and Eisenstat).
    ratio = -apart
    for_pole = poles[:, None] - poles[None, :]
    np.fill_diagonal(for_pole, 1)
    exact = np.abs(np.prod(np.where(np.eye(len(poles), dtype=bool), ratio, ratio / for_pole.T), axis=0))
    turn = np.copysign(np.sqrt(exact), z[moved]) / apart
    turn /= np.linalg.norm(turn, axis=1)[:, None]
    values, vectors = values.copy(), vectors.copy()
    values[moved], vectors[:, moved] = poles[at] + shift, vectors[:, moved] @ turn.T
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """Count, mean, eigenvalues and eigenvectors of the scatter of some vectors."""

    def __init__(self, n: int, mean: np.ndarray, values: np.ndarray, vectors: np.ndarray):
        self.n, self.mean, self.values, self.vectors = n, mean, values, vectors

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, vector: np.ndarray) -> None:
        self.merge(Spectrum(1, vector, np.empty(0), np.empty((len(vector), 0))))

    def merge(self, other: Spectrum) -> None:
        """Add the other's directions one by one, and then the distance between the means."""
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.values, self.vectors = add_direction(self.values, self.vectors, np.sqrt(value) * vector)
        n, away = self.n + other.n, other.mean - self.mean
        if self.n and other.n:
            self.values, self.vectors = add_direction(self.values, self.vectors, np.sqrt(self.n * other.n / n) * away)
        self.n, self.mean = n, self.mean + away * (other.n / max(n, 1))

    def row(self) -> pd.DataFrame:
        return pd.DataFrame({"n": [self.n], "mean": [self.mean], "values": [self.values], "vectors": [self.vectors.ravel()]})

    @classmethod
    def of(cls, row) -> Spectrum:
        size = len(row["mean"])
        return cls(row["n"], np.asarray(row["mean"]), np.asarray(row["values"]), np.asarray(row["vectors"]).reshape(size, -1))


SPECTRUM = "n long, mean array<double>, values array<double>, vectors array<double>"


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)


def fitted_spectrum(points: DataFrame, size: int) -> Spectrum:
    """The spectrum of all ``x`` of ``points``; a tree of tasks combines those of the partitions."""
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum.empty(size)
        for batch in batches:
            for vector in matrix(batch.column("x"), size).astype(float):
                spectrum.add(vector)
        if spectrum.n:
            yield pa.RecordBatch.from_pandas(spectrum.row())

    def combine(part: pd.DataFrame) -> pd.DataFrame:
        spectrum = Spectrum.empty(size)
        for _, row in part.sort_values("part").iterrows():
            spectrum.merge(Spectrum.of(row))
        return spectrum.row().assign(part=part["part"].iloc[0] // FAN_IN)

    found = stored(points.select("x").mapInArrow(fit, SPECTRUM).withColumn("part", F.spark_partition_id().cast("long")), "spectra")
    last = found.agg(F.max("part")).first()[0] or 0
    while last > 0:
        found = stored(found.groupBy(F.floor(F.col("part") / FAN_IN).alias("group")).applyInPandas(
            combine, SPECTRUM + ", part long"), "spectra")
        last //= FAN_IN
    return Spectrum.of(found.first())


def projected_scatter(points: DataFrame, mean: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The sum over ``x`` of the products of its coordinates, centred first, along ``axes``."""
    size, width = axes.shape

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            along = (matrix(batch.column("x"), size) - mean) @ axes
            total += along.T @ along
        yield pa.RecordBatch.from_pydict({"at": np.arange(width * width), "value": total.ravel()})

    sums = points.select("x").mapInArrow(scatter, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    found = np.zeros(width * width)
    for row in sums.collect():
        found[row["at"]] = row["value"]
    return found.reshape(width, width)


def whiten(vectors: DataFrame, components: int = 4, steps: int = STEPS) -> DataFrame:
    """Whitened coordinates of embeddings along their first principal components.

    ``vectors`` has ``vec_id`` and ``embedding``.  Rows without a vector, with
    null or non-finite entries, or of another than the most frequent length
    (of equals, the longest) are left out.  Entries are rounded down to whole
    ``steps`` of 1, and each distinct vector counts once in mean and covariance.

    Returns a row per vector and component: ``component`` from 1 by falling
    eigenvalue, ``n`` (distinct vectors), ``deviation`` (the exact squared
    distance of n times the vector from the sum of all, a decimal),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of the whitened vectors is from the
    identity).  There are at most as many components as dimensions.  Along a
    component without variance ``whitened`` is null, and so are shares of no
    variance at all.  Repeated rows each return their own.
    """
    odd = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    valid = vectors.where(F.col("embedding").isNotNull() & ~F.exists("embedding", odd)).select("vec_id", F.transform(
        "embedding", lambda c: F.floor(c.cast("double") * steps).cast("long")).alias("x"))
    valid = stored(valid, "vectors")
    sizes = valid.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("rows")).orderBy(F.desc("rows"), F.desc("size"))
    size = (sizes.first() or [0])[0]
    valid = valid.where(F.size("x") == size)
    schema = "vec_id long, component int, squares long, cross long, whitened double"
    if not size:
        return valid.select("vec_id", F.lit(1).alias("component"), F.lit(0).cast("long").alias("n"), F.lit(0).cast(
            "decimal(38,0)").alias("deviation"), *(F.lit(None).cast("double").alias(c) for c in (
                "whitened", "explained", "identity_error"))).limit(0)
    points = stored(valid.select("x").distinct(), "distinct-vectors")
    summed = points.agg(F.count("*"), *(F.sum(F.get("x", F.lit(k))) for k in range(size))).first()
    n, sums = summed[0], list(summed[1:])
    mean = np.array([total / n for total in sums])
    spectrum = fitted_spectrum(points, size)
    values, turn = np.linalg.eigh(projected_scatter(points, mean, spectrum.vectors) / n)
    axes = np.linalg.qr(spectrum.vectors @ turn)[0][:, ::-1][:, :components]
    axes *= np.where(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])] < 0, -1, 1)
    trace, values = values.sum(), values[::-1][:components]
    spread = values > size * EPS * max(trace, 0)
    whitening = axes[:, spread] / np.sqrt(values[spread])
    error = float(np.abs(projected_scatter(points, mean, whitening) / n - np.eye(spread.sum())).max()) if spread.any() else None
    count, total = len(values), np.array(sums, dtype=object)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), size)
            along = np.full((len(x), count), np.nan)
            along[:, spread] = (x - mean) @ whitening
            each = lambda column: np.repeat(np.asarray(column), count)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(each(np.arange(len(x))))), pa.array(np.tile(np.arange(1, count + 1), len(x)), pa.int32()),
                pa.array(each((x * x).sum(axis=1))), pa.array(each(x @ total.astype(np.int64))),
                pa.array(along.ravel(), from_pandas=True)], ["vec_id", "component", "squares", "cross", "whitened"])

    whole = "decimal(38,0)"
    exact = (F.lit(n).cast("decimal(19,0)") * n * F.col("squares") - F.lit(2 * n).cast("decimal(19,0)") * F.col("cross")
             + F.lit(str(sum(s * s for s in sums))).cast(whole))
    shares = F.array(*(F.lit(float(v / trace)) if trace > 0 else F.lit(None).cast("double") for v in values))
    return valid.select(F.col("vec_id").cast("long"), "x").mapInArrow(project, schema).select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), exact.cast(whole).alias("deviation"), "whitened",
        F.get(shares, F.col("component") - 1).alias("explained"), F.lit(error).cast("double").alias("identity_error"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened coordinates of every embedding."""
    return whiten(read(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))

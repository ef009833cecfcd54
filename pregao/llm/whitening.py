"""Whitening of vectors along their main directions.

The directions are eigenvectors of the vectors' covariance. They are found
without ever forming that matrix: each step multiplies a few columns by it,
in one pass over the vectors. A Chebyshev polynomial of such steps damps all
directions outside the wanted ones, then the columns are made orthogonal and
turned into the best eigenvectors that they span. That repeats until the
remaining error proves them right to double precision.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregao.llm.sums import summed
from pregao.llm.tables import stored, unused

#: Columns beside the wanted ones: the more, the faster the wanted ones settle.
SPARE = 20
_DDL = "n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"


class Whitening(NamedTuple):
    """``n`` different vectors with the exact ``sums`` of each entry;
    ``directions`` (one per column) with their ``variances``, largest first, of
    the ``total`` variance; and how far the whitened vectors' covariance is from
    the identity."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float


def usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def fixed_point(vector: Column, steps: int) -> Column:
    """Entries as whole numbers of ``1 / steps``, rounded down. Their sums are
    exact, whatever the order in which Spark adds them."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * F.lit(float(steps))))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _moments(points: DataFrame) -> tuple[int, list[int], list[int]]:
    """Number of vectors, sums and sums of squares, over the most common length
    (of several, the greatest)."""

    def add(batches):
        for batch in batches:
            lengths = batch[0].value_lengths().to_numpy()
            for size in np.unique(lengths).tolist():
                x = _matrix(batch[0].filter(pa.array(lengths == size)))
                yield pa.RecordBatch.from_pydict(
                    {"size": [size] * size, "at": np.arange(size), "n": [len(x)] * size, "s": x.sum(0), "q": (x * x).sum(0)}
                )

    parts = points.mapInArrow(add, "size long, at long, n long, s long, q long")
    sums = parts.groupBy("size", "at").agg(*[F.sum(c).alias(c) for c in "nsq"])
    best = sums.filter("at = 0").orderBy(F.desc("n"), F.desc("size")).first()
    if best is None:
        return 0, [], []
    rows = sums.filter(F.col("size") == best.size).orderBy("at").collect()
    return best.n, [r.s for r in rows], [r.q for r in rows]


def _lowest(product, size: int, steps: int = 10) -> float:
    """About the smallest eigenvalue, by a few Lanczos steps."""
    basis, images = np.zeros((size, 0)), np.zeros((size, 0))
    v = np.random.default_rng(5).standard_normal(size)
    for _ in range(min(steps, size)):
        v = v - basis @ (basis.T @ v)
        length = np.linalg.norm(v)
        if length < 1e-9:
            break
        basis = np.column_stack([basis, v / length])
        v = product(basis[:, -1:])[:, 0]
        images = np.column_stack([images, v])
    values, turns = np.linalg.eigh(basis.T @ images)
    error = np.linalg.norm(images @ turns[:, 0] - values[0] * (basis @ turns[:, 0]))
    return max(0.0, float(values[0] - error))


def main_directions(product, size: int, wanted: int, degree: int = 10, within: float = 1e-12, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues and their eigenvectors of a covariance
    of ``size`` rows that is only known by ``product(columns)``.

    Certified: no eigenvector, multiplied, is off its multiple by more than
    ``within`` of the largest eigenvalue.
    """
    width = min(size, wanted + SPARE)
    columns = np.linalg.qr(np.random.default_rng(3).standard_normal((size, width)))[0]
    low = _lowest(product, size) if width < size else 0.0
    for _ in range(rounds):
        image = product(columns)
        inner = columns.T @ image
        values, turns = np.linalg.eigh((inner + inner.T) / 2)
        values, turns = values[::-1], turns[:, ::-1]
        columns, image = columns @ turns, image @ turns
        errors = np.linalg.norm(image - columns * values, axis=0)[:wanted]
        if errors.max() <= within * values[0]:
            return values[:wanted], columns[:, :wanted]
        # The polynomial stays within 1 from low to high, and grows fast above.
        low, high = min(low, values[-1]), values[-1]
        half, middle = max((high - low) / 2, 1e-9 * values[0]), (high + low) / 2
        scale = first = half / (values[0] - middle)
        before, columns = columns, (image - middle * columns) * (scale / half)
        for _ in range(degree - 1):
            following = 1 / (2 / first - scale)
            after = (product(columns) - middle * columns) * (2 * following / half) - scale * following * before
            before, columns, scale = columns, after, following
        columns = np.linalg.qr(columns)[0]
    raise ArithmeticError(f"directions are not certain after {rounds} rounds")


def fit(vectors: DataFrame, column: str = "embedding", components: int = 4, steps: int = 256) -> Whitening:
    """Directions of the different vectors in ``column``, as fixed-point numbers.

    Each vector counts once, however often it is repeated. Directions without
    variance are left out, so there may be fewer than ``components``, or none if
    fewer than two vectors differ. Vectors of another length than most are left out.
    """
    v = F.col(column)
    points = stored(vectors.filter(usable(v)).select(fixed_point(v, steps).alias("x")).distinct(), "points")
    n, sums, squares = _moments(points)
    size = len(sums)
    total = sum(n * q - s * s for s, q in zip(sums, squares)) / n**2 if n else 0.0
    if not total:
        return Whitening(n, sums, np.zeros((size, 0)), np.zeros(0), 0.0, 0.0)
    points = points.filter(F.size("x") == size)
    mean = np.array([s / n for s in sums])

    def product(columns: np.ndarray) -> np.ndarray:
        def part(batch: pa.RecordBatch) -> np.ndarray:
            x = _matrix(batch[0]) - mean
            return (x.T @ (x @ columns)).ravel()

        return summed(points, part, columns.size).reshape(columns.shape) / n

    variances, directions = main_directions(product, size, min(components, size))
    real = variances > 1e-12 * variances[0]
    variances, directions = variances[real], directions[:, real]
    scaled = directions / np.sqrt(variances)
    error = np.abs(scaled.T @ product(scaled) - np.eye(len(variances))).max()
    return Whitening(n, sums, directions, variances, total, float(error))


def whitened(vectors: DataFrame, model: Whitening, column: str = "embedding", steps: int = 256) -> tuple[DataFrame, str]:
    """Rows with a usable vector of the model's length, with a struct and its name:

    ``n`` as fitted; ``deviation``, the squared distance from the mean times n²,
    exact; and per direction the ``whitened`` value and its share ``explained`` of
    the variance. Null vectors and those with null, NaN or infinite entries are
    left out; an empty table gives an empty result.
    """
    name, x = unused(vectors, "white"), F.col(column)
    n, sums = model.n, np.array(model.sums, np.int64)
    squared = sum(s * s for s in model.sums)
    mean, scaled = np.array([s / n for s in model.sums]), model.directions / np.sqrt(model.variances)
    explained = (model.variances / (model.total or 1.0)).tolist()
    error = model.identity_error

    def apply(column: pa.Array) -> pa.Array:
        m = _matrix(column) if len(column) else np.zeros((0, len(sums)), np.int64)
        own, cross = (m * m).sum(1).tolist(), (m @ sums).tolist()
        away = [n * n * a - 2 * n * b + squared for a, b in zip(own, cross)]
        fields = {
            "n": pa.array([n] * len(m), pa.int64()),
            "deviation": pa.array(away, pa.decimal128(38, 0)),
            "whitened": pa.array(((m - mean) @ scaled).tolist(), pa.list_(pa.float64())),
            "explained": pa.array([explained] * len(m), pa.list_(pa.float64())),
            "identity_error": pa.array([error] * len(m), pa.float64()),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    kept = vectors.filter(usable(x) & (F.size(x) == len(sums)))
    return kept.withColumn(name, F.arrow_udf(apply, _DDL)(fixed_point(x, steps))), name

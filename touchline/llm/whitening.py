"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows form a matrix X that is never gathered.  Each step multiplies
X by a vector and the transpose of X by the result, both in one pass over the
rows, and adds one row and column to a small bidiagonal matrix.  Its singular
values and right vectors become those of X: the components, and their
deviations times the square root of the number of rows.

Left vectors are as long as the table.  Each is X times a short vector, and only
that is kept; inner products of left vectors follow from the passes already
made.  So both sides are fully reorthogonalised outside the rows, and a pass
brings back one short vector per task.

Steps end once no direction left out can have more variance than the last
component asked for, at the latest after one step per dimension.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.graph import staged
from touchline.session import ship_code

#: Tasks of a pass per core; each sends one short vector to the driver.
TASKS_PER_CORE = 3
#: A direction with less than this share of the largest variance counts as flat.
FLAT = 1e-13
_LARGEST = float(1 << 50)


class Whitening(NamedTuple):
    """A fitted transformation."""

    n: int                   # rows fitted
    sums: np.ndarray         # int64 per dimension
    components: np.ndarray   # one unit vector per row
    variances: np.ndarray    # of each component, falling
    total: float             # variance of all dimensions


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """n times the distance of whole-numbered rows from their mean, without rounding.

    Products may leave 64 bits, but differences below 2 ** 63 come out right.
    """
    return x * np.int64(n) - sums


def packed(rows: DataFrame) -> DataFrame:
    """Rows of `x` (array<long>) as blocks of bytes, which every later pass reads without unpacking numbers."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                x = pc.list_flatten(batch.column("x")).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([len(x) // batch.num_rows], pa.int32()), pa.array([x.tobytes()], pa.binary())],
                    names=["dims", "block"])

    return staged(rows.select("x").mapInArrow(run, "dims int, block binary"), "blocks")


def _pass(fit: DataFrame, dims: int, measure, size: int) -> np.ndarray:
    """Add up `measure(rows)`, an array of `size` numbers, over all rows of all blocks."""
    spark = fit.sparkSession.sparkContext
    kind = "long" if measure is _count_and_sum else "double"

    def run(batches):
        total = None
        for batch in batches:
            for block in batch.column("block"):
                found = measure(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, dims))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total])], names=["sums"])

    parts = (fit.select("block").coalesce(spark.defaultParallelism * TASKS_PER_CORE)
             .mapInArrow(run, f"sums array<{kind}>").collect())
    return np.sum([p[0] for p in parts], axis=0) if parts else np.zeros(size)


def _count_and_sum(x: np.ndarray) -> np.ndarray:
    return np.append(x.sum(axis=0), len(x))


def _orthogonal(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """Take out all parts along an orthonormal basis; twice, so that rounding leaves none."""
    for _ in range(2 if basis else 0):
        vector = vector - np.array(basis).T @ (np.array(basis) @ vector)
    return vector


def bidiagonalise(product, dims: int, count: int, total: float) -> tuple[np.ndarray, np.ndarray]:
    """Largest singular values of a matrix X and their right vectors.

    `product(w)` returns the transpose of X times (X w); `total` is the sum of
    all squared singular values.  At most `count` values are returned, and none
    of flat directions.
    """
    rng = np.random.default_rng(0)
    right: list[np.ndarray] = []  # orthonormal right vectors
    short: list[np.ndarray] = []  # X times these are the orthonormal left vectors
    image: list[np.ndarray] = []  # the transpose of X times the left vectors
    diagonal, above = [], []
    start, beta = rng.standard_normal(dims), 0.0
    while len(right) < dims:
        v = _orthogonal(start, right)
        right.append(v / np.linalg.norm(v))
        w = right[-1] - (beta * short[-1] if beta else 0.0)
        back = product(w)
        for _ in range(2 if short else 0):  # inner products of X w with the left vectors
            along = np.array(short) @ back
            w, back = w - along @ np.array(short), back - along @ np.array(image)
        alpha = np.sqrt(max(float(w @ back), 0.0))
        if alpha ** 2 <= FLAT * total:  # nothing varies along this direction
            short.append(np.zeros(dims))
            image.append(np.zeros(dims))
            alpha, rest = 0.0, np.zeros(dims)
        else:
            short.append(w / alpha)
            image.append(back / alpha)
            rest = _orthogonal(image[-1], right)
        diagonal.append(alpha)
        beta = float(np.linalg.norm(rest))
        if beta ** 2 <= FLAT * total:  # these directions are closed; begin anew outside them
            beta, rest = 0.0, rng.standard_normal(dims)
        above.append(beta)
        start = rest
        small = np.diag(diagonal) + np.diag(above[:-1], 1)
        left, values, turned = np.linalg.svd(small)
        missed = total - float((values ** 2).sum())
        settled = beta * np.abs(left[-1, :count]).max() <= 1e-15 * values[0]
        if missed <= FLAT * total or (len(values) >= count and settled and missed < values[count - 1] ** 2):
            break
    keep = values ** 2 > FLAT * total
    return values[keep][:count], (turned @ np.array(right))[keep][:count]


def fit_whitening(fit: DataFrame, count: int) -> Whitening | None:
    """Fit up to `count` components to `packed` rows of equal length; None without any variance.

    Rows count as often as they occur.
    """
    first = fit.select("dims").first()
    if first is None:
        return None
    dims = first[0]
    found = _pass(fit, dims, _count_and_sum, dims + 1)
    n, sums = int(found[-1]), found[:-1].astype(np.int64)

    def spread(x: np.ndarray) -> np.ndarray:
        return np.array([np.square(centred(x, n, sums) / n).sum()])

    def product(w: np.ndarray) -> np.ndarray:
        def measure(x: np.ndarray) -> np.ndarray:
            rows = centred(x, n, sums) / n
            return rows.T @ (rows @ w)

        return _pass(fit, dims, measure, dims)

    total = float(_pass(fit, dims, spread, 1)[0])
    if not total:
        return None
    values, components = bidiagonalise(product, dims, count, total)
    return Whitening(n, sums, components, values ** 2 / n, total / n)


def project(x: np.ndarray, fitted: Whitening) -> np.ndarray:
    """Whitened coordinates of whole-numbered rows."""
    rows = centred(x, fitted.n, fitted.sums) / fitted.n
    return rows @ fitted.components.T / np.sqrt(fitted.variances)


def identity_error(fit: DataFrame, fitted: Whitening) -> float:
    """Largest difference between the covariance of the whitened rows and the identity."""
    k = len(fitted.variances)

    def measure(x: np.ndarray) -> np.ndarray:
        white = project(x, fitted)
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    found = _pass(fit, len(fitted.sums), measure, k + k * k) / fitted.n
    mean, square = found[:k], found[k:].reshape(k, k)
    return float(np.abs(square - np.outer(mean, mean) - np.eye(k)).max())


def with_whitened(rows: DataFrame, fitted: Whitening) -> DataFrame:
    """Append `whitened` (array<double>) and `deviation` to rows of (vec_id, x).

    The deviation is the sum over dimensions of (n x - sums) ** 2, exact; it is
    null where it exceeds a long.
    """

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x = pc.list_flatten(batch.column("x")).to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            apart = centred(x, fitted.n, fitted.sums)
            large = np.square(apart.astype(float)).sum(axis=1) >= 2.0 ** 62
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(np.square(apart).sum(axis=1), mask=large),
                 pa.array(list(project(x, fitted)), pa.list_(pa.float64()))], names=["vec_id", "deviation", "whitened"])

    return rows.select("vec_id", "x").mapInArrow(run, "vec_id long, deviation long, whitened array<double>")


def whole_numbers(vector: str, scale: int = 64, shift: int = 1_000_000):
    """Entries in steps of 1 / scale, as whole numbers above zero; entries beyond 2 ** 50 steps count as that."""
    bounded = lambda c: F.greatest(F.least(c.cast("double") * scale, F.lit(_LARGEST)), F.lit(-_LARGEST))
    return F.transform(vector, lambda c: F.floor(bounded(c)) + shift)


def whitened_embeddings(vectors: DataFrame, vector: str = "embedding", count: int = 16) -> DataFrame:
    """Whiten all rows of (vec_id, embedding) with components fitted to the distinct vectors.

    Returned per row and component, numbered by falling variance: the row's
    `whitened` coordinate and `deviation`, the n vectors fitted, the share of
    variance `explained` and the `identity_error` of the whole fit.  Rows whose
    vector is null, empty or has null or non-finite entries are left out, and so
    are those of another length than most.  Vectors without any variance have no
    components, so no rows are returned.
    """
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    rows = staged(vectors.where(F.size(vector) > 0).where(finite)
                  .select(F.col("vec_id").cast("long").alias("vec_id"), whole_numbers(vector).alias("x")), "vectors")
    lengths = rows.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    rows = rows.where(F.size("x") == (lengths.dims if lengths else 0))
    ship_code(vectors.sparkSession)
    fit = packed(rows.select("x").distinct())
    fitted = fit_whitening(fit, count)
    if fitted is None:
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, "
                "identity_error double")
    explained = F.array(*(F.lit(float(v / fitted.total)) for v in fitted.variances))
    return (with_whitened(rows, fitted)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"),
                    "deviation", "whitened", F.get(explained, F.col("at")).alias("explained"),
                    F.lit(identity_error(fit, fitted)).alias("identity_error")))

"""Whiten embeddings along their leading principal components.

The components are eigenvectors of the covariance of all distinct vectors, found
by a block Jacobi-Davidson iteration. It never forms the covariance: it only asks
for products with it, each one pass of Spark over the centred vectors for a whole
block of directions. Products are linear, so a direction that earlier ones span
costs no pass; that bounds the passes by the dimension over the block size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.storage import materialize

#: Vectors become whole numbers, so that equal ones are equal and sums are exact.
SCALE, SHIFT = 64, 1_000_000
#: Directions whose remainder is shorter than this lie in the span of the others.
SPANNED = 1e-13


def whole_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """``rows`` with ``x``: the vector in whole numbers, ``floor(64 * entry) + 1000000``.

    Rows whose vector is null, empty or holds a null or non-finite entry go, as
    do those whose length is not the most common one (of equally common ones,
    the greatest). Entries must stay below 2**56 in size.
    """
    entries = F.col(vector).cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = rows.where(finite & (F.size(vector) > 0))
    lengths = usable.groupBy(F.size(vector).alias("length")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    size = common.length if common else 0
    x = F.transform(entries, lambda c: F.floor(c * SCALE) + SHIFT)
    return usable.where(F.size(vector) == size).withColumn("x", x)


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    """An Arrow list column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


class CentredProducts:
    """Products of the covariance of ``fit`` (columns ``x``) with blocks of directions.

    ``centre`` is the mean as a whole part and a rest, so that centring is exact
    to the last bits. Remembers orthonormal directions and their products.
    """

    def __init__(self, fit: DataFrame, count: int, whole: np.ndarray, rest: np.ndarray) -> None:
        self._fit, self._count = fit, count
        self.whole, self.rest = whole, rest
        self._known = np.zeros((len(whole), 0))
        self._products = np.zeros((len(whole), 0))
        self.passes = 0

    def second_moment(self, left: np.ndarray | None, right: np.ndarray) -> np.ndarray:
        """Mean of ``(left.T y) (right.T y).T`` over the centred vectors ``y``, in one pass; ``left`` None is the identity."""
        whole, rest = self.whole, self.rest

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total: np.ndarray | float = 0.0
            for batch in batches:
                centred = (_matrix(batch["x"], len(whole)) - whole) - rest
                total = total + (centred if left is None else centred @ left).T @ (centred @ right)
            if isinstance(total, np.ndarray):
                columns = {"at": pa.array(range(total.size), pa.int64()), "part": pa.array(total.ravel())}
                yield pa.RecordBatch.from_pydict(columns)

        # Summed by Spark: the driver sees one number for each entry, however many tasks there are.
        sums = self._fit.select("x").mapInArrow(partial, "at long, part double").groupBy("at").agg(F.sum("part"))
        result = np.zeros((len(whole) if left is None else left.shape[1], right.shape[1]))
        for at, value in sums.collect():
            result.flat[at] = value
        self.passes += 1
        return result / self._count

    def __call__(self, block: np.ndarray) -> np.ndarray:
        """The covariance times every column of ``block``."""
        lengths = np.linalg.norm(block, axis=0)
        new = orthonormal(block[:, lengths > 0] / lengths[lengths > 0], self._known)
        if new.shape[1]:
            self._known = np.column_stack([self._known, new])
            self._products = np.column_stack([self._products, self.second_moment(None, new)])
        return self._products @ (self._known.T @ block)


def orthonormal(block: np.ndarray, against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what unit columns of ``block`` add to the span of ``against``."""
    for _ in range(2):
        block = block - against @ (against.T @ block)
        basis, sizes, _ = np.linalg.svd(block, full_matrices=False)
        block = basis[:, sizes > SPANNED]
    return block


def solve_corrections(
    product: Callable[[np.ndarray], np.ndarray], values: np.ndarray, found: np.ndarray, residuals: np.ndarray, steps: int
) -> np.ndarray:
    """Corrections ``t`` orthogonal to ``found`` with ``(V - value) t`` near ``-residual``, one a column.

    MINRES on the equations projected away from ``found``. All columns step
    together, so a step needs one product for the whole block.
    """

    def away(block: np.ndarray) -> np.ndarray:
        return block - found @ (found.T @ block)

    tiny = np.finfo(float).tiny
    v_old = np.zeros_like(residuals)
    v = away(-residuals)
    beta = np.linalg.norm(v, axis=0)
    start = beta.copy()
    v = v / np.maximum(beta, tiny)
    rest, solution = beta.copy(), np.zeros_like(v)
    w_old, w = np.zeros_like(v), np.zeros_like(v)
    cos_old, cos, sin_old, sin = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    beta = np.zeros_like(beta)
    for _ in range(steps):
        # Lanczos step, then the two rotations that keep the small system triangular.
        image = away(product(v) - v * values)
        alpha = (v * image).sum(axis=0)
        image = image - v * alpha - v_old * beta
        after = np.linalg.norm(image, axis=0)
        upper = sin_old * beta
        middle = cos_old * cos * beta + sin * alpha
        lower = cos * alpha - sin * cos_old * beta
        length = np.maximum(np.hypot(lower, after), tiny)
        cos_old, sin_old, cos, sin = cos, sin, lower / length, after / length
        w_old, w = w, (v - w_old * upper - w * middle) / length
        going = rest > 1e-3 * start
        solution = solution + np.where(going, cos * rest, 0) * w
        rest = np.where(going, -sin * rest, rest)
        v_old, v, beta = v, image / np.maximum(after, tiny), after
        if not (going & (after > SPANNED * np.abs(values).max())).any():
            break
    return away(solution)


def leading_eigenvectors(
    product: Callable[[np.ndarray], np.ndarray], size: int, count: int, inner_steps: int = 6, most_rounds: int = 200
) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues of a symmetric product, falling, and unit eigenvectors as columns.

    Jacobi-Davidson: Rayleigh-Ritz in a growing subspace, corrections from
    MINRES, and locking: a pair whose residual is down to rounding error leaves
    the search once all greater ones have. The subspace is cut back to the best
    directions when it holds more than four blocks.
    """
    locked, values = np.zeros((size, 0)), np.zeros(0)
    basis = orthonormal(np.random.default_rng(7).standard_normal((size, min(size, count + 2))) / np.sqrt(size), locked)
    for _ in range(most_rounds):
        images = product(basis)
        small = basis.T @ images
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        wanted = count - len(values)
        vectors = basis @ turn
        residuals = images @ turn[:, :wanted] - vectors[:, :wanted] * ritz[:wanted]
        residuals -= locked @ (locked.T @ residuals)
        largest = max(values.max(initial=0.0), float(ritz[0]), np.finfo(float).tiny)
        exact = np.linalg.norm(residuals, axis=0) <= 16 * size * np.finfo(float).eps * largest
        done = len(exact) if exact.all() else int(np.argmin(exact))
        locked = np.column_stack([locked, vectors[:, :done]])
        values = np.append(values, ritz[:done])
        if len(values) == count:
            return values, locked
        open_pairs = np.flatnonzero(~exact)
        found = np.column_stack([locked, vectors[:, open_pairs]])
        found = orthonormal(found, np.zeros((size, 0)))
        steps = solve_corrections(product, ritz[open_pairs], found, residuals[:, open_pairs], inner_steps)
        kept = vectors[:, done:]
        if kept.shape[1] > 4 * (count + 2):
            kept = kept[:, : 2 * (count + 2)]
        kept = orthonormal(kept, locked)
        lengths = np.linalg.norm(steps, axis=0)
        steps = steps[:, lengths > 0] / lengths[lengths > 0]
        basis = np.column_stack([kept, orthonormal(steps, np.column_stack([locked, kept]))])
    raise ArithmeticError(f"{count - len(values)} of {count} components did not converge in {most_rounds} rounds")


def whiten(rows: DataFrame, vector: str = "embedding", components: int = 16) -> DataFrame:
    """Each usable vector of ``rows`` in whitened coordinates, one row a component.

    Columns: vec_id, component (from 1, by falling variance), n (distinct
    vectors fitted), deviation (squared distance to the mean, times n squared,
    exact), whitened (coordinate with unit variance), explained (the component's
    share of all variance) and identity_error (how far the covariance of all
    whitened coordinates is from the identity, as measured over the data).

    Unusable vectors (see ``whole_vectors``) have no rows; repeated rows and ids
    are kept. Each distinct vector counts once in the fit, so large groups of
    copies do not pull the components. Directions without variance are left
    out, so equal vectors only, or no vectors, give no rows. A deviation beyond
    64 bits is an error.
    """
    placed = materialize(whole_vectors(rows.select("vec_id", vector), vector).select("vec_id", "x"))
    fit = materialize(placed.select("x").distinct())
    place = F.posexplode("x").alias("place", "entry")
    sums = fit.select(place).groupBy("place").agg(F.sum("entry").alias("total"), F.count("*").alias("n")).collect()
    schema = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    if not sums:
        return rows.sparkSession.createDataFrame([], schema)
    n, size = sums[0].n, len(sums)
    totals = [total for _, total, _ in sorted(sums)]
    whole = np.array([total // n for total in totals], np.int64)
    over = [total % n for total in totals]
    products = CentredProducts(fit, n, whole, np.array(over) / n)
    spread = F.aggregate(
        F.zip_with("x", F.lit(whole.tolist()), lambda x, m: (x - m).cast("double")),
        F.lit(0.0),
        lambda total, y: total + y * y,
    )
    mean_square = fit.select(spread.alias("spread")).agg(F.sum("spread")).first()[0] / n
    trace = mean_square - float(np.square(np.array(over) / n).sum())
    values, vectors = leading_eigenvectors(products, size, min(components, size)) if trace > 0 else (np.zeros(0), np.zeros((size, 0)))
    used = values > 64 * size * np.finfo(float).eps * trace
    if not used.any():
        return rows.sparkSession.createDataFrame([], schema)
    explained = values[used] / trace
    axes = vectors[:, used] / np.sqrt(values[used])
    error = float(np.abs(products.second_moment(axes, axes) - np.eye(axes.shape[1])).max())
    rest = products.rest

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = axes.shape[1]
        for batch in batches:
            whitened = ((_matrix(batch["x"], size) - whole) - rest) @ axes
            owner = np.repeat(np.arange(len(batch)), count)
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": batch["vec_id"].take(pa.array(owner)),
                    "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(batch))),
                    "n": pa.array(np.full(len(owner), n)),
                    "deviation": batch["deviation"].take(pa.array(owner)),
                    "whitened": pa.array(whitened.ravel()),
                    "explained": pa.array(np.tile(explained, len(batch))),
                    "identity_error": pa.array(np.full(len(owner), error)),
                }
            )

    # n * x - total, squared and summed: exact, as n * (x - whole part) - rest.
    apart = F.zip_with("x", F.lit(whole.tolist()), lambda x, m: (x - m) * F.lit(n))
    apart = F.zip_with(apart, F.lit(over), lambda a, b: a - b)
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, a: (total + a.cast("decimal(19,0)") * a.cast("decimal(19,0)")).cast("decimal(38,0)"))
    return placed.select("vec_id", "x", deviation.cast("long").alias("deviation")).mapInArrow(project, schema)

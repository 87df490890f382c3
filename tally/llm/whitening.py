"""Whitening of integer vectors by their leading principal components.

The components come from the Jacobi-Davidson method.  The covariance matrix is
never formed: each step needs only its product with a few vectors, which Spark
adds up over centred blocks of rows.  A search space yields estimates of the
largest eigenpairs (Rayleigh-Ritz); for each one whose residual is still above
rounding, a projected correction equation is solved roughly by MINRES, and its
solution widens the space.  Converged pairs are locked and projected out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.shared import saved

# Vectors in one stored block.
BLOCK = 4096
# Against the largest eigenvalue: residuals of converged pairs, those that count as
# converged once they stop falling, and eigenvalues that count as none.
ROUNDING, STUCK, NOTHING = 2e-14, 1e-11, 1e-12
# Steps of MINRES for one correction; it need not be exact.
INNER_STEPS = 3
Product = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Centre:
    """Mean of ``n`` vectors as an integer part and the exact sums of what is left."""

    n: int
    whole: np.ndarray
    rest: np.ndarray

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """Vectors less their mean; integers are subtracted first, so nothing is lost."""
        return (x - self.whole) - self.rest / self.n

    def squares(self, x: np.ndarray) -> list[int]:
        """For each vector the exact sum over its entries of (n * entry - sum of that entry) ** 2."""
        far = (x - self.whole).astype(object if self.n >= 1 << 20 else np.int64) * self.n - self.rest
        if far.size and int(np.abs(far).max()) ** 2 * far.shape[1] >= 1 << 63:
            far = far.astype(object)
        return (far * far).sum(axis=1).tolist()


@dataclass(frozen=True)
class Whitener:
    """``components`` (dimensions, k) are unit vectors, ``values`` their variances, ``total`` that of all dimensions.

    ``error`` is the largest entry by which the covariance of the whitened fit
    vectors differs from the identity.
    """

    centre: Centre
    components: np.ndarray
    values: np.ndarray
    total: float
    error: float

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centre.deviations(x) @ (self.components / np.sqrt(self.values))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Equally long integer vectors as rows."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1)


def add_up(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of ``part`` over all blocks; each task adds up its own, and Spark the tasks' sums."""
    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for raw, width in zip(batch["vectors"], batch["width"].to_pylist(), strict=True):
                own = part(np.frombuffer(raw.as_py(), "<i8").reshape(-1, width)).ravel()
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total])], names=["sums"])

    sums = blocks.mapInArrow(added, f"sums array<{kind}>").select(F.posexplode("sums").alias("at", "value"))
    return np.array([r.value for r in sums.groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect()])


def distinct_blocks(rows: DataFrame, width: int) -> DataFrame:
    """Each distinct vector once, in stored blocks."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                x = matrix(batch["vector"].slice(at, BLOCK)).astype("<i8")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.tobytes()], pa.binary()), pa.array([width], pa.int32())], names=["vectors", "width"])

    return saved(rows.select("vector").distinct().mapInArrow(packed, "vectors binary, width int"), "distinct-vectors")


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Solve ``product(x) = right`` roughly, each column as a system of its own."""
    def over(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros_like(a), where=np.abs(b) > 1e-300)

    size = np.linalg.norm(right, axis=0)
    v, v_old, w, w_old, x = over(right, size + 0 * right), *(np.zeros_like(right) for _ in range(4))
    left, beta = size, np.zeros_like(size)
    cos, cos_old, sin, sin_old = np.ones_like(size), np.ones_like(size), np.zeros_like(size), np.zeros_like(size)
    for _ in range(steps):
        p = product(v)
        alpha = (v * p).sum(axis=0)
        p = p - alpha * v - beta * v_old
        beta_new = np.linalg.norm(p, axis=0)
        diagonal = cos * alpha - cos_old * sin * beta
        length = np.hypot(diagonal, beta_new)
        w, w_old = over(v - sin_old * beta * w_old - (sin * alpha + cos_old * cos * beta) * w, length + 0 * v), w
        cos, cos_old, sin, sin_old = over(diagonal, length), cos, over(beta_new, length), sin
        x = x + cos * left * w
        left, beta = -sin * left, beta_new
        v, v_old = over(p, beta + 0 * p), v
    return x


def orthonormal(new: np.ndarray, *known: np.ndarray) -> np.ndarray:
    """Unit vectors that span what ``new`` adds to the orthonormal columns ``known``."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), 1e-300)
    for _ in range(2):
        for q in known:
            new = new - q @ (q.T @ new)
        left, size, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, size > 1e-8]
    return new


def leading_pairs(product: Product, width: int, count: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues and unit eigenvectors of a symmetric non-negative ``product``."""
    count = min(count, width)
    done, values = np.zeros((width, 0)), np.zeros(0)
    start = np.random.default_rng(seed).standard_normal((width, min(width, count + 4)))
    space = orthonormal(start)
    image, last = product(space), np.inf
    while True:
        inner, turn = np.linalg.eigh(space.T @ image)
        order = np.argsort(-inner)
        inner, space, image = inner[order], space @ turn[:, order], image @ turn[:, order]
        wanted = count - len(values)
        rest = image[:, :wanted] - inner[:wanted] * space[:, :wanted]
        rest = rest - done @ (done.T @ rest)
        size = np.linalg.norm(rest, axis=0) / max([*values, inner[0]])
        far = size > ROUNDING * np.sqrt(width)
        far[0] &= size[0] > STUCK or size[0] < last / 2
        full = space.shape[1] + done.shape[1] == width
        # pairs are locked from the largest on, so none is left out
        lock = wanted if full or not far.any() else int(np.argmax(far))
        done, values = np.hstack([done, space[:, :lock]]), np.append(values, inner[:lock])
        if len(values) == count:
            return values, done
        last = size[lock]
        space, image, inner, rest, far = space[:, lock:], image[:, lock:], inner[lock:], rest[:, lock:], far[lock:]
        if space.shape[1] > 6 * count + 16:  # start again from the best estimates
            space, image = space[:, :2 * count], image[:, :2 * count]
        fixed = np.hstack([done, space[:, :len(far)]])
        shift = inner[:len(far)][far]

        def shifted(x: np.ndarray, fixed: np.ndarray = fixed, shift: np.ndarray = shift) -> np.ndarray:
            x = x - fixed @ (fixed.T @ x)
            x = product(x) - shift * x
            return x - fixed @ (fixed.T @ x)

        new = orthonormal(minres(shifted, -rest[:, far], INNER_STEPS), done, space)
        if not new.shape[1]:  # the corrections lie in the space already
            new = orthonormal(np.random.default_rng(seed + len(values)).standard_normal((width, 4)), done, space)
        space, image = np.hstack([space, new]), np.hstack([image, product(new)])


def fit(rows: DataFrame, count: int) -> Whitener | None:
    """Up to ``count`` principal components of the distinct vectors of ``rows`` (vector: array<bigint>).

    None without rows.  Components without variance are left out.
    """
    first = rows.select(F.size("vector").alias("width")).first()
    if first is None or first.width < 1:
        return None
    blocks = distinct_blocks(rows, first.width)
    sums = add_up(blocks, lambda x: np.append(x.sum(axis=0), len(x)), "bigint")
    n, sums = int(sums[-1]), sums[:-1]
    centre = Centre(n, sums // n, sums % n)
    total = float(add_up(blocks, lambda x: np.array([(centre.deviations(x) ** 2).sum()]))[0]) / n

    def product(z: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            y = centre.deviations(x)
            return y.T @ (y @ z)

        return add_up(blocks, part).reshape(z.shape) / n

    if total == 0:
        return Whitener(centre, np.zeros((first.width, 0)), np.zeros(0), total, 0.0)
    values, vectors = leading_pairs(product, first.width, count)
    some = values > NOTHING * values[0]
    found = Whitener(centre, vectors[:, some], values[some], total, 0.0)

    def products(x: np.ndarray) -> np.ndarray:
        z = np.hstack([found.whiten(x), np.ones((len(x), 1))])
        return z.T @ z

    k = int(some.sum())
    square = add_up(blocks, products).reshape(k + 1, k + 1) / n
    covariance = square[:k, :k] - np.outer(square[:k, k], square[k, :k])
    return Whitener(centre, found.components, found.values, total, float(np.abs(covariance - np.eye(k)).max()))


def whiten(rows: DataFrame, count: int = 16) -> DataFrame:
    """Whitened components of ``rows`` (id, vector: array<bigint>), one row for each id and component.

    Each distinct vector counts once in the mean and the covariance.  Returns id,
    component (from 1, by falling variance), n (distinct vectors), deviation (the
    exact sum over all entries of (n * entry - sum) ** 2), whitened, explained (share
    of the total variance) and identity_error (how far the covariance of the whitened
    distinct vectors is from the identity).

    Vectors that are null, empty or hold a null are left out, and so are those
    of another length than most.  Equal rows all stay.  There are fewer
    components where the vectors vary in fewer directions, and none if all are equal.
    """
    schema = (f"id {dict(rows.dtypes)['id']}, component int, n bigint, deviation decimal(38,0), "
              "whitened double, explained double, identity_error double")
    rows = rows.select("id", "vector").where("size(vector) > 0 and not exists(vector, x -> x is null)")
    widths = rows.groupBy(F.size("vector").alias("width")).count()
    usual = widths.orderBy(F.desc("count"), F.desc("width")).first()
    rows = rows.where(F.size("vector") == (usual.width if usual else 0))
    model = fit(rows, count)
    if model is None:
        return rows.sparkSession.createDataFrame([], schema)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.values)
        for batch in batches:
            for part in (batch.slice(at, BLOCK) for at in range(0, batch.num_rows if k else 0, BLOCK)):
                x, m = matrix(part["vector"]), part.num_rows
                each = np.repeat(np.arange(m), k)
                far = pa.array([Decimal(d) for d in model.centre.squares(x)], pa.decimal128(38, 0))
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)),
                     pa.array(np.full(m * k, model.centre.n)), far.take(pa.array(each)),
                     pa.array(model.whiten(x).ravel()), pa.array(np.tile(model.values / model.total, m)),
                     pa.array(np.full(m * k, model.error))],
                    names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(projected, schema)

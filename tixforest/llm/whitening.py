"""Whitening of embeddings: components of equal variance that don't correlate.

Spark sums up means and covariance. The covariance, a table of dimensions by dimensions, is taken apart
by spectral divide and conquer: with a shift between its eigenvalues, the polar factor of the shifted
matrix has +1 and -1 where the eigenvalues lie above and below. That gives a projector on the space
of the larger ones, and each space is split again until single components are left. The polar
factor comes from QDWH, a Halley iteration with dynamic weights that needs only QR factorisations.
The components, a small table, then go to every task, which whitens its vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 8
SCALE, OFFSET = 1024, 100_000
LARGEST = float(1 << 40)  # entries beyond this can't be summed up exactly
EPSILON = np.finfo(float).eps


def whiten_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for every usable row of
    ``vec_id, embedding`` and each of the first ``components`` components.

    Entries c count as the whole numbers x = floor(1024 c) + 100000. With n vectors, their sums S and
    their covariance V (divisor n), component k is the unit eigenvector of the k-th largest eigenvalue
    e. ``whitened`` is (x - S/n) along it, over sqrt(e); ``explained`` is e / trace(V); ``deviation`` is
    the exact sum of (nx - S)^2 over the dimensions, null if it exceeds a long. ``identity_error`` is how
    far the covariance of the whitened vectors is from the identity, at most, measured over all.

    Vectors that are null, empty, or hold a null, a non-finite number or one beyond 2^30 are left out, as
    are vectors of another length than most (ties: the longest). Components without variance have null
    in ``whitened`` and don't count in ``identity_error``. Repeated rows count each.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
    rows = rows.where((F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) <= LARGEST / SCALE)))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    usual = sizes.orderBy(F.col("n").desc(), F.col("size").desc()).first()
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if usual is None:
        return vectors.sparkSession.createDataFrame([], schema)
    n, size = usual.n, usual.size
    rows = rows.where(F.size("vector") == size)
    sums = _sums(rows, size)
    covariance = _covariance(rows, sums, n)
    values, axes = largest_components(covariance, components)
    spread = values > EPSILON * size * max(values[0], 0)
    scaled = np.where(spread, axes / np.sqrt(np.where(spread, values, 1)), np.nan)
    whitened = _covariance(rows, sums, n, scaled[:, spread])
    error = float(np.abs(whitened - np.eye(len(whitened))).max(initial=0))
    trace = float(np.trace(covariance))
    explained = values / trace if trace > 0 else np.zeros(len(values))
    return rows.mapInArrow(lambda b: _whitened(b, sums, n, scaled, explained, error), schema)


def _whole_numbers(batch: pa.RecordBatch) -> np.ndarray:
    flat = batch.column(batch.schema.get_field_index("vector")).flatten().to_numpy()
    return np.floor(SCALE * flat).astype(np.int64).reshape(batch.num_rows, -1) + OFFSET


def _centred(numbers: np.ndarray, sums: list[int], n: int) -> np.ndarray:
    """x - S/n, taken from whole parts first so that large sums lose no digits."""
    whole = np.array([s // n for s in sums])
    rest = np.array([(s % n) / n for s in sums])
    return (numbers - whole) - rest


def _sums(rows: DataFrame, size: int) -> list[int]:
    """The exact sum of each dimension."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                total = _whole_numbers(batch).sum(axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(total)], ["dim", "s"])

    total = F.sum(F.col("s").cast("decimal(38,0)")).alias("s")
    parts = rows.select("vector").mapInArrow(summed, "dim int, s long").groupBy("dim").agg(total).orderBy("dim")
    return [int(r.s) for r in parts.collect()]


def _covariance(rows: DataFrame, sums: list[int], n: int, axes: np.ndarray | None = None) -> np.ndarray:
    """Mean products of the centred vectors, or of their projections on ``axes``. Each task adds up its
    own vectors, and one task per matrix row adds up those of all."""
    size = len(sums) if axes is None else axes.shape[1]
    if not size:
        return np.zeros((0, 0))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = _centred(_whole_numbers(batch), sums, n)
            if axes is not None:
                centred = centred @ axes
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(list(total))], ["dim", "products"])

    def added(table: pa.Table) -> pa.Table:
        parts = table.column("products").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        return pa.table({"dim": table.column("dim")[:1], "products": pa.array([parts.sum(axis=0)])})

    schema = "dim int, products array<double>"
    # A partial matrix for every few cores is enough, however many files the vectors come in.
    few = rows.select("vector").coalesce(4 * rows.sparkSession.sparkContext.defaultParallelism)
    total = few.mapInArrow(products, schema).groupBy("dim").applyInArrow(added, schema).orderBy("dim").collect()
    return np.array([r.products for r in total]) / n


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by QDWH iteration."""
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    low = EPSILON / size  # a lower bound of the singular values, unless the shift hits an eigenvalue
    for _ in range(30):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        a = np.sqrt(1 + d) + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d)))
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.concatenate([np.sqrt(c) * x, np.eye(size)]))
        nearer = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        nearer = (nearer + nearer.T) / 2
        low = min(low * (a + b * square) / (1 + c * square), 1 - EPSILON)
        moved = np.linalg.norm(nearer - x)
        x = nearer
        if moved < np.cbrt(5 * EPSILON) and 1 - low < 5 * EPSILON:
            break  # convergence is cubic, so what is left is rounding
    return x


def largest_components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as
    columns, by spectral divide and conquer."""
    matrix = (matrix + matrix.T) / 2
    wanted = min(wanted, len(matrix))
    scale = np.linalg.norm(matrix)
    found: list[tuple[float, np.ndarray]] = []
    spaces = [(matrix, np.eye(len(matrix)))]  # the space of the largest eigenvalues lies on top
    while len(found) < wanted:
        inside, basis = spaces.pop()
        parts = _split(inside, scale) if len(inside) > 1 else None
        if parts is None:  # a single component, or several with one eigenvalue
            found += [(inside[i, i], basis[:, i]) for i in np.argsort(-np.diag(inside), kind="stable")]
            continue
        for axes in reversed(parts):
            part = axes.T @ inside @ axes
            spaces.append(((part + part.T) / 2, basis @ axes))
    found = sorted(found[:wanted], key=lambda x: -x[0])
    axes = np.array([axis for _, axis in found]).T
    return np.array([value for value, _ in found]), axes / np.linalg.norm(axes, axis=0)


def _split(matrix: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the spaces of eigenvalues above and below a shift; None if all are equal but for
    rounding. The mean of the diagonal always lies between the eigenvalues, its median often splits them
    more evenly; a shift that hits an eigenvalue is moved a little."""
    size = len(matrix)
    diagonal = np.diag(matrix)
    spread = np.linalg.norm(matrix - np.diag(np.full(size, diagonal.mean())))
    if spread <= 4 * size * EPSILON * scale:
        return None
    random = np.random.default_rng(size)
    best = None
    for shift in (np.median(diagonal), diagonal.mean(), *(diagonal.mean() + spread / size * random.uniform(-0.3, 0.3, 6))):
        if not np.linalg.norm(matrix - shift * np.eye(size)):
            continue
        projector = (polar_factor(matrix - shift * np.eye(size)) + np.eye(size)) / 2
        above = round(float(np.trace(projector)))
        if not 0 < above < size:
            continue
        start, _ = np.linalg.qr(projector @ random.normal(size=(size, above)))
        axes, _ = np.linalg.qr(projector @ start, mode="complete")
        upper, lower = axes[:, :above], axes[:, above:]
        left = np.linalg.norm(lower.T @ matrix @ upper)
        if best is None or left < best[0]:
            best = left, upper, lower
        if left <= 10 * size * EPSILON * scale:
            break
    return None if best is None else best[1:]


def _whitened(batches: Iterator[pa.RecordBatch], sums: list[int], n: int, scaled: np.ndarray, explained: np.ndarray,
              error: float) -> Iterator[pa.RecordBatch]:
    size = len(explained)
    for batch in batches:
        numbers = _whole_numbers(batch)
        whitened = (_centred(numbers, sums, n) @ scaled).ravel()
        rows = batch.num_rows * size
        arrays = [
            batch.column(0).take(pa.array(np.repeat(np.arange(batch.num_rows), size))),
            pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), batch.num_rows)),
            pa.array(np.full(rows, n)),
            pa.array([d for d in _deviations(numbers, sums, n) for _ in range(size)], pa.int64()),
            pa.array(whitened, mask=np.isnan(whitened)),
            pa.array(np.tile(explained, batch.num_rows)),
            pa.array(np.full(rows, error)),
        ]
        names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
        yield pa.RecordBatch.from_arrays(arrays, names)


def _deviations(numbers: np.ndarray, sums: list[int], n: int) -> list[int | None]:
    """The sum of (nx - S)^2 over the dimensions, in exact whole numbers."""
    about = ((_centred(numbers, sums, n) * n) ** 2).sum(axis=1)
    if about.max(initial=0) < 2.0**62:
        # What a long wraps around on the way cancels out, since the result fits.
        apart = numbers * np.int64(n) - np.array([s % 2**64 for s in sums], np.uint64).view(np.int64)
        return (apart**2).sum(axis=1).tolist()
    exact = [sum((int(x) * n - s) ** 2 for x, s in zip(row, sums, strict=True)) for row in numbers]
    return [d if d < 2**63 else None for d in exact]

"""Whitening of embeddings by a block Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix X that stays distributed.  Starting from a few
directions V1, products with X and with its transpose alternate:

    X V_j  = U_(j-1) S_(j-1)' + U_j R_j        X' U_j = V_j R_j' + V_(j+1) S_j

Both bases are fully reorthogonalised, the long one (U, a row for every vector) too: its columns are
X W for a small matrix W, so tasks work them out again from their rows, and only sums of small
products leave the tasks.  R and S form a small block-bidiagonal matrix.  Its singular values and
vectors give the principal components and their standard deviations.  Working on whole blocks of
directions costs few passes over the data.

Vectors hold whole numbers (fixed-point embeddings).  Sums are then exact, whatever the order of
the rows, and centring loses no digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.storage import short_lived_shuffles

# Vectors that are stored and multiplied together, at most.
BLOCK_ROWS = 4096
# Directions that one pass multiplies by the data.
BLOCK_DIRECTIONS = 16
# Components are settled when their residual, relative to the largest singular value, is below this.
TOLERANCE = 1e-13


@dataclass
class Whitener:
    """Centre and components of a set of vectors.

    ``centre`` and ``rest`` describe the exact mean: centre + rest / n.  ``components`` has a unit
    column for each component, by falling ``variances``; ``total_variance`` is that of all directions.
    """

    n: int
    centre: np.ndarray
    rest: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors without their mean, rounded once."""
        return (self.n * (vectors - self.centre) - self.rest) / self.n

    def transform(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates along the components, each with variance 1 over the fitted vectors."""
        return self.centred(vectors) @ (self.components / np.sqrt(self.variances))

    def deviations(self, vectors: np.ndarray) -> list[int]:
        """Exact squared distance of every vector from the mean, times n²."""
        far = self.n * (vectors - self.centre) - self.rest
        if far.size and int(np.abs(far).max()) ** 2 * far.shape[1] >= 1 << 63:
            far = far.astype(object)
        return (far * far).sum(1).tolist()


def store_vectors(vectors: DataFrame, path: str, id_column: str = "vec_id", vector_column: str = "vector") -> None:
    """Write the vectors (arrays of long) as blocks of up to BLOCK_ROWS: ids, numbers, and sums by dimension.

    Rows with a null vector or a null entry are left out.  Vectors of different lengths are stored in
    blocks of their own.
    """
    rows = vectors.select(F.col(id_column).alias("row_id"), F.col(vector_column).cast("array<long>").alias("x"))
    rows = rows.filter("x is not null and size(x) > 0 and not exists(x, c -> c is null)")
    kind = rows.schema["row_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column(1).offsets.to_numpy())
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                for start in range(0, part.num_rows, BLOCK_ROWS):
                    block = part.slice(start, BLOCK_ROWS)
                    x = block.column(1).flatten().to_numpy().reshape(-1, size)
                    values = [[block.column(0).to_pylist()], [x.astype("<i8").tobytes()], [int(size)], [x.sum(0)]]
                    types = [pa.list_(block.column(0).type), pa.binary(), pa.int32(), pa.list_(pa.int64())]
                    yield pa.record_batch([pa.array(v, t) for v, t in zip(values, types)], names=["ids", "x", "size", "sums"])

    blocks = rows.mapInArrow(pack, f"ids array<{kind}>, x binary, size int, sums array<long>")
    blocks.write.option("compression", "zstd").parquet(path)


def _added(blocks: DataFrame, model: Whitener, products: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``products`` (a small matrix for some centred rows) over all rows."""
    shape = products(np.zeros((1, len(model.centre)))).shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for data in batch.column(0):
                x = np.frombuffer(data.as_buffer(), "<i8").reshape(-1, len(model.centre))
                total += products(model.centred(x))
        yield pa.record_batch([pa.array([total.ravel()], pa.list_(pa.float64()))], names=["total"])

    parts = blocks.select("x").mapInArrow(add, "total array<double>")
    cells = parts.select(F.posexplode("total").alias("at", "part")).groupBy("at").agg(F.sum("part").alias("cell"))
    with short_lived_shuffles(blocks.sparkSession):
        found = cells.toPandas()  # one row for each cell of the small matrix
    total = np.zeros(int(np.prod(shape)))
    total[found["at"].to_numpy()] = found["cell"]
    return total.reshape(shape)


def _orthonormal(gram: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """(T, R) so that P T has orthonormal columns and P = (P T) R, for P with this Gram matrix.

    Directions in which P is no longer than rounding errors beside ``scale`` are left out.
    """
    values, vectors = np.linalg.eigh((gram + gram.T) / 2)
    kept = values > max(scale * 1e-13, values.max(initial=0) * 1e-13, 0)
    length = np.sqrt(values[kept])
    return vectors[:, kept] / length, length[:, None] * vectors[:, kept].T


def fit_whitener(spark: SparkSession, path: str, components: int, directions: int = BLOCK_DIRECTIONS) -> Whitener:
    """The first ``components`` principal components of stored vectors.

    Only vectors of the most frequent length count (of equally frequent ones the longest).  There are
    fewer components if the vectors have fewer dimensions or span fewer; an empty table has none.
    """
    blocks = spark.read.parquet(path)
    lengths = blocks.groupBy("size").agg(F.sum(F.size("ids")).alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if lengths is None:
        none = np.zeros(0)
        return Whitener(0, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 0)), none, 0.0)
    d, n = lengths["size"], int(lengths["n"])
    blocks = blocks.filter(F.col("size") == d)
    by_place = blocks.select(F.posexplode("sums").alias("at", "part")).groupBy("at")
    sums = [int(r["s"]) for r in by_place.agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("s")).orderBy("at").collect()]
    centre = [(s + n // 2) // n for s in sums]
    rest = [s - n * c for s, c in zip(sums, centre)]
    model = Whitener(n, np.array(centre, np.int64), np.array(rest, np.int64), np.zeros((d, 0)), np.zeros(0), 0.0)
    total = float(_added(blocks, model, lambda x: np.array([(x * x).sum()]))[0])
    model.total_variance = total / n
    if not total:
        return model

    v = [np.linalg.qr(np.random.default_rng(0).normal(size=(d, min(directions, d))))[0]]
    w = np.zeros((d, 0))  # U = X W
    b = np.zeros((0, 0))  # X V = U B
    while True:
        basis, seen = np.hstack(v), w.shape[1]
        new, upper, lower = v[-1], np.zeros((seen, v[-1].shape[1])), np.eye(v[-1].shape[1])
        # X times the new directions, made orthogonal to U and to one another; the second time removes rounding errors.
        for scale in (total, 1.0):
            products = _added(blocks, model, lambda x, w=w, new=new: np.hstack([x @ w, x @ new]).T @ (x @ new))
            along, gram = products[:seen], products[seen:]
            turn, back = _orthonormal(gram - along.T @ along, scale)
            upper, lower = upper + along @ lower, back @ lower
            new = (new - w @ along) @ turn
        b = np.block([[b, upper], [np.zeros((new.shape[1], b.shape[1])), lower]])
        w = np.hstack([w, new])
        # The transpose of X times the new part of U, without what V holds already.
        ahead = _added(blocks, model, lambda x, new=new: x.T @ (x @ new)) if new.shape[1] else np.zeros((d, 0))
        for _ in range(2):
            ahead = ahead - basis @ (basis.T @ ahead)
        left, sizes, right = np.linalg.svd(b, full_matrices=False)
        turned, long, _ = np.linalg.svd(ahead, full_matrices=False)
        fresh = turned[:, long > 1e-13 * sizes[0]][:, : d - basis.shape[1]]
        open_ends = np.linalg.norm(ahead @ left[seen:], axis=0)[: min(components, len(sizes))]
        if not fresh.shape[1] or (len(sizes) >= components and (open_ends <= TOLERANCE * sizes[0]).all()):
            break
        v.append(np.linalg.qr(fresh)[0])
    kept = (sizes > 1e-10 * sizes[0]).nonzero()[0][:components]
    model.components, model.variances = basis @ right[kept].T, sizes[kept] ** 2 / n
    return model


def identity_error(spark: SparkSession, path: str, model: Whitener) -> float:
    """The largest absolute difference between the covariance of the whitened vectors and the identity."""
    k = len(model.variances)
    if not k:
        return 0.0
    scaled = model.components / np.sqrt(model.variances)
    blocks = spark.read.parquet(path).filter(F.col("size") == len(model.centre))
    sums = _added(blocks, model, lambda x: np.vstack([(x @ scaled).sum(0), (x @ scaled).T @ (x @ scaled)])) / model.n
    return float(np.abs(sums[1:] - np.outer(sums[0], sums[0]) - np.eye(k)).max())


def whiten(spark: SparkSession, path: str, model: Whitener, id_column: str = "vec_id") -> DataFrame:
    """Every stored vector that the model fits: the id column, ``whitened`` (a coordinate for each component)
    and ``deviation`` (exact squared distance from the mean, times the square of the number of vectors)."""
    blocks = spark.read.parquet(path).filter(F.col("size") == len(model.centre))
    kind = blocks.schema["ids"].dataType.elementType.simpleString()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data in zip(batch.column(0), batch.column(1)):
                x = np.frombuffer(data.as_buffer(), "<i8").reshape(-1, len(model.centre))
                found = model.transform(x)
                ends = np.arange(0, found.size + 1, found.shape[1] or 1, dtype=np.int32) if found.shape[1] else np.zeros(len(x) + 1, np.int32)
                columns = [
                    ids.values,
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel())),
                    pa.array(model.deviations(x), pa.decimal128(38, 0)),
                ]
                yield pa.record_batch(columns, names=["row_id", "whitened", "deviation"])

    found = blocks.select("ids", "x").mapInArrow(apply, f"row_id {kind}, whitened array<double>, deviation decimal(38,0)")
    return found.withColumnRenamed("row_id", id_column)

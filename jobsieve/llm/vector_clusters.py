"""k-means over integer vectors with zone maps in Hilbert order.

Vectors are sorted along a Hilbert curve and packed into blocks, each with the
smallest and largest value of every component. A block's box tells which
centroids can be nearest to any point in it; its vectors are compared with just
those. Blocks are written once and read in every round.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.llm.staging import staged
from jobsieve.llm.vectors import finite, grouped_sums, integers, moved_centres, squared_distances

_BLOCK = 512

# The curve runs through the components that vary most, at 4 bits each.
_AXES, _BITS = 16, 4


class Clusters(NamedTuple):
    """``assigned`` holds vec_id, cluster and squared distance of every vector."""
    assigned: DataFrame
    centroids: np.ndarray


def hilbert_keys(cells: np.ndarray, bits: int = _BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells``, coordinates of
    ``bits`` bits; at most 64 bits in all."""
    axes = list(cells.T.astype(np.uint64))
    one = np.uint64(1)
    for level in range(bits - 1, 0, -1):
        bit, below = np.uint64(1 << level), np.uint64((1 << level) - 1)
        for place, axis in enumerate(axes):
            high = (axis & bit) != 0
            swapped = np.where(high, 0, (axes[0] ^ axis) & below).astype(np.uint64)
            axes[0] = np.where(high, axes[0] ^ below, axes[0] ^ swapped)
            if place:
                axes[place] = axis ^ swapped
    for place in range(1, len(axes)):
        axes[place] = axes[place] ^ axes[place - 1]
    turn = np.zeros(len(cells), np.uint64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] & np.uint64(1 << level)) != 0, np.uint64((1 << level) - 1), np.uint64(0))
    keys = np.zeros(len(cells), np.uint64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << one | ((axis ^ turn) >> np.uint64(level)) & one
    return keys


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroids that may be nearest to some point between ``low`` and
    ``high``. One goes only if another is strictly nearer to all such points."""
    step = (centroids[:, None] - centroids).astype(np.float64)
    # How much farther centroid i is than j, at the corner where that is most.
    corner = np.where(step > 0, step * low, step * high).sum(axis=2)
    length = (centroids.astype(np.float64) ** 2).sum(axis=1)
    farther = length[:, None] - length - 2 * corner
    rounding = 1e-12 * (length[:, None] + length + 2 * np.abs(step).dot(np.maximum(np.abs(low), np.abs(high))))
    return np.flatnonzero(~(farther < -rounding).any(axis=0))


def _blocks(vectors: DataFrame, dims: int, scale: int) -> DataFrame:
    """Blocks of vectors that lie next to each other on the curve."""
    spread = vectors.select(F.posexplode("vector").alias("place", "x")).groupBy("place").agg(
        F.avg("x").alias("mean"), F.stddev_pop("x").alias("spread")).collect()
    spread = sorted(spread, key=lambda row: (-row["spread"], row["place"]))[:_AXES]
    axes = [row["place"] for row in spread]
    low = np.array([row["mean"] - 2 * row["spread"] for row in spread]) * scale
    width = np.array([max(4 * row["spread"], 1e-9) for row in spread]) * scale

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = integers(batch.column(1), dims, scale)
            cells = np.clip((values[:, axes] - low) / width * (1 << _BITS), 0, (1 << _BITS) - 1)
            keys = (hilbert_keys(cells) ^ np.uint64(1 << 63)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys), pa.array([row.tobytes() for row in values.astype("<i4")], pa.binary())],
                ["vec_id", "key", "vector"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK):
                own = batch.slice(at, _BLOCK)
                data = b"".join(own.column(2).to_pylist())
                values = np.frombuffer(data, "<i4").reshape(-1, dims)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([own.column(0).to_pylist()], pa.list_(pa.int64())), pa.array([data]),
                     pa.array([values.min(axis=0).tobytes()]), pa.array([values.max(axis=0).tobytes()])],
                    ["ids", "vectors", "low", "high"])

    placed = vectors.mapInArrow(place, "vec_id long, key long, vector binary")
    tie = F.xxhash64("vec_id")
    return staged(placed.repartitionByRange("key", tie).sortWithinPartitions("key", tie)
                  .mapInArrow(pack, "ids array<long>, vectors binary, low binary, high binary"), "vector-blocks")


def _nearest(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Vectors, clusters and distances of each block; ties go to the smaller number."""
    for data, low, high in zip(*(batch.column(name).to_pylist() for name in ("vectors", "low", "high")), strict=True):
        values = np.frombuffer(data, "<i4").reshape(-1, centroids.shape[1]).astype(np.int64)
        some = candidates(np.frombuffer(low, "<i4"), np.frombuffer(high, "<i4"), centroids)
        far = squared_distances(values, centroids[some])
        best = far.argmin(axis=1)
        yield values, some[best], far[np.arange(len(far)), best]


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64,
                    seed: int = 1, vec_id: str = "vec_id", vector: str = "embedding") -> Clusters:
    """Assign every vector to the nearest of ``clusters`` centroids.

    Components count as floor(scale * x). The first centroids are the vectors
    whose ids, hashed with ``seed``, come first; each round replaces them by the
    floored means of their vectors. All arithmetic is exact, so the result does
    not depend on how Spark splits the table. Vectors of another length than
    ``dims`` and those with a null, NaN or infinite component are left out; rows
    of equal id or vector each count; fewer vectors than ``clusters`` make fewer
    centroids; a null id is chosen last; an empty table gives no rows. Other
    columns are ignored.
    """
    kept = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    kept = kept.where((F.size("vector") == dims) & finite(F.col("vector")))
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(mark.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = integers(pa.array([row[0] for row in first], pa.list_(pa.float64())), dims, scale)
    if not first:
        return Clusters(kept.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids)

    blocks = _blocks(kept, dims, scale)
    for _ in range(rounds):
        centroids = moved_centres(blocks, centroids, lambda batch, now=centroids: sum(
            grouped_sums(own, values, len(now)) for values, own, _ in _nearest(batch, now)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, (_, own, far) in zip(batch.column("ids"), _nearest(batch, centroids), strict=True):
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(own, pa.int32()), pa.array(far)],
                                                 ["vec_id", "cluster", "distance"])

    return Clusters(blocks.mapInArrow(assign, "vec_id long, cluster int, distance long"), centroids)

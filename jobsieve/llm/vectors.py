"""Exact integer arithmetic on the vectors of whole Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """True for vectors without null, NaN or infinite components."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < F.lit(float("inf"))), F.lit(False))


def integers(column: pa.Array, dims: int, scale: int) -> np.ndarray:
    """The vectors of a column of equally long finite lists as rows of integers
    floor(scale * x). Components are held to a size at which every squared
    distance fits 64 bits: for 64 components, about 130 million."""
    most = int((1 << 30) / dims ** 0.5)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(values * scale), -most, most).astype(np.int64).reshape(-1, dims)


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distance of each point to each of the others."""
    largest = max(np.abs(points).max(initial=0), np.abs(others).max(initial=0))
    kind = np.float64 if 4 * int(largest) ** 2 * points.shape[1] < 1 << 53 else np.int64
    a, b = points.astype(kind), others.astype(kind)
    # Integer products may wrap around, but their sum is a true distance again.
    return ((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)).astype(np.int64)


def grouped_sums(groups: np.ndarray, vectors: np.ndarray, count: int) -> np.ndarray:
    """For each group, the sum of its vectors and, in a last column, their number."""
    total = np.zeros((count, vectors.shape[1] + 1), np.int64)
    if len(groups):
        order = np.argsort(groups, kind="stable")
        first = np.flatnonzero(np.diff(groups[order], prepend=-1))
        total[groups[order[first]], :-1] = np.add.reduceat(vectors[order], first)
        total[:, -1] = np.bincount(groups, minlength=count)
    return total


def moved_centres(data: DataFrame, centres: np.ndarray, sums: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """Centres replaced by the floored mean of their vectors; one without stays.

    ``sums`` gives a batch's ``grouped_sums``. Each task adds up its batches, so
    Spark shuffles one row per task, centre and component however many vectors
    a centre has, and only the centres' own numbers reach the driver.
    """
    shape = (len(centres), centres.shape[1] + 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64)
        for batch in batches:
            total += sums(batch)
        total = total.reshape(-1)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "total"])

    total = np.zeros(shape[0] * shape[1], np.int64)
    for cell, value in data.mapInArrow(add, "cell long, total long").groupBy("cell").agg(F.sum("total")).collect():
        total[cell] = value
    total = total.reshape(shape)
    return np.where(total[:, -1:] > 0, total[:, :-1] // np.maximum(total[:, -1:], 1), centres)

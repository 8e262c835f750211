"""Product quantisation: each part of a vector is replaced by the number of its
nearest codebook entry.

The entries of a codebook stand in a geometric near-neighbour access tree. Its
split points know between which distances the entries of every subtree lie, so
a query's distances to the split points rule out whole subtrees.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from jobsieve.llm.vectors import finite, grouped_sums, integers, moved_centres, squared_distances

_SPLITS = 4
_LEAF = 64

# Square roots are exact to the last bit or so; ranges are widened by more.
_ROUNDING = 1e-12


class Node(NamedTuple):
    """A tree over the entries ``own``, ascending. A leaf has no ``splits``; else
    entries of child j are ``least[i, j]`` to ``most[i, j]`` from split point i."""
    own: np.ndarray
    splits: np.ndarray
    least: np.ndarray
    most: np.ndarray
    children: list[Node]


class Codes(NamedTuple):
    """``vectors`` holds the table's rows with ``code`` and ``error``;
    ``codebooks`` is indexed by part, entry and component."""
    vectors: DataFrame
    codebooks: np.ndarray


def build_tree(entries: np.ndarray, own: np.ndarray | None = None) -> Node:
    """A tree over the rows ``own`` of ``entries``, or over all."""
    own = np.arange(len(entries)) if own is None else own
    none = np.zeros(0, np.int64)
    if len(own) <= _LEAF:
        return Node(own, none, none, none, [])
    # Each further split point is the entry farthest from those chosen.
    splits = [own[0]]
    far = squared_distances(entries[own], entries[splits])
    while len(splits) < _SPLITS and far.min(axis=1).max() > 0:
        splits.append(own[far.min(axis=1).argmax()])
        far = np.column_stack([far, squared_distances(entries[own], entries[splits[-1:]])])
    if len(splits) == 1:
        return Node(own, none, none, none, [])
    child, far = far.argmin(axis=1), np.sqrt(far)
    parts = [child == place for place in range(len(splits))]
    return Node(own, np.array(splits), np.column_stack([far[part].min(axis=0) for part in parts]),
                np.column_stack([far[part].max(axis=0) for part in parts]),
                [build_tree(entries, own[part]) for part in parts])


def nearest_entries(tree: Node, entries: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each query's nearest entry; of equally near
    ones the smaller number."""
    best = np.full(len(queries), np.iinfo(np.int64).max)
    entry = np.full(len(queries), len(entries))

    def offer(rows: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Compare queries with entries (ascending) in whole numbers."""
        far = squared_distances(queries[rows], entries[numbers])
        place = far.argmin(axis=1)
        least, number = far[np.arange(len(rows)), place], numbers[place]
        nearer = (least < best[rows]) | (least == best[rows]) & (number < entry[rows])
        best[rows[nearer]], entry[rows[nearer]] = least[nearer], number[nearer]
        return far

    def search(node: Node, rows: np.ndarray) -> None:
        if not len(rows):
            return
        if not node.children:
            offer(rows, node.own)
            return
        order = np.argsort(node.splits)
        far = np.empty((len(rows), len(order)), np.int64)
        far[:, order] = offer(rows, node.splits[order])
        home, far = far.argmin(axis=1), np.sqrt(far)
        for place, child in enumerate(node.children):
            search(child, rows[home == place])
        for place, child in enumerate(node.children):
            reach = np.sqrt(best[rows])[:, None]
            slack = _ROUNDING * (far + reach + node.most[:, place])
            out = (far - reach > node.most[:, place] + slack) | (far + reach < node.least[:, place] - slack)
            search(child, rows[(home != place) & ~out.any(axis=1)])

    search(tree, np.arange(len(queries)))
    return entry, best


def encode_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
                   vec_id: str = "vec_id", vector: str = "embedding") -> Codes:
    """Replace ``vector`` by ``code`` (two hex digits for each part's nearest
    entry) and ``error`` (squared distances to those entries, added up).

    Components count as floor(scale * x) and vectors are cut into ``parts`` equal
    parts. Codebooks start as the parts of the vectors with the smallest ids; each
    round replaces the entries by the floored means of their parts. All arithmetic
    is exact. Rows whose vector is null or has a null, NaN or infinite component
    are left out. Vectors of another length than the commonest get a null code and
    error, and if parts can't be equal, zeros are added at the end. Repeated rows
    each count; a null id comes last; an empty table gives no rows. Columns named
    ``code`` or ``error`` are replaced.
    """
    others = [name for name in vectors.columns if name not in (vector, "code", "error")]
    kept = vectors.select(*others, F.col(vector).cast("array<double>").alias("code")).where(finite(F.col("code")))
    schema = StructType([*kept.select(others).schema.fields]).add("code", StringType()).add("error", LongType())
    common = kept.groupBy(F.size("code").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    dims = common["dims"] if common else 0
    width = max(-(-dims // parts), 1)

    def cut(column: pa.Array) -> np.ndarray:
        """The parts of each vector: row, part, component."""
        values = integers(column, dims, scale) if dims else np.zeros((len(column), 0), np.int64)
        return np.pad(values, ((0, 0), (0, parts * width - dims))).reshape(-1, parts, width)

    whole = kept.where(F.size("code") == dims)
    first = whole.orderBy(F.col(vec_id).asc_nulls_last(), "code").limit(entries).select("code").collect()
    books = cut(pa.array([row[0] for row in first], pa.list_(pa.float64()))).transpose(1, 0, 2)

    def nearest(cuts: np.ndarray, trees: list[Node], now: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = [nearest_entries(trees[part], now[part], cuts[:, part]) for part in range(parts)]
        return np.stack([one[0] for one in found], axis=1), np.stack([one[1] for one in found], axis=1)

    for _ in range(rounds if first else 0):
        trees = [build_tree(book) for book in books]

        def sums(batch: pa.RecordBatch, trees=trees, now=books) -> np.ndarray:
            cuts = cut(batch.column(0))
            entry, _ = nearest(cuts, trees, now)
            return np.concatenate([grouped_sums(entry[:, part], cuts[:, part], now.shape[1]) for part in range(parts)])

        books = moved_centres(whole.select("code"), books.reshape(-1, width), sums).reshape(books.shape)
    trees = [build_tree(book) for book in books]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(len(others))
            right = column.value_lengths().to_numpy(zero_copy_only=False) == dims
            entry, far = nearest(cut(column.filter(pa.array(right))), trees, books)
            digits = entry.astype(np.uint8).tobytes().hex()
            code, error = np.full(len(right), None, object), np.zeros(len(right), np.int64)
            code[right] = [digits[at:at + 2 * parts] for at in range(0, len(digits), 2 * parts)]
            error[right] = far.sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(code, pa.string()), pa.array(error, mask=~right)], schema.names)

    return Codes(kept.mapInArrow(encode, schema), books)

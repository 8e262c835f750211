"""Clustering and compression of vectors against plain loops over exact integers."""

import math
import random
from hashlib import sha256

import numpy as np
import pytest

from jobsieve.llm.vector_clusters import candidates, cluster_vectors, hilbert_keys
from jobsieve.llm.vector_codes import build_tree, encode_vectors, nearest_entries

ODD = [None, [], [1.0] * 63, [None] + [0.5] * 63, [float("nan")] * 64, [float("inf")] * 64]


@pytest.fixture(scope="module")
def vectors(spark):
    """Clustered vectors with repeated rows, huge components and unusable vectors."""
    rng = random.Random(3)
    centres = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(5)]
    rows = [[x + rng.gauss(0, 0.05) for x in rng.choice(centres)] for _ in range(700)]
    rows += [rows[0]] * 300 + [[1e12] * 64, [-2000.0] * 64] + ODD
    rows = [(name, row, name % 3 or None, "x", "x") for name, row in enumerate(rows)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code string, cluster string").repartition(5), rows


def _whole(rows, scale, dims):
    """Usable vectors as integers by id; huge components are held to 2**30 / sqrt(dims)."""
    most = int(2 ** 30 / math.sqrt(dims))
    return {name: [max(-most, min(most, math.floor(scale * x))) for x in row] for name, row, *_ in sorted(rows)
            if row and len(row) == dims and all(x is not None and math.isfinite(x) for x in row)}


def _far(one, other):
    return sum((a - b) ** 2 for a, b in zip(one, other, strict=True))


def _assign(points, centres):
    found = [min((_far(point, centre), number) for number, centre in enumerate(centres)) for point in points]
    return [number for _, number in found], [far for far, _ in found]


def _moved(points, own, centres):
    groups = [[point for point, number in zip(points, own, strict=True) if number == centre] for centre in range(len(centres))]
    return [[sum(column) // len(group) for column in zip(*group, strict=True)] if group else centre
            for group, centre in zip(groups, centres, strict=True)]


def test_clusters_equal_plain_k_means(vectors):
    frame, rows = vectors
    points = _whole(rows, 64, 64)
    centres = [points[name] for name in sorted(points, key=lambda name: sha256(f"1:{name}".encode()).hexdigest())[:16]]
    for _ in range(3):
        centres = _moved(points.values(), _assign(points.values(), centres)[0], centres)
    own, far = _assign(points.values(), centres)
    found = cluster_vectors(frame)
    assert found.centroids.tolist() == centres
    assert sorted(map(tuple, found.assigned.collect())) == list(zip(points, own, far, strict=True))


def test_boxes_leave_few_candidates():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-1000, 1000, (16, 64))
    points = centroids[3] + rng.integers(-50, 50, (500, 64))
    assert candidates(points.min(axis=0), points.max(axis=0), centroids).tolist() == [3]
    assert candidates(centroids[2], centroids[2], centroids[[1, 2, 2]]).tolist() == [1, 2]


def test_neighbours_on_the_curve_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys.tolist()) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_codes_equal_plain_search(vectors):
    frame, rows = vectors
    points = _whole(rows, 1024, 64)
    parts = [[point[at:at + 16] for point in points.values()] for at in range(0, 64, 16)]
    books, codes = [], []
    for part in parts:
        book = part[:20]
        for _ in range(2):
            book = _moved(part, _assign(part, book)[0], book)
        books.append(book)
        codes.append(_assign(part, book))
    found = encode_vectors(frame, entries=20, rounds=2)
    assert found.codebooks.tolist() == books
    expected = {name: ("".join(f"{own[place]:02x}" for own, _ in codes), sum(far[place] for _, far in codes))
                for place, name in enumerate(points)}
    expected |= {name: (None, None) for name, row, *_ in rows if row in ([], [1.0] * 63)}
    assert found.vectors.columns == ["vec_id", "label", "cluster", "code", "error"]
    assert {row.vec_id: (row.code, row.error) for row in found.vectors.collect()} == expected


@pytest.mark.parametrize("spread", [3, 1000, 1 << 27])
def test_tree_finds_the_first_nearest_entry(spread):
    rng = np.random.default_rng(spread)
    entries, queries = rng.integers(-spread, spread, (256, 4)), rng.integers(-spread, spread, (2000, 4))
    entries[100:] = np.concatenate([entries[:40], entries[100:216] // 8])
    far = ((queries[:, None].astype(object) - entries) ** 2).sum(axis=2).astype(np.int64)
    entry, least = nearest_entries(build_tree(entries), entries, queries)
    assert (entry == far.argmin(axis=1)).all() and (least == far.min(axis=1)).all()


def test_empty_tables_give_no_rows(vectors):
    none = vectors[0].where("false")
    assert cluster_vectors(none).assigned.count() == encode_vectors(none).vectors.count() == 0

"""Vector codes against k-means in plain whole numbers, on vectors made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from strata.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, near int"


def plain(rows):
    kept = [(r[0], [math.floor(1024 * float(np.float32(x))) for x in r[1]], r[2]) for r in rows
            if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = len(kept[0][1]) // 4
    cut = lambda v: [v[p * width : (p + 1) * width] for p in range(4)]
    books = [[cut(r[1])[p] for r in kept[:256]] for p in range(4)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    closest = lambda p, v: min((distance(v, entry), i) for i, entry in enumerate(books[p]))
    for _ in range(4):
        members = defaultdict(list)
        for _, v, _ in kept:
            for p, part in enumerate(cut(v)):
                members[p, closest(p, part)[1]].append(part)
        for (p, i), own in members.items():
            books[p][i] = [sum(column) // len(own) for column in zip(*own)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = [(r[0], [closest(p, part) for p, part in enumerate(cut(r[1]))], r[2]) for r in kept]
    errors = defaultdict(int)
    for _, parts, label in found:
        errors[label] += sum(d for d, _ in parts)
    return [(i, "".join(f"{k:02x}" for _, k in parts), sum(d for d, _ in parts), errors[label], digest) for i, parts, label in found]


def vectors(count, seed=1, spread=0.3):
    draw = random.Random(seed)
    centres = [[draw.uniform(-1, 1) for _ in range(8)] for _ in range(12)]
    rows = [(i * 3 % 1009, [c + draw.gauss(0, spread) for c in draw.choice(centres)], draw.choice([None, 1, 2]), "x", 1) for i in range(count)]
    return rows


ODD = [
    (5, None, 1, "x", 1), (6, [None] * 8, 1, "x", 1), (7, [float("nan")] * 8, 1, "x", 1), (8, [float("-inf")] + [0.0] * 7, 1, "x", 1),
    (9, [0.0] * 8, None, "x", 1), (9, [0.0] * 8, None, "x", 1), (None, [0.5] * 8, 2, "x", 1), (10, [-1e-9] * 8, 1, "x", 1),
]


@pytest.mark.parametrize("rows", [vectors(700) + ODD, vectors(500, 2, 0.001), vectors(20), ODD, vectors(1)])
@pytest.mark.parametrize("tracked", [16, 4])
def test_codes_match_plain_k_means(spark, tmp_path, monkeypatch, rows, tracked):
    monkeypatch.setattr(vector_codes, "MOST_TRACKED", tracked)
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = list(map(tuple, vector_codes.vector_codes_job(spark, str(tmp_path)).collect()))
    assert sorted(found, key=str) == sorted(plain(rows), key=str)


def test_bounds_leave_most_vectors_alone():
    draw = np.random.default_rng(1)
    centres = draw.integers(-2000, 2000, (64, 8))
    data = centres[draw.integers(0, 64, 4000)] + draw.integers(-200, 200, (4000, 8))
    near, bounds, _ = vector_codes._search_all(data, centres, 8)
    later = centres + draw.integers(-9, 9, centres.shape)
    moved = np.sqrt(((later - centres) ** 2).sum(axis=1)) * (1 + vector_codes.MARGIN)
    found, _, least, needed = vector_codes.search(data, later, moved, near, bounds, 8)
    exact = vector_codes.squared_distances(data, later)
    assert (found[:, 0] == exact.argmin(axis=1)).all() and (least == exact.min(axis=1)).all()
    assert (needed == 1).mean() > 0.9


def test_large_components_are_exact_or_refused():
    data = np.array([[1 << 28, 5]]), np.array([[-(1 << 28), 2]])
    assert vector_codes.squared_distances(*data)[0, 0] == (1 << 58) + 9
    with pytest.raises(ValueError, match="too large"):
        vector_codes.squared_distances(np.array([[1 << 31]]), np.array([[0]]))


def test_empty_table_and_other_columns(spark, tmp_path):
    codes, books = vector_codes.compress_vectors(spark.createDataFrame(vectors(9), SCHEMA), "embedding", "vec_id", "code")
    assert codes.columns == ["vec_id", "label", "near", "code"] and books.shape == (4, 9, 2) and codes.count() == 9
    spark.createDataFrame(ODD[:4], SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert vector_codes.vector_codes_job(spark, str(tmp_path)).count() == 0

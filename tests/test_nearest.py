"""Most similar vectors against a comparison of all pairs."""

import numpy as np
import pytest

from quarry.operators import nearest
from quarry.plans import embeddings

from .conftest import data_dir


def recall(found, ids, vectors, k):
    """Share of listed rows that are true neighbours, after checking ranks, order and similarities."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    alike = unit @ unit.T
    np.fill_diagonal(alike, -2)
    place = {i: n for n, i in enumerate(ids)}
    lists = {}
    for query, rank, neighbor, similarity in found:
        assert query != neighbor and similarity == pytest.approx(alike[place[query], place[neighbor]], abs=1e-5)
        lists.setdefault(query, {})[rank] = (neighbor, similarity)
    k = min(k, len(ids) - 1)
    true = 0
    for query in ids:
        rows = lists[query]
        assert sorted(rows) == list(range(1, k + 1)) and len({n for n, _ in rows.values()}) == k
        found_alike = [rows[r][1] for r in range(1, k + 1)]
        assert found_alike == sorted(found_alike, reverse=True)
        true += sum(s >= np.sort(alike[place[query]])[-k] - 1e-5 for s in found_alike)
    return true / (k * len(ids))


@pytest.mark.parametrize("n, spread", [(1, 1), (7, 1), (4_000, 1), (3_000, 30)])
def test_recall(spark, monkeypatch, n, spread):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 300)
    rng = np.random.default_rng(n)
    vectors = (rng.normal(size=(n, 16)) + spread * rng.normal(size=(40, 16))[rng.integers(0, 40, n)] * (spread > 1)).astype(np.float32)
    vectors[n // 2:n // 2 + n // 3] = vectors[0]  # a third of all rows are equal
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(n, None), (n + 1, [0.0] * 16), (n + 2, [float("nan")] * 16)]
    found = nearest.most_similar(spark.createDataFrame(rows, "id int, vector array<float>")).collect()
    assert recall(found, list(range(n)), vectors.astype(np.float64), 10) >= 0.9 if n > 1 else not found


def test_other_cells_return_only_what_may_be_listed(spark, monkeypatch):
    opened, compared, cells_to_open, best = [], [], nearest.cells_to_open, nearest._best
    monkeypatch.setattr(nearest, "cells_to_open", lambda *a: opened.append(cells_to_open(*a)) or opened[-1])
    monkeypatch.setattr(nearest, "_best", lambda rows, *a: compared.append(rows.count()) or best(rows, *a))
    n, k = 5_000, 4
    vectors = np.random.default_rng(3).normal(size=(n, 6)).astype(np.float32)
    nearest._search(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id bigint, vector array<float>"), k).count()
    assert opened[0] > 2 and max(compared) < n * k * opened[0] / 2


def test_request_neighbors(spark):
    folder = data_dir("sf0.1")
    stored = [(r.request_id, r.embedding) for r in embeddings.pool_requests(embeddings._requests(spark, folder), embeddings._vectors(spark, folder)).collect()
              if r.embedding and any(r.embedding)]
    found = embeddings.request_neighbors(spark, folder).collect()
    assert recall(found, [i for i, _ in stored], np.array([v for _, v in stored]), 10) >= 0.9

"""Request topics against NumPy."""

import numpy as np
import pytest

from quarry.plans import embeddings, topics

from .conftest import data_dir


def _cost(points, centres):
    return ((points[:, None] - centres) ** 2).sum(2).min(1).mean()


def _plain_clusters(points, k, seed):
    """Lloyd's steps from random rows."""
    rng = np.random.default_rng(seed)
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(60):
        own = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
        centres = np.array([points[own == i].mean(0) if (own == i).any() else centres[i] for i in range(k)])
    return _cost(points, centres)


def test_topics_of_the_tables(spark, tmp_path):
    folder = data_dir("sf0.1")
    vectors = {r.request_id: np.array(r.embedding, dtype=float)
               for r in embeddings.request_embeddings(spark, folder, str(tmp_path)).filter("embedding IS NOT NULL").collect()}
    found = topics.request_topics(spark, folder).collect()
    assert sorted(r.request_id for r in found) == sorted(vectors)
    assert {r.topic for r in found} == set(range(1, topics.TOPICS + 1))
    centres = np.array([np.mean([vectors[r.request_id] for r in found if r.topic == t], axis=0) for t in range(1, topics.TOPICS + 1)])
    points = np.array([vectors[r.request_id] for r in found])
    away = np.sqrt(((points[:, None] - centres) ** 2).sum(2))
    own = away[np.arange(len(found)), [r.topic - 1 for r in found]]
    assert np.allclose(own, [r.distance for r in found], atol=1e-5)
    assert (own <= away.min(1) + 1e-5).mean() >= 0.98
    for t in range(1, topics.TOPICS + 1):
        ranked = sorted((r.rank, r.distance, r.request_id) for r in found if r.topic == t)
        assert [r[0] for r in ranked] == list(range(1, len(ranked) + 1)) and [r[1:] for r in ranked] == sorted(r[1:] for r in ranked)
    assert (own**2).mean() <= 1.03 * min(_plain_clusters(points, topics.TOPICS, seed) for seed in range(5))


@pytest.mark.parametrize("count", [0, 1, 3])
def test_few_different_embeddings_are_a_topic_each(spark, count):
    rows = [(i, [float(i % count), 1.0]) for i in range(7)] if count else []
    split = topics.split_topics(spark.createDataFrame(rows, "id bigint, embedding array<float>"))
    found = topics.rank_topics(split).collect()
    assert len(found) == len(rows) and all(r.distance == 0 for r in found)
    assert len({(r.topic, r.id % count) for r in found}) == len({r.topic for r in found}) == count

"""Topics of embedded requests: what users ask, each topic with its most typical requests first."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.numbering import dense_ids
from quarry.plans.embeddings import _requests, _vectors, pool_requests
from quarry.sinks.tables import stage

TOPICS = 20
# Clustering ends in a split that small moves cannot better, which depends on its start; the best of these is taken.
STARTS = 5


def split_topics(vectors: DataFrame, topics: int = TOPICS) -> DataFrame:
    """id, embedding, topic of every row of ``vectors`` (id, embedding without nulls); topics are numbered from 1.

    Up to ``topics`` different embeddings are a topic each.
    """
    different = vectors.select("embedding").distinct().limit(topics + 1)
    if different.count() <= topics:
        numbers = dense_ids(vectors.select("embedding").distinct(), "embedding", "topic")
        return vectors.join(numbers, "embedding").select("id", "embedding", "topic")
    points = vectors.withColumn("features", array_to_vector("embedding"))
    models = [KMeans(k=topics, seed=seed, maxIter=200, tol=1e-7).fit(points) for seed in range(STARTS)]
    best = min(models, key=lambda m: (-len(m.clusterCenters()), m.summary.trainingCost))
    return best.transform(points).select("id", "embedding", (F.col("prediction") + 1).alias("topic"))


def rank_topics(split: DataFrame) -> DataFrame:
    """id, topic, rank, distance: each topic's rows (id, embedding, topic) from its centre outwards, ties by id.

    The ranks come from one sort over all topics, so a large topic is not left to one task.
    """
    centres = split.groupBy("topic").agg(vector_to_array(Summarizer.mean(array_to_vector("embedding"))).alias("centre"))
    squares = F.zip_with("embedding", "centre", lambda x, c: (x - c) * (x - c))
    distances = split.join(centres, "topic").select("topic", F.struct(F.sqrt(F.aggregate(squares, F.lit(0.0), lambda a, b: a + b)).alias("distance"), "id").alias("place"))
    return dense_ids(distances, "place", "rank", group_col="topic").select("place.id", "topic", "rank", "place.distance")


def request_topics(spark: SparkSession, folder: str) -> DataFrame:
    """The topic of every embedded request, and how typical the request is of it."""
    pooled = pool_requests(_requests(spark, folder), _vectors(spark, folder)).filter("embedding IS NOT NULL")
    vectors = stage(pooled.select(F.col("request_id").alias("id"), "embedding"), "request_vectors")
    return rank_topics(stage(split_topics(vectors), "request_topics")).withColumnRenamed("id", "request_id")

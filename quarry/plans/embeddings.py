"""Sentence-embedding jobs over ``embed_requests`` and ``sentence_vectors``.

* ``sentence_mean_pool``: pool stored encoder output per request.
* ``request_embeddings``: one embedding per request line; empty or missing
  input gives no vector.
* ``sentence_embedding_job``: encode the sentences with a loaded encoder in
  batches (Arrow batches into a per-worker cached model) and pool them.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.models import cached_model
from quarry.models.standins import hashing_encoder
from quarry.operators.copies import drop_copies
from quarry.operators.nearest import most_similar
from quarry.operators.pooling import mean_pool
from quarry.session import job_path, ship_package
from quarry.sinks.tables import new_version, publish
from quarry.sources.tables import read_table

ENCODE_BATCH = 32
EMBEDDING_DIM = 24


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return drop_copies(read_table(spark, folder, "embed_requests"))


def _vectors(spark: SparkSession, folder: str) -> DataFrame:
    return drop_copies(read_table(spark, folder, "sentence_vectors"))


def n_inputs(col: str = "inputs") -> F.Column:
    """Number of sentences of a request; null when the list itself is null."""
    return F.when(F.col(col).isNotNull(), F.size(col)).cast("int")


def pool_requests(requests: DataFrame, vectors: DataFrame, dim: int | None = EMBEDDING_DIM) -> DataFrame:
    """request_id, n_sentences, embedding (null for null or empty input)."""
    sized = requests.select("request_id", n_inputs().alias("n_sentences"))
    usable = (vectors.join(sized.filter(F.col("n_sentences") > 0), "request_id")
              .filter((F.col("sentence_no") >= 0) & (F.col("sentence_no") < F.col("n_sentences"))))
    pooled = mean_pool(usable, "request_id", "vector", dim, count_col="_n")
    return sized.join(pooled.select("request_id", "embedding"), "request_id", "left").select(
        "request_id", "n_sentences", "embedding")


def sentence_mean_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Element-wise mean of each request's stored sentence vectors."""
    return mean_pool(_vectors(spark, folder), "request_id", "vector", None)


def request_embeddings(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Embedding per request line, also written as JSON lines (request_id, embeddings)."""
    pooled = pool_requests(_requests(spark, folder), _vectors(spark, folder))
    base = out_dir or job_path(spark, "request_embeddings", folder)
    stored = publish(pooled, f"{base}/table")
    write_json_lines(stored, f"{base}/lines")
    return stored


def request_neighbors(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Semantic search over all embedded requests: the other requests most similar to each one."""
    pooled = pool_requests(_requests(spark, folder), _vectors(spark, folder))
    found = most_similar(pooled.select(F.col("request_id").alias("id"), F.col("embedding").alias("vector")), k)
    return found.select(F.col("id").alias("request_id"), "rank", F.col("neighbor").alias("neighbor_id"), "similarity")


def write_json_lines(embeddings: DataFrame, base: str) -> str:
    """Publish {"request_id": ..., "embeddings": [...] or null} lines at ``base``; returns the new version's folder."""
    with new_version(embeddings.sparkSession, base) as path:
        (embeddings.select("request_id", F.col("embedding").alias("embeddings"))
         .write.option("ignoreNullFields", False).json(path))
    return path


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("request_id bigint, embeddings array<float>").json(path)


def embedding_json_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write request embeddings as JSON lines and read them back."""
    base = out_dir or job_path(spark, "embedding_lines", folder)
    return read_json_lines(spark, write_json_lines(pool_requests(_requests(spark, folder), _vectors(spark, folder)), base))


def _encode_batches(batches: Iterator[pd.DataFrame], loader: Callable, key: str,
                    batch_size: int) -> Iterator[pd.DataFrame]:
    model = cached_model(key, loader)
    for pdf in batches:
        if pdf.empty:
            continue
        vecs = model.encode(pdf["sentence"].fillna("").tolist(), batch_size=batch_size)
        yield pd.DataFrame({"request_id": pdf["request_id"].to_numpy(),
                            "sentence_no": pdf["sentence_no"].to_numpy(),
                            "vector": list(vecs.astype("float32"))})


def encode_sentences(requests: DataFrame, loader: Callable, loader_key: str,
                     batch_size: int = ENCODE_BATCH) -> DataFrame:
    """request_id, sentence_no, vector for every sentence, encoded in Arrow batches."""
    ship_package(requests.sparkSession)
    sentences = requests.select("request_id", F.posexplode("inputs").alias("sentence_no", "sentence"))
    fn = functools.partial(_encode_batches, loader=loader, key=loader_key, batch_size=batch_size)
    return sentences.mapInPandas(fn, "request_id bigint, sentence_no int, vector array<float>")


def embed_requests(requests: DataFrame, loader: Callable = functools.partial(hashing_encoder, EMBEDDING_DIM),
                   loader_key: str = f"hashing:{EMBEDDING_DIM}", dim: int = EMBEDDING_DIM) -> DataFrame:
    """Encode and pool: request_id, n_sentences, embedding."""
    vectors = encode_sentences(requests, loader, loader_key)
    return pool_requests(requests, vectors, dim)


def sentence_embedding_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Encode every request's sentences with the loaded encoder, pool, write JSON lines."""
    base = out_dir or job_path(spark, "sentence_embeddings", folder)
    return read_json_lines(spark, write_json_lines(embed_requests(_requests(spark, folder)), base))


# ---- SQL statement of the result (DuckDB) ---------------------------------------------------------------------

SENTENCE_MEAN_POOL_SQL = r"""
WITH v AS (SELECT DISTINCT ON (request_id, sentence_no) * FROM sentence_vectors),
n AS (SELECT request_id, CAST(count(*) AS INTEGER) AS n_sentences FROM v GROUP BY request_id),
e AS (SELECT request_id, unnest(vector) AS x, unnest(range(1, len(vector) + 1)) AS pos FROM v),
m AS (SELECT request_id, pos, avg(CAST(x AS DOUBLE)) AS mean FROM e GROUP BY request_id, pos)
SELECT n.request_id, n.n_sentences, list(CAST(m.mean AS FLOAT) ORDER BY m.pos) AS embedding
FROM n JOIN m ON n.request_id = m.request_id GROUP BY n.request_id, n.n_sentences"""

_REQUEST_EMBEDDINGS_CTE = r"""
r AS (SELECT DISTINCT ON (request_id) request_id,
             CASE WHEN inputs IS NULL THEN NULL ELSE len(inputs) END AS n FROM embed_requests),
v AS (SELECT DISTINCT ON (request_id, sentence_no) * FROM sentence_vectors),
e AS (SELECT v.request_id, unnest(v.vector) AS x, unnest(range(1, len(v.vector) + 1)) AS pos
      FROM v JOIN r ON v.request_id = r.request_id WHERE v.sentence_no >= 0 AND v.sentence_no < r.n),
p AS (SELECT request_id, list(CAST(mean AS FLOAT) ORDER BY pos) AS embedding
      FROM (SELECT request_id, pos, avg(CAST(x AS DOUBLE)) AS mean FROM e GROUP BY request_id, pos)
      GROUP BY request_id)"""

REQUEST_EMBEDDINGS_SQL = "WITH" + _REQUEST_EMBEDDINGS_CTE + r"""
SELECT r.request_id, CAST(r.n AS INTEGER) AS n_sentences, p.embedding
FROM r LEFT JOIN p ON r.request_id = p.request_id"""

EMBEDDING_JSON_LINES_SQL = "WITH" + _REQUEST_EMBEDDINGS_CTE + r"""
SELECT r.request_id, p.embedding AS embeddings FROM r LEFT JOIN p ON r.request_id = p.request_id"""

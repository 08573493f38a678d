"""Scoring a stream of requests with a loaded model, one prediction per request.

Each request row is scored in Arrow batches by a per-worker cached model; the
request's trace id travels with the row.  The trace id is the one the request
carries in ``trace_id`` or, when absent, derived from its key.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.models import cached_model
from quarry.models.standins import hashing_encoder
from quarry.session import ship_package
from quarry.sources.tables import SCHEMAS
from quarry.streaming.common import file_stream, run_available

SCORE_SCHEMA = "request_id bigint, trace_id string, n_sentences int, embedding array<float>"


def _score_batches(batches: Iterator[pd.DataFrame], loader: Callable, key: str) -> Iterator[pd.DataFrame]:
    model = cached_model(key, loader)
    for pdf in batches:
        counts = pdf["inputs"].map(lambda x: 0 if x is None else len(x)).to_numpy(np.int64)
        sentences = [s or "" for inputs in pdf["inputs"] if inputs is not None for s in inputs]
        embeddings: list[np.ndarray | None] = [None] * len(pdf)
        if sentences:
            filled = np.flatnonzero(counts)
            starts = (np.cumsum(counts) - counts)[filled]
            means = np.add.reduceat(np.asarray(model.encode(sentences), dtype=np.float64), starts) / counts[filled, None]
            for i, mean in zip(filled, means.astype(np.float32)):
                embeddings[i] = mean
        yield pd.DataFrame({"request_id": pdf["request_id"].to_numpy(), "trace_id": pdf["trace_id"],
                            "n_sentences": pd.array(np.where(pdf["inputs"].isna(), None, counts), dtype="Int32"), "embedding": embeddings})


def score_requests(requests: DataFrame, loader: Callable = functools.partial(hashing_encoder, 24),
                   loader_key: str = "hashing:24") -> DataFrame:
    """request_id, trace_id, n_sentences, embedding (batch or streaming input)."""
    ship_package(requests.sparkSession)
    if "trace_id" not in requests.columns:
        requests = requests.withColumn("trace_id", F.format_string("%016x", F.xxhash64("request_id")))
    fn = functools.partial(_score_batches, loader=loader, key=loader_key)
    return requests.select("request_id", "trace_id", "inputs").mapInPandas(fn, SCORE_SCHEMA)


def run_scoring_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = None,
                       state_partitions: int | None = None) -> None:
    """Score every request that has arrived, each once however often it was sent (results: a Parquet file sink).

    The ids of scored requests are kept as state, since a copy may come at any time.
    """
    reqs = file_stream(spark, source_dir, SCHEMAS["embed_requests"], max_files_per_trigger).dropDuplicates(["request_id"])
    run_available(score_requests(reqs).writeStream.format("parquet").option("path", out_dir), checkpoint_dir,
                  state_partitions=state_partitions)

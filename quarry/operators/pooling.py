"""Element-wise mean of vectors per key, as one aggregate with map-side combining.

Each element is its own ``avg`` so Spark combines partial sums before the
shuffle: a key with millions of vectors costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vector_dim(vectors: DataFrame, vec_col: str) -> int:
    """Longest vector length (one scalar from a partial aggregate)."""
    return int(vectors.agg(F.max(F.size(vec_col))).first()[0] or 0)


def mean_pool(vectors: DataFrame, key: str, vec_col: str, dim: int | None = None,
              count_col: str = "n_sentences", out_col: str = "embedding") -> DataFrame:
    """key, count_col (int), out_col array<float>: element-wise arithmetic mean, not re-normalised."""
    dim = dim if dim is not None else vector_dim(vectors, vec_col)
    elems = [F.avg(F.try_element_at(F.col(vec_col), F.lit(i + 1)).cast("double")).alias(f"_e{i}")
             for i in range(dim)]
    pooled = vectors.groupBy(key).agg(F.count(F.lit(1)).cast("int").alias(count_col), *elems)
    return pooled.select(key, count_col,
                         F.array(*[F.col(f"_e{i}").cast("float") for i in range(dim)]).alias(out_col))

"""Counting value changes along an ordered sequence per key, without one task per key.

``rows ORDER BY key, order...`` is range-partitioned, so a key holding a third
of all rows is split over many tasks while its order is kept across them.
Each task walks its sorted rows (Arrow batches, vectorised comparisons) and
emits, per key it holds, the row count, the changes inside the task, and the
first and last value.  A small aggregate over these summaries (at most one row
per task and key) adds the changes across task boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.session import ship_package

_SEGMENT_SCHEMA = ("_pid int, _batch bigint, key string, n bigint, changes bigint, "
                   "first_value string, last_value string")


def _changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    carry_key, carry_value = None, None
    for b, batch in enumerate(batches):
        n = batch.num_rows
        if n == 0:
            continue
        keys = batch.column(batch.schema.get_field_index("key"))
        values = batch.column(batch.schema.get_field_index("value"))
        pid = batch.column(batch.schema.get_field_index("_pid"))[0].as_py()
        same_key = np.zeros(n, dtype=bool)
        changed = np.zeros(n, dtype=bool)
        if n > 1:
            same_key[1:] = pc.fill_null(pc.equal(keys.slice(1), keys.slice(0, n - 1)), False).to_numpy(
                zero_copy_only=False)
            differs = pc.fill_null(pc.not_equal(values.slice(1), values.slice(0, n - 1)), True)
            changed[1:] = same_key[1:] & differs.to_numpy(zero_copy_only=False)
        first_key, first_value = keys[0].as_py(), values[0].as_py()
        if carry_key is not None and first_key == carry_key:
            changed[0] = first_value != carry_value
        starts = np.flatnonzero(~same_key)
        ends = np.append(starts[1:], n) - 1
        counts = np.diff(np.append(starts, n))
        seg_changes = np.add.reduceat(changed.astype(np.int64), starts)
        key_list = keys.to_pylist()
        value_list = values.to_pylist()
        yield pa.RecordBatch.from_pydict({
            "_pid": pa.array([pid] * len(starts), pa.int32()),
            "_batch": pa.array([b] * len(starts), pa.int64()),
            "key": pa.array([key_list[i] for i in starts], pa.string()),
            "n": pa.array(counts, pa.int64()),
            "changes": pa.array(seg_changes, pa.int64()),
            "first_value": pa.array([value_list[i] for i in starts], pa.string()),
            "last_value": pa.array([value_list[i] for i in ends], pa.string()),
        })
        carry_key, carry_value = key_list[-1], value_list[-1]


def changes_per_key(rows: DataFrame, key: str, order_cols: Sequence[str], value: str) -> DataFrame:
    """key, n_rows, n_changes, first_value, last_value along ``order_cols`` within each key."""
    ship_package(rows.sparkSession)
    ordered = (rows.select(F.col(key).cast("string").alias("key"), *order_cols,
                           F.col(value).cast("string").alias("value"))
               .orderBy("key", *order_cols)
               .select("key", "value", F.spark_partition_id().alias("_pid")))
    segments = ordered.mapInArrow(_changes, _SEGMENT_SCHEMA)
    per_task = segments.groupBy("_pid", "key").agg(
        F.sum("n").alias("n"), F.sum("changes").alias("changes"),
        F.min_by("first_value", "_batch").alias("first_value"),
        F.max_by("last_value", "_batch").alias("last_value"))
    w = Window.partitionBy("key").orderBy("_pid")
    prev_last = F.lag("last_value").over(w)
    boundary = F.when(prev_last.isNotNull() & (prev_last != F.col("first_value")), 1).otherwise(0)
    with_boundary = per_task.withColumn("_boundary", boundary)
    return with_boundary.groupBy("key").agg(
        F.sum("n").alias("n_rows"), (F.sum("changes") + F.sum("_boundary")).alias("n_changes"),
        F.min_by("first_value", "_pid").alias("first_value"),
        F.max_by("last_value", "_pid").alias("last_value"))

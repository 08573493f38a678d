"""Idempotent intake: drop a payload repeated within an expiry of the last kept copy.

Per key, rows are taken in (time, tie-breaker) order; a row is kept when no row
has been kept yet or the last kept row is at least ``expiry`` earlier.  The
decision for a row depends on earlier decisions, so it is a fold, not a window
aggregate.  It runs in two passes over sorted rows:

1. Each key is cut into slices of ``SLICE_EXPIRIES`` expiries, so a key that holds
   a third of all rows is spread over many tasks.  A slice does not know which row
   was kept last before it, so it drops only the rows that would go whatever that was.
2. The rows left are folded key by key.  Dropped rows decide nothing, so the result
   is that of one fold over all rows, and a busy key arrives here much thinned.

Rows travel as Arrow batches and are sorted by Spark, which can spill.  A task keeps one
number in the second pass, and in the first the undecided times of one key within one expiry.
Rows whose gap to the previous row of their key is at least the expiry are kept without
looking back, so the Python loop only visits rows of dense runs.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.time import epoch_micros
from quarry.session import ship_package

SLICE_EXPIRIES = 24


class _LastKept:
    """Keeps a row if the last kept one is an expiry away."""

    def __init__(self, expiry: int):
        self.expiry = expiry

    def restart(self, time: int) -> None:
        self.last = time

    def keeps(self, time: int) -> bool:
        if time - self.last < self.expiry:
            return False
        self.last = time
        return True


class _MayBeKept:
    """Keeps a row of a slice if some last kept row before the slice would lead to it."""

    def __init__(self, expiry: int):
        self.expiry = expiry

    def restart(self, time: int) -> None:
        length = self.expiry * SLICE_EXPIRIES
        self.open_until = time // length * length + self.expiry
        self.previous, self.waiting = time, deque([time])

    def keeps(self, time: int) -> bool:
        # A row kept before the slice can hide all rows up to any point of the slice's first expiry, so the next may be kept.
        kept = self.previous < min(self.open_until, time)
        while self.waiting and time - self.waiting[0] >= self.expiry:
            self.waiting.popleft()
            kept = True
        if kept:
            self.waiting.append(time)
        self.previous = time
        return kept


def _equal(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Whether values are equal one by one; NaN equals NaN, null equals nothing."""
    same = pc.equal(a, b)
    if pa.types.is_floating(a.type):
        same = pc.or_(same, pc.and_(pc.is_nan(a), pc.is_nan(b)))
    return pc.fill_null(same, False).to_numpy(zero_copy_only=False)


def _fold(batches: Iterator[pa.RecordBatch], keys: Sequence[str], time_col: str, expiry: int, slice_length: int | None,
          rule: _LastKept | _MayBeKept) -> Iterator[pa.RecordBatch]:
    """The rows of sorted batches that ``rule`` keeps; with ``slice_length`` every slice of a key stands for itself."""
    before = None  # the last row of the batch before
    for batch in batches:
        if batch.num_rows == 0:
            continue
        rows = [batch.column(batch.schema.get_field_index(k)) for k in (*keys, time_col)]
        rows[-1] = rows[-1].cast(pa.int64())
        previous = [pa.concat_arrays([b, c.slice(0, len(c) - 1)]) for b, c in zip(before or [c.slice(0, 1) for c in rows], rows)]
        now, earlier = rows[-1].to_numpy(), previous[-1].to_numpy()
        near = now - earlier < expiry
        for column, shifted in zip(rows[:-1], previous):
            near &= _equal(column, shifted)
        if slice_length:
            near &= now // slice_length == earlier // slice_length
        if before is None:
            near[0] = False
        before = [c.slice(len(c) - 1) for c in rows]
        keep = ~near
        decided = -1  # the last row that the rule has seen
        for i in np.flatnonzero(near).tolist():
            if i - 1 != decided:
                rule.restart(int(now[i - 1]))
            keep[i] = rule.keeps(int(now[i]))
            decided = i
        if decided != len(now) - 1:
            rule.restart(int(now[-1]))
        yield batch.filter(pa.array(keep))


def _folding(rule: type, keys: Sequence[str], time_col: str, expiry: int, slice_length: int | None = None) -> Callable:
    return lambda batches: _fold(batches, keys, time_col, expiry, slice_length, rule(expiry))


def _plain(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """The key columns, with -0.0 as 0.0."""
    floats = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    return [F.when(F.col(k) == 0, F.lit(0.0)).otherwise(F.col(k)) if k in floats else F.col(k) for k in keys]


def drop_repeats_within(df: DataFrame, keys: Sequence[str], time_col: str, tiebreak_col: str,
                        expiry_seconds: int = 3600, num_partitions: int | None = None) -> DataFrame:
    """Rows of ``df`` that survive the expiry rule, with the same columns.

    ``keys`` may include double columns; NaN equals NaN and -0.0 equals 0.0.  Keys and times must not be null.
    Rows with the same key, time and tie-breaker (exact copies) collapse to one.
    """
    ship_package(df.sparkSession)
    expiry = int(expiry_seconds * 1_000_000)
    length = expiry * SLICE_EXPIRIES

    by_key, order = _plain(df, keys), [F.col(time_col), F.col(tiebreak_col)]
    parts = [num_partitions] if num_partitions else []
    slices = df.repartition(*parts, *by_key, F.floor(epoch_micros(F.col(time_col)) / length)).sortWithinPartitions(*by_key, *order)
    thinned = slices.mapInArrow(_folding(_MayBeKept, keys, time_col, expiry, length), df.schema)
    whole = thinned.repartition(*parts, *by_key).sortWithinPartitions(*by_key, *order)
    return whole.mapInArrow(_folding(_LastKept, keys, time_col, expiry), df.schema)


def drop_repeats_on_arrival(df: DataFrame, keys: Sequence[str], time_col: str, arrival_col: str, expiry_seconds: int = 3600) -> DataFrame:
    """Like ``drop_repeats_within``, but rows are judged in the order of ``arrival_col``, whatever their times.

    A row that is not newer than every earlier arrival of its key is never kept: the last kept row is less than an
    expiry older than the newest one.  Without such rows, arrivals of a key are in order of time.
    """
    ship_package(df.sparkSession)
    by_key = _plain(df, keys)
    earlier = Window.partitionBy(*by_key).orderBy(arrival_col).rowsBetween(Window.unboundedPreceding, -1)
    newest = F.max(time_col).over(earlier)
    ahead = df.repartition(*by_key).withColumn("_newest", newest).filter(F.col("_newest").isNull() | (F.col(time_col) > F.col("_newest")))
    return ahead.drop("_newest").sortWithinPartitions(*by_key, arrival_col).mapInArrow(
        _folding(_LastKept, keys, time_col, int(expiry_seconds * 1_000_000)), df.schema)

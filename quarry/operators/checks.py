"""Key, uniqueness, not-null and foreign-key checks run before loading tables."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_problems(keys: list[tuple[str, str, DataFrame, Sequence[str]]]) -> DataFrame:
    """Repeated and null keys of any number of tables, found in one grouping.

    Each entry is (table, what, rows, columns).  A repeated value gives a row with rule ``duplicate_<what>``
    and its number of rows; rows with a null in any of the columns give one row with rule ``null_<what>``.
    """
    value = lambda cols: F.concat(*[x for c in cols for x in (F.lit(","), F.col(c).cast("string"))][1:])
    tagged = [rows.select(F.lit(table).alias("table_name"), F.lit(what).alias("what"), value(cols).alias("value"))
              for table, what, rows, cols in keys]
    counts = functools.reduce(DataFrame.unionByName, tagged).groupBy("table_name", "what", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    rule = F.concat(F.when(F.col("value").isNull(), "null_").otherwise("duplicate_"), "what")
    return counts.filter(F.col("value").isNull() | (F.col("n_rows") > 1)).select("table_name", rule.alias("rule"), "value", "n_rows")


def orphans(links: list[tuple[str, DataFrame, str]], parent: DataFrame, parent_col: str = "id") -> DataFrame:
    """Child rows whose non-null key has no parent row; each link is (child table, its rows, key column)."""
    keys = functools.reduce(DataFrame.unionByName, [
        rows.select(F.lit(table).alias("child_table"), F.lit(c).alias("child_column"), F.col(c).cast("bigint").alias("key_value"))
        for table, rows, c in links]).filter(F.col("key_value").isNotNull())
    return keys.join(parent.select(F.col(parent_col).cast("bigint").alias("key_value")), "key_value", "left_anti").select(
        "child_table", "child_column", "key_value")


def union_all(frames: list[DataFrame], schema: str, spark) -> DataFrame:
    if not frames:
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

"""Removing redelivered copies.

The tables promise that rows sharing their key are exact copies.  Dropping
whole-row duplicates then keeps exactly one row per key, and Spark plans it
as a hash aggregate on the row with map-side combining, where de-duplicating
on the key alone needs ``first()`` of every other column and a sort-based
aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def drop_copies(df: DataFrame) -> DataFrame:
    """One row per distinct row (copies of a key collapse to one)."""
    return df.distinct()

"""Dense, gap-free ids in the order of a column, without a single-partition window.

``row_number() OVER (ORDER BY name)`` moves every row to one task.  Instead we
sort globally (range-partitioned, so the sort is spread over many tasks), tag
each row with ``monotonically_increasing_id`` (partition index in the upper
bits, position in the lower), count rows per partition and group, turn the
counts into offsets, and add them back.  Only the per-partition counts are
broadcast; their size is bounded by the partition count times the number of
groups.  The tagged rows are written once before the counts are taken, so the
counts and the ids always describe the same partitions.

Several independent numberings (for example three dimensions) can share one
sort and one staged table through ``group_col``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.sinks.tables import stage

_PARTITION_SHIFT = 33


def dense_ids(values: DataFrame, order_col: str, id_col: str = "id", start: int = 1,
              id_type: str = "int", group_col: str | None = None) -> DataFrame:
    """Distinct ``order_col`` values (per ``group_col``) -> ids start..start+N-1 in that order.

    Output columns: ``group_col`` (if given), ``id_col``, ``order_col``.
    """
    groups = [group_col] if group_col else []
    ordered = values.select(*groups, order_col).orderBy(*groups, order_col)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright("_mid", _PARTITION_SHIFT))
    tagged = stage(tagged, "dense_ids")
    counts = tagged.groupBy(*groups, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_part", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.col("_first")
    return (tagged.join(F.broadcast(offsets), [*groups, "_part"])
            .select(*groups, (F.col("_off") + local + F.lit(start)).cast(id_type).alias(id_col), order_col))

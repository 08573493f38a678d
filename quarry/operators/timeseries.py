"""Per-key time series: tumbling means, time spines, gap filling and summaries.

The report is built from the per-minute aggregates alone: each non-empty
minute, ordered within its key, emits itself and the empty minutes before the
key's next non-empty minute.  That is one shuffle of aggregated rows (at most
one per key and minute, however many readings arrive) and no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.numeric import round_half_even, usable
from quarry.functions.time import floor_minute, iso_seconds, parse_iso_timestamp
from quarry.operators.copies import drop_copies


def parse_measurements(messages: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """One row per message_id with ``ts`` parsed from the ISO text (null if unparseable)."""
    return (drop_copies(messages)
            .withColumn("ts", parse_iso_timestamp(F.col(time_col))))


def minute_means(rows: DataFrame, keys: Sequence[str], ts_col: str = "ts",
                 value_col: str = "temperature", floor=floor_minute) -> DataFrame:
    """keys, minute, mean_temperature, n_messages, n_readings for non-empty minutes.

    NaN and null temperatures are not usable; a minute with none has a null mean.
    """
    timed = rows.filter(F.col(ts_col).isNotNull())
    return (timed.groupBy(*keys, floor(F.col(ts_col)).alias("minute"))
            .agg(F.avg(usable(value_col)).alias("mean_temperature"),
                 F.count(F.lit(1)).alias("n_messages"),
                 F.count(usable(value_col)).alias("n_readings")))


def _every_minute(means: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each non-empty minute once for itself and for every empty one before the key's next, in ``_at``.

    The window is over per-minute aggregates, so a key holds at most one row per minute of its range
    whatever the raw volume.  Gaps expand into days first and then into minutes, so a gap of many
    years never makes a large array.
    """
    one, day = F.expr("INTERVAL 1 MINUTE"), F.expr("INTERVAL 1 DAY")
    following = F.lead("minute").over(Window.partitionBy(*keys).orderBy("minute"))
    last = F.greatest(F.coalesce(following - one, F.col("minute")), F.col("minute"))
    days = means.withColumn("_last", last).withColumn("_from", F.explode(F.sequence("minute", "_last", day)))
    return days.withColumn("_at", F.explode(F.sequence("_from", F.least(F.col("_from") + day - one, F.col("_last")), one)))


def time_spine(minutes: DataFrame, keys: Sequence[str], minute_col: str = "minute") -> DataFrame:
    """Every minute from each key's first to last ``minute_col``, inclusive."""
    present = minutes.select(*keys, F.col(minute_col).alias("minute")).distinct()
    return _every_minute(present, keys).select(*keys, F.col("_at").alias(minute_col))


def gap_filled_report(means: DataFrame, keys: Sequence[str], fill_value: float = 0.0, digits: int = 2,
                      carry: Sequence[str] = ()) -> DataFrame:
    """keys, minute, temperature (rounded; ``fill_value`` for empty minutes), n_readings, and ``carry`` (null for empty minutes).

    Each non-empty minute emits itself and the empty minutes before the next
    one, so no spine is joined back: one shuffle (by key) over the per-minute
    aggregates.
    """
    own = F.col("_at") == F.col("minute")
    return _every_minute(means, keys).select(
        *keys, F.col("_at").alias("minute"),
        F.when(own, round_half_even(F.col("mean_temperature"), digits)).otherwise(F.lit(fill_value)).alias("temperature"),
        F.when(own, F.col("n_readings")).otherwise(F.lit(0)).cast("bigint").alias("n_readings"),
        *(F.when(own, F.col(c)).alias(c) for c in carry))


def report_map(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """keys, n_minutes, report map<ISO minute, temperature> in minute order."""
    entry = F.struct(iso_seconds(F.col("minute")).alias("k"), F.col("temperature").alias("v"))
    return (report.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_minutes"),
                 F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("report")))


def gap_summary(means: DataFrame, keys: Sequence[str]) -> DataFrame:
    """keys, n_minutes, n_gap_minutes, longest_gap, gap_start, from non-empty minutes only.

    The gap after a non-empty minute is the distance to the next non-empty
    minute less one; no spine is needed.
    """
    w = Window.partitionBy(*keys).orderBy("minute")
    nxt = F.lead("minute").over(w)
    gaps = means.select(*keys, "minute",
                        (F.timestamp_diff("MINUTE", F.col("minute"), nxt) - 1).alias("_gap"))
    longest = F.max(F.col("_gap"))
    first_of_longest = F.min(F.when(F.col("_gap") > 0, F.struct((-F.col("_gap")).alias("g"),
                                                                 F.col("minute").alias("m"))))
    agg = gaps.groupBy(*keys).agg(
        F.min("minute").alias("_lo"), F.max("minute").alias("_hi"),
        F.count(F.lit(1)).alias("_filled"),
        F.coalesce(longest, F.lit(0)).alias("_longest"),
        first_of_longest.alias("_first"))
    n_minutes = F.timestamp_diff("MINUTE", F.col("_lo"), F.col("_hi")) + 1
    longest_gap = F.greatest(F.col("_longest"), F.lit(0)).cast("bigint")
    gap_start = F.when(longest_gap > 0, F.col("_first.m") + F.expr("INTERVAL 1 MINUTE"))
    return agg.select(*keys, n_minutes.cast("bigint").alias("n_minutes"),
                      (n_minutes - F.col("_filled")).cast("bigint").alias("n_gap_minutes"),
                      longest_gap.alias("longest_gap"), gap_start.alias("gap_start"))


def batches_by_key(rows: DataFrame, keys: Sequence[str], order_col: str,
                   item_cols: Sequence[str]) -> DataFrame:
    """keys, n_items, items: one list of records per key, ordered by ``order_col``."""
    item = F.struct(F.col(order_col).alias("_o"), *[F.col(c) for c in item_cols])
    ordered = F.array_sort(F.collect_list(item))
    items = F.transform(ordered, lambda x: F.struct(*[x[c].alias(c) for c in item_cols]))
    return (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_items"), items.alias("items")))

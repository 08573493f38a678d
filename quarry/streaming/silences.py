"""Sensors that fall silent, a fault that no reading can reveal.

What is stored per sensor is not its readings but the spans in which it was heard: stretches without a break of
``quiet_hours`` or more.  A silence is the time between two spans, or from the last one until now.  Spans merge in any
order and merging one twice changes nothing, so a late reading splits, shortens or removes a silence however late it
comes, and a micro-batch that is repeated after a stop does no harm.

Every micro-batch shrinks to one row per sensor and slot of ``quiet_hours`` before it is shuffled, so a busy sensor
costs no more than others.  Stored spans grow with sensors and silences, not with readings.  The spans and the list of silences are
committed together (``quarry.sinks.snapshots``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.time import epoch_micros
from quarry.sinks import snapshots
from quarry.streaming.common import run_available
from quarry.streaming.sensors import event_stream, reading_writer

QUIET_HOURS = 24
# ``last`` is the newest reading of a span; of several at that time, the one with the highest seq.
SPANS = "sensor_id string, heard_from timestamp_ntz, last struct<received_at: timestamp_ntz, seq: bigint, location_id: string>"
SILENCES = "sensor_id string, silent_from timestamp_ntz, silent_until timestamp_ntz, last_location string"


def heard_spans(readings: DataFrame, quiet_hours: int = QUIET_HOURS) -> DataFrame:
    """Readings (sensor_id, received_at, seq, location_id) as short spans, one for each slot of time; see ``merge_spans``."""
    slot = F.floor(epoch_micros(F.col("received_at")) / (quiet_hours * 3_600_000_000))
    return readings.groupBy("sensor_id", slot.alias("slot")).agg(
        F.min("received_at").alias("heard_from"), F.max(F.struct("received_at", "seq", "location_id")).alias("last")).drop("slot")


def merge_spans(spans: DataFrame, quiet_hours: int = QUIET_HOURS) -> DataFrame:
    """Join spans of a sensor that overlap or lie less than ``quiet_hours`` apart."""
    in_order = Window.partitionBy("sensor_id").orderBy("heard_from", "last")
    before = F.max("last.received_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("heard_from") >= before + F.expr(f"INTERVAL {quiet_hours} HOURS"), F.lit(True))
    return (spans.withColumn("opens", opens.cast("int")).withColumn("span", F.sum("opens").over(in_order))
            .groupBy("sensor_id", "span").agg(F.min("heard_from").alias("heard_from"), F.max("last").alias("last")).drop("span"))


def silences(spans: DataFrame, quiet_hours: int = QUIET_HOURS) -> DataFrame:
    """The silences between merged spans, and those that last until the newest reading of all sensors."""
    last = epoch_micros(F.col("last.received_at"))
    now = spans.agg(F.max(last)).first()[0]
    until = F.lead("heard_from").over(Window.partitionBy("sensor_id").orderBy("heard_from"))
    lasting = F.lit(now).cast("bigint") - last >= quiet_hours * 3_600_000_000
    return spans.withColumn("silent_until", until).filter(F.col("silent_until").isNotNull() | lasting).select(
        "sensor_id", F.col("last.received_at").alias("silent_from"), "silent_until", F.col("last.location_id").alias("last_location"))


def silence_writer(out_dir: str, quiet_hours: int = QUIET_HOURS):
    """foreachBatch function: merge the readings of a micro-batch into the stored spans and list the silences anew."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        snapshot = snapshots.current(spark, out_dir)
        if snapshot.get("quiet_hours", quiet_hours) != quiet_hours:
            raise ValueError(f"{out_dir} lists silences of {snapshot['quiet_hours']} hours, not {quiet_hours}")
        if batch_id <= snapshot.get("batch", -1):
            return
        stored = snapshots.read_folders(spark, [snapshot["spans"]] if snapshot else [], SPANS)
        spans, listed = snapshots.new_folder(out_dir), snapshots.new_folder(out_dir)
        merge_spans(stored.unionByName(heard_spans(batch, quiet_hours)), quiet_hours).write.parquet(spans)
        silences(snapshots.read_folders(spark, [spans], SPANS), quiet_hours).write.parquet(listed)
        snapshots.commit(spark, out_dir, {"batch": batch_id, "quiet_hours": quiet_hours, "spans": spans, "silences": listed})

    return write


def run_silence_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = None, quiet_hours: int = QUIET_HOURS) -> None:
    """One scheduled run over all readings that have arrived; read the list with ``read_silences``."""
    events = event_stream(spark, source_dir, max_files_per_trigger)
    run_available(events.writeStream.foreachBatch(reading_writer(silence_writer(out_dir, quiet_hours))), checkpoint_dir)


def read_silences(spark: SparkSession, out_dir: str) -> DataFrame:
    """sensor_id, silent_from, silent_until (null while it lasts) and last_location after the last micro-batch."""
    snapshot = snapshots.current(spark, out_dir)
    return snapshots.read_folders(spark, [snapshot["silences"]] if snapshot else [], SILENCES)

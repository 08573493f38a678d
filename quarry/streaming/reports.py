"""Streaming report jobs over the measurement queue.

* ``run_drain_stream``: incremental drain; each message once across runs and
  restarts, tagged with the micro-batch that emitted it.
* ``run_minute_report_stream``: per-location one-minute means emitted once per
  minute when the watermark closes it (append mode); gaps are filled when the
  report is read (``gap_filled_report``), not in the stream.
* ``run_report_merge_stream``: one stored report that every run merges its new
  messages into, so late messages correct their minute.
* ``run_sensor_report_stream``: raw readings in, merged report out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import usable
from quarry.functions.time import floor_minute, parse_iso_timestamp
from quarry.operators import report_state
from quarry.sinks.tables import path_exists
from quarry.sources.tables import SCHEMAS
from quarry.streaming.common import event_time, file_stream, run_available, unseen, write_batch

REPORT_LATENESS = "4 hours"
MESSAGE_COLUMNS = ("message_id bigint, sent_at timestamp_ntz, sensor_id string, location_id string, "
                   "temperature double, status string, timestamp string")
REPORT_COLUMNS = "location_id string, minute timestamp_ntz, temperature double, n_readings bigint"
MEANS_COLUMNS = ("location_id string, minute timestamp_ntz, mean_temperature double, n_messages bigint, "
                 "n_readings bigint")


def new_messages(batch: DataFrame, batch_id: int, drained: str) -> DataFrame:
    """The messages of a micro-batch that no earlier batch under ``drained`` holds, each once."""
    return unseen(batch, batch_id, drained, "message_id", "sent_at")


def drain_batch_writer(out_dir: str):
    """foreachBatch function: write the messages that no earlier run drained."""
    return lambda batch, batch_id: write_batch(new_messages(batch, batch_id, out_dir), out_dir, batch_id)


def run_drain_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None, state_partitions: int | None = None) -> None:
    """Drain every message once, however late it or its copies arrive."""
    msgs = file_stream(spark, source_dir, SCHEMAS["measurement_messages"], max_files_per_trigger)
    run_available(msgs.writeStream.foreachBatch(drain_batch_writer(out_dir)), checkpoint_dir, state_partitions=state_partitions)


def report_runs_writer(out_dir: str):
    """foreachBatch function: the gap-filled minute report of exactly the messages this run drained.

    The drained messages themselves are recorded beside the reports, in ``<out_dir>-drained``.
    """
    from quarry.plans.reports import minute_report

    drained = f"{out_dir.rstrip('/')}-drained"

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(new_messages(batch, batch_id, drained), drained, batch_id)
        recorded = batch.sparkSession.read.schema(MESSAGE_COLUMNS).parquet(f"{drained}/batch_id={int(batch_id)}")
        write_batch(minute_report(recorded), out_dir, batch_id)

    return write


def run_report_runs_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                           max_files_per_trigger: int | None = None, state_partitions: int | None = None) -> None:
    """Incremental report: each run drains new messages once and reports only them.

    Locations are filled from their first to their last minute within the run;
    a minute whose messages arrive in two runs appears in both, tagged with
    each run's ``batch_id``.
    """
    msgs = file_stream(spark, source_dir, SCHEMAS["measurement_messages"], max_files_per_trigger)
    run_available(msgs.writeStream.foreachBatch(report_runs_writer(out_dir)), checkpoint_dir, state_partitions=state_partitions)


def report_merge_writer(out_dir: str):
    """foreachBatch function: record the messages this run drained and merge them into the stored report.

    Both steps carry the micro-batch's id, so a run that is repeated after a stop neither repeats nor loses a message.
    """
    drained = f"{out_dir}/drained"

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(new_messages(batch, batch_id, drained), drained, batch_id)
        recorded = batch.sparkSession.read.schema(MESSAGE_COLUMNS).parquet(f"{drained}/batch_id={int(batch_id)}")
        timed = recorded.select("location_id", "temperature", parse_iso_timestamp("timestamp").alias("ts"), F.lit(batch_id).alias("run"))
        report_state.merge_runs(batch.sparkSession, f"{out_dir}/report", report_state.run_counts(timed), batch_id)

    return write


def run_report_merge_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                            max_files_per_trigger: int | None = None, state_partitions: int | None = None) -> None:
    """Merge all new messages into the report stored under ``out_dir``; read it with ``read_merged_report``."""
    msgs = file_stream(spark, source_dir, SCHEMAS["measurement_messages"], max_files_per_trigger)
    run_available(msgs.writeStream.foreachBatch(report_merge_writer(out_dir)), checkpoint_dir, state_partitions=state_partitions)


def read_merged_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """location_id, minute, temperature, n_readings after the last run, gaps filled with zero."""
    return report_state.merged_report(spark, f"{out_dir}/report").select("location_id", "minute", "temperature", "n_readings")


def run_sensor_report_stream(spark: SparkSession, source_dir: str, registry: DataFrame, out_dir: str, checkpoint_dir: str,
                             max_files_per_trigger: int | None = None, state_partitions: int | None = None) -> None:
    """One scheduled run of the whole sensor job: raw readings through intake into the merged minute report.

    Intake publishes one measurement message per accepted reading, and the report reads nothing else.
    """
    from quarry.streaming.sensors import run_intake_stream

    run_intake_stream(spark, source_dir, registry, out_dir, f"{checkpoint_dir}/sensors", max_files_per_trigger,
                      state_partitions=state_partitions)
    if path_exists(spark, f"{out_dir}/measurements"):
        run_report_merge_stream(spark, f"{out_dir}/measurements", f"{out_dir}/minutes", f"{checkpoint_dir}/minutes",
                                state_partitions=state_partitions)


def minute_means_stream(messages: DataFrame, lateness: str = REPORT_LATENESS) -> DataFrame:
    """Streaming messages -> (location_id, minute, mean, n_messages, n_readings), append mode.

    The watermark follows the earlier of a message's measurement and send time, so a device clock that
    runs ahead cannot close other devices' minutes.  Such a device's minutes may come in parts.
    """
    timed = (messages.withColumn("ts", parse_iso_timestamp(F.col("timestamp")))
             .filter(F.col("ts").isNotNull())
             .withColumn("_et", event_time(F.least("ts", "sent_at")))
             .withWatermark("_et", lateness)
             .dropDuplicatesWithinWatermark(["message_id"]))
    grouped = timed.groupBy("location_id", F.window("_et", "1 minute").alias("_w"),
                            floor_minute(F.col("ts")).alias("minute"))
    return grouped.agg(F.avg(usable("temperature")).alias("mean_temperature"),
                       F.count(F.lit(1)).alias("n_messages"),
                       F.count(usable("temperature")).alias("n_readings")).drop("_w")


def run_minute_report_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                             max_files_per_trigger: int | None = None, lateness: str = REPORT_LATENESS,
                             state_partitions: int | None = None) -> None:
    """Append closed minutes to a Parquet file sink (exactly once through its commit log)."""
    msgs = file_stream(spark, source_dir, SCHEMAS["measurement_messages"], max_files_per_trigger)
    means = minute_means_stream(msgs, lateness)
    run_available(means.writeStream.format("parquet").outputMode("append").option("path", out_dir),
                  checkpoint_dir, state_partitions=state_partitions)


def read_minute_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The closed minutes emitted so far, gap-filled per location at read time."""
    from quarry.operators.timeseries import gap_filled_report

    parts = spark.read.schema(MEANS_COLUMNS).parquet(out_dir)
    n = F.sum("n_readings")
    mean = F.when(F.count("mean_temperature") <= 1, F.max("mean_temperature")).otherwise(
        F.sum(F.col("mean_temperature") * F.col("n_readings")) / n)
    means = parts.groupBy("location_id", "minute").agg(
        mean.alias("mean_temperature"), F.sum("n_messages").alias("n_messages"), n.alias("n_readings"))
    return gap_filled_report(means, ["location_id"])

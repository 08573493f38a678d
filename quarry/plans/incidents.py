"""Alerting: critical alerts of one place merged into incidents, with what the other sensors there measured.

An alert belongs to the incident of the alert before it if it follows within ``GAP_MINUTES``.  Alerts that share a
gap-long slot of time always belong together, so only one row a place and slot has to be put in order, however many
alerts a hot place raises.  Readings then meet the incidents of their place slot by slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import sensor as S
from quarry.functions.time import epoch_micros
from quarry.plans.sensors import _intake
from quarry.session import job_path
from quarry.sinks.tables import path_exists, stage

GAP_MINUTES = 30


def incident_spans(alerts: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """location_id, started_at, ended_at of every incident of the alerts (location_id, received_at)."""
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    slots = alerts.groupBy("location_id", _slot(F.col("received_at"), gap_minutes).alias("slot")).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    in_order = Window.partitionBy("location_id").orderBy("slot")
    opens = F.coalesce(F.col("first") > F.lag("last").over(in_order) + gap, F.lit(True))
    return (slots.withColumn("opens", opens.cast("int")).withColumn("incident", F.sum("opens").over(in_order))
            .groupBy("location_id", "incident").agg(F.min("first").alias("started_at"), F.max("last").alias("ended_at")).drop("incident"))


def _slot(time: F.Column, gap_minutes: int) -> F.Column:
    return F.floor(epoch_micros(time) / (gap_minutes * 60_000_000))


def incidents(accepted: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per incident of the accepted readings (sensor_id, location_id, received_at, temperature, status).

    Witnesses are readings of the place from one gap before the incident to one gap after it, by sensors that raised
    no alert in it.  They tell a hot place from one faulty sensor.
    """
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    critical = F.col("status") == S.STATUS_CRITICAL
    spans = incident_spans(accepted.filter(critical), gap_minutes)
    around = spans.withColumn("slot", F.explode(F.sequence(_slot(F.col("started_at") - gap, gap_minutes), _slot(F.col("ended_at") + gap, gap_minutes))))
    near = (accepted.withColumn("slot", _slot(F.col("received_at"), gap_minutes)).join(around, ["location_id", "slot"])
            .filter(F.col("received_at").between(F.col("started_at") - gap, F.col("ended_at") + gap)))
    # All alerts of a place from the start to the end of an incident are its own.
    alert = critical & F.col("received_at").between(F.col("started_at"), F.col("ended_at"))
    sensors = near.groupBy("location_id", "started_at", "ended_at", "sensor_id").agg(
        F.count_if(alert).alias("alerts"), F.max(F.when(alert, F.col("temperature"))).alias("peak"),
        F.count("*").alias("readings"), F.sum("temperature").alias("warmth"))
    witness = F.col("alerts") == 0
    return sensors.groupBy("location_id", "started_at", "ended_at").agg(
        F.sum("alerts").alias("n_alerts"), F.count_if(~witness).alias("n_sensors"), F.max("peak").alias("peak_temperature"),
        F.coalesce(F.sum(F.when(witness, F.col("readings"))), F.lit(0)).alias("n_witnesses"),
        (F.sum(F.when(witness, F.col("warmth"))) / F.sum(F.when(witness, F.col("readings")))).alias("witness_temperature"))


def write_notices(found: DataFrame, path: str) -> None:
    """Add a notice for each incident that has none in ``path`` yet."""
    spark = found.sparkSession
    if path_exists(spark, path):
        found = found.join(spark.read.parquet(path), ["location_id", "started_at"], "left_anti")
    confirmed = F.when(F.col("n_sensors") > 1, "confirmed by several sensors").otherwise("raised by one sensor")
    text = F.format_string("Location %s: %d critical alerts from %s, up to %.1f degrees, %s", "location_id", "n_alerts",
                           F.col("started_at").cast("string"), "peak_temperature", confirmed)
    found.select("location_id", "started_at", text.alias("notice")).write.mode("append").parquet(path)


def alert_incidents(spark: SparkSession, folder: str, notices: str | None = None) -> DataFrame:
    """Incidents of all places; each gets one notice, also when the job runs again."""
    accepted = stage(_intake(spark, folder).filter(F.col("status_code") == 200), "accepted_readings")
    found = stage(incidents(accepted), "incidents")
    write_notices(found, notices or job_path(spark, "alert_notices", folder))
    return found

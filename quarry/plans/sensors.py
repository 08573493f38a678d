"""Sensor intake jobs over ``sensor_events`` and ``sensor_registry``.

Each function takes a session and the folder holding the tables and returns a
DataFrame; jobs that publish outputs write them under the shared checkpoint
folder and return the table they wrote.  The de-duplicated readings feed
several consumers, so they are staged once as Parquet (this also cuts lineage
for retries).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import sensor as S
from quarry.functions.time import floor_hour
from quarry.operators import sensors as ops
from quarry.operators import timeseries as ts
from quarry.operators.copies import drop_copies
from quarry.session import job_path, run_concurrently
from quarry.sinks.tables import path_exists, publish, stage, stored_state, write_text
from quarry.sources.tables import read_spread, read_table, table_path

# Quantiles reported per location and the rank accuracy of the estimate.
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000
HOT_SENSOR_SHARE = 0.01


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_spread(spark, folder, "sensor_events")


def _registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_registry")


def _dedup(spark: SparkSession, folder: str) -> DataFrame:
    return stage(ops.dedup_readings(ops.readings(_events(spark, folder))), "reading_dedup")


def _intake(spark: SparkSession, folder: str, dedup: DataFrame | None = None) -> DataFrame:
    dedup = dedup if dedup is not None else _dedup(spark, folder)
    return ops.intake(ops.latch_readings(dedup, _registry(spark, folder)))


def reading_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings, one per seq: ids as text, value as double."""
    return drop_copies(ops.readings(_events(spark, folder)))


def reading_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that are not readings, with the reason, written to a quarantine table."""
    return publish(ops.rejects(_events(spark, folder)), job_path(spark, "reading_rejects", folder))


def reading_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Readings left after dropping payloads repeated within an hour of the last kept copy."""
    return ops.dedup_readings(ops.readings(_events(spark, folder)))


def sensor_start_state(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each reporting sensor is registered and starts as working."""
    return ops.start_state(ops.readings(_events(spark, folder)), _registry(spark, folder))


def sensor_latch(spark: SparkSession, folder: str) -> DataFrame:
    """seq, sensor_id, accepted for every kept reading."""
    return ops.latch_readings(_dedup(spark, folder), _registry(spark, folder)).select(
        "seq", "sensor_id", "accepted")


def sensor_registry_update(spark: SparkSession, folder: str) -> DataFrame:
    """The registry after the run, published as a new version behind an atomic pointer."""
    updated = ops.registry_update(_registry(spark, folder), _dedup(spark, folder))
    return publish(updated, job_path(spark, "sensor_registry", folder))


def reading_temperature_status(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature and status of every in-range reading, before dedup and latch."""
    rows = reading_parse(spark, folder).filter(S.in_valid_range(F.col("value")))
    temp = S.celsius_from_resistance(F.col("value"))
    return rows.select("seq", "value", temp.alias("temperature"), S.status_band(temp).alias("status"))


def sensor_intake(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Whole sensor job.

    Publishes, under ``out_dir`` (default: the job's lasting folder for this input): ``rejects``
    (quarantine), ``measurements`` (JSON lines), ``alerts``, ``registry`` and ``intake``.  A rerun
    replaces each of them as a whole.
    """
    from pyspark import StorageLevel

    out = out_dir or job_path(spark, "sensor_intake", folder)
    events = _events(spark, folder)
    # Parsed once, used for both the readings and the quarantine; only the latter needs the raw text.
    parsed = ops.parse_events(events).withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body"))).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        dedup = stage(ops.dedup_readings(ops.readings(events, parsed)), "reading_dedup")
        rows = publish(_intake(spark, folder, dedup), f"{out}/intake")
        run_concurrently({
            "rejects": lambda: publish(ops.rejects(events, parsed), f"{out}/rejects"),
            "measurements": lambda: publish(ops.measurement_messages(rows).select("message"), f"{out}/measurements", "text"),
            "alerts": lambda: publish(ops.alerts(rows), f"{out}/alerts"),
            "registry": lambda: publish(ops.registry_update(_registry(spark, folder), dedup), f"{out}/registry"),
        })
    finally:
        parsed.unpersist()
    return rows


def critical_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for accepted critical readings; the alert table is replaced as a whole on rerun."""
    return publish(ops.alerts(_intake(spark, folder)), job_path(spark, "alerts", folder))


def measurement_message_encode(spark: SparkSession, folder: str) -> DataFrame:
    """JSON measurement message per accepted reading, also written as JSON lines."""
    path = job_path(spark, "measurements", folder)
    stored = publish(ops.measurement_messages(_intake(spark, folder)), f"{path}/keyed")
    publish(stored.select("message"), f"{path}/lines", "text")
    return stored


def accepted_minute_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per location, gap-filled minute means of accepted readings (broken sensors ignored)."""
    ok = _intake(spark, folder).filter(F.col("status_code") == 200)
    means = ts.minute_means(ok, ["location_id"], ts_col="received_at")
    return ts.gap_filled_report(means, ["location_id"])


def location_daily_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted readings per status band and rejected readings, per location and day."""
    rows = _intake(spark, folder)
    ok = F.col("status_code") == 200

    def n(cond):
        return F.count_if(cond).alias

    return rows.groupBy("location_id", F.to_date("received_at").alias("day")).agg(
        n(ok & (F.col("status") == S.STATUS_TOO_LOW))("n_too_low"),
        n(ok & (F.col("status") == S.STATUS_OK))("n_ok"),
        n(ok & (F.col("status") == S.STATUS_TOO_HIGH))("n_too_high"),
        n(ok & (F.col("status") == S.STATUS_CRITICAL))("n_critical"),
        n(F.col("status_code") == 204)("n_rejected"))


def broken_sensors_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors seen per location and how many of them end the run broken."""
    dedup = _dedup(spark, folder)
    final = ops.registry_update(_registry(spark, folder), dedup)
    pairs = dedup.select("location_id", "sensor_id").distinct()
    joined = pairs.join(final, "sensor_id", "left")
    return joined.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("n_sensors"),
        F.count_if(~F.coalesce(F.col("working_ok"), F.lit(False))).alias("n_broken"))


def sensor_first_failure(spark: SparkSession, folder: str) -> DataFrame:
    """For sensors that trip during the input: the tripping reading and the cost afterwards."""
    dedup = _dedup(spark, folder)
    registry = _registry(spark, folder)
    state = ops.sensor_state(dedup, registry)
    tripped = state.filter(F.col("starts_working") & F.col("trip").isNotNull()).select(
        "sensor_id", F.col("trip.seq").alias("trip_seq"), F.col("trip.at").alias("tripped_at"))
    trip_rows = dedup.select(F.col("seq").alias("trip_seq"), F.col("location_id").alias("trip_location"),
                             F.col("value").alias("trip_value"))
    latched = ops.latch_readings(dedup, registry)
    counts = latched.groupBy("sensor_id").agg(F.count_if(F.col("accepted")).alias("n_accepted"),
                                              F.count_if(~F.col("accepted")).alias("n_rejected"))
    return (tripped.join(trip_rows, "trip_seq").join(counts, "sensor_id")
            .select("sensor_id", "trip_seq", "tripped_at", "trip_location", "trip_value",
                    "n_accepted", "n_rejected"))


def sensor_reading_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: parsed, kept and accepted readings, first and last arrival."""
    parsed = reading_parse(spark, folder).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_parsed"), F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))
    dedup = _dedup(spark, folder)
    kept = _intake(spark, folder, dedup).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_kept"), F.count_if(F.col("status_code") == 200).alias("n_accepted"))
    return parsed.join(kept, "sensor_id", "left").select(
        "sensor_id", "n_parsed", F.coalesce("n_kept", F.lit(0)).alias("n_kept"),
        F.coalesce("n_accepted", F.lit(0)).alias("n_accepted"), "first_received", "last_received")


def alert_counts_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Critical alerts per location and hour, with distinct sensors and the peak temperature."""
    rows = _intake(spark, folder)
    crit = rows.filter((F.col("status_code") == 200) & (F.col("status") == S.STATUS_CRITICAL))
    return crit.groupBy("location_id", floor_hour(F.col("received_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_alerts"), F.countDistinct("sensor_id").alias("n_sensors"),
        F.max("temperature").alias("max_temperature"))


def approx_hot_sensors(spark: SparkSession, folder: str, min_share: float = HOT_SENSOR_SHARE) -> DataFrame:
    """Sensors sending at least ``min_share`` of all readings.

    Counts are combined map-side per sensor before the shuffle, so the shuffled
    volume is one row per sensor per task; the counts are exact, which is
    within any error bound.
    """
    counts = stage(reading_parse(spark, folder).groupBy("sensor_id")
                   .agg(F.count(F.lit(1)).alias("n_est")), "sensor_counts")
    total = counts.agg(F.sum("n_est")).first()[0] or 0
    return (counts.filter(F.col("n_est") >= F.lit(min_share * total))
            .select("sensor_id", F.col("n_est").cast("double").alias("n_est"),
                    (F.col("n_est") / F.lit(float(total))).alias("share_est")))


def registry_daily_replay(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Apply each day's kept readings to the registry in date order, storing every day's state.

    Day d's registry is stored under ``state_dir/day=d`` with a ``_DONE`` marker
    before day d+1 starts; a rerun resumes after the last finished day.  By default the states lie in
    the job's lasting folder for these tables as they are stored now, so changed tables start afresh.
    Returns per-day counts of the stored states.
    """
    tables = [stored_state(spark, table_path(folder, name)) for name in ("sensor_events", "sensor_registry")]
    base = state_dir or job_path(spark, "registry_replay", " ".join(tables))
    dedup = _dedup(spark, folder).withColumn("day", F.to_date("received_at"))
    by_day = stage(dedup, "reading_dedup_by_day", partition_by=["day"])
    days = [r["day"] for r in by_day.select("day").distinct().orderBy("day").collect()]
    state = read_table(spark, folder, "sensor_registry")
    state = ops.registry_by_sensor(state).select("sensor_id", "working_ok", "updated_at")
    for day in days:
        target = f"{base}/day={day.isoformat()}"
        if not path_exists(spark, f"{target}/_DONE"):
            todays = by_day.filter(F.col("day") == F.lit(day))
            nxt = ops.registry_update(state, todays).withColumn(
                "updated_at", F.lit(day.isoformat() + " 23:59:59.999999").cast("timestamp_ntz"))
            nxt.write.mode("overwrite").parquet(target)
            write_text(spark, f"{target}/_DONE", day.isoformat())
        state = spark.read.parquet(target)
    if not days:
        return spark.createDataFrame([], "day date, n_sensors bigint, n_working bigint, n_broken bigint, n_unknown bigint")
    stored = spark.read.parquet(base)
    return stored.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_sensors"), F.count_if(F.col("working_ok")).alias("n_working"),
        F.count_if(~F.col("working_ok")).alias("n_broken"),
        F.count_if(F.col("working_ok").isNull()).alias("n_unknown"))


def reject_reasons_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined raw rows per arrival day and reason (copies of a seq counted once)."""
    rej = ops.rejects(_events(spark, folder))
    return rej.groupBy(F.to_date("received_at").alias("day"), "reason").agg(F.count(F.lit(1)).alias("n_rows"))


def sensor_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: how often consecutive accepted readings change status band.

    Spots sensors oscillating around a band threshold.  Readings are taken in
    (received_at, seq) order; a hot sensor is split over many tasks by the
    range-partitioned sort and stitched at task boundaries.
    """
    from quarry.operators.ordered import changes_per_key

    ok = _intake(spark, folder).filter(F.col("status_code") == 200)
    out = changes_per_key(ok, "sensor_id", ["received_at", "seq"], "status")
    return out.select(F.col("key").alias("sensor_id"), F.col("n_rows").alias("n_accepted"),
                      F.col("n_changes").alias("n_transitions"), F.col("first_value").alias("first_status"),
                      F.col("last_value").alias("last_status"))

"""Sensor intake operators: parse, dedup, start state, latch, intake, registry update.

Shapes:

* ``parse_events``: raw events -> one row per event with typed fields and a
  reject reason (null for readings).  JSON parsing stays in the JVM.
* ``dedup_readings``: the expiry fold of ``quarry.operators.dedup``.
* ``sensor_summary``: one row per sensor with its first out-of-range reading,
  a partial (map-side combined) aggregate, so a hot sensor costs no more than
  any other.
* ``latch_readings``: readings joined to their sensor's summary and start state.
  The summary side is one row per sensor; adaptive execution broadcasts it when
  its measured size is small and otherwise splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import sensor as S
from quarry.functions.time import epoch_micros, iso_micros
from quarry.operators.dedup import drop_repeats_within

DEDUP_KEYS = ("sensor_id", "location_id", "value")
DEDUP_EXPIRY_SECONDS = 3600


def _with_once(df: DataFrame, name: str, value: F.Column) -> DataFrame:
    """Add a column that is computed once a row; Spark would copy a plain one into every expression that uses it."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def parse_events(events: DataFrame) -> DataFrame:
    """seq, received_at, body, sensor_id, location_id, value, reason (null when readable)."""
    body = F.col("body")
    read = _with_once(events.select("seq", "received_at", "body"), "_items", S.body_items(body))
    parsed = _with_once(_with_once(read, "_j", S.parsed_body(body, F.col("_items"))), "_value", S.value_to_double(F.col("_j.value")))
    value = F.col("_value")
    return parsed.select(
        "seq", "received_at", "body",
        F.col("_j.sensor_id").alias("sensor_id"),
        F.col("_j.location_id").alias("location_id"),
        value.alias("value"),
        S.reject_reason(F.col("body"), F.col("_j"), value).alias("reason"),
    )


def readings(events: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Readable rows (copies of a seq included): seq, received_at, sensor_id, location_id, value.

    ``parsed`` may pass an already parsed (``parse_events``) table to avoid parsing twice.
    """
    rows = parsed if parsed is not None else parse_events(events)
    return (rows.filter(F.col("reason").isNull())
            .select("seq", "received_at", "sensor_id", "location_id", "value"))


def rejects(events: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Unreadable rows, one per seq, with the reason."""
    rows = parsed if parsed is not None else parse_events(events)
    return (rows.filter(F.col("reason").isNotNull())
            .select("seq", "received_at", "body", "reason")
            .distinct())


def dedup_readings(reading_rows: DataFrame, expiry_seconds: int = DEDUP_EXPIRY_SECONDS,
                   num_partitions: int | None = None) -> DataFrame:
    """Keep a payload only if its last kept copy is at least ``expiry_seconds`` older.

    Exact copies (same seq) have the same key and time, so they collapse here too.
    """
    return drop_repeats_within(reading_rows, list(DEDUP_KEYS), "received_at", "seq",
                               expiry_seconds, num_partitions)


def registry_by_sensor(registry: DataFrame) -> DataFrame:
    """One registry row per sensor (the latest update wins if a sensor repeats)."""
    order = F.coalesce(F.col("updated_at"), F.lit("0001-01-01 00:00:00").cast("timestamp_ntz"))
    return (registry.groupBy("sensor_id")
            .agg(F.max_by("working_ok", order).alias("working_ok"),
                 F.max("updated_at").alias("updated_at")))


def starts_working(registered: F.Column, working_ok: F.Column) -> F.Column:
    """An unseen sensor counts as working; a stored false or missing flag as broken."""
    return ~registered | F.coalesce(working_ok, F.lit(False))


def start_state(sensor_ids: DataFrame, registry: DataFrame) -> DataFrame:
    """sensor_id, registered, starts_working for each distinct id in ``sensor_ids``."""
    reg = registry_by_sensor(registry).select("sensor_id", "working_ok", F.lit(True).alias("_reg"))
    ids = sensor_ids.select("sensor_id").distinct()
    joined = ids.join(reg, "sensor_id", "left")
    registered = F.coalesce(F.col("_reg"), F.lit(False))
    return joined.select("sensor_id", registered.alias("registered"),
                         starts_working(registered, F.col("working_ok")).alias("starts_working"))


# Readings are ordered by (received_at, seq); both fit one decimal(38, 0) key:
# microseconds * 10^20 + (seq + 2^63), the second part always in [0, 10^20).
_SEQ_SCALE = 10 ** 20
_SEQ_OFFSET = 2 ** 63


def _dec(n: int) -> F.Column:
    return F.lit(str(n)).cast("decimal(38,0)")


def _order_key(received_at: F.Column, seq: F.Column) -> F.Column:
    micros = epoch_micros(received_at).cast("decimal(38,0)")
    return micros * _dec(_SEQ_SCALE) + (seq.cast("decimal(38,0)") + _dec(_SEQ_OFFSET))


def sensor_summary(dedup: DataFrame) -> DataFrame:
    """Per sensor: kept rows and the first out-of-range reading (trip time and seq), if any.

    The trip is the minimum of a numeric (time, seq) key, so the aggregate is
    hash-based with map-side combining.
    """
    bad = ~S.in_valid_range(F.col("value"))
    key = F.min(F.when(bad, _order_key(F.col("received_at"), F.col("seq"))))
    agg = dedup.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n_kept"),
                                         F.min(F.when(bad, F.col("received_at"))).alias("_at"),
                                         key.alias("_key"))
    seq = (F.pmod(F.col("_key"), _dec(_SEQ_SCALE)) - _dec(_SEQ_OFFSET)).cast("bigint")
    trip = F.when(F.col("_key").isNotNull(), F.struct(F.col("_at").alias("at"), seq.alias("seq")))
    return agg.select("sensor_id", "n_kept", trip.alias("trip"))


def sensor_state(dedup: DataFrame, registry: DataFrame) -> DataFrame:
    """Per sensor with kept rows: summary plus registration and start state."""
    reg = registry_by_sensor(registry).select("sensor_id", "working_ok", F.lit(True).alias("_reg"))
    registered = F.coalesce(F.col("_reg"), F.lit(False))
    return (sensor_summary(dedup).join(reg, "sensor_id", "left")
            .select("sensor_id", "n_kept", "trip", registered.alias("registered"),
                    F.col("working_ok").alias("stored_ok"),
                    starts_working(registered, F.col("working_ok")).alias("starts_working")))


def latch_readings(dedup: DataFrame, registry: DataFrame) -> DataFrame:
    """Dedup rows with ``accepted``: the sensor starts working and has not tripped yet.

    A reading is accepted iff its sensor starts working and no out-of-range
    reading of that sensor comes at or before it in (received_at, seq) order.
    """
    state = sensor_state(dedup, registry).select("sensor_id", "trip", "starts_working")
    before_trip = (F.col("trip").isNull()
                   | (F.col("received_at") < F.col("trip.at"))
                   | ((F.col("received_at") == F.col("trip.at")) & (F.col("seq") < F.col("trip.seq"))))
    return (dedup.join(state, "sensor_id", "left")
            .withColumn("accepted", F.col("starts_working") & before_trip)
            .drop("trip", "starts_working"))


def intake(latched: DataFrame) -> DataFrame:
    """Latched rows -> status_code, temperature and status (null for 204)."""
    temp = F.when(F.col("accepted"), S.celsius_from_resistance(F.col("value")))
    return latched.select(
        "seq", "received_at", "sensor_id", "location_id", "value",
        F.when(F.col("accepted"), F.lit(200)).otherwise(F.lit(204)).alias("status_code"),
        temp.alias("temperature"),
        S.status_band(temp).alias("status"),
    )


def alerts(intake_rows: DataFrame) -> DataFrame:
    """One alert per accepted reading in critical state."""
    crit = intake_rows.filter((F.col("status_code") == 200) & (F.col("status") == S.STATUS_CRITICAL))
    return crit.select("seq", "sensor_id", "location_id", "temperature",
                       S.alert_message(F.col("sensor_id"), F.col("temperature"), F.col("location_id"))
                       .alias("message"))


def measurement_messages(intake_rows: DataFrame) -> DataFrame:
    """One JSON measurement message per accepted reading."""
    ok = intake_rows.filter(F.col("status_code") == 200)
    return ok.select("seq", S.measurement_message(
        F.col("sensor_id"), F.col("location_id"), F.col("temperature"), F.col("status"),
        F.col("received_at")).alias("message"))


def queued_messages(intake_rows: DataFrame) -> DataFrame:
    """Measurement messages as the queue holds them: id, send time and fields beside the JSON text.

    A reading's ``seq`` is its message's id, so a message sent again is known as a copy.
    """
    ok = intake_rows.filter(F.col("status_code") == 200)
    return ok.select(
        "seq", F.col("seq").alias("message_id"), F.col("received_at").alias("sent_at"), "sensor_id", "location_id",
        "temperature", "status", iso_micros(F.col("received_at")).alias("timestamp"),
        S.measurement_message(F.col("sensor_id"), F.col("location_id"), F.col("temperature"), F.col("status"),
                              F.col("received_at")).alias("message"))


def registry_update(registry: DataFrame, dedup: DataFrame) -> DataFrame:
    """Registry after a run: new sensors added, tripped sensors set false, others kept.

    A sensor without kept rows, or one that starts broken, keeps its stored
    value (null included).  Otherwise working_ok is false iff any of its kept
    rows is out of range.
    """
    reg = registry_by_sensor(registry).select("sensor_id", "working_ok", F.lit(True).alias("_reg"))
    summ = sensor_summary(dedup).select("sensor_id", F.lit(True).alias("_seen"),
                                        F.col("trip").isNotNull().alias("_tripped"))
    joined = reg.join(summ, "sensor_id", "full_outer")
    registered = F.coalesce(F.col("_reg"), F.lit(False))
    seen = F.coalesce(F.col("_seen"), F.lit(False))
    keep_stored = ~seen | ~starts_working(registered, F.col("working_ok"))
    return joined.select("sensor_id", F.when(keep_stored, F.col("working_ok"))
                         .otherwise(~F.col("_tripped")).alias("working_ok"))

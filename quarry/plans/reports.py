"""Report jobs over the drained measurement queue (``measurement_messages``).

Messages are de-duplicated by ``message_id`` (copies are identical), their ISO
time text is parsed in the JVM, and per-location minute means are gap-filled
against a time spine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import usable
from quarry.functions.time import floor_hour, floor_minute
from quarry.operators import report_state
from quarry.operators import timeseries as ts
from quarry.operators.copies import drop_copies
from quarry.session import job_path
from quarry.sinks.tables import new_version, publish, stage, stored_state
from quarry.sources.tables import read_spread, table_path

REPORT_KEYS = ["location_id"]
RETENTION_SECONDS = 3600
# Waiting runs that are merged into the stored report with one commit.
RUNS_PER_COMMIT = 24 * 7
EPOCH = dt.datetime(1970, 1, 1)
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000
DISTINCT_LOG_BUCKETS = 14

MESSAGE_COLUMNS = ["message_id", "sent_at", "sensor_id", "location_id", "temperature", "status"]


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_spread(spark, folder, "measurement_messages")


def parsed_messages(messages: DataFrame) -> DataFrame:
    return ts.parse_measurements(messages).select(*MESSAGE_COLUMNS, "ts")


def minute_means(messages: DataFrame, keys=REPORT_KEYS) -> DataFrame:
    """Means per ``keys`` and non-empty minute; only the columns they need take part in removing copies."""
    return ts.minute_means(ts.parse_measurements(messages.select("message_id", *keys, "temperature", "timestamp")), keys)


def minute_report(messages: DataFrame, keys=REPORT_KEYS) -> DataFrame:
    """Gap-filled minute report of a message table, per ``keys``."""
    return ts.gap_filled_report(minute_means(messages, keys), keys)


def measurement_parse(spark: SparkSession, folder: str) -> DataFrame:
    """One row per message with its time parsed (null when the text is not a timestamp)."""
    return parsed_messages(_messages(spark, folder))


def location_minute_means(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded mean temperature per location and non-empty minute."""
    return minute_means(_messages(spark, folder))


def location_time_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Every minute from each location's first to last measured minute."""
    return ts.time_spine(location_minute_means(spark, folder), REPORT_KEYS)


def location_minute_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Whole report job: per-location gap-filled minute means, written and returned in order."""
    base = out_dir or job_path(spark, "location_minute_report", folder)
    return publish(minute_report(_messages(spark, folder)), base).orderBy("location_id", "minute")


def location_report_map(spark: SparkSession, folder: str) -> DataFrame:
    """Per location, the gap-filled report as a map from ISO minute text to temperature."""
    return ts.report_map(minute_report(_messages(spark, folder)), REPORT_KEYS)


def location_gap_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per location, filled minutes and the longest run of them."""
    return ts.gap_summary(location_minute_means(spark, folder), REPORT_KEYS)


def location_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Per location, its messages as (temperature, timestamp) records in message_id order."""
    msgs = drop_copies(_messages(spark, folder))
    return ts.batches_by_key(msgs, REPORT_KEYS, "message_id", ["temperature", "timestamp"])


def location_csv_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write per-location header CSV folders and read them back."""
    msgs = drop_copies(_messages(spark, folder))
    with new_version(spark, out_dir or job_path(spark, "location_csv", folder)) as path:
        (msgs.select("message_id", "temperature", "timestamp", "location_id")
         .write.partitionBy("location_id")
         .option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(path))
    back = (spark.read.schema("message_id bigint, temperature double, timestamp string, location_id string")
            .option("header", True).option("escape", '"').option("nanValue", "NaN")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("enforceSchema", False).csv(path))
    return back.select("message_id", "location_id", "temperature", "timestamp")


def retention_cutoff(spark: SparkSession, folder: str, as_of: dt.datetime | None = None,
                     retention_seconds: int = RETENTION_SECONDS) -> DataFrame:
    """Messages still retained at ``as_of`` (default: the newest sent_at)."""
    msgs = drop_copies(_messages(spark, folder))
    if as_of is None:
        as_of = _messages(spark, folder).agg(F.max("sent_at")).first()[0]
    if as_of is None:
        return msgs.select("message_id", "sent_at", "location_id", "temperature", "timestamp").limit(0)
    cutoff = as_of - dt.timedelta(seconds=retention_seconds)
    # Text to timestamp_ntz keeps the wall clock whatever the session or machine time zone.
    return (msgs.filter(F.col("sent_at") >= F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz"))
            .select("message_id", "sent_at", "location_id", "temperature", "timestamp"))


def location_report_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly runs: each run reports only the messages it drained, gap-filled within the run.

    The drained messages are recorded with their run, and the reports are made from that record.
    """
    base = job_path(spark, "location_report_runs", folder)
    runs = drop_copies(_messages(spark, folder)).withColumn("run_hour", floor_hour(F.col("sent_at")))
    drained = publish(runs, f"{base}/drained")
    return publish(minute_report(drained, ["run_hour", *REPORT_KEYS]), f"{base}/reports")


def location_report_merge(spark: SparkSession, folder: str, state_dir: str | None = None,
                          runs_per_commit: int = RUNS_PER_COMMIT) -> DataFrame:
    """The minute report that every hourly run merges its drained messages into, after the last run.

    Unlike ``location_report_runs`` a minute has one row, whatever runs its messages came in.  Only runs after the
    last one stored in ``state_dir`` are merged; by default it is the job's lasting folder for the table
    as it is stored now.
    """
    base = state_dir or job_path(spark, "location_report_merge", stored_state(spark, table_path(folder, "measurement_messages")))
    messages = _messages(spark, folder)
    done = report_state.last_merged_run(spark, base)
    if done is not None:
        messages = messages.filter(F.col("sent_at") >= F.lit(str(EPOCH + dt.timedelta(hours=done + 1))).cast("timestamp_ntz"))
    run = F.timestamp_diff("HOUR", F.lit(str(EPOCH)).cast("timestamp_ntz"), floor_hour("sent_at"))
    drained = ts.parse_measurements(messages.select("message_id", "location_id", "temperature", "timestamp", "sent_at"))
    counts = stage(report_state.run_counts(drained.withColumn("run", run)), "waiting-runs")
    waiting = sorted(hour for (hour,) in counts.select("run").distinct().collect())
    for i in range(0, len(waiting), runs_per_commit):
        some = waiting[i:i + runs_per_commit]
        report_state.merge_runs(spark, base, counts.filter(F.col("run").between(some[0], some[-1])), some[-1])

    def hour(c: str) -> F.Column:
        return (F.lit(str(EPOCH)).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col(c).cast("int"))).alias(c)

    return report_state.merged_report(spark, base).select(
        "location_id", "minute", "temperature", "n_readings", "n_runs", hour("first_run"), hour("last_run"))


def _timed(spark: SparkSession, folder: str) -> DataFrame:
    return parsed_messages(_messages(spark, folder)).filter(F.col("ts").isNotNull())


def location_hourly_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, min and max of usable temperatures per location and hour."""
    t = usable("temperature")
    return _timed(spark, folder).groupBy("location_id", floor_hour(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.count(t).alias("n_readings"),
        F.avg(t).alias("mean_temperature"), F.min(t).alias("min_temperature"),
        F.max(t).alias("max_temperature"))


def approx_distinct_sensors_hourly(spark: SparkSession, folder: str, log_buckets: int = DISTINCT_LOG_BUCKETS) -> DataFrame:
    """HyperLogLog estimate of distinct sensors per location and hour."""
    return _timed(spark, folder).groupBy("location_id", floor_hour(F.col("ts")).alias("hour")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("sensor_id", log_buckets)).cast("double").alias("n_sensors_est"))


def approx_temperature_quantiles(spark: SparkSession, folder: str,
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, p90 and p99 of usable temperatures per location (mergeable sketch)."""
    t = usable("temperature")
    rows = _timed(spark, folder).filter(t.isNotNull())
    q = F.percentile_approx("temperature", list(QUANTILES), accuracy)
    return rows.groupBy("location_id").agg(F.count(F.lit(1)).alias("n_readings"), q.alias("_q")).select(
        "location_id", "n_readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))



def sensor_offset(spark: SparkSession, folder: str) -> DataFrame:
    """How far each sensor reads from the others at its location in the same hour, to find those that need calibration.

    The mean of the others is the hour's total less the sensor's own part, so no reading is paired with another.
    """
    t = F.col("temperature")
    rows = stage(_timed(spark, folder).filter(t.isNotNull() & ~F.isnan(t) & (F.abs(t) != F.lit(float("inf")))).select(
        "sensor_id", "location_id", floor_hour("ts").alias("hour"), "temperature"), "finite-temperatures")
    own = rows.groupBy("location_id", "hour", "sensor_id").agg(F.sum("temperature").alias("own"), F.count("*").alias("n"))
    hour = ["location_id", "hour"]
    every = own.groupBy(*hour).agg(F.sum("own").alias("all"), F.sum("n").alias("n_all"))
    others = own.join(every, hour).filter("n_all > n").select(
        *hour, "sensor_id", ((F.col("all") - F.col("own")) / (F.col("n_all") - F.col("n"))).alias("reference"))
    offset = t - F.col("reference")
    hourly = rows.join(others, [*hour, "sensor_id"]).groupBy("sensor_id", *hour).agg(
        F.count("*").alias("n"), F.sum(offset).alias("offset"), F.sum(F.abs(offset)).alias("distance"))
    return hourly.groupBy("sensor_id", "location_id").agg(
        F.sum("n").alias("n_readings"), F.count("*").alias("n_hours"), (F.sum("offset") / F.sum("n")).alias("mean_offset"),
        (F.sum("distance") / F.sum("n")).alias("mean_abs_offset"))


def message_delay_hourly(spark: SparkSession, folder: str,
                         retention_seconds: int = RETENTION_SECONDS) -> DataFrame:
    """Queue delay (sent_at minus measurement time) per location and measurement hour.

    Shows how late messages reach the queue, to size the retention period and
    the streaming lateness: count, mean and maximum delay in seconds, and how
    many messages waited longer than ``retention_seconds``.
    """
    rows = _timed(spark, folder)
    delay = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("sent_at")) / F.lit(1e6)
    return rows.groupBy("location_id", floor_hour(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.avg(delay).alias("mean_delay_seconds"),
        F.max(delay).alias("max_delay_seconds"),
        F.count_if(delay > F.lit(float(retention_seconds))).alias("n_over_retention"))


def location_status_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Per location and minute, drained messages in each status band (and without a status).

    Sits next to the minute means to show alert pressure; one hash aggregate.
    """
    rows = _timed(spark, folder)

    def n(status):
        return F.count_if(F.col("status") == status) if status else F.count_if(F.col("status").isNull())

    return rows.groupBy("location_id", floor_minute(F.col("ts")).alias("minute")).agg(
        F.count(F.lit(1)).alias("n_messages"), n("TEMPERATURE_TOO_LOW").alias("n_too_low"),
        n("OK").alias("n_ok"), n("TEMPERATURE_TOO_HIGH").alias("n_too_high"),
        n("TEMPERATURE_CRITICAL").alias("n_critical"), n(None).alias("n_no_status"))

# ---- SQL statement of the result (DuckDB, tables registered as views under their names) -----------------------

_PARSED_MESSAGES_CTE = r"""
parsed AS (
  SELECT message_id, sent_at, sensor_id, location_id, temperature, status,
    CASE WHEN regexp_full_match(timestamp,
        '([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]{1,6})?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
      THEN try_cast(substr(timestamp, 1, 10) || ' ' || substr(timestamp, 12, 8)
                    || regexp_extract(timestamp, '^.{19}([.][0-9]{1,6})', 1) AS TIMESTAMP)
    END AS ts
  FROM (SELECT DISTINCT ON (message_id) * FROM measurement_messages)
)"""

_MEANS_CTE = _PARSED_MESSAGES_CTE + r""",
means AS (
  SELECT location_id, date_trunc('minute', ts) AS minute,
         avg(CASE WHEN NOT isnan(temperature) THEN temperature END) AS mean_temperature,
         count(*) AS n_messages,
         count(CASE WHEN NOT isnan(temperature) THEN temperature END) AS n_readings
  FROM parsed WHERE ts IS NOT NULL GROUP BY location_id, date_trunc('minute', ts)
)"""

_REPORT_CTE = _MEANS_CTE + r""",
spine AS (
  SELECT location_id, unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS minute
  FROM (SELECT location_id, min(minute) AS lo, max(minute) AS hi FROM means GROUP BY location_id)
),
report AS (
  SELECT s.location_id, s.minute,
         CASE WHEN m.n_messages IS NULL THEN 0.0 ELSE round_even(m.mean_temperature * 100, 0) / 100 END
           AS temperature,
         coalesce(m.n_readings, 0) AS n_readings
  FROM spine s LEFT JOIN means m ON s.location_id = m.location_id AND s.minute = m.minute
)"""

MEASUREMENT_PARSE_SQL = "WITH" + _PARSED_MESSAGES_CTE + "\nSELECT * FROM parsed"

MINUTE_MEANS_SQL = "WITH" + _MEANS_CTE + "\nSELECT * FROM means"

TIME_SPINE_SQL = "WITH" + _REPORT_CTE + "\nSELECT location_id, minute FROM spine"

MINUTE_REPORT_SQL = "WITH" + _REPORT_CTE + "\nSELECT * FROM report ORDER BY location_id, minute"

GAP_SUMMARY_SQL = "WITH" + _MEANS_CTE + r""",
gaps AS (
  SELECT location_id, minute,
         date_diff('minute', minute, lead(minute) OVER (PARTITION BY location_id ORDER BY minute)) - 1 AS gap
  FROM means
)
SELECT location_id,
       date_diff('minute', min(minute), max(minute)) + 1 AS n_minutes,
       date_diff('minute', min(minute), max(minute)) + 1 - count(*) AS n_gap_minutes,
       greatest(coalesce(max(gap), 0), 0) AS longest_gap,
       CASE WHEN max(gap) > 0 THEN arg_min(minute, (-gap, minute)) FILTER (WHERE gap > 0) + INTERVAL 1 MINUTE END
         AS gap_start
FROM gaps GROUP BY location_id"""

LOCATION_BATCHES_SQL = r"""
SELECT location_id, count(*) AS n_items,
       list({'temperature': temperature, 'timestamp': timestamp} ORDER BY message_id) AS items
FROM (SELECT DISTINCT ON (message_id) * FROM measurement_messages)
GROUP BY location_id"""

CSV_EXPORT_SQL = r"""
SELECT message_id, location_id, temperature, nullif(timestamp, '') AS timestamp
FROM (SELECT DISTINCT ON (message_id) * FROM measurement_messages)"""

RETENTION_CUTOFF_SQL = r"""
SELECT message_id, sent_at, location_id, temperature, timestamp
FROM (SELECT DISTINCT ON (message_id) * FROM measurement_messages)
WHERE sent_at >= (SELECT max(sent_at) FROM measurement_messages) - INTERVAL 3600 SECOND"""

REPORT_RUNS_SQL = "WITH" + _PARSED_MESSAGES_CTE + r""",
means AS (
  SELECT date_trunc('hour', sent_at) AS run_hour, location_id, date_trunc('minute', ts) AS minute,
         avg(CASE WHEN NOT isnan(temperature) THEN temperature END) AS mean_temperature,
         count(*) AS n_messages,
         count(CASE WHEN NOT isnan(temperature) THEN temperature END) AS n_readings
  FROM parsed WHERE ts IS NOT NULL GROUP BY 1, 2, 3
),
spine AS (
  SELECT run_hour, location_id, unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS minute
  FROM (SELECT run_hour, location_id, min(minute) AS lo, max(minute) AS hi FROM means GROUP BY 1, 2)
)
SELECT s.run_hour, s.location_id, s.minute,
       CASE WHEN m.n_messages IS NULL THEN 0.0 ELSE round_even(m.mean_temperature * 100, 0) / 100 END
         AS temperature,
       coalesce(m.n_readings, 0) AS n_readings
FROM spine s LEFT JOIN means m
  ON s.run_hour = m.run_hour AND s.location_id = m.location_id AND s.minute = m.minute"""

REPORT_MERGE_SQL = "WITH" + _REPORT_CTE + r""",
runs AS (
  SELECT location_id, date_trunc('minute', ts) AS minute, count(DISTINCT date_trunc('hour', sent_at)) AS n_runs,
         min(date_trunc('hour', sent_at)) AS first_run, max(date_trunc('hour', sent_at)) AS last_run
  FROM parsed WHERE ts IS NOT NULL GROUP BY 1, 2
)
SELECT r.*, coalesce(n_runs, 0) AS n_runs, first_run, last_run
FROM report r LEFT JOIN runs ON r.location_id = runs.location_id AND r.minute = runs.minute"""

SENSOR_OFFSET_SQL = "WITH" + _PARSED_MESSAGES_CTE + r""",
finite AS (
  SELECT sensor_id, location_id, date_trunc('hour', ts) AS hour, temperature FROM parsed WHERE ts IS NOT NULL AND isfinite(temperature)
),
others AS (
  SELECT a.sensor_id, a.location_id, a.hour, avg(b.temperature) AS reference
  FROM (SELECT DISTINCT sensor_id, location_id, hour FROM finite) a
  JOIN finite b ON a.location_id = b.location_id AND a.hour = b.hour AND a.sensor_id <> b.sensor_id GROUP BY 1, 2, 3
)
SELECT sensor_id, location_id, count(*) AS n_readings, count(DISTINCT hour) AS n_hours,
       avg(temperature - reference) AS mean_offset, avg(abs(temperature - reference)) AS mean_abs_offset
FROM finite JOIN others USING (sensor_id, location_id, hour) GROUP BY 1, 2"""

HOURLY_TEMPERATURE_SQL = "WITH" + _PARSED_MESSAGES_CTE + r"""
SELECT location_id, date_trunc('hour', ts) AS hour, count(*) AS n_messages,
       count(CASE WHEN NOT isnan(temperature) THEN temperature END) AS n_readings,
       avg(CASE WHEN NOT isnan(temperature) THEN temperature END) AS mean_temperature,
       min(CASE WHEN NOT isnan(temperature) THEN temperature END) AS min_temperature,
       max(CASE WHEN NOT isnan(temperature) THEN temperature END) AS max_temperature
FROM parsed WHERE ts IS NOT NULL GROUP BY 1, 2"""

MESSAGE_DELAY_SQL = "WITH" + _PARSED_MESSAGES_CTE + r"""
SELECT location_id, date_trunc('hour', ts) AS hour, count(*) AS n_messages,
       avg(date_diff('microsecond', ts, sent_at) / 1e6) AS mean_delay_seconds,
       max(date_diff('microsecond', ts, sent_at) / 1e6) AS max_delay_seconds,
       count(*) FILTER (WHERE date_diff('microsecond', ts, sent_at) / 1e6 > 3600) AS n_over_retention
FROM parsed WHERE ts IS NOT NULL GROUP BY 1, 2"""

STATUS_MINUTES_SQL = "WITH" + _PARSED_MESSAGES_CTE + r"""
SELECT location_id, date_trunc('minute', ts) AS minute, count(*) AS n_messages,
       count(*) FILTER (WHERE status = 'TEMPERATURE_TOO_LOW') AS n_too_low,
       count(*) FILTER (WHERE status = 'OK') AS n_ok,
       count(*) FILTER (WHERE status = 'TEMPERATURE_TOO_HIGH') AS n_too_high,
       count(*) FILTER (WHERE status = 'TEMPERATURE_CRITICAL') AS n_critical,
       count(*) FILTER (WHERE status IS NULL) AS n_no_status
FROM parsed WHERE ts IS NOT NULL GROUP BY 1, 2"""

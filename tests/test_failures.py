"""Risk of breaking within a week: who is rated, what is known of them, and how the risks compare with what happened."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions.time import epoch_micros
from quarry.plans import failures
from quarry.sources.tables import read_table

from .conftest import data_dir
from .sensor_rules import Pipeline, in_range

WEEK = dt.timedelta(days=7)
READINGS = "sensor_id string, received_at timestamp_ntz, value double"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rated_sensors_and_outcomes(spark, scale):
    job = Pipeline(data_dir(scale))
    rows = list(job.dedup.values())
    cutoff = max(r[1] for r in rows) - WEEK
    want = {}
    for sensor in {r[2] for r in rows if r[1] <= cutoff}:
        own = [r for r in rows if r[2] == sensor]
        if job.registry.get(sensor, sensor not in job.registry) and all(in_range(r[4]) for r in own if r[1] <= cutoff):
            want[sensor] = not all(in_range(r[4]) for r in own)
    found = failures.sensor_failure_risk(spark, data_dir(scale)).collect()
    assert {r.sensor_id: r.broke for r in found} == want and len(found) == len(want) > 0
    assert all(0 <= r.risk <= 1 for r in found)


def risks(readings, registry, cutoff):
    examples = failures.weekly_examples(failures.weekly_readings(readings, cutoff), registry, cutoff)
    return {r.sensor_id: (r.risk, r.broke) for r in failures.failure_risks(examples).collect()}


def test_risks_fit_what_happened_and_ignore_what_comes_later(spark):
    """Invented sensors for the test: those that send often break in one week of five, the others in one of fifty."""
    start = dt.datetime(2026, 1, 5)
    ids = spark.range(1500).select(F.col("id").cast("string").alias("sensor_id"), (F.col("id") % 3 == 0).alias("busy"))
    weeks = ids.crossJoin(spark.range(5).withColumnRenamed("id", "week"))
    chance = F.pmod(F.xxhash64("sensor_id", "week"), F.lit(1000)) / 1000
    fails = weeks.withColumn("fails", chance < F.when(F.col("busy"), 0.2).otherwise(0.02))
    sent = fails.withColumn("no", F.explode(F.sequence(F.lit(0), F.when(F.col("busy"), 30).otherwise(3))))
    at = F.lit(start.isoformat()).cast("timestamp_ntz") + F.make_dt_interval(F.col("week").cast("int") * 7, F.lit(1), F.col("no"))
    readings = sent.select("sensor_id", at.alias("received_at"), F.when(F.col("fails") & (F.col("no") == 1), -1.0).otherwise(2000.0).alias("value"))
    registry = spark.createDataFrame([], "sensor_id string, working_ok boolean, updated_at timestamp_ntz")
    cutoff = spark.range(1).select(epoch_micros(F.lit((start + 4 * WEEK).isoformat()).cast("timestamp_ntz"))).first()[0]
    found = risks(readings, registry, cutoff)
    broke = [b for _, b in found.values()]
    p = sum(broke) / len(broke)
    assert sum(r for r, _ in found.values()) / len(found) == pytest.approx(p, rel=0.3)
    assert sum((r - b) ** 2 for r, b in found.values()) / len(found) < 0.97 * p * (1 - p)
    busy = [r for s, (r, _) in found.items() if int(s) % 3 == 0]
    quiet = [r for s, (r, _) in found.items() if int(s) % 3]
    assert min(busy) > 3 * max(quiet)
    early = readings.filter(epoch_micros(F.col("received_at")) <= cutoff)
    without = risks(early, registry, cutoff)
    assert without.keys() == found.keys()
    assert all(without[s][0] == pytest.approx(found[s][0], abs=1e-6) and not without[s][1] for s in found)


def test_risks_of_the_tables(spark):
    found = failures.sensor_failure_risk(spark, data_dir("sf0.1")).collect()
    p = sum(r.broke for r in found) / len(found)
    assert len(found) >= 1000 and p / 2 <= sum(r.risk for r in found) / len(found) <= 2 * p
    assert sum((r.risk - r.broke) ** 2 for r in found) / len(found) <= 1.02 * p * (1 - p)


def test_no_readings(spark, tmp_path):
    for table in ("sensor_events", "sensor_registry"):
        read_table(spark, data_dir("odd"), table).limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert failures.sensor_failure_risk(spark, str(tmp_path)).count() == 0

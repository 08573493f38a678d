"""Report jobs against SQL statement of the result over the measurement table, plus golden cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions.time import parse_iso_timestamp
from quarry.operators import timeseries as ts
from quarry.plans import reports as r

from .compare import assert_same, duck_rows, register_views, rows_of
from .conftest import data_dir

CASES = [
    ("measurement_parse", r.measurement_parse, r.MEASUREMENT_PARSE_SQL),
    ("location_minute_means", r.location_minute_means, r.MINUTE_MEANS_SQL),
    ("location_time_spine", r.location_time_spine, r.TIME_SPINE_SQL),
    ("location_minute_report", r.location_minute_report, r.MINUTE_REPORT_SQL),
    ("location_gap_summary", r.location_gap_summary, r.GAP_SUMMARY_SQL),
    ("location_batches", r.location_batches, r.LOCATION_BATCHES_SQL),
    ("location_csv_export", r.location_csv_export, r.CSV_EXPORT_SQL),
    ("retention_cutoff", r.retention_cutoff, r.RETENTION_CUTOFF_SQL),
    ("location_report_runs", r.location_report_runs, r.REPORT_RUNS_SQL),
    ("location_hourly_temperature", r.location_hourly_temperature, r.HOURLY_TEMPERATURE_SQL),
    ("message_delay_hourly", r.message_delay_hourly, r.MESSAGE_DELAY_SQL),
    ("location_status_minutes", r.location_status_minutes, r.STATUS_MINUTES_SQL),
]


# Spine-sized results are checked on the smallest tables; the others on the odd and sf0.01 tables.
SPINE_SIZED = {"location_time_spine", "location_minute_report", "location_report_runs"}
SCALED = [(scale, *c) for c in CASES for scale in (["sf0.001"] if c[0] in SPINE_SIZED else ["odd", "sf0.01"])]


@pytest.mark.parametrize("scale,name,query,sql", SCALED, ids=[f"{c[1]}-{c[0]}" for c in SCALED])
def test_matches_sql_statement(spark, duck, scale, name, query, sql):
    folder = data_dir(scale)
    register_views(duck, folder, ["measurement_messages"])
    assert_same(rows_of(query(spark, folder)), duck_rows(duck, sql), f"{name}@{scale}")


def _report(spark, rows):
    df = spark.createDataFrame(rows, "message_id bigint, location_id string, temperature double, timestamp string")
    means = ts.minute_means(ts.parse_measurements(df), ["location_id"])
    out = ts.gap_filled_report(means, ["location_id"]).orderBy("location_id", "minute").collect()
    return [(x.location_id, x.minute.strftime("%H:%M"), x.temperature) for x in out]


def test_minute_means_and_filling(spark):
    def at(*rows):
        return _report(spark, [(i, place, value, f"2026-05-09T{time}") for i, (place, value, time) in enumerate(rows)])

    assert at() == []
    # the last microsecond of a minute belongs to it; the empty minutes between two hours are filled
    assert at(("roof", 8.0, "06:58:59.999999"), ("roof", 9.0, "06:58:00"), ("roof", 4.0, "07:01:30")) == [
        ("roof", "06:58", 8.5), ("roof", "06:59", 0.0), ("roof", "07:00", 0.0), ("roof", "07:01", 4.0)]
    # halves round to even, NaN does not count, and a location is filled inside its own range only
    assert at(("cave", 2.375, "01:00:00"), ("cave", float("nan"), "01:00:01"), ("well", 0.625, "03:00:00")) == [
        ("cave", "01:00", 2.38), ("well", "03:00", 0.62)]


def test_timestamp_parsing_edges(spark):
    texts = ["2026-03-04T10:12:33.123456", "2026-03-04 10:12:33", "2026-03-04T10:12:33+00:00",
             "2026-03-04T10:12:33.5-05:00", "", "n/a", "2026-13-45T99:00:00", "yesterday", None,
             "2026-02-30 10:00:00", "2026-03-04T10:12:33.1234567", " 2026-03-04 10:12:33", "2026-03-04 10:12:33\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [x[0] for x in df.select(parse_iso_timestamp(F.col("t"))).collect()]
    assert got[:4] == [dt.datetime(2026, 3, 4, 10, 12, 33, 123456), dt.datetime(2026, 3, 4, 10, 12, 33),
                       dt.datetime(2026, 3, 4, 10, 12, 33), dt.datetime(2026, 3, 4, 10, 12, 33, 500000)]
    assert got[4:] == [None] * 9


def test_gap_summary_brute_force(spark):
    # Minutes 0, 1, 5, 6, 10 and 14: gaps of 3, 3 and 3 minutes; the earliest (minute 2) wins.
    base = dt.datetime(2026, 3, 1, 0, 0)
    rows = [(i, "L", 1.0, (base + dt.timedelta(minutes=m)).isoformat()) for i, m in enumerate([0, 1, 5, 6, 10, 14])]
    df = spark.createDataFrame(rows, "message_id bigint, location_id string, temperature double, timestamp string")
    means = ts.minute_means(ts.parse_measurements(df), ["location_id"])
    got = ts.gap_summary(means, ["location_id"]).collect()[0]
    assert (got.n_minutes, got.n_gap_minutes, got.longest_gap) == (15, 9, 3)
    assert got.gap_start == base + dt.timedelta(minutes=2)
    single = ts.gap_summary(means.filter(F.col("minute") == F.lit(base)), ["location_id"]).collect()[0]
    assert (single.n_minutes, single.n_gap_minutes, single.longest_gap, single.gap_start) == (1, 0, 0, None)


def test_report_map_matches_report(spark):
    folder = data_dir("sf0.001")
    maps = {x.location_id: x for x in r.location_report_map(spark, folder).collect()}
    report = r.location_minute_report(spark, folder).collect()
    per = {}
    for x in report:
        per.setdefault(x.location_id, {})[x.minute.strftime("%Y-%m-%dT%H:%M:%S")] = x.temperature
    assert set(maps) == set(per)
    for loc, entries in per.items():
        assert maps[loc].n_minutes == len(entries)
        assert dict(maps[loc].report) == entries


def test_ten_year_gap_gives_every_minute(spark):
    ends = [dt.datetime(2015, 2, 3, 4, 5), dt.datetime(2025, 2, 3, 4, 6)]
    minutes = spark.createDataFrame([("A", m) for m in ends], "location_id string, minute timestamp_ntz")
    n, distinct, first, last = ts.time_spine(minutes, ["location_id"]).agg(
        F.count("*"), F.countDistinct("minute"), F.min("minute"), F.max("minute")).first()
    assert n == distinct == (ends[1] - ends[0]).total_seconds() / 60 + 1 and [first, last] == ends


def _usable_by_group(spark, folder, hourly):
    rows = r.measurement_parse(spark, folder).filter(F.col("ts").isNotNull()).collect()
    groups = {}
    for x in rows:
        key = (x.location_id, x.ts.replace(minute=0, second=0, microsecond=0)) if hourly else x.location_id
        groups.setdefault(key, []).append(x)
    return groups


def test_approx_distinct_within_bound(spark):
    folder = data_dir("sf0.1")
    groups = _usable_by_group(spark, folder, hourly=True)
    got = {(x.location_id, x.hour): x.n_sensors_est for x in r.approx_distinct_sensors_hourly(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, rows in groups.items():
        exact = len({x.sensor_id for x in rows})
        assert abs(got[k] - exact) <= 0.05 * exact


def test_approx_quantiles_within_rank_bound(spark):
    import math as m

    folder = data_dir("sf0.01")
    groups = _usable_by_group(spark, folder, hourly=False)
    got = {x.location_id: x for x in r.approx_temperature_quantiles(spark, folder).collect()}
    for loc, rows in groups.items():
        temps = sorted(x.temperature for x in rows if x.temperature is not None and not m.isnan(x.temperature))
        if not temps:
            assert loc not in got
            continue
        g = got[loc]
        n = len(temps)
        assert g.n_readings == n
        for q, v in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            ranks = [i + 1 for i, t in enumerate(temps) if t == v]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1

"""Alert incidents against a plain walk over the accepted readings."""

import datetime as dt
import random

import pytest

from quarry.plans import incidents, sensors
from quarry.functions.sensor import STATUS_CRITICAL

from .compare import assert_same, norm, rows_of
from .conftest import data_dir

GAP = dt.timedelta(minutes=30)
SCHEMA = "sensor_id string, location_id string, received_at timestamp_ntz, temperature double, status string"


def plain_incidents(readings):
    found = []
    for place in {r[1] for r in readings}:
        here = sorted((r for r in readings if r[1] == place), key=lambda r: r[2])
        groups = []
        for r in here:
            if r[4] == STATUS_CRITICAL:
                if groups and r[2] - groups[-1][-1][2] <= GAP:
                    groups[-1].append(r)
                else:
                    groups.append([r])
        for group in groups:
            start, end, alarmed = group[0][2], group[-1][2], {r[0] for r in group}
            seen = [r[3] for r in here if start - GAP <= r[2] <= end + GAP and r[0] not in alarmed]
            found.append((place, start, end, len(group), len(alarmed), max(r[3] for r in group), len(seen), sum(seen) / len(seen) if seen else None))
    return sorted(norm(f) for f in found)


@pytest.mark.parametrize("seed", range(3))
def test_incidents_of_made_up_readings(spark, seed):
    draw = random.Random(seed)
    readings = []
    for _ in range(600):  # whole minutes, so that many gaps are exactly 30 minutes
        hot = draw.random() < 0.15
        readings.append((str(draw.randrange(6)), str(draw.randrange(3)), dt.datetime(2026, 3, 1) + dt.timedelta(minutes=10 * draw.randrange(900)),
                         90.0 + draw.random() if hot else 20.0 + draw.random(), STATUS_CRITICAL if hot else "OK"))
    got = rows_of(incidents.incidents(spark.createDataFrame(readings, SCHEMA)))
    assert_same(sorted(got), plain_incidents(readings), "incidents")


def test_incidents_and_notices_of_the_tables(spark, tmp_path):
    folder, notices = data_dir("sf0.001"), str(tmp_path / "notices")
    readings = [tuple(r) for r in sensors._intake(spark, folder).filter("status_code = 200")
                .select("sensor_id", "location_id", "received_at", "temperature", "status").collect()]
    want = plain_incidents(readings)
    for _ in range(2):  # a second run adds no notice
        assert_same(sorted(rows_of(incidents.alert_incidents(spark, folder, notices))), want, "incidents")
        assert spark.read.parquet(notices).count() == len(want) > 0

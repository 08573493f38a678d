"""Sensor jobs against a plain-Python statement of the rules, plus golden cases."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from quarry.operators import sensors as ops
from quarry.plans import sensors as S

from .compare import assert_same, norm, rows_of
from .conftest import data_dir
from .sensor_rules import Pipeline, celsius, in_range, status_of

SCALES = ["odd", "sf0.01"]


@pytest.fixture(scope="module")
def ref():
    return {scale: Pipeline(data_dir(scale)) for scale in SCALES}


def _sorted(rows):
    return sorted((norm(r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_reading_parse(spark, ref, scale):
    got = rows_of(S.reading_parse(spark, data_dir(scale)))
    assert_same(got, _sorted(ref[scale].parsed.values()), "reading_parse")


@pytest.mark.parametrize("scale", SCALES)
def test_reading_rejects(spark, ref, scale):
    got = rows_of(S.reading_rejects(spark, data_dir(scale)))
    assert_same(got, _sorted(ref[scale].rejects.values()), "reading_rejects")


@pytest.mark.parametrize("scale", SCALES)
def test_reading_dedup(spark, ref, scale):
    got = rows_of(S.reading_dedup(spark, data_dir(scale)))
    assert_same(got, _sorted(ref[scale].dedup.values()), "reading_dedup")


@pytest.mark.parametrize("scale", SCALES)
def test_sensor_latch_and_intake(spark, ref, scale):
    p = ref[scale]
    got = rows_of(S.sensor_latch(spark, data_dir(scale)))
    assert_same(got, _sorted((seq, row[2], p.accepted[seq]) for seq, row in p.dedup.items()), "sensor_latch")
    got = rows_of(S.sensor_intake(spark, data_dir(scale)))
    assert_same(got, _sorted(p.intake.values()), "sensor_intake")


@pytest.mark.parametrize("scale", SCALES)
def test_registry_update(spark, ref, scale):
    got = rows_of(S.sensor_registry_update(spark, data_dir(scale)))
    assert_same(got, _sorted(ref[scale].registry_after().items()), "sensor_registry_update")


@pytest.mark.parametrize("scale", SCALES)
def test_start_state(spark, ref, scale):
    p = ref[scale]
    sensors = {row[2] for row in p.parsed.values()}
    expected = [(s, s in p.registry, (s not in p.registry) or bool(p.registry[s])) for s in sensors]
    assert_same(rows_of(S.sensor_start_state(spark, data_dir(scale))), _sorted(expected), "sensor_start_state")


@pytest.mark.parametrize("scale", SCALES)
def test_alerts_and_messages(spark, ref, scale):
    p = ref[scale]
    crit = [r for r in p.intake.values() if r[5] == 200 and r[7] == "TEMPERATURE_CRITICAL"]
    got = {r.seq: r for r in S.critical_alerts(spark, data_dir(scale)).collect()}
    assert set(got) == {r[0] for r in crit}
    for r in crit:
        assert got[r[0]].message == f"Sensor {r[2]} is in critical state with temperature {r[6]:.2f} at {r[3]}!"
    msgs = {r.seq: json.loads(r.message) for r in S.measurement_message_encode(spark, data_dir(scale)).collect()}
    ok = {r[0]: r for r in p.intake.values() if r[5] == 200}
    assert set(msgs) == set(ok)
    for seq, m in msgs.items():
        r = ok[seq]
        assert set(m) == {"sensor_id", "location_id", "temperature", "status", "timestamp"}
        assert (m["sensor_id"], m["location_id"], m["status"]) == (r[2], r[3], r[7])
        assert math.isclose(m["temperature"], r[6], rel_tol=1e-12)
        ts = r[1]
        want = ts.strftime("%Y-%m-%dT%H:%M:%S") + (f".{ts.microsecond:06d}" if ts.microsecond else "")
        assert m["timestamp"] == want


@pytest.mark.parametrize("scale", SCALES)
def test_temperature_status(spark, ref, scale):
    p = ref[scale]
    expected = [(seq, r[4], celsius(r[4]), status_of(celsius(r[4]))) for seq, r in p.parsed.items() if in_range(r[4])]
    assert_same(rows_of(S.reading_temperature_status(spark, data_dir(scale))), _sorted(expected), "temperature")


@pytest.mark.parametrize("scale", SCALES)
def test_derived_counts(spark, ref, scale):
    p = ref[scale]
    # sensor_reading_counts
    per = {}
    for seq, r in p.parsed.items():
        d = per.setdefault(r[2], [0, 0, 0, r[1], r[1]])
        d[0] += 1
        d[3], d[4] = min(d[3], r[1]), max(d[4], r[1])
    for seq, r in p.intake.items():
        per[r[2]][1] += 1
        per[r[2]][2] += r[5] == 200
    expected = [(s, *v) for s, v in per.items()]
    assert_same(rows_of(S.sensor_reading_counts(spark, data_dir(scale))), _sorted(expected), "reading_counts")
    # location_daily_status_counts
    days = {}
    names = ["TEMPERATURE_TOO_LOW", "OK", "TEMPERATURE_TOO_HIGH", "TEMPERATURE_CRITICAL"]
    for r in p.intake.values():
        d = days.setdefault((r[3], r[1].date()), [0] * 5)
        d[names.index(r[7]) if r[5] == 200 else 4] += 1
    expected = [(*k, *v) for k, v in days.items()]
    assert_same(rows_of(S.location_daily_status_counts(spark, data_dir(scale))), _sorted(expected), "daily")
    # broken_sensors_by_location
    final = p.registry_after()
    locs = {}
    for r in p.dedup.values():
        locs.setdefault(r[3], set()).add(r[2])
    expected = [(loc, len(ss), sum(1 for s in ss if not final.get(s))) for loc, ss in locs.items()]
    assert_same(rows_of(S.broken_sensors_by_location(spark, data_dir(scale))), _sorted(expected), "broken")


@pytest.mark.parametrize("scale", SCALES)
def test_first_failure_and_alert_hours(spark, ref, scale):
    p = ref[scale]
    rows = sorted(p.dedup.values(), key=lambda r: (r[1], r[0]))
    out = {}
    for r in rows:
        sid = r[2]
        starts = sid not in p.registry or bool(p.registry[sid])
        if starts and sid not in out and not in_range(r[4]):
            out[sid] = [r[0], r[1], r[3], r[4], 0, 0]
    for r in rows:
        if r[2] in out:
            out[r[2]][4 if p.accepted[r[0]] else 5] += 1
    expected = [(s, *v) for s, v in out.items()]
    assert_same(rows_of(S.sensor_first_failure(spark, data_dir(scale))), _sorted(expected), "first_failure")
    hours = {}
    for r in p.intake.values():
        if r[5] == 200 and r[7] == "TEMPERATURE_CRITICAL":
            h = hours.setdefault((r[3], r[1].replace(minute=0, second=0, microsecond=0)), [0, set(), -1e9])
            h[0] += 1
            h[1].add(r[2])
            h[2] = max(h[2], r[6])
    expected = [(*k, v[0], len(v[1]), v[2]) for k, v in hours.items()]
    assert_same(rows_of(S.alert_counts_hourly(spark, data_dir(scale))), _sorted(expected), "alert_hours")


@pytest.mark.parametrize("scale", SCALES)
def test_hot_sensors(spark, ref, scale):
    p = ref[scale]
    counts = {}
    for r in p.parsed.values():
        counts[r[2]] = counts.get(r[2], 0) + 1
    n = sum(counts.values())
    got = {r.sensor_id: r for r in S.approx_hot_sensors(spark, data_dir(scale)).collect()}
    for s, c in counts.items():
        if c >= 0.01 * n:
            assert s in got
        if c < 0.005 * n:
            assert s not in got
    for s, r in got.items():
        assert abs(r.n_est - counts[s]) <= 0.005 * n
        assert math.isclose(r.share_est, r.n_est / n)


def test_accepted_minute_report(spark, ref):
    p = ref["odd"]
    minutes = {}
    for r in p.intake.values():
        if r[5] == 200:
            m = minutes.setdefault((r[3], r[1].replace(second=0, microsecond=0)), [])
            m.append(r[6])
    got = S.accepted_minute_report(spark, data_dir("odd"))
    # Compare the non-empty minutes exactly and the count of filled minutes per location.
    nonempty = rows_of(got.filter(F.col("n_readings") > 0))
    expected = [(loc, m.isoformat(), round(sum(v) / len(v), 2), len(v)) for (loc, m), v in minutes.items()]
    assert len(nonempty) == len(expected)
    exp = {(e[0], e[1]): e for e in expected}
    for g in nonempty:
        e = exp[(g[0], g[1])]
        assert abs(g[2] - e[2]) <= 0.0100001 and g[3] == e[3]
    spans = {}
    for (loc, m) in minutes:
        lo, hi = spans.get(loc, (m, m))
        spans[loc] = (min(lo, m), max(hi, m))
    total = sum(int((hi - lo).total_seconds() // 60) + 1 for lo, hi in spans.values())
    assert got.count() == total


def test_registry_daily_replay_ends_at_update(spark, ref):
    p = ref["odd"]
    days = rows_of(S.registry_daily_replay(spark, data_dir("odd")))
    final = p.registry_after()
    last = days[-1]
    assert last[1:] == (len(final), sum(1 for v in final.values() if v is True),
                        sum(1 for v in final.values() if v is False), sum(1 for v in final.values() if v is None))
    assert [d[0] for d in days] == sorted({r[1].date().isoformat() for r in p.dedup.values()})


def _events(spark, rows):
    return spark.createDataFrame(rows, "seq bigint, received_at timestamp_ntz, body string")


def test_range_and_band_edges(spark):
    """The valid range includes both ends, and a band starts exactly at its bound."""
    def celsius(ohms):
        x = math.log(ohms)
        return 1 / (0.001129148 + 0.000234125 * x + 8.76741e-8 * x ** 3) - 273.15

    def ohms_at(bound):
        low, high = 1.0, 20000.0  # resistance falls as temperature rises
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if celsius(middle) > bound else (low, middle)
        return low

    values = {"lowest": 1, "highest": 20000, "under": 0.999, "over": 20000.001}
    bands = {"lowest": "TEMPERATURE_CRITICAL", "highest": "TEMPERATURE_TOO_LOW", "under": None, "over": None}
    for bound, below, above in ((20, "TEMPERATURE_TOO_LOW", "OK"), (100, "OK", "TEMPERATURE_TOO_HIGH"),
                                (250, "TEMPERATURE_TOO_HIGH", "TEMPERATURE_CRITICAL")):
        values |= {f"below{bound}": ohms_at(bound) + 0.01, f"above{bound}": ohms_at(bound) - 0.01}
        bands |= {f"below{bound}": below, f"above{bound}": above}
    day = dt.datetime(2026, 7, 1)
    events = _events(spark, [(i, day, json.dumps({"sensor_id": s, "location_id": "hall", "value": v}))
                             for i, (s, v) in enumerate(values.items())])
    registry = spark.createDataFrame([], "sensor_id string, working_ok boolean, updated_at timestamp_ntz")
    found = {r.sensor_id: r for r in ops.intake(ops.latch_readings(ops.dedup_readings(ops.readings(events)), registry)).collect()}
    assert {s: r.status for s, r in found.items()} == bands
    assert all(abs(r.temperature - celsius(values[s])) < 1e-6 for s, r in found.items() if r.status)


def test_a_body_is_one_json_object(spark):
    good = '{"sensor_id": 1, "location_id": "hall", "value": 7}'
    # made-up broken bodies
    bodies = [good, good + " xyz", good + '{"a": 1}', good + "]", good.replace('"', "'"), f"[{good}]", "null", '"text"', "", good + ", " + good]
    day = dt.datetime(2026, 7, 1)
    assert [r.seq for r in ops.readings(_events(spark, [(i, day, b) for i, b in enumerate(bodies)])).collect()] == [0]


def test_latch_never_resets_and_follows_sensor_across_locations(spark):
    t0 = dt.datetime(2025, 1, 1)
    bodies = [("2000", "A"), ("25000", "A"), ("1500", "A"), ("1600", "B")]
    events = _events(spark, [(i, t0 + dt.timedelta(minutes=i), json.dumps({"sensor_id": 9, "location_id": loc,
                                                                            "value": float(v)}))
                             for i, (v, loc) in enumerate(bodies)])
    registry = spark.createDataFrame([], "sensor_id string, working_ok boolean, updated_at timestamp_ntz")
    got = sorted((r.seq, r.accepted) for r in ops.latch_readings(ops.dedup_readings(ops.readings(events)),
                                                                 registry).collect())
    assert got == [(0, True), (1, False), (2, False), (3, False)]


def test_dedup_expiry_from_last_kept(spark):
    t0 = dt.datetime(2025, 1, 1)
    body = json.dumps({"sensor_id": 1, "location_id": 2, "value": "2000"})
    other = json.dumps({"sensor_id": 1, "location_id": 2, "value": 2000.0})
    minutes = [0, 40, 80, 100, 150]
    rows = [(i, t0 + dt.timedelta(minutes=m), body if i % 2 else other) for i, m in enumerate(minutes)]
    rows.append((0, t0, other))  # an exact copy of seq 0
    kept = sorted(r.seq for r in ops.dedup_readings(ops.readings(_events(spark, rows))).collect())
    assert kept == [0, 2, 4]


def test_parse_edge_values(spark):
    # Made-up device bodies covering each parsing rule.
    bodies = ['{"sensor_id": 1, "location_id": 2, "value": "2000"}', '{"sensor_id": " 1", "location_id": "2", '
              '"value": NaN}', '{"sensor_id": 1, "location_id": 2, "value": "NaN"}',
              '{"sensor_id": 1, "location_id": 2, "value": " 1500.5 "}', '{"sensor_id": 1, "location_id": 2, '
              '"value": "2.345e+03"}', '{"sensor_id": 1, "location_id": 2}', '{"sensor_id": 1, "location_id": 2, '
              '"value": null}', '{"sensor_id": 1, "location_id": 2, "value": "abc"}', '{"sensor_id": 1, "loc',
              None, '[1, 2]', '{"location_id": 2, "value": 5}', '{"sensor_id": 1, "location_id": 2, "value": ""}',
              '{"sensor_id": 1, "location_id": 2, "value": -Infinity, "fw": "2.1"}']
    rows = [(i, dt.datetime(2025, 1, 1), b) for i, b in enumerate(bodies)]
    got = {r.seq: r for r in ops.parse_events(_events(spark, rows)).collect()}
    assert (got[0].sensor_id, got[0].location_id, got[0].value, got[0].reason) == ("1", "2", 2000.0, None)
    assert got[1].sensor_id == " 1" and math.isnan(got[1].value) and got[1].reason is None
    assert got[2].reason == "bad_value"
    assert got[3].value == 1500.5 and got[4].value == 2345.0
    assert [got[i].reason for i in (5, 6, 7, 8, 9, 10, 11, 12)] == [
        "missing_field", "missing_field", "bad_value", "bad_json", "bad_json", "bad_json", "missing_field",
        "bad_value"]
    assert got[13].value == float("-inf") and got[13].reason is None


@pytest.mark.parametrize("scale", SCALES)
def test_reject_reasons_daily(spark, ref, scale):
    per = {}
    for seq, received_at, body, reason in ref[scale].rejects.values():
        key = (received_at.date(), reason)
        per[key] = per.get(key, 0) + 1
    expected = [(*k, v) for k, v in per.items()]
    assert_same(rows_of(S.reject_reasons_daily(spark, data_dir(scale))), _sorted(expected), "reject_reasons_daily")


def test_intake_feeds_report_through_the_queue(spark, tmp_path):
    """Sensor job -> JSON measurement messages -> queue reader -> minute report, end to end."""
    from quarry.operators import timeseries as ts
    from quarry.sinks.tables import current_path
    from quarry.sources.files import measurement_source

    folder = data_dir("sf0.001")
    out = str(tmp_path / "intake")
    rows = S.sensor_intake(spark, folder, out_dir=out)
    queue = measurement_source(spark, "queue", path=current_path(spark, f"{out}/measurements"))
    assert queue.count() == rows.filter(F.col("status_code") == 200).count()
    msgs = queue.withColumn("message_id", F.monotonically_increasing_id())
    report = ts.gap_filled_report(ts.minute_means(ts.parse_measurements(msgs), ["location_id"]), ["location_id"])
    direct = S.accepted_minute_report(spark, folder)
    assert_same(rows_of(report), rows_of(direct), "queue report")


@pytest.mark.parametrize("scale", SCALES)
def test_status_transitions(spark, ref, scale):
    p = ref[scale]
    per = {}
    for r in sorted(p.intake.values(), key=lambda r: (r[1], r[0])):
        if r[5] != 200:
            continue
        e = per.setdefault(r[2], [0, 0, r[7], r[7]])
        e[0] += 1
        e[1] += e[3] != r[7]
        e[3] = r[7]
    expected = [(s, *v) for s, v in per.items()]
    assert_same(rows_of(S.sensor_status_transitions(spark, data_dir(scale))), _sorted(expected), "transitions")


def test_bodies_that_only_look_like_readings(spark):
    # Made-up bodies for the test: text that imitates a literal, and text after the object.
    good = '{"sensor_id": 1, "location_id": 2, "value": %s}'
    bodies = {1: good % r'"\"NaN\""', 2: good % "NaN", 3: good % "1" + ',{"sensor_id":"end of body"}]', 4: good % "1" + ' {"value": 2}',
              5: good % "-Infinity", 6: good % r'"\"Infinity\""', 7: good % '" 7 "', 8: good % "1" + "]"}
    rows = spark.createDataFrame([(seq, None, body) for seq, body in bodies.items()], "seq bigint, received_at timestamp_ntz, body string")
    found = {r.seq: (r.reason, r.value) for r in ops.parse_events(rows).collect()}
    assert found[2][0] is None and math.isnan(found[2][1])
    assert found[5] == (None, -math.inf) and found[7] == (None, 7.0)
    assert {seq: found[seq] for seq in (1, 6)} == {1: ("bad_value", None), 6: ("bad_value", None)}
    assert [found[seq][0] for seq in (3, 4, 8)] == ["bad_json"] * 3

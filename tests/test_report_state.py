"""The stored minute report: merged run by run, resumed after stops, and fed by the live sensor stream."""

import datetime as dt
import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from quarry.functions.sensor import celsius_from_resistance
from quarry.operators import report_state
from quarry.plans import reports
from quarry.streaming import reports as rs

from .compare import assert_same, duck_rows, rows_of
from .conftest import data_dir
from .sensor_rules import load
from .test_streaming import EVENT_SCHEMA, chunks, deliver, stream_rule

T0 = dt.datetime(2026, 3, 1, 8)


def test_merged_report_equals_sql(spark, duck):
    for folder in (data_dir("sf0.001"), data_dir("odd")):
        duck.execute(f"CREATE OR REPLACE VIEW measurement_messages AS SELECT * FROM '{folder}/measurement_messages.parquet'")
        assert_same(rows_of(reports.location_report_merge(spark, folder)), duck_rows(duck, reports.REPORT_MERGE_SQL), "merged report")


def test_merge_resumes_after_the_last_stored_run(spark, tmp_path):
    folder, state = str(tmp_path), str(tmp_path / "state")
    messages = pq.read_table(f"{data_dir('odd')}/measurement_messages.parquet").sort_by("sent_at")
    sent = messages["sent_at"].to_pylist()
    cut = sum(t < sent[len(sent) // 2].replace(minute=0, second=0, microsecond=0) for t in sent)
    for rows in (messages.slice(0, cut), messages, messages):
        pq.write_table(rows, f"{folder}/measurement_messages.parquet")
        found = rows_of(reports.location_report_merge(spark, folder, state, runs_per_commit=50))
        assert_same(found, rows_of(reports.location_report_merge(spark, folder, str(tmp_path / f"fresh{len(rows)}"))), "resumed")


def test_report_as_it_was_after_a_run(spark, tmp_path):
    base = str(tmp_path)
    schema = "run bigint, location_id string, ts timestamp_ntz, temperature double"
    runs = [[("a", T0, 10.0), ("a", T0 + dt.timedelta(minutes=2), 20.0)], [("a", T0 + dt.timedelta(minutes=1), 5.0)],
            [("a", T0, 20.0), ("a", None, 1.0), ("a", T0, float("nan"))]]
    for _ in range(2):  # the second time every run is known
        for run, rows in enumerate(runs):
            report_state.merge_runs(spark, base, report_state.run_counts(spark.createDataFrame([(run, *r) for r in rows], schema)), run)

    def temperatures(as_of=None):
        return [(r.temperature, r.n_readings, r.n_runs) for r in report_state.merged_report(spark, base, as_of).orderBy("minute").collect()]

    assert temperatures(0) == [(10.0, 1, 1), (0.0, 0, 0), (20.0, 1, 1)]
    assert temperatures(1) == [(10.0, 1, 1), (5.0, 1, 1), (20.0, 1, 1)]
    assert temperatures() == [(15.0, 2, 2), (5.0, 1, 1), (20.0, 1, 1)]


@pytest.mark.parametrize("n_chunks, per_run", [(1, 1), (4, 2)])
def test_live_readings_to_report(spark, tmp_path, n_chunks, per_run):
    folder = data_dir("odd")
    events = load(folder, "sensor_events")
    registry_rows = [(r["sensor_id"], r["working_ok"], r["updated_at"]) for r in load(folder, "sensor_registry")]
    registry = {sid: ok for sid, ok, _ in sorted(registry_rows, key=lambda r: (r[2] is not None, r[2]))}
    kept, accepted = stream_rule(events, registry)
    source, out, ckpt = (str(tmp_path / p) for p in ("src", "out", "ckpt"))
    stored = spark.createDataFrame(registry_rows, "sensor_id string, working_ok boolean, updated_at timestamp_ntz")
    parts = chunks(sorted(events, key=lambda e: e["seq"]), n_chunks)
    for i, part in enumerate(parts):
        deliver(part, EVENT_SCHEMA, source, i)
        if i % per_run == per_run - 1 or i == len(parts) - 1:
            rs.run_sensor_report_stream(spark, source, stored, out, ckpt, max_files_per_trigger=1)
    rs.run_sensor_report_stream(spark, source, stored, out, ckpt)  # nothing new has arrived
    values = spark.createDataFrame([(s, float(kept[s][4])) for s, ok in accepted.items() if ok], "seq bigint, value double")
    celsius = dict(values.select("seq", celsius_from_resistance(values["value"])).collect())
    minutes = defaultdict(list)
    for seq, temperature in celsius.items():
        minutes[kept[seq][3], kept[seq][1].replace(second=0, microsecond=0)].append(temperature)
    report = {(r.location_id, r.minute): (r.temperature, r.n_readings) for r in rs.read_merged_report(spark, f"{out}/minutes").collect()}
    for place in {place for place, _ in minutes}:
        own = [m for p, m in minutes if p == place]
        span = int((max(own) - min(own)).total_seconds() // 60) + 1
        assert sum(p == place for p, _ in report) == span
    for key, (temperature, n) in report.items():
        found = minutes.get(key, [])
        assert n == len(found) and temperature == pytest.approx(sum(found) / n if n else 0, abs=0.01)

"""Property checks: results must not depend on partitioning or Arrow batch boundaries."""

import datetime as dt
import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.operators import sensors as ops
from quarry.operators.dedup import drop_repeats_within
from quarry.operators.timeseries import gap_filled_report, minute_means, parse_measurements

from .sensor_rules import parse, payload_key

T0 = dt.datetime(2026, 3, 1)


def _python_dedup(rows):
    last, kept = {}, set()
    for seq, t, body in sorted(rows, key=lambda r: (r[1], r[0])):
        p = parse(body)
        if isinstance(p, str):
            continue
        k = payload_key(*p)
        if k not in last or (t - last[k]).total_seconds() >= 3600:
            last[k] = t
            kept.add(seq)
    return kept


event = st.tuples(
    st.integers(min_value=0, max_value=600),                  # minutes after T0
    st.sampled_from(["1", "2", 3]),                            # sensor id (text or number)
    st.sampled_from(["7", 8]),                                 # location id
    st.sampled_from([2000, 2000.0, "2000", 25000, "nan", 1500.5]),
)


@pytest.mark.parametrize("batch", [1, 3, 10000])
@settings(max_examples=15, deadline=None)
@given(events=st.lists(event, min_size=0, max_size=40), parts=st.integers(min_value=1, max_value=5))
def test_dedup_matches_python_for_any_partitioning(spark, batch, events, parts):
    rows = []
    for i, (m, sid, loc, val) in enumerate(events):
        body = json.dumps({"sensor_id": sid, "location_id": loc, "value": val}).replace('"nan"', "NaN")
        rows.append((i, T0 + dt.timedelta(minutes=m), body))
    rows += rows[: len(rows) // 4]  # exact copies of some seqs
    expected = _python_dedup(rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        df = spark.createDataFrame(rows, "seq bigint, received_at timestamp_ntz, body string")
        got = {r.seq for r in ops.dedup_readings(ops.readings(df), num_partitions=parts).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")
    assert got == expected


@settings(max_examples=10, deadline=None)
@given(minutes=st.lists(st.integers(min_value=0, max_value=300), min_size=1, max_size=30),
       parts=st.integers(min_value=1, max_value=6))
def test_report_has_no_holes(spark, minutes, parts):
    rows = [(i, random.choice(["A", "B"]), float(i % 7), (T0 + dt.timedelta(minutes=m, seconds=i % 60)).isoformat())
            for i, m in enumerate(minutes)]
    df = spark.createDataFrame(rows, "message_id bigint, location_id string, temperature double, timestamp string")
    means = minute_means(parse_measurements(df.repartition(parts)), ["location_id"])
    report = gap_filled_report(means, ["location_id"]).collect()
    per = {}
    for r in report:
        per.setdefault(r.location_id, []).append(r.minute)
    for loc, ms in per.items():
        ms.sort()
        assert len(ms) == len(set(ms))
        assert (ms[-1] - ms[0]).total_seconds() / 60 + 1 == len(ms)
    filled = {(r.location_id, r.minute) for r in report if r.n_readings > 0}
    assert filled == {(loc, (T0 + dt.timedelta(minutes=m)).replace(second=0))
                      for (_, loc, _, _), m in zip(rows, minutes)}


token = st.sampled_from(["Go", "go", "Go ", "", "Rust", "C#", "Élan", "SQL"])
token_list = st.lists(token, min_size=1, max_size=9)


@settings(max_examples=5, deadline=None)
@given(lists=st.lists(st.tuples(token_list, token_list), min_size=1, max_size=12))
def test_bridges_rebuild_token_sets(spark, lists):
    from quarry.plans import survey as S

    rows = [(i + 1, "3", "2", "Chile", "Master", ";".join(have), "PostgreSQL", ";".join(want), "Redis")
            for i, (have, want) in enumerate(lists)]
    schema = ("ResponseId bigint, YearsCode string, YearsCodePro string, Country string, EdLevel string, "
              "LanguageHaveWorkedWith string, DatabaseHaveWorkedWith string, LanguageWantToWorkWith string, "
              "DatabaseWantToWorkWith string")
    raw = spark.createDataFrame(rows, schema)
    tables = S.normalize(S.ingest(raw))
    names = {r.id: r.name for r in tables["languages"].collect()}
    assert sorted(names) == list(range(1, len(names) + 1))
    assert [names[i] for i in sorted(names)] == sorted(names.values(), key=lambda s: s.encode())
    have = {}
    for r in tables["answer_languages_have"].collect():
        have.setdefault(r.answer_id, set()).add(names[r.language_id])
    for i, (h, w) in enumerate(lists):
        joined = ";".join(h)
        if joined in ("NA", "") or ";".join(w) in ("NA", ""):
            assert i + 1 not in have  # a list that reads as missing drops the answer
            continue
        assert have.get(i + 1) == set(joined.split(";"))
    assert S.fk_orphans(tables).count() == 0 and S.key_violations(tables).count() == 0


@pytest.mark.parametrize("batch", [2, 10000])
@settings(max_examples=10, deadline=None)
@given(seq=st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]), st.sampled_from(["X", "Y", "Z"])),
                    min_size=1, max_size=60),
       parts=st.integers(min_value=1, max_value=7))
def test_changes_per_key_any_partitioning(spark, batch, seq, parts):
    from quarry.operators.ordered import changes_per_key

    rows = [(k, i, v) for i, (k, v) in enumerate(seq)]
    expected = {}
    for k, i, v in rows:
        e = expected.setdefault(k, [0, 0, v, v])
        e[0] += 1
        e[1] += e[3] != v
        e[3] = v
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # keep keys split over tasks
    try:
        df = spark.createDataFrame(rows, "k string, pos int, v string")
        out = changes_per_key(df, "k", ["pos"], "v")
        got = {r.key: [r.n_rows, r.n_changes, r.first_value, r.last_value] for r in out.collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == expected


@pytest.mark.parametrize("seed,mean_gap", [(0, 3), (1, 20), (2, 90), (3, 400)])
def test_a_busy_payload_is_folded_in_slices(spark, seed, mean_gap):
    """Readings made up for the test: one payload for weeks, each expiry (100 s) holding up to dozens of copies."""
    draw = random.Random(seed)
    at, rows = 0, []
    for seq in range(4000):
        at += draw.choice([0, 1, draw.randrange(2 * mean_gap)])
        rows.append((seq, T0 + dt.timedelta(seconds=at), "busy" if seq % 10 else "rare", draw.choice([0.0, -0.0]) if seq % 2 else float("nan")))
    last, want = {}, set()
    for seq, time, name, value in rows:
        key = (name, str(abs(value)))
        if key not in last or (time - last[key]).total_seconds() >= 100:
            last[key] = time
            want.add(seq)
    df = spark.createDataFrame(rows, "seq bigint, at timestamp_ntz, name string, value double").repartition(5)
    assert {r.seq for r in drop_repeats_within(df, ["name", "value"], "at", "seq", 100).collect()} == want

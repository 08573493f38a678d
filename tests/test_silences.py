"""Silent sensors: the stored list after every delivery, late readings and stops included, against a plain walk."""

import datetime as dt
import json
import random

import pytest

from quarry.streaming import silences

from .compare import assert_same, norm, rows_of
from .conftest import data_dir
from .sensor_rules import load, parse
from .test_streaming import EVENT_SCHEMA, chunks, deliver

QUIET = dt.timedelta(hours=24)


def plain_silences(events):
    heard = {}
    for e in events:
        reading = parse(e["body"])
        if not isinstance(reading, str):
            heard.setdefault(reading[0], []).append((e["received_at"], e["seq"], reading[1]))
    now = max((max(times)[0] for times in heard.values()), default=None)
    found = []
    for sensor, times in heard.items():
        times.sort()
        for (at, _, place), (then, _, _) in zip(times, times[1:]):
            if then - at >= QUIET:
                found.append((sensor, at, then, place))
        if now - times[-1][0] >= QUIET:
            found.append((sensor, times[-1][0], None, times[-1][2]))
    return sorted((norm(f) for f in found), key=repr)


def made_up_events(seed):
    """Invented readings at whole hours, so that many breaks last exactly a day; a tenth arrive up to ten days late."""
    draw, events = random.Random(seed), []
    for seq in range(150):
        hours = seq * 4 - (draw.randrange(240) if draw.random() < 0.1 else 0)
        body = {"sensor_id": draw.randrange(12), "location_id": draw.randrange(3), "value": draw.choice([2000, "1500", "abc", -4])}
        events.append({"seq": seq, "received_at": dt.datetime(2026, 3, 20) + dt.timedelta(hours=hours), "body": json.dumps(body)})
    return events


def check_every_delivery(spark, tmp_path, events, n_chunks):
    source, out, ckpt = (str(tmp_path / p) for p in ("src", "out", "ckpt"))
    assert silences.read_silences(spark, out).count() == 0
    so_far = []
    for i, part in enumerate(chunks(events, n_chunks)):
        deliver(part, EVENT_SCHEMA, source, i)
        silences.run_silence_stream(spark, source, out, ckpt)
        so_far += part
        assert_same(sorted(rows_of(silences.read_silences(spark, out)), key=repr), plain_silences(so_far), f"after delivery {i}")
    return out


@pytest.mark.parametrize("seed", range(2))
def test_list_is_current_after_every_delivery(spark, tmp_path, seed):
    check_every_delivery(spark, tmp_path, made_up_events(seed), 5)


def test_silences_of_the_table(spark, tmp_path):
    events = sorted(load(data_dir("odd"), "sensor_events"), key=lambda e: e["seq"])
    out = check_every_delivery(spark, tmp_path, events, 2)
    assert silences.read_silences(spark, out).count() > 0


def test_repeated_batch_and_other_length(spark, tmp_path):
    out, at = str(tmp_path), dt.datetime(2026, 3, 1)
    rows = spark.createDataFrame([("a", at, 1, "x"), ("a", at, 2, "y"), ("a", at + QUIET, 3, "x")],
                                 "sensor_id string, received_at timestamp_ntz, seq bigint, location_id string")
    for batch_id in (0, 0, 1):  # repeated after a stop, then delivered again
        silences.silence_writer(out)(rows, batch_id)
        assert [tuple(r) for r in silences.read_silences(spark, out).collect()] == [("a", at, at + QUIET, "y")]
    with pytest.raises(ValueError):
        silences.silence_writer(out, quiet_hours=12)(rows, 2)

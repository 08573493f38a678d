"""Streaming jobs: replayed in several deliveries with restarts, compared with the batch or Python rules."""

import datetime as dt
import json
import math
import os
import time

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from quarry.plans import reports as R
from quarry.sources.tables import read_table
from quarry.streaming import reports as rs
from quarry.streaming import scoring as sc

from .compare import assert_same, norm, rows_of
from .conftest import data_dir
from .sensor_rules import in_range, load, parse, payload_key

EVENT_SCHEMA = pa.schema([("seq", pa.int64()), ("received_at", pa.timestamp("us")), ("body", pa.string())])


def deliver(rows: list[dict], schema: pa.Schema, source: str, start: int) -> None:
    """Write rows as one file in the source folder with an increasing modification time."""
    os.makedirs(source, exist_ok=True)
    path = os.path.join(source, f"chunk-{start:05d}.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
    stamp = time.time() - 10_000 + start
    os.utime(path, (stamp, stamp))


def chunks(rows, n):
    size = max(1, -(-len(rows) // n))
    return [rows[i:i + size] for i in range(0, len(rows), size)]


def stream_rule(events: list[dict], registry: dict) -> tuple[dict, dict]:
    """Kept rows and acceptance under the arrival-order (seq) rule."""
    by_seq = {}
    for e in sorted(events, key=lambda e: e["seq"]):
        by_seq.setdefault(e["seq"], e)
    last, broken, kept, accepted = {}, {}, {}, {}
    for seq, e in sorted(by_seq.items()):
        p = parse(e["body"])
        if isinstance(p, str):
            continue
        k = payload_key(*p)
        t = e["received_at"]
        if k in last and last[k] > t - dt.timedelta(seconds=3600):
            continue
        last[k] = t
        kept[seq] = (seq, t, *p)
        sid = p[0]
        if sid not in broken:
            broken[sid] = not (registry.get(sid, True) if sid in registry else True)
        if not broken[sid] and not in_range(p[2]):
            broken[sid] = True
        accepted[seq] = not broken[sid]
    return kept, accepted


def test_minute_report_stream_equals_batch_means(spark, tmp_path):
    folder = data_dir("sf0.001")
    msgs = load(folder, "measurement_messages")
    msgs.sort(key=lambda m: m["sent_at"])
    schema = pq.read_schema(f"{folder}/measurement_messages.parquet")
    source, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, part in enumerate(chunks(msgs, 3)):
        deliver(part, schema, source, i)
        rs.run_minute_report_stream(spark, source, out, ckpt, max_files_per_trigger=1)
    last = msgs[-1]["sent_at"]
    later = last + dt.timedelta(days=1)
    tick = dict(msgs[-1], message_id=-1, location_id="~tick", sent_at=later, timestamp=later.isoformat())
    deliver([tick], schema, source, 99)
    rs.run_minute_report_stream(spark, source, out, ckpt, max_files_per_trigger=1)
    got = spark.read.schema(rs.MEANS_COLUMNS).parquet(out).filter(F.col("location_id") != "~tick")
    assert_same(rows_of(got), rows_of(R.location_minute_means(spark, folder)), "minute stream")
    filled = rs.read_minute_report(spark, out).filter(F.col("location_id") != "~tick")
    assert_same(rows_of(filled), rows_of(R.minute_report(read_table(spark, folder, "measurement_messages"))),
                "filled on read")


def test_scoring_stream_one_per_request(spark, tmp_path):
    folder = data_dir("sf0.001")
    reqs = load(folder, "embed_requests")
    schema = pq.read_schema(f"{folder}/embed_requests.parquet")
    source, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, part in enumerate(chunks(reqs, 2)):
        deliver(part, schema, source, i)
        sc.run_scoring_stream(spark, source, out, ckpt, max_files_per_trigger=1)
    got = spark.read.schema(sc.SCORE_SCHEMA).parquet(out).collect()
    assert sorted(r.request_id for r in got) == sorted({r["request_id"] for r in reqs})
    for r in got:
        assert r.trace_id and len(r.trace_id) == 16

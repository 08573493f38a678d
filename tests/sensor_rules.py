"""Plain-Python statement of the sensor rules, row by row, used to check the Spark jobs."""

from __future__ import annotations

import json
import math
import re

import pyarrow.parquet as pq

NUMERIC = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")
A, B, C = 0.001129148, 0.000234125, 8.76741e-8


def load(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def parse(body):
    """(sensor_id, location_id, value) or a reject reason."""
    if body is None:
        return "bad_json"
    try:
        obj = json.loads(body)
    except ValueError:
        return "bad_json"
    if not isinstance(obj, dict):
        return "bad_json"
    fields = [obj.get(k) for k in ("sensor_id", "location_id", "value")]
    if any(f is None for f in fields):
        return "missing_field"
    sid, loc, val = fields
    sid = sid if isinstance(sid, str) else str(sid)
    loc = loc if isinstance(loc, str) else str(loc)
    if isinstance(val, str):
        t = val.strip()
        if not NUMERIC.fullmatch(t):
            return "bad_value"
        val = float(t)
    elif isinstance(val, (int, float)) and not isinstance(val, bool):
        val = float(val)
    else:
        return "bad_value"
    return sid, loc, val


def in_range(v: float) -> bool:
    return 1.0 <= v <= 20000.0


def celsius(v: float) -> float:
    ln = math.log(v)
    return 1.0 / (A + B * ln + C * ln ** 3) - 273.15


def status_of(t: float) -> str:
    if t < 20:
        return "TEMPERATURE_TOO_LOW"
    if t < 100:
        return "OK"
    if t < 250:
        return "TEMPERATURE_TOO_HIGH"
    return "TEMPERATURE_CRITICAL"


def payload_key(sid, loc, v):
    return (sid, loc, "NaN" if v != v else v + 0.0)


class Pipeline:
    """The whole batch sensor job over one folder, in plain Python."""

    def __init__(self, folder: str):
        events = load(folder, "sensor_events")
        self.registry = {}
        for r in sorted(load(folder, "sensor_registry"), key=lambda r: (r["updated_at"] is not None, r["updated_at"])):
            self.registry[r["sensor_id"]] = r["working_ok"]
        by_seq = {}
        for e in events:
            by_seq.setdefault(e["seq"], e)
        self.parsed, self.rejects = {}, {}
        for seq, e in by_seq.items():
            p = parse(e["body"])
            if isinstance(p, str):
                self.rejects[seq] = (seq, e["received_at"], e["body"], p)
            else:
                self.parsed[seq] = (seq, e["received_at"], *p)
        last_kept = {}
        self.dedup = {}
        for row in sorted(self.parsed.values(), key=lambda r: (r[1], r[0])):
            k = payload_key(row[2], row[3], row[4])
            t = row[1]
            if k not in last_kept or (t - last_kept[k]).total_seconds() >= 3600:
                last_kept[k] = t
                self.dedup[row[0]] = row
        self.starts = {}
        self.accepted = {}
        broken = {}
        for row in sorted(self.dedup.values(), key=lambda r: (r[1], r[0])):
            sid = row[2]
            if sid not in broken:
                ok = self.registry.get(sid, True) if sid in self.registry else True
                broken[sid] = not bool(ok)
            if not broken[sid] and not in_range(row[4]):
                broken[sid] = True
            self.accepted[row[0]] = not broken[sid]
        self.intake = {}
        for seq, row in self.dedup.items():
            if self.accepted[seq]:
                t = celsius(row[4])
                self.intake[seq] = (*row, 200, t, status_of(t))
            else:
                self.intake[seq] = (*row, 204, None, None)

    def registry_after(self) -> dict:
        out = dict(self.registry)
        seen = {}
        for row in self.dedup.values():
            seen.setdefault(row[2], False)
            if not in_range(row[4]):
                seen[row[2]] = True
        for sid, tripped in seen.items():
            if sid in self.registry and not self.registry[sid]:
                continue
            out[sid] = not tripped
        return out

"""Request lines of mixed type, channel statistics and sensor offsets."""

import json

import numpy as np
import pytest

from quarry.plans import images, reports
from quarry.sources.requests import read_request_lines

from .compare import assert_same, duck_rows, rows_of
from .conftest import data_dir


def test_request_lines(spark, tmp_path):
    texts = ['["a"]', "", "null", " \n\r\t\"\\   ü😀 ", "x" * 3_000_000, "17"]
    inputs = [*texts, texts, [], [None, "", "b", "b"], None]
    lines = [json.dumps({"source": "s", "id": i, "inputs": x}, ensure_ascii=i % 2 == 0) for i, x in enumerate(inputs)]
    lines.append('{"id": 99, "source": "s"}')
    (tmp_path / "b.json").write_text("\n".join(lines[5:] + lines[:3]) + "\n", encoding="utf-8")
    (tmp_path / "a.json").write_text("\n".join(lines[:5]), encoding="utf-8")
    found = {r.id: r.sentences for r in read_request_lines(spark, str(tmp_path)).collect()}
    wanted = {i: [x] if isinstance(x, str) else x for i, x in enumerate(inputs)} | {99: None}
    assert found == wanted
    assert read_request_lines(spark, str(tmp_path)).count() == len(wanted)


def test_channel_stats(spark):
    rng = np.random.default_rng(4)
    rows, pixels = [], []
    for i, channels in enumerate([3, 1, 4, 3]):
        image = rng.integers(0, 256, (5 + i, 7, channels), dtype=np.uint8)
        rows.append((f"{i}.JPEG", 5 + i, 7, channels, 0, image.tobytes()))
        pixels.append((image[..., [0, 0, 0]] if channels == 1 else image[..., [2, 1, 0]]).reshape(-1, 3))
    rows += [("bad.JPEG", -1, -1, -1, -1, b""), ("skipped.png", 1, 1, 1, 0, b"x")]
    schema = "path string, height int, width int, n_channels int, mode int, data binary"
    files = spark.createDataFrame(rows, schema)
    found = {r.channel: tuple(r)[1:] for r in images.channel_stats(images.select_images(files)).collect()}
    every = np.concatenate(pixels) / 255
    for k, channel in enumerate("RGB"):
        assert found[channel] == (4, len(every), pytest.approx(every[:, k].mean()), pytest.approx(every[:, k].std()))
    assert images.channel_stats(images.select_images(files.filter("height < 0"))).count() == 0


def test_sensor_offset_equals_sql(spark, duck):
    for folder in (data_dir("sf0.001"), data_dir("odd")):
        duck.execute(f"CREATE OR REPLACE VIEW measurement_messages AS SELECT * FROM '{folder}/measurement_messages.parquet'")
        assert_same(rows_of(reports.sensor_offset(spark, folder), 6), duck_rows(duck, reports.SENSOR_OFFSET_SQL, 6), "offsets")

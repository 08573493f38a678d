"""Readers and writers: measurement sources, image folders, CSV registration, catalog tables."""

import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import images as I
from quarry.sources import files as Fs
from quarry.sources.tables import read_table

from .conftest import data_dir


def test_measurement_sources(spark, tmp_path):
    rows = [("1", "7", 20.5, "2025-01-01 00:12:00"), ("2", "8", float("nan"), "2025-01-01 00:13:00")]
    inline = Fs.measurement_source(spark, "inline", records=rows)
    assert inline.schema.simpleString() == "struct<sensor_id:string,location_id:string,temperature:double,timestamp:string>"
    csv_dir = str(tmp_path / "csv")
    inline.write.option("header", True).option("escape", '"').csv(csv_dir)
    from_file = Fs.measurement_source(spark, "file", path=csv_dir)
    assert from_file.schema == inline.schema
    assert sorted(r.sensor_id for r in from_file.collect()) == ["1", "2"]
    queue = tmp_path / "queue"
    queue.mkdir()
    # Made-up queue messages: ids as JSON numbers and strings.
    (queue / "m.json").write_text('{"sensor_id": 3, "location_id": "9", "temperature": 1.5, '
                                  '"timestamp": "2025-01-01T00:00:00"}\n')
    got = Fs.measurement_source(spark, "queue", path=str(queue)).collect()
    assert (got[0].sensor_id, got[0].location_id) == ("3", "9")
    assert Fs.measurement_source(spark, "inline", records=[]).count() == 0
    with pytest.raises(ValueError):
        Fs.measurement_source(spark, "carrier pigeon")


def _write_jpeg(spark, path, width, height, rgb):
    jvm = spark.sparkContext._jvm
    img = jvm.java.awt.image.BufferedImage(width, height, jvm.java.awt.image.BufferedImage.TYPE_INT_RGB)
    for y in range(height):
        for x in range(width):
            img.setRGB(x, y, rgb)
    jvm.javax.imageio.ImageIO.write(img, "jpeg", jvm.java.io.File(path))


def test_image_folder_selects_upper_case_jpeg(spark, tmp_path):
    folder = tmp_path / "images"
    folder.mkdir()
    _write_jpeg(spark, str(folder / "white.JPEG"), 4, 3, 0xFFFFFF)
    _write_jpeg(spark, str(folder / "skip.jpeg"), 4, 3, 0xFFFFFF)
    (folder / "broken.JPEG").write_bytes(b"not an image")  # deliberately corrupt file for the test
    files = I.read_image_folder(spark, str(folder))
    names = {os.path.basename(r.path): r for r in files.collect()}
    assert set(names) == {"white.JPEG", "broken.JPEG"}
    assert names["white.JPEG"].height == 3 and names["white.JPEG"].width == 4
    assert names["broken.JPEG"].height == -1
    sel = {os.path.basename(r.path): r.decodable for r in I.select_images(files).collect()}
    assert sel == {"white.JPEG": True, "broken.JPEG": False}
    tensors = I.normalize_images(I.select_images(files)).collect()
    assert len(tensors) == 1 and list(tensors[0].shape) == [3, 3, 4]
    first = [tensors[0].data[0], tensors[0].data[12], tensors[0].data[24]]
    assert all(abs(a - b) < 0.02 for a, b in zip(first, [2.2489, 2.4286, 2.6400]))


def test_register_csv_folder_recrawls(spark, tmp_path):
    root = tmp_path / "raw"
    df1 = spark.createDataFrame([(1, "a,b", "x")], "id int, name string, note string")
    df1.write.option("header", True).option("escape", "\\").csv(str(root / "2023"))
    t = Fs.register_csv_folder(spark, str(root), "raw_register_test")
    assert t.count() == 1 and "name" in t.columns
    df2 = spark.createDataFrame([(2, "c", "y")], "id int, name string, note string")
    df2.write.option("header", True).csv(str(root / "2024"))
    t = Fs.register_csv_folder(spark, str(root), "raw_register_test")
    assert sorted(r.id for r in t.collect()) == [1, 2]
    assert sorted(r.name for r in t.collect()) == ["a,b", "c"]


def test_catalog_table_schema(spark, tmp_path):
    from pyspark.sql.types import _parse_datatype_string

    df = spark.createDataFrame([(1, "x")], "a long, b string")
    t = Fs.write_catalog_table(df, "catalog_write_test", _parse_datatype_string("a bigint, b string"),
                               str(tmp_path / "t"))
    assert t.collect()[0].b == "x"
    again = Fs.write_catalog_table(df.withColumn("b", F.lit("y")), "catalog_write_test",
                                   _parse_datatype_string("a bigint, b string"), str(tmp_path / "t2"))
    assert [r.b for r in again.collect()] == ["y"]


def test_versioned_table_pointer(spark, tmp_path):
    from quarry.sinks.tables import publish, read_versioned

    base = str(tmp_path / "registry")
    assert read_versioned(spark, base) is None
    publish(spark.createDataFrame([("a", True)], "sensor_id string, working_ok boolean"), base)
    publish(spark.createDataFrame([("a", False)], "sensor_id string, working_ok boolean"), base)
    assert [tuple(r) for r in read_versioned(spark, base).collect()] == [("a", False)]


def test_replays_resume_from_stored_steps(spark, tmp_path):
    from quarry.plans import sensors as S
    from quarry.plans import survey as V

    from .conftest import data_dir

    folder = data_dir("sf0.001")
    state = str(tmp_path / "days")
    first = sorted(tuple(r) for r in S.registry_daily_replay(spark, folder, state_dir=state).collect())
    markers = sorted((tmp_path / "days").glob("day=*/_DONE"))
    stamps = [m.stat().st_mtime_ns for m in markers]
    again = sorted(tuple(r) for r in S.registry_daily_replay(spark, folder, state_dir=state).collect())
    assert again == first and len(markers) == len(first)
    assert [m.stat().st_mtime_ns for m in markers] == stamps  # finished days are not redone
    years = str(tmp_path / "years")
    dim1 = sorted(tuple(r) for r in V.survey_dimension_merge(spark, folder, state_dir=years).collect())
    dim2 = sorted(tuple(r) for r in V.survey_dimension_merge(spark, folder, state_dir=years).collect())
    assert dim1 == dim2 and len(dim1) == V.survey_languages(spark, folder).count()


def test_rerun_replaces_outputs(spark):
    """A second run of a publishing job leaves one current copy, and a replay resumes from its stored days."""
    from quarry.plans import sensors, survey
    from quarry.session import job_path
    from quarry.sinks.tables import read_versioned

    folder = data_dir("sf0.001")
    for _ in range(2):
        alerts, counts = sensors.critical_alerts(spark, folder).count(), survey.survey_etl(spark, folder).collect()
    assert read_versioned(spark, job_path(spark, "alerts", folder)).count() == alerts
    for name, n in counts:
        assert read_versioned(spark, f"{job_path(spark, 'survey_etl', folder)}/{name}").count() == n
    assert sensors.registry_daily_replay(spark, folder).collect() == sensors.registry_daily_replay(spark, folder).collect()


def test_failed_checks_store_every_violation(spark):
    from quarry.plans import survey

    tables = survey.normalize(survey.ingest(read_table(spark, data_dir("sf0.001"), "survey_responses")))
    doubled = tables | {"answers": tables["answers"].union(tables["answers"])}
    with pytest.raises(survey.CheckFailed) as failure:
        survey.check_tables(doubled)
    assert failure.value.rows.count() == tables["answers"].count()

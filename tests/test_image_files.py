"""Stored image tensors."""

import glob

import pyarrow.parquet as pq

from quarry.plans import images


def test_readers_decode_few_tensors_at_a_time(spark, tmp_path):
    """Made-up grey squares, all in one task."""
    out = str(tmp_path / "tensors")
    folder = str(tmp_path / "in")
    rows = [(f"{i}.JPEG", 2, 2, 1, 0, bytes([i] * 4)) for i in range(40)]
    spark.createDataFrame(rows, "path string, height int, width int, n_channels int, mode int, data binary").coalesce(1).write.parquet(
        f"{folder}/image_files.parquet")
    assert images.image_augmentation_job(spark, folder, out_dir=out).count() == 40
    files = [pq.ParquetFile(f).metadata for f in glob.glob(f"{out}/*/*.parquet")]
    assert max(m.row_group(i).num_rows for m in files for i in range(m.num_row_groups)) <= images.IMAGES_PER_BATCH

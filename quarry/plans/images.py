"""Image jobs over ``image_files`` (decoded files in Spark's image layout).

Selection is a JVM filter; per-image tensor work runs in ``mapInPandas`` with
NumPy.  Input batches are capped in bytes by Spark
(``spark.sql.execution.arrow.maxBytesPerBatch``) and results are yielded every
``IMAGES_PER_BATCH`` images (one 224x224 tensor is about 600 KB), so a task
never holds more than a small batch of tensors in memory.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import images as im
from quarry.session import job_path, ship_package
from quarry.sinks.tables import publish
from quarry.sources.tables import read_table

# Names the augmentation job reads end with this (case-sensitive).
IMAGE_SUFFIX = "JPEG"
TENSOR_SCHEMA = "path string, shape array<int>, data array<float>"
IMAGES_PER_BATCH = 16
OUTPUT_SIZE = (224, 224)
# Readers decode a row group's rows together, and pixels that fill one file page take many times its size in memory.
TENSOR_FILES = {"parquet.block.row.count.limit": IMAGES_PER_BATCH}


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "image_files")


def read_image_folder(spark: SparkSession, path: str, suffix: str = IMAGE_SUFFIX) -> DataFrame:
    """Spark's image source over a folder (non-recursive), names ending in ``suffix``."""
    img = (spark.read.format("image").option("dropInvalid", False)
           .option("pathGlobFilter", f"*{suffix}").load(path))
    return img.select(F.col("image.origin").alias("path"), F.col("image.height").alias("height"),
                      F.col("image.width").alias("width"), F.col("image.nChannels").alias("n_channels"),
                      F.col("image.mode").alias("mode"), F.col("image.data").alias("data"))


def select_images(files: DataFrame, suffix: str = IMAGE_SUFFIX) -> DataFrame:
    """Rows whose path ends with ``suffix`` exactly, with ``decodable``."""
    return files.filter(F.col("path").endswith(suffix)).withColumn("decodable", F.col("height") > 0)


def _tensor_chunks(pdf: pd.DataFrame, to_tensor) -> Iterator[pd.DataFrame]:
    """Apply ``to_tensor(row)`` to each image, yielding every ``IMAGES_PER_BATCH`` results."""
    paths, shapes, datas = [], [], []
    for row in pdf.itertuples(index=False):
        t = to_tensor(row)
        paths.append(row.path)
        shapes.append(np.array(t.shape, dtype=np.int32))
        datas.append(t.reshape(-1))
        if len(paths) == IMAGES_PER_BATCH:
            yield pd.DataFrame({"path": paths, "shape": shapes, "data": datas})
            paths, shapes, datas = [], [], []
    if paths:
        yield pd.DataFrame({"path": paths, "shape": shapes, "data": datas})


def _normalize_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def to_tensor(row):
        return im.normalize_chw(im.to_rgb_hwc(row.data, row.height, row.width, row.n_channels))

    for pdf in batches:
        yield from _tensor_chunks(pdf, to_tensor)


def normalize_images(selected: DataFrame) -> DataFrame:
    """Decodable images -> (path, shape [3, H, W], normalised float data), at their own size."""
    ship_package(selected.sparkSession)
    ok = selected.filter(F.col("height") > 0).select("path", "height", "width", "n_channels", "data")
    return ok.mapInPandas(_normalize_batches, TENSOR_SCHEMA)


def _seed_for(seed: int, path: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{seed}:{path}".encode(), digest_size=8).digest(), "little")


def augment_one(rgb: np.ndarray, rng: np.random.Generator, size=OUTPUT_SIZE, hflip_p: float = 0.25,
                vflip_p: float = 0.25, max_degrees: float = 45.0, grey_p: float = 0.1) -> np.ndarray:
    """The eight augmentation steps on one uint8 RGB image; returns float32 (3, H, W)."""
    x = im.resize(rgb, *size)
    x = im.resize(x[im.draw_crop(*size, rng)], *size)
    if rng.random() < hflip_p:
        x = x[:, ::-1]
    if rng.random() < vflip_p:
        x = x[::-1, :]
    x = im.rotate_nearest(x, rng.uniform(-max_degrees, max_degrees))
    if rng.random() < grey_p:
        x = im.grey_three_channels(x)
    x = np.clip(np.rint(x), 0, 255)
    return im.normalize_chw(x)


def _augment_batches(batches: Iterator[pd.DataFrame], seed: int) -> Iterator[pd.DataFrame]:
    def to_tensor(row):
        rng = np.random.default_rng(_seed_for(seed, row.path))
        return augment_one(im.to_rgb_hwc(row.data, row.height, row.width, row.n_channels), rng)

    for pdf in batches:
        yield from _tensor_chunks(pdf, to_tensor)


def augment_images(selected: DataFrame, seed: int = 0) -> DataFrame:
    """Decodable images -> augmented (path, shape [3, 224, 224], data); seeded per (seed, path)."""
    ship_package(selected.sparkSession)
    ok = selected.filter(F.col("height") > 0).select("path", "height", "width", "n_channels", "data")
    return ok.mapInPandas(functools.partial(_augment_batches, seed=seed), TENSOR_SCHEMA)


def _byte_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte value occurs in each channel of a batch's images."""
    for batch in batches:
        counts = np.zeros((3, 256), dtype=np.int64)
        sizes = [batch.column(c).to_pylist() for c in ("height", "width", "n_channels")]
        for data, height, width, channels in zip(batch.column("data"), *sizes):
            pixels = np.frombuffer(data.as_buffer(), np.uint8).reshape(height * width, channels)
            for k in range(3):  # stored as B, G, R; a grey image has one channel for all three
                counts[k] += np.bincount(pixels[:, 0 if channels == 1 else 2 - k], minlength=256)
        yield pa.record_batch({"channel": np.repeat([0, 1, 2], 256), "value": np.tile(np.arange(256), 3), "n": counts.ravel(),
                               "images": np.repeat(np.array([batch.num_rows, 0]), [1, 767])})


def channel_stats(selected: DataFrame) -> DataFrame:
    """channel, n_images, n_pixels, mean and deviation of byte / 255 over all pixels of the decodable images.

    Tasks count byte values; counts of any number of images add up exactly, and the moments follow from them.
    """
    ok = selected.filter(F.col("height") > 0).select("height", "width", "n_channels", "data")
    counts = ok.mapInArrow(_byte_counts, "channel bigint, value bigint, n bigint, images bigint")
    sums = counts.groupBy("channel").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("value")).alias("s"),
                                         F.sum(F.col("n") * F.col("value") * F.col("value")).alias("q"), F.sum("images").alias("images"))
    mean = F.col("s") / F.col("n")
    n_images = F.max("images").over(Window.partitionBy(F.lit(1)))  # three rows
    return sums.select(F.element_at(F.array(*map(F.lit, "RGB")), F.col("channel").cast("int") + 1).alias("channel"), n_images.alias("n_images"),
                       F.col("n").alias("n_pixels"), (mean / 255).alias("mean"),
                       (F.sqrt(F.greatest(F.col("q") / F.col("n") - mean * mean, F.lit(0.0))) / 255).alias("deviation"))


def image_channel_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and deviation of each colour channel, to normalise the image set with its own values."""
    return channel_stats(select_images(_files(spark, folder)))


def image_select(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """path, decodable for the files the job reads; undecodable ones are written to a set-aside list."""
    selected = select_images(_files(spark, folder)).select("path", "decodable")
    publish(selected.filter(~F.col("decodable")).select("path"), out_dir or job_path(spark, "image_set_aside", folder), "text")
    return selected


def image_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_images(select_images(_files(spark, folder)))


def image_tensor_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The normalised tensors as one stored dataset, which a rerun replaces."""
    return publish(normalize_images(select_images(_files(spark, folder))), out_dir or job_path(spark, "image_tensors", folder), **TENSOR_FILES)


def image_augmentation_job(spark: SparkSession, folder: str, seed: int = 0,
                           out_dir: str | None = None) -> DataFrame:
    """Select, augment and write the tensor dataset; returns it as written."""
    return publish(augment_images(select_images(_files(spark, folder)), seed), out_dir or job_path(spark, "image_augmented", folder), **TENSOR_FILES)


# ---- SQL statement of the result (DuckDB) ---------------------------------------------------------------------

IMAGE_SELECT_SQL = "SELECT path, height > 0 AS decodable FROM image_files WHERE suffix(path, 'JPEG')"

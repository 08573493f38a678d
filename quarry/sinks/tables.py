"""Table writers that survive retries and executor loss.

Small markers and pointers (``_DONE``, ``_LATEST``) go through Hadoop's
FileSystem API, reached from the session, so they work on whatever storage
the cluster uses (HDFS, object stores, local disk).
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quarry.session import work_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file in one call (used for commit markers and pointers)."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def stage(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts lineage (a lost executor re-reads the table instead of recomputing the
    plan) and lets several consumers share one computation.
    """
    spark = df.sparkSession
    path = work_path(spark, "stage", name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def new_version(spark: SparkSession, base: str) -> Iterator[str]:
    """Yield a new folder under ``base`` to write; once the block ends well, ``base`` stands for that folder.

    Readers follow the ``_LATEST`` pointer, so they see the old version or the new one, never a part.  Old
    versions stay, because readers may still be at work on them; a storage lifecycle rule can expire them.
    """
    version = uuid.uuid4().hex
    yield f"{base.rstrip('/')}/version={version}"
    write_text(spark, f"{base.rstrip('/')}/_LATEST", version)


def current_path(spark: SparkSession, base: str) -> str | None:
    """Folder of the version that ``base`` stands for, or None before the first one."""
    version = read_text(spark, f"{base.rstrip('/')}/_LATEST")
    return f"{base.rstrip('/')}/version={version.strip()}" if version else None


def publish(df: DataFrame, base: str, fmt: str = "parquet", **options) -> DataFrame:
    """Replace the table at ``base`` by ``df``, written with the writer's ``options``, and return it as written."""
    with new_version(df.sparkSession, base) as path:
        df.write.format(fmt).options(**options).save(path)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path)


def read_versioned(spark: SparkSession, base: str) -> DataFrame | None:
    """The table that ``base`` stands for, or None if nothing was published there."""
    path = current_path(spark, base)
    return spark.read.parquet(path) if path else None


def stored_state(spark: SparkSession, path: str) -> str:
    """Key of what is stored at ``path``; it changes when files are added, removed or rewritten."""
    fs, hpath = _fs(spark, path)
    summary = fs.getContentSummary(hpath)
    state = (path, summary.getLength(), summary.getFileCount(), fs.getFileStatus(hpath).getModificationTime())
    return hashlib.sha256(repr(state).encode()).hexdigest()[:16]

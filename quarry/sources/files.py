"""File, queue, inline, catalog and JDBC readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# One schema for measurements whatever their source; ids are text.
MEASUREMENT_SCHEMA = "sensor_id string, location_id string, temperature double, timestamp string"


def measurement_source(spark: SparkSession, source: str, path: str | None = None,
                       records: list | None = None) -> DataFrame:
    """Measurements from a CSV file folder, a drained queue (JSON lines) or inline records.

    Every source yields ``MEASUREMENT_SCHEMA``; ids given as JSON numbers keep
    their digits as text.  An unknown source raises; empty input gives an
    empty DataFrame.
    """
    if source == "file":
        return (spark.read.schema(MEASUREMENT_SCHEMA).option("header", True).option("escape", '"')
                .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    if source == "queue":
        return spark.read.schema(MEASUREMENT_SCHEMA).json(path)
    if source == "inline":
        return spark.createDataFrame(records or [], MEASUREMENT_SCHEMA)
    raise ValueError(f"unknown measurement source: {source!r}")


def read_jdbc(spark: SparkSession, url: str, table: str, limit: int | None = None,
              properties: dict | None = None, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """A database table through JDBC, read in parallel ranges of ``partition_column`` when given.

    ``limit=None`` reads every row and ``limit=0`` none; the limit is pushed to
    the database.
    """
    props = dict(properties or {})
    if partition_column:
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                             upperBound=upper_bound, numPartitions=num_partitions, properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    return df if limit is None else df.limit(limit)


def register_csv_folder(spark: SparkSession, folder: str, table: str, escape: str = "\\",
                        sampling_ratio: float = 1.0) -> DataFrame:
    """Infer the columns of every CSV file under ``folder`` and (re)register it as an external table.

    The table points at the files themselves (nothing is copied); running it
    again after new files arrive re-infers the columns and replaces the
    catalog entry, leaving the files alone.
    """
    options = {"header": "true", "escape": escape, "multiLine": "true", "recursiveFileLookup": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    inferred: StructType = (spark.read.options(**options).option("inferSchema", True)
                            .option("samplingRatio", sampling_ratio).csv(folder).schema)
    if spark.catalog.tableExists(table):
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, path=folder, source="csv", schema=inferred, **options)
    return spark.table(table)


def write_catalog_table(df: DataFrame, table: str, schema: StructType, path: str,
                        mode: str = "overwrite") -> DataFrame:
    """Write ``df`` conformed to ``schema`` as a Parquet catalog table stored at ``path``."""
    df.to(schema).write.format("parquet").mode(mode).option("path", path).saveAsTable(table)
    return df.sparkSession.table(table)

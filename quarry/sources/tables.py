"""Declared schemas of the input tables and a reader that enforces them.

Reading with a declared schema (instead of inferring) keeps plans stable and
lets the Parquet scan prune columns and push filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "sensor_events": "seq bigint, received_at timestamp_ntz, body string",
    "sensor_registry": "sensor_id string, working_ok boolean, updated_at timestamp_ntz",
    "measurement_messages": (
        "message_id bigint, sent_at timestamp_ntz, sensor_id string, location_id string, "
        "temperature double, status string, timestamp string"
    ),
    "survey_responses": (
        "ResponseId bigint, SurveyYear int, MainBranch string, Age string, RemoteWork string, "
        "YearsCode string, YearsCodePro string, Country string, EdLevel string, "
        "LanguageHaveWorkedWith string, DatabaseHaveWorkedWith string, "
        "LanguageWantToWorkWith string, DatabaseWantToWorkWith string, AISelect string, "
        "ConvertedCompYearly string, ToolsOther string"
    ),
    "embed_requests": "request_id bigint, inputs array<string>",
    "sentence_vectors": "request_id bigint, sentence_no int, vector array<float>",
    "citation_calls": "call_id bigint, inputs string, raw_output string",
    "image_files": "path string, height int, width int, n_channels int, mode int, data binary",
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema when known."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when the scan yields fewer partitions.

    A table stored as a few large row groups is read by as many tasks as it
    has row groups; CPU-heavy parsing after the scan would then use only those
    tasks.  A scan that keeps half of the cores busy is left alone, so no
    shuffle is added where it would not pay for itself.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_spread(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``read_table`` followed by ``spread``: for tables whose rows need heavy parsing."""
    return spread(read_table(spark, folder, name))

"""Model requests stored as JSON lines, whose ``inputs`` may be one text or a list of texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_request_lines(spark: SparkSession, path: str) -> DataFrame:
    """source, id and ``sentences`` of every request in the folder ``path``; repeated lines count once.

    ``inputs`` is read with its own type, so a text that looks like a list stays one text.  Missing or null
    inputs give null, and lists keep their order, repeats and null elements.
    """
    lines = spark.read.schema("source string, id bigint, inputs variant").json(path)
    texts = F.try_variant_get("inputs", "$", "array<string>")
    text = F.try_variant_get("inputs", "$", "string")
    one = F.when(F.schema_of_variant("inputs") == "STRING", F.array(text))
    return lines.select("source", "id", F.coalesce(texts, one).alias("sentences")).distinct()

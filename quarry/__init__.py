"""quarry: Spark-native data jobs for three kinds of work.

* survey ETL: raw developer-survey answers -> cleaned table -> fact, dimension and
  bridge tables, checked before loading;
* sensor analytics: raw thermistor readings -> parsed, de-duplicated, latched
  readings -> temperatures, statuses, alerts, registry, and per-location
  gap-filled minute reports;
* batch model jobs: sentence embeddings, citation generation and image
  augmentation run as distributed Spark jobs with a per-worker model cache.

Every operator is a ``DataFrame -> DataFrame`` function or a ``Column``
expression; batch and streaming share the expressions.
"""

__version__ = "0.1.0"

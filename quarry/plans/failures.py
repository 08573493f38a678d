"""Which working sensors are likely to break within a week, learned from how earlier weeks went on.

Time is counted in weeks back from a cut-off.  Readings shrink to one row a sensor and week first, so a busy sensor
weighs no more than a quiet one after that.  Each sensor then gives one example for every week that it had survived:
what was known of it by then, and whether it broke in the week after.  A sensor breaks with its first out-of-range
reading, which the intake never forgives.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import sensor as S
from quarry.functions.time import epoch_micros
from quarry.operators import sensors as ops
from quarry.plans.sensors import _dedup, _registry
from quarry.sinks.tables import stage

WEEK_MICROS = 7 * 24 * 3600 * 1_000_000
# How strongly risks are drawn towards the same value for every sensor; tuning picks one.
PULLS = [0.001, 0.01, 0.1, 1.0]
FOLDS = 3
# With fewer failures than this to learn from, every sensor gets the overall rate.
LEAST_FAILURES = 20
KNOWN = ["readings_week", "readings_all", "weeks_heard", "days_silent", "level", "spread", "spread_week", "highest", "lowest", "registered"]


def weekly_readings(readings: DataFrame, cutoff_micros: int) -> DataFrame:
    """One row per sensor and week before the cut-off; week -1 is the week after it."""
    log = F.log(F.when(S.in_valid_range(F.col("value")), F.col("value")))
    at = epoch_micros(F.col("received_at"))
    return readings.groupBy("sensor_id", F.floor((F.lit(cutoff_micros) - at) / WEEK_MICROS).cast("int").alias("week")).agg(
        F.count("*").alias("n"), F.count_if(~S.in_valid_range(F.col("value"))).alias("n_bad"), F.max(at).alias("last"),
        F.sum(log).alias("total"), F.sum(log * log).alias("squares"), F.max(log).alias("top"), F.min(log).alias("bottom"))


def weekly_examples(weekly: DataFrame, registry: DataFrame, cutoff_micros: int) -> DataFrame:
    """sensor_id, week, what was known (``KNOWN``) at the end of that week, and ``broke``: whether the next one broke it.

    Only sensors that start as working and had no out-of-range reading by then have examples.  What is known is rounded,
    so that sums taken in another order give the same risks and steady readings no spread.
    """
    span = weekly.groupBy("sensor_id").agg(F.max("week").alias("oldest")).filter("oldest >= 0")
    every = span.select("sensor_id", F.explode(F.sequence(F.lit(-1), "oldest")).alias("week"))
    in_order = Window.partitionBy("sensor_id").orderBy(F.desc("week"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    n, total, squares = (F.sum(c).over(so_far) for c in ("n", "total", "squares"))

    def deviation(count: F.Column, total: F.Column, squares: F.Column) -> F.Column:
        return F.when(count > 1, F.sqrt(F.greatest(squares / count - (total / count) ** 2, F.lit(0.0)))).otherwise(0.0)

    end = F.lit(cutoff_micros) - F.col("week") * WEEK_MICROS
    rows = every.join(weekly, ["sensor_id", "week"], "left").select(
        "sensor_id", "week", F.sum("n_bad").over(so_far).alias("bad_so_far"),
        (F.coalesce(F.lead("n_bad").over(in_order), F.lit(0)) > 0).alias("broke"),
        F.log1p(F.coalesce("n", F.lit(0))).alias("readings_week"), F.log1p(n).alias("readings_all"),
        F.count("n").over(so_far).cast("double").alias("weeks_heard"), ((end - F.max("last").over(so_far)) / 86_400_000_000).alias("days_silent"),
        (total / n).alias("level"), deviation(n, total, squares).alias("spread"),
        F.coalesce(deviation(F.col("n"), F.col("total"), F.col("squares")), F.lit(0.0)).alias("spread_week"),
        F.max("top").over(so_far).alias("highest"), F.min("bottom").over(so_far).alias("lowest"))
    state = ops.start_state(span, registry).filter("starts_working")
    return rows.filter("week >= 0 and bad_so_far = 0").join(state, "sensor_id").select(
        "sensor_id", "week", "broke", *(F.round(F.col(c).cast("double"), 4).alias(c) for c in KNOWN))


def failure_risks(examples: DataFrame) -> DataFrame:
    """sensor_id, risk and broke at the cut-off (week 0), by a model of the weeks before it.

    Folds for tuning follow from the sensor's id, so readings after the cut-off cannot change a risk.
    """
    examples = stage(examples, "sensor-examples")
    now, past = examples.filter("week = 0"), examples.filter("week > 0").withColumn("label", F.col("broke").cast("double"))
    n, failures = past.agg(F.count("*"), F.count_if("broke")).first()
    if failures < LEAST_FAILURES:
        return now.select("sensor_id", F.lit((failures + 0.5) / (n + 1)).alias("risk"), "broke")
    regression = LogisticRegression(featuresCol="known", labelCol="label")
    tuned = CrossValidator(estimator=regression, numFolds=FOLDS, foldCol="fold", parallelism=len(PULLS),
                           estimatorParamMaps=ParamGridBuilder().addGrid(regression.regParam, PULLS).build(),
                           evaluator=MulticlassClassificationEvaluator(labelCol="label", metricName="logLoss"))
    model = Pipeline(stages=[VectorAssembler(inputCols=KNOWN, outputCol="known"), tuned]).fit(
        past.withColumn("fold", F.pmod(F.xxhash64("sensor_id"), F.lit(FOLDS)).cast("int")))
    return model.transform(now).select("sensor_id", vector_to_array("probability")[1].alias("risk"), "broke")


def sensor_failure_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Risk of breaking within a week for every sensor still working a week before the last reading.

    ``broke`` tells which of them did break in that last week, so risks can be held against what happened.
    """
    readings = _dedup(spark, folder)
    latest = readings.agg(F.max(epoch_micros(F.col("received_at")))).first()[0]
    if latest is None:
        return spark.createDataFrame([], "sensor_id string, risk double, broke boolean")
    cutoff = latest - WEEK_MICROS
    weekly = stage(weekly_readings(readings, cutoff), "sensor-weeks")
    return failure_risks(weekly_examples(weekly, _registry(spark, folder), cutoff))

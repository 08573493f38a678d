"""A stored minute report that new runs are merged into.

What is stored is not the mean of a minute but what a mean can be updated from: the sum and count of its
temperatures and the runs that brought messages for it.  A late message therefore corrects its own minute, however
many runs later it comes.  Every run adds one row for each minute it touches, holding the minute's state after
that run, so the report can also be read as it was after any earlier run.

Rows lie in one folder per measured day.  A run reads and rewrites only the days it has messages for, and a
snapshot (``quarry.sinks.snapshots``) names the current folder of each day together with the last merged
run.  Merging a run again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.numeric import usable
from quarry.functions.time import floor_minute
from quarry.operators.timeseries import gap_filled_report
from quarry.sinks import snapshots
from quarry.sinks.tables import stage

COUNTS = ["total", "n_readings", "n_messages", "n_runs"]
STATE = ("location_id string, minute timestamp_ntz, run bigint, total double, n_readings bigint, n_messages bigint, "
         "n_runs bigint, first_run bigint, last_run bigint")


def run_counts(messages: DataFrame) -> DataFrame:
    """What each run adds to each minute, from messages with ``run``, ``location_id``, ``ts`` and ``temperature``."""
    timed = messages.filter(F.col("ts").isNotNull())
    return timed.groupBy("location_id", floor_minute("ts").alias("minute"), F.col("run").cast("bigint").alias("run")).agg(
        F.coalesce(F.sum(usable("temperature")), F.lit(0.0)).alias("total"), F.count(usable("temperature")).alias("n_readings"),
        F.count("*").alias("n_messages")).select(
        "*", F.lit(1).cast("bigint").alias("n_runs"), F.col("run").alias("first_run"), F.col("run").alias("last_run"))


def _latest(rows: DataFrame) -> DataFrame:
    """The newest row of each minute."""
    names = [c for c in rows.columns if c not in ("location_id", "minute")]
    return rows.groupBy("location_id", "minute").agg(F.max_by(F.struct(*names), "run").alias("s")).select("location_id", "minute", "s.*")


def merge_runs(spark: SparkSession, base: str, counts: DataFrame, last_run: int) -> None:
    """Merge the ``run_counts`` of one or more new runs, of which ``last_run`` is the newest, into the report at ``base``."""
    snapshot = snapshots.current(spark, base)
    if last_run <= snapshot.get("last_run", last_run - 1):
        return
    days = snapshot.get("days", {})
    counts = stage(counts, "report-run-counts")
    touched = [str(day) for (day,) in counts.select(F.to_date("minute")).distinct().collect()]
    if touched:
        stored = snapshots.read_folders(spark, [days[day] for day in touched if day in days], STATE)
        so_far = Window.partitionBy("location_id", "minute").orderBy("run").rowsBetween(Window.unboundedPreceding, 0)
        after = _latest(stored).withColumn("_new", F.lit(False)).unionByName(counts.withColumn("_new", F.lit(True))).select(
            "location_id", "minute", "run", *(F.sum(c).over(so_far).alias(c) for c in COUNTS),
            F.min("first_run").over(so_far).alias("first_run"), F.max("last_run").over(so_far).alias("last_run"), "_new")
        folder = snapshots.new_folder(base)
        rows = stored.unionByName(after.filter("_new").drop("_new")).withColumn("day", F.to_date("minute"))
        rows.hint("rebalance", "day").write.partitionBy("day").parquet(folder)
        days = days | {day: f"{folder}/day={day}" for day in touched}
    snapshots.commit(spark, base, {"last_run": last_run, "days": days})


def last_merged_run(spark: SparkSession, base: str) -> int | None:
    return snapshots.current(spark, base).get("last_run")


def merged_report(spark: SparkSession, base: str, as_of: int | None = None) -> DataFrame:
    """The gap-filled report after the last merged run, or after run ``as_of``.

    location_id, minute, temperature, n_readings, and the number of runs, the first and the last run that brought
    messages for the minute.
    """
    rows = snapshots.read_folders(spark, list(snapshots.current(spark, base).get("days", {}).values()), STATE)
    if as_of is not None:
        rows = rows.filter(F.col("run") <= as_of)
    means = _latest(rows).withColumn("mean_temperature", F.when(F.col("n_readings") > 0, F.col("total") / F.col("n_readings")))
    return gap_filled_report(means, ["location_id"], carry=["n_runs", "first_run", "last_run"]).withColumn(
        "n_runs", F.coalesce("n_runs", F.lit(0)).cast("bigint"))

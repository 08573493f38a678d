"""Comparable survey years: what changed in the answers, one spelling per technology, weights for an even mix."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.numeric import PYTHON_WHITESPACE, strip_whitespace
from quarry.functions.survey import MISSING_SENTINELS
from quarry.operators.numbering import dense_ids
from quarry.plans.survey import BRIDGES, LIST_COLUMNS, SCALAR_COLUMNS, SURVEY_BASE_CTE, _responses, answer_tables, complete, ingest
from quarry.session import job_path, run_concurrently, ship_package
from quarry.sinks.tables import new_version, publish, stage

SWEEPS = 100


# ---- what changed from one year to the next ------------------------------------------------------------------

def value_counts(raw: DataFrame) -> DataFrame:
    """column_name, year, value, n, n_missing: how often each answer column holds each value in each year.

    The row with a null value counts the answers themselves.
    """
    cells = []
    for name in [*SCALAR_COLUMNS, *LIST_COLUMNS]:
        missing = F.coalesce(F.col(name).isin(MISSING_SENTINELS), F.lit(True))
        values = F.array_distinct(F.split(name, ";")) if name in LIST_COLUMNS else F.array(name)
        cells.append(F.struct(F.lit(name).alias("column_name"), missing.alias("missing"),
                              F.concat(F.array(F.lit(None).cast("string")), F.when(missing, F.array().cast("array<string>")).otherwise(values)).alias("values")))
    return (raw.select(F.col("SurveyYear").alias("year"), F.explode(F.array(*cells)).alias("c"))
            .select("year", "c.column_name", "c.missing", F.explode("c.values").alias("value"))
            .groupBy("column_name", "year", "value").agg(F.count("*").alias("n"), F.count_if("missing").alias("n_missing")))


def year_changes(counts: DataFrame) -> DataFrame:
    """Each value's counts in a year and in the one before, for every year but the first.

    A count serves its own year and the next one, so the two meet in one aggregation.
    """
    years = counts.select("year").distinct()
    in_order = Window.partitionBy(F.lit(1)).orderBy("year")  # one row a year
    years = years.select("year", F.lag("year").over(in_order).alias("prior"), F.lead("year").over(in_order).alias("next"))
    sides = counts.join(years, "year").select(
        "column_name", "value", F.explode(F.array(
            F.struct(F.col("year").alias("survey_year"), F.col("prior").alias("prior_year"), F.col("n").alias("now"), F.lit(0).cast("bigint").alias("before"),
                     F.col("n_missing").alias("missing"), F.lit(0).cast("bigint").alias("prior_missing")),
            F.struct(F.col("next").alias("survey_year"), F.col("year").alias("prior_year"), F.lit(0).cast("bigint").alias("now"), F.col("n").alias("before"),
                     F.lit(0).cast("bigint").alias("missing"), F.col("n_missing").alias("prior_missing")))).alias("s"))
    return (sides.select("column_name", "value", "s.*").filter("survey_year IS NOT NULL AND prior_year IS NOT NULL")
            .groupBy("column_name", "survey_year", "prior_year", "value")
            .agg(*[F.sum(c).alias(c) for c in ("now", "before", "missing", "prior_missing")]))


def drift_by_column(changes: DataFrame) -> DataFrame:
    """Missing answers, new and vanished values, and the distance between the two years' shares, per column and year."""
    key = ["column_name", "survey_year", "prior_year"]
    is_value = F.col("value").isNotNull()
    totals = changes.groupBy(*key).agg(
        F.sum(F.when(is_value, F.col("now"))).alias("all_now"), F.sum(F.when(is_value, F.col("before"))).alias("all_before"),
        (F.sum("missing") / F.sum(F.when(~is_value, F.col("now")))).alias("missing_share"),
        (F.sum("prior_missing") / F.sum(F.when(~is_value, F.col("before")))).alias("prior_missing_share"))
    distance = F.abs(F.try_divide("now", "all_now") - F.try_divide("before", "all_before"))
    return (changes.join(totals, key).groupBy(*key, "missing_share", "prior_missing_share").agg(
        F.count_if(is_value & (F.col("before") == 0)).alias("n_new"), F.count_if(is_value & (F.col("now") == 0)).alias("n_gone"),
        (F.sum(F.when(is_value, distance)) / 2).alias("drift")))


def survey_year_drift(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """How each answer column of a survey year differs from the year before; new and vanished values are stored."""
    changes = stage(year_changes(stage(value_counts(_responses(spark, folder)), "survey_values")), "survey_changes")
    moved = changes.filter("value IS NOT NULL AND (now = 0 OR before = 0)")
    publish(moved.select("column_name", "survey_year", "value", F.when(F.col("before") == 0, "new").otherwise("gone").alias("change"), (F.col("now") + F.col("before")).alias("n")),
            out_dir or job_path(spark, "survey_changed_values", folder))
    return drift_by_column(changes).select("column_name", "survey_year", "prior_year", "missing_share", "prior_missing_share", "n_new", "n_gone", "drift")


# ---- one spelling per technology -----------------------------------------------------------------------------

def merged_names(rows: DataFrame) -> DataFrame:
    """kind, name, merged_name, n_answers, n_merged for every language and database name of the complete answers.

    Names that differ only in case or outer white space are one technology and take its most used spelling.
    """
    def plain(name: F.Column) -> F.Column:
        return F.lower(strip_whitespace(name))

    uses = []
    for kind, dim in (("language", "languages"), ("database", "databases")):
        names = F.array_distinct(F.concat(*[F.col(column) for column, of, _ in BRIDGES.values() if of == dim]))
        spelled = F.transform(names, lambda n: F.struct(F.lit(kind).alias("kind"), plain(n).alias("plain"), n.alias("name")))
        # A null name stands for any spelling, once an answer.
        merged = F.transform(F.array_distinct(F.transform(names, plain)),
                             lambda p: F.struct(F.lit(kind).alias("kind"), p.alias("plain"), F.lit(None).cast("string").alias("name")))
        uses += [spelled, merged]
    counts = rows.select(F.explode(F.concat(*uses)).alias("u")).groupBy("u.kind", "u.plain", "u.name").agg(F.count("*").alias("n"))
    technologies = counts.groupBy("kind", "plain").agg(
        F.max(F.when(F.col("name").isNull(), F.col("n"))).alias("n_merged"),
        F.min(F.when(F.col("name").isNotNull(), F.struct(-F.col("n"), "name"))).getField("name").alias("merged_name"))
    return (counts.filter("name IS NOT NULL").join(technologies, ["kind", "plain"])
            .select("kind", "name", "merged_name", F.col("n").alias("n_answers"), "n_merged"))


def merged_tables(rows: DataFrame, names: DataFrame) -> dict[str, DataFrame]:
    """Both dimensions with one row per merged name, and the four bridge tables with their ids."""
    ids = dense_ids(names.select("kind", F.col("merged_name").alias("name")).distinct(), "name", group_col="kind")
    tables, spellings = {}, {"countries": rows.sparkSession.createDataFrame([], "id int, name string")}
    for kind, dim in (("language", "languages"), ("database", "databases")):
        tables[dim] = ids.filter(F.col("kind") == kind).select("id", "name")
        spellings[dim] = names.filter(F.col("kind") == kind).join(tables[dim].withColumnRenamed("name", "merged_name"), "merged_name").select("id", "name")
    linked = answer_tables(rows, spellings)
    return tables | {bridge: linked[bridge].distinct() for bridge in BRIDGES}


def technology_name_merge(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merge the spellings of languages and databases, and store the cleaned tables as one version."""
    rows = complete(ingest(_responses(spark, folder)))
    names = stage(merged_names(rows), "technology_names")
    with new_version(spark, out_dir or job_path(spark, "merged_technologies", folder)) as path:
        run_concurrently({name: lambda name=name, table=table: table.write.parquet(f"{path}/{name}") for name, table in merged_tables(rows, names).items()})
    return names


# ---- weights -------------------------------------------------------------------------------------------------

def _rake(cells: pd.DataFrame) -> pd.DataFrame:
    """Weights of one year's cells after ``SWEEPS`` rounds of fitting countries, then education levels."""
    n = cells["n"].to_numpy(dtype=float)
    sides = []
    for column in ("country", "ed_level"):
        codes, _ = pd.factorize(cells[column])
        wanted = np.zeros(codes.max() + 1)
        wanted[codes] = cells[f"{column}_n"]
        sides.append((codes, wanted * (n.sum() / wanted.sum())))
    total = n.copy()
    for _ in range(SWEEPS):
        for codes, wanted in sides:
            total *= (wanted / np.bincount(codes, total))[codes]
    return cells[["survey_year", "country", "ed_level"]].assign(weight=total / n)


def answer_weights(rows: DataFrame) -> DataFrame:
    """id, survey_year, weight: each year weighted to the mix of countries and education levels of all years.

    Answers alike in both weigh the same, so only their counts are fitted: one row for each country and level of a year.
    """
    ship_package(rows.sparkSession)
    key = ["survey_year", "country", "ed_level"]
    cells = rows.groupBy(*key).agg(F.count("*").alias("n"))
    for column in ("country", "ed_level"):
        cells = cells.withColumn(f"{column}_n", F.sum("n").over(Window.partitionBy(column)))
    weights = cells.groupBy("survey_year").applyInPandas(_rake, "survey_year int, country string, ed_level string, weight double")
    return rows.join(weights, key).select(F.col("response_id").alias("id"), "survey_year", "weight")


def survey_answer_weights(spark: SparkSession, folder: str) -> DataFrame:
    """A weight for every complete answer, so that trends show change and not who happened to answer."""
    return answer_weights(complete(ingest(_responses(spark, folder), ("SurveyYear",))))


# ---- SQL statements of the results (DuckDB) ------------------------------------------------------------------

SURVEY_YEAR_DRIFT_SQL = "WITH cells AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, SurveyYear AS year, coalesce({c} IN ('NA', ''), true) AS missing, "
    + (f"list_distinct(string_split({c}, ';'))" if c in LIST_COLUMNS else f"[{c}]") + " AS items FROM survey_responses"
    for c in [*SCALAR_COLUMNS, *LIST_COLUMNS]) + """),
years AS (SELECT year, lag(year) OVER (ORDER BY year) AS prior FROM (SELECT DISTINCT SurveyYear AS year FROM survey_responses)),
missed AS (SELECT column_name, year, avg(missing::INTEGER) AS share FROM cells GROUP BY ALL),
items AS (SELECT column_name, year, unnest(items) AS item FROM cells WHERE NOT missing),
shares AS (SELECT column_name, year, item, count(*) / sum(count(*)) OVER (PARTITION BY column_name, year) AS share FROM items GROUP BY column_name, year, item),
both_years AS (
    SELECT column_name, y.year, item, share AS now, 0 AS before FROM shares s JOIN years y ON s.year = y.year WHERE prior IS NOT NULL
    UNION ALL SELECT column_name, y.year, item, 0, share FROM shares s JOIN years y ON s.year = y.prior),
moves AS (SELECT column_name, year, item, sum(now) AS now, sum(before) AS before FROM both_years GROUP BY ALL),
sums AS (SELECT column_name, year, count_if(before = 0) AS n_new, count_if(now = 0) AS n_gone,
    CASE WHEN sum(now) > 0 AND sum(before) > 0 THEN sum(abs(now - before)) / 2 END AS drift FROM moves GROUP BY ALL)
SELECT m.column_name, m.year AS survey_year, y.prior AS prior_year, m.share AS missing_share, b.share AS prior_missing_share,
    coalesce(n_new, 0) AS n_new, coalesce(n_gone, 0) AS n_gone, drift
FROM missed m JOIN years y ON m.year = y.year JOIN missed b ON b.column_name = m.column_name AND b.year = y.prior
LEFT JOIN sums s ON s.column_name = m.column_name AND s.year = m.year"""

TECHNOLOGY_NAME_MERGE_SQL = "WITH " + SURVEY_BASE_CTE + """,
uses AS (
    SELECT DISTINCT 'language' AS kind, response_id, unnest(list_concat(language_have_worked_with, language_want_to_work_with)) AS name FROM rows_
    UNION ALL SELECT DISTINCT 'database', response_id, unnest(list_concat(database_have_worked_with, database_want_to_work_with)) FROM rows_),
plain AS (SELECT *, lower(trim(name, """ + " || ".join(f"chr({ord(c)})" for c in PYTHON_WHITESPACE) + """)) AS plain FROM uses),
names AS (SELECT kind, plain, name, count(*) AS n_answers FROM plain GROUP BY ALL),
merged AS (SELECT kind, plain, count(DISTINCT response_id) AS n_merged FROM plain GROUP BY ALL)
SELECT kind, name, first_value(name) OVER (PARTITION BY kind, plain ORDER BY n_answers DESC, name) AS merged_name, n_answers, n_merged
FROM names JOIN merged USING (kind, plain)"""

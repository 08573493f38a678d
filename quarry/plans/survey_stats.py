"""Analyses of the normalised survey: language and database popularity, pairs, countries, years.

All of them aggregate the cleaned rows (one per complete answer) with
partial aggregation before the shuffle.  Per-answer work is bounded: a list
keeps fewer than ten tokens, so an answer yields at most 36 language pairs.
Names are exact (binary order, case and spaces significant).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.survey import lenient_int
from quarry.plans.survey import SURVEY_BASE_CTE, _lenient_int_sql, _responses, complete, ingest, normalize

TOP_LANGUAGES = 5


def _rows(spark: SparkSession, folder: str, carry: tuple[str, ...] = ()) -> DataFrame:
    return complete(ingest(_responses(spark, folder), carry))


def have_want_flags(rows: DataFrame, have_col: str, want_col: str) -> DataFrame:
    """(answer, name) with has and wants flags, one row per distinct pair."""
    have = rows.select("response_id", F.explode(F.array_distinct(have_col)).alias("name"),
                       F.lit(1).alias("_h"), F.lit(0).alias("_w"))
    want = rows.select("response_id", F.explode(F.array_distinct(want_col)).alias("name"),
                       F.lit(0).alias("_h"), F.lit(1).alias("_w"))
    return (have.unionByName(want).groupBy("response_id", "name")
            .agg((F.max("_h") == 1).alias("has"), (F.max("_w") == 1).alias("wants")))


def have_want_counts(rows: DataFrame, have_col: str, want_col: str) -> DataFrame:
    """name, n_have, n_want, n_both over every name in either list."""
    flags = have_want_flags(rows, have_col, want_col)
    return flags.groupBy("name").agg(
        F.count_if("has").alias("n_have"), F.count_if("wants").alias("n_want"),
        F.count_if(F.col("has") & F.col("wants")).alias("n_both"))


def language_have_want_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per language: answers that have worked with it, want to, and both."""
    return have_want_counts(_rows(spark, folder), "language_have_worked_with", "language_want_to_work_with")


def database_have_want_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per database: answers that have worked with it, want to, and both."""
    return have_want_counts(_rows(spark, folder), "database_have_worked_with", "database_want_to_work_with")


def language_adopt_leave(spark: SparkSession, folder: str) -> DataFrame:
    """Per language: answers wanting it without having used it, and using it without wanting it."""
    c = have_want_counts(_rows(spark, folder), "language_have_worked_with", "language_want_to_work_with")
    adopt = F.col("n_want") - F.col("n_both")
    leave = F.col("n_have") - F.col("n_both")
    return c.select(F.col("name").alias("language"), adopt.alias("n_adopt"), leave.alias("n_leave"),
                    (adopt - leave).alias("net"))


def pairs_of(sorted_names: F.Column) -> F.Column:
    """Every (a, b) with a before b in a sorted array of distinct names."""
    n = F.size(sorted_names)
    return F.flatten(F.transform(
        F.sequence(F.lit(0), n - 2),
        lambda i: F.transform(F.slice(sorted_names, i + 2, n),
                              lambda b: F.struct(F.element_at(sorted_names, i + 1).alias("a"), b.alias("b")))))


def language_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many answers work with both languages of each pair that occurs."""
    rows = _rows(spark, folder).select(F.array_sort(F.array_distinct("language_have_worked_with")).alias("langs"))
    pairs = rows.filter(F.size("langs") >= 2).select(F.explode(pairs_of(F.col("langs"))).alias("p"))
    return pairs.groupBy(F.col("p.a").alias("language_a"), F.col("p.b").alias("language_b")).agg(
        F.count(F.lit(1)).alias("n_answers"))


def country_top_languages(spark: SparkSession, folder: str, top: int = TOP_LANGUAGES) -> DataFrame:
    """Top languages worked with per country by answers; ties by name."""
    rows = _rows(spark, folder)
    counts = (rows.select("country", F.explode(F.array_distinct("language_have_worked_with")).alias("language"))
              .groupBy("country", "language").agg(F.count(F.lit(1)).alias("n_answers")))
    w = Window.partitionBy("country").orderBy(F.col("n_answers").desc(), F.col("language").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select("country", F.col("rank").cast("int").alias("rank"), "language", "n_answers"))


def years_code_by_ed_level(spark: SparkSession, folder: str) -> DataFrame:
    """Years of coding, overall and professional, per education level."""
    answers = normalize(ingest(_responses(spark, folder)))["answers"]
    return answers.groupBy("ed_level").agg(
        F.count(F.lit(1)).alias("n_answers"), F.avg("years_code").alias("avg_years_code"),
        F.avg("years_code_pro").alias("avg_years_code_pro"), F.min("years_code").alias("min_years_code"),
        F.max("years_code").alias("max_years_code"))


def country_answer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Answers per country, share of all answers, mean professional years."""
    rows = _rows(spark, folder)
    per = rows.groupBy("country").agg(F.count(F.lit(1)).alias("n_answers"),
                                      F.avg("years_code_pro").alias("avg_years_code_pro"))
    total = rows.count()
    return per.select("country", "n_answers", (F.col("n_answers") / F.lit(float(total))).alias("share"),
                      "avg_years_code_pro")


def survey_pay_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Pay by survey year, country and education level, and every subtotal of the three.

    A column that stands for all its values is null.  Each subtotal is its own grouping, so it is taken over
    answers, medians included, and stays apart from a real null.
    """
    raw = _responses(spark, folder)
    pay = raw.select(F.col("ResponseId").alias("response_id"), F.col("SurveyYear").alias("survey_year"), lenient_int("ConvertedCompYearly").alias("pay"))
    rows = complete(ingest(raw)).select("response_id", "country", "ed_level").join(pay, "response_id")
    return rows.cube("survey_year", "country", "ed_level").agg(
        F.count("*").alias("n_answers"), F.count("pay").alias("n_paid"), F.avg("pay").alias("mean_pay"), F.median("pay").alias("median_pay"))


def language_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per survey year and language: answers that worked with it and their share of the year's answers."""
    rows = _rows(spark, folder, ("SurveyYear",))
    per_year = rows.groupBy("survey_year").agg(F.count(F.lit(1)).alias("_n"))
    links = (rows.select("survey_year",
                         F.explode(F.array_distinct("language_have_worked_with")).alias("language"))
             .groupBy("survey_year", "language").agg(F.count(F.lit(1)).alias("n_have")))
    return links.join(per_year, "survey_year").select(
        "survey_year", "language", "n_have", (F.col("n_have") / F.col("_n")).alias("share"))



PAY_QUANTILES = (0.25, 0.5, 0.75)
PAY_ACCURACY = 10_000


def survey_pay_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Per language worked with: answers with a numeric yearly pay, and its approximate quartiles.

    Pay is the lenient integer reading of ``ConvertedCompYearly`` (kept next to
    the processed columns for this analysis); answers without one are left out.
    The quartiles come from a mergeable sketch, so a language listed by most
    answers is combined map-side like any other.
    """
    raw = _responses(spark, folder).withColumn("_pay", lenient_int("ConvertedCompYearly").cast("bigint"))
    rows = complete(ingest(raw, ("_pay",)).filter(F.col("_pay").isNotNull()))
    links = rows.select(F.explode(F.array_distinct("language_have_worked_with")).alias("language"),
                        F.col("_pay").alias("pay"))
    q = F.percentile_approx("pay", list(PAY_QUANTILES), PAY_ACCURACY)
    return links.groupBy("language").agg(F.count(F.lit(1)).alias("n_answers"), q.alias("_q")).select(
        "language", "n_answers", F.col("_q")[0].alias("pay_p25"), F.col("_q")[1].alias("pay_median"),
        F.col("_q")[2].alias("pay_p75"))

# ---- SQL statement of the result ----------------------------------------------------------------------------

def _have_want_select(kind: str) -> str:
    return f"""
SELECT d.name,
       count(DISTINCT h.answer_id) AS n_have,
       (SELECT count(*) FROM answer_{kind}s_want w WHERE w.{kind}_id = d.id) AS n_want,
       (SELECT count(*) FROM answer_{kind}s_have h2 JOIN answer_{kind}s_want w2
          ON h2.answer_id = w2.answer_id AND h2.{kind}_id = w2.{kind}_id WHERE h2.{kind}_id = d.id) AS n_both
FROM {kind}s d LEFT JOIN answer_{kind}s_have h ON h.{kind}_id = d.id
GROUP BY d.id, d.name"""


LANGUAGE_HAVE_WANT_SQL = "WITH " + SURVEY_BASE_CTE + _have_want_select("language")
DATABASE_HAVE_WANT_SQL = "WITH " + SURVEY_BASE_CTE + _have_want_select("database")

LANGUAGE_ADOPT_LEAVE_SQL = "WITH " + SURVEY_BASE_CTE + """,
hw AS (""" + _have_want_select("language") + """)
SELECT name AS language, n_want - n_both AS n_adopt, n_have - n_both AS n_leave,
       (n_want - n_both) - (n_have - n_both) AS net FROM hw"""

LANGUAGE_PAIR_COUNTS_SQL = "WITH " + SURVEY_BASE_CTE + """,
named AS (SELECT b.answer_id, l.name FROM answer_languages_have b JOIN languages l ON b.language_id = l.id)
SELECT x.name AS language_a, y.name AS language_b, count(*) AS n_answers
FROM named x JOIN named y ON x.answer_id = y.answer_id AND x.name < y.name
GROUP BY x.name, y.name"""

COUNTRY_TOP_LANGUAGES_SQL = "WITH " + SURVEY_BASE_CTE + """,
counts AS (
  SELECT c.name AS country, l.name AS language, count(*) AS n_answers
  FROM answers a JOIN countries c ON a.country_id = c.id
  JOIN answer_languages_have b ON b.answer_id = a.id JOIN languages l ON b.language_id = l.id
  GROUP BY c.name, l.name)
SELECT country, CAST(rank AS INTEGER) AS rank, language, n_answers FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY n_answers DESC, language ASC) AS rank FROM counts)
WHERE rank <= 5"""

YEARS_CODE_BY_ED_LEVEL_SQL = "WITH " + SURVEY_BASE_CTE + """
SELECT ed_level, count(*) AS n_answers, avg(years_code) AS avg_years_code,
       avg(years_code_pro) AS avg_years_code_pro, min(years_code) AS min_years_code,
       max(years_code) AS max_years_code
FROM answers GROUP BY ed_level"""

COUNTRY_ANSWER_COUNTS_SQL = "WITH " + SURVEY_BASE_CTE + """
SELECT c.name AS country, count(*) AS n_answers, count(*) / (SELECT count(*) FROM answers) AS share,
       avg(a.years_code_pro) AS avg_years_code_pro
FROM answers a JOIN countries c ON a.country_id = c.id GROUP BY c.name"""

LANGUAGE_SHARE_BY_YEAR_SQL = "WITH " + SURVEY_BASE_CTE + """,
years AS (SELECT a.id, s.SurveyYear AS survey_year FROM answers a JOIN survey_responses s ON s.ResponseId = a.id),
per_year AS (SELECT survey_year, count(*) AS n FROM years GROUP BY survey_year)
SELECT y.survey_year, l.name AS language, count(*) AS n_have, count(*) / max(p.n) AS share
FROM answer_languages_have b JOIN years y ON b.answer_id = y.id JOIN languages l ON b.language_id = l.id
JOIN per_year p ON p.survey_year = y.survey_year
GROUP BY y.survey_year, l.name"""

SURVEY_PAY_CUBE_SQL = "WITH " + SURVEY_BASE_CTE + f"""
SELECT CAST(s.SurveyYear AS INTEGER) AS survey_year, r.country, r.ed_level, count(*) AS n_answers, count(s.pay) AS n_paid,
       avg(s.pay) AS mean_pay, quantile_cont(CAST(s.pay AS DOUBLE), 0.5) AS median_pay
FROM rows_ r JOIN (SELECT ResponseId, SurveyYear, {_lenient_int_sql("ConvertedCompYearly")} AS pay FROM survey_responses) s
  ON r.response_id = s.ResponseId
GROUP BY CUBE (s.SurveyYear, r.country, r.ed_level)"""

"""Patterns and estimates learned from the survey with Spark's own learning algorithms."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.survey import lenient_int
from quarry.plans.survey import SURVEY_BASE_CTE, complete, ingest
from quarry.sinks.tables import stage
from quarry.sources.tables import read_table

# Least share of all answers, and least share of those with the antecedent, in percent.
MIN_SHARE = 5
MIN_CONFIDENCE = 50
# How strongly the pay estimate is drawn towards the same value for everyone; tuning picks one.
PULLS = [0.01, 0.1, 1.0, 10.0]
# Every answer whose id has this remainder is held out to measure the pay estimate.
HELD_OUT = (5, 0)


def association_rules(baskets: DataFrame, min_share: int = MIN_SHARE, min_confidence: int = MIN_CONFIDENCE) -> DataFrame:
    """Rules "who has these items mostly also has that one" among ``items``, lists of distinct texts.

    Frequent sets come from FP-growth, which splits its trees over the cluster by item.  Both limits are whole
    percentages, compared as whole numbers, so a rule exactly at a limit is in.  Rows without items count
    among all rows.
    """
    total = baskets.count()
    least = -(-min_share * total // 100)
    if not total:
        return baskets.sparkSession.createDataFrame([], "antecedent string, consequent string, n_answers bigint, confidence double, lift double")
    # Half a row below the least count, so that no rounding of the share can move it.
    model = FPGrowth(itemsCol="items", minSupport=max(least - 0.5, 0.0) / total).fit(baskets)
    sets = stage(model.freqItemsets.select(F.array_join(F.array_sort("items"), ";").alias("key"), "items", "freq"), "frequent-sets")
    rules = sets.filter(F.size("items") > 1).withColumn("consequent", F.explode("items")).select(
        F.array_join(F.array_sort(F.array_remove("items", F.col("consequent"))), ";").alias("antecedent"), "consequent", F.col("freq").alias("n_answers"))
    counts = sets.select(F.col("key").alias("antecedent"), F.col("freq").alias("n_antecedent"))
    single = sets.filter(F.size("items") == 1).select(F.col("key").alias("consequent"), F.col("freq").alias("n_consequent"))
    confidence = F.col("n_answers") / F.col("n_antecedent")
    return rules.join(counts, "antecedent").join(single, "consequent").filter(
        F.col("n_answers") * 100 >= F.col("n_antecedent") * min_confidence).select(
        "antecedent", "consequent", "n_answers", confidence.alias("confidence"), (confidence * total / F.col("n_consequent")).alias("lift"))


def technology_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which languages and databases go together in complete answers."""
    def items(kind: str, column: str) -> F.Column:
        return F.transform(F.array_distinct(column), lambda name: F.concat(F.lit(f"{kind}:"), name))

    rows = complete(ingest(read_table(spark, folder, "survey_responses")))
    baskets = rows.select(F.concat(items("language", "language_have_worked_with"), items("database", "database_have_worked_with")).alias("items"))
    return association_rules(stage(baskets, "technologies"))


def _pay_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned answers with what the estimate looks at; ``pay`` is null where it was left out."""
    raw = read_table(spark, folder, "survey_responses")
    pay = raw.select(F.col("ResponseId").alias("response_id"), lenient_int("ConvertedCompYearly").alias("pay"), F.col("SurveyYear").cast("string").alias("year"))
    rows = complete(ingest(raw)).join(pay, "response_id")
    return rows.select("response_id", "year", "country", "ed_level", F.col("years_code_pro").cast("double").alias("years"),
                       F.sqrt(F.greatest("years_code_pro", F.lit(0))).alias("root_years"),
                       F.array_distinct(F.concat("language_have_worked_with", "database_have_worked_with")).alias("technologies"), "pay")


def fit_pay(rows: DataFrame) -> PipelineModel:
    """Regression of the logarithm of pay on place, education, year, experience and technologies.

    How far it trusts them is tuned by cross-validation, so answers that say little about pay do not spoil it.
    """
    labels = ["year", "country", "ed_level"]
    regression = LinearRegression(featuresCol="features", labelCol="log_pay", predictionCol="log_estimate")
    tuned = CrossValidator(estimator=regression, numFolds=3, seed=5, estimatorParamMaps=ParamGridBuilder().addGrid(regression.regParam, PULLS).build(),
                           evaluator=RegressionEvaluator(labelCol="log_pay", predictionCol="log_estimate", metricName="mae"))
    return Pipeline(stages=[
        StringIndexer(inputCols=labels, outputCols=[f"{c}_no" for c in labels], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_no" for c in labels], outputCols=[f"{c}_is" for c in labels], handleInvalid="keep"),
        CountVectorizer(inputCol="technologies", outputCol="uses", binary=True),
        VectorAssembler(inputCols=[*(f"{c}_is" for c in labels), "uses", "years", "root_years"], outputCol="features"),
        tuned,
    ]).fit(rows.filter("pay > 0").withColumn("log_pay", F.log("pay")))


def pay_estimates(rows: DataFrame) -> DataFrame:
    """Estimate of every row of ``_pay_rows``'s shape, by a model that never saw the held-out ones."""
    divisor, remainder = HELD_OUT
    held_out = F.pmod("response_id", F.lit(divisor)) == remainder
    known = rows.filter("pay > 0").filter(~held_out)
    if known.isEmpty():
        return rows.select("response_id", held_out.alias("held_out"), "country", "pay", F.lit(None).cast("double").alias("estimate"))
    return fit_pay(known).transform(rows).select("response_id", held_out.alias("held_out"), "country", "pay", F.exp("log_estimate").alias("estimate"))


def survey_pay_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated yearly pay of everyone who left it out, with the model's typical error.

    ``mean_error`` says by how much the estimate misses the pay of held-out answers that gave it, as the mean
    distance of logarithms (0.1 is about 10 percent); ``country_median_error`` is the same for guessing the
    median of their country.
    """
    found = stage(pay_estimates(stage(_pay_rows(spark, folder), "pay-rows")), "pay-estimates")
    given = found.filter("pay > 0")
    medians = given.filter("not held_out").groupBy("country").agg(F.median("pay").alias("median"))

    def miss(guess: str) -> F.Column:
        return F.avg(F.abs(F.log(F.col(guess) / F.col("pay"))))

    errors = given.filter("held_out").join(medians, "country").agg(miss("estimate").alias("mean_error"), miss("median").alias("country_median_error")).first()
    return found.filter("pay is null").select("response_id", F.col("estimate").alias("estimated_pay"), *(
        F.lit(errors[c]).cast("double").alias(c) for c in ("mean_error", "country_median_error")))


# ---- SQL statement of the result (DuckDB); rules of up to three items, which tests compare ---------------------

TECHNOLOGY_RULES_SQL = "WITH " + SURVEY_BASE_CTE + f""",
items AS (
  SELECT DISTINCT response_id AS id, 'language:' || unnest(language_have_worked_with) AS item FROM rows_
  UNION ALL SELECT DISTINCT response_id, 'database:' || unnest(database_have_worked_with) FROM rows_
),
total AS (SELECT count(*) AS n FROM rows_),
one AS (SELECT item AS a, count(*) AS n FROM items GROUP BY 1),
two AS (SELECT x.item AS a, y.item AS b, count(*) AS n FROM items x JOIN items y ON x.id = y.id AND x.item < y.item GROUP BY 1, 2),
three AS (
  SELECT x.item AS a, y.item AS b, z.item AS c, count(*) AS n
  FROM items x JOIN items y ON x.id = y.id AND x.item < y.item JOIN items z ON x.id = z.id AND y.item < z.item GROUP BY 1, 2, 3
),
rules AS (
  SELECT a AS antecedent, b AS consequent, n FROM two UNION ALL SELECT b, a, n FROM two
  UNION ALL SELECT a || ';' || b, c, n FROM three UNION ALL SELECT a || ';' || c, b, n FROM three UNION ALL SELECT b || ';' || c, a, n FROM three
),
sets AS (SELECT a AS s, n FROM one UNION ALL SELECT a || ';' || b, n FROM two)
SELECT r.antecedent, r.consequent, r.n AS n_answers, r.n / s.n AS confidence, r.n / s.n * total.n / o.n AS lift
FROM rules r JOIN sets s ON r.antecedent = s.s JOIN one o ON r.consequent = o.a CROSS JOIN total
WHERE r.n * 100 >= {MIN_SHARE} * total.n AND r.n * 100 >= {MIN_CONFIDENCE} * s.n"""

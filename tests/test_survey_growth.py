"""Loading year by year, rules, pay cube and pay estimates."""

import random

import pytest
from pyspark.sql import functions as F

from quarry.plans import survey, survey_load, survey_models, survey_stats
from quarry.sources.tables import read_table

from .compare import assert_same, duck_rows, rows_of
from .conftest import data_dir


@pytest.fixture
def answers(duck):
    folder = data_dir("odd")
    duck.execute(f"CREATE OR REPLACE VIEW survey_responses AS SELECT * FROM '{folder}/survey_responses.parquet'")
    return folder


def test_year_load_equals_sql(spark, duck, answers, tmp_path):
    for _ in range(2):  # the second time every year is stored
        assert_same(rows_of(survey_load.survey_year_load(spark, answers, str(tmp_path))), duck_rows(duck, survey.SURVEY_YEAR_LOAD_SQL), "years")
    stored = survey_load.stored_tables(spark, str(tmp_path))
    names = stored["answer_languages_have"].join(stored["languages"], F.col("language_id") == F.col("id")).select("answer_id", "name")
    rows = survey.complete(survey.ingest(read_table(spark, answers, "survey_responses")))
    assert_same(rows_of(names), rows_of(rows.select("response_id", F.explode(F.array_distinct("language_have_worked_with")))), "bridge")


def test_pay_cube_and_rules_equal_sql(spark, duck, answers):
    assert_same(rows_of(survey_stats.survey_pay_cube(spark, answers)), duck_rows(duck, survey_stats.SURVEY_PAY_CUBE_SQL), "pay cube")
    assert_same(rows_of(survey_models.technology_rules(spark, answers)), duck_rows(duck, survey_models.TECHNOLOGY_RULES_SQL), "rules")


def test_rules_of_any_length_at_both_limits(spark):
    # 20 rows: exactly 5 percent hold all of a to d, and exactly half of those with a, b and c hold d.
    baskets = [["a", "b", "c", "d"], ["a", "b", "c"], *[["a"]] * 3, *[[]] * 15]
    found = {(r.antecedent, r.consequent): r for r in survey_models.association_rules(spark.createDataFrame([(b,) for b in baskets], "items array<string>")).collect()}
    rule = found["a;b;c", "d"]
    assert (rule.n_answers, rule.confidence, rule.lift) == (1, 0.5, 10.0)
    assert ("a", "d") not in found and ("d", "a") in found and ("a;b;d", "c") in found
    assert survey_models.association_rules(spark.createDataFrame([], "items array<string>")).count() == 0


def test_pay_estimate_beats_the_country_median(spark):
    # Made-up answers whose pay follows from experience and one language.
    rng = random.Random(2)
    rows = []
    for i in range(1_500):
        years, technologies = float(rng.randrange(40)), rng.sample("pqrst", 2)
        pay = int(20_000 * (1 + years) ** 0.5 * (2 if "p" in technologies else 1) * rng.uniform(0.8, 1.2))
        rows.append((i, "2025", rng.choice("AB"), "x", years, years ** 0.5, technologies, None if i % 7 == 0 else pay))
    schema = "response_id bigint, year string, country string, ed_level string, years double, root_years double, technologies array<string>, pay int"
    found = survey_models.pay_estimates(spark.createDataFrame(rows, schema))
    assert found.filter("estimate is null").isEmpty()
    held = found.filter("held_out and pay > 0")
    median = held.agg(F.median("pay")).first()[0]
    miss, guess = held.agg(F.avg(F.abs(F.log(F.col("estimate") / F.col("pay")))), F.avg(F.abs(F.log(F.lit(median) / F.col("pay"))))).first()
    assert miss < 0.5 * guess

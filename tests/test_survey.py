"""Survey ETL and analyses against SQL statement of the result, plus golden and property cases."""

import pytest
from pyspark.sql import functions as F

from quarry.functions.survey import lenient_int, snake_case
from quarry.operators.numbering import dense_ids
from quarry.plans import survey as S
from quarry.plans import survey_stats as T

from .compare import assert_same, duck_rows, register_views, rows_of
from .conftest import data_dir

CASES = [
    ("survey_ingest", S.survey_ingest, S.SURVEY_INGEST_SQL),
    ("survey_rejected_responses", S.survey_rejected_responses, S.SURVEY_REJECTED_SQL),
    ("survey_years_cast", S.survey_years_cast, S.SURVEY_YEARS_CAST_SQL),
    ("survey_countries", S.survey_countries, S.SURVEY_COUNTRIES_SQL),
    ("survey_languages", S.survey_languages, S.SURVEY_LANGUAGES_SQL),
    ("survey_databases", S.survey_databases, S.SURVEY_DATABASES_SQL),
    ("survey_answers", S.survey_answers, S.SURVEY_ANSWERS_SQL),
    ("survey_answer_languages_have", S.survey_answer_languages_have, S.ANSWER_LANGUAGES_HAVE_SQL),
    ("survey_answer_languages_want", S.survey_answer_languages_want, S.ANSWER_LANGUAGES_WANT_SQL),
    ("survey_answer_databases_have", S.survey_answer_databases_have, S.ANSWER_DATABASES_HAVE_SQL),
    ("survey_answer_databases_want", S.survey_answer_databases_want, S.ANSWER_DATABASES_WANT_SQL),
    ("survey_etl", S.survey_etl, S.SURVEY_ETL_SQL),
    ("survey_fk_orphans", S.survey_fk_orphans, S.SURVEY_FK_ORPHANS_SQL),
    ("survey_dimension_merge", S.survey_dimension_merge, S.SURVEY_DIMENSION_MERGE_SQL),
    ("language_have_want_counts", T.language_have_want_counts, T.LANGUAGE_HAVE_WANT_SQL),
    ("database_have_want_counts", T.database_have_want_counts, T.DATABASE_HAVE_WANT_SQL),
    ("language_adopt_leave", T.language_adopt_leave, T.LANGUAGE_ADOPT_LEAVE_SQL),
    ("language_pair_counts", T.language_pair_counts, T.LANGUAGE_PAIR_COUNTS_SQL),
    ("country_top_languages", T.country_top_languages, T.COUNTRY_TOP_LANGUAGES_SQL),
    ("years_code_by_ed_level", T.years_code_by_ed_level, T.YEARS_CODE_BY_ED_LEVEL_SQL),
    ("country_answer_counts", T.country_answer_counts, T.COUNTRY_ANSWER_COUNTS_SQL),
    ("language_share_by_year", T.language_share_by_year, T.LANGUAGE_SHARE_BY_YEAR_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement(spark, duck, scale, name, query, sql):
    folder = data_dir(scale)
    register_views(duck, folder, ["survey_responses"])
    assert_same(rows_of(query(spark, folder)), duck_rows(duck, sql), f"{name}@{scale}")


def test_key_violations_empty(spark):
    assert S.survey_key_violations(spark, data_dir("odd")).count() == 0


def _raw(spark, rows):
    cols = ["ResponseId", "YearsCode", "YearsCodePro", "Country", "EdLevel", "LanguageHaveWorkedWith",
            "DatabaseHaveWorkedWith", "LanguageWantToWorkWith", "DatabaseWantToWorkWith", "Age"]
    schema = "ResponseId bigint, " + ", ".join(f"{c} string" for c in cols[1:])
    return spark.createDataFrame(rows, schema)


def test_golden_normalisation(spark):
    # Made-up survey answers for the test.
    rows = [
        (1, "10", "5", "Poland", "Master", "Python;SQL", "PostgreSQL", "Rust;Python", "Redis", "NA"),
        (2, "3", "1", "Korea, South", "Bachelor", "Go;Go", "Redis", "Go", "Redis;SQLite", "NA"),
        (3, "Less than 1 year", "1", "Chile", "Bachelor", "C", "MySQL", "C", "MySQL", "NA"),
        (4, "4", "NA", "Poland", "Master", "C", "MySQL", "C", "MySQL", "NA"),
        (5, "4", "2", "", "Master", "C", "MySQL", "C", "MySQL", "NA"),
        (6, "4", "2", "Poland", "Something else", "C", "MySQL", "C", "MySQL", "NA"),
        (7, "4", "2", "Poland", "Master", "a;b;c;d;e;f;g;h;i;j", "MySQL", "C", "MySQL", "NA"),
        (8, "4", "2", "Poland", "Master", "a;b;c;d;e;f;g;h;i", "a;;b;", "na", "MySQL", "NA"),
    ]
    raw = _raw(spark, rows)
    processed = S.ingest(raw)
    assert sorted(r.response_id for r in processed.collect()) == [1, 2, 3, 8]
    rej = {r.response_id: r.reason for r in S.rejected(raw).collect()}
    assert rej == {4: "missing", 5: "missing", 6: "excluded_ed_level", 7: "too_many_items"}
    t = S.normalize(processed.filter(F.col("response_id") <= 3))
    as_rows = {k: sorted(tuple(r) for r in v.collect()) for k, v in t.items()}
    assert as_rows["countries"] == [(1, "Korea, South"), (2, "Poland")]
    assert as_rows["languages"] == [(1, "Go"), (2, "Python"), (3, "Rust"), (4, "SQL")]
    assert as_rows["databases"] == [(1, "PostgreSQL"), (2, "Redis"), (3, "SQLite")]
    assert as_rows["answers"] == [(1, 10, 5, 2, "Master"), (2, 3, 1, 1, "Bachelor")]
    assert as_rows["answer_languages_have"] == [(1, 2), (1, 4), (2, 1)]
    assert as_rows["answer_languages_want"] == [(1, 2), (1, 3), (2, 1)]
    assert as_rows["answer_databases_have"] == [(1, 1), (2, 2)]
    assert as_rows["answer_databases_want"] == [(1, 2), (2, 2), (2, 3)]
    eight = [r for r in processed.collect() if r.response_id == 8][0]
    assert eight.database_have_worked_with == ["a", "", "b", ""]
    assert eight.language_want_to_work_with == ["na"]


def test_lenient_int_cases(spark):
    texts = [" 7 ", "1.5", "-3.9", ".5", "7.", "1e2", "99999999999", "NA", "na", "", "Less than 1 year", None,
             "+4", "-0.2", "2147483647", "2147483648", "-2147483648", "0007", "-"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(lenient_int("t")).collect()]
    assert got == [7, 1, -3, 0, 7, None, None, None, None, None, None, None, 4, 0, 2147483647, None, -2147483648,
                   7, None]


def test_snake_case():
    assert [snake_case(n) for n in ["ResponseId", "YearsCodePro", "AISelect", "Country"]] == [
        "response_id", "years_code_pro", "a_i_select", "country"]


def test_dense_ids_many_partitions(spark):
    # Ids are 1..N in byte order whatever the partitioning.
    names = [f"n{i:05d}" for i in range(3000)] + ["", "Z", "a", "é", "a "]
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(13)
    got = [(r.id, r.name) for r in dense_ids(df, "name").orderBy("id").collect()]
    assert got == list(enumerate(sorted(names, key=lambda s: s.encode()), 1))


def test_csv_roundtrip(spark):
    folder = data_dir("odd")
    raw = S._responses(spark, folder)
    back = S.survey_csv_roundtrip(spark, folder)
    expected = raw.select(*[F.col(c).cast("string").alias(c) for c in raw.columns])

    def canon(df):
        return sorted(tuple(None if v == "" else v for v in r) for r in df.collect())

    assert canon(back) == canon(expected)


def test_table_preview(spark):
    folder = data_dir("sf0.01")
    full = {tuple(map(repr, r)) for r in S.survey_ingest(spark, folder).collect()}
    preview = [tuple(map(repr, r)) for r in S.survey_table_preview(spark, folder).collect()]
    assert len(preview) == min(10, len(full)) == len(set(preview))
    assert set(preview) <= full


def test_snake_names_query(spark):
    got = S.survey_snake_case_names(spark, data_dir("sf0.001")).collect()
    assert [r.position for r in got] == list(range(1, 17))
    assert got[0].snake_name == "response_id"


def test_pay_by_language_quartiles(spark):
    import math

    folder = data_dir("sf0.01")
    raw = S._responses(spark, folder).withColumn("_pay", lenient_int("ConvertedCompYearly"))
    rows = S.complete(S.ingest(raw, ("_pay",))).collect()
    pays = {}
    for r in rows:
        for lang in set(r.language_have_worked_with):
            pays.setdefault(lang, []).append(r._pay)
    got = {g.language: g for g in T.survey_pay_by_language(spark, folder).collect()}
    assert set(got) == set(pays)
    for lang, values in pays.items():
        values.sort()
        g = got[lang]
        n = len(values)
        assert g.n_answers == n
        for q, v in ((0.25, g.pay_p25), (0.5, g.pay_median), (0.75, g.pay_p75)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1, (lang, q, v)

"""Survey ETL: raw answers -> processed table -> fact, dimensions and bridges -> checks -> load.

* ``ingest``: projection, sentinel nulls, completeness, list-length and
  education filters, lenient year casts, list splitting, snake_case names.  It
  is one narrow stage (no shuffle).
* ``normalize``: the fact table keyed by the response id (so all five answer
  tables share one id, assigned once), three dimensions with dense ids in byte
  order of the name, and four bridges (distinct pairs).  Dimension lookups are
  equi-joins on the name; the dimension side is small, and adaptive execution
  broadcasts it when its measured size allows, which also protects against hot
  names such as a language nearly everyone lists.
"""

from __future__ import annotations

import contextlib
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from quarry.functions.survey import MISSING_SENTINELS, lenient_int, snake_case, split_list
from quarry.operators import checks
from quarry.operators.numbering import dense_ids
from quarry.session import job_path, run_concurrently, work_path
from quarry.sinks.tables import new_version, path_exists, publish, stage, stored_state, write_text
from quarry.sources.tables import read_table, table_path

KEY = "ResponseId"
SCALAR_COLUMNS = ["YearsCode", "YearsCodePro", "Country", "EdLevel"]
LIST_COLUMNS = ["LanguageHaveWorkedWith", "DatabaseHaveWorkedWith", "LanguageWantToWorkWith",
                "DatabaseWantToWorkWith"]
YEAR_COLUMNS = ["YearsCode", "YearsCodePro"]
MAX_LIST_ITEMS = 10  # lists with this many tokens or more are dropped
EXCLUDED_ED_LEVELS = ["Something else"]

PROCESSED_SCHEMA = (
    "response_id bigint, years_code int, years_code_pro int, country string, ed_level string, "
    "language_have_worked_with array<string>, database_have_worked_with array<string>, "
    "language_want_to_work_with array<string>, database_want_to_work_with array<string>")

REJECT_MISSING = "missing"
REJECT_TOO_MANY = "too_many_items"
REJECT_ED_LEVEL = "excluded_ed_level"

# Normalised tables: name -> (list column, dimension, id column).
BRIDGES = {
    "answer_languages_have": ("language_have_worked_with", "languages", "language_id"),
    "answer_languages_want": ("language_want_to_work_with", "languages", "language_id"),
    "answer_databases_have": ("database_have_worked_with", "databases", "database_id"),
    "answer_databases_want": ("database_want_to_work_with", "databases", "database_id"),
}
DIMENSIONS = ["countries", "languages", "databases"]
TABLE_ORDER = [*DIMENSIONS, "answers", *BRIDGES]


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "survey_responses")


def _kept_columns() -> list[str]:
    return [KEY, *SCALAR_COLUMNS, *LIST_COLUMNS]


def _with_sentinels_null(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    cols = [*SCALAR_COLUMNS, *LIST_COLUMNS]
    return raw.select(KEY, *[F.when(F.col(c).isin(MISSING_SENTINELS), F.lit(None)).otherwise(F.col(c)).alias(c)
                             for c in cols], *carry)


def _too_many(c: str) -> F.Column:
    return F.size(split_list(c)) >= MAX_LIST_ITEMS


def reject_reason() -> F.Column:
    """First ingest rule a (sentinel-nulled) row fails, or null if it survives."""
    missing = F.lit(False)
    for c in [*SCALAR_COLUMNS, *LIST_COLUMNS]:
        missing = missing | F.col(c).isNull()
    too_many = F.lit(False)
    for c in LIST_COLUMNS:
        too_many = too_many | _too_many(c)
    return (F.when(missing, F.lit(REJECT_MISSING))
            .when(too_many, F.lit(REJECT_TOO_MANY))
            .when(F.col("EdLevel").isin(EXCLUDED_ED_LEVELS), F.lit(REJECT_ED_LEVEL)))


def ingest(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Raw answers -> processed table (typed years, arrays, snake_case names).

    ``carry`` names extra raw columns (such as ``SurveyYear``) to keep, unchanged,
    for analyses; the processed table itself has none.
    """
    rows = _with_sentinels_null(raw.select(*_kept_columns(), *carry), carry).dropna(how="any")
    for c in LIST_COLUMNS:
        rows = rows.filter(~_too_many(c))
    rows = rows.filter(~F.col("EdLevel").isin(EXCLUDED_ED_LEVELS))
    out = rows.select(*[lenient_int(c).alias(c) if c in YEAR_COLUMNS
                        else split_list(c).alias(c) if c in LIST_COLUMNS
                        else F.col(c) for c in [*_kept_columns(), *carry]])
    return out.toDF(*[snake_case(c) for c in out.columns])


def rejected(raw: DataFrame) -> DataFrame:
    """response_id, reason for every row ``ingest`` drops."""
    rows = _with_sentinels_null(raw.select(*_kept_columns()))
    return (rows.select(F.col(KEY).alias("response_id"), reject_reason().alias("reason"))
            .filter(F.col("reason").isNotNull()))


def complete(processed: DataFrame) -> DataFrame:
    """Processed rows without nulls (e.g. years that did not parse)."""
    return processed.dropna(how="any")


def names_of(rows: DataFrame, *list_cols: str) -> DataFrame:
    """Distinct non-null elements of the given array columns, as ``name``."""
    elems = F.explode(F.concat(*[F.coalesce(F.col(c), F.array().cast("array<string>")) for c in list_cols]))
    return rows.select(elems.alias("name")).filter(F.col("name").isNotNull()).distinct()


def dimension_names(rows: DataFrame) -> DataFrame:
    """(dim, name): the distinct names of all three dimensions."""
    return (rows.select(F.lit("countries").alias("dim"), F.col("country").alias("name"))
            .unionByName(names_of(rows, "language_have_worked_with", "language_want_to_work_with")
                         .select(F.lit("languages").alias("dim"), "name"))
            .unionByName(names_of(rows, "database_have_worked_with", "database_want_to_work_with")
                         .select(F.lit("databases").alias("dim"), "name"))
            .distinct())


def dimensions(rows: DataFrame) -> dict[str, DataFrame]:
    """The three dimensions, numbered together with one sort and one staged table."""
    numbered = dense_ids(dimension_names(rows), "name", group_col="dim")
    return {d: numbered.filter(F.col("dim") == d).select("id", "name") for d in DIMENSIONS}


def answer_tables(rows: DataFrame, dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The fact table and the bridges of complete answers, with the ids of ``dims``."""
    countries = dims["countries"]
    answers = (rows.join(countries.select(F.col("id").alias("country_id"), F.col("name").alias("country")),
                         "country", "left")
               .select(F.col("response_id").alias("id"), "years_code", "years_code_pro", "country_id",
                       "ed_level"))
    tables = {"answers": answers}
    for name, (list_col, dim, id_col) in BRIDGES.items():
        pairs = rows.select(F.col("response_id").alias("answer_id"),
                            F.explode(F.array_distinct(F.col(list_col))).alias("name"))
        tables[name] = (pairs.join(dims[dim].select(F.col("id").alias(id_col), "name"), "name", "left")
                        .select("answer_id", id_col))
    return tables


def normalize(processed: DataFrame) -> dict[str, DataFrame]:
    """The eight normalised tables from the processed table."""
    rows = complete(processed)
    dims = dimensions(rows)
    return dims | answer_tables(rows, dims)


def key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key, uniqueness and not-null violations of the normalised tables."""
    return checks.key_problems(
        [(t, "key", tables[t], ["id"]) for t in ("countries", "languages", "databases", "answers")]
        + [(t, "name", tables[t], ["name"]) for t in ("countries", "languages", "databases")]
        + [(t, "key", tables[t], ["answer_id", id_col]) for t, (_, _, id_col) in BRIDGES.items()])


def fk_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose foreign key has no parent."""
    links = {"countries": [("answers", tables["answers"], "country_id")], "languages": [], "databases": [], "answers": []}
    for t, (_, dim, id_col) in BRIDGES.items():
        links["answers"].append((t, tables[t], "answer_id"))
        links[dim].append((t, tables[t], id_col))
    return functools.reduce(DataFrame.unionByName, [checks.orphans(children, tables[t]) for t, children in links.items()])


class CheckFailed(RuntimeError):
    """A check before loading found problems; ``rows`` holds all of them, stored in ``path``."""

    def __init__(self, what: str, rows: DataFrame, path: str):
        super().__init__(f"{what}: {rows.count()} violations, stored in {path}, such as {rows.take(20)}")
        self.rows, self.path = rows, path


def check_tables(tables: dict[str, DataFrame]) -> None:
    """Fail if any check finds a violating row, after storing every such row."""
    spark = tables["answers"].sparkSession
    found = {"keys": key_violations(tables), "foreign keys": fk_orphans(tables)}
    paths = {what: work_path(spark, "survey-violations") for what in found}
    run_concurrently({what: lambda w=what: found[w].write.parquet(paths[w]) for what in found})
    for what, path in paths.items():
        rows = spark.read.schema(found[what].schema).parquet(path)
        if not rows.isEmpty():
            raise CheckFailed(what, rows, path)


def run_etl(raw: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Ingest, normalise, check, and publish every table; returns the published tables.

    The processed table is written first and read back, so all normalised tables derive from one stored
    copy (ids are the response ids, assigned once).  Every table is written once, as a new version in its
    own folder; readers see the new versions only after all checks have passed.
    """
    spark = raw.sparkSession
    with contextlib.ExitStack() as versions:
        def write(name: str, rows: DataFrame) -> DataFrame:
            path = paths[name]
            rows.write.parquet(path)
            return spark.read.schema(rows.schema).parquet(path)

        paths = {name: versions.enter_context(new_version(spark, f"{out_dir}/{name}")) for name in ("processed", *TABLE_ORDER)}
        processed = write("processed", ingest(raw).to(_parse_datatype_string(PROCESSED_SCHEMA)))
        normalized = normalize(processed)
        written = run_concurrently({name: lambda n=name: write(n, normalized[n]) for name in TABLE_ORDER})
        check_tables(written)
    return {"processed": processed, **written}


def write_tables_jdbc(tables: dict[str, DataFrame], url: str, properties: dict | None = None,
                      mode: str = "append") -> list[str]:
    """Load checked tables into a relational database, parents first (dimensions, fact, bridges)."""
    check_tables(tables)
    loaded = []
    for name in TABLE_ORDER:
        tables[name].write.jdbc(url, name, mode=mode, properties=properties or {})
        loaded.append(name)
    return loaded


# ---- queries -------------------------------------------------------------------------------

def _processed(spark: SparkSession, folder: str) -> DataFrame:
    return ingest(_responses(spark, folder))


def _tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return normalize(_processed(spark, folder))


def _stored_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The normalised tables, each computed once and stored for checks that read them several times."""
    tables = normalize(stage(_processed(spark, folder), "survey-processed"))
    return run_concurrently({name: lambda n=name: stage(tables[n], f"survey-{n}") for name in TABLE_ORDER})


def survey_ingest(spark: SparkSession, folder: str, table: str = "survey_processed") -> DataFrame:
    """Processed table, written as a catalog table with its declared schema (a rerun replaces it)."""
    from quarry.sources.files import write_catalog_table

    return write_catalog_table(_processed(spark, folder), table, _parse_datatype_string(PROCESSED_SCHEMA),
                               work_path(spark, "survey", "processed"))


def survey_rejected_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Responses dropped by ingest with the first rule that dropped them (quarantine table)."""
    return publish(rejected(_responses(spark, folder)), job_path(spark, "survey_rejected", folder))


def survey_years_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient integer years for every raw response."""
    raw = _responses(spark, folder)
    return raw.select(F.col(KEY).alias("response_id"), lenient_int("YearsCode").alias("years_code"),
                      lenient_int("YearsCodePro").alias("years_code_pro"))


def survey_snake_case_names(spark: SparkSession, folder: str) -> DataFrame:
    """Column names of the stored survey table, as its files have them, and their snake_case names."""
    columns = spark.read.parquet(table_path(folder, "survey_responses")).columns
    rows = [(i + 1, c, snake_case(c)) for i, c in enumerate(columns)]
    return spark.createDataFrame(rows, "position int, raw_name string, snake_name string")


def survey_countries(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder)["countries"]


def survey_languages(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder)["languages"]


def survey_databases(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder)["databases"]


def survey_answers(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder)["answers"]


def survey_answer_languages_have(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder)["answer_languages_have"]


def survey_answer_languages_want(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder)["answer_languages_want"]


def survey_answer_databases_have(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder)["answer_databases_have"]


def survey_answer_databases_want(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder)["answer_databases_want"]


def survey_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return key_violations(_stored_tables(spark, folder))


def survey_fk_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return fk_orphans(_stored_tables(spark, folder))


def survey_etl(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Whole job; returns (table_name, row_count) of the nine written tables."""
    out = out_dir or job_path(spark, "survey_etl", folder)
    written = run_etl(_responses(spark, folder), out)
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in written.items()]
    return checks.union_all(frames, "table_name string, row_count bigint", spark)


def survey_database_load(spark: SparkSession, folder: str, url: str | None = None,
                         properties: dict | None = None) -> DataFrame:
    """Check the normalised tables and load them parents first.

    With a JDBC ``url`` the tables are appended to that database.  Without one
    the job stops after the checks and returns the load plan: each table in
    load order with its row count.
    """
    out = job_path(spark, "survey_etl", folder)
    written = run_etl(_responses(spark, folder), out)
    tables = {k: v for k, v in written.items() if k != "processed"}
    if url:
        write_tables_jdbc(tables, url, properties)
    frames = [tables[name].agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(i + 1).alias("load_order"), F.lit(name).alias("table_name"), "row_count")
              for i, name in enumerate(TABLE_ORDER)]
    return checks.union_all(frames, "load_order int, table_name string, row_count bigint", spark)


def survey_csv_roundtrip(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the raw answers as header CSV with backslash escapes and read them back as text."""
    raw = _responses(spark, folder)
    with new_version(spark, out_dir or job_path(spark, "survey_csv", folder)) as path:
        (raw.write.option("header", True).option("quote", '"').option("escape", "\\")
         .option("escapeQuotes", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(path))
    names = raw.columns
    schema = ", ".join(f"`{c}` string" for c in names)
    back = (spark.read.schema(schema).option("header", True).option("quote", '"').option("escape", "\\")
            .option("multiLine", True).option("enforceSchema", False)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return back.select(*names)


def survey_table_preview(spark: SparkSession, folder: str, table: str = "survey_processed") -> DataFrame:
    """Any ten rows of the registered processed table through SQL."""
    survey_ingest(spark, folder, table)
    return spark.sql(f"SELECT * FROM {table} LIMIT 10")


def survey_raw_register(spark: SparkSession, folder: str, table: str = "survey_raw") -> DataFrame:
    """Register the raw CSV files under ``folder`` (searched recursively) as a catalog table.

    Columns are inferred from the files and the table points at them; running
    it again refreshes the columns.  ``source_folder`` names the folder each
    row's file sits in (such as the survey year).
    """
    from quarry.sources.files import register_csv_folder

    registered = register_csv_folder(spark, folder, table)
    return registered.withColumn("source_folder",
                                 F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)/[^/]+$", 1))


def merge_dimension(existing: DataFrame, names: DataFrame, year: int) -> DataFrame:
    """Upsert ``names`` into a (language_id, name, first_year) dimension.

    Existing names keep their id; new names get max_id+1, max_id+2, ... in byte
    order of the name.
    """
    new = names.select("name").distinct().join(existing.select("name"), "name", "left_anti")
    max_id = existing.agg(F.max("language_id")).first()[0] or 0
    numbered = dense_ids(new, "name", "_rel", start=max_id + 1)
    return existing.unionByName(numbered.select(F.col("_rel").alias("language_id"), "name",
                                                F.lit(year).cast("int").alias("first_year")))


def survey_dimension_merge(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Grow the language dimension one survey year at a time, storing it after each year.

    A rerun over the same stored answers resumes after the last finished year.
    """
    base = state_dir or job_path(spark, "language_dimension", stored_state(spark, table_path(folder, "survey_responses")))
    raw = _responses(spark, folder)
    years = [r[0] for r in raw.select("SurveyYear").distinct().orderBy("SurveyYear").collect()]
    dim = spark.createDataFrame([], "language_id int, name string, first_year int")
    for year in years:
        target = f"{base}/year={year}"
        if not path_exists(spark, f"{target}/_DONE"):
            rows = complete(ingest(raw.filter(F.col("SurveyYear") == year)))
            names = names_of(rows, "language_have_worked_with", "language_want_to_work_with")
            merge_dimension(dim, names, year).write.mode("overwrite").parquet(target)
            write_text(spark, f"{target}/_DONE", str(year))
        dim = spark.read.parquet(target)
    return dim


# ---- SQL statement of the result (DuckDB, tables registered as views under their names) -----------------------

def _lenient_int_sql(col: str) -> str:
    t = f"trim({col})"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN "
            f"try_cast((CASE WHEN starts_with({t}, '-') THEN '-' ELSE '' END) || "
            f"coalesce(nullif(regexp_extract({t}, '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END")


def _nulled(col: str) -> str:
    return f"CASE WHEN {col} IN ('NA', '') THEN NULL ELSE {col} END AS {col}"


_EIGHT = [*SCALAR_COLUMNS, *LIST_COLUMNS]

SURVEY_BASE_CTE = (
    "kept AS (SELECT ResponseId, " + ", ".join(_nulled(c) for c in _EIGHT) + " FROM survey_responses),\n"
    "ingest AS (SELECT ResponseId AS response_id, "
    + _lenient_int_sql("YearsCode") + " AS years_code, " + _lenient_int_sql("YearsCodePro") + " AS years_code_pro, "
    "Country AS country, EdLevel AS ed_level, "
    + ", ".join(f"string_split({c}, ';') AS {snake_case(c)}" for c in LIST_COLUMNS)
    + " FROM kept WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in _EIGHT)
    + " AND " + " AND ".join(f"len(string_split({c}, ';')) < {MAX_LIST_ITEMS}" for c in LIST_COLUMNS)
    + " AND EdLevel <> 'Something else'),\n"
    "rows_ AS (SELECT * FROM ingest WHERE years_code IS NOT NULL AND years_code_pro IS NOT NULL),\n"
    "countries AS (SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS id, name "
    "FROM (SELECT DISTINCT country AS name FROM rows_)),\n"
    "languages AS (SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS id, name FROM "
    "(SELECT DISTINCT unnest(list_concat(language_have_worked_with, language_want_to_work_with)) AS name "
    "FROM rows_) WHERE name IS NOT NULL),\n"
    "databases AS (SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS id, name FROM "
    "(SELECT DISTINCT unnest(list_concat(database_have_worked_with, database_want_to_work_with)) AS name "
    "FROM rows_) WHERE name IS NOT NULL),\n"
    "answers AS (SELECT r.response_id AS id, r.years_code, r.years_code_pro, c.id AS country_id, r.ed_level "
    "FROM rows_ r LEFT JOIN countries c ON r.country = c.name),\n"
    + ",\n".join(
        f"{name} AS (SELECT DISTINCT r.response_id AS answer_id, d.id AS {id_col} FROM "
        f"(SELECT response_id, unnest({list_col}) AS name FROM rows_) r LEFT JOIN {dim} d ON r.name = d.name)"
        for name, (list_col, dim, id_col) in BRIDGES.items())
)

SURVEY_INGEST_SQL = "WITH " + SURVEY_BASE_CTE + "\nSELECT * FROM ingest"
SURVEY_COUNTRIES_SQL = "WITH " + SURVEY_BASE_CTE + "\nSELECT * FROM countries"
SURVEY_LANGUAGES_SQL = "WITH " + SURVEY_BASE_CTE + "\nSELECT * FROM languages"
SURVEY_DATABASES_SQL = "WITH " + SURVEY_BASE_CTE + "\nSELECT * FROM databases"
SURVEY_ANSWERS_SQL = "WITH " + SURVEY_BASE_CTE + "\nSELECT * FROM answers"
ANSWER_LANGUAGES_HAVE_SQL = "WITH " + SURVEY_BASE_CTE + "\nSELECT * FROM answer_languages_have"
ANSWER_LANGUAGES_WANT_SQL = "WITH " + SURVEY_BASE_CTE + "\nSELECT * FROM answer_languages_want"
ANSWER_DATABASES_HAVE_SQL = "WITH " + SURVEY_BASE_CTE + "\nSELECT * FROM answer_databases_have"
ANSWER_DATABASES_WANT_SQL = "WITH " + SURVEY_BASE_CTE + "\nSELECT * FROM answer_databases_want"

SURVEY_ETL_SQL = "WITH " + SURVEY_BASE_CTE + "\n" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {src}"
    for t, src in [("processed", "ingest"), ("countries", "countries"), ("languages", "languages"),
                   ("databases", "databases"), ("answers", "answers"), *[(b, b) for b in BRIDGES]])

SURVEY_YEAR_LOAD_SQL = (
    "WITH " + SURVEY_BASE_CTE + ",\n"
    "years AS (SELECT DISTINCT CAST(SurveyYear AS INTEGER) AS survey_year FROM survey_responses),\n"
    "dated AS (SELECT r.*, CAST(s.SurveyYear AS INTEGER) AS survey_year FROM rows_ r JOIN survey_responses s ON r.response_id = s.ResponseId),\n"
    "firsts AS (\n" + "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, min(survey_year) AS survey_year FROM (SELECT survey_year, {names} AS name FROM dated) GROUP BY name"
        for t, names in [("countries", "country"),
                         ("languages", "unnest(list_concat(language_have_worked_with, language_want_to_work_with))"),
                         ("databases", "unnest(list_concat(database_have_worked_with, database_want_to_work_with))")])
    + "\nUNION ALL SELECT 'answers', survey_year FROM dated\nUNION ALL " + "\nUNION ALL ".join(
        f"SELECT '{b}', d.survey_year FROM {b} x JOIN dated d ON x.answer_id = d.response_id" for b in BRIDGES) + "),\n"
    "names AS (SELECT unnest([" + ", ".join(f"'{t}'" for t in TABLE_ORDER) + "]) AS table_name),\n"
    "added AS (SELECT y.survey_year, n.table_name, count(f.table_name) AS rows_added FROM years y CROSS JOIN names n "
    "LEFT JOIN firsts f ON f.table_name = n.table_name AND f.survey_year = y.survey_year GROUP BY 1, 2)\n"
    "SELECT *, CAST(sum(rows_added) OVER (PARTITION BY table_name ORDER BY survey_year) AS BIGINT) AS total_rows FROM added")

SURVEY_YEARS_CAST_SQL = ("SELECT ResponseId AS response_id, " + _lenient_int_sql("YearsCode") + " AS years_code, "
                         + _lenient_int_sql("YearsCodePro") + " AS years_code_pro FROM survey_responses")

SURVEY_REJECTED_SQL = (
    "WITH kept AS (SELECT ResponseId, " + ", ".join(_nulled(c) for c in _EIGHT) + " FROM survey_responses)\n"
    "SELECT response_id, reason FROM (SELECT ResponseId AS response_id, CASE "
    "WHEN " + " OR ".join(f"{c} IS NULL" for c in _EIGHT) + " THEN 'missing' "
    "WHEN " + " OR ".join(f"len(string_split({c}, ';')) >= {MAX_LIST_ITEMS}" for c in LIST_COLUMNS)
    + " THEN 'too_many_items' WHEN EdLevel = 'Something else' THEN 'excluded_ed_level' END AS reason FROM kept) "
    "WHERE reason IS NOT NULL")

SURVEY_FK_ORPHANS_SQL = "WITH " + SURVEY_BASE_CTE + "\n" + "\nUNION ALL ".join(
    [("SELECT 'answers' AS child_table, 'country_id' AS child_column, CAST(country_id AS BIGINT) AS key_value "
      "FROM answers WHERE country_id IS NOT NULL AND country_id NOT IN (SELECT id FROM countries)")]
    + [f"SELECT '{b}', 'answer_id', answer_id FROM {b} WHERE answer_id NOT IN (SELECT id FROM answers)"
       for b in BRIDGES]
    + [f"SELECT '{b}', '{id_col}', CAST({id_col} AS BIGINT) FROM {b} WHERE {id_col} IS NOT NULL "
       f"AND {id_col} NOT IN (SELECT id FROM {dim})" for b, (_, dim, id_col) in BRIDGES.items()])

SURVEY_DIMENSION_MERGE_SQL = (
    "WITH " + SURVEY_BASE_CTE.replace(
        "ingest AS (SELECT ResponseId AS response_id, ",
        "ingest AS (SELECT ResponseId AS response_id, SurveyYear AS survey_year, ").replace(
        "kept AS (SELECT ResponseId, ", "kept AS (SELECT ResponseId, SurveyYear, ") + ",\n"
    "firsts AS (SELECT name, min(survey_year) AS first_year FROM (SELECT survey_year, "
    "unnest(list_concat(language_have_worked_with, language_want_to_work_with)) AS name FROM rows_) "
    "GROUP BY name)\n"
    "SELECT CAST(row_number() OVER (ORDER BY first_year, name) AS INTEGER) AS language_id, name, "
    "CAST(first_year AS INTEGER) AS first_year FROM firsts")

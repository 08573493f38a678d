"""Loading survey years into stored tables, one year after the other.

The eight normalised tables grow by what each year adds: its answers and their bridge rows, and the names
that earlier years did not have.  An id once given never changes.  All tables of a year become visible
with one commit (``quarry.sinks.snapshots``), after key, uniqueness, not-null and foreign-key checks of the
tables as they will be, so a stop between two tables leaves the year before current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.numbering import dense_ids
from quarry.plans.survey import DIMENSIONS, TABLE_ORDER, answer_tables, check_tables, complete, dimension_names, ingest
from quarry.session import job_path, run_concurrently
from quarry.sinks import snapshots
from quarry.sinks.tables import stage, stored_state
from quarry.sources.tables import read_table, table_path

BRIDGE_SCHEMA = "answer_id bigint, {} int"
SCHEMAS = {
    **{name: "id int, name string" for name in DIMENSIONS},
    "answers": "id bigint, years_code int, years_code_pro int, country_id int, ed_level string",
    "answer_languages_have": BRIDGE_SCHEMA.format("language_id"), "answer_languages_want": BRIDGE_SCHEMA.format("language_id"),
    "answer_databases_have": BRIDGE_SCHEMA.format("database_id"), "answer_databases_want": BRIDGE_SCHEMA.format("database_id"),
}


def stored_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The normalised tables after the last loaded year."""
    tables = snapshots.current(spark, base).get("tables", {})
    return {name: snapshots.read_folders(spark, tables.get(name, []), SCHEMAS[name]) for name in TABLE_ORDER}


def _new_names(rows: DataFrame, stored: dict[str, DataFrame], totals: dict[str, int]) -> dict[str, DataFrame]:
    """Names that are not stored yet, numbered after the stored ones in byte order."""
    known = [stored[name].select(F.lit(name).alias("dim"), "name") for name in DIMENSIONS]
    new = dimension_names(rows).join(known[0].unionByName(known[1]).unionByName(known[2]), ["dim", "name"], "left_anti")
    numbered = stage(dense_ids(new, "name", group_col="dim"), "new-names")
    # Ids are dense, so the highest stored id is the number of stored names.
    return {name: numbered.filter(F.col("dim") == name).select((F.col("id") + F.lit(totals.get(name, 0))).cast("int").alias("id"), "name")
            for name in DIMENSIONS}


def load_year(spark: SparkSession, base: str, year: int, raw: DataFrame) -> None:
    """Add one year's raw answers to the tables stored at ``base``; a year that is stored already changes nothing."""
    snapshot = snapshots.current(spark, base)
    added = snapshot.get("added", {})
    if str(year) in added:
        return
    totals = {name: sum(rows[name] for rows in added.values()) for name in TABLE_ORDER}
    rows = stage(complete(ingest(raw)), "survey-year")
    stored = stored_tables(spark, base)
    new = _new_names(rows, stored, totals)
    after = {name: stored[name].unionByName(new[name]) for name in DIMENSIONS}
    tables = new | answer_tables(rows, after)
    folders = {name: snapshots.new_folder(base) for name in TABLE_ORDER}
    run_concurrently({name: lambda n=name: tables[n].write.parquet(folders[n]) for name in TABLE_ORDER})
    lists = {name: [*snapshot.get("tables", {}).get(name, []), folders[name]] for name in TABLE_ORDER}
    check_tables({name: snapshots.read_folders(spark, lists[name], SCHEMAS[name]) for name in TABLE_ORDER})
    counts = {name: spark.read.parquet(folders[name]).count() for name in TABLE_ORDER}
    snapshots.commit(spark, base, {"tables": lists, "added": added | {str(year): counts}})


def survey_year_load(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Load every survey year in turn and report what each added to each table.

    Only years that ``state_dir`` does not hold are loaded; by default it is the job's lasting folder for the
    stored answers as they are now.
    """
    base = state_dir or job_path(spark, "survey_year_load", stored_state(spark, table_path(folder, "survey_responses")))
    raw = read_table(spark, folder, "survey_responses")
    for (year,) in raw.select("SurveyYear").distinct().orderBy("SurveyYear").collect():
        load_year(spark, base, year, raw.filter(F.col("SurveyYear") == year))
    report, totals = [], dict.fromkeys(TABLE_ORDER, 0)
    for year, counts in snapshots.current(spark, base).get("added", {}).items():
        for name in TABLE_ORDER:
            totals[name] += counts[name]
            report.append((int(year), name, counts[name], totals[name]))
    return spark.createDataFrame(report, "survey_year int, table_name string, rows_added bigint, total_rows bigint")

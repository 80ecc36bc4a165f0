"""End-to-end jobs: landing raw uploads, per-file and backfill runs of the
air quality transform, and publishing per-country, combined and CSV outputs.

Each query takes ``(spark, data_dir)``, runs the job against tables and
folders it creates under the session's shared checkpoint folder, and
returns what a user would read back from the published tables.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators import transform as tf
from airshed.session import computed_once, stored, work_folder
from airshed.sinks import tables as sinks
from airshed.sinks.run_table import RunTable
from airshed.sources import tables
from airshed.sources.countries import clean_country_codes
from airshed.operators.uploads import current_uploads
from airshed.sources.inferred import field_report, infer_table
from airshed.sources.ndjson import MEASUREMENT_FIELDS, SHARED_FIELDS, parse_lines, read_ndjson_lines
from airshed.streaming.ingest import process_files
from airshed.plans.sqlparse import PARSED_LINES_SQL
from airshed.plans.sqltext import AQI_SQL, EPOCH_SQL, KEPT_POLLUTANTS_SQL, pm10_sql, pm25_sql

PARSED_COLUMNS = ("file_name", "line_no", *MEASUREMENT_FIELDS)
ADDED_COLUMNS = ("timestamp_field", "date_unix", "rolling_avg", "pm25_aqi", "pm10_aqi")
OUTPUT_COLUMNS = (*tables.READINGS_COLUMNS, *ADDED_COLUMNS)
FILE_OUTPUT_COLUMNS = (*PARSED_COLUMNS, *ADDED_COLUMNS)
# Of landed readings and of uploaded lines; each lacks some of them.
SHARED_TABLE_COLUMNS = ("reading_id", "file_name", "line_no", "received_at", *MEASUREMENT_FIELDS, *ADDED_COLUMNS)


def new_database(spark: SparkSession, folder: str) -> str:
    """A new catalog database stored under ``folder``."""
    name = f"airshed_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{folder}/db'")
    return name


# ---------------------------------------------------------------- raw uploads

def parsed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank uploaded line, parsed with the fixed measurement schema."""
    return parse_lines(tables.upload_lines(spark, data_dir))


def scan_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse one uploaded file: the one with the most lines (ties: smallest name).

    The file is chosen inside the plan (an aggregate and a one-row limit,
    joined back), so no file name travels through the driver.
    """
    lines = tables.upload_lines(spark, data_dir)
    counts = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("_n"))
    chosen = counts.orderBy(F.col("_n").desc(), F.col("file_name").asc()).limit(1).select("file_name")
    return parse_lines(lines.join(chosen, "file_name", "left_semi"))


def scan_ndjson_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all uploaded files as one table with the union of their fields."""
    return parsed_uploads(spark, data_dir)


def land_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the parsed upload lines to a catalog table and read it back."""
    folder = work_folder(spark, "raw")
    db = new_database(spark, folder)
    parsed = parsed_uploads(spark, data_dir)
    table = f"{db}.raw_measurements"
    parsed.write.format("parquet").option("path", f"{folder}/raw_measurements").saveAsTable(table)
    return spark.table(table)


def land_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all uploaded lines as one typed table without a field list; report its columns."""
    folder = work_folder(spark, "inferred")
    table = f"{new_database(spark, folder)}.inferred"
    rows, schema = infer_table(tables.upload_lines(spark, data_dir))
    rows.write.format("parquet").option("path", f"{folder}/inferred").saveAsTable(table)
    return field_report(spark.table(table), schema)


# ------------------------------------------------------------ per-file runs

def transform_all_files(parsed: DataFrame) -> DataFrame:
    """The air quality transform over all files together (means span files)."""
    return tf.aqi_transform(parsed.select(*PARSED_COLUMNS))


def run_files(lines: DataFrame, table: str, path: str) -> None:
    """Process uploaded files, each alone, into the combined table.

    Rows of a file already in the table are replaced, so running a file again
    adds nothing.  ``lines`` may hold one file (an upload trigger) or many.
    """
    process_files(lines, table, path)


def aqi_on_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every uploaded file alone, run one of them again, and read the table back."""
    folder = work_folder(spark, "on-upload")
    db = new_database(spark, folder)
    table, path = f"{db}.aqi_by_file", f"{folder}/aqi_by_file"
    lines = tables.upload_lines(spark, data_dir)
    run_files(lines, table, path)
    first = lines.select("file_name").orderBy("file_name").limit(1)
    run_files(lines.join(first, "file_name", "left_semi"), table, path)
    return sinks.read_in_order(spark, table, FILE_OUTPUT_COLUMNS)


def upsert_combined_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all files, process them all again, and read the merged table back."""
    folder = work_folder(spark, "upsert")
    db = new_database(spark, folder)
    table, path = f"{db}.aqi_by_file", f"{folder}/aqi_by_file"
    lines = tables.upload_lines(spark, data_dir)
    run_files(lines, table, path)
    run_files(lines, table, path)
    return sinks.read_in_order(spark, table, FILE_OUTPUT_COLUMNS)


def append_upload_runs(table: RunTable, lines: DataFrame, names: list[str]) -> None:
    """One run for each uploaded file of ``lines``: its rows, transformed alone, in a table that others fill too.

    The parsed lines are stored, since Spark doesn't find persisted rows again
    when several jobs persist theirs at the same time: each then parsed its lines twice.
    """
    parsed = stored(parse_lines(lines).select(*PARSED_COLUMNS), "parsed-lines")
    rows = tf.aqi_transform(parsed, keys=("file_name", "city", "parameter"))
    table.append_each(rows, F.concat(F.lit("upload "), "file_name"), [f"upload {name}" for name in names])


def fill_table(table: RunTable, lines: DataFrame, landed: DataFrame | None = None, writers: int = 4) -> None:
    """Run the backfill of ``landed`` readings, if any, and one run for each upload, in several jobs at once."""
    writer = F.pmod(F.xxhash64("file_name"), F.lit(writers))
    names: dict[int, list[str]] = {}
    for r in lines.select("file_name", writer.alias("writer")).distinct().collect():
        names.setdefault(r.writer, []).append(r.file_name)
    with ThreadPoolExecutor(writers + 1) as pool:  # the backfill holds up no upload
        runs = [] if landed is None else [pool.submit(table.append, tf.aqi_transform(landed), "backfill")]
        runs += [pool.submit(append_upload_runs, table, lines.where(writer == w), own) for w, own in names.items()]
        for run in runs:
            run.result()


def compact_combined_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every upload as a run of its own, compact the table, and count its files before and after."""
    table = RunTable(spark, f"{work_folder(spark, 'compacted')}/aqi_combined")
    fill_table(table, tables.upload_lines(spark, data_dir))
    before = table.files().select("country", "rows", F.col("files").alias("files_before"))
    table.compact()
    after = table.files().select(F.col("country").alias("c"), F.col("files").alias("files_after"))
    return before.join(after, F.col("country").eqNullSafe(F.col("c"))).drop("c")


def shared_combined_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Let the backfill of landed readings and the runs of all uploads fill one table at once; read it back."""
    table = RunTable(spark, f"{work_folder(spark, 'shared')}/aqi_combined", options={"compression": "zstd"})
    fill_table(table, tables.upload_lines(spark, data_dir), tables.readings(spark, data_dir))
    return table.read().select(*SHARED_TABLE_COLUMNS)


def append_uploads(lines: DataFrame, sink: str | None, fmt: str = "parquet",
                   options: dict[str, str] | None = None) -> None:
    """Transform each file of ``(file_path, line_no, line)`` alone and append the rows to a sink.

    ``fmt`` and ``options`` go to Spark's writer as they are, so any connector
    serves; no catalog table is needed, and one that takes no path gets no
    ``sink``.  Fields that nobody listed arrive in ``other_fields``.
    """
    parsed = parse_lines(lines, ("file_path", "line_no"), keep_others=True)
    # Parsing costs far more than all the rest, and the means and the rows that they are joined to both need it.
    with computed_once(parsed.select("file_path", "line_no", *SHARED_FIELDS, "other_fields")) as measurements:
        rows = tf.aqi_transform(measurements, keys=("file_path", "city", "parameter"))
        writer = rows.select("file_path", "line_no", *SHARED_FIELDS, *ADDED_COLUMNS, "other_fields").write
        writer.format(fmt).options(**(options or {})).mode("append").save(sink)


def load_path(spark: SparkSession, path: str, sink: str | None, fmt: str = "parquet",
              options: dict[str, str] | None = None) -> None:
    """``append_uploads`` for the file or files at one path."""
    lines = read_ndjson_lines(spark, path).withColumnRenamed("file_name", "file_path")
    append_uploads(lines, sink, fmt, options)


def load_uploaded_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current version of every uploaded file and read the sink back.

    Each file is a set of series of its own, so one job for all of them gives
    the rows of one run per path.
    """
    current = current_uploads(tables.uploads(spark, data_dir)).select(
        F.concat(F.lit("gs://"), "bucket", F.lit("/"), "name").alias("file_path"), F.col("name").alias("file_name"))
    sink = f"{work_folder(spark, 'loaded')}/aqi"
    append_uploads(tables.upload_lines(spark, data_dir).join(current, "file_name"), sink, options={"compression": "zstd"})
    return spark.read.parquet(sink)


def backfill(lines: DataFrame, folder: str, database: str) -> list[str]:
    """Rebuild the per-country tables and the combined table from raw lines.

    ``lines`` holds ``(file_name, line_no, line)`` of every file to load (for
    example from ``read_ndjson_lines``).  The lines are parsed once into the
    landed raw table ``<database>.raw_measurements``; the transform runs once
    over it, so 24-hour means span files; its rows are staged partitioned by
    country under ``folder``; the country tables ``<database>.<country>_rolling_avg``
    (at ``<folder>/rolling_avg_<country>``) are replaced from the staged copy,
    and all countries are appended to ``<database>.aqi_combined`` in one
    write.  Returns the country table names.
    """
    spark = lines.sparkSession
    raw = f"{database}.raw_measurements"
    (parse_lines(lines).write.format("parquet").mode("overwrite")
     .option("path", f"{folder}/raw_measurements").saveAsTable(raw))
    result = transform_all_files(spark.table(raw))
    staging = f"{folder}/staging"
    names = sinks.write_country_tables(result, folder, database=database, staging=staging)
    staged = spark.read.schema(result.schema).parquet(staging).select(*result.columns)
    sinks.append_combined_table(staged, f"{database}.aqi_combined", f"{folder}/aqi_combined")
    return names


def aqi_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild per-country and combined tables from all uploaded files read
    together, and return the three country tables read back."""
    folder = work_folder(spark, "backfill")
    db = new_database(spark, folder)
    names = backfill(tables.upload_lines(spark, data_dir), folder, db)
    out = None
    for n in names:
        t = sinks.read_in_order(spark, n, FILE_OUTPUT_COLUMNS)
        out = t if out is None else out.unionByName(t)
    return out


# ------------------------------------------------------ published outputs

def write_country_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the GB, NL and FR tables twice and read all three back, tagged by table."""
    folder = work_folder(spark, "country-tables")
    db = new_database(spark, folder)
    result = stored(tf.aqi_transform(tables.readings(spark, data_dir)), "country-rows")
    staging = f"{folder}/staging"
    for _ in range(2):
        names = sinks.write_country_tables(result, folder, database=db, staging=staging)
    out = None
    for n in names:
        t = spark.table(n).select(F.lit(n.split(".")[-1].lower()).alias("table_name"),
                                  *OUTPUT_COLUMNS)
        out = t if out is None else out.unionByName(t)
    return out


def sql_country_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``SELECT *`` from the France table, written as ``FR_rolling_avg``."""
    folder = work_folder(spark, "country-sql")
    db = new_database(spark, folder)
    result = tf.aqi_transform(tables.readings(spark, data_dir))
    sinks.write_country_tables(result, folder, database=db, staging=f"{folder}/staging")
    return spark.sql(f"SELECT * FROM {db}.fr_rolling_avg")


def overwrite_merge_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table of (reading_id, file_name, location), overwrite it with
    (reading_id, city, country), and read it back."""
    folder = work_folder(spark, "merge-schema")
    db = new_database(spark, folder)
    table, path = f"{db}.merged", f"{folder}/merged"
    r = tables.readings(spark, data_dir)
    sinks.overwrite_merge_schema(r.select("reading_id", "file_name", "location"), table, path)
    sinks.overwrite_merge_schema(r.select("reading_id", "city", "country"), table, path)
    return spark.table(table)


def append_combined_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the transform's rows twice to an empty combined table and read it back."""
    folder = work_folder(spark, "combined")
    db = new_database(spark, folder)
    table, path = f"{db}.aqi_combined", f"{folder}/aqi_combined"
    options = {"compression": "zstd"}
    sinks.append_combined_table(tf.aqi_transform(tables.readings(spark, data_dir)), table, path, options=options)
    # The rows are in the table now, so the second append neither computes them again nor needs a copy of its own.
    sinks.append_combined_table(sinks.read_in_order(spark, table, OUTPUT_COLUMNS), table, path, options=options)
    return sinks.read_in_order(spark, table, OUTPUT_COLUMNS)


def sql_combined_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``SELECT *`` from the combined table after one append."""
    folder = work_folder(spark, "combined-sql")
    db = new_database(spark, folder)
    table, path = f"{db}.aqi_combined", f"{folder}/aqi_combined"
    sinks.append_combined_table(tf.aqi_transform(tables.readings(spark, data_dir)), table, path)
    return spark.sql(f"SELECT {', '.join(OUTPUT_COLUMNS)} FROM {table}")


FLAT_CSV_SCHEMA = (
    "reading_id bigint, file_name string, received_at timestamp, location string, city string, "
    "country string, parameter string, value double, unit string, date_utc string, "
    "date_local string, coordinates_latitude double, coordinates_longitude double, "
    "averaging_period_value double, averaging_period_unit string, source_name string, "
    "source_type string, mobile boolean, attribution string, timestamp_field string, "
    "date_unix bigint, rolling_avg double, pm25_aqi double, pm10_aqi double"
)


def export_flat_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the transform's rows as flat CSV and read the files back."""
    folder = work_folder(spark, "csv")
    sinks.export_flat_csv(tf.aqi_transform(tables.readings(spark, data_dir)), f"{folder}/csv")
    return sinks.read_flat_csv(spark, f"{folder}/csv", FLAT_CSV_SCHEMA)


def scan_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country list with surrounding white space removed."""
    return clean_country_codes(tables.countries(spark, data_dir))


# ------------------------------------------------------------ reference SQL

_PARSED_KEPT = f"SELECT * FROM ({PARSED_LINES_SQL}) p WHERE {KEPT_POLLUTANTS_SQL}"
_FILE_COLS = ", ".join(f'"{c}"' if c == "date" else c for c in FILE_OUTPUT_COLUMNS)


def _lines_transform_sql(series: str) -> str:
    return f"""
SELECT {_FILE_COLS} FROM (
  SELECT *, CASE WHEN parameter = 'pm25' THEN {pm25_sql('rolling_avg')} END AS pm25_aqi,
            CASE WHEN parameter = 'pm10' THEN {pm10_sql('rolling_avg')} END AS pm10_aqi
  FROM (SELECT *, round(avg(value) OVER (PARTITION BY {series} ORDER BY date_unix
                  RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW), 9) AS rolling_avg
        FROM (SELECT *, struct_extract("date", 'utc') AS timestamp_field, {EPOCH_SQL} AS date_unix
              FROM ({_PARSED_KEPT}) k) t) w) a
WHERE country IN ('GB', 'NL', 'FR')
"""


# Every file alone: the file name is part of each series.
AQI_ON_UPLOAD_SQL = _lines_transform_sql("file_name, city, parameter")
UPSERT_COMBINED_BY_FILE_SQL = AQI_ON_UPLOAD_SQL
# All files together: series span files.
AQI_BACKFILL_SQL = _lines_transform_sql("city, parameter")

SCAN_NDJSON_FILES_SQL = PARSED_LINES_SQL
LAND_RAW_TABLE_SQL = PARSED_LINES_SQL
SCAN_NDJSON_SQL = f"""
SELECT * FROM ({PARSED_LINES_SQL}) p WHERE file_name = (
  SELECT file_name FROM upload_lines GROUP BY file_name ORDER BY count(*) DESC, file_name LIMIT 1)
"""

_OUT = ", ".join(f'"{c}"' if c == "date" else c for c in OUTPUT_COLUMNS)
COMPACT_COMBINED_TABLE_SQL = f"""
SELECT country, count(*) AS rows, count(DISTINCT file_name) AS files_before, CAST(1 AS BIGINT) AS files_after
FROM ({AQI_ON_UPLOAD_SQL}) a GROUP BY country
"""  # one data file an upload and country, as long as the result fits one file
_SHARED = ", ".join(f'"{c}"' if c == "date" else c for c in SHARED_TABLE_COLUMNS)
SHARED_COMBINED_TABLE_SQL = f"""
SELECT {_SHARED} FROM (SELECT * FROM ({AQI_SQL}) a UNION ALL BY NAME SELECT * FROM ({AQI_ON_UPLOAD_SQL}) b) t
"""
WRITE_COUNTRY_TABLES_SQL = (f"SELECT lower(country) || '_rolling_avg' AS table_name, {_OUT} "
                            f"FROM ({AQI_SQL}) a")
SQL_COUNTRY_TABLE_SQL = f"SELECT {_OUT} FROM ({AQI_SQL}) a WHERE country = 'FR'"
SQL_COMBINED_TABLE_SQL = f"SELECT {_OUT} FROM ({AQI_SQL}) a"
APPEND_COMBINED_TABLE_SQL = (f"SELECT {_OUT} FROM ({AQI_SQL}) a UNION ALL "
                             f"SELECT {_OUT} FROM ({AQI_SQL}) b")
OVERWRITE_MERGE_SCHEMA_SQL = ("SELECT reading_id, CAST(NULL AS VARCHAR) AS file_name, "
                              "CAST(NULL AS VARCHAR) AS location, city, country FROM readings")
SCAN_COUNTRY_CODES_SQL = ("SELECT regexp_replace(country_code, '^\\s+|\\s+$', '', 'g') AS country_code, "
                          "regexp_replace(country_name, '^\\s+|\\s+$', '', 'g') AS country_name FROM countries")

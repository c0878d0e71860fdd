"""Jobs over the raw landing files: typed ingest with quarantine, CSV tables, words, unions, configured ETL."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import transforms
from tidewater.session import prepare, run_folder
from tidewater.sinks.tables import append_new, declare_csv_table, insert_into
from tidewater.sources import landing
from tidewater.sources.tables import read_table, table_path


def _lines(spark: SparkSession, tables: str, prefix: str) -> DataFrame:
    return landing.lines_under(read_table(prepare(spark), tables, "landing_lines"), prefix)


def ingest_click_lines(spark: SparkSession, lines: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Parse click lines, append valid rows to ``table`` and invalid ones to ``quarantine``.

    Both appends skip ``(file_name, line_no)`` already present, so rerunning
    over the same files adds nothing. Returns the table as it now stands.
    """
    parsed = landing.parse_click_lines(lines)
    append_new(spark, parsed.valid, table, ["file_name", "line_no"])
    append_new(spark, parsed.rejected, quarantine, ["file_name", "line_no"])
    return spark.read.parquet(table)


def click_csv_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Valid click lines of the landing files as a typed click table; bad lines go to quarantine."""
    run = run_folder(spark, "click_csv_ingest")
    lines = _lines(spark, tables, landing.CLICKS_PREFIX)
    return ingest_click_lines(spark, lines, f"{run}/clicks", f"{run}/quarantine")


_CLICK_PARTS = """
WITH s AS (SELECT file_name, line_no, line, string_split(line, ',') AS p FROM landing_lines
           WHERE starts_with(file_name, 'clicks/')),
t AS (SELECT file_name, line_no, line, len(p) AS n,
             [regexp_replace(x, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') for x in p] AS q FROM s),
u AS (SELECT file_name, line_no, line, n,
             [CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                   THEN x[2:length(x) - 1] ELSE x END for x in q] AS f FROM t)
"""

CLICK_CSV_INGEST_SQL = _CLICK_PARTS + """
SELECT file_name, line_no, f[1] AS user_name, f[2] AS url, TRY_CAST(f[3] AS BIGINT) AS ts FROM u
WHERE line <> '' AND n = 3 AND f[1] <> '' AND f[2] <> '' AND regexp_full_match(f[3], '[+-]?[0-9]+')
  AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
"""


def load_sensor_lines(spark: SparkSession, lines: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Parse sensor lines, append valid readings to ``table`` and the rest to ``quarantine``."""
    parsed = landing.parse_sensor_lines(lines)
    append_new(spark, parsed.valid, table, ["file_name", "line_no"])
    append_new(spark, parsed.rejected, quarantine, ["file_name", "line_no"])
    return spark.read.parquet(table)


def sensor_file_load(spark: SparkSession, tables: str) -> DataFrame:
    """Valid sensor lines of the landing files as typed readings; bad lines go to quarantine."""
    run = run_folder(spark, "sensor_file_load")
    lines = _lines(spark, tables, landing.SENSORS_PREFIX)
    return load_sensor_lines(spark, lines, f"{run}/readings", f"{run}/quarantine")


def click_csv_filter_insert(spark: SparkSession, tables: str, user: str = "marlow") -> DataFrame:
    """One user's valid click lines inserted as (user_name, url) into a declared CSV table, read back."""
    run = run_folder(spark, "click_csv_filter_insert")
    valid = landing.parse_click_lines(_lines(spark, tables, landing.CLICKS_PREFIX)).valid
    table = f"user_clicks_csv_{run[-12:]}"  # unique to the run, so no other table is touched
    declare_csv_table(spark, table, "user_name STRING, url STRING", f"{run}/table")
    insert_into(valid.where(F.col("user_name") == user).select("user_name", "url"), table)
    return spark.table(table)


CLICK_CSV_FILTER_INSERT_SQL = f"""
SELECT user_name, url FROM ({CLICK_CSV_INGEST_SQL}) WHERE user_name = 'marlow'
"""


def landing_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of every token in the word files, split on single spaces."""
    return transforms.word_counts(_lines(spark, tables, landing.WORDS_PREFIX))


_WORD_TOKENS = """
WITH s AS (SELECT file_name, line_no, line, string_split(line, ' ') AS p FROM landing_lines
           WHERE starts_with(file_name, 'words/')),
k AS (SELECT *, coalesce(list_max([CASE WHEN x <> '' THEN i END for x, i in p]), 0) AS last FROM s),
t AS (SELECT file_name, line_no, CASE WHEN line = '' THEN [''] ELSE p[1:last] END AS toks FROM k)
"""

LANDING_WORD_COUNT_SQL = _WORD_TOKENS + """
SELECT w AS word, count(*) AS cnt FROM (SELECT unnest(toks) AS w FROM t) GROUP BY w
"""


def line_lengths(spark: SparkSession, tables: str) -> DataFrame:
    """Length in code points of every word-file line."""
    return transforms.line_lengths(_lines(spark, tables, landing.WORDS_PREFIX))


LINE_LENGTHS_SQL = """
SELECT file_name, line_no, CAST(length(line) AS INTEGER) AS length FROM landing_lines
WHERE starts_with(file_name, 'words/')
"""


def union_click_sources(table_clicks: DataFrame, file_clicks: DataFrame) -> DataFrame:
    cols = ["user_name", "url", "ts"]
    return (table_clicks.select(F.lit("table").alias("source"), *cols)
            .unionByName(file_clicks.select(F.lit("file").alias("source"), *cols)))


def click_union_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Clicks of the click table and of the landing files as one stream, duplicates kept."""
    files = landing.parse_click_lines(_lines(spark, tables, landing.CLICKS_PREFIX)).valid
    return union_click_sources(read_table(spark, tables, "page_clicks"), files)


CLICK_UNION_SOURCES_SQL = f"""
SELECT 'table' AS source, user_name, url, ts FROM page_clicks
UNION ALL SELECT 'file', user_name, url, ts FROM ({CLICK_CSV_INGEST_SQL})
"""


def run_configured_job(spark: SparkSession, config: dict[str, Any]) -> DataFrame:
    """Run an ETL job described by a configuration.

    ``config`` has ``sources`` (non-empty: each ``{"format", "path", "schema"?,
    "where"?, "select"?}``), ``transforms`` (non-empty: each ``{"where": expr}``
    or ``{"select": [expr, ...]}``) and optional ``sinks`` (each ``{"format",
    "path", "mode"?, "partition_by"?}``). Sources are unioned by column name.
    Expressions are Spark SQL, parsed by Spark. Returns the transformed rows.
    """
    sources, steps = config.get("sources") or [], config.get("transforms") or []
    if not sources:
        raise ValueError("a job needs at least one source")
    if not steps:
        raise ValueError("a job needs at least one transform")
    frames = []
    for src in sources:
        reader = spark.read.format(src["format"])
        if src.get("schema"):
            reader = reader.schema(src["schema"])
        df = reader.load(src["path"])
        if src.get("where"):
            df = df.where(src["where"])
        if src.get("select"):
            df = df.selectExpr(*src["select"])
        frames.append(df)
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    for step in steps:
        if "where" in step:
            out = out.where(step["where"])
        elif "select" in step:
            out = out.selectExpr(*step["select"])
        else:
            raise ValueError(f"unknown transform {step!r}")
    for sink in config.get("sinks") or []:
        writer = out.write.format(sink["format"]).mode(sink.get("mode", "append"))
        if sink.get("partition_by"):
            writer = writer.partitionBy(*sink["partition_by"])
        writer.save(sink["path"])
    return out


def sensor_lines_job_config(tables: str, output: str | None = None) -> dict[str, Any]:
    """A configured job: sensor lines from the landing files and the topic, parsed to readings."""
    parse = ["source", "line", "split(line, ',') AS f"]
    cfg: dict[str, Any] = {
        "sources": [
            {"format": "parquet", "path": table_path(tables, "landing_lines"),
             "where": "startswith(file_name, 'sensors/')", "select": ["'file' AS source", "line"]},
            {"format": "parquet", "path": table_path(tables, "sensor_messages"),
             "select": ["'topic' AS source", "msg_value AS line"]},
        ],
        "transforms": [
            {"select": parse},
            {"where": "size(f) = 3 AND try_cast(f[1] AS BIGINT) IS NOT NULL "
                      "AND f[2] RLIKE '^[+-]?[0-9]+(\\\\.[0-9]+)?$'"},
            {"select": ["source", "f[0] AS sensor_id", "CAST(f[1] AS BIGINT) AS ts",
                        "CAST(f[2] AS DOUBLE) AS temperature"]},
        ],
    }
    if output:
        cfg["sinks"] = [{"format": "parquet", "path": output, "mode": "overwrite"}]
    return cfg


def config_etl_job(spark: SparkSession, tables: str) -> DataFrame:
    """The sensor-lines job run from its configuration, written to a parquet sink and read back."""
    run = run_folder(prepare(spark), "config_etl_job")
    run_configured_job(spark, sensor_lines_job_config(tables, f"{run}/readings"))
    return spark.read.parquet(f"{run}/readings")

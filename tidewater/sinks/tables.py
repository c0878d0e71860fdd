"""Table sinks: idempotent appends, declared CSV tables, route-partitioned outputs, console output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def append_new(spark: SparkSession, df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append the rows of ``df`` whose ``keys`` are not yet in the parquet table at ``path``.

    A rerun over the same input therefore adds nothing. Keys already present
    are found with an anti join against the table's key columns only.
    """
    if path_exists(spark, path):
        existing = spark.read.parquet(path).select(*keys)
        df = df.join(existing, list(keys), "left_anti")
    df.write.mode("append").parquet(path)


def write_routes(df: DataFrame, path: str, route: str = "route", mode: str = "overwrite") -> None:
    """Write every route to its own folder ``<route>=<value>`` in one pass over the input."""
    df.write.mode(mode).partitionBy(route).parquet(path)


# Writer options that keep text exactly as it is: no trimming, quotes and escapes as the reader expects.
CSV_OPTIONS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "quote": '"', "escape": '"', "header": "false", "nullValue": "", "emptyValue": '""'}


def declare_csv_table(spark: SparkSession, name: str, columns: str, location: str) -> None:
    """``CREATE TABLE name (columns) USING csv`` at ``location``, with exact-text options."""
    opts = ", ".join(f"'{k}' '{v}'" for k, v in CSV_OPTIONS.items())
    spark.sql(f"CREATE TABLE {name} ({columns}) USING csv OPTIONS ({opts}) LOCATION '{location}'")


def insert_into(df: DataFrame, table: str) -> None:
    """Append ``df`` to a declared table, matching columns by position as ``INSERT INTO`` does."""
    df.write.insertInto(table)


def print_rows(df: DataFrame, label: str | None = None, n: int = 20) -> None:
    """Show rows on the console, each prefixed with ``label``, like a labelled print sink."""
    shown = df.select(F.concat(F.lit(f"{label}> "), F.to_json(F.struct("*"))).alias("row")) if label else df
    shown.show(n, truncate=False)

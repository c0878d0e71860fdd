"""Declared schemas of the event tables and readers for a folder of them.

Schemas are declared, never inferred: a job's input types are fixed when the
job is built, so a file with a drifted column fails loudly instead of silently
changing a result type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _D, _I = T.LongType(), T.StringType(), T.DoubleType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "page_clicks": _schema(("seq", _L), ("user_name", _S), ("url", _S), ("ts", _L)),
    "landing_lines": _schema(("file_name", _S), ("line_no", _L), ("line", _S)),
    "sensor_messages": _schema(
        ("topic_partition", _I), ("msg_offset", _L), ("msg_key", _S),
        ("msg_value", _S), ("publish_ts", T.TimestampType())),
    "sensor_readings": _schema(
        ("seq", _L), ("sensor_id", _S), ("ts", _L), ("temperature", _D)),
    "login_events": _schema(
        ("seq", _L), ("user_id", _S), ("ip_address", _S), ("event_type", _S), ("ts", _L)),
    "user_actions": _schema(("seq", _L), ("user_id", _S), ("action", _S), ("ts", _L)),
    "action_rules": _schema(
        ("rule_id", _L), ("action1", _S), ("action2", _S), ("valid_from", _L)),
    "shop_orders": _schema(("order_id", _S), ("user_name", _S), ("ts", _L)),
    "app_payments": _schema(("order_id", _S), ("channel", _S), ("ts", _L)),
    "provider_payments": _schema(
        ("order_id", _S), ("channel", _S), ("status", _S), ("ts", _L)),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Read the parquet files of table ``name`` in ``folder`` as a stream.

    A table is a folder ``<name>.parquet`` of files, to which later files may be
    added, or one file of that name. A table that is not there is an error.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        raise FileNotFoundError(f"no table {table_path(folder, name)}")
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.getFileStatus(path).isDirectory():
        return reader.parquet(table_path(folder, name))
    # A stream can't watch a single file, so it watches the folder for that name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def literal_table(spark: SparkSession, rows: list[tuple], schema: T.StructType | str) -> DataFrame:
    """Inline rows as a DataFrame, such as a small rule table."""
    return spark.createDataFrame(rows, schema)

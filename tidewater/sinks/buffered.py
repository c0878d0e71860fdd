"""A buffered external sink: rows handed over in groups of at most ``n`` per writing task.

Each task of each micro-batch (``epoch``) buffers its rows and calls
``write_group`` with ``n`` of them at a time, and with the remainder when its
partition ends, so nothing is left unflushed. ``JsonFolderWriter`` is one
concrete sink. Every attempt writes a file of its own, and an epoch's commit
names the files that count. A retried epoch replaces its commit, so no row
lands twice, however many tasks the retry has.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


class BufferedWriter:
    """Buffers rows per task and writes them ``group_size`` at a time; subclass ``write_group``."""

    def __init__(self, group_size: int = 10):
        self.group_size = group_size

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.partition_id, self.epoch_id = partition_id, epoch_id
        self.buffer: list[Row] = []
        self.groups = 0
        self.start_task()
        return True

    def process(self, row: Row) -> None:
        self.buffer.append(row)
        if len(self.buffer) >= self.group_size:
            self._flush()

    def close(self, error: BaseException | None) -> None:
        if error is not None:
            self.abort_task()
            raise error
        if self.buffer:
            self._flush()
        self.commit_task()

    def _flush(self) -> None:
        self.write_group(self.buffer)
        self.groups += 1
        self.buffer = []

    def start_task(self) -> None:
        """Called when a task starts writing (``partition_id`` and ``epoch_id`` are set)."""

    def write_group(self, rows: list[Row]) -> None:
        raise NotImplementedError

    def commit_task(self) -> None:
        """Called after the task's last group."""

    def abort_task(self) -> None:
        """Called when the task failed; its groups must not become visible."""

    def written(self) -> str | None:
        """The name under which the finished task's rows are committed."""
        return None


class JsonFolderWriter(BufferedWriter):
    """Appends each group as JSON lines to one new file per task attempt under ``folder``.

    ``folder`` is a path or URI that every executor can write to (a shared
    mount, ``s3://``, ``hdfs://``, anything ``pyarrow.fs`` opens).
    """

    def __init__(self, folder: str, group_size: int = 10):
        super().__init__(group_size)
        self.folder = folder

    def _fs(self):
        if "://" in self.folder:
            return pafs.FileSystem.from_uri(self.folder)
        return pafs.LocalFileSystem(), os.path.abspath(self.folder)

    def start_task(self) -> None:
        self.fs, base = self._fs()
        self.fs.create_dir(base, recursive=True)
        self.name = f"part-{self.epoch_id:08d}-{self.partition_id:05d}-{uuid.uuid4().hex[:12]}.json"
        self.final = f"{base}/{self.name}"
        self.handle = self.fs.open_output_stream(self.final)

    def write_group(self, rows: list[Row]) -> None:
        text = "".join(json.dumps(r.asDict(), ensure_ascii=False) + "\n" for r in rows)
        self.handle.write(text.encode("utf-8"))
        self.handle.flush()

    def commit_task(self) -> None:
        self.handle.close()

    def abort_task(self) -> None:
        self.handle.close()
        self.fs.delete_file(self.final)

    def written(self) -> str:
        return self.name


def write_epoch(batch: DataFrame, epoch: int, writer: BufferedWriter, commits: str) -> None:
    """Hand the rows of one micro-batch to ``writer`` and commit what its tasks wrote."""
    def write(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer.open(TaskContext.get().partitionId(), epoch)
        error = None
        try:
            for frame in frames:
                for record in frame.to_pylist():
                    writer.process(Row(**record))
        except Exception as failed:
            error = failed
        writer.close(error)
        yield pa.RecordBatch.from_pydict({"file": pa.array([writer.written()], pa.string())})

    batch.mapInArrow(write, "file string").write.mode("overwrite").parquet(f"{commits}/epoch={epoch}")


def write_buffered(stream: DataFrame, writer: BufferedWriter, checkpoint: str, commits: str) -> None:
    """Run ``stream`` into ``writer`` until the available input is consumed."""
    query = (stream.writeStream.foreachBatch(lambda batch, epoch: write_epoch(batch, epoch, writer, commits))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def committed_rows(spark: SparkSession, folder: str, commits: str, schema: str) -> DataFrame:
    """The rows of a ``JsonFolderWriter``'s folder that belong to committed epochs."""
    files = spark.read.schema("file string").parquet(commits).select("file")
    rows = spark.read.schema(schema).json(folder)
    return rows.withColumn("file", F.col("_metadata.file_name")).join(files, "file", "left_semi").drop("file")

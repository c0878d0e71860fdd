"""Stateful stream jobs whose results do not depend on how the input is cut.

A job is a pure *step*: from one micro-batch and the state left by earlier
batches it computes this batch's outputs and the next state, with ordinary
DataFrame operators (so hot keys are split and scans stay distributed, as in
batch jobs). ``MicroBatchJob`` drives the step with ``foreachBatch``:

* the stream's offsets are committed in the query checkpoint as usual;
* batch ``b``'s outputs are written to ``out/<name>/batch=<b>`` and its state
  to ``state/<name>/v=<b>``, both overwritten on a retry, so a retried or
  restarted batch replaces, never repeats, its rows;
* the state a batch reads is the newest complete version below its own id,
  a written table, which also cuts the lineage of every batch; a run keeps
  the two newest versions it wrote and deletes its older ones;
* state with one entry per key (``keyed``) can be large, so a step returns only
  the keys it changed and a version holds just those. Reading takes each key's
  newest version; every ``MERGE_EVERY`` batches all versions are merged into a
  ``base=<b>`` table from which later reads start.

Because a step sees rows in their arrival order and carries everything a
later row needs (a high-water mark, a key's last rows, open windows, pending
timers), the union of all outputs is the same for one large batch or many
small ones. When the caller says that the input has ended, ``finish`` emits what
is still pending (open windows, pending timers), written as batch ``-1``. A job
that only stops for now writes no such rows, so nothing visible changes later.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

Step = Callable[[DataFrame, dict[str, DataFrame | None], int], tuple[dict[str, DataFrame], dict[str, DataFrame]]]
Finish = Callable[[dict[str, DataFrame | None]], dict[str, DataFrame]]

# Batch number under which ``finish`` writes what was still pending at the end of input.
PENDING = "-1"
# Batches after which the changes of keyed state are merged into one table.
MERGE_EVERY = 10


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _versions(spark: SparkSession, folder: str, kind: str = "v") -> list[int]:
    """Complete versions (``<kind>=<n>`` subfolders holding ``_SUCCESS``) under ``folder``."""
    fs, root = _fs(spark, folder)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{kind}="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name.split("=")[1]))
    return sorted(found)


@dataclass
class MicroBatchJob:
    """Runs ``step`` over a stream with versioned state and idempotent, batch-keyed outputs.

    ``root`` is a folder every executor can reach (see ``session.run_folder``);
    running again with the same root resumes from its checkpoint.
    """

    spark: SparkSession
    root: str
    step: Step
    state_names: list[str]
    output_names: list[str]
    finish: Finish | None = None
    partition_by: dict[str, list[str]] = field(default_factory=dict)
    keyed: dict[str, str] = field(default_factory=dict)
    _held: list[DataFrame] = field(default_factory=list, init=False, repr=False)
    _written: dict[str, list[int]] = field(default_factory=dict, init=False, repr=False)
    _changes: dict[str, dict[str, int]] = field(default_factory=dict, init=False, repr=False)

    def _state_dir(self, name: str) -> str:
        return f"{self.root}/state/{name}"

    def _out_dir(self, name: str) -> str:
        return f"{self.root}/out/{name}"

    def load_state(self, before: int | None = None) -> dict[str, DataFrame | None]:
        """The newest complete state below batch ``before`` (or the newest of all)."""
        state: dict[str, DataFrame | None] = {}
        for name in self.state_names:
            if name in self.keyed:
                state[name] = self._load_keyed(name, before)
                continue
            versions = [v for v in _versions(self.spark, self._state_dir(name)) if before is None or v < before]
            state[name] = (self.spark.read.parquet(f"{self._state_dir(name)}/v={versions[-1]}")
                           if versions else None)
        return state

    def _load_keyed(self, name: str, before: int | None) -> DataFrame | None:
        """Every key's rows from the newest version that has the key."""
        folder = self._state_dir(name)
        bases, changes = ([v for v in _versions(self.spark, folder, kind) if before is None or v < before]
                          for kind in ("base", "v"))
        start = bases[-1] if bases else -1
        paths = {start: f"{folder}/base={start}"} if bases else {}
        paths |= {v: f"{folder}/v={v}" for v in changes if v > start}
        parts = [self.spark.read.parquet(path).withColumn("__version", F.lit(v)) for v, path in paths.items()]
        if len(parts) < 2:
            return parts[0].drop("__version") if parts else None
        newest = F.max("__version").over(Window.partitionBy(self.keyed[name]))
        return (reduce(DataFrame.unionByName, parts).withColumn("__newest", newest)
                .where("__version = __newest").drop("__version", "__newest"))

    def hold(self, df: DataFrame) -> DataFrame:
        """Persist ``df`` until the current batch ends; for results a step reads more than once."""
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._held.append(df)
        return df

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Outputs and state both read the batch; keep it instead of reading the files twice.
        self._held = []
        batch = self.hold(batch)
        try:
            state = self.load_state(before=batch_id)
            outputs, new_state = self.step(batch, state, batch_id)
            for name in self.output_names:
                if name in outputs:
                    self._write(outputs[name], name, str(batch_id))
            for name in self.state_names:
                current = new_state.get(name, state[name])
                if name in self.keyed:
                    if name in new_state:
                        current.write.mode("overwrite").parquet(f"{self._state_dir(name)}/v={batch_id}")
                        self._changes.setdefault(name, {})[f"v={batch_id}"] = batch_id
                    if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
                        self._merge(name, batch_id)
                elif current is not None:
                    current.write.mode("overwrite").parquet(f"{self._state_dir(name)}/v={batch_id}")
                    self._retire(name, batch_id)
        finally:
            for df in self._held:
                df.unpersist()
            self._held = []

    def _merge(self, name: str, batch_id: int) -> None:
        """Merge all changes up to this batch, and delete what this run wrote before the last but one merge.

        A retry of this batch still reads the merge before it.
        """
        merged = self._load_keyed(name, batch_id + 1)
        if merged is None:
            return
        merged.write.mode("overwrite").parquet(f"{self._state_dir(name)}/base={batch_id}")
        written = self._changes.setdefault(name, {})
        bases = _versions(self.spark, self._state_dir(name), "base")
        for folder in [f for f, v in written.items() if len(bases) > 1 and (v < bases[-2] or f == f"v={bases[-2]}")]:
            del written[folder]
            fs, path = _fs(self.spark, f"{self._state_dir(name)}/{folder}")
            fs.delete(path, True)
        written[f"base={batch_id}"] = batch_id

    def _retire(self, name: str, batch_id: int) -> None:
        """Delete state versions this run wrote, except the newest two.

        A retried batch reads the version below its own, so two are kept;
        versions left by earlier runs are never touched.
        """
        written = self._written.setdefault(name, [])
        if batch_id not in written:
            written.append(batch_id)
        while len(written) > 2:
            old = written.pop(0)
            fs, path = _fs(self.spark, f"{self._state_dir(name)}/v={old}")
            fs.delete(path, True)

    def run(self, stream: DataFrame, input_ended: bool = True) -> None:
        """Process everything available now; if the input has ended, run ``finish`` on the final state."""
        writer = (stream.writeStream.foreachBatch(self._run_batch)
                  .option("checkpointLocation", f"{self.root}/checkpoint")
                  .trigger(availableNow=True))
        query = writer.start()
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
        if input_ended and self.finish is not None:
            pending = self.finish(self.load_state())
            for name, df in pending.items():
                self._write(df, name, PENDING)

    def _write(self, df: DataFrame, name: str, batch: str) -> None:
        writer = df.write.mode("overwrite")
        if name in self.partition_by:
            writer = writer.partitionBy(*self.partition_by[name])
        writer.parquet(f"{self._out_dir(name)}/batch={batch}")

    def output(self, name: str, schema: str) -> DataFrame:
        """All rows written to output ``name``: every batch, plus what ``finish`` emitted last.

        ``schema`` (a DDL string) gives the columns, and the result when
        nothing was written.
        """
        columns = T._parse_datatype_string(schema).fieldNames()
        fs, root = _fs(self.spark, self._out_dir(name))
        if not fs.exists(root):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(self._out_dir(name)).select(*columns)

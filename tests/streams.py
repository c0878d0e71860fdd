"""Helpers for stream tests: a table cut into several files that land as a stream would."""

from __future__ import annotations

import inspect
import os
import shutil

import pyarrow.parquet as pq

from oracle import rows_of


def split_table(src_folder: str, name: str, dest: str, pieces: int, order: list[str]) -> list[str]:
    """Cut table ``name`` into ``pieces`` files ``dest/<name>-<i>.parquet`` in ``order`` (arrival order).

    Returns the file paths in arrival order.
    """
    table = pq.read_table(os.path.join(src_folder, f"{name}.parquet"))
    table = table.sort_by([(c, "ascending") for c in order])
    os.makedirs(dest, exist_ok=True)
    size = -(-table.num_rows // pieces) if table.num_rows else 1
    paths = []
    for i in range(pieces):
        part = table.slice(i * size, size)
        path = os.path.join(dest, f"{name}-{i:04d}.parquet")
        pq.write_table(part, path)
        paths.append(path)
    return paths


def run_in_pieces(spark, data_dir, folder, scratch, job, tables_order, pieces=4, restart=True):
    """Run ``job`` over its tables cut into files; half land, the job stops, the rest land, it resumes."""
    src = os.path.join(data_dir, folder)
    staged = os.path.join(scratch, "staged")
    watched = os.path.join(scratch, "watched")
    os.makedirs(watched)
    files = [split_table(src, name, staged, pieces, order) for name, order in tables_order]
    root = os.path.join(scratch, "job")

    def land(paths):
        # The file source takes files in modification-time order: stamp them in arrival order.
        for i, p in enumerate(paths):
            # Each table is a folder of files; some jobs read tables that stay as they are.
            target = os.path.join(watched, os.path.basename(p).rsplit("-", 1)[0] + ".parquet", os.path.basename(p))
            os.makedirs(os.path.dirname(target), exist_ok=True)
            shutil.copy(p, target)
            stamp = 1_700_000_000 + files_index[p]
            os.utime(target, (stamp, stamp))

    files_index = {p: i for paths in files for i, p in enumerate(paths)}
    if restart:
        land([p for paths in files for p in paths[: pieces // 2]])
        early = job(spark, watched, root=root, files_per_batch=1).toPandas()
    land([p for paths in files for p in paths[(pieces // 2 if restart else 0):]])
    if "input_ended" not in inspect.signature(job).parameters:
        return job(spark, watched, root=root, files_per_batch=1)
    out = job(spark, watched, root=root, files_per_batch=1, input_ended=True)
    if restart:  # what was visible at the stop is still there
        assert not rows_of(early, out.columns) - rows_of(out.toPandas(), out.columns)
    return out

"""Remove passages that already occur earlier in the corpus.

A window is a run of consecutive words, and a word goes when a window covering
it also starts earlier: in a document with a smaller id, or before it in the
same one. Whole windows are never shuffled. Consecutive windows that share
their smallest inner five-word hash (a minimizer) travel as one row under that
hash, each window as a 48-bit fingerprint, so equal windows always meet. Each
task first settles the repeats within its own documents and sends on only the
earliest of them, so a passage that stands in a third of all documents brings
one row for every task, not for every document.

A short line that many documents share, each with other text around it, puts
many different windows under one hash. The task that reads them passes them on
as they come, and they are dealt again by their fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import WordHashes, text_bytes, window_hashes, written

WINDOW_WORDS, INNER_WORDS = 20, 5
#: Text bytes whose repeats a task settles at a time, and windows compared at a time, more than which make an anchor crowded.
SLAB_BYTES, GROUP_WINDOWS = 16_000_000, 1_000_000

_RUNS = pa.schema([("anchor", pa.int64()), ("doc", pa.int64()), ("start", pa.int32()), ("prints", pa.binary())])
#: A removed span, or, with an anchor and no stop, a run of windows still to be compared.
_FOUND = pa.schema([("doc", pa.int64()), ("start", pa.int32()), ("stop", pa.int32()), ("anchor", pa.int64()), ("prints", pa.binary())])


def _spans(docs: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Removed windows, ordered by document and start, as spans of words."""
    if not len(docs):
        return docs, starts, starts
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (starts[1:] > starts[:-1] + 1)
    last = np.flatnonzero(np.append(new[1:], True))
    return docs[new], starts[new], starts[last] + window


def _settle(ids: np.ndarray, words: list[np.ndarray], window: int) -> pa.Table:
    """Rows for one slab: runs of windows seen first here, and spans that repeat them (no anchor)."""
    order = np.argsort(ids, kind="stable")
    prints, anchors, docs, starts = [], [], [], []
    for i in order:
        whole = window_hashes(words[i], window)
        if not len(whole):
            continue
        inner = window_hashes(words[i], min(INNER_WORDS, window))
        lowest = inner[:len(whole)].copy()
        for k in range(1, len(inner) - len(whole) + 1):
            np.minimum(lowest, inner[k:k + len(whole)], out=lowest)
        prints.append(whole)
        anchors.append(lowest)
        docs.append(np.full(len(whole), ids[i], np.int64))
        starts.append(np.arange(len(whole), dtype=np.int32))
    if not prints:
        return _RUNS.empty_table()
    prints, anchors, docs, starts = map(np.concatenate, (prints, anchors, docs, starts))
    first = np.zeros(len(prints), bool)
    first[np.unique(prints, return_index=True)[1]] = True
    d, a, b = _spans(docs[~first], starts[~first], window)
    repeated = pa.Table.from_arrays([pa.nulls(len(d), pa.int64()), pa.array(d), pa.array(a.astype(np.int32)), pa.array(
        [stop.tobytes() for stop in b.astype("<i4")], pa.binary())], schema=_RUNS)
    prints, anchors, docs, starts = prints[first], anchors[first], docs[first], starts[first]
    new = np.ones(len(prints), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (docs[1:] != docs[:-1]) | (starts[1:] != starts[:-1] + 1)
    at = np.flatnonzero(new)
    packed = np.ascontiguousarray(prints.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6])
    offsets = np.append(at, len(prints)).astype(np.int32) * 6
    runs = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(packed)])
    return pa.concat_tables([repeated, pa.Table.from_arrays(
        [pa.array(anchors[at].view(np.int64)), pa.array(docs[at]), pa.array(starts[at]), runs], schema=_RUNS)])


def _runs(window: int):
    def settle(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        ids, words, size = [], [], 0
        for batch in stream:
            for doc, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                ids.append(doc)
                words.append(hashes.of(text.split()))
                size += len(text)
                if size >= SLAB_BYTES:
                    yield from _settle(np.array(ids), words, window).to_batches()
                    ids, words, size = [], [], 0
        if ids:
            yield from _settle(np.array(ids), words, window).to_batches()

    return settle


def _found(docs, starts, stops, anchors=None, prints=None) -> pa.RecordBatch:
    columns = [docs, starts, stops, anchors, prints]
    return pa.RecordBatch.from_arrays(
        [pa.nulls(len(docs), f.type) if c is None else pa.array(c, f.type) for c, f in zip(columns, _FOUND)], schema=_FOUND)


def _later(anchors: np.ndarray, docs: np.ndarray, starts: np.ndarray, prints: pa.Array, window: int) -> pa.RecordBatch:
    """Spans of the windows that are not the earliest of their kind among whole groups of equal anchors."""
    same = anchors[1:] == anchors[:-1]
    shared = np.flatnonzero(np.append(same, False) | np.append(False, same))
    runs = prints.take(pa.array(shared))
    offsets = np.frombuffer(runs.buffers()[1], np.int32)[runs.offset:runs.offset + len(runs) + 1] if len(runs) else np.zeros(1, np.int32)
    raw = np.frombuffer(runs.buffers()[2], np.uint8)[offsets[0]:offsets[-1]].reshape(-1, 6) if len(runs) else np.zeros((0, 6), np.uint8)
    wide = np.zeros((len(raw), 8), np.uint8)
    wide[:, :6] = raw
    keys = wide.view("<u8").ravel()
    counts = np.diff(offsets) // 6
    row = np.repeat(shared, counts)
    start = starts[row] + (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts))
    order = np.lexsort((start, docs[row], keys, anchors[row]))
    keys, row, start = keys[order], row[order], start[order]
    again = np.zeros(len(row), bool)
    again[1:] = (keys[1:] == keys[:-1]) & (anchors[row[1:]] == anchors[row[:-1]])
    doc, start = docs[row[again]], start[again]
    order = np.lexsort((start, doc))
    d, a, b = _spans(doc[order], start[order], window)
    return _found(d, a.astype(np.int32), b.astype(np.int32))


def _repeats(window: int):
    """Rows come ordered by anchor; groups of equal anchors are compared together, many groups at a time.

    A group of more than ``GROUP_WINDOWS`` windows is passed on instead.
    """
    def compare(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size, crowded = 0, None

        def pass_on(batch: pa.RecordBatch) -> pa.RecordBatch:
            return _found(batch.column(1), batch.column(2), None, batch.column(0), batch.column(3))

        def settle(whole: bool) -> Iterator[pa.RecordBatch]:
            """Compare the groups that are complete; of the last one, more may come."""
            nonlocal held, size, crowded
            table = pa.Table.from_batches(held).combine_chunks()
            anchors = table.column(0).to_numpy()
            upto = len(anchors) if whole else int(np.searchsorted(anchors, anchors[-1]))
            if upto:
                part = table.slice(0, upto).combine_chunks()
                columns = [part.column(i).to_numpy() for i in range(3)]
                yield _later(*columns, part.column(3).combine_chunks(), window)
            held = table.slice(upto).to_batches()
            size = sum(b.column(3).nbytes for b in held) // 6
            if size >= GROUP_WINDOWS:
                crowded = anchors[-1]
                yield from map(pass_on, held)
                held, size = [], 0

        for batch in stream:
            settled = batch.filter(batch.column(0).is_null())
            if settled.num_rows:
                stops = np.frombuffer(b"".join(settled.column(3).to_pylist()), "<i4")
                yield _found(settled.column(1), settled.column(2), stops)
            batch = batch.filter(batch.column(0).is_valid())
            if crowded is not None and batch.num_rows:
                more = int(np.searchsorted(batch.column(0).to_numpy(), crowded, "right"))
                if more:
                    yield pass_on(batch.slice(0, more))
                batch = batch.slice(more)
            if batch.num_rows:
                crowded = None
                held.append(batch)
                size += batch.column(3).nbytes // 6
                if size >= GROUP_WINDOWS:
                    yield from settle(False)
        if held:
            yield from settle(True)

    return compare


def _crowded_spans(runs: DataFrame, window: int) -> DataFrame:
    """Spans of the windows in ``runs`` that are not the earliest of their kind, dealt by anchor and fingerprint."""
    prints = F.expr("transform(sequence(0, length(prints) div 6 - 1), i -> substring(prints, i * 6 + 1, 6))")
    windows = runs.select("anchor", "doc", "start", F.posexplode(prints).alias("at", "print")).select(
        "anchor", "print", "doc", (F.col("start") + F.col("at")).alias("start"))
    place = F.row_number().over(Window.partitionBy("anchor", "print").orderBy("doc", "start"))
    later = windows.withColumn("place", place).filter("place > 1")
    stretch = F.col("start") - F.dense_rank().over(Window.partitionBy("doc").orderBy("start"))
    return later.withColumn("stretch", stretch).groupBy("doc", "stretch").agg(
        F.min("start").alias("start"), (F.max("start") + window).alias("stop")).drop("stretch")


def repeated_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   window: int = WINDOW_WORDS) -> DataFrame:
    """``(doc, spans)``: for each document with repeated passages, their word ranges [start, stop)."""
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text")).filter(
        "doc is not null and text is not null")
    runs = texts.mapInArrow(_runs(window), "anchor long, doc long, start int, prints binary")
    met = runs.repartition(F.coalesce("anchor", F.xxhash64("doc", "start"))).sortWithinPartitions("anchor")
    found = written(met.mapInArrow(_repeats(window), "doc long, start int, stop int, anchor long, prints binary"), "repeated-spans")
    spans = found.filter("anchor is null").select("doc", "start", "stop").unionByName(
        _crowded_spans(found.filter("anchor is not null"), window))
    return spans.groupBy("doc").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def _cut(keep_text: bool):
    def cut(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            total, removed, digests, texts = [], [], [], []
            for text, spans in zip(text_bytes(batch.column(1)), batch.column(2).to_pylist()):
                words = (text or b"").split()
                total.append(len(words))
                if spans:
                    gone = np.zeros(len(words) + 1, np.int64)
                    for span in spans:
                        gone[min(span["start"], len(words))] += 1
                        gone[min(span["stop"], len(words))] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0)]
                removed.append(total[-1] - len(words))
                texts.append(b" ".join(words))
                digests.append(hashlib.sha256(texts[-1]).hexdigest())
            columns = [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests)]
            yield pa.RecordBatch.from_arrays([*columns, *([pa.array(texts, pa.binary()).cast(pa.string())] if keep_text else [])],
                                             ["doc", "n_words", "n_removed", "kept_sha256", *(["kept_text"] if keep_text else [])])

    return cut


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    window: int = WINDOW_WORDS, keep_text: bool = True) -> DataFrame:
    """One row per document: id, ``n_words``, ``n_removed``, ``kept_sha256`` and, if wanted, ``kept_text``.

    Words are separated by ASCII white space and otherwise unchanged; kept words
    are joined by one space. Null texts have no words. A row without an id
    loses nothing and makes nothing else go. Ids are whole numbers and taken to
    be unique; of rows that repeat one, each loses the ranges found for any of
    them. Other columns play no part.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    marked = texts.join(repeated_spans(docs, id_column, text_column, window), "doc", "left").select("doc", "text", "spans")
    schema = "doc long, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * keep_text
    return marked.mapInArrow(_cut(keep_text), schema).withColumnRenamed("doc", id_column)

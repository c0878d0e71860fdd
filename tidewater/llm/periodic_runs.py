"""Find stretches of text that repeat themselves, by catching squares online.

Whenever a block of 2**k words is complete, a catcher guards it. Each word that
is appended advances one comparison per k: that of the suffix of 2**k words
with the block one to two block lengths before it. If they agree, the text
between them is a square, a sequence of words that stands twice in a row.
Squares that two blocks in a row report with the same period are merged and
followed in both directions to the run they belong to.

Suffixes are compared by fingerprints, each made of two of half its length, and
runs are followed word by word, so that they are exact. The work for n words is
n log n, whatever they repeat. The comparisons of many appended words are made at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import mix, text_bytes

#: A run counts from this many words, and this many periods, on.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Bytes of text that are looked at together; a longer text is looked at alone.
TOGETHER = 1 << 20

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class Numbers(dict):
    """Numbers words in the order in which they are first met."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _agreement(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading elements of two arrays are equal."""
    size, at, step = min(len(left), len(right)), 0, 64
    while at < size:
        differs = left[at:min(at + step, size)] != right[at:min(at + step, size)]
        first = int(differs.argmax())
        if differs[first]:
            return at + first
        at, step = at + step, step * 2
    return size


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a sequence of numbered words, sorted.

    A run can't be extended, its period is its smallest, and it holds
    ``LEAST_PERIODS`` periods and ``LEAST_WORDS`` words. ``longest`` bounds a run's length.
    """
    runs: list[tuple[int, int, int]] = []
    reach = np.zeros(len(words), np.int64)  # where the furthest known run around a word ends
    prints = mix(words.astype(np.uint64))
    block = 1
    while LEAST_PERIODS * block <= longest and len(prints) > 2 * block:
        guarded = np.repeat(prints[::block], block)[:len(prints) - block]
        caught = prints[block:] == guarded
        # The suffix caught at i repeats the block that holds word i; the next block must say the same.
        pairs = np.flatnonzero(caught[:-block] & caught[block:])
        # Squares within a known run only repeat its period several times.
        pairs = pairs[reach[pairs - pairs % block] < pairs + 3 * block]
        at = 0
        while at < len(pairs):
            begin, period = int(pairs[at] - pairs[at] % block), block + int(pairs[at] % block)
            end = begin + period + _agreement(words[begin:], words[begin + period:])
            start = begin - _agreement(words[:begin][::-1], words[:begin + period][::-1])
            if end - start < max(LEAST_WORDS, LEAST_PERIODS * period):
                at += 1
                continue
            runs.append((start, end - start, period))
            np.maximum(reach[start:end], end, out=reach[start:end])
            at = max(at + 1, int(np.searchsorted(pairs, end - 3 * block, "right")))
        prints = prints[:-block] * np.uint64(0x9E3779B97F4A7C15 + 2 * block) + prints[block:]
        block *= 2
    return sorted(runs)


def _documents(texts: list[bytes | None]) -> Iterator[tuple[list[dict], bytes]]:
    """Each text's runs, and its words without the repeated part of them."""
    split = [(text or b"").split() for text in texts]
    numbers = Numbers()
    sizes = np.array([len(words) + 1 for words in split])
    begins = np.cumsum(sizes) - sizes
    # A number of its own ends every text, so that no run goes on in the next.
    sequence = np.empty(sizes.sum(), np.int64)
    for i, (words, begin) in enumerate(zip(split, begins)):
        sequence[begin:begin + len(words)] = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        sequence[begin + len(words)] = -1 - i
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in find_runs(sequence, int(sizes.max(initial=0))):
        owner = int(np.searchsorted(begins, start, "right")) - 1
        found[owner].append((start - int(begins[owner]), length, period))
    for words, runs in zip(split, found):
        if runs:
            kept = np.ones(len(words), bool)
            for start, length, period in runs:
                kept[start + period:start + length] = False
            words = [words[i] for i in np.flatnonzero(kept)]
        yield [dict(zip(("start", "length", "period"), run)) for run in runs], b" ".join(words)


def _slices(texts: list[bytes | None]) -> Iterator[list[bytes | None]]:
    held, size = [], 0
    for text in texts:
        if held and size + len(text or b"") > TOGETHER:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text or b"")
    if held:
        yield held


def collapse_runs(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with ``runs``, the stretches of each text that repeat themselves, and ``collapsed``, the text without repeats.

    Words are separated by ASCII white space and numbered from 0. ``runs`` is an
    array of (start, length, period), sorted. ``collapsed`` keeps the first
    period of each run and joins the words by single spaces. Null is an empty
    text. The text column itself goes; input columns named like a result are replaced.
    """
    kept = [c for c in docs.columns if c not in (text_column, "runs", "collapsed")]
    source = docs.select(F.col(text_column).alias("searched"), *(F.col(f"`{c}`") for c in kept))

    def search(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            done = 0
            for texts in _slices(text_bytes(batch.column(0))):
                runs, collapsed = zip(*_documents(texts))
                rest = batch.slice(done, len(texts)).columns[1:]
                done += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [*rest, pa.array(runs, RUNS), pa.array(collapsed, pa.binary()).cast(pa.string())],
                    [*batch.schema.names[1:], "runs", "collapsed"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[1:]),
                        "runs array<struct<start:bigint,length:bigint,period:bigint>>", "collapsed string"])
    return source.mapInArrow(search, schema)

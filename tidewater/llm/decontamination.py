"""Find benchmark passages in training documents by their word windows.

The benchmark's windows of consecutive words are hashed once and broadcast; a
task scans each document's windows against them, compares the words themselves
on a hit, and marks the document words that lie inside an occurrence. A
benchmark of more than ``block_characters`` is broadcast in several blocks,
each scanned in a pass of its own, so what a task holds stays bounded.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import WordHashes, text_bytes, window_hashes

WINDOW_WORDS = 13
#: Benchmark text in one broadcast; a task holds about ten bytes for each character.
BLOCK_CHARACTERS = 20_000_000

# ASCII letters in lower case and digits stay, other ASCII characters separate words.
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def normal_words(text: bytes | None) -> list[bytes]:
    """Lower-case words of letters, digits and non-ASCII characters."""
    return (text or b"").translate(_NORMAL).split()


class Passages:
    """Word windows of benchmark items, looked up by hash and confirmed by their words."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int):
        self.names = [name for name, _ in items]
        self.words = [normal_words(text) for _, text in items]
        self.window = window
        hashes = WordHashes()
        by_size: dict[int, list[tuple[np.ndarray, int]]] = defaultdict(list)
        for i, words in enumerate(self.words):
            if words:
                size = min(window, len(words))
                by_size[size].append((window_hashes(hashes.of(words), size), i))
        self.tables = {}
        for size, parts in by_size.items():
            keys = np.concatenate([h for h, _ in parts])
            owner = np.concatenate([np.full(len(h), i, np.int32) for h, i in parts])
            start = np.concatenate([np.arange(len(h), dtype=np.int32) for h, _ in parts])
            order = np.argsort(keys, kind="stable")
            self.tables[size] = keys[order], owner[order], start[order]

    def find(self, words: list[bytes], hashed: np.ndarray) -> tuple[np.ndarray, set[int]]:
        """Which of a document's words lie in an occurrence, and the items that occur."""
        covered, found = np.zeros(len(words) + 1, np.int64), set()
        for size, (keys, owner, start) in self.tables.items():
            own = window_hashes(hashed, size)
            left = np.searchsorted(keys, own)
            for at in np.flatnonzero(keys[np.minimum(left, len(keys) - 1)] == own):
                j, hit = left[at], False
                while j < len(keys) and keys[j] == own[at]:
                    item = owner[j]
                    if self.words[item][start[j]:start[j] + size] == words[at:at + size]:
                        found.add(int(item))
                        hit = True
                    j += 1
                if hit:
                    covered[at] += 1
                    covered[at + size] -= 1
        return np.cumsum(covered[:-1]) > 0, found


_FOUND = pa.schema([("n_words", pa.int64()), ("hit_words", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])
_RESULTS = ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"]


def _scan(passages):
    def scan(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, hashes = passages.value, WordHashes()
        for batch in stream:
            counts, hits, items = [], [], []
            for text in text_bytes(batch.column(0)):
                words = normal_words(text)
                inside, found = known.find(words, hashes.of(words))
                counts.append(len(words))
                hits.append(np.flatnonzero(inside).astype(np.int32))
                items.append(sorted({known.names[i] for i in found if known.names[i] is not None}))
            rest = batch.columns[1:]
            yield pa.RecordBatch.from_arrays(
                [*rest, *(pa.array(v, f.type) for v, f in zip((counts, hits, items), _FOUND))],
                [*batch.schema.names[1:], *_FOUND.names])

    return scan


def _items(benchmark: DataFrame, item_column: str, text_column: str, part: int, parts: int) -> list:
    rows = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(text_column).alias("text"))
    if parts > 1:
        rows = rows.filter(F.expr(f"pmod(xxhash64(item, text), {parts}) = {part}"))
    return [(r.item, r.text.encode() if r.text is not None else None) for r in rows.toLocalIterator()]


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_column: str = "text",
                       item_column: str = "item_id", benchmark_text: str = "text",
                       window: int = WINDOW_WORDS, block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """``docs`` with the benchmark passages found in each text.

    Adds ``n_words``; ``n_hit``, the words inside an occurrence of a benchmark
    window; ``n_items`` and ``items_sha256`` for the items found; and
    ``contaminated``, true when at least one word in twenty is hit. An item of
    fewer than ``window`` words is one window. Null and empty texts have no
    words. Items without an id count as hits but are not listed. Input columns
    named like a result are replaced.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c not in _RESULTS and c not in _FOUND.names]
    source = docs.select(F.col(text_column).alias("scanned"), *(F.col(f"`{c}`") for c in kept))
    total = benchmark.agg(F.sum(F.length(benchmark_text))).first()[0] or 0
    parts = max(1, -(-total // block_characters))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[1:]),
                        "n_words long, hit_words array<int>, items array<string>"])
    found = None
    for part in range(parts):
        passages = spark.sparkContext.broadcast(Passages(_items(benchmark, item_column, benchmark_text, part, parts), window))
        one = source.mapInArrow(_scan(passages), schema)
        found = one if found is None else found.union(one)
    if parts > 1:
        # Equal rows have equal findings, so they are merged and then repeated as often as they came.
        merged = found.groupBy(*(F.col(f"`{c}`") for c in kept), "n_words").agg(
            F.array_distinct(F.flatten(F.collect_list("hit_words"))).alias("hit_words"),
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"), F.count("*").alias("copies"))
        found = merged.withColumn("copies", F.explode(F.expr(f"sequence(1, copies div {parts})"))).drop("copies")
    return (found.withColumn("n_hit", F.size("hit_words").cast("long")).withColumn("n_items", F.size("items").cast("long"))
            .withColumn("items_sha256", F.sha2(F.array_join(F.array_sort("items"), ","), 256))
            .withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))
            .select(*(F.col(f"`{c}`") for c in kept), *_RESULTS))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that :func:`find_contamination` does not call contaminated, columns unchanged."""
    marked = docs.withColumns({f"own {c}": F.col(f"`{c}`") for c in docs.columns if c in _RESULTS + _FOUND.names})
    clean = find_contamination(marked, benchmark, **options).filter("not contaminated")
    return clean.select(*(F.col(f"`own {c}`").alias(c) if f"own {c}" in clean.columns else F.col(f"`{c}`") for c in docs.columns))

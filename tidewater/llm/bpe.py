"""Byte-pair encoding that encodes repeated text once, with exact joins.

A rolling hash of the last few characters cuts every text into chunks, so equal
passages give equal chunks wherever they stand. A chunk's inside, from its
first to its last white space, is encoded once and then reused. What the cuts
tear apart, a run of characters without white space, is put together from both
sides and encoded again; a run spreads over as many chunks as it needs.
White space always separates tokens, so the joined ids equal those of the whole
text. Runs themselves are remembered too, which serves new chunks made of known
words.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters the rolling hash sees, and the mean length of a chunk.
HASH_WIDTH, CHUNK_LENGTH = 16, 512
#: Bytes that a task's remembered chunks and runs may take, and what an entry takes beside its text and ids.
REMEMBERED_BYTES, ENTRY_BYTES = 128_000_000, 200
#: Slots that tell whether a run has been met before; a run is remembered from its second time on.
MET_SLOTS = 1 << 22
_BLANK = re.compile(r"[ \n\t]")


def chunk_ends(text: str) -> list[int]:
    """Where content-defined chunks end; the text's end is the last."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    if len(codes) <= CHUNK_LENGTH:
        return [len(text)]
    rolling = np.zeros(len(codes) - HASH_WIDTH + 1, np.uint32)
    for i in range(HASH_WIDTH):
        rolling *= np.uint32(0x01000193)
        rolling += codes[i:i + len(rolling)]
    rolling *= np.uint32(0x9E3779B1)
    cuts = np.flatnonzero(rolling < np.uint32(2**32 // CHUNK_LENGTH)) + HASH_WIDTH
    return [*cuts[cuts < len(text)].tolist(), len(text)]


class ChunkEncoder:
    """Encodes texts with one tokenizer, remembering chunks and white-space-free runs."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.forget()

    def forget(self) -> None:
        self.runs: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}
        self.met = bytearray(MET_SLOTS)
        self.held = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if self.held > REMEMBERED_BYTES:
            self.forget()
        # A text becomes pieces: (True, inside of a chunk) or (False, run across a cut).
        plans = [list(_pieces(text)) for text in texts]
        split: dict[str, list[str]] = {}
        wanted: set[str] = set()
        for plan in plans:
            for inside, piece in plan:
                if not inside:
                    wanted.add(piece)
                elif piece not in self.chunks and piece not in split:
                    split[piece] = _runs(piece)
                    wanted.update(split[piece])
        new = [run for run in wanted if run not in self.runs]
        for run, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.runs[run] = np.array(found.ids, "<u4").tobytes()
        for piece, runs in split.items():
            ids = self.chunks[piece] = b"".join(map(self.runs.__getitem__, runs))
            self.held += len(piece) + len(ids) + ENTRY_BYTES
        encoded = [b"".join([self.chunks[p] if inside else self.runs[p] for inside, p in plan]) for plan in plans]
        for run in new:
            slot = hash(run) % MET_SLOTS
            if self.met[slot]:
                self.held += len(run) + len(self.runs[run]) + ENTRY_BYTES
            else:
                self.met[slot] = 1
                del self.runs[run]
        return encoded

    def decode(self, ids: bytes) -> str:
        return self.tokenizer.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)


def _runs(piece: str) -> list[str]:
    return piece.replace("\n", " ").replace("\t", " ").split(" ")


def _pieces(text: str) -> Iterator[tuple[bool, str]]:
    start, torn = 0, ""
    for end in chunk_ends(text):
        chunk = text[start:end]
        start = end
        first = _BLANK.search(chunk)
        if first is None:  # no white space: the run goes on in the next chunk
            torn += chunk
            continue
        last = max(chunk.rfind(" "), chunk.rfind("\n"), chunk.rfind("\t"))
        yield False, torn + chunk[:first.start()]
        yield True, chunk[first.start():last + 1]
        torn = chunk[last + 1:]
    yield False, torn


@lru_cache(maxsize=2)
def _encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(path)


def encode_texts(docs: DataFrame, tokenizer: str, text_column: str = "text", keep_ids: bool = True) -> DataFrame:
    """``docs`` without their text but with the ids of each whole text and a proof of the round trip.

    Adds ``n_tokens``, ``ids`` (an array, if ``keep_ids``), ``ids_sha256`` over
    the ids as little-endian unsigned 32-bit integers, and ``decoded_sha256``
    over the decoded text. Null is encoded as an empty text. ``tokenizer`` is
    the path of a ``tokenizers`` file that every executor can read. It must
    split at white space and drop it. Input columns named like a result are replaced.
    """
    results = [("n_tokens", pa.int64(), "long"), *([("ids", pa.list_(pa.int64()), "array<long>")] if keep_ids else []),
               ("ids_sha256", pa.string(), "string"), ("decoded_sha256", pa.string(), "string")]
    names = [name for name, _, _ in results]
    kept = [c for c in docs.columns if c not in [*names, text_column]]

    def encode(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        encoder.forget()
        for whole in stream:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                found = encoder.encode([text or "" for text in batch.column(0).to_pylist()])
                columns = {"n_tokens": [len(ids) // 4 for ids in found],
                           "ids_sha256": [hashlib.sha256(ids).hexdigest() for ids in found],
                           "decoded_sha256": [hashlib.sha256(encoder.decode(ids).encode()).hexdigest() for ids in found]}
                if keep_ids:
                    columns["ids"] = [np.frombuffer(ids, "<u4").astype(np.int64) for ids in found]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[1:], *(pa.array(columns[name], kind) for name, kind, _ in results)],
                    [*batch.schema.names[1:], *names])
        encoder.forget()  # the worker lives on and serves other work

    source = docs.select(F.col(text_column).alias("encoded"), *(F.col(f"`{c}`") for c in kept))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[1:]),
                        *(f"{name} {kind}" for name, _, kind in results)])
    return source.mapInArrow(encode, schema)

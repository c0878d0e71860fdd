"""WARC archives as seekable Zstandard bundles.

Records are packed into frames that decompress independently. A bundle ends
with a seek table in Zstandard's seekable format (a skippable frame that lists
every frame's compressed and decompressed size), and an index table maps each
record to its bundle, frame and place in the frame. Reading a record back takes
one range read and the decompression of one frame.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import batches, text_bytes, written
from tidewater.session import run_folder

#: Uncompressed bytes after which a frame is closed, and payload bytes from which equal payloads are stored once.
FRAME_BYTES, SHARED_BYTES = 1 << 20, 100
#: Bytes of records that one task reads back.
TASK_BYTES = 64_000_000
# Numbers fixed by the Zstandard seekable format: skippable frame, seek table footer.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1

INDEX = "page long, bundle string, frame int, start long, length long"
_INDEX = pa.schema([("page", pa.int64()), ("bundle", pa.string()), ("frame", pa.int32()),
                    ("start", pa.int64()), ("length", pa.int64())])


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing skippable frame for frames of (compressed, decompressed) sizes."""
    body = b"".join(struct.pack("<II", *sizes) for sizes in frames) + struct.pack("<IBI", len(frames), 0, _SEEKABLE)
    return struct.pack("<II", _SKIPPABLE, len(body)) + body


def read_seek_table(file) -> list[tuple[int, int]]:
    """Each frame's offset and compressed size, from a bundle opened for random access."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEKABLE:
        raise ValueError("not a seekable Zstandard bundle")
    file.seek(size - 9 - 8 * count)
    sizes = struct.unpack(f"<{2 * count}I", file.read(8 * count))[::2]
    offsets = [0]
    for length in sizes:
        offsets.append(offsets[-1] + length)
    return list(zip(offsets, sizes))


def record(page: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """One WARC record written at ``date``; a revisit of ``original`` carries the payload's digest and size but not the payload."""
    head = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
            f"WARC-Date: {date}", f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
            f"WARC-Payload-Digest: sha256:{digest}", f"WARC-Payload-Length: {len(payload)}"]
    if url:
        head.append("WARC-Target-URI: " + " ".join(url.split()))
    if original is not None:
        head += [f"WARC-Refers-To: <urn:page:{original}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        payload = b""
    head.append(f"Content-Length: {len(payload)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def parse(raw: bytes) -> tuple[dict[str, str], bytes]:
    """A record's headers and payload."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])]


def _write(folder: str, date: str):
    def write(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task that runs again writes a new bundle; only the index of the one that succeeded is kept.
        files, root = pafs.FileSystem.from_uri(folder)
        files.create_dir(root)
        name = f"{uuid.uuid4().hex}.warc.zst"
        pack = zstandard.ZstdCompressor(level=3)
        sizes, frame, rows, out = [], bytearray(), [], None

        def close_frame() -> None:
            packed = pack.compress(bytes(frame))
            out.write(packed)
            sizes.append((len(packed), len(frame)))
            frame.clear()

        for batch in stream:
            columns = [*(batch.column(i).to_pylist() for i in (0, 1)), text_bytes(batch.column(2)),
                       *(batch.column(i).to_pylist() for i in (3, 4))]
            for page, url, html, digest, original in zip(*columns):
                out = out or files.open_output_stream(f"{root}/{name}", compression=None)
                raw = record(page, url, html or b"", digest, original, date)
                rows.append((page, f"{folder}/{name}", len(sizes), len(frame), len(raw)))
                frame += raw
                if len(frame) >= FRAME_BYTES:
                    close_frame()
            if len(rows) >= 10_000:
                yield from _index(rows)
                rows = []
        if out:
            if frame:
                close_frame()
            out.write(seek_table(sizes))
            out.close()
            yield from _index(rows)

    return write


def _index(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    return batches((dict(zip(_INDEX.names, row)) for row in rows), _INDEX)


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html") -> DataFrame:
    """Write one record per row into bundles under ``folder``; return the index (page, bundle, frame, start, length).

    Of rows with equal payloads of at least 100 bytes, the one with the smallest
    id holds the payload and the others refer to it. Null payloads are empty;
    a null id never holds a shared payload if another row can. ``folder`` must
    be reachable from every executor.
    """
    rows = pages.select(F.col(id_column).cast("long").alias("page"), F.col(url_column).alias("url"),
                        F.coalesce(F.col(payload_column).cast("string"), F.lit("")).alias("html"))
    digested = rows.withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    shared = (digested.filter(F.octet_length("html") >= SHARED_BYTES).groupBy(F.col("digest"))
              .agg(F.min("page").alias("first"), F.count("*").alias("n")).filter("n > 1 and first is not null").drop("n"))
    planned = digested.join(shared, "digest", "left").select(
        "page", "url", "html", "digest", F.expr("if(page <=> first, null, first)").alias("original"))
    date = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    return written(planned.mapInArrow(_write(folder, date), INDEX), "warc-index")


@lru_cache(maxsize=4)
def _bundle(path: str):
    files, name = pafs.FileSystem.from_uri(path)
    file = files.open_input_file(name)
    return file, read_seek_table(file)


_RECORD = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def _read(keep_payload: bool):
    schema = _RECORD if keep_payload else _RECORD.remove(5)

    def read(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[dict]:
            held, content = None, b""
            for batch in stream:
                for page, bundle, frame, start, length in zip(*(c.to_pylist() for c in batch.columns)):
                    if (bundle, frame) != held:
                        file, frames = _bundle(bundle)
                        file.seek(frames[frame][0])
                        content = zstandard.ZstdDecompressor().decompress(file.read(frames[frame][1]))
                        held = bundle, frame
                    fields, payload = parse(content[start:start + length])
                    revisit = fields["WARC-Type"] == "revisit"
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"record of page {page} in {bundle} is damaged")
                    yield {"page_id": page, "payload_bytes": int(fields["WARC-Payload-Length"]), "payload_digest": digest,
                           "record_type": fields["WARC-Type"], "payload": payload,
                           "refers_to": int(fields["WARC-Refers-To"][len("<urn:page:"):-1]) if revisit else None}

        return batches(records(), schema, 1_000)

    return read


def read_archives(index: DataFrame, keep_payload: bool = True) -> DataFrame:
    """The indexed records: page_id, payload_bytes, payload_digest, record_type, refers_to and their stored payload.

    Size and digest are those of the full payload, also for a revisit, whose
    stored payload is empty. Stored payloads are checked against their digest.
    """
    schema = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
              + ", payload binary" * keep_payload)
    # The index is small and says nothing of the work, which is in the records it points at.
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, size // TASK_BYTES)
    ordered = index.repartition(tasks, "bundle", "frame").sortWithinPartitions("bundle", "frame", "start")
    return ordered.mapInArrow(_read(keep_payload), schema)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` under the checkpoint folder and read every record's headers back."""
    folder = f"{run_folder(pages.sparkSession, 'warc')}/bundles"
    return read_archives(write_archives(pages, folder), keep_payload=False)

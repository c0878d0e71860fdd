"""Compress vectors to one byte per part with learnt codebooks, searched by Orchard's method.

Vectors are cut into equal parts, and every part position has a codebook of a
few dozen entries. A part is stored as the index of its nearest entry. To find
that entry, each one keeps the list of all others, sorted by distance. The
search walks the list of the best entry so far; on meeting a nearer one it
goes on in that one's list, and it stops where the list is further away than
twice the current distance, as no entry beyond can be nearer. Entries seen
once are marked and never measured again. The answer is exact.

All arithmetic is on whole numbers (components times 256, rounded down), so
results don't depend on how Spark divides the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256
#: Largest component whose squared distances and sums surely fit into 64 bits.
LARGEST = 2.0**20


class Codebooks:
    """Entries of shape (parts, entries, width) with every entry's neighbours in order of distance."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.parts, self.size, self.width = entries.shape
        apart = np.square(entries[:, :, None] - entries[:, None]).sum(axis=3)
        order = np.argsort(apart, axis=2, kind="stable")
        self._flat = entries.reshape(-1, self.width)
        self._neighbours = order.reshape(-1, self.size)
        self._reach = np.take_along_axis(apart, order, axis=2).reshape(-1, self.size)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each part's nearest entry (of equal ones the first) and its squared distance.

        All parts search at once: a step looks at the next entry in each one's current list.
        """
        wanted = vectors.reshape(-1, self.width)
        book = np.tile(np.arange(self.parts) * self.size, len(vectors))
        best = np.zeros(len(wanted), np.int64)
        distance = np.square(wanted - self._flat[book]).sum(axis=1)
        seen = np.zeros((len(wanted), self.size), bool)
        seen[:, 0] = True
        place = np.zeros(len(wanted), np.int64)
        active = np.arange(len(wanted))
        while len(active):
            row, at = book[active] + best[active], place[active]
            within = self._reach[row, at] <= 4 * distance[active]
            active, row, at = active[within], row[within], at[within]
            entry = self._neighbours[row, at]
            place[active] += 1
            new = ~seen[active, entry]
            asking, entry = active[new], entry[new]
            seen[asking, entry] = True
            found = np.square(wanted[asking] - self._flat[book[asking] + entry]).sum(axis=1)
            nearer = (found < distance[asking]) | ((found == distance[asking]) & (entry < best[asking]))
            moving = asking[nearer]
            best[moving], distance[moving], place[moving] = entry[nearer], found[nearer], 0
            active = active[place[active] < self.size]
        return best.reshape(-1, self.parts), distance.reshape(-1, self.parts)


def usable(vectors: DataFrame, vector_column: str = "embedding") -> DataFrame:
    """Rows whose vector is there and holds neither nulls nor non-finite components."""
    sound = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.coalesce(sound, F.lit(False)))


def _whole(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long vectors as a matrix of whole numbers."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(values) and np.abs(values).max() > LARGEST:
        raise ValueError(f"a vector has a component beyond {LARGEST:.0f}")
    return np.floor(values * SCALE).astype(np.int64).reshape(len(column), -1)


def learn_codebooks(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    parts: int = 16, entries: int = 64, rounds: int = 2) -> Codebooks | None:
    """Codebooks that start as the vectors with the smallest ids and follow their parts' means.

    In each of ``rounds`` passes over all vectors, an entry moves to the mean,
    rounded down, of the parts nearest to it; an entry without parts stays. Only
    sums come back to the driver, one per component of a codebook. Vectors
    that ``usable`` refuses play no part. None if no vector is left. The first
    vector's length must be a multiple of ``parts``; others of another length are passed over.
    """
    rows = usable(vectors, vector_column).select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    first = rows.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()
    if not first:
        return None
    length = len(first[0].vector)
    if length == 0 or length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    start = _whole(pa.array([r.vector for r in first if len(r.vector) == length], pa.list_(pa.float64())))
    books = Codebooks(start.reshape(len(start), parts, -1).transpose(1, 0, 2))
    same_length = rows.filter(F.size("vector") == length).select("vector")
    for _ in range(rounds):
        books = _moved(same_length, books)
    return books


def _moved(rows: DataFrame, books: Codebooks) -> Codebooks:
    shape = books.entries.shape
    cells = shape[0] * shape[1]

    def add_up(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(cells, np.int64), np.zeros((cells, books.width), np.int64)
        for batch in stream:
            vectors = _whole(batch.column(0))
            cell = (books.nearest(vectors)[0] + np.arange(books.parts) * books.size).ravel()
            order = np.argsort(cell, kind="stable")
            held, begins = np.unique(cell[order], return_index=True)
            sums[held] += np.add.reduceat(vectors.reshape(-1, books.width)[order], begins, axis=0) if len(held) else 0
            counts += np.bincount(cell, minlength=cells)
        yield pa.RecordBatch.from_pydict({"place": np.arange(sums.size), "total": sums.ravel(),
                                          "parts": np.repeat(counts, books.width)})

    added = rows.mapInArrow(add_up, "place long, total long, parts long").groupBy("place").agg(
        F.sum("total").alias("total"), F.sum("parts").alias("parts")).collect()
    moved = books.entries.ravel().copy()
    for row in added:
        if row.parts:
            moved[row.place] = row.total // row.parts
    return Codebooks(moved.reshape(shape))


def encode_vectors(vectors: DataFrame, books: Codebooks | None, vector_column: str = "embedding") -> DataFrame:
    """``vectors`` without the vector but with its ``code``, a byte per part, and ``error``, its squared distance.

    Rows that ``usable`` refuses, and vectors of another length than the
    codebooks', are left out; without codebooks all are. Repeated rows each get
    their code. Input columns named ``code`` or ``error`` are replaced.
    """
    kept = [c for c in vectors.columns if c not in (vector_column, "code", "error")]
    length = 0 if books is None else books.parts * books.width
    source = usable(vectors, vector_column).filter((F.size(vector_column) == length) & F.lit(books is not None)).select(
        F.col(vector_column).alias("encoded"), *(F.col(f"`{c}`") for c in kept))

    def encode(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            codes, errors = books.nearest(_whole(batch.column(0)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary()),
                 pa.array(errors.sum(axis=1))], [*batch.schema.names[1:], "code", "error"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[1:]), "code binary", "error long"])
    return source.mapInArrow(encode, schema)

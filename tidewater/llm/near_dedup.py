"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard verification.

A document is the set of its distinct five-word shingles. One permutation
scatters the shingles over a fixed universe, a second one ranks them, and
signature coordinate k is the smallest rank after shifting the second
permutation circularly by k places. So two permutations give all coordinates.
Documents that agree on a whole band of coordinates are candidates, and a link
needs ``intersection / union >= similarity`` on the full shingle sets.

Groups of copies can be huge, so pairs are never rows. Documents with equal
sets count once. The rest meet in blocks of bounded size inside tasks: first
around the smallest document they share a band with, then, only where a band
still holds documents of different groups, those outside its largest group
against all others. For that the band is cut into tiles, and two tiles make a
block, so each pair meets once. Bands around one large group hold mostly the
same documents, so they are compared as one where that takes fewer rows. Where
there are so many groups that tiles would be copied often, such as pages that
share a template and little else, documents meet by their rarest shingles
instead, of which two near copies always share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import WordHashes, mix, text_bytes, window_hashes, written

SHINGLE_WORDS = 5
#: 32 bands of 4 coordinates miss a pair at similarity 0.75 about 5 times in a million.
BANDS, ROWS = 32, 4
#: Places of the circulant permutation.
UNIVERSE = 1 << 20
#: Documents, and shingles, of one tile; a block of a comparison holds one tile or two.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 128, 1_000_000
#: Blocks that a band's documents stand in on average before rare shingles narrow the comparison.
COPIES = 8
#: Rows of 64 bits that note which ids have candidates.
NOTED = 1 << 19


def shingle_set(text: bytes | None, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a text of fewer words is one shingle."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(window_hashes(hashes.of(words), min(SHINGLE_WORDS, len(words))))


@lru_cache(maxsize=1)
def _shifted_ranks() -> np.ndarray:
    """Row i holds the ranks of place i under every shift of the second permutation."""
    ranks = np.random.default_rng(20_240_301).permutation(UNIVERSE).astype(np.uint32)
    count = BANDS * ROWS
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[:count - 1]]), count)


def _places(shingles: np.ndarray) -> np.ndarray:
    return (mix(shingles) >> np.uint64(44)).astype(np.int64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest rank of a non-empty shingle set under each circular shift."""
    places = _places(shingles)
    ranks = _shifted_ranks()
    return np.minimum.reduce([ranks[places[i:i + 4096]].min(axis=0) for i in range(0, len(places), 4096)])


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, the band's number included."""
    key = np.arange(BANDS, dtype=np.uint64)
    for column in coordinates.reshape(BANDS, ROWS).T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key.view(np.int64)


def _sketch(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in stream:
        sizes, digests, bands = [], [], []
        for text in text_bytes(batch.column(1)):
            shingles = shingle_set(text, hashes)
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles) if len(shingles) else None)
            bands.append(band_keys(signature(shingles)) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(bands, pa.list_(pa.int64()))], ["id", "n_shingles", "digest", "bands"])


def _sets(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in stream:
        sets = [shingle_set(text, hashes).tobytes() for text in text_bytes(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])


def _find(parents: list[int], i: int) -> int:
    while parents[i] != i:
        parents[i] = parents[parents[i]]
        i = parents[i]
    return i


def linked_within(ids: list[int], sets: list[np.ndarray], groups: list[int], asks: list[bool],
                  answers: list[bool], percent: int) -> list[tuple[int, int]]:
    """Links among a block's documents, as few as keep its connected documents connected.

    Compares each document that asks with those of other groups that answer
    and are neither too small nor too large to be linked with it.
    """
    values, flat = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    stops = np.cumsum(sizes)
    group = np.array(groups)
    pool = np.flatnonzero(answers)
    pool = pool[np.argsort(sizes[pool], kind="stable")]
    if not len(pool):
        return []
    answering = np.concatenate([flat[stops[j] - sizes[j]:stops[j]] for j in pool])
    starts = np.concatenate([[0], np.cumsum(sizes[pool])])
    present = np.zeros(len(values), np.int32)
    parents, links = list(range(len(ids))), []
    for i in np.flatnonzero(asks):
        low = np.searchsorted(100 * sizes[pool], percent * sizes[i])
        high = np.searchsorted(percent * sizes[pool], 100 * sizes[i], side="right")
        if low >= high:
            continue
        own, others = flat[stops[i] - sizes[i]:stops[i]], pool[low:high]
        present[own] = 1
        shared = np.add.reduceat(present[answering[starts[low]:starts[high]]], starts[low:high] - starts[low])
        present[own] = 0
        close = 100 * shared >= percent * (sizes[others] + sizes[i] - shared)
        for j in others[close & (group[others] != group[i])]:
            a, b = _find(parents, int(i)), _find(parents, int(j))
            if a != b:
                parents[a] = b
                links.append((ids[i], ids[j]))
    return links


def _link_blocks(percent: int):
    """A block's rows lie together in a partition; each block is compared as soon as it is complete."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []

        def links() -> pa.RecordBatch:
            ids, groups, asks, answers, sets = zip(*held)
            found = linked_within(ids, [np.frombuffer(s, np.uint64) for s in sets], groups, asks, answers, percent)
            return pa.RecordBatch.from_arrays(
                [pa.array([a for a, _ in found], pa.int64()), pa.array([b for _, b in found], pa.int64())], schema=schema)

        for batch in stream:
            cells, blocks, *rest = (column.to_pylist() for column in batch.columns)
            for cell, block, *row in zip(cells, blocks, *rest):
                if (cell, block) != key:
                    if len(held) > 1:
                        yield links()
                    key, held = (cell, block), []
                held.append(row)
        if len(held) > 1:
            yield links()

    return compare


def _compare(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links among the members (cell, block, id, group, asks, answers) of each block."""
    return (members.join(sets, "id").select("cell", "block", "id", "group", "asks", "answers", "shingles")
            .repartition("cell", "block").sortWithinPartitions("cell", "block")
            .mapInArrow(_link_blocks(percent), "a long, b long"))


def _likely_among(corpus: DataFrame, ids: DataFrame) -> DataFrame:
    """The corpus's rows with one of the ids and a few others, found by a bitmap of hashed ids without moving any text.

    The bitmap's size is bounded, so the more ids there are, the more others pass.
    """
    place, bit = F.expr(f"pmod(xxhash64(id), {NOTED})"), F.expr("shiftleft(1L, cast(pmod(xxhash64(id, 1), 64) as int))")
    noted = ids.groupBy(place.alias("place")).agg(F.bit_or(bit).alias("bits"))
    return (corpus.withColumn("place", place).join(F.broadcast(noted), "place")
            .filter(F.col("bits").bitwiseAND(bit) != 0).select(corpus.columns))


def _block_count(documents, shingles):
    return F.ceil(F.greatest(documents / BLOCK_DOCUMENTS, shingles / BLOCK_SHINGLES)).cast("int")


def _with_tiles(cells: DataFrame) -> DataFrame:
    """Adds the number of tiles for documents that ask and for the others, and the blocks each then stands in on average."""
    whole = _block_count(F.col("n"), F.col("weight")) == 1
    return (cells.withColumn("askers", F.when(whole, 1).otherwise(_block_count(F.col("asking"), F.col("asking_weight"))))
            .withColumn("others", F.when(whole, 0).otherwise(
                _block_count(F.col("n") - F.col("asking"), F.col("weight") - F.col("asking_weight"))))
            .withColumn("copies", F.expr("(asking * (askers + others) + (n - asking) * askers) / n")))


def _open_bands(members: DataFrame) -> DataFrame:
    """Bands that hold documents not yet compared, each with the ``place`` where they meet and its numbers of tiles.

    A pair needs comparing if one of the two ``leads``. So either the leading
    documents ask or those outside the largest group, whichever are fewer.
    Bands with the same largest group share a place if that takes fewer rows.
    """
    groups = members.groupBy("band", "group").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("weight"), F.count_if("leads").alias("leading"),
        F.sum(F.expr("if(leads, n_shingles, 0)")).alias("leading_weight"),
        F.min("cell").alias("low"), F.max("cell").alias("high"), F.max("blocks").alias("blocks"),
        F.sum(F.xxhash64("id", "leads").cast("decimal(20,0)")).alias("print"))
    bands = (groups.groupBy("band").agg(
        F.max(F.struct("n", "weight", "group")).alias("largest"), F.sum("n").alias("n"), F.sum("weight").alias("weight"),
        F.sum("leading").alias("leading"), F.sum("leading_weight").alias("leading_weight"), F.count("*").alias("groups"),
        F.min("low").alias("low"), F.max("high").alias("high"), F.max("blocks").alias("blocks"), F.sum("print").alias("print"))
        .filter("groups > 1 and leading > 0 and (low != high or blocks > 1)"))  # else one block has compared them all
    # Bands with the same members ask the same questions; one of them is enough.
    once = bands.groupBy("print", "n", "weight").agg(
        F.min(F.struct("band", "largest", "leading", "leading_weight")).alias("first")).select("n", "weight", "first.*")
    bands = _with_tiles(written(once.withColumn("by_lead", F.expr("leading <= n - largest.n")).select(
        "band", "n", "weight", "by_lead", F.col("largest.group").alias("largest"),
        F.expr("if(by_lead, leading, n - largest.n)").alias("asking"),
        F.expr("if(by_lead, leading_weight, weight - largest.weight)").alias("asking_weight")), "asking-bands"))
    together = _with_tiles(
        members.join(bands.select("band", "largest"), "band").groupBy("largest", "id", "group")
        .agg(F.max("n_shingles").alias("size")).withColumn("asks", F.expr("`group` != largest"))
        .groupBy("largest").agg(F.count("*").alias("n"), F.sum("size").alias("weight"), F.count_if("asks").alias("asking"),
                                F.sum(F.expr("if(asks, size, 0)")).alias("asking_weight")))
    shared = (together.join(bands.groupBy("largest").agg(F.sum(F.expr("n * copies")).alias("apart")), "largest")
              .filter("n * copies < apart").select("largest", F.struct("askers", "others", "copies").alias("shared")))
    return bands.join(shared, "largest", "left").select(
        "band", "largest", F.expr("by_lead and shared is null").alias("by_lead"),
        F.expr("if(shared is null, band, largest)").alias("place"),
        *[F.coalesce(f"shared.{name}", name).alias(name) for name in ("askers", "others", "copies")])


def _tiled(members: DataFrame, bands: DataFrame) -> DataFrame:
    """The members of each block; a block is a tile that asks and one that answers, or one tile by itself."""
    return (members.join(bands, "band")
            .select("place", "id", "group", "askers", "others", F.expr("if(by_lead, leads, `group` != largest)").alias("asks")).distinct()
            .withColumn("tile", F.expr("if(asks or others = 0, pmod(xxhash64(id), askers), "
                                       "askers + pmod(xxhash64(id), greatest(others, 1)))"))
            .withColumn("other", F.explode(F.expr("sequence(0, if(asks, askers + others, askers) - 1)")))
            .select(F.col("place").alias("cell"),
                    F.expr("least(tile, other) * (askers + others) + greatest(tile, other)").cast("long").alias("block"),
                    "id", "group", F.expr("asks and tile <= other").alias("asks"), F.expr("tile >= other").alias("answers")))


def _place_counts(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(UNIVERSE, np.int64)
    for batch in stream:
        for shingles in batch.column(0).to_pylist():
            np.add.at(counts, _places(np.frombuffer(shingles, np.uint64)), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["place", "n"])


def _rarest(counts: np.ndarray, percent: int):
    """The rarest shingles of each document, as many as it takes for near copies to share one, with its other columns.

    In any common order of shingles, the first one that two linked documents
    share stands among the first ``n - least shared + 1`` of each. The smaller
    document shares more of its own, so fewer of its shingles lead.
    """
    def rarest(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            rows, bands, leads = [], [np.empty(0, np.uint64)], [np.empty(0, bool)]
            for row, raw in enumerate(batch.column(0).to_pylist()):
                shingles = np.frombuffer(raw, np.uint64)
                n = len(shingles)
                first = np.lexsort((shingles, counts[_places(shingles)]))[:n + 1 + -percent * n // 100]
                rows += [row] * len(first)
                bands.append(shingles[first])
                leads.append(np.arange(len(first)) < n + 1 + -2 * percent * n // (100 + percent))
            about = [column.take(pa.array(rows, pa.int64())) for column in batch.columns[1:]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(bands).view(np.int64)), pa.array(np.concatenate(leads)), *about],
                ["band", "leads", *batch.schema.names[1:]])

    return rarest


def _by_rare_shingles(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The same documents, with their rarest shingles as bands."""
    documents = written(members.drop("band", "leads").distinct(), "crowded-documents")
    theirs = sets.join(documents, "id").select("shingles", *documents.columns)
    found = theirs.select("shingles").mapInArrow(_place_counts, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(UNIVERSE, np.int64)
    counts[found.column("place").to_numpy()] = found.column("n").to_numpy()
    about = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in documents.schema)
    return written(theirs.mapInArrow(_rarest(counts, percent), f"band long, leads boolean, {about}"), "rare-shingles")


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links (a, b)``; the component is its smallest id.

    Each round takes the smallest label among a node's neighbours and then that
    label's own label, so chains shorten by a multiple every time.
    """
    links = links.filter("a != b")
    edges = written(links.union(links.select("b", "a")).distinct(), "edges")
    labels = written(edges.groupBy(F.col("a").alias("id"))
                     .agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = (edges.join(labels.withColumnRenamed("id", "b"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        lower = labels.join(near, "id").select("id", "component", F.least("component", "near").alias("near"))
        heads = labels.select(F.col("id").alias("near"), F.col("component").alias("head"))
        moved = written(lower.join(heads, "near").select(
            "id", F.least("near", "head").alias("component"), (F.least("near", "head") < F.col("component")).alias("moved")),
            "labels")
        labels = moved.select("id", "component")
        if moved.filter("moved").isEmpty():
            return labels


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    percent: int = 75) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when ``percent`` of their shingles' union is shared;
    ``component_id`` is the smallest id that links reach, and the document with
    that id is kept. Null and empty texts have no shingles and are linked with
    nothing. A null id gives a null component and is kept, as nothing can
    refer to it. Ids are whole numbers; rows that repeat an id are linked by
    their own texts and share the id's fate. Other columns play no part.
    """
    corpus = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = written(corpus.mapInArrow(_sketch, "id long, n_shingles long, digest binary, bands array<long>"), "sketches")
    distinct = written(sketches.filter("id is not null and digest is not null")
                       .groupBy("digest", "n_shingles", "bands").agg(F.min("id").alias("id")), "distinct-sets")

    banded = distinct.select("id", "n_shingles", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("centre"), F.count("*").alias("n")).filter("n > 1")
    # A document's bands stay together until they are compared again, so that joins by id pass on one row for it.
    nearest = written(banded.join(shared.drop("n"), "band").groupBy("id", "n_shingles").agg(
        F.min("centre").alias("cell"), F.collect_list("band").alias("bands")), "nearest")
    blocks = nearest.groupBy("cell").agg(_block_count(F.count("*"), F.sum("n_shingles")).alias("blocks"))
    cells = written(nearest.join(blocks, "cell"), "cells")
    having = cells.select("id").distinct()
    # Not a semi-join: Spark would move that below the bitmap's join and shuffle every text.
    sets = written(_likely_among(corpus, having).join(having, "id").select("id", "text")
                   .mapInArrow(_sets, "id long, shingles binary").filter("length(shingles) > 0"), "shingle-sets")

    # Every block of a cell holds its centre, so that blocks of one group meet in it.
    around = cells.withColumn("block", F.explode(F.expr(
        "if(id = cell, sequence(0, blocks - 1), array(cast(pmod(xxhash64(id), blocks) as int)))"))).select(
        "cell", F.col("block").cast("long").alias("block"), "id", F.col("id").alias("group"), F.lit(True).alias("asks"), F.lit(True).alias("answers"))
    links = written(_compare(around, sets, percent), "links")
    groups = connected_components(links)

    grouped = written(cells.join(groups, "id", "left").select(
        F.explode("bands").alias("band"), "id", "n_shingles", "cell", "blocks", F.coalesce("component", "id").alias("group"),
        F.lit(True).alias("leads")), "grouped-members")
    bands = written(_open_bands(grouped), "open-bands")
    rest = _tiled(grouped, bands.filter(F.col("copies") <= COPIES))
    crowded = bands.filter(F.col("copies") > COPIES)
    if not crowded.isEmpty():
        rare = _by_rare_shingles(grouped.join(crowded, "band", "left_semi"), sets, percent)
        rest = rest.union(_tiled(rare, _open_bands(rare)))
    late = _compare(rest, sets, percent)
    group_of = groups.select("id", "component")
    late = written(late.join(group_of.toDF("a", "ga"), "a", "left").join(group_of.toDF("b", "gb"), "b", "left")
                   .select(F.coalesce("ga", "a").alias("a"), F.coalesce("gb", "b").alias("b")), "late-links")
    merged = connected_components(late).toDF("component", "merged")
    final = groups.join(merged, "component", "left").select("id", F.coalesce("merged", "component").alias("component"))
    alone = merged.select(F.col("component").alias("id"), F.col("merged").alias("component")).join(groups, "id", "left_anti")
    named = distinct.select("digest", "id").join(final.union(alone), "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component"))
    return (sketches.join(written(named, "components"), "digest", "left")
            .select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component"))
            .select(F.col("id").alias(id_column), "n_shingles", F.col("component").alias("component_id"),
                    F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept")))

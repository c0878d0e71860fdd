"""Vector codes compared with a search of all entries, and codebooks with plain means."""

import numpy as np
import pytest

from tidewater.llm.vector_codes import SCALE, Codebooks, encode_vectors, learn_codebooks

SCHEMA = "vec_id long, embedding array<float>, label int, error string"


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], i % 3, "old")
                                  for i, v in enumerate(vectors)], SCHEMA)


def plain_codes(whole, books):
    """Codes and errors from the distance to every entry; ``whole`` has the shape (vectors, parts, width)."""
    apart = np.square(whole[:, :, None] - books[None]).sum(axis=3)
    return apart.argmin(axis=2), apart.min(axis=2)


def test_search_equals_all_distances():
    rng = np.random.default_rng(5)
    for spread in (2, 50, 5000):  # a small spread gives many ties and equal entries
        books = rng.integers(-spread, spread, (16, 64, 4))
        vectors = rng.integers(-2 * spread, 2 * spread, (500, 64))
        for got, expected in zip(Codebooks(books).nearest(vectors), plain_codes(vectors.reshape(500, 16, 4), books)):
            assert (got == expected).all()


def test_codebooks_follow_the_means(spark):
    vectors = np.random.default_rng(6).normal(size=(300, 8)).astype(np.float32)
    books = learn_codebooks(table(spark, vectors).repartition(7), parts=4, entries=10)
    whole = np.floor(vectors.astype(np.float64) * SCALE).astype(np.int64).reshape(300, 4, 2)
    entries = whole[:10].transpose(1, 0, 2).copy()
    for _ in range(2):
        codes, _errors = plain_codes(whole, entries)
        for part in range(4):
            for entry in np.unique(codes[:, part]):
                members = whole[codes[:, part] == entry, part]
                entries[part, entry] = members.sum(axis=0) // len(members)
    assert (books.entries == entries).all()
    codes, errors = plain_codes(whole, entries)
    rows = encode_vectors(table(spark, vectors), books).orderBy("vec_id").collect()
    assert [list(r.code) for r in rows] == codes.tolist() and [r.error for r in rows] == errors.sum(axis=1).tolist()


def test_unusable_vectors_and_empty_tables(spark):
    odd = table(spark, [None, [1, None, 3, 4], [1, 2, float("nan"), 4], [1, 2, 3, float("inf")], [1, 2, 3, 4], [1, 2, 3, 4], [1, 2]])
    books = learn_codebooks(odd, parts=2, entries=3)
    rows = encode_vectors(odd.unionByName(odd), books).collect()
    assert sorted(r.vec_id for r in rows) == [4, 4, 5, 5] and {(bytes(r.code), r.error) for r in rows} == {(b"\0\0", 0)}
    assert learn_codebooks(odd.limit(0)) is None and encode_vectors(odd, None).count() == 0
    with pytest.raises(ValueError):
        learn_codebooks(odd, parts=3)

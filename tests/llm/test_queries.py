"""The digest columns that the corpus queries derive from their operators, over small made tables."""

import hashlib
import zlib

from tidewater.llm import queries

# Made-up texts and credentials.
TEXTS = ["Licensed under the MIT License. token=abcdefgh", "the quick brown fox " * 9, None, "le renard brun saute " * 9,
         "GENERAL public license, mit license", "12 34", "key AKIA" + "Q" * 16 + " secret: 123456"]


def tables(spark, folder):
    docs = [(i, text, ["en", "fr", None][i % 3]) for i, text in enumerate(TEXTS * 3)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    vectors = [(i, None if i == 5 else [i / 7 + j / 3 for j in range(64)], i % 4 or None) for i in range(90)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    return docs


def test_secrets_and_licences(spark, scratch):
    docs = tables(spark, scratch)
    for row in queries.document_secrets(spark, scratch).collect():
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        assert (row.n_assign, row.n_access, row.n_hex) == {0: (1, 0, 0), 6: (1, 1, 0)}.get(row.doc_id % 7, (0, 0, 0))
    found = {r.doc_id: r for r in queries.document_licenses(spark, scratch).collect()}
    assert len(found) == len(docs)
    assert (found[4].n_words, found[4].n_base, found[4].first_word, found[4].last_word, found[4].base_labels) == (5, 2, 0, 3, "gpl,mit")
    assert (found[2].n_words, found[2].n_base, found[2].first_word, found[2].labels, found[2].score) == (0, 0, None, "", 0.0)


def test_languages_are_not_learnt_from_held_out_documents(spark, scratch):
    docs = tables(spark, scratch)
    found = {r.doc_id: r for r in queries.document_languages(spark, scratch).collect()}
    assert all(found[i].held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i, _, _ in docs)
    assert {found[i].lang_pred for i in (2, 5)} == {"und"} and found[1].lang_pred in ("en", "fr")


def test_vector_errors_add_up_by_label(spark, scratch):
    tables(spark, scratch)
    rows = queries.vector_codes_report(spark, scratch).collect()
    assert len(rows) == 89 and all(len(r.code) == 32 and int(r.code, 16) >= 0 for r in rows)
    sums = {}
    for r in rows:
        sums[r.vec_id % 4] = sums.get(r.vec_id % 4, 0) + r.error
    assert all(r.label_error == sums[r.vec_id % 4] for r in rows) and len({r.codebooks_sha256 for r in rows}) == 1

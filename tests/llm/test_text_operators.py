"""Language, encoding, contamination, passages, archives, secrets, lines and preferences on small made rows."""

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import types as T

from tidewater.llm import bpe, decontamination, language, line_dedup, preference, secrets, substring_dedup, warc

ODD = [None, "", " \n", "word", "Été", "漢字" * 3_000, "a b\tc\x0bd", "same words here", "same words here"]


def table(spark, rows, **columns):
    kinds = {int: T.LongType(), str: T.StringType(), bool: T.BooleanType()}
    return spark.createDataFrame(rows, T.StructType([T.StructField(n, kinds[k]) for n, k in columns.items()]))


def documents(spark, texts, **extra):
    return table(spark, [(i, t, *("clash" for _ in extra)) for i, t in enumerate(texts)], doc_id=int, text=str, **extra)


def sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_language_is_learnt_from_labelled_texts(spark):
    rng = random.Random(1)
    words = {"aa": ["kalo", "miru", "tesa", "polin"], "bb": ["xeth", "wrong", "shrub", "thick"]}
    rows = [(" ".join(rng.choices(words[lang], k=20)), lang) for lang in words for _ in range(40)]
    model = language.train(table(spark, rows + [(None, "aa"), ("123", "bb"), ("kalo", None)], text=str, lang=str))
    texts = ["miru polin tesa kalo", "thick shrub xeth", "12 34", None, "", "kalo " * 20_000]
    found = language.identify(documents(spark, texts, score=str), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["aa", "bb", "und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in found)
    assert language.train(table(spark, [], text=str, lang=str)) is None
    assert {r.lang_pred for r in language.identify(documents(spark, ["x"]), None).collect()} == {"und"}


def test_chunked_encoding_equals_whole_texts(spark, monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    rng = random.Random(2)
    base = " ".join(rng.choices(["Don't", "stop,", "ΣΑΣ", "é́", "x y", "a\x1cb", "漢字漢字", "<|endoftext|>"], k=3_000))
    texts = [*ODD, base, base[500:] + "tail", base.replace(" ", ""), " " * 2_000]
    found = bpe.encode_texts(documents(spark, texts, n_tokens=str), path).orderBy("doc_id").collect()
    for row, text in zip(found, texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids
        assert row.ids == ids and row.n_tokens == len(ids)
        assert row.ids_sha256 == sha(np.array(ids, "<u4").tobytes())
        assert row.decoded_sha256 == sha(plain.decode(ids, skip_special_tokens=False))
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 2_000)
    encoder = bpe.ChunkEncoder(path)
    for text in [*texts, *texts]:
        assert np.frombuffer(encoder.encode([text or ""])[0], "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("block", [10**9, 60])
def test_contamination_equals_plain_window_search(spark, block):
    """A small block size broadcasts the benchmark in several parts."""
    rng = random.Random(3)
    items = [" ".join(rng.choices("abcdefgh", k=n)) for n in (30, 20, 13, 5, 1)] + [None, "--", "One two, THREE"]
    texts = [*ODD, "x " * 30 + items[0].upper(), items[1][10:], "zz " + items[2].replace(" ", "-"), "one Two three " * 4,
             "q " * 200 + items[4], " ".join(rng.choices("abcdefgh", k=200))]
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = lambda t: [w for w in split.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))]
    found = decontamination.find_contamination(documents(spark, texts, n_hit=str), table(
        spark, list(enumerate(items)), item_id=int, text=str), block_characters=block).orderBy("doc_id").collect()
    assert len(found) == len(texts)
    for row, text in zip(found, texts):
        words, hit, names = lower(text), set(), set()
        for name, item in enumerate(map(lower, items)):
            size = min(13, len(item))
            windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    names.add(str(name))
        assert (row.n_words, row.n_hit, row.n_items) == (len(words), len(hit), len(names))
        assert row.items_sha256 == sha(",".join(sorted(names)))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_removing_contaminated_documents_keeps_columns(spark):
    docs = documents(spark, ["one two three", "other words", None], n_words=str)
    kept = decontamination.without_contaminated(docs, table(spark, [(1, "two three")], item_id=int, text=str))
    assert kept.columns == docs.columns
    assert sorted(kept.collect()) == [(1, "other words", "clash"), (2, None, "clash")]
    assert decontamination.without_contaminated(docs, table(spark, [], item_id=int, text=str)).count() == 3


@pytest.mark.parametrize("slab", [16_000_000, 300])
def test_repeated_passages_equal_plain_search(spark, monkeypatch, slab):
    """Small slabs and groups make repeats meet across batches as well as within them."""
    monkeypatch.setattr(substring_dedup, "SLAB_BYTES", slab)
    monkeypatch.setattr(substring_dedup, "GROUP_WINDOWS", 50 if slab == 300 else 1_000_000)
    rng = random.Random(4)
    passage = [f"p{i}" for i in range(40)]
    texts = [*ODD, *(" ".join([*rng.choices("abcdefghij", k=15), *passage[rng.randrange(12):], *rng.choices("klmno", k=9)])
                     for _ in range(25)), "loop " * 70, " ".join(passage), " ".join(passage)]
    found = substring_dedup.without_repeats(documents(spark, texts, n_words=str)).orderBy("doc_id").collect()
    seen = set()
    for row, text in zip(found, texts):
        words, gone = re.findall("[^\x20\x09-\x0D]+", text or ""), set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (row.n_words, row.n_removed, row.kept_text, row.kept_sha256) == (len(words), len(gone), kept, sha(kept))


def test_common_line_among_different_texts_is_passed_on(spark, monkeypatch):
    """A made-up licence line stands in every text, so one anchor has more windows than a task compares at a time."""
    monkeypatch.setattr(substring_dedup, "GROUP_WINDOWS", 100)
    monkeypatch.setattr(substring_dedup, "SLAB_BYTES", 2_000)
    rng = random.Random(7)
    line = "this file may be used under the terms below and comes without any warranty".split()
    around = [" ".join(rng.choices("abcdefghijklmnop", k=12)) for _ in range(8)]
    texts = [" ".join([around[rng.randrange(8)], *line, around[rng.randrange(8)]]) for _ in range(120)]
    docs = documents(spark, texts)
    found = substring_dedup.without_repeats(docs).orderBy("doc_id").collect()
    seen = set()
    for row, text in zip(found, texts):
        words, gone = text.split(), set()
        for i in range(len(words) - 19):
            if tuple(words[i:i + 20]) in seen:
                gone.update(range(i, i + 20))
            seen.add(tuple(words[i:i + 20]))
        assert (row.n_removed, row.kept_text) == (len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))


def test_no_more_windows_of_an_anchor_are_held_than_compared_at_a_time(monkeypatch):
    monkeypatch.setattr(substring_dedup, "GROUP_WINDOWS", 10)
    rows = [(1, 0, 0)] * 2 + [(2, d, 0) for d in range(40)] + [(3, 7, 0), (3, 8, 0)]
    runs = [pa.RecordBatch.from_pylist([{"anchor": a, "doc": d, "start": s, "prints": b"sixsix"} for a, d, s in rows[i:i + 4]],
                                       substring_dedup._RUNS) for i in range(0, len(rows), 4)]
    out = pa.Table.from_batches(substring_dedup._repeats(20)(iter(runs))).to_pylist()
    assert [r["doc"] for r in out if r["anchor"] == 2] == list(range(40))
    assert [(r["doc"], r["start"], r["stop"]) for r in out if r["anchor"] is None] == [(0, 0, 20), (8, 0, 20)]


def test_records_have_the_required_headers():
    fields, payload = warc.parse(warc.record(3, "http://a/", b"x" * 9, "00", None, "2024-03-01T00:00:00Z"))
    assert {"WARC-Record-ID", "Content-Length", "WARC-Date", "WARC-Type"} <= fields.keys() and payload == b"x" * 9


def test_archives_read_back(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 400)
    body = "<p>" + "é" * 80
    rows = [(5, "http://a/", body), (2, None, body), (9, "http://b/", None), (1, "http://c/\r\nX: y", "short"),
            (3, "http://d/", "short"), (None, "http://e/", body), (7, "", "x\r\n\r\ny" * 90_000)]
    index = warc.write_archives(table(spark, rows, page_id=int, url=str, html=str), f"{scratch}/bundles")
    found = {r.page_id: r for r in warc.read_archives(index).collect()}
    for page, _, html in rows:
        data = (html or "").encode()
        refers = 2 if html == body and page != 2 else None
        assert (found[page].payload_bytes, found[page].payload_digest, found[page].refers_to) == (len(data), sha(data), refers)
        assert found[page].record_type == ("revisit" if refers else "response")
        assert bytes(found[page].payload) == (b"" if refers else data)
    assert warc.archive_round_trip(table(spark, [], page_id=int, url=str, html=str)).count() == 0


# Invented credentials, only shaped like real ones.
MADE_UP = ["token: abc secret=defghi", "é😀 password = 'abcdef' AKIA" + "B" * 16, "f" * 23, "0" * 24 + "g" + "a" * 30,
           "secret=token: abcdefgh", "api_key=" + "k" * 9 + " API-KEY:zzzzzzz apikey:q", "AKIA" * 6, None, "", "x" * 200_000,
           " ".join(["0123456789abcdef" * 4, "and"] * 40_000)]


def test_secrets_equal_plain_matches_and_blobs_are_scanned_once(spark, scratch):
    kinds = [("assign", re.compile(secrets.RULES[0].pattern, re.ASCII), 2, 6),
             ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]
    ledger = f"{scratch}/ledger"
    docs = documents(spark, MADE_UP * 2, spans=str)
    for row in secrets.find_secrets(docs, ledger=ledger).collect():
        text = (MADE_UP * 2)[row.doc_id] or ""
        spans = sorted((m.start(), i, m.end(), kind) for i, (kind, pattern, group, least) in enumerate(kinds)
                       for m in pattern.finditer(text) if len(m[group]) >= least)
        assert row.spans == ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in spans)
    blobs = len({t or "" for t in MADE_UP})
    assert spark.read.parquet(ledger).count() == 3 * blobs
    newer = (*secrets.RULES[:2], secrets.RULES[2]._replace(version=2))
    secrets.update_ledger(docs.union(table(spark, [(99, "new", "")], doc_id=int, text=str, spans=str)), ledger, rules=newer)
    assert spark.read.parquet(ledger).count() == 3 * blobs + blobs + 3


def test_lines_on_many_sites_go(spark):
    rows = [(i, f"own {i}\n All rights reserved \n\nrare" + "\nnine" * (i < 9), f"site{i % 12}", "x") for i in range(24)]
    rows += [(100, None, "site1", "x"), (101, "All rights reserved", None, "x"), (102, "", "site2", "x")]
    rows += [(200 + i, "common here", "one site", "x") for i in range(30)]
    found = {r.doc_id: r for r in line_dedup.without_boilerplate(
        table(spark, rows, doc_id=int, text=str, source=str, site=str)).collect()}
    sites = defaultdict(set)
    for _, text, site, _ in rows:
        for line in (text or "").split("\n"):
            sites[line.strip(" ")] |= {site} - {None}
    for i, text, _, _ in rows:
        kept = None if text is None else [x for x in text.split("\n") if not x.strip(" ") or len(sites[x.strip(" ")]) < 10]
        assert found[i].kept_text == (None if text is None else "\n".join(kept))
        assert found[i].n_removed == (0 if text is None else len(text.split("\n")) - len(kept))


def test_preferences_share_their_longest_prefix(spark):
    # Invented chat turns.
    same = [(0, "user", "Hi"), (1, "assistant", "Hello"), (2, "user", "More?")]
    sides = {(1, True): [*same, (3, "assistant", "Yes")], (1, False): [*same, (3, "assistant", "No"), (4, "user", "Oh")],
             (2, True): same, (2, False): same[:2], (3, True): same, (4, True): [(0, None, None)], (4, False): [(0, "", "")]}
    rows = [(pair, chosen, *turn, "x") for (pair, chosen), turns in sides.items() for turn in [*turns, turns[0]]]
    found = {r.pair_id: r for r in preference.format_preferences(
        table(spark, rows, pair_id=int, chosen=bool, turn=int, role=str, text=str, prompt=str)).collect()}
    assert {i: r.shared_turns for i, r in found.items()} == {1: 3, 2: 2, 3: 0, 4: 1}
    assert found[1].prompt == "<|user|>\nHi\n<|assistant|>\nHello\n<|user|>\nMore?\n"
    assert found[1].chosen == [("<|assistant|>\n", False), ("Yes\n", True)]
    assert found[1].rejected == [("<|assistant|>\n", False), ("No\n", True), ("<|user|>\n", False), ("Oh\n", False)]
    assert (len(found[2].chosen), found[2].rejected, found[3].rejected) == (2, [], [])

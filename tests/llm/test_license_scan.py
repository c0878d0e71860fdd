"""Licence detection compared with a plain search, and its rules of precedence. All texts are made up for the tests."""

import re

from tidewater.llm.license_rules import RULES, Rule
from tidewater.llm.license_scan import find_licenses

SCHEMA = "doc_id long, text string"


def found(spark, texts, rules=RULES):
    rows = find_licenses(spark.createDataFrame(list(enumerate(texts)), SCHEMA), rules=rules).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    return {r.doc_id: [tuple(d) for d in r.detections] for r in rows}


def plain_search(text, rules):
    """Every rule on the whole text, then every detection against every other one."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    joined, hits = " ".join(words), []
    for number, rule in enumerate(rules):
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", joined):
            start = joined[:match.start()].count(" ")
            hits.append((start, start + match[0].count(" ") + 1, rule.priority, number))

    def stands(hit):
        start, end, priority, number = hit
        return not any(s <= start and end <= e and p <= priority and ((s, e) != (start, end) or (p, n) < (priority, number))
                       for s, e, p, n in hits)

    return [(s, e, rules[n].label, p, rules[n].confidence) for s, e, p, n in sorted(hits) if stands((s, e, p, n))]


TEXTS = [
    None, "", " \t\n", "No licence is named here, only the GNU project.",
    "Licensed under the Apache License, Version 2.0.", "MIT License, mit-license; MIT LICENSE mit license",
    "This program is under the GNU General Public License, version 3 or later. SPDX-License-Identifier: GPL-3.0-or-later",
    "the gnu lesser general public license 2.1", "Permission to use, copy, modify, and/or distribute this software for "
    "any purpose with or without fee is hereby granted.", "ümit license", "permit license",
    "https://www.apache.org/licenses/LICENSE-2.0.txt", "Neither the name of the Example Company nor the names of its "
    "contributors may be used to endorse or promote products", "word " * 200_000 + "MIT License",
]


def test_equals_a_plain_search(spark):
    got = found(spark, TEXTS)
    for i, text in enumerate(TEXTS):
        assert got[i] == plain_search(text, RULES), text and text[:80]
    assert got[13] == [(200_000, 200_002, "mit", 0, 0.8)]


def test_stronger_rules_suppress_what_they_contain(spark):
    rules = (Rule("weak-long", "a", "a b c d", 2, 0.5), Rule("strong", "b", "b c", 1, 0.5), Rule("equal", "c", "c", 1, 0.5),
             Rule("same-place", "b", "b c", 1, 0.5), Rule("within-weak", "d", "d", 2, 0.5))
    assert [d[2] for d in found(spark, ["a b c d"], rules)[0]] == ["weak-long", "strong"]


def test_repeated_rows_other_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "MIT License", 0, 0), (1, "MIT License", 0, 0), (None, "mit license x", 0, 0)],
                                 "doc_id long, text string, row long, detections long")
    rows = find_licenses(docs).collect()
    assert sorted((r.doc_id or 0, r.n_words, len(r.detections)) for r in rows) == [(0, 3, 1), (1, 2, 1), (1, 2, 1)]
    assert find_licenses(docs.limit(0)).count() == 0


def test_every_match_holds_its_keyword():
    for rule in RULES:
        needed, before = rule.pattern, None
        while needed != before:
            before, needed = needed, re.sub(r"\((?:\?:)?[^()]*\)\?| ?\w\?", "", needed)
        assert rule.keyword in re.findall(r"[a-z0-9]+", needed), rule

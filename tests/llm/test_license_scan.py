"""License scans against a word-by-word search, and signatures in made-up notices."""

from __future__ import annotations

import random
import re

import pytest

from casaflow.llm.license_rules import license_rules
from casaflow.llm.license_scan import MARGIN, PHRASES, WINDOW, scan_licenses


def _scan(spark, texts):
    docs = spark.createDataFrame([(n, text, "x") for n, text in enumerate(texts)], "doc_id long, text string, words string")
    return [r for r in sorted(scan_licenses(docs).collect())]


def test_phrases_equal_a_word_by_word_search(spark):
    rng = random.Random(5)
    parts = ["CC", "by", "cc by", "All rights", "reserved", "general public license", "GENERAL", "Public-License", "é", "x1", "\n", "", "İ"]
    texts = [None, "", "...", "cc by", "cc by cc by"] + [rng.choice((" ", "-", "\t ")).join(rng.choices(parts, k=rng.randrange(40))) for _ in range(200)]
    for row, text in zip(_scan(spark, texts), texts):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = sorted((place, label) for phrase, label in PHRASES.items() for place in range(len(words)) if words[place : place + len(phrase.split())] == phrase.split())
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) <= set(row.labels.split(",")) | {""} and (row.score > 0) == (row.labels != "")


@pytest.mark.parametrize("far", [0, WINDOW - 20, 5 * WINDOW - 3, 100_000])
def test_notices_are_found_anywhere_and_the_longer_detection_stands(spark, far):
    notices = {
        "It is licensed under the Apache License, Version 2.0": "apache-2.0,licensed",
        "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0-or-later",
        "GNU Lesser General Public License v2.1": "gpl,lgpl-2.1",
        "released under the MIT License.": "mit",
        "Attribution-NonCommercial-ShareAlike 4.0 International": "cc-by-nc-sa",
        "a mitigated license to organise": "",
    }
    rows = _scan(spark, ["word " * (far // 5) + notice + " and more words" * 50 for notice in notices])
    assert [r.labels for r in rows] == list(notices.values())


def test_signatures_fit_their_keywords_and_the_margin():
    rules = license_rules()
    assert len(rules) > 200
    for _, _, keyword, pattern, certainty in rules:
        assert re.search(rf"(?<![a-z0-9]){re.escape(keyword)}(?![a-z0-9])", pattern) and 0 < certainty <= 1
        assert len(pattern) + 80 < MARGIN

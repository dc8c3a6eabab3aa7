"""Test license signatures on known notices, and base phrases against a brute-force reference."""

import re
from random import Random

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from reelmart.llm.license_scan import (
    BASE_PHRASES,
    Detection,
    SignatureSet,
    tokenize_license_text,
    suppress_contained,
    with_licenses,
)
from reelmart.llm.license_signatures import SIGNATURES
from reelmart.llm.queries import license_findings
from tests.llm.samples import EDGE_CASE_TEXTS, collect_sorted_by_id, make_documents

RULES = SignatureSet(SIGNATURES)

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "apache-2.0",
    "Released under the MIT Licence": "mit",
    "Permission is hereby granted, free of charge,\n * to any person obtaining a copy": "mit",
    "the GNU General Public License, version 3.": "gpl-3.0",
    "the GNU Lesser General Public License": "lgpl",
    "GNU Affero General Public License v3.0": "agpl-3.0",
    "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl-2.1",
    "SPDX-License-Identifier: MIT OR Apache-2.0": "mit apache-2.0",
    "available under the GPLv2 or the 3-clause BSD license": "gpl-2.0 bsd-3-clause",
    "CC BY-NC-SA 4.0": "cc-by-nc-sa",
    "https://creativecommons.org/licenses/by-nd/3.0/": "cc-by-nd",
    "Creative Commons Attribution-NonCommercial 4.0": "cc-by-nc",
    "Creative Commons Attribution 4.0": "cc-by",
    "Namensnennung - Weitergabe unter gleichen Bedingungen": "cc-by-sa",
    "© 2020. Tous droits réservés.": "reserved",
    "Open Government Licence - Canada": "ogl-canada",
    "Sie kam mit dem Zug; the apache helicopter needs a licence": "",
    "The general public licensed its dogs, and seats were reserved.": "",
}


def plain_base(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = [
        (start, label)
        for phrase, label in BASE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches] or [None]
    labels = ",".join(sorted({label for _, label in matches}))
    return len(words), len(matches), min(starts), max(starts), labels


@pytest.mark.parametrize(("notice", "labels"), NOTICES.items())
def test_selects_most_specific_signature(notice, labels):
    detections = suppress_contained(
        RULES.detect(tokenize_license_text(notice.encode()))
    )
    assert [detection.label for detection in detections] == labels.split()


@settings(database=None, deadline=None, max_examples=1500, phases=[Phase.generate])
@given(st.data())
def test_keyword_prefilter_has_no_false_negatives(data):
    signature = data.draw(st.sampled_from(SIGNATURES))
    match = data.draw(
        st.from_regex(re.compile(signature.pattern, re.ASCII), fullmatch=True)
    )
    assert set(signature.keywords) & set(match.split(" "))


def test_only_contained_detections_are_suppressed():
    rng = Random(1)
    spans = [
        sorted(rng.choices(range(start, start + 5), k=2))
        for start in list(range(60)) * 3
    ]
    detections = [
        Detection(*span, "label", 1, priority) for priority, span in enumerate(spans)
    ]

    def suppresses(outer, inner):
        contains = (
            outer.first_word <= inner.first_word and inner.last_word <= outer.last_word
        )
        return contains and (outer[:2] != inner[:2] or outer.priority < inner.priority)

    expected = [
        inner
        for inner in detections
        if not any(suppresses(outer, inner) for outer in detections)
    ]
    assert suppress_contained(detections) == sorted(expected)


def test_reports_base_phrase_matches_and_detections(spark):
    texts = [
        "é CC_BY-NC, cc\nby; LESSER General Public License. All rights—reserved",
        "acc by cc byé " * 20_000 + "all rights reserved",
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted_by_id(with_licenses(make_documents(spark, texts)))
    assert [row[2:7] for row in rows] == list(map(plain_base, texts))
    assert (rows[0].labels, rows[0].score) == ("cc-by,cc-by-nc,gpl,lgpl", 0.9)
    assert rows[0].detections == [(1, 3, "cc-by-nc", 0.9), (6, 9, "lgpl", 0.8)]
    assert {(row.labels, row.score) for row in rows[2:]} == {("", 0)}


def test_corpus_findings_match_reference(spark, corpus, corpus_texts):
    rows = collect_sorted_by_id(license_findings(spark, corpus))
    assert [row[:6] for row in rows] == [
        (doc_id, *plain_base(text)) for doc_id, text in corpus_texts.items()
    ]
    notice_pattern = re.compile("(?i)license|rights reserved")
    has_notice = [bool(notice_pattern.search(text)) for text in corpus_texts.values()]
    assert [row.score > 0 for row in rows] == has_notice

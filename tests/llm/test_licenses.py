"""Test license scanning against a brute-force phrase search."""

import re
from collections import Counter

import pytest

from tabforge.llm.license_templates import FAMILY_TEMPLATES, LicenseTemplate
from tabforge.llm.licenses import scan_licenses
from tabforge.llm.queries import license_report
from tests.llm.support import documents, generate_text, with_edge_case_rows
from tests.support import plan_of, read_pandas

PHRASES = {
    "cc-by": ["cc", "by"],
    "gpl": ["general", "public", "license"],
    "reserved": ["all", "rights", "reserved"],
}


def reference_phrase_positions(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (i, label)
        for i in range(len(words))
        for label, p in PHRASES.items()
        if words[i : i + len(p)] == p
    ]
    return len(words), tuple(matches)


def test_phrase_positions_match_reference(spark):
    rows = with_edge_case_rows(
        [
            "CC_BY cc cc by by; ALL\nrights--Reserved",
            "by cc, rights reserved all, public license general, accc by, cc byé, general public licenses",
            "general general public license",
            f"{generate_text(1, 50_000)} all rights reserved " + "cc by " * 5_000,
        ]
    )
    results = scan_licenses(
        documents(spark, rows), templates=FAMILY_TEMPLATES
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, tuple((m.start, m.label) for m in row.matches))
        for row in results
    )
    assert actual == Counter(
        (key, *reference_phrase_positions(text)) for key, text in rows
    )


def test_reworded_notice_matches_only_with_key_phrases_intact(spark):
    notice = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction'
    )
    texts = [
        notice,
        notice.replace(
            "any person obtaining", "every customer of Example Ltd who gets"
        ),
        notice.replace("without restriction", "with restrictions"),
        "under the GNU General Public License as published by the Free Software Foundation, either version 3",
    ]
    matches_by_doc = {
        row.doc_id: row.matches
        for row in scan_licenses(documents(spark, enumerate(texts))).collect()
    }
    assert [(m.label, m.start, m.score) for m in matches_by_doc[0]] == [("mit", 0, 1.0)]
    assert [m.label for m in matches_by_doc[1]] == ["mit"] and 0.7 < matches_by_doc[1][
        0
    ].score < 1
    assert matches_by_doc[2] == []
    assert {m.label for m in matches_by_doc[3]} == {"gpl", "gpl-3.0"}


def test_detects_common_license_identifiers_and_names(spark):
    label_by_text = {
        "// SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3.0",
        "released under GPLv3": "gpl-3.0",
        "the Eclipse Public License v. 2.0": "epl",
        "Distributed under the Boost Software License, Version 1.0": "bsl-1.0",
    }
    results = sorted(
        scan_licenses(documents(spark, enumerate(label_by_text))).collect()
    )
    assert [[match.label for match in row.matches] for row in results] == [
        [label] for label in label_by_text.values()
    ]


def test_report_matches_reference_without_shuffle_or_python_udfs(spark, small_data):
    report_df = license_report(spark, small_data)
    assert not re.search("Exchange|Python|Arrow", plan_of(report_df))
    texts = read_pandas(small_data, "documents").set_index("doc_id").text
    rows = report_df.collect()
    assert len(rows) == len(texts) and any(row.n_base for row in rows)
    for row in rows:
        n_words, matches = reference_phrase_positions(texts[row.doc_id])
        starts = [start for start, _ in matches] or [None]
        labels = sorted({label for _, label in matches})
        assert row[1:6] == (
            n_words,
            len(matches),
            starts[0],
            starts[-1],
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and (
            0 < row.score <= 1
        ) == bool(row.labels)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_template_requires_key_phrase():
    with pytest.raises(ValueError, match="no key phrase"):
        LicenseTemplate("vague", "some words").parse()

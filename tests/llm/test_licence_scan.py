"""Tests for licence detection on notice wordings not seen in training. The text is synthetic."""

import re

import pytest

from humpyard.llm import queries
from humpyard.llm.licence_scan import scan_licences, train_licence_classifier
from tests.helpers import values
from tests.llm.corpus import documents, edge_case_rows, generate_text, read_stored_texts

LICENCE_NOTICES = {
    "This project is provided under the MIT licence, see the file for details.": "MIT",
    "// SPDX-License-Identifier: Apache-2.0": "Apache",
    "Redistribution and use in source and binary forms, with or without changes, are permitted "
    "provided that the following conditions are met:": "BSD",
    "It comes to you under the GNU General Public License (v2).": "GPL",
    "The library is covered by the GNU Lesser General Public License.": "LGPL",
    "Our server uses the GNU AFFERO GENERAL PUBLIC LICENSE": "AGPL",
    "Covered by the Mozilla Public License, v. 2.0.": "MPL",
    "Photo licensed under CC BY 2.0": "CC-BY",
    "Content is shared under CC BY-SA 3.0 unless noted.": "CC-BY-SA",
    "Creative Commons Attribution-NonCommercial 4.0 applies to this book": "CC-BY-NC",
    "© 2020 Made Up Ltd. All rights reserved.": "proprietary",
}
NON_LICENCE_TEXTS = [
    "He lost his driving license in public.",
    "The Apache people have all the rights that general law gives.",
    "She studied at MIT and was released from the commons by four.",
]


@pytest.fixture(scope="module")
def classifier(spark):
    return train_licence_classifier(
        documents(spark, [(n, generate_text(n, 30)) for n in range(200)])
    )


def scan(spark, classifier, texts, **options):
    result_df = scan_licences(documents(spark, enumerate(texts)), classifier, **options)
    return result_df.orderBy("doc_id").collect()


def test_detects_family_and_span_of_reworded_notices(spark, classifier):
    texts = [
        f"{generate_text(1)}\n{notice}\n{generate_text(2)}"
        for notice in LICENCE_NOTICES
    ]
    rows = scan(spark, classifier, texts)
    assert [row.licences for row in rows] == [
        [family] for family in LICENCE_NOTICES.values()
    ]
    spans = [slice(row.notices[0].start, row.notices[0].end) for row in rows]
    assert [text[span] for text, span in zip(texts, spans)] == list(LICENCE_NOTICES)


def test_flags_unknown_licences_and_ignores_plain_text(spark, classifier):
    unknown_row, *plain_rows = scan(
        spark,
        classifier,
        ["Licensed under the Eclipse Public License", *NON_LICENCE_TEXTS],
    )
    assert (unknown_row.licences, unknown_row.has_unknown) == ([], True)
    assert [row.licences for row in plain_rows] == [[]] * len(NON_LICENCE_TEXTS)


def test_detects_wrapped_paragraphs_at_end_of_long_text(spark, classifier):
    text = f"{generate_text(1, 60_000)}\n\nReleased under the MIT\nLicense.\n\nAll rights reserved."
    assert scan(spark, classifier, [text], separator="\n\n")[0].licences == [
        "MIT",
        "proprietary",
    ]


def test_licence_name_wrapped_across_lines_is_one_notice(spark, classifier):
    header = (
        " * This made-up library may be used under the terms of the GNU Lesser\n"
        " * General Public License as published by the Free Software Foundation."
    )
    text = f"{generate_text(1)}\n{header}\n{generate_text(2, 9)}"
    for row in scan(spark, classifier, [text, text]):
        assert (row.licences, row.has_unknown) == (["LGPL"], False)
        assert [text[notice.start : notice.end] for notice in row.notices] == [header]


def test_detects_standalone_licence_name(spark, classifier):
    headings = {
        "MIT License": "MIT",
        "# Apache License": "Apache",
        "BSD 3-Clause": "BSD",
    }
    rows = scan(
        spark, classifier, [f"{heading}\n\n{generate_text(1)}" for heading in headings]
    )
    assert [row.licences for row in rows] == [[family] for family in headings.values()]


def test_dual_licence_returns_both_families(spark, classifier):
    cases = {
        "Licensed under the MIT License or the Apache License, Version 2.0.": [
            "Apache",
            "MIT",
        ],
        "Use it under the Mozilla Public License or the GNU General Public License": [
            "GPL",
            "MPL",
        ],
        "The code is under the MIT License and the text under CC BY-SA 4.0.": [
            "CC-BY-SA",
            "MIT",
        ],
    }
    assert [row.licences for row in scan(spark, classifier, cases)] == list(
        cases.values()
    )


def test_three_licences_on_one_line_return_three_notices(spark, classifier):
    cases = {
        "Use it under the Mozilla Public License, the GNU General Public License or the "
        "GNU Lesser General Public License.": ["GPL", "LGPL", "MPL"],
        "SPDX-License-Identifier: MPL-2.0 OR GPL-2.0 OR LGPL-2.1": [
            "GPL",
            "LGPL",
            "MPL",
        ],
        "Licensed under CC BY 4.0, CC BY-SA 4.0 or CC BY-NC 4.0": [
            "CC-BY",
            "CC-BY-NC",
            "CC-BY-SA",
        ],
        "Licensed under CC BY-SA, CC BY-ND or the MIT License": [
            "CC-BY-ND",
            "CC-BY-SA",
            "MIT",
        ],
    }
    rows = scan(spark, classifier, cases)
    assert [row.licences for row in rows] == list(cases.values())
    assert [len(row.notices) for row in rows] == [3] * len(cases)


def test_detects_all_families_in_component_list_and_single_line_text(spark, classifier):
    names = [
        "Apache License 2.0",
        "BSD 3-Clause",
        "GNU GPL",
        "ISC License",
        "MIT License",
    ]
    component_list = "\n".join(
        f"- a made-up component that comes under the {name}" for name in names
    )
    single_line = " ".join(
        f"{generate_text(n)} {notice}" for n, notice in enumerate(LICENCE_NOTICES)
    )
    list_row, single_line_row = scan(spark, classifier, [component_list, single_line])
    assert list_row.licences == ["Apache", "BSD", "GPL", "ISC", "MIT"]
    assert single_line_row.licences == sorted(LICENCE_NOTICES.values())
    assert (len(list_row.notices), len(single_line_row.notices)) == (
        len(names),
        len(LICENCE_NOTICES),
    )


def test_handles_edge_case_rows_and_empty_table(spark, classifier):
    result_df = scan_licences(documents(spark, edge_case_rows()), classifier)
    assert values(result_df, "licences", "has_unknown") == [([], False)] * len(
        edge_case_rows()
    )
    empty_df = documents(spark, [])
    assert scan_licences(empty_df, train_licence_classifier(empty_df)).isEmpty()


def test_detects_licences_in_dataset(spark, data_dir):
    key_phrases = {
        "Apache": "apache license",
        "CC-BY-NC": "cc by nc",
        "GPL": "gnu general public license",
        "MIT": "mit license",
        "proprietary": "all rights reserved",
    }
    texts = {
        doc_id: re.sub(r"\W+", " ", text or "").lower()
        for doc_id, text in read_stored_texts(data_dir).items()
    }
    expected = {
        (doc_id, family)
        for doc_id in texts
        for family, phrase in key_phrases.items()
        if phrase in texts[doc_id]
    }
    rows = queries.licences_per_document(spark, data_dir).collect()
    actual = {(row.doc_id, family) for row in rows for family in row.licences}
    assert (
        len(rows) == len(texts)
        and actual <= expected
        and len(actual) >= 0.97 * len(expected)
    )

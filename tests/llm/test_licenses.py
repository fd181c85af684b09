"""Tests for license detection against hand-written expectations. The copyright holders are fictional."""

import re

import pytest

from kinsift.llm.license_rules import LicenseRules, build_default_rules
from kinsift.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, rows

BSD = [
    "Copyright (c) 2019 Example Authors. All rights reserved.\n",
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the"
    " following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright\n   notice.",
    "3. Neither the name of the holder nor the names of its contributors may be used to endorse or promote\n"
    "   products derived from this software without specific prior written permission.\n",
    'THIS SOFTWARE IS PROVIDED BY THE AUTHORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.',
]
MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software, to deal in it"
    " without restriction, subject to the following conditions:",
    "The above copyright notice and this permission notice shall be included in\nall copies of the Software.",
]
GPL = (
    "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public"
    " License as published by\nthe Free Software Foundation, either version 2 of the License, or\n(at your option) any"
    " later version."
)


def format_as_comment(sentences, prefix):
    return "\n".join(f"{prefix} {line}" for line in "\n".join(sentences).split("\n"))


EXPECTED_LICENSES = {
    "\n".join(BSD): ["BSD-3-Clause"],
    format_as_comment(BSD, " *"): ["BSD-3-Clause"],
    format_as_comment(BSD[:4] + BSD[5:], "#"): ["BSD-2-Clause"],
    "\n".join([BSD[1], BSD[3], BSD[2]]): [],
    "\n".join([*BSD[1:3], "Commercial use needs a separate licence.", BSD[3]]): [],
    format_as_comment(MIT, "//"): ["MIT"],
    MIT[1]: [],
    format_as_comment([GPL], "#"): ["GPL-2.0-or-later"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "Distributed under the terms of the GNU Lesser General Public Licence v2.1 or later.": [
        "LGPL-2.1-or-later"
    ],
    "released under GPLv3+": ["GPL-3.0-or-later"],
    "It is licensed under the GPL.": ["GPL"],
    "LICENSED UNDER THE APACHE LICENSE,\nVERSION 2.0.": ["Apache-2.0"],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. More text.": [
        "MPL-2.0"
    ],
    "junk%%% without a stop\nLicensed under CC BY-NC 4.0.\nReleased under the MIT License.": [
        "CC-BY-NC-4.0",
        "MIT",
    ],
    "Available under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 licence.": [
        "CC-BY-NC-SA-3.0"
    ],
    "x = 1\n# SPDX-License-Identifier: BSD-2-Clause\ny = 2": ["BSD-2-Clause"],
    "© 2020 Example Press. All rights\nreserved.": ["LicenseRef-All-Rights-Reserved"],
    "All rights reserved. Released under the MIT License. Released under the MIT License.": [
        "MIT"
    ],
    "Released under MIT.": ["MIT"],
    "Distributed under Apache-2.0.": ["Apache-2.0"],
    "Available under MPL 2.0.": ["MPL-2.0"],
    "Released under BSD-3-Clause.": ["BSD-3-Clause"],
    "Subject to the terms of EPL 2.0.": ["EPL-2.0"],
    "Released under Example-1.0.": [],
    "The rooms are available to MIT students.": [],
    "This is not licensed under the MIT License.": [],
    "The MIT License is older than the Apache License, Version 2.0.": [],
    f"{generate_text(0, 30_000)}. This work is dedicated to the public domain.": [
        "LicenseRef-Public-Domain"
    ],
}


@pytest.fixture(scope="module")
def scanned(spark):
    df = documents(
        spark, [(doc_id, text, None) for doc_id, text in enumerate(EXPECTED_LICENSES)]
    )
    return {row.text: row for row in rows(scan_licenses(df))}


@pytest.mark.parametrize("text", EXPECTED_LICENSES, ids=range(len(EXPECTED_LICENSES)))
def test_detects_licenses_by_sentence_sequence(scanned, text):
    assert scanned[text].licenses == EXPECTED_LICENSES[text]


def test_findings_report_sentence_ranges(scanned):
    row = scanned["\n".join(BSD)]
    clauses = "copyright all-rights-reserved bsd-grant bsd-source bsd-binary bsd-endorsement no-warranty".split()
    assert [
        (match["number"], match["identifier"]) for match in row.license_sentences
    ] == list(enumerate(clauses))
    assert row.findings == [
        {"license": "BSD-3-Clause", "first_sentence": 0, "last_sentence": 6}
    ]


def test_marks_unlisted_license_as_unknown_and_ignores_non_license_text(scanned):
    assert [
        match["identifier"]
        for match in scanned["Released under Example-1.0."].license_sentences
    ] == ["unknown"]
    assert scanned["The rooms are available to MIT students."].license_sentences == []


LICENSE_PHRASES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit-grant",
    "this permission notice shall be included in all copies": "mit-notice",
    "distribute this software for any purpose with or without fee is hereby granted provided": "isc-grant",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd-grant",
    "redistributions of source code must retain": "bsd-source",
    "redistributions in binary form must reproduce": "bsd-binary",
    "advertising materials mentioning features or use of this software": "bsd-advertising",
    "to endorse or promote products derived from this software": "bsd-endorsement",
    "free and unencumbered software released into the public domain": "unlicense-grant",
    "placed in the public domain": "public-domain",
    "as is and with no warranties": "no-warranty",
    "without any warranty": "no-warranty",
    "in no event shall they be liable": "no-liability",
    "obtain a copy of the terms": "where-to-read",
    "see the licence for more": "where-to-read",
    "all rights reserved": "all-rights-reserved",
    "© 2020": "copyright",
    "licence MIT": "grants-MIT",
    "SPDX licence identifier ISC": "grants-ISC",
    "subject to MPL 2.0": "grants-MPL-2.0",
    "provided to you under Zlib": "grants-Zlib",
}


def test_every_pattern_matches_without_cue_keywords_across_word_separators(spark):
    identifiers = build_default_rules().sentences.keys()
    verbs = (
        "licenced",
        "released",
        "distributed",
        "published",
        "available",
        "provided",
        "modify it",
        "subject",
    )
    names = [
        identifier.removeprefix("grants-")
        for identifier in identifiers
        if identifier.startswith("grants-")
    ]
    phrases = LICENSE_PHRASES | {
        f"{verb} under {name}": f"grants-{name}" for verb in verbs for name in names
    }
    assert set(phrases.values()) == identifiers
    expected = {
        phrase.replace(" ", sep): [identifier]
        for phrase, identifier in phrases.items()
        for sep in " -"
    }
    actual = rows(
        scan_licenses(documents(spark, [(0, text, None) for text in expected]))
    )
    assert {
        row.text: [match["identifier"] for match in row.license_sentences]
        for row in actual
    } == expected


def test_edge_case_rows_have_no_findings_and_plan_has_no_python_udf_or_shuffle(spark):
    result = scan_licenses(
        with_conflicting_columns(
            documents(spark, EDGE_CASE_DOCS), "findings", "Licenses"
        )
    )
    assert [(*row[:4], *row[-3:]) for row in rows(result)] == [
        (*doc, "extra", [], [], []) for doc in EDGE_CASE_DOCS
    ]
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result))


def test_supports_custom_rules(spark):
    sentences = {"a": "share the color", "b": "share alike"}
    rules = LicenseRules(["share"], [("colour", "color")], sentences, [("Own", "a b?")])
    df = documents(spark, [(1, "Share the colour! Thanks. Share alike.", None)])
    (row,) = rows(scan_licenses(df, rules))
    assert row.findings == [{"license": "Own", "first_sentence": 0, "last_sentence": 2}]


def test_custom_patterns_match_without_cue_keywords(spark):
    rules = LicenseRules(["share"], [], {"a": "free for all"}, [("Own", "a")])
    (row,) = rows(
        scan_licenses(documents(spark, [(1, "Thanks. Free for all.", None)]), rules)
    )
    assert row.findings == [{"license": "Own", "first_sentence": 1, "last_sentence": 1}]

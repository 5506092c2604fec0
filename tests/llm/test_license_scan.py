"""License detection tests. Notices quote public licenses; copyright holders and surrounding text are fictional."""

from carestrata.llm.license_catalog import RULES, SENTENCE_PATTERNS
from carestrata.llm.license_scan import find_licenses
from carestrata.llm.queries import license_findings
from carestrata.llm.tables import read_table
from tests.llm.corpora import collect_in_id_order, numbered, prose
from tests.support import to_multiset, to_tuples

MIT = """MIT License

Copyright (c) 2020 Example Inc.

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal in the Software.

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
WARRANTY_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE AUTHOR "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.'
)
BSD = """/* Copyright 1999 Example. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
ADVERTISING_CLAUSE = "3. All advertising materials mentioning features or use of this software must display a line. "
ENDORSEMENT_CLAUSE = "4. Neither the name of Example may be used to endorse or promote products derived from this software. "
GPL = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU Lesser General Public License as published by
# the Free Software Foundation, either version 2.1 of the License, or
# (at your option) any later version.
"""
CASES = {
    MIT + WARRANTY_DISCLAIMER: ["MIT"],
    BSD + WARRANTY_DISCLAIMER: ["BSD-2-Clause"],
    BSD + ENDORSEMENT_CLAUSE + WARRANTY_DISCLAIMER: ["BSD-3-Clause"],
    BSD
    + ADVERTISING_CLAUSE
    + ENDORSEMENT_CLAUSE
    + WARRANTY_DISCLAIMER: ["BSD-4-Clause"],
    GPL: ["LGPL-2.1-or-later"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "Released under GPLv2+": ["GPL-2.0-or-later"],
    "no full stop | here\nLICENCED UNDER THE APACHE LICENCE,\n  VERSION 2.0.\nMore.": [
        "Apache-2.0"
    ],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "Licensed under CC BY-NC 4.0. Text. All rights reserved.": [
        "CC-BY-NC-4.0",
        "LicenseRef-All-Rights-Reserved",
    ],
    "Text is available under the Creative Commons Attribution-ShareAlike License 3.0; more": [
        "CC-BY-SA-3.0"
    ],
    "// SPDX-License-Identifier: (MIT OR Apache-2.0)\nint main();": [
        "(MIT OR Apache-2.0)"
    ],
    "It is not licensed under the MIT License.": [],
    "She studied at MIT and lost her driving licence. The Apache rode by.": [],
}


def test_detects_license_from_sentence_sequence(spark):
    actual = collect_in_id_order(find_licenses(numbered(spark, CASES)), "licenses")
    assert (
        dict(
            zip(
                CASES,
                ([finding["name"] for finding in licenses] for licenses in actual),
            )
        )
        == CASES
    )


def test_unknown_or_reordered_clauses_do_not_match(spark):
    terms = BSD.partition("reserved.")[2]
    altered = f"{terms} Redistribution for money is forbidden. {WARRANTY_DISCLAIMER}"
    findings_df = find_licenses(numbered(spark, [altered, ENDORSEMENT_CLAUSE + terms]))
    assert collect_in_id_order(findings_df, "licenses") == [[], []]
    assert collect_in_id_order(findings_df, "sentences")[0] == [
        "bsd_grant",
        "bsd_source",
        "bsd_binary",
        "unknown",
        "no_warranty",
    ]


def test_reports_offsets_of_statement_at_end_of_long_text(spark):
    statement = "Released under the MIT License."
    text = f"𝔓 {prose(0, 100_000)}.\n{statement}"
    ((finding,),) = collect_in_id_order(
        find_licenses(numbered(spark, [text])), "licenses"
    )
    assert text[finding["start"] : finding["end"]] == statement


def test_rules_use_only_known_sentences():
    assert {step.rstrip("?") for _, steps in RULES for step in steps.split()} <= {
        "spdx_tag",
        *dict(SENTENCE_PATTERNS),
    }


def test_returns_one_row_per_edge_case_row(odd_docs, odd_rows):
    rows = to_tuples(find_licenses(odd_docs))
    assert to_multiset((doc_id, len(a + b)) for doc_id, a, b in rows) == to_multiset(
        (row[0], 0) for row in odd_rows
    )


def test_detects_declared_licenses_in_sample_documents(spark, medium_dir):
    license_by_phrase = {
        "under the MIT License": "MIT",
        "under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "under the Apache": "Apache-2.0",
    }
    licenses_by_doc = {
        row[0]: row[1].split(",")
        for row in to_tuples(license_findings(spark, medium_dir))
    }
    texts = to_tuples(
        read_table(spark, medium_dir, "documents").select("doc_id", "text")
    )
    for phrase, name in license_by_phrase.items():
        assert (
            {doc_id for doc_id in licenses_by_doc if name in licenses_by_doc[doc_id]}
            == {doc_id for doc_id, text in texts if phrase in text}
            != set()
        )


def test_detects_file_header_and_dual_licenses(spark):
    notices = {
        "Copyright 2020 The Authors. All rights reserved.\n// Use of this source code is governed by a BSD-style\n"
        "// license that can be found in the LICENSE file.": ["LicenseRef-BSD-Style"],
        "Use of this source code is governed by an MIT-style license.": ["MIT"],
        "Dual licensed under the MIT and GPL licenses.": ["MIT OR GPL"],
        "Dual licensed under the MIT or GPL Version 2 licenses.": [
            "MIT OR GPL-2.0-only"
        ],
        "Licensed under the MIT license or the Apache License, Version 2.0.": [
            "MIT OR Apache-2.0"
        ],
        "Distributed under the terms of the Modified BSD License.": ["BSD-3-Clause"],
        "Released under the Simplified BSD licence.": ["BSD-2-Clause"],
        "License: BSD-3-Clause": ["BSD-3-Clause"],
        "Released under the Unlicense.": ["Unlicense"],
        "Licensed under the zlib/libpng license.": ["Zlib"],
        "Licensed under the Artistic License 2.0.": ["Artistic-2.0"],
        "This file is not governed by the BSD license.": [],
        "The film takes some artistic license.": [],
    }
    actual = collect_in_id_order(find_licenses(numbered(spark, notices)), "licenses")
    assert [[finding["name"] for finding in licenses] for licenses in actual] == list(
        notices.values()
    )

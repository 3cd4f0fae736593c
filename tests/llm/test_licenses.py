"""Licenses are identified by sentence patterns and rule precedence, not by mentions alone."""

from collections import Counter

import pyarrow.parquet as pq
import regex

from branchwise.llm import license_rules, queries
from branchwise.llm.licenses import SENTENCE_END_PATTERN, scan_licenses
from tests.llm.corpus import documents, edge_case_rows, random_text

# Abridged standard notices with fictional copyright holders.
BSD = """/* Copyright (c) 2001 Example Works. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
ENDORSEMENT_CLAUSE = " * 3. Our name may not be used to endorse or promote products without permission.\n"
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software, to deal in it.

The above copyright notice and this permission notice shall be included in all copies."""
GPL = """# You can redistribute it and/or modify it under the terms of the GNU General Public
# License as published by the Free Software Foundation, either version 2 of the
# License, or (at your option) any later version."""
COPYRIGHT_LINE = "Copyright (c) 2019 Example Inc. All rights reserved.\n"
FULL_MIT = f"""MIT License

{COPYRIGHT_LINE}
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY."""
ISC = f"""{COPYRIGHT_LINE}
Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES."""
APACHE = """// Licensed under the Apache License, Version 2.0 (the "License");
// you may not use this file except in compliance with the License.
//
// Unless required by applicable law or agreed to in writing, software
// distributed under the License is distributed on an "AS IS" BASIS,
// WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
// See the License for the specific language governing permissions and
// limitations under the License."""
MIT_LINE = "Licensed under the MIT License."
PATTERNS = {
    name: regex.compile(pattern)
    for name, pattern in license_rules.SENTENCE_PATTERNS.items()
}

CASES = [
    (FULL_MIT, ["MIT"], "permissive"),
    (ISC, ["ISC"], "permissive"),
    (f"// foo.c - parser\n// {COPYRIGHT_LINE}{APACHE}", ["Apache-2.0"], "permissive"),
    (COPYRIGHT_LINE.replace("2019 ", "") + MIT_LINE, ["MIT"], "permissive"),
    (
        f"{COPYRIGHT_LINE * 3000}Copyright The Example Authors\n\n{MIT_LINE}",
        ["MIT"],
        "permissive",
    ),
    (COPYRIGHT_LINE * 2, ["LicenseRef-AllRightsReserved"], "proprietary"),
    ("She studied under MIT professor Jane Roe.", [], "none"),
    ("The band fought under the Apache chief for years.", [], "none"),
    ("MIT licensed the patent to a firm.", [], "unknown"),
    ("This code is under the GPL.", ["GPL"], "copyleft"),
    ("Its use is governed by a BSD-style license.", ["BSD"], "permissive"),
    (
        "You may not use this file except under the terms of the GPL version 2.",
        ["GPL-2.0"],
        "copyleft",
    ),
    (
        "Licensed under the GPL version 3, not under the MIT License.",
        ["GPL-3.0"],
        "copyleft",
    ),
    (
        "Not under the GPL or under the LGPL, but under Apache 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "Title: A page\nAuthor: Ann\nLicense: CC BY-NC 4.0",
        ["CC-BY-NC-4.0"],
        "non_commercial",
    ),
    ("This project is MIT licensed.", ["MIT"], "permissive"),
    (
        "An Apache-2.0-licensed tool, which is not GPL licensed.",
        ["Apache-2.0"],
        "permissive",
    ),
    (BSD, ["BSD-2-Clause"], "permissive"),
    (BSD + ENDORSEMENT_CLAUSE, ["BSD-3-Clause"], "permissive"),
    (ENDORSEMENT_CLAUSE, [], "unknown"),
    (MIT, ["MIT"], "permissive"),
    ("\n\n".join(reversed(MIT.split("\n\n"))), [], "unknown"),
    (GPL, ["GPL-2.0-or-later"], "copyleft"),
    ("Available under the LGPLv2.1+", ["LGPL-2.1-or-later"], "weak_copyleft"),
    (
        "Subject to the terms of the Mozilla Public License, v. 2.0. Enjoy.",
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    (
        "// SPDX-License-Identifier: MIT OR Apache-2.0",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    (
        "RELEASED UNDER THE MIT\nLICENCE! Photos under CC BY-NC-SA 3.0",
        ["MIT", "CC-BY-NC-SA-3.0"],
        "non_commercial",
    ),
    (
        "Under a Creative Commons Attribution 4.0 International License.",
        ["CC-BY-4.0"],
        "permissive",
    ),
    (f"{random_text(1, 200_000)} licensed under the GPL", ["GPL"], "copyleft"),
    (
        "© 2020 Example Works. All rights reserved.",
        ["LicenseRef-AllRightsReserved"],
        "proprietary",
    ),
    (
        "This text is dedicated to the public domain.",
        ["LicenseRef-PublicDomain"],
        "public_domain",
    ),
    ("This code is not licensed under the MIT License.", [], "unknown"),
    ("The MIT License is a short one.", [], "unknown"),
    ("Wir gehen mit dem Hund.", [], "none"),
]


def reference_identifiers(text):
    """Yield identifiers by trying every pattern on each sentence with a legal stem or grant keyword."""
    for sentence in regex.split(SENTENCE_END_PATTERN, text):
        has_legal_stem = regex.search(
            "|".join(license_rules.LEGAL_STEMS), sentence.lower()
        )
        if has_legal_stem or regex.search("under|subject|governed", sentence.lower()):
            normalised = (
                sentence.lower().replace("licenc", "licens").replace("©", " c ")
            )
            normalised = regex.sub(r"(?<=\d)\+", " or later", normalised)
            words = " ".join(regex.findall(r"[\p{L}\p{N}]+", normalised))
            words = regex.sub(
                license_rules.NEGATION_PATTERN, license_rules.NEGATION_MARKER, words
            )
            matches = {
                name: pattern.search(words) for name, pattern in PATTERNS.items()
            }
            positions = sorted(
                (match.start(), name) for name, match in matches.items() if match
            )
            yield from [name for _, name in positions] or ["Unknown"] * bool(
                has_legal_stem
            )


def reference_licenses(text):
    unmatched, licenses = dict(enumerate(reference_identifiers(text))), {}
    for rule in license_rules.RULES:
        for start in list(unmatched):
            end = start
            for name in rule.sentences.split():
                if unmatched.get(end) == name.rstrip("?"):
                    end += 1
                elif not name.endswith("?"):
                    break
            else:
                licenses[start] = rule.license
                while "Copyright" in (
                    unmatched.get(start - 1),
                    unmatched.get(start - 2),
                ):
                    if unmatched.get(start - 1) not in (
                        "Copyright",
                        "AllRightsReserved",
                    ):
                        break
                    start -= 1
                unmatched = {
                    index: name
                    for index, name in unmatched.items()
                    if not start <= index < end
                }
    return list(dict.fromkeys(licenses[index] for index in sorted(licenses)))


def test_detects_licenses_in_notices(spark):
    scanned = scan_licenses(
        documents(spark, enumerate(text for text, _, _ in CASES))
    ).collect()
    assert [(row.licenses, row.category) for row in sorted(scanned)] == [
        case[1:] for case in CASES
    ]


def test_edge_case_rows_have_no_license(spark):
    scanned = scan_licenses(documents(spark, edge_case_rows())).collect()
    assert Counter(row.doc_id for row in scanned) == Counter(
        doc_id for doc_id, _ in edge_case_rows()
    )
    assert all(row[1:] == ([], [], "none") for row in scanned)
    assert scan_licenses(documents(spark, [])).collect() == []


def test_reference_matcher_detects_expected_licenses():
    short_cases = [case for case in CASES if len(case[0]) < 5000]
    assert [reference_licenses(case[0]) for case in short_cases] == [
        case[1] for case in short_cases
    ]


def test_report_matches_reference_and_identifies_all_sample_notices(spark, medium_dir):
    report = queries.license_scan(spark, medium_dir).collect()
    docs = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    expected = {doc["doc_id"]: reference_licenses(doc["text"] or "") for doc in docs}
    assert {row.doc_id: row.licenses for row in report} == expected
    categories = {row.category for row in report}
    assert categories == {
        "none",
        "permissive",
        "copyleft",
        "non_commercial",
        "proprietary",
    }

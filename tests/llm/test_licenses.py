"""Tests that license detection matches ordered sentences regardless of formatting."""

from yardwatt.llm import queries
from yardwatt.llm.license_rules import NAMED_LICENSES
from yardwatt.llm.licenses import scan_licenses

# Abridged clauses from well-known license texts.
BSD = [
    "Redistribution and use in source and binary forms are permitted:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary\n *    form must reproduce the above copyright notice.",
    "3. No name may be used to endorse or promote products derived from this\n * software "
    "without specific prior written permission.",
]
MIT = """Permission is hereby granted, free of charge, to any person
# obtaining a copy of this software, to deal in it. The above copyright notice and this permission
# notice shall be included in all copies. IT IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
GPL = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU Lesser General Public License as published by the Free Software Foundation, either version
2.1 of the License, or (at your option) any later version."""

CASES = {
    "Copyright (c) 2020 Nobody. All rights reserved.\n * "
    + "\n * ".join(BSD): ["BSD-3-Clause"],
    "\n".join(BSD[:3]): ["BSD-2-Clause"],
    "\n".join(BSD[::-1]): [],
    MIT: ["MIT"],
    GPL: ["LGPL-2.1-or-later"],
    "This code is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "// SPDX-License-Identifier: GPL-2.0+ OR MIT": ["GPL-2.0-or-later", "MIT"],
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache-2.0"],
    "menu | home\nLICENCED UNDER A Creative Commons Attribution-ShareAlike 4.0": [
        "CC-BY-SA-4.0"
    ],
    "Available under GPLv3. Released under the MIT License.": ["GPL-3.0", "MIT"],
    "This is not licensed under the MIT License. All rights reserved.": [
        "All-Rights-Reserved"
    ],
    "We compared the MIT License with the GPL. Er kommt mit der Lizenz.": [],
    "This work is not in the public domain.": [],
    "filler. " * 50_000 + "This text is in the public domain": ["Public-Domain"],
}


def test_detects_license_notices(documents_of, odd_texts):
    cases = CASES | dict.fromkeys(odd_texts, [])
    rows = scan_licenses(documents_of(enumerate(cases))).sort("doc_id").collect()
    assert [row.licenses for row in rows] == list(cases.values())


def test_detects_minimal_grant_for_every_named_license(documents_of):
    cases = {f"Released under {name}.": [name] for name in NAMED_LICENSES} | {
        "subject to mit": ["MIT"],
        "Governed by our own terms\nor MIT.": ["MIT"],
        "Covered by _MIT_.": ["MIT"],
        "Available under MPL_2.0.": ["MPL-2.0"],
        "Published under CC\n * BY 4.0.": ["CC-BY-4.0"],
    }
    rows = scan_licenses(documents_of(enumerate(cases))).sort("doc_id").collect()
    assert dict(zip(cases, (row.licenses for row in rows))) == cases


def test_unknown_count_includes_license_abbreviations_but_not_common_words(
    documents_of,
):
    cases = {
        "Distributed under EPL-9.0.": 1,
        "Hundert Leute kommen mit dem Zug.": 0,
        "Under the limit, we discuss a reply.": 0,
    }
    rows = scan_licenses(documents_of(enumerate(cases))).sort("doc_id").collect()
    assert [row.n_unknown for row in rows] == list(cases.values())


def test_reports_evidence_and_most_restrictive_category_per_row(documents_of):
    text = f"{MIT} Images are licensed under CC BY-NC 4.0. Ask us about other licences."
    rows = scan_licenses(documents_of([(None, text)] * 2)).collect()
    sentences = ["MIT_GRANT", "MIT_NOTICE", "NO_WARRANTY", "UNDER_CC-BY-NC-4.0"]
    assert rows == [(None, ["MIT", "CC-BY-NC-4.0"], "non_commercial", sentences, 1)] * 2


def test_reports_licenses_in_sample_corpus(result_of, sample_dir, sample_texts):
    license_by_notice = {
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "All-Rights-Reserved",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    }
    report = result_of(queries.license_report, sample_dir).to_pydict()
    assert dict(zip(report["doc_id"], report["licenses"])) == {
        doc_id: ",".join(
            name for notice, name in license_by_notice.items() if notice in text
        )
        for doc_id, text in sample_texts.items()
    }

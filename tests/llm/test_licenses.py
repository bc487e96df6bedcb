import re
import textwrap

from tallyhouse.llm.license_rules import (
    CLAUSES,
    LICENSE_KEYWORDS,
    LICENSE_NAME_PATTERNS,
    RULES,
)
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.queries import document_licenses
from tallyhouse.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

# Excerpts from public license texts, with a fictitious copyright holder.
BSD = [
    "Copyright (c) 2020 Example Inc. All rights reserved.",
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse "
    "or promote products derived from this software without specific prior written permission.",
]
MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    '(the "Software"), to deal in the Software, subject to the following conditions:',
    "The above copyright notice and this permission notice shall be included in all copies.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.',
]
GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {}General Public License as published by the Free Software Foundation, either version "
    "{} of the License, or (at your option) any later version."
)
LESSER_GPL = [
    "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999",
    "This library is available under the Lesser General Public License.",
    "A copy may be distributed under the ordinary General Public License.",
    GNU.format("Lesser ", 2.1),
]
PYTHON = [
    "It is possible to combine Python with other software that is released under the GPL.",
    "PSF hereby grants Licensee a nonexclusive, royalty-free, world-wide license to reproduce it.",
    "All Rights Reserved.",
    "This is so for material that was previously distributed under the GNU General Public License.",
]


def as_block_comment(sentences: list[str]) -> str:
    return textwrap.indent(textwrap.fill(" ".join(sentences), 50), " * ")


CASES = {
    as_block_comment(BSD): (["BSD-3-Clause"], "permissive"),
    "\n\n".join(BSD[:4]): (["BSD-2-Clause"], "permissive"),
    " ".join([BSD[3], BSD[2], BSD[1]]): ([], "unknown"),
    as_block_comment(MIT): (["MIT"], "permissive"),
    as_block_comment(MIT[::2]): (["MIT-0"], "permissive"),
    f"{MIT[0]} {MIT[1]} The Software shall be used for Good, not Evil.": (
        ["JSON"],
        "restricted",
    ),
    as_block_comment([MIT[0], *BSD[2:]]): (["NCSA"], "permissive"),
    as_block_comment(PYTHON): (["PSF-2.0"], "permissive"),
    as_block_comment([*PYTHON, "Our part is released under the GPL."]): (
        ["PSF-2.0", "GPL"],
        "copyleft",
    ),
    "\n\n".join(LESSER_GPL): (["LGPL-2.1-only"], "weak_copyleft"),
    "\n\n".join(LESSER_GPL[:1] + LESSER_GPL[1:3] * 5_000): (
        ["LGPL-2.1-only"],
        "weak_copyleft",
    ),
    "\n\n".join([*LESSER_GPL, GNU.format("", 3)]): (
        ["LGPL-2.1-only", "GPL-3.0-or-later"],
        "copyleft",
    ),
    "This file is subject to the Mozilla Public License Version 1.1. All Rights Reserved.": (
        ["MPL-1.1"],
        "weak_copyleft",
    ),
    "Use is governed by the Business Source License.": (["BUSL-1.1"], "restricted"),
    as_block_comment([GNU.format("", 3)]): (["GPL-3.0-or-later"], "copyleft"),
    as_block_comment([GNU.format("Lesser ", 2.1)]): (
        ["LGPL-2.1-or-later"],
        "weak_copyleft",
    ),
    "Released under version 3 of the GNU Affero GPL.": (["AGPL-3.0-only"], "copyleft"),
    "# SPDX-License-Identifier: GPL-2.0+ OR MIT\nimport zlib": (
        ["GPL-2.0-or-later", "MIT"],
        "copyleft",
    ),
    "# SPDX-License-Identifier: (ISC OR MIT)\nimport zlib": (
        ["ISC", "MIT"],
        "permissive",
    ),
    '{"name": "tool", "license": "GPL-3.0", "needs": ["zlib"]}': (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "name = 'tool'\nlicense = 'MIT OR Apache-2.0'": (
        ["MIT", "Apache-2.0"],
        "permissive",
    ),
    '{"driving_license": "BSD 4711", "license": "UNLICENSED"}': ([], "none"),
    f"Contents{'.' * 500_000}7\n\nLicense: ISC": (["ISC"], "permissive"),
    "Name: tool\nLicence: Apache-2.0\nNeeds: bsd": (["Apache-2.0"], "permissive"),
    "This is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": (
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    "Text is available under the Creative Commons Attribution-ShareAlike 4.0 Licence": (
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    "Released under the MIT License. " * 3
    + "Photos are licensed under CC BY-NC-ND.": (
        ["MIT", "CC-BY-NC-ND"],
        "restricted",
    ),
    "© 2020 Example. ALL RIGHTS RESERVED": (["All-Rights-Reserved"], "proprietary"),
    "This work is in the public domain.": (["Public-Domain"], "public_domain"),
    "Licensed under the Example Community License.": ([], "unknown"),
    "This is not licensed under the GPL. The MIT License is short.": ([], "none"),
    "The report was published under pressure. Licensed drivers only.": ([], "none"),
    f"{generate_text(1, 80_000)}\nLicensed under CC0": (["CC0-1.0"], "public_domain"),
}


def test_detects_licenses_in_notices(spark):
    rows = collect_sorted_by_id(scan_licenses(documents(spark, list(CASES))))
    assert [(row.licenses, row.license_category) for row in rows] == list(
        CASES.values()
    )
    expected_clauses = [
        "RESERVED",
        "BSD_GRANT",
        "BSD_SOURCE",
        "BSD_BINARY",
        "BSD_ENDORSEMENT",
    ]
    assert rows[0].license_sentences == expected_clauses


def test_edge_case_rows_have_no_license(spark):
    docs = documents(spark, EDGE_CASE_TEXTS * 2, [None] * 2 * len(EDGE_CASE_TEXTS))
    docs = with_conflicting_columns(docs, "licenses", "x")
    result = scan_licenses(docs).select(
        "licenses", "license_category", "license_sentences", "x"
    )
    assert result.collect() == [([], "none", [], "mine")] * 2 * len(EDGE_CASE_TEXTS)
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_rules_reference_defined_patterns_and_every_clause_has_a_keyword():
    referenced_names = {
        name for rule in RULES for name in re.findall(r"[^ |?*]+", rule.sentences)
    }
    assert referenced_names == CLAUSES.keys() | LICENSE_NAME_PATTERNS.keys()
    assert all(
        any(keyword in clause for keyword in LICENSE_KEYWORDS)
        for clause in CLAUSES.values()
    )


def test_sample_corpus_is_scanned_without_python_udfs_or_shuffle(spark, sample_dir):
    license_by_notice = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": "All-Rights-Reserved",
    }
    docs = collect_sorted_by_id(DOCUMENTS.read(spark, sample_dir))
    expected = [
        [name for notice, name in license_by_notice.items() if notice in doc.text]
        for doc in docs
    ]
    result = document_licenses(spark, sample_dir)
    assert (
        any(expected)
        and [row.licenses for row in collect_sorted_by_id(result)] == expected
    )
    assert not [
        node
        for node in ("Python", "Arrow", "Exchange")
        if node in get_physical_plan(result)
    ]

"""Test license detection on real-world notice formats. The copyright holders are fictional."""

import random
from pathlib import Path

import pytest

from civitally.llm.license_catalogue import CATEGORIES, GAP, RULES
from civitally.llm.licenses import scan_licenses
from tests.frames import assert_rows, frame, get_query_plan
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

BSD = """/* Copyright (c) 2011 Example Ltd. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * {inserted}
 * 2. Redistributions in binary form must reproduce the above copyright notice.
 * {third}
 */"""
ENDORSEMENT_CLAUSE = (
    "3. Neither the name of Example nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)
MIT_GRANT = "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software.\n"
MIT_CONDITION = "# The above copyright notice and this permission notice shall be\n# included in all copies.\n"
NO_WARRANTY = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GPL = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public"
    " License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any"
    " later version."
)
ADVERTISING_CLAUSE = "3. All advertising materials mentioning features or use of this software must display a credit.\n"
ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
ZLIB = """Permission is granted to anyone to use this software for any purpose, including commercial applications:
  1. The origin of this software must not be misrepresented. An acknowledgment would be appreciated.
  2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original.
  3. This notice may not be removed or altered from any source distribution."""
NO_SELLING = "The grant will not include, and the License does not grant to you, the right to Sell the Software."
COPYRIGHT_NOTICE = "Copyright 2009 The Example Authors. All rights reserved."
CREATIVE_COMMONS_TITLE = (
    "Creative Commons Attribution-ShareAlike 4.0 International Public"
)

# Sentences used to build random documents, mapped to their expected sentence IDs.
SAMPLES = {
    MIT_GRANT: "MIT_GRANT",
    MIT_CONDITION: "MIT_CONDITION",
    NO_WARRANTY: "NO_WARRANTY",
    COPYRIGHT_NOTICE: "COPYRIGHT RIGHTS_RESERVED",
    GPL: "GPL_NOTICE GNU_V2 GNU_LATER",
    f"{ISC_GRANT}hereby granted.": "ISC_GRANT",
    "The Software shall be used for Good, not Evil.": "JSON_CONDITION",
    "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\n": "GPL_V3_TITLE GNU_V3",
    "END OF TERMS AND CONDITIONS\n\n": "TERMS_END",
    "END OF TERMS AND CONDITIONS\n\nHow to Apply These Terms to Your New Programs\n\n": "TERMS_END GNU_HOW_TO",
    "You should have received a copy of the GNU General Public License.": "GNU_COPY",
    "Ask us about licensing.": "UNKNOWN",
    "It rained all day.": "",
}

# Debian-based distributions ship full license texts in this directory.
SYSTEM_LICENSES = Path("/usr/share/common-licenses")
FULL_TEXT_LICENSES = {
    **{name: name for name in ("Apache-2.0", "CC0-1.0", "MPL-1.1", "MPL-2.0")},
    **{
        name: f"{name}.0-only"
        for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
    },
    "LGPL-2.1": "LGPL-2.1-only",
    "BSD": "BSD-3-Clause",
}

NOTICES = [
    (BSD.format(inserted="", third=ENDORSEMENT_CLAUSE), ["BSD-3-Clause"], "permissive"),
    (
        BSD.format(inserted="", third=ADVERTISING_CLAUSE + ENDORSEMENT_CLAUSE),
        ["BSD-4-Clause"],
        "permissive",
    ),
    (BSD.format(inserted="", third=""), ["BSD-2-Clause"], "permissive"),
    (BSD.format(inserted="Armies may not redistribute it.", third=""), [], "unknown"),
    (MIT_GRANT + MIT_CONDITION + NO_WARRANTY, ["MIT"], "permissive"),
    (MIT_GRANT + NO_WARRANTY, ["MIT-0"], "permissive"),
    (MIT_CONDITION + MIT_GRANT, [], "unknown"),
    (
        f"{MIT_GRANT}{MIT_CONDITION}The Software shall be used for Good, not Evil.",
        ["JSON"],
        "restricted",
    ),
    (f"{ISC_GRANT}hereby granted{ISC_CONDITION}. {NO_WARRANTY}", ["ISC"], "permissive"),
    (f"{ISC_GRANT}hereby granted. {NO_WARRANTY}", ["0BSD"], "permissive"),
    (ZLIB, ["Zlib"], "permissive"),
    (
        f"Licensed under the Apache License 2.0. {NO_SELLING}",
        ["Apache-2.0", "Commons-Clause"],
        "restricted",
    ),
    (
        "// Distributed under the Boost Software License, Version 1.0.",
        ["BSL-1.0"],
        "permissive",
    ),
    (
        "are made available under the terms of the Eclipse Public License v2.0",
        ["EPL-2.0"],
        "weak-copyleft",
    ),
    (GPL, ["GPL-2.0-or-later"], "copyleft"),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    ("Released under the GPLv3+", ["GPL-3.0-or-later"], "copyleft"),
    (
        "distributed under the GNU Lesser General Public Licence v2.1",
        ["LGPL-2.1-only"],
        "weak-copyleft",
    ),
    (
        "// SPDX-License-Identifier: AGPL-3.0-or-later",
        ["AGPL-3.0-or-later"],
        "copyleft",
    ),
    (
        'Licensed under the Apache License,\nVersion 2.0 (the "License");',
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "This Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "weak-copyleft",
    ),
    ("Dual licensed under the MIT License or GPL.", ["GPL", "MIT"], "copyleft"),
    ("no full stop\nLicensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    (
        "Available under the Creative Commons Attribution-ShareAlike License 3.0",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    ("License: CC BY", ["CC-BY"], "permissive"),
    ("Released under CC0. Released under CC0.", ["CC0-1.0"], "public-domain"),
    (
        f"{generate_text(0, 30_000)}\nALL RIGHTS\nRESERVED",
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("Licensed under the Example Corporate License.", [], "unknown"),
    (
        "Licensed under the MIT License. Copyright 2020 Example. All rights reserved.",
        ["MIT"],
        "permissive",
    ),
    (
        f"{COPYRIGHT_NOTICE}\n// Use of this source code is governed by a BSD-style\n// license.",
        ["BSD"],
        "permissive",
    ),
    (f"{COPYRIGHT_NOTICE} {NO_WARRANTY}", ["All-Rights-Reserved"], "proprietary"),
    ("This project isn't licensed under the MIT License.", [], "unknown"),
    (
        "It can’t be distributed under the GPL, and is not currently available under the ISC licence.",
        [],
        "unknown",
    ),
    (
        "The Trust licenses this file\n * to You under the Apache License, Version 2.0",
        ["Apache-2.0"],
        "permissive",
    ),
    ("# SPDX-License-Identifier: Unlicense", ["Unlicense"], "public-domain"),
    (
        "/* SPDX-License-Identifier: (GPL-2.0+ OR BSD-3-Clause) */",
        ["BSD-3-Clause", "GPL-2.0-or-later"],
        "copyleft",
    ),
    ("Name: example\nLicense: MIT\nAuthor: Somebody", ["MIT"], "permissive"),
    ('{"name": "example", "license": "ISC"}', ["ISC"], "permissive"),
    (
        "Eclipse Public License - v 1.0\n\nTHE ACCOMPANYING PROGRAM IS PROVIDED",
        ["EPL-1.0"],
        "weak-copyleft",
    ),
    (
        "Boost Software License - Version 1.0 - August 17th, 2003\n\nPermission is",
        ["BSL-1.0"],
        "permissive",
    ),
    (
        "GNU AFFERO GENERAL PUBLIC LICENSE\n  Version 3, 19 November 2007",
        ["AGPL-3.0-only"],
        "copyleft",
    ),
    (
        "Creative Commons Legal Code\n\nAttribution-NoDerivs 3.0 Unported\n\n",
        ["CC-BY-ND-3.0"],
        "restricted",
    ),
    (
        f"You agree to be bound by the terms and conditions of this {CREATIVE_COMMONS_TITLE} License.",
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    (
        "The core is MIT-licensed, the plug-ins are GPLv2 licensed.",
        ["GPL-2.0-only", "MIT"],
        "copyleft",
    ),
    ("It is no longer MIT licensed.", [], "unknown"),
    (
        "You may use and modify this code under the terms of the zlib license.",
        ["Zlib"],
        "permissive",
    ),
    ("Classifier: License :: OSI Approved :: MIT License", ["MIT"], "permissive"),
    (f"The MIT License (MIT)\n\n{COPYRIGHT_NOTICE}", ["MIT"], "permissive"),
    ("This file is placed in the public domain.", ["Public-Domain"], "public-domain"),
    ("The terms are subject to MIT approval.", [], "none"),
    ("Mozilla Public License 2.0 is one that we considered.", [], "unknown"),
    ("Er kam mit dem Apache unter die Brücke.", [], "none"),
]


@pytest.fixture(scope="module")
def scanned(spark):
    docs_df = documents(
        spark, [(doc_id, text) for doc_id, (text, _, _) in enumerate(NOTICES)]
    )
    return {row.doc_id: row for row in scan_licenses(docs_df).collect()}


@pytest.mark.parametrize("number", range(len(NOTICES)))
def test_detects_notice_licenses_and_category(scanned, number):
    assert (scanned[number].licenses, scanned[number].category) == NOTICES[number][1:]


def test_sentence_ids_are_in_document_order(scanned):
    expected = (
        "COPYRIGHT RIGHTS_RESERVED BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ENDORSEMENT"
    )
    assert scanned[0].sentence_ids == expected.split()


def scan(spark, texts):
    return scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()


@pytest.mark.skipif(
    not all((SYSTEM_LICENSES / name).exists() for name in FULL_TEXT_LICENSES),
    reason="no licence texts here",
)
def test_detects_full_license_texts(spark):
    results = scan(
        spark,
        [
            (SYSTEM_LICENSES / name).read_text(encoding="utf-8")
            for name in FULL_TEXT_LICENSES
        ],
    )
    assert [row.licenses for row in results] == [
        [name] for name in FULL_TEXT_LICENSES.values()
    ]


def test_detects_every_license_by_spdx_identifier(spark):
    names = sorted(
        {rule.license for rule in RULES}
        - {"All-Rights-Reserved", "Commons-Clause", "Public-Domain"}
    )
    results = scan(
        spark, [f"#!/bin/sh\n# SPDX-License-Identifier: {name}\n" for name in names]
    )
    assert [row.licenses for row in results] == [[name] for name in names]


def find_match_end(pattern, ids, start):
    """Return the end index of the first match of ``pattern`` anchored at ``start``, or None if there is no match."""
    if not pattern:
        return start
    if pattern[0] == GAP:
        return next(
            filter(
                None,
                (
                    find_match_end(pattern[1:], ids, pos)
                    for pos in range(start, len(ids))
                ),
            ),
            None,
        )
    return (
        find_match_end(pattern[1:], ids, start + 1)
        if ids[start : start + 1] == pattern[:1]
        else None
    )


def reference_match_rules(ids):
    remaining = list(ids)
    for rule in RULES:
        pattern = rule.sequence.split()
        if rule.only_beside is None or set(remaining) <= {
            *pattern,
            *rule.only_beside.split(),
        }:
            for start in range(len(remaining)):
                if end := find_match_end(pattern, remaining, start):
                    remaining[start:end] = [None] * (end - start)
                    yield rule


def test_random_sentence_sequences_match_reference(spark):
    rng = random.Random(0)
    sequences = [
        rng.choices(rng.sample(list(SAMPLES), 5), k=rng.randrange(9))
        for _ in range(1000)
    ]
    for sentences, row in zip(
        sequences, scan(spark, map(" ".join, sequences)), strict=True
    ):
        ids = " ".join(map(SAMPLES.get, sentences)).split()
        rules = list(reference_match_rules(ids))
        category = max(
            (rule.category for rule in rules),
            key=CATEGORIES.index,
            default="unknown" if ids else "none",
        )
        assert row[1:] == (ids, sorted({rule.license for rule in rules}), category)


def test_edge_case_rows_have_no_license(spark):
    result_df = scan_licenses(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    summary_df = result_df.selectExpr(
        "doc_id", "size(sentence_ids) + size(licenses)", "category"
    )
    assert_rows(
        summary_df, [(doc_id, 0, "none") for doc_id, _ in make_edge_case_rows()]
    )


def test_scan_uses_no_python_udf_or_shuffle(spark, small_dir):
    plan = get_query_plan(
        scan_licenses(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Exchange"))
    assert scan_licenses(frame(spark, "doc_id long, text string")).collect() == []

import random
import textwrap

import pytest

from tests.llm.support import create_documents_df, generate_prose
from tests.support import get_physical_plan
from wardbook.llm import license_terms
from wardbook.llm.licenses import scan_licenses
from wardbook.llm.queries import document_licenses

# Synthetic notices built from sentences of the real licenses, some of them shortened.
MIT = """Copyright (c) 2021 A. N. Other

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software, to deal in it, subject to the following conditions:

The above copyright notice and this permission notice shall be included in
all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM."""
BSD = """Copyright 1999 Some Institute
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice in the documentation.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."""
ENDORSEMENT = """3. Neither the name of the holder nor the names of its contributors may be used to
   endorse or promote products derived from this software without prior written permission."""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 2 of the
License, or (at your option) any later version."""

CASES = [
    (MIT, ["MIT"], "permissive"),
    (textwrap.indent(MIT, " * ", lambda _: True), ["MIT"], "permissive"),
    (" ".join(MIT.split()), ["MIT"], "permissive"),
    (BSD.format(""), ["BSD-2-Clause"], "permissive"),
    (BSD.format(ENDORSEMENT).replace("\n", "\r\n"), ["BSD-3-Clause"], "permissive"),
    (
        BSD.format("3. Redistribution for a fee is forbidden."),
        ["LicenseRef-All-Rights-Reserved"],
        "proprietary",
    ),
    (textwrap.indent(GPL, "# "), ["GPL-2.0-or-later"], "copyleft"),
    (
        "It is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    ("Distributed under the LGPLv3.", ["LGPL-3.0-only"], "copyleft"),
    (
        "This is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"], "permissive"),
    ("no full stop before it\nReleased under the MIT Licence.", ["MIT"], "permissive"),
    (
        "// SPDX-License-Identifier: MIT OR Apache-2.0\nfn main()",
        ["MIT OR Apache-2.0"],
        "permissive",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    (
        "Available under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    (
        "This work is dedicated to the public domain.",
        ["LicenseRef-Public-Domain"],
        "public_domain",
    ),
    ("All rights reserved.", ["LicenseRef-All-Rights-Reserved"], "proprietary"),
    (f"{MIT}\n\n{GPL}\n\n{MIT}", ["MIT", "GPL-2.0-or-later"], "copyleft"),
    (
        generate_prose(1, 50_000) + "\nLicensed under CC BY 4.0.",
        ["CC-BY-4.0"],
        "permissive",
    ),
    ("This file is not licensed under the MIT License.", [], "unknown"),
    ("Licensed under the MIT License or the GPL.", [], "unknown"),
    ("Licensed under the Made-Up Public License.", [], "unknown"),
    ("Released under the WTFPL.", [], "unknown"),
    ("it is not released under mit.", [], "unknown"),
    (
        "No part of this work is in the public domain. All rights reserved.",
        ["LicenseRef-All-Rights-Reserved"],
        "proprietary",
    ),
    ("Licensed under the MIT License for non-commercial use only.", [], "unknown"),
    ("Licensed under the Apache License 2.0 with Commons Clause.", [], "unknown"),
    ("This file is not, and never was, licensed under the MIT License.", [], "unknown"),
    ("The study was published under MIT supervision.", [], "unknown"),
    ("SPDX-License-Identifier: GPL-2.0+", ["GPL-2.0-or-later"], "copyleft"),
    ("Licensed under the MIT License and maintained by Ann.", ["MIT"], "permissive"),
    ("Licensed under the MIT License\nInstall it with pip.", ["MIT"], "permissive"),
    ("word " * 50_000 + "is licensed under the ISC License", ["ISC"], "permissive"),
    (
        'Licensed under the Apache License, Version 2.0 (the "License");\n'
        "you may not use this file except in compliance with the License.",
        ["Apache-2.0"],
        "permissive",
    ),
    ("It was not published under a pen name.", [], "none"),
    ("We reserved a table, with permission.", [], "none"),
    ("", [], "none"),
    (None, [], "none"),
]


@pytest.fixture(scope="module")
def scanned(spark):
    result_df = scan_licenses(
        create_documents_df(spark, enumerate(text for text, _, _ in CASES))
    )
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Exchange" not in get_physical_plan(result_df)
    return {row.doc_id: row for row in result_df.collect()}


@pytest.mark.parametrize("case", range(len(CASES)))
def test_detects_licenses(scanned, case):
    assert (scanned[case].licenses, scanned[case].license_class) == CASES[case][1:]


def test_sentences_are_listed_in_order(scanned):
    assert scanned[5].license_sentences == (
        "COPYRIGHT RIGHTS_RESERVED BSD_GRANT BSD_SOURCE BSD_BINARY UNKNOWN NO_WARRANTY".split()
    )


def test_rules_reference_only_known_sentences_and_classes():
    for rule in (*license_terms.RULES, license_terms.ALL_RIGHTS_RESERVED_RULE):
        assert set(rule.sentences.split()) <= license_terms.SENTENCE_PATTERNS.keys()
        assert rule.license_class in license_terms.CLASSES


def test_detects_every_grant_without_the_word_license(spark):
    prefixes = [
        *[
            f"{verb} under"
            for verb in "Released Distributed Published Provided Available".split()
        ],
        "You may modify it under the terms of",
        "This is subject to the terms of",
        " * Released\n * under",
    ]
    cases = [(prefix, grant) for prefix in prefixes for grant in license_terms.GRANTS]
    texts = [f"{prefix} {grant.license}." for prefix, grant in cases]
    actual = sorted(
        scan_licenses(create_documents_df(spark, enumerate(texts))).collect()
    )
    assert [(row.licenses, row.license_class) for row in actual] == [
        ([grant.license], grant.license_class) for _, grant in cases
    ]


def test_generated_notices_exclude_negated_and_restricted_grants(spark):
    prefixes = {
        "This work is": True,
        "It is": True,
        "Nothing here is": False,
        "It isn't": False,
    }
    suffixes = {
        "": True,
        " (see COPYING)": True,
        " by Ann Lee": True,
        " for research": False,
    }
    suffixes |= {", but not for sale": False, " by Ann Lee, except the images": False}
    rng, texts, expected = random.Random(8), [], []
    for doc_id in range(300):
        notices = [
            (rng.choice([*prefixes]), grant, rng.choice([*suffixes]))
            for grant in rng.choices(license_terms.GRANTS, k=rng.randint(1, 4))
        ]
        lines = [
            f"{prefix} licensed under {grant.license}{suffix}."
            for prefix, grant, suffix in notices
        ]
        texts.append(f" {generate_prose(doc_id, 12)}\n".join(lines))
        granted = [
            grant
            for prefix, grant, suffix in notices
            if prefixes[prefix] and suffixes[suffix]
        ]
        classes = [grant.license_class for grant in granted]
        strictest = max(classes, key=license_terms.CLASSES.index, default="unknown")
        expected.append(
            ([*dict.fromkeys(grant.license for grant in granted)], strictest)
        )
    actual = document_licenses(
        spark, {"documents": create_documents_df(spark, enumerate(texts))}
    ).collect()
    assert [(row.licenses, row.license_class) for row in sorted(actual)] == expected


def test_stem_prefilter_keeps_sentences_that_match_a_pattern(spark):
    expected = {
        "All advertising materials mentioning features or use of this software": "BSD_ADVERTISING",
        "be used to endorse or promote products derived from this software": "BSD_ENDORSEMENT",
        'The software is provided "as-is".': "NO_WARRANTY",
        'It is distributed on an "AS IS" basis.': "NO_WARRANTY",
        "You may obtain a copy of the terms here.": "LICENSE_POINTER",
        "You should have received a copy of the MPL.": "LICENSE_POINTER",
        "See the LIC file.": "LICENSE_POINTER",
        "Photo, CC_BY.": "UNKNOWN",
        "Photo, CC Attribution.": "UNKNOWN",
    }
    result_df = scan_licenses(
        create_documents_df(
            spark, enumerate([*expected, "Available under the counter."])
        )
    )
    actual = {
        row.text: row.license_sentences
        for row in result_df.collect()
        if row.license_sentences
    }
    assert actual == {text: [name] for text, name in expected.items()}

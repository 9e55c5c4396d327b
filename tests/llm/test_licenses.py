"""Test license detection on notices with fictitious copyright holders."""

from pyspark.sql.functions import isnotnull

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    get_physical_plan,
    prose,
    with_conflicting_columns,
    make_documents_with_ids,
)
from wickwork.llm import licenses
from wickwork.llm.license_rules import FIXED_SENTENCES
from wickwork.llm.licenses import scan_licenses

BSD_GRANT = """ * Copyright (c) 2031 Example Ltd.
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
SOURCE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BINARY = " * 2. Redistributions in binary form must\n *    reproduce the above copyright notice.\n"
ENDORSEMENT = (
    " * 3. No name may be used to endorse or promote products without permission.\n"
)
MIT = """Permission is hereby granted, free of charge, to any person obtaining a
copy of this software, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies."""
GPL = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version."""
# Abridged license texts.
APACHE = """"License" shall mean the terms and conditions for use, reproduction,
and distribution as defined by Sections 1 through 9 of this document.
Each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge,
royalty-free, irrevocable copyright license to reproduce the Work."""
GNU = """GNU {}GENERAL PUBLIC LICENSE
Version {}

Copyright (C) 2031 Example Foundation.
Everyone is permitted to copy and distribute verbatim copies of this license document.
"""
GNU_TERMS = """You may distribute it under the ordinary GNU General Public License instead.
IN NO EVENT UNLESS REQUIRED BY APPLICABLE LAW OR AGREED TO IN WRITING
WILL ANY COPYRIGHT HOLDER BE LIABLE.
"""
GNU_APPENDIX = (
    'Files need the "copyright" line and a pointer to where the full notice is.\n'
)
MPL = """MOZILLA PUBLIC LICENSE
Version 1.1

Each Contributor hereby grants You a world-wide, royalty-free, non-exclusive license.
The contents of this file are subject to the Mozilla Public License Version 1.1.
Portions are Copyright (C) ______. All Rights Reserved."""
ZLIB = """Permission is granted to anyone to use this software for any purpose.
This notice may not be removed or altered from any source distribution."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted"""

LICENSE_CASES = {
    "Released under the MIT License.": (["MIT"], "permissive"),
    "Licensed under the Apache License, Version 2.0.": (["Apache-2.0"], "permissive"),
    "Licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "LICENSED UNDER CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "non_commercial"),
    "Text is available under the Creative Commons Attribution-ShareAlike Licence 3.0.": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "This file is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If not": (
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    "// SPDX-License-Identifier: MIT OR Apache-2.0": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "SPDX-License-Identifier: GPL-2.0-or-later": (["GPL-2.0-or-later"], "copyleft"),
    "Name: tool\nLicense: GPLv2+": (["GPL-2.0-or-later"], "copyleft"),
    GPL.format("", 3): (["GPL-3.0-or-later"], "copyleft"),
    GPL.format("Lesser ", 2.1): (["LGPL-2.1-or-later"], "weak_copyleft"),
    MIT: (["MIT"], "permissive"),
    BSD_GRANT + SOURCE + BINARY: (["BSD-2-Clause"], "permissive"),
    BSD_GRANT + SOURCE + BINARY + ENDORSEMENT: (["BSD-3-Clause"], "permissive"),
    BSD_GRANT.replace("All rights reserved.", "") + BINARY + SOURCE: ([], "unknown"),
    "© 2031 Example Ltd. All rights reserved.": (
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    f"{MIT}\n\n{MIT} Images are licensed under CC BY-ND.": (
        ["CC-BY-ND", "MIT"],
        "no_derivatives",
    ),
    BSD_GRANT.replace(" *\n", " * Copyright 2032 Sample Inc.\n *\n")
    + SOURCE
    + BINARY: (
        ["BSD-2-Clause"],
        "permissive",
    ),
    "Available under Apache 2.0.": (["Apache-2.0"], "permissive"),
    "Published under MIT.": (["MIT"], "permissive"),
    "Provided under BSD-3-Clause.": (["BSD-3-Clause"], "permissive"),
    MIT.replace("\n\n", "\n\nSee under Usage. Komm mit.\n\n"): (["MIT"], "permissive"),
    "License: BSD-3": (["BSD-3-Clause"], "permissive"),
    APACHE: (["Apache-2.0"], "permissive"),
    GNU.format("LESSER ", "3, 29 June 2007"): (["LGPL-3.0"], "weak_copyleft"),
    GNU.format("LESSER ", "2.1, February 1999")
    + GNU_TERMS: (["LGPL-2.1"], "weak_copyleft"),
    GNU.format("", "2, June 1991")
    + GNU_TERMS
    + GNU_APPENDIX
    + GPL.format("", 2): (
        ["GPL-2.0"],
        "copyleft",
    ),
    GNU.format("", "2, June 1991")
    + GNU_TERMS
    + "Images are licensed under CC BY-NC 4.0.": (
        ["CC-BY-NC-4.0", "GPL-2.0"],
        "non_commercial",
    ),
    GNU.format("", "3, 29 June 2007")
    + "No warranty. " * 5_000: (["GPL-3.0"], "copyleft"),
    MPL: (["MPL-1.1"], "weak_copyleft"),
    ZLIB: (["Zlib"], "permissive"),
    f"{ISC}.": (["0BSD"], "permissive"),
    f"{ISC}, provided that the above copyright notice appears.": (
        ["ISC"],
        "permissive",
    ),
    "This code is not licensed under the GPL.": ([], "none"),
    "We compared the MIT License with the Apache License.": ([], "none"),
    "She got her driving licence while at MIT.": ([], "none"),
    prose(1, 60_000) + "\nReleased under the ISC license": (["ISC"], "permissive"),
    **dict.fromkeys(EDGE_CASE_TEXTS, ([], "none")),
}


def test_detects_license_notices_and_ignores_mentions(spark):
    rows = collect_sorted(scan_licenses(make_documents(spark, LICENSE_CASES)))
    assert [(row.licenses, row.license_family) for row in rows] == list(
        LICENSE_CASES.values()
    )


def test_prefilter_does_not_change_results(spark, monkeypatch):
    grants = [
        "Shared under",
        "Use it under",
        "Under the terms of",
        "Subject to the\nterms of",
    ]
    grants += ["Governed by", "SPDX-License-Identifier:", "Licence:"]
    phrases = [
        variant for phrase in FIXED_SENTENCES.values() for variant in phrase.split("|")
    ]
    docs = make_documents(
        spark, [*LICENSE_CASES, *phrases, *(f"{grant} MIT." for grant in grants)]
    )
    rows_with_prefilter = collect_sorted(scan_licenses(docs))
    monkeypatch.setattr(licenses, "_may_count", isnotnull)
    assert rows_with_prefilter == collect_sorted(scan_licenses(docs))


def test_reports_matched_license_sentences(spark):
    row = scan_licenses(make_documents(spark, [BSD_GRANT + SOURCE + BINARY])).first()
    assert row.license_sentences == [
        "unknown",
        "reserved",
        "bsd_grant",
        "bsd_source",
        "bsd_binary",
    ]


def test_handles_duplicates_null_ids_and_conflicting_columns(spark):
    docs = make_documents_with_ids(spark, [(1, MIT), (1, MIT), (None, MIT)])
    rows = scan_licenses(
        with_conflicting_columns(docs, ["licenses", "license_family", "rest"])
    ).collect()
    assert [(row.licenses, row.rest) for row in rows] == [(["MIT"], "mine")] * 3
    assert scan_licenses(docs.limit(0)).collect() == []


def test_physical_plan_has_no_python_udfs_or_shuffles(spark):
    plan = get_physical_plan(scan_licenses(make_documents(spark, ["a"])))
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Exchange"))

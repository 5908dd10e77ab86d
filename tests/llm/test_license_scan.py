"""Tests for license detection based on ordered sequences of known sentences."""

from pyspark.sql.functions import lit

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    add_placeholder_columns,
)
from tillworks.llm import license_scan
from tillworks.llm.license_scan import scan_licenses

# The notices are based on the public license texts. The copyright holders are fictitious.
HOLDER = "Copyright (c) 2020 Example Holder. All rights reserved.\n\n"
BSD_GRANT = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 *
"""
BSD_SOURCE = (
    " * 1. Redistributions of source code must retain the above\n * copyright notice.\n"
)
BSD_BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_NAME = """ * 3. Neither the name of Example Inc. nor the names of its contributors may be used
 * to endorse or promote products derived from this software without permission.
"""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software (the "Software"), to deal in it, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
GPL = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# You should have received a copy of the GNU General Public License."""

CASES = {
    HOLDER + BSD_GRANT + BSD_SOURCE + BSD_BINARY: (["BSD-2-Clause"], "permissive"),
    HOLDER
    + BSD_GRANT
    + BSD_SOURCE
    + BSD_BINARY
    + BSD_NAME: (["BSD-3-Clause"], "permissive"),
    BSD_GRANT + BSD_BINARY + BSD_SOURCE: (["Unknown"], "unknown"),
    BSD_SOURCE: ([], "none"),
    HOLDER + MIT: (["MIT"], "permissive"),
    GPL: (["GPL-3.0-or-later"], "copyleft"),
    "Licensed under the GNU General Public License, version 2.": (
        ["GPL-2.0-only"],
        "copyleft",
    ),
    "Under the GNU Lesser General Public Licence v2.1+": (
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    "License: AGPLv3": (["AGPL-3.0-only"], "copyleft"),
    "Distributed under the GPL.": (["GPL"], "copyleft"),
    "subject to the terms of the Mozilla Public\nLicense, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    'Licensed under the Apache License, Version 2.0 ("License");': (
        ["Apache-2.0"],
        "permissive",
    ),
    "// SPDX-License-Identifier: MIT OR Apache-2.0": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "// SPDX-License-Identifier: BSD-3-Clause": (["BSD-3-Clause"], "permissive"),
    "RELEASED UNDER THE MIT LICENCE!!": (["MIT"], "permissive"),
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "non-commercial"),
    "Creative Commons Attribution-ShareAlike 3.0 Unported": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "Photo under a CC BY-ND license": (["CC-BY-ND"], "no-derivatives"),
    "Available under MPL 2.0.": (["MPL-2.0"], "copyleft"),
    "EPL v2.0": (["EPL-2.0"], "copyleft"),
    "CC\nBY-NC 4.0": (["CC-BY-NC-4.0"], "non-commercial"),
    "CC\N{NO-BREAK SPACE}BY-NC 4.0": (["CC-BY-NC-4.0"], "non-commercial"),
    "Identifier: BSL-1.0": (["BSL-1.0"], "permissive"),
    "Not provided by post, and never available by phone.": ([], "none"),
    "This work is dedicated to the public domain.": (
        ["Public-Domain"],
        "public-domain",
    ),
    "Licensed under the Example Friendly License.": (["Unknown"], "unknown"),
    "© 2021 Example Holder, all rights reserved": (
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    f"Released under the MIT License.\n{prose(0, 50_000)}\nAll rights reserved.": (
        ["All-Rights-Reserved", "MIT"],
        "proprietary",
    ),
    "This is not licensed under the MIT License.": ([], "none"),
    "She got her driving license at MIT, and reserved an Apache 2 helicopter.": (
        [],
        "none",
    ),
}


def test_detects_license_notices_and_ignores_incidental_mentions(spark):
    result = scan_licenses(documents(spark, CASES)).orderBy("doc_id")
    assert collect_rows(result.select("licenses", "license_category")) == list(
        CASES.values()
    )


def test_keyword_prefilter_does_not_change_results(spark, monkeypatch):
    docs_df = documents(spark, CASES)
    with_prefilter = scan_licenses(docs_df).orderBy("doc_id").collect()
    monkeypatch.setattr(license_scan, "_has_any", lambda text, keywords: lit(True))
    assert with_prefilter == scan_licenses(docs_df).orderBy("doc_id").collect()


def test_returns_matched_sentences_in_order(spark):
    row = scan_licenses(documents(spark, [f"{prose(0)}\n{HOLDER}{MIT}"])).first()
    names = ["COPYRIGHT", "RESERVED", "MIT-GRANT", "MIT-NOTICE", "AS-IS"]
    assert [match.identifiers for match in row.license_sentences] == [
        f"<{name}>" for name in names
    ]
    assert row.license_sentences[1].sentence == "all rights reserved"


def test_edge_case_rows_have_no_license(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "license <NAMES:X> [Y]")] * 2]
    docs_df = add_placeholder_columns(
        documents(spark, rows), "licenses", "_fields", "sentence"
    )
    assert_same_rows(
        scan_licenses(docs_df).select(
            "doc_id", "licenses", "license_category", "_fields"
        ),
        [(doc_id, [], "none", "_fields") for doc_id, _ in rows],
    )
